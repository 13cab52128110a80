import pytest
from pyspark.sql import functions as F

from millrace.operators import weblog as ops
from millrace.operators.sessions import visits
from millrace.plans import weblog as plans
from millrace.sources.access_log import parse_access_log
from tests.conftest import data_root
from tests.oracle import assert_same_rows

ORACLE = [
    ("access_log_parse", plans.ACCESS_LOG_PARSE_ORACLE_SQL),
    ("page_views", plans.PAGE_VIEWS_SQL),
    ("unique_ips", plans.UNIQUE_IPS_SQL),
    ("hourly_views", plans.HOURLY_VIEWS_SQL),
    ("browser_views", plans.BROWSER_VIEWS_SQL),
    ("referrer_views", plans.REFERRER_VIEWS_SQL),
    ("weblog_kpi_report", plans.WEBLOG_KPI_REPORT_SQL),
    ("access_log_quarantine", plans.ACCESS_LOG_QUARANTINE_SQL),
    ("status_counts", plans.STATUS_COUNTS_SQL),
    ("error_pages", plans.ERROR_PAGES_SQL),
    ("page_hourly_views", plans.PAGE_HOURLY_VIEWS_SQL),
    ("page_hourly_unique_ips", plans.PAGE_HOURLY_UNIQUE_IPS_SQL),
    ("hourly_unique_ips", plans.HOURLY_UNIQUE_IPS_SQL),
    ("daily_unique_ips", plans.DAILY_UNIQUE_IPS_SQL),
    ("top_pages", plans.TOP_PAGES_SQL),
    ("top_client_addresses", plans.TOP_CLIENT_ADDRESSES_SQL),
    ("bytes_per_page", plans.BYTES_PER_PAGE_SQL),
    ("referrer_page_views", plans.REFERRER_PAGE_VIEWS_SQL),
    ("browser_hourly_views", plans.BROWSER_HOURLY_VIEWS_SQL),
    ("page_referrer_paths", plans.PAGE_REFERRER_PATHS_SQL),
    ("visitor_retention", plans.VISITOR_RETENTION_SQL),
    ("access_log_delivery_check", plans.ACCESS_LOG_DELIVERY_CHECK_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", ORACLE, ids=[n for n, _ in ORACLE])
def test_matches_duckdb(spark, name, sql, sf):
    root = data_root(sf)
    assert_same_rows(getattr(plans, name)(spark, root), root, sql)


# Made-up log lines for the test, including malformed ones.
SAMPLE = [
    '192.0.2.1 - - [01/Jan/2024:06:00:00 +0000] "GET /about HTTP/1.1" 200 10 "http://a.example/x" "Mozilla/5.0 (X11; Linux)"',
    '192.0.2.1 - - [01/Jan/2024:06:59:59 +0800] "GET /about HTTP/1.1" 399 - "-" "curl/8"',
    '192.0.2.2 - - [01/Jan/2024:07:00:00 +0000] "GET /about?x=1 HTTP/1.1" 200 10 "https://b.example:8443/" "curl/8"',
    '192.0.2.3 - - [garbage +0000] "POST /about HTTP/1.1" 200 10 "-" "curl/8"',
    '192.0.2.4 - - [01/Jan/2024:07:00:00 +0000] "GET /about HTTP/1.1" 400 10 "-" "curl/8"',
    '192.0.2.5 - - [01/Jan/2024:07:00:00 +0000] "GET /about HTTP/1.1" abc 10 "-" "curl/8"',
    "too short",
    "",
    "            ",
]


@pytest.fixture()
def sample(spark):
    lines = spark.createDataFrame([("f", i, l) for i, l in enumerate(SAMPLE)], "file string, offset bigint, line string")
    return parse_access_log(lines, keep=("file", "offset", "line"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_golden_kpis(sample):
    pages = ["/about"]
    assert [r.offset for r in sample.where("valid").orderBy("offset").collect()] == [0, 1, 2, 3]
    assert rows(ops.page_views(sample, pages)) == [("/about", 3)]
    assert rows(ops.unique_ips(sample, pages)) == [("/about", 2)]
    assert rows(ops.hourly_views(sample)) == [("2024010106", 2), ("2024010107", 1)]
    assert rows(ops.browser_views(sample)) == [('"Mozilla/5.0 (X11;', 1), ('"curl/8"', 3)]
    assert rows(ops.referrer_views(sample)) == [('"-"', 2), ("a.example", 1), ("b.example:8443", 1)]


def test_quarantine_reasons(sample):
    got = {r.offset: r.reason for r in ops.quarantine(sample).collect()}
    assert got == {4: "http_error", 5: "bad_status", 6: "short", 7: "short", 8: "short"}


def test_kpi_report_equals_single_kpis(sample):
    pages = ["/about"]
    report = {(r.kpi, r.name): r.value for r in ops.kpi_report(sample, pages).collect()}
    expected = {}
    for kpi in ops.KPI_NAMES:
        fn = getattr(ops, kpi)
        df = fn(sample, pages) if kpi in ("page_views", "unique_ips") else fn(sample)
        for r in df.collect():
            expected[(kpi, r[0])] = r[1]
    assert report == expected


def test_parse_keeps_unicode_and_quotes(spark):
    # Made-up line with a Unicode path and user.
    line = '10.0.0.1 ü-user - [06/Apr/2026:00:29:14 +0800] "GET /päge HTTP/1.1" 200 12 "-" "A"'
    df = parse_access_log(spark.createDataFrame([("f", 0, line)], "file string, offset bigint, line string"))
    r = df.collect()[0]
    assert (r.remote_user, r.request, r.http_user_agent, r.valid) == ("ü-user", "/päge", '"A"', True)
    assert str(r.ts) == "2026-04-06 00:29:14"


def test_plan_has_no_python_and_prunes_columns(spark):
    root = data_root("sf0.01")
    plan = plans.page_views(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_sessions_match_duckdb(spark):
    for sf in ("sf0.01", "odd"):
        root = data_root(sf)
        assert_same_rows(plans.visitor_sessions(spark, root), root, plans.VISITOR_SESSIONS_SQL)


def test_sessions_cross_bucket_boundaries(spark):
    # Made-up visit times for two addresses; gaps straddle hour and day boundaries.
    times = {
        "a": ["2026-04-06 09:50:00", "2026-04-06 10:10:00", "2026-04-06 10:41:00", "2026-04-06 23:59:00", "2026-04-07 00:20:00"],
        "b": ["2026-04-06 10:00:00", "2026-04-06 10:00:00", "2026-04-06 10:30:00", "2026-04-06 11:00:01"],
    }
    rows = [(k, t, t[-5:-3]) for k, ts in times.items() for t in ts]
    df = spark.createDataFrame(rows, "k string, t string, page string").withColumn("t", F.to_timestamp_ntz("t"))
    got = sorted((r.k, r.session, str(r.start)[11:], r.requests, r.pages, r.duration_seconds) for r in visits(df, "k", "t", "page").collect())
    assert got == [
        ("a", 1, "09:50:00", 2, 2, 1200), ("a", 2, "10:41:00", 1, 1, 0), ("a", 3, "23:59:00", 2, 2, 1260),
        ("b", 1, "10:00:00", 3, 2, 1800), ("b", 2, "11:00:01", 1, 1, 0),
    ]


def test_hours_do_not_depend_on_the_session_zone(spark):
    line = '1.1.1.1 - - [08/Mar/2026:02:30:00 +0000] "GET /about HTTP/1.1" 200 5 "-" "Agent/1 (x)"'
    df = spark.createDataFrame([("f", 0, line)], "file string, offset bigint, line string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        from millrace.operators import weblog as ops

        assert [tuple(r) for r in ops.hourly_views(parse_access_log(df)).collect()] == [("2026030802", 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
