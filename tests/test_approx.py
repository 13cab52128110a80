import pytest
from pyspark.sql import functions as F

from millrace.operators import analytics, approx
from millrace.plans import approx as plans
from millrace.plans import relational as rplans
from millrace.plans import text as tplans
from millrace.plans import weblog as wplans
from tests.conftest import data_root
from tests.oracle import assert_same_rows

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", ROOTS)
def test_trend_and_anomalies_match_duckdb(spark, sf):
    root = data_root(sf)
    assert_same_rows(plans.hourly_views_trend(spark, root), root, plans.HOURLY_VIEWS_TREND_SQL)
    assert_same_rows(plans.traffic_anomaly_hours(spark, root), root, plans.TRAFFIC_ANOMALY_HOURS_SQL)


def within(est, exact, rel=0.05, exact_below=100):
    if exact <= exact_below:
        return est == exact
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("sf", ROOTS)
def test_approx_unique_ips(spark, sf):
    root = data_root(sf)
    exact = {r.request: r.unique_ips for r in wplans.unique_ips(spark, root).collect()}
    est = {r.request: r.unique_ips for r in plans.approx_unique_ips(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(within(est[k], exact[k]) for k in exact)


@pytest.mark.parametrize("sf", ROOTS)
def test_approx_daily_unique_ips(spark, sf):
    root = data_root(sf)
    exact = {r.day: (r.unique_ips, r.pv) for r in wplans.daily_unique_ips(spark, root).collect()}
    est = {r.day: (r.unique_ips, r.pv) for r in plans.approx_daily_unique_ips(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(within(est[d][0], exact[d][0]) and est[d][1] == exact[d][1] for d in exact)


@pytest.mark.parametrize("sf", ROOTS)
def test_approx_subscribers_and_words(spark, sf):
    root = data_root(sf)
    exact = {r.site_type: (r.subscribers, r.records) for r in rplans.site_type_traffic(spark, root).collect()}
    est = {r.site_type: (r.subscribers, r.records) for r in plans.approx_subscriber_count(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(within(est[s][0], exact[s][0]) and est[s][1] == exact[s][1] for s in exact)
    wc = tplans.word_count(spark, root)
    n_words, n_tokens = wc.count(), wc.agg(F.sum("n")).first()[0]
    row = plans.approx_distinct_words(spark, root).first()
    assert row.tokens == n_tokens and within(row.words, n_words)


def test_approx_distinct_large_groups(spark):
    df = spark.range(0, 50_000).select((F.col("id") % 3).alias("g"), F.col("id").cast("string").alias("v"))
    got = {r.g: r.d for r in approx.approx_distinct(df, ["g"], "v", "d").collect()}
    assert all(abs(got[g] - 50_000 / 3) <= 0.05 * 50_000 / 3 for g in range(3))


@pytest.mark.parametrize("sf", ROOTS)
def test_approx_value_quantiles(spark, sf):
    root = data_root(sf)
    ranked = sorted(r.value for r in rplans.numbers(spark, root).collect())
    n = len(ranked)
    got = {r.q: r.value for r in rplans.approx_value_quantiles(spark, root).collect()}
    assert got[0.0] == ranked[0] and got[1.0] == ranked[-1]
    import math

    for q in (0.25, 0.5, 0.75):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(ranked) if v == got[q]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("sf", ROOTS)
def test_approx_top_pages(spark, sf):
    root = data_root(sf)
    exact = {r.request: r.requests for r in wplans.bytes_per_page(spark, root).collect()}
    n = sum(exact.values())
    got = {r.request: r.pv for r in plans.approx_top_pages(spark, root).collect()}
    for req, c in exact.items():
        if c >= 0.01 * n:
            assert req in got
    for req, pv in got.items():
        assert exact[req] >= 0.005 * n and abs(pv - exact[req]) <= 0.001 * n


def test_heavy_hitters_among_more_values_than_are_tracked(spark):
    # Made-up skewed values: "hot" and "warm" are frequent, the rest rare.
    rows = [("hot",)] * 3000 + [("warm",)] * 400 + [(f"v{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "request string").repartition(7)
    got = {r.request: r.pv for r in approx.heavy_hitters(df, "request", support=0.03).collect()}
    assert got == {"hot": 3000, "warm": 400}
    assert approx.heavy_hitters(df.limit(0), "request").count() == 0


def test_segments_recover_separated_groups(spark):
    # Made-up subscribers in two well separated usage groups.
    light = [(f"l{i}", 10 + i % 5, 20, 1000 + i, 2000) for i in range(40)]
    heavy = [(f"h{i}", 100000 + i, 200000, 10**9 + i, 2 * 10**9) for i in range(40)]
    df = spark.createDataFrame(light + heavy, "msisdn string, up_packets long, down_packets long, up_bytes long, down_bytes long")
    seg = {r.msisdn: r.segment for r in analytics.subscriber_segments(df, k=2).collect()}
    assert len({seg[f"l{i}"] for i in range(40)}) == 1
    assert len({seg[f"h{i}"] for i in range(40)}) == 1
    assert seg["l0"] != seg["h0"]


def test_crawler_scores_rank_bots_first(spark):
    from millrace.sources.access_log import parse_access_log

    # Made-up access lines: one scripted crawler and two browsing visitors.
    lines = []
    for i in range(200):
        lines.append(f'10.9.9.9 - - [06/Apr/2026:10:{i % 60:02d}:00 +0000] "GET /p/{i} HTTP/1.1" 200 5 "-" "Examplebot/2.1 (+x)"')
    lines.append('10.9.9.9 - - [06/Apr/2026:10:00:01 +0000] "GET /robots.txt HTTP/1.1" 200 5 "-" "Examplebot/2.1 (+x)"')
    for who in ("10.1.1.1", "10.2.2.2"):
        for i in range(5):
            lines.append(f'{who} - - [06/Apr/2026:1{i}:00:00 +0000] "GET /about HTTP/1.1" 200 5 "http://a.example/" "Mozilla/5.0 (X11; Linux)"')
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "file string, offset bigint, line string")
    scores = {r.remote_addr: (r.score, r.is_crawler) for r in analytics.crawler_scores(parse_access_log(df)).collect()}
    assert scores["10.9.9.9"][1] and not scores["10.1.1.1"][1] and not scores["10.2.2.2"][1]
    assert scores["10.9.9.9"][0] > max(scores["10.1.1.1"][0], scores["10.2.2.2"][0])


def test_crawler_detection_runs_on_tables(spark):
    out = plans.crawler_detection(spark, data_root("sf0.01"))
    top = out.orderBy(F.col("requests").desc()).first()
    assert out.count() > 0 and top.requests > 0
