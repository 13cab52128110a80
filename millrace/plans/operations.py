"""Reports for those who run the web site: failures, load, traffic by all subtotals, deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.time import day_bucket
from millrace.operators.logetl import error_events
from millrace.operators.sessions import visits
from millrace.operators.timeline import busiest_moments, last_before
from millrace.operators import relational, weblog
from millrace.operators.weblog import timed_requests
from millrace.plans.logetl import daemon_lines
from millrace.plans.relational import usage_records
from millrace.plans.text import TF_IDF_SQL, tf_idf
from millrace.plans.weblog import ACCESS_LOG_PARSE_SQL, parsed_access_log


def failed_request_errors(spark: SparkSession, root: str) -> DataFrame:
    """The last daemon error before each failed web request, to find what broke it.

    Requests delivered twice count once. An error counts however old it is.
    """
    failed = parsed_access_log(spark, root).where("ts IS NOT NULL AND status >= 400").dropDuplicates(["file", "offset"])
    rows = failed.select(F.col("ts").alias("time"), "file", "offset", "request", "status")
    found = last_before(rows, error_events(daemon_lines(spark, root)), "time")
    return found.select(
        "row.file", "row.offset", F.col("row.time").cast("timestamp").alias("ts"), "row.request", "row.status",
        F.col("event.file").alias("error_file"), F.col("event.offset").alias("error_offset"),
        F.col("event.time").cast("timestamp").alias("error_time"), F.col("event.class").alias("error_class"),
    )


def concurrent_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits open in each hour, and the most open at once, to size the web servers."""
    rows = timed_requests(parsed_access_log(spark, root, keep=()))
    found = busiest_moments(visits(rows, "remote_addr", "ts", "request"), "start", "end")
    return found.select(
        "hour", F.col("total").alias("visits"), F.col("peak").alias("peak_visits"), F.col("peak_ts").cast("timestamp").alias("peak_ts")
    )


SUBTOTALS = ("day", "request", "status")


def traffic_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Requests, bytes and distinct addresses by day, page and status, with every subtotal.

    ``grouped_by`` names the columns that a row is grouped by. The log is read once and
    first added up per address. Subtotals over all pages start from sums without the page,
    so an address that asks for very many pages is few rows there.
    """
    rows = parsed_access_log(spark, root, keep=()).where("status IS NOT NULL").withColumn("day", day_bucket("ts"))
    each = rows.groupBy(*SUBTOTALS, "remote_addr").agg(F.count("*").alias("n"), F.sum("body_bytes_sent").alias("sent"))
    each = each.repartition("remote_addr", "request")  # serves both groupings below
    all_pages = each.groupBy("day", "status", "remote_addr").agg(F.sum("n").alias("n"), F.sum("sent").alias("sent"))
    all_pages = all_pages.withColumn("request", F.lit(None).cast("string"))
    parts = _subtotal_parts(each, ["request"]).unionByName(_subtotal_parts(all_pages, []))
    return parts.groupBy("grouped_by", *SUBTOTALS).agg(
        F.sum("n").alias("requests"), F.coalesce(F.sum("sent"), F.lit(0)).alias("bytes"), F.sum("ips").alias("unique_ips")
    )


def _subtotal_parts(each: DataFrame, page: list[str]) -> DataFrame:
    """Sums to add up by ``page`` with every subset of day and status: ``n, sent, grouped_by, day, request, status, ips``.

    ``each`` has one row per address and group of all these columns. An address counts where it
    first appears in a group, which one order of its rows tells for every subset. So rows with
    addresses aren't repeated for each subset, only their sums are.
    """
    in_order = Window.partitionBy("remote_addr", *page).orderBy("day", "status")
    on_day = Window.partitionBy("remote_addr", *page, "day").orderBy("status")
    earlier = F.collect_set("status").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    ways = [page, [*page, "day"], [*page, "status"], [*page, "day", "status"]]
    first = [F.row_number().over(in_order) == 1, F.row_number().over(on_day) == 1, ~F.array_contains(earlier, F.col("status")), F.lit(True)]
    marked = each.select("*", *[is_first.alias(f"first_{i}") for i, is_first in enumerate(first)])
    sums = marked.groupBy(*SUBTOTALS).agg(
        F.sum("n").alias("n"), F.sum("sent").alias("sent"), *[F.count_if(f"first_{i}").alias(f"ips_{i}") for i in range(len(ways))]
    )
    groups = [
        F.struct(
            F.lit(",".join(c for c in SUBTOTALS if c in way)).alias("grouped_by"),
            *[F.when(F.lit(c in way), F.col(c)).alias(c) for c in SUBTOTALS],
            F.col(f"ips_{i}").alias("ips"),
        )
        for i, way in enumerate(ways)
    ]
    return sums.select("n", "sent", F.inline(F.array(*groups)))


def pages_viewed_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of pages that the same visitors view, to suggest further reading."""
    return weblog.pages_viewed_together(parsed_access_log(spark, root, keep=()))


def site_search_results(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every search made on the site, and the searches that find nothing."""
    return weblog.search_results(weblog.site_searches(parsed_access_log(spark, root, keep=())), tf_idf(spark, root))


def allowance_used_up(spark: SparkSession, root: str) -> DataFrame:
    """The moment each subscriber's monthly allowance is used up, and the bytes beyond it."""
    return relational.allowance_used_up(usage_records(spark, root))


# ---------------------------------------------------------------------------
# DuckDB statements over the same tables.

_PARSED = f"WITH parsed AS ({ACCESS_LOG_PARSE_SQL})\n"
FAILED_REQUEST_ERRORS_SQL = _PARSED + (
    ", f AS (SELECT DISTINCT file, \"offset\", ts, request, status FROM parsed WHERE ts IS NOT NULL AND status >= 400), "
    "e AS (SELECT file AS error_file, \"offset\" AS error_offset, string_split(line, ' ') AS part, "
    "try_strptime(replace(substr(line, 1, 23), ',', '.'), '%Y-%m-%d %H:%M:%S.%g') AS error_time FROM daemon_log "
    "WHERE regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} ')), "
    "l AS (SELECT error_time, max({'f': error_file, 'o': error_offset, 'c': part[4]}) AS e FROM e "
    "WHERE error_time IS NOT NULL AND part[3] IN ('ERROR', 'FATAL') GROUP BY 1) "
    "SELECT file, \"offset\", ts, request, status, e.f AS error_file, e.o AS error_offset, error_time, e.c AS error_class "
    "FROM f ASOF LEFT JOIN l ON f.ts >= l.error_time"
)
CONCURRENT_VISITS_SQL = _PARSED + (
    ", v AS (SELECT remote_addr, ts, lag(ts) OVER (PARTITION BY remote_addr ORDER BY ts) AS prev FROM parsed WHERE valid AND ts IS NOT NULL), "
    "s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('second', prev, ts) > 1800 THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY remote_addr ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM v), "
    "i AS (SELECT row_number() OVER () AS id, min(ts) AS a, max(ts) AS b FROM s GROUP BY remote_addr, session), "
    "o AS (SELECT id, unnest(range(epoch(a)::BIGINT, epoch(b)::BIGINT + 1)) AS second FROM i), "
    "c AS (SELECT second, count(*) AS n FROM o GROUP BY 1), "
    "h AS (SELECT second // 3600 AS h, count(DISTINCT id) AS visits FROM o GROUP BY 1), "
    "p AS (SELECT second // 3600 AS h, max(n) AS peak_visits, arg_max(second, (n, -second)) AS top FROM c GROUP BY 1) "
    "SELECT strftime(make_timestamp(h * 3600000000), '%Y%m%d%H') AS hour, visits, peak_visits, make_timestamp(top * 1000000) AS peak_ts "
    "FROM h JOIN p USING (h)"
)
TRAFFIC_SUBTOTALS_SQL = _PARSED + (
    ", r AS (SELECT strftime(ts, '%Y%m%d') AS day, request, status, body_bytes_sent, remote_addr FROM parsed WHERE status IS NOT NULL) "
    "SELECT concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(request) = 0 THEN 'request' END, "
    "CASE WHEN grouping(status) = 0 THEN 'status' END) AS grouped_by, day, request, status, count(*) AS requests, "
    "CAST(coalesce(sum(body_bytes_sent), 0) AS BIGINT) AS bytes, count(DISTINCT remote_addr) AS unique_ips "
    "FROM r GROUP BY CUBE (day, request, status)"
)
STREAM_VISITS_SQL = _PARSED + (
    ", v AS (SELECT DISTINCT file, \"offset\", remote_addr, ts, request FROM parsed WHERE valid AND ts IS NOT NULL), "
    "p AS (SELECT *, lag(ts) OVER (PARTITION BY remote_addr ORDER BY ts) AS prev FROM v), "
    "s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('second', prev, ts) > 1800 THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY remote_addr ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM p) "
    "SELECT remote_addr, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS requests, count(DISTINCT request) AS pages, "
    "date_diff('second', max(ts), (SELECT max(ts) FROM v)) > 1800 AS closed FROM s GROUP BY remote_addr, session"
)
PAGES_VIEWED_TOGETHER_SQL = _PARSED + (
    ", v AS (SELECT DISTINCT remote_addr, request FROM parsed WHERE valid), n AS (SELECT count(DISTINCT remote_addr) AS v FROM v), "
    "p AS (SELECT request, count(*) AS n FROM v GROUP BY 1), "
    "b AS (SELECT a.request AS page_a, b.request AS page_b, count(*) AS visitors FROM v a JOIN v b USING (remote_addr) "
    "WHERE a.request < b.request GROUP BY 1, 2) "
    "SELECT page_a, page_b, visitors, visitors::DOUBLE * n.v / (a.n::DOUBLE * c.n) AS lift FROM b "
    "JOIN p a ON a.request = page_a JOIN p c ON c.request = page_b CROSS JOIN n WHERE visitors * 100 >= n.v"
)
SITE_SEARCH_RESULTS_SQL = _PARSED + (
    f", weights AS ({TF_IDF_SQL}), q AS (SELECT substr(request, 11) AS query, count(*) AS searches FROM parsed "
    "WHERE valid AND starts_with(request, '/search?q=') GROUP BY 1), "
    "w AS (SELECT DISTINCT query, unnest(string_split(query, '+')) AS word FROM q), "
    "s AS (SELECT query, doc, sum(tf_idf) AS score FROM w JOIN weights USING (word) WHERE word <> '' GROUP BY 1, 2), "
    "r AS (SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, doc) AS INTEGER) AS rank, doc, score FROM s) "
    "SELECT query, searches, rank, doc, score FROM q LEFT JOIN (SELECT * FROM r WHERE rank <= 10) USING (query)"
)
ALLOWANCE_USED_UP_SQL = (
    "WITH f AS (SELECT file, \"offset\", string_split(rtrim(line, chr(9)), chr(9)) AS f FROM traffic_records), "
    "r AS (SELECT file, \"offset\", f[2] AS msisdn, TRY_CAST(f[1] AS BIGINT) AS ms, TRY_CAST(f[9] AS BIGINT) + TRY_CAST(f[10] AS BIGINT) AS sent "
    "FROM f WHERE len(f) >= 10 AND list_bool_and(list_transform(f[7:10], lambda x: regexp_full_match(x, '-?[0-9]+'))) "
    "AND regexp_full_match(f[1], '-?[0-9]+')), "
    "m AS (SELECT *, strftime(make_timestamp(ms * 1000), '%Y-%m') AS month FROM r WHERE ms IS NOT NULL AND sent IS NOT NULL), "
    "t AS (SELECT *, sum(sent) OVER (PARTITION BY msisdn, month ORDER BY ms, file, \"offset\") AS running, "
    "sum(sent) OVER (PARTITION BY msisdn, month) AS whole FROM m) "
    "SELECT msisdn, month, make_timestamp(ms * 1000) AS used_up_at, file, \"offset\", CAST(whole - 10000000 AS BIGINT) AS extra_bytes "
    "FROM t WHERE running >= 10000000 QUALIFY row_number() OVER (PARTITION BY msisdn, month ORDER BY ms, file, \"offset\") = 1"
)
