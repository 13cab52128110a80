"""Web access-log reports: the core traffic KPIs and related views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.weblog import TRACKED_PAGES
from millrace.operators import weblog as ops
from millrace.operators.text import delivery_check
from millrace.sources.access_log import access_log_rows, parse_access_log
from millrace.sources.lines import read_line_table, table_path
from millrace.sources.sinks import write_delimited

ACCESS_TABLE = "access_log"


def parsed_access_log(spark: SparkSession, root: str, keep=("file", "offset")) -> DataFrame:
    """The access log of ``root`` parsed into typed fields."""
    lines = read_line_table(spark, table_path(root, ACCESS_TABLE))
    return parse_access_log(lines, keep=keep)


def access_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every access-log row with its parsed fields and validity flag."""
    return access_log_rows(read_line_table(spark, table_path(root, ACCESS_TABLE)))


def page_views(spark: SparkSession, root: str) -> DataFrame:
    """Views per tracked page over valid requests: ``request, pv``."""
    return ops.page_views(parsed_access_log(spark, root, keep=()))


def unique_ips(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct client addresses per tracked page: ``request, unique_ips``."""
    return ops.unique_ips(parsed_access_log(spark, root, keep=()))


def hourly_views(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests per wall-clock hour ``yyyyMMddHH``: ``hour, pv``."""
    return ops.hourly_views(parsed_access_log(spark, root, keep=()))


def browser_views(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests per two-token user-agent prefix: ``http_user_agent, pv``."""
    return ops.browser_views(parsed_access_log(spark, root, keep=()))


def referrer_views(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests per referring domain: ``domain, pv``."""
    return ops.referrer_views(parsed_access_log(spark, root, keep=()))


def weblog_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    """All five KPIs from one scan of the log: ``kpi, name, value``."""
    return ops.kpi_report(parsed_access_log(spark, root, keep=()))


def access_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected log lines with the reason (short, bad_status, http_error)."""
    return ops.quarantine(parsed_access_log(spark, root, keep=("file", "offset", "line")))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per numeric status, valid or not: ``status, n``."""
    return ops.status_counts(parsed_access_log(spark, root, keep=()))


def error_pages(spark: SparkSession, root: str) -> DataFrame:
    """Failed requests (status 400 or more) per path and status."""
    return ops.error_pages(parsed_access_log(spark, root, keep=()))


def page_hourly_views(spark: SparkSession, root: str) -> DataFrame:
    """Views per tracked page and hour."""
    return ops.page_hourly_views(parsed_access_log(spark, root, keep=()))


def page_hourly_unique_ips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct client addresses per tracked page and hour."""
    return ops.page_hourly_unique_ips(parsed_access_log(spark, root, keep=()))


def hourly_unique_ips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct client addresses per hour over all pages."""
    return ops.hourly_unique_ips(parsed_access_log(spark, root, keep=()))


def daily_unique_ips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct client addresses and requests per day."""
    return ops.daily_unique_ips(parsed_access_log(spark, root, keep=()))


def top_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ten most requested paths among valid requests."""
    return ops.top_pages(parsed_access_log(spark, root, keep=()))


def top_client_addresses(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest client addresses with their distinct pages."""
    return ops.top_client_addresses(parsed_access_log(spark, root, keep=()))


def bytes_per_page(spark: SparkSession, root: str) -> DataFrame:
    """Requests and bytes sent per path among valid requests."""
    return ops.bytes_per_page(parsed_access_log(spark, root, keep=()))


def referrer_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Views of each tracked page per referring domain."""
    return ops.referrer_page_views(parsed_access_log(spark, root, keep=()))


def browser_hourly_views(spark: SparkSession, root: str) -> DataFrame:
    """Requests per hour and user-agent prefix."""
    return ops.browser_hourly_views(parsed_access_log(spark, root, keep=()))


def page_referrer_paths(spark: SparkSession, root: str) -> DataFrame:
    """How visits begin: referring domain, landing page and next page, ranked per day."""
    return ops.page_referrer_paths(parsed_access_log(spark, root))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Visitors first seen on a day who come back on each later day."""
    return ops.visitor_retention(parsed_access_log(spark, root, keep=()))


def access_log_delivery_check(spark: SparkSession, root: str) -> DataFrame:
    """Lost parts, repeated lines and second names of every delivered log file."""
    return delivery_check(read_line_table(spark, table_path(root, ACCESS_TABLE)))


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits per client address, split at more than 30 idle minutes."""
    return ops.visitor_sessions(parsed_access_log(spark, root, keep=()))


# ---------------------------------------------------------------------------
# Batch jobs that write outputs.

KPI_KEYS = {
    "page_views": ("request", "pv"),
    "unique_ips": ("request", "unique_ips"),
    "hourly_views": ("hour", "pv"),
    "browser_views": ("http_user_agent", "pv"),
    "referrer_views": ("domain", "pv"),
}


def run_kpi(spark: SparkSession, log_path: str, output: str, kpi: str, fmt: str = "parquet") -> None:
    """Read an access-log folder, compute one KPI and write ``key<TAB>count`` text.

    ``fmt`` is ``'parquet'`` for a line table or ``'text'`` for raw log files.
    """
    from millrace.sources.lines import read_lines

    parsed = parse_access_log(read_lines(spark, log_path, fmt), keep=())
    result = getattr(ops, kpi)(parsed)
    write_delimited(result, output, columns=KPI_KEYS[kpi])


def run_kpi_report(spark: SparkSession, log_path: str, output_root: str, fmt: str = "parquet") -> DataFrame:
    """Compute all five KPIs from one read of the log and write one folder per KPI.

    The combined result is computed once and written to ``<output_root>/_report``;
    the five ``key<TAB>count`` folders are then cut from that small table, so
    the log is scanned a single time.
    """
    from millrace.sources.lines import read_lines

    parsed = parse_access_log(read_lines(spark, log_path, fmt), keep=())
    report_path = f"{output_root.rstrip('/')}/_report"
    ops.kpi_report(parsed).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    for kpi in ops.KPI_NAMES:
        rows = report.where(F.col("kpi") == kpi).select("name", "value")
        write_delimited(rows, f"{output_root.rstrip('/')}/{kpi}")
    return report


def run_quarantine(spark: SparkSession, log_path: str, output: str, fmt: str = "parquet") -> None:
    """Write rejected log lines with their reason as Parquet for inspection."""
    from millrace.sources.lines import read_lines

    parsed = parse_access_log(read_lines(spark, log_path, fmt), keep=("file", "offset", "line"))
    ops.quarantine(parsed).write.mode("overwrite").parquet(output)


# ---------------------------------------------------------------------------
# DuckDB statements over the same tables, stating the expected rows.

ACCESS_LOG_PARSE_SQL = r"""
WITH t AS (
  SELECT file, "offset", line,
    CASE WHEN length(line) > 0 AND length(rtrim(line, ' ')) = 0 THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END AS tok
  FROM access_log
), q AS (
  SELECT file, "offset", line, len(tok) >= 12 AS ok,
    CASE WHEN len(tok) >= 12 THEN tok[1] END AS remote_addr,
    CASE WHEN len(tok) >= 12 THEN tok[2] END AS remote_user,
    CASE WHEN len(tok) >= 12 AND length(tok[4]) > 0 THEN substr(tok[4], 2) END AS time_local,
    CASE WHEN len(tok) >= 12 THEN tok[7] END AS request,
    CASE WHEN len(tok) >= 12 AND regexp_full_match(tok[9], '-?[0-9]+') THEN TRY_CAST(tok[9] AS INTEGER) END AS status,
    CASE WHEN len(tok) >= 12 AND regexp_full_match(tok[10], '-?[0-9]+') THEN TRY_CAST(tok[10] AS BIGINT) END AS body_bytes_sent,
    CASE WHEN len(tok) >= 12 THEN tok[11] END AS http_referer,
    CASE WHEN len(tok) >= 13 THEN tok[12] || ' ' || tok[13] WHEN len(tok) = 12 THEN tok[12] END AS http_user_agent
  FROM t
)
SELECT file, "offset", line, remote_addr, remote_user, time_local,
  CASE WHEN regexp_full_match(time_local, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(time_local, '%d/%b/%Y:%H:%M:%S') END AS ts,
  request, status, body_bytes_sent, http_referer, http_user_agent,
  ok AND status IS NOT NULL AND status < 400 AS valid, ok
FROM q
"""

_PAGES = ", ".join(f"'{p}'" for p in TRACKED_PAGES)
_WITH = f"WITH parsed AS ({ACCESS_LOG_PARSE_SQL})\n"
_DOMAIN = (
    "CASE WHEN length(http_referer) < 8 THEN http_referer ELSE "
    "CASE WHEN instr(replace(replace(replace(http_referer, '\"', ''), 'http://', ''), 'https://', ''), '/') > 1 "
    "THEN split_part(replace(replace(replace(http_referer, '\"', ''), 'http://', ''), 'https://', ''), '/', 1) "
    "ELSE replace(replace(replace(http_referer, '\"', ''), 'http://', ''), 'https://', '') END END"
)

ACCESS_LOG_PARSE_ORACLE_SQL = _WITH + (
    "SELECT file, \"offset\", remote_addr, remote_user, time_local, ts, request, status, "
    "body_bytes_sent, http_referer, http_user_agent, valid FROM parsed"
)
PAGE_VIEWS_SQL = _WITH + f"SELECT request, count(*) AS pv FROM parsed WHERE valid AND request IN ({_PAGES}) GROUP BY request"
UNIQUE_IPS_SQL = _WITH + (
    f"SELECT request, count(DISTINCT remote_addr) AS unique_ips FROM parsed WHERE valid AND request IN ({_PAGES}) GROUP BY request"
)
HOURLY_VIEWS_SQL = _WITH + (
    "SELECT strftime(ts, '%Y%m%d%H') AS hour, count(*) AS pv FROM parsed WHERE valid AND ts IS NOT NULL GROUP BY 1"
)
BROWSER_VIEWS_SQL = _WITH + "SELECT http_user_agent, count(*) AS pv FROM parsed WHERE valid GROUP BY 1"
REFERRER_VIEWS_SQL = _WITH + f"SELECT {_DOMAIN} AS domain, count(*) AS pv FROM parsed WHERE valid GROUP BY 1"
WEBLOG_KPI_REPORT_SQL = _WITH + (
    f"SELECT 'page_views' AS kpi, request AS name, count(*) AS value FROM parsed WHERE valid AND request IN ({_PAGES}) GROUP BY 2 "
    f"UNION ALL SELECT 'unique_ips', request, count(DISTINCT remote_addr) FROM parsed WHERE valid AND request IN ({_PAGES}) GROUP BY 2 "
    "UNION ALL SELECT 'hourly_views', strftime(ts, '%Y%m%d%H'), count(*) FROM parsed WHERE valid AND ts IS NOT NULL GROUP BY 2 "
    "UNION ALL SELECT 'browser_views', http_user_agent, count(*) FROM parsed WHERE valid GROUP BY 2 "
    f"UNION ALL SELECT 'referrer_views', {_DOMAIN}, count(*) FROM parsed WHERE valid GROUP BY 2"
)
ACCESS_LOG_QUARANTINE_SQL = _WITH + (
    "SELECT file, \"offset\", line, CASE WHEN NOT ok THEN 'short' WHEN status IS NULL THEN 'bad_status' "
    "ELSE 'http_error' END AS reason FROM parsed WHERE NOT valid"
)
STATUS_COUNTS_SQL = _WITH + "SELECT status, count(*) AS n FROM parsed WHERE status IS NOT NULL GROUP BY 1"
ERROR_PAGES_SQL = _WITH + "SELECT request, status, count(*) AS n FROM parsed WHERE status >= 400 GROUP BY 1, 2"
PAGE_HOURLY_VIEWS_SQL = _WITH + (
    f"SELECT request, strftime(ts, '%Y%m%d%H') AS hour, count(*) AS pv FROM parsed "
    f"WHERE valid AND ts IS NOT NULL AND request IN ({_PAGES}) GROUP BY 1, 2"
)
PAGE_HOURLY_UNIQUE_IPS_SQL = _WITH + (
    f"SELECT request, strftime(ts, '%Y%m%d%H') AS hour, count(DISTINCT remote_addr) AS unique_ips FROM parsed "
    f"WHERE valid AND ts IS NOT NULL AND request IN ({_PAGES}) GROUP BY 1, 2"
)
HOURLY_UNIQUE_IPS_SQL = _WITH + (
    "SELECT strftime(ts, '%Y%m%d%H') AS hour, count(DISTINCT remote_addr) AS unique_ips FROM parsed "
    "WHERE valid AND ts IS NOT NULL GROUP BY 1"
)
DAILY_UNIQUE_IPS_SQL = _WITH + (
    "SELECT strftime(ts, '%Y%m%d') AS day, count(DISTINCT remote_addr) AS unique_ips, count(*) AS pv FROM parsed "
    "WHERE valid AND ts IS NOT NULL GROUP BY 1"
)
TOP_PAGES_SQL = _WITH + (
    "SELECT CAST(row_number() OVER (ORDER BY pv DESC, request) AS INTEGER) AS rank, request, pv FROM "
    "(SELECT request, count(*) AS pv FROM parsed WHERE valid GROUP BY 1) ORDER BY rank LIMIT 10"
)
TOP_CLIENT_ADDRESSES_SQL = _WITH + (
    "SELECT CAST(row_number() OVER (ORDER BY requests DESC, remote_addr) AS INTEGER) AS rank, remote_addr, requests, pages FROM "
    "(SELECT remote_addr, count(*) AS requests, count(DISTINCT request) AS pages FROM parsed WHERE valid GROUP BY 1) "
    "ORDER BY rank LIMIT 10"
)
BYTES_PER_PAGE_SQL = _WITH + (
    "SELECT request, count(*) AS requests, CAST(coalesce(sum(body_bytes_sent), 0) AS BIGINT) AS bytes FROM parsed WHERE valid GROUP BY 1"
)
REFERRER_PAGE_VIEWS_SQL = _WITH + (
    f"SELECT {_DOMAIN} AS domain, request, count(*) AS pv FROM parsed WHERE valid AND request IN ({_PAGES}) GROUP BY 1, 2"
)
BROWSER_HOURLY_VIEWS_SQL = _WITH + (
    "SELECT strftime(ts, '%Y%m%d%H') AS hour, http_user_agent, count(*) AS pv FROM parsed "
    "WHERE valid AND ts IS NOT NULL GROUP BY 1, 2"
)
VISITOR_SESSIONS_SQL = _WITH + (
    ", v AS (SELECT remote_addr, ts, request, lag(ts) OVER (PARTITION BY remote_addr ORDER BY ts) AS prev FROM parsed "
    "WHERE valid AND ts IS NOT NULL), "
    "s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('second', prev, ts) > 1800 THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY remote_addr ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM v) "
    "SELECT remote_addr, CAST(session AS BIGINT) AS session, min(ts) AS start, max(ts) AS \"end\", count(*) AS requests, "
    "count(DISTINCT request) AS pages, date_diff('second', min(ts), max(ts)) AS duration_seconds FROM s GROUP BY 1, 2"
)
PAGE_REFERRER_PATHS_SQL = _WITH + (
    f", v AS (SELECT DISTINCT file, \"offset\", remote_addr, ts, request, {_DOMAIN} AS domain FROM parsed WHERE valid AND ts IS NOT NULL), "
    "s AS (SELECT *, lag(ts) OVER w AS prev, lead(ts) OVER w AS next, lead(request) OVER w AS next_page FROM v "
    "WINDOW w AS (PARTITION BY remote_addr ORDER BY ts, file, \"offset\")), "
    "p AS (SELECT strftime(ts, '%Y%m%d') AS day, domain, request AS landing_page, next_page, count(*) AS visits FROM s "
    "WHERE (prev IS NULL OR date_diff('second', prev, ts) > 1800) AND date_diff('second', ts, next) <= 1800 GROUP BY ALL) "
    "SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY visits DESC) AS INTEGER) AS rank FROM p"
)
VISITOR_RETENTION_SQL = _WITH + (
    ", d AS (SELECT DISTINCT remote_addr, CAST(ts AS DATE) AS day FROM parsed WHERE valid AND ts IS NOT NULL), "
    "f AS (SELECT remote_addr, min(day) AS first FROM d GROUP BY 1) "
    "SELECT strftime(first, '%Y%m%d') AS first_day, CAST(day - first AS INTEGER) AS days_later, count(*) AS visitors "
    "FROM d JOIN f USING (remote_addr) GROUP BY 1, 2"
)
ACCESS_LOG_DELIVERY_CHECK_SQL = (
    "WITH c AS (SELECT file, \"offset\", any_value(line) AS line, count(*) AS n FROM access_log GROUP BY 1, 2), "
    "e AS (SELECT *, \"offset\" + octet_length(encode(line)) + 1 AS stop FROM c), "
    "g AS (SELECT *, greatest(0, \"offset\" - coalesce(max(stop) OVER (PARTITION BY file ORDER BY \"offset\" "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS gap FROM e), "
    "s AS (SELECT file, count(*) AS lines, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(sum(gap) AS BIGINT) AS missing_bytes, "
    "list(line ORDER BY \"offset\") AS content FROM g GROUP BY file) "
    "SELECT file, lines, repeated_rows, missing_bytes, min(file) OVER (PARTITION BY content) AS first_file FROM s"
)
