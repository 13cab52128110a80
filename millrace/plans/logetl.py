"""Log ETL reports: daemon logs into a warehouse table, WARN rows out to a
relational database, the user table reload, and event rebuilding."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import logetl as ops
from millrace.sources.daemon_log import parse_daemon_log
from millrace.sources.lines import read_line_table, read_lines, table_path
from millrace.sources.records import parse_userinfo
from millrace.sources.sinks import export_jdbc

log = logging.getLogger(__name__)

LOG_TABLE = "loginfo"
USER_TABLE = "userinfo"
USER_DDL = "key INT, value STRING"


def daemon_lines(spark: SparkSession, root: str) -> DataFrame:
    """The daemon log line table of a data folder."""
    return read_line_table(spark, table_path(root, "daemon_log"))


def daemon_log_load(spark: SparkSession, root: str, table: str = LOG_TABLE) -> DataFrame:
    """Parse the daemon log into the warehouse ``table`` (created if absent, contents replaced)."""
    parsed = parse_daemon_log(daemon_lines(spark, root))
    return ops.load_table_overwrite(parsed, table)


def loginfo_first_column(spark: SparkSession, root: str, table: str = LOG_TABLE) -> DataFrame:
    """Load the log table, then read its first column back from the catalog."""
    daemon_log_load(spark, root, table)
    return ops.scan_table(spark, table, ["rdate"])


def warn_log_export(spark: SparkSession, root: str, table: str = LOG_TABLE) -> DataFrame:
    """The WARN rows of the log table in the export shape."""
    return ops.logs_at_level(daemon_log_load(spark, root, table), "WARN")


def warn_counts_by_class(spark: SparkSession, root: str) -> DataFrame:
    """WARN events per logging class."""
    return ops.counts_by_class(ops.logs_at_level(parse_daemon_log(daemon_lines(spark, root)), "WARN"))


def log_level_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per hour and level over rows with a real time."""
    return ops.level_hourly_counts(parse_daemon_log(daemon_lines(spark, root)))


def daemon_log_records(spark: SparkSession, root: str) -> DataFrame:
    """Multi-line events: each event line with its continuation lines."""
    return ops.event_records(daemon_lines(spark, root))


def exception_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per exception type and level, read from their traces."""
    return ops.exception_counts(daemon_lines(spark, root))


def error_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which one class logged more than five ERROR or FATAL events."""
    return ops.error_bursts(parse_daemon_log(daemon_lines(spark, root)))


def userinfo_reload_count(spark: SparkSession, root: str, table: str = USER_TABLE) -> DataFrame:
    """Drop, re-create and load the user table, then return its rows."""
    rows = parse_userinfo(read_line_table(spark, table_path(root, "userinfo_lines")))
    loaded, n = ops.reload_table(rows, table, USER_DDL)
    log.info("%s: %d rows", table, n)
    return loaded


def warehouse_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Load the log and user tables, then count what each holds: ``name, n``."""
    daemon_log_load(spark, root)
    userinfo_reload_count(spark, root)
    log_rows, user_rows = (
        ops.count_rows(ops.scan_table(spark, table)).select(F.lit(table).alias("name"), "n") for table in (LOG_TABLE, USER_TABLE)
    )
    return log_rows.union(user_rows)


def log_message_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Log events grouped by their message with the numbers masked."""
    return ops.message_patterns(daemon_lines(spark, root))


# ---------------------------------------------------------------------------
# Batch jobs.


def run_log_load(spark: SparkSession, input_path: str, table: str = LOG_TABLE, path: str | None = None, fmt: str = "text") -> DataFrame:
    """Load daemon log files into the log table, replacing its contents."""
    return ops.load_table_overwrite(parse_daemon_log(read_lines(spark, input_path, fmt)), table, path)


def run_warn_export(
    spark: SparkSession,
    url: str,
    target: str,
    table: str = LOG_TABLE,
    properties: dict | None = None,
    batch_size: int = 1000,
) -> int:
    """Append the WARN rows of the log table to a relational table over JDBC.

    Values are bound as parameters and sent in batches from every task; the
    target's id column is left to the database. Returns the rows exported.
    """
    rows = ops.logs_at_level(spark.table(table), "WARN").cache()
    try:
        export_jdbc(rows, url, target, properties, batch_size)
        return rows.count()
    finally:
        rows.unpersist()


def run_user_reload(spark: SparkSession, input_path: str, table: str = USER_TABLE, path: str | None = None, fmt: str = "text") -> int:
    """Drop, re-create and load the user table from its file; return the row count."""
    rows = parse_userinfo(read_lines(spark, input_path, fmt))
    return ops.reload_table(rows, table, USER_DDL, path)[1]


# ---------------------------------------------------------------------------
# DuckDB statements over the same tables.

_LOG = "WITH lg AS (SELECT file, \"offset\", line, string_split(line, ' ') AS f FROM daemon_log)\n"
DAEMON_LOG_LOAD_SQL = _LOG + (
    "SELECT f[1] AS rdate, CASE WHEN len(f) >= 2 THEN string_split(f[2], ',') END AS time, f[3] AS type, f[4] AS relateclass, "
    "f[5] AS information1, f[6] AS information2, f[7] AS information3 FROM lg"
)
LOGINFO_FIRST_COLUMN_SQL = _LOG + "SELECT f[1] AS rdate FROM lg"
_WARN = (
    ", w AS (SELECT f[1] AS rdate, string_split(f[2], ',')[1] AS time, f[3] AS type, f[4] AS relateclass, "
    "concat_ws('', f[5], f[6], f[7]) AS information FROM lg WHERE f[3] = 'WARN' AND f[1] IS NOT NULL)\n"
)
WARN_LOG_EXPORT_SQL = _LOG + _WARN + "SELECT rdate, time, type, relateclass, information FROM w"
WARN_COUNTS_BY_CLASS_SQL = _LOG + _WARN + "SELECT relateclass, count(*) AS n FROM w GROUP BY relateclass"
LOG_LEVEL_HOURLY_COUNTS_SQL = _LOG + (
    ", t AS (SELECT f[1] || ' ' || string_split(f[2], ',')[1] AS stamp, f[3] AS type FROM lg WHERE len(f) >= 2) "
    "SELECT strftime(try_strptime(stamp, '%Y-%m-%d %H:%M:%S'), '%Y%m%d%H') AS hour, type, count(*) AS n FROM t "
    "WHERE regexp_full_match(stamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(stamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1, 2"
)
_EVENTS = (
    "WITH s AS (SELECT file, \"offset\", line, regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} ') "
    "AND try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL AS is_start FROM daemon_log), "
    "o AS (SELECT *, max(CASE WHEN is_start THEN \"offset\" END) OVER (PARTITION BY file ORDER BY \"offset\" "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner FROM s), "
    "ev AS (SELECT file, owner AS \"offset\", max(CASE WHEN \"offset\" = owner THEN line END) AS head, "
    "CAST(count(*) FILTER (WHERE \"offset\" <> owner) AS INTEGER) AS extra_lines, "
    "coalesce(string_agg(line, chr(10) ORDER BY \"offset\") FILTER (WHERE \"offset\" <> owner), '') AS trace, "
    "arg_min(line, \"offset\") FILTER (WHERE \"offset\" <> owner) AS first_extra FROM o WHERE owner IS NOT NULL GROUP BY file, owner)\n"
)
DAEMON_LOG_RECORDS_SQL = _EVENTS + "SELECT file, \"offset\", head, extra_lines, trace FROM ev"
EXCEPTION_COUNTS_SQL = _EVENTS + (
    "SELECT split_part(first_extra, ':', 1) AS exception, string_split(head, ' ')[3] AS level, count(*) AS n "
    "FROM ev WHERE extra_lines >= 1 GROUP BY 1, 2"
)
USERINFO_RELOAD_COUNT_SQL = (
    "SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS key, f[2] AS value "
    "FROM (SELECT string_split(line, chr(9)) AS f FROM userinfo_lines)"
)
ERROR_BURSTS_SQL = _LOG + (
    ", t AS (SELECT f[1] || ' ' || string_split(f[2], ',')[1] AS stamp, f[4] AS relateclass FROM lg "
    "WHERE len(f) >= 2 AND f[3] IN ('ERROR', 'FATAL')) "
    "SELECT strftime(try_strptime(stamp, '%Y-%m-%d %H:%M:%S'), '%Y%m%d%H') AS hour, relateclass, count(*) AS n FROM t "
    "WHERE regexp_full_match(stamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(stamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 5"
)
WAREHOUSE_ROW_COUNTS_SQL = (
    "SELECT 'loginfo' AS name, count(*) AS n FROM daemon_log UNION ALL SELECT 'userinfo', count(*) FROM userinfo_lines"
)
LOG_MESSAGE_PATTERNS_SQL = _EVENTS + (
    ", f AS (SELECT head, string_split(head, ' ') AS f FROM ev) "
    "SELECT f[3] AS type, f[4] AS relateclass, "
    "regexp_replace(coalesce(array_to_string(f[5:], ' '), ''), '[0-9]+', '#', 'g') AS pattern, count(*) AS n, "
    "min(substr(head, 1, 23)) AS first_seen, max(substr(head, 1, 23)) AS last_seen FROM f GROUP BY 1, 2, 3"
)
