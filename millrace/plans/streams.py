"""Streaming reports run as one incremental pass over the files present.

Each function starts the streaming job on the data folder (reading only the
named table's files), lets it process everything available, and returns the
job's output table. Running the job again on the same state adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.common import saved_meanwhile
from millrace.session import work_dir
from millrace.sources.lines import read_line_table, table_path
from millrace.sources.sinks import merge_new_rows
from millrace.sources.access_log import ACCESS_COLUMNS, access_log_rows
from millrace.streaming import jobs
from millrace.plans import weblog as _weblog


def _run(spark: SparkSession, name: str, start, root: str, table: str) -> str:
    out = work_dir(spark, name)
    started = start(spark, root, out, f"{out}/_checkpoint", glob=f"{table}.parquet")
    for query in started if isinstance(started, tuple) else (started,):
        query.awaitTermination()
    return out


def stream_hourly_views(spark: SparkSession, root: str) -> DataFrame:
    """Hourly request counts kept by a streaming job over arriving log files."""
    return jobs.hourly_views_result(spark, _run(spark, "stream_hourly_views", jobs.start_hourly_views, root, "access_log"))


def stream_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Tracked-page views kept by a streaming job over arriving log files."""
    return jobs.page_views_result(spark, _run(spark, "stream_page_views", jobs.start_page_views, root, "access_log"))


def stream_daily_unique_ips(spark: SparkSession, root: str) -> DataFrame:
    """Exact daily visitors kept by a streaming job over arriving log files."""
    return jobs.daily_unique_ips_result(spark, _run(spark, "stream_daily_unique_ips", jobs.start_daily_unique_ips, root, "access_log"))


def stream_access_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parsed log table merged by (file, offset) by a streaming job."""
    return jobs.ingest_result(spark, _run(spark, "stream_access_log_ingest", jobs.start_access_log_ingest, root, "access_log"))


def stream_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits per client address kept by a streaming job over arriving log files."""
    return jobs.visits_result(spark, _run(spark, "stream_visits", jobs.start_visits, root, "access_log"))


def stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Token counts kept by a streaming job over arriving token files."""
    return jobs.word_count_result(spark, _run(spark, "stream_word_count", jobs.start_word_count, root, "token_files"))


def stream_warn_export(spark: SparkSession, root: str) -> DataFrame:
    """WARN rows exported once each by a streaming job over arriving daemon logs."""
    return jobs.warn_export_result(spark, _run(spark, "stream_warn_export", jobs.start_warn_export, root, "daemon_log"))


def stream_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-subscriber totals kept by a streaming job over arriving usage files."""
    return jobs.traffic_totals_result(spark, _run(spark, "stream_traffic_totals", jobs.start_traffic_totals, root, "traffic_records"))


def access_log_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Merge the parsed access log into a fresh keyed table and read it back."""
    target = work_dir(spark, "access_log_incremental_load")
    run_incremental_load(spark, read_line_table(spark, table_path(root, "access_log")), target)
    return spark.read.parquet(target).select("file", "offset", *ACCESS_COLUMNS)


def run_incremental_load(spark: SparkSession, lines: DataFrame, target: str, buckets: int = 64) -> int:
    """Upsert parsed lines into ``target`` by (file, offset); returns rows added.

    Re-loading the same files, loading them in any split, or resuming after a
    stop leaves the same table.
    """
    with saved_meanwhile(access_log_rows(lines)) as rows:
        return merge_new_rows(rows, target, ["file", "offset"], "file", buckets)


ACCESS_LOG_INCREMENTAL_LOAD_SQL = "SELECT DISTINCT * FROM (" + _weblog.ACCESS_LOG_PARSE_ORACLE_SQL + ")"
