"""Streaming jobs: each ``start_*`` returns a running ``StreamingQuery``.

With ``available_now=True`` the query processes every file present and
stops (a scheduled incremental run); otherwise it keeps polling the folder
every ``interval``. A batch takes a bounded number of files. ``out`` holds the job's tables; ``checkpoint`` holds
its progress and state and must stay with it across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators import logetl, relational, text, weblog
from millrace.operators.common import saved_meanwhile
from millrace.sources.access_log import ACCESS_COLUMNS, parse_access_log, table_rows
from millrace.sources.daemon_log import parse_daemon_log
from millrace.sources.records import parse_traffic
from millrace.sources.sinks import export_jdbc, merge_new_rows
from millrace.streaming.sinks import BatchTable, SumTable, VisitTable
from millrace.streaming.sources import line_stream

HOURLY = ("hour", "hour string, pv bigint")
PAGES = ("request", "request string, pv bigint")
DAY_ADDR = (("day", "remote_addr"), "day string, remote_addr string, n bigint")
WORDS = ("word", "word string, n bigint")
TOTALS = ("msisdn", "msisdn string, up_packets bigint, down_packets bigint, up_bytes bigint, down_bytes bigint")
WARN_SCHEMA = "rdate string, time string, type string, relateclass string, information string"


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _sums(out: str, spec) -> SumTable:
    keys, schema = spec
    return SumTable(out, [keys] if isinstance(keys, str) else list(keys), schema)


def _add_up(lines: DataFrame, aggregate, out: str, spec, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    """Apply ``aggregate`` to the lines of each batch and add the result to the table at ``out``."""
    table = _sums(out, spec)
    return _start(lines, lambda batch, i: table.write_batch(aggregate(batch), i), checkpoint, available_now, interval)


# -- access log ---------------------------------------------------------------


def start_hourly_views(spark: SparkSession, folder: str, out: str, checkpoint: str, glob=None, available_now=True, interval="1 minute"):
    """Running request count per wall-clock hour."""

    def views(batch: DataFrame) -> DataFrame:
        return weblog.hourly_views(parse_access_log(batch, keep=()))

    return _add_up(line_stream(spark, folder, glob), views, out, HOURLY, checkpoint, available_now, interval)


def hourly_views_result(spark: SparkSession, out: str) -> DataFrame:
    return _sums(out, HOURLY).current(spark)


def start_page_views(spark: SparkSession, folder: str, out: str, checkpoint: str, glob=None, available_now=True, interval="1 minute"):
    """Running view count per tracked page."""

    def views(batch: DataFrame) -> DataFrame:
        return weblog.page_views(parse_access_log(batch, keep=()))

    return _add_up(line_stream(spark, folder, glob), views, out, PAGES, checkpoint, available_now, interval)


def page_views_result(spark: SparkSession, out: str) -> DataFrame:
    return _sums(out, PAGES).current(spark)


def start_daily_unique_ips(spark: SparkSession, folder: str, out: str, checkpoint: str, glob=None, available_now=True, interval="1 minute"):
    """Running exact visitors per day, kept as counts per (day, address)."""

    def requests(batch: DataFrame) -> DataFrame:
        rows = weblog.timed_requests(parse_access_log(batch, keep=()))
        return rows.groupBy("day", "remote_addr").agg(F.count(F.lit(1)).alias("n"))

    return _add_up(line_stream(spark, folder, glob), requests, out, DAY_ADDR, checkpoint, available_now, interval)


def daily_unique_ips_result(spark: SparkSession, out: str) -> DataFrame:
    per_addr = _sums(out, DAY_ADDR).current(spark)
    return per_addr.groupBy("day").agg(F.count(F.lit(1)).alias("unique_ips"), F.sum("n").cast("bigint").alias("pv"))


def start_access_log_ingest(spark: SparkSession, folder: str, out: str, checkpoint: str, glob=None, available_now=True, interval="1 minute", buckets: int = 64):
    """Parse arriving lines into ``<out>/table`` and rejects into ``<out>/quarantine``.

    Both are merged by (file, offset), so re-delivered lines and replayed
    batches add nothing.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        with saved_meanwhile(parse_access_log(batch, keep=("file", "offset", "line"))) as parsed:
            merge_new_rows(table_rows(parsed), f"{out}/table", ["file", "offset"], "file", buckets)
            merge_new_rows(weblog.quarantine(parsed), f"{out}/quarantine", ["file", "offset"], "file", buckets)

    return _start(line_stream(spark, folder, glob), sink, checkpoint, available_now, interval)


def ingest_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/table").select("file", "offset", *ACCESS_COLUMNS)


def quarantine_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine").select("file", "offset", "line", "reason")


def start_visits(spark: SparkSession, folder: str, out: str, checkpoint: str, glob=None, available_now=True, interval="1 minute"):
    """Visits per client address, closed after 30 idle minutes; late rows still count."""
    table = VisitTable(out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(weblog.timed_requests(parse_access_log(batch)), batch_id)

    return _start(line_stream(spark, folder, glob), sink, checkpoint, available_now, interval)


def visits_result(spark: SparkSession, out: str) -> DataFrame:
    found = VisitTable(out).current(spark)
    return found.withColumns({c: F.col(c).cast("timestamp") for c in ("start_ts", "end_ts")})


# -- token files --------------------------------------------------------------


def start_word_count(spark: SparkSession, folder: str, out: str, checkpoint: str, glob=None, available_now=True, interval="1 minute"):
    """Running occurrences of every token."""
    return _add_up(line_stream(spark, folder, glob), text.word_count, out, WORDS, checkpoint, available_now, interval)


def word_count_result(spark: SparkSession, out: str) -> DataFrame:
    return _sums(out, WORDS).current(spark)


# -- daemon log -----------------------------------------------------------------


def jdbc_batch_sink(url: str, table: str, ledger: str, properties: dict | None = None, batch_size: int = 1000):
    """``foreachBatch`` function appending rows over JDBC once per batch id.

    A batch whose id is already in the ``ledger`` table (one ``batch_id``
    column) is skipped; the id is recorded after the rows are written.
    """
    props = dict(properties or {})

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        seen = (
            spark.read.format("jdbc")
            .option("url", url)
            .option("query", f"SELECT batch_id FROM {ledger} WHERE batch_id = {int(batch_id)}")
            .options(**props)
            .load()
        )
        if not seen.isEmpty():
            return
        export_jdbc(df, url, table, props, batch_size)
        marker = spark.createDataFrame([(int(batch_id),)], "batch_id long")
        export_jdbc(marker, url, ledger, props)

    return write


def start_warn_export(spark: SparkSession, folder: str, out: str, checkpoint: str, glob=None, available_now=True, interval="1 minute", sink=None):
    """Export WARN lines as they arrive.

    ``sink(df, batch_id)`` defaults to a Parquet table under ``out`` with
    one partition per batch; pass ``jdbc_batch_sink(...)`` for a database.
    """
    rows = logetl.logs_at_level(parse_daemon_log(line_stream(spark, folder, glob)), "WARN")
    write = sink or BatchTable(out, WARN_SCHEMA).write_batch
    return _start(rows, write, checkpoint, available_now, interval)


def warn_export_result(spark: SparkSession, out: str) -> DataFrame:
    return BatchTable(out, WARN_SCHEMA).read(spark)


# -- usage records --------------------------------------------------------------


def start_traffic_totals(spark: SparkSession, folder: str, out: str, checkpoint: str, glob=None, available_now=True, interval="1 minute"):
    """Running totals per subscriber in ``<out>/totals``; malformed lines to ``<out>/quarantine``.

    Returns the two queries (totals, quarantine); each has its own progress.
    """

    def sums(batch: DataFrame) -> DataFrame:
        counters = ("up_packets", "down_packets", "up_bytes", "down_bytes")
        return parse_traffic(batch).where(F.col("well_formed")).groupBy("msisdn").agg(*[F.sum(c).alias(c) for c in counters])

    lines = line_stream(spark, folder, glob)
    totals = _add_up(lines, sums, f"{out}/totals", TOTALS, f"{checkpoint}/totals", available_now, interval)
    bad = relational.malformed_records(parse_traffic(lines))
    writer = bad.writeStream.format("parquet").option("path", f"{out}/quarantine").option("checkpointLocation", f"{checkpoint}/quarantine")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return totals, writer.start()


def traffic_totals_result(spark: SparkSession, out: str) -> DataFrame:
    current = _sums(f"{out}/totals", TOTALS).current(spark)
    return current.withColumn("route", F.when(F.length("msisdn") == 11, 0).otherwise(1))
