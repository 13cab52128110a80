"""Idempotent micro-batch sinks for ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.time import wall_seconds
from millrace.operators.sessions import join_pieces, span_start, visit_pieces


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows written so far with their ``batch``; none if nothing was written yet."""
    schema = f"{schema}, batch bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_partition(df: DataFrame, batch_id: int, path: str) -> None:
    """Write ``df`` as the partition ``batch=<id>``, replacing what an earlier try of the batch left there."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


class SumTable:
    """A table of sums per key, kept as the partial sums of every micro-batch.

    Each batch adds up its own rows and writes them to its own partition; reads
    add up the partitions. So the stream needs no state store, however many
    keys it meets, and a replayed batch replaces its partition instead of
    counting twice. Every ``compact_every`` batches the sums so far are written
    to a snapshot and recorded; reads take the latest recorded snapshot and the
    batches after it, so their cost stays bounded. A failure in between leaves
    the previous snapshot in use, which is still correct.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: str, compact_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    def write_batch(self, sums: DataFrame, batch_id: int) -> None:
        write_partition(sums, batch_id, f"{self.path}/log")
        if batch_id > 0 and batch_id % self.compact_every == 0:
            spark = sums.sparkSession
            write_partition(self._total(spark, batch_id), batch_id, f"{self.path}/snapshots")
            write_partition(spark.createDataFrame([(True,)], "done boolean"), batch_id, f"{self.path}/recorded")

    def _total(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """Sums over all batches, or over those up to ``batch_id``, from the snapshot before it."""
        batch = F.col("batch")
        recorded = read_batches(spark, f"{self.path}/recorded", "done boolean")
        log = read_batches(spark, f"{self.path}/log", self.schema)
        if batch_id is not None:
            recorded, log = recorded.where(batch < batch_id), log.where(batch <= batch_id)
        last = recorded.agg(F.max("batch")).first()[0]
        if last is not None:
            snapshot = read_batches(spark, f"{self.path}/snapshots", self.schema).where(batch == last)
            log = log.where(batch > last).union(snapshot)
        values = [c for c in log.columns if c not in (*self.keys, "batch")]
        return log.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values])

    def current(self, spark: SparkSession) -> DataFrame:
        """The sums of every key over all batches."""
        return self._total(spark)


class BatchTable:
    """An append-only table written once per micro-batch (``batch=<id>`` partitions).

    Replaying a batch overwrites its own partition, so every source row lands
    exactly once however often the batch runs.
    """

    def __init__(self, path: str, schema: str):
        self.path = path.rstrip("/")
        self.schema = schema

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        write_partition(df, batch_id, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.path, self.schema).drop("batch")


class VisitTable:
    """Visits kept up to date while log rows arrive in any order, some of them late or twice.

    Every batch writes its rows, by day, and then counts anew each span of time of an address
    that it touches, with the rows of earlier batches. Both go to the batch's own
    partitions, so a replayed batch changes nothing. Only the days that the batch touches are
    read again. Reads take the newest count of each span and join the spans to visits, so
    a late row may lengthen a visit or join two.
    """

    ROWS = "file string, offset bigint, remote_addr string, ts timestamp_ntz, request string, day string"
    SPANS = "remote_addr string, _span bigint, request string, _n bigint, _first timestamp_ntz, _last timestamp_ntz"

    def __init__(self, path: str, gap_seconds: int = 1800):
        self.path = path.rstrip("/")
        self.gap_seconds = gap_seconds

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch of timed requests with ``file``, ``offset`` and ``day``."""
        spark, names = rows.sparkSession, ["file", "offset", "remote_addr", "ts", "request", "day"]
        rows.select(names).write.mode("overwrite").partitionBy("day").parquet(f"{self.path}/rows/batch={batch_id}")
        log = read_batches(spark, f"{self.path}/rows", self.ROWS).where(F.col("batch") <= batch_id)
        log = log.withColumn("_span", span_start("ts", self.gap_seconds))
        if not read_batches(spark, f"{self.path}/spans", self.SPANS).where(F.col("batch") < batch_id).isEmpty():
            log = self._touched(log, batch_id)
        # Copies of a row are in the same span, so one shuffle serves to drop them and to count.
        once = log.repartition("remote_addr", "_span").dropDuplicates(["remote_addr", "_span", "file", "offset"])
        write_partition(visit_pieces(once, "remote_addr", "ts", "request"), batch_id, f"{self.path}/spans")

    def _touched(self, log: DataFrame, batch_id: int) -> DataFrame:
        """The rows of the batch, and the earlier ones in the spans that it touches."""
        fresh = log.where(F.col("batch") == batch_id)
        days = [r.day for r in fresh.select("day").distinct().collect()]
        earlier = log.where((F.col("batch") < batch_id) & F.col("day").isin(days))
        touched = fresh.select("remote_addr", "_span").distinct()
        return fresh.unionByName(earlier.join(touched, ["remote_addr", "_span"], "left_semi"))

    def current(self, spark: SparkSession) -> DataFrame:
        """``remote_addr, start_ts, end_ts, requests, pages, closed``; a visit is closed once idle for longer than the gap."""
        counts = read_batches(spark, f"{self.path}/spans", self.SPANS)
        newest = F.max("batch").over(Window.partitionBy("remote_addr", "_span"))
        valid = counts.withColumn("_newest", newest).where("batch = _newest").drop("batch", "_newest")
        found = join_pieces(valid, "remote_addr", "request", self.gap_seconds)
        latest = F.lit(counts.agg(F.max("_last")).first()[0]).cast("timestamp_ntz")
        return found.select(
            "remote_addr", F.col("start").alias("start_ts"), F.col("end").alias("end_ts"), "requests", "pages",
            (wall_seconds(latest) - wall_seconds("end") > self.gap_seconds).alias("closed"),
        )
