"""Writers for job outputs.

Text outputs are tab-separated lines with no quoting, written with
``mode='overwrite'`` so a re-run replaces earlier output. Every writer is a
distributed write: each task writes its own part file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def _as_text(c):
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def write_delimited(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    header: bool = False,
    sep: str = "\t",
    columns: Sequence[str] | None = None,
) -> None:
    """Write ``columns`` (default: all) as ``sep``-joined text lines.

    With ``header`` every part file starts with the column names, as a
    header-aware reader expects. Values are written as they are, unquoted.
    """
    cols = list(columns or df.columns)
    if header:
        (
            df.select(*[F.col(c).cast("string") for c in cols])
            .write.mode(mode)
            .option("sep", sep)
            .option("header", True)
            .option("quote", "")
            .option("escapeQuotes", False)
            .option("nullValue", "")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        df.select(F.concat_ws(sep, *[_as_text(c) for c in cols]).alias("value")).write.mode(mode).text(path)


def write_routed(df: DataFrame, path: str, route: str = "route", mode: str = "overwrite", sep: str = "\t") -> None:
    """Write rows into one text folder per ``route`` value (``route=0``, ``route=1`` ...)."""
    cols = [c for c in df.columns if c != route]
    (
        df.select(F.col(route), F.concat_ws(sep, *[_as_text(c) for c in cols]).alias("value"))
        .write.mode(mode)
        .partitionBy(route)
        .text(path)
    )


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = 1000,
    num_partitions: int | None = None,
) -> None:
    """Append rows to a relational table over JDBC.

    Spark binds every value as a statement parameter (quotes in the data
    are data), sends ``batch_size`` rows per round trip, and writes from
    ``num_partitions`` tasks in parallel. Columns absent from ``df``, such
    as an auto-increment id, are left to the target table.
    """
    out = df if num_partitions is None else df.coalesce(num_partitions)
    writer = out.write.mode("append").format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def merge_new_rows(df: DataFrame, path: str, keys: Sequence[str], file_col: str, buckets: int = 64) -> int:
    """Upsert-by-key into a Parquet table at ``path``: append rows whose key is new.

    ``file_col``, one of the keys, names the source file of a row. The table is
    partitioned by a hash of it into ``buckets``, a number that must stay the same
    for one table: choose it so that a bucket is small against a load. Only
    the buckets of the files in ``df`` are read (their ids, at most ``buckets``
    numbers, reach the driver), and of those only the keys of these files are
    compared. Rows repeated within ``df`` collapse to one. Loading the same
    rows again adds nothing, which makes re-runs and replays after a failure
    safe. Returns rows added. ``df`` is read several times, so callers save it
    first where it is computed (``saved_meanwhile``).
    """
    spark = df.sparkSession
    bucket = F.pmod(F.xxhash64(F.col(file_col)), F.lit(buckets)).cast("int").alias("bucket")
    touched = [r.bucket for r in df.select(bucket).distinct().collect()]
    if not touched:
        return 0
    new = df.dropDuplicates(list(keys))
    try:
        existing = spark.read.parquet(path).where(F.col("bucket").isin(touched)).select(*keys)
        known = existing.join(df.select(file_col).distinct(), file_col, "left_semi")
        new = new.join(known, list(keys), "left_anti")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    added = Observation()
    counted = new.observe(added, F.count(F.lit(1)).alias("n"))
    counted.select(*df.columns, bucket).hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(path)
    return added.get["n"]
