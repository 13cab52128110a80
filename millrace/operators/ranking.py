"""Global ordering without funnelling rows through one task.

``value_positions`` gives each distinct key its first position in the
ascending order of all rows: rows are first counted per key (a very common
key collapses map-side to one row per task), the distinct keys are range
partitioned and saved with a reliable checkpoint, each range's total is
summed (one small row per range reaches the driver), and a running sum
inside each range adds that range's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.session import checkpoint_root

CHUNK_ROWS = 100_000


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def value_positions(df: DataFrame, key: str, partitions: int | None = None) -> tuple[DataFrame, int]:
    """Distinct ``key`` values with ``cnt`` and ``start`` (1-based first position).

    Returns the DataFrame and the total row count ``n``. Positions follow the
    ascending order of ``key`` (binary order for strings); rows with equal
    keys occupy ``start .. start + cnt - 1``.
    """
    spark = _spark(df)
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    ranged = (
        counts.repartitionByRange(parts, key)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = sorted((r["_range"], r["total"]) for r in ranged.groupBy("_range").agg(F.sum("cnt").alias("total")).collect())
    offsets, running = [], 0
    for rng, total in totals:
        offsets.append((rng, running))
        running += total
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_range int, _offset long")
    within = Window.partitionBy("_range").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positioned = (
        ranged.join(F.broadcast(offset_df), "_range")
        .withColumn("start", F.col("_offset") + F.sum("cnt").over(within) - F.col("cnt") + 1)
        .select(key, "cnt", "start")
    )
    return positioned, running


def expand_positions(positions: DataFrame, key: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per position: ``position, key``, from ``value_positions`` output.

    A key held by many rows is cut into chunks of at most ``chunk_rows``
    positions before expansion, so no task materialises a hot key at once.
    """
    chunks = positions.select(
        key,
        "start",
        "cnt",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("cnt") - 1) / chunk_rows).cast("int"))).alias("_chunk"),
    )
    spread = chunks.select(
        key,
        (F.col("start") + F.col("_chunk").cast("long") * chunk_rows).alias("_from"),
        F.least(F.col("cnt") - F.col("_chunk").cast("long") * chunk_rows, F.lit(chunk_rows)).alias("_len"),
    ).repartition("_from")
    return spread.select(
        F.explode(F.sequence(F.col("_from"), F.col("_from") + F.col("_len") - 1)).alias("position"),
        key,
    )


def nearest_rank_values(positions: DataFrame, key: str, n: int, qs: Sequence[float]) -> DataFrame:
    """Value at nearest-rank position ``max(1, ceil(q * n))`` for each ``q``: ``q, <key>``.

    Every distinct key emits the targets its position range covers, in one
    scan with no join.
    """
    import math

    targets = [(float(q), max(1, math.ceil(q * n))) for q in qs]
    arr = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(p).cast("long").alias("p")) for q, p in targets])
    covered = F.filter(arr, lambda t: (t["p"] >= F.col("start")) & (t["p"] < F.col("start") + F.col("cnt")))
    return positions.select(F.inline(covered), F.col(key)).select("q", key)


def ordinal_within(
    df: DataFrame, group: str, order: str, chunk: int = 64 << 20, name: str = "ordinal"
) -> DataFrame:
    """Number rows 1.. within each ``group`` by ascending ``order`` (a byte offset).

    Rows are windowed per (group, order // chunk) so one very large group is
    spread over many tasks; a small per-chunk count table supplies the
    running start of each chunk.
    """
    with_chunk = df.withColumn("_chunk", F.floor(F.col(order) / chunk))
    sizes = with_chunk.groupBy(group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = Window.partitionBy(group, "_chunk").orderBy(order)
    return (
        with_chunk.join(starts, [group, "_chunk"])
        .withColumn(name, F.col("_base") + F.row_number().over(local))
        .drop("_chunk", "_base")
    )
