"""Small building blocks shared by several jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from millrace.session import checkpoint_root, work_dir


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 in ``rank_col``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, so no task sees the whole input;
    the numbering then runs over those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *[c for c in best.columns])


def materialize(df: DataFrame, count_where: Column | None = None) -> tuple[DataFrame, int]:
    """Compute ``df`` once, save it with a reliable checkpoint, and count it.

    The rows are cached while the checkpoint's first job computes them, so
    the checkpoint writes them from the cache instead of computing them
    again; the returned DataFrame reads the checkpoint files, which cuts its
    plan and lineage and survives lost executors. Returns it and its row
    count (or the count of rows matching ``count_where``).
    """
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    n = (saved if count_where is None else saved.where(count_where)).count()
    cached.unpersist()
    return saved, n


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared checkpoint folder and read it back.

    That computes it once, cuts its lineage, survives lost executors, and
    gives the planner its true size, so only tables that really are small
    get broadcast in later joins.
    """
    path = work_dir(df.sparkSession, "saved")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_counted(df: DataFrame) -> tuple[DataFrame, int, str]:
    """``saved``, with the number of rows, taken while they are written, and the folder, for ``delete_folder``."""
    rows, found, path = saved_measured(df, F.count(F.lit(1)).alias("n"))
    return rows, found["n"], path


def saved_measured(df: DataFrame, *measures: Column) -> tuple[DataFrame, dict, str]:
    """``saved``, with named aggregates taken while the rows are written, and the folder, for ``delete_folder``."""
    found, path = Observation(), work_dir(df.sparkSession, "saved")
    df.observe(found, *measures).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), found.get, path


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``saved_counted`` made, once nothing reads it any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def saved_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """``saved`` for the length of a ``with`` block, for work that reads ``df`` several times and keeps nothing of it."""
    rows, _, path = saved_counted(df)
    try:
        yield rows
    finally:
        delete_folder(df.sparkSession, path)


WORK_DATABASE = "millrace_work"


def save_bucketed(df: DataFrame, key: str | list[str], buckets: int) -> tuple[DataFrame, str]:
    """Write ``df`` as a table bucketed and sorted by ``key`` in the shared folder; read it back.

    Joins and groupings on ``key`` against another table with the same
    number of buckets then need no shuffle of either side, which is what an
    iterative job joining the same large tables every round wants. The
    written table also ends lineage. ``df`` should already be hash
    partitioned on ``key`` into ``buckets`` partitions, so that each task
    writes one file. Tables are registered in a work database located in the
    checkpoint folder; returns the DataFrame and the table name, which
    ``drop_work_table`` deletes with its files.
    """
    import uuid

    spark = df.sparkSession
    location = f"{checkpoint_root(spark)}/millrace/catalog"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {WORK_DATABASE} LOCATION '{location}'")
    name = f"{WORK_DATABASE}.t_{uuid.uuid4().hex}"
    keys = [key] if isinstance(key, str) else list(key)
    (
        df.write.format("parquet")
        .bucketBy(buckets, *keys)
        .sortBy(*keys)
        .saveAsTable(name)
    )
    return spark.table(name), name


def drop_work_table(spark, name: str) -> None:
    """Delete a table made by ``save_bucketed`` with its files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
