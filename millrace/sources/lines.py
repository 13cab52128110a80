"""Line datasets: one row per line of a text file, tagged with its file.

A line table has the columns ``file string, offset bigint, line string``:
the path of the file relative to the data set root, the byte offset where
the line starts, and the line without its newline. Line tables are stored
as Parquet, so a job reads only the columns it needs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

LINE_SCHEMA = StructType(
    [
        StructField("file", StringType(), False),
        StructField("offset", LongType(), False),
        StructField("line", StringType(), False),
    ]
)


def table_path(root: str, name: str) -> str:
    """Location of the named Parquet table inside a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table (``file, offset, line``)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the named table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text files (one file, or every file below a folder) as lines.

    ``file`` is the path relative to ``path`` (the file name if that is a
    file); ``offset`` is NULL. ``load_line_tree`` finds offsets as well.
    """
    return _text_rows(spark, path).select("file", F.lit(None).cast("bigint").alias("offset"), "line")


def _text_rows(spark: SparkSession, path: str, *more: str, **options: str) -> DataFrame:
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path).rstrip("/")
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    relative = F.substr(full, F.instr(full, root) + F.lit(len(root) + 1))
    return spark.read.options(recursiveFileLookup="true", **options).text(path).select(
        F.when(relative != "", relative).otherwise(F.col("_metadata.file_name")).alias("file"),
        F.col("value").alias("line"),
        *[F.expr(column) for column in more],
    )


def load_line_tree(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file below ``path`` with the byte offset where it starts.

    Lines end only at a newline. Within one block of a file, rows come in file
    order, so their lengths add up to offsets; the lengths of earlier blocks,
    one row each, are added to that. A huge file is therefore numbered by as
    many tasks as it has blocks.
    """
    lines = _text_rows(spark, path, "_metadata.file_block_start AS block", lineSep="\n").withColumns(
        {"order": F.monotonically_increasing_id(), "size": F.octet_length("line") + F.lit(1).cast("bigint")}
    )
    blocks = lines.groupBy("file", "block").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("file", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    upto = Window.partitionBy("file", "block").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.withColumn("within", F.coalesce(F.sum("size").over(upto), F.lit(0)))
    return placed.join(bases, ["file", "block"]).select("file", (F.col("base") + F.col("within")).alias("offset"), "line")


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read lines from a Parquet line table (``fmt='parquet'``) or raw text (``'text'``)."""
    if fmt == "parquet":
        return read_line_table(spark, path)
    if fmt == "text":
        return read_text_lines(spark, path)
    raise ValueError(f"unknown line format {fmt!r}")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` tagged with its document (relative path): ``doc, line``."""
    return read_text_lines(spark, path).select(F.col("file").alias("doc"), "line")
