"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.lines import LINE_SCHEMA


def line_stream(
    spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream of line-table rows from Parquet files arriving in ``folder``.

    Sub-folders are searched too, so each delivery may land in its own
    folder. ``glob`` names the table to read in a folder shared by several,
    whether it is one file or a folder of part files; files may arrive in any order.
    A backlog is taken in batches of at most ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).options(recursiveFileLookup="true", maxFilesPerTrigger=max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{glob}}}" if glob else folder)
