"""Log ETL: warehouse tables of daemon logs, WARN exports, event rebuilding."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.time import hour_bucket, parse_wall_clock
from millrace.session import work_dir

EVENT_START = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} "


def load_table_overwrite(df: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Create ``table`` if absent and replace its contents with ``df``; return the rows written.

    Each load writes a new folder (below the shared work folder, or ``path``)
    and then points the table at it, in one step if it has the same columns, so that
    readers always find the table, with the old rows or the new ones. A load works in
    any session, whatever files an earlier one left, and rows returned by an earlier
    load stay readable.
    """
    spark = df.sparkSession
    folder = f"{path.rstrip('/')}/{uuid.uuid4().hex}" if path else work_dir(spark, "tables")
    df.write.parquet(folder)
    columns = [(f.name, f.dataType) for f in df.schema]
    if spark.catalog.tableExists(table) and [(f.name, f.dataType) for f in spark.table(table).schema] == columns:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=folder, source="parquet", schema=df.schema)
    return spark.read.schema(df.schema).parquet(folder)


def reload_table(df: DataFrame, table: str, ddl: str, path: str | None = None) -> tuple[DataFrame, int]:
    """Drop and re-create ``table`` with ``ddl`` columns, load ``df``, read it back and count it.

    Running it twice gives the same table, because every load starts from an
    empty folder.
    """
    typed = df.to(StructType.fromDDL(ddl))
    rows = load_table_overwrite(typed, table, path)
    return rows, rows.count()


def rows_at_level(log: DataFrame, level: str = "WARN") -> DataFrame:
    """Rows of ``log`` whose ``type`` is exactly ``level``, clock without milliseconds.

    ``rdate, time, type, relateclass, information1, information2, information3``.
    """
    return log.where(F.col("type") == level).select(
        "rdate", F.get(F.col("time"), 0).alias("time"), "type", "relateclass", "information1", "information2", "information3"
    )


def log_export_rows(rows: DataFrame, sep: str = "") -> DataFrame:
    """Shape rows for the relational export: ``rdate, time, type, relateclass, information``.

    Rows without a date are dropped; the three message words are joined
    with ``sep`` (none by default), missing words skipped.
    """
    return rows.where(F.col("rdate").isNotNull()).select(
        "rdate", "time", "type", "relateclass",
        F.concat_ws(sep, "information1", "information2", "information3").alias("information"),
    )


def logs_at_level(log: DataFrame, level: str = "WARN") -> DataFrame:
    """Rows of ``log`` at ``level`` shaped for export (``rows_at_level`` then ``log_export_rows``)."""
    return log_export_rows(rows_at_level(log, level))


def scan_table(spark: SparkSession, table: str, columns=()) -> DataFrame:
    """Read a catalog table (plain or database-qualified), optionally some columns."""
    df = spark.table(table)
    return df.select(*columns) if columns else df


def load_table_append(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to ``table`` and return its rows."""
    df.write.insertInto(table)
    return df.sparkSession.table(table)


def count_rows(df: DataFrame) -> DataFrame:
    """One row ``n``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def counts_by_class(rows: DataFrame) -> DataFrame:
    """``relateclass, n``; a NULL class is its own group."""
    return rows.groupBy("relateclass").agg(F.count(F.lit(1)).alias("n"))


def level_hourly_counts(log: DataFrame) -> DataFrame:
    """``hour, type, n`` over rows whose date and clock form a real time."""
    ts = parse_wall_clock(F.concat_ws(" ", "rdate", F.get(F.col("time"), 0)), "yyyy-MM-dd HH:mm:ss")
    timed = log.where(F.col("rdate").isNotNull() & F.get(F.col("time"), 0).isNotNull()).select(ts.alias("ts"), "type")
    return timed.where(F.col("ts").isNotNull()).groupBy(hour_bucket("ts").alias("hour"), "type").agg(F.count(F.lit(1)).alias("n"))


def event_starts(lines: DataFrame) -> DataFrame:
    """Add ``is_start``: the line begins with a real ``yyyy-MM-dd HH:mm:ss,SSS`` and a space."""
    stamp = F.try_to_timestamp(F.substring("line", 1, 23), F.lit("yyyy-MM-dd HH:mm:ss,SSS"))
    return lines.withColumn("is_start", F.col("line").rlike(EVENT_START) & stamp.isNotNull())


def error_events(lines: DataFrame, levels=("ERROR", "FATAL")) -> DataFrame:
    """Events at ``levels``: ``time, file, offset, class``; the class is as written, null if the line ends before it."""
    events = event_starts(lines.select("file", "offset", "line")).where("is_start").withColumn("part", F.split("line", " ", -1))
    time = F.to_timestamp_ntz(F.substring("line", 1, 23), F.lit("yyyy-MM-dd HH:mm:ss,SSS"))
    return events.where(F.get("part", F.lit(2)).isin(list(levels))).select(
        time.alias("time"), "file", "offset", F.get("part", F.lit(3)).alias("class")
    )


def event_lines(lines: DataFrame, chunk: int = 64 << 20) -> DataFrame:
    """Lines with the offset of the event they belong to: ``file, offset, line, owner``.

    Every line that is not an event start belongs to the nearest start
    before it in the same file. The owner is found per (file, offset chunk)
    with a running maximum, and a small per-chunk table carries the last
    start of earlier chunks, so a very large file spreads over many tasks.
    Lines before the first start of a file are dropped.
    """
    rows = event_starts(lines.select("file", "offset", "line")).withColumn("_chunk", F.floor(F.col("offset") / chunk))
    upto = Window.partitionBy("file", "_chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_local", F.max(F.when(F.col("is_start"), F.col("offset"))).over(upto))
    chunk_last = rows.groupBy("file", "_chunk").agg(F.max(F.when(F.col("is_start"), F.col("offset"))).alias("_last"))
    earlier = Window.partitionBy("file").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_last.select("file", "_chunk", F.max("_last").over(earlier).alias("_carry"))
    owned = rows.join(carry, ["file", "_chunk"]).withColumn("owner", F.coalesce("_local", "_carry"))
    return owned.where(F.col("owner").isNotNull()).select("file", "offset", "line", "owner")


def _head() -> Column:
    return F.max(F.when(F.col("offset") == F.col("owner"), F.col("line"))).alias("head")


def event_records(lines: DataFrame) -> DataFrame:
    """Rebuild multi-line events: ``file, offset, head, extra_lines, trace``."""
    extra = F.when(F.col("offset") != F.col("owner"), F.struct("offset", "line"))
    events = event_lines(lines).groupBy("file", F.col("owner").alias("offset")).agg(
        _head(), F.array_sort(F.collect_list(extra)).alias("_extra")
    )
    return events.select(
        "file",
        "offset",
        "head",
        F.size("_extra").cast("int").alias("extra_lines"),
        F.array_join(F.transform("_extra", lambda x: x["line"]), "\n").alias("trace"),
    )


def exception_counts(lines: DataFrame) -> DataFrame:
    """``exception, level, n`` over events with continuation lines.

    The exception is the first continuation line up to its first colon; the
    level is field 2 of the event line. Only that one line of a trace is kept.
    """
    follows = F.when(F.col("offset") != F.col("owner"), F.col("offset"))
    events = event_lines(lines).groupBy("file", "owner").agg(_head(), F.min_by("line", follows).alias("first_extra"))
    return events.where(F.col("first_extra").isNotNull()).groupBy(
        F.substring_index("first_extra", ":", 1).alias("exception"),
        F.get(F.split("head", " ", -1), 2).alias("level"),
    ).agg(F.count(F.lit(1)).alias("n"))


def message_patterns(lines: DataFrame) -> DataFrame:
    """Events by masked message: ``type, relateclass, pattern, n, first_seen, last_seen``.

    Every run of digits in the message becomes ``#``. Only event lines are
    read, so continuation lines need no owner, and groups collapse before the
    shuffle. Times compare as text, which orders them as written.
    """
    events = event_starts(lines.select("line")).where("is_start").select(
        F.substring("line", 1, 23).alias("seen"), F.split("line", " ", 5).alias("fields")
    )
    message = F.coalesce(F.get("fields", F.lit(4)), F.lit(""))
    return events.groupBy(
        F.get("fields", F.lit(2)).alias("type"),
        F.get("fields", F.lit(3)).alias("relateclass"),
        F.regexp_replace(message, "[0-9]+", "#").alias("pattern"),
    ).agg(F.count(F.lit(1)).alias("n"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))


def error_bursts(log: DataFrame, levels=("ERROR", "FATAL"), threshold: int = 5) -> DataFrame:
    """Hours in which one class logged more than ``threshold`` events at ``levels``.

    ``hour`` (``yyyyMMddHH``), ``relateclass``, ``n``; rows need a real date
    and clock.
    """
    ts = parse_wall_clock(F.concat_ws(" ", "rdate", F.get(F.col("time"), 0)), "yyyy-MM-dd HH:mm:ss")
    rows = log.where(F.col("type").isin(list(levels))).select(ts.alias("ts"), "relateclass")
    counts = rows.where(F.col("ts").isNotNull()).groupBy(hour_bucket("ts").alias("hour"), "relateclass").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.where(F.col("n") > threshold)
