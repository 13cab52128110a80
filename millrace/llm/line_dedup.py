"""Removing lines that many documents repeat, by per-document bitmaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.tables import whole_row
from millrace.operators.common import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), UPPER, LOWER)


def repeated_line_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Lines to drop from each document: ``id, text_hash, dropped``.

    A line is dropped if its key has at least ``min_chars`` characters, occurs
    in at least ``min_docs`` documents, and the document is not the last (by id)
    to hold it. ``dropped`` is a sparse bitmap: 64 lines a word, and only words
    with a bit set are stored; documents that keep every line have no row.

    Line hashes are dealt to ranges by hash, then document and position, and sorted
    within each range. A line that a third of all documents share therefore spreads over many ranges. One pass over each
    range passes on the first occurrence of a line in a document; the last row of a
    range tells the next one whether it goes on with the same document.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    numbered = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("pos", "line")
    ).where(F.length("line") >= min_chars)
    keyed = numbered.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    lines = saved(
        keyed.select("id", "text_hash", "pos", F.xxhash64("key").alias("h"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    ranged = saved(lines.repartitionByRange("h", "h2", "id", "pos").withColumn("range", F.spark_partition_id()))
    holders = _first_occurrences(ranged)
    repeated = saved(
        holders.groupBy("h", "h2").agg(F.count("*").alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_docs)
    )
    extra = lines.join(repeated, ["h", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    words = extra.groupBy("id", "text_hash", F.floor(F.col("pos") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")
    )
    return words.groupBy("id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def _first_occurrences(ranged: DataFrame) -> DataFrame:
    """The first row of each line in each document, given rows in sorted ranges."""
    line = F.struct("h", "h2", "id")
    ends = ranged.groupBy("range").agg(F.max(F.struct("h", "h2", "id", "pos")).alias("last"))
    last = F.lag(F.struct("last.h", "last.h2", "last.id")).over(Window.orderBy("range"))
    before = F.lag(line).over(Window.partitionBy("range").orderBy("h", "h2", "id", "pos"))
    seen = ranged.select("range", "h", "h2", "id", before.alias("before"))
    seen = seen.join(ends.select("range", last.alias("carried")), "range")
    return seen.where(~line.eqNullSafe(F.coalesce("before", "carried"))).select("h", "h2", "id")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with repeated lines removed from the text, plus ``n_lines`` and ``n_dropped``.

    See ``repeated_line_bitmaps`` for what is dropped. A null or empty text is
    one empty line and stays as it is. Rows with the same id count as one
    document, and copies of a row lose the same lines. Null ids count as one
    document that comes before all others. Other columns are passed on, save
    that those named ``n_lines`` and ``n_dropped``, in any case of letters, are replaced.
    """
    bitmaps = saved(repeated_line_bitmaps(docs, min_chars, min_docs, id_col, text_col))
    # A merge join at every size: the bitmaps grow with the documents.
    bitmaps = bitmaps.hint("merge")
    new_names = ("n_lines", "n_dropped")
    text = F.coalesce("_text", F.lit(""))
    rows = docs.select(whole_row(docs, new_names).alias("_row"), F.col(text_col).alias("_text"), F.col(id_col).alias("_id"))
    marked = rows.join(bitmaps, F.col("_id").eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("text_hash")), "left")
    lines = F.split(text, "\n")

    def stays(_, pos: Column) -> Column:
        bits = F.element_at("dropped", F.floor(pos / 64).cast("int"))
        return F.coalesce(F.getbit(bits, pos % 64) == 0, F.lit(True))

    kept = F.when(F.col("dropped").isNull(), F.col("_text")).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    n_dropped = F.aggregate(F.map_values("dropped"), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    return marked.withColumn("_row", F.col("_row").withField(f"`{text_col}`", kept)).select(
        "_row.*", F.size(lines).cast("long").alias("n_lines"), F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped")
    )
