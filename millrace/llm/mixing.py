"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.tables import count_words, whole_row
from millrace.operators.common import saved

#: Most documents of one source that are expected in one slice, which one task orders.
SLICE_ROWS = 4_000


def cleanliness(text: Column, size: Column) -> Column:
    """A quality weight in (0, 1]: the share of words among words and markup symbols."""
    symbols = F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0))
    return (size + 1) / (size + symbols + 1)


def key_slice(key: Column, n_docs: Column) -> Column:
    """Number of the slice of a source that holds a sampling key; it grows with the key."""
    return F.floor(F.log(F.greatest(key, F.lit(1e-20))) * F.ceil(n_docs / (math.e * SLICE_ROWS)))


def fill_level(sources: DataFrame) -> float:
    """Words per unit of weight at which all sources together reach their total size, none above its ``most``.

    Starting from an even share, each round takes out the sources that are full
    at the level so far and shares what they cannot take among the others. The
    level only rises, so the rounds end once no further source is full.
    """
    level, known = 0.0, -1
    while True:
        full = F.col("most") < F.col("weight") * level
        n_full, left, weight_left = sources.agg(
            F.count_if(full),
            F.sum(F.col("source_size") - F.when(full, F.col("most")).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
        ).first()
        if n_full <= known or not weight_left:
            return level
        level, known = left / weight_left, n_full


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Words to take from each source: ``source, n_docs, source_size, target``.

    Sources in code-point order, null last, get ``weights`` in turn. Targets
    share the total size by weight, but none exceeds ``max_epochs`` times its
    source; what is cut off goes to the others. Sources are numbered in ranges,
    so there may be as many as there are web sites.
    """
    order = F.col("source").asc_nulls_last()
    sources = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    ranged = saved(sources.repartitionByRange(order).withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").agg(F.count("*").alias("n"))
    starts = starts.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    turn = F.col("start") + F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    turns = F.array(*[F.lit(float(w)) for w in weights])
    weighted = saved(ranged.join(starts, "range").select(
        "source", "n_docs", "source_size",
        F.get(turns, (turn % len(weights)).cast("int")).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("most"),
    ))
    target = F.least("most", F.col("weight") * fill_level(weighted)).alias("target")
    return weighted.select("source", "n_docs", "source_size", target)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with the words that a weighted mix takes from each: ``size, source_size, target, taken``.

    A source gives whole epochs first; the rest of its target comes from the
    documents with the smallest keys ``-ln(u) / quality``, where ``u`` is drawn
    from a hash of the document and ``seed``, so reruns agree. The last document
    chosen gives only the words still missing, so every source meets its target.

    Ordering within a source runs over slices of the logarithm of the key.
    Quality only shifts that logarithm, and its density stays below 1/e, so a
    slice's width bounds the documents expected in it, whatever their quality, and
    a source of any size spreads over many tasks. It yields one boundary key a source, against which every document
    is then judged where it lies, without moving its text.

    A null text has size 0, null sources form one source, and null ids take
    part like any other. Rows that repeat each other in id and text get equal
    shares. Other columns are passed on, save that those named like the four new
    ones, in any case of letters, are replaced. An empty table gives an empty mix.
    """
    text, size = F.col(text_col), F.col("_size")
    new_names = ("size", "source_size", "target", "taken")
    uniform = (F.shiftrightunsigned("_draw", 11) + 0.5) / float(1 << 53)
    sized = docs.select(
        whole_row(docs, new_names).alias("_row"), text.alias("_text"), F.col(source_col).alias("_source"),
        count_words(text).alias("_size"), F.xxhash64(F.lit(seed), F.col(id_col), text).alias("_draw"),
    ).withColumn("_key", -F.log(uniform) / cleanliness(F.col("_text"), size)).drop("_text")
    rows = saved(sized.select(F.col("_source").alias("source"), size.alias("size"), F.struct("_key", "_draw").alias("at")))
    targets = source_targets(rows, weights, max_epochs)
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    targets = targets.withColumn("epochs", epochs).select(
        F.col("source").alias("of"), "n_docs", "source_size", "target", "epochs",
        F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long").alias("rest"),
    )
    sliced = rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "slice", key_slice(F.col("at._key"), F.col("n_docs"))
    )
    earlier = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("of", "slice", "rest").agg(F.sum("size").alias("words"))
    slices = slices.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    last = slices.where("before < rest AND rest <= before + words").select(
        F.col("of").alias("last_of"), F.col("slice").alias("last_slice"), "before"
    )
    chosen = sliced.join(saved(last), F.col("of").eqNullSafe(F.col("last_of")) & (F.col("slice") == F.col("last_slice")))
    within = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    boundary = chosen.withColumn("missing", F.col("rest") - start).where("0 < missing AND missing <= size")
    boundary = boundary.select(F.col("of").alias("source"), "at", "missing")
    limits = saved(targets.join(boundary, F.col("of").eqNullSafe(F.col("source")), "left").drop("source", "n_docs", "rest"))
    here = F.struct("_key", "_draw")
    partial = F.when(here < F.col("_limits.at"), size).when(here == F.col("_limits.at"), F.col("_limits.missing")).otherwise(0)
    limits = limits.select(F.struct("*").alias("_limits"))
    judged = sized.join(limits, F.col("_source").eqNullSafe(F.col("_limits.of")))
    taken = (size * F.col("_limits.epochs") + partial).cast("long")
    new = (size, F.col("_limits.source_size"), F.col("_limits.target"), taken)
    return judged.select("_row.*", *[column.alias(name) for name, column in zip(new_names, new)])
