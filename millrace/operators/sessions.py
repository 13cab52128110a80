"""Sessionisation: split each key's events into visits at inactivity gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.time import wall_seconds
from millrace.operators.common import saved


def span_start(ts, gap_seconds: int) -> Column:
    """The first second of the span of time that holds ``ts``.

    Spans lie within a day and are so short that rows of one key in the same span always belong to one visit.
    """
    second_of_day = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return wall_seconds(ts) - second_of_day % (gap_seconds + 1)


def visit_pieces(placed: DataFrame, key: str, ts: str, item: str) -> DataFrame:
    """Rows counted per span of time and item: ``key, _span, item, _n, _first, _last``; ``placed`` has their ``_span``."""
    return placed.groupBy(key, "_span", item).agg(F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_first"), F.max(ts).alias("_last"))


def join_pieces(counted: DataFrame, key: str, item: str, gap_seconds: int = 1800) -> DataFrame:
    """Visits from their pieces: ``key, session, start, end, requests, pages, duration_seconds``.

    Only the ends of the spans are put in order per key, to join what a span's edge cut
    apart. A visit within one span is complete then; only the items of the others are gathered.
    ``counted`` is read twice.
    """
    counted = counted.dropna(subset=[key, "_span"])
    spans = counted.groupBy(key, "_span").agg(
        F.min("_first").alias("start"), F.max("_last").alias("end"), F.sum("_n").alias("requests"), F.count(F.lit(1)).alias("pages")
    )
    in_order = Window.partitionBy(key).orderBy("start")
    idle = wall_seconds("start") - F.lag(wall_seconds("end")).over(in_order)
    begins = spans.withColumn("_begins", F.when(idle <= gap_seconds, 0).otherwise(1))
    alone = (F.col("_begins") == 1) & (F.lead("_begins", 1, 1).over(in_order) == 1)
    numbered = saved(begins.select("*", F.sum("_begins").over(in_order).alias("session"), alone.alias("_alone")))
    names = [key, "session", "start", "end", "requests", "pages"]
    several = numbered.where(~F.col("_alone")).select(key, "_span", "session")
    per_item = counted.join(several, [key, "_span"]).groupBy(key, "session", item).agg(
        F.sum("_n").alias("_n"), F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    joined = per_item.groupBy(key, "session").agg(
        F.min("_first").alias("start"), F.max("_last").alias("end"), F.sum("_n").alias("requests"), F.count(F.lit(1)).alias("pages")
    )
    out = numbered.where("_alone").select(names).unionByName(joined)
    return out.withColumn("duration_seconds", wall_seconds("end") - wall_seconds("start"))


def visits(rows: DataFrame, key: str, ts: str, item: str, gap_seconds: int = 1800) -> DataFrame:
    """Summarise visits: ``key, session, start, end, requests, pages, duration_seconds``.

    A row starts a new visit when more than ``gap_seconds`` passed since the
    key's previous row; visits are numbered from 1 in time order and ``pages``
    counts distinct ``item`` values.
    """
    placed = rows.withColumn("_span", span_start(ts, gap_seconds))
    return join_pieces(saved(visit_pieces(placed, key, ts, item)), key, item, gap_seconds)


def first_steps(
    rows: DataFrame,
    key: str,
    ts: str,
    row_id: Sequence[str],
    item: str,
    gap_seconds: int = 1800,
    span_seconds: int = 4 * 3600,
) -> DataFrame:
    """The first row of every visit of two or more rows, with the ``item`` of the second as ``next_item``.

    Rows are ordered by ``ts`` and then ``row_id``, which also names copies of
    one row; they count once. Each key's time line is cut into spans that are
    ordered apart. Rows within ``gap_seconds`` of a span's edge also serve the
    neighbouring span as context, so a busy key spreads over many tasks and no
    second pass has to stitch the spans.
    """
    s = F.col("_s")
    around = F.array_distinct(F.array(*[F.floor((s + d) / span_seconds) for d in (-gap_seconds, 0, gap_seconds)]))
    placed = rows.withColumn("_s", wall_seconds(ts)).withColumn("_span", F.explode(around)).repartition(key, "_span")
    order = Window.partitionBy(key, "_span").orderBy(ts, *row_id)
    seen = (
        placed.dropDuplicates([key, "_span", *row_id])
        .withColumn("_before", F.lag("_s").over(order))
        .withColumn("_after", F.lead(F.struct("_s", item)).over(order))
    )
    starts = F.col("_before").isNull() | (s - F.col("_before") > gap_seconds)
    goes_on = F.col("_after._s") - s <= gap_seconds
    found = seen.where((F.col("_span") == F.floor(s / span_seconds)) & starts & goes_on)
    return found.select(*rows.columns, F.col(f"_after.{item}").alias("next_item"))
