"""Questions about moments: what came last before one, and how much went on at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.time import hour_bucket, wall_seconds
from millrace.operators.common import saved


def last_before(rows: DataFrame, events: DataFrame, at: str) -> DataFrame:
    """Join every row to the latest event whose time ``at`` isn't after its own: ``row, event``.

    Both are structs; ``event`` is null if there is none. ``events`` has ``at`` as its first
    column, and among events of equal time the one with the greatest other columns
    counts, in their order. Rows without a time get no event.

    Rows and events are dealt to ranges of time, so neither a busy hour nor many
    rows of one moment meet in one task. The last event of each range, one small row, serves
    the ranges after it.
    """
    latest = events.groupBy(at).agg(F.max(F.struct(*events.columns)).alias("event"))
    joined = rows.select(F.col(at).alias("at"), F.struct("*").alias("row")).unionByName(
        latest.select(F.col(at).alias("at"), "event"), allowMissingColumns=True
    )
    # Events stand before the rows of their moment; these may spread over ranges.
    placed = joined.withColumn("place", F.when(F.col("row").isNull(), -1).otherwise(F.monotonically_increasing_id()))
    ranged = saved(placed.repartitionByRange("at", "place").withColumn("range", F.spark_partition_id()))
    upto = Window.partitionBy("range").orderBy("at", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("range").agg(F.max("event").alias("last")).select("range", F.max("last").over(earlier).alias("carried"))
    found = ranged.withColumn("near", F.last("event", ignorenulls=True).over(upto)).where("row IS NOT NULL")
    return found.join(carried, "range").select("row", F.coalesce("near", "carried").alias("event"))


def busiest_moments(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Per hour, how many intervals are open: ``hour, total, peak, peak_ts``.

    An interval is open at every second from ``start`` to ``end``, both included, and
    counts in every hour that it touches. ``peak`` is the largest number open in the
    same second and ``peak_ts`` the first second with that number. Intervals are cut
    at the hours and their ends added up per second before anything is put in
    order, so an hour is at most 3,600 rows, however many intervals it has.
    """
    first, last = wall_seconds(start), wall_seconds(end)
    hours = F.sequence(F.floor(first / 3600), F.floor(last / 3600))
    cut = intervals.select(first.alias("first"), last.alias("last"), F.explode(hours).alias("n"))
    begins = F.struct(F.greatest("first", F.col("n") * 3600).alias("second"), F.lit(1).alias("step"))
    stops = F.struct((F.col("last") + 1).alias("second"), F.lit(-1).alias("step"))
    inside = F.when(F.col("last") + 1 < (F.col("n") + 1) * 3600, F.array(begins, stops)).otherwise(F.array(begins))
    steps = cut.select("n", F.inline(inside)).groupBy("n", "second").agg(
        F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("begun")
    )
    running = F.sum("step").over(Window.partitionBy("n").orderBy("second"))
    order = F.struct(F.col("open"), -F.col("second"))
    busiest = steps.withColumn("open", running).groupBy("n").agg(F.sum("begun").alias("total"), F.max(order).alias("top"))
    moment = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, -top.col2)")
    return busiest.select(hour_bucket(moment).alias("hour"), "total", F.col("top.open").alias("peak"), moment.alias("peak_ts"))
