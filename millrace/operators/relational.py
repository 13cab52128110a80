"""Grouped aggregates, joins and sorts over typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.common import materialize, top_k
from millrace.session import checkpoint_root

# -- scores -----------------------------------------------------------------


def average_score(scores: DataFrame) -> DataFrame:
    """Integer mean per name, truncated toward zero: ``name, avg_score``."""
    return scores.groupBy("name").agg(
        F.expr("sum(CAST(score AS BIGINT)) div count(score)").alias("avg_score")
    )


def score_summary(scores: DataFrame) -> DataFrame:
    """``name, n, min_score, max_score, mean`` (exact mean as a double)."""
    return scores.groupBy("name").agg(
        F.count("score").alias("n"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        (F.sum(F.col("score").cast("bigint")) / F.count("score")).alias("mean"),
    )


# -- pairs ------------------------------------------------------------------


def group_min(pairs: DataFrame) -> DataFrame:
    """Smallest ``second`` per ``first``: ``first, min_second``."""
    return pairs.groupBy("first").agg(F.min("second").alias("min_second"))


def sort_by_key(pairs: DataFrame) -> DataFrame:
    """Every pair, ascending by ``first``.

    Order among equal ``first`` values is free, so ``second`` is added as a
    tie-breaker: the range partitioner can then split a very common ``first``
    over several tasks instead of sorting it in one.
    """
    return pairs.orderBy("first", "second")


def secondary_sort(pairs: DataFrame) -> DataFrame:
    """Distinct pairs, ascending by ``first`` then ``second``."""
    return pairs.distinct().orderBy("first", "second")


# -- usage records ------------------------------------------------------------


def traffic_totals(records: DataFrame) -> DataFrame:
    """Four sums per subscriber plus ``route`` (0 for 11-character numbers, else 1)."""
    return (
        records.where(F.col("well_formed"))
        .groupBy("msisdn")
        .agg(
            F.sum("up_packets").alias("up_packets"),
            F.sum("down_packets").alias("down_packets"),
            F.sum("up_bytes").alias("up_bytes"),
            F.sum("down_bytes").alias("down_bytes"),
        )
        .withColumn("route", F.when(F.length("msisdn") == 11, 0).otherwise(1))
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """Lines that are not well-formed usage records: ``file, offset, line``."""
    return records.where(~F.col("well_formed")).select("file", "offset", "line")


def subscriber_daily_traffic(records: DataFrame) -> DataFrame:
    """``msisdn, day, records, up_bytes, down_bytes`` per subscriber and UTC day."""
    days = F.floor(F.col("report_ms") / F.lit(86_400_000)).try_cast("int")
    rows = records.where(F.col("well_formed") & F.col("report_ms").isNotNull()).withColumn(
        "day", F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")
    )
    return (
        rows.groupBy("msisdn", "day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("up_bytes").alias("up_bytes"),
            F.sum("down_bytes").alias("down_bytes"),
        )
    )


def top_subscribers(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` subscribers with most bytes: ``rank, msisdn, total_bytes``."""
    totals = traffic_totals(records).select("msisdn", (F.col("up_bytes") + F.col("down_bytes")).alias("total_bytes"))
    return top_k(totals, k, [F.col("total_bytes").desc(), F.col("msisdn").asc()])


def subscriber_peak_hours(records: DataFrame) -> DataFrame:
    """Each subscriber's UTC hour of day with the most bytes: ``msisdn, peak_hour, bytes``.

    Bytes are up plus down over well-formed lines with a report time; equal
    totals go to the earlier hour. Summed per (subscriber, hour) first, then
    the best hour is one aggregate per subscriber.
    """
    hour = F.pmod(F.floor(F.col("report_ms") / F.lit(3_600_000)), F.lit(24)).cast("int")
    per_hour = (
        records.where(F.col("well_formed") & F.col("report_ms").isNotNull())
        .groupBy("msisdn", hour.alias("hour"))
        .agg(F.sum(F.col("up_bytes") + F.col("down_bytes")).alias("bytes"))
    )
    best = per_hour.groupBy("msisdn").agg(F.max(F.struct(F.col("bytes"), (-F.col("hour")).alias("neg_hour"))).alias("_b"))
    return best.select("msisdn", (-F.col("_b.neg_hour")).alias("peak_hour"), F.col("_b.bytes").alias("bytes"))


def site_type_traffic(records: DataFrame) -> DataFrame:
    """``site_type, records, up_bytes, down_bytes, subscribers`` per site type.

    Counted per (site type, subscriber) first, so the distinct subscriber
    count and the sums share one pre-aggregated shuffle.
    """
    per_sub = (
        records.where(F.col("well_formed"))
        .groupBy("site_type", "msisdn")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("up_bytes").alias("ub"), F.sum("down_bytes").alias("db"))
    )
    return per_sub.groupBy("site_type").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.sum("ub").cast("bigint").alias("up_bytes"),
        F.sum("db").cast("bigint").alias("down_bytes"),
        F.count("msisdn").alias("subscribers"),
    )


# -- factories and addresses ------------------------------------------------


def join_tables(factories: DataFrame, addresses: DataFrame) -> DataFrame:
    """Inner many-to-many join on ``address_id``: ``factoryname, addressname``."""
    return factories.join(addresses, "address_id").select("factoryname", "addressname")


def unmatched_factories(factories: DataFrame, addresses: DataFrame) -> DataFrame:
    """Factories whose address id matches no address: ``factoryname, address_id``."""
    known = addresses.select("address_id").where(F.col("address_id").isNotNull())
    unmatched = factories.join(known, "address_id", "left_anti")
    return unmatched.select("factoryname", "address_id")


def factories_per_address(factories: DataFrame, addresses: DataFrame) -> DataFrame:
    """``address_id, names, n_factories`` for every known address, zero included."""
    names = addresses.groupBy("address_id").agg(F.countDistinct("addressname").alias("names"))
    counts = factories.groupBy("address_id").agg(F.count(F.lit(1)).alias("n_factories"))
    return names.join(counts, "address_id", "left").select(
        "address_id", "names", F.coalesce("n_factories", F.lit(0)).alias("n_factories")
    )


# -- family -------------------------------------------------------------------


def grandparents(pairs: DataFrame) -> DataFrame:
    """Two-hop self-join, one row per path: ``grandchild, grandparent``."""
    a = pairs.select(F.col("child").alias("grandchild"), F.col("parent").alias("mid"))
    b = pairs.select(F.col("child").alias("mid"), F.col("parent").alias("grandparent"))
    return a.join(b, "mid").select("grandchild", "grandparent")


def children_counts(pairs: DataFrame) -> DataFrame:
    """``parent, children, rows``: distinct children and rows per parent."""
    per_child = pairs.groupBy("parent", "child").agg(F.count(F.lit(1)).alias("n"))
    return per_child.groupBy("parent").agg(
        F.count("child").alias("children"), F.sum("n").cast("bigint").alias("rows")
    )


def ancestors(pairs: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Every (person, ancestor) with the fewest generations between them.

    Path doubling: once all pairs up to ``span`` generations apart are known,
    every pair up to twice as far goes through a person exactly ``span``
    above its start. So a round extends only the pairs of that depth, and the
    search ends when there are none; a deep hierarchy needs about log2(depth)
    rounds, and a cycle ends too. Each round is written once with a reliable
    checkpoint, so lineage stays one round long.
    """
    spark = pairs.sparkSession
    checkpoint_root(spark)
    links = pairs.where(F.col("child").isNotNull() & F.col("parent").isNotNull()).select(
        F.col("child").alias("person"), F.col("parent").alias("ancestor"), F.lit(1).alias("depth")
    )
    known, farthest = materialize(links.distinct())
    span = 1
    while farthest:
        if max_rounds is not None and span >= 2**max_rounds:
            raise RuntimeError(f"ancestor closure did not finish within {max_rounds} rounds")
        left = known.where(F.col("depth") == span).select("person", F.col("ancestor").alias("mid"))
        right = known.select(F.col("person").alias("mid"), "ancestor", (F.col("depth") + span).alias("depth"))
        longer = left.join(right, "mid").select("person", "ancestor", "depth")
        merged = known.unionByName(longer).groupBy("person", "ancestor").agg(F.min("depth").alias("depth"))
        span *= 2
        known, farthest = materialize(merged, F.col("depth") == span)
    return known


def copies_compared(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows that two tables of the same columns don't hold equally often, with ``first_copies`` and ``second_copies``.

    Nulls equal each other. Copies are counted before the shuffle, so a row that
    occurs very often travels as one count per task.
    """
    rows = first.withColumn("_second", F.lit(0)).unionByName(second.withColumn("_second", F.lit(1)))
    counts = rows.groupBy(*first.columns).agg(
        F.count_if(F.col("_second") == 0).alias("first_copies"), F.count_if(F.col("_second") == 1).alias("second_copies")
    )
    return counts.where("first_copies <> second_copies")


def allowance_used_up(records: DataFrame, allowance: int = 10_000_000) -> DataFrame:
    """When each subscriber's traffic of a UTC month reaches ``allowance`` bytes.

    ``msisdn, month, used_up_at, file, offset, extra_bytes``: time and place of the first
    record at which the running total is at least the allowance, and the bytes of the
    month beyond it. Running totals are taken per hour and start from the sums of the
    hours before, so a very busy number spreads over many tasks.
    """
    day = F.date_from_unix_date(F.floor(F.col("report_ms") / F.lit(86_400_000)).try_cast("int"))
    rows = records.where(F.col("well_formed") & F.col("report_ms").isNotNull()).select(
        "msisdn", F.date_format(day, "yyyy-MM").alias("month"), F.floor(F.col("report_ms") / F.lit(3_600_000)).alias("hour"),
        "report_ms", "file", "offset", (F.col("up_bytes") + F.col("down_bytes")).alias("sent"),
    )
    month = Window.partitionBy("msisdn", "month")
    before = F.coalesce(F.sum("sent").over(month.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = rows.groupBy("msisdn", "month", "hour").agg(F.sum("sent").alias("sent")).select(
        "msisdn", "month", "hour", before.alias("before"), F.sum("sent").over(month).alias("whole")
    )
    order = Window.partitionBy("msisdn", "month", "hour").orderBy("report_ms", "file", "offset")
    running = F.sum("sent").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = rows.withColumn("running", running).join(hours, ["msisdn", "month", "hour"]).where(F.col("before") + F.col("running") >= allowance)
    first = reached.groupBy("msisdn", "month").agg(F.min(F.struct("report_ms", "file", "offset")).alias("at"), F.max("whole").alias("whole"))
    return first.select(
        "msisdn", "month", F.timestamp_millis("at.report_ms").alias("used_up_at"), "at.file", "at.offset",
        (F.col("whole") - allowance).alias("extra_bytes"),
    )
