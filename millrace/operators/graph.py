"""Graph jobs on vertex/edge DataFrames.

The iterative jobs run a driver loop of distributed rounds. Each round's
state is cut from its lineage by a reliable checkpoint (or by writing it
to a folder), so a long run neither re-computes earlier rounds nor loses
them with an executor; only a frontier count per round reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.common import (
    delete_folder, drop_work_table, materialize, save_bucketed, saved, saved_counted, saved_measured,
)
from millrace.operators.components import components
from millrace.operators.ranking import value_positions
from millrace.session import checkpoint_root, work_dir

UNREACHED, FRONTIER, EXPANDED = 0, 1, 2
#: Edges of one vertex that may lie in one bucket.
PART_EDGES = 100_000
#: Rounds after which the improved vertices are merged into the table of all.
MERGE_ROUNDS = 8


class RoundLimitExceeded(RuntimeError):
    """The frontier was still non-empty after the allowed number of rounds."""


class NegativeCycle(RoundLimitExceeded):
    """No number of rounds would do: every turn through a cycle makes its vertices cheaper."""


def relax_round(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One relaxation round: ``id, distance, state``.

    Frontier vertices offer ``distance + weight`` to each edge target. A
    vertex whose best offer is strictly below its distance (NULL is above
    everything) takes it and joins the frontier; a frontier vertex that does
    not improve becomes expanded; an offered target without a row appears.
    """
    offers = (
        vertices.where((F.col("state") == FRONTIER) & F.col("distance").isNotNull())
        .select(F.col("id").alias("src"), "distance")
        .join(edges, "src")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.min(F.col("distance") + F.col("weight")).alias("best"))
    )
    joined = vertices.select("id", "distance", "state").join(offers, "id", "full_outer")
    improved = F.col("best").isNotNull() & (F.col("distance").isNull() | (F.col("best") < F.col("distance")))
    return joined.select(
        "id",
        F.when(improved, F.col("best")).otherwise(F.col("distance")).alias("distance"),
        F.when(improved, F.lit(FRONTIER))
        .when(F.col("state") == FRONTIER, F.lit(EXPANDED))
        .otherwise(F.col("state"))
        .cast("int")
        .alias("state"),
    )


def hub_parts(edges: DataFrame, part_edges: int = PART_EDGES) -> DataFrame:
    """Vertices with more than ``part_edges`` outgoing edges and the number of parts for these: ``id, parts``."""
    degrees = edges.groupBy(F.col("src").alias("id")).agg(F.ceil(F.count("*") / part_edges).cast("int").alias("parts"))
    return degrees.where("parts > 1")


def spread_edges(edges: DataFrame, hubs: DataFrame, buckets: int) -> tuple[DataFrame, str]:
    """Save ``edges`` bucketed by ``src`` and ``part``; returns the table and its name.

    The edges of a hub (``hub_parts``) are dealt to its parts by their target, so they
    lie in as many buckets and no task gets them all. Other vertices have part 0 alone.
    """
    parts = F.coalesce("parts", F.lit(1))
    parted = edges.join(hubs.withColumnRenamed("id", "src"), "src", "left").select(
        "src", F.pmod(F.xxhash64("dst"), parts).cast("int").alias("part"), "dst", "weight"
    )
    return save_bucketed(parted.repartition(buckets, "src", "part"), ["src", "part"], buckets)


def improvements(frontier: DataFrame, edges: DataFrame, known: DataFrame, recent: DataFrame | None) -> DataFrame:
    """Vertices that the frontier offers a smaller distance: ``id, distance, via, parts``.

    ``frontier`` has ``id, distance, parts``, ``edges`` is from ``spread_edges``, and
    ``known`` has a row for every vertex. Distances in ``recent`` count as well. ``via`` is
    the vertex that the best offer comes from. All sides grow with the graph, so they are
    merged in place; a broadcast in every round would send them all through the driver.
    """
    sent = frontier.select(F.col("id").alias("src"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), "distance")
    offer = F.struct((F.col("distance") + F.col("weight")).alias("distance"), F.col("src").alias("via"))
    offers = sent.hint("merge").join(edges, ["src", "part"]).groupBy(F.col("dst").alias("id")).agg(F.min(offer).alias("best"))
    held = offers.hint("merge").join(known.select("id", "parts", F.col("distance").alias("held")), "id")
    if recent is not None:
        newer = recent.groupBy("id").agg(F.min("distance").alias("newer"))
        held = held.join(newer.hint("merge"), "id", "left").withColumn("held", F.least("held", "newer"))
    better = held.where("held IS NULL OR best.distance < held")
    return better.select("id", "best.distance", "best.via", "parts")


def has_cycle(links: DataFrame) -> bool:
    """Whether links that lead from each ``id`` to one other, ``via``, run in a circle anywhere.

    Every round doubles the length of the steps and drops those that end. Steps as
    long as there are links can only go round.
    """
    spark = links.sparkSession
    steps, total, folder = saved_counted(links.select("id", "via"))
    left, length = total, 1
    while left and length <= total:
        onward = steps.select(F.col("id").alias("via"), F.col("via").alias("_next"))
        longer, left, made = saved_counted(steps.join(onward, "via").select("id", F.col("_next").alias("via")))
        delete_folder(spark, folder)
        steps, folder, length = longer, made, 2 * length
    delete_folder(spark, folder)
    return left > 0


def frontier_size(vertices: DataFrame) -> DataFrame:
    """One row ``n``: vertices in the frontier (0 means converged)."""
    return vertices.agg(F.count_if(F.col("state") == FRONTIER).alias("n"))


def with_edge_targets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add unreached rows for edge targets that have no vertex row."""
    targets = edges.select(F.col("dst").alias("id")).distinct()
    missing = targets.join(vertices.select("id").hint("merge"), "id", "left_anti").select(
        "id", F.lit(None).cast("bigint").alias("distance"), F.lit(UNREACHED).alias("state")
    )
    return vertices.select("id", "distance", "state").unionByName(missing)


def _current(known: DataFrame, recent: DataFrame | None, newest: int) -> DataFrame:
    """``id, distance, state, parts`` once the rounds in ``recent`` are done; the vertices of ``newest`` are the frontier."""
    if recent is None:
        return known
    newer = recent.groupBy("id").agg(F.min("distance").alias("newer"), F.max("round").alias("round"))
    state = (
        F.when(F.col("round") == newest, FRONTIER)
        .when(F.col("round").isNotNull() | (F.col("state") == FRONTIER), EXPANDED)
        .otherwise(F.col("state"))
    )
    joined = known.join(newer.hint("merge"), "id", "left")
    return joined.select("id", F.coalesce("newer", "distance").alias("distance"), state.cast("int").alias("state"), "parts")


def iterate_to_fixpoint(
    vertices: DataFrame,
    edges: DataFrame,
    max_rounds: int | None = None,
    on_round=None,
    start_round: int = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Relax until the frontier is empty; return the final ``id, distance``.

    ``vertices`` must include a row for every edge target (``with_edge_targets``).
    A round writes only the vertices that it improves. Every ``MERGE_ROUNDS`` rounds
    these are merged into the table of all vertices. That table is bucketed by ``id``
    and the edges by their source, so a round moves only the frontier and the
    pre-aggregated offers. There are ``buckets`` buckets, by default as many as
    the session has shuffle partitions. All work tables are gone at the end.

    More than ``max_rounds`` rounds raise ``RoundLimitExceeded``. A reachable cycle of
    negative weight raises ``NegativeCycle``: the vertices on it are improved again and
    again, each from the one before it, so the links between the vertices improved
    lately run in a circle. They are searched after 16, 32, 64, ... rounds, if there are
    negative weights at all. Nothing partial is returned.

    ``on_round(i, state)`` may write every round's ``id, distance, state`` and return
    them as read back.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hubs, _, hub_folder = saved_counted(hub_parts(edges))
    edges, edge_table = spread_edges(edges, hubs, buckets)
    negative = not edges.where("weight < 0").isEmpty()
    tables, folders = [edge_table], [hub_folder]

    def with_parts(state: DataFrame) -> DataFrame:
        return state.join(hubs, "id", "left").select("id", "distance", "state", F.coalesce("parts", F.lit(1)).alias("parts"))

    def keep(state: DataFrame) -> DataFrame:
        table, name = save_bucketed(state.repartition(buckets, "id"), "id", buckets)
        for old in tables[1:]:
            drop_work_table(spark, old)
        tables[1:] = [name]
        return table

    try:
        known = keep(with_parts(vertices))
        frontier = known.where((F.col("state") == FRONTIER) & F.col("distance").isNotNull()).select("id", "distance", "parts")
        going, done, checked, recent, links = not frontier.isEmpty(), start_round, start_round, None, None
        while going:
            if max_rounds is not None and done >= max_rounds:
                raise RoundLimitExceeded(f"frontier not empty after {max_rounds} rounds")
            done += 1
            better = improvements(frontier, edges, known, recent).withColumn("round", F.lit(done))
            better, going, folder = saved_counted(better)
            folders.append(folder)
            frontier = better.select("id", "distance", "parts")
            recent = better if recent is None else recent.union(better)
            links = better if links is None else links.union(better)
            if on_round:
                known, recent = with_parts(on_round(done, _current(known, recent, done).drop("parts"))), None
            elif going and done % MERGE_ROUNDS == 0:
                known, recent = keep(_current(known, recent, done)), None
            if negative and going and done - start_round >= max(16, 2 * (checked - start_round)):
                if has_cycle(links.groupBy("id").agg(F.max_by("via", "round").alias("via"))):
                    raise NegativeCycle(f"a cycle of negative weight is reachable; found after {done} rounds")
                checked, links = done, None
        return saved(_current(known, recent, done).select("id", "distance"))
    finally:
        for table in tables:
            drop_work_table(spark, table)
        for folder in folders:
            delete_folder(spark, folder)


def converged_state(final: DataFrame, given: DataFrame) -> DataFrame:
    """State column of a converged graph: expanded when reached or ``given`` as frontier, unreached otherwise."""
    frontier = given.where(F.col("state") == FRONTIER).select("id", F.lit(True).alias("_given")).distinct()
    expanded = F.col("distance").isNotNull() | F.col("_given").isNotNull()
    return final.join(frontier, "id", "left").select(
        "id", "distance", F.when(expanded, F.lit(EXPANDED)).otherwise(F.lit(UNREACHED)).alias("state")
    )


def shortest_paths(vertices: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Smallest distance from any frontier vertex to every vertex: ``id, distance``.

    Sources are the state-1 rows at their given distance. Vertices that are
    only edge targets are included; unreachable ones keep a NULL distance.
    """
    final = iterate_to_fixpoint(with_edge_targets(vertices, edges), edges, max_rounds)
    return final.select("id", "distance")


#: Factor between a distance and a hop in the combined cost of a route.
HOPS = 1 << 40


def shortest_routes(vertices: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """The cheapest route to every reached vertex: ``id, distance, route``.

    Among equally cheap routes the one with the fewest edges counts, then the
    one with the smaller id at the first difference, read backwards. Weights
    may be zero or negative; a reachable cycle of negative weight raises
    ``NegativeCycle``.

    Distance and hops are one exact number, ``distance * HOPS + hops``, so the
    shortest-path loop settles both at once. The vertex before each one is then
    the smallest whose edge fits that cost, and routes are put together by
    doubling: every round joins each unfinished piece to the piece before it,
    so a route of ``n`` edges takes about ``log2(n)`` rounds.
    """

    def scaled(value: str) -> Column:
        return F.col(value).cast("decimal(38,0)") * F.lit(HOPS).cast("decimal(13,0)")

    def exact(cost: Column) -> Column:
        return cost.cast("decimal(38,0)")

    start = vertices.select("id", exact(scaled("distance")).alias("distance"), "state")
    start = start.withColumn("distance", F.when(F.col("state") == FRONTIER, F.col("distance")))
    steps = edges.select("src", "dst", exact(scaled("weight") + 1).alias("weight"))
    final = iterate_to_fixpoint(with_edge_targets(start, steps), steps, max_rounds)
    costs = saved(final.where("distance IS NOT NULL").select("id", F.col("distance").alias("cost")))
    offers = costs.withColumnRenamed("id", "src").join(steps, "src")
    offers = offers.select("src", F.col("dst").alias("id"), exact(F.col("cost") + F.col("weight")).alias("cost"))
    before = offers.join(costs, ["id", "cost"]).groupBy("id").agg(F.min("src").alias("before"))
    hops = F.pmod("cost", F.lit(HOPS).cast("decimal(38,0)"))
    distance = F.expr(f"(cost - pmod(cost, CAST({HOPS} AS DECIMAL(38,0)))) div {HOPS}")
    routes = saved(
        costs.join(before, "id", "left").select(
            "id", distance.alias("distance"), F.when(hops > 0, F.col("before")).alias("before"), F.array("id").alias("route")
        )
    )
    while not routes.where("before IS NOT NULL").isEmpty():
        earlier = routes.select(
            F.col("id").alias("before"), F.col("before").alias("_before"), F.col("route").alias("_route")
        )
        joined = routes.join(earlier, "before", "left")
        whole = F.when(F.col("before").isNull(), F.col("route")).otherwise(F.concat("_route", "route"))
        routes = saved(joined.select("id", "distance", F.col("_before").alias("before"), whole.alias("route")))
    return routes.select("id", "distance", "route")


def graph_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """The separate parts of the graph, directions ignored: ``id, component`` (its smallest id)."""
    links = edges.where("src <> dst").select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
    ids = vertices.select("id").union(edges.select("dst")).distinct()
    least = components(links).withColumnRenamed("high", "id")
    return ids.join(least, "id", "left").select("id", F.coalesce("low", "id").alias("component"))


def hop_distances(vertices: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Fewest edges from any frontier vertex: ``id, hops`` (0 for sources)."""
    start = vertices.select(
        "id",
        F.when(F.col("state") == FRONTIER, F.lit(0).cast("bigint")).alias("distance"),
        F.when(F.col("state") == FRONTIER, F.lit(FRONTIER)).otherwise(F.lit(UNREACHED)).alias("state"),
    )
    unit = edges.select("src", "dst", F.lit(1).cast("bigint").alias("weight")).distinct()
    final = iterate_to_fixpoint(with_edge_targets(start, unit), unit, max_rounds)
    return final.select("id", F.col("distance").alias("hops"))


def reachable_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per frontier vertex: ``source, reachable, max_hops``.

    A breadth-first search runs from every source at once. Sources are numbered
    and packed 64 to a bit mask, so a vertex holds one row per 64 sources that
    reach it, and an edge passes all of them on together. Each round sends
    only bits that are new to a vertex.
    """
    spark = vertices.sparkSession
    links = edges.select("src", "dst").distinct()
    sources = vertices.where(F.col("state") == FRONTIER).select(F.col("id").alias("source")).distinct()
    places, _ = value_positions(sources, "source")
    number = F.col("start") - 1
    sources, _ = materialize(
        places.select("source", F.floor(number / 64).alias("slot"), (number % 64).cast("int").alias("bit"))
    )
    bit = F.expr("shiftleft(1L, bit)")
    seen = sources.select(F.col("source").alias("vertex"), "slot", bit.alias("mask"), bit.alias("fresh"))
    levels, hops = work_dir(spark, "levels"), 0
    while True:
        level = seen.where("fresh <> 0")
        level.groupBy("slot").agg(F.bit_or("fresh").alias("fresh")).write.parquet(f"{levels}/hops={hops}")
        sent = level.select(F.col("vertex").alias("src"), "slot", "fresh").join(links, "src")
        sent = sent.groupBy(F.col("dst").alias("vertex"), "slot").agg(F.bit_or("fresh").alias("sent"))
        merged = seen.select("vertex", "slot", "mask").join(sent, ["vertex", "slot"], "full_outer").fillna(0, ["mask", "sent"])
        seen, n_fresh = materialize(
            merged.selectExpr("vertex", "slot", "mask | sent AS mask", "sent & ~mask AS fresh"), F.col("fresh") != 0
        )
        if not n_fresh:
            break
        hops += 1
    by_bit = [F.sum(F.getbit("mask", F.lit(i))).alias(f"n{i}") for i in range(64)]
    counts = seen.groupBy("slot").agg(F.array(*by_bit).alias("counts"))
    far = spark.read.parquet(levels).select("slot", "fresh", "hops").join(sources, "slot")
    far = far.where(F.getbit("fresh", F.col("bit")) == 1).groupBy("source").agg(F.max("hops").cast("bigint").alias("max_hops"))
    return sources.join(counts, "slot").join(far, "source").select(
        "source", (F.get("counts", F.col("bit")) - 1).alias("reachable"), "max_hops"
    )


def pagerank(
    vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3, part_edges: int = PART_EDGES
) -> DataFrame:
    """Share of all random traffic that passes through each vertex: ``id, rank``; the ranks add up to 1.

    Traffic follows a random edge entry with probability ``damping`` and
    otherwise goes on at any vertex, as it does where no edge leaves. Repeated
    edges and self-loops count. Every rank is within ``tolerance`` of the exact
    one, as a share of it.

    The edges are saved once, bucketed by source, with hubs dealt to several
    parts, so a round moves only one row a vertex and pre-aggregated sums. Ranks
    are held as multiples of the mean, so none is below ``1 - damping``. If a round
    changes no rank by more than a share of that, no rank is farther than the same share
    from the exact one, however many vertices there are.

    What changes last is traffic caught in parts of the graph that it leaves only by
    chance. Each round then repeats the changes of the one before, times ``damping``. As
    soon as that holds for most of the change, all further rounds of it are added at once.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("entries"))
    leaving = edges.groupBy("src").agg(F.count("*").alias("leaving"))
    shares = pairs.join(leaving.hint("merge"), "src").select("src", "dst", (F.col("entries") / F.col("leaving")).alias("weight"))
    hubs, _, hub_folder = saved_counted(hub_parts(pairs, part_edges))
    shares, table = spread_edges(shares, hubs, int(spark.conf.get("spark.sql.shuffle.partitions")))
    try:
        ids = vertices.select("id").union(edges.select("dst")).where("id IS NOT NULL").distinct()
        start = ids.join(hubs, "id", "left").select(
            "id", F.coalesce("parts", F.lit(1)).alias("parts"), F.lit(1.0).alias("received"), F.lit(0.0).alias("change")
        )
        state, n, folder = saved_counted(start)
        received, further = float(n), damping / (1 - damping)
        rank = F.col("received") * damping + (1 - damping)
        change, repeated = F.abs("change"), F.abs(F.col("change") - damping * F.col("before"))
        for _ in range(math.ceil(math.log(tolerance * (1 - damping) / (4 * n), damping)) if n else 0):
            sent = state.select(F.col("id").alias("src"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), rank.alias("rank"))
            sent = sent.hint("merge").join(shares, ["src", "part"]).groupBy(F.col("dst").alias("id"))
            sent = sent.agg(F.sum(F.col("rank") * F.col("weight")).alias("sent"))
            new = F.coalesce("sent", F.lit(0.0))
            moved = state.withColumnRenamed("change", "before").join(sent.hint("merge"), "id", "left").select(
                "id", "parts", new.alias("received"), (new - F.col("received")).alias("change"), "before"
            )
            state, total, made = saved_measured(
                moved, F.sum("received").alias("received"), F.max(change).alias("most"), F.sum(change).alias("change"),
                F.sum(repeated).alias("other"),
            )
            delete_folder(spark, folder)
            folder, drift, received = made, total["received"] - received, total["received"]
            settled = damping * (total["most"] + abs(drift) / n) <= tolerance * (1 - damping) / (1 + 2 * tolerance)
            if not settled and total["other"] < (1 - damping) / 2 * total["change"]:
                state = state.select(
                    "id", "parts", (F.col("received") + further * F.col("change")).alias("received"), F.lit(0.0).alias("change")
                )
                received += further * drift
            rank = F.col("received") * damping + (1 - damping + damping * (1 - received / n))
            if settled:
                break
            state = state.select("id", "parts", "received", "change")
        return state.select("id", (rank / max(n, 1)).alias("rank"))
    finally:
        drop_work_table(spark, table)
        delete_folder(spark, hub_folder)


def degree_stats(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, out_degree, in_degree`` for every vertex with a row or an incoming edge."""
    out = vertices.select("id", "out_degree")
    inn = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return out.join(inn, "id", "full_outer").select(
        "id",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
    )
