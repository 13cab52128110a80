"""Shortest-path reports over adjacency-line graphs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import graph as ops
from millrace.sources.graph import format_graph, parse_graph
from millrace.sources.lines import read_line_table, read_lines, read_text_lines, table_path

GRAPH_TABLE = "graph_lines"
ROAD_TABLE = "road_lines"


def graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The ``(vertices, edges)`` parsed from the adjacency lines."""
    return parse_graph(read_line_table(spark, table_path(root, GRAPH_TABLE)))


def graph_relax_round(spark: SparkSession, root: str) -> DataFrame:
    """One relaxation round from the given graph state: ``id, distance, state``."""
    vertices, edges = graph(spark, root)
    return ops.relax_round(vertices, edges)


def frontier_size(spark: SparkSession, root: str) -> DataFrame:
    """Number of frontier vertices (0 means converged)."""
    vertices, _ = graph(spark, root)
    return ops.frontier_size(vertices)


def shortest_paths(spark: SparkSession, root: str) -> DataFrame:
    """Shortest distance from the frontier vertices to every vertex."""
    vertices, edges = graph(spark, root)
    return ops.shortest_paths(vertices, edges)


def graph_export(spark: SparkSession, root: str) -> DataFrame:
    """Converged state as adjacency lines: ``id, line``."""
    vertices, edges = graph(spark, root)
    final = ops.iterate_to_fixpoint(ops.with_edge_targets(vertices, edges), edges)
    return format_graph(ops.converged_state(final, vertices), vertices)


def shortest_path_routes(spark: SparkSession, root: str) -> DataFrame:
    """The cheapest route to every reached vertex of the link and road graphs together."""
    links, roads = (read_line_table(spark, table_path(root, name)) for name in (GRAPH_TABLE, ROAD_TABLE))
    return ops.shortest_routes(*parse_graph(links.union(roads)))


def graph_components(spark: SparkSession, root: str) -> DataFrame:
    """The separate parts of the graph: the smallest connected id of every vertex."""
    return ops.graph_components(*graph(spark, root))


def graph_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every vertex: the share of random traffic along the edges that passes through it."""
    return ops.pagerank(*graph(spark, root))


def graph_degree_stats(spark: SparkSession, root: str) -> DataFrame:
    """Out-degree and in-degree of every vertex."""
    vertices, edges = graph(spark, root)
    return ops.degree_stats(vertices, edges)


def hop_distances(spark: SparkSession, root: str) -> DataFrame:
    """Fewest edges from any frontier vertex to every vertex."""
    vertices, edges = graph(spark, root)
    return ops.hop_distances(vertices, edges)


def reachable_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vertices reachable from each frontier vertex and the farthest hop count."""
    vertices, edges = graph(spark, root)
    return ops.reachable_counts(vertices, edges)


# ---------------------------------------------------------------------------
# The resumable batch job.


def _completed_round(spark: SparkSession, work_dir: str) -> int:
    try:
        last = spark.read.parquet(f"{work_dir}/_rounds").agg(F.max("round")).first()[0]
    except AnalysisException:
        return 0
    return int(last or 0)


def run_shortest_paths(
    spark: SparkSession,
    input_path: str,
    work_dir: str,
    output: str,
    max_rounds: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Iterate to convergence, writing every finished round as adjacency lines.

    Round ``i`` is written to ``<work_dir>/round-<i>`` and then recorded in
    ``<work_dir>/_rounds``; the next round reads the written lines, so a
    restarted run continues from the last recorded round with the same
    result. The converged graph is written to ``output`` as adjacency lines
    and returned as ``id, distance``. Exceeding ``max_rounds`` raises before
    anything is written to ``output``.
    """
    vertices, edges = parse_graph(read_lines(spark, input_path, fmt))
    edge_text = vertices.select("id", "edge_text")
    done = _completed_round(spark, work_dir)
    if done:
        state = parse_graph(read_text_lines(spark, f"{work_dir}/round-{done}"))[0].select("id", "distance", "state")
    else:
        state = ops.with_edge_targets(vertices, edges)

    def persist(i: int, nxt: DataFrame) -> DataFrame:
        path = f"{work_dir}/round-{i}"
        format_graph(nxt, edge_text).select("line").write.mode("overwrite").text(path)
        spark.createDataFrame([(i,)], "round int").write.mode("append").parquet(f"{work_dir}/_rounds")
        return parse_graph(read_text_lines(spark, path))[0].select("id", "distance", "state")

    final = ops.iterate_to_fixpoint(state, edges, max_rounds, on_round=persist, start_round=done)
    format_graph(ops.converged_state(final, vertices), edge_text).select("line").write.mode("overwrite").text(output)
    return final.select("id", "distance")


# ---------------------------------------------------------------------------
# DuckDB statements over the same tables.

_GRAPH = (
    "WITH v AS (SELECT CAST(split_part(line, chr(9), 1) AS BIGINT) AS id, "
    "split_part(substr(line, length(split_part(line, chr(9), 1)) + 2), '|', 1) AS d, "
    "CAST(split_part(substr(line, length(split_part(line, chr(9), 1)) + 2), '|', 2) AS INTEGER) AS state, "
    "split_part(substr(line, length(split_part(line, chr(9), 1)) + 2), '|', 3) AS edge_text FROM graph_lines), "
    "vx AS (SELECT id, CASE WHEN d = 'MAX' THEN NULL ELSE CAST(d AS BIGINT) END AS distance, state, edge_text FROM v), "
    "e AS (SELECT id AS src, CAST(unnest(regexp_extract_all(edge_text, '(-?[0-9]+),(-?[0-9]+)', 1)) AS BIGINT) AS dst, "
    "CAST(unnest(regexp_extract_all(edge_text, '(-?[0-9]+),(-?[0-9]+)', 2)) AS BIGINT) AS weight FROM vx)\n"
)
FRONTIER_SIZE_SQL = _GRAPH + "SELECT count(*) FILTER (WHERE state = 1) AS n FROM vx"
GRAPH_DEGREE_STATS_SQL = _GRAPH + (
    ", o AS (SELECT id, CAST(len(regexp_extract_all(edge_text, '(-?[0-9]+),(-?[0-9]+)', 1)) AS BIGINT) AS out_degree FROM vx), "
    "i AS (SELECT dst AS id, count(*) AS in_degree FROM e GROUP BY dst) "
    "SELECT coalesce(o.id, i.id) AS id, coalesce(o.out_degree, 0) AS out_degree, coalesce(i.in_degree, 0) AS in_degree "
    "FROM o FULL OUTER JOIN i ON o.id = i.id"
)
GRAPH_RELAX_ROUND_SQL = _GRAPH + (
    ", offers AS (SELECT e.dst AS id, min(vx.distance + e.weight) AS best FROM vx JOIN e ON vx.id = e.src "
    "WHERE vx.state = 1 AND vx.distance IS NOT NULL GROUP BY e.dst) "
    "SELECT coalesce(vx.id, offers.id) AS id, "
    "CASE WHEN best IS NOT NULL AND (distance IS NULL OR best < distance) THEN best ELSE distance END AS distance, "
    "CAST(CASE WHEN best IS NOT NULL AND (distance IS NULL OR best < distance) THEN 1 WHEN state = 1 THEN 2 ELSE state END AS INTEGER) AS state "
    "FROM vx FULL OUTER JOIN offers ON vx.id = offers.id"
)
