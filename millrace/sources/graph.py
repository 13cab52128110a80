"""Adjacency-line graphs: ``id<TAB>distance|state|dst,weight,dst,weight,``.

``MAX`` is an infinite distance (NULL here). ``state`` is 0 unreached,
1 frontier, 2 expanded. The edge list may be empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.parse import lenient_int

INFINITY = "MAX"
_EDGE = r"(-?[0-9]+),(-?[0-9]+)"


def parse_graph(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split adjacency lines into ``vertices`` and ``edges``.

    vertices: ``id, distance, state, edge_text, out_degree``;
    edges: ``src, dst, weight`` (one row per edge entry, repeats kept).
    """
    head = F.substring_index(F.col("line"), "\t", 1)
    rest = F.expr("substr(line, length(substring_index(line, '\t', 1)) + 2)")
    parts = F.split(rest, r"\|", 3)
    vertices = lines.select(
        lenient_int(head, "bigint").alias("id"),
        F.when(F.get(parts, 0) == INFINITY, F.lit(None)).otherwise(lenient_int(F.get(parts, 0), "bigint")).alias("distance"),
        lenient_int(F.get(parts, 1), "int").alias("state"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("edge_text"),
    ).withColumn("out_degree", F.size(F.regexp_extract_all("edge_text", F.lit(_EDGE), 1)).cast("bigint"))
    edges = vertices.select(
        F.col("id").alias("src"),
        F.explode(
            F.arrays_zip(
                F.regexp_extract_all("edge_text", F.lit(_EDGE), 1).alias("d"),
                F.regexp_extract_all("edge_text", F.lit(_EDGE), 2).alias("w"),
            )
        ).alias("e"),
    ).select("src", F.col("e.d").cast("bigint").alias("dst"), F.col("e.w").cast("bigint").alias("weight"))
    return vertices, edges


def format_graph(state: DataFrame, edge_text: DataFrame) -> DataFrame:
    """Adjacency lines ``id, line`` from vertex ``state`` and each vertex's ``edge_text``.

    Vertices without an edge list get an empty one; NULL distances print as ``MAX``.
    """
    joined = state.join(edge_text.select("id", "edge_text"), "id", "left")
    line = F.concat(
        F.col("id").cast("string"),
        F.lit("\t"),
        F.coalesce(F.col("distance").cast("string"), F.lit(INFINITY)),
        F.lit("|"),
        F.col("state").cast("string"),
        F.lit("|"),
        F.coalesce(F.col("edge_text"), F.lit("")),
    )
    return joined.select("id", line.alias("line"))
