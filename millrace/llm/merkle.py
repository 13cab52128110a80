"""Manifest of a data set as a hash tree, with a proof for every record.

Digests are SHA-256 in lower-case hexadecimal; an inner node is the digest of its
children's digests, joined. The tree is worked through in the order of its nodes'
labels (time-forward): every node sends its digest to its parent by a priority
queue, which hands a node its children's digests when its turn comes. A second
sweep in reverse order takes the proofs from the top down to the records. Blocks of
some levels are worked through apart; between them, digests and proofs travel as
tables, which Spark sorts by label and keeps on disk however large they are.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.common import saved

FANOUT = 8
BLOCK_LEVELS = 4
NO_PROOF = "CAST(array() AS array<struct<before:string,after:string>>)"


def record_digest(*values: Column) -> Column:
    """Digest of a record: each value as its length in UTF-8 bytes, a colon and its text; a null as ``-``."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that follows from a record's digest and its proof."""
    return F.aggregate(proof, digest, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]).cast("binary"), 256))


def _levels(size: int) -> int:
    """Levels above so many nodes, up to the single top; those of one block at most."""
    levels = 0
    while size > 1 and levels < BLOCK_LEVELS:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def _sweep(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The top digest over ``levels`` levels, and the children's digests of each node by its label (level, place)."""
    queue = [((1, n // FANOUT), n, digest) for n, digest in enumerate(digests)]  # to whom, from which place, what
    children: dict[tuple[int, int], list[str]] = {}
    while levels and queue:
        label = queue[0][0]
        received = []
        while queue and queue[0][0] == label:
            received.append(heapq.heappop(queue)[2])
        children[label] = received
        level, place = label
        digest = sha256("".join(received).encode()).hexdigest()
        if level == levels:
            return digest, children
        heapq.heappush(queue, ((level + 1, place // FANOUT), place, digest))
    return digests[0], children


def _top(block: pa.Table) -> pa.Table:
    block = block.sort_by("position")
    size = block["size"][0].as_py()
    digest, _ = _sweep(block["digest"].to_pylist(), _levels(size))
    return pa.table(
        {"part": block["part"][:1], "position": block["block"][:1], "size": [-(-size // FANOUT**BLOCK_LEVELS)], "digest": [digest]}
    )


def _proofs(block: pa.Table, top: pa.Table) -> pa.Table:
    """Every node of a block with its way to the root: its siblings in the block, then the proof of the block's top."""
    block = block.sort_by("position")
    digests, levels = block["digest"].to_pylist(), _levels(block["size"][0].as_py())
    _, children = _sweep(digests, levels)
    ways = {(levels, 0): top["proof"][0].as_py()}
    for label in sorted(children, reverse=True):
        level, place = label
        digests, way = children[label], ways.pop(label)
        for n in range(len(digests)):
            step = {"before": "".join(digests[:n]), "after": "".join(digests[n + 1 :])}
            ways[level - 1, place * FANOUT + n] = [step, *way]
    proof = pa.array([ways[0, n] for n in range(len(block))], top.schema.field("proof").type)
    block = block.drop(["block"]).append_column("proof", proof)
    for name in ("subroot", "root"):
        block = block.append_column(name, pa.array([top[name][0].as_py()] * len(block), pa.string()))
    return block


def _prove(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``proof``, ``subroot`` and ``root`` to ``part, position, size, digest, ...``.

    ``finish`` adds them to the tops of the parts.
    """
    blocks = nodes.withColumn("block", F.expr(f"position div {FANOUT ** BLOCK_LEVELS}"))
    tops = saved(blocks.groupBy("part", "block").applyInArrow(_top, "part string, position bigint, size bigint, digest string"))
    higher = tops.where("size > 1").limit(1).count() > 0
    proven = saved((_prove(tops, finish) if higher else finish(tops)).select("part", F.col("position").alias("block"), "proof", "subroot", "root"))
    schema = StructType([*nodes.schema.fields, *proven.schema.fields[2:]])
    names = [f.name for f in to_arrow_schema(schema)]

    def deliver(block: pa.Table, top: pa.Table) -> pa.Table:
        return _proofs(block, top).select(names)

    return blocks.groupBy("part", "block").cogroup(proven.groupBy("part", "block")).applyInArrow(deliver, schema)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their ``position`` from 0 within their ``part`` in the given order, and the part's ``size``."""
    keys = ["part", *order]
    ranged = rows.withColumn("seq", F.monotonically_increasing_id()).repartitionByRange(*keys, "seq")
    ranged = saved(ranged.sortWithinPartitions(*keys, "seq").withColumn("seq", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("range", F.shiftright("seq", 33))
    runs = ranged.groupBy("part", "range").agg(F.count("*").alias("n"), F.min("seq").alias("first"))
    whole = Window.partitionBy("part")
    before = F.coalesce(F.sum("n").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.select("part", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return ranged.join(starts, ["part", "range"]).withColumn("position", F.col("seq") + F.col("shift")).drop("range", "seq", "shift")


def merkle_manifest(records: DataFrame, part: str = "lang", order: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """``records`` with ``subroot``, ``root`` and ``proof``; other columns stay.

    Within each part (null is one too) the digests ascend by ``order``, null first;
    eight at a time are hashed together, level by level, until one is left: the
    part's ``subroot``. The subroots, ordered by part, lead to the ``root`` alike.
    ``proof`` has one step per level, the digests of the node's siblings ``before`` and
    ``after`` it, so that ``folded_root`` finds the root. Records with the same order
    value follow each other as they are read. An empty table gives no rows.

    Only the columns of ``records`` travel, so leave texts out of it.
    """
    rows = records.select(
        F.coalesce(F.concat(F.lit("="), F.col(part)), F.lit("")).alias("part"), F.col(order).alias("key"),
        F.col(digest).alias("digest"), F.struct("*").alias("record"),
    )

    def join_parts(tops: DataFrame) -> DataFrame:
        parts = _placed(tops.select(F.lit("").alias("part"), "digest", F.col("part").alias("name")), ["name"])
        root = lambda top: top.select("*", F.expr(NO_PROOF).alias("proof"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
        found = _prove(parts, root)
        return found.select(F.col("name").alias("part"), F.lit(0).cast("long").alias("position"), "proof", F.col("digest").alias("subroot"), "root")

    return _prove(_placed(rows, ["key"]).drop("key"), join_parts).select("record.*", "subroot", "root", "proof")
