"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered index."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from millrace.operators.components import components
from millrace.llm.rows import scan_texts
from millrace.operators.common import saved

SEED = 42
FAN_OUT = 16
#: Fingerprints that may agree on a mask before its group is split by more bits.
GROUP_ROWS = 100_000
#: Times that fingerprints are split by agreeing bits: twice always, then only large groups.
SPLITS = 4
#: Pairs of a fingerprint and an index node examined at once, per task.
FRONTIER = 2_000_000


def simhash(text: str, width: int = 3) -> int:
    """64-bit fingerprint over shingles of ``width`` words, as a signed integer; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    cuts = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in cuts], "<u8")
    set_bits = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def agreement_masks(max_bits: int, depth: int = SPLITS) -> list[int]:
    """Bit masks in a tree: every pair within ``max_bits`` bits that agrees on a mask agrees on one of its children.

    A mask's other bits form ``max_bits + 1`` blocks, of which one has no
    differing bit; each child adds one block. The list starts with the empty
    mask; the children of entry ``i`` are the entries from ``i * (max_bits + 1) + 1`` on.
    """
    masks, level = [0], [0]
    for _ in range(depth):
        free = [[bit for bit in range(64) if not mask >> bit & 1] for mask in level]
        level = [
            mask | sum(1 << int(bit) for bit in block)
            for mask, bits in zip(level, free) for block in np.array_split(bits, max_bits + 1)
        ]
        masks += level
    return masks


class GrayIndex:
    """A hierarchy over fingerprints sorted by group and Gray rank.

    Neighbours in Gray order share many bits. Every node holds the bits on
    which all fingerprints below it agree, save those its parent already holds,
    so a search adds up differences on its way down and drops a whole node
    once they exceed the limit.
    """

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        self.codes = codes
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        sizes = np.diff(np.r_[starts, len(codes)])
        self.sizes = np.repeat(sizes, sizes)
        bits, mask = codes, np.full(len(codes), ~np.uint64(0))
        last = np.arange(len(codes))
        levels = [(bits, mask, last, None)]
        while len(bits) > len(starts):
            place = np.arange(len(bits)) - np.repeat(starts_at := np.r_[0, np.cumsum(sizes)[:-1]], sizes)
            first = np.flatnonzero(place % FAN_OUT == 0)
            same = np.bitwise_and.reduceat(mask, first)
            same &= ~(np.bitwise_or.reduceat(bits, first) ^ np.bitwise_and.reduceat(bits, first))
            bits, mask = bits[first] & same, same
            children = np.c_[first, np.r_[first[1:], len(place)]]
            last = last[children[:, 1] - 1]
            levels.append((bits, mask, last, children))
            sizes = -(-sizes // FAN_OUT)
        self.levels = levels[::-1]
        self.root = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(codes)]))

    def pairs(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, later member of its group)`` that differ in at most ``max_bits`` bits."""
        nodes, differ, seen = self.root[queries], np.zeros(len(queries), np.int64), np.zeros(len(queries), np.uint64)
        for level, (bits, mask, last, children) in enumerate(self.levels):
            differ = differ + np.bitwise_count((self.codes[queries] ^ bits[nodes]) & mask[nodes] & ~seen)
            keep = (differ <= max_bits) & (last[nodes] > queries)
            queries, nodes, differ = queries[keep], nodes[keep], differ[keep]
            if children is None:
                return queries, nodes
            seen = mask[nodes]
            begin, end = children[nodes].T
            fan = end - begin
            nodes = np.repeat(begin - np.r_[0, np.cumsum(fan)[:-1]], fan) + np.arange(fan.sum())
            queries, differ, seen = np.repeat(queries, fan), np.repeat(differ, fan), np.repeat(seen, fan)
        return queries, nodes


def spanning_links(codes: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of the first one it is linked with, directly or not."""
    index = GrayIndex(codes, groups)
    root = np.arange(len(codes))
    queries = np.flatnonzero(index.sizes > 1)
    turns = np.cumsum(np.minimum(index.sizes[queries], FRONTIER)) // FRONTIER
    for part in np.split(queries, np.flatnonzero(np.diff(turns)) + 1):
        one, other = index.pairs(part, max_bits)
        while (apart := root[one] != root[other]).any():
            one, other = one[apart], other[apart]
            low, high = np.minimum(root[one], root[other]), np.maximum(root[one], root[other])
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
    return root


def _link_groups(max_bits: int):
    """A task over rows ``part, agreed, code, id`` sorted by group and Gray rank; yields links between ids."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        part, agreed, code, ids = (rows.column(i).to_numpy() for i in range(4))
        group = np.cumsum(np.r_[0, (part[1:] != part[:-1]) | (agreed[1:] != agreed[:-1])])
        root = spanning_links(code.view(np.uint64), group, max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        high, low = np.maximum(ids[linked], ids[root[linked]]), np.minimum(ids[linked], ids[root[linked]])
        return pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64())], ["high", "low"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            part, agreed = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            begins = np.flatnonzero((part != part[-1]) | (agreed != agreed[-1]))
            cut = int(begins[-1]) + 1 if len(begins) else 0
            if waiting and (cut or waiting[-1].column(0)[-1] != batch.column(0)[0]
                            or waiting[-1].column(1)[-1] != batch.column(1)[0]):
                yield links(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            elif cut:
                yield links(pa.Table.from_batches([batch.slice(0, cut)]))
            waiting.append(batch.slice(cut))
        if waiting:
            yield links(pa.Table.from_batches(waiting))

    return run


def agreeing_groups(codes: DataFrame, max_bits: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``codes`` once for every group of near ones that it belongs to, named by ``part`` and ``agreed``.

    ``part`` numbers a mask and ``agreed`` holds the bits of ``fingerprint``
    under it. Groups of more than ``group_rows`` are split by further bits. After
    the last split 20 or 21 bits are free for the default of 3, so no group of
    distinct fingerprints exceeds about two million, whatever the texts.
    """
    fan = max_bits + 1
    masks = F.array(*[F.lit(int(np.uint64(mask).astype(np.int64))) for mask in agreement_masks(max_bits)])

    def split(rows: DataFrame, first: Column, last: Column) -> DataFrame:
        parts = rows.select(F.explode(F.sequence(first, last)).alias("part"), *codes.columns)
        return parts.withColumn("agreed", F.col("fingerprint").bitwiseAND(F.get(masks, F.col("part"))))

    groups, done = split(codes, F.lit(fan + 1), F.lit(fan + fan * fan)), []
    for _ in range(SPLITS - 2):
        large = saved(groups.groupBy("part", "agreed").count().where(F.col("count") > group_rows).drop("count"))
        done.append(groups.join(large, ["part", "agreed"], "left_anti"))
        begin = F.col("part") * fan
        groups = split(groups.join(large, ["part", "agreed"], "left_semi"), begin + 1, begin + fan)
    return reduce(DataFrame.unionByName, done, groups)


def near_duplicates(
    docs: DataFrame, width: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text",
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Fingerprint and group of every document: ``<id>, fingerprint, component_id``.

    Fingerprints that differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest integer id that links can reach, the
    document's own included. Equal fingerprints are reduced to one before the
    search, so a text copied many times costs no more than one. The search
    groups fingerprints by bits on which near ones must agree, splits groups of
    more than ``group_rows`` by further bits, and builds a
    ``GrayIndex`` over the groups of each task, which passes on a spanning set
    of links, not all pairs.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Documents with a null id link nothing; they get the group of their
    fingerprint, or null if no other document has it. Repeated rows stay, other
    columns are not read, and an empty table gives an empty result.
    """
    fields = StructType([StructField("fingerprint", LongType())])
    prints = saved(scan_texts(docs, id_col, text_col, lambda text: (simhash(text, width),), fields))
    prints = prints.withColumnRenamed(id_col, "id")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    rank = F.col("fingerprint")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    ranked = distinct.where("first is not null").select("fingerprint", "first", rank.alias("rank"))
    grouped = agreeing_groups(ranked, max_bits, group_rows).select("part", "agreed", "fingerprint", "first", "rank")
    ordered = grouped.repartition("part", "agreed").sortWithinPartitions("part", "agreed", "rank").drop("rank")
    links = ordered.mapInArrow(_link_groups(max_bits), "high long, low long")
    groups = components(links).withColumnRenamed("high", "first")
    found = saved(
        distinct.join(groups, "first", "left").select("fingerprint", F.coalesce("low", "first").alias("component_id"))
    )
    return prints.join(found, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
