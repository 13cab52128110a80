"""The trie of conversation beginnings: which conversations share their first turns.

A node is a distinct sequence of first turns. Conversations are sorted by their
turns, so those below a node stand side by side, and the node's depth is a lower
bound of the common prefixes between them. Sorted ranges of conversations are
processed apart: a sparse table of range minima over the common prefixes lets the
two ends of every node be found by binary search, each node for itself. All figures
of a node are sums over its conversations, so nodes that reach over the edge of a
range are added up from their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.tables import count_words
from millrace.operators.common import saved

KEY_BYTES = 16
RANGE_ROWS = 100_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
PART = (
    "bucket int, key binary, parent_key binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string"
)
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation of a table ``conv_id, turn, role, text``: ``conv_id, turns``.

    ``turns`` is an array of ``key`` (a digest of role and text) and ``words`` (of the
    text), ordered by turn, null first, then role and text. Null roles and texts count
    as empty, repeated rows as turns of their own. Rows without ``conv_id`` belong to
    no conversation and are left out.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    digest = F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))
    placed = rows.select(
        "conv_id", F.row_number().over(order).alias("place"), digest.alias("key"), count_words(F.col("text")).alias("words")
    )
    listed = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "key", "words"))).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"], t["words"])).alias("turns"))


def common_turns(left: np.ndarray, right: np.ndarray, most: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many of the keys that begin at ``left`` equal those that begin at ``right``, ``most`` at the most."""
    same, going = np.zeros(len(left), np.int64), np.flatnonzero(most > 0)
    while len(going):
        going = going[keys[left[going] + same[going]] == keys[right[going] + same[going]]]
        same[going] += 1
        going = going[same[going] < most[going]]
    return same


class RangeMinima:
    """Sparse table of the minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def reach(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each start, how many values from there on are ``least`` or more, by binary search."""
        end, n = start.copy(), len(self.levels[0])
        for power in range(len(self.levels) - 1, -1, -1):
            level = self.levels[power]
            fits = end + (1 << power) <= n
            fits &= level[np.minimum(end, len(level) - 1)] >= least
            end += fits << power
        return end - start


def _prefix_keys(path: bytes, depths: int) -> list[bytes]:
    """Digests of the first 0, 1, ... ``depths`` turns."""
    running, keys = hashlib.md5(), []
    for at in range(depths + 1):
        keys.append(running.digest())
        running.update(path[at * KEY_BYTES : (at + 1) * KEY_BYTES])
    return keys


def range_nodes(table: pa.Table) -> pa.Table:
    """All nodes of one sorted range of conversations, with figures over these conversations.

    Rows with a null ``conv_id`` are the neighbours of the range: the conversation
    before it and the one after it. A node that a neighbour shares has a ``key``,
    and its ``ends`` are listed, not hashed.
    """
    rows = sorted(zip(table["path"].to_pylist(), table["conv_id"].to_pylist(), table["words"].to_pylist(), table["side"].to_pylist()),
                  key=lambda r: (r[3], r[0], r[1] or 0))
    bucket = table["bucket"][0].as_py()
    paths = [r[0] for r in rows]
    size = np.array([len(p) // KEY_BYTES for p in paths])
    begin = np.cumsum(size) - size
    keys = np.frombuffer(b"".join(paths) or bytes(KEY_BYTES), f"V{KEY_BYTES}")
    shared = common_turns(begin[:-1], begin[1:], np.minimum(size[:-1], size[1:]), keys)
    first, last = int(rows[0][3] < 0), len(rows) - int(rows[-1][3] > 0)
    before = shared[0] if first else -1
    after = shared[last - 1] if last < len(rows) else -1

    rows, paths, size, n = rows[first:last], paths[first:last], size[first:last], last - first
    ids = np.array([r[1] for r in rows])
    lcp = np.append(-1, shared[first : last - 1])  # with the row before, within the range
    shared_before, shared_after = lcp.copy(), np.append(lcp[1:], after)
    shared_before[0] = before
    flat = np.concatenate([np.append(0, np.cumsum(np.array(r[2], np.int64))) for r in rows])  # words up to each depth
    at = np.cumsum(size + 1) - size - 1
    total = flat[at + size]
    words_before = lambda row, depth: flat[at[row] + np.maximum(depth, 0)]

    # Every node, at the first row that has it: depth lcp + 1 to the row's size.
    count = size - lcp
    left = np.repeat(np.arange(n), count)
    base = np.cumsum(count) - count
    depth = np.arange(len(left)) - np.repeat(base - lcp - 1, count)
    onward, backward = RangeMinima(lcp[1:]), RangeMinima(lcp[1:][::-1])

    def ends_of(row: np.ndarray, deep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if n == 1:
            return row, row
        return row - backward.reach(n - 1 - row, deep), row + onward.reach(row, deep)

    def node(row: np.ndarray, deep: np.ndarray) -> np.ndarray:
        start = ends_of(row, deep)[0]
        return base[start] + deep - lcp[start] - 1

    _, right = ends_of(left, depth)
    between = lambda values: (running := np.append(0, np.cumsum(values)))[right + 1] - running[left]
    n_convs, began = right - left + 1, shared_before[left] < depth
    own = total - words_before(np.arange(n), shared_before)
    distinct = between(own) - own[left] + total[left] - words_before(left, np.maximum(shared_before[left], depth - 1))
    saved_words = between(total) - n_convs * words_before(left, depth - 1) - distinct
    leaves = between(shared_after < size)
    forks = np.flatnonzero((shared_before >= 0) & (size > shared_before))
    children = np.bincount(node(forks, shared_before[forks]), minlength=len(left)) + (began & (size[left] > depth))
    least = RangeMinima(ids)
    power = np.log2(n_convs).astype(np.int64)
    power -= (1 << power) > n_convs
    low = np.empty(len(left), np.int64)
    for p in np.unique(power):
        those = np.flatnonzero(power == p)
        low[those] = np.minimum(least.levels[p][left[those]], least.levels[p][right[those] + 1 - (1 << p)])

    parent = np.arange(len(left)) - 1
    top = np.flatnonzero((depth == lcp[left] + 1) & (depth > 0))
    parent[top] = node(left[top], depth[top] - 1)
    is_open = (~began) | ((right == n - 1) & (depth <= after))
    key, parent_key = np.full(len(left), None, object), np.full(len(left), None, object)
    for row, deepest in ((0, before), (n - 1, after)):
        if deepest >= 0:
            deep = np.arange(deepest + 1)
            key[node(np.full(len(deep), row), deep)] = _prefix_keys(paths[row], deepest)
    inner = np.flatnonzero(depth > 0)
    parent_key[inner] = key[parent[inner]]
    ends = np.where(is_open, "", NO_ENDS).astype(object)
    last_turn = node(np.arange(n), size)
    changes = np.flatnonzero(np.diff(last_turn, prepend=-1, append=-1)).tolist()
    for a, b in zip(changes, changes[1:]):
        listed = ",".join(map(str, ids[a:b].tolist()))
        ends[last_turn[a]] = listed if is_open[last_turn[a]] else hashlib.sha256(listed.encode()).hexdigest()
    known = (depth > 0) & np.array([k is None for k in parent_key])
    return pa.table(
        {
            "bucket": pa.array(np.full(len(left), bucket), pa.int32()), "key": pa.array(key, pa.binary()),
            "parent_key": pa.array(parent_key, pa.binary()), "depth": depth, "conv_id": low,
            "parent_conv_id": pa.array(low[parent], pa.int64(), mask=~known), "n_convs": n_convs,
            "n_children": children, "n_leaves": leaves, "saved_tokens": saved_words, "ends": pa.array(ends, pa.string()),
        }
    )


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the parts of each node, which follow each other in the order of their ranges."""
    node, ends = None, hashlib.sha256()
    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if node is None or part["key"] != node["key"]:
                done += [node | {"ends": ends.hexdigest()}] if node else []
                node, ends, comma = part, hashlib.sha256(), b""
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in SUMS:
                    node[name] += part[name]
            if part["ends"]:
                ends.update(comma + part["ends"].encode())
                comma = b","
        if done:
            yield pa.RecordBatch.from_pylist(done, batch.schema)
    if node:
        yield pa.RecordBatch.from_pylist([node | {"ends": ends.hexdigest()}], batch.schema)


def conversation_trie(conversations: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Every distinct beginning of the conversations, with figures over those that share it.

    ``conversations`` is as from ``gather_turns``; one may have no turns. Returns one
    row per node: ``conv_id`` (the smallest member's), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words that need no
    second pass in the subtree if shared turns are processed once) and
    ``ends_sha256`` (of the ids of the members that end here, ascending and joined
    by commas). The root is the beginning without turns, at depth 0. An empty table
    gives no rows; conversations with the same id count separately.

    Ranges hold about ``range_rows`` conversations each, however many of them are
    alike; a task holds one range. A list of ids that spans ranges is hashed piece by
    piece.
    """
    rows = saved(conversations.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), "").alias("path"),
        F.transform("turns", lambda t: t["words"]).alias("words"),
    ).withColumn("path", F.unhex("path")))
    n_ranges = max(1, -(-rows.count() // range_rows))
    ranged = saved(
        rows.repartitionByRange(n_ranges, "path", "conv_id").withColumn("bucket", F.spark_partition_id())
    )
    edges = ranged.groupBy("bucket").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("bucket")
    beside = edges.select("bucket", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    sides = beside.selectExpr(
        "CAST(NULL AS bigint) AS conv_id", "CAST(array() AS array<bigint>) AS words", "bucket",
        "stack(2, before, -1, after, 1) AS (path, side)",
    ).where("path IS NOT NULL")
    nodes = ranged.withColumn("side", F.lit(0)).unionByName(sides).groupBy("bucket").applyInArrow(range_nodes, PART)
    nodes = saved(nodes)
    parts = nodes.where("key IS NOT NULL")
    whole = saved(parts.repartition("key").sortWithinPartitions("key", "bucket").mapInArrow(_add_up, PART))
    tops = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("top"))
    found = whole.join(tops, "parent_key", "left").withColumn("parent_conv_id", F.col("top"))
    closed = nodes.where("key IS NULL")
    local = parts.select("bucket", F.col("key").alias("parent_key")).join(tops, "parent_key")
    below = closed.where("parent_key IS NOT NULL").join(local, ["bucket", "parent_key"]).withColumn("parent_conv_id", F.col("top"))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, F.col("ends").alias("ends_sha256")]
    return closed.where("parent_key IS NULL").select(columns).union(below.select(columns)).union(found.select(columns))
