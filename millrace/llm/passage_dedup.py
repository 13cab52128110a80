"""Removing passages that an earlier document already holds, byte by byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes hashed to choose the anchor of a passage.
GRAM = 16
#: Bytes of text that one task handles together, on average; executors with more memory can take more.
GROUP_BYTES = 8 << 20
#: Window starts examined at once; their number fits the low bits of a rank.
CHUNK = 1 << 20
#: Documents with one anchor from which on its pieces are compared passage by passage, in many tasks.
SPREAD_DOCS = 100_000
#: Low bits of an anchor hash that carry the number of its documents, as a power of two.
COUNT_BITS = 15
NO_DOC = np.iinfo(np.int64).max


class Anchors:
    """Cuts texts into short pieces such that equal passages meet in aligned pieces.

    Each window of ``length`` bytes is anchored at the leftmost of its grams
    with the smallest hash. Windows with the same anchor form a piece, laid out
    with the anchor in a fixed column. Equal windows have equal anchors at
    equal distances, so they start in the same column of pieces with the same
    anchor hash, in whatever documents they stand.
    """

    def __init__(self, length: int):
        if length < GRAM + 1:
            raise ValueError(f"passages need more than {GRAM} bytes")
        self.length = length
        self.starts = length - GRAM + 1
        self.columns = self.starts - 1 + length

    def pieces(self, text: bytes) -> np.ndarray:
        """Rows ``hash, first start, start after the last, anchor`` in order of place."""
        found = [np.zeros((0, 4), np.int64)]
        for base in range(0, len(text) - self.length + 1, CHUNK):
            part = text[base : base + CHUNK + self.length - 1]
            view = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
            gram = view[:-8] * np.uint64(0x9E3779B97F4A7C15)
            gram ^= gram >> np.uint64(29)
            gram += view[8:]
            gram *= np.uint64(0xC2B2AE3D27D4EB4F)
            gram ^= gram >> np.uint64(32)
            least = gram & ~np.uint64(2 * CHUNK - 1) | np.arange(len(gram), dtype=np.uint64)
            width = 1
            while width < self.starts:
                step = min(width, self.starts - width)
                least = np.minimum(least[:-step], least[step:])
                width += step
            change = np.flatnonzero(least[1:] != least[:-1]) + 1
            first, after = np.r_[0, change], np.r_[change, len(least)]
            anchor = (least[first] & np.uint64(2 * CHUNK - 1)).astype(np.int64)
            # The smallest hashes crowd together; another product spreads them over all buckets.
            spread = gram[anchor] * np.uint64(0x9E3779B97F4A7C15)
            found.append(np.c_[spread.view(np.int64), first + base, after + base, anchor + base])
        return np.concatenate(found)

    def layout(self, text: bytes, pieces: np.ndarray) -> np.ndarray:
        """Each piece as a row of bytes around its anchor, then its first column and the one after the last."""
        before = self.starts - 1
        padded = np.frombuffer(b"".join((bytes(before), text, bytes(self.columns))), np.uint8)
        column = np.arange(self.columns)
        _, first, after, anchor = pieces.T
        begin, end = first - anchor + before, after - anchor + before
        rows = padded[anchor[:, None] + column]
        rows *= (column >= begin[:, None]) & (column < end[:, None] - 1 + self.length)
        return np.c_[rows, begin.astype(np.uint8), end.astype(np.uint8)]


class Group:
    """The documents of one task with the pieces whose anchor hash also occurs in other documents.

    ``shared`` lists those hashes in order, with the lowest bit cleared where so
    many documents have one that a single task could not compare all its
    pieces. Distinct pieces of these are split into their passages, numbered
    after the pieces. Passages go by their own hash, so a common phrase in
    ever new surroundings spreads over all buckets.
    """

    def __init__(self, anchors: Anchors, docs: pa.Table, shared: np.ndarray):
        self.anchors = anchors
        self.ids = docs["id"].to_numpy()
        self.texts = [text.encode("utf-8", "surrogatepass") for text in docs["text"].to_pylist()]
        known = shared | COUNT_BITS
        places, rows = [np.zeros((0, 5), np.int64)], [np.zeros((0, anchors.columns + 2), np.uint8)]
        for number, text in enumerate(self.texts):
            pieces = anchors.pieces(text)
            if len(shared) and len(pieces):
                at = np.minimum(np.searchsorted(known, pieces[:, 0] | COUNT_BITS), len(known) - 1)
                pieces = pieces[known[at] == pieces[:, 0] | COUNT_BITS]
                if len(pieces):
                    places.append(np.c_[pieces, np.full(len(pieces), number)])
                    rows.append(anchors.layout(text, pieces))
        self.places = np.concatenate(places)
        laid = np.ascontiguousarray(np.concatenate(rows))
        if len(laid):
            packed = np.c_[self.places[:, :1].view(np.uint8).reshape(-1, 8), laid]
            _, one, self.row = np.unique(
                np.ascontiguousarray(packed).view(f"V{packed.shape[1]}").ravel(), return_index=True, return_inverse=True
            )
        else:
            one, self.row = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.hashes, self.rows = self.places[one, 0], laid[one]
        self.first_doc = np.full(len(one), NO_DOC)
        np.minimum.at(self.first_doc, self.row, self.ids[self.places[:, 4]])
        self.frequent = np.isin(self.hashes | COUNT_BITS, known[shared & 1 == 0])
        self._split(np.flatnonzero(self.frequent))

    def _split(self, rows: np.ndarray) -> None:
        """Find the distinct passages in pieces: where they stand, an example and the first document of each."""
        spots, examples, first_docs, count = [np.zeros((0, 3), np.int64)], [np.zeros((0, 2), np.int64)], [], 0
        for column in range(self.anchors.starts if len(rows) else 0):
            mine = rows[(self.rows[rows, -2] <= column) & (column < self.rows[rows, -1])]
            if len(mine):
                passages = np.ascontiguousarray(self.rows[mine, column : column + self.anchors.length])
                _, one, passage = np.unique(
                    passages.view(f"V{self.anchors.length}").ravel(), return_index=True, return_inverse=True
                )
                first_doc = np.full(len(one), NO_DOC)
                np.minimum.at(first_doc, passage, self.first_doc[mine])
                spots.append(np.c_[mine, np.full(len(mine), column), passage + count])
                examples.append(np.c_[mine[one], np.full(len(one), column)])
                first_docs.append(first_doc)
                count += len(one)
        self.spots, self.examples = np.concatenate(spots), np.concatenate(examples)
        self.passage_doc = np.concatenate([np.zeros(0, np.int64), *first_docs])

    def messages(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number, hash and first document of all that is compared with other groups."""
        pieces = np.flatnonzero(~self.frequent)
        numbers = np.r_[pieces, len(self.rows) + np.arange(len(self.examples))]
        length = self.anchors.length
        hashes = [xxhash.xxh64_intdigest(self.rows[row, at : at + length].tobytes()) for row, at in self.examples]
        hashes = np.r_[self.hashes[pieces], np.array(hashes, np.uint64).view(np.int64)]
        return numbers, hashes, np.r_[self.first_doc[pieces], self.passage_doc]

    def content(self, numbers: np.ndarray) -> np.ndarray:
        """Laid out rows of pieces and passages."""
        alone = numbers >= len(self.rows)
        row, at = numbers.copy(), self.examples[numbers[alone] - len(self.rows)]
        row[alone] = at[:, 0]
        found, column = self.rows[row], np.arange(self.anchors.columns)
        begin = at[:, 1:]
        passages = found[alone, :-2] * ((begin <= column) & (column < begin + self.anchors.length))
        found[alone] = np.c_[passages, begin, begin + 1]
        return found

    def piece_ranges(self, ranges: np.ndarray) -> np.ndarray:
        """Covered ranges by piece, given those by piece or passage."""
        alone = ranges[:, 0] >= len(self.rows)
        earlier = np.zeros(len(self.examples), bool)
        earlier[ranges[alone, 0] - len(self.rows)] = True
        row, column, passage = self.spots.T
        gone = earlier[passage] | (self.passage_doc[passage] < self.first_doc[row])
        return np.concatenate([ranges[~alone], np.c_[row, column, column + 1][gone].astype(ranges.dtype)])

    def removed(self, number: int, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Which bytes of a document are covered, given ranges of covered window starts."""
        edges = np.zeros(len(self.texts[number]) + 1, np.int32)
        np.add.at(edges, places, 1)
        np.add.at(edges, starts - 1 + self.anchors.length, -1)
        return np.cumsum(edges)[:-1] > 0


def first_holders(rows: np.ndarray, docs: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """The earliest document with the passage that starts in each column of each piece.

    The pieces are sorted column by column from the right. Each round puts one
    symbol in front of every piece: a stable sort by that symbol updates their
    order, as in a Burrows-Wheeler transform of the collection, and the common
    prefix of two neighbours is one more than the least among those that lay
    between them before. Passages are equal where it reaches ``length``.

    Yields ``(pieces, column, document)``: from that column on, leftwards, the
    passages of the pieces belong to that earlier document (``NO_DOC``: to none).
    """
    columns = rows.shape[1] - 2
    begin, end = rows[:, -2], rows[:, -1]
    order, common = np.arange(len(rows)), np.zeros(len(rows) + 1, np.uint8)
    current = np.full(len(rows), NO_DOC)
    by_column = np.ascontiguousarray(rows[:, :columns].T)
    for column in range(columns - 1, -1, -1):
        symbols = by_column[column][order]
        moved = np.argsort(symbols, kind="stable")
        least = np.minimum.reduceat(common, moved + 1)
        order, symbols = order[moved], symbols[moved]
        common[1:-1] = np.where(symbols[1:] == symbols[:-1], np.minimum(least[:-1], length - 1) + 1, 0)
        common[0] = common[-1] = 0
        if column <= columns - length:
            heads = np.flatnonzero(common[:-1] < length)
            inside = (begin[order] <= column) & (column < end[order])
            least_doc = np.minimum.reduceat(np.where(inside, docs[order], NO_DOC), heads)
            least_doc = np.repeat(least_doc, np.diff(np.r_[heads, len(order)]))
            holder = np.empty_like(current)
            holder[order] = np.where(inside & (least_doc < docs[order]), least_doc, NO_DOC)
            changed = np.flatnonzero(holder != current)
            if len(changed):
                yield changed, column, holder[changed]
            current = holder
    rest = np.flatnonzero(current != NO_DOC)
    yield rest, -1, np.full(len(rest), NO_DOC)


def _buckets(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


PACKED = "bucket long, grp long, hashes binary, rows binary, docs binary"
NAMES = ["bucket", "grp", "hashes", "rows", "docs"]


def _table(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], NAMES)


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, group_bytes: int = GROUP_BYTES, id_col: str = "doc_id", text_col: str = "text",
    spread_docs: int = SPREAD_DOCS,
) -> DataFrame:
    """Texts without the passages that a document with a smaller id holds.

    Returns ``<id>, n_bytes, n_removed, n_spans, kept``. Every byte covered by a
    run of ``length`` UTF-8 bytes that also stands in an earlier document is
    removed; ``kept`` is the rest, as bytes, and ``n_spans`` counts the maximal
    removed runs. Matches are judged on the input and never cross documents.

    Documents are dealt to groups by id. Each group reports the anchor hashes
    of its pieces (see ``Anchors``), learns which of them other documents
    share, and sends only those pieces, once each, to be sorted with their
    like. A passage that a third of all documents hold is thus one row a group.
    Anchors that ``spread_docs`` or more documents have, as a phrase in many
    different sentences, are compared passage by passage in all tasks.

    Null texts are empty. Rows with the same integer id are one document and do
    not repeat each other; null ids count as one document after all others.
    Other columns are not read, and an empty table gives an empty result.
    """
    spark, anchors = docs.sparkSession, Anchors(length)
    texts = docs.select(
        F.coalesce(F.col(id_col), F.lit(int(NO_DOC) - 1)).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(n_bytes // group_bytes + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    grouped = texts.withColumn("grp", F.pmod(F.xxhash64("id"), F.lit(n))).repartition(n, "grp")

    def report(docs: pa.Table) -> pa.Table:
        """Anchor hashes of a group by bucket; the lowest bits tell how many of its documents share one."""
        found = [np.zeros((0, 2), np.int64)]
        for doc, text in zip(docs["id"].to_numpy(), docs["text"].to_pylist()):
            hashes = np.unique(anchors.pieces(text.encode("utf-8", "surrogatepass"))[:, 0] | COUNT_BITS)
            found.append(np.c_[hashes, np.full(len(hashes), doc)])
        pairs = np.concatenate(found)
        pairs = pairs[np.argsort(pairs[:, 0].view(np.uint64), kind="stable")] if len(pairs) else pairs
        hashes, at = np.unique(pairs[:, 0].view(np.uint64), return_index=True)
        several = np.minimum.reduceat(pairs[:, 1], at) < np.maximum.reduceat(pairs[:, 1], at) if len(at) else at > 0
        times = np.diff(np.r_[at, len(pairs)])
        power = np.where(several, np.minimum(np.log2(np.maximum(times, 2)).astype(np.uint64), COUNT_BITS), 0)
        marked = (hashes - np.uint64(COUNT_BITS)) | power.astype(np.uint64)
        buckets = _buckets(marked, n)
        cuts = np.flatnonzero(np.diff(buckets)) + 1
        group = docs["grp"][0].as_py()
        parts = [(int(b[0]), group, h.tobytes(), None, None) for b, h in zip(np.split(buckets, cuts), np.split(marked, cuts)) if len(b)]
        return _table(parts)

    def meet(reports: pa.Table) -> pa.Table:
        """For each group, those of its anchor hashes that more than one document has."""
        parts = [np.frombuffer(part, np.uint64) for part in reports["hashes"].to_pylist()]
        marked = np.concatenate(parts)
        hashes, where = np.unique(marked | np.uint64(COUNT_BITS), return_inverse=True)
        holders = np.bincount(where, 2.0 ** (marked & np.uint64(COUNT_BITS)), len(hashes))
        answer = np.where(holders < spread_docs, hashes, hashes - np.uint64(1))[where]
        common = np.split(holders[where] > 1, np.cumsum([len(part) for part in parts])[:-1])
        answers = np.split(answer, np.cumsum([len(part) for part in parts])[:-1])
        rows = [(0, group, part[keep].tobytes(), None, None)
                for group, part, keep in zip(reports["grp"].to_pylist(), answers, common) if keep.any()]
        return _table(rows)

    def load(docs: pa.Table, answers: pa.Table) -> Group:
        shared = [np.frombuffer(h, np.int64) for h, r in zip(answers["hashes"].to_pylist(), answers["rows"].to_pylist()) if r is None]
        return Group(anchors, docs, np.sort(np.concatenate([np.zeros(0, np.int64), *shared])))

    def send(docs: pa.Table, answers: pa.Table) -> pa.Table:
        """The distinct shared pieces of a group, by bucket."""
        if not docs.num_rows or not answers.num_rows:
            return _table([])
        group = load(docs, answers)
        numbers, hashes, first_docs = group.messages()
        buckets, rows = _buckets(hashes, n), []
        order = np.argsort(buckets, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
            if len(part):
                rows.append((int(buckets[part[0]]), docs["grp"][0].as_py(), numbers[part].astype(np.int32).tobytes(),
                             pa.compress(group.content(numbers[part]).tobytes(), "zstd", asbytes=True), first_docs[part].tobytes()))
        return _table(rows)

    def judge(pieces: pa.Table) -> pa.Table:
        """Ranges of columns in which passages of a group's pieces belong to earlier documents."""
        numbers = [np.frombuffer(part, np.int32) for part in pieces["hashes"].to_pylist()]
        width = anchors.columns + 2
        packed = zip(pieces["rows"].to_pylist(), numbers)
        rows = b"".join([pa.decompress(part, len(n) * width, "zstd", asbytes=True) for part, n in packed])
        rows = np.frombuffer(rows, np.uint8).reshape(-1, width)
        docs = np.frombuffer(b"".join(pieces["docs"].to_pylist()), np.int64)
        owner = np.repeat(np.arange(len(numbers)), [len(part) for part in numbers])
        since, found = np.full(len(rows), -1), [np.zeros((0, 3), np.int64)]
        for changed, column, holder in first_holders(rows, docs, length):
            closed = changed[since[changed] >= 0]
            found.append(np.c_[closed, np.full(len(closed), column + 1), since[closed] + 1])
            since[changed] = np.where(holder != NO_DOC, column, -1)
        ranges = np.concatenate(found)
        number = np.concatenate(numbers)[ranges[:, 0]]
        packed = np.c_[number, ranges[:, 1:]].astype(np.int32)
        answers = []
        for i, group in enumerate(pieces["grp"].to_pylist()):
            mine = packed[owner[ranges[:, 0]] == i]
            if len(mine):
                answers.append((0, group, None, mine.tobytes(), None))
        return _table(answers)

    result = "id long, n_bytes long, n_removed long, n_spans long, kept binary"

    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        """The documents of a group without repeated passages."""
        group = load(docs, answers)
        ranges = [np.frombuffer(r, np.int32).reshape(-1, 3) for r in answers["rows"].to_pylist() if r is not None]
        ranges = group.piece_ranges(np.concatenate([np.zeros((0, 3), np.int32), *ranges]))
        ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
        begin = np.searchsorted(ranges[:, 0], np.arange(len(group.rows) + 1))
        _, first, after, anchor, number = group.places.T
        later = group.ids[number] > group.first_doc[group.row]
        times = np.where(later, 0, np.diff(begin)[group.row])
        place = np.repeat(np.arange(len(times)), times)
        entry = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + begin[group.row[place]]
        shift = anchor[place] - (anchors.starts - 1)
        owner = np.r_[number[later], number[place]]
        starts = np.r_[first[later], ranges[entry, 1] + shift]
        ends = np.r_[after[later], ranges[entry, 2] + shift]
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(len(group.texts) + 1))
        rows = []
        for i, text in enumerate(group.texts):
            mine = order[cuts[i] : cuts[i + 1]]
            if len(mine):
                gone = group.removed(i, starts[mine], ends[mine])
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            else:
                kept, spans = text, 0
            rows.append((int(group.ids[i]), len(text), len(text) - len(kept), spans, kept))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
        return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)

    reports = grouped.groupBy("grp").applyInArrow(report, PACKED)
    shared = reports.groupBy("bucket").applyInArrow(meet, PACKED).repartition(n, "grp")
    pieces = grouped.groupBy("grp").cogroup(shared.groupBy("grp")).applyInArrow(send, PACKED)
    covered = pieces.groupBy("bucket").applyInArrow(judge, PACKED)
    answers = shared.unionByName(covered).repartition(n, "grp")
    kept = grouped.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(cut, result)
    null_id = F.when(F.col("id") != int(NO_DOC) - 1, F.col("id"))
    return kept.select(null_id.alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
