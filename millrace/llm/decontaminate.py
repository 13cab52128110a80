"""Finding benchmark passages in documents by q-gram counts and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from millrace.llm.rows import fold_words, scan_text_batches

Q = 12
#: Diagonals of a band; neighbouring bands also share as many as edits are allowed.
BAND = 64
#: Bytes of benchmark text that are searched for, and broadcast, at once.
BLOCK_BYTES = 16 << 20
_BITS = 20
#: Bytes of text examined at once.
CHUNK_BYTES = 1 << 20
#: Passages aligned at once.
ALIGNED = 1_000


def gram_codes(text: bytes) -> np.ndarray:
    """A 64-bit code for each run of ``Q`` bytes."""
    if len(text) < Q:
        return np.zeros(0, np.uint64)
    view = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    mixed = view[:-4] * np.uint64(0x9E3779B97F4A7C15) + view[4:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(31))


class PassageIndex:
    """The q-grams of benchmark items, with the places where each occurs.

    A passage is any stretch of ``passage`` bytes of an item, wherever it
    begins; a shorter item is one passage. Items stand one after another in
    ``text``, and places in it name their item and byte.
    """

    def __init__(self, items: list[str], passage: int, error_rate: float):
        folded = [fold_words(text.lower()).strip(b" ") for text in items]
        self.text = b"".join(folded)
        sizes = np.array([len(text) for text in folded], np.int64)
        self.begin = np.r_[0, np.cumsum(sizes)]
        self.length = np.minimum(sizes, passage)
        self.edits = np.minimum((error_rate * self.length).astype(np.int64), np.maximum(0, (self.length - Q) // Q))
        self.needed = self.length - Q + 1 - Q * self.edits
        self.short: dict[int, dict[tuple[bytes, ...], list[int]]] = {}
        for item, text in enumerate(folded):
            if 0 < len(text) < Q:
                words = tuple(text.split())
                self.short.setdefault(len(words), {}).setdefault(words, []).append(item)
        codes = [gram_codes(text) for text in folded]
        flat = np.concatenate([np.zeros(0, np.uint64), *codes])
        order = np.argsort(flat, kind="stable")
        places = [np.arange(len(c)) + at for c, at in zip(codes, self.begin)]
        self.place = np.concatenate([np.zeros(0, np.int64), *places])[order]
        self.codes, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << _BITS, bool)
        self.known[self.codes >> np.uint64(64 - _BITS)] = True
        #: Stands between texts; no band can span it.
        self.gap = bytes(2 * BAND + 4 * int(self.edits.max(initial=0)))

    def regions(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """``(item, first diagonal, first start, last start)`` of passages that share enough q-grams with a band.

        ``k`` edits destroy at most ``Q * k`` of a passage's q-grams and move
        the others by at most ``k`` diagonals, so those left lie in one band.
        """
        codes = gram_codes(text)
        places = np.flatnonzero(self.known[codes >> np.uint64(64 - _BITS)])
        if not len(places) or not len(self.codes):
            return
        at = np.minimum(np.searchsorted(self.codes, codes[places]), len(self.codes) - 1)
        hit = self.codes[at] == codes[places]
        places, at = places[hit], at[hit]
        parts = np.array_split(np.arange(len(at)), int(self.count[at].sum()) // 5_000_000 + 1)
        hits = np.unique(np.concatenate([self._hits(places[part], at[part]) for part in parts]))
        band, place = (hits >> 32) - (1 << 30), hits & ((1 << 32) - 1)
        item = np.searchsorted(self.begin, place, "right") - 1
        # As many q-grams as needed, from one hit on, lie in every passage that begins between ``low`` and ``high``.
        end = np.arange(len(hits)) + self.needed[item] - 1
        end, inside = np.minimum(end, len(hits) - 1), end < len(hits)
        low = np.maximum(place[end] - self.length[item] + Q, self.begin[item])
        high = np.minimum(place, self.begin[item + 1] - self.length[item])
        enough = np.flatnonzero(inside & (item[end] == item) & (band[end] == band) & (low <= high))
        if not len(enough):
            return
        item, band, low, high = item[enough], band[enough], low[enough], high[enough]
        apart = (item[1:] != item[:-1]) | (band[1:] != band[:-1]) | (low[1:] > high[:-1] + 1)
        cuts = np.flatnonzero(np.r_[True, apart, True])
        for a, b in zip(cuts[:-1].tolist(), (cuts[1:] - 1).tolist()):
            start = int(self.begin[item[a]])
            yield int(item[a]), int(band[a]) * BAND + start, int(low[a]) - start, int(high[b]) - start

    def _hits(self, places: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Band and place of each shared q-gram, as one number; one near the edge also counts for the band before."""
        times = self.count[at]
        entry = np.repeat(self.first[at] - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
        place = self.place[entry]
        diagonal = np.repeat(places, times) - place
        band = diagonal // BAND
        shared = diagonal - band * BAND < self.edits[np.searchsorted(self.begin, place, "right") - 1]
        return np.unique(np.r_[band, band[shared] - 1] + (1 << 30) << 32 | np.r_[place, place[shared]])

    def short_items(self, folded: bytes) -> set[int]:
        """Items too short for q-grams that stand in a text as whole words."""
        words, found = folded.split() if self.short else [], set()
        for n, phrases in self.short.items():
            for phrase in {*zip(*(words[i:] for i in range(n)))} & phrases.keys():
                found.update(phrases[phrase])
        return found

    def search(self, texts: list[bytes]) -> list[dict[int, tuple[int, int]]]:
        """For each text the items with a passage in it: number of passages and the fewest edits.

        The texts are searched as one, with gaps that no band can span.
        """
        starts = np.cumsum([0, *[len(text) + len(self.gap) for text in texts]])
        joined = self.gap.join(texts)
        found: list[dict[int, dict[int, int]]] = [{} for _ in texts]
        for item, diagonal, low, high in self.regions(joined):
            limit, length, begin = int(self.edits[item]), int(self.length[item]), int(self.begin[item])
            for first in range(low, high + 1, ALIGNED):
                last = min(high, first + ALIGNED - 1)
                stretch = self.text[begin + first : begin + last + length]
                edits, ends = passage_edits(stretch, length, joined, diagonal + first - limit, BAND + 3 * limit, limit)
                near = np.flatnonzero(edits <= limit)
                holders = np.searchsorted(starts, ends[near] - 1, "right") - 1
                for at, n, holder in zip((near + first).tolist(), edits[near].tolist(), holders.tolist()):
                    known = found[holder].setdefault(item, {})
                    known[at] = min(n, known.get(at, limit))
        return [{item: (len(e), min(e.values())) for item, e in items.items()} for items in found]


def passage_edits(
    stretch: bytes, length: int, text: bytes, diagonal: int, width: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """``banded_edits`` of every passage of ``length`` bytes in ``stretch``, each begun one byte after the last."""
    n = len(stretch) - length + 1
    edits, ends = np.full(n, limit + 1), np.zeros(n, np.int64)
    for i in range(n):
        begin, end = max(0, diagonal + i), max(0, diagonal + i + width + length)
        exact = text.find(stretch[i : i + length], begin, end)
        if exact >= 0:
            edits[i], ends[i] = 0, exact + length
    changed = np.flatnonzero(edits)
    for run in np.split(changed, np.flatnonzero(np.diff(changed) > 1) + 1):
        if len(run):
            part = stretch[run[0] : run[-1] + length]
            edits[run], ends[run] = _align(part, length, text, diagonal + int(run[0]), width, limit)
    return edits, ends


def _align(
    stretch: bytes, length: int, text: bytes, diagonal: int, width: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Edits and ends of all passages in ``stretch``, aligned side by side."""
    n = len(stretch) - length + 1
    line = np.zeros(width + len(stretch), np.uint8)
    begin = max(0, diagonal)
    inside = np.frombuffer(text[begin : max(0, diagonal + len(line))], np.uint8)
    line[begin - diagonal : begin - diagonal + len(inside)] = inside
    # Cell (k, j) of row i pairs the first i bytes of passage j with text up to diagonal + j + i + k.
    shifted = np.lib.stride_tricks.sliding_window_view(line, n)
    own = np.frombuffer(stretch, np.uint8)
    steps = np.arange(width, dtype=np.int32)[:, None]
    row = np.zeros((width, n), np.int32)
    for i in range(length):
        moved = row + (shifted[i : i + width] != own[i : i + n])
        moved[:-1] = np.minimum(moved[:-1], row[1:] + 1)
        row = np.minimum.accumulate(moved - steps, axis=0) + steps
        if row.min() > limit:
            break
    return row.min(0), diagonal + np.arange(n) + length + row.argmin(0)


def banded_edits(part: bytes, text: bytes, diagonal: int, width: int, limit: int) -> tuple[int, int]:
    """Fewest edits between ``part`` and a stretch of ``text`` on ``width`` diagonals, and where that ends.

    Once more than ``limit`` are needed, the alignment stops.
    """
    edits, ends = passage_edits(part, len(part), text, diagonal, width, limit)
    return int(edits[0]), int(ends[0])


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    passage: int = 100,
    error_rate: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold passages of benchmark items: ``<id>, <item>, n_passages, edits``.

    Texts are compared as lower-case words without punctuation. Every stretch
    of ``passage`` bytes of an item is a passage, wherever it begins (shorter
    items are one passage), and one passage with at most ``error_rate`` edits
    per byte makes a leak. ``n_passages`` counts the bytes of the item at which
    a passage found begins, ``edits`` is that of the closest. Items of fewer than
    12 bytes must stand as whole words without edits and count one passage; items
    without words are not searched for. The benchmark is searched for in blocks of
    bounded size, each against all documents. Null texts hold nothing, null ids and repeated
    documents are reported like others, repeated items once each, and other
    columns are not read. If either table is empty, so is the result.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    n_blocks = total // BLOCK_BYTES + 1
    item_type = benchmark.schema[item_col].dataType
    leak = StructType(
        [StructField("item", item_type), StructField("n_passages", LongType()), StructField("edits", LongType())]
    )
    found = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        index = PassageIndex([row.text for row in rows], passage, error_rate)
        shared = docs.sparkSession.sparkContext.broadcast((index, [row.item for row in rows]))

        def scan(texts: list[str], shared=shared) -> Iterator[tuple]:
            index, names = shared.value
            folded = [fold_words(text.lower()) for text in texts]
            chunks = np.cumsum([len(text) for text in folded]) // CHUNK_BYTES
            for rows in np.split(np.arange(len(folded)), np.flatnonzero(np.diff(chunks)) + 1):
                for leaks, words in zip(index.search([folded[i] for i in rows]), (folded[i] for i in rows)):
                    leaks = leaks | {item: (1, 0) for item in index.short_items(words)}
                    yield ([{"item": names[i], "n_passages": n, "edits": e} for i, (n, e) in sorted(leaks.items())],)

        leaks = scan_text_batches(docs, id_col, text_col, scan, StructType([StructField("_leaks", ArrayType(leak))]))
        found = leaks if found is None else found.union(leaks)
    return found.select(id_col, F.inline("_leaks")).withColumnRenamed("item", item_col)
