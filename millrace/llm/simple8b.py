"""Whole numbers packed into 64-bit words, after the Simple-8b scheme.

A word's top four bits, its selector, say how many numbers of which width the
other 60 bits hold, lowest first: 60 of 1 bit down to a single one of 60 bits.
Selector 0 is an escape for numbers of 60 bits and more: the word then holds a
position in a list of whole numbers. Every block of numbers begins a new word,
and the position of that word is kept, so that blocks can be packed, unpacked
and looked up independently, which is also what makes NumPy fast at it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 512
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])  # bits of a number, by selector
COUNTS = np.array([1, *(60 // WIDTHS[1:])])  # numbers in a word, by selector
TOO_WIDE = len(WIDTHS)
SELECTOR_OF = np.searchsorted(WIDTHS[1:], np.arange(66)).astype(np.uint8) + 1  # by the number's bit length
PAD = 60


class Packed(NamedTuple):
    """``n`` numbers: the first word of every block, the words, and the escaped numbers."""

    n: int
    blocks: np.ndarray
    words: np.ndarray
    escaped: np.ndarray


def _selectors(numbers: np.ndarray) -> np.ndarray:
    """For a word that begins at each number of a block: the selector that holds most numbers."""
    widest = SELECTOR_OF[np.frexp(numbers.astype(np.float64))[1]]
    best = np.where(widest == TOO_WIDE, 0, TOO_WIDE - 1).astype(np.uint8)
    reach = 1  # ``widest`` covers so many numbers from each position on
    for selector in range(TOO_WIDE - 2, 0, -1):
        count = int(COUNTS[selector])
        while reach * 2 <= count:
            widest[:, :-reach] = np.maximum(widest[:, :-reach], widest[:, reach:])
            reach *= 2
        rest = count - reach
        fits = np.maximum(widest[:, : numbers.shape[1] - rest], widest[:, rest:]) <= selector
        best[:, : fits.shape[1]] -= fits  # what fits here fits all wider selectors too
    return best


def pack(numbers: np.ndarray) -> Packed:
    """Pack unsigned 64-bit numbers."""
    n, n_blocks = len(numbers), -(-len(numbers) // BLOCK)
    if not n:
        return Packed(0, *[np.zeros(0, np.uint64)] * 3)
    flat = np.zeros(n_blocks * BLOCK, np.uint64)
    flat[:n] = numbers
    padded = np.zeros((n_blocks, BLOCK + PAD), np.uint64)
    padded[:, :BLOCK] = flat.reshape(n_blocks, BLOCK)
    best, sizes = _selectors(padded), np.full(n_blocks, BLOCK)
    sizes[-1] = n - (n_blocks - 1) * BLOCK

    at, open_blocks, begins = np.zeros(n_blocks, np.int64), np.arange(n_blocks), []
    while len(open_blocks):  # one more word for every block that has numbers left
        begins.append(open_blocks * (BLOCK + PAD) + at[open_blocks])
        at[open_blocks] += COUNTS[best[open_blocks, at[open_blocks]]]
        open_blocks = open_blocks[at[open_blocks] < sizes[open_blocks]]
    begin = np.sort(np.concatenate(begins))

    selector, source = best.reshape(-1)[begin], padded.reshape(-1)
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in range(1, TOO_WIDE):
        those = np.flatnonzero(selector == s)
        for k in range(COUNTS[s]):
            words[those] |= source[begin[those] + k] << np.uint64(k * WIDTHS[s])
    those = np.flatnonzero(selector == 0)
    words[those] = np.arange(len(those), dtype=np.uint64)
    blocks = np.searchsorted(begin, np.arange(n_blocks) * (BLOCK + PAD))
    return Packed(n, blocks.astype(np.uint64), words, source[begin[those]])


def unpack(packed: Packed) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    n, blocks, words, escaped = packed
    if not n:
        return np.zeros(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts, first = COUNTS[selector], blocks.astype(np.int64)
    begin = np.cumsum(counts) - counts
    block = np.repeat(np.arange(len(first)), np.diff(first, append=len(words)))
    begin += block * (BLOCK + PAD) - begin[first][block]
    out = np.empty(len(first) * (BLOCK + PAD), np.uint64)
    for s in range(1, TOO_WIDE):
        those, mask = np.flatnonzero(selector == s), np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            out[begin[those] + k] = words[those] >> np.uint64(k * WIDTHS[s]) & mask
    those = np.flatnonzero(selector == 0)
    out[begin[those]] = escaped[words[those].astype(np.int64)]
    return out.reshape(len(first), BLOCK + PAD)[:, :BLOCK].reshape(-1)[:n]
