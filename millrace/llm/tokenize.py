"""Token ids of whole texts by a byte-level BPE tokenizer."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

SLICE_BYTES = 4 << 20
KNOWN_WORDS = 500_000
#: New words that the tokenizer gets at a time; its results take far more memory than their ids.
NEW_WORDS = 10_000
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
POINT = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))
SEPARATOR = np.isin(np.arange(256), [28, 29, 30, 31])  # white space to some, not to others
#: First bytes of the characters among which are the white-space characters outside ASCII.
WIDE_SPACE_LEAD = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: Characters that stand for bytes in the vocabulary: printable ones for themselves, the others from U+0100 on.
BYTE_SIGNS = np.arange(256, dtype="<u4")
BYTE_SIGNS[[*range(0x21), *range(0x7F, 0xA1), 0xAD]] = np.arange(256, 324)
#: The same for words of letters, one a line.
LINE_SIGNS = np.where(np.arange(256) == ord("\n"), ord("\n"), BYTE_SIGNS).astype("<u4")


class WordEncoder:
    """Encodes texts word by word, every different word once.

    The tokenizers this is for (byte-level BPE with the usual split pattern and no
    normalizer) never join a character with white space after it, nor a letter or
    digit with a point, bracket or other sign after it, nor a single line end with a
    letter or digit after it. A text may therefore be cut at such places without
    changing its ids. Words and their ids are remembered between
    calls, until there are ``KNOWN_WORDS`` of them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.of_letters = Tokenizer(self.tokenizer.model)  # the split pattern leaves such words whole
        self.of_letters.add_special_tokens(["\n"])  # its id ends each word's ids
        self.line_end = self.of_letters.token_to_id("\n")
        self._forget()

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}  # of a word's ids, by word
        self.ends, self.ids = array("L", [0]), array("I")

    def _cuts(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Where words begin in the joined texts: at white space after something else, at signs, at each text, after a line end."""
        space, lead = SPACE[data], WIDE_SPACE_LEAD[data]
        cut = space.copy()
        cut[1:] &= ~(space | SEPARATOR[data])[:-1]
        cut[2:] &= ~lead[:-2]
        cut[3:] &= ~lead[:-3]
        cut[1:] |= LETTER[data[:-1]] & POINT[data[1:]]
        cut[begins[begins < len(data)]] = True
        cut[1:] |= (cut & (data == ord("\n")))[:-1] & LETTER[data[1:]]
        return np.flatnonzero(cut)

    def _learn(self, words: tuple[bytes, ...]) -> None:
        """Encode new words: those of letters in one go, the others each by itself."""
        plain = pc.match_substring_regex(pa.array(words, pa.binary()).cast(pa.string()), r"^ ?\p{L}+$").to_pylist()
        letters, others = list(compress(words, plain)), [word for word, of_letters in zip(words, plain) if not of_letters]
        lines = LINE_SIGNS[np.frombuffer(b"\n".join([*letters, b""]), np.uint8)].tobytes().decode("utf-32-le")
        found = np.array(self.of_letters.encode_batch_fast([lines], add_special_tokens=False)[0].ids, np.uint32)
        last = found == self.line_end
        lengths = (np.diff(np.flatnonzero(last), prepend=-1) - 1).tolist()
        self.ids.extend(found[~last].tolist())
        for one in self.tokenizer.encode_batch_fast([word.decode() for word in others], add_special_tokens=False):
            self.ids.extend(one.ids)
            lengths.append(len(one))
        self.ends.extend((self.ends[-1] + np.cumsum(lengths)).tolist())
        self.places.update(zip(letters + others, count(len(self.places))))

    def _places_of(self, words: list[bytes]) -> np.ndarray:
        """Numbers of the words among all known ones; unknown words are encoded first."""
        if len(self.places) > KNOWN_WORDS:
            self._forget()
        for new in batched([word for word in words if word not in self.places], NEW_WORDS):
            self._learn(new)
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.StringArray, end: int) -> pa.BinaryArray:
        """Ids of every text and ``end``, as little-endian unsigned 32-bit integers."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        offsets, low = offsets - offsets[0], int(offsets[0])
        size = int(offsets[-1])
        cuts, lengths, ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        if size:
            data = texts.buffers()[2].slice(low, size)
            cuts = self._cuts(np.frombuffer(data, np.uint8), offsets[:-1])
            places = pa.py_buffer(np.append(cuts, size).astype(np.int32))
            words = pa.Array.from_buffers(pa.binary(), len(cuts), [None, places, data]).dictionary_encode()
            word = self._places_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
            bounds = np.array(self.ends, np.int64)
            lengths = np.diff(bounds)[word]
            before = np.cumsum(lengths) - lengths
            ids = np.array(self.ids)[np.repeat(bounds[word] - before, lengths) + np.arange(lengths.sum())]
        ends = np.append(0, np.cumsum(lengths))[np.searchsorted(cuts, offsets[1:])]
        out = np.insert(ids, ends, end).astype("<u4")
        bounds = np.append(0, ends + np.arange(1, len(texts) + 1)) * 4
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out)])


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to about ``most`` each; a larger row has its own."""
    part = (np.cumsum(sizes) - sizes) // most
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    return ((a, b) for a, b in zip(bounds, bounds[1:]) if b > a)


def encode_texts(rows: DataFrame, tokenizer: str | None = None, end: int = 0) -> DataFrame:
    """Token ids of every text: ``id, ids``, in the order of the rows.

    ``rows`` holds ``id`` and ``text`` (null: an empty text). ``ids`` has the ids
    as little-endian unsigned 32-bit integers, followed by ``end``.
    ``tokenizer`` is the path of a tokenizer file that every executor can read;
    by default ``byte_bpe_50k.json`` in the folder that the executors'
    environment variable ``TOKENIZER_DIR`` names. Texts are encoded whole; a task
    holds the ids of about ``SLICE_BYTES`` of text at a time.
    """
    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("ids", BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for batch in batches:
            texts = batch.column(1).cast(pa.string())
            for a, b in slices(pc.binary_length(texts).to_numpy(zero_copy_only=False), SLICE_BYTES):
                ids = encoder.encode(texts.slice(a, b - a), end)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a).cast(arrow.field(0).type), ids], schema=arrow)

    return rows.select("id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)
