"""Token files against the tokenizer itself, on texts made up for the test."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.simple8b import BLOCK, pack, unpack
from millrace.llm.token_files import read_token_files, write_token_files
from millrace.llm.tokenize import WordEncoder


def test_packed_numbers_come_back():
    draw = np.random.default_rng(5)
    for n in (0, 1, 59, 61, BLOCK, BLOCK + 1, 3000):
        for most in (0, 1, 900, 50_256, 2**40, 2**64 - 1):
            numbers = draw.integers(0, most, n, dtype=np.uint64, endpoint=True)
            numbers[::7] = 0
            numbers[3:6] = [2**60 - 1, 2**60, 2**64 - 1][: len(numbers[3:6])]
            packed = pack(numbers)
            assert (unpack(packed) == numbers).all()
    assert len(pack(np.ones(BLOCK, np.uint64)).words) == -(-BLOCK // 60)


def test_blocks_unpack_alone():
    numbers = np.arange(5 * BLOCK, dtype=np.uint64)
    packed = pack(numbers)
    first, after = (int(x) for x in packed.blocks[2:4])
    alone = packed._replace(n=BLOCK, blocks=np.zeros(1, np.uint64), words=packed.words[first:after])
    assert (unpack(alone) == numbers[2 * BLOCK : 3 * BLOCK]).all()


def test_files_hold_the_ids_of_whole_texts(spark, scratch_dir):
    draw = random.Random(3)
    signs = " \t\n\r\x0b\x1c\x85\xa0　  ..,(abcé1中あ!<'s"
    texts = [None, "", "<|endoftext|>", "a" * 9000, "Don't. (Stop)  now,\n\n  please " * 4000]
    texts += ["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(2000)]
    rows = [(draw.choice([None, n, -n, 10**18 + n]) if n > 4 else n, text, 1) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, IDS int").repartition(5)
    write_token_files(docs, f"{scratch_dir}/ids")
    found = read_token_files(spark, f"{scratch_dir}/ids").orderBy("start").collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    order = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(got, key=order) == sorted(((doc, ids(text)) for doc, text, _ in rows), key=order)
    assert [doc for doc, _ in got] == sorted((r[0] for r in rows), key=lambda doc: (doc is not None, doc or 0))
    assert [r.start for r in found] == [0, *np.cumsum([len(x) for _, x in got])[:-1].tolist()]


def test_no_documents_give_no_ids(spark, scratch_dir):
    write_token_files(spark.createDataFrame([], "doc_id int, text string"), f"{scratch_dir}/ids")
    found = read_token_files(spark, f"{scratch_dir}/ids")
    assert found.columns == ["doc_id", "start", "ids"] and found.agg(F.count("*")).first()[0] == 0


TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(encoder, texts):
    return [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts), 0).to_pylist()]


def test_new_words_are_encoded_together():
    class Counted:
        """A tokenizer that counts its calls."""

        def __init__(self, inner):
            self.inner, self.calls = inner, 0

        def encode_batch_fast(self, *args, **options):
            self.calls += 1
            return self.inner.encode_batch_fast(*args, **options)

    encoder, whole = WordEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    encoder.tokenizer, encoder.of_letters = Counted(encoder.tokenizer), Counted(encoder.of_letters)
    # Made-up words, all different.
    text = " ".join("".join(random.Random(i).choices("abcdeéß", k=9)) for i in range(5000))
    assert ids_of(encoder, [text]) == [whole.encode(text, add_special_tokens=False).ids + [0]]
    assert encoder.tokenizer.calls + encoder.of_letters.calls <= 2


def test_ids_where_texts_are_cut():
    # Made-up texts of white space, line ends, signs, letters and numbers in any order.
    signs = ["\n", "\n", "\r", "\t", " ", " ", "\u3000", "\x1c", "\x85", "a", "B", "7", "é", "中", "²", "'", "'s", "-", "_", "*", ".", "word"]
    texts = ["".join(random.Random(i).choices(signs, k=i % 14)) for i in range(20_000)]
    found = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    assert ids_of(WordEncoder(TOKENIZER), texts) == [one.ids + [0] for one in found]
