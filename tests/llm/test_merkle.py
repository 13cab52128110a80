"""The data set manifest against a plain hash tree, on records made up for the test."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from millrace.llm.merkle import folded_root, merkle_manifest, record_digest

digest_of = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def plain_root(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [digest_of(*digests[n : n + 8]) for n in range(0, len(digests), 8)]
    return digests[0]


@pytest.fixture(scope="module")
def records(spark):
    langs = ["en"] * 4100 + ["de"] * 9 + [None] * 8 + ["", "fr", "Ü"]
    rows = [(None if n % 1000 == 999 else n, lang, None if n % 50 == 3 else f"Text {n} é", 0) for n, lang in enumerate(langs)]
    table = spark.createDataFrame(rows, "doc_id int, lang string, text string, POSITION int").repartition(7)
    return table.withColumn("leaf", record_digest(F.col("doc_id"), F.col("text"))).cache()


def test_digests_match_plain_tree(records):
    rows = merkle_manifest(records).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert len(rows) == records.count() and {r.folded for r in rows} == {r.root for r in rows}
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    assert all(r.leaf == digest_of(field(r.doc_id), field(r.text)) for r in rows)

    part = lambda r: (r.lang is not None, (r.lang or "").encode())
    order = lambda r: (part(r), r.doc_id is not None, r.doc_id or 0)
    plain = {}
    for key, same in groupby(sorted(rows, key=order), key=part):
        same = list(same)
        nameless = sum(r.doc_id is None for r in same)
        plain[key] = {r.subroot for r in same}
        if nameless < 2:  # the order of several is that in which they were read
            assert plain[key] == {plain_root([r.leaf for r in same])}
    assert {r.root for r in rows} == {plain_root([min(subroots) for _, subroots in sorted(plain.items())])}


def test_a_changed_record_is_noticed(records):
    changed = F.when(F.col("doc_id") == 4, "other").otherwise(F.col("text"))
    now = records.withColumn("now", record_digest(F.col("doc_id"), changed))
    wrong = merkle_manifest(now).where(folded_root(F.col("now"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [4]


def test_few_records(records):
    assert merkle_manifest(records.limit(0)).count() == 0
    alone = merkle_manifest(records.where("doc_id = 5")).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == []
