"""Columns of the named reports against plain Python versions, on texts made up for the test."""

import hashlib

import pytest

from millrace.llm import queries
from millrace.llm.decontaminate import benchmark_leaks
from millrace.llm.line_dedup import drop_repeated_lines
from millrace.llm.mixing import mix_sources


def rows_of(found, *names):
    return sorted(tuple(r) for r in found.select(*names).collect())


def test_clashing_columns_pass_through(spark):
    names = ["_id", "_hash", "N_LINES", "Size", "_size", "_key", "_row", "a.b", "h", "id"]
    schema = "doc_id int, text string, source string, " + ", ".join(f"`{name}` int" for name in names)
    docs = spark.createDataFrame([(n, "the same line of over forty characters, again", "s", *range(10)) for n in range(6)], schema)
    for found, replaced in ((drop_repeated_lines(docs), "N_LINES"), (mix_sources(docs), "Size")):
        kept = [name for name in docs.columns if name != replaced]
        assert found.columns[: len(kept)] == kept and found.count() == 6
        assert {r["a.b"] for r in found.collect()} == {7}


def test_lines_of_many_documents_spread_over_tasks(spark):
    line = "The same line of over forty characters, again and again"
    docs = spark.range(3000).selectExpr("id AS doc_id", f"'{line}' AS text")
    found = drop_repeated_lines(docs)
    assert [r.doc_id for r in found.where("n_dropped = 0").collect()] == [2999]
    assert hashlib.sha256(b"").hexdigest() == hashlib.sha256(found.where("doc_id = 5").first().text.encode()).hexdigest()


def test_short_benchmark_items_are_whole_words(spark):
    docs = spark.createDataFrame([(1, "So it is: Forty, two!"), (2, "forty twos"), (3, None)], "doc_id int, text string")
    items = spark.createDataFrame([("x", "Forty two"), ("y", "is"), ("z", " ."), (None, None)], "item_id string, text string")
    assert sorted(map(tuple, benchmark_leaks(docs, items).collect())) == [(1, "x", 1, 0), (1, "y", 1, 0)]
