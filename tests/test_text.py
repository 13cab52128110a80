import pytest
from pyspark.sql import functions as F

from millrace.functions.text import java_split
from millrace.operators import text as ops
from millrace.plans import text as plans
from tests.conftest import data_root
from tests.oracle import assert_same_rows

ORACLE = [
    ("word_count", plans.WORD_COUNT_SQL),
    ("watch_word_lines", plans.WATCH_WORD_LINES_SQL),
    ("dedup_lines", plans.DEDUP_LINES_SQL),
    ("term_frequency", plans.TERM_FREQUENCY_SQL),
    ("inverted_index", plans.INVERTED_INDEX_SQL),
    ("document_frequency", plans.DOCUMENT_FREQUENCY_SQL),
    ("top_words", plans.TOP_WORDS_SQL),
    ("tf_idf", plans.TF_IDF_SQL),
    ("document_token_counts", plans.DOCUMENT_TOKEN_COUNTS_SQL),
    ("duplicate_documents", plans.DUPLICATE_DOCUMENTS_SQL),
    ("word_pairs", plans.WORD_PAIRS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", ORACLE, ids=[n for n, _ in ORACLE])
def test_matches_duckdb(spark, name, sql, sf):
    root = data_root(sf)
    assert_same_rows(getattr(plans, name)(spark, root), root, sql)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file string, offset bigint, line string")


def test_java_split_semantics(spark):
    df = spark.createDataFrame([("a\tb\t\t",), ("\t\t",), ("",), ("\ta",), ("a\t\tb",)], ["l"])
    got = [r[0] for r in df.select(java_split(F.col("l"), "\t")).collect()]
    assert got == [["a", "b"], [], [""], ["", "a"], ["a", "", "b"]]


@pytest.fixture()
def two_files(spark):
    return lines_df(
        spark,
        [
            ("file1.txt", 0, "Hello\tyou\tHello"),
            ("file1.txt", 16, "hello\tme\t"),
            ("file2.txt", 0, "Hello\tyou\tHello"),
            ("file2.txt", 16, "a:b\t\tme"),
        ],
    )


def test_golden_word_count(two_files):
    got = {r.word: r.n for r in ops.word_count(two_files).collect()}
    assert got == {"Hello": 4, "you": 2, "me": 2, "hello": 1, "a:b": 1, "": 1}


def test_golden_watch_words(two_files):
    got = {r.term: r.n_lines for r in ops.watch_word_lines(two_files, ["Hello", "hello", "absent"]).collect()}
    assert got == {"Hello": 2, "hello": 1, "absent": 0}


def test_golden_dedup_and_index(two_files):
    assert ops.dedup_lines(two_files).count() == 3
    idx = {r.word: r.postings for r in ops.inverted_index(ops.term_frequency(two_files)).collect()}
    assert idx["Hello"] == "file1.txt:2;file2.txt:2;"
    assert idx["a:b"] == "file2.txt:1;"


def test_inverted_index_orders_across_buckets(spark):
    rows = [(f"d{i:03d}", 0, "w") for i in range(50)]
    idx = ops.inverted_index(ops.term_frequency(lines_df(spark, rows)), bucket_docs=7).collect()
    assert idx[0].postings == "".join(f"d{i:03d}:1;" for i in range(50))


def test_term_frequency_sums_to_word_count(spark):
    root = data_root("sf0.01")
    lines = plans.token_lines(spark, root)
    tf_sum = ops.term_frequency(lines).groupBy("word").agg(F.sum("tf").alias("n"))
    wc = ops.word_count(lines)
    assert tf_sum.exceptAll(wc).count() == 0 and wc.exceptAll(tf_sum).count() == 0


def test_duplicate_documents_exact(spark):
    rows = [
        ("a", 0, "x"), ("a", 2, "y"),
        ("b", 0, "x"), ("b", 2, "y"), ("b", 2, "y"),
        ("c", 0, "y"), ("c", 2, "x"),
        ("d", 0, "x"), ("d", 2, "y"),
        ("e", 0, "x"),
    ]
    got = sorted(tuple(r) for r in ops.duplicate_documents(lines_df(spark, rows), chunk=1).collect())
    assert got == [("a", "a", 3), ("b", "a", 3), ("d", "a", 3)]


def test_word_count_job_reports_counters(spark, scratch_dir, two_files):
    src = f"{scratch_dir}/in"
    two_files.write.parquet(src)
    counters = plans.run_word_count(spark, src, f"{scratch_dir}/out")
    assert counters == {"Hello": 2, "hello": 1}
    out = sorted(r.value for r in spark.read.text(f"{scratch_dir}/out").collect())
    assert "Hello\t4" in out and "\t1" in out
