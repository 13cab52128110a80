"""Pipeline stages on rows without an id of their own."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_leaks, keep_one_of_each, run


def test_rows_without_own_ids_are_removed_too(spark, scratch_dir):
    draw = random.Random(2)
    prose = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    copied, twice, item = prose(60), prose(60), prose(40)
    rows = [(None, copied), (None, copied), (4, copied), (3, copied), (7, twice), (7, twice), (None, prose(60))]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id int, text string"), scratch_dir)
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[3], rows[4], rows[6]], key=str)
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, f"{prose(5)} {item}"), (None, copied), (5, item), (5, twice)]
    clean = drop_leaks(spark, spark.createDataFrame(rows, "doc_id int, text string"), scratch_dir)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([rows[1], rows[3]], key=str)


def test_every_stage_and_the_whole(spark, scratch_dir):
    # Prose made up for the test, with one line that many documents repeat.
    draw = random.Random(3)
    prose = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    shared, item = "This line stands in every one of these documents.", prose(40)
    leak = f"{prose(30)} {item}"
    rows = [(n, f"{prose(50)}\n{shared}", ["a", None][n % 2], 0, n) for n in range(12)]
    rows += [(20, "too short", "a", 0, 1), (21, None, "a", 0, 1), (22, leak, "a", 0, 1), (23, leak, "a", 0, 1)]
    schema = "doc_id int, text string, source string, n_chars long, `_size.of N` int"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    left = [set(range(12)) | {22, 23}, set(range(12)) | {22, 23}, set(range(12)) | {22}, set(range(12))]
    for (_, stage), ids in zip(STAGES, [*left, None]):
        docs = stage(spark, docs, scratch_dir)
        found = {r.doc_id for r in docs.collect()}
        assert found == ids if ids else found < left[-1]  # the mix takes some of each source
        assert docs.columns[:5] == ["doc_id", "text", "source", "n_chars", "_size.of N"]
        empty = spark.createDataFrame([], schema)
        assert stage(spark, empty, scratch_dir).count() == 0
    whole = run(spark, scratch_dir)
    assert {r.doc_id for r in whole.collect()} == found and whole.columns[-1] == "taken"
    assert whole.where(F.contains("text", F.lit(shared)) & (F.col("doc_id") != 11)).isEmpty()
