"""Small sources, sinks and helpers used by the jobs."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from millrace.functions.parse import lenient_int
from millrace.operators import logetl
from millrace.sources import records
from millrace.sources.lines import load_line_tree, read_documents, read_lines
from millrace.sources.sinks import write_delimited


def lines_df(spark, texts):
    return spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file string, offset bigint, line string")


def test_read_delimited_strict_and_permissive(spark):
    df = lines_df(spark, ["a\t1\t99\textra", "b\tx\t7"])
    fields = [(0, "name", "string"), (1, "n", "int"), (2, "m", "bigint")]
    got = [tuple(r) for r in records.read_delimited(df, fields, permissive=True).collect()]
    assert got == [("a", 1, 99), ("b", None, 7)]
    with pytest.raises((Py4JJavaError, PySparkException)):
        records.read_delimited(df, fields).collect()


def test_drop_non_data_lines(spark):
    df = lines_df(spark, ["child\tparent", "", "a\tb", "x addressID y", "c\td"])
    got = [r.line for r in records.drop_non_data_lines(df, markers=["addressID"], first_field_markers=["child"]).collect()]
    assert got == ["a\tb", "c\td"]


def test_text_round_trip_and_documents(spark, scratch_dir):
    df = lines_df(spark, ["one\ttwo", "three"])
    write_delimited(df.select("line"), f"{scratch_dir}/t")
    back = sorted(r.line for r in read_lines(spark, f"{scratch_dir}/t", "text").collect())
    assert back == ["one\ttwo", "three"]
    docs = read_documents(spark, f"{scratch_dir}/t").collect()
    assert all(r.doc.startswith("part-") for r in docs)


def test_text_folders_keep_same_named_files_apart(spark, scratch_dir):
    for folder in ("web 1", "web+2"):
        os.makedirs(f"{scratch_dir}/{folder}")
        with open(f"{scratch_dir}/{folder}/a.log", "w") as out:
            out.write(f"from {folder}\n")
    for root in (scratch_dir, f"file://{scratch_dir}/"):
        got = sorted((r.doc, r.line) for r in read_documents(spark, root).collect())
        assert got == [("web 1/a.log", "from web 1"), ("web+2/a.log", "from web+2")]
    assert read_lines(spark, f"{scratch_dir}/web 1/a.log", "text").first().file == "a.log"


def test_numbers_with_a_line_break_are_rejected(spark):
    df = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "v string")
    assert [r.n for r in df.select(lenient_int("v").alias("n")).collect()] == [12, None, None]


def test_table_append_scan_and_count(spark):
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "key int, value string")
    logetl.load_table_overwrite(rows, "inv_user")
    logetl.load_table_append(rows, "inv_user")
    assert logetl.count_rows(logetl.scan_table(spark, "inv_user")).first().n == 4
    logetl.load_table_overwrite(rows, "inv_user")
    assert logetl.count_rows(logetl.scan_table(spark, "default.inv_user", ["value"])).first().n == 2


def test_export_rows_separator(spark):
    log = spark.createDataFrame(
        [("2024-01-01", ["10:00:00", "123"], "WARN", "c:", "a", None, "b"), (None, None, "WARN", None, None, None, None)],
        "rdate string, time array<string>, type string, relateclass string, information1 string, information2 string, information3 string",
    )
    got = [tuple(r) for r in logetl.log_export_rows(logetl.rows_at_level(log), sep=" ").collect()]
    assert got == [("2024-01-01", "10:00:00", "WARN", "c:", "a b")]


def test_raw_lines_get_their_byte_offsets(spark, scratch_dir):
    texts = {"a/x.log": "één\n\ntab\t\r\n" + "long line \n" * 500, "b/c/x.log": "no newline at the end"}
    want = set()
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/{name}"))
        with open(f"{scratch_dir}/{name}", "w", newline="") as out:
            out.write(text)
        at = 0
        for line in text.removesuffix("\n").split("\n"):
            want.add((name, at, line))
            at += len(line.encode()) + 1
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = [tuple(r) for r in load_line_tree(spark, scratch_dir).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert len(got) == len(want) and set(got) == want
