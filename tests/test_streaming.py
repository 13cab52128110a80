from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.operators import text
from millrace.plans import logetl as lplans
from millrace.plans import relational as rplans
from millrace.plans import streams
from millrace.plans import text as tplans
from millrace.plans import weblog as wplans
from millrace.streaming import jobs
from millrace.streaming.sinks import BatchTable, SumTable
from tests.conftest import data_root

PAIRS = [
    ("stream_hourly_views", wplans.hourly_views),
    ("stream_page_views", wplans.page_views),
    ("stream_daily_unique_ips", wplans.daily_unique_ips),
    ("stream_word_count", tplans.word_count),
    ("stream_traffic_totals", rplans.traffic_totals),
    ("stream_warn_export", lplans.warn_log_export),
    ("stream_access_log_ingest", streams.access_log_incremental_load),
]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name,batch", PAIRS, ids=[n for n, _ in PAIRS])
def test_stream_equals_batch(spark, name, batch):
    root = data_root("odd")
    got = getattr(streams, name)(spark, root)
    want = batch(spark, root)
    assert got.columns == want.columns
    assert bag(got) == bag(want)


def test_incremental_load_is_one_row_per_key(spark):
    root = data_root("odd")
    got = streams.access_log_incremental_load(spark, root)
    distinct = spark.read.parquet(f"{root}/access_log.parquet").select("file", "offset").distinct().count()
    assert got.count() == distinct


def split_into_files(spark, root, table, folder, parts):
    """Write a table's rows as ``parts`` landing files, grouped by source file."""
    df = spark.read.parquet(f"{root}/{table}.parquet")
    tagged = df.withColumn("_p", F.pmod(F.xxhash64("file"), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = f"{folder}/staged-{p}"
        tagged.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def land(spark, src, folder, name):
    spark.read.parquet(src).coalesce(1).write.parquet(f"{folder}/{name}")


def test_restart_counts_each_file_once(spark, scratch_dir):
    root = data_root("odd")
    staged = split_into_files(spark, root, "access_log", f"{scratch_dir}/staged", 3)
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    land(spark, staged[0], landing, "a")
    land(spark, staged[2], landing, "c")
    jobs.start_hourly_views(spark, landing, out, ckpt).awaitTermination()
    jobs.start_access_log_ingest(spark, landing, f"{out}-ingest", f"{ckpt}-ingest").awaitTermination()
    # Second delivery: a new file, plus a re-delivered copy of one already seen.
    land(spark, staged[1], landing, "b")
    land(spark, staged[0], landing, "a-again")
    jobs.start_hourly_views(spark, landing, out, ckpt).awaitTermination()
    jobs.start_access_log_ingest(spark, landing, f"{out}-ingest", f"{ckpt}-ingest").awaitTermination()
    # A restart with nothing new changes nothing.
    jobs.start_hourly_views(spark, landing, out, ckpt).awaitTermination()

    full = spark.read.parquet(f"{root}/access_log.parquet")
    doubled = full.unionByName(spark.read.parquet(staged[0]))
    from millrace.operators import weblog
    from millrace.sources.access_log import parse_access_log

    want = bag(weblog.hourly_views(parse_access_log(doubled, keep=())))
    assert bag(jobs.hourly_views_result(spark, out)) == want
    ingested = jobs.ingest_result(spark, f"{out}-ingest")
    assert ingested.count() == full.select("file", "offset").distinct().count()
    assert ingested.select("file", "offset").distinct().count() == ingested.count()


def test_batch_sinks_are_idempotent(spark, scratch_dir):
    table = SumTable(f"{scratch_dir}/c", ["k"], "k string, v bigint")
    assert table.current(spark).count() == 0
    one = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    two = spark.createDataFrame([("a", 5)], "k string, v bigint")
    for batch_id, rows in [(0, one), (1, two), (1, two)]:
        table.write_batch(rows, batch_id)
    assert sorted(tuple(r) for r in table.current(spark).collect()) == [("a", 6), ("b", 2)]
    rows = BatchTable(f"{scratch_dir}/b", "k string, v bigint")
    rows.write_batch(one, 3)
    rows.write_batch(one, 3)
    assert rows.read(spark).count() == 2


def test_snapshots_keep_the_sums(spark, scratch_dir):
    table = SumTable(f"{scratch_dir}/cc", ["k"], "k string, v bigint", compact_every=2)
    updates = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)], [("a", 5)], [("a", 1)]]
    for batch_id, rows in enumerate(updates):
        for _ in range(1 + (batch_id == 2)):  # one batch is replayed after its snapshot
            table.write_batch(spark.createDataFrame(rows, "k string, v bigint"), batch_id)
    assert sorted(tuple(r) for r in table.current(spark).collect()) == [("a", 9), ("b", 5), ("c", 3)]


def test_backlog_is_taken_in_small_batches(spark, scratch_dir, monkeypatch):
    lines = spark.read.parquet(f"{data_root('sf0.001')}/token_files.parquet")
    lines.repartition(5).write.parquet(f"{scratch_dir}/in")
    stream = jobs.line_stream
    monkeypatch.setattr(jobs, "line_stream", lambda spark, folder, glob: stream(spark, folder, glob, 2))
    query = jobs.start_word_count(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/out/log").select("batch").distinct().count() == 3
    assert bag(jobs.word_count_result(spark, f"{scratch_dir}/out")) == bag(text.word_count(lines))


@pytest.mark.parametrize("name,batch", PAIRS[:1] + PAIRS[3:4], ids=[n for n, _ in PAIRS[:1] + PAIRS[3:4]])
def test_streams_read_tables_of_many_part_files(spark, scratch_dir, name, batch):
    for table in ("access_log", "token_files"):
        rows = spark.read.parquet(f"{data_root('sf0.001')}/{table}.parquet")
        rows.repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    got = bag(getattr(streams, name)(spark, scratch_dir))
    assert got and got == bag(batch(spark, scratch_dir))


def test_second_load_adds_only_new_rows(spark, scratch_dir):
    lines = spark.read.parquet(f"{data_root('odd')}/access_log.parquet")
    first = lines.where("offset % 2 = 0")
    n_first, n_all = (df.select("file", "offset").distinct().count() for df in (first, lines))
    target = f"{scratch_dir}/log"
    loads = [streams.run_incremental_load(spark, rows, target) for rows in (first, first, lines, lines.limit(0))]
    assert loads == [n_first, 0, n_all - n_first, 0]
    assert spark.read.parquet(target).count() == n_all
