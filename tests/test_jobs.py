"""Batch jobs that write outputs: round trips through the written folders."""

from millrace.operators import graph as gops
from millrace.plans import relational as rplans
from millrace.plans import text as tplans
from millrace.plans import weblog as wplans
from millrace.sources.graph import parse_graph
from tests.conftest import data_root


def text_lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_kpi_report_writes_five_folders(spark, scratch_dir):
    src = f"{data_root('sf0.01')}/access_log.parquet"
    report = wplans.run_kpi_report(spark, src, f"{scratch_dir}/kpi")
    for kpi in ("page_views", "unique_ips", "hourly_views", "browser_views", "referrer_views"):
        lines = text_lines(spark, f"{scratch_dir}/kpi/{kpi}")
        assert len(lines) == report.where(f"kpi = '{kpi}'").count() > 0
    pv = dict(line.split("\t") for line in text_lines(spark, f"{scratch_dir}/kpi/page_views"))
    direct = {r.request: str(r.pv) for r in wplans.page_views(spark, data_root("sf0.01")).collect()}
    assert pv == direct
    wplans.run_kpi(spark, src, f"{scratch_dir}/pv", "page_views")
    assert dict(line.split("\t") for line in text_lines(spark, f"{scratch_dir}/pv")) == direct


def test_ranked_sort_output_in_position_order(spark, scratch_dir):
    src = f"{data_root('sf0.01')}/number_lines.parquet"
    rplans.run_ranked_sort(spark, src, f"{scratch_dir}/ranked")
    rows = spark.read.option("sep", "\t").csv(f"{scratch_dir}/ranked", schema="position long, value int")
    ordered = [r.position for r in rows.collect()]
    assert ordered == list(range(1, len(ordered) + 1))


def test_group_min_and_average_outputs(spark, scratch_dir):
    root = data_root("sf0.01")
    rplans.run_group_min(spark, f"{root}/pair_lines.parquet", f"{scratch_dir}/gm")
    firsts = [int(line.split("\t")[0]) for line in text_lines(spark, f"{scratch_dir}/gm")]
    assert firsts == sorted(firsts)
    rplans.run_average_score(spark, f"{root}/score_lines.parquet", f"{scratch_dir}/avg")
    got = dict(line.split("\t") for line in text_lines(spark, f"{scratch_dir}/avg"))
    assert got == {r.name: str(r.avg_score) for r in rplans.average_score(spark, root).collect()}


def test_dedup_and_index_outputs(spark, scratch_dir):
    root = data_root("sf0.01")
    tplans.run_dedup(spark, f"{root}/token_files.parquet", f"{scratch_dir}/dedup")
    assert sorted(text_lines(spark, f"{scratch_dir}/dedup")) == sorted(r.line for r in tplans.dedup_lines(spark, root).collect())
    tplans.run_inverted_index(spark, f"{root}/token_files.parquet", f"{scratch_dir}/idx")
    got = dict(line.split("\t", 1) for line in text_lines(spark, f"{scratch_dir}/idx"))
    assert got == {r.word: r.postings for r in tplans.inverted_index(spark, root).collect()}


def test_long_chain_converges(spark):
    n = 40
    # Made-up chain graph: 0 -> 1 -> ... -> n-1, plus a costly shortcut 0 -> n-1.
    lines = [f"{i}\t{'0|1|' if i == 0 else 'MAX|0|'}{i + 1},1," + (f"{n - 1},1000," if i == 0 else "") for i in range(n - 1)]
    lines.append(f"{n - 1}\tMAX|0|")
    df = spark.createDataFrame([("g", i, t) for i, t in enumerate(lines)], "file string, offset bigint, line string")
    v, e = parse_graph(df)
    got = {r.id: r.distance for r in gops.shortest_paths(v, e).collect()}
    assert got == {i: i for i in range(n)}


def write_text_folder(path, files):
    import os

    os.makedirs(path, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(path, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_log_load_and_user_reload_from_text_files(spark, scratch_dir):
    from millrace.plans import logetl as lplans

    # Made-up daemon log and user files for the test.
    write_text_folder(
        f"{scratch_dir}/logs",
        {
            "a.log": ["2024-01-01 10:00:00,123 WARN app.Disk: disk is nearly full", "Traceback"],
            "b.log": ["2024-01-01 10:00:01,456 INFO app.Disk: all is well"],
        },
    )
    loaded = lplans.run_log_load(spark, f"{scratch_dir}/logs", table="jobs_log")
    assert loaded.count() == 3
    assert sorted(r.rdate for r in spark.table("jobs_log").collect()) == ["2024-01-01", "2024-01-01", "Traceback"]
    write_text_folder(f"{scratch_dir}/users", {"u.txt": ["1\tx", "k2\ty", "3"]})
    assert lplans.run_user_reload(spark, f"{scratch_dir}/users", table="jobs_user") == 3
    assert lplans.run_user_reload(spark, f"{scratch_dir}/users", table="jobs_user") == 3


def test_quarantine_job_and_grandparent_header(spark, scratch_dir):
    from millrace.plans import relational as rplans

    src = f"{data_root('sf0.01')}/access_log.parquet"
    wplans.run_quarantine(spark, src, f"{scratch_dir}/q")
    written = spark.read.parquet(f"{scratch_dir}/q")
    assert written.count() == wplans.access_log_quarantine(spark, data_root("sf0.01")).count() > 0
    # Made-up family rows for the test.
    write_text_folder(f"{scratch_dir}/fam", {"family.txt": ["child\tparent", "a\tp", "p\tg"]})
    rplans.run_grandparents(spark, f"{scratch_dir}/fam", f"{scratch_dir}/gp", fmt="text")
    assert sorted(text_lines(spark, f"{scratch_dir}/gp")) == ["a\tg", "grandchild\tgrandparent"]
