import os
import subprocess
import sys
import threading

import pytest

from millrace.operators import logetl as ops
from millrace.plans import logetl as plans
from millrace.sources.daemon_log import parse_daemon_log
from tests.conftest import data_root
from tests.oracle import assert_same_rows

ORACLE = [
    ("daemon_log_load", plans.DAEMON_LOG_LOAD_SQL),
    ("loginfo_first_column", plans.LOGINFO_FIRST_COLUMN_SQL),
    ("warn_log_export", plans.WARN_LOG_EXPORT_SQL),
    ("warn_counts_by_class", plans.WARN_COUNTS_BY_CLASS_SQL),
    ("log_level_hourly_counts", plans.LOG_LEVEL_HOURLY_COUNTS_SQL),
    ("daemon_log_records", plans.DAEMON_LOG_RECORDS_SQL),
    ("exception_counts", plans.EXCEPTION_COUNTS_SQL),
    ("userinfo_reload_count", plans.USERINFO_RELOAD_COUNT_SQL),
    ("warehouse_row_counts", plans.WAREHOUSE_ROW_COUNTS_SQL),
    ("log_message_patterns", plans.LOG_MESSAGE_PATTERNS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", ORACLE, ids=[n for n, _ in ORACLE])
def test_matches_duckdb(spark, name, sql, sf):
    root = data_root(sf)
    assert_same_rows(getattr(plans, name)(spark, root), root, sql)


def lines_df(spark, texts, file="node/app.log"):
    rows, off = [], 0
    for t in texts:
        rows.append((file, off, t))
        off += len(t.encode()) + 1
    return spark.createDataFrame(rows, "file string, offset bigint, line string")


# Made-up daemon log lines for the test, with a continuation line.
SAMPLE = [
    "2024-01-01 10:00:00,123 WARN app.Disk: disk is nearly full",
    "2024-01-01 10:00:01,456 INFO app.Disk: all is well",
    "2024-01-01 10:00:02,789 WARN app.Net: can't",
    "Traceback",
]


def test_golden_warn_export(spark):
    rows = sorted(tuple(r) for r in ops.logs_at_level(parse_daemon_log(lines_df(spark, SAMPLE))).collect())
    assert rows == [
        ("2024-01-01", "10:00:00", "WARN", "app.Disk:", "diskisnearly"),
        ("2024-01-01", "10:00:02", "WARN", "app.Net:", "can't"),
    ]


def test_empty_line_loads_as_empty_date(spark):
    r = parse_daemon_log(lines_df(spark, [""])).collect()[0]
    assert r.rdate == "" and r.time is None and r.type is None


def test_events_attach_continuations_across_chunks(spark):
    # Made-up stack trace lines for the test.
    texts = [
        "orphan line before any event",
        "2024-01-01 10:00:00,123 ERROR app.Disk: failed",
        "java.io.IOException: disk gone",
        "\tat a.b.C.d(C.java:1)",
        "Caused by: x",
        "2024-01-01 10:00:01,456 INFO app.Disk: ok",
        "2024-13-01 10:00:01,456 INFO not a real date",
    ]
    df = lines_df(spark, texts)
    got = {r.offset: (r.extra_lines, r.trace) for r in ops.event_records(df).collect()}
    assert len(got) == 2
    first, second = sorted(got)
    assert got[first] == (3, "java.io.IOException: disk gone\n\tat a.b.C.d(C.java:1)\nCaused by: x")
    assert got[second] == (1, "2024-13-01 10:00:01,456 INFO not a real date")
    whole, pieces = ([tuple(r) for r in ops.event_lines(df, chunk=c).orderBy("offset").collect()] for c in (64 << 20, 8))
    assert whole == pieces
    ex = {(r.exception, r.level): r.n for r in ops.exception_counts(df).collect()}
    assert ex == {("java.io.IOException", "ERROR"): 1, ("2024-13-01 10", "INFO"): 1}


def test_load_overwrites_and_reload_recreates(spark):
    df = parse_daemon_log(lines_df(spark, SAMPLE))
    first = ops.load_table_overwrite(df, "t_log")
    ops.load_table_overwrite(df.limit(1), "t_log")
    assert spark.table("t_log").count() == 1 and first.count() == 4
    users = spark.createDataFrame([(1, "x"), (2, "y")], "key int, value string")
    assert ops.reload_table(users, "t_user", "key INT, value STRING")[1] == 2
    users.write.insertInto("t_user")
    assert spark.table("t_user").count() == 4
    assert ops.reload_table(users, "t_user", "key INT, value STRING")[1] == 2


LOADER = """
import sys
import threading
from millrace.session import build_session
from millrace.plans import logetl
spark = build_session("local[2]", "load", {"spark.sql.shuffle.partitions": "2",
    "spark.sql.warehouse.dir": sys.argv[1] + "/warehouse", "spark.checkpoint.dir": sys.argv[1] + "/shared"})
names = ("daemon_log_load", "loginfo_first_column", "warn_log_export", "userinfo_reload_count")
print("ROWS", *[getattr(logetl, name)(spark, sys.argv[2]).count() for name in names])
"""


def test_tables_reload_in_a_new_session(scratch_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = lambda: subprocess.run(
        [sys.executable, "-c", LOADER, scratch_dir, data_root("sf0.001")], cwd=repo, capture_output=True, text=True
    ).stdout.partition("ROWS")[2].split()
    first = run()
    assert len(first) == 4 and first == run()


def test_userinfo_keys(spark):
    from millrace.sources.records import parse_userinfo

    df = lines_df(spark, ["1\tx", "k12\ty", "3", "4\t", "5\tv\textra"])
    got = [tuple(r) for r in parse_userinfo(df).collect()]
    assert got == [(1, "x"), (None, "y"), (3, None), (4, ""), (5, "v")]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_error_bursts_match_duckdb(spark, sf):
    root = data_root(sf)
    assert_same_rows(plans.error_bursts(spark, root), root, plans.ERROR_BURSTS_SQL)


def test_readers_find_the_table_during_a_reload(spark):
    small, large = spark.range(3).selectExpr("id"), spark.range(50).selectExpr("id")
    ops.load_table_overwrite(small, "always_there")
    counts, errors, over = set(), [], threading.Event()

    def poll():
        while not over.is_set():
            try:
                counts.add(spark.table("always_there").count())
            except Exception as error:
                errors.append(error)

    reader = threading.Thread(target=poll)
    reader.start()
    for rows in (large, small, large, small, large):
        ops.load_table_overwrite(rows, "always_there")
    over.set()
    reader.join()
    assert not errors and counts <= {3, 50} and spark.table("always_there").count() == 50
    ops.load_table_overwrite(small.selectExpr("id", "id AS other"), "always_there")
    assert spark.table("always_there").columns == ["id", "other"]
