import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from millrace.operators.relational import copies_compared
from millrace.operators.timeline import busiest_moments, last_before
from millrace.plans import operations as plans
from millrace.streaming import jobs
from millrace.streaming.sinks import VisitTable
from tests.conftest import data_root
from tests.oracle import assert_same_rows

REPORTS = [
    ("failed_request_errors", plans.FAILED_REQUEST_ERRORS_SQL),
    ("concurrent_visits", plans.CONCURRENT_VISITS_SQL),
    ("traffic_subtotals", plans.TRAFFIC_SUBTOTALS_SQL),
    ("pages_viewed_together", plans.PAGES_VIEWED_TOGETHER_SQL),
    ("site_search_results", plans.SITE_SEARCH_RESULTS_SQL),
    ("allowance_used_up", plans.ALLOWANCE_USED_UP_SQL),
]
VISITS = ["remote_addr", "start_ts", "end_ts", "requests", "pages", "closed"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", REPORTS, ids=[name for name, _ in REPORTS])
def test_matches_duckdb(spark, name, sql, sf):
    assert_same_rows(getattr(plans, name)(spark, data_root(sf)), data_root(sf), sql)


def test_last_before_matches_plain_search(spark):
    # Made-up moments with many ties: a third of all rows share one time.
    draw = random.Random(1)
    moment = lambda: draw.choice([None, 50, 50, draw.randint(0, 99), draw.randint(0, 99)])
    rows = [(moment(), n) for n in range(900)]
    events = [(draw.randint(20, 99), draw.randint(0, 5), f"e{n}") for n in range(60)]
    found = last_before(
        spark.createDataFrame(rows, "at int, id int").repartition(4), spark.createDataFrame(events, "at int, rank int, name string"), "at"
    )
    want = {n: max((e for e in events if at is not None and e[0] <= at), default=None) for at, n in rows}
    assert {r.row.id: r.event and tuple(r.event) for r in found.collect()} == want
    nothing = last_before(spark.createDataFrame(rows, "at int, id int"), spark.createDataFrame([], "at int, rank int"), "at")
    assert nothing.where("event IS NULL").count() == len(rows)


def test_busiest_moments_match_plain_count(spark):
    draw, zero = random.Random(2), dt.datetime(2026, 4, 6, 22)
    spans = [(start, start + draw.choice([0, 5, 900, 4000])) for start in (draw.randint(0, 9000) for _ in range(80))]
    clock = lambda second: zero + dt.timedelta(seconds=second)
    table = spark.createDataFrame([(clock(a), clock(b)) for a, b in spans], "a timestamp_ntz, b timestamp_ntz")
    want = {}
    for second in range(14_000):
        n = sum(a <= second <= b for a, b in spans)
        if n:
            hour = want.setdefault(clock(second).strftime("%Y%m%d%H"), [set(), 0, None])
            hour[0] |= {i for i, (a, b) in enumerate(spans) if a <= second <= b}
            if n > hour[1]:
                hour[1:] = [n, clock(second)]
    assert {r.hour: [r.total, r.peak, r.peak_ts] for r in busiest_moments(table, "a", "b").collect()} == {
        hour: [len(ids), n, at] for hour, (ids, n, at) in want.items()
    }


def test_subtotals_add_up(spark):
    report = plans.traffic_subtotals(spark, data_root("sf0.01")).groupBy("grouped_by").agg(F.sum("requests"), F.sum("bytes"))
    assert report.count() == 8 and report.select("sum(requests)", "sum(bytes)").distinct().count() == 1


def test_subtotals_of_odd_requests(spark, scratch_dir):
    # Made-up requests: few addresses, pages and statuses, many repeated rows, some without a time or a size.
    draw = random.Random(3)
    times = ["[06/Apr/2026:10:00:00", "[07/Apr/2026:10:00:00", "[08/Apr/2026:10:00:00", "-"]
    made = [tuple(map(draw.choice, (["a", "b", "c", ""], times, ["/", "/x", ""], ["200", "404", "500", "none"], ["7", "-"]))) for _ in range(300)]
    lines = [("f", n, f'{ip} - - {at} +0000] "GET {page} HTTP/1.1" {status} {size} "-" "-"') for n, (ip, at, page, status, size) in enumerate(made)]
    spark.createDataFrame(lines, "file string, offset bigint, line string").write.parquet(f"{scratch_dir}/access_log.parquet")
    report = plans.traffic_subtotals(spark, scratch_dir)
    want = {}
    for ip, at, page, status, size in made:
        if status != "none":
            group = {"day": None if at == "-" else f"202604{at[1:3]}", "request": page, "status": int(status)}
            for kept in itertools.product([True, False], repeat=3):
                names = [name for name, keep in zip(group, kept) if keep]
                sums = want.setdefault((",".join(names), *[group[c] if c in names else None for c in group]), [0, 0, set()])
                sums[0] += 1
                sums[1] += 0 if size == "-" else int(size)
                sums[2].add(ip)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in report.collect()} == {k: (n, sent, len(ips)) for k, (n, sent, ips) in want.items()}
    # Rows with addresses are not repeated for each way of grouping, which would fill a task's memory.
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()


def test_copies_compared_counts_repeats(spark):
    table = lambda rows: spark.createDataFrame(rows, "a string, b int")
    found = copies_compared(table([("x", 1)] * 3 + [("y", None), ("z", 2)]), table([("x", 1), ("y", None), (None, 2), (None, 2)]))
    assert sorted(map(tuple, found.collect()), key=str) == [("x", 1, 3, 1), ("z", 2, 1, 0), (None, 2, 0, 2)]


def test_streamed_visits_of_late_and_repeated_rows(spark, scratch_dir):
    table = spark.read.parquet(f"{data_root('odd')}/access_log.parquet")
    landing, out, progress = (f"{scratch_dir}/{name}" for name in ("landing", "out", "progress"))
    hour = F.xxhash64("file", "offset") % 3
    run = lambda: jobs.start_visits(spark, landing, out, progress).awaitTermination()
    for part in (2, 0, 1):  # rows of one visit arrive in different runs, in no order of time
        table.where(F.pmod(hour, F.lit(3)) == part).coalesce(1).write.parquet(f"{landing}/{part}")
        run()
    table.where("offset % 4 = 0").write.parquet(f"{landing}/again")
    run()
    run()
    found = jobs.visits_result(spark, out)
    assert found.columns == VISITS
    assert_same_rows(found, data_root("odd"), plans.STREAM_VISITS_SQL)


@pytest.mark.parametrize("gap", [60, 1800])
def test_visits_across_spans_and_midnight(spark, scratch_dir, gap):
    # Made-up requests in no order, some of them delivered twice, with pauses about as long as the gap.
    draw, at, rows = random.Random(gap), dt.datetime(2026, 4, 6, 20), []
    for n in range(200):
        at += dt.timedelta(seconds=draw.choice([0, 1, gap // 3, gap, gap + 1]))
        rows.append(("f", n, draw.choice(["a", "a", "b"]), at, draw.choice("xyz"), at.strftime("%Y%m%d")))
    table = VisitTable(scratch_dir, gap)
    for batch_id in (0, 1, 1):
        some = draw.sample(rows, 120) if batch_id < 1 else rows[::-1]
        columns = "file string, offset bigint, remote_addr string, ts timestamp_ntz, request string, day string"
        table.write_batch(spark.createDataFrame(some, columns), batch_id)
    want = []
    for addr in "ab":
        for _, _, _, ts, page, _ in (r for r in rows if r[2] == addr):
            if not want or want[-1][0] != addr or (ts - want[-1][2]).total_seconds() > gap:
                want.append([addr, ts, ts, 0, set()])
            want[-1][2:] = [ts, want[-1][3] + 1, want[-1][4] | {page}]
    last = max(v[2] for v in want)
    found = table.current(spark)
    # Visits within one span are read as they are; only items of the others are gathered.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 5
    assert sorted(map(tuple, found.collect())) == [(*v[:4], len(v[4]), (last - v[2]).total_seconds() > gap) for v in want]
