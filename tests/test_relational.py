import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from millrace.operators import numbers as num
from millrace.operators import relational as ops
from millrace.plans import relational as plans
from millrace.sources import records
from tests.conftest import data_root
from tests.oracle import assert_same_rows

ORACLE = [
    ("average_score", plans.AVERAGE_SCORE_SQL),
    ("score_summary", plans.SCORE_SUMMARY_SQL),
    ("ranked_sort", plans.RANKED_SORT_SQL),
    ("value_quantiles", plans.VALUE_QUANTILES_SQL),
    ("sort_by_key", plans.SORT_BY_KEY_SQL),
    ("secondary_sort", plans.SECONDARY_SORT_SQL),
    ("group_min", plans.GROUP_MIN_SQL),
    ("traffic_totals", plans.TRAFFIC_TOTALS_SQL),
    ("subscriber_daily_traffic", plans.SUBSCRIBER_DAILY_TRAFFIC_SQL),
    ("top_subscribers", plans.TOP_SUBSCRIBERS_SQL),
    ("site_type_traffic", plans.SITE_TYPE_TRAFFIC_SQL),
    ("factory_address_join", plans.FACTORY_ADDRESS_JOIN_SQL),
    ("unmatched_factories", plans.UNMATCHED_FACTORIES_SQL),
    ("factories_per_address", plans.FACTORIES_PER_ADDRESS_SQL),
    ("grandparents", plans.GRANDPARENTS_SQL),
    ("children_counts", plans.CHILDREN_COUNTS_SQL),
    ("ancestors", plans.ANCESTORS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", ORACLE, ids=[n for n, _ in ORACLE])
def test_matches_duckdb(spark, name, sql, sf):
    root = data_root(sf)
    assert_same_rows(getattr(plans, name)(spark, root), root, sql)


def lines_df(spark, texts):
    return spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file string, offset bigint, line string")


def test_average_truncates_and_is_independent(spark):
    s = records.parse_scores(lines_df(spark, ["a\t80", "a\t91", "b\t10", "c\t-3", "c\t-4", ""]))
    assert sorted(tuple(r) for r in ops.average_score(s).collect()) == [("a", 85), ("b", 10), ("c", -3)]


def test_bad_score_fails_the_job(spark):
    s = records.parse_scores(lines_df(spark, ["a\t80", "b\tnot-a-number"]))
    with pytest.raises((Py4JJavaError, PySparkException)):
        ops.average_score(s).collect()


def test_ranked_sort_positions(spark):
    n = records.parse_numbers(lines_df(spark, ["10", "2", "2", "-1"]))
    got = [tuple(r) for r in num.ranked_sort(n).orderBy("position").collect()]
    assert got == [(1, -1), (2, 2), (3, 2), (4, 10)]


def test_ranked_sort_hot_value_spans_chunks(spark):
    # Made-up skewed numbers: one value holds most rows.
    values = ["0"] * 2500 + [str(i) for i in range(-300, 300)]
    n = records.parse_numbers(lines_df(spark, values))
    positions, total = num.value_positions(n, "value", partitions=5)
    ranked = num.expand_positions(positions, "value", chunk_rows=97).orderBy("position").collect()
    assert total == len(values)
    assert [r.position for r in ranked] == list(range(1, len(values) + 1))
    assert [r.value for r in ranked] == sorted(int(v) for v in values)


def test_ranked_sort_output_is_ordered(spark):
    ranked = plans.ranked_sort(spark, data_root("sf0.01")).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    vals = [r.value for r in ranked]
    assert vals == sorted(vals)


def test_pair_sorts(spark):
    p = records.parse_pairs(lines_df(spark, ["3\t3", "3\t1", "10\t5", "3\t1", "2\t2"]))
    assert [r.first for r in ops.sort_by_key(p).collect()] == [2, 3, 3, 3, 10]
    assert [tuple(r) for r in ops.secondary_sort(p).collect()] == [(2, 2), (3, 1), (3, 3), (10, 5)]
    assert sorted(tuple(r) for r in ops.group_min(p).collect()) == [(2, 2), (3, 1), (10, 5)]
    wide = records.parse_pairs(lines_df(spark, ["4294967296\t1", "0\t1"]))
    assert [tuple(r) for r in ops.secondary_sort(wide).collect()] == [(0, 1), (4294967296, 1)]


def test_sort_by_key_order_at_scale(spark):
    firsts = [r.first for r in plans.sort_by_key(spark, data_root("sf0.01")).collect()]
    assert firsts == sorted(firsts)


def test_factory_join_golden(spark):
    # Made-up mixed input: a header, factories, addresses and an empty line.
    lines = lines_df(
        spark,
        ["factoryname\taddressed", "Acme\t1", "B+C\t1", "Dyn\t9", "Lone\t7", "addressID\taddressname", "1\tNorth", "9\tSouth", "2\tEast", ""],
    )
    fac, addr = records.split_relations(lines)
    assert fac.count() == 4
    assert sorted(tuple(r) for r in ops.join_tables(fac, addr).collect()) == [("Acme", "North"), ("B+C", "North"), ("Dyn", "South")]
    assert [tuple(r) for r in ops.unmatched_factories(fac, addr).collect()] == [("Lone", "7")]
    got = sorted(tuple(r) for r in ops.factories_per_address(fac, addr).collect())
    assert got == [("1", 1, 2), ("2", 1, 0), ("9", 1, 1)]


def test_grandparents_full_product(spark):
    fam = records.parse_family(lines_df(spark, ["child\tparent", "a\tp", "b\tp", "c\tp", "p\tg", "p\th"]))
    got = sorted(tuple(r) for r in ops.grandparents(fam).collect())
    assert got == sorted((c, g) for c in "abc" for g in "gh")


def test_ancestors_terminates_on_cycle(spark):
    fam = records.parse_family(lines_df(spark, ["a\tb", "b\tc", "c\ta", "a\tb"]))
    got = sorted(tuple(r) for r in ops.ancestors(fam).collect())
    assert ("a", "a", 3) in got and ("a", "c", 2) in got and len(got) == 9


def test_traffic_routes_and_quarantine(spark, scratch_dir):
    def rec(msisdn, up_p, down_p, up_b, down_b, extra=""):
        return "\t".join(["1775433612944", msisdn, "ap", "ac", "h", "news", up_p, down_p, up_b, down_b, "200"]) + extra

    lines = lines_df(
        spark,
        [rec("10000000001", "1", "2", "30", "40"), rec("10000000001", "5", "6", "70", "80", "\tx"), rec("20000001", "1", "1", "1", "1"),
         rec("20000002", "NaN", "1", "1", "1"), "cut\tshort"],
    )
    parsed = records.parse_traffic(lines)
    got = sorted(tuple(r) for r in ops.traffic_totals(parsed).collect())
    assert got == [("10000000001", 6, 8, 100, 120, 0), ("20000001", 1, 1, 1, 1, 1)]
    src = f"{scratch_dir}/in"
    lines.write.parquet(src)
    plans.run_traffic_totals(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/bad")
    assert spark.read.parquet(f"{scratch_dir}/bad").count() == 2
    r0 = [r.value for r in spark.read.text(f"{scratch_dir}/out/route=0").collect()]
    assert r0 == ["10000000001\t6\t8\t100\t120"]


def test_join_output_has_header(spark, scratch_dir):
    src = f"{scratch_dir}/in"
    lines_df(spark, ["1\tNorth", "Acme\t1"]).write.parquet(src)
    plans.run_factory_join(spark, src, f"{scratch_dir}/out")
    text = [r.value for r in spark.read.text(f"{scratch_dir}/out").collect()]
    assert "factoryname\taddressname" in text and "Acme\tNorth" in text


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_peak_hours_match_duckdb(spark, sf):
    root = data_root(sf)
    assert_same_rows(plans.subscriber_peak_hours(spark, root), root, plans.SUBSCRIBER_PEAK_HOURS_SQL)
