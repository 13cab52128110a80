"""Reports over the record files: scores, numbers, pairs, usage records,
factories and family relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import numbers as num
from millrace.operators import relational as ops
from millrace.sources import records
from millrace.sources.lines import read_line_table, read_lines, table_path
from millrace.sources.sinks import write_delimited, write_routed


def _lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_line_table(spark, table_path(root, name))


def scores(spark, root):
    """Parsed ``name, score`` rows."""
    return records.parse_scores(_lines(spark, root, "score_lines"))


def numbers(spark, root):
    """Parsed ``value`` rows, one 32-bit integer per line."""
    return records.parse_numbers(_lines(spark, root, "number_lines"))


def pairs(spark, root):
    """Parsed ``first, second`` 64-bit pairs."""
    return records.parse_pairs(_lines(spark, root, "pair_lines"))


def usage_records(spark, root):
    """Parsed usage records with their well-formed flag."""
    return records.parse_traffic(_lines(spark, root, "traffic_records"))


def factory_relations(spark, root):
    """The ``(factories, addresses)`` separated from the mixed input."""
    return records.split_relations(_lines(spark, root, "factory_lines"))


def family(spark, root):
    """Parsed ``child, parent`` rows."""
    return records.parse_family(_lines(spark, root, "family_lines"))


def average_score(spark: SparkSession, root: str) -> DataFrame:
    """Integer mean score per name, truncated toward zero."""
    return ops.average_score(scores(spark, root))


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, minimum, maximum and exact mean score per name."""
    return ops.score_summary(scores(spark, root))


def ranked_sort(spark: SparkSession, root: str) -> DataFrame:
    """Every number numbered 1..n in ascending order: ``position, value``."""
    return num.ranked_sort(numbers(spark, root))


def value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank quartiles (q = 0, .25, .5, .75, 1)."""
    return num.exact_quantiles(numbers(spark, root))


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quartiles with exact minimum and maximum, no sort."""
    return num.approx_quantiles(numbers(spark, root))


def sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Every pair in ascending order of ``first``."""
    return ops.sort_by_key(pairs(spark, root))


def secondary_sort(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pairs in ascending order of ``first`` then ``second``."""
    return ops.secondary_sort(pairs(spark, root))


def group_min(spark: SparkSession, root: str) -> DataFrame:
    """Smallest ``second`` for each ``first``."""
    return ops.group_min(pairs(spark, root))


def traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Four traffic sums per subscriber with the output route."""
    return ops.traffic_totals(usage_records(spark, root))


def subscriber_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Records and bytes per subscriber and UTC day."""
    return ops.subscriber_daily_traffic(usage_records(spark, root))


def top_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """The ten subscribers with the most bytes."""
    return ops.top_subscribers(usage_records(spark, root))


def subscriber_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's UTC hour of day with the most bytes."""
    return ops.subscriber_peak_hours(usage_records(spark, root))


def site_type_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Records, bytes and distinct subscribers per site type."""
    return ops.site_type_traffic(usage_records(spark, root))


def factory_address_join(spark: SparkSession, root: str) -> DataFrame:
    """Factories joined to address names from the mixed input."""
    return ops.join_tables(*factory_relations(spark, root))


def unmatched_factories(spark: SparkSession, root: str) -> DataFrame:
    """Factory rows whose address id matches no address."""
    return ops.unmatched_factories(*factory_relations(spark, root))


def factories_per_address(spark: SparkSession, root: str) -> DataFrame:
    """Distinct names and factory count of every known address."""
    return ops.factories_per_address(*factory_relations(spark, root))


def grandparents(spark: SparkSession, root: str) -> DataFrame:
    """Grandchild and grandparent pairs, one row per path."""
    return ops.grandparents(family(spark, root))


def children_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct children and rows per parent."""
    return ops.children_counts(family(spark, root))


def ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Every ancestor of every person with the fewest generations between them."""
    return ops.ancestors(family(spark, root))


# ---------------------------------------------------------------------------
# Batch jobs that write outputs (``fmt``: 'parquet' line table or raw 'text').


def run_average_score(spark, input_path, output, fmt="parquet"):
    """Write ``name<TAB>avg_score``."""
    write_delimited(ops.average_score(records.parse_scores(read_lines(spark, input_path, fmt))), output)


def run_ranked_sort(spark, input_path, output, fmt="parquet"):
    """Write ``position<TAB>value`` in ascending position order."""
    ranked = num.ranked_sort(records.parse_numbers(read_lines(spark, input_path, fmt)))
    write_delimited(ranked.orderBy("position"), output)


def run_sort_by_key(spark, input_path, output, fmt="parquet"):
    """Write ``first<TAB>second`` in ascending ``first`` order."""
    write_delimited(ops.sort_by_key(records.parse_pairs(read_lines(spark, input_path, fmt))), output)


def run_secondary_sort(spark, input_path, output, fmt="parquet"):
    """Write distinct pairs ordered by ``first`` then ``second``."""
    write_delimited(ops.secondary_sort(records.parse_pairs(read_lines(spark, input_path, fmt))), output)


def run_group_min(spark, input_path, output, fmt="parquet"):
    """Write ``first<TAB>min_second`` in ascending ``first`` order."""
    result = ops.group_min(records.parse_pairs(read_lines(spark, input_path, fmt))).orderBy("first")
    write_delimited(result, output)


def run_traffic_totals(spark, input_path, output, quarantine, fmt="parquet"):
    """Write totals to ``route=0``/``route=1`` text folders and malformed lines to ``quarantine``."""
    parsed = records.parse_traffic(read_lines(spark, input_path, fmt))
    ops.malformed_records(parsed).write.mode("overwrite").parquet(quarantine)
    write_routed(ops.traffic_totals(parsed), output)


def run_factory_join(spark, input_path, output, fmt="parquet"):
    """Write ``factoryname<TAB>addressname`` with a header line."""
    joined = ops.join_tables(*records.split_relations(read_lines(spark, input_path, fmt)))
    write_delimited(joined, output, header=True)


def run_grandparents(spark, input_path, output, fmt="parquet"):
    """Write ``grandchild<TAB>grandparent`` with a header line."""
    write_delimited(ops.grandparents(records.parse_family(read_lines(spark, input_path, fmt))), output, header=True)


# ---------------------------------------------------------------------------
# DuckDB statements over the same tables.


def _jsplit(table: str, where: str = "TRUE") -> str:
    return (
        f"SELECT file, \"offset\", line, CASE WHEN length(line) > 0 AND length(rtrim(line, chr(9))) = 0 "
        f"THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f FROM {table} WHERE {where}"
    )


_SCORES = f"WITH s AS (SELECT f[1] AS name, CAST(f[2] AS INTEGER) AS score FROM ({_jsplit('score_lines', 'line <> %s')}))\n" % "''"
AVERAGE_SCORE_SQL = _SCORES + "SELECT name, CAST(sum(score) // count(score) AS BIGINT) AS avg_score FROM s GROUP BY name"
SCORE_SUMMARY_SQL = _SCORES + (
    "SELECT name, count(score) AS n, min(score) AS min_score, max(score) AS max_score, sum(score) / count(score) AS mean "
    "FROM s GROUP BY name"
)
_NUMBERS = "WITH nums AS (SELECT CAST(line AS INTEGER) AS value FROM number_lines)\n"
RANKED_SORT_SQL = _NUMBERS + "SELECT row_number() OVER (ORDER BY value) AS position, value FROM nums"
VALUE_QUANTILES_SQL = _NUMBERS + (
    ", r AS (SELECT row_number() OVER (ORDER BY value) AS position, value FROM nums), c AS (SELECT count(*) AS n FROM nums) "
    "SELECT q, value FROM (VALUES (0.0), (0.25), (0.5), (0.75), (1.0)) qs(q) CROSS JOIN c "
    "JOIN r ON r.position = greatest(1, CAST(ceil(q * c.n) AS BIGINT))"
)
_PAIRS = f"WITH p AS (SELECT CAST(f[1] AS BIGINT) AS first, CAST(f[2] AS BIGINT) AS second FROM ({_jsplit('pair_lines')}))\n"
SORT_BY_KEY_SQL = _PAIRS + "SELECT first, second FROM p"
SECONDARY_SORT_SQL = _PAIRS + "SELECT DISTINCT first, second FROM p"
GROUP_MIN_SQL = _PAIRS + "SELECT first, min(second) AS min_second FROM p GROUP BY first"
_TRAFFIC = (
    f"WITH t AS (SELECT * FROM ({_jsplit('traffic_records')})), w AS (SELECT f[1] AS ms, f[2] AS msisdn, f[6] AS site_type, "
    "CAST(f[7] AS BIGINT) AS up_packets, CAST(f[8] AS BIGINT) AS down_packets, CAST(f[9] AS BIGINT) AS up_bytes, "
    "CAST(f[10] AS BIGINT) AS down_bytes FROM t WHERE len(f) >= 10 AND regexp_full_match(f[7], '-?[0-9]+') "
    "AND regexp_full_match(f[8], '-?[0-9]+') AND regexp_full_match(f[9], '-?[0-9]+') AND regexp_full_match(f[10], '-?[0-9]+') "
    "AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL "
    "AND TRY_CAST(f[10] AS BIGINT) IS NOT NULL)\n"
)
TRAFFIC_TOTALS_SQL = _TRAFFIC + (
    "SELECT msisdn, CAST(sum(up_packets) AS BIGINT) AS up_packets, CAST(sum(down_packets) AS BIGINT) AS down_packets, "
    "CAST(sum(up_bytes) AS BIGINT) AS up_bytes, CAST(sum(down_bytes) AS BIGINT) AS down_bytes, "
    "CASE WHEN length(msisdn) = 11 THEN 0 ELSE 1 END AS route FROM w GROUP BY msisdn"
)
SUBSCRIBER_DAILY_TRAFFIC_SQL = _TRAFFIC + (
    "SELECT msisdn, strftime(make_timestamp(CAST(ms AS BIGINT) * 1000), '%Y-%m-%d') AS day, count(*) AS records, "
    "CAST(sum(up_bytes) AS BIGINT) AS up_bytes, CAST(sum(down_bytes) AS BIGINT) AS down_bytes FROM w "
    "WHERE regexp_full_match(ms, '-?[0-9]+') GROUP BY 1, 2"
)
TOP_SUBSCRIBERS_SQL = _TRAFFIC + (
    "SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, msisdn) AS INTEGER) AS rank, msisdn, total_bytes FROM "
    "(SELECT msisdn, CAST(sum(up_bytes) + sum(down_bytes) AS BIGINT) AS total_bytes FROM w GROUP BY msisdn) "
    "ORDER BY rank LIMIT 10"
)
SITE_TYPE_TRAFFIC_SQL = _TRAFFIC + (
    "SELECT site_type, count(*) AS records, CAST(sum(up_bytes) AS BIGINT) AS up_bytes, CAST(sum(down_bytes) AS BIGINT) AS down_bytes, "
    "count(DISTINCT msisdn) AS subscribers FROM w GROUP BY site_type"
)
_FACTORY = (
    f"WITH x AS (SELECT * FROM ({_jsplit('factory_lines', 'line <> %s AND NOT contains(line, %s) AND NOT contains(line, %s)')})), "
    "a AS (SELECT f[1] AS address_id, f[2] AS addressname FROM x WHERE regexp_matches(line, '^[0-9]')), "
    "fa AS (SELECT f[1] AS factoryname, f[2] AS address_id FROM x WHERE NOT regexp_matches(line, '^[0-9]'))\n"
) % ("''", "'factoryname'", "'addressID'")
FACTORY_ADDRESS_JOIN_SQL = _FACTORY + "SELECT fa.factoryname, a.addressname FROM fa JOIN a USING (address_id)"
UNMATCHED_FACTORIES_SQL = _FACTORY + (
    "SELECT factoryname, address_id FROM fa WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.address_id = fa.address_id)"
)
FACTORIES_PER_ADDRESS_SQL = _FACTORY + (
    "SELECT a.address_id, count(DISTINCT a.addressname) AS names, "
    "coalesce((SELECT count(*) FROM fa WHERE fa.address_id = a.address_id), 0) AS n_factories FROM a GROUP BY a.address_id"
)
_FAMILY = (
    f"WITH fam AS (SELECT f[1] AS child, f[2] AS parent FROM ({_jsplit('family_lines', 'line <> %s')}) WHERE f[1] IS DISTINCT FROM 'child')\n"
) % "''"
GRANDPARENTS_SQL = _FAMILY + "SELECT a.child AS grandchild, b.parent AS grandparent FROM fam a JOIN fam b ON a.parent = b.child"
CHILDREN_COUNTS_SQL = _FAMILY + "SELECT parent, count(DISTINCT child) AS children, count(*) AS rows FROM fam GROUP BY parent"
ANCESTORS_SQL = _FAMILY.replace("WITH fam", "WITH RECURSIVE fam") + (
    ", links AS (SELECT DISTINCT child, parent FROM fam), r(person, ancestor, depth) AS ("
    "SELECT child, parent, 1 FROM links UNION SELECT r.person, l.parent, r.depth + 1 FROM r JOIN links l ON r.ancestor = l.child) "
    "SELECT person, ancestor, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY 1, 2"
)
SUBSCRIBER_PEAK_HOURS_SQL = _TRAFFIC + (
    ", h AS (SELECT msisdn, CAST(((CAST(ms AS BIGINT) // 3600000) % 24 + 24) % 24 AS INTEGER) AS hour, "
    "sum(up_bytes + down_bytes) AS bytes FROM w WHERE regexp_full_match(ms, '-?[0-9]+') GROUP BY 1, 2) "
    "SELECT msisdn, CAST(arg_max(hour, (bytes, -hour)) AS INTEGER) AS peak_hour, CAST(max(bytes) AS BIGINT) AS bytes FROM h GROUP BY msisdn"
)
