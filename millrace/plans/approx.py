"""Approximate and analytical reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import java_split
from millrace.operators import analytics
from millrace.operators import approx as ops
from millrace.operators import relational, weblog
from millrace.plans.relational import usage_records
from millrace.plans.text import token_lines
from millrace.plans.weblog import HOURLY_VIEWS_SQL as _HOURLY
from millrace.plans.weblog import parsed_access_log


def approx_unique_ips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct client addresses per tracked page by sketch."""
    rows = weblog.tracked_pages(parsed_access_log(spark, root, keep=()))
    return ops.approx_distinct(rows, ["request"], "remote_addr", "unique_ips")


def approx_daily_unique_ips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per day by sketch, with exact requests."""
    rows = weblog.timed_requests(parsed_access_log(spark, root, keep=()))
    out = ops.approx_distinct(rows, ["day"], "remote_addr", "unique_ips", extra=[F.count(F.lit(1)).alias("pv")])
    return out.select("day", "unique_ips", "pv")


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """``words`` (sketch estimate) and exact ``tokens`` in one pass."""
    words = token_lines(spark, root).select(F.explode(java_split(F.col("line"), "\t")).alias("word"))
    return ops.approx_distinct(words, [], "word", "words", extra=[F.count(F.lit(1)).alias("tokens")])


def approx_subscriber_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subscribers per site type by sketch, with exact records."""
    rows = usage_records(spark, root).where(F.col("well_formed"))
    out = ops.approx_distinct(rows, ["site_type"], "msisdn", "subscribers", extra=[F.count(F.lit(1)).alias("records")])
    return out.select("site_type", "subscribers", "records")


def approx_top_pages(spark: SparkSession, root: str) -> DataFrame:
    """Paths holding at least 1% of valid requests, found in bounded memory, with exact counts."""
    rows = weblog.valid_requests(parsed_access_log(spark, root, keep=()))
    return ops.heavy_hitters(rows, "request", support=0.01)


def hourly_views_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line through the hourly request counts."""
    return analytics.hourly_trend(weblog.hourly_views(parsed_access_log(spark, root, keep=())))


def traffic_anomaly_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours more than three deviations from their hour-of-day norm."""
    return analytics.anomaly_hours(weblog.hourly_views(parsed_access_log(spark, root, keep=())))


def subscriber_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers in four usage segments by k-means on their log-scaled totals."""
    return analytics.subscriber_segments(relational.traffic_totals(usage_records(spark, root)))


def crawler_detection(spark: SparkSession, root: str) -> DataFrame:
    """Client addresses scored by how automated their traffic looks."""
    return analytics.crawler_scores(parsed_access_log(spark, root, keep=()))



# ---------------------------------------------------------------------------
# DuckDB statements for the reports with an exact definition.

_HOURS = _HOURLY.replace("SELECT strftime(ts, '%Y%m%d%H') AS hour", ", hv AS (SELECT strftime(ts, '%Y%m%d%H') AS hour", 1) + ")\n"
HOURLY_VIEWS_TREND_SQL = _HOURS + (
    ", pts AS (SELECT epoch(strptime(hour, '%Y%m%d%H')) / 3600.0 AS x, CAST(pv AS DOUBLE) AS y FROM hv) "
    "SELECT CASE WHEN var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * (avg(x) - min(x)) ELSE avg(y) END AS intercept, "
    "CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) ELSE 0.0 END AS slope, count(*) AS hours FROM pts"
)
TRAFFIC_ANOMALY_HOURS_SQL = _HOURS + (
    ", st AS (SELECT hour, pv, avg(CAST(pv AS DOUBLE)) OVER (PARTITION BY substr(hour, 9, 2)) AS expected, "
    "stddev_pop(CAST(pv AS DOUBLE)) OVER (PARTITION BY substr(hour, 9, 2)) AS sd FROM hv) "
    "SELECT hour, pv, expected, (pv - expected) / sd AS z FROM st WHERE sd > 0 AND abs(pv - expected) > 3 * sd"
)
