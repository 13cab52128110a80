"""Web access-log KPIs over parsed rows (see ``millrace.sources.access_log``).

Every function takes the parsed DataFrame, so one parse can feed several
reports. The core KPIs count *valid* rows: 12 or more tokens and a
numeric status below 400. Page KPIs keep only the tracked pages.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.time import day_bucket, hour_bucket
from millrace.functions.weblog import TRACKED_PAGES, referrer_domain
from millrace.operators.common import saved, top_k
from millrace.operators.sessions import first_steps, visits
from millrace.sources.access_log import reject_reason


def valid_requests(parsed: DataFrame) -> DataFrame:
    """Rows the KPIs count: enough tokens and a status below 400."""
    return parsed.where(F.col("valid"))


def tracked_pages(parsed: DataFrame, pages: Iterable[str] = TRACKED_PAGES) -> DataFrame:
    """Valid rows whose request is exactly one of ``pages``."""
    return valid_requests(parsed).where(F.col("request").isin(list(pages)))


def page_views(parsed: DataFrame, pages: Iterable[str] = TRACKED_PAGES) -> DataFrame:
    """Views per tracked page: ``request, pv``."""
    return tracked_pages(parsed, pages).groupBy("request").agg(F.count(F.lit(1)).alias("pv"))


def unique_ips(parsed: DataFrame, pages: Iterable[str] = TRACKED_PAGES) -> DataFrame:
    """Exact distinct client addresses per tracked page: ``request, unique_ips``."""
    return tracked_pages(parsed, pages).groupBy("request").agg(F.countDistinct("remote_addr").alias("unique_ips"))


def timed_requests(parsed: DataFrame) -> DataFrame:
    """Valid rows with a readable time, with ``hour`` and ``day`` buckets."""
    return (
        valid_requests(parsed)
        .where(F.col("ts").isNotNull())
        .withColumn("hour", hour_bucket("ts"))
        .withColumn("day", day_bucket("ts"))
    )


def hourly_views(parsed: DataFrame) -> DataFrame:
    """Requests per wall-clock hour ``yyyyMMddHH``: ``hour, pv``."""
    return timed_requests(parsed).groupBy("hour").agg(F.count(F.lit(1)).alias("pv"))


def browser_views(parsed: DataFrame) -> DataFrame:
    """Requests per two-token user-agent prefix: ``http_user_agent, pv``."""
    return valid_requests(parsed).groupBy("http_user_agent").agg(F.count(F.lit(1)).alias("pv"))


def referrer_views(parsed: DataFrame) -> DataFrame:
    """Requests per referring domain: ``domain, pv``."""
    return (
        valid_requests(parsed)
        .select(referrer_domain("http_referer").alias("domain"))
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("pv"))
    )


KPI_NAMES = ("page_views", "unique_ips", "hourly_views", "browser_views", "referrer_views")


def kpi_report(parsed: DataFrame, pages: Iterable[str] = TRACKED_PAGES) -> DataFrame:
    """All five KPIs from one scan: ``kpi, name, value``.

    Each valid row is expanded into one (kpi, name) row per KPI it feeds, and
    one grouping on ``(kpi, name, addr)`` followed by one on ``(kpi, name)``
    computes every count. ``addr`` is kept only for the unique-address KPI,
    so the other KPIs collapse map-side to one row per key and task.
    """
    pages = list(pages)
    valid = valid_requests(parsed)
    tracked = F.col("request").isin(pages)
    hour = F.when(F.col("ts").isNotNull(), hour_bucket("ts"))
    entries = F.array(
        F.struct(F.lit("page_views").alias("kpi"), F.when(tracked, F.col("request")).alias("name"), F.lit(None).cast("string").alias("addr")),
        F.struct(F.lit("unique_ips").alias("kpi"), F.when(tracked, F.col("request")).alias("name"), F.col("remote_addr").alias("addr")),
        F.struct(F.lit("hourly_views").alias("kpi"), hour.alias("name"), F.lit(None).cast("string").alias("addr")),
        F.struct(F.lit("browser_views").alias("kpi"), F.col("http_user_agent").alias("name"), F.lit(None).cast("string").alias("addr")),
        F.struct(F.lit("referrer_views").alias("kpi"), referrer_domain("http_referer").alias("name"), F.lit(None).cast("string").alias("addr")),
    )
    exploded = valid.select(F.inline(entries)).where(F.col("name").isNotNull())
    per_addr = exploded.groupBy("kpi", "name", "addr").agg(F.count(F.lit(1)).alias("n"))
    return per_addr.groupBy("kpi", "name").agg(
        F.when(F.col("kpi") == "unique_ips", F.count("addr")).otherwise(F.sum("n")).cast("bigint").alias("value")
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected rows with the reason: ``file, offset, line, reason``.

    ``parsed`` must carry ``line`` through the parse (``keep=('file','offset','line')``).
    """
    return reject_reason(parsed).where(~F.col("valid")).select("file", "offset", "line", "reason")


def status_counts(parsed: DataFrame) -> DataFrame:
    """Rows per numeric status, valid or not: ``status, n``."""
    return parsed.where(F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def error_pages(parsed: DataFrame) -> DataFrame:
    """Failed requests (status 400 or more) per path and status: ``request, status, n``."""
    return (
        parsed.where(F.col("status") >= 400)
        .groupBy("request", "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def page_hourly_views(parsed: DataFrame, pages: Iterable[str] = TRACKED_PAGES) -> DataFrame:
    """Views per tracked page and hour: ``request, hour, pv``."""
    rows = tracked_pages(parsed, pages).where(F.col("ts").isNotNull()).withColumn("hour", hour_bucket("ts"))
    return rows.groupBy("request", "hour").agg(F.count(F.lit(1)).alias("pv"))


def page_hourly_unique_ips(parsed: DataFrame, pages: Iterable[str] = TRACKED_PAGES) -> DataFrame:
    """Distinct addresses per tracked page and hour: ``request, hour, unique_ips``."""
    rows = tracked_pages(parsed, pages).where(F.col("ts").isNotNull()).withColumn("hour", hour_bucket("ts"))
    return rows.groupBy("request", "hour").agg(F.countDistinct("remote_addr").alias("unique_ips"))


def hourly_unique_ips(parsed: DataFrame) -> DataFrame:
    """Distinct addresses per hour over all pages: ``hour, unique_ips``."""
    return timed_requests(parsed).groupBy("hour").agg(F.countDistinct("remote_addr").alias("unique_ips"))


def daily_unique_ips(parsed: DataFrame) -> DataFrame:
    """Distinct addresses and requests per day: ``day, unique_ips, pv``.

    Counted in two steps, per (day, address) and then per day, so the
    distinct count and the row count share one pre-aggregated shuffle.
    """
    per_addr = timed_requests(parsed).groupBy("day", "remote_addr").agg(F.count(F.lit(1)).alias("n"))
    return per_addr.groupBy("day").agg(
        F.count(F.lit(1)).alias("unique_ips"), F.sum("n").cast("bigint").alias("pv")
    )


def top_pages(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths among valid rows: ``rank, request, pv``."""
    counts = valid_requests(parsed).groupBy("request").agg(F.count(F.lit(1)).alias("pv"))
    return top_k(counts, k, [F.col("pv").desc(), F.col("request").asc()])


def top_client_addresses(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest client addresses: ``rank, remote_addr, requests, pages``."""
    per_page = valid_requests(parsed).groupBy("remote_addr", "request").agg(F.count(F.lit(1)).alias("n"))
    counts = per_page.groupBy("remote_addr").agg(
        F.sum("n").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("pages")
    )
    return top_k(counts, k, [F.col("requests").desc(), F.col("remote_addr").asc()])


def bytes_per_page(parsed: DataFrame) -> DataFrame:
    """Requests and bytes per path among valid rows: ``request, requests, bytes``."""
    return valid_requests(parsed).groupBy("request").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("body_bytes_sent"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def referrer_page_views(parsed: DataFrame, pages: Iterable[str] = TRACKED_PAGES) -> DataFrame:
    """Views of each tracked page per referring domain: ``domain, request, pv``."""
    rows = tracked_pages(parsed, pages).select(referrer_domain("http_referer").alias("domain"), "request")
    return rows.groupBy("domain", "request").agg(F.count(F.lit(1)).alias("pv"))


def browser_hourly_views(parsed: DataFrame) -> DataFrame:
    """Requests per hour and user-agent prefix: ``hour, http_user_agent, pv``."""
    return timed_requests(parsed).groupBy("hour", "http_user_agent").agg(F.count(F.lit(1)).alias("pv"))


def visitor_sessions(parsed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits per client address: a new visit after more than ``gap_seconds`` idle.

    Over valid rows with a readable time: ``remote_addr, session, start, end,
    requests, pages, duration_seconds`` (sessions numbered from 1 in time order).
    """
    rows = valid_requests(parsed).where(F.col("ts").isNotNull())
    return visits(rows, "remote_addr", "ts", "request", gap_seconds)


def page_referrer_paths(parsed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """How visits begin: ``day, domain, landing_page, next_page, visits, rank``.

    ``parsed`` must carry ``file`` and ``offset``; rows equal in both count
    once. A path's rank is one more than the number of the day's paths with
    more visits. It is read off the day's distinct visit counts, which are
    few, so the paths of a day are never sorted in one task.
    """
    rows = valid_requests(parsed).where(F.col("ts").isNotNull())
    rows = rows.select("file", "offset", "remote_addr", "ts", "request", "http_referer")
    begun = first_steps(rows, "remote_addr", "ts", ["file", "offset"], "request", gap_seconds).select(
        day_bucket("ts").alias("day"),
        referrer_domain("http_referer").alias("domain"),
        F.col("request").alias("landing_page"),
        F.col("next_item").alias("next_page"),
    )
    paths = saved(begun.groupBy(*begun.columns).agg(F.count(F.lit(1)).alias("visits")))
    above = Window.partitionBy("day").orderBy(F.desc("visits")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = paths.groupBy("day", "visits").agg(F.count(F.lit(1)).alias("n")).select(
        "day", "visits", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return paths.join(ranks, ["day", "visits"]).select(*begun.columns, "visits", "rank")


def visitor_retention(parsed: DataFrame) -> DataFrame:
    """Visitors who come back: ``first_day, days_later, visitors``.

    A visitor is a client address, first seen on ``first_day``. Days are
    gathered per address as a set, so repeated requests collapse before the
    shuffle and a set never exceeds the days that the log covers.
    """
    rows = valid_requests(parsed).where(F.col("ts").isNotNull())
    days = rows.groupBy("remote_addr").agg(F.collect_set(F.col("ts").cast("date")).alias("days"))
    seen = days.select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
    counts = seen.groupBy("first", F.date_diff("day", "first").alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    return counts.select(day_bucket("first").alias("first_day"), "days_later", "visitors")


def pages_viewed_together(parsed: DataFrame, percent: int = 1) -> DataFrame:
    """Pairs of pages that at least ``percent`` of all visitors view: ``page_a, page_b, visitors, lift``.

    ``lift`` tells how much more often than chance. Only pages that so many visitors
    view can be in such a pair. Visitors who view the same ones of these are counted
    together before pairs are made, so pairs grow with the different habits, not the visitors.
    """
    views = saved(valid_requests(parsed).select("remote_addr", "request").distinct())
    everyone = views.select("remote_addr").distinct().count()
    pages = saved(views.groupBy("request").agg(F.count("*").alias("n")).where(F.col("n") * 100 >= everyone * percent))
    habits = views.join(pages, "request").groupBy("remote_addr").agg(F.sort_array(F.collect_list("request")).alias("pages"))
    habits = habits.groupBy("pages").agg(F.count("*").alias("n")).select("n", "pages", F.posexplode("pages").alias("at", "page_a"))
    pairs = habits.select("n", "page_a", F.explode(F.expr("slice(pages, at + 2, size(pages))")).alias("page_b"))
    pairs = pairs.groupBy("page_a", "page_b").agg(F.sum("n").alias("visitors")).where(F.col("visitors") * 100 >= everyone * percent)
    for side in ("a", "b"):
        pairs = pairs.join(pages.select(F.col("request").alias(f"page_{side}"), F.col("n").alias(f"n_{side}")), f"page_{side}")
    lift = F.col("visitors").cast("double") * everyone / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("page_a", "page_b", "visitors", lift.alias("lift"))


SEARCH = "/search?q="


def site_searches(parsed: DataFrame) -> DataFrame:
    """Searches made on the site: ``query, searches``; the query is as written in the address."""
    asked = valid_requests(parsed).where(F.startswith("request", F.lit(SEARCH)))
    return asked.groupBy(F.expr(f"substr(request, {len(SEARCH) + 1})").alias("query")).agg(F.count("*").alias("searches"))


def search_results(searches: DataFrame, weights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every query: ``query, searches, rank, doc, score``.

    ``weights`` has ``word, doc, tf_idf``; a document's score adds up those of the
    query's words, which plus signs separate. Scores count to nine decimals, and the
    smaller document comes first among equals. A query that nothing matches has one row
    without document.
    """
    words = F.explode(F.array_distinct(F.filter(F.split("query", r"\+"), lambda word: word != "")))
    scores = searches.select("query", words.alias("word")).join(weights, "word").groupBy("query", "doc").agg(F.sum("tf_idf").alias("score"))
    best = Window.partitionBy("query").orderBy(F.round("score", 9).desc(), "doc")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return searches.join(ranked, "query", "left").select("query", "searches", "rank", "doc", "score")
