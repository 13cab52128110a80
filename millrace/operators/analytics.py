"""Trend, anomaly, segmentation and crawler scoring over aggregated traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.time import hour_index

# Substrings (lower case) of user agents that announce automated clients.
BOT_AGENT_WORDS = ("bot", "crawl", "spider", "slurp", "curl", "wget", "python", "java/", "scrapy", "httpclient")


def hourly_trend(hourly: DataFrame) -> DataFrame:
    """Least-squares line through hourly counts: ``intercept, slope, hours``.

    x is whole hours since the earliest hour present and y the count. Uses
    Spark's numerically stable population (co)variance aggregates; with a
    single point the slope is 0 and the intercept is that count.
    """
    pts = hourly.select(hour_index("hour").cast("double").alias("x"), F.col("pv").cast("double").alias("y"))
    agg = pts.agg(
        F.count(F.lit(1)).alias("hours"),
        F.var_pop("x").alias("vx"),
        F.covar_pop("x", "y").alias("cxy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.min("x").alias("x0"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    return agg.select(
        (F.col("my") - slope * (F.col("mx") - F.col("x0"))).alias("intercept"),
        slope.alias("slope"),
        F.col("hours").cast("bigint").alias("hours"),
    )


def anomaly_hours(hourly: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours whose count departs from the norm for that hour of day.

    ``hour, pv, expected, z``: expected and the population deviation are
    taken over all hours sharing the same hour of day; a row is kept when the
    deviation is positive and ``|pv - expected| > threshold * sd``.
    """
    by_hod = Window.partitionBy(F.substring("hour", 9, 2))
    stats = hourly.select(
        "hour",
        "pv",
        F.avg(F.col("pv").cast("double")).over(by_hod).alias("expected"),
        F.stddev_pop(F.col("pv").cast("double")).over(by_hod).alias("sd"),
    )
    return stats.where((F.col("sd") > 0) & (F.abs(F.col("pv") - F.col("expected")) > threshold * F.col("sd"))).select(
        "hour", "pv", "expected", ((F.col("pv") - F.col("expected")) / F.col("sd")).alias("z")
    )


TOTAL_COLUMNS = ("up_packets", "down_packets", "up_bytes", "down_bytes")


def subscriber_segments(totals: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Group subscribers into ``k`` usage segments with distributed k-means.

    Features are the log-scaled four totals, standardised; Spark ML runs
    k-means|| initialisation and Lloyd iterations as distributed jobs.
    Output: ``msisdn, segment``, the four totals and ``distance`` to the
    segment centre (in standard units).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    logged = totals.select(
        "msisdn", *TOTAL_COLUMNS, *[F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(f"_l{c}") for c in TOTAL_COLUMNS]
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_l{c}" for c in TOTAL_COLUMNS], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(logged)
    centers = model.stages[-1].clusterCenters()
    centre_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    scored = model.transform(logged).withColumn("_f", vector_to_array("_features"))
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(F.col("_f"), F.get(centre_arr, F.col("segment")), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return scored.select("msisdn", F.col("segment").cast("int").alias("segment"), *TOTAL_COLUMNS, dist.alias("distance"))


def crawler_scores(parsed: DataFrame, rate_limit: float = 120.0, threshold: float = 0.5) -> DataFrame:
    """Score client addresses by how automated their traffic looks.

    Per address: ``requests``, distinct ``pages``, ``bot_agent_share`` (agents
    that announce a bot or a scripting client), ``robots`` (fetched
    ``/robots.txt``), ``no_referrer_share``, ``error_share`` (status 400 or
    more) and ``peak_hour_requests``. ``score`` in [0, 1] weighs these signals;
    ``is_crawler`` is ``score >= threshold``. Counting per (address, hour)
    first keeps one busy address from holding its rows in one task.
    """
    rows = parsed.where(F.col("remote_addr").isNotNull())
    agent = F.lower(F.coalesce(F.col("http_user_agent"), F.lit("")))
    is_bot = F.lit(False)
    for w in BOT_AGENT_WORDS:
        is_bot = is_bot | agent.contains(w)
    hourly = rows.groupBy("remote_addr", F.date_trunc("hour", "ts").alias("h")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_bot).alias("bot"),
        F.count_if(F.col("request").startswith("/robots.txt")).alias("robots"),
        F.count_if(F.col("http_referer") == '"-"').alias("noref"),
        F.count_if(F.col("status") >= 400).alias("err"),
    )
    per_page = rows.groupBy("remote_addr", "request").agg(F.count(F.lit(1)).alias("_n")).groupBy("remote_addr").agg(
        F.count(F.lit(1)).alias("pages")
    )
    totals = hourly.groupBy("remote_addr").agg(
        F.sum("n").cast("bigint").alias("requests"),
        (F.sum("bot") / F.sum("n")).alias("bot_agent_share"),
        (F.sum("robots") > 0).alias("robots"),
        (F.sum("noref") / F.sum("n")).alias("no_referrer_share"),
        (F.sum("err") / F.sum("n")).alias("error_share"),
        F.max(F.when(F.col("h").isNotNull(), F.col("n"))).alias("peak_hour_requests"),
    )
    feats = totals.join(per_page, "remote_addr")
    volume = F.least(F.lit(1.0), F.coalesce(F.col("peak_hour_requests"), F.lit(0)) / F.lit(rate_limit))
    breadth = F.when(F.col("requests") >= 20, F.col("pages") / F.col("requests")).otherwise(F.lit(0.0))
    score = (
        0.35 * F.col("bot_agent_share")
        + 0.15 * F.col("robots").cast("double")
        + 0.15 * F.col("no_referrer_share")
        + 0.20 * volume
        + 0.15 * breadth
    )
    return feats.select(
        "remote_addr",
        "requests",
        "pages",
        "bot_agent_share",
        "robots",
        "no_referrer_share",
        "error_share",
        F.coalesce("peak_hour_requests", F.lit(0)).cast("bigint").alias("peak_hour_requests"),
        score.alias("score"),
        (score >= threshold).alias("is_crawler"),
    )
