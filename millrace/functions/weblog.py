"""Expressions over parsed access-log rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight site pages whose views the page KPIs track (exact, case-sensitive paths).
TRACKED_PAGES = (
    "/about",
    "/black-ip-list/",
    "/cassandra-clustor/",
    "/finance-rhive-repurchase/",
    "/hadoop-family-roadmap/",
    "/hadoop-hive-intro/",
    "/hadoop-zookeeper-intro/",
    "/hadoop-mahout-roadmap/",
)


def referrer_domain(referrer="http_referer") -> Column:
    """Domain of a referrer field as the KPIs count it.

    Referrers shorter than eight characters (such as ``"-"``) are returned
    unchanged. Otherwise double quotes and ``http://``/``https://`` are
    removed and the rest is cut before its first slash, unless that slash
    is the first character. Ports and case are kept.
    """
    r = F.col(referrer) if isinstance(referrer, str) else referrer
    bare = F.replace(F.replace(F.replace(r, F.lit('"'), F.lit("")), F.lit("http://"), F.lit("")), F.lit("https://"), F.lit(""))
    cut = F.when(F.instr(bare, "/") > 1, F.substring_index(bare, "/", 1)).otherwise(bare)
    return F.when(F.length(r) < 8, r).otherwise(cut)
