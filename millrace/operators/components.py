"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.common import delete_folder, saved_measured


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest of its neighbourhood."""
    both = links.union(links.select(F.col("low"), F.col("high"))).toDF("node", "next")
    least = both.groupBy("node").agg(F.min("next").alias("low")).withColumn("low", F.least("node", "low"))
    return both.join(least, "node").where("next > node").select(F.col("next").alias("high"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.where("high > low").union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: ``high, low``.

    ``links`` holds pairs with ``high > low``. Large-star and small-star steps
    alternate until no link changes; each node then has one link, to the
    smallest node of its component. Nodes that are themselves the smallest have
    no row. Each step is a grouping with partial minima and a join, so a node
    with many links spreads over tasks, and only counts reach the driver. The links of a step are deleted once the next step has written its own.
    """
    measures = F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("sum")
    links, before, folder = saved_measured(links.select("high", "low").distinct(), *measures)
    while before["n"]:
        links, after, made = saved_measured(_small_star(_large_star(links)), *measures)
        delete_folder(links.sparkSession, folder)
        if after == before:
            break
        before, folder = after, made
    return links
