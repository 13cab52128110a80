"""Ranking and quantiles over a column of numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ranking import expand_positions, nearest_rank_values, value_positions

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)


def ranked_sort(numbers: DataFrame, col: str = "value") -> DataFrame:
    """Every row numbered 1..n by ascending ``col``: ``position, value``.

    Equal values take consecutive positions. Built from per-value counts and
    range offsets, so no single task sees all rows or all copies of one value.
    """
    positions, _ = value_positions(numbers, col)
    return expand_positions(positions, col).select("position", col)


def exact_quantiles(numbers: DataFrame, qs: Sequence[float] = QUARTILES, col: str = "value") -> DataFrame:
    """Nearest-rank quantiles: ``q, value`` at position ``max(1, ceil(q * n))``."""
    positions, n = value_positions(numbers, col)
    if n == 0:
        return numbers.sparkSession.createDataFrame([], f"q double, {col} int")
    return nearest_rank_values(positions, col, n, qs)


def approx_quantiles(
    numbers: DataFrame, qs: Sequence[float] = (0.25, 0.5, 0.75), col: str = "value", accuracy: int = 10_000
) -> DataFrame:
    """``q, value`` from one aggregation pass with no sort.

    Inner quantiles come from Spark's Greenwald-Khanna sketch (rank error at
    most ``n / accuracy``, and the value is one of the data's values); 0 and 1
    are the exact minimum and maximum.
    """
    agg = numbers.agg(
        F.min(col).alias("_min"),
        F.max(col).alias("_max"),
        F.percentile_approx(col, list(qs), accuracy).alias("_qs"),
    )
    entries = [F.struct(F.lit(0.0).alias("q"), F.col("_min").alias(col))]
    entries += [F.struct(F.lit(float(q)).alias("q"), F.col("_qs")[i].alias(col)) for i, q in enumerate(qs)]
    entries += [F.struct(F.lit(1.0).alias("q"), F.col("_max").alias(col))]
    return agg.select(F.inline(F.array(*entries))).where(F.col(col).isNotNull())
