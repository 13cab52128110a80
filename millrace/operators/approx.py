"""Approximate aggregates for sizes where exact state is too costly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Base-2 logarithm of the hashes a sketch keeps; smaller groups are counted exactly.
SKETCH_SIZE = 14


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, name: str, extra: Sequence = ()) -> DataFrame:
    """Distinct ``col`` per ``keys`` in one pass, by a theta sketch per group.

    Sketches have a fixed size and merge map-side. Groups of up to about
    16,000 values are exact, larger ones off by about one percent. ``extra``
    are further aggregate expressions for the same pass.
    """
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(col, SKETCH_SIZE)).cast("bigint")
    return df.groupBy(*keys).agg(estimate.alias(name), *extra)


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01) -> DataFrame:
    """Values held by at least ``support`` of the rows, with exact counts: ``col, pv``; nulls count as rows only.

    A frequent-items sketch of fixed size names the candidates. It tracks
    ``20 / support`` values, so a count is off by less than a fifth of
    the support, and fewer than ``2 / support`` values can seem frequent enough:
    none that is gets lost. A second pass counts only the candidates exactly,
    against a broadcast of that many rows, and also totals all rows; the total
    is then spread over the counted groups.
    """
    most, tracked = math.ceil(2 / support), math.ceil(20 / support)
    frequent = df.where(F.col(col).isNotNull()).agg(F.call_function("approx_top_k", col, F.lit(most), F.lit(tracked)).alias("top"))
    cands = frequent.select(F.inline("top")).select(F.col("item").alias(col), F.lit(True).alias("_cand"))
    flagged = df.select(col).join(F.broadcast(cands), col, "left")
    counted = flagged.groupBy(F.when(F.col("_cand"), F.col(col)).alias(col)).agg(F.count(F.lit(1)).alias("pv"))
    total = F.sum("pv").over(Window.partitionBy())
    return counted.withColumn("_n", total).where(F.col(col).isNotNull() & (F.col("pv") >= F.col("_n") * support)).select(col, "pv")
