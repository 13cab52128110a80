"""Deriving many columns from one costly intermediate value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def derive_once(df: DataFrame, keep: Sequence[str], intermediate: Column, fields: Sequence[Column]) -> DataFrame:
    """Select ``keep`` and ``fields``, evaluating ``intermediate`` once per row.

    ``intermediate`` must be aliased (for example the token array of a
    split line) and ``fields`` refer to it by that name. The fields are
    produced by a one-row generator, which the optimizer does not push
    filters through, so a later filter on a field reads the computed value
    instead of repeating the split inside the filter.
    """
    staged = df.select(*keep, intermediate)
    return staged.select(*keep, F.inline(F.array(F.struct(*fields))))
