"""Text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def whole_row(rows: DataFrame, without: Sequence[str] = ()) -> Column:
    """All columns in one struct, whatever their names, but for those in ``without`` in any case of letters."""
    names = [c for c in rows.columns if c.lower() not in without]
    return F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in names])
