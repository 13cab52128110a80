"""Splitting text the way line-oriented jobs expect it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_SPECIAL = set("\\^$.|?*+()[]{}")


def _regex_literal(delim: str) -> str:
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in delim)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(c, delim: str) -> Column:
    """Split on a one-character delimiter with Java ``String.split`` semantics.

    Leading and inner empty tokens are kept and trailing empty tokens are
    dropped: an empty string gives one empty token, a string made only of
    delimiters gives none. Spark's ``split`` keeps trailing empties, so the
    trailing delimiters are trimmed first.
    """
    if len(delim) != 1:
        raise ValueError("java_split takes a one-character delimiter")
    text = _col(c)
    trimmed = F.rtrim(text, F.lit(delim))
    only_delims = (F.length(text) > 0) & (F.length(trimmed) == 0)
    return F.when(only_delims, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, _regex_literal(delim), -1)
    )


def split_fields(c, delim: str) -> Column:
    """Split keeping every field, trailing empty ones included (as delimited-text tables read rows)."""
    return F.split(_col(c), _regex_literal(delim), -1)
