"""Typed parsing of text fields without leaving the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"^-?[0-9]+\z"
PLUS_MINUS_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c, allow_plus: bool = False) -> Column:
    """True when the text is an optional sign and decimal digits, nothing else."""
    return _col(c).rlike(PLUS_MINUS_DIGITS if allow_plus else SIGNED_DIGITS)


def lenient_int(c, kind: str = "int", allow_plus: bool = False) -> Column:
    """The number, or NULL when the text is not a plain in-range integer.

    ``try_cast`` alone would accept padded text such as ``' 7 '``; the
    pattern check keeps only plain decimal digits.
    """
    text = _col(c)
    return F.when(is_integer_text(text, allow_plus), text.try_cast(kind))


def _strict(c, kind: str, what: str, allow_plus: bool) -> Column:
    text = _col(c)
    value = lenient_int(text, kind, allow_plus)
    message = F.concat(F.lit(f"not a {what}: "), F.coalesce(text, F.lit("<missing>")))
    return F.when(value.isNotNull(), value).otherwise(F.raise_error(message).cast(kind))


def strict_int(c, allow_plus: bool = False) -> Column:
    """A 32-bit integer; any other text fails the job, as the batch jobs require."""
    return _strict(c, "int", "32-bit integer", allow_plus)


def strict_long(c, allow_plus: bool = True) -> Column:
    """A 64-bit integer; any other text fails the job."""
    return _strict(c, "bigint", "64-bit integer", allow_plus)
