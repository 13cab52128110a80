"""Column expressions shared by the jobs; all are built-in Spark functions."""

from millrace.functions.text import java_split, split_fields
from millrace.functions.parse import strict_long, strict_int, lenient_int, is_integer_text
from millrace.functions.time import hour_bucket, day_bucket

__all__ = [
    "java_split",
    "split_fields",
    "strict_long",
    "strict_int",
    "lenient_int",
    "is_integer_text",
    "hour_bucket",
    "day_bucket",
]
