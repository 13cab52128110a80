"""Service daemon logs: ``yyyy-MM-dd HH:mm:ss,SSS LEVEL package.Class: message``.

The warehouse row keeps the first seven space-separated fields (empty
fields included, as a delimited-text table reads them): the date, the time
split at commas into clock and milliseconds, the level, the class and three
message words. Continuation lines load too, with whatever fields they have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.derive import derive_once
from millrace.functions.text import split_fields

LOG_COLUMNS = ["rdate", "time", "type", "relateclass", "information1", "information2", "information3"]


def parse_daemon_log(lines: DataFrame) -> DataFrame:
    """``rdate, time array<string>, type, relateclass, information1..3``."""
    f = F.col("_f")
    return derive_once(
        lines,
        (),
        split_fields(F.col("line"), " ").alias("_f"),
        [
            F.get(f, 0).alias("rdate"),
            F.when(F.get(f, 1).isNotNull(), split_fields(F.get(f, 1), ",")).alias("time"),
            F.get(f, 2).alias("type"),
            F.get(f, 3).alias("relateclass"),
            F.get(f, 4).alias("information1"),
            F.get(f, 5).alias("information2"),
            F.get(f, 6).alias("information3"),
        ],
    )
