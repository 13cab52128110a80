"""Web server access logs in combined format.

``addr ident user [dd/Mon/yyyy:HH:mm:ss zone] "METHOD path PROTO" status bytes "referrer" "agent"``

A line is split at every single space (Java split semantics) and fields are
taken by position, so quoted fields containing spaces are cut: the request
path is token 6, the referrer token 10, and only the first two tokens of
the user agent (11 and 12) are kept. Lines with fewer than 12 tokens, or
whose status is not a number, are kept but flagged invalid; nothing fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.derive import derive_once
from millrace.functions.parse import lenient_int
from millrace.functions.time import parse_wall_clock
from millrace.functions.text import java_split

ACCESS_COLUMNS = [
    "remote_addr",
    "remote_user",
    "time_local",
    "ts",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
    "valid",
]

TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
MIN_TOKENS = 12
ERROR_STATUS = 400


def parse_access_log(lines: DataFrame, keep: tuple[str, ...] = ("file", "offset")) -> DataFrame:
    """Parse ``line`` into typed access-log fields and a validity flag.

    One output row per input row; ``keep`` names input columns copied through.
    """
    tok = F.col("_tok")
    enough = F.size(tok) >= MIN_TOKENS

    def field(i: int):
        return F.when(enough, F.get(tok, i))

    time_token = F.get(tok, 3)
    time_local = F.when(enough & (F.length(time_token) > 0), F.expr("substr(get(_tok, 3), 2)"))
    status = F.when(enough, lenient_int(F.get(tok, 8), "int"))
    agent_tail = F.get(tok, 12)
    agent = F.when(
        enough,
        F.when(agent_tail.isNull(), F.get(tok, 11)).otherwise(F.concat_ws(" ", F.get(tok, 11), agent_tail)),
    )
    parsed = derive_once(
        lines,
        keep,
        java_split(F.col("line"), " ").alias("_tok"),
        [
            field(0).alias("remote_addr"),
            field(1).alias("remote_user"),
            time_local.alias("time_local"),
            field(6).alias("request"),
            status.alias("status"),
            F.when(enough, lenient_int(F.get(tok, 9), "bigint")).alias("body_bytes_sent"),
            field(10).alias("http_referer"),
            agent.alias("http_user_agent"),
            enough.alias("_enough"),
        ],
    )
    return parsed.select(
        *keep,
        "remote_addr",
        "remote_user",
        "time_local",
        parse_wall_clock("time_local", TIME_FORMAT).alias("ts"),
        "request",
        "status",
        "body_bytes_sent",
        "http_referer",
        "http_user_agent",
        (F.col("_enough") & F.col("status").isNotNull() & (F.col("status") < ERROR_STATUS)).alias("valid"),
    )


def reject_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` for invalid rows: ``short``, ``bad_status`` or ``http_error``."""
    return parsed.withColumn(
        "reason",
        F.when(F.col("valid"), F.lit(None).cast("string"))
        .when(F.col("remote_addr").isNull(), F.lit("short"))
        .when(F.col("status").isNull(), F.lit("bad_status"))
        .otherwise(F.lit("http_error")),
    )


def access_log_rows(lines: DataFrame) -> DataFrame:
    """Every parsed field of each line with its ``file`` and ``offset``; ``ts`` is a session-zone timestamp."""
    return table_rows(parse_access_log(lines))


def table_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines in the shape of the log table."""
    return parsed.withColumn("ts", F.col("ts").cast("timestamp")).select("file", "offset", *ACCESS_COLUMNS)
