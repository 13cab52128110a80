"""Parsers for the tab-separated record files the relational jobs read.

Each parser takes a line table and returns typed rows. Numbers the jobs
cannot do without are parsed strictly: a malformed value raises an error
inside the task and fails the job, rather than being skipped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.derive import derive_once
from millrace.functions.parse import is_integer_text, lenient_int, strict_int, strict_long
from millrace.functions.text import java_split, split_fields


def drop_non_data_lines(lines: DataFrame, markers=(), first_field_markers=()) -> DataFrame:
    """Drop empty lines and header lines.

    A line is a header when it contains any of ``markers`` or when its first
    tab-separated field equals one of ``first_field_markers``.
    """
    keep = F.col("line") != ""
    for m in markers:
        keep = keep & ~F.col("line").contains(m)
    if first_field_markers:
        keep = keep & ~F.substring_index(F.col("line"), "\t", 1).isin(list(first_field_markers))
    return lines.where(keep)


def read_delimited(lines: DataFrame, fields, sep: str = "\t", permissive: bool = False, keep=()) -> DataFrame:
    """Typed columns picked by position from delimited lines; surplus fields ignored.

    ``fields`` is a list of ``(index, name, type)`` with ``type`` one of
    ``'string'``, ``'int'`` or ``'bigint'``. Numbers must be an optional sign
    and digits: a bad or missing number fails the job, or is NULL when
    ``permissive``. Fields are split with Java semantics (trailing empty
    fields dropped).
    """
    f = F.col("_f")
    cols = []
    for index, name, kind in fields:
        raw = F.get(f, index)
        if kind == "string":
            cols.append(raw.alias(name))
        elif permissive:
            cols.append(lenient_int(raw, kind, allow_plus=True).alias(name))
        elif kind == "int":
            cols.append(strict_int(raw, allow_plus=True).alias(name))
        else:
            cols.append(strict_long(raw, allow_plus=True).alias(name))
    return derive_once(lines, keep, java_split(F.col("line"), sep).alias("_f"), cols)


def parse_scores(lines: DataFrame) -> DataFrame:
    """``name, score`` from ``name<TAB>score``; empty lines are skipped.

    A non-empty line without an integer second field fails the job.
    """
    return read_delimited(drop_non_data_lines(lines), [(0, "name", "string"), (1, "score", "int")])


def parse_numbers(lines: DataFrame) -> DataFrame:
    """``value`` from one 32-bit integer per line; anything else fails the job."""
    return lines.select(strict_int(F.col("line"), allow_plus=True).alias("value"))


def parse_pairs(lines: DataFrame) -> DataFrame:
    """``first, second`` 64-bit integers from ``first<TAB>second``; bad lines fail the job."""
    return read_delimited(lines, [(0, "first", "bigint"), (1, "second", "bigint")])


COUNTER_FIELDS = {"up_packets": 6, "down_packets": 7, "up_bytes": 8, "down_bytes": 9}


def parse_traffic(lines: DataFrame) -> DataFrame:
    """Usage records with a ``well_formed`` flag.

    Well-formed: 10 or more fields (trailing empty fields dropped) with
    fields 6 to 9 each an optional minus and digits within 64-bit range.
    Columns: ``file, offset, line, report_ms, msisdn, site_type,
    up_packets, down_packets, up_bytes, down_bytes, well_formed``.
    """
    f = F.col("_f")
    enough = F.size(f) >= 10
    counters = {name: F.when(enough, lenient_int(F.get(f, i), "bigint")) for name, i in COUNTER_FIELDS.items()}
    parsed = derive_once(
        lines,
        ("file", "offset", "line"),
        java_split(F.col("line"), "\t").alias("_f"),
        [
            F.when(enough, lenient_int(F.get(f, 0), "bigint")).alias("report_ms"),
            F.when(enough, F.get(f, 1)).alias("msisdn"),
            F.when(enough, F.get(f, 5)).alias("site_type"),
            *[c.alias(name) for name, c in counters.items()],
        ],
    )
    ok = F.lit(True)
    for name in COUNTER_FIELDS:
        ok = ok & F.col(name).isNotNull()
    return parsed.withColumn("well_formed", ok)


def split_relations(
    lines: DataFrame, markers=("factoryname", "addressID")
) -> tuple[DataFrame, DataFrame]:
    """Separate a mixed input into ``factories`` and ``addresses``.

    Empty lines and header lines (containing any of ``markers``) are dropped.
    A line starting with a digit is an address ``address_id, addressname``;
    any other line is a factory ``factoryname, address_id``.
    """
    rows = drop_non_data_lines(lines, markers)
    is_address = F.col("line").rlike("^[0-9]")
    addresses = read_delimited(rows.where(is_address), [(0, "address_id", "string"), (1, "addressname", "string")])
    factories = read_delimited(rows.where(~is_address), [(0, "factoryname", "string"), (1, "address_id", "string")])
    return factories, addresses


def parse_family(lines: DataFrame, header: str = "child") -> DataFrame:
    """``child, parent`` pairs; empty lines and header lines (field 0 = ``header``) dropped."""
    rows = read_delimited(drop_non_data_lines(lines, first_field_markers=[header]), [(0, "child", "string"), (1, "parent", "string")])
    return rows.where("child IS NOT NULL")


def parse_userinfo(lines: DataFrame) -> DataFrame:
    """``key int, value string`` rows as a delimited-text table reads them: every field kept, bad keys NULL."""
    f = lines.select(split_fields(F.col("line"), "\t").alias("_f"))
    key = F.get("_f", 0)
    return f.select(
        F.when(is_integer_text(key, allow_plus=True), key.try_cast("int")).alias("key"),
        F.get("_f", 1).alias("value"),
    )
