"""Applying a text scanner to every row of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_FOLD = bytes.maketrans(
    _SEPARATORS + bytes(range(0x41, 0x5B)), b" " * len(_SEPARATORS) + bytes(range(0x61, 0x7B))
)


def fold_words(text: str) -> bytes:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased, each between two spaces."""
    words = text.encode("utf-8", "surrogatepass").translate(_FOLD).split()
    return b" " + b" ".join([*words, b""])


def scan_texts(
    rows: DataFrame, id_col: str, text_col: str, scan: Callable[[str], tuple], fields: StructType
) -> DataFrame:
    """``scan_text_batches`` for a function of one text."""
    return scan_text_batches(rows, id_col, text_col, lambda texts: map(scan, texts), fields)


def scan_text_batches(
    rows: DataFrame, id_col: str, text_col: str, scan: Callable[[list[str]], Iterable[tuple]], fields: StructType
) -> DataFrame:
    """One output row per input row: the id and what ``scan`` finds in the text.

    Only the two named columns are read, so other columns of the table never
    matter. A null text is scanned as an empty one; ids are passed on as they
    are, null and repeated ones included. ``scan`` gets the texts of one
    batch and gives one value per field of ``fields`` for each; it runs inside
    the tasks, without a shuffle.
    """
    schema = StructType([StructField("_id", rows.schema[id_col].dataType), *fields.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(scan(batch.column(1).to_pylist()))
            columns = [batch.column(0).cast(arrow.field(0).type)]
            columns += [pa.array([row[i] for row in found], arrow.field(i + 1).type) for i in range(len(fields))]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    pruned = rows.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    return pruned.mapInArrow(run, schema).withColumnRenamed("_id", id_col)
