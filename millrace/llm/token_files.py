"""Files of packed token ids, written and read by Spark as the format ``packed_ids``.

``write_token_files(docs, folder)`` tokenizes whole texts and writes their ids in
ascending order of the document id; ``read_token_files(spark, folder)`` gives them
back with each document's place among all ids.

A folder holds one file per task and ``index.json``, which lists the files in
order with the number of ids before each. A file is a row of little-endian
unsigned 64-bit words: ``MAGIC``, then chunks of documents. A chunk holds four
lists, packed as ``millrace.llm.simple8b`` describes: the token ids of all its
documents, the number of ids of each, the document ids, and whether there is one.
Each list is preceded by its count of numbers, of packed words and of escaped
numbers, and consists of the first word of every block, the packed words and the
escaped numbers. So readers can map a file into memory and unpack any block alone.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from millrace.llm.simple8b import BLOCK, Packed, pack, unpack
from millrace.llm.tokenize import encode_texts, slices

MAGIC = np.frombuffer(b"PACKEDID", "<u8")
CHUNK_BYTES = 4 << 20
INDEX = "index.json"


@dataclass
class Written(WriterCommitMessage):
    """A finished file: its task's place in the order, its name and its number of ids."""

    task: int
    file: str
    n_ids: int


@dataclass
class Part(InputPartition):
    """A file to read, and the number of ids in the files before it."""

    file: str | None
    start: int


def _words_of(packed: Packed) -> list[np.ndarray]:
    head = np.array([packed.n, len(packed.words), len(packed.escaped)], "<u8")
    return [head, packed.blocks, packed.words, packed.escaped]


def _read_numbers(stream) -> np.ndarray | None:
    """The next list of a file, or None at its end."""
    take = lambda n: np.frombuffer(stream.read(8 * n), "<u8")
    head = take(3).tolist()
    if not head:
        return None
    n, n_words, n_escaped = head
    return unpack(Packed(n, take(-(-n // BLOCK)), take(n_words), take(n_escaped)))


class TokenFilesWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        """Write one task's documents. Names are unique, so a repeated task leaves the first one's file alone."""
        store, path = FileSystem.from_uri(self.folder)
        task, n_ids = TaskContext.get().partitionId(), 0
        file = f"part-{task:06d}-{uuid.uuid4().hex}.ids"
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{file}") as out:
            out.write(MAGIC.tobytes())
            for batch in batches:
                sizes = pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)
                for a, b in slices(sizes, CHUNK_BYTES):
                    keys, texts = batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a)
                    ids = np.frombuffer(b"".join(texts.to_numpy(zero_copy_only=False)), "<u4")
                    present = keys.is_valid().to_numpy(zero_copy_only=False)
                    numbers = keys.fill_null(0).to_numpy().view(np.uint64)
                    for part in (ids, sizes[a:b] // 4, numbers, present):
                        out.write(b"".join(x.astype("<u8").tobytes() for x in _words_of(pack(part.astype(np.uint64)))))
                    n_ids += len(ids)
        return Written(task, file, n_ids)

    def commit(self, messages: list[Written | None]) -> None:
        files = [{"file": m.file, "ids": m.n_ids} for m in sorted(filter(None, messages), key=lambda m: m.task)]
        store, path = FileSystem.from_uri(self.folder)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{INDEX}") as out:
            out.write(json.dumps(files).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Files of a failed run stay unlisted, so no reader sees them."""


class TokenFilesReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[Part]:
        store, path = FileSystem.from_uri(self.folder)
        with store.open_input_stream(f"{path}/{INDEX}") as index:
            files = json.loads(index.read())
        starts = np.cumsum([0, *(f["ids"] for f in files)]).tolist()
        return [Part(f["file"], start) for f, start in zip(files, starts)] or [Part(None, 0)]

    def read(self, part: Part) -> Iterator[pa.RecordBatch]:
        if part.file is None:
            return
        store, path = FileSystem.from_uri(self.folder)
        start = part.start
        with store.open_input_stream(f"{path}/{part.file}", buffer_size=1 << 20) as stream:
            if stream.read(8) != MAGIC.tobytes():
                raise ValueError(f"not a file of packed ids: {part.file}")
            while (ids := _read_numbers(stream)) is not None:
                sizes, keys, present = (_read_numbers(stream).astype(np.int64) for _ in range(3))
                bounds = np.append(0, np.cumsum(sizes))
                texts = [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, mask=present == 0),
                        pa.array(start + bounds[:-1]),
                        pa.Array.from_buffers(pa.binary(), len(sizes), texts),
                    ],
                    names=["id", "start", "ids"],
                )
                start += int(bounds[-1])


class TokenFiles(DataSource):
    """Spark's view of a folder of packed token ids: ``id, start, ids``."""

    @classmethod
    def name(cls) -> str:
        return "packed_ids"

    def schema(self) -> str:
        return "id bigint, start bigint, ids binary"

    def writer(self, schema, overwrite: bool) -> TokenFilesWriter:
        return TokenFilesWriter(self.options["path"])

    def reader(self, schema) -> TokenFilesReader:
        return TokenFilesReader(self.options["path"])


def _with_scheme(spark: SparkSession, folder: str) -> str:
    """The folder as a full address, so that tasks find the storage that Spark would use."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()
    return full.replace("file:/", "file:///", 1) if full.startswith("file:/") and not full.startswith("file://") else full


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end: int = 0) -> None:
    """Tokenize every text whole and write the ids, each text's followed by ``end``.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns are ignored.
    ``folder`` is a new folder in storage that all executors share. Documents are
    written in ascending order of ``doc_id``, null first; those with the same one
    follow each other in the order in which they are read, whatever their number,
    and may spread over files. A null or empty text has ``end`` alone, and an empty
    table gives a folder without files. ``tokenizer`` is as in ``encode_texts``.
    """
    docs.sparkSession.dataSource.register(TokenFiles)
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.monotonically_increasing_id().alias("read"))
    ordered = rows.repartitionByRange("id", "read").sortWithinPartitions("id", "read")
    encode_texts(ordered, tokenizer, end).write.format("packed_ids").mode("append").save(_with_scheme(docs.sparkSession, folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``write_token_files``: ``doc_id, start, ids``.

    ``start`` is the number of ids of all documents before it; ``ids`` holds the
    ids as little-endian unsigned 32-bit integers, with the end id.
    """
    spark.dataSource.register(TokenFiles)
    return spark.read.format("packed_ids").load(_with_scheme(spark, folder)).withColumnRenamed("id", "doc_id")
