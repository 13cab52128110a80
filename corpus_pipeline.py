"""From raw documents to a training mix, in stages that build on one another.

``run(spark, folder)`` applies ``STAGES`` to the documents of a data folder.
Every stage is a function ``(spark, docs, folder) -> DataFrame``; its result is
written to the shared checkpoint folder and read back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontaminate import benchmark_leaks
from millrace.llm.line_dedup import drop_repeated_lines
from millrace.llm.mixing import mix_sources
from millrace.llm.quality import passes, quality_ledger
from millrace.llm.simhash import near_duplicates
from millrace.llm.tables import whole_row
from millrace.operators.common import saved


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the standard quality policy; texts that are null or empty fail it.

    Every stage passes an empty table on as an empty one, judges repeated rows alike
    unless it says otherwise, and leaves other columns alone.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality_ledger(rows, id_col="row").where(passes("standard")).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them repeat; rows with one id, or none, count as one document."""
    kept = drop_repeated_lines(docs.select(whole_row(docs).alias("row"), "doc_id", "text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    row = F.col("row")
    for name in new.keys() & set(docs.columns):
        row = row.withField(name, new[name])
    return kept.select(row.alias("row")).select("row.*")


def keyed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row`` beside a ``key`` of its own, whatever its id."""
    return saved(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document from each group of near-duplicates: that with the smallest id, null last.

    Rows with a null id or the id of another row are compared like any other.
    """
    rows = keyed(docs)
    members = near_duplicates(rows.select("key", "row.text"), id_col="key")
    members = saved(members.join(rows.select("key", "row.doc_id"), "key").select("key", "doc_id", "component_id"))
    order = F.struct(F.isnull("doc_id"), "doc_id", "key")
    kept = members.groupBy("component_id").agg(F.min(order)["key"].alias("key"))
    copies = members.join(kept, "key", "left_anti").select("key")
    return rows.join(saved(copies), "key", "left_anti").select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage, each row judged by its own text."""
    rows, benchmark = keyed(docs), spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = benchmark_leaks(rows.select("key", "row.text"), benchmark, id_col="key").select("key")
    return rows.join(saved(leaks.distinct()), "key", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix with ``taken``, the words to take from each, repeats counted.

    Null sources form one source; a column ``taken`` is replaced.
    """
    rows = docs.select(whole_row(docs, ["taken"]).alias("row"), "doc_id", "text", "source")
    return mix_sources(rows).where("taken > 0").select("row.*", "taken")


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
