"""Named corpus reports over a data folder, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.chat import fit_roles, recover_roles
from millrace.llm.decontaminate import benchmark_leaks
from millrace.llm.license_scan import NOTICES, scan_licenses
from millrace.llm.line_dedup import drop_repeated_lines
from millrace.llm.mixing import mix_sources
from millrace.llm.passage_dedup import remove_repeated_passages
from millrace.llm.quality import passes, quality_ledger
from millrace.llm.secret_scan import scan_secrets
from millrace.llm.simhash import near_duplicates
from millrace.llm.token_files import read_token_files, write_token_files
from millrace.llm.url_filter import filter_urls
from millrace.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page address: ``page_id, host, path, rule, verdict``."""
    return filter_urls(_table(spark, folder, "pages"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per strong kind, their digest, and all spans."""
    found = scan_secrets(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(parts, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strong = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, from exact phrases and from fuzzy notices."""
    found = scan_licenses(_table(spark, folder, "documents"))
    exact = [n for n, notice in enumerate(NOTICES) if notice.edits == 0]
    base = F.filter("places", lambda p: p["notice"].isin(exact))

    def labels(places: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform(base, lambda p: p["first_word"])
    scores = F.transform("places", lambda p: 1 - p["edits"] / p["length"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes from every document."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines kept in every document once repeated lines are gone: counts and a digest of the text."""
    kept = drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements of every document and whether the standard policy keeps it."""
    ledger = quality_ledger(_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("basic")).alias("base_failed"), passes("standard").alias("kept"), "failures",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    found = near_duplicates(_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents holding passages of benchmark items: ``doc_id, item_id, n_passages, edits``."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation turn with its recovered role, rendered for training."""
    turns = _table(spark, folder, "conversations")
    return recover_roles(turns, fit_roles(turns))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left in every document once passages of earlier documents are gone: counts and a digest."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files they were written to."""
    files = work_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), files)
    found = read_token_files(spark, files)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
