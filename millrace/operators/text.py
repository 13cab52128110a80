"""Text analytics over line tables of tab-separated tokens.

A line's tokens come from Java-style splitting (``java_split``): leading and
inner empty tokens count as words, trailing ones do not. Documents are the
``file`` values of the line table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import java_split
from millrace.operators.common import materialize, saved, top_k
from millrace.operators.ranking import ordinal_within, value_positions

WATCH_WORDS = ("Hello", "hello")


def tokens(lines: DataFrame, sep: str = "\t", keep: Sequence[str] = ("file",)) -> DataFrame:
    """One row per token occurrence: ``*keep, word``."""
    return lines.select(*keep, F.explode(java_split(F.col("line"), sep)).alias("word"))


def word_count(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Occurrences of every distinct token: ``word, n``."""
    return tokens(lines, sep, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def watch_word_lines(lines: DataFrame, terms: Sequence[str] = WATCH_WORDS) -> DataFrame:
    """Lines containing each term as a case-sensitive substring: ``term, n_lines``.

    Every term gets a row, zero included; all terms are counted in one pass.
    """
    counts = lines.agg(
        *[F.count_if(F.col("line").contains(F.lit(t))).alias(f"_c{i}") for i, t in enumerate(terms)]
    )
    pairs = F.array(*[F.struct(F.lit(t).alias("term"), F.col(f"_c{i}").alias("n_lines")) for i, t in enumerate(terms)])
    return counts.select(F.inline(pairs))


def watch_word_metrics(terms: Sequence[str] = WATCH_WORDS):
    """Aggregate expressions for ``DataFrame.observe``: lines containing each term."""
    return [F.count_if(F.col("line").contains(F.lit(t))).alias(t) for t in terms]


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Distinct whole lines across all files: ``line``."""
    return lines.select("line").distinct()


def term_frequency(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Occurrences of each token in each document: ``word, doc, tf``."""
    return (
        tokens(lines, sep, keep=("file",))
        .groupBy("word", F.col("file").alias("doc"))
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def inverted_index(tf: DataFrame, bucket_docs: int = 4096) -> DataFrame:
    """Posting string per word: ``word, postings`` as ``doc:tf;doc:tf;`` by ascending doc.

    Documents are numbered in binary order and cut into buckets of
    ``bucket_docs``; each (word, bucket) builds its sorted piece in parallel,
    and each word joins its pieces in bucket order. A word in every document
    is therefore never sorted in one task; only its finished row is assembled there.
    """
    docs, _ = value_positions(tf.select("doc").distinct(), "doc")
    numbered = docs.select("doc", (F.floor((F.col("start") - 1) / bucket_docs)).alias("bucket"), F.col("start").alias("doc_no"))
    entries = tf.join(numbered, "doc").select(
        "word", "bucket", "doc_no", F.concat(F.col("doc"), F.lit(":"), F.col("tf").cast("string"), F.lit(";")).alias("entry")
    )
    pieces = entries.groupBy("word", "bucket").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("doc_no", "entry"))), lambda x: x["entry"]), ""
        ).alias("piece")
    )
    return pieces.groupBy("word").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("bucket", "piece"))), lambda x: x["piece"]), "").alias(
            "postings"
        )
    )


def document_frequency(tf: DataFrame) -> DataFrame:
    """Documents containing each token and its total count: ``word, docs, n``."""
    return tf.groupBy("word").agg(F.count(F.lit(1)).alias("docs"), F.sum("tf").cast("bigint").alias("n"))


def top_words(lines: DataFrame, k: int = 20, sep: str = "\t") -> DataFrame:
    """The ``k`` most frequent tokens: ``rank, word, n``."""
    return top_k(word_count(lines, sep), k, [F.col("n").desc(), F.col("word").asc()])


def tf_idf(tf: DataFrame, n_docs: int) -> DataFrame:
    """``word, doc, tf, tf_idf`` with ``tf * ln(n_docs / docs)``."""
    df = document_frequency(tf).select("word", "docs")
    return tf.join(df, "word").select(
        "word", "doc", "tf", (F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("docs"))).alias("tf_idf")
    )


def document_token_counts(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Size of each document: ``doc, lines, tokens, distinct_tokens``.

    Each line emits its tokens (or one empty marker when it has none), so one
    aggregation per (file, word) and one per file give all three counts.
    """
    exploded = lines.select("file", F.posexplode_outer(java_split(F.col("line"), sep)).alias("pos", "word"))
    per_word = exploded.groupBy("file", "word").agg(
        F.count("word").alias("tf"), F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("starts")
    )
    return per_word.groupBy(F.col("file").alias("doc")).agg(
        F.sum("starts").cast("bigint").alias("lines"),
        F.sum("tf").cast("bigint").alias("tokens"),
        F.count_if(F.col("tf") > 0).alias("distinct_tokens"),
    )


def duplicate_documents(lines: DataFrame, chunk: int = 64 << 20) -> DataFrame:
    """Files whose whole content equals another file's: ``doc, first_doc, copies``.

    Content is the sequence of lines by offset, repeated (file, offset) rows
    taken once. Each file gets a fingerprint (line count and two XOR-folded
    64-bit hashes of (line number, line)); files sharing a fingerprint are
    then compared line by line with the group's first file, so reported
    groups are exact. The numbered lines are computed once and saved with a
    checkpoint, since the fingerprint and the comparison both read them.
    """
    distinct = lines.select("file", "offset", "line").dropDuplicates(["file", "offset"])
    numbered, _ = materialize(ordinal_within(distinct, "file", "offset", chunk=chunk, name="ln").drop("offset"))
    prints = numbered.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64(F.lit(1), "ln", "line")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit(2), "ln", "line")).alias("h2"),
    )
    groups = prints.groupBy("n_lines", "h1", "h2").agg(F.min("file").alias("first_doc"), F.count(F.lit(1)).alias("size"))
    members = prints.join(groups.where(F.col("size") > 1), ["n_lines", "h1", "h2"]).select("file", "first_doc")
    cand = numbered.join(members, "file")
    ref = numbered.join(members.select(F.col("first_doc").alias("file")).distinct(), "file").select(
        F.col("file").alias("first_doc"), "ln", F.col("line").alias("ref_line")
    )
    mismatched = (
        cand.join(ref, ["first_doc", "ln"], "left")
        .where(F.col("ref_line").isNull() | (F.col("ref_line") != F.col("line")))
        .select("file")
        .distinct()
    )
    confirmed = members.join(mismatched, "file", "left_anti")
    copies = confirmed.groupBy("first_doc").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return confirmed.join(copies, "first_doc").select(F.col("file").alias("doc"), "first_doc", "copies")


def delivery_check(lines: DataFrame, chunk: int = 64 << 20) -> DataFrame:
    """Lost, repeated and renamed deliveries: ``file, lines, repeated_rows, missing_bytes, first_file``.

    Rows equal in file and offset are copies of one line, which covers its
    bytes and one newline. ``missing_bytes`` counts the positions before the end
    of the file's last line that no line covers. ``first_file`` is the smallest
    file with the same lines in the same order. Coverage is measured per
    ``chunk`` bytes, with lines cut at chunk edges, so a huge file spreads over
    many tasks.
    """
    end = F.col("offset") + F.col("size") + 1
    distinct = lines.groupBy("file", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.octet_length("line")).alias("size")
    )
    first, last = F.floor(F.col("offset") / chunk), F.floor((end - 1) / chunk)
    parts = distinct.select("file", "offset", "copies", end.alias("end"), F.explode(F.sequence(first, last)).alias("chunk"))
    parts = parts.select(
        "file",
        "chunk",
        F.when(F.col("offset") >= F.col("chunk") * chunk, F.col("copies")).alias("copies"),
        F.greatest("offset", F.col("chunk") * chunk).alias("start"),
        F.least("end", (F.col("chunk") + 1) * chunk).alias("stop"),
    )
    before = Window.partitionBy("file", "chunk").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("stop") - F.greatest(F.col("start"), F.max("stop").over(before))
    files = parts.withColumn("covered", F.greatest(fresh, F.lit(0))).groupBy("file").agg(
        F.count("copies").alias("lines"),
        (F.sum("copies") - F.count("copies")).alias("repeated_rows"),
        (F.max("stop") - F.sum("covered")).alias("missing_bytes"),
    )
    same = duplicate_documents(lines, chunk).select(F.col("doc").alias("file"), "first_doc")
    return files.join(same, "file", "left").select(
        "file", "lines", "repeated_rows", "missing_bytes", F.coalesce("first_doc", "file").alias("first_file")
    )


def word_pairs(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Neighbouring tokens of a line: ``left_word, right_word, n, lift``.

    ``lift`` is how much more often the pair occurs than its words would meet
    by chance, ``n * N / (L * R)`` with the number of all pairs, of pairs with
    this left word and of pairs with this right word.
    """
    words = F.col("words")
    pairs = lines.select(java_split(F.col("line"), sep).alias("words")).where(F.size(words) > 1).select(
        F.explode(
            F.zip_with(
                F.slice(words, F.lit(1), F.size(words) - 1),
                F.slice(words, F.lit(2), F.size(words) - 1),
                lambda left, right: F.struct(left.alias("left_word"), right.alias("right_word")),
            )
        ).alias("pair")
    )
    counts = saved(pairs.groupBy("pair.left_word", "pair.right_word").agg(F.count(F.lit(1)).alias("n")))
    lefts = counts.groupBy("left_word").agg(F.sum("n").alias("n_left"))
    rights = counts.groupBy("right_word").agg(F.sum("n").alias("n_right"))
    total = float(counts.agg(F.sum("n")).first()[0] or 0)
    lift = F.col("n") * F.lit(total) / (F.col("n_left").cast("double") * F.col("n_right"))
    return counts.join(lefts, "left_word").join(rights, "right_word").select("left_word", "right_word", "n", lift.alias("lift"))


def count_documents(lines: DataFrame) -> int:
    """Number of distinct files (one number to the driver)."""
    return lines.select("file").distinct().count()

