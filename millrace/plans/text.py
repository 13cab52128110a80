"""Text reports over the token files (one document per file, tab-separated tokens)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from millrace.operators import text as ops
from millrace.sources.lines import read_documents, read_line_table, read_lines, table_path
from millrace.sources.sinks import write_delimited

TOKEN_TABLE = "token_files"


def token_lines(spark: SparkSession, root: str) -> DataFrame:
    """The token-file line table of a data folder."""
    return read_line_table(spark, table_path(root, TOKEN_TABLE))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every tab-separated token: ``word, n``."""
    return ops.word_count(token_lines(spark, root))


def watch_word_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines containing each watch word (``Hello``, ``hello``), zero included."""
    return ops.watch_word_lines(token_lines(spark, root))


def dedup_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct whole lines across all token files."""
    return ops.dedup_lines(token_lines(spark, root))


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each token in each document: ``word, doc, tf``."""
    return ops.term_frequency(token_lines(spark, root))


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """Posting string per token, documents in binary order: ``word, postings``."""
    return ops.inverted_index(ops.term_frequency(token_lines(spark, root)))


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Documents containing each token and its total count."""
    return ops.document_frequency(ops.term_frequency(token_lines(spark, root)))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent tokens."""
    return ops.top_words(token_lines(spark, root))


def tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight of each token in each document (natural logarithm)."""
    lines = token_lines(spark, root)
    return ops.tf_idf(ops.term_frequency(lines), ops.count_documents(lines))


def word_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring tokens and how much more often than chance they meet."""
    return ops.word_pairs(token_lines(spark, root))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines, tokens and distinct tokens of each document."""
    return ops.document_token_counts(token_lines(spark, root))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose whole content equals another document's."""
    return ops.duplicate_documents(token_lines(spark, root))


# ---------------------------------------------------------------------------
# Batch jobs that write outputs.


def run_word_count(
    spark: SparkSession, input_path: str, output: str, fmt: str = "parquet", terms=ops.WATCH_WORDS
) -> dict[str, int]:
    """Write ``word<TAB>n`` for every token of a folder; return the watch-word line counters.

    The counters ride along the same scan as ``DataFrame.observe`` metrics,
    so counting them costs no second read.
    """
    lines = read_lines(spark, input_path, fmt)
    observation = Observation("watch_words")
    observed = lines.observe(observation, *ops.watch_word_metrics(terms))
    write_delimited(ops.word_count(observed), output)
    return {t: int(v) for t, v in observation.get.items()}


def run_dedup(spark: SparkSession, input_path: str, output: str, fmt: str = "parquet") -> None:
    """Write the distinct lines of every file of a folder as text."""
    write_delimited(ops.dedup_lines(read_lines(spark, input_path, fmt)), output)


def run_inverted_index(spark: SparkSession, input_path: str, output: str, fmt: str = "parquet") -> None:
    """Write ``word<TAB>postings``, taking each file as a document."""
    if fmt == "text":
        lines = read_documents(spark, input_path).withColumnRenamed("doc", "file")
    else:
        lines = read_lines(spark, input_path, fmt)
    write_delimited(ops.inverted_index(ops.term_frequency(lines)), output)


# ---------------------------------------------------------------------------
# DuckDB statements over the same tables.

_TOKENS = (
    "WITH toks AS (SELECT file, \"offset\", line, CASE WHEN length(line) > 0 AND length(rtrim(line, chr(9))) = 0 "
    "THEN []::VARCHAR[] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS tok FROM token_files), "
    "words AS (SELECT file, unnest(tok) AS word FROM toks), "
    "tf AS (SELECT word, file AS doc, count(*) AS tf FROM words GROUP BY 1, 2)\n"
)

WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*) AS n FROM words GROUP BY word"
WATCH_WORD_LINES_SQL = (
    "SELECT 'Hello' AS term, count(*) FILTER (WHERE contains(line, 'Hello')) AS n_lines FROM token_files "
    "UNION ALL SELECT 'hello', count(*) FILTER (WHERE contains(line, 'hello')) FROM token_files"
)
DEDUP_LINES_SQL = "SELECT DISTINCT line FROM token_files"
TERM_FREQUENCY_SQL = _TOKENS + "SELECT word, doc, tf FROM tf"
INVERTED_INDEX_SQL = _TOKENS + (
    "SELECT word, string_agg(doc || ':' || CAST(tf AS VARCHAR) || ';', '' ORDER BY doc) AS postings FROM tf GROUP BY word"
)
DOCUMENT_FREQUENCY_SQL = _TOKENS + "SELECT word, count(*) AS docs, CAST(sum(tf) AS BIGINT) AS n FROM tf GROUP BY word"
TOP_WORDS_SQL = _TOKENS + (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM "
    "(SELECT word, count(*) AS n FROM words GROUP BY word) ORDER BY rank LIMIT 20"
)
TF_IDF_SQL = _TOKENS + (
    ", df AS (SELECT word, count(*) AS docs FROM tf GROUP BY word), nd AS (SELECT count(DISTINCT file) AS n FROM token_files) "
    "SELECT tf.word, tf.doc, tf.tf, tf.tf * ln(nd.n / df.docs) AS tf_idf FROM tf JOIN df USING (word) CROSS JOIN nd"
)
DOCUMENT_TOKEN_COUNTS_SQL = _TOKENS + (
    ", per_file AS (SELECT file, count(*) AS lines, CAST(sum(len(tok)) AS BIGINT) AS tokens FROM toks GROUP BY file), "
    "dist AS (SELECT file, count(DISTINCT word) AS distinct_tokens FROM words GROUP BY file) "
    "SELECT p.file AS doc, p.lines, p.tokens, coalesce(d.distinct_tokens, 0) AS distinct_tokens "
    "FROM per_file p LEFT JOIN dist d USING (file)"
)
DUPLICATE_DOCUMENTS_SQL = (
    "WITH d AS (SELECT DISTINCT file, \"offset\", line FROM token_files), "
    "c AS (SELECT file, list(line ORDER BY \"offset\") AS content FROM d GROUP BY file), "
    "g AS (SELECT content, min(file) AS first_doc, count(*) AS copies FROM c GROUP BY content HAVING count(*) > 1) "
    "SELECT c.file AS doc, g.first_doc, g.copies FROM c JOIN g USING (content)"
)
WORD_PAIRS_SQL = _TOKENS + (
    ", p AS (SELECT unnest(tok[:len(tok) - 1]) AS left_word, unnest(tok[2:]) AS right_word FROM toks WHERE len(tok) > 1), "
    "c AS (SELECT left_word, right_word, count(*) AS n FROM p GROUP BY 1, 2) "
    "SELECT left_word, right_word, n, CAST(n AS DOUBLE) * sum(n) OVER () / (CAST(sum(n) OVER (PARTITION BY left_word) AS DOUBLE) "
    "* sum(n) OVER (PARTITION BY right_word)) AS lift FROM c"
)
