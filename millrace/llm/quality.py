"""Quality rules kept as a ledger of failure bits and measurements."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.derive import derive_once
from millrace.llm.tables import SPACES

WINDOW = 8


class Rule(NamedTuple):
    """A named condition, in SQL over the measurements, under which a document fails."""

    name: str
    fails: str


#: The position of a rule is its bit in the ledger, so new rules go at the end.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", "10 * n_symbols > 2 * n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("exclamation", "10 * n_exclamations > 3 * n_words"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)

#: Versions of the policy: the rules that reject a document.
POLICIES = {
    "basic": ("few_words", "repeated_words"),
    "standard": ("few_words", "repeated_words", "symbols", "exclamation", "word_length"),
    "strict": ("few_words", "repeated_words", "symbols", "repeated_lines", "exclamation", "word_length"),
}

MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations",
)


def policy_mask(policy: str | Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """Bits of the rules in a policy, given by its version or as rule names."""
    names = POLICIES[policy] if isinstance(policy, str) else policy
    bits = {rule.name: 1 << i for i, rule in enumerate(rules)}
    return sum(bits[name] for name in set(names))


def _measure(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All measurements of each text, without a shuffle."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col),
        text.alias("_text"),
        F.filter(F.split(text, SPACES), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0).alias("_lines"),
    )
    words = F.col("_words")
    windows = F.when(
        F.size(words) > WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW))),
    )
    counted = derive_once(
        split,
        [id_col],
        F.struct("_text", "_words", "_lines").alias("_parts"),
        [
            F.size("_parts._words").cast("long").alias("n_words"),
            F.length(F.array_join("_parts._words", "")).cast("long").alias("word_chars"),
            F.regexp_count("_parts._text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count("_parts._text", F.lit("!")).cast("long").alias("n_exclamations"),
            F.size("_parts._lines").cast("long").alias("n_lines"),
            (F.size("_parts._lines") - F.size(F.array_distinct("_parts._lines"))).cast("long").alias("n_dup_lines"),
            F.col("_parts._words").alias("_words"),
        ],
    )
    measured = [c for c in counted.columns if c != "_words"]
    hashed = derive_once(counted, measured, words, [windows.alias("_windows")])
    # Only texts that repeat a window pay for sorting windows by content and place.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    places = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    placed = derive_once(hashed, measured, F.col("_windows"), [F.when(repeats, places).alias("_places")])
    return placed.select(*measured, _covered_words(F.col("_places")).alias("n_repeat_words"))


def _covered_words(places: Column) -> Column:
    """Words inside windows whose content occurs at two or more of the sorted places."""
    same = F.filter(
        places,
        lambda p, i: (F.get(places, i - 1)["h"] == p["h"]) | F.coalesce(F.get(places, i + 1)["h"] == p["h"], F.lit(False)),
    )
    starts = F.sort_array(F.transform(same, lambda p: p["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(
            (i + WINDOW).alias("end"), (acc["n"] + i + WINDOW - F.greatest(acc["end"], i)).alias("n")
        ),
        lambda acc: acc["n"],
    )
    return F.coalesce(covered, F.lit(0)).cast("long")


def quality_ledger(
    docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Measurements and failure bits of every document: ``<id>, <measurements>, failures``.

    Every rule is evaluated once; policies are applied to the bits later. A
    null text counts as an empty one, which fails the rule on few words.
    Repeated rows are measured one by one, null ids are passed on, other
    columns are not read, and an empty table gives an empty ledger. Windows
    are compared by a 64-bit hash within one text.
    """
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(rules)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return _measure(docs, id_col, text_col).select(id_col, *MEASUREMENTS, failures.alias("failures"))


def passes(policy: str | Sequence[str], rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str | Sequence[str], rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of a policy does: ``rule, n_failing, n_only`` from one pass over the bits.

    ``n_only`` documents fail that rule alone, so dropping it would keep them.
    """
    mask = policy_mask(policy, rules)
    bits = F.col("failures").bitwiseAND(F.lit(mask).cast("long"))
    patterns = ledger.groupBy(bits.alias("bits")).agg(F.count("*").alias("n"))
    names = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, r in enumerate(rules) if mask >> i & 1])
    rows = patterns.select("bits", "n", F.inline(names))
    return rows.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failing"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only"),
    )
