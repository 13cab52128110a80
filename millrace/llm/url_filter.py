"""Allow and block lists for web addresses, matched by a broadcast trie."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from millrace.llm.rows import scan_texts
from millrace.operators.common import saved

#: Most rules one trie may hold; it is sent whole to every executor. Longer lists take a trie for each so many.
MAX_RULES = 1_000_000


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains and the paths starting with ``path``."""

    verdict: str
    host: str
    path: str


#: Rules that keep general .org and French .com pages and leave out two sections and German .com pages.
DEFAULT_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def lower_ascii(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def split_url(url: str) -> tuple[str, str]:
    """Host (after ``://``, A-Z lower-cased) and path (up to ``?`` or ``#``); both empty without ``://``."""
    _, found, rest = url.partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return lower_ascii(host), slash + path


class UrlTrie:
    """Rules keyed by reversed host labels, then by path segments.

    A host node holds a second trie for the paths of its rules. There, whole
    segments are edges, and the last, possibly unfinished segment of a rule
    is an entry under ``None``.
    """

    def __init__(self, rules: Sequence[UrlRule]):
        if len(rules) > MAX_RULES:
            raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be broadcast")
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(lower_ascii(rule.host).split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(None, {})
            *whole, last = rule.path.split("/")
            for segment in whole:
                node = node.setdefault(segment, {})
            known = node.setdefault(None, {})
            if last not in known or rule.verdict == "block":
                known[last] = rule

    def match(self, host: str, path: str) -> UrlRule | None:
        """The rule with the longest fitting host and, among those, the longest path."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if None in node:
                best = self._match_path(node[None], path) or best
        return best

    @staticmethod
    def _match_path(node: dict, path: str) -> UrlRule | None:
        best = None
        for segment in path.split("/"):
            starts = node.get(None, {})
            fitting = [start for start in starts if segment.startswith(start)] if len(starts) <= len(segment) else [
                segment[:n] for n in range(len(segment) + 1) if segment[:n] in starts
            ]
            if fitting:
                best = starts[max(fitting, key=len)]
            node = node.get(segment)
            if node is None:
                break
        return best


#: The best rule for an address so far; of two, the greater one decides.
FOUND = StructType([
    StructField("labels", IntegerType()), StructField("length", IntegerType()), StructField("blocked", BooleanType()),
    StructField("rule", StringType()), StructField("verdict", StringType()),
])
JUDGED = StructType([StructField("host", StringType()), StructField("path", StringType()), StructField("found", FOUND)])


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = DEFAULT_RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
    trie_rules: int = MAX_RULES,
) -> DataFrame:
    """Judge every address: ``<id>, host, path, rule, verdict``.

    The longest matching rule decides (more host labels first, then the longer
    path; block wins between equal rules); ``default`` is the verdict where
    none fits, with a null ``rule``. A null address or one without ``://`` has
    an empty host and path, which no rule fits. Repeated rows are judged one by
    one, other columns of ``pages`` are not read, and an empty table gives an
    empty result.

    A list of more than ``trie_rules`` rules is applied in parts, each a pass over
    the addresses, so that an executor holds one trie of bounded size at a time.
    """

    def judge_by(part: Sequence[UrlRule]):
        trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(part))

        def judge(url: str) -> tuple:
            host, path = split_url(url)
            rule = trie.value.match(host, path)
            if rule is None:
                return host, path, None
            rank = (rule.host.count("."), len(rule.path), rule.verdict == "block")
            return host, path, dict(zip(FOUND.names, (*rank, rule.host + rule.path, rule.verdict)))

        return judge

    judged = scan_texts(pages, id_col, url_col, judge_by(rules[:trie_rules]), JUDGED).toDF("id", *JUDGED.names)
    for start in range(trie_rules, len(rules), trie_rules):
        before = saved(judged).select(F.struct("*").alias("row"), F.concat(F.lit("://"), "host", "path").alias("address"))
        again = scan_texts(before, "row", "address", judge_by(rules[start : start + trie_rules]), JUDGED)
        judged = again.select("row.id", "host", "path", F.greatest("row.found", "found").alias("found"))
    verdict = F.coalesce("found.verdict", F.lit(default)).alias("verdict")
    return judged.select(F.col("id").alias(id_col), "host", "path", "found.rule", verdict)
