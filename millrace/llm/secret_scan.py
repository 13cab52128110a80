"""Finding credentials in text, with weak parts confirmed by their neighbours."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from millrace.llm.rows import scan_texts

#: Span kinds in the order in which equal starts are listed. The first three
#: stand on their own; the others count only beside complementary parts.
KINDS = ("assign", "access", "hex", "login", "key", "endpoint")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
LOGIN = re.compile(
    r"""(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.ASCII | re.IGNORECASE
)
BARE_KEY = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ENDPOINT = re.compile(r"""[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s"'<>]+""")
#: The user name and password that an endpoint may hold.
USER_INFO = re.compile(r"://([^/?#:@]*):([^/?#]+)@")

SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])


def _looks_random(token: str) -> bool:
    """Letters of both cases and digits, spread like a generated key."""
    if not (re.search("[a-z]", token) and re.search("[A-Z]", token) and re.search("[0-9]", token)):
        return False
    shares = [n / len(token) for n in Counter(token).values()]
    return -sum(p * math.log2(p) for p in shares) >= 3.5


def strong_spans(text: str) -> list[tuple[str, int, int]]:
    """Assignments to secret names, access key ids and long hexadecimal keys."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_ID.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX_KEY.finditer(text)]


def weak_spans(text: str, strong: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Parts that mean nothing alone: login names, bare random-looking keys and endpoints.

    The user name and password within an endpoint are a login and a key of their own.
    """
    found = []
    if "://" in text:
        found += [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
        inside = [m for _, *span in found for m in USER_INFO.finditer(text, *span)]
        found += [("login", *m.span(1)) for m in inside if m[1]] + [("key", *m.span(2)) for m in inside]
    if ":" in text or "=" in text:
        named = Intervals([part for part in found if part[0] != "endpoint"])
        logins = [("login", *m.span()) for m in LOGIN.finditer(text)]
        found += [login for login in logins if not named.near(text, login, -1)]
    taken = Intervals(strong + found)
    keys = [("key", *m.span()) for m in BARE_KEY.finditer(text) if _looks_random(m[0])]
    return found + [key for key in keys if not taken.near(text, key, 0)]


class Intervals:
    """Spans sorted for nearest-neighbour lookups."""

    def __init__(self, spans: list[tuple[str, int, int]]):
        merged: list[list[int]] = []
        for _, start, end in sorted(spans, key=lambda s: s[1:]):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        self.spans = merged

    def near(self, text: str, span: tuple[str, int, int], reach: int) -> bool:
        """Does one lie within ``reach`` characters of ``span``, with no blank line between?"""
        _, start, end = span
        i = bisect_left(self.spans, [start, end])
        for left, right in self.spans[max(0, i - 1) : i + 1]:
            gap = (right, start) if right <= start else (end, left)
            if gap[1] - gap[0] <= reach and "\n\n" not in text[gap[0] : max(gap)]:
                return True
        return False


def link_parts(text: str, reach: int) -> list[tuple[str, int, int]]:
    """Strong spans, and the weak ones whose complementary parts share their scope.

    A login or access id needs a secret, a bare key needs a login, an access
    id or an endpoint, and an endpoint needs both a secret and an id. Each
    part meets its neighbours by a sorted interval lookup, so the work grows
    with the number of parts and not with their pairs.
    """
    strong = strong_spans(text)
    weak = weak_spans(text, strong)
    if weak:
        parts = strong + weak
        ids = Intervals([s for s in parts if s[0] in ("access", "login")])
        secrets = Intervals([s for s in parts if s[0] in ("assign", "hex", "key")])
        ends = Intervals([s for s in parts if s[0] == "endpoint"])
        complete = {
            "login": lambda s: secrets.near(text, s, reach),
            "key": lambda s: ids.near(text, s, reach) or ends.near(text, s, reach),
            "endpoint": lambda s: secrets.near(text, s, reach) and ids.near(text, s, reach),
        }
        strong += [s for s in weak if complete[s[0]](s)]
    return sorted(strong, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """Credential spans of every document: ``<id>, spans array<kind, start, end>``.

    Positions count code points, ends are exclusive. ``reach`` is the scope in
    characters within which weak parts must find complementary ones. Null and
    empty texts have no spans; repeated rows are scanned one by one, other
    columns are not read, and an empty table gives an empty result.
    """
    fields = StructType([StructField("spans", ArrayType(SPAN))])

    def scan(text: str) -> tuple:
        return ([dict(zip(("kind", "start", "end"), span)) for span in link_parts(text, reach)],)

    return scan_texts(docs, id_col, text_col, scan, fields)
