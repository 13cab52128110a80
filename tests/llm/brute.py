"""Plain Python versions of the corpus operators, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import xxhash

SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def secrets(text: str | None) -> tuple:
    text, found = text or "", []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, f"assign:{m.start()}:{m.end()}")
              for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}")
              for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    kinds = Counter(kind for _, kind, _ in found)
    return kinds[0], kinds[1], kinds[2], sha(",".join(s for _, _, s in sorted(found)))


def licenses(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    hits = [(i, label) for phrase, label in phrases.items() for i in range(len(tokens))
            if tokens[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return len(tokens), len(hits), min(starts, default=None), max(starts, default=None), labels


def line_dedup(docs: list[tuple[int, str | None]]) -> list[tuple]:
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc)
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return sorted(out)


def quality(text: str | None) -> tuple:
    text, tokens = text or "", words(text)
    windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if words(line)]
    n = len(tokens)
    return (
        n, sum(map(len, tokens)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
        n < 20 or 100 * len(covered) > 30 * n,
    )


def simhash(text: str | None, width: int = 3) -> int:
    tokens = words((text or "").translate(LOWER))
    n = max(1, len(tokens) - width + 1)
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i : i + width]), 42) for i in range(n)] if tokens else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_groups(docs: list[tuple[int, str | None]], max_bits: int = 3) -> list[tuple]:
    prints = {doc: simhash(text) for doc, text in docs}
    group = {doc: doc for doc in prints}

    def root(doc: int) -> int:
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= max_bits:
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return sorted((doc, f"{value:016x}", root(doc)) for doc, value in prints.items())


def passage_dedup(docs: list[tuple[int, str | None]], length: int = 50) -> list[tuple]:
    first = {}
    for doc, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            passage = data[i : i + length]
            first[passage] = min(doc, first.get(passage, doc))
    out = []
    for doc, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < doc:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        out.append((doc, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)
