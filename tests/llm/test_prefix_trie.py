"""The conversation trie against a plain dictionary of beginnings, on turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from millrace.llm.prefix_trie import conversation_trie, gather_turns
from tests.llm.brute import words


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].add(node)
    out = []
    for node, own in members.items():
        children = [x for x in below[node] if len(x) == len(node) + 1]
        ends = ",".join(str(conv) for conv in sorted(own) if len(conversations[conv]) == len(node))
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children),
            sum(len(below[x]) == 1 for x in below[node]),
            sum((len(members[x]) - 1) * len(words(x[-1][1])) for x in below[node] if x),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("range_rows", [100_000, 9, 1])
def test_trie_matches_plain_dictionary(spark, range_rows):
    draw, rows = random.Random(4), []
    says = [("user", "hello there"), ("assistant", "hi"), ("user", None), (None, "a b c"), ("user", "")]
    for conv in range(60):
        for turn in range(draw.choice([1, 2, 3, 3, 8])):
            role, text = says[0] if conv % 3 == 0 else draw.choice(says[: 2 + turn])
            rows.append((conv, turn or None, role, text, "clash"))
    rows += [(70, 5, "user", "twice", ""), (70, 5, "user", "twice", ""), (None, 1, "user", "nobody's", "")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, Words string")
    conversations = gather_turns(turns).union(spark.sql("SELECT 99L, CAST(array() AS array<struct<key:binary,words:bigint>>)"))

    expected = defaultdict(list)
    for conv, turn, role, text, _ in rows[:-1]:
        expected[conv].append((turn or 0, role or "", text or ""))
    expected = {conv: [t[1:] for t in sorted(turns)] for conv, turns in expected.items()} | {99: []}
    found = conversation_trie(conversations, range_rows)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(expected)


def test_trie_without_conversations_or_turns(spark):
    turns = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert conversation_trie(gather_turns(turns)).count() == 0
    only = spark.sql("SELECT 7L AS conv_id, CAST(array() AS array<struct<key:binary,words:bigint>>) AS turns")
    assert tuple(conversation_trie(only).first())[:7] == (7, 0, None, 1, 0, 1, 0)
