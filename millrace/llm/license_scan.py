"""Fuzzy search for short license notices."""

from __future__ import annotations

from typing import NamedTuple

import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from millrace.llm.rows import fold_words, scan_texts


class Notice(NamedTuple):
    """A phrase that names a license, and how many character edits it tolerates.

    None of them may touch ``name``, which tells the license from its relatives, and
    nothing in ``unless`` may follow, which would make it one of them.
    """

    label: str
    phrase: str
    edits: int
    name: str = ""
    unless: tuple[str, ...] = ()


#: Beginnings of what may follow "attribution" in the names of other licenses.
NOT_PLAIN = ("noncom", "non ", "nc ", "noderiv", "no deriv", "nd ", "share", "sa ")
#: Exact phrases first, then the same and longer notices that are found despite typing errors.
NOTICES = (
    Notice("mit", "under the mit license", 0),
    Notice("apache-2", "apache license version 2", 0),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("mit", "under the mit license", 2, " mit "),
    Notice("apache-2", "apache license version 2", 2, "2 "),
    Notice("cc-by-nc", "cc by nc", 1, "nc "),
    Notice("mit", "released under the mit license", 2, " mit "),
    Notice("apache-2", "licensed under the apache license version 2 0", 2, " 2 "),
    Notice("gpl", "licensed under the gnu general public license", 3, " gnu "),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("mpl", "subject to the terms of the mozilla public license", 3, "moz"),
    Notice("cc-by", "licensed under a creative commons attribution", 3, unless=NOT_PLAIN),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial", 3, "commercial"),
    Notice("all-rights-reserved", "all rights reserved", 1),
)


class NoticeSearch:
    """Seeds and verifiers of a list of notices.

    A notice with ``k`` tolerated edits is split into ``k + 1`` pieces: ``k``
    edits cannot touch all of them, so one piece stands in the text exactly.
    Each exact piece is a candidate, which a bounded-error pattern verifies.
    """

    def __init__(self, notices: tuple[Notice, ...]):
        self.searches = []
        for notice in notices:
            phrase = f" {notice.phrase} ".encode()
            cuts = [len(phrase) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
            seeds = [(phrase[a:b], a) for a, b in zip(cuts, cuts[1:])]
            pattern = regex.compile(
                rb"(?b)(?<= )(?:" + regex.escape(notice.phrase.encode(), special_only=True, literal_spaces=True)
                + b"){e<=%d}(?= )" % notice.edits
            )
            self.searches.append((notice, len(phrase), seeds, pattern))

    def find(self, words: bytes) -> list[tuple[str, int, int, int, int]]:
        """``(notice number, label number start byte, end byte, edits)`` of each place, without repeats."""
        found = {}
        for n, (notice, length, seeds, pattern) in enumerate(self.searches):
            follow = tuple(word.encode() for word in notice.unless)
            done = None
            for seed, offset in seeds:
                at = words.find(seed)
                while at >= 0:
                    begin = at - offset - notice.edits
                    if begin != done:
                        done = begin
                        window = (max(0, begin), min(len(words), begin + length + 2 * notice.edits))
                        match = pattern.search(words, *window)
                        if match and notice.name.encode() in b" %b " % match[0] and not words.startswith(follow, match.end() + 1):
                            found[n, match.start()] = (match.end(), sum(match.fuzzy_counts))
                    at = words.find(seed, at + 1)
        return [(n, start, end, edits) for (n, start), (end, edits) in sorted(found.items())]


PLACE = StructType(
    [
        StructField("notice", LongType()),
        StructField("label", StringType()),
        StructField("first_word", LongType()),
        StructField("last_word", LongType()),
        StructField("edits", LongType()),
        StructField("length", LongType()),
    ]
)


def scan_licenses(
    docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """License notices in every document: ``<id>, n_words, places``.

    ``places`` lists each hit with the number of its notice, its label, the
    first and last word it covers (from 0), its character edits and the
    notice's length. Null and empty texts have no words and no places; repeated
    rows are searched one by one, other columns are not read, and an empty
    table gives an empty result.
    """
    search = None

    def scan(text: str) -> tuple:
        nonlocal search
        search = search or NoticeSearch(notices)
        words = fold_words(text)
        places, at, word = [], 0, -1
        for n, start, end, edits in sorted(search.find(words), key=lambda hit: hit[1]):
            word, at = word + words.count(b" ", at, start), start
            last = word + words.count(b" ", start, end)
            label, phrase = notices[n][:2]
            places.append(
                dict(notice=n, label=label, first_word=word, last_word=last, edits=edits, length=len(phrase))
            )
        return words.count(b" ") - 1, places

    fields = StructType([StructField("n_words", LongType()), StructField("places", ArrayType(PLACE))])
    return scan_texts(docs, id_col, text_col, scan, fields)
