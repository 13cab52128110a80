"""Recovering speaker roles in transcripts with a hidden Markov model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")

#: Names under which speakers appear, as a role given with a turn or as ``Name:`` before its text.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "prompter", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "agent", "gpt", "model", "answer", "a"),
}
#: Names that hardly begin a text unless they label its speaker; the others are common headings too.
LABELS = ("user", "human", "prompter", "assistant", "bot", "gpt")


def _marker(names: Iterable[str]) -> str:
    """Pattern of one of ``names`` as a speaker marker."""
    longest_first = "|".join(sorted(names, key=len, reverse=True))
    return rf"(?:#+\s*|<\|?|\[|\*\*)?({longest_first})(?:\|?>|\]|\*\*)?\s*:\s*"


_ANY, _LABEL = _marker(name for names in SPEAKERS.values() for name in names), _marker((*LABELS, "system"))
#: White space with a line break, before which a speaker's text ends.
_BREAK = r"(?<=\S)(?=[^\S\n]*+\n)\s++"
MARKER = rf"(?i)^\s*{_ANY}"

#: Kinds of text shape that the model tells apart.
N_SHAPES = 64
#: Turns of a conversation decoded together in one task.
BLOCK_TURNS, CONTEXT_TURNS = 1_000, 50
#: How often a speaker marker may be wrong.
MARKER_ERROR = 0.02


class RoleModel(NamedTuple):
    """Log probabilities of first roles, of role changes and of text shapes by role."""

    first: np.ndarray
    change: np.ndarray
    shape: np.ndarray


def role_of(name: Column) -> Column:
    """Number of the role that a speaker name stands for, else null."""
    name, found = F.lower(F.trim(name)), F.lit(None).cast("int")
    for number, role in enumerate(ROLES):
        found = F.when(name.isin(*SPEAKERS[role]), number).otherwise(found)
    return found


def role_name(number: Column) -> Column:
    """Name of a role by its number."""
    return F.get(F.array(*[F.lit(name) for name in ROLES]), number)


def _observed(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns with their block and the ``parts`` of their text, each with its marker and shape.

    A part begins at each line with a speaker marker. Where the role column
    names the speaker, only a text that begins with a speaker's label is taken
    for a transcript; others may quote one. Turns without a number go to blocks
    below zero.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    speaker = F.lower(F.trim(F.col(role_col)))
    tie = F.xxhash64(text, F.coalesce(F.col(role_col), F.lit("")))
    split = turns.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).cast("long").alias("turn"),
        F.col(role_col).alias("given"),
        speaker.alias("speaker"),
        F.when(role_of(speaker).isNull(), F.split(text, rf"(?i){_BREAK}(?={_ANY})"))
        .when(text.rlike(rf"(?i)^\s*{_LABEL}"), F.split(text, rf"(?i){_BREAK}(?={_LABEL})"))
        .otherwise(F.array(text)).alias("texts"),
        F.coalesce(F.floor(F.col(turn_col) / BLOCK_TURNS), -1 - F.pmod(tie, F.lit(1000))).cast("long").alias("block"),
        tie.alias("tie"),
    )
    speaker, several = F.col("speaker"), F.size("texts") > 1
    stated = F.when(~several & (speaker != ""), F.coalesce(role_name(role_of(speaker)), speaker))

    def labelled(part: Column) -> Column:
        written = F.lower(F.regexp_extract(part, MARKER, 1))
        is_label = several | role_of(speaker).isNull() | written.isin(*LABELS) | (written == speaker)
        marker = F.coalesce(F.when(several, role_of(written)), role_of(speaker), role_of(written), F.lit(-1))
        body = F.when(is_label, F.regexp_replace(part, MARKER, "")).otherwise(part)
        return F.struct(marker.alias("marker"), body.alias("body"))

    def shaped(part: Column) -> Column:
        body = part["body"]
        length = F.least(F.floor(F.log2(F.length(body) + F.lit(1))), F.lit(15)).cast("int")
        asks, long = body.rlike(r"\?\s*$").cast("int"), F.contains(body, F.lit("\n")).cast("int")
        shape = (length * 4 + asks * 2 + long).alias("shape")
        return F.struct(part["marker"].alias("marker"), shape, body.alias("body"))

    parts = F.transform(F.transform("texts", labelled), shaped)
    return split.select("conv", "turn", "given", stated.alias("stated"), parts.alias("parts"), "block", "tie")


def fit_roles(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> RoleModel:
    """Estimate the model by counting over all turns whose speaker is marked.

    The driver receives counts per role, pair of roles and text shape only. A
    table without marked turns gives a model in which everything is equally likely.
    """
    observed = _observed(turns, conv_col, turn_col, role_col, text_col)
    signs = F.transform("parts", lambda part: F.struct(part["marker"].alias("marker"), part["shape"].alias("shape")))
    marked = observed.select("conv", "block", "turn", "tie", F.filter(signs, lambda part: part["marker"] >= 0).alias("parts"))
    order = Window.partitionBy("conv", "block").orderBy("turn", "tie")
    before = F.coalesce(F.lag(F.element_at("parts", -1)["marker"]).over(order), F.when(F.col("block") == 0, -1))
    steps = marked.where(F.size("parts") > 0).select(
        "parts", F.when(F.col("turn").isNotNull(), before).alias("first"), F.posexplode("parts").alias("at", "part")
    )
    earlier = F.when(F.col("at") > 0, F.get("parts", F.col("at") - 1)["marker"]).otherwise(F.col("first"))
    steps = steps.select("part.marker", "part.shape", earlier.alias("before")).fillna(-2, ["before"])
    shape, change = np.ones((len(ROLES), N_SHAPES)), np.ones((len(ROLES) + 1, len(ROLES)))
    for role, kind, last, n in steps.groupBy("marker", "shape", "before").count().toLocalIterator():
        shape[role, kind] += n
        if last >= -1:
            change[last, role] += n
    shape, change = np.log(shape / shape.sum(1, keepdims=True)), np.log(change / change.sum(1, keepdims=True))
    return RoleModel(change[-1], change[:-1], shape)


def _evidence(model: RoleModel, marker: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """Log likelihood of each turn under each role."""
    scores = model.shape[:, shape].T.copy()
    told = np.full((len(marker), len(ROLES)), np.log(MARKER_ERROR / (len(ROLES) - 1)))
    known = marker >= 0
    told[known, marker[known]] = np.log(1 - MARKER_ERROR)
    scores[known] += told[known]
    return scores


def viterbi(model: RoleModel, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The most likely role of each turn, given scores by role for the place before them."""
    best, back = first + scores[0], np.zeros(scores.shape, np.int8)
    for i, score in enumerate(scores[1:], 1):
        paths = best[:, None] + model.change
        back[i] = paths.argmax(0)
        best = paths.max(0) + score
    path = np.zeros(len(scores), np.int64)
    path[-1] = best.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of sorted batches, cut where conversation or block changes."""
    waiting, key = [], None
    for batch in batches:
        start = 0
        for i, now in enumerate(zip(batch.column("conv").to_pylist(), batch.column("block").to_pylist())):
            if now != key:
                waiting.append(batch.slice(start, i - start))
                if key:
                    yield pa.Table.from_batches(waiting)
                waiting, key, start = [], now, i
        waiting.append(batch.slice(start))
    if key:
        yield pa.Table.from_batches(waiting)


def _joined(batch: pa.RecordBatch, parts: pa.Array, roles: np.ndarray, kept: list[str]) -> pa.RecordBatch:
    """The turns of a batch that belong to its block, neighbouring parts of one text and role joined."""
    owner = pc.list_parent_indices(batch.column("parts")).to_numpy()
    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (roles[1:] != roles[:-1])])
    runs = pa.ListArray.from_arrays(pa.array(np.r_[first, len(roles)], pa.int32()), pc.struct_field(parts, "body"))
    rows = batch.take(pa.array(owner[first]))
    place = np.arange(len(first)) - np.searchsorted(owner[first], owner[first])
    columns = [*(rows.column(name) for name in kept), pc.binary_join(runs, "\n")]
    columns += [pa.array(roles[first], pa.int32()), pa.array(place, pa.int32())]
    found = pa.RecordBatch.from_arrays(columns, [*kept, "body", "number", "part"])
    return found.filter(pc.equal(rows.column("shift"), 0))


def recover_roles(
    turns: DataFrame,
    model: RoleModel,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Role and canonical form of every turn: ``<conv>, <turn>, given_role, role, rendered, part``.

    The most likely sequence of roles of a conversation is found from speaker
    markers (the role column, or ``Name:`` before the text; both may be missing), text shapes and usual role changes. ``rendered`` is the turn
    between ``<|role|>`` and ``<|end|>``, without its written marker. Where the
    role column names the speaker, that stays the role, whatever the model would say, also
    if it is one that the model doesn't know, such as ``tool``; a first word such as ``Context:`` or ``A:``
    is a heading and stays.

    A text that is itself a transcript is cut before each line with a speaker
    marker; lines without one continue the speaker before. Neighbouring pieces
    of one speaker are joined, and ``part`` numbers the turns of a text from 0.

    Conversations are decoded in blocks of ``BLOCK_TURNS`` turn numbers, so one
    endless conversation spreads over many tasks. A block also sees
    ``CONTEXT_TURNS`` turns on either side; the best path no longer depends on
    what lies farther away.

    Turns with a null number have no neighbours and are judged alone; equal
    numbers are ordered by content. Null texts are empty, null conversation
    ids form one conversation, other columns are not read, and an empty table
    gives an empty result.
    """
    observed = _observed(turns, conv_col, turn_col, role_col, text_col)
    near = F.pmod("turn", F.lit(BLOCK_TURNS))
    shifts = F.array(
        F.lit(0),
        F.when((near < CONTEXT_TURNS) & (F.col("block") > 0), -1),
        F.when(near >= BLOCK_TURNS - CONTEXT_TURNS, 1),
    )
    spread = observed.select("*", F.explode(F.array_compact(shifts)).alias("shift"))
    spread = spread.withColumn("block", F.col("block") + F.col("shift"))
    ordered = spread.repartition("conv", "block").sortWithinPartitions("conv", "block", "turn", "tie")
    kept = ["conv", "turn", "given", "stated"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            pieces = [batch for batch in rows.to_batches() if batch.num_rows]
            parts = [pc.list_flatten(batch.column("parts")) for batch in pieces]
            marker, shape = (
                np.concatenate([pc.struct_field(part, name).to_numpy(zero_copy_only=False) for part in parts])
                for name in ("marker", "shape")
            )
            scores = _evidence(model, marker, shape)
            if rows["turn"][0].as_py() is None:
                path = scores.argmax(1)
            else:
                path = viterbi(model, scores, model.first if rows["block"][0].as_py() == 0 else np.zeros(len(ROLES)))
            for batch, part, roles in zip(pieces, parts, np.split(path, np.cumsum([len(part) for part in parts])[:-1])):
                yield _joined(batch, part, roles, kept)

    schema = spread.select(*kept, F.lit("").alias("body"), F.lit(0).alias("number"), F.lit(0).alias("part")).schema
    role = F.coalesce("stated", role_name(F.col("number")))
    return ordered.mapInArrow(decode, schema).select(
        F.col("conv").alias(conv_col), F.col("turn").alias(turn_col), F.col("given").alias("given_role"), role.alias("role"),
        F.concat(F.lit("<|"), role, F.lit("|>\n"), "body", F.lit("\n<|end|>")).alias("rendered"),
        "part",
    )
