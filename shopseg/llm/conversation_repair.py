"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A conversation is in order when its roles are none at all, or an optional system
turn and then pairs of a user and an assistant turn. The cheapest edits that bring
it there are the shortest path through a graph: a node is a place between two
turns and what the repaired text ends with there; an arc keeps, deletes or reroles
the next turn, or inserts one. After the costs are known, only optimal arcs stay.
Their nodes are ranked by the least 1, 2, 4, 8 … letters of the edits that lead on
from them, each step joining the ranks and pointers of the one before. The
pointers then spell the least of the cheapest edits, once for each distinct rank.

Spark brings the turns of a conversation together in order. Tasks read them as a
stream: a turn costs one byte until its conversation is complete, and texts wait in a file
once they outgrow `WAITING_BYTES`. Long conversations are repaired in blocks of turns.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import limit_batches

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
WAITING_BYTES = 8 << 20
#: So many turns are repaired at a time, of one or of many conversations.
BLOCK = 16_384

#: What the repaired text ends with: nothing, system, user, assistant.
STATES = 4
_FAR = 1 << 40
#: Where a turn of each role leads from each state; -1 where it may not stand.
_NEXT = {"s": [1, -1, -1, -1], "u": [2, 2, -1, 2], "a": [-1, -1, 3, -1], "": [-1, -1, -1, -1]}
_ROLES = ["s", "u", "a", ""]
#: The turn that may be inserted, or that another one may become, in each state.
_WANTED = ["user", "user", "assistant", "user"]
_TO = np.array([2, 2, 3, 2])
#: Letters in the order in which equally cheap edits are preferred; the last one ends the edits.
_LETTERS = np.frombuffer(b"DIKR", np.uint8)
_SPACE = " \t\n\x0b\f\r"


def _step_costs() -> tuple[np.ndarray, np.ndarray]:
    """For each kind of turn, state and letter: the cost, and the state it leads to."""
    cost, to = np.full((16, STATES, 4), _FAR, np.int64), np.tile(np.arange(STATES)[:, None], (16, 1, 4))
    for kind in range(16):
        role, bad, cut = _NEXT[_ROLES[kind & 3]], kind & 4, kind & 8
        for state in range(STATES):
            cost[kind, state, 0] = DELETE
            cost[kind, state, 1], to[kind, state, 1] = INSERT, _TO[state]
            if not bad:
                if role[state] >= 0:
                    cost[kind, state, 2], to[kind, state, 2] = KEEP + (TRUNCATED if cut else 0), role[state]
                cost[kind, state, 3], to[kind, state, 3] = REROLE + (TRUNCATED if cut else 0), _TO[state]
    return cost, to


_COST, _LEADS = _step_costs()
#: Least cost of insertions that lead from one state to another.
_INSERTED = np.array([[0, _FAR, INSERT, 2 * INSERT], [_FAR, 0, INSERT, 2 * INSERT], [_FAR, _FAR, 0, INSERT], [_FAR, _FAR, INSERT, 0]])
#: Cost of ending in each state, insertions included.
END = np.minimum(_INSERTED[:, 3], np.array([0, _FAR, _FAR, 0]))


def _transfers() -> np.ndarray:
    """For each kind of turn, the least cost from each state before it to each state after it."""
    out = np.full((16, STATES, STATES), _FAR, np.int64)
    for kind in range(16):
        for state in range(STATES):
            for letter in (0, 2, 3):
                to = _LEADS[kind, state, letter]
                out[kind, state, to] = min(out[kind, state, to], _COST[kind, state, letter])
    return np.minimum((_INSERTED[None, :, :, None] + out[:, None, :, :]).min(2), _FAR)


_TRANSFER = _transfers()


def costs_to_go(kinds: np.ndarray, last: np.ndarray, end: np.ndarray = END) -> np.ndarray:
    """Least cost from each state before each turn to the end of its conversation.

    `last` marks the last turn of each conversation. `end` is the cost from each
    state after the very last turn. Steps are joined in doubling spans, all turns at once.
    """
    matrix = _TRANSFER[kinds]
    final = np.repeat(END[None, :], len(kinds), 0)
    final[-1] = end
    value = np.minimum((matrix + final[:, None, :]).min(2), _FAR)
    done, reach = last.copy(), 1
    while not done.all():
        open_ = np.flatnonzero(~done)
        ready = done[open_ + reach]
        now, later = open_[ready], open_[~ready]
        value[now] = np.minimum((matrix[now] + value[now + reach][:, None, :]).min(2), _FAR)
        matrix[later] = np.minimum((matrix[later][:, :, :, None] + matrix[later + reach][:, None, :, :]).min(2), _FAR)
        done[now] = True
        reach *= 2
    return value


def least_edits(kinds: np.ndarray, last: np.ndarray, state: int = 0, further: np.ndarray | None = None) -> tuple[np.ndarray, list[bytes], int]:
    """Cost and edits of each conversation: of the cheapest edits the least, letter by letter.

    The first conversation starts in `state`. If the last one goes on after these
    turns, `further` is what that costs from each state; the third result is the state it
    goes on from.
    """
    n, ends = len(kinds), np.flatnonzero(last)
    value = costs_to_go(kinds, last, END if further is None else further)

    # Nodes: each state before each turn, then each state after each conversation, then one stop for all.
    closed = (n + np.arange(len(ends))[:, None]) * STATES + np.arange(STATES)
    stop = (n + len(ends)) * STATES
    after = np.arange(1, n + 1)[:, None] * STATES + np.arange(STATES)
    after[ends] = closed
    target = np.take_along_axis(np.repeat(after[:, None, :], STATES, 1), _LEADS[kinds], 2)
    target[:, :, 1] = np.arange(n)[:, None] * STATES + _TO
    final = np.repeat(END[None, :], len(ends), 0)
    final[-1] = END if further is None else further
    to_go = np.append(np.concatenate([value, final]), 0)

    # Of a node's optimal arcs the least letter leads on; no two of them share one.
    best = (_COST[kinds] + to_go[target] == value[:, :, None]).argmax(2)
    letter, pointer = np.full(stop + 1, 4), np.full(stop + 1, stop)
    letter[: n * STATES] = best.ravel()
    pointer[: n * STATES] = np.take_along_axis(target, best[:, :, None], 2).ravel()
    open_ = closed if further is None else closed[:-1]
    letter[open_[:, END > 0]] = 1
    pointer[open_[:, END > 0]] = open_[:, _TO[END > 0]]

    # Ranks by the next 1, 2, 4 … letters. Edits that stop come first.
    rank, pointers = (letter + 1) % 5, [pointer]
    while (pointers[-1] != stop).any():
        jump = pointers[-1]
        _, rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)
        pointers.append(jump[jump])

    # Each rank is spelt once: a node's path is filled in by jumps of falling length.
    start = np.append(0, ends[:-1] + 1) * STATES
    start[0] += state
    _, chosen, same = np.unique(rank[start], return_index=True, return_inverse=True)
    chosen[same[-1]] = len(start) - 1
    path, owner, at = start[chosen], np.arange(len(chosen)), np.zeros(len(chosen), np.int64)
    for level in reversed(range(len(pointers))):
        jump = pointers[level][path]
        more = jump != stop
        path, owner, at = np.append(path, jump[more]), np.append(owner, owner[more]), np.append(at, at[more] + (1 << level))
    order = np.lexsort((at, owner))
    path, owner = path[order], owner[order]
    spelt = letter[path] < 4
    cuts = np.searchsorted(owner[spelt], np.arange(len(chosen) + 1))
    text = _LETTERS[letter[path[spelt]]].tobytes()
    words = [text[i:j] for i, j in zip(cuts[:-1], cuts[1:])]
    return to_go[start], [words[k] for k in same], int(path[owner == same[-1]][-1] % STATES)


def long_edits(kinds: np.ndarray, block: int = BLOCK) -> tuple[int, Iterator[bytes]]:
    """Cost and edits, block by block, of a single conversation of any length."""
    parts = [kinds[k : k + block] for k in range(0, len(kinds), block)]
    alone = lambda part: np.arange(len(part)) == len(part) - 1
    further = [END]
    for part in reversed(parts):
        further.append(costs_to_go(part, alone(part), further[-1])[0])
    further.reverse()

    def edits() -> Iterator[bytes]:
        state = 0
        for k, part in enumerate(parts):
            _, (word,), state = least_edits(part, alone(part), state, further[k + 1] if k + 1 < len(parts) else None)
            yield word

    return int(further[0][0]), edits()


@dataclass
class Conversation:
    """What is known of a conversation while its turns pass by; `kinds` has a byte for each."""

    id: int | None
    kinds: bytearray = field(default_factory=bytearray)
    faults: list[int] = field(default_factory=lambda: [0, 0, 0])
    illegal: int = 0
    first: int | None = None
    last: int | None = None
    turns: int = 0

    def add(self, turn: int | None, kind: int, fault: int) -> None:
        if self.kinds and (self.kinds[-1] & 3, kind & 3) not in _LEGAL:
            self.illegal += 1
        self.kinds.append(kind)
        if fault:
            self.faults[fault - 1] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.turns if self.turns else 0


_LEGAL = {(0, 1), (1, 2), (2, 1)}


def _with_edits(waiting: list[Conversation]) -> Iterator[tuple[Conversation, int, Iterator[bytes]]]:
    short = [c for c in waiting if len(c.kinds) <= BLOCK]
    if short:
        last = np.zeros(sum(len(c.kinds) for c in short), bool)
        last[np.cumsum([len(c.kinds) for c in short]) - 1] = True
        costs, words, _ = least_edits(np.frombuffer(b"".join(c.kinds for c in short), np.uint8), last)
        ready = zip(costs.tolist(), words)
    for c in waiting:
        if len(c.kinds) <= BLOCK:
            cost, word = next(ready)
            yield c, cost, iter([word])
        else:
            yield c, *long_edits(np.frombuffer(c.kinds, np.uint8))


def _applied(kinds: bytes, edits: Iterator[bytes], texts) -> Iterator[tuple[str, str, str]]:
    """Letter, role and text of each turn that is kept, reroled or inserted; `texts` gives the given turns in order."""
    state, at = 0, 0
    for letter in (chr(code) for word in edits for code in word):
        role, text = _WANTED[state], ""
        if letter != "I":
            given, text = pickle.load(texts)
            role = given if letter == "K" else role
            at += 1
        if letter != "D":
            state = _NEXT[_ROLES[kinds[at - 1] & 3]][state] if letter == "K" else _TO[state]
            yield letter, role, text


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, int, list[bytes], Iterator[tuple[str, str, str]]]]:
    """Each conversation of a sorted stream, with its cost, edits and repaired turns, to be used up in order."""
    waiting: list[Conversation] = []
    turns = 0
    texts = tempfile.SpooledTemporaryFile(WAITING_BYTES)

    def done():
        texts.seek(0)
        for c, cost, edits in _with_edits(waiting):
            edits = list(edits)
            yield c, cost, edits, _applied(c.kinds, iter(edits), texts)
        texts.seek(0)
        texts.truncate()

    for batch in batches:
        for id_, turn, kind, fault, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if not waiting or waiting[-1].id != id_:
                if turns >= BLOCK or texts.tell() >= WAITING_BYTES:
                    yield from done()
                    waiting, turns = [], 0
                waiting.append(Conversation(id_))
            waiting[-1].add(turn, kind, fault)
            turns += 1
            pickle.dump((role, text), texts)
    if waiting:
        yield from done()


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation, together and in order, with their kinds and first faults."""
    limit_batches(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long").alias("id"), F.col("turn").cast("long").alias("turn"), "role", "text").repartition("id")
    # This window needs no further shuffle.
    copy = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn"))
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    fault = F.when(trimmed == "", 1).when(F.col("copy") > 1, 2).when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), 3).otherwise(0)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    kind = role + F.when(F.col("fault").isin(1, 2), 4).when(F.col("fault") == 3, 8).otherwise(0)
    marked = rows.withColumn("copy", copy).withColumn("fault", fault).sortWithinPartitions("id", "turn", "role", "text", "copy")
    return marked.select("id", "turn", kind.alias("kind"), "fault", "role", "text")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation after repair: `conv_id`, `place` from 0, `edit`, `role` and `text`.

    `edit` is K for a turn that was kept, R for one that got another role, and I for an
    inserted one, whose text is empty. See `repair_report` for the rules.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
        for c, _, _, left in _repair(batches):
            for place, (letter, role, text) in enumerate(left):
                rows.append((c.id, place, letter, role, text))
                size += len(text)
                if size > WAITING_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return _in_order(turns).mapInArrow(write, "conv_id long, place long, edit string, role string, text string")


_REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of each conversation.

    `turns` has `conv_id`, `turn`, `role` and `text`. Turns are read by `turn`, nulls
    first, then by role and text. A turn is blank, or repeats the role and text of an
    earlier one, or is truncated if it doesn't end in a full stop or a question or
    exclamation mark; the first of these counts. Blank and repeated turns must go. Only
    the first letter of a role matters; a null role can't be kept, and a null text is blank.

    Returns `conv_id`, `gaps` (missing turn numbers), `blank`, `duplicate`, `truncated`,
    `illegal` (neighbours whose roles don't follow each other), `cost`, `audit` (the
    edits, of equally cheap ones the least) and `repaired_sha256` of all `role:text`,
    joined by line feeds. With `conversations`, each `conv_id` there has a row, also without any turn.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for c, cost, edits, left in _repair(batches):
            digest = hashlib.sha256()
            for place, (_, role, text) in enumerate(left):
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            rows.append((c.id, c.gaps, *c.faults, c.illegal, cost, b"".join(edits).decode(), digest.hexdigest()))
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.string() if k > 6 else pa.int64()) for k, x in enumerate(zip(*rows))], names=["conv_id", *_REPORT, "audit", "repaired_sha256"])
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string() if k > 6 else pa.int64()) for k, x in enumerate(zip(*rows))], names=["conv_id", *_REPORT, "audit", "repaired_sha256"])

    report = _in_order(turns).mapInArrow(write, f"conv_id long, {', '.join(f'{c} long' for c in _REPORT)}, audit string, repaired_sha256 string")
    if conversations is None:
        return report
    every = conversations.select(F.col("conv_id").cast("long").alias("every")).distinct()
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in _REPORT]
    return every.join(report, F.col("every").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("every").alias("conv_id"), *filled, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
