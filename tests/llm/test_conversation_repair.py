"""Conversation repair against trying out all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import numpy as np

from shopseg.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string, kind int"


def plain_report(rows):
    """One conversation by a search over roles so far, in order of cost and then of edits."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    seen, faults, marked = set(), [0, 0, 0], []
    for _, role, text in rows:
        bare = (text or "").strip(" \t\n\x0b\f\r")
        fault = 1 if not bare else 2 if (role, text) in seen else 3 if bare[-1] not in ".!?" else 0
        seen.add((role, text))
        if fault:
            faults[fault - 1] += 1
        marked.append((role, text, fault))
    initials = [(role or "-")[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    queue, met = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, out = heapq.heappop(queue)
        end = roles[-1:] + str(at)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if end in met:
            continue
        met.add(end)
        fits = lambda r: re.fullmatch("s?(ua)*u?", roles[-2:].lstrip("a") + r) is not None if roles else r in "su"
        for role in ("user", "assistant"):
            if fits(role[0]):
                heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role[0], (*out, f"{role}:")))
        if at < len(rows):
            role, text, fault = marked[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, out))
            if fault not in (1, 2):
                more = 3 * (fault == 3)
                if role and role[0] in "sua" and fits(role[0]):
                    heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + role[0], (*out, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    if fits(new[0]):
                        heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, roles + new[0], (*out, f"{new}:{text}")))
    return gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def conversations(rng, n):
    out = {None: [(0, "user", "Hi."), (1, "assistant", "Hello.")], -4: [(None, None, None), (None, "user", "?")]}
    for k in range(n):
        rows = []
        for turn in range(rng.randrange(1, 14)):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ["assistant", "user"][turn % 2]
            role = "system" if rng.random() < 0.1 else role if rng.random() < 0.97 else rng.choice([None, "", "tool"])
            text = rng.choice(["Yes.", "No?", "cut off", " \n", "", None, "é…", "Go on! \t"]) if rng.random() < 0.6 else f"Turn {turn}."
            rows.append((None if rng.random() < 0.05 else turn * rng.choice([1, 1, 2]), role, text))
        out[k] = rows + rng.choice([[], rows[-1:]])
    return out


def test_report_equals_a_search(spark):
    given = conversations(random.Random(9), 150)
    batch_rows = [(c, *row) for c, rows in given.items() for row in rows]
    frame = spark.createDataFrame([(*row, 1) for row in batch_rows], TURNS)
    ids = spark.createDataFrame([(c,) for c in [*given, 999, 999]], "conv_id long")
    got = {row[0]: tuple(row)[1:] for row in repair.repair_report(frame, ids).collect()}
    want = {c: plain_report(rows) for c, rows in given.items()} | {999: plain_report([])}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key] == want[key], (key, given.get(key))


def test_blocks_give_the_same_edits():
    rng = np.random.default_rng(2)
    for _ in range(60):
        kinds = rng.choice([0, 1, 1, 2, 2, 3, 5, 6, 9, 10], rng.integers(1, 60)).astype(np.uint8)
        whole = repair.long_edits(kinds)
        parts = repair.long_edits(kinds, block=4)
        assert whole[0] == parts[0] and b"".join(whole[1]) == b"".join(parts[1])


def test_repaired_turns_are_in_order(spark):
    rows = [(1, 0, "assistant", "Yes."), (1, 1, "user", "Why?"), (2, 5, "system", "Be kind."), (3, 0, "user", "Who?"), (3, 1, "assistant", "x" * 100_000 + ".")]
    got = repair.repaired_turns(spark.createDataFrame([(*r, 0) for r in rows], TURNS)).orderBy("conv_id", "place").collect()
    assert [tuple(r)[:4] for r in got if r["conv_id"] < 3] == [(1, 0, "I", "user"), (1, 1, "K", "assistant"), (1, 2, "K", "user"), (1, 3, "I", "assistant")]
    assert [(r["edit"], len(r["text"])) for r in got if r["conv_id"] == 3] == [("K", 4), ("K", 100_001)]
    assert repair.repaired_turns(spark.createDataFrame([], TURNS)).count() == 0
