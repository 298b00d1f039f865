"""Conversation repair against an exhaustive search. All messages are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from searchlens.llm import conversations
from searchlens.llm.conversations import ByteStack, repair_conversations, report_repairs

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int"
SOUND = re.compile(r"(s?(ua)+)?")


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")
        found.append("blank" if not end else "duplicate" if (role, text) in seen
                     else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, edits, repaired lines) by trying all edits of up to three messages."""
    found, marks, best = [], faults(rows), None
    for (_, role, text), fault in zip(rows, marks):
        cut = 5 * (fault == "truncated")
        found.append([(2, "D", "", [])] + ([] if fault in ("blank", "duplicate") else [
            (cut, "K", role[:1] or "?", [f"{role}:{text}"]), (1 + cut, "R", "u", [f"user:{text}"]),
            (1 + cut, "R", "a", [f"assistant:{text}"])]))
    names = {"u": "user:", "a": "assistant:"}
    added = [(5 * len(x), "I" * len(x), x, [names[c] for c in x]) for x in ("", "u", "a", "ua", "au")]
    steps = [added] + [s for one in found for s in (one, added)]
    for chosen in itertools.product(*steps):
        if SOUND.fullmatch("".join(c[2] for c in chosen)):
            tried = (sum(c[0] for c in chosen), "".join(c[1] for c in chosen), [x for c in chosen for x in c[3]])
            best = min(best or tried, tried)
    return best


@pytest.fixture(scope="module")
def talks():
    """Conversations of up to three messages, by id, in order."""
    rng, found = random.Random(3), {None: [(None, "user", "Hi."), (1, "assistant", "Yes.")]}
    for conv_id in range(70):
        turns = sorted(rng.sample(range(9), rng.randint(1, 3)))
        found[conv_id] = [(t, rng.choice(["user", "assistant", "system", "tool", ""]),
                           rng.choice(["Hello.", "Why?", "and then", "", " \n", "Très bien !  "])) for t in turns]
    return found


def test_reports_match_an_exhaustive_search(spark, talks):
    rows = [(i, *row, 1) for i, talk in talks.items() for row in talk]
    random.Random(1).shuffle(rows)
    reports = {r.conv_id: r for r in report_repairs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert reports.keys() == talks.keys()
    for conv_id, talk in talks.items():
        cost, audit, lines = cheapest(talk)
        turns, marks = [t for t, *_ in talk if t is not None], faults(talk)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(talk, talk[1:])]
        assert tuple(reports[conv_id])[1:] == (
            max(turns) - min(turns) + 1 - len(set(turns)), *[marks.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest()), (conv_id, talk)


def test_messages_hold_nulls_repetitions_and_giant_texts(spark):
    long = "word " * 200_000 + "end."
    rows = [(1, None, None, None, 0), (1, 1, "user", long, 0), (1, 1, "user", long, 0), (1, 2, "assistant", "Yes.", 0),
            (2, 5, "user", None, 0), (None, None, "user", "A lone question?", 0)]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "place").collect()
    assert [tuple(r)[:4] + (len(r.text),) for r in found] == [(1, 1, "K", "user", len(long)), (1, 2, "K", "assistant", 4)]
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert report_repairs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversations_cross_batches(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Message {i}.", 0) for i in range(5_001)]
    report = report_repairs(spark.createDataFrame(rows, SCHEMA)).first()
    assert (report.cost, report.audit) == (2, "K" * 5_000 + "D")
    assert repair_conversations(spark.createDataFrame(rows, SCHEMA)).count() == 5_000


def test_byte_stack_returns_what_it_spilled():
    stack, rng, held = ByteStack(block=4), random.Random(2), []
    for _ in range(2_000):
        if held and rng.random() < 0.45:
            assert stack.pop() == held.pop()
        else:
            held.append(rng.randrange(256))
            stack.push(held[-1])
    assert [stack.pop() for _ in held] == held[::-1]


def test_edits_of_equal_cost_go_by_letter():
    _, step = conversations.best_edits("u", None, conversations.AT_END)
    assert conversations.EDITS[step & 3] == "D"  # deleting a lone question is cheaper than answering it
