"""Repairs are the cheapest and, among these, the first in ASCII order."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from lexicell.llm import conversation_repair
from lexicell.llm.conversation_repair import Repair, repair_messages, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def plain_repair(rows):
    """``(cost, audit, messages)`` by trying every edit; rows are (role, text, delete, cut off)."""

    @cache
    def best(i, state, inserted):
        options = [(0, "", ())] if i == len(rows) and state in "^a" else []
        emit = {"u": ("a", "assistant")}.get(state, ("u", "user"))
        if inserted < 2:
            cost, audit, rest = best(i, emit[0], inserted + 1)
            options.append((cost + 3, "I" + audit, ((emit[1], ""), *rest)))
        if i < len(rows):
            role, text, delete, cut_off = rows[i]
            cost, audit, rest = best(i + 1, state, 0)
            options.append((cost + 4, "D" + audit, rest))
            if not delete:
                cost, audit, rest = best(i + 1, emit[0], 0)
                options.append((cost + 3 + 3 * cut_off, "R" + audit, ((emit[1], text), *rest)))
                if role[0] == emit[0]:
                    options.append((cost + 3 * cut_off, "K" + audit, ((role, text), *rest)))
                if role[0] == "s" and state == "^":
                    cost, audit, rest = best(i + 1, "s", 0)
                    options.append((cost + 3 * cut_off, "K" + audit, ((role, text), *rest)))
        return min(options, default=(10**9, "", ()))

    return best(0, "^", 0)


def run(rows):
    repair, edits = Repair(), []
    for row in rows:
        edits += [(e.letter, e.message) for e in repair.add(*row)]
    cost, rest = repair.finish()
    edits += [(e.letter, e.message) for e in rest]
    return cost, "".join(letter for letter, _ in edits), tuple(m for _, m in edits if m)


@pytest.mark.parametrize("hash_size, settle_every", [(conversation_repair.HASH_SIZE, 256), (7, 3), (1, 1)])
def test_equals_trying_every_edit(monkeypatch, hash_size, settle_every):
    """Made-up role orders; tiny hashes collide all the time and must not matter."""
    monkeypatch.setattr(conversation_repair, "HASH_SIZE", hash_size)
    monkeypatch.setattr(conversation_repair, "SETTLE_EVERY", settle_every)
    rng = random.Random(hash_size)
    for size in [0, 1, 2, 3, 4, 5, 6, 8, 13, 30] * 25:
        roles = rng.choice([["user"], ["user", "assistant"], ["system", "user", "assistant", "tool", " "]])
        rows = [(rng.choice(roles), str(i), rng.random() < 0.15, rng.random() < 0.2) for i in range(size)]
        assert run(rows) == plain_repair(rows)


def test_long_conversation_streams():
    rows = [("user", "x", False, False)] * 20_001
    cost, audit, messages = run(rows)
    assert len(messages) % 2 == 0 and cost == 3 * 10_001 and audit.count("R") + audit.count("I") == 10_001
    repair = Repair()
    settled = sum(1 for i in range(5000) for _ in repair.add("ua"[i % 2] + "x", "t", False, False))
    assert settled > 4000


def test_report_and_repaired_messages(spark):
    """Made-up chats with one fault of each kind."""
    rows = [
        (1, 0, "system", "Be brief.", "x"),
        (1, 1, "user", "Hi!", "x"),
        (1, 2, "user", "Hi!", "x"),
        (1, 3, "assistant", "Hello, how", "x"),
        (1, 6, "user", " \t", "x"),
        (2, None, None, "Yes.", "x"),
        (2, None, "assistant", None, "x"),
        (None, 4, "user", "Who?", "x"),
        (None, 5, "assistant", "Me.\n", "x"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(df, ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    first = "system:Be brief.\nuser:Hi!\nassistant:Hello, how"
    assert got == {
        1: (2, 1, 1, 1, 1, 11, "KKDKD", sha(first)),
        2: (0, 1, 0, 0, 1, 8, "DD", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Who?\nassistant:Me.\n")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    kept = sorted((r.position, r.edit, r.role, r.text) for r in repair_messages(df).where("conv_id = 1").collect())
    assert [f"{role}:{text}" for _, _, role, text in kept] == first.split("\n")
    assert repair_report(df.limit(0)).count() == 0
