"""Runs are exactly those that a search over all periods and places finds."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from lexicell.llm.periodic_runs import collapse_runs, common_extension, find_runs, grammar, mirrored


def brute_force(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, 2 * q) and j > i:
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def invented_texts():
    """Made-up word sequences with planted repetitions of many periods, also nested ones."""
    rng = random.Random(3)
    texts = []
    for size in [0, 1, 11, 12, 13, 24, 60, 200, 400, 900]:
        for kinds in (1, 2, 3, 50):
            words = [f"w{rng.randrange(kinds)}" for _ in range(size)]
            for _ in range(size // 60):
                at, q = rng.randrange(size), rng.randrange(1, 40)
                for i in range(at + q, min(size, at + q * rng.randrange(2, 6) + rng.randrange(q))):
                    words[i] = words[i - q]
            texts.append(words)
    return texts


def test_equals_brute_force(spark):
    texts = invented_texts()
    rng = random.Random(4)
    rows = [(i, "".join(w + rng.choice([" ", "\n", " \x0b\t"]) for w in words), 7) for i, words in enumerate(texts)]
    rows += [(900, None, 7), (901, " \n ", 7), (902, "été " * 30, 7), (902, "été " * 30, 7), (903, "a b " * 5 + "a\xa0b", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, period int")
    got = sorted((r for r in collapse_runs(df).collect()), key=lambda r: r.doc_id)
    assert [r.doc_id for r in got] == [i for i, _, _ in rows]
    for row, (_, text, _) in zip(got, rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        lines = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_text == kept and row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        if runs:
            start, length, q = min(runs, key=lambda r: (-r[1], r[0], r[2]))
            assert (row.start, row.length, row.period, row.exponent_milli) == (start, length, q, length * 1000 // q)
        else:
            assert (row.start, row.length, row.period, row.exponent_milli) == (None,) * 4


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_extensions_equal_a_plain_comparison():
    rng = np.random.default_rng(1)
    for kinds in (1, 2, 5):
        words = np.append(rng.integers(0, kinds, 700), [10, 11]).astype(np.uint64)
        words = np.insert(words, 0, 12)
        levels = grammar(words, 2)
        a = rng.integers(0, 690, 500)
        b = a + rng.integers(1, 12, 500)
        for got, text, x, y in (
            (common_extension(levels, a, b), words, a, b),
            (common_extension(mirrored(levels), 702 - b, 702 - a), words[::-1], 702 - b, 702 - a),
        ):
            for n, i, j in zip(got, x, y):
                plain = 0
                while j + plain < len(text) and text[i + plain] == text[j + plain]:
                    plain += 1
                assert n == plain


def test_long_text_of_one_word():
    start, length, period = find_runs(np.full(200_000, 5, dtype=np.uint64), np.array([0, 200_000]))
    assert (start.tolist(), length.tolist(), period.tolist()) == ([0], [200_000], [1])
