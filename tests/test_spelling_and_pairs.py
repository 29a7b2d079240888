"""Misspellings and set phrases equal plain Python versions, and their settings only change which rows appear."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lexicell.operators import spelling, words


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _counts(spark, seed=3):
    rng = random.Random(seed)
    made_up = {"".join(rng.choice("abé𝒳") for _ in range(rng.randrange(1, 6))) for _ in range(250)}
    made_up |= {"q" * 4000, "q" * 4001, "q" * 2000 + "r" + "q" * 1999}
    counts = {w: rng.choice([1, 1, 2, 3, 10, 30, 100]) for w in made_up}
    return counts, spark.createDataFrame(list(counts.items()), "word string, n long")


@pytest.mark.parametrize("factor", [1.5, 10])
def test_suggestions_equal_comparing_all_words(spark, factor):
    counts, df = _counts(spark)
    want = set()
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if m >= factor * n and _one_edit(word, other)]
        if near:
            want.add((word, n, min(near)[1], -min(near)[0]))
    assert {tuple(r) for r in spelling.suggestions(df, factor).collect()} == want and want


def test_no_words_and_bad_factor(spark):
    _, df = _counts(spark)
    assert spelling.suggestions(df.limit(0), 10).count() == 0
    with pytest.raises(ValueError):
        spelling.suggestions(df, 1)


def test_pairs(spark):
    """Made-up lines; one is read twice, and pairs never span two lines."""
    texts = ["New York, new york", "new york new", "", None, "york"]
    rows = [("f", i, t) for i, t in enumerate(texts)] + [("f", 0, texts[0])]
    lines = spark.createDataFrame(rows, "path string, offset long, line string")
    pairs = Counter({("new", "york"): 3, ("york", "new"): 2})
    for threshold, kept in ((1, pairs), (3, {("new", "york"): 3})):
        got = {(r.first, r.second): (r.n, r.n_first, r.n_second, r.lift) for r in words.collocations(lines, threshold).collect()}
        assert got == {k: (n, n, n, pytest.approx(5 / n)) for k, n in kept.items()}
    assert words.collocations(lines.limit(0), 1).count() == 0


def test_prints_of_a_word_of_a_million_characters_take_one_pass():
    """Made-up words; the same text has the same print, however it was shortened."""
    long = "ab" * 500_000
    row, at, a, b = spelling.shortened_prints([long, long[1:], "xay", "xy", "x"])
    prints = {(r, i): (x, y) for r, i, x, y in zip(*(c.tolist() for c in (row, at, a, b)))}
    assert prints[0, 1] == prints[1, 0] and prints[2, 2] == prints[3, 0] and prints[3, 2] == prints[4, 0]
    assert len(set(prints.values())) == len(prints) - 3
