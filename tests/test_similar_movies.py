"""The most similar movies equal those of a comparison of all pairs, however many movies a person made."""

from __future__ import annotations

import random

import pytest

from lexicell.operators.similar import similar_movies
from tests.catalog_data import movies_df


def plain(rows, k):
    people = {key: {p for p in [*actors.values(), *directors] if p is not None} for key, _, actors, directors in rows}
    found = []
    for key, mine in people.items():
        others = [(-len(mine & p) / len(mine | p), other, len(mine & p)) for other, p in people.items() if other != key and mine & p]
        found += [(key, rank, other, n, -score) for rank, (score, other, n) in enumerate(sorted(others)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("busy", [0, 5, 40, 1000])
def test_equal_to_all_pairs(spark, busy):
    """Made-up movies: some people are in a third of them, one cast is huge, some casts are equal or empty."""
    rng = random.Random(4)
    rows = []
    for i in range(150):
        cast = [str(int(rng.paretovariate(0.6))) for _ in range(rng.randrange(6))] + ["star"] * (i % 3 == 0)
        rows.append((f"{i}m", {}, {f"r{j}": p for j, p in enumerate(cast)}, {"7": "Director"} if i % 4 == 0 else {}))
    rows += [("big", {}, {f"r{i}": str(i) for i in range(300)}, {}), ("none", {}, {"Gap": None}, {}), ("é", {}, {"A": "star"}, {"star": "S"})]
    got = sorted(tuple(r) for r in similar_movies(movies_df(spark, rows), k=4, busy=busy).collect())
    assert got == plain(rows, 4)


def test_no_movies(spark):
    assert similar_movies(movies_df(spark, [])).count() == 0
