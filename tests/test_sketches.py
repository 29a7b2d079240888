"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexicell.operators import sketches, words
from lexicell.sources import inputs


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_vocabulary_size_within_five_percent(spark, folder, request):
    lines = inputs.text_lines(spark, request.getfixturevalue(folder))
    exact = words.count_words(lines, "regex").count()
    est = sketches.approx_vocabulary_size(lines).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_heavy_words_bounds(spark, folder, request):
    lines = inputs.text_lines(spark, request.getfixturevalue(folder))
    counts = {r["word"]: r["n"] for r in words.count_words(lines, "regex").collect()}
    total = sum(counts.values())
    got = {r["word"]: r["n_est"] for r in sketches.heavy_words(lines, 0.001).collect()}
    must = {w for w, n in counts.items() if n >= 0.001 * total}
    assert must <= set(got)
    for w, est in got.items():
        assert counts[w] >= 0.0005 * total
        assert abs(est - counts[w]) <= 0.0005 * total


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_distinct_actors_per_genre(spark, folder, request):
    movies = inputs.movies(spark, request.getfixturevalue(folder))
    genre = F.lower(F.regexp_replace(F.col("m_properties")["genre"], r"^\s+|\s+$", ""))
    exact = {
        r["genre"]: r["n"]
        for r in movies.select(genre.alias("genre"), F.explode(F.map_values("actors")).alias("p"))
        .groupBy("genre")
        .agg(F.countDistinct("p").alias("n"))
        .collect()
    }
    est = {r["genre"]: r["n_actors_est"] for r in sketches.approx_distinct_actors_per_genre(movies).collect()}
    assert set(est) == set(exact)
    for g, n in exact.items():
        assert abs(est[g] - n) <= 0.05 * n
