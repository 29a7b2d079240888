"""Actor influence equals a plain iteration; phrases are found wherever they stand, in any number of blocks."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
import regex

from lexicell.operators.graph import actor_influence
from lexicell.operators.mentions import title_mentions
from lexicell.sources import inputs
from tests.catalog_data import movies_df


def plain_influence(rows):
    movies = defaultdict(set)
    for key, actors in rows:
        for person in actors.values():
            movies[person].add(key)
    casts = defaultdict(set)
    for person, keys in movies.items():
        for key in keys:
            casts[key].add(person)
    scores = dict.fromkeys(movies, 1 / len(movies))
    for _ in range(20):
        given = {k: sum(scores[p] / len(movies[p]) for p in cast) / len(cast) for k, cast in casts.items()}
        scores = {p: 0.15 / len(movies) + 0.85 * sum(given[k] for k in keys) for p, keys in movies.items()}
    return scores, {p: len(keys) for p, keys in movies.items()}


def test_influence_equals_plain_iteration(spark, small_dir):
    rows = inputs.movies(spark, small_dir)
    scores, counts = plain_influence([(r.row_key, r.actors) for r in rows.collect()])
    got = actor_influence(rows).collect()
    assert {r.person_id: r.n_movies for r in got} == counts
    assert {r.person_id: r.score for r in got} == pytest.approx(scores)
    assert sum(r.score for r in got) == pytest.approx(1)


def test_influence_of_a_hot_actor_and_a_huge_cast(spark):
    """Made-up movies: actor 0 plays in all, one movie has 500 roles, one actor is alone."""
    rows = [(f"{i}m", {}, {"Lead": "0", "Other": str(i + 1), "Same": "0"}, {}) for i in range(300)]
    rows += [("big", {}, {f"r{i}": str(i) for i in range(500)}, {}), ("solo", {}, {"One": "alone"}, {"9999": "Director"})]
    got = {r.person_id: r.score for r in actor_influence(movies_df(spark, rows)).collect()}
    scores, _ = plain_influence([(key, actors) for key, _, actors, _ in rows])
    assert got == pytest.approx(scores) and got["alone"] == pytest.approx(1 / len(got))
    assert max(got, key=got.get) == "0"
    assert actor_influence(movies_df(spark, [])).count() == 0


def test_influence_is_the_same_when_links_are_laid_out(spark, small_dir):
    rows = inputs.movies(spark, small_dir)
    want = {r.person_id: (r.n_movies, pytest.approx(r.score)) for r in actor_influence(rows).collect()}
    assert {r.person_id: (r.n_movies, r.score) for r in actor_influence(rows, many=0).collect()} == want


def test_mentions_of_many_titles_that_share_their_words(spark):
    """Made-up titles of two common words each: every line holds all words but only one title."""
    names = [f"w{i} w{j}" for i in range(40) for j in range(40) if i != j]
    movies = movies_df(spark, [(f"{i}m", {"m_name": t}, {}, {}) for i, t in enumerate(names)])
    line = " . x ".join(f"w{i}" for i in range(40)) + " w3"
    lines = spark.createDataFrame([("/f", i, line) for i in range(50)], "path string, offset long, line string")
    assert [tuple(r) for r in title_mentions(lines, movies).collect()] == [("w39 w3", 1, 50, 1)]


def test_mentions_equal_a_plain_search_in_any_number_of_blocks(spark):
    """Made-up lines and titles: overlapping, nested, repeated and accented ones."""
    titles = ["The Salt", "salt", "the  salt the", "Été!", "É́te", "of", "Of of", "...", None, "never said", "SALT"]
    lines = ["The salt, the SALT -- the salt", "of of of", "été", "of", "", "salt\tthe", "Salt of the salt"]
    movies = movies_df(spark, [(f"{i}m", {"m_name": t} if t else {}, {}, {}) for i, t in enumerate(titles)])
    data = [(f"/f{i % 3}", i, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(data + data[:2], "path string, offset long, line string")
    words = lambda text: [w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text or "")]
    known = Counter(" ".join(words(t)) for t in titles)
    want = {}
    for title, n in known.items():
        size = len(title.split())
        places = [p for p, _, s in data for i in range(len(words(s)) - size + 1) if size and words(s)[i : i + size] == title.split()]
        if places:
            want[title] = (n, len(places), len(set(places)))
    for block_bytes in (1 << 20, 30):
        got = {r.title: (r.n_movies, r.n_mentions, r.n_files) for r in title_mentions(df, movies, block_bytes).collect()}
        assert got == want and want["salt"][0] == 2
