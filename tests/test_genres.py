"""The genre classifier learns a signal that is present and reports every movie."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lexicell.operators import genres
from tests.catalog_data import movies_df

GENRES = ["drama", "western", "comedy", "horror"]


def _made_up_movies(n=800, seed=7):
    """Invented movies whose genre follows the director and some title words."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = rng.randrange(len(GENRES))
        director = str(100 + g * 10 + rng.randrange(3))
        words = [f"{GENRES[g][:3]}word{rng.randrange(4)}", f"noise{rng.randrange(50)}"]
        genre = GENRES[g] if i % 10 else (" " + GENRES[g].upper())
        props = {"m_name": " ".join(words).title(), "genre": genre}
        if i % 37 == 0:
            props.pop("genre")
        actors = {f"role{j}": str(rng.randrange(1000)) for j in range(3)}
        rows.append((f"{i}m", props, actors, {director: "Someone"}))
    return rows


def test_held_out_accuracy(spark):
    feats = genres.genre_features(movies_df(spark, _made_up_movies()))
    known = genres.known_genre(feats)
    test_part = F.pmod(F.xxhash64("row_key"), F.lit(5)) == 0
    model = genres.train_genre_model(known.where(~test_part))
    pred = genres.predict_genres(model, known.where(test_part))
    accuracy = pred.select(F.avg((F.col("genre") == F.col("predicted_genre")).cast("double"))).first()[0]
    assert accuracy >= 0.9


def test_every_movie_gets_a_prediction(spark):
    m = movies_df(spark, _made_up_movies(200))
    out = genres.classify_genres(m)
    assert out.count() == 200
    assert out.where(F.col("predicted_genre").isNull()).count() == 0
    assert set(r["predicted_genre"] for r in out.collect()) <= set(GENRES)


def test_any_number_of_genres(spark):
    """Made-up movies with more genres than a full-width model of this size could hold."""
    rows = [(f"{i}m", {"m_name": f"title{i % 40}", "genre": f"genre{i % 40}"}, {}, {}) for i in range(200)]
    limit = 40 * 8 * 4096
    assert genres.feature_count(40, limit) == 4096 and genres.feature_count(1 << 40, limit) == 1
    features = genres.genre_features(movies_df(spark, rows))
    model = genres.train_genre_model(features, max_bytes=limit)
    assert genres.predict_genres(model, features).where("genre = predicted_genre").count() > 180
