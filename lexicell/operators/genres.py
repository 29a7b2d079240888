"""Predicting a movie's normalised genre from its title words, cast and directors.

Features are a bag of tokens per movie: lower-cased title words plus one
token per actor id and per director id, hashed into a fixed-size sparse
vector. A multinomial naive Bayes model is trained on the movies whose genre
is known; training is one distributed aggregation of token counts per genre,
so it scales with the number of movies, and prediction is a per-row map.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from lexicell.functions.values import normalise_genre

MAX_FEATURES = 1 << 18
# Upper bound on the fitted model (genres x features doubles), which is
# broadcast to every task that predicts.
MAX_MODEL_BYTES = 512 << 20


def genre_features(movies: DataFrame) -> DataFrame:
    """``row_key, genre, tokens``: the normalised genre (NULL or '' when unknown) and features."""
    title_words = F.filter(
        F.split(F.lower(F.coalesce(F.col("m_properties")["m_name"], F.lit(""))), r"[^\p{L}\p{N}]+"),
        lambda w: w != "",
    )
    tokens = F.concat(
        F.transform(title_words, lambda w: F.concat(F.lit("w:"), w)),
        F.transform(F.array_distinct(F.map_values("actors")), lambda p: F.concat(F.lit("a:"), p)),
        F.transform(F.map_keys("directors"), lambda p: F.concat(F.lit("d:"), p)),
    )
    return movies.select(
        "row_key", normalise_genre(F.col("m_properties")["genre"]).alias("genre"), tokens.alias("tokens")
    )


def known_genre(features: DataFrame) -> DataFrame:
    """Movies whose genre is present and not blank."""
    return features.where(F.col("genre").isNotNull() & (F.col("genre") != ""))


def feature_count(n_genres: int, max_bytes: int = MAX_MODEL_BYTES) -> int:
    """The most features, a power of two, that keep a model of ``n_genres`` within ``max_bytes``."""
    fitting = max(1, max_bytes // (8 * max(1, n_genres)))
    return min(MAX_FEATURES, 1 << (fitting.bit_length() - 1))


def train_genre_model(features: DataFrame, smoothing: float = 1.0, max_bytes: int = MAX_MODEL_BYTES) -> PipelineModel:
    """Fit hashing, label indexing and naive Bayes on movies with a known genre.

    With very many genres, tokens share more features, so the model never
    outgrows ``max_bytes``.
    """
    n_features = feature_count(known_genre(features).select("genre").distinct().count(), max_bytes)
    stages = [
        StringIndexer(inputCol="genre", outputCol="label"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=n_features),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(known_genre(features))


def predict_genres(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``row_key, genre, predicted_genre, confidence`` for every movie in ``features``."""
    indexer = model.stages[0]
    hashing, bayes = model.stages[1], model.stages[2]
    scored = bayes.transform(hashing.transform(features))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=indexer.labels)
    named = to_name.transform(scored)
    return named.select(
        "row_key",
        "genre",
        "predicted_genre",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def classify_genres(movies: DataFrame) -> DataFrame:
    """Train on movies with a known genre and predict a genre for every movie."""
    features = genre_features(movies)
    model = train_genre_model(features)
    return predict_genres(model, features)
