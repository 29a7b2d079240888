"""Approximate statistics with mergeable sketches.

Sketches aggregate inside each map task and only the fixed-size summaries
travel, so neither the vocabulary nor the set of actors is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicell.functions.tokens import explode_tokens
from lexicell.functions.values import normalise_genre

# Relative standard deviation asked of HyperLogLog++ estimates.
DISTINCT_RSD = 0.01


def approx_vocabulary_size(lines: DataFrame, rule: str = "regex", rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row, ``distinct_words``: a HyperLogLog++ estimate of distinct tokens."""
    tokens = explode_tokens(lines, rule)
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def heavy_words(lines: DataFrame, share: float = 0.001, rule: str = "regex") -> DataFrame:
    """Words that make up at least ``share`` of all tokens: ``word, n_est``.

    Pass 1 runs Spark's frequent-items sketch with support ``share / 2``; it
    returns every word above that support, plus some false positives, and at
    most about ``2 / share`` candidates, so the candidate list has a proven
    size bound. Pass 2 counts the candidates exactly, together with the
    total number of tokens, in one aggregation whose groups are the
    candidates and one group for everything else.
    """
    tokens = explode_tokens(lines, rule).select("word")
    support = share / 2
    found = tokens.stat.freqItems(["word"], support).collect()[0][0]
    limit = int(4 / support)
    if len(found) > limit:
        raise RuntimeError(f"frequent-items sketch returned {len(found)} candidates, above its bound {limit}")
    candidates = sorted(w for w in found if w is not None)
    bucket = F.when(F.col("word").isin(candidates), F.col("word")) if candidates else F.lit(None).cast("string")
    per_candidate = tokens.groupBy(bucket.alias("cand")).agg(F.count(F.lit(1)).alias("n"))
    # At most one row per candidate plus one for all other words.
    with_total = per_candidate.select("cand", "n", F.sum("n").over(Window.partitionBy()).alias("total"))
    return with_total.where(F.col("cand").isNotNull() & (F.col("n") >= F.lit(share) * F.col("total"))).select(
        F.col("cand").alias("word"), F.col("n").cast("double").alias("n_est")
    )


def approx_distinct_actors_per_genre(movies: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per normalised genre with a role: ``genre, n_actors_est``."""
    roles = movies.select(
        normalise_genre(F.col("m_properties")["genre"]).alias("genre"),
        F.explode(F.map_values("actors")).alias("person_id"),
    )
    return roles.groupBy("genre").agg(F.approx_count_distinct("person_id", rsd).cast("double").alias("n_actors_est"))
