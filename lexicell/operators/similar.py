"""Movies made by the same people.

The similarity of two movies is the share of their people whom both have. A
person with few movies brings each pair of those together. A person with very
many, who may be in a third of the catalogue, does not: movies that share such
busy people alone differ only in how many of them they share and in how large
they are, so the smallest of each kind are all that a ranking can hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicell.operators.grouping import task_count
from lexicell.sources.workspace import checkpoint

BUSY = 200
# How many movies, and how many pairs of them, one task takes.
TASK_MOVIES = 20_000
TASK_PAIRS = 500_000


def _first(rows: DataFrame, by: list[str], order: list, limit: int) -> DataFrame:
    """The first ``limit`` rows for each value of ``by``."""
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col("rank") <= limit)


def _movie_people(movies: DataFrame, busy: int) -> DataFrame:
    """``row_key, n_people, busy, others``: distinct people, split by whether they made over ``busy`` movies."""
    people = F.array_distinct(F.concat(F.map_values("actors"), F.map_keys("directors")))
    credits = movies.select("row_key", F.explode(people).alias("person")).where("person IS NOT NULL")
    counts = credits.groupBy("person").agg(F.count("row_key").alias("n_movies"))
    is_busy = F.col("n_movies") > busy
    tasks = task_count(movies, movies.count(), TASK_MOVIES)
    return credits.join(counts, "person").repartition(tasks, "row_key").groupBy("row_key").agg(
        F.count("person").alias("n_people"),
        F.array_sort(F.collect_list(F.when(is_busy, F.col("person")))).alias("busy"),
        F.collect_list(F.when(~is_busy & (F.col("n_movies") > 1), F.col("person"))).alias("others"),
    )


def _pair_tasks(made: DataFrame, k: int) -> int:
    """How many tasks the pairs need, from how many movies each person who is not busy made."""
    movies = made.select(F.explode("others").alias("person")).groupBy("person").count()
    met = movies.agg(F.sum(F.col("count") * (F.col("count") - 1))).first()[0] or 0
    return task_count(made, met + made.count() * (k + 1), TASK_PAIRS)


def _over_others(made: DataFrame, tasks: int) -> DataFrame:
    """Pairs that share someone who is not busy, with all the people they share."""
    sides = [
        made.select(F.explode("others").alias("person"), *[F.col(c).alias(f"{side}_{c}") for c in ("row_key", "n_people", "busy")]).repartition(tasks, "person")
        for side in "ab"
    ]
    met = sides[0].join(sides[1], "person").where("a_row_key < b_row_key")
    keys = ["a_row_key", "b_row_key"]
    both_busy = F.size(F.array_intersect("a_busy", "b_busy")).alias("both_busy")
    met = met.select(*keys, both_busy, (F.col("a_n_people") + F.col("b_n_people")).alias("people")).repartition(tasks, *keys)
    shared = F.count(F.lit(1)) + F.max("both_busy")
    pairs = met.groupBy(*keys).agg(shared.alias("n_shared"), F.max("people").alias("people"))
    way = lambda a, b: F.struct(F.col(f"{a}_row_key").alias("row_key"), F.col(f"{b}_row_key").alias("similar_key"))
    return pairs.select(F.inline(F.array(way("a", "b"), way("b", "a"))), "n_shared", "people")


def _over_busy(made: DataFrame, k: int, tasks: int) -> DataFrame:
    """Pairs that share busy people, with how many of those; for each movie and number the ``k`` best others."""
    made = made.where(F.size("busy") > 0).select("row_key", "n_people", "busy")
    order = [F.col("n_people"), F.col("row_key")]
    # One more than asked for, as a movie can be among its own best.
    best = _first(made, ["busy"], order, k + 1).drop("rank")
    kinds = best.select("busy").distinct()
    mine, theirs = (kinds.select(F.col("busy").alias(c), F.explode("busy").alias("person")) for c in ("mine", "busy"))
    # The kinds are few, but meet in very many pairs.
    met = mine.repartition(tasks, "mine").join(theirs, "person").groupBy("mine", "busy").agg(F.count("person").alias("n_shared"))
    offers = _first(met.join(best, "busy"), ["mine", "n_shared"], order, k + 1)
    offers = offers.select(F.col("mine").alias("busy"), "n_shared", F.col("row_key").alias("similar_key"), F.col("n_people").alias("size"))
    pairs = made.join(offers, "busy").where("row_key <> similar_key")
    return pairs.select("row_key", "similar_key", "n_shared", (F.col("n_people") + F.col("size")).alias("people"))


def similar_movies(movies: DataFrame, k: int = 10, busy: int = BUSY) -> DataFrame:
    """For each movie the ``k`` others most like it: ``row_key, rank, similar_key, n_shared, score``.

    ``score`` is the number of people whom two movies share over that of all
    their people; equal ones rank by key. Someone with several roles, or who
    also directs, counts once. ``busy`` only decides how pairs are found.
    """
    made = checkpoint(_movie_people(movies, busy))
    tasks = _pair_tasks(made, k)
    # A pair found both ways has its full count from the first.
    pairs = _over_others(made, tasks).unionByName(_over_busy(made, k, tasks)).repartition(tasks, "row_key")
    scored = pairs.groupBy("row_key", "similar_key").agg(F.max("n_shared").alias("n_shared"), F.max("people").alias("people"))
    scored = scored.withColumn("score", F.col("n_shared") / (F.col("people") - F.col("n_shared")))
    best = _first(scored, ["row_key"], [F.col("score").desc(), F.col("similar_key")], k)
    return best.select("row_key", "rank", "similar_key", "n_shared", "score")
