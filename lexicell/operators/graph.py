"""The co-star graph: actors are nodes, sharing a movie is an edge.

The graph is never materialised as an edge list between actors. Its
bipartite form, distinct ``(movie, actor)`` pairs taken from each movie row,
carries the same connectivity, and every iterative algorithm here alternates
between the two sides with joins and aggregations. Each round is checkpointed
to the shared checkpoint folder, so lineage stays short and a lost executor
only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicell.operators.movies import acted_in
from lexicell.sources.workspace import checkpoint


# Links between actors and movies from which on it pays to lay them out for joins.
MANY_LINKS = 2_000_000


def co_star_pairs(movies: DataFrame) -> DataFrame:
    """Pairs of actors sharing a movie: ``person_a < person_b`` and ``n_movies``.

    Each movie's distinct, sorted actor ids are paired with the ids after
    them inside the row, which yields each unordered pair once per movie with
    no join. A movie of c actors emits c(c-1)/2 pairs, exactly its share of
    the result; the pair counts then aggregate partially in each map task.
    """
    cast = movies.select(F.array_sort(F.array_distinct(F.map_values("actors"))).alias("ids"))
    firsts = cast.select("ids", F.posexplode("ids").alias("i", "person_a"))
    pairs = firsts.select(
        "person_a", F.explode(F.slice("ids", F.col("i") + 2, F.size("ids"))).alias("person_b")
    )
    return pairs.groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("n_movies"))


def costar_components(movies: DataFrame) -> DataFrame:
    """Connected components of the co-star graph: ``person_id, component``.

    ``component`` is the smallest id of the component in byte order. Labels
    start as the actors' own ids; each round gives every movie the smallest
    label of its cast and every actor the smallest label of its movies, then
    shortcuts each label to its own label (pointer jumping), which roughly
    halves the remaining distance. The loop stops when no label changes.
    """
    edges = checkpoint(acted_in(movies))
    labels = checkpoint(edges.select("person_id").distinct().withColumn("component", F.col("person_id")))
    while True:
        movie_label = edges.join(labels, "person_id").groupBy("row_key").agg(F.min("component").alias("m"))
        spread = edges.join(movie_label, "row_key").groupBy("person_id").agg(F.min("m").alias("component"))
        jumped = (
            spread.alias("s")
            .join(spread.alias("t"), F.col("s.component") == F.col("t.person_id"))
            .select(F.col("s.person_id"), F.least(F.col("s.component"), F.col("t.component")).alias("component"))
        )
        new_labels = checkpoint(jumped)
        changed = (
            new_labels.alias("n")
            .join(labels.alias("o"), "person_id")
            .where(F.col("n.component") != F.col("o.component"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            return labels


def separation_degrees(movies: DataFrame, source: str = "1") -> DataFrame:
    """Fewest shared-movie steps from ``source`` to each reachable actor.

    Breadth-first search over the bipartite graph: each round takes the
    actors reached in the previous round, finds their movies and then the
    actors of those movies not reached before. One checkpoint per round holds
    everything reached so far. Columns: ``person_id, degree``.
    """
    edges = checkpoint(acted_in(movies))
    start = edges.where(F.col("person_id") == F.lit(source)).select("person_id").distinct()
    reached = checkpoint(start.withColumn("degree", F.lit(0)))
    degree = 0
    while True:
        frontier = reached.where(F.col("degree") == degree).select("person_id")
        frontier_movies = edges.join(frontier, "person_id").select("row_key").distinct()
        found = (
            edges.join(frontier_movies, "row_key")
            .select("person_id")
            .distinct()
            .join(reached.select("person_id"), "person_id", "left_anti")
        )
        grown = checkpoint(reached.unionByName(found.withColumn("degree", F.lit(degree + 1))))
        if grown.where(F.col("degree") == degree + 1).limit(1).count() == 0:
            return reached.select("person_id", F.col("degree").cast("int").alias("degree"))
        reached = grown
        degree += 1


def actor_influence(movies: DataFrame, rounds: int = 20, follow: float = 0.85, many: int = MANY_LINKS) -> DataFrame:
    """How central each actor is among those who share movies: ``person_id, n_movies, score``.

    Scores start equal. In each round every actor splits its score over its
    movies and every movie splits what it got over its cast; ``follow`` of that
    and an equal share of the rest make the new score. Scores always sum to 1.
    Both splits are sums that tasks combine before the shuffle, so neither an
    actor with very many movies nor a huge cast gathers in one task.

    Actors and movies are numbered. From ``many`` links on, these are kept for
    the whole run in two layouts, by actor and by movie. A round then moves
    only sums between numbers; the links stay where they are.
    """
    edges = checkpoint(acted_in(movies).where(F.col("person_id").isNotNull()))
    people = edges.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_movies"))
    people = checkpoint(people.withColumn("person", F.monotonically_increasing_id()))
    casts = edges.groupBy("row_key").agg(F.count(F.lit(1)).alias("cast_size"))
    casts = checkpoint(casts.withColumn("movie", F.monotonically_increasing_id()))
    links = checkpoint(edges.join(people, "person_id").join(casts, "row_key").select("person", "movie", "n_movies", "cast_size"))
    # As wide as the sums arrive, so that a join with them leaves the links in place.
    width = int(movies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_person, by_movie = links.select("person", "movie", "n_movies"), links.select("person", "movie", "cast_size")
    laid_out = links.count() >= many
    if laid_out:
        by_person, by_movie = by_person.repartition(width, "person").persist(), by_movie.repartition(width, "movie").persist()
    equal = 1.0 / max(1, people.count())
    scores = people.select("person", F.lit(equal).alias("score"))
    for _ in range(rounds):
        given = by_person.join(scores, "person").groupBy("movie").agg(F.sum(F.col("score") / F.col("n_movies")).alias("given"))
        received = by_movie.join(given, "movie").groupBy("person").agg(F.sum(F.col("given") / F.col("cast_size")).alias("received"))
        score = F.lit((1 - follow) * equal) + F.lit(follow) * F.col("received")
        scores = checkpoint(received.select("person", score.alias("score")))
    if laid_out:
        by_person.unpersist()
        by_movie.unpersist()
    return people.join(scores, "person").select("person_id", "n_movies", "score")
