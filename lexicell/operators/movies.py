"""Queries over the movie and person catalogue.

A movie row holds its whole cast and crew: ``actors`` maps role name to
person id and ``directors`` maps person id to director name. Person ids are
compared as exact strings. Everything that can be answered from one movie
row is computed with generators and map functions inside the scan stage; only
per-person results shuffle, and those aggregate partially in each map task,
so a person cast in a large share of all movies costs one partial row per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicell.functions.values import (
    id_as_number,
    is_canonical_id,
    normalise_genre,
    parse_dmy,
    usable_runtime,
)
from lexicell.operators.grouping import sorted_lists

STANDARD_PROPERTIES = ("m_name", "runtime", "genre", "first_night")


def prop(family: str, qualifier: str) -> Column:
    """The value of cell ``family:qualifier``, NULL when absent."""
    return F.col(family)[qualifier]


def credits(movies: DataFrame, distinct_roles: bool = False) -> DataFrame:
    """Acting (``A``) and directing (``D``) credits: ``row_key, person_id, tag``.

    One row per actors entry and per directors entry, in a single pass over
    each movie row. With ``distinct_roles`` a person with several roles in one
    movie gives one ``A`` row.
    """
    actor_ids = F.map_values("actors")
    if distinct_roles:
        actor_ids = F.array_distinct(actor_ids)
    tagged = F.concat(
        F.transform(actor_ids, lambda p: F.struct(p.alias("person_id"), F.lit("A").alias("tag"))),
        F.transform(F.map_keys("directors"), lambda p: F.struct(p.alias("person_id"), F.lit("D").alias("tag"))),
    )
    return movies.select("row_key", F.inline(tagged))


def acted_in(movies: DataFrame) -> DataFrame:
    """Distinct ``(row_key, person_id)`` acting pairs, de-duplicated inside each row."""
    return movies.select("row_key", F.explode(F.array_distinct(F.map_values("actors"))).alias("person_id"))


def role_credits(movies: DataFrame) -> DataFrame:
    """One row per role: ``row_key, role, person_id, m_name``."""
    return movies.select(
        "row_key", prop("m_properties", "m_name").alias("m_name"), F.explode("actors").alias("role", "person_id")
    )


def _person_roles(movies: DataFrame) -> DataFrame:
    """Per person id: acting and directing flags, for set-style queries."""
    return (
        credits(movies, distinct_roles=True)
        .groupBy("person_id")
        .agg(
            F.max(F.when(F.col("tag") == "A", True).otherwise(False)).alias("acts"),
            F.max(F.when(F.col("tag") == "D", True).otherwise(False)).alias("directs"),
        )
    )


def filmography(movies: DataFrame) -> DataFrame:
    """Per actor id: ``person_id, titles, line``; one title per role.

    Titles are in ascending code-point order; movies without ``m_name`` add
    no title. ``line`` is ``'<id> - <title>, <title>'``.
    """
    roles = role_credits(movies)
    grouped = sorted_lists(roles, "person_id", "m_name", "titles")
    line = F.concat(F.col("person_id"), F.lit(" - "), F.array_join("titles", ", "))
    return grouped.select("person_id", "titles", line.alias("line"))


def director_filmography(movies: DataFrame) -> DataFrame:
    """Per director id: ``person_id, n_movies, titles`` (titles ascending)."""
    directed = movies.select(
        prop("m_properties", "m_name").alias("m_name"), F.explode(F.map_keys("directors")).alias("person_id")
    )
    grouped = sorted_lists(directed, "person_id", "m_name", "titles", count_alias="n_movies")
    return grouped.select("person_id", "n_movies", "titles")


def actor_directors(movies: DataFrame) -> DataFrame:
    """Ids that act in some movie and direct some movie: ``person_id, line``."""
    both = _person_roles(movies).where(F.col("acts") & F.col("directs"))
    return both.select("person_id", F.concat(F.lit("IS ACTOR AND DIRECTOR - "), "person_id").alias("line"))


def director_only(movies: DataFrame) -> DataFrame:
    """Ids that direct some movie and act in none: ``person_id``."""
    return _person_roles(movies).where(F.col("directs") & ~F.col("acts")).select("person_id")


def self_directed_roles(movies: DataFrame) -> DataFrame:
    """Roles played by a director of the same movie, one row per matching role.

    ``row_key, role, person_id, m_name, line``. The match is a lookup in the
    same row's ``directors`` map, so nothing shuffles.
    """
    matched = movies.select(
        "row_key",
        prop("m_properties", "m_name").alias("m_name"),
        "directors",
        F.explode("actors").alias("role", "person_id"),
    ).where(F.map_contains_key("directors", F.col("person_id")))
    line = F.concat(F.col("person_id"), F.lit(" play in and directed movie "), F.col("m_name"))
    return matched.select("row_key", "role", "person_id", "m_name", line.alias("line"))


def cast_size_per_movie(movies: DataFrame) -> DataFrame:
    """Per movie: ``n_roles``, ``n_actors`` (distinct ids) and ``n_directors``."""
    return movies.select(
        "row_key",
        F.size("actors").cast("bigint").alias("n_roles"),
        F.size(F.array_distinct(F.map_values("actors"))).cast("bigint").alias("n_actors"),
        F.size("directors").cast("bigint").alias("n_directors"),
    )


def top_actors(movies: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` actor ids in the most movies: ``rank, person_id, n_movies``.

    Ties go to the smaller id in byte order. The cut is a per-partition top-k
    followed by one merge, so the full ranking is never sorted.
    """
    per_actor = acted_in(movies).groupBy("person_id").agg(F.count(F.lit(1)).alias("n_movies"))
    order = [F.col("n_movies").desc(), F.col("person_id").asc()]
    top = per_actor.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "person_id", "n_movies")


def person_credit_summary(movies: DataFrame, people: DataFrame) -> DataFrame:
    """Per credited id: name, roles, distinct movies acted in and movies directed."""
    ids = F.map_values("actors")
    parts = F.concat(
        F.transform(ids, lambda p: F.struct(p.alias("person_id"), F.lit(1).alias("r"), F.lit(0).alias("a"), F.lit(0).alias("d"))),
        F.transform(
            F.array_distinct(ids),
            lambda p: F.struct(p.alias("person_id"), F.lit(0).alias("r"), F.lit(1).alias("a"), F.lit(0).alias("d")),
        ),
        F.transform(
            F.map_keys("directors"),
            lambda p: F.struct(p.alias("person_id"), F.lit(0).alias("r"), F.lit(0).alias("a"), F.lit(1).alias("d")),
        ),
    )
    counts = (
        movies.select(F.inline(parts))
        .groupBy("person_id")
        .agg(
            F.sum("r").cast("bigint").alias("n_roles"),
            F.sum("a").cast("bigint").alias("n_acted"),
            F.sum("d").cast("bigint").alias("n_directed"),
        )
    )
    names = people.select(F.col("row_key").alias("person_id"), prop("p_properties", "person_name").alias("person_name"))
    return counts.join(names, "person_id", "left").select(
        "person_id", "person_name", "n_roles", "n_acted", "n_directed"
    )


def people_without_credits(movies: DataFrame, people: DataFrame) -> DataFrame:
    """Stored people with no acting or directing credit: ``person_id, person_name``."""
    credited = credits(movies, distinct_roles=True).select("person_id").distinct()
    stored = people.select(F.col("row_key").alias("person_id"), prop("p_properties", "person_name").alias("person_name"))
    return stored.join(credited, "person_id", "left_anti")


def actor_director_pairs(movies: DataFrame) -> DataFrame:
    """Per (actor id, director id): ``n_movies``, the distinct movies they share.

    Each movie contributes its distinct actors times its directors, generated
    inside the row; the pair counts then aggregate partially before the
    shuffle.
    """
    pairs = movies.select(
        F.explode(F.array_distinct(F.map_values("actors"))).alias("actor_id"), "directors"
    ).select("actor_id", F.explode(F.map_keys("directors")).alias("director_id"))
    return pairs.groupBy("actor_id", "director_id").agg(F.count(F.lit(1)).alias("n_movies"))


def dangling_person_refs(movies: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct credits whose person id has no person row: ``row_key, tag, person_id``."""
    refs = credits(movies, distinct_roles=True)
    stored = people.select(F.col("row_key").alias("person_id"))
    return refs.join(stored, "person_id", "left_anti").select("row_key", "tag", "person_id")


def invalid_person_ids(movies: DataFrame) -> DataFrame:
    """Credits whose id is not canonical: ``row_key, family, qualifier, person_id``."""
    entries = F.concat(
        F.transform(
            F.map_entries("actors"),
            lambda e: F.struct(
                F.lit("actors").alias("family"), e["key"].alias("qualifier"), e["value"].alias("person_id")
            ),
        ),
        F.transform(
            F.map_keys("directors"),
            lambda k: F.struct(F.lit("directors").alias("family"), k.alias("qualifier"), k.alias("person_id")),
        ),
    )
    return movies.select("row_key", F.inline(entries)).where(~is_canonical_id("person_id"))


def movies_missing_properties(movies: DataFrame) -> DataFrame:
    """Movies lacking a standard property: ``row_key, missing`` in standard order."""
    names = F.array(*[F.lit(p) for p in STANDARD_PROPERTIES])
    missing = F.filter(names, lambda k: ~F.map_contains_key("m_properties", k))
    return movies.select("row_key", missing.alias("missing")).where(F.size("missing") > 0)


def director_name_mismatch(movies: DataFrame, people: DataFrame) -> DataFrame:
    """Directors whose name in a movie differs from the person's stored name."""
    directed = movies.select("row_key", F.explode("directors").alias("person_id", "director_name"))
    names = people.select(
        F.col("row_key").alias("person_id"), prop("p_properties", "person_name").alias("person_name")
    ).where(F.col("person_name").isNotNull())
    return directed.join(names, "person_id").where(F.col("director_name") != F.col("person_name")).select(
        "row_key", "person_id", "director_name", "person_name"
    )


def shared_person_names(people: DataFrame) -> DataFrame:
    """Names held by two or more people: ``person_name, n_people, person_ids``."""
    named = people.select("row_key", prop("p_properties", "person_name").alias("person_name")).where(
        F.col("person_name").isNotNull()
    )
    grouped = sorted_lists(named, "person_name", "row_key", "person_ids", count_alias="n_people")
    return grouped.where(F.col("n_people") >= 2).select("person_name", "n_people", "person_ids")


def person_profiles(people: DataFrame) -> DataFrame:
    """Stored people as typed columns, with the birth date parsed."""
    name = prop("p_properties", "person_name")
    born = prop("p_properties", "born")
    return people.select(
        F.col("row_key").alias("person_id"),
        name.alias("person_name"),
        prop("p_properties", "sex").alias("sex"),
        born.alias("born"),
        parse_dmy(born).alias("born_date"),
        F.when(name.isNotNull(), parse_dmy(name).isNotNull()).alias("name_is_date"),
    )


def credit_facts(movies: DataFrame, people: DataFrame) -> DataFrame:
    """One typed row per role and per directing credit, with the movie's and the person's properties.

    Missing properties and ids without a stored person give NULLs, never a lost row.
    """
    entries = F.concat(
        F.transform(
            F.map_entries("actors"),
            lambda e: F.struct(F.lit("actors").alias("family"), e["key"].alias("qualifier"), e["value"].alias("person_id")),
        ),
        F.transform(
            F.map_keys("directors"),
            lambda k: F.struct(F.lit("directors").alias("family"), k.alias("qualifier"), k.alias("person_id")),
        ),
    )
    roles = movies.select(
        "row_key",
        prop("m_properties", "m_name").alias("m_name"),
        normalise_genre(prop("m_properties", "genre")).alias("genre"),
        usable_runtime(prop("m_properties", "runtime")).alias("runtime"),
        parse_dmy(prop("m_properties", "first_night")).alias("release_date"),
        F.inline(entries),
    )
    known = people.select(
        F.col("row_key").alias("person_id"),
        prop("p_properties", "person_name").alias("person_name"),
        prop("p_properties", "sex").alias("sex"),
        parse_dmy(prop("p_properties", "born")).alias("born_date"),
    )
    return roles.join(known, "person_id", "left").select(
        "row_key", "family", "qualifier", "person_id", "m_name", "genre", "runtime", "release_date",
        "person_name", "sex", "born_date",
    )


def current_director_names(movies: DataFrame, people: DataFrame) -> DataFrame:
    """Director names in movies that differ from the stored person's: ``row_key, directors``.

    Each map holds only the entries to change. A person's name counts unless it
    is missing, blank or a date that was written over the name.
    """
    name = prop("p_properties", "person_name")
    usable = people.where(name.rlike(r"[^\s\p{Z}]") & parse_dmy(name).isNull())
    names = usable.select(F.col("row_key").alias("person_id"), name.alias("person_name"))
    directed = movies.select("row_key", F.explode("directors").alias("person_id", "director_name"))
    stale = directed.join(names, "person_id").where(~F.col("director_name").eqNullSafe(F.col("person_name")))
    return stale.groupBy("row_key").agg(
        F.map_from_entries(F.collect_set(F.struct("person_id", "person_name"))).alias("directors")
    )


def project_cells(movies: DataFrame, qualifiers=STANDARD_PROPERTIES, family: str = "m_properties") -> DataFrame:
    """The row key and the named cells of one family as columns."""
    return movies.select("row_key", *[prop(family, q).alias(q) for q in qualifiers])


def movie_release_dates(movies: DataFrame) -> DataFrame:
    """Per movie: ``first_night`` as stored and ``release_date`` parsed."""
    first_night = prop("m_properties", "first_night")
    return movies.select("row_key", first_night.alias("first_night"), parse_dmy(first_night).alias("release_date"))


def movies_per_year(movies: DataFrame) -> DataFrame:
    """Movies per year of first night; unparseable dates form the NULL year."""
    year = F.year(parse_dmy(prop("m_properties", "first_night"))).cast("int")
    return movies.select(year.alias("year")).groupBy("year").agg(F.count(F.lit(1)).alias("n_movies"))


def movies_per_genre(movies: DataFrame) -> DataFrame:
    """Movies per normalised genre; a missing genre forms the NULL group."""
    genre = normalise_genre(prop("m_properties", "genre"))
    return movies.select(genre.alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))


def runtime_stats_by_genre(movies: DataFrame) -> DataFrame:
    """Per normalised genre: movie count and statistics of usable runtimes."""
    rows = movies.select(
        normalise_genre(prop("m_properties", "genre")).alias("genre"),
        usable_runtime(prop("m_properties", "runtime")).alias("runtime"),
    )
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.count("runtime").alias("n_timed"),
        F.avg("runtime").alias("avg_runtime"),
        F.min("runtime").alias("min_runtime"),
        F.max("runtime").alias("max_runtime"),
    )


def movie_json(movies: DataFrame) -> DataFrame:
    """One compact JSON document per movie: ``row_key, json``.

    Field order is fixed; the four standard properties are strings (null when
    missing); roles and directors are listed by descending byte order of their
    qualifier; person ids become JSON numbers when they are an optionally
    signed integer, else null. Built by ``to_json`` with null fields kept, so
    strings are escaped by the JSON writer.
    """
    roles = F.transform(
        F.sort_array(F.map_entries("actors"), asc=False),
        lambda e: F.struct(e["key"].alias("role"), id_as_number(e["value"]).alias("actor")),
    )
    directors = F.transform(
        F.sort_array(F.map_entries("directors"), asc=False),
        lambda e: F.struct(id_as_number(e["key"]).alias("id"), e["value"].alias("name")),
    )
    doc = F.struct(
        F.struct(
            F.col("row_key").alias("id"),
            prop("m_properties", "m_name").alias("m_name"),
            prop("m_properties", "first_night").alias("first_night"),
            prop("m_properties", "genre").alias("genre"),
            prop("m_properties", "runtime").alias("runtime"),
            roles.alias("roles"),
            directors.alias("directors"),
        ).alias("movie")
    )
    return movies.select("row_key", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


MOVIE_DOCUMENT = (
    "movie struct<id: string, m_name: string, first_night: string, genre: string, runtime: string, "
    "roles: array<struct<role: string, actor: string>>, directors: array<struct<id: string, name: string>>>"
)


def _map_of(pairs: Column, key: str, value: str) -> Column:
    """A map from complete ``(key, value)`` pairs; of pairs with equal keys the last counts."""
    whole = F.filter(pairs, lambda p: p[key].isNotNull() & p[value].isNotNull())
    keys = F.reverse(F.transform(whole, lambda p: p[key]))
    last = F.filter(whole, lambda p, i: F.array_position(keys, p[key]) == F.size(keys) - i)
    unique = F.when(F.size(F.array_distinct(keys)) == F.size(keys), whole).otherwise(last)
    return F.map_from_entries(F.transform(unique, lambda p: F.struct(p[key], p[value])))


def parse_movie_json(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Movie documents as :func:`movie_json` writes them, read back: ``line, row_key, m_properties, actors, directors``.

    Standard properties that are null have no cell, and a role or director
    with a null in either field is left out. A line that is no such document,
    one without an id, roles or directors, has a NULL ``row_key`` and no maps.
    """
    doc = F.from_json(line_col, MOVIE_DOCUMENT)["movie"]
    parsed = lines.select(F.col(line_col).alias("line"), doc.alias("doc"))
    complete = F.col("doc.id").isNotNull() & F.col("doc.roles").isNotNull() & F.col("doc.directors").isNotNull()
    properties = F.array(*[F.struct(F.lit(q).alias("k"), F.col(f"doc.{q}").alias("v")) for q in STANDARD_PROPERTIES])
    fields = {
        "row_key": F.col("doc.id"),
        "m_properties": F.map_from_entries(F.filter(properties, lambda p: p["v"].isNotNull())),
        "actors": _map_of(F.col("doc.roles"), "role", "actor"),
        "directors": _map_of(F.col("doc.directors"), "id", "name"),
    }
    return parsed.select("line", *[F.when(complete, value).alias(name) for name, value in fields.items()])
