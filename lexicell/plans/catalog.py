"""Read-only queries over the stored ``movie`` and ``person`` tables.

Jobs take ``(spark, data_dir)``; the ``*_SQL`` constants state the same
results in DuckDB SQL over the input tables, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicell.operators import cells, genres, graph, movies, similar, sketches
from lexicell.plans.saving import save_result, save_with_report
from lexicell.sources import inputs
from lexicell.sources.workspace import run_folder

MOVIE_FAMILIES = ["m_properties", "actors", "directors"]
CREDIT_FAMILIES = ["actors", "directors"]

# Credits in DuckDB: one row per actors entry (tag A) and directors entry (tag D).
_CREDITS = (
    "SELECT row_key, unnest(map_values(actors)) AS person_id, 'A' AS tag FROM movie "
    "UNION ALL SELECT row_key, unnest(map_keys(directors)) AS person_id, 'D' AS tag FROM movie"
)
_ROLES = (
    "SELECT row_key, m_properties['m_name'] AS m_name, unnest(map_keys(actors)) AS role, "
    "unnest(map_values(actors)) AS person_id FROM movie"
)

CREDITS_SQL = _CREDITS

FILMOGRAPHY_SQL = (
    f"WITH r AS ({_ROLES}), g AS (SELECT person_id, "
    "coalesce(list(m_name ORDER BY m_name) FILTER (WHERE m_name IS NOT NULL), []::VARCHAR[]) AS titles "
    "FROM r GROUP BY person_id) "
    "SELECT person_id, titles, person_id || ' - ' || array_to_string(titles, ', ') AS line FROM g"
)

DIRECTOR_FILMOGRAPHY_SQL = (
    "WITH d AS (SELECT m_properties['m_name'] AS m_name, unnest(map_keys(directors)) AS person_id FROM movie) "
    "SELECT person_id, CAST(count(*) AS BIGINT) AS n_movies, "
    "coalesce(list(m_name ORDER BY m_name) FILTER (WHERE m_name IS NOT NULL), []::VARCHAR[]) AS titles "
    "FROM d GROUP BY person_id"
)

ACTOR_DIRECTORS_SQL = (
    f"WITH c AS ({_CREDITS}) SELECT person_id, 'IS ACTOR AND DIRECTOR - ' || person_id AS line FROM "
    "(SELECT person_id FROM c WHERE tag = 'A' INTERSECT SELECT person_id FROM c WHERE tag = 'D')"
)

DIRECTOR_ONLY_SQL = (
    f"WITH c AS ({_CREDITS}) SELECT person_id FROM "
    "(SELECT person_id FROM c WHERE tag = 'D' EXCEPT SELECT person_id FROM c WHERE tag = 'A')"
)

SELF_DIRECTED_ROLES_SQL = (
    f"WITH r AS (SELECT row_key, m_name, role, person_id, directors FROM "
    "(SELECT row_key, m_properties['m_name'] AS m_name, directors, unnest(map_keys(actors)) AS role, "
    "unnest(map_values(actors)) AS person_id FROM movie)) "
    "SELECT row_key, role, person_id, m_name, person_id || ' play in and directed movie ' || m_name AS line "
    "FROM r WHERE list_contains(map_keys(directors), person_id)"
)

CAST_SIZE_PER_MOVIE_SQL = (
    "SELECT row_key, CAST(cardinality(actors) AS BIGINT) AS n_roles, "
    "CAST(len(list_distinct(map_values(actors))) AS BIGINT) AS n_actors, "
    "CAST(cardinality(directors) AS BIGINT) AS n_directors FROM movie"
)

TOP_ACTORS_SQL = (
    "WITH a AS (SELECT DISTINCT row_key, unnest(map_values(actors)) AS person_id FROM movie), "
    "c AS (SELECT person_id, CAST(count(*) AS BIGINT) AS n_movies FROM a GROUP BY person_id) "
    "SELECT CAST(row_number() OVER (ORDER BY n_movies DESC, person_id) AS INT) AS rank, person_id, n_movies "
    "FROM c QUALIFY rank <= 100"
)

PERSON_CREDIT_SUMMARY_SQL = (
    f"WITH c AS ({_CREDITS}), s AS (SELECT person_id, "
    "CAST(count(*) FILTER (WHERE tag = 'A') AS BIGINT) AS n_roles, "
    "CAST(count(DISTINCT row_key) FILTER (WHERE tag = 'A') AS BIGINT) AS n_acted, "
    "CAST(count(*) FILTER (WHERE tag = 'D') AS BIGINT) AS n_directed FROM c GROUP BY person_id) "
    "SELECT s.person_id, p.p_properties['person_name'] AS person_name, n_roles, n_acted, n_directed "
    "FROM s LEFT JOIN person p ON p.row_key = s.person_id"
)

PEOPLE_WITHOUT_CREDITS_SQL = (
    f"SELECT row_key AS person_id, p_properties['person_name'] AS person_name FROM person "
    f"WHERE row_key NOT IN (SELECT person_id FROM ({_CREDITS}) WHERE person_id IS NOT NULL)"
)

ACTOR_DIRECTOR_PAIRS_SQL = (
    "WITH a AS (SELECT DISTINCT row_key, unnest(map_values(actors)) AS actor_id FROM movie), "
    "d AS (SELECT row_key, unnest(map_keys(directors)) AS director_id FROM movie) "
    "SELECT actor_id, director_id, CAST(count(DISTINCT a.row_key) AS BIGINT) AS n_movies "
    "FROM a JOIN d ON a.row_key = d.row_key GROUP BY actor_id, director_id"
)

DANGLING_PERSON_REFS_SQL = (
    f"SELECT DISTINCT row_key, tag, person_id FROM ({_CREDITS}) c "
    "WHERE NOT EXISTS (SELECT 1 FROM person p WHERE p.row_key = c.person_id)"
)

INVALID_PERSON_IDS_SQL = (
    "WITH c AS (SELECT row_key, 'actors' AS family, unnest(map_keys(actors)) AS qualifier, "
    "unnest(map_values(actors)) AS person_id FROM movie UNION ALL "
    "SELECT row_key, 'directors', unnest(map_keys(directors)), unnest(map_keys(directors)) FROM movie) "
    "SELECT * FROM c WHERE NOT regexp_full_match(person_id, '0|[1-9][0-9]*')"
)

MOVIES_MISSING_PROPERTIES_SQL = (
    "WITH m AS (SELECT row_key, list_filter(['m_name', 'runtime', 'genre', 'first_night'], "
    "lambda k: NOT list_contains(map_keys(m_properties), k)) AS missing FROM movie) "
    "SELECT row_key, missing FROM m WHERE len(missing) > 0"
)

DIRECTOR_NAME_MISMATCH_SQL = (
    "WITH d AS (SELECT row_key, unnest(map_keys(directors)) AS person_id, "
    "unnest(map_values(directors)) AS director_name FROM movie) "
    "SELECT d.row_key, d.person_id, d.director_name, p.p_properties['person_name'] AS person_name "
    "FROM d JOIN person p ON p.row_key = d.person_id "
    "WHERE p.p_properties['person_name'] IS NOT NULL AND d.director_name <> p.p_properties['person_name']"
)

SHARED_PERSON_NAMES_SQL = (
    "SELECT p_properties['person_name'] AS person_name, CAST(count(*) AS BIGINT) AS n_people, "
    "list(row_key ORDER BY row_key) AS person_ids FROM person "
    "WHERE p_properties['person_name'] IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"
)

# A d.M.yyyy date in DuckDB: the pattern, a year other than 0, then a calendar check.
_DMY = (
    "CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') "
    "AND NOT ends_with({x}, '.0000') THEN try_strptime({x}, '%d.%m.%Y')::DATE END"
)

PERSON_PROFILES_SQL = (
    "SELECT row_key AS person_id, p_properties['person_name'] AS person_name, p_properties['sex'] AS sex, "
    "p_properties['born'] AS born, " + _DMY.format(x="p_properties['born']") + " AS born_date, "
    "CASE WHEN p_properties['person_name'] IS NULL THEN NULL ELSE ("
    + _DMY.format(x="p_properties['person_name']")
    + ") IS NOT NULL END AS name_is_date FROM person"
)

MOVIE_RELEASE_DATES_SQL = (
    "SELECT row_key, m_properties['first_night'] AS first_night, "
    + _DMY.format(x="m_properties['first_night']")
    + " AS release_date FROM movie"
)

MOVIES_PER_YEAR_SQL = (
    "SELECT CAST(year(" + _DMY.format(x="m_properties['first_night']") + ") AS INT) AS year, "
    "CAST(count(*) AS BIGINT) AS n_movies FROM movie GROUP BY 1"
)

_GENRE = "lower(regexp_replace(m_properties['genre'], '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))"

MOVIES_PER_GENRE_SQL = f"SELECT {_GENRE} AS genre, CAST(count(*) AS BIGINT) AS n_movies FROM movie GROUP BY 1"

RUNTIME_STATS_BY_GENRE_SQL = (
    f"WITH m AS (SELECT {_GENRE} AS genre, CASE WHEN regexp_full_match(m_properties['runtime'], '[0-9]+') "
    "THEN TRY_CAST(m_properties['runtime'] AS BIGINT) END AS runtime FROM movie) "
    "SELECT genre, CAST(count(*) AS BIGINT) AS n_movies, CAST(count(runtime) AS BIGINT) AS n_timed, "
    "avg(runtime) AS avg_runtime, min(runtime) AS min_runtime, max(runtime) AS max_runtime FROM m GROUP BY genre"
)

PROJECT_CELLS_SQL = (
    "SELECT row_key, m_properties['m_name'] AS m_name, m_properties['runtime'] AS runtime, "
    "m_properties['genre'] AS genre, m_properties['first_night'] AS first_night FROM movie"
)

EXPLODE_FAMILY_SQL = (
    "SELECT row_key, 'm_properties' AS family, unnest(map_keys(m_properties)) AS qualifier, "
    "unnest(map_values(m_properties)) AS value FROM movie UNION ALL "
    "SELECT row_key, 'actors', unnest(map_keys(actors)), unnest(map_values(actors)) FROM movie UNION ALL "
    "SELECT row_key, 'directors', unnest(map_keys(directors)), unnest(map_values(directors)) FROM movie"
)

FAMILY_ENTRIES_DESC_SQL = (
    "WITH e AS (SELECT row_key, 'actors' AS family, unnest(map_keys(actors)) AS qualifier, "
    "unnest(map_values(actors)) AS value FROM movie UNION ALL "
    "SELECT row_key, 'directors', unnest(map_keys(directors)), unnest(map_values(directors)) FROM movie) "
    "SELECT row_key, family, CAST(row_number() OVER (PARTITION BY row_key, family "
    "ORDER BY qualifier DESC) - 1 AS INT) AS pos, qualifier, value FROM e"
)

_PROFILE = (
    "SELECT '{t}' AS table_name, '{f}' AS family, CAST(count(*) AS BIGINT) AS n_rows, "
    "CAST(count(*) FILTER (WHERE cardinality({f}) > 0) AS BIGINT) AS n_filled, "
    "CAST(coalesce(sum(cardinality({f})), 0) AS BIGINT) AS n_cells, "
    "(SELECT CAST(count(DISTINCT k) AS BIGINT) FROM (SELECT unnest(map_keys({f})) AS k FROM {t})) AS n_qualifiers, "
    "CAST(coalesce(max(cardinality({f})), 0) AS BIGINT) AS max_cells FROM {t}"
)

FAMILY_PROFILE_SQL = " UNION ALL ".join(
    _PROFILE.format(t=t, f=f)
    for t, f in [("person", "p_properties"), ("movie", "m_properties"), ("movie", "actors"), ("movie", "directors")]
)

PROPERTY_COVERAGE_SQL = (
    "WITH e AS (SELECT 'person' AS table_name, unnest(map_keys(p_properties)) AS qualifier, "
    "unnest(map_values(p_properties)) AS value FROM person UNION ALL "
    "SELECT 'movie', unnest(map_keys(m_properties)), unnest(map_values(m_properties)) FROM movie) "
    "SELECT table_name, qualifier, CAST(count(*) AS BIGINT) AS n_rows, "
    "CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS n_empty FROM e GROUP BY table_name, qualifier"
)


CREDIT_FACTS_SQL = f"""
WITH c AS (SELECT row_key, 'actors' AS family, unnest(map_keys(actors)) AS qualifier, unnest(map_values(actors)) AS person_id
  FROM movie UNION ALL SELECT row_key, 'directors', unnest(map_keys(directors)), unnest(map_keys(directors)) FROM movie)
SELECT c.row_key, family, qualifier, person_id, m_properties['m_name'] AS m_name, {_GENRE} AS genre,
  CASE WHEN regexp_full_match(m_properties['runtime'], '[0-9]+') THEN TRY_CAST(m_properties['runtime'] AS BIGINT) END AS runtime,
  {_DMY.format(x="m_properties['first_night']")} AS release_date, p_properties['person_name'] AS person_name,
  p_properties['sex'] AS sex, {_DMY.format(x="p_properties['born']")} AS born_date
FROM c JOIN movie ON movie.row_key = c.row_key LEFT JOIN person ON person.row_key = c.person_id
"""


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.movies(spark, data_dir)


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.people(spark, data_dir)


def credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every acting (A) and directing (D) credit of every movie."""
    return movies.credits(_movies(spark, data_dir))


def filmography(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Titles per actor id, one per role; saves one report line per actor by id."""
    result = movies.filmography(_movies(spark, data_dir))
    return save_with_report(
        result, run_folder(spark, "filmography"), "line", order_by=["person_id"], report_path=output
    )


def director_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per director id."""
    return movies.director_filmography(_movies(spark, data_dir))


def actor_directors(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ids that both act and direct; saves one report line per person by id."""
    result = movies.actor_directors(_movies(spark, data_dir))
    return save_with_report(
        result, run_folder(spark, "actor_directors"), "line", order_by=["person_id"], report_path=output
    )


def director_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that direct but never act."""
    return movies.director_only(_movies(spark, data_dir))


def self_directed_roles(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Roles played by a director of the same movie; saves one report line per role."""
    result = movies.self_directed_roles(_movies(spark, data_dir))
    return save_with_report(
        result, run_folder(spark, "self_directed_roles"), "line", order_by=["row_key", "role"], report_path=output
    )


def movie_json_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One JSON document per movie; saves one JSON line per movie."""
    result = movies.movie_json(_movies(spark, data_dir))
    return save_with_report(result, run_folder(spark, "movie_json_export"), "json", report_path=output)


def cast_size_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles, distinct actors and directors per movie."""
    return movies.cast_size_per_movie(_movies(spark, data_dir))


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred actor ids in the most movies."""
    return movies.top_actors(_movies(spark, data_dir), 100)


def person_credit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, roles, movies acted in and movies directed per credited id."""
    return movies.person_credit_summary(_movies(spark, data_dir), _people(spark, data_dir))


def people_without_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored people with no credit."""
    return movies.people_without_credits(_movies(spark, data_dir), _people(spark, data_dir))


def actor_director_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared movies per (actor, director) pair."""
    return movies.actor_director_pairs(_movies(spark, data_dir))


def dangling_person_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits naming a person id that has no person row."""
    return movies.dangling_person_refs(_movies(spark, data_dir), _people(spark, data_dir))


def invalid_person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits whose person id is not a canonical decimal number."""
    return movies.invalid_person_ids(_movies(spark, data_dir))


def movies_missing_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies lacking any of the four standard properties."""
    return movies.movies_missing_properties(_movies(spark, data_dir))


def director_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director names that differ from the stored person name."""
    return movies.director_name_mismatch(_movies(spark, data_dir), _people(spark, data_dir))


def shared_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by more than one person."""
    return movies.shared_person_names(_people(spark, data_dir))


def person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """People as typed columns with parsed birth dates."""
    return movies.person_profiles(_people(spark, data_dir))


def movie_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed first-night dates."""
    return movies.movie_release_dates(_movies(spark, data_dir))


def movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per year of first night."""
    return movies.movies_per_year(_movies(spark, data_dir))


def movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per normalised genre."""
    return movies.movies_per_genre(_movies(spark, data_dir))


def runtime_stats_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime statistics per normalised genre."""
    return movies.runtime_stats_by_genre(_movies(spark, data_dir))


def project_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four standard movie properties as columns."""
    return movies.project_cells(_movies(spark, data_dir))


def explode_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored movie cell as one row."""
    return cells.family_cells(_movies(spark, data_dir), MOVIE_FAMILIES)


def family_entries_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles and directors per movie in descending qualifier order, with positions."""
    return cells.family_entries(_movies(spark, data_dir), CREDIT_FAMILIES, descending=True)


def family_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size profile of every family of the person and movie tables."""
    person = cells.family_profile(_people(spark, data_dir), ["p_properties"], "person")
    movie = cells.family_profile(_movies(spark, data_dir), MOVIE_FAMILIES, "movie")
    return person.unionByName(movie)


def property_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying each property qualifier, per table."""
    person = cells.property_coverage(_people(spark, data_dir), "p_properties", "person")
    movie = cells.property_coverage(_movies(spark, data_dir), "m_properties", "movie")
    return person.unionByName(movie)


CO_STAR_PAIRS_SQL = (
    "WITH a AS (SELECT DISTINCT row_key, unnest(map_values(actors)) AS person_id FROM movie) "
    "SELECT x.person_id AS person_a, y.person_id AS person_b, CAST(count(*) AS BIGINT) AS n_movies "
    "FROM a x JOIN a y ON x.row_key = y.row_key AND x.person_id < y.person_id GROUP BY 1, 2"
)


def co_star_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of actors who share movies, with how many."""
    return graph.co_star_pairs(_movies(spark, data_dir))


SIMILAR_MOVIES_SQL = (
    f"WITH p AS (SELECT DISTINCT row_key, person_id FROM ({_CREDITS}) WHERE person_id IS NOT NULL), "
    "n AS (SELECT row_key, count(*) AS n FROM p GROUP BY 1), "
    "s AS (SELECT x.row_key, y.row_key AS similar_key, count(*) AS n_shared "
    "FROM p x JOIN p y ON x.person_id = y.person_id AND x.row_key <> y.row_key GROUP BY 1, 2), "
    "r AS (SELECT s.*, n_shared / (a.n + b.n - n_shared) AS score "
    "FROM s JOIN n a ON a.row_key = s.row_key JOIN n b ON b.row_key = similar_key) "
    "SELECT row_key, CAST(row_number() OVER (PARTITION BY row_key ORDER BY score DESC, similar_key) AS INTEGER) AS rank, "
    "similar_key, n_shared, score FROM r QUALIFY rank <= 10"
)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie the ten others most like it by the people who made them."""
    return similar.similar_movies(_movies(spark, data_dir))


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the co-star graph."""
    return graph.costar_components(_movies(spark, data_dir))


def separation_degrees(spark: SparkSession, data_dir: str, source: str = "1") -> DataFrame:
    """Degrees of separation from ``source`` through shared movies."""
    return graph.separation_degrees(_movies(spark, data_dir), source)


def approx_distinct_actors_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct actors per normalised genre."""
    return sketches.approx_distinct_actors_per_genre(_movies(spark, data_dir))


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted genre of every movie, trained on the movies whose genre is known."""
    return genres.classify_genres(_movies(spark, data_dir))


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each actor is in the network of shared movies."""
    return graph.actor_influence(_movies(spark, data_dir))


def credit_facts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every credit with its movie's and person's properties as typed columns, saved as Parquet to ``output``."""
    facts = movies.credit_facts(_movies(spark, data_dir), _people(spark, data_dir))
    return save_result(facts, output or run_folder(spark, "credit_facts") + "/facts")
