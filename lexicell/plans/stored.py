"""Jobs on catalogue tables that an earlier run stored, given by name.

Nothing here reads cell writes. A table is named as Spark SQL names it:
``database.table`` where applications share a metastore, or the name by
location that :func:`lexicell.sources.catalog.lasting_name` gives, which any
later application can open.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicell.operators import movies
from lexicell.plans.catalog import ACTOR_DIRECTORS_SQL, FILMOGRAPHY_SQL, SELF_DIRECTED_ROLES_SQL
from lexicell.plans.loading import BULK_LOAD_MOVIES_SQL, load_into, new_catalog
from lexicell.plans.saving import save_result, save_with_report
from lexicell.sources import catalog, inputs
from lexicell.sources.sinks import write_lines
from lexicell.sources.workspace import run_folder

# What each report computes from movie rows, its text column and the order of its lines.
REPORTS = {
    "filmography": (movies.filmography, "line", ["person_id"]),
    "actor_directors": (movies.actor_directors, "line", ["person_id"]),
    "self_directed_roles": (movies.self_directed_roles, "line", ["row_key", "role"]),
    "movie_json": (movies.movie_json, "json", None),
}

# The people reports; the JSON documents have no SQL.
STORED_PEOPLE_REPORTS_SQL = f"WITH movie AS ({BULK_LOAD_MOVIES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS report, line FROM ({sql}) WHERE line IS NOT NULL"
    for name, sql in (
        ("filmography", FILMOGRAPHY_SQL),
        ("actor_directors", ACTOR_DIRECTORS_SQL),
        ("self_directed_roles", SELF_DIRECTED_ROLES_SQL),
    )
)

REFRESH_DIRECTOR_NAMES_SQL = """
WITH p AS (SELECT row_key AS id, p_properties['person_name'] AS name FROM person),
u AS (SELECT id, name FROM p WHERE regexp_matches(name, '[^\\s\\p{Z}]') AND NOT coalesce(
  regexp_full_match(name, '[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}') AND try_strptime(name, '%d.%m.%Y') IS NOT NULL, false)),
d AS (SELECT row_key, unnest(map_keys(directors)) AS id, unnest(map_values(directors)) AS old FROM movie),
n AS (SELECT row_key, map_from_entries(list(struct_pack(k := id, v := coalesce(name, old)))) AS directors
  FROM d LEFT JOIN u USING (id) GROUP BY row_key)
SELECT row_key, m_properties, actors, coalesce(n.directors, MAP {}) AS directors FROM movie LEFT JOIN n USING (row_key)
"""


def report_on_table(spark: SparkSession, table: str, output: str) -> DataFrame:
    """The people reports and the JSON export of a stored movie table: ``report, line``.

    Each report's lines are also saved as text below ``output``, replacing
    earlier ones, in the order its own job uses.
    """
    rows = catalog.open_table(spark, table)
    lines = []
    for name, (job, text, order) in REPORTS.items():
        folder = f"{run_folder(spark, 'stored_reports')}/{name}"
        saved = save_with_report(job(rows), folder, text, order_by=order, report_path=f"{output}/{name}")
        lines.append(saved.select(F.lit(name).alias("report"), F.col(text).alias("line")))
    return reduce(DataFrame.union, lines).where("line IS NOT NULL")


def store_catalogue(spark: SparkSession, writes: DataFrame, column_families: DataFrame) -> dict[str, str]:
    """Load cell writes into new stored tables; returns each table's lasting name."""
    database, folder = new_catalog(spark, "stored_catalogue")
    load_into(spark, database, writes, column_families, f"{folder}/load")
    return {t: catalog.lasting_name(spark, database, t) for t in catalog.list_tables(spark, database)}


def stored_catalogue_reports(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load the catalogue once and report on its stored movie table, saving each report to ``output``."""
    tables = store_catalogue(spark, inputs.cell_writes(spark, data_dir), inputs.column_families(spark, data_dir))
    return report_on_table(spark, tables["movie"], output or run_folder(spark, "stored_reports"))


def refresh_names(spark: SparkSession, database: str, people: DataFrame, folder: str, table: str = "movie") -> None:
    """Bring the director names in a stored movie table up to date with ``people``.

    Only parts of the table that hold an outdated name are rewritten. New
    contents are staged below ``folder`` first, so a failed write keeps the table.
    """
    catalog.finish_replacement(spark, database, table)
    stale = movies.current_director_names(catalog.read(spark, database, table), people)
    others = [f for f in catalog.table_families(spark, database, table) if f != "directors"]
    nothing = {f: F.lit(None).cast("map<string,string>") for f in others}
    catalog.upsert_wide_table(spark, database, table, stale.withColumns(nothing), folder)


def refresh_director_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored movie table after its director names were brought up to date with the person table."""
    database, folder = new_catalog(spark, "refresh_director_names")
    catalog.attach_table(spark, database, "movie", inputs.table_path(data_dir, "movie"))
    refresh_names(spark, database, inputs.people(spark, data_dir), f"{folder}/stage")
    return catalog.read(spark, database, "movie")


def import_movie_json(spark: SparkSession, location: str, database: str, folder: str, table: str = "movie") -> DataFrame:
    """Replace a stored movie table with the exported JSON documents at ``location``; returns the new table.

    Lines that are no movie documents are set aside as text under
    ``folder/rejected``. Everything is parsed and staged below ``folder``
    before the table changes, so a failed import keeps the old one.
    """
    parsed = save_result(movies.parse_movie_json(spark.read.text(location)), f"{folder}/parsed")
    write_lines(parsed.where("row_key IS NULL"), "line", f"{folder}/rejected")
    rows = parsed.where("row_key IS NOT NULL").drop("line")
    catalog.replace_table(spark, database, table, rows, stage_folder=f"{folder}/stage")
    return catalog.read(spark, database, table)
