"""Jobs that write the catalogue: create, drop, load and upsert tables.

Each public job takes ``(spark, data_dir)``, builds a fresh Spark database in
a new run folder of the shared workspace and returns what it stored. The
reusable parts take a database name and DataFrames, so the same code serves a
long-lived catalogue.

Writes are resolved to one winning value per cell before any table is
touched. Each table then rewrites only the key parts the batch touches, from
rows staged in full beforehand (see :mod:`lexicell.sources.catalog`), so a
failed job leaves every table as it was and a rerun with the same input
changes nothing.
"""

from __future__ import annotations

import os
import re
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicell.operators import cells
from lexicell.plans.saving import save_result
from lexicell.sources import catalog, inputs
from lexicell.sources.workspace import run_folder

CATALOG_TABLES = ("person", "movie")
MOVIE_FAMILIES = ["m_properties", "actors", "directors"]

VALID_WRITE = (
    "table_name IS NOT NULL AND row_key IS NOT NULL AND family IS NOT NULL AND qualifier IS NOT NULL "
    "AND value IS NOT NULL AND (table_name, family) IN (SELECT (table_name, family) FROM column_families)"
)

LATEST_CELLS_SQL = (
    f"SELECT table_name, row_key, family, qualifier, arg_max(value, (seq, value)) AS value, max(seq) AS seq "
    f"FROM cell_writes WHERE {VALID_WRITE} GROUP BY ALL"
)

CELL_VERSION_COUNTS_SQL = (
    "SELECT table_name, row_key, family, qualifier, CAST(count(DISTINCT write_id) AS BIGINT) AS n_writes, "
    "CAST(count(DISTINCT value) AS BIGINT) AS n_values, min(seq) AS first_seq, max(seq) AS last_seq "
    f"FROM cell_writes WHERE {VALID_WRITE} GROUP BY ALL"
)

QUARANTINE_BAD_CELLS_SQL = (
    "SELECT DISTINCT write_id, CASE "
    "WHEN table_name IS NULL OR row_key IS NULL OR family IS NULL OR qualifier IS NULL OR value IS NULL "
    "THEN 'null_field' "
    "WHEN table_name NOT IN (SELECT table_name FROM column_families) THEN 'unknown_table' "
    "ELSE 'unknown_family' END AS reason FROM cell_writes WHERE NOT coalesce("
    "table_name IS NOT NULL AND row_key IS NOT NULL AND family IS NOT NULL AND qualifier IS NOT NULL "
    "AND value IS NOT NULL AND (table_name, family) IN (SELECT (table_name, family) FROM column_families), false)"
)

DEDUPE_CELL_WRITES_SQL = "SELECT DISTINCT * FROM cell_writes"

# Winning cells, as in LATEST_CELLS_SQL, grouped into rows of one table.
_BULK = (
    f"WITH w AS ({LATEST_CELLS_SQL}) SELECT row_key, {{maps}} FROM w WHERE table_name = '{{table}}' GROUP BY row_key"
)
_MAP = "coalesce(map_from_entries(list(struct_pack(k := qualifier, v := value)) FILTER (WHERE family = '{f}')), MAP {{}}) AS {f}"

BULK_LOAD_MOVIES_SQL = _BULK.format(maps=", ".join(_MAP.format(f=f) for f in MOVIE_FAMILIES), table="movie")
BULK_LOAD_PEOPLE_SQL = _BULK.format(maps=_MAP.format(f="p_properties"), table="person")

# Stored cells of both tables after applying the winning writes.
_STORED_CELLS = (
    "SELECT 'person' AS table_name, row_key, 'p_properties' AS family, unnest(map_keys(p_properties)) AS qualifier, "
    "unnest(map_values(p_properties)) AS value FROM person UNION ALL "
    "SELECT 'movie', row_key, 'm_properties', unnest(map_keys(m_properties)), unnest(map_values(m_properties)) FROM movie "
    "UNION ALL SELECT 'movie', row_key, 'actors', unnest(map_keys(actors)), unnest(map_values(actors)) FROM movie "
    "UNION ALL SELECT 'movie', row_key, 'directors', unnest(map_keys(directors)), unnest(map_values(directors)) FROM movie"
)

UPSERT_CELLS_SQL = (
    f"WITH s AS ({_STORED_CELLS}), w AS ({LATEST_CELLS_SQL}) "
    "SELECT table_name, row_key, family, qualifier, value FROM w "
    "UNION ALL SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.table_name = s.table_name "
    "AND w.row_key = s.row_key AND w.family = s.family AND w.qualifier = s.qualifier)"
)

LOAD_CATALOG_SQL = f"SELECT table_name, row_key, family, qualifier, value FROM ({LATEST_CELLS_SQL})"

_PATCH_CELLS = (
    "SELECT row_key, patch_id, 'm_properties' AS family, unnest(map_keys(m_properties)) AS qualifier, "
    "unnest(map_values(m_properties)) AS value FROM movie_patches UNION ALL "
    "SELECT row_key, patch_id, 'actors', unnest(map_keys(actors)), unnest(map_values(actors)) FROM movie_patches "
    "UNION ALL SELECT row_key, patch_id, 'directors', unnest(map_keys(directors)), unnest(map_values(directors)) "
    "FROM movie_patches"
)
_PATCH_WINNERS = (
    f"SELECT row_key, family, qualifier, arg_max(value, patch_id) AS value FROM ({_PATCH_CELLS}) GROUP BY ALL"
)
_MOVIE_CELLS = (
    "SELECT row_key, 'm_properties' AS family, unnest(map_keys(m_properties)) AS qualifier, "
    "unnest(map_values(m_properties)) AS value FROM movie UNION ALL "
    "SELECT row_key, 'actors', unnest(map_keys(actors)), unnest(map_values(actors)) FROM movie UNION ALL "
    "SELECT row_key, 'directors', unnest(map_keys(directors)), unnest(map_values(directors)) FROM movie"
)

PATCH_CELL_CHANGES_SQL = (
    f"WITH w AS ({_PATCH_WINNERS}), s AS ({_MOVIE_CELLS}) "
    "SELECT w.row_key, w.family, w.qualifier, s.value AS old_value, w.value AS new_value FROM w "
    "LEFT JOIN s ON s.row_key = w.row_key AND s.family = w.family AND s.qualifier = w.qualifier "
    "WHERE s.value IS NULL OR s.value <> w.value"
)

_MERGED_MOVIE_CELLS = (
    f"WITH w AS ({_PATCH_WINNERS}), s AS ({_MOVIE_CELLS}), c AS ("
    "SELECT row_key, family, qualifier, value FROM w UNION ALL SELECT * FROM s WHERE NOT EXISTS ("
    "SELECT 1 FROM w WHERE w.row_key = s.row_key AND w.family = s.family AND w.qualifier = s.qualifier)), "
    "k AS (SELECT row_key FROM movie UNION SELECT row_key FROM movie_patches) "
)
UPSERT_MOVIE_PATCHES_SQL = (
    _MERGED_MOVIE_CELLS
    + "SELECT k.row_key, "
    + ", ".join(
        f"coalesce((SELECT map_from_entries(list(struct_pack(k := qualifier, v := value))) FROM c "
        f"WHERE c.row_key = k.row_key AND c.family = '{f}'), MAP {{}}) AS {f}"
        for f in MOVIE_FAMILIES
    )
    + " FROM k"
)


def new_catalog(spark: SparkSession, job: str, folder: str | None = None) -> tuple[str, str]:
    """The database for a run of ``job``: returns ``(database, run folder)``.

    Each run has a fresh one, unless ``folder`` names that of an earlier run to go on with.
    """
    folder = (folder or run_folder(spark, job)).rstrip("/")
    name = re.sub(r"\W", "_", os.path.basename(folder), flags=re.ASCII)
    database = f"lexicell_{name}_{zlib.crc32(folder.encode()):08x}"
    catalog.ensure_database(spark, database, f"{folder}/catalog")
    return database, folder


def stage_winners(writes: DataFrame, families: list[tuple[str, str]], folder: str) -> DataFrame:
    """Resolve writes to one winner per cell and keep them as Parquet by table."""
    winners = cells.latest_cells(writes, families)
    winners.write.mode("errorifexists").partitionBy("table_name").parquet(folder)
    return writes.sparkSession.read.parquet(folder)


def stored_families(spark: SparkSession, database: str, families: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The ``(table, family)`` pairs of the declared tables as stored; missing tables are created first."""
    catalog.create_tables(spark, database, families)
    tables = sorted({t for t, _ in families})
    return [(t, f) for t in tables for f in catalog.table_families(spark, database, t)]


def apply_winning_cells(
    spark: SparkSession, database: str, winners: DataFrame, stored: list[tuple[str, str]], folder: str
) -> None:
    """Upsert winning cells into the tables of ``stored``: replace or add cells, keep the rest.

    ``stored`` lists the families that the tables have; quarantining with the
    same list reports the cells of all others. Intermediate rows are staged
    below ``folder``.
    """
    for table in sorted({t for t, _ in stored}):
        table_families = [f for t, f in stored if t == table]
        new_rows = cells.rows_from_cells(winners.where(F.col("table_name") == table), table_families)
        catalog.upsert_wide_table(spark, database, table, new_rows, folder)


def apply_cell_writes(
    spark: SparkSession,
    database: str,
    writes: DataFrame,
    families: list[tuple[str, str]],
    folder: str,
) -> DataFrame:
    """Apply a batch of cell writes to every declared table.

    Writes that cannot be stored are saved with their reason under
    ``folder/quarantine`` and the winners under ``folder/winners``; returns the
    quarantined writes.
    """
    stored = stored_families(spark, database, families)
    bad = save_result(cells.quarantine(writes, families, stored), f"{folder}/quarantine")
    winners = stage_winners(writes, families, f"{folder}/winners")
    apply_winning_cells(spark, database, winners, stored, f"{folder}/tables")
    return bad


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create every declared table, twice, and list the tables' families afterwards."""
    database, _ = new_catalog(spark, "create_table")
    families = cells.declared_families(inputs.column_families(spark, data_dir))
    catalog.create_tables(spark, database, families)
    catalog.create_tables(spark, database, families)
    return catalog.catalog_families(spark, database)


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the declared tables, drop ``movie`` and an absent table, list what is left."""
    database, _ = new_catalog(spark, "drop_table")
    families = cells.declared_families(inputs.column_families(spark, data_dir))
    catalog.create_tables(spark, database, families)
    catalog.drop_table(spark, database, "movie")
    catalog.drop_table(spark, database, "no_such_table")
    return catalog.catalog_families(spark, database)


def load_into(
    spark: SparkSession, database: str, writes: DataFrame, column_families: DataFrame, folder: str
) -> DataFrame:
    """Create the declared tables that are missing and load a batch of cell writes.

    Returns every stored cell of the declared tables afterwards. Loading the
    same batch again leaves the tables as they are.
    """
    families = cells.declared_families(column_families)
    apply_cell_writes(spark, database, writes, families, folder)
    return catalog.table_cells(spark, database, sorted({t for t, _ in families}))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the declared tables in an empty catalogue and load the cell writes."""
    database, folder = new_catalog(spark, "load_catalog")
    writes = inputs.cell_writes(spark, data_dir)
    return load_into(spark, database, writes, inputs.column_families(spark, data_dir), f"{folder}/batch-1")


def upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cell writes to the stored person and movie tables; list all cells after."""
    database, folder = new_catalog(spark, "upsert_cells")
    for table in CATALOG_TABLES:
        catalog.attach_table(spark, database, table, inputs.table_path(data_dir, table))
    families = cells.declared_families(inputs.column_families(spark, data_dir))
    apply_cell_writes(spark, database, inputs.cell_writes(spark, data_dir), families, f"{folder}/batch-1")
    return catalog.table_cells(spark, database, list(CATALOG_TABLES))


def patch_rows(patches: DataFrame, families: list[str]) -> DataFrame:
    """Wide rows holding the winning patch cells; every patched row key gets a row."""
    winners = cells.latest_patch_cells(patches, families)
    rows = cells.rows_from_cells(winners, families)
    keys = patches.select("row_key").distinct()
    return keys.join(rows, "row_key", "left")


def apply_movie_patches(
    spark: SparkSession, database: str, patches: DataFrame, folder: str, table: str = "movie"
) -> None:
    """Merge multi-family patches into ``table``; the highest patch id wins per cell."""
    catalog.finish_replacement(spark, database, table)
    families = catalog.table_families(spark, database, table)
    catalog.upsert_wide_table(spark, database, table, patch_rows(patches, families), folder)


def upsert_movie_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the movie patches into the stored movie table and return the new table."""
    database, folder = new_catalog(spark, "upsert_movie_patches")
    catalog.attach_table(spark, database, "movie", inputs.table_path(data_dir, "movie"))
    apply_movie_patches(spark, database, inputs.movie_patches(spark, data_dir), f"{folder}/stage")
    return catalog.read(spark, database, "movie")


def patch_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie cells that the patches add or change, with old and new values."""
    winners = cells.latest_patch_cells(inputs.movie_patches(spark, data_dir), MOVIE_FAMILIES)
    return cells.cell_changes(inputs.movies(spark, data_dir), winners, MOVIE_FAMILIES).select(
        "row_key", "family", "qualifier", "old_value", "new_value"
    )


def bulk_load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse movie rows from the movie writes of the cell batch."""
    families = cells.declared_families(inputs.column_families(spark, data_dir))
    return cells.bulk_load(inputs.cell_writes(spark, data_dir), families, "movie")


def bulk_load_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse person rows from the person writes of the cell batch."""
    families = cells.declared_families(inputs.column_families(spark, data_dir))
    return cells.bulk_load(inputs.cell_writes(spark, data_dir), families, "person")


def latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning version of each written cell."""
    families = cells.declared_families(inputs.column_families(spark, data_dir))
    return cells.latest_cells(inputs.cell_writes(spark, data_dir), families)


def cell_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes, values and seq range per written cell."""
    families = cells.declared_families(inputs.column_families(spark, data_dir))
    return cells.cell_version_counts(inputs.cell_writes(spark, data_dir), families)


def quarantine_bad_cells(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Invalid writes with their reason, saved as Parquet to ``output`` (default: a run folder)."""
    families = cells.declared_families(inputs.column_families(spark, data_dir))
    bad = cells.quarantine(inputs.cell_writes(spark, data_dir), families)
    return save_result(bad, output or run_folder(spark, "quarantine_bad_cells") + "/quarantine")


def dedupe_cell_writes(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The write log without replays, saved as Parquet to ``output`` (default: a run folder)."""
    log = cells.dedupe_writes(inputs.cell_writes(spark, data_dir))
    return save_result(log, output or run_folder(spark, "dedupe_cell_writes") + "/cell_writes")
