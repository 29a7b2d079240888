"""Cells of a sparse wide-column table: validation, versions, rows and merges.

A cell is ``(table_name, row_key, family, qualifier)`` with a string value.
Writes arrive as a log of cell writes with a ``seq`` giving write order; the
highest ``seq`` wins, and at equal ``seq`` the greater value in UTF-8 byte
order. A stored table has one row per row key and one ``MAP<STRING,STRING>``
column per column family.

The declared families are schema: they are checked to be few, read to the
driver once and used as literal predicates, so validating a write never joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["table_name", "row_key", "family", "qualifier"]
WRITE_FIELDS = ["table_name", "row_key", "family", "qualifier", "value"]
# Upper bound on declared (table, family) pairs read to the driver.
MAX_DECLARED_FAMILIES = 10_000
# Column order of the standard catalogue tables.
STANDARD_FAMILIES = {"movie": ["m_properties", "actors", "directors"], "person": ["p_properties"]}



def empty_map() -> Column:
    """An empty ``MAP<STRING,STRING>`` literal."""
    return F.create_map().cast("map<string,string>")


def declared_families(column_families: DataFrame) -> list[tuple[str, str]]:
    """The distinct declared ``(table_name, family)`` pairs, after a size check."""
    pairs = column_families.select("table_name", "family").where(
        F.col("table_name").isNotNull() & F.col("family").isNotNull()
    ).distinct()
    rows = pairs.limit(MAX_DECLARED_FAMILIES + 1).collect()
    if len(rows) > MAX_DECLARED_FAMILIES:
        raise ValueError(f"more than {MAX_DECLARED_FAMILIES} declared families")
    return sorted((r["table_name"], r["family"]) for r in rows)


def families_of(families: list[tuple[str, str]], table: str) -> list[str]:
    """Families declared for ``table``, standard ones first in their usual order."""
    declared = {f for t, f in families if t == table}
    standard = [f for f in STANDARD_FAMILIES.get(table, []) if f in declared]
    return standard + sorted(declared - set(standard))


def _pair_in(families: list[tuple[str, str]]) -> Column:
    if not families:
        return F.lit(False)
    return F.array("table_name", "family").isin(*[F.array(F.lit(t), F.lit(f)) for t, f in families])


def invalid_reason(families: list[tuple[str, str]], stored: list[tuple[str, str]] | None = None) -> Column:
    """Why a write cannot be stored, or NULL when it is valid.

    ``null_field`` when a target field or the value is NULL, ``unknown_table``
    when the table is not declared, ``unknown_family`` when the family is not
    declared for that table. With ``stored``, the families that the tables
    really have, ``missing_family`` when a declared family has no column there.
    Comparisons are exact.
    """
    tables = sorted({t for t, _ in families})
    any_null = F.lit(False)
    for c in WRITE_FIELDS:
        any_null = any_null | F.col(c).isNull()
    table_known = F.col("table_name").isin(*tables) if tables else F.lit(False)
    reason = (
        F.when(any_null, F.lit("null_field"))
        .when(~table_known, F.lit("unknown_table"))
        .when(~_pair_in(families), F.lit("unknown_family"))
    )
    return reason if stored is None else reason.when(~_pair_in(stored), F.lit("missing_family"))


def valid_writes(writes: DataFrame, families: list[tuple[str, str]]) -> DataFrame:
    """Writes that can be stored."""
    return writes.where(invalid_reason(families).isNull())


def quarantine(
    writes: DataFrame, families: list[tuple[str, str]], stored: list[tuple[str, str]] | None = None
) -> DataFrame:
    """One row per distinct write that cannot be stored: ``write_id, reason``.

    Replays share a write_id and are equal, so de-duplicating the two small
    columns suffices.
    """
    reason = invalid_reason(families, stored)
    return writes.select("write_id", reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()


def dedupe_writes(writes: DataFrame) -> DataFrame:
    """One row per write_id; replays are equal in every column."""
    return writes.dropDuplicates(["write_id"])


def latest_cells(writes: DataFrame, families: list[tuple[str, str]], version: str = "seq") -> DataFrame:
    """The winning write of each cell: ``table_name, row_key, family, qualifier, value, seq``.

    ``max(struct(seq, value))`` orders by seq, then value; it aggregates
    partially in each map task, so a hot cell ships one candidate per task.
    """
    best = (
        valid_writes(writes, families)
        .groupBy(*CELL_KEY)
        .agg(F.max(F.struct(F.col(version).alias("v"), F.col("value").alias("value"))).alias("best"))
    )
    return best.select(*CELL_KEY, F.col("best.value").alias("value"), F.col("best.v").alias(version))


def cell_version_counts(writes: DataFrame, families: list[tuple[str, str]]) -> DataFrame:
    """Per written cell: distinct write ids, distinct values, lowest and highest seq."""
    return (
        valid_writes(writes, families)
        .groupBy(*CELL_KEY)
        .agg(
            F.countDistinct("write_id").alias("n_writes"),
            F.countDistinct("value").alias("n_values"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def rows_from_cells(cells: DataFrame, families: list[str]) -> DataFrame:
    """Group unique cells of one table into wide rows: ``row_key`` plus a map per family.

    Families without cells in a row are empty maps. Cells must be unique per
    ``(row_key, family, qualifier)``, as after :func:`latest_cells`.
    """
    aggs = [
        F.map_from_entries(
            F.collect_list(F.when(F.col("family") == f, F.struct(F.col("qualifier"), F.col("value"))))
        ).alias(f)
        for f in families
    ]
    known = cells.where(F.col("family").isin(*families)) if families else cells.limit(0)
    return known.groupBy("row_key").agg(*aggs)


def bulk_load(writes: DataFrame, families: list[tuple[str, str]], table: str) -> DataFrame:
    """Wide rows of ``table`` built from the winning writes of a batch."""
    winners = latest_cells(writes.where(F.col("table_name") == table), families)
    return rows_from_cells(winners, families_of(families, table))


def merge_rows(old: DataFrame, new: DataFrame, families: list[str]) -> DataFrame:
    """Upsert wide rows: cells of ``new`` replace or add to those of ``old``.

    Cells of ``old`` that ``new`` does not set are kept; rows only in ``new``
    are created with empty maps for families it does not set. The join is on
    ``row_key``; when ``old`` is a table bucketed by row key, only ``new``
    shuffles.
    """
    o = old.select("row_key", *[F.col(f).alias(f"_old_{f}") for f in families])
    n = new.select("row_key", *[F.col(f).alias(f"_new_{f}") for f in families])
    joined = o.join(n, "row_key", "full")
    merged = [
        F.map_zip_with(
            F.coalesce(F.col(f"_old_{f}"), empty_map()),
            F.coalesce(F.col(f"_new_{f}"), empty_map()),
            lambda k, a, b: F.coalesce(b, a),
        ).alias(f)
        for f in families
    ]
    return joined.select("row_key", *merged)


def _tagged_entry(family: str):
    """Map entry -> ``struct(family, qualifier, value)``, for ``transform``."""
    return lambda e: F.struct(F.lit(family).alias("family"), e["key"].alias("qualifier"), e["value"].alias("value"))


def _tagged_key(family: str):
    """Map key -> ``struct(family, q)``, for ``transform``."""
    return lambda k: F.struct(F.lit(family).alias("family"), k.alias("q"))


def family_cells(rows: DataFrame, families: list[str], table: str | None = None) -> DataFrame:
    """One row per map entry: ``[table_name,] row_key, family, qualifier, value``.

    All families are unpacked by one generator, so the table is scanned once.
    """
    entries = F.concat(*[F.transform(F.map_entries(f), _tagged_entry(f)) for f in families])
    head = [F.lit(table).alias("table_name")] if table is not None else []
    return rows.select(*head, "row_key", F.inline(entries))


def family_entries(rows: DataFrame, families: list[str], descending: bool = True) -> DataFrame:
    """Entries of each family in qualifier byte order, with ``pos`` from 0.

    Columns: ``row_key, family, pos, qualifier, value``.
    """
    def positioned(family: str):
        return lambda e, i: F.struct(
            F.lit(family).alias("family"),
            i.cast("int").alias("pos"),
            e["key"].alias("qualifier"),
            e["value"].alias("value"),
        )

    entries = F.concat(
        *[F.transform(F.sort_array(F.map_entries(f), asc=not descending), positioned(f)) for f in families]
    )
    return rows.select("row_key", F.inline(entries))


def family_profile(rows: DataFrame, families: list[str], table: str) -> DataFrame:
    """Per family: rows, filled rows, cells, distinct qualifiers and widest row."""
    per_row = rows.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(f).alias("family"), F.size(f).cast("bigint").alias("cells")) for f in families]
            )
        )
    )
    sizes = per_row.groupBy("family").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("cells") > 0, 1)).alias("n_filled"),
        F.sum("cells").cast("bigint").alias("n_cells"),
        F.max("cells").cast("bigint").alias("max_cells"),
    )
    keys = rows.select(
        F.inline(
            F.concat(
                *[F.transform(F.map_keys(f), _tagged_key(f)) for f in families]
            )
        )
    )
    distinct_keys = keys.distinct().groupBy("family").agg(F.count(F.lit(1)).alias("n_qualifiers"))
    return (
        sizes.join(distinct_keys, "family", "left")
        .select(
            F.lit(table).alias("table_name"),
            "family",
            "n_rows",
            "n_filled",
            "n_cells",
            F.coalesce("n_qualifiers", F.lit(0)).cast("bigint").alias("n_qualifiers"),
            F.coalesce("max_cells", F.lit(0)).cast("bigint").alias("max_cells"),
        )
    )


def property_coverage(rows: DataFrame, family: str, table: str) -> DataFrame:
    """Per qualifier of ``family``: rows holding it and rows where it is empty."""
    entries = rows.select(F.explode(family).alias("qualifier", "value"))
    return entries.groupBy("qualifier").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("value") == "", 1)).alias("n_empty")
    ).select(F.lit(table).alias("table_name"), "qualifier", "n_rows", "n_empty")


def patch_cells(patches: DataFrame, families: list[str], version: str = "patch_id") -> DataFrame:
    """Unpack multi-family patches into versioned cells.

    ``row_key, family, qualifier, value, <version>``; NULL or empty maps set
    nothing.
    """
    entries = F.concat(
        *[F.transform(F.map_entries(F.coalesce(F.col(f), empty_map())), _tagged_entry(f)) for f in families]
    )
    return patches.select("row_key", F.col(version), F.inline(entries))


def latest_patch_cells(patches: DataFrame, families: list[str], version: str = "patch_id") -> DataFrame:
    """Winning patch value per cell (highest ``version``): ``row_key, family, qualifier, value, <version>``."""
    cells = patch_cells(patches, families, version)
    best = cells.groupBy("row_key", "family", "qualifier").agg(
        F.max(F.struct(F.col(version).alias("v"), F.col("value").alias("value"))).alias("best")
    )
    return best.select(
        "row_key", "family", "qualifier", F.col("best.value").alias("value"), F.col("best.v").alias(version)
    )


def cell_changes(stored: DataFrame, winners: DataFrame, families: list[str]) -> DataFrame:
    """Cells that ``winners`` add or change: ``row_key, family, qualifier, old_value, new_value``.

    The stored value is looked up in the stored row's map after a join on
    ``row_key``, so stored rows are never exploded.
    """
    old = stored.select("row_key", *[F.col(f).alias(f"_old_{f}") for f in families])
    joined = winners.join(old, "row_key", "left")
    lookup = F.lit(None).cast("string")
    for f in families:
        lookup = F.when(F.col("family") == f, F.col(f"_old_{f}")[F.col("qualifier")]).otherwise(lookup)
    changed = joined.select(
        "row_key", "family", "qualifier", lookup.alias("old_value"), F.col("value").alias("new_value")
    )
    return changed.where(F.col("old_value").isNull() | (F.col("old_value") != F.col("new_value")))
