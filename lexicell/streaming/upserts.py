"""Applying cell writes and movie patches to catalogue tables as they arrive.

Per cell, the highest version wins whatever the arrival order: the seq of a
cell write, or the patch id of a patch. Stored values have no version and
lose to any write. The winning version of every cell written so far is kept
in a versions table next to the catalogue tables, so a late write with a
lower version is recognised and dropped.

Each micro-batch resolves its own winners, keeps those that beat the stored
versions, applies them to the tables and only then records the new versions.
A batch replayed after a failure therefore re-applies the same cells, which
changes nothing that was already written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicell.operators import cells
from lexicell.plans.loading import apply_winning_cells, stored_families
from lexicell.sources import catalog

VERSION_COLUMNS = ["table_name", "row_key", "family", "qualifier", "value", "version"]


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def newer_than_stored(spark: SparkSession, database: str, versions_table: str, winners: DataFrame) -> DataFrame:
    """Winners whose ``(version, value)`` beats the recorded version of their cell."""
    if not catalog.table_exists(spark, database, versions_table):
        return winners
    seen = catalog.read_touched(spark, database, versions_table, winners).select(
        *cells.CELL_KEY, F.col("value").alias("_seen_value"), F.col("version").alias("_seen_version")
    )
    joined = winners.join(seen, cells.CELL_KEY, "left")
    newer = F.col("_seen_version").isNull() | (
        F.struct("version", "value") > F.struct(F.col("_seen_version"), F.col("_seen_value"))
    )
    return joined.where(newer).select(*VERSION_COLUMNS)


def record_versions(
    spark: SparkSession, database: str, versions_table: str, applied: DataFrame, folder: str
) -> None:
    """Store ``applied`` as the current versions of their cells."""
    catalog.create_keyed_table(
        spark,
        database,
        versions_table,
        [("table_name", "STRING"), ("row_key", "STRING"), ("family", "STRING"), ("qualifier", "STRING"),
         ("value", "STRING"), ("version", "BIGINT")],
        "row_key",
    )

    def merge(old, new):
        kept = old.join(new.select(*cells.CELL_KEY), cells.CELL_KEY, "left_anti")
        return kept.select(*VERSION_COLUMNS).unionByName(new.select(*VERSION_COLUMNS))

    catalog.upsert_table(spark, database, versions_table, applied.select(*VERSION_COLUMNS), merge, folder)


def cell_write_sink(
    spark: SparkSession,
    database: str,
    families: list[tuple[str, str]],
    work_folder: str,
    versions_table: str = "cell_versions",
):
    """A ``foreachBatch`` sink applying cell writes; those that cannot be stored go to ``work_folder``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        folder = f"{work_folder}/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        stored = stored_families(spark, database, families)
        _stage(cells.quarantine(batch, families, stored), f"{folder}/quarantine")
        winners = _stage(
            cells.latest_cells(batch, families).withColumnRenamed("seq", "version"), f"{folder}/winners"
        )
        effective = _stage(newer_than_stored(spark, database, versions_table, winners), f"{folder}/effective")
        apply_winning_cells(spark, database, effective, stored, f"{folder}/tables")
        record_versions(spark, database, versions_table, effective, f"{folder}/versions")

    return apply


def patch_sink(
    spark: SparkSession, database: str, work_folder: str, table: str = "movie", versions_table: str = "patch_versions"
):
    """A ``foreachBatch`` sink merging movie patches into ``table``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        folder = f"{work_folder}/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        catalog.finish_replacement(spark, database, table)
        families = catalog.table_families(spark, database, table)
        latest = cells.latest_patch_cells(batch, families).select(
            F.lit(table).alias("table_name"),
            "row_key",
            "family",
            "qualifier",
            "value",
            F.col("patch_id").alias("version"),
        )
        winners = _stage(latest, f"{folder}/winners")
        effective = _stage(newer_than_stored(spark, database, versions_table, winners), f"{folder}/effective")
        keys = _stage(batch.select("row_key").distinct(), f"{folder}/keys")
        rows = keys.join(cells.rows_from_cells(effective, families), "row_key", "left")
        catalog.upsert_wide_table(spark, database, table, rows, f"{folder}/tables")
        record_versions(spark, database, versions_table, effective, f"{folder}/versions")

    return apply


def parquet_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None):
    """A streaming read of the Parquet files arriving at ``source``, a folder or a path pattern.

    The schema is taken from the files present.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_stream(
    spark: SparkSession,
    source: str,
    sink,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Stream the Parquet files at ``source`` into ``sink`` with a checkpoint."""
    stream = parquet_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_location).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
