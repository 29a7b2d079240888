"""Streaming jobs run over the files of an input table until it is consumed.

Each job streams one input table of the data folder, a single file or a folder
of part files, keeps its checkpoint and tables in a fresh run folder, waits
until every file present at start is processed and returns the resulting table.
``max_files`` bounds the files that one micro-batch takes; by default a batch
takes all that are there. ``folder`` names a run folder of the caller's choice: a
later call with the same one, also after a stop, goes on from the files that the
earlier one finished. Applications that take turns must share a metastore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicell.operators import cells
from lexicell.plans.loading import CATALOG_TABLES, new_catalog
from lexicell.sources import catalog, inputs
from lexicell.streaming import upserts
from lexicell.streaming.word_count import start_word_count_stream


def streaming_word_count(
    spark: SparkSession, data_dir: str, max_files: int | None = None, folder: str | None = None
) -> DataFrame:
    """Regex-token counts kept up to date from ``text_lines`` read as a stream."""
    database, folder = new_catalog(spark, "streaming_word_count", folder)
    source = inputs.arriving_files(data_dir, "text_lines")
    query = start_word_count_stream(
        spark, source, database, "word_counts", f"{folder}/checkpoint", f"{folder}/batches", max_files
    )
    query.awaitTermination()
    return catalog.read(spark, database, "word_counts")


def streaming_cell_upsert(
    spark: SparkSession, data_dir: str, max_files: int | None = None, folder: str | None = None
) -> DataFrame:
    """Cell writes applied to the stored tables as a stream; every cell afterwards."""
    database, folder = new_catalog(spark, "streaming_cell_upsert", folder)
    for table in CATALOG_TABLES:
        catalog.attach_table(spark, database, table, inputs.table_path(data_dir, table))
    families = cells.declared_families(inputs.column_families(spark, data_dir))
    sink = upserts.cell_write_sink(spark, database, families, f"{folder}/batches")
    source = inputs.arriving_files(data_dir, "cell_writes")
    query = upserts.start_stream(spark, source, sink, f"{folder}/checkpoint", max_files)
    query.awaitTermination()
    return catalog.table_cells(spark, database, list(CATALOG_TABLES))


def streaming_patch_upsert(
    spark: SparkSession, data_dir: str, max_files: int | None = None, folder: str | None = None
) -> DataFrame:
    """Movie patches merged into the stored movie table as a stream."""
    database, folder = new_catalog(spark, "streaming_patch_upsert", folder)
    catalog.attach_table(spark, database, "movie", inputs.table_path(data_dir, "movie"))
    sink = upserts.patch_sink(spark, database, f"{folder}/batches")
    source = inputs.arriving_files(data_dir, "movie_patches")
    query = upserts.start_stream(spark, source, sink, f"{folder}/checkpoint", max_files)
    query.awaitTermination()
    return catalog.read(spark, database, "movie")
