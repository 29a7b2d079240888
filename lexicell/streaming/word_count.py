"""Keeping regex-token counts up to date while lines arrive.

The running counts live in the stream's state store (a streaming
aggregation in update mode); each micro-batch emits the new totals of the
words it touched, and the sink replaces those words' rows in a counts table.
Because the sink writes totals rather than increments, replaying a batch
after a failure rewrites the same values. For very large vocabularies use
the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicell.operators.words import count_words
from lexicell.sources import catalog


def merge_totals(spark: SparkSession, database: str, table: str, work_folder: str):
    """A ``foreachBatch`` sink replacing the rows of updated words in ``table``."""

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.join(new.select("word"), "word", "left_anti").unionByName(new)

    def apply(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(F.col("word").cast("string").alias("word"), F.col("n").cast("bigint").alias("n"))
        catalog.create_keyed_table(spark, database, table, [("word", "STRING"), ("n", "BIGINT")], "word")
        catalog.upsert_table(spark, database, table, updates, merge, f"{work_folder}/batch-{batch_id}", key="word")

    return apply


def start_word_count_stream(
    spark: SparkSession,
    source: str,
    database: str,
    table: str,
    checkpoint_location: str,
    work_folder: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start counting the ``line`` column of Parquet files arriving at ``source``.

    Returns the running query; with ``available_now`` it stops by itself once
    every file present at start has been processed.
    """
    from lexicell.streaming.upserts import parquet_stream

    lines = parquet_stream(spark, source, max_files_per_trigger).select("line")
    counts = count_words(lines, "regex")
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(merge_totals(spark, database, table, work_folder))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
