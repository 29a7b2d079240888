"""Sorted value lists per key, built from chunks so a hot key sorts in parallel.

Values of a key are first grouped by their first characters (a chunk) and
sorted per (key, chunk), which spreads a key holding a large share of all
rows over many tasks; the final step per key only concatenates the sorted
chunks in chunk order. Because chunks are prefixes, chunk order followed by
value order is the code-point order of the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Code points of the value prefix that forms a chunk.
CHUNK_PREFIX = 2


def sorted_lists(rows: DataFrame, key: str, value: str, alias: str, count_alias: str | None = None) -> DataFrame:
    """Per ``key``: the non-NULL ``value``s in ascending order as ``alias``.

    With ``count_alias`` the number of rows of the key, NULL values included,
    is returned too.
    """
    chunk = F.substring(F.col(value), 1, CHUNK_PREFIX)
    parts = rows.groupBy(key, chunk.alias("_chunk")).agg(
        F.sort_array(F.collect_list(value)).alias("_values"), F.count(F.lit(1)).alias("_rows")
    )
    ordered = F.sort_array(F.collect_list(F.struct("_chunk", "_values")))
    aggs = [F.flatten(F.transform(ordered, lambda p: p["_values"])).alias(alias)]
    if count_alias:
        aggs.append(F.sum("_rows").cast("bigint").alias(count_alias))
    return parts.groupBy(key).agg(*aggs)


def task_count(df: DataFrame, rows: int, rows_per_task: int) -> int:
    """How many tasks keep to ``rows_per_task``, so that a task's memory does not grow with the input."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_task))
