"""File sinks for job results.

Reports are written as plain text, one record per line, with Spark's text
writer: nothing is quoted or escaped, so an empty word stays an empty field.
Sorted outputs are range-partitioned by ``orderBy`` and written without
``coalesce(1)``: part files are in key order and each is written by its own
task, so no single task has to hold the whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAVE_MODES = ("overwrite", "errorifexists", "append", "ignore")


def _check_mode(mode: str) -> str:
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    return mode


def write_kv(
    df: DataFrame, key: str, value: str, path: str, mode: str = "overwrite", sort: bool = True, in_ranges: bool = False
) -> None:
    """Write ``key<TAB>value`` lines, ascending by ``key`` when ``sort`` is set.

    The sort uses the key column's own type, so numeric keys sort numerically
    and strings in UTF-8 byte order. ``mode='errorifexists'`` fails before
    anything is written when ``path`` already exists. ``in_ranges`` is for
    rows that ``repartitionByRange`` has laid out by ``key``.
    """
    if sort:
        df = df.sortWithinPartitions(key) if in_ranges else df.orderBy(key)
    line = F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
    df.select(line.alias("value")).write.mode(_check_mode(mode)).text(path)


def write_lines(df: DataFrame, line: str | Column, path: str, mode: str = "overwrite", order_by=None) -> None:
    """Write one text line per row from column ``line``, optionally sorted first. NULL gives no line."""
    col = F.col(line) if isinstance(line, str) else line
    df = df.where(col.isNotNull())
    out = df.orderBy(*order_by) if order_by else df
    out.select(col.cast("string").alias("value")).write.mode(_check_mode(mode)).text(path)


def read_kv(spark, path: str, key_type: str = "string", value_type: str = "bigint") -> DataFrame:
    """Read back ``key<TAB>value`` lines written by :func:`write_kv`.

    The key is everything before the last tab, so keys may hold tabs.
    """
    raw = spark.read.text(path)
    pattern = r"(?s)^(.*)\t([^\t]*)$"
    return raw.select(
        F.regexp_extract("value", pattern, 1).cast(key_type).alias("key"),
        F.regexp_extract("value", pattern, 2).cast(value_type).alias("value"),
    )
