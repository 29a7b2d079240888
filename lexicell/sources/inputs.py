"""Reading the raw input tables of a data folder.

Every input is one Parquet table per name under a folder given by the caller.
Reading with an explicit column list lets Catalyst prune the scan to the
columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def arriving_files(data_dir: str, name: str) -> str:
    """A pattern for streaming table ``name``, be it one file or a folder of part files.

    Spark streams a plain path only if it is a folder; a pattern may match either.
    """
    return table_path(data_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines as read from text files: ``path, offset, line``."""
    return read_table(spark, data_dir, "text_lines", ["path", "offset", "line"])


def text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole raw files: ``file_id, path, content, modified_at``."""
    return read_table(spark, data_dir, "text_files")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored movie rows: ``row_key, m_properties, actors, directors``."""
    return read_table(spark, data_dir, "movie", ["row_key", "m_properties", "actors", "directors"])


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored person rows: ``row_key, p_properties``."""
    return read_table(spark, data_dir, "person", ["row_key", "p_properties"])


def cell_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell write log."""
    return read_table(spark, data_dir, "cell_writes")


def column_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared families: ``table_name, family``."""
    return read_table(spark, data_dir, "column_families", ["table_name", "family"])


def movie_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-family movie updates."""
    return read_table(spark, data_dir, "movie_patches")
