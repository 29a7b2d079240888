"""Turning raw file bodies into lines.

Two readers share one line-splitting rule: CRLF and lone CR count as LF, one
final LF does not start another line, and lines inside are kept even when
empty. :func:`scan_lines` behaves like a file reader: it skips marker and
hidden files (base name starting with ``_`` or ``.``) and drops a leading
byte-order mark. :func:`split_lines` splits every body as it is.

Each body is one row, so splitting happens inside the scan stage with no
shuffle; line numbers come from the position in the split array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"


def _lines_of(body: Column) -> Column:
    unified = F.regexp_replace(body, r"\r\n?", "\n")
    without_final = F.regexp_replace(unified, r"\n\z", "")
    return F.split(without_final, "\n")


def split_lines(files: DataFrame, id_col: str = "file_id", body_col: str = "content") -> DataFrame:
    """One row per line of every non-empty body: ``file_id, line_no, line``."""
    bodies = files.where(F.col(body_col).isNotNull() & (F.col(body_col) != ""))
    exploded = bodies.select(F.col(id_col), F.posexplode(_lines_of(F.col(body_col))).alias("pos", "line"))
    return exploded.select(id_col, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def is_hidden_path(path: Column | str) -> Column:
    """True when the base name (after the last '/') starts with '_' or '.'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"([^/]*)\z", 1).rlike(r"^[_.]")


def scan_lines(
    files: DataFrame, id_col: str = "file_id", path_col: str = "path", body_col: str = "content"
) -> DataFrame:
    """Lines as a file reader sees them: ``file_id, line_no, line``.

    Marker and hidden files and NULL bodies are skipped, one leading
    byte-order mark is dropped, and an empty body gives no lines.
    """
    body = F.col(body_col)
    cleaned = F.when(body.startswith(BOM), F.expr(f"substring({body_col}, 2)")).otherwise(body)
    visible = files.where(body.isNotNull() & ~is_hidden_path(path_col)).select(
        F.col(id_col), cleaned.alias("_body")
    )
    return split_lines(visible, id_col=id_col, body_col="_body")


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files as ``path, line`` rows with Spark's text reader.

    The reader splits large files across tasks, ends lines at LF, CRLF or
    CR, skips files whose names start with ``_`` or ``.``, and drops a
    byte-order mark at the start of a file.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
