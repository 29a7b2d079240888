"""Saving job results: a Parquet copy plus the text report derived from it.

The result is computed once and written as Parquet below the run folder; the
text report is then written from that copy and the copy is returned. Later
reads of the result therefore never recompute the job, and the lineage of
the returned DataFrame is a plain Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from lexicell.sources.sinks import write_lines


def save_result(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder`` and return a DataFrame reading it back."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def save_with_report(
    df: DataFrame, folder: str, line: str | Column, order_by=None, mode: str = "overwrite", report_path=None
) -> DataFrame:
    """Save ``df`` under ``folder/result`` and its text lines under ``folder/report``.

    ``report_path`` overrides where the lines go; ``mode`` applies to them.
    """
    saved = save_result(df, f"{folder}/result")
    write_lines(saved, line, report_path or f"{folder}/report", mode=mode, order_by=order_by)
    return saved
