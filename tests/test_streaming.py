"""Streams give the batch result whatever the batching, order or restarts."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from lexicell.operators import words
from lexicell.plans import loading, streams
from lexicell.sources import inputs
from lexicell.streaming import upserts


def _split(df, folder, parts, order_by):
    """Write ``df`` as ``parts`` Parquet files, in ``order_by`` order, one file per part."""
    os.makedirs(folder, exist_ok=True)
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order_by)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + ".parquet"))


def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch):
    for name in ("text_lines", "cell_writes", "movie_patches", "movie", "person", "column_families"):
        table = inputs.read_table(spark, small_dir, name)
        table.repartition(3).write.parquet(inputs.table_path(scratch, name))

    def rows(df):
        return sorted(map(str, df.collect()))

    counted = words.count_words(inputs.text_lines(spark, small_dir), "regex")
    assert rows(streams.streaming_word_count(spark, scratch, max_files=2)) == rows(counted)
    assert rows(streams.streaming_cell_upsert(spark, scratch, max_files=2)) == rows(loading.upsert_cells(spark, small_dir))
    patched = streams.streaming_patch_upsert(spark, scratch, max_files=2)
    merged = loading.upsert_movie_patches(spark, small_dir)
    assert {r["row_key"]: tuple(r)[1:] for r in patched.collect()} == {r["row_key"]: tuple(r)[1:] for r in merged.collect()}


@pytest.mark.parametrize(
    "job, table, last_step, written",
    [
        (streams.streaming_cell_upsert, "cell_writes", (upserts, "record_versions"), False),
        (streams.streaming_patch_upsert, "movie_patches", (upserts, "record_versions"), True),
    ],
)
def test_a_stopped_run_goes_on_in_its_folder(spark, small_dir, scratch, monkeypatch, job, table, last_step, written):
    """The first run stops before or after the last write of its batch; more files arrive before the next."""
    for name in {"movie", "person", "column_families"}:
        inputs.read_table(spark, small_dir, name).write.parquet(inputs.table_path(scratch, name))
    rows = inputs.read_table(spark, small_dir, table)
    halves = [rows.where(F.pmod(F.hash(*rows.columns[:2]), F.lit(2)) == half) for half in (0, 1)]
    halves[0].write.parquet(inputs.table_path(scratch, table))
    module, name = last_step
    step = getattr(module, name)

    def stop(*args, **kwargs):
        if written:
            step(*args, **kwargs)
        raise RuntimeError("stopped")

    folder = os.path.join(scratch, "run")
    with monkeypatch.context() as patch:
        patch.setattr(module, name, stop)
        with pytest.raises(StreamingQueryException):
            job(spark, scratch, folder=folder)
    halves[1].write.mode("append").parquet(inputs.table_path(scratch, table))
    rows = lambda df: sorted(repr([sorted(x.items()) if isinstance(x, dict) else x for x in r]) for r in df.collect())
    got = rows(job(spark, scratch, folder=folder))
    assert got == rows(job(spark, scratch)) and len(got) > 0
    finished = glob.glob(f"{folder}/checkpoint/commits/[0-9]*")
    job(spark, scratch, folder=folder)
    assert glob.glob(f"{folder}/checkpoint/commits/[0-9]*") == finished
