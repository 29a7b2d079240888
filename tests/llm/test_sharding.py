"""Shards hold every row once, without gaps, and nearly the same number of bytes."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from lexicell.llm.sharding import assign_shards, write_shards


def check(rows, texts, shards):
    """Every text is placed once; returns the bytes of each shard."""
    assert sorted(zlib.crc32(t.encode()) for t in texts) == sorted(r.text_crc32 for r in rows)
    slots, held = defaultdict(list), [0] * shards
    for r in rows:
        slots[r.shard].append(r.slot)
        held[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(held) == sum(len(t.encode()) + 8 for t in texts)
    return held


def test_sizes_are_near_equal_with_large_hot_and_empty_texts(spark):
    rng = random.Random(8)
    texts = ["é" * rng.randrange(400) for _ in range(4000)] + ["copy " * 40] * 3000 + [""] * 1000
    texts += ["long " * n for n in (9000, 9000, 4000, 1000)]
    df = spark.createDataFrame([(i, t or None, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, size int, lang string")
    result = assign_shards(df, 24)
    assert result.columns == ["doc_id", "text", "lang", "size", "text_crc32", "shard", "slot"]
    held = check(result.collect(), texts, 24)
    assert max(held) - min(held) < 0.01 * max(held)


def test_small_ranges_split_until_even(spark):
    df = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    rows = assign_shards(df, 3, range_bytes=1000).collect()
    held = check(rows, ["same text"] * 20_000, 3)
    assert max(held) - min(held) <= 17 * 100


def test_repeated_rows_and_few_documents(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "b" * 99)], "doc_id long, text string")
    check(assign_shards(df, 24).collect(), ["a", "a", "", "b" * 99], 24)
    assert assign_shards(df.limit(0), 24).count() == 0


def test_written_shards_hold_the_texts(spark, scratch):
    df = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    write_shards(df, f"{scratch}/shards", 4)
    back = spark.read.parquet(f"{scratch}/shards")
    assert {(r.doc_id, r.text) for r in back.collect()} == {(i, f"text {i}") for i in range(50)}
    assert back.select("shard").distinct().count() == 4
