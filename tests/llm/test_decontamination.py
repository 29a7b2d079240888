"""Benchmark items are found when copied whole, reordered or interrupted, and not by chance."""

from __future__ import annotations

import random

import numpy as np

from lexicell.llm.decontamination import drop_leaked, find_leaks, tile_texts


def test_tiles_take_the_longest_passages_first():
    item = np.arange(20, dtype=np.uint64)
    doc = np.concatenate([item[12:], [99], item[:12], [98], item[3:9]]).astype(np.uint64)
    assert tile_texts(item, doc, 3) == [12, 8]
    assert tile_texts(item, item[:2], 3) == []


def test_leaks(spark):
    rng = random.Random(6)
    prose = lambda n: [rng.choice("abcdefgh") + rng.choice(["sol", "mare", "été"]) + rng.choice("xyzuvw") for _ in range(n)]
    items = [prose(40) for _ in range(30)]
    text = lambda *parts: " ".join(w for p in parts for w in p)
    docs = [
        (0, text(prose(50), items[0], prose(50))),
        (1, text(items[1][20:], prose(30), items[1][:20])),
        (2, text(items[2][:14], ["x"], items[2][15:30], ["y"], items[2][31:]).upper().replace("É", "é") + "!"),
        (3, text(prose(9000))),
        (4, text(items[4][:15], prose(100))),
        (5, None),
        (6, ""),
        (0, text(items[0])),
        (7, text(items[7] * 40, items[8])),
    ]
    rows = [(i, text(w), "x") for i, w in enumerate(items)] + [(90, None, "x"), (91, "one two", "x"), (92, "", None)]
    benchmark = spark.createDataFrame(rows, "item_id long, text string, doc_id string")
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    found = find_leaks(df, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (0, 0), (1, 1), (2, 2), (7, 7), (7, 8)]
    kept = drop_leaked(df, benchmark)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert find_leaks(df, benchmark.limit(0)).count() == 0
    assert find_leaks(df.limit(0), benchmark).count() == 0
