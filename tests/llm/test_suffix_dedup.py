"""Repeated 50-byte strings are removed exactly as a brute-force search finds them."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from lexicell.llm import suffix_dedup, windows
from lexicell.llm.suffix_dedup import remove_repeats


def brute_force(docs, width):
    first = {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            first.setdefault(data[i : i + width], doc_id)
    out = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - width + 1):
            if first[data[i : i + width]] < doc_id:
                gone[i : i + width] = [True] * width
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def invented_documents():
    """Made-up texts that share passages, with null, empty, equal, repetitive and long ones."""
    rng = random.Random(3)
    words = ["sol", "mare", "été", "nox", "via", "lux", "aa", "b", "\x00", "terra,"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [prose(40) for _ in range(5)]
    docs = [(i, prose(rng.randrange(60)) + rng.choice(shared)[rng.randrange(40) :] + prose(20)) for i in range(60)]
    docs += [(60, None), (61, ""), (62, docs[0][1]), (63, docs[0][1]), (64, "a" * 300), (65, "a" * 120)]
    docs += [(66, "zyx" * 60), (67, prose(30000)), (68, shared[0] * 3), (-5, shared[1]), (69, "\x00" * 90)]
    return docs


def test_equals_brute_force(spark):
    docs = invented_documents()
    for group_bytes in (1 << 20, 4000):
        df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, part string")
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(df, group_bytes=group_bytes).collect()}
        assert got == brute_force(docs, 50)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_with_the_same_id_keep_their_text(spark):
    text = " ".join(str(n * n) for n in range(40))
    df = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    left = sorted((r.doc_id, r.kept_text) for r in remove_repeats(df).collect())
    assert left == [(1, text), (1, text), (2, "")]


def test_common_line_spreads_over_suffix_arrays(spark, monkeypatch):
    """Made-up texts around one line; some hold more of each other than that."""
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    line, more = prose(30), [prose(15) for _ in range(100)]
    docs = [(i, prose(40) + rng.choice(more) + line + rng.choice(more) + prose(40)) for i in range(1500)]
    inner, most = suffix_dedup._repeats_in_bucket, 2 * windows.HOT

    def bounded(table, width):
        lots = np.frombuffer(b"".join(table["lots"].to_pylist()), np.uint8)
        assert np.bincount(lots).max() < most
        return inner(table, width)

    monkeypatch.setattr(suffix_dedup, "_repeats_in_bucket", bounded)
    rows = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == brute_force(docs, 50)


def test_anchors_are_dealt_evenly():
    data = np.random.default_rng(7).integers(97, 123, 200000, dtype=np.uint8)
    _, _, hashes, _ = windows.anchor_runs(data, np.array([0, len(data)]), 50, 16)
    sizes = [len(x.as_py()) for x in windows.anchor_rows(0, hashes, 32)["anchors"]]
    assert len(sizes) == 32 and max(sizes) < 2 * min(sizes)
