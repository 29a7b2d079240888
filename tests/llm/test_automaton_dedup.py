"""Repeated word windows are removed exactly as a brute-force search finds them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from lexicell.llm import automaton_dedup, windows
from lexicell.llm.automaton_dedup import remove_repeats


def brute_force(docs, width):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    seen = Counter(tuple(w[k : k + width]) for _, w in split for k in range(len(w) - width + 1))
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - width + 1):
            if seen[tuple(words[k : k + width])] > 1:
                gone.update(range(k, k + width))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def invented_documents():
    """Made-up texts that share passages, with null, empty, equal, repetitive and long ones."""
    rng = random.Random(5)
    words = ["sol", "mare", "été", "nox", "via x", "lux", "aa", "b", "a-word-of-more-than-sixteen-bytes", "terra,"]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    shared = [prose(50) for _ in range(5)]
    join = lambda w: "".join(x + rng.choice([" ", "\n", "\t ", " \x0b"]) for x in w)
    docs = [(i, join(prose(rng.randrange(60)) + rng.choice(shared)[rng.randrange(20) :] + prose(20))) for i in range(60)]
    docs += [(60, None), (61, " \n"), (62, docs[0][1]), (62, docs[0][1]), (64, "a " * 300), (65, "b " * 35), (66, "c " * 34)]
    return docs + [(67, join(prose(9000))), (68, join(shared[0] * 2)), (69, "x y z " * 40), (70, "one")]


def test_equals_brute_force(spark):
    docs = invented_documents()
    for group_bytes in (1 << 20, 4000):
        df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, words string")
        rows = remove_repeats(df, group_bytes=group_bytes).collect()
        assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in rows) == brute_force(docs, 35)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_line_spreads_over_automata(spark, monkeypatch):
    """Made-up texts around one line; some hold more of each other than that."""
    rng = random.Random(6)
    prose = lambda n: " ".join(str(rng.randrange(10**5)) for _ in range(n))
    line, more = prose(20), [prose(12) for _ in range(100)]
    docs = [(i, f"{prose(20)} {rng.choice(more)} {line} {rng.choice(more)} {prose(20)}") for i in range(1500)]
    inner, most = automaton_dedup._repeats, 2 * windows.HOT

    def bounded(table, width):
        lots = np.frombuffer(b"".join(table["lots"].to_pylist()), np.uint8)
        assert np.bincount(lots).max() < most
        return inner(table, width)

    monkeypatch.setattr(automaton_dedup, "_repeats", bounded)
    rows = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in rows) == brute_force(docs, 35)
