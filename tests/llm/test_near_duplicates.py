"""Groups of near-duplicates equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re

from lexicell.llm.near_duplicates import keep_one_of_each, near_duplicates


def brute_force(docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append((i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    group = {i: i for i, _ in sets}
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {x: low if g == high else g for x, g in group.items()}
    return {i: (len(s), group[i], group[i] == i) for i, s in sets}


def invented_documents():
    """Made-up texts: chains of ever more edited copies, short ones, a shared passage, null and empty ones."""
    rng = random.Random(7)
    word = lambda: rng.choice("abcdefghij") + rng.choice(["sol", "Mare", "ÉTÉ", "nox"]) + rng.choice("xyz")
    shared = [word() for _ in range(60)]
    texts = []
    for _ in range(12):
        words = [word() for _ in range(rng.choice([3, 7, 9, 14, 40, 200, 500]))]
        for _ in range(12):
            texts.append(" ".join(words))
            for _ in range(max(1, len(words) // 90)):
                words[rng.randrange(len(words))] = word()
    texts += [" ".join(shared + [word() for _ in range(rng.randrange(10, 90))]) for _ in range(40)]
    texts += [None, "", " \n", "Sol", "sol", "sol nox", texts[0].upper(), texts[0], "b " * 30, "b " * 6, texts[99] * 50]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_equals_all_pairs(spark):
    docs = invented_documents()
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, key int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df).collect()}
    want = brute_force(docs)
    assert got == want
    kept = keep_one_of_each(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if w[2]}


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "A b c d e f")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1)]
