"""The word scores equal plain Python ones; the byte model is a distribution and predicts unseen text well."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lexicell.llm.bit_mixing import PAIRS, Mixer, byte_runs, followers
from lexicell.llm.language_model import score_texts


def invented_documents():
    """Made-up texts of words that are built from few syllables, with null, empty, repeated and long ones."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["sol", "ma", "re", "é", "Nox", "vi"]) for _ in range(rng.randrange(1, 9)))
    docs = [(i, " ".join(word() for _ in range(rng.randrange(1, 200))) + "\n") for i in range(400)]
    return docs + [(400, None), (401, ""), (402, " \t"), (5, docs[5][1]), (403, " ".join(word() for _ in range(9000)))]


def test_scores(spark):
    docs = invented_documents()
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, part int")
    rows = score_texts(df, group_bytes=20_000).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [(i, [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None]) for i, t in docs]
    out = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    seen = Counter(w for i, t in tokens if not out(i) for w in t)
    size, kinds = sum(seen.values()), len(seen)
    want = [
        (i, out(i), len(t), sum(seen[w] > 0 for w in t), size, sum(math.log10((seen[w] + 1) / (size + kinds + 1)) for w in t))
        for i, t in tokens
    ]
    got = sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows)
    for a, b in zip(got, sorted(want), strict=True):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5])
    # Unseen text takes less than half the bits that the frequencies of its own bytes would allow.
    texts = {i: (t or "").encode() + b"\x00" for i, t in docs}
    unseen = b"".join(texts[r.doc_id] for r in rows if r.held_out)
    plain = sum(n * math.log10(n / len(unseen)) for n in Counter(unseen).values())
    assert sum(r.score for r in rows if r.held_out) > plain / 2


def plain_followers(runs, counts, run, order, place):
    """How often 0 and 1 came next in runs that agree in their last bytes and the bits before ``place``."""
    span = (1 << (8 * (order + 1))) - 1
    same = [(r >> place & 1, c) for r, c in zip(runs, counts) if (r & span) >> (place + 1) == (run & span) >> (place + 1)]
    return tuple(sum(c for bit, c in same if bit == value) for value in (0, 1))


def test_followers_equal_a_plain_count():
    rng = random.Random(3)
    runs = sorted({int.from_bytes(bytes(rng.choice(b"abq") for _ in range(6))) for _ in range(200)})
    counts = [rng.randrange(4) for _ in runs]
    for order in (2, 5):
        found = followers(np.array(runs, dtype=np.uint64), np.array(counts), order)
        for place, (zeros, ones) in zip(range(7, -1, -1), found, strict=True):
            want = [plain_followers(runs, counts, run, order, place) for run in runs]
            assert list(zip(zeros.tolist(), ones.tolist())) == want


def test_runs_of_bytes():
    """Texts of any length, cut into slices at any place."""
    texts = [b"", b"abcdefgh", b"", b"x", b"yz" * 20]
    data, offsets = np.frombuffer(b"".join(texts), dtype=np.uint8), np.append(0, np.cumsum([len(t) for t in texts]))
    want = [(int.from_bytes((bytes(5) + t + b"\0")[i : i + 6]), n) for n, t in enumerate(texts) for i in range(len(t) + 1)]
    for step in (7, 16, 1000):
        got = [pair for runs, owner in byte_runs(data, offsets, step) for pair in zip(runs.tolist(), owner.tolist())]
        assert got == want


def test_probabilities_of_all_next_bytes_sum_to_one():
    rng = np.random.default_rng(1)
    mixer = Mixer()
    mixer.weights += rng.normal(size=mixer.weights.shape)
    runs = (np.uint64(0x6162636465) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
    found = mixer.log10_probability(runs, rng.integers(0, 3, 256), rng.integers(0, 9, PAIRS))
    assert (10**found).sum() == pytest.approx(1)


def test_scores_do_not_depend_on_how_rows_are_split(spark):
    df = spark.createDataFrame(invented_documents()[:150], "doc_id long, text string")
    one, many = ({(r.doc_id, round(r.score, 6)) for r in score_texts(df.repartition(n), 20_000).collect()} for n in (1, 13))
    assert one == many


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
