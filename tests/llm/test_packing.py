"""Token ids equal the tokenizer's own; sequences are gapless, never overfull and few."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lexicell.llm.packing import TOKENIZER_FILE, best_fit, least_sequences, pack, token_pieces


def check_layout(rows, capacity):
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held)


def test_pieces_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(4)
    parts = ["It's", "été", "́", "ÉTÉ,", "a b", "𝒳", "don't", "'s", "12,5", "ΟΔΟΣ", "x" * 50, "…", "　", "\x00"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "", "\t", "\r\n"]) for _ in range(rng.randrange(80))) for _ in range(60)]
    texts += [None, "", " ", "sol " * 4095, "sol " * 4096, "sol " * 9000]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    got = sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in token_pieces(df, path).collect())
    want = []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 4096):
            part = np.array(ids[k : k + 4096], dtype="<u4")
            want.append((i, k // 4096, k, len(part), zlib.crc32(part.tobytes())))
    assert got == want


def test_packing_in_several_groups(spark):
    rng = random.Random(1)
    rows = [(i, 0, 0, rng.choice([1, 5, 30, 60, 99, 100, rng.randrange(1, 101)]), 7) for i in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    packed = pack(pieces, capacity=100, group_pieces=400).collect()
    assert sorted(r.doc_id for r in packed) == list(range(3000))
    used = check_layout(packed, 100)
    assert used <= 1.01 * least_sequences(np.array([r[3] for r in rows]), 100) + 1
    assert pack(pieces.limit(0)).count() == 0


def test_bound_is_never_above_the_best_packing():
    assert least_sequences(np.array([60, 60, 60]), 100) == 3
    assert least_sequences(np.array([50, 50, 30, 70]), 100) == 2
    lengths = np.array([34, 34, 34, 66, 66, 66, 100, 1])
    assert least_sequences(lengths, 100) <= len(best_fit(lengths, 100)[2]) == 5
