"""Scores of every document under a word model and a byte model learned from the corpus.

The word model is add-one smoothed: :func:`score_texts` counts lower-case
words and one end per document. Groups of documents send the distinct words
they hold to hash buckets, which return the training counts, so neither the
vocabulary nor the corpus passes through one place.

The byte model of :mod:`lexicell.llm.bit_mixing` works the same way: groups
send their distinct runs of six bytes to cells, which add them up, and get the
runs' log-probabilities back. What it knows grows with the corpus and is never
in one place. Its weights adapt on one training document in ``TUNING``, with
counts taken from the others; the scores use the counts of all. Its score covers
the text's bytes as they are and its end.

A null text counts as an empty one, which is just an end. Rows that repeat are
counted and scored once each. A row without an id is left out. Columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicell.llm import windows
from lexicell.llm.bit_mixing import PAIRS, Mixer, byte_runs, pair_hash
from lexicell.llm.labelled import held_out
from lexicell.llm.textarrays import (
    arrow_schema,
    lower_ascii,
    packed_columns,
    read_longs,
    runs_of_equal,
    sorted_texts,
    split_by_bucket,
    unpacked_columns,
    word_hashes,
    word_spans,
)
from lexicell.sources.inputs import read_table
from lexicell.sources.workspace import checkpoint

FOLDS, FOLD = 7, 2
TUNING = 16
GROUP_BYTES = 4 << 20
# Runs of bytes are dealt to this many cells; a cell answers this many groups of documents at a time.
CELLS = 128
GROUPS_PER_LOT = 512
ROUNDS = 2
END = np.uint64(0x5851F42D4C957F2D)

ASKED_SCHEMA = "runs boolean, bucket long, part int, items binary, counts binary, tuning binary"
COUNT_SCHEMA = "bucket long, part int, found binary, new_words long, new_tokens long"
CELL_SCHEMA = "bucket long, items binary, counts binary, tuning binary"
PAIR_SCHEMA = "pair long, counts long, tuning long"
TUNED_SCHEMA = "weights binary, gates binary, refined binary, cells binary"
PRICED_SCHEMA = "bucket long, lot long, items binary, prices binary"
REPLY_SCHEMA = "bucket long, part int, found binary"
SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, known_score double, score double"


def _trains(ids: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(str(i).encode()) % FOLDS != FOLD for i in ids.tolist()], dtype=bool)


def _tunes(ids: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(str(i).encode()) // FOLDS % TUNING == 0 for i in ids.tolist()], dtype=bool)


def _group_words(ids, data, offsets):
    """A group's distinct tokens, which of them each place holds, and where each document's places begin."""
    data = lower_ascii(data)
    starts, ends, begins = word_spans(data, offsets)
    tokens = np.insert(word_hashes(data, starts, ends), begins[1:], END)
    begins = begins + np.arange(len(begins))
    distinct, place = np.unique(tokens, return_inverse=True)
    return distinct, place, begins


def _group_runs(data, offsets, kinds) -> tuple[np.ndarray, np.ndarray]:
    """A group's distinct runs of bytes, and how often each occurs in documents of kind 1 and 2."""
    keys, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for runs, owner in byte_runs(data, offsets):
        key = np.sort((runs << np.uint64(2)) | kinds[owner])
        begins, ends = runs_of_equal(key)
        keys.append(key[begins])
        counts.append(ends - begins)
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    run, place = np.unique(keys >> np.uint64(2), return_inverse=True)
    kind = keys & np.uint64(3)
    return run, np.stack([np.bincount(place, counts * (kind == k), len(run)).astype(np.int64) for k in (1, 2)])


def _run_sums(data, offsets, run, value) -> np.ndarray:
    """For each text the sum of the values of its runs of bytes; ``run`` is sorted and holds them all."""
    sums = np.zeros(len(offsets) - 1)
    for runs, owner in byte_runs(data, offsets):
        # A run takes 48 bits and the slice has fewer than 2**16 texts, so one sort brings equal runs together.
        key = np.sort((runs << np.uint64(16)) | (owner - owner[0]).astype(np.uint64))
        begins, ends = runs_of_equal(key >> np.uint64(16))
        found = value[np.searchsorted(run, key[begins] >> np.uint64(16))]
        part = np.bincount((key & np.uint64(0xFFFF)).astype(np.int64), np.repeat(found, ends - begins))
        sums[owner[0] : owner[0] + len(part)] += part
    return sums


def asked_items(grouped, groups: int) -> DataFrame:
    """What each group of documents holds, with its counts in training: words by bucket and runs of bytes by cell."""

    def ask(table: pa.Table) -> pa.Table:
        ids, data, offsets = sorted_texts(table)
        part, train = table["part"][0].as_py(), _trains(ids)
        rows = []

        def add(runs, items, keys, buckets, counts, tuning):
            order, present, cuts = split_by_bucket(keys, buckets)
            for k, a, b in zip(present, cuts, cuts[1:]):
                at = order[a:b]
                packed = {"items": items[at].tobytes(), "counts": counts[at].tobytes(), "tuning": tuning[at].tobytes()}
                rows.append({"runs": runs, "bucket": int(k), "part": part, **packed})

        distinct, place, begins = _group_words(ids, data, offsets)
        counts = np.bincount(place[np.repeat(train, np.diff(begins))], minlength=len(distinct))
        add(False, distinct, distinct, groups, counts, np.zeros((len(distinct), 0)))
        run, counts = _group_runs(data, offsets, np.where(train, 1 + _tunes(ids), 0).astype(np.uint64))
        add(True, run, pair_hash(run), CELLS, *counts)
        return packed_columns(pa.Table.from_pylist(rows, schema=arrow_schema(ASKED_SCHEMA)), ["items"], ["counts", "tuning"])

    return grouped.applyInArrow(ask, ASKED_SCHEMA)


def word_counts(asked: DataFrame) -> DataFrame:
    """Per group and bucket, the training counts of the group's words in ascending order of their hashes."""

    def add_up(table: pa.Table) -> pa.Table:
        table = unpacked_columns(table, ["items"], ["counts"])
        words, counts = read_longs(table["items"], np.uint64), read_longs(table["counts"])
        distinct, place = np.unique(words, return_inverse=True)
        total = np.bincount(place, counts, len(distinct)).astype(np.int64)
        ends = np.cumsum([len(x) // 8 for x in table["items"].to_pylist()])
        found = [total[place[a:b]].tobytes() for a, b in zip(np.append(0, ends), ends)]
        first = np.arange(len(found)) == 0
        replies = pa.table(
            {
                "bucket": table["bucket"],
                "part": table["part"],
                "found": pa.array(found, pa.binary()),
                "new_words": first * int((total > 0).sum()),
                "new_tokens": first * int(total.sum()),
            }
        )
        return packed_columns(replies, [], ["found"])

    words = asked.where("not runs").select("bucket", "part", "items", "counts")
    return words.groupBy("bucket").applyInArrow(add_up, COUNT_SCHEMA)


def run_totals(asked: DataFrame) -> DataFrame:
    """Per cell its distinct runs of bytes in ascending order, with their counts outside and in tuning documents."""

    def merge(table: pa.Table) -> pa.Table:
        table = unpacked_columns(table, ["items"], ["counts", "tuning"])
        run, place = np.unique(read_longs(table["items"], np.uint64), return_inverse=True)
        row = {"bucket": table["bucket"][0].as_py(), "items": run.tobytes()}
        for name in ("counts", "tuning"):
            row[name] = np.bincount(place, read_longs(table[name]), len(run)).astype(np.int64).tobytes()
        return packed_columns(pa.Table.from_pylist([row], schema=arrow_schema(CELL_SCHEMA)), ["items"], ["counts", "tuning"])

    lots = asked.where("runs").groupBy("bucket", F.floor(F.col("part") / GROUPS_PER_LOT)).applyInArrow(merge, CELL_SCHEMA)
    return lots.groupBy("bucket").applyInArrow(merge, CELL_SCHEMA)


def _cells(batches):
    """The runs, counts and tuning counts of each cell."""
    for batch in batches:
        for start in range(batch.num_rows):
            table = unpacked_columns(pa.Table.from_batches([batch.slice(start, 1)]), ["items"], ["counts", "tuning"])
            yield table["bucket"][0].as_py(), read_longs(table["items"], np.uint64), read_longs(table["counts"]), read_longs(table["tuning"])


def pair_counts(totals: DataFrame) -> np.ndarray:
    """How often each pair of bytes occurs outside tuning documents, and in them."""

    def pairs(batches):
        for _, run, *counts in _cells(batches):
            pair = (run & np.uint64(PAIRS - 1)).astype(np.int64)
            found = np.stack([np.bincount(pair, c, PAIRS).astype(np.int64) for c in counts])
            present = np.flatnonzero(found.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (present, *found[:, present])], schema=arrow_schema(PAIR_SCHEMA))

    # At most 2**16 rows.
    table = totals.mapInArrow(pairs, PAIR_SCHEMA).groupBy("pair").agg(F.sum("counts").alias("counts"), F.sum("tuning").alias("tuning")).toArrow()
    found = np.zeros((2, PAIRS), dtype=np.int64)
    found[:, table["pair"].to_numpy()] = table["counts"].to_numpy(), table["tuning"].to_numpy()
    return found


def fit_mixer(totals: DataFrame, pairs: np.ndarray) -> Mixer:
    """Weights and refinement, adapted online in every cell and averaged by what each has seen, in ``ROUNDS`` turns."""
    mixer = Mixer()
    for _ in range(ROUNDS):

        def adapt(batches, start=mixer):
            for _, run, counts, tuning in _cells(batches):
                own = Mixer(start.weights.copy(), start.refined.copy())
                gates, cells = own.adapt(run, tuning, counts, pairs[0])
                row = {"weights": own.weights, "gates": gates, "refined": own.refined, "cells": cells}
                yield pa.RecordBatch.from_pylist([{k: v.tobytes() for k, v in row.items()}], schema=arrow_schema(TUNED_SCHEMA))

        # One row of a fixed size for each of the CELLS cells.
        rows = totals.orderBy("bucket").mapInArrow(adapt, TUNED_SCHEMA).toArrow().to_pylist()

        def average(name, seen, before):
            read = lambda row, column: np.frombuffer(row[column]).reshape(len(before), -1)
            weight = sum(read(row, seen) for row in rows)
            return np.where(weight > 0, sum(read(row, seen) * read(row, name) for row in rows) / np.maximum(weight, 1), before)

        mixer = Mixer(average("weights", "gates", mixer.weights), average("refined", "cells", mixer.refined))
    return mixer


def run_prices(asked: DataFrame, totals: DataFrame, groups: int) -> DataFrame:
    """Per group and cell, the log10 probabilities of the group's runs of bytes in ascending order."""
    pairs = pair_counts(totals)
    mixer, lots = fit_mixer(totals, pairs), -(-groups // GROUPS_PER_LOT)

    def price(batches):
        for cell, run, counts, tuning in _cells(batches):
            prices = mixer.log10_probability(run, counts + tuning, pairs.sum(axis=0)).astype(np.float32)
            row = {"bucket": cell, "items": run.tobytes(), "prices": prices.tobytes()}
            for lot in range(lots):
                yield pa.RecordBatch.from_pylist([{**row, "lot": lot}], schema=arrow_schema(PRICED_SCHEMA))

    def reply(asked: pa.Table, priced: pa.Table) -> pa.Table:
        run, prices = read_longs(priced["items"], np.uint64), read_longs(priced["prices"], np.float32)
        items = unpacked_columns(asked, ["items"], [])["items"].to_pylist()
        found = [prices[np.searchsorted(run, np.frombuffer(x, np.uint64))].tobytes() for x in items]
        return pa.table({"bucket": asked["bucket"], "part": asked["part"], "found": pa.array(found, pa.binary())})

    lot = F.floor(F.col("part") / GROUPS_PER_LOT).alias("lot")
    requests = asked.where("runs").select("bucket", lot, "part", "items").groupBy("bucket", "lot")
    priced = totals.mapInArrow(price, PRICED_SCHEMA).groupBy("bucket", "lot")
    return requests.cogroup(priced).applyInArrow(lambda a, b: packed_columns(reply(a, b), [], ["found"]), REPLY_SCHEMA)


def score_texts(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Both models' log10 probabilities of every document.

    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (word model) and ``score`` (byte
    model).
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    groups = windows.group_count(docs, group_bytes)
    grouped = windows.grouped_texts(docs, groups).groupBy("part")
    asked = checkpoint(asked_items(grouped, groups))
    counts = checkpoint(word_counts(asked))
    vocabulary, tokens = counts.agg(F.sum("new_words"), F.sum("new_tokens")).first()
    prices = run_prices(asked, checkpoint(run_totals(asked)), groups)
    reply = ["part", "bucket", "found"]
    replies = counts.select(*reply, F.lit(False).alias("runs")).union(prices.select(*reply, F.lit(True)))

    def score(key, table, known):
        ids, data, offsets = sorted_texts(table)
        known = unpacked_columns(known.sort_by("bucket"), [], ["found"])
        distinct, place, begins = _group_words(ids, data, offsets)
        order, _, _ = split_by_bucket(distinct, groups)
        count = np.zeros(len(distinct), dtype=np.int64)
        count[order] = read_longs(known.filter(pc.invert(known["runs"]))["found"])
        run, _ = _group_runs(data, offsets, np.zeros(len(ids), dtype=np.uint64))
        order, _, _ = split_by_bucket(pair_hash(run), CELLS)
        price = np.zeros(len(run))
        price[order] = read_longs(known.filter(known["runs"])["found"], np.float32)
        count = count[place]
        add = lambda values, at: np.diff(np.append(0, np.cumsum(values))[at])
        return pa.table(
            {
                "doc_id": ids,
                "n_tokens": np.diff(begins),
                "n_known": add(count > 0, begins),
                "known_score": np.add.reduceat(np.log10(count + 1.0), begins[:-1]),
                "score": _run_sums(data, offsets, run, price),
            }
        )

    scored = grouped.cogroup(replies.groupBy("part")).applyInArrow(score, SCORE_SCHEMA)
    all_tokens = F.lit(float((tokens or 0) + (vocabulary or 0) + 1))
    return scored.select(
        "doc_id",
        held_out("doc_id", FOLDS, FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tokens or 0).cast("long").alias("train_tokens"),
        (F.col("known_score") - F.col("n_tokens") * F.log10(all_tokens)).alias("base_score"),
        "score",
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under the word and the byte model."""
    return score_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
