"""A toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios.

A text is the set of its byte n-grams in lower case. Each n-gram's feature
value is its log-count ratio between toxic and other documents, and a logistic
regression over these values gives the score. Every n-gram whose ratio stands
out from chance has a weight, whether it speaks for toxicity or against it, so
the model grows with what the sample shows. Scoring a corpus is one table
lookup per byte.

The model is fitted on a bounded sample of labelled documents
(``labelled.SAMPLE_ROWS`` unless given) and sees no id, language or source. A
null text counts as an empty one and gets a score like any other. Rows that
repeat are scored alike. Without any labels every score is one half. Columns
other than ``doc_id`` and ``text`` are ignored by scoring and kept by the
filter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicell.llm.labelled import SAMPLE_ROWS, held_out, labelled_sample
from lexicell.llm.textarrays import arrow_schema, distinct, text_buffer, text_slices
from lexicell.sources.inputs import read_table
from lexicell.sources.workspace import checkpoint

THRESHOLD = 0.3
SIZES = (4, 5, 6)
SLOT_BITS = 20
# N-grams are hashed for so many bytes at a time, as their arrays take many times the room of the text.
STRETCH = 1 << 17
# N-gram counts are added up in so many blocks of slots.
BLOCKS = 64
COUNT_SCHEMA = "block int, label int, n long, counts binary"
LEAST_CLARITY = 3.0
EMPTY_SHARE = 20
# The regression goes through so many sampled documents at a time.
PART_ROWS = 512

# Letters in lower case; digits alike; other ASCII characters as a space.
_PLAIN = np.full(256, 32, dtype=np.uint8)
_PLAIN[65:91] = np.arange(97, 123)
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[48:58] = 48
_PLAIN[128:] = np.arange(128, 256)


@dataclass
class Model:
    """``feature`` maps a slot to its feature (0: none), ``weight`` has one entry per feature."""

    feature: np.ndarray
    weight: np.ndarray
    bias: float


def gram_slots(data: np.ndarray):
    """The hashed slots of all n-grams in ``data``, as ``(place of the first, slots)`` for one stretch and size after another."""
    eights = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    for start in range(0, len(eights), STRETCH):
        stretch = eights[start : start + STRETCH].copy()
        for size in SIZES:
            gram = stretch & np.uint64((1 << (8 * size)) - 1)
            gram *= np.uint64(0x9E3779B97F4A7C15 ^ (size << 8))
            gram >>= np.uint64(64 - SLOT_BITS)
            yield start, gram.view(np.int64)


def _present(column, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(text, feature)`` pairs, for slots that ``chosen`` maps to a feature above 0."""
    data, offsets = text_buffer(column)
    gap = 8
    spaced = np.insert(_PLAIN[data], np.repeat(offsets[:-1], gap), 32)
    spaced = np.append(spaced, np.full(gap, 32, dtype=np.uint8))
    begins = offsets[:-1] + gap * np.arange(len(offsets) - 1)
    pairs = []
    for start, slots in gram_slots(spaced):
        found = chosen[slots]
        at = np.flatnonzero(found)
        doc = np.searchsorted(begins, start + at, side="right") - 1
        pairs.append(distinct(doc * len(chosen) + found[at]))
    pairs = distinct(np.concatenate(pairs))
    return np.divmod(pairs, len(chosen))


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS, least_clarity: float = LEAST_CLARITY) -> Model:
    """Fit the classifier on at most ``limit`` labelled documents.

    An n-gram gets a weight if its log-count ratio is at least
    ``least_clarity`` standard errors away from zero, on either side.
    """
    slots = 1 << SLOT_BITS
    sample = checkpoint(labelled_sample(docs, labels, "toxic", limit).coalesce(8))

    def count(batches):
        counts, sizes = np.zeros((2, slots), dtype=np.int32), [0, 0]
        every = np.arange(slots, dtype=np.int32)
        for batch in text_slices(batches, 1 << 18):
            toxic = batch.column("label").to_numpy().astype(bool)
            doc, slot = _present(batch.column("text"), every)
            for k in (0, 1):
                np.add.at(counts[k], slot[toxic[doc] == k], np.int32(1))
                sizes[k] += int((toxic == k).sum())
        for k in (0, 1):
            blocks = [x.tobytes() for x in np.split(counts[k], BLOCKS)]
            columns = {"block": range(BLOCKS), "label": [k] * BLOCKS, "n": [sizes[k]] * BLOCKS, "counts": blocks}
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema(COUNT_SCHEMA))

    def telling(table):
        counts, sizes = np.ones((2, slots // BLOCKS)), np.ones(2)
        for row in table.to_pylist():
            counts[row["label"]] += np.frombuffer(row["counts"], dtype=np.int32)
            sizes[row["label"]] += row["n"]
        ratio = np.log(counts[1] / sizes[1]) - np.log(counts[0] / sizes[0])
        clarity = ratio / np.sqrt(1 / counts[0] + 1 / counts[1])
        found = np.flatnonzero(np.abs(clarity) >= least_clarity)
        slot = found + table["block"][0].as_py() * (slots // BLOCKS)
        return pa.table({"slot": pa.array(slot, pa.int32()), "ratio": pa.array(ratio[found])})

    # Only n-grams that get a weight reach the driver, not the tables of all counts.
    counted = sample.mapInArrow(count, COUNT_SCHEMA)
    weighed = counted.groupBy("block").applyInArrow(telling, "slot int, ratio double").toArrow().sort_by("slot")
    best, ratio = weighed["slot"].to_numpy(), weighed["ratio"].to_numpy()
    chosen = np.zeros(slots, dtype=np.int32)
    chosen[best] = np.arange(1, len(best) + 1)

    def present(batches):
        for batch in text_slices(batches, 1 << 20):
            doc, feature = _present(batch.column("text"), chosen)
            rows = np.split(feature.astype(np.int32), np.searchsorted(doc, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "features": pa.array([x.tobytes() for x in rows], pa.binary())})

    rows = sample.mapInArrow(present, "label int, features binary").toArrow()
    if not len(rows) or not len(best):
        return Model(chosen, np.zeros(len(best) + 1), 0.0)
    label = rows["label"].to_numpy().astype(np.float64)
    parts = []
    for batch in rows.to_batches(max_chunksize=PART_ROWS):
        data, offsets = text_buffer(batch.column("features"))
        parts.append((np.diff(offsets) // 4, data.view(np.int32)))
    # Empty texts count as clean examples, or one could score high for lack of any evidence.
    empty = np.zeros(len(label) // EMPTY_SHARE + 1, dtype=np.int64)
    parts.append((empty, np.zeros(0, dtype=np.int32)))
    value = np.append(0.0, ratio)
    weight, bias = _logistic(parts, value, np.append(label, empty))
    return Model(chosen, weight * value, bias)


def _logistic(parts, value, label, steps: int = 200, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows by Adam steps over all of them.

    Each part holds the number of features of every row and then the features,
    row after row. Only one part at a time is spread out in memory.
    """
    weight = np.zeros(len(value) + 1)
    mean, spread = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, steps + 1):
        scaled, slope, first = weight[:-1] * value, np.zeros_like(weight), 0
        for sizes, feature in parts:
            row = np.repeat(np.arange(len(sizes)), sizes)
            score = np.bincount(row, scaled[feature], len(sizes)) + weight[-1]
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label[first : first + len(sizes)]
            slope[:-1] += np.bincount(feature, error[row], len(value))
            slope[-1] += error.sum()
            first += len(sizes)
        slope[:-1] *= value
        slope /= len(label)
        slope[:-1] += penalty * weight[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weight -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weight[:-1], float(weight[-1])


def toxicity_scores(column, model: Model) -> np.ndarray:
    """The probability that each text is toxic."""
    doc, feature = _present(column, model.feature)
    score = np.bincount(doc, model.weight[feature], len(column)) + model.bias
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def score_toxicity(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches):
        for batch in text_slices(batches, 1 << 20):
            score = toxicity_scores(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "score": pa.array(score),
                    "predicted": pa.array((score >= threshold).astype(np.int32)),
                }
            )

    scored = docs.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double, predicted int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in text_slices(batches, 1 << 20):
            yield batch.filter(pa.array(toxicity_scores(batch.column("text"), shared.value) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
