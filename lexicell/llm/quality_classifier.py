"""A quality classifier: boosted trees over statistics of each document.

The statistics come from a histogram of each text's bytes and its words, so
one pass over the corpus computes and scores them. The model is fitted on a
bounded sample of labelled documents (``labelled.SAMPLE_ROWS`` unless given)
and sees no id, language or source.

A null text counts as an empty one and gets a score like any other. Rows that
repeat are scored alike. Without any labels every score is one half. Columns
other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lexicell.llm import boosted_trees
from lexicell.llm.labelled import SAMPLE_ROWS, held_out, labelled_sample
from lexicell.llm.textarrays import text_buffer, text_slices, word_spans
from lexicell.sources.inputs import read_table

THRESHOLD = 0.7

CLASSES = {
    "line_break": b"\n",
    "space": b" \t",
    "upper": bytes(range(65, 91)),
    "lower": bytes(range(97, 123)),
    "digit": b"0123456789",
    "sentence_end": b".?",
    "comma": b",;",
    "exclamation": b"!",
    "bar": b"|",
    "markup": b"<>{}[]\\/=_~^`",
    "symbol": b"#*$%&@+",
    "quote": b"\"'()",
    "dash": b"-:",
    "control": bytes([*range(9), *range(11, 32), 127]),
    "beyond_ascii": bytes(range(128, 256)),
}


def document_statistics(column) -> np.ndarray:
    """One row of statistics per text: shares of character classes, and lengths of the text, its words and lines."""
    data, offsets = text_buffer(column)
    n, sizes = len(column), np.diff(offsets)
    doc = np.repeat(np.arange(n, dtype=np.int32) * 256, sizes)
    bytes_of = np.bincount(doc + data, minlength=n * 256).reshape(n, 256)
    filled = np.maximum(sizes, 1)
    shares = [bytes_of[:, list(members)].sum(axis=1) / filled for members in CLASSES.values()]
    starts, ends, word_offsets = word_spans(data, offsets)
    words = np.diff(word_offsets)
    letters = np.append(0, np.cumsum(ends - starts))[word_offsets]
    long = np.append(0, np.cumsum(ends - starts > 12))[word_offsets]
    lines = bytes_of[:, 10] + 1
    frequent = np.sort(bytes_of, axis=1)[:, ::-1] / filled[:, None]
    return np.stack(
        [
            *shares,
            np.log1p(sizes),
            np.diff(letters) / np.maximum(words, 1),
            np.diff(long) / np.maximum(words, 1),
            words / lines,
            frequent[:, 0],
            frequent[:, :8].sum(axis=1),
        ],
        axis=1,
    )


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> boosted_trees.Forest:
    """Fit the trees on at most ``limit`` labelled documents."""

    def statistics(batches):
        for batch in text_slices(batches):
            rows = document_statistics(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"statistics": pa.array(list(rows), pa.list_(pa.float64())), "label": batch.column("label")})

    sample = labelled_sample(docs, labels, "quality", limit)
    table = sample.mapInArrow(statistics, "statistics array<double>, label int").toArrow()
    width = len(CLASSES) + 6
    rows = table["statistics"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    if not len(rows):
        return boosted_trees.Forest(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    label = table["label"].to_numpy()
    order = np.lexsort((*rows.T, label))
    return boosted_trees.fit(rows[order], label[order].astype(np.float64))


def score_quality(docs: DataFrame, forest: boosted_trees.Forest, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document."""

    def scores(batches):
        for batch in text_slices(batches):
            score = forest.probability(document_statistics(batch.column("text")))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "score": pa.array(score),
                    "predicted": pa.array((score >= threshold).astype(np.int32)),
                }
            )

    scored = docs.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double, predicted int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
