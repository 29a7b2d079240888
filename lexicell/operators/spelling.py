"""Finding misspellings: rare words one edit away from far more frequent ones.

Two words that differ by one replaced character are equal without it, and a
word with one character too many is the other word without it. Each word
therefore meets its neighbours under prints of itself without one character.
A group only has to name its most frequent word: whoever is not far rarer than
that one has no suggestion there. No pairs are formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicell.sources.workspace import checkpoint

# Prints are values of the word as a polynomial at four points, modulo this prime.
PRIME = (1 << 31) - 1
POINTS = (1_254_300_119, 731_905_427, 1_902_116_873, 388_470_251)
# Characters that one task, and one step within it, takes prints of.
TASK_CHARS = 1 << 20
STEP_CHARS = 1 << 17


def _powers(point: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``point``."""
    powers = np.ones(1, dtype=np.int64)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * pow(point, len(powers), PRIME) % PRIME])
    return powers[:n]


def shortened_prints(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``row, at, a, b``: 124-bit prints of each word whole (``at`` 0) and without its character ``at``.

    Sums up to and after each character give all prints of a word in one pass,
    so the work grows with its length and not with the square of it.
    """
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes)
    row = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(row)) - (ends - sizes)[row]
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    values = []
    for point in POINTS:
        powers = _powers(point, int(sizes.max()))
        here = np.append(0, np.cumsum(codes * powers[at] % PRIME))
        moved = np.append(0, np.cumsum(codes * powers[np.maximum(at - 1, 0)] % PRIME))
        before = here[:-1] - here[ends - sizes][row]
        after = moved[ends][row] - moved[1:]
        values.append(np.append(here[ends] - here[ends - sizes], before + after) % PRIME)
    a, b = (values[i] << 31 | values[i + 1] for i in (0, 2))
    return np.append(np.arange(len(words)), row), np.append(np.zeros(len(words), dtype=np.int64), at + 1), a, b


def _steps(ids: list[int], words: list[str]):
    """The words in steps of about ``STEP_CHARS`` characters."""
    start = size = 0
    for i, word in enumerate(words):
        size += len(word)
        if size >= STEP_CHARS or i + 1 == len(words):
            yield np.array(ids[start : i + 1]), words[start : i + 1]
            start, size = i + 1, 0


def _prints(batches):
    for batch in batches:
        for ids, words in _steps(batch.column("id").to_pylist(), batch.column("word").to_pylist()):
            row, at, a, b = shortened_prints(words)
            yield pa.RecordBatch.from_pydict({"id": ids[row], "at": at, "a": a, "b": b})


def suggestions(counts: DataFrame, factor: float) -> DataFrame:
    """Words with a word one edit away that occurs at least ``factor`` times as often.

    ``word, n, suggestion, n_suggestion``: the most frequent such word, ties by
    the smallest. ``counts`` has distinct ``word`` with ``n``; ``factor`` must
    be above 1. An edit inserts, deletes or replaces one code point.

    Words are numbered from the most frequent to the least, so that only
    numbers travel, however long a word is.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1")
    ranked = counts.where("word <> ''").orderBy(F.col("n").desc(), "word")
    ranked = checkpoint(ranked.withColumn("id", F.monotonically_increasing_id()))
    chars = ranked.agg(F.sum(F.char_length("word"))).first()[0] or 0
    dealt = ranked.select("id", "word").repartition(1 + chars // TASK_CHARS)
    prints = dealt.mapInArrow(_prints, "id long, at long, a long, b long")
    prints = checkpoint(prints.select("id", "at", F.struct("a", "b").alias("rest")))
    shorter = prints.where("at > 0")

    replaced = shorter.groupBy("rest", "at").agg(F.min("id").alias("best"), F.max("id").alias("last"))
    replaced = shorter.join(replaced.where("best < last").drop("last"), ["rest", "at"]).select("id", "best")
    whole = prints.where("at = 0").select(F.col("id").alias("whole"), "rest")
    inserted = shorter.groupBy("rest").agg(F.min("id").alias("best")).join(whole, "rest").select("whole", "best")
    deleted = shorter.join(whole, "rest").select("id", "whole")

    best = replaced.union(inserted).union(deleted).where("best < id").groupBy("id").agg(F.min("best").alias("best"))
    other = ranked.select(F.col("id").alias("best"), F.col("word").alias("suggestion"), F.col("n").alias("n_suggestion"))
    found = ranked.join(best, "id").join(other, "best")
    return found.where(F.col("n_suggestion") >= F.lit(factor) * F.col("n")).select("word", "n", "suggestion", "n_suggestion")
