"""Finding where a text corpus mentions any of very many phrases.

Every run of as many words as some phrase has is compared with the phrases by
a 128-bit print. A table of the phrases' prints, of bounded size, first rules
out nearly all runs that are no phrase; what is left is counted per file
before it meets the phrases. The text is read once, however many phrases
there are and however common their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicell.functions.tokens import letter_words
from lexicell.sources.workspace import checkpoint

# Largest size of the table that rules out runs of words; a smaller one lets more of them through.
TABLE_BYTES = 1 << 25
FACTORS = {"a": 0x9E3779B97F4A7C17, "b": 0xC2B2AE3D27D4EB4F}


def _hashes(words: Column) -> list[Column]:
    """Two hashes of every word."""
    return [F.transform(words, lambda w: F.xxhash64(w)).alias("a"), F.transform(words, lambda w: F.xxhash64(w, F.lit(1))).alias("b")]


def _values(column) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of a column of arrays, and where each row's begin and end."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]].view(np.uint64), offsets - offsets[0]


def _runs(batch, sizes):
    """``size, at, prints``: for each size the places of all runs of so many words, with their two prints."""
    hashes = {name: _values(batch.column(name))[0] for name in FACTORS}
    ends = _values(batch.column("a"))[1][1:]
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(hashes["a"]))
    at, sums, power = np.arange(len(left)), {name: np.zeros(len(left), dtype=np.uint64) for name in FACTORS}, dict.fromkeys(FACTORS, 1)
    for size in range(1, max(sizes, default=0) + 1):
        inside = left[at] >= size
        at = at[inside]
        if not len(at):
            return
        for name, factor in FACTORS.items():
            sums[name] = sums[name][inside] + hashes[name][at + size - 1] * np.uint64(power[name])
            power[name] = power[name] * factor % (1 << 64)
        if size in sizes:
            yield size, at, sums


def _slots(prints: np.ndarray, slots: int) -> np.ndarray:
    return (prints >> np.uint64(32)).astype(np.int64) % slots


def _phrase_prints(phrases: DataFrame, sizes: set[int]) -> DataFrame:
    """``phrase, a, b``: the prints of the phrases."""

    def prints(batches):
        for batch in batches:
            begins = _values(batch.column("a"))[1]
            found = {name: np.zeros(batch.num_rows, dtype=np.uint64) for name in FACTORS}
            for size, at, sums in _runs(batch, sizes):
                rows = np.flatnonzero(np.diff(begins) == size)
                for name in FACTORS:
                    found[name][rows] = sums[name][np.searchsorted(at, begins[rows])]
            yield pa.RecordBatch.from_pydict({"phrase": batch.column("phrase")} | {k: v.view(np.int64) for k, v in found.items()})

    return phrases.select("phrase", *_hashes(F.split("phrase", " "))).mapInArrow(prints, "phrase string, a long, b long")


def phrase_counts(lines: DataFrame, phrases: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """How often each phrase stands whole in the lines of each file: ``phrase, path, n``.

    ``lines`` has ``path, words`` and ``phrases`` distinct values of
    ``phrase``, words joined by single spaces.
    """
    sizes = {r[0] for r in phrases.select(F.size(F.split("phrase", " "))).distinct().collect()}
    known = checkpoint(_phrase_prints(phrases, sizes))
    slots = max(1, min(table_bytes, 32 * known.count()))
    prints = known.select(F.explode(F.array("a", "b")).alias("print"))
    taken = prints.select(F.pmod(F.shiftrightunsigned("print", 32), F.lit(slots)).cast("int").alias("slot")).distinct()
    table = np.zeros(slots, dtype=bool)
    table[taken.toArrow()["slot"].to_numpy()] = True
    shared = lines.sparkSession.sparkContext.broadcast((sizes, table))

    def likely(batches):
        sizes, table = shared.value
        for batch in batches:
            begins = _values(batch.column("a"))[1]
            rows, prints = [np.zeros(0, dtype=np.int64)], {name: [np.zeros(0, dtype=np.uint64)] for name in FACTORS}
            for _, at, sums in _runs(batch, sizes):
                found = np.flatnonzero(table[_slots(sums["a"], len(table))])
                found = found[table[_slots(sums["b"][found], len(table))]]
                rows.append(np.searchsorted(begins, at[found], side="right") - 1)
                for name in FACTORS:
                    prints[name].append(sums[name][found])
            path = batch.column("path").take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_pydict({"path": path} | {k: np.concatenate(v).view(np.int64) for k, v in prints.items()})

    runs = lines.select("path", *_hashes(F.col("words"))).mapInArrow(likely, "path string, a long, b long")
    counts = runs.groupBy("a", "b", "path").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(known, ["a", "b"]).select("phrase", "path", "n")


def title_mentions(lines: DataFrame, movies: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Movie titles that lines mention: ``title, n_movies, n_mentions, n_files``.

    Titles and lines compare by their lower-cased words of letters, marks and
    digits. Mentions may overlap but never span two lines. Copies of a line
    count once.
    """
    title = F.array_join(letter_words(F.col("m_properties")["m_name"]), " ")
    titles = movies.select(title.alias("title")).where("title <> ''").groupBy("title")
    titles = checkpoint(titles.agg(F.count(F.lit(1)).alias("n_movies")))
    distinct_lines = lines.where("line IS NOT NULL").select("path", "offset", "line").dropDuplicates(["path", "offset"])
    words = distinct_lines.select("path", letter_words("line").alias("words"))
    by_file = phrase_counts(words, titles.select(F.col("title").alias("phrase")), table_bytes)
    counts = by_file.groupBy("phrase").agg(F.sum("n").alias("n_mentions"), F.count(F.lit(1)).alias("n_files"))
    return titles.join(counts.withColumnRenamed("phrase", "title"), "title").select(
        "title", "n_movies", "n_mentions", "n_files"
    )
