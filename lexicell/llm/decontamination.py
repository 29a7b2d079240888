"""Finding documents that hold benchmark items, by greedy string tiling.

Documents and benchmark items meet in shared runs of ``TILE`` words. Where the
shared runs could cover enough of an item, the two texts are tiled: the
longest common passages that do not overlap are marked first, found with
running Karp-Rabin hashes over ever shorter lengths. An item counts as leaked
when its tiles cover at least ``LEAST_COVERAGE`` of its words, so passages
that were reordered or interrupted are caught too.

The benchmark is dealt to blocks of half ``BLOCK_BYTES`` of text on average,
each broadcast in turn, so its size is not limited. Words compare in lower case
without the punctuation around them. Items of fewer than ``TILE`` words cannot
be told from chance and never count as leaked. Null and empty texts hold
nothing. Rows that repeat are reported alike. Other columns are ignored by the
search and kept by the filter.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicell.llm.textarrays import arrow_schema, distinct, gram_hashes, lower_ascii, text_buffer, text_slices, word_hashes, word_spans
from lexicell.sources.inputs import read_table

TILE = 5
LEAST_COVERAGE = 0.6
BLOCK_BYTES = 16 << 20
SCREEN_BITS = 22

LEAK_SCHEMA = "doc_id long, item_id long, coverage double, tiles int, longest_tile int"

_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


@dataclass
class Block:
    """The words of some benchmark items, and the ascending hashes of their runs with the places they come from."""

    ids: np.ndarray
    words: np.ndarray
    begins: np.ndarray
    runs: np.ndarray
    places: np.ndarray
    screen: np.ndarray


def plain_words(column) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case and without outer punctuation, and where each text's words begin."""
    data, offsets = text_buffer(column)
    data = lower_ascii(data)
    starts, ends, begins = word_spans(np.where(_PUNCTUATION[data], np.uint8(32), data), offsets)
    return word_hashes(data, starts, ends), begins


def build_block(items: pa.Table, tile: int = TILE) -> Block:
    """Index the items of one block."""
    words, begins = plain_words(items["text"])
    runs = gram_hashes(words, tile)
    item = np.searchsorted(begins, np.arange(len(runs)), side="right") - 1
    inside = np.flatnonzero(np.arange(len(runs)) + tile <= begins[item + 1])
    places = inside[np.argsort(runs[inside], kind="stable")]
    screen = np.zeros(1 << SCREEN_BITS, dtype=bool)
    screen[runs[places] >> np.uint64(64 - SCREEN_BITS)] = True
    return Block(items["item_id"].to_numpy(zero_copy_only=False), words, begins, runs[places], places, screen)


def _common(a: np.ndarray, b: np.ndarray, free_a: np.ndarray, free_b: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Maximal common passages of free words, at least ``length`` long: ``(size, start in a, start in b)``."""
    if min(len(a), len(b)) < length:
        return []
    runs_a, runs_b = gram_hashes(a, length), gram_hashes(b, length)
    whole_a = np.lib.stride_tricks.sliding_window_view(free_a, length).all(axis=1)
    whole_b = np.lib.stride_tricks.sliding_window_view(free_b, length).all(axis=1)
    at_b: dict[int, list[int]] = {}
    for j in np.flatnonzero(whole_b & np.isin(runs_b, runs_a)).tolist():
        at_b.setdefault(int(runs_b[j]), []).append(j)
    found = []
    for i in np.flatnonzero(whole_a).tolist():
        for j in at_b.get(int(runs_a[i]), ()):
            if i and j and free_a[i - 1] and free_b[j - 1] and a[i - 1] == b[j - 1]:
                continue
            size = length
            while i + size < len(a) and j + size < len(b) and a[i + size] == b[j + size] and free_a[i + size] and free_b[j + size]:
                size += 1
            found.append((size, i, j))
    return found


def tile_texts(item: np.ndarray, doc: np.ndarray, least: int = TILE) -> list[int]:
    """Sizes of the tiles that greedy string tiling lays over two word sequences."""
    free_item, free_doc = np.ones(len(item), dtype=bool), np.ones(len(doc), dtype=bool)
    tiles, length = [], max(least, len(item) // 2)
    while True:
        marked = False
        for size, i, j in sorted(_common(item, doc, free_item, free_doc, length), key=lambda x: (-x[0], x[1], x[2])):
            if free_item[i : i + size].all() and free_doc[j : j + size].all():
                free_item[i : i + size] = False
                free_doc[j : j + size] = False
                tiles.append(size)
                marked = True
        if not marked:
            if length == least:
                return tiles
            length = max(least, length // 2)


def leaks_in(batch: pa.RecordBatch, block: Block, tile: int, coverage: float) -> list[dict]:
    """The leaks of one block's items in a batch of documents."""
    words, begins = plain_words(batch.column("text"))
    runs = gram_hashes(words, tile)
    maybe = np.flatnonzero(block.screen[runs >> np.uint64(64 - SCREEN_BITS)])
    doc = np.searchsorted(begins, maybe, side="right") - 1
    inside = maybe + tile <= begins[doc + 1]
    maybe, doc = maybe[inside], doc[inside]
    order = np.lexsort((runs[maybe], doc))
    run, doc = runs[maybe][order], doc[order]
    new = np.ones(len(run), dtype=bool)
    new[1:] = (run[1:] != run[:-1]) | (doc[1:] != doc[:-1])
    run, doc = run[new], doc[new]
    low, high = np.searchsorted(block.runs, run), np.searchsorted(block.runs, run, side="right")
    hits = high - low
    place = block.places[np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())]
    doc = np.repeat(doc, hits)
    # No tile can cover an item's word that no shared run covers.
    covered = distinct(doc[:, None] * (len(block.words) + 1) + place[:, None] + np.arange(tile))
    doc, word = np.divmod(covered, len(block.words) + 1)
    item = np.searchsorted(block.begins, word, side="right") - 1
    pairs, counts = np.unique(doc * len(block.ids) + item, return_counts=True)
    out, ids = [], batch.column("doc_id")
    for pair, count in zip(pairs.tolist(), counts.tolist()):
        d, i = divmod(pair, len(block.ids))
        text = block.words[block.begins[i] : block.begins[i + 1]]
        if count >= coverage * len(text):
            tiles = tile_texts(text, words[begins[d] : begins[d + 1]], tile)
            if sum(tiles) >= coverage * len(text):
                share = sum(tiles) / len(text)
                out.append({"doc_id": ids[d].as_py(), "item_id": int(block.ids[i]), "coverage": share, "tiles": len(tiles), "longest_tile": max(tiles)})
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = LEAST_COVERAGE, tile: int = TILE) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Columns: ``doc_id``, ``item_id``, ``coverage`` (share of the item's words
    under tiles), ``tiles`` and ``longest_tile`` (in words).
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(2 * size / BLOCK_BYTES))
    found = None
    for number in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        block = spark.sparkContext.broadcast(build_block(mine.toArrow(), tile))

        def search(batches, block=block):
            for batch in text_slices(batches):
                yield pa.RecordBatch.from_pylist(leaks_in(batch, block.value, tile, coverage), schema=arrow_schema(LEAK_SCHEMA))

        leaks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, LEAK_SCHEMA)
        found = leaks if found is None else found.union(leaks)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, coverage: float = LEAST_COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.join(find_leaks(docs, benchmark, coverage).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return find_leaks(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
