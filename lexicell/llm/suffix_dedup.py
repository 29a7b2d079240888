"""Removing byte strings that earlier documents already hold, with suffix arrays.

A byte goes when a string of ``width`` bytes that covers it also starts in a
document with a smaller id. :mod:`lexicell.llm.windows` brings all strings
that can be equal together in one bucket. Each bucket then builds a suffix
array in two stages: only suffixes smaller than their successor are sorted
directly, the others are induced by scanning the buckets of first bytes in
ascending order. Adjacent suffixes whose common prefix reaches ``width`` bytes
are equal strings, and the smallest document id among them decides. Strings
around an anchor with very many surroundings meet by 128-bit prints instead.

Documents with a null or empty text have nothing to remove. Of equal
documents the one with the smallest id stays whole. Repeats inside a single
document stay, and so do those between rows that carry the same id. A row
without an id is no document and is left out. Columns other than ``doc_id``
and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicell.llm import windows
from lexicell.llm.textarrays import (
    arrow_schema,
    longs,
    mix,
    packed_columns,
    read_longs,
    runs_of_equal,
    sorted_texts,
    split_by_bucket,
    unpacked_columns,
)
from lexicell.sources.inputs import read_table

WIDTH = 50
GRAM = 16
GROUP_BYTES = 8 << 20

ARRAY_BYTES = 2 << 20
BUCKETS_PER_GROUP = 4

# Columns of packed numbers that ascend within a row.
ASCENDING = ["docs", "starts"]
STRETCH_SCHEMA = "bucket long, part int, docs binary, starts binary, counts binary, lots binary, text binary"
RESULT_SCHEMA = (
    "doc_id long, text_sha256 string, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
)


def two_stage_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` marked in ``wanted``, ordered by their first ``depth`` bytes at least.

    ``text`` holds strings that are each followed by ``depth`` zero bytes. A
    suffix is of the small type when it is smaller than its successor; those
    are sorted directly. A suffix of the large type is its first byte before
    an already ordered successor, so one ascending scan over the first bytes
    places them all.
    """
    n = len(text)
    step = np.zeros(n, dtype=np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    step[-1] = 1
    decided = np.where(step != 0, np.arange(n), n)
    small = step[np.minimum.accumulate(decided[::-1])[::-1]] > 0
    # A wanted suffix of the large type needs its successors up to the next small one.
    next_small = np.minimum.accumulate(np.where(small, np.arange(n), n)[::-1])[::-1]
    first, count = windows.runs_of(np.flatnonzero(wanted))
    needed = windows.covered(n, first, next_small[first + count - 1] - first + 1)

    direct = np.flatnonzero(needed & small)
    padded = np.concatenate([text, np.zeros(depth, dtype=np.uint8)])
    prefixes = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(prefixes.view(f"S{depth}").ravel())]
    del prefixes
    direct_begins = np.searchsorted(text[direct], np.arange(257))

    induced = needed & ~small
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    ordered = []

    def place(positions: np.ndarray) -> None:
        ordered.append(positions)
        before = positions[positions > 0] - 1
        before = before[induced[before]]
        byte = text[before]
        order = np.argsort(byte, kind="stable")
        before, byte = before[order], byte[order]
        cuts = np.flatnonzero(np.diff(byte)) + 1
        for piece in np.split(before, cuts):
            if len(piece):
                waiting[text[piece[0]]].append(piece)

    for byte in range(256):
        while waiting[byte]:
            layer, waiting[byte] = np.concatenate(waiting[byte]), []
            place(layer)
        if direct_begins[byte] < direct_begins[byte + 1]:
            place(direct[direct_begins[byte] : direct_begins[byte + 1]])
    order = np.concatenate(ordered) if ordered else np.zeros(0, dtype=np.int64)
    return order[wanted[order]]


def equal_neighbours(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares a prefix of ``depth`` bytes with the one before it."""
    same = np.zeros(len(order), dtype=bool)
    alive = np.arange(1, len(order))
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    eights = np.ndarray(shape=(len(text) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    for at in [*range(0, depth - 7, 8), *([depth - 8] if depth % 8 else [])]:
        alive = alive[eights[order[alive] + at] == eights[order[alive - 1] + at]]
    same[alive] = True
    return same


def remove_repeats(docs: DataFrame, width: int = WIDTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Each document without the ``width``-byte strings that documents with smaller ids hold.

    Columns: ``doc_id``, ``text_sha256`` (of the text as it came, to tell rows
    with the same id apart), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` and ``kept_text``. Where a removal splits a
    multi-byte character, ``kept_text`` drops the broken rest of it;
    ``kept_sha256`` is taken of the remaining bytes as they are.
    """
    gram = min(GRAM, width // 2)
    groups = windows.group_count(docs, group_bytes)
    texts = windows.grouped_texts(docs.where(F.col("doc_id").isNotNull()), groups)
    grouped = texts.groupBy("part")
    buckets = BUCKETS_PER_GROUP * groups

    def anchors(table: pa.Table) -> pa.Table:
        _, data, offsets = sorted_texts(table)
        _, _, hashes, _ = windows.anchor_runs(data, offsets, width, gram)
        return windows.anchor_rows(table["part"][0].as_py(), hashes, groups)

    def stretches(key, table: pa.Table, shared: pa.Table) -> pa.Table:
        out = {name: [] for name in ("bucket", "part", "docs", "starts", "counts", "lots", "text")}
        ids, data, offsets = sorted_texts(table)
        start, count, hashes, doc = windows.anchor_runs(data, offsets, width, gram)
        chosen, hot = windows.runs_with_shared_anchors(hashes, shared)
        start, count, hashes, doc = start[chosen], count[chosen], hashes[chosen], doc[chosen]
        size = count + width - 1
        first = windows.fold_stretches(data, start, size)
        # A stretch that an earlier document of this group holds too goes whole, whatever others hold.
        repeated = ids[doc[first]] != ids[doc]
        part = key[0].as_py()

        lot = (hashes & np.uint64(255)).astype(np.uint8)

        def add(bucket, docs, starts, counts, lots=b"", text=b""):
            for name, value in zip(out, (bucket, part, longs(docs), longs(starts), longs(counts), lots, text)):
                out[name].append(value)

        if repeated.any():
            add(-1 - part, ids[doc[repeated]], start[repeated], count[repeated])
        spread = hot & ~repeated
        if spread.any():
            at, owner = windows.windows_in(start[spread], count[spread]), np.repeat(ids[doc[spread]], count[spread])
            prints = windows.window_prints(data, at, width)
            later = _held_earlier(prints, owner)
            gone, windows_gone = windows.runs_of(at[later])
            add(-1 - part, [], gone, windows_gone)
            at, owner, prints = at[~later], owner[~later], prints[~later]
            order, present, begins = split_by_bucket(prints[:, 0], buckets)
            for bucket, a, b in zip(present, begins, begins[1:]):
                mine = order[a:b]
                add(buckets + int(bucket), owner[mine], at[mine], [], text=prints[mine].tobytes())
        keep = np.flatnonzero(~repeated & ~hot)
        order, present, begins = split_by_bucket(mix(hashes[keep]), buckets)
        keep = keep[order]
        for bucket, a, b in zip(present, begins, begins[1:]):
            rows = keep[a:b]
            within = np.arange(size[rows].sum()) - np.repeat(np.cumsum(size[rows]) - size[rows], size[rows])
            text = data[np.repeat(start[rows], size[rows]) + within].tobytes()
            add(int(bucket), ids[doc[rows]], start[rows], count[rows], lot[rows].tobytes(), text)
        return packed_columns(pa.table(out, schema=arrow_schema(STRETCH_SCHEMA)), ASCENDING, ["counts", "text"])

    def repeats(table: pa.Table) -> pa.Table:
        table = unpacked_columns(table, ASCENDING, ["counts", "text"])
        bucket = table["bucket"][0].as_py()
        if bucket < 0:
            return table.select(["part", "starts", "counts"])
        if bucket >= buckets:
            later = _held_earlier(read_longs(table["text"], np.uint64).reshape(-1, 2), read_longs(table["docs"]))
            return windows.returned_windows(table, read_longs(table["starts"]), later)
        return _repeats_in_bucket(table, width)

    def cut(key, table: pa.Table, spans: pa.Table) -> pa.Table:
        ids, data, offsets = sorted_texts(table)
        removed = windows.covered(len(data), read_longs(spans["starts"]), read_longs(spans["counts"]) + width - 1)
        return _kept(ids, data, offsets, removed)

    found = grouped.applyInArrow(anchors, windows.ANCHOR_SCHEMA)
    shared = found.groupBy("bucket").applyInArrow(windows.shared_anchors, windows.SHARED_SCHEMA)
    cut_out = grouped.cogroup(shared.groupBy("part")).applyInArrow(stretches, STRETCH_SCHEMA)
    spans = cut_out.groupBy("bucket").applyInArrow(repeats, windows.SPAN_SCHEMA)
    return grouped.cogroup(spans.groupBy("part")).applyInArrow(cut, RESULT_SCHEMA)


def _held_earlier(prints: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows have the print of one in a document with a smaller id."""
    order, begins, sizes = windows.equal_prints(prints)
    later = np.zeros(len(order), dtype=bool)
    later[order] = docs[order] > np.repeat(np.minimum.reduceat(docs[order], begins), sizes)
    return later


def _repeats_in_bucket(table: pa.Table, width: int) -> pa.Table:
    """The windows of one bucket that a smaller document id holds too, as runs per group.

    Stretches with equal anchors are in the same lot. Lots are taken together
    up to ``ARRAY_BYTES`` of text, with one suffix array each time.
    """
    docs, starts, counts = read_longs(table["docs"]), read_longs(table["starts"]), read_longs(table["counts"])
    lots = read_longs(table["lots"], np.uint8)
    sizes = counts + width - 1
    texts = np.frombuffer(b"".join(table["text"].to_pylist()), dtype=np.uint8)
    begins = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(table)), [len(x) for x in table["lots"].to_pylist()])
    batch = (np.cumsum(np.bincount(lots, sizes, minlength=256)) // ARRAY_BYTES).astype(np.int64)[lots]
    found = []
    for number in np.unique(batch):
        chosen = np.flatnonzero(batch == number)
        stretch, first, count = _repeats_among(texts, begins[chosen], counts[chosen], docs[chosen], width)
        found.append((chosen[stretch], first, count))
    stretch, first, count = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(row[stretch], kind="stable")
    stretch, first, count = stretch[order], first[order], count[order]
    parts, out = table["part"].to_pylist(), []
    for a, b in zip(*runs_of_equal(row[stretch])):
        at = stretch[a:b]
        out.append({"part": parts[row[at[0]]], "starts": longs(starts[at] + first[a:b]), "counts": longs(count[a:b])})
    return pa.Table.from_pylist(out, schema=arrow_schema(windows.SPAN_SCHEMA))


def _repeats_among(texts, begins, counts, docs, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(stretch, first window, windows)`` of the runs that a smaller document id holds too."""
    sizes = counts + width - 1
    # Each stretch is followed by ``width`` zero bytes.
    home = np.cumsum(sizes + width) - sizes - width
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    laid = np.zeros(int((sizes + width).sum()), dtype=np.uint8)
    laid[np.repeat(home, sizes) + within] = texts[np.repeat(begins, sizes) + within]
    order = two_stage_order(laid, windows.covered(len(laid), home, counts), width)
    same = equal_neighbours(laid, order, width)
    doc = docs[np.searchsorted(home, order, side="right") - 1]
    firsts = np.flatnonzero(~same)
    least = np.repeat(np.minimum.reduceat(doc, firsts), np.diff(np.append(firsts, len(order))))
    first, count = windows.runs_of(np.sort(order[least < doc]))
    stretch = np.searchsorted(home, first, side="right") - 1
    return stretch, first - home[stretch], count


def _kept(ids, data, offsets, removed) -> pa.Table:
    before = np.append(0, np.cumsum(removed))
    opens = removed.copy()
    opens[1:] &= ~removed[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    opens[firsts] = removed[firsts]
    spans = np.append(0, np.cumsum(opens))
    kept = data[~removed].tobytes()
    ends = offsets - before[offsets]
    texts = [kept[a:b] for a, b in zip(ends, ends[1:])]
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text_sha256": pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])], pa.string()),
            "n_bytes": pa.array(np.diff(offsets)),
            "n_removed": pa.array(np.diff(before[offsets])),
            "n_spans": pa.array(np.diff(spans[offsets])),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string()),
            "kept_text": pa.array([x.decode("utf-8", "ignore") for x in texts], pa.string()),
        }
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return remove_repeats(docs).drop("text_sha256", "kept_text")
