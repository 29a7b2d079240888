"""Which windows of a sequence may repeat elsewhere, found by exchanging anchors.

Comparing every window of a corpus would shuffle the corpus many times over.
Instead each window of ``width`` units is represented by its anchor: the run
of ``gram`` units in it whose hash is smallest. The anchor depends on the
window's content alone, so equal windows always have equal anchors, and
neighbouring windows mostly share one. Two exchanges follow:

1. every group of documents sends the distinct hashes of its anchors, by hash
   bucket, and gets back those that occur more than once in the corpus;
2. it then cuts out the stretches of text around those anchors only, folds
   equal stretches into one, and sends them to the anchor's bucket. There an
   exact matcher sees all windows with that anchor together.

Folding means that a passage held by a third of all documents arrives once
per group of documents, never once per document. A short common line inside
different texts does not fold. Where an anchor has ``HOT`` or more
surroundings, its windows meet by a 128-bit print of their whole content
instead, so different surroundings spread over all buckets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicell.llm.textarrays import arrow_schema, gram_hashes, longs, mix, runs_of_equal, split_by_bucket

CHUNK = 1 << 17
HOT = 255
SPAN_SCHEMA = "part int, starts binary, counts binary"
_POSITION_BITS = np.uint64(20)
_TIMES_BITS = np.uint64(8)


def group_count(docs: DataFrame, group_bytes: int) -> int:
    """How many groups of about ``group_bytes`` of text the documents make."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(8, math.ceil(total / group_bytes))


def grouped_texts(docs: DataFrame, groups: int) -> DataFrame:
    """``part, doc_id, text`` with documents dealt to groups by the hash of their id."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int")
    return docs.select(part.alias("part"), F.col("doc_id").cast("long").alias("doc_id"), "text")


def anchor_runs(units: np.ndarray, offsets: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows that share an anchor: ``(starts, counts, hashes, documents)``.

    Every window of every document is in exactly one run; windows never cross
    documents. A run that crosses a chunk boundary is cut there, which only
    makes two runs of one.
    """
    span = width - gram + 1
    mask = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    starts, hashes = [], []
    for begin in range(0, max(0, len(units) - width + 1), CHUNK):
        part = gram_hashes(units[begin : begin + CHUNK + width - 1], gram)
        key = (part & ~mask) | np.arange(len(part), dtype=np.uint64)
        reach = 1
        while reach * 2 <= span:
            key = np.minimum(key[:-reach], key[reach:])
            reach *= 2
        if reach < span:
            key = np.minimum(key[: len(key) - (span - reach)], key[span - reach :])
        anchor = (key & mask).astype(np.int64)
        cut = np.ones(len(anchor), dtype=bool)
        cut[1:] = anchor[1:] != anchor[:-1]
        at = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, begin + len(anchor))] - begin
        cut[at] = True
        first = np.flatnonzero(cut)
        starts.append(first + begin)
        hashes.append(part[anchor[first]])
    if not starts:
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(0, dtype=np.uint64), none
    start, found = np.concatenate(starts), np.concatenate(hashes)
    doc = np.searchsorted(offsets, start, side="right") - 1
    end = np.minimum(np.append(start[1:], len(units)), offsets[doc + 1] - width + 1)
    keep = end > start
    return start[keep], (end - start)[keep], found[keep], doc[keep]


def anchor_rows(part: int, hashes: np.ndarray, buckets: int) -> pa.Table:
    """A group's distinct anchors by bucket; the lowest byte says how often the group holds it, up to ``HOT``."""
    key = np.sort(hashes >> _TIMES_BITS)
    first = np.ones(len(key), dtype=bool)
    first[1:] = key[1:] != key[:-1]
    at = np.flatnonzero(first)
    times = np.minimum(np.diff(np.append(at, len(key))), HOT).astype(np.uint64)
    packed = (key[at] << _TIMES_BITS) | times
    # Anchors are the smallest of many hashes; mixing deals them evenly.
    order, present, begins = split_by_bucket(mix(key[at]), buckets)
    packed = packed[order]
    return pa.table(
        {
            "bucket": pa.array(present, pa.int64()),
            "part": pa.array([part] * len(present), pa.int32()),
            "anchors": pa.array([packed[a:b].tobytes() for a, b in zip(begins, begins[1:])], pa.binary()),
        }
    )


ANCHOR_SCHEMA = "bucket long, part int, anchors binary"


def shared_anchors(table: pa.Table) -> pa.Table:
    """Of the anchors sent to one bucket, return to each group those that occur more than once.

    The lowest bit says whether an anchor occurs ``HOT`` times or more.
    """
    rows = [np.frombuffer(x, dtype=np.uint64) for x in table["anchors"].to_pylist()]
    packed = np.concatenate(rows)
    key, times = packed >> _TIMES_BITS, (packed & np.uint64(HOT)).astype(np.int64)
    order = np.argsort(key)
    begins, ends = runs_of_equal(key[order])
    total = np.zeros(len(key), dtype=np.int64)
    total[order] = np.repeat(np.add.reduceat(times[order], begins), ends - begins)
    shared = total > 1
    key = (key << _TIMES_BITS) | (total >= HOT)
    ends = np.cumsum([len(r) for r in rows])
    found = [key[e - len(r) : e][shared[e - len(r) : e]].tobytes() for r, e in zip(rows, ends)]
    keep = pa.array([i for i, x in enumerate(found) if x], pa.int64())
    return pa.table({"part": table["part"].take(keep), "anchors": pa.array(found, pa.binary()).take(keep)})


SHARED_SCHEMA = "part int, anchors binary"


def runs_with_shared_anchors(hashes: np.ndarray, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the runs whose anchor is among those returned to this group, and whether it is a hot one."""
    known = [np.frombuffer(x, dtype=np.uint64) for x in table["anchors"].to_pylist()]
    if not known or not len(hashes):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)
    known = np.sort(np.concatenate(known))
    anchors, key = known >> _TIMES_BITS, hashes >> _TIMES_BITS
    at = np.minimum(np.searchsorted(anchors, key), len(known) - 1)
    chosen = np.flatnonzero(anchors[at] == key)
    return chosen, (known[at[chosen]] & np.uint64(1)).astype(bool)


def fold_stretches(units: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each stretch ``units[start:start + size]``, the index of the first equal one.

    Stretches are matched by hash and then compared unit by unit; one that
    differs from its hash's first stretch stands for itself.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    widest = int(sizes.max())
    padded = np.concatenate([units, np.zeros(widest, dtype=units.dtype)])
    h = sizes.astype(np.uint64)
    for k in range(widest):
        h = h * np.uint64(0xD6E8FEB86659FD93) + np.where(k < sizes, padded[starts + k].astype(np.uint64), np.uint64(0))
    _, first, inverse = np.unique(h, return_index=True, return_inverse=True)
    first = first[inverse]
    same = sizes == sizes[first]
    for k in range(widest):
        same &= (k >= sizes) | (padded[starts + k] == padded[starts[first] + k])
    return np.where(same, first, np.arange(len(starts)))


def windows_in(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first unit of every window in the given runs."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def window_prints(units: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Two independent 64-bit hashes of each window ``units[at:at + width]``, side by side."""
    prints = np.zeros((2, len(at)), dtype=np.uint64)
    for k in range(width):
        unit = units[at + k].astype(np.uint64) + np.uint64(1)
        prints[0] = prints[0] * np.uint64(0xD6E8FEB86659FD93) + unit
        prints[1] = (prints[1] ^ unit) * np.uint64(0x9E3779B97F4A7C15)
        prints[1] ^= prints[1] >> np.uint64(32)
    return np.stack([mix(prints[0]), prints[1]], axis=1)


def equal_prints(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal prints together, where each run of them begins, and its size."""
    order = np.lexsort((prints[:, 1], prints[:, 0]))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (prints[order[1:]] != prints[order[:-1]]).any(axis=1)
    begins = np.flatnonzero(new)
    return order, begins, np.diff(np.append(begins, len(order)))


def returned_windows(table: pa.Table, starts: np.ndarray, marked: np.ndarray) -> pa.Table:
    """The marked ones of the windows that ``table`` lists in ``starts``, as runs for their groups."""
    out, at = [], 0
    for part, row in zip(table["part"].to_pylist(), table["starts"].to_pylist()):
        end = at + len(row) // 8
        first, count = runs_of(np.sort(starts[at:end][marked[at:end]]))
        if len(first):
            out.append({"part": part, "starts": longs(first), "counts": longs(count)})
        at = end
    return pa.Table.from_pylist(out, schema=arrow_schema(SPAN_SCHEMA))


def runs_of(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending integers as runs of consecutive ones: ``(starts, counts)``."""
    if not len(positions):
        return positions, positions
    cut = np.flatnonzero(np.diff(positions) != 1) + 1
    starts = np.append(0, cut)
    return positions[starts], np.diff(np.append(starts, len(positions)))


def covered(length: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which of ``length`` units lie in any of the given ranges."""
    change = np.bincount(starts, minlength=length + 1).astype(np.int64)
    change -= np.bincount(starts + sizes, minlength=length + 1)
    return np.cumsum(change[:length]) > 0
