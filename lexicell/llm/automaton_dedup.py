"""Removing word sequences that occur more than once, with suffix automata.

A word goes when a window of ``width`` consecutive words that covers it also
starts anywhere else, in the same document or another.
:mod:`lexicell.llm.windows` finds the anchors of windows that may repeat. An
anchor whose surroundings are the same wherever it occurs settles itself: all
its windows repeat. Windows whose anchor has very many different surroundings
are counted by prints of their whole content. The stretches around the other
shared anchors are dealt to reference shards by anchor. Each shard builds a suffix automaton of its
stretches and streams them through it again for matching statistics: how long
a match ends at each word, and how often the last ``width`` words occur.

Null and empty texts have no words. Texts of fewer than ``width`` words keep
all of them. Rows that repeat a document count as further copies. A row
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
    read_longs,
    runs_of_equal,
    sorted_texts,
    split_by_bucket,
    word_hashes,
    word_spans,
)
from lexicell.sources.inputs import read_table

WIDTH = 35
GRAM = 8
GROUP_BYTES = 8 << 20

ANCHOR_SCHEMA = "bucket long, part int, anchors binary, around binary"
SHARED_SCHEMA = "part int, anchors binary, kinds binary"
STRETCH_SCHEMA = "bucket long, part int, starts binary, counts binary, copies binary, lots binary, words binary"
COMPARED, SETTLED, HOT = range(3)
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


class SuffixAutomaton:
    """A suffix automaton of several sequences that counts the windows of one width."""

    def __init__(self, width: int):
        self.width = width
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.count = [0]

    def _state(self, length: int, link: int, arrows: dict) -> int:
        self.next.append(arrows)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, state: int, symbol, target: int) -> int:
        """The part of ``target`` that is one symbol longer than ``state``, as a state of its own."""
        if self.length[target] == self.length[state] + 1:
            return target
        half = self._state(self.length[state] + 1, self.link[target], self.next[target].copy())
        self.link[target] = half
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = half
            state = self.link[state]
        return half

    def add(self, sequence: list, copies: int) -> None:
        """Add a sequence that stands for ``copies`` occurrences of itself."""
        last = 0
        for at, symbol in enumerate(sequence, 1):
            known = self.next[last].get(symbol)
            if known is not None:
                last = self._split(last, symbol, known)
            else:
                new = self._state(self.length[last] + 1, 0, {})
                state = last
                while state >= 0 and symbol not in self.next[state]:
                    self.next[state][symbol] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, symbol, self.next[state][symbol])
                last = new
            if at >= self.width:
                self.count[last] += copies

    def finish(self) -> None:
        """Pass the counts of longer matches on to the suffixes they contain."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def repeated(self, sequence: list) -> list[int]:
        """First words of the windows of ``sequence`` that occur at least twice."""
        state, matched, found = 0, 0, []
        for at, symbol in enumerate(sequence, 1):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.next[state]:
                state, matched = self.next[state][symbol], matched + 1
            while state and self.length[self.link[state]] >= self.width:
                state = self.link[state]
                matched = self.length[state]
            if matched >= self.width and self.count[state] > 1:
                found.append(at - self.width)
        return found


def _stretch_hashes(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each stretch ``words[start:start + size]``."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = mix(words[np.repeat(starts, sizes) + within] + np.uint64(0x9E3779B97F4A7C15) * within.astype(np.uint64))
    return mix(np.add.reduceat(values, np.cumsum(sizes) - sizes))


def _shared(table: pa.Table) -> pa.Table:
    """Return to each group its anchors that occur again, and whether their surroundings never differ or very often."""
    rows = [np.frombuffer(x, dtype=np.uint64) for x in table["anchors"].to_pylist()]
    packed, around = np.concatenate(rows), read_longs(table["around"], np.uint64)
    key = packed >> np.uint64(1)
    order = np.argsort(key)
    begins, ends = runs_of_equal(key[order])
    again = np.add.reduceat((packed[order] & np.uint64(1)).astype(np.int64) + 1, begins) > 1
    alike = np.minimum.reduceat(around[order], begins) == np.maximum.reduceat(around[order], begins)
    kind = np.where(alike, SETTLED, np.where(ends - begins >= windows.HOT, HOT, COMPARED))
    shared, kinds = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=np.uint8)
    shared[order] = np.repeat(again, ends - begins)
    kinds[order] = np.repeat(kind, ends - begins)
    out, at = [], 0
    for part, row in zip(table["part"].to_pylist(), rows):
        mine = at + np.flatnonzero(shared[at : at + len(row)])
        at += len(row)
        if len(mine):
            out.append({"part": part, "anchors": key[mine].tobytes(), "kinds": kinds[mine].tobytes()})
    return pa.Table.from_pylist(out, schema=arrow_schema(SHARED_SCHEMA))


def _repeated_prints(table: pa.Table) -> pa.Table:
    """Windows whose print came from several groups, returned to them."""
    order, _, sizes = windows.equal_prints(read_longs(table["words"], np.uint64).reshape(-1, 2))
    again = np.zeros(len(order), dtype=bool)
    again[order] = np.repeat(sizes > 1, sizes)
    return windows.returned_windows(table, read_longs(table["starts"]), again)


def _repeats(table: pa.Table, width: int) -> pa.Table:
    """Windows of single stretches that the shard holds at least twice, returned to their groups."""
    starts, counts, copies = (read_longs(table[c]) for c in ("starts", "counts", "copies"))
    lots, words = read_longs(table["lots"], np.uint8), read_longs(table["words"], np.uint64)
    row = np.repeat(np.arange(len(table)), [len(x) for x in table["lots"].to_pylist()])
    ends = np.cumsum(counts + width - 1)
    begins = ends - counts - width + 1
    found = [[] for _ in range(len(table))]
    order = np.argsort(lots, kind="stable")
    for a, b in zip(*runs_of_equal(lots[order])):
        shard = order[a:b]
        automaton = SuffixAutomaton(width)
        sequences = [words[begins[i] : ends[i]].tolist() for i in shard]
        for i, sequence in zip(shard, sequences):
            automaton.add(sequence, int(copies[i]))
        automaton.finish()
        for i, sequence in zip(shard, sequences):
            if copies[i] == 1:
                found[row[i]] += [int(starts[i]) + x for x in automaton.repeated(sequence)]
    out = []
    for part, positions in zip(table["part"].to_pylist(), found):
        if positions:
            first, count = windows.runs_of(np.sort(np.array(positions, dtype=np.int64)))
            out.append({"part": part, "starts": longs(first), "counts": longs(count)})
    return pa.Table.from_pylist(out, schema=arrow_schema(windows.SPAN_SCHEMA))


def remove_repeats(docs: DataFrame, width: int = WIDTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Each document without the windows of ``width`` words that occur anywhere else too.

    Columns: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and
    ``kept_text``, the kept words joined by single spaces.
    """
    gram = max(1, min(GRAM, width // 2))
    groups = windows.group_count(docs, group_bytes)
    grouped = windows.grouped_texts(docs.where(F.col("doc_id").isNotNull()), groups).groupBy("part")

    def read(table: pa.Table):
        ids, data, offsets = sorted_texts(table)
        starts, ends, word_offsets = word_spans(data, offsets)
        return ids, data, starts, ends, word_offsets, word_hashes(data, starts, ends)

    def anchors(table: pa.Table) -> pa.Table:
        *_, offsets, words = read(table)
        start, count, hashes, _ = windows.anchor_runs(words, offsets, width, gram)
        around = _stretch_hashes(words, start, count + width - 1)
        key = hashes >> np.uint64(1)
        order = np.lexsort((around, key))
        key, around = key[order], around[order]
        begins, ends = runs_of_equal(key ^ mix(around))
        packed, around = (key[begins] << np.uint64(1)) | (ends - begins > 1), around[begins]
        # Anchors are the smallest of many hashes; mixing deals them evenly.
        order, present, cuts = split_by_bucket(mix(packed >> np.uint64(1)), groups)
        packed, around = packed[order], around[order]
        part = table["part"][0].as_py()
        out = [
            {"bucket": int(k), "part": part, "anchors": packed[a:b].tobytes(), "around": around[a:b].tobytes()}
            for k, a, b in zip(present, cuts, cuts[1:])
        ]
        return pa.Table.from_pylist(out, schema=arrow_schema(ANCHOR_SCHEMA))

    def printed(part: int, words: np.ndarray, at: np.ndarray) -> list[dict]:
        """One of each different window by its print, and those that this group holds several times."""
        prints = windows.window_prints(words, at, width)
        order, begins, sizes = windows.equal_prints(prints)
        first, count = windows.runs_of(np.sort(at[order[np.repeat(sizes > 1, sizes)]]))
        out = [{"bucket": -1 - part, "part": part, "starts": longs(first), "counts": longs(count)}]
        one = order[begins]
        by, present, cuts = split_by_bucket(prints[one, 0], groups)
        for bucket, a, b in zip(present, cuts, cuts[1:]):
            mine = one[by[a:b]]
            out.append({"bucket": groups + int(bucket), "part": part, "starts": longs(at[mine]), "words": prints[mine].tobytes()})
        return out

    def repeats(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        if bucket < 0:
            return table.select(["part", "starts", "counts"])
        return _repeated_prints(table) if bucket >= groups else _repeats(table, width)

    def stretches(key, table: pa.Table, shared: pa.Table) -> pa.Table:
        out, part = [], key[0].as_py()
        *_, offsets, words = read(table)
        start, count, hashes, _ = windows.anchor_runs(words, offsets, width, gram)
        known, kinds = read_longs(shared["anchors"], np.uint64), read_longs(shared["kinds"], np.uint8)
        if len(known) and len(hashes):
            known, at = np.unique(known, return_index=True)
            kinds = kinds[at]
            mine = hashes >> np.uint64(1)
            at = np.minimum(np.searchsorted(known, mine), len(known) - 1)
            match = known[at] == mine
            certain = match & (kinds[at] == SETTLED)
            if certain.any():
                out.append({"bucket": -1 - part, "part": part, "starts": longs(start[certain]), "counts": longs(count[certain])})
            chosen = np.flatnonzero(match & ~certain)
            start, count, hashes, hot = start[chosen], count[chosen], hashes[chosen], kinds[at[chosen]] == HOT
            first = windows.fold_stretches(words, start, count + width - 1)
            copies = np.bincount(first, minlength=len(first))
            several = copies[first] > 1
            if several.any():
                out.append({"bucket": -1 - part, "part": part, "starts": longs(start[several]), "counts": longs(count[several])})
            spread = (copies > 0) & hot
            if spread.any():
                out += printed(part, words, windows.windows_in(start[spread], count[spread]))
            keep = np.flatnonzero((copies > 0) & ~hot)
            order, present, cuts = split_by_bucket(mix(hashes[keep]), groups)
            keep = keep[order]
            lots = (hashes & np.uint64(255)).astype(np.uint8)
            for bucket, a, b in zip(present, cuts, cuts[1:]):
                rows = keep[a:b]
                text = [words[s : s + n + width - 1] for s, n in zip(start[rows], count[rows])]
                out.append(
                    {
                        "bucket": int(bucket),
                        "part": part,
                        "starts": longs(start[rows]),
                        "counts": longs(count[rows]),
                        "copies": longs(copies[rows]),
                        "lots": lots[rows].tobytes(),
                        "words": np.concatenate(text).tobytes(),
                    }
                )
        return pa.Table.from_pylist(out, schema=arrow_schema(STRETCH_SCHEMA))

    def cut(key, table: pa.Table, spans: pa.Table) -> pa.Table:
        ids, data, starts, ends, offsets, _ = read(table)
        gone = windows.covered(len(starts), read_longs(spans["starts"]), read_longs(spans["counts"]) + width - 1)
        return _kept(ids, data, starts, ends, offsets, gone)

    found = grouped.applyInArrow(anchors, ANCHOR_SCHEMA)
    shared = found.groupBy("bucket").applyInArrow(_shared, SHARED_SCHEMA)
    cut_out = grouped.cogroup(shared.groupBy("part")).applyInArrow(stretches, STRETCH_SCHEMA)
    spans = cut_out.groupBy("bucket").applyInArrow(repeats, windows.SPAN_SCHEMA)
    return grouped.cogroup(spans.groupBy("part")).applyInArrow(cut, RESULT_SCHEMA)


def _kept(ids, data, starts, ends, offsets, gone) -> pa.Table:
    """The kept words of each document, joined by single spaces."""
    stay = np.flatnonzero(~gone)
    sizes = ends[stay] - starts[stay] + 1
    total = np.append(0, np.cumsum(sizes))
    within = np.arange(total[-1]) - np.repeat(total[:-1], sizes)
    joined = np.append(data, np.uint8(32))[np.repeat(starts[stay], sizes) + within]
    joined[total[1:] - 1] = 32
    joined = joined.tobytes()
    edges = total[np.searchsorted(stay, offsets)]
    texts = [joined[a : max(a, b - 1)] for a, b in zip(edges, edges[1:])]
    removed = np.append(0, np.cumsum(gone))
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "n_words": pa.array(np.diff(offsets), pa.int64()),
            "n_removed": pa.array(np.diff(removed[offsets]), pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string()),
            "kept_text": pa.array([x.decode() for x in texts], pa.string()),
        }
    )


def remove_repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 35-word windows that occur more than once."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return remove_repeats(docs).drop("kept_text")
