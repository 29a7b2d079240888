"""Finding stretches of words that repeat with a period, through a run-length grammar.

A run is a stretch of consecutive words whose smallest period is q, which is
at least ``max(least, 2 * q)`` words long and which no neighbouring word
extends. Every run holds two equal words, q apart, of which the first lies on
a multiple of q. Pairs of equal words on these grids are the candidates.

How far a candidate reaches is answered by a grammar that recompression
builds from the words: equal neighbours are joined into one symbol with a
count, then pairs of unequal neighbours into one symbol, in turns, until
little is left. Equal stretches are joined alike except at their edges, so two
places are compared by climbing to ever larger symbols while these agree and
by descending again where they differ.

A null text counts as an empty one. Texts without a run keep all words. Rows
that repeat a document are answered once each. Columns other than ``doc_id``
and ``text`` are ignored. Words and symbols are told apart by 64-bit prints.
"""

from __future__ import annotations

import hashlib
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexicell.llm.textarrays import arrow_schema, mix, text_buffer, text_slices, word_hashes, word_spans

LEAST_WORDS = 12
CANDIDATES = 1 << 20  # compared at a time
RESULT_SCHEMA = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
    "runs_sha256 string, collapsed_sha256 string, collapsed_text string"
)


class Level(NamedTuple):
    """One level of a grammar over the level below it."""

    symbols: np.ndarray
    begins: np.ndarray  # where each symbol's children begin in the level below, and where they all end
    heads: np.ndarray  # which symbols are the first child of a symbol of the level above
    parents: np.ndarray  # the symbol of the level above that each one belongs to
    blocks: bool  # whether the level above joins equal neighbours


def grammar(words: np.ndarray, enough: int) -> list[Level]:
    """Recompress ``words`` until at most ``enough`` symbols are left or nothing more joins."""
    levels, symbols, begins, turn = [], words, np.arange(len(words) + 1), 0
    while len(symbols) > enough:
        joins = np.zeros(len(symbols), dtype=bool)
        blocks = turn % 2 == 0
        if blocks:
            joins[1:] = symbols[1:] == symbols[:-1]
        else:
            left = (mix(symbols + np.uint64(turn)) >> np.uint64(63)).astype(bool)
            joins[1:] = left[:-1] & ~left[1:] & (symbols[1:] != symbols[:-1])
        turn += 1
        if blocks and not joins.any():
            continue
        heads = ~joins
        first = np.flatnonzero(heads)
        levels.append(Level(symbols, begins, heads, np.cumsum(heads) - 1, blocks))
        begins = np.append(first, len(symbols))
        sizes = np.diff(begins)
        above = symbols[first].copy()
        many = np.flatnonzero(sizes > 1)
        other = sizes[many].astype(np.uint64) if blocks else symbols[first[many] + 1]
        above[many] = mix(mix(above[many] + np.uint64(2 * turn + 1)) + other)
        symbols = above
    levels.append(Level(symbols, begins, np.zeros(len(symbols), dtype=bool), np.zeros(0, dtype=np.int64), False))
    return levels


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from right to left."""
    out = []
    for level in levels:
        tails = np.append(level.heads[1:], True)[::-1] if len(level.parents) else level.heads
        parents = (level.parents[-1] - level.parents)[::-1] if len(level.parents) else level.parents
        begins = (level.begins[-1] - level.begins)[::-1]
        out.append(Level(level.symbols[::-1], begins, tails, parents, level.blocks))
    return out


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on. Each sequence must end before ``b`` runs out."""
    a, b, origin = a.copy(), b.copy(), a
    stopped = np.full(len(a), len(levels) - 1)

    def advance(level: int, chosen: np.ndarray) -> None:
        """Step over one equal symbol, or over what two blocks have in common."""
        at = levels[level]
        if at.blocks:
            ends = levels[level + 1].begins[1:]
            step = np.minimum(ends[at.parents[a[chosen]]] - a[chosen], ends[at.parents[b[chosen]]] - b[chosen])
        else:
            step = 1
        a[chosen] += step
        b[chosen] += step

    climbing = np.arange(len(a))
    for level, at in enumerate(levels):
        ready, top = [], level == len(levels) - 1
        while len(climbing):
            equal = at.symbols[a[climbing]] == at.symbols[b[climbing]]
            stopped[climbing[~equal]] = level
            climbing = climbing[equal]
            if not top:
                both = at.heads[a[climbing]] & at.heads[b[climbing]]
                ready.append(climbing[both])
                climbing = climbing[~both]
            advance(level, climbing)
        if top:
            break
        climbing = np.concatenate(ready) if ready else climbing
        a[climbing], b[climbing] = at.parents[a[climbing]], at.parents[b[climbing]]
    for level in range(len(levels) - 1, 0, -1):
        below = np.flatnonzero(stopped >= level)
        a[below], b[below] = levels[level].begins[a[below]], levels[level].begins[b[below]]
        under = levels[level - 1].symbols
        while len(below):
            below = below[under[a[below]] == under[b[below]]]
            advance(level - 1, below)
    return a - origin


def grid_candidates(words: np.ndarray, owner: np.ndarray, longest: int):
    """Yield ``(places, periods)``: equal words of one text, a period apart, the first on a multiple of it."""
    places, periods, waiting = [], [], 0
    for q in range(1, longest // 2 + 1):
        found = np.flatnonzero(words[:-q:q] == words[q::q]) * q
        found = found[owner[found] == owner[found + q]]
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), q))
            waiting += len(found)
        if waiting >= CANDIDATES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, waiting = [], [], 0
    if waiting:
        yield np.concatenate(places), np.concatenate(periods)


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row ``start, length, period`` per stretch, by start, then length; its other periods are multiples."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def find_runs(words: np.ndarray, offsets: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, ...]:
    """All runs of several texts, as ``(starts, lengths, periods)`` by start, then period.

    ``words`` holds the prints of all words and ``offsets`` where each text's begin.
    """
    texts = len(offsets) - 1
    # A mark of its own before and after each text keeps stretches inside it.
    marks = mix(np.arange(texts + 1, dtype=np.uint64) + np.uint64(1 << 40))
    marked = np.insert(words, offsets, marks)
    owner = np.cumsum(np.bincount(offsets + np.arange(texts + 1), minlength=len(marked)))
    levels, last = grammar(marked, 2 * texts + 2), len(marked) - 1
    backwards, runs = mirrored(levels), np.zeros((0, 3), dtype=np.int64)
    for place, period in grid_candidates(marked, owner, int(np.diff(offsets).max(initial=0))):
        after = common_extension(levels, place, place + period)
        # Read from the right, the later place comes first; the mark before the text ends the comparison.
        before = common_extension(backwards, last - place - period, last - place) - 1
        found = np.stack([place - before, before + after + period, period], axis=1)
        runs = smallest_periods(np.concatenate([runs, found[found[:, 1] >= np.maximum(least, 2 * period)]]))
    start, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    return start - owner[start], length, period


def _collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words that are not repeats of a run's first period, joined by single spaces."""
    words = text.split()
    keep = bytearray(b"\x01") * len(words)
    for start, length, period in runs:
        keep[start + period : start + length] = bytes(length - period)
    return b" ".join(compress(words, keep))


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The runs of every document and its text with each run cut to its first period.

    ``n_runs`` counts them; ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of a period in the length) describe the
    longest, the first of equally long ones. ``runs_sha256`` covers a line
    ``start,length,period`` for each run by start, then period.
    """

    def collapse(batches):
        for batch in text_slices(batches):
            data, begins = text_buffer(batch.column("text"))
            starts, ends, offsets = word_spans(data, begins)
            start, length, period = find_runs(word_hashes(data, starts, ends), offsets, least)
            edges = np.searchsorted(start, offsets)
            rows, raw = [], data.tobytes()
            for i, doc_id in enumerate(batch.column("doc_id").cast(pa.int64()).to_pylist()):
                found = slice(edges[i], edges[i + 1])
                runs = list(zip((start[found] - offsets[i]).tolist(), length[found].tolist(), period[found].tolist()))
                best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
                text = _collapse(raw[begins[i] : begins[i + 1]], runs)
                lines = "".join("%d,%d,%d\n" % r for r in runs).encode()
                exponent = 1000 * best[1] // best[2] if runs else None
                prints = hashlib.sha256(lines).hexdigest(), hashlib.sha256(text).hexdigest()
                rows.append((doc_id, len(runs), *best, exponent, *prints, text.decode()))
            schema = arrow_schema(RESULT_SCHEMA)
            columns = zip(*rows) if rows else [[] for _ in schema]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(collapse, RESULT_SCHEMA)
