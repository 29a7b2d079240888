"""A byte model that mixes the bit predictions of several contexts.

A byte is eight binary choices. For each, the last one to five bytes and the
bits chosen so far tell how often a 1 followed in training. The predictions
meet in the logistic domain, with weights gated by how much the longer
contexts know, and a final table refines the result. Both are adapted online.

What the model says about a byte depends on that byte and the five before it
alone. So it works on distinct runs of six bytes with their counts: runs whose
last two context bytes agree are kept together in ascending order, and hold
every count that the longer contexts need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from lexicell.llm.textarrays import mix

ORDERS = 5
GATES = 8 * (ORDERS + 1) * 4
STEPS = 33
PAIRS = 1 << 16

_START_WEIGHTS = np.append(np.linspace(0.1, 0.5, ORDERS), 0.0)


def byte_runs(data: np.ndarray, offsets: np.ndarray, step: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The run of six bytes that ends at each byte of each text or at its end, and the number of its text.

    Zero bytes stand before a text and for its end. ``step`` places are read at
    a time.
    """
    spaced = np.insert(data, np.repeat(offsets, ORDERS), 0)
    begins = offsets + ORDERS * np.arange(len(offsets))
    ends = begins[:-1] + np.diff(offsets)
    for start in range(0, len(spaced) - ORDERS, step):
        part = spaced[start : start + step + ORDERS]
        runs = np.zeros(len(part) - ORDERS, dtype=np.uint64)
        for k in range(ORDERS + 1):
            runs = (runs << np.uint64(8)) | part[k : k + len(runs)]
        first, last = np.searchsorted(begins, [start + 1, start + len(runs)])
        owner = np.zeros(len(runs), dtype=np.int64)
        owner[begins[first:last] - start] = 1
        owner = first - 1 + np.cumsum(owner)
        inside = np.arange(start, start + len(runs)) <= ends[owner]
        yield runs[inside], owner[inside]


def pair_hash(runs: np.ndarray) -> np.ndarray:
    """A hash of the two bytes before the final one."""
    return mix((runs >> np.uint64(8)) & np.uint64(0xFFFF))


def followers(runs: np.ndarray, counts: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight choices of each run: how often a 0 and a 1 followed its last ``order`` bytes."""
    key = runs & np.uint64((1 << (8 * (order + 1))) - 1)
    by = np.argsort(key)
    key, counts = key[by], counts[by].astype(np.float64)
    for place in range(7, -1, -1):
        chosen = key >> np.uint64(place + 1)
        new = np.append(True, chosen[1:] != chosen[:-1])
        starts = np.flatnonzero(new)
        total = np.add.reduceat(counts, starts)
        ones = np.add.reduceat(counts * ((key >> np.uint64(place)) & np.uint64(1)), starts)
        group = np.empty(len(by), dtype=np.int64)
        group[by] = np.cumsum(new) - 1
        yield (total - ones)[group], ones[group]


def choices(runs: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each of the eight choices: the bits before it, the bit, the log-odds of all contexts and the gate.

    ``pairs`` holds how often each pair of bytes occurs in all of the text.
    """
    single = followers(np.arange(PAIRS, dtype=np.uint64), pairs, 1)
    longer = [followers(runs, counts, order) for order in range(2, ORDERS + 1)]
    pair = (runs & np.uint64(PAIRS - 1)).astype(np.int64)
    symbol = pair & 255
    for place, (zeros, ones) in zip(range(7, -1, -1), single):
        inputs = np.ones((ORDERS + 1, len(runs)), dtype=np.float32)
        gate = np.zeros(len(runs), dtype=np.int64)
        for k, (no, yes) in enumerate([(zeros[pair], ones[pair]), *map(next, longer)]):
            inputs[k] = np.log((yes + 0.05) / (no + 0.05))
            seen = no + yes
            sure = np.minimum(np.log2(seen + 1).astype(np.int64) // 2, 3)
            gate = np.where(seen > 0, 4 * (k + 1) + sure, gate)
        yield (1 << (7 - place)) | (symbol >> (place + 1)), (symbol >> place) & 1, inputs, gate + place * (GATES // 8)


@dataclass
class Mixer:
    """``weights`` per gate and context, and what the mixed prediction came to per bits before it and step."""

    weights: np.ndarray = field(default_factory=lambda: np.tile(_START_WEIGHTS, (GATES, 1)))
    refined: np.ndarray = field(default_factory=lambda: np.tile(1 / (1 + np.exp(-np.linspace(-8, 8, STEPS))), (256, 1)))

    def _mixed(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(np.einsum("nk,kn->n", self.weights[gate], inputs), -7.99, 7.99)

    def _refine(self, node: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        step = np.rint((score + 8) * (STEPS - 1) / 16).astype(np.int64)
        return 0.5 * (1 / (1 + np.exp(-score)) + self.refined[node, step]), node * STEPS + step

    def log10_probability(self, runs: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Log10 of the probability of each run's last byte after the bytes before it."""
        total = np.zeros(len(runs))
        for node, bit, inputs, gate in choices(runs, counts, pairs):
            p, _ = self._refine(node, self._mixed(inputs, gate))
            total += np.log10(np.where(bit == 1, p, 1 - p))
        return total

    def adapt(self, runs, tuning, counts, pairs, batch: int = 2048, rate: float = 0.2) -> tuple[np.ndarray, np.ndarray]:
        """Adjust weights and refinement online to runs that occur ``tuning`` times outside ``counts``.

        Returns how much each gate and each cell of the refinement has seen.
        """
        chosen = np.flatnonzero(tuning)
        chosen = chosen[np.argsort(mix(runs[chosen]))]
        gates_seen, cells_seen = np.zeros(GATES), np.zeros(256 * STEPS)
        for node, bit, inputs, gate in choices(runs, counts, pairs) if len(chosen) else ():
            for start in range(0, len(chosen), batch):
                at = chosen[start : start + batch]
                weight, x, g = tuning[at].astype(np.float64), inputs[:, at], gate[at]
                score = self._mixed(x, g)
                p = 1 / (1 + np.exp(-score))
                for k in range(ORDERS + 1):
                    slope = np.bincount(g, weight * (bit[at] - p) * x[k], GATES)
                    bend = np.bincount(g, weight * p * (1 - p) * x[k] ** 2, GATES)
                    self.weights[:, k] += rate * slope / (bend + 8)
                gates_seen += np.bincount(g, weight, GATES)
                _, cell = self._refine(node[at], score)
                count, ones = (np.bincount(cell, w, 256 * STEPS) for w in (weight, weight * bit[at]))
                cells_seen += count
                self.refined += ((ones - count * self.refined.ravel()) / (count + 50)).reshape(256, STEPS)
        return gates_seen, cells_seen
