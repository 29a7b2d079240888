"""Whole texts as flat numpy arrays, shared by the operators that work on bytes and words.

A column of texts becomes one byte buffer plus the offsets of its documents,
without a Python object per document. Words are runs of bytes other than the
six ASCII white-space characters and are compared through 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

SPACE_BYTES = (9, 10, 11, 12, 13, 32)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACE_BYTES)] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1


def text_buffer(column) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column; a null counts as an empty text."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.large_binary())
    array = array.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(array.buffers()[1], dtype=np.int64)[array.offset : array.offset + len(array) + 1]
    if len(array) == 0 or array.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(array) + 1, dtype=np.int64)
    data = np.frombuffer(array.buffers()[2], dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. Sorting is much faster here than numpy's hash-based ``unique``."""
    values = np.sort(values, axis=None)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any of their bits can be used."""
    h = values.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, word_offsets)``: byte ranges of all words, and where each document's words begin."""
    inside = ~_IS_SPACE[data]
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    starts_here[firsts] = inside[firsts]
    ends_here = np.zeros(len(data) + 1, dtype=bool)
    ends_here[1:] = inside
    ends_here[1:-1] &= ~inside[1:]
    if len(data):
        after = offsets[1:][np.diff(offsets) > 0]
        ends_here[after] = inside[after - 1]
    starts = np.flatnonzero(starts_here)
    ends = np.flatnonzero(ends_here)
    return starts, ends, np.searchsorted(starts, offsets)


_POWERS = [np.ones(1, dtype=np.uint64)]


def _powers(n: int) -> np.ndarray:
    """Powers of the hash base modulo 2**64, kept between calls."""
    if len(_POWERS[0]) < n:
        steps = np.full(max(n, 1 << 16), _BASE, dtype=np.uint64)
        steps[0] = 1
        _POWERS[0] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word.

    Words of up to 16 bytes are read as two masked 8-byte numbers; only the
    longer ones go through a polynomial over their bytes.
    """
    if len(starts) == 0:
        return np.zeros(0, dtype=np.uint64)
    padded = np.zeros(len(data) + 24, dtype=np.uint8)
    padded[: len(data)] = data
    eights = np.ndarray(shape=(len(data) + 16,), dtype="<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    keep = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
    low = eights[starts] & keep[np.minimum(lengths, 8)]
    high = eights[starts + 8] & keep[np.clip(lengths - 8, 0, 8)]
    h = mix(low + np.uint64(0x632BE59BD9B4E019) * lengths.astype(np.uint64)) + high
    long = np.flatnonzero(lengths > 16)
    if len(long):
        sizes = lengths[long] - 16
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        values = data[np.repeat(starts[long] + 16, sizes) + within].astype(np.uint64) + np.uint64(1)
        terms = values * _powers(int(sizes.max()))[within]
        h[long] = mix(h[long]) + np.add.reduceat(terms, np.cumsum(sizes) - sizes)
    return mix(h)


def gram_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive units, by its first unit."""
    n = len(units) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    h = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        h *= np.uint64(_BASE)
        h += units[k : k + n]
    return mix(h)


def split_by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that groups ``keys`` by bucket, with the buckets present and where each begins."""
    bucket = bucket_of(keys, buckets)
    order = np.argsort(bucket, kind="stable")
    present, begins = np.unique(bucket[order], return_index=True)
    return order, present, np.append(begins, len(keys))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of 64-bit keys, from their upper half."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def sorted_texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(doc_ids, bytes, offsets)`` of a group of documents, in an order that every reading repeats."""
    ids = table["doc_id"].to_numpy()
    if len(np.unique(ids)) < len(ids):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    else:
        table = table.take(np.argsort(ids))
    data, offsets = text_buffer(table["text"])
    return table["doc_id"].to_numpy(), data, offsets


def longs(values) -> bytes:
    """Integers as packed 64-bit numbers, to send many in one row."""
    return np.asarray(values, dtype=np.int64).tobytes()


def read_longs(column, dtype=np.int64) -> np.ndarray:
    """All numbers packed in a binary column, row after row."""
    rows = [np.frombuffer(x, dtype=dtype) for x in column.to_pylist()]
    return np.concatenate(rows) if rows else np.zeros(0, dtype=dtype)


def packed_columns(table: pa.Table, numbers: list[str], others: list[str]) -> pa.Table:
    """``table`` with the values of binary columns compressed, so that less of them travels.

    Those of ``numbers`` hold packed 64-bit integers, of which the steps from
    one to the next are kept.
    """
    pack = zstandard.ZstdCompressor(level=1).compress
    steps = lambda x: np.diff(np.frombuffer(x, dtype=np.int64), prepend=0).tobytes()
    for name in [*numbers, *others]:
        values = [pack(steps(x) if name in numbers else x) for x in table[name].to_pylist()]
        table = table.set_column(table.schema.get_field_index(name), name, pa.array(values, pa.binary()))
    return table


def unpacked_columns(table: pa.Table, numbers: list[str], others: list[str]) -> pa.Table:
    """The table that :func:`packed_columns` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    whole = lambda x: np.cumsum(np.frombuffer(unpack(x), dtype=np.int64)).tobytes()
    for name in [*numbers, *others]:
        values = [whole(x) if name in numbers else unpack(x) for x in table[name].to_pylist()]
        table = table.set_column(table.schema.get_field_index(name), name, pa.array(values, pa.binary()))
    return table


def runs_of_equal(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal neighbours begins and ends."""
    if not len(values):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    begins = np.append(0, np.flatnonzero(values[1:] != values[:-1]) + 1)
    return begins, np.append(begins[1:], len(values))


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow schema of simple Spark columns such as ``a long, b string``."""
    kinds = {
        "long": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "boolean": pa.bool_(),
        "binary": pa.binary(),
        "string": pa.string(),
    }
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def text_slices(batches, limit: int = 4 << 20):
    """Record batches cut so that each holds at most ``limit`` bytes of text, or one document."""
    for batch in batches:
        _, offsets = text_buffer(batch.column("text"))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end
