"""Packing documents into token sequences of one length, with certified counts.

Texts become token ids and then pieces of at most ``capacity`` tokens. Groups
of pieces are packed in parallel by best-fit decreasing, and dual-feasible
functions give each group a lower bound on its number of sequences. Sequences
that stay partly empty, and as many more as a group lies above its bound, are
taken apart; their pieces are dealt to fewer groups and packed again.

A null text counts as an empty one and becomes a piece with only the end
token. Rows that repeat are packed once each. Columns other than ``doc_id``
and ``text`` are ignored.
"""

from __future__ import annotations

import math
import os
import zlib
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicell.llm.textarrays import arrow_schema, text_buffer, text_slices, word_hashes, word_spans
from lexicell.sources.inputs import read_table
from lexicell.sources.workspace import checkpoint

CAPACITY = 4096
END_TOKEN = 1
GROUP_PIECES = 50_000
TOKENIZER_FILE = "word_bpe_49k.json"
KNOWN_WORDS = 1_000_000
NEW_WORDS = 4096

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long, closed boolean"


class WordTokens:
    """Token ids of whole texts, encoding each distinct word once.

    The tokenizer never joins what white space separates, so a text's ids are
    those of its words in order. Up to ``KNOWN_WORDS`` words are remembered.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.place = np.zeros(0, dtype=np.int64)
        self.begins = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        place = len(self.begins) - 1 + np.arange(len(words))
        self.begins = np.append(self.begins, self.begins[-1] + np.cumsum(sizes))
        self.ids = np.append(self.ids, np.fromiter((i for x in encoded for i in x), dtype=np.uint32, count=sizes.sum()))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.place = np.insert(self.place, at, place)

    def _learn_in_steps(self, hashes: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new words a few at a time; what the tokenizer returns for each takes far more room than its ids."""
        for step in range(0, len(hashes), NEW_WORDS):
            part = slice(step, step + NEW_WORDS)
            self._learn(hashes[part], [raw[a:b].decode() for a, b in zip(starts[part].tolist(), ends[part].tolist())])

    def encode(self, column) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column of texts, and where each text's ids begin."""
        data, offsets = text_buffer(column)
        starts, ends, word_offsets = word_spans(data, offsets)
        distinct, first, word = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            self._learn_in_steps(distinct[new], data.tobytes(), starts[first[new]], ends[first[new]])
        place = self.place[np.searchsorted(self.known, distinct)][word]
        sizes = self.begins[place + 1] - self.begins[place]
        total = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.begins[place] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[word_offsets]


@lru_cache(maxsize=1)
def known_tokens(definition: str) -> WordTokens:
    """The tokens that this Python worker has learned; its next task goes on with them."""
    return WordTokens(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece of every document.

    Only documents of more than ``capacity`` tokens are cut. The checksum
    covers the ids as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())

    def pieces(batches):
        tokens = known_tokens(definition.value)
        for batch in text_slices(batches):
            ids, begins = tokens.encode(batch.column("text"))
            ids = np.insert(ids, begins[1:], end_token).astype("<u4").tobytes()
            begins = begins + np.arange(len(begins))
            sizes = np.diff(begins)
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            first = begins[row] + start
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()).take(pa.array(row, pa.int64())),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that ``lengths`` need, from dual-feasible functions.

    For each threshold t up to half the capacity, pieces longer than capacity
    minus t count as full sequences, those shorter than t as nothing, and the
    rest as they are. No packing can beat the sum of that.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    pieces, tokens = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    large = pieces[-1] - pieces[capacity - t]
    middle = tokens[capacity - t] - tokens[np.maximum(t - 1, 0)]
    return int((-(-(large * capacity + middle) // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Best-fit decreasing: each piece's sequence and offset, and the room left per sequence."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    room: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # a bit for each amount of room that some sequence has
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = rooms >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            at = with_room[free].pop()
            if not with_room[free]:
                rooms ^= 1 << free
        else:
            free, at = capacity, len(room)
            room.append(capacity)
        sequence[i], offset[i] = at, capacity - free
        room[at] = free - length
        if room[at]:
            with_room[room[at]].append(at)
            rooms |= 1 << room[at]
    return sequence, offset, room


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pieces with the ``sequence_id`` they are packed into and their ``offset`` there."""

    def packer(turn: int, last: bool):
        def pack_group(key, table):
            table = table.sort_by([(c, "ascending") for c in ("length", "doc_id", "piece")])
            lengths = table["length"].to_numpy()
            sequence, offset, room = best_fit(lengths, capacity)
            room = np.array(room)
            gap = len(room) - least_sequences(lengths, capacity)
            reopened = np.zeros(len(room), dtype=bool)
            if not last:
                # What is mostly full already is not worth another exchange unless the bound is missed.
                emptiest = np.argsort(-room, kind="stable")
                reopened[emptiest[: int((room > capacity // 64).sum()) + 8 * gap + 1]] = True
                reopened &= room > 0
            number = (turn << 56) + (key[0].as_py() << 24) + sequence
            return pa.table(
                {name: table[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
                | {"sequence_id": number, "offset": offset, "closed": ~reopened[sequence]}
            ).cast(arrow_schema(PACKED_SCHEMA))

        return pack_group

    waiting, done, turn = checkpoint(pieces), [], 0
    count = waiting.count()
    last = False
    while True:
        groups = max(1, math.ceil(count / group_pieces))
        last |= groups == 1
        group = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)).cast("long")
        packed = waiting.withColumn("group", group).groupBy("group")
        packed = checkpoint(packed.applyInArrow(packer(turn, last), PACKED_SCHEMA))
        done.append(packed.where("closed").drop("closed"))
        if last:
            return reduce(DataFrame.union, done)
        waiting = packed.where("not closed").select("doc_id", "piece", "start", "length", "ids_crc32")
        before, count, turn = count, waiting.count(), turn + 1
        # When most pieces found no better place, one more exchange is all that is worth its cost.
        last = count > before // 2


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens.

    ``tokenizer_dir`` holds the tokenizer file and defaults to the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(token_pieces(read_table(spark, data_dir, "documents", ["doc_id", "text"]), path))
