"""Dealing documents to shards of nearly equal size, by ranges between sampled splitters.

Documents are ordered by the hash of their text, then of their id, so that
copies of a text lie together and still can be parted. A sample drawn in
proportion to size gives the splitters: places in that order with about the
same number of bytes between them. Ranges that turn out to hold more than
twice their share are sampled again, more densely, until only one document is
left in them. Each range then goes whole to a shard, the largest ranges first
and each to the shard that is emptiest so far.

The size of a document is that of its text in UTF-8 plus a fixed amount for
the row itself; a null text has no bytes. Rows that repeat are placed once
each. Input columns keep their values; those named like a result column are
left out.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicell.sources.inputs import read_table
from lexicell.sources.workspace import checkpoint

SHARDS = 24
ROW_BYTES = 8
# A range is small enough for one task to sort, and there are enough of them to even out the shards.
RANGE_BYTES = 512 << 20
RANGES_PER_SHARD = 64
# Sampled keys per range. Their number, and so the driver's share, grows only with the number of ranges.
SAMPLES = 8
RESULT_COLUMNS = ("size", "text_crc32", "shard", "slot")


def _with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` and the sort key: half of it from the text, half from the id."""
    high = F.shiftleft(F.shiftright(F.xxhash64("text"), 32), 32)
    low = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 32) - 1))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    return docs.withColumns({"size": size, "_key": high.bitwiseOR(low)})


def _range_of(splitters: np.ndarray):
    """Column function: how many splitters lie at or below a key."""

    @F.pandas_udf("long")
    def find(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for key in keys:
            yield pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right"))

    return find


def _quantiles(sample: DataFrame, share: float) -> np.ndarray:
    """Keys with about ``share`` bytes between them, from sampled ``_key, weight`` rows."""
    rows = sample.orderBy("_key").toPandas()
    passed = (rows["weight"].cumsum() // share).to_numpy()
    # A document of a whole share or more begins a range of its own and ends it.
    starts = np.append(True, passed[1:] != passed[:-1]) if len(rows) else np.zeros(0, dtype=bool)
    large = (rows["weight"] >= share).to_numpy()
    starts |= large
    starts[1:] |= large[:-1]
    return np.unique(rows["_key"].to_numpy(dtype=np.int64)[starts])


def _sample(keyed: DataFrame, step: float, turn: int) -> DataFrame:
    """About one key per ``step`` bytes; each stands for ``weight`` bytes. Larger documents are always drawn."""
    chance = F.least(F.lit(1.0), F.col("size") / step)
    drawn = F.pmod(F.xxhash64("_key", F.lit(turn)), F.lit(1 << 40)) / float(1 << 40) < chance
    return keyed.where(drawn).select("_key", (F.col("size") / chance).alias("weight"))


def split_ranges(keyed: DataFrame, total: int, ranges: int) -> tuple[np.ndarray, pd.DataFrame]:
    """Splitters, and ``range, bytes, rows`` of what lies between them, none of it above twice its share by much.

    Ranges that one key fills cannot be split.
    """
    share, density, turn = total / ranges, SAMPLES, 0
    splitters = _quantiles(_sample(keyed, share / density, turn), share)
    while True:
        held = keyed.withColumn("range", _range_of(splitters)("_key")).groupBy("range")
        found = held.agg(
            F.sum("size").alias("bytes"),
            F.count(F.lit(1)).alias("rows"),
            (F.min("_key") < F.max("_key")).alias("divisible"),
        ).toPandas()
        full = found.loc[(found["bytes"] > 2 * share) & found["divisible"], "range"].to_numpy(dtype=np.int64)
        if not len(full):
            return splitters, found
        density, turn = 8 * density, turn + 1
        overfull = np.zeros(len(splitters) + 1, dtype=bool)
        overfull[full] = True

        @F.pandas_udf("boolean")
        def inside(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for key in keys:
                yield pd.Series(overfull[np.searchsorted(splitters, key.to_numpy(), side="right")])

        splitters = np.union1d(splitters, _quantiles(_sample(keyed.where(inside("_key")), share / density, turn), share))


def deal_ranges(found: pd.DataFrame, shards: int) -> pd.DataFrame:
    """The shard of each range and the rows that lie before it there."""
    emptiest = [(0, shard) for shard in range(shards)]
    rows = [0] * shards
    out = []
    for r in found.sort_values(["bytes", "range"], ascending=[False, True]).itertuples():
        held, shard = heapq.heappop(emptiest)
        out.append((int(r.range), shard, rows[shard]))
        rows[shard] += int(r.rows)
        heapq.heappush(emptiest, (held + int(r.bytes), shard))
    return pd.DataFrame(out, columns=["_range", "shard", "_before"]).astype("int64")


def assign_shards(docs: DataFrame, shards: int = SHARDS, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``, its gapless number in the shard."""
    keyed = _with_key(docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in RESULT_COLUMNS]))
    light = checkpoint(keyed.select("_key", "size"))
    total = light.agg(F.sum("size")).first()[0] or 0
    ranges = max(shards * RANGES_PER_SHARD, math.ceil(total / range_bytes))
    splitters, found = split_ranges(light, max(total, 1), ranges)
    places = docs.sparkSession.createDataFrame(deal_ranges(found, shards), "_range long, shard long, _before long")
    in_range = Window.partitionBy("_range").orderBy("_key", "doc_id")
    return (
        keyed.withColumn("text_crc32", F.crc32(F.coalesce(F.col("text"), F.lit(""))))
        .withColumn("_range", _range_of(splitters)("_key"))
        .withColumn("_row", F.row_number().over(in_range))
        .join(F.broadcast(places), "_range")
        .withColumn("slot", F.col("_before") + F.col("_row") - 1)
        .withColumn("shard", F.col("shard").cast("int"))
        .drop("_range", "_row", "_before", "_key")
    )


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> None:
    """Write ``docs`` as Parquet with one sub-folder for each shard."""
    assign_shards(docs, shards).write.partitionBy("shard").parquet(folder)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in 24 shards with nearly equal numbers of bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
