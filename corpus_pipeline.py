"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before it kept. :func:`run` writes every stage's result as Parquet
below the session's shared folder and reads it again, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicell.llm import decontamination, near_duplicates, packing, suffix_dedup, toxicity
from lexicell.sources.inputs import read_table
from lexicell.sources.workspace import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the byte strings that earlier documents hold; documents with nothing left go."""
    row = ["doc_id", "text_sha256"]
    cut = suffix_dedup.remove_repeats(docs).where("n_removed > 0").select(*row, "kept_text").dropDuplicates(row)
    # Inside a struct, columns of any name stay apart from those of the cuts.
    whole = docs.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.struct("*").alias("document"))
    text = F.coalesce("kept_text", F.col("document")["text"])
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    columns = [changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns]
    left = F.col("kept_text").isNull() | (F.length(F.trim("kept_text")) > 0)
    return whole.join(cut, row, "left").where(left).select(columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    return decontamination.drop_leaked(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.pack(packing.token_pieces(docs, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_leaked),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
