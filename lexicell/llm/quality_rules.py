"""Line-first quality rules, written with built-in Spark functions only.

Every line with a word is judged on its own: it must end like a sentence and
must not be navigation, symbol noise, shouting or boilerplate. Lines that fail
are removed, and a document that loses too much of its text that way is
rejected. Documents that are very short or mostly repeat themselves fail
before that.

All work happens inside the row, so no text is shuffled. A null text counts
as an empty one, which fails for its length. Repeated rows are judged alike.
Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicell.sources.inputs import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_KEPT_SHARE = 0.6
LONG_LINE = 200

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
SENTENCE_END = r"[.!?…:;\p{Pe}\p{Pf}\"'。！？][ \t\x0b\f\r]*$"
NAVIGATION = r"\|[^|]*\||(?:»|›|>)[^»›>]*(?:»|›|>)"
SHOUTING = r"!![^!]*!!"
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept cookies|"
    r"enable javascript|sign in|log in to|subscribe to our|click here|lorem ipsum)\b"
)


def line_passes(line: Column) -> Column:
    """Whether a line ends like a sentence or is as long as one, and is no navigation, noise, shouting or boilerplate."""
    noisy = F.regexp_count(line, F.lit(SYMBOLS)) * 20 > F.length(line)
    prose = line.rlike(SENTENCE_END) | (F.length(line) >= LONG_LINE)
    return prose & ~(line.rlike(NAVIGATION) | noisy | line.rlike(SHOUTING) | line.rlike(BOILERPLATE))


def quality_report(docs: DataFrame, min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """Counts, verdict and cleaned text of every document.

    Columns: ``doc_id``; ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``; ``n_dup_lines``, lines equal to an earlier one;
    ``n_repeat_words``, words in three-word windows that the text holds at
    least twice; ``base_failed``; ``kept``; ``kept_share``, the share of
    characters in lines that pass; and ``kept_text``, those lines.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = F.length(F.btrim(text, F.lit(SPACE))) > 0
    split = docs.select(
        "doc_id",
        F.when(has_word, F.split(F.btrim(text, F.lit(SPACE)), "[ \\t\\n\\x0B\\f\\r]+"))
        .otherwise(F.array().cast("array<string>"))
        .alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    windows = F.slice(
        F.transform(
            "words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
        ),
        1,
        F.greatest(F.size("words") - 2, F.lit(0)),
    )
    counted = split.select(
        "doc_id",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate("lines", F.lit(0), lambda total, line: total + F.length(line)).alias("line_chars"),
        F.array_join(F.filter("lines", line_passes), "\n").alias("kept_text"),
        windows.alias("windows"),
    )
    # Sorted by hash, equal windows are neighbours. Most texts repeat none and skip this.
    no_windows = F.array().cast("array<struct<hash:bigint,at:int>>")
    ordered = counted.withColumn(
        "windows",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.cast("int").alias("at")))),
        ).otherwise(no_windows),
    )
    again = F.filter(
        "windows",
        lambda w, i: w["hash"].eqNullSafe(F.get("windows", i - 1)["hash"])
        | w["hash"].eqNullSafe(F.get("windows", i + 1)["hash"]),
    )
    placed = ordered.withColumn("at", F.sort_array(F.transform(again, lambda w: w["at"]))).drop("windows")
    repeated = F.aggregate(
        F.transform("at", lambda at, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), at - F.get("at", i - 1)))),
        F.lit(0),
        lambda total, n: total + n,
    ).cast("long")
    measured = placed.withColumn("n_repeat_words", repeated)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    share = F.when(
        F.col("line_chars") > 0,
        F.greatest(F.length("kept_text") - F.size(F.split("kept_text", "\n")) + 1, F.lit(0)) / F.col("line_chars"),
    ).otherwise(F.lit(0.0))
    report = F.struct(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (share >= min_kept_share)).alias("kept"),
        share.alias("kept_share"),
        "kept_text",
    )
    # A filter on the result stops at this generator; moved below it, it would repeat every expression above.
    # The outer form is needed: for the plain one Spark adds such a filter itself.
    return measured.select(F.array(report).alias("report")).select(F.inline_outer("report"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return quality_report(docs).drop("kept_text")
