"""Grouping words by their length in UTF-16 code units.

Words are counted first, so each length group holds distinct words with their
counts rather than every occurrence; a group is bounded by the vocabulary of
that length, not by the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicell.functions.tokens import utf16_length
from lexicell.sources.workspace import checkpoint


def with_length(counts: DataFrame) -> DataFrame:
    """Add ``length``, the UTF-16 length of ``word``, to word counts."""
    return counts.withColumn("length", utf16_length("word"))


# Code points of the word prefix that splits one length into chunks.
CHUNK_PREFIX = 2
# What stands before every word of a report, and the size of one part of a report.
SEPARATOR = " ; "
PART_CHARS = 1 << 20
# More than there are lengths with many words, so that each of those gets a task of its own.
LENGTH_TASKS = 1000


def _chunks(counts: DataFrame) -> DataFrame:
    """Per (length, prefix) chunk: total, distinct words and the words in order.

    Ordering chunks by prefix and words within a chunk gives the code-point
    order of all words of the length, so a length is assembled from its
    chunks without sorting it as a whole.
    """
    sized = with_length(counts).withColumn("chunk", F.substring("word", 1, CHUNK_PREFIX))
    return sized.groupBy("length", "chunk").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("n_words"),
        F.sort_array(F.collect_list(F.struct("word", "n"))).alias("words"),
    )


def length_groups(counts: DataFrame) -> DataFrame:
    """Per length: ``n`` occurrences, ``n_words`` distinct words and ``words``.

    ``words`` is the array of ``struct(word, n)`` in ascending code-point order
    of word. Chunks are built in parallel; the final step only concatenates
    the sorted chunk arrays of each length.
    """
    parts = _chunks(counts).repartitionByRange(LENGTH_TASKS, "length")
    ordered = F.sort_array(F.collect_list(F.struct("chunk", "words")))
    return parts.groupBy("length").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum("n_words").cast("bigint").alias("n_words"),
        F.flatten(F.transform(ordered, lambda p: p["words"])).alias("words"),
    )


def _repeat_words(words):
    return F.array_join(
        F.transform(words, lambda w: F.repeat(F.concat(F.lit(SEPARATOR), w["word"]), w["n"].cast("int"))), ""
    )


def length_report(counts: DataFrame, combined: bool = False) -> DataFrame:
    """Render word counts as one report per length: ``length, n, report``.

    The report repeats ``' ; ' + word`` once per occurrence, in word order,
    then appends ``' - - - '`` and the total. Each chunk renders its own part
    of the report in parallel; the final step joins the parts of a length in
    chunk order, each length in a task of its own. ``combined=True`` wraps the report once more, the shape
    produced when the reducer also runs as a combiner.
    """
    parts = _chunks(counts).select("length", "chunk", "n", _repeat_words(F.col("words")).alias("body"))
    parts = parts.repartitionByRange(LENGTH_TASKS, "length")
    ordered = F.sort_array(F.collect_list(F.struct("chunk", "body")))
    groups = parts.groupBy("length").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.transform(ordered, lambda p: p["body"]).alias("bodies"),
    )
    # Joined in one step, as every further one would copy the whole report.
    before, after = (SEPARATOR, " - - - 1") if combined else ("", "")
    report = F.concat_ws("", F.lit(before), "bodies", F.lit(" - - - "), F.col("n").cast("string"), F.lit(after))
    return groups.select("length", "n", report.alias("report"))


def length_report_lines(counts: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """The length reports split into ordered parts of bounded size: ``length, part, text``.

    Joining the ``text`` of a length in ``part`` order gives exactly the report
    of :func:`length_report`, whose ``' - - - '`` total ends the last part.
    All words of a length take the same room, so a word's place among the
    length's occurrences decides its part, and a frequent word spreads over
    several. A part has at most ``part_chars`` UTF-16 units before the total,
    or one word if that alone is longer.

    Places come from running sums inside ranges of the sorted words plus the
    sums of the ranges before, so no task ever holds a whole length.
    """
    ranged = with_length(counts).repartitionByRange("length", "word")
    ranged = checkpoint(ranged.withColumn("range", F.spark_partition_id()))
    ranges = ranged.groupBy("length", "range").agg(F.sum("n").alias("range_n"))
    by_length = Window.partitionBy("length")
    earlier = F.sum("range_n").over(by_length.orderBy("range")) - F.col("range_n")
    ranges = ranges.select("length", "range", earlier.alias("earlier"), F.sum("range_n").over(by_length).alias("total"))
    inside = F.sum("n").over(Window.partitionBy("length", "range").orderBy("word")) - F.col("n")
    room = F.greatest(F.lit(1), F.floor(F.lit(part_chars) / (F.col("length") + len(SEPARATOR))))
    placed = ranged.withColumn("inside", inside).join(ranges, ["length", "range"]).select(
        "length", "word", "n", "total", room.alias("room"), (F.col("earlier") + F.col("inside")).alias("start")
    )
    first, last = F.expr("start div room"), F.expr("(start + n - 1) div room")
    spread = placed.withColumn("part", F.explode(F.sequence(first, last)))
    here = F.least(F.expr("start + n"), F.expr("(part + 1) * room")) - F.greatest(F.expr("start"), F.expr("part * room"))
    pieces = spread.select(
        "length", "part", "room", "total", "word", F.repeat(F.concat(F.lit(SEPARATOR), "word"), here.cast("int")).alias("text")
    )
    parts = pieces.groupBy("length", "part", "room", "total").agg(
        F.sort_array(F.collect_list(F.struct("word", "text"))).alias("texts")
    )
    body = F.array_join(F.transform("texts", lambda t: t["text"]), "")
    ending = F.when(F.expr("part = (total - 1) div room"), F.concat(F.lit(" - - - "), F.col("total").cast("string")))
    text = F.concat(body, F.coalesce(ending, F.lit("")))
    return parts.select("length", (F.col("part") + 1).cast("int").alias("part"), text.alias("text"))


def top_words_per_length(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each length, with the length's total.

    Columns: ``length, rank, word, n, length_n``. Ranking uses ``row_number``
    with a filter on the rank, which Catalyst turns into a group limit applied
    inside each map task before the shuffle, so each length ships at most
    ``k`` words per task. ``length_n`` is summed before the cut.
    """
    sized = with_length(counts)
    w = Window.partitionBy("length").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = sized.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    totals = sized.groupBy("length").agg(F.sum("n").cast("bigint").alias("length_n"))
    return ranked.join(totals, "length").select("length", "rank", "word", "n", "length_n")
