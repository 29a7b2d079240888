"""Word statistics over lines of text.

All counting is one generate followed by a hash aggregate, so Spark combines
counts inside each map task before the shuffle; a hot word or a hot file only
ever ships one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicell.functions.tokens import code_points, explode_tokens, letter_words, token_array
from lexicell.operators.grouping import task_count
from lexicell.sources.workspace import checkpoint

# Lines whose words one task ranks, and how many bytes of a file are counted together.
RANKED_LINES = 30_000
FILE_BLOCK = 1 << 24


def tokenize(lines: DataFrame, rule: str = "regex", keep=("path", "offset"), line_col: str = "line") -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` and ``word``."""
    return explode_tokens(lines, rule, line_col=line_col, keep=list(keep), with_pos=True)


def count_words(lines: DataFrame, rule: str = "regex", by=(), line_col: str = "line") -> DataFrame:
    """Occurrences of each token: ``by..., word, n``. Repeated lines count again."""
    tokens = explode_tokens(lines, rule, line_col=line_col, keep=list(by))
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def frequent_words(counts: DataFrame, threshold: int) -> DataFrame:
    """Words whose count is at least ``threshold``."""
    return counts.where(F.col("n") >= F.lit(threshold))


def char_counts(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Count characters (code points) over distinct words, once per position.

    Each row of ``words`` contributes each of its characters once per
    position, whatever its frequency; the empty word contributes nothing.
    """
    chars = words.select(F.explode(code_points(word_col)).alias("ch"))
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("n"))


def char_count_line(char_n: DataFrame) -> DataFrame:
    """Render character counts as one line of ``(ch,n)`` pairs by ascending ``ch``.

    The input has one row per distinct character, so the single group is
    bounded by the size of the character set.
    """
    pairs = F.sort_array(F.collect_list(F.struct("ch", "n")))
    return char_n.agg(
        F.array_join(F.transform(pairs, lambda p: F.format_string("(%s,%d)", p["ch"], p["n"])), ", ").alias(
            "line"
        )
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, n``; ties by word ascending.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge
    of at most ``k`` rows per partition, so the vocabulary is never sorted as
    a whole.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def tokenizer_diff(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Words whose counts differ between the regex, delimiter and space rules.

    One scan generates the tokens of all three rules, tagged by rule, and one
    aggregation counts them side by side.
    """
    rule = F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("rule")
    tagged = lines.select(F.col(line_col).alias("_line"), rule)
    chosen = (
        F.when(F.col("rule") == 0, token_array("_line", "regex"))
        .when(F.col("rule") == 1, token_array("_line", "delims"))
        .otherwise(token_array("_line", "space"))
    )
    tokens = tagged.select("rule", F.explode(chosen).alias("word"))
    counts = tokens.groupBy("word").agg(
        F.count(F.when(F.col("rule") == 0, 1)).alias("n_regex"),
        F.count(F.when(F.col("rule") == 1, 1)).alias("n_delims"),
        F.count(F.when(F.col("rule") == 2, 1)).alias("n_space"),
    )
    same = (F.col("n_regex") == F.col("n_delims")) & (F.col("n_delims") == F.col("n_space"))
    return counts.where(~same)


def regex_token_count(line) -> "F.Column":
    """Number of regex tokens of a line, without building the token array."""
    line = F.col(line) if isinstance(line, str) else line
    words = F.regexp_count(line, F.lit(r"[^ \t\n\x0B\f\r]+"))
    leading_empty = (line == "") | line.rlike(r"^[ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r]")
    return (words + F.when(leading_empty, 1).otherwise(0)).cast("bigint")


def file_text_stats(lines: DataFrame) -> DataFrame:
    """Per path: distinct lines, blank lines, regex tokens and longest line.

    A line is identified by ``(path, offset)``; repeated rows are copies and
    count once. The per-line measures are computed before de-duplication so
    that the shuffle carries four small numbers instead of the line text.
    """
    per_line = lines.select(
        "path",
        "offset",
        F.when(F.col("line").rlike(r"[^ \t\n\x0B\f\r]"), 0).otherwise(1).alias("blank"),
        regex_token_count("line").alias("tokens"),
        F.char_length("line").cast("bigint").alias("chars"),
    )
    distinct_lines = per_line.dropDuplicates(["path", "offset"])
    return distinct_lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("blank").cast("bigint").alias("n_blank"),
        F.sum("tokens").cast("bigint").alias("n_tokens"),
        F.max("chars").cast("bigint").alias("max_line_chars"),
    )


def characteristic_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per file, the ``k`` words that best set it apart: ``path, rank, word, n, n_files, score``.

    A word scores its occurrences in the file times the logarithm of how many
    times fewer files hold it than there are. Scores are rounded to 6 decimals
    and ties go to the smaller word. Copies of a line count once. Words are
    counted per block of a file, then meet by word. The rank cut is applied
    inside each task before the files' words meet. There are more tasks for
    more lines, not larger ones.
    """
    total, n_lines = lines.groupBy("path").count().agg(F.count(F.lit(1)), F.sum("count")).first()
    tasks = task_count(lines, n_lines or 0, RANKED_LINES)
    block = F.floor(F.col("offset") / FILE_BLOCK).alias("block")
    placed = lines.select("path", block, "offset", "line").repartition(tasks, "path", "block")
    distinct_lines = placed.dropDuplicates(["path", "block", "offset"])
    words = distinct_lines.select("path", "block", F.explode(letter_words("line")).alias("word"))
    counts = words.groupBy("path", "block", "word").agg(F.count(F.lit(1)).alias("n")).drop("block")
    counts = counts.repartition(tasks, "word").groupBy("path", "word").agg(F.sum("n").alias("n"))
    counted = counts.withColumn("n_files", F.count(F.lit(1)).over(Window.partitionBy("word")))
    score = F.round(F.col("n") * F.log(F.lit(float(total)) / F.col("n_files")), 6)
    scored = counted.where(F.col("n_files") < total).withColumn("score", score).where("score > 0")
    best = Window.partitionBy("path").orderBy(F.col("score").desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("path", "rank", "word", "n", "n_files", "score")


def letter_word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased word of letters, marks and digits: ``word, n``. Copies of a line count once."""
    distinct_lines = lines.select("path", "offset", "line").dropDuplicates(["path", "offset"])
    words = distinct_lines.select(F.explode(letter_words("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def collocations(lines: DataFrame, threshold: int) -> DataFrame:
    """Pairs of neighbouring words that occur at least ``threshold`` times: ``first, second, n, n_first, n_second, lift``.

    ``n_first`` and ``n_second`` count all pairs with that first or second
    word. ``lift`` is how many times more often the two meet than they would
    if second words were dealt by chance. Copies of a line count once. Words
    are totalled from pair counts, so a very common word never gathers its
    occurrences in one place.
    """
    distinct_lines = lines.select("path", "offset", "line").dropDuplicates(["path", "offset"])
    words = distinct_lines.select(letter_words("line").alias("words")).where(F.size("words") > 1)
    neighbours = F.arrays_zip(
        F.slice("words", 1, F.size("words") - 1).alias("first"), F.slice("words", 2, F.size("words") - 1).alias("second")
    )
    pairs = words.select(F.inline(neighbours)).toDF("first", "second")
    counts = checkpoint(pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") >= threshold)
    for side in ("first", "second"):
        found = found.join(counts.groupBy(side).agg(F.sum("n").alias(f"n_{side}")), side)
    lift = F.col("n").cast("double") * F.lit(float(total)) / (F.col("n_first").cast("double") * F.col("n_second"))
    return found.select("first", "second", "n", "n_first", "n_second", lift.alias("lift"))
