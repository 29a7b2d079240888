"""Text statistics jobs over ``text_lines`` and ``text_files``.

Each job reads its table from the data folder given by the caller; jobs with
a saved report write it below a fresh run folder in the shared workspace.
The ``*_SQL`` constants state the same results in DuckDB SQL over the input
tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicell.operators import lengths, mentions, sketches, spelling, words
from lexicell.plans.saving import save_result, save_with_report
from lexicell.sources import inputs, text_files
from lexicell.sources.sinks import write_kv, write_lines
from lexicell.sources.workspace import run_folder

FREQUENT_THRESHOLD = 5
TOP_K = 100
LENGTH_TOP_K = 10

# Token arrays of one line in DuckDB, for the expected-result SQL below.
REGEX_TOKENS = (
    "CASE WHEN line = '' THEN ['']"
    " WHEN regexp_matches(line, '^[ \\t\\n\\x0B\\f\\r]+[^ \\t\\n\\x0B\\f\\r]')"
    " THEN list_concat([''], regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+'))"
    " ELSE regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+') END"
)
DELIMS_TOKENS = "regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')"
SPACE_TOKENS = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]"
    " ELSE string_split(rtrim(line, ' '), ' ') END"
)
UTF16_LENGTH = "CAST(length(word) + len(regexp_extract_all(word, '[\\x{10000}-\\x{10FFFF}]')) AS INT)"


def _counts_sql(tokens: str) -> str:
    return (
        "SELECT word, CAST(count(*) AS BIGINT) AS n FROM "
        f"(SELECT unnest({tokens}) AS word FROM text_lines) GROUP BY word"
    )


WORD_COUNT_SQL = _counts_sql(REGEX_TOKENS)
WORD_COUNT_DELIMS_SQL = _counts_sql(DELIMS_TOKENS)
WORD_COUNT_SPACE_SQL = _counts_sql(SPACE_TOKENS)


def _tokens_sql(tokens: str) -> str:
    return (
        "SELECT path, \"offset\", CAST(pos - 1 AS INT) AS pos, toks[pos] AS word FROM "
        f"(SELECT path, \"offset\", {tokens} AS toks FROM text_lines) t, "
        "LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS pos) p"
    )


TOKENIZE_REGEX_SQL = _tokens_sql(REGEX_TOKENS)
TOKENIZE_DELIMS_SQL = _tokens_sql(DELIMS_TOKENS)
TOKENIZE_SPACE_SQL = _tokens_sql(SPACE_TOKENS)

FREQUENT_WORDS_SQL = f"SELECT word, n FROM ({WORD_COUNT_SPACE_SQL}) WHERE n >= {FREQUENT_THRESHOLD}"

FREQUENT_WORD_CHARS_SQL = (
    "SELECT ch, CAST(count(*) AS BIGINT) AS n FROM "
    f"(SELECT unnest(regexp_extract_all(word, '(?s).')) AS ch FROM ({FREQUENT_WORDS_SQL})) GROUP BY ch"
)

WORDS_BY_LENGTH_SQL = (
    f"WITH c AS (SELECT word, n, {UTF16_LENGTH} AS length FROM ({WORD_COUNT_SQL})) "
    "SELECT length, CAST(sum(n) AS BIGINT) AS n, "
    "string_agg(repeat(' ; ' || word, CAST(n AS INT)), '' ORDER BY word) || ' - - - ' || CAST(sum(n) AS BIGINT) AS report "
    "FROM c GROUP BY length"
)

WORDS_BY_LENGTH_COMBINED_SQL = (
    "SELECT length, n, ' ; ' || report || ' - - - 1' AS report FROM (" + WORDS_BY_LENGTH_SQL + ")"
)

# Occurrence k of a length, counted from 0 in word order, is in part k // room.
WORDS_BY_LENGTH_LINES_SQL = (
    f"WITH c AS (SELECT word, n, {UTF16_LENGTH} AS length FROM ({WORD_COUNT_SQL})), "
    f"p AS (SELECT *, greatest(1, {lengths.PART_CHARS} // (length + 3)) AS room, sum(n) OVER (PARTITION BY length) AS total, "
    "sum(n) OVER (PARTITION BY length ORDER BY word) - n AS start FROM c), "
    "s AS (SELECT *, unnest(range(CAST(start // room AS BIGINT), CAST((start + n - 1) // room + 1 AS BIGINT))) AS part FROM p), "
    "t AS (SELECT length, part, room, total, string_agg(repeat(' ; ' || word, "
    "CAST(least(start + n, (part + 1) * room) - greatest(start, part * room) AS INT)), '' ORDER BY word) AS body "
    "FROM s GROUP BY ALL) SELECT length, CAST(part + 1 AS INT) AS part, body || CASE WHEN part = (total - 1) // room "
    "THEN ' - - - ' || CAST(CAST(total AS BIGINT) AS VARCHAR) ELSE '' END AS text FROM t"
)

LENGTH_GROUPS_SQL = (
    f"WITH c AS (SELECT word, n, {UTF16_LENGTH} AS length FROM ({WORD_COUNT_SQL})) "
    "SELECT length, CAST(sum(n) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS n_words, "
    "list(struct_pack(word := word, n := n) ORDER BY word) AS words FROM c GROUP BY length"
)

WORDS_BY_LENGTH_TOP_SQL = (
    f"WITH c AS (SELECT word, n, {UTF16_LENGTH} AS length FROM ({WORD_COUNT_SQL})), "
    "r AS (SELECT length, CAST(row_number() OVER (PARTITION BY length ORDER BY n DESC, word) AS INT) AS rank, "
    "word, n, CAST(sum(n) OVER (PARTITION BY length) AS BIGINT) AS length_n FROM c) "
    f"SELECT * FROM r WHERE rank <= {LENGTH_TOP_K}"
)

TOP_WORDS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank, word, n "
    f"FROM ({WORD_COUNT_SQL}) QUALIFY rank <= {TOP_K}"
)

WORD_COUNT_BY_FILE_SQL = (
    "SELECT path, word, CAST(count(*) AS BIGINT) AS n FROM "
    f"(SELECT path, unnest({REGEX_TOKENS}) AS word FROM text_lines) GROUP BY path, word"
)

TOKENIZER_DIFF_SQL = (
    "WITH r AS (" + WORD_COUNT_SQL + "), d AS (" + WORD_COUNT_DELIMS_SQL + "), s AS (" + WORD_COUNT_SPACE_SQL + ") "
    "SELECT coalesce(r.word, d.word, s.word) AS word, coalesce(r.n, 0) AS n_regex, "
    "coalesce(d.n, 0) AS n_delims, coalesce(s.n, 0) AS n_space "
    "FROM r FULL JOIN d ON r.word = d.word FULL JOIN s ON coalesce(r.word, d.word) = s.word "
    "WHERE NOT (coalesce(r.n, 0) = coalesce(d.n, 0) AND coalesce(d.n, 0) = coalesce(s.n, 0))"
)

FILE_TEXT_STATS_SQL = (
    "WITH l AS (SELECT DISTINCT path, \"offset\", line FROM text_lines) "
    "SELECT path, CAST(count(*) AS BIGINT) AS n_lines, "
    "CAST(sum(CASE WHEN regexp_matches(line, '[^ \\t\\n\\x0B\\f\\r]') THEN 0 ELSE 1 END) AS BIGINT) AS n_blank, "
    f"CAST(sum(len({REGEX_TOKENS})) AS BIGINT) AS n_tokens, CAST(max(length(line)) AS BIGINT) AS max_line_chars "
    "FROM l GROUP BY path"
)

_BODY_LINES = (
    "string_split(regexp_replace(regexp_replace(body, '\\r\\n?', chr(10), 'g'), '\\n$', ''), chr(10))"
)

SPLIT_LINES_SQL = (
    "WITH f AS (SELECT file_id, content AS body FROM text_files WHERE content IS NOT NULL AND content <> ''), "
    f"s AS (SELECT file_id, {_BODY_LINES} AS ls FROM f) "
    "SELECT file_id, CAST(i AS INT) AS line_no, ls[i] AS line FROM s, LATERAL (SELECT unnest(range(1, len(ls) + 1)) AS i) p"
)

TEXT_SCAN_SQL = (
    "WITH f0 AS (SELECT file_id, CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS body "
    "FROM text_files WHERE content IS NOT NULL AND NOT regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[_.]')), "
    f"f AS (SELECT * FROM f0 WHERE body <> ''), s AS (SELECT file_id, {_BODY_LINES} AS ls FROM f) "
    "SELECT file_id, CAST(i AS INT) AS line_no, ls[i] AS line FROM s, LATERAL (SELECT unnest(range(1, len(ls) + 1)) AS i) p"
)

# Lower-cased runs of letters, marks and digits; ``l`` holds every line once.
_DISTINCT_LINES = 'l AS (SELECT DISTINCT path, "offset", line FROM text_lines)'
_TITLE = "m_properties['m_name']"
_LETTER_WORDS = "list_transform(regexp_extract_all({text}, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'), lambda w: lower(w))"

TITLE_MENTIONS_SQL = (
    f"WITH {_DISTINCT_LINES}, w AS (SELECT path, {_LETTER_WORDS.format(text='line')} AS ws FROM l), "
    f"t AS (SELECT array_to_string({_LETTER_WORDS.format(text=_TITLE)}, ' ') "
    "AS title, count(*) AS n_movies FROM movie GROUP BY 1 HAVING title <> ''), "
    "sizes AS (SELECT DISTINCT len(string_split(title, ' ')) AS k FROM t), "
    "p AS (SELECT path, array_to_string(ws[i:i + k - 1], ' ') AS title FROM "
    "(SELECT path, ws, k, unnest(range(1, len(ws) - k + 2)) AS i FROM w, sizes WHERE len(ws) >= k)) "
    "SELECT title, n_movies, count(*) AS n_mentions, count(DISTINCT path) AS n_files FROM p JOIN t USING (title) "
    "GROUP BY title, n_movies"
)

COLLOCATIONS_SQL = (
    f"WITH {_DISTINCT_LINES}, w AS (SELECT {_LETTER_WORDS.format(text='line')} AS ws FROM l), "
    "p AS (SELECT ws[i] AS first, ws[i + 1] AS second FROM (SELECT ws, unnest(range(1, len(ws))) AS i FROM w)), "
    "c AS (SELECT first, second, count(*) AS n FROM p GROUP BY ALL), "
    "t AS (SELECT *, CAST(sum(n) OVER (PARTITION BY first) AS BIGINT) AS n_first, "
    "CAST(sum(n) OVER (PARTITION BY second) AS BIGINT) AS n_second, sum(n) OVER () AS pairs FROM c) "
    "SELECT first, second, n, n_first, n_second, CAST(n AS DOUBLE) * pairs / (CAST(n_first AS DOUBLE) * n_second) AS lift "
    f"FROM t WHERE n >= {FREQUENT_THRESHOLD}"
)

# Words without one character, with its place: equal ones differ by a replacement there.
SPELLING_SUGGESTIONS_SQL = (
    f"WITH {_DISTINCT_LINES}, c AS (SELECT word, count(*) AS n FROM "
    f"(SELECT unnest({_LETTER_WORDS.format(text='line')}) AS word FROM l) GROUP BY word), "
    "d AS (SELECT word, n, i, word[:i - 1] || word[i + 1:] AS rest FROM "
    "(SELECT word, n, unnest(range(1, length(word) + 1)) AS i FROM c)), "
    "e AS (SELECT a.word, a.n, b.word AS other, b.n AS other_n FROM d a JOIN d b ON a.i = b.i AND a.rest = b.rest "
    "UNION ALL SELECT d.word, d.n, c.word, c.n FROM d JOIN c ON d.rest = c.word "
    "UNION ALL SELECT c.word, c.n, d.word, d.n FROM d JOIN c ON d.rest = c.word) "
    "SELECT word, n, other AS suggestion, other_n AS n_suggestion FROM e WHERE other_n >= 10 * n "
    "QUALIFY row_number() OVER (PARTITION BY word ORDER BY other_n DESC, other) = 1"
)

CHARACTERISTIC_WORDS_SQL = (
    f"WITH {_DISTINCT_LINES}, c AS (SELECT path, word, count(*) AS n FROM "
    f"(SELECT path, unnest({_LETTER_WORDS.format(text='line')}) AS word FROM l) GROUP BY ALL), "
    "f AS (SELECT word, count(*) AS n_files FROM c GROUP BY word), "
    "s AS (SELECT path, word, n, n_files, round(n * ln((SELECT count(DISTINCT path) FROM l) / n_files), 6) AS score "
    "FROM c JOIN f USING (word)), "
    "r AS (SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INT) AS rank, "
    "word, n, n_files, score FROM s WHERE score > 0) SELECT * FROM r WHERE rank <= 10"
)

WORD_COUNT_FILES_SQL = (
    "SELECT word, CAST(count(*) AS BIGINT) AS n FROM "
    f"(SELECT unnest({REGEX_TOKENS}) AS word FROM ({TEXT_SCAN_SQL})) GROUP BY word"
)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.text_lines(spark, data_dir)


def word_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Count regex tokens over all lines and save ``word<TAB>n`` sorted by word.

    The lines go to ``output`` (default: a new run folder), replacing any
    earlier output there. Returns the counts from a Parquet copy, which keeps
    every character of a word; a text reader would drop a byte-order mark.
    """
    folder = run_folder(spark, "word_count")
    counts = save_result(words.count_words(_lines(spark, data_dir), "regex"), f"{folder}/result")
    write_kv(counts, "word", "n", output or f"{folder}/report", mode="overwrite")
    return counts


def count_delims_to(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count delimiter tokens of the lines at ``input_path`` into ``output_path``.

    Fails when ``output_path`` exists and leaves it as it is. Returns the
    counts from a Parquet copy of the saved ``word<TAB>n`` lines.
    """
    lines = spark.read.parquet(input_path).select("line")
    counts = save_result(words.count_words(lines, "delims"), run_folder(spark, "word_count_delims") + "/result")
    write_kv(counts, "word", "n", output_path, mode="errorifexists")
    return counts


def word_count_delims(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Delimiter-token counts of ``text_lines``, saved to ``output`` (default: a new run folder)."""
    out = output or run_folder(spark, "word_count_delims") + "/report"
    return count_delims_to(spark, inputs.table_path(data_dir, "text_lines"), out)


def count_text_folder(
    spark: SparkSession, input_folder: str, output_path: str, rule: str = "regex", mode: str = "overwrite"
) -> DataFrame:
    """Count the tokens of a folder of plain text files and save ``word<TAB>n`` sorted by word.

    Files are read with Spark's line reader (LF, CRLF and CR end lines;
    names starting with ``_`` or ``.`` are skipped), so large files split
    across tasks. Returns the counts from a Parquet copy.
    """
    counts = words.count_words(text_files.read_text_folder(spark, input_folder), rule)
    counts = save_result(counts, run_folder(spark, "text_folder") + "/result")
    write_kv(counts, "word", "n", output_path, mode=mode)
    return counts


def report_text_folder(spark: SparkSession, input_folder: str, output: str, threshold: int = FREQUENT_THRESHOLD) -> DataFrame:
    """The three word reports on a folder of plain text files: ``report, item, n``.

    ``word_count`` counts regex tokens, ``words_by_length`` their occurrences
    per length, and ``frequent_word_chars`` the characters of the distinct
    space-token words seen at least ``threshold`` times. Each is also saved
    below ``output`` in the text form of its own job, replacing earlier output.
    """
    folder = run_folder(spark, "text_folder_reports")
    lines = text_files.read_text_folder(spark, input_folder)
    counts = save_result(words.count_words(lines, "regex"), f"{folder}/words")
    frequent = words.frequent_words(words.count_words(lines, "space"), threshold)
    chars = save_result(words.char_counts(frequent), f"{folder}/chars")
    write_kv(counts, "word", "n", f"{output}/word_count")
    write_kv(lengths.length_report(counts), "length", "report", f"{output}/words_by_length", in_ranges=True)
    write_lines(words.char_count_line(chars), "line", f"{output}/frequent_word_chars")
    by_length = lengths.with_length(counts).groupBy("length").agg(F.sum("n").alias("n"))
    reports = {
        "word_count": counts.select("word", "n"),
        "words_by_length": by_length.select(F.col("length").cast("string"), "n"),
        "frequent_word_chars": chars.select("ch", "n"),
    }
    named = [rows.toDF("item", "n").select(F.lit(name).alias("report"), "item", "n") for name, rows in reports.items()]
    return reduce(DataFrame.union, named)


def word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-token counts over all lines."""
    return words.count_words(_lines(spark, data_dir), "space")


def tokenize_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regex token with the path, offset and position of its line."""
    return words.tokenize(_lines(spark, data_dir), "regex")


def tokenize_delims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delimiter token with the path, offset and position of its line."""
    return words.tokenize(_lines(spark, data_dir), "delims")


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every space token with the path, offset and position of its line."""
    return words.tokenize(_lines(spark, data_dir), "space")


def frequent_words(spark: SparkSession, data_dir: str, threshold: int = FREQUENT_THRESHOLD) -> DataFrame:
    """Space-token words occurring at least ``threshold`` times, with counts."""
    return words.frequent_words(words.count_words(_lines(spark, data_dir), "space"), threshold)


def char_counts_to(spark: SparkSession, input_path: str, threshold: int, output_path: str) -> DataFrame:
    """Character counts of the frequent space-token words of the lines at ``input_path``.

    Saves one line of ``(ch,n)`` pairs at ``output_path``; returns ``ch, n``.
    """
    lines = spark.read.parquet(input_path).select("line")
    frequent = words.frequent_words(words.count_words(lines, "space"), threshold)
    chars = save_result(words.char_counts(frequent), run_folder(spark, "frequent_word_chars") + "/result")
    write_lines(words.char_count_line(chars), "line", output_path)
    return chars


def frequent_word_chars(
    spark: SparkSession, data_dir: str, threshold: int = FREQUENT_THRESHOLD, output: str | None = None
) -> DataFrame:
    """Characters of the distinct space-token words seen at least ``threshold`` times."""
    out = output or run_folder(spark, "frequent_word_chars") + "/report"
    return char_counts_to(spark, inputs.table_path(data_dir, "text_lines"), threshold, out)


def _save_length_report(spark: SparkSession, data_dir: str, job: str, output: str | None, combined: bool = False) -> DataFrame:
    """Save the length reports as Parquet and as text, and return the Parquet copy.

    Both are made from saved word counts, so that the reports, which may be
    very long, are never shuffled.
    """
    folder = run_folder(spark, job)
    counts = save_result(words.count_words(_lines(spark, data_dir), "regex"), f"{folder}/words")
    report = lengths.length_report(counts, combined)
    saved = save_result(report, f"{folder}/result")
    write_kv(report, "length", "report", output or f"{folder}/report", in_ranges=True)
    return saved


def words_by_length(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One report per token length, saved as ``length<TAB>report`` by ascending length."""
    return _save_length_report(spark, data_dir, "words_by_length", output)


def words_by_length_combined(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The length reports wrapped once more, as a job whose reducer is also its combiner saves them.

    Each report becomes ``' ; ' + report + ' - - - 1'``: the combiner's
    output is reduced again as a single partial result. Saved as
    ``length<TAB>report`` lines by ascending length.
    """
    return _save_length_report(spark, data_dir, "words_by_length_combined", output, combined=True)


def words_by_length_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The length reports as ordered parts of bounded size, saved as ``length<TAB>part<TAB>text``.

    Concatenating a length's parts in order gives its full report; unlike
    ``words_by_length`` no single value grows with the corpus.
    """
    counts = words.count_words(_lines(spark, data_dir), "regex")
    parts = lengths.length_report_lines(counts)
    folder = run_folder(spark, "words_by_length_lines")
    line = F.concat_ws("\t", F.col("length").cast("string"), F.col("part").cast("string"), F.col("text"))
    return save_with_report(parts, folder, line, order_by=["length", "part"], report_path=output)


def length_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regex tokens grouped by length with each distinct word and its count."""
    return lengths.length_groups(words.count_words(_lines(spark, data_dir), "regex"))


def words_by_length_top(spark: SparkSession, data_dir: str, k: int = LENGTH_TOP_K) -> DataFrame:
    """The ``k`` most frequent words of each length, with the length's total."""
    return lengths.top_words_per_length(words.count_words(_lines(spark, data_dir), "regex"), k)


def top_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent regex-token words, ranked."""
    return words.top_words(words.count_words(_lines(spark, data_dir), "regex"), k)


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regex-token counts per file path."""
    return words.count_words(_lines(spark, data_dir), "regex", by=["path"])


def file_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: distinct lines, blank lines, regex tokens and the longest line."""
    return words.file_text_stats(_lines(spark, data_dir))


def tokenizer_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose counts differ between the three tokenization rules."""
    return words.tokenizer_diff(_lines(spark, data_dir))


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files read as lines, skipping marker and hidden files."""
    return text_files.scan_lines(inputs.text_files(spark, data_dir))


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw file body split into numbered lines."""
    return text_files.split_lines(inputs.text_files(spark, data_dir))


def word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regex-token counts over raw files read as lines."""
    lines = text_files.scan_lines(inputs.text_files(spark, data_dir))
    return words.count_words(lines, "regex")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct regex-token words."""
    return sketches.approx_vocabulary_size(_lines(spark, data_dir))


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all regex tokens, found with a frequent-items sketch."""
    return sketches.heavy_words(_lines(spark, data_dir), share=0.001)


def title_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie titles that the text lines mention, and how often."""
    return mentions.title_mentions(_lines(spark, data_dir), inputs.movies(spark, data_dir))


def characteristic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file, the ten words that best set it apart from the others."""
    return words.characteristic_words(_lines(spark, data_dir))


def collocations(spark: SparkSession, data_dir: str, threshold: int = FREQUENT_THRESHOLD) -> DataFrame:
    """Neighbouring words seen at least ``threshold`` times, and how much more often than by chance."""
    return words.collocations(_lines(spark, data_dir), threshold)


def spelling_suggestions(spark: SparkSession, data_dir: str, factor: float = 10) -> DataFrame:
    """Words one edit away from a word at least ``factor`` times as frequent, with that word."""
    return spelling.suggestions(words.letter_word_counts(_lines(spark, data_dir)), factor)
