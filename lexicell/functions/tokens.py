"""Tokenizers and per-word measures as Spark column expressions.

Three tokenization rules are supported; they differ on white space and on
empty tokens, and each matches a classic line splitter:

``regex``
    Split at runs of white space (space, tab, LF, VT, FF, CR). An empty line
    gives one empty token; a line that starts with white space and holds other
    characters gives an empty first token; there are no other empty tokens.
    No-break space is a word character.
``delims``
    Maximal runs of characters other than space, tab, LF, CR and FF. VT and
    no-break space are word characters. Never empty.
``space``
    Split at each single space and drop trailing empty pieces: an empty line
    gives one empty token, a line of only spaces none, and leading or inner
    empty tokens stay. A tab is a word character.

Every rule is available in two shapes: :func:`token_array` gives the token
array of a line, and :func:`explode_tokens` generates one row per token with
its position. The exploding form avoids higher-order functions so the whole
scan -> generate -> filter -> partial aggregate chain stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space of the regex rule: space, tab, LF, VT, FF, CR (Java regex syntax).
REGEX_WS = r"[ \t\n\x0B\f\r]"
# Token characters of the delimiter rule: anything but space, tab, LF, CR, FF.
DELIMS_TOKEN = r"[^ \t\n\r\f]+"

# Words as people read them: letters of any script with their marks, and decimal digits.
LETTER_WORD = r"[\p{L}\p{M}\p{Nd}]+"

RULES = ("regex", "delims", "space")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_regex_text(line: Column | str) -> Column:
    """True when the line holds a character that is not regex white space."""
    return _col(line).rlike(r"[^ \t\n\x0B\f\r]")


def is_blank(line: Column | str) -> Column:
    """True for an empty line or a line of regex white space only."""
    return ~has_regex_text(line)


def token_array(line: Column | str, rule: str = "regex") -> Column:
    """The tokens of ``line`` under ``rule`` as an ``ARRAY<STRING>``."""
    line = _col(line)
    if rule == "regex":
        return (
            F.when(line == "", F.array(F.lit("")))
            .when(
                line.rlike(r"^[ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r]"),
                F.concat(F.array(F.lit("")), F.regexp_extract_all(line, F.lit(r"[^ \t\n\x0B\f\r]+"), 0)),
            )
            .otherwise(F.regexp_extract_all(line, F.lit(r"[^ \t\n\x0B\f\r]+"), 0))
        )
    if rule == "delims":
        return F.regexp_extract_all(line, F.lit(DELIMS_TOKEN), 0)
    if rule == "space":
        trimmed = F.rtrim(line)
        return (
            F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " "))
        )
    raise ValueError(f"unknown tokenization rule {rule!r}; expected one of {RULES}")


def explode_tokens(
    lines: DataFrame,
    rule: str = "regex",
    line_col: str = "line",
    keep: list[str] | tuple[str, ...] = (),
    with_pos: bool = False,
) -> DataFrame:
    """One row per token of ``line_col``: the ``keep`` columns, ``pos`` and ``word``.

    Lines without tokens give no rows. ``pos`` counts from 0 and includes any
    empty token the rule produces.
    """
    line = F.col(line_col)
    keep_cols = [F.col(k) for k in keep]
    if rule == "regex":
        # split() keeps a leading empty piece (wanted when the line has text)
        # and a trailing one (never wanted); runs of white space give no inner
        # empty pieces. Position numbering is therefore already right.
        parts = lines.select(
            *keep_cols, line.alias("_line"), F.posexplode(F.split(line, REGEX_WS + "+")).alias("pos", "word")
        )
        keep_token = (F.col("word") != "") | (
            (F.col("pos") == 0) & ((F.col("_line") == "") | has_regex_text("_line"))
        )
        out = parts.where(keep_token).drop("_line")
    elif rule == "delims":
        out = lines.select(
            *keep_cols, F.posexplode(F.regexp_extract_all(line, F.lit(DELIMS_TOKEN), 0)).alias("pos", "word")
        )
    elif rule == "space":
        out = lines.select(*keep_cols, F.posexplode(token_array(line, "space")).alias("pos", "word"))
    else:
        raise ValueError(f"unknown tokenization rule {rule!r}; expected one of {RULES}")
    out = out.withColumn("pos", F.col("pos").cast("int"))
    return out if with_pos else out.drop("pos")


def utf16_length(word: Column | str) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(_col(word), "UTF-16BE")) / 2).cast("int")


def code_points(word: Column | str) -> Column:
    """The Unicode code points of ``word`` as one-character strings."""
    return F.regexp_extract_all(_col(word), F.lit("(?s)."), 0)


def letter_words(text: Column | str) -> Column:
    """The lower-cased runs of letters, combining marks and decimal digits in ``text``."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(LETTER_WORD), 0), F.lower)
