"""Tokenization rules, word lengths and character counts on built lines."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lexicell.functions.tokens import code_points, explode_tokens, token_array, utf16_length
from lexicell.operators import lengths, words

# (line, regex tokens, delimiter tokens, space tokens)
CASES = [
    ("", [""], [], [""]),
    ("  ", [], [], []),
    ("\t", [], [], ["\t"]),
    (" a b", ["", "a", "b"], ["a", "b"], ["", "a", "b"]),
    ("a  b ", ["a", "b"], ["a", "b"], ["a", "", "b"]),
    ("a\tb", ["a", "b"], ["a", "b"], ["a\tb"]),
    ("a\x0bb", ["a", "b"], ["a\x0bb"], ["a\x0bb"]),
    ("a\xa0b", ["a\xa0b"], ["a\xa0b"], ["a\xa0b"]),
    ("\x0b\x0c", [], ["\x0b"], ["\x0b\x0c"]),
    (" \tx\r\ny \x0c", ["", "x", "y"], ["x", "y"], ["", "\tx\r\ny", "\x0c"]),
]


def py_regex(line: str) -> list[str]:
    """Split at runs of white space, dropping trailing empty pieces as a classic splitter does."""
    if line == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\x0c\r]+", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_delims(line: str) -> list[str]:
    return re.findall(r"[^ \t\n\r\x0c]+", line)


def py_space(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


PY = {"regex": py_regex, "delims": py_delims, "space": py_space}


def _lines_df(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "id int, line string")


def _arrays(spark, lines, rule):
    df = _lines_df(spark, lines).select("id", token_array("line", rule).alias("t"))
    return {r["id"]: list(r["t"]) for r in df.collect()}


def _exploded(spark, lines, rule):
    df = explode_tokens(_lines_df(spark, lines), rule, keep=["id"], with_pos=True)
    out = {i: [] for i in range(len(lines))}
    for r in df.orderBy("id", "pos").collect():
        assert r["pos"] == len(out[r["id"]])
        out[r["id"]].append(r["word"])
    return out


def test_fixed_cases(spark):
    lines = [c[0] for c in CASES]
    for idx, rule in enumerate(["regex", "delims", "space"], start=1):
        arrays = _arrays(spark, lines, rule)
        exploded = _exploded(spark, lines, rule)
        for i, case in enumerate(CASES):
            assert arrays[i] == case[idx], (rule, case[0])
            assert exploded[i] == case[idx], (rule, case[0])


def test_python_rules_agree_with_cases():
    for line, regex, delims, space in CASES:
        assert py_regex(line) == regex
        assert py_delims(line) == delims
        assert py_space(line) == space


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab \t\x0b\x0c\xa0\n\r", max_size=8), min_size=1, max_size=30))
def test_rules_match_python_rules_on_random_lines(spark, lines):
    for rule, fn in PY.items():
        got = _exploded(spark, lines, rule)
        arrays = _arrays(spark, lines, rule)
        for i, line in enumerate(lines):
            assert got[i] == fn(line), (rule, line)
            assert arrays[i] == fn(line), (rule, line)


def test_small_corpus_counts(spark):
    lines = _lines_df(spark, ["aa ab aa", "", "ab c aa"])
    regex = {r["word"]: r["n"] for r in words.count_words(lines, "regex").collect()}
    assert regex == {"": 1, "aa": 3, "ab": 2, "c": 1}
    space = {r["word"]: r["n"] for r in words.count_words(lines, "space").collect()}
    assert space == regex
    delims = {r["word"]: r["n"] for r in words.count_words(lines, "delims").collect()}
    assert delims == {"aa": 3, "ab": 2, "c": 1}


def test_frequent_word_characters_count_each_word_once(spark):
    lines = _lines_df(spark, ["aa ab aa", "", "ab c aa"])
    frequent = words.frequent_words(words.count_words(lines, "space"), 2)
    assert sorted(r["word"] for r in frequent.collect()) == ["aa", "ab"]
    chars = words.char_counts(frequent)
    assert {r["ch"]: r["n"] for r in chars.collect()} == {"a": 3, "b": 1}
    assert words.char_count_line(chars).first()["line"] == "(a,3), (b,1)"


def test_length_report(spark):
    lines = _lines_df(spark, ["aa ab aa", "", "ab c aa"])
    counts = words.count_words(lines, "regex")
    report = {r["length"]: r["report"] for r in lengths.length_report(counts).collect()}
    assert report[2] == " ; aa ; aa ; aa ; ab ; ab - - - 5"
    assert report[0] == " ;  - - - 1"
    combined = {r["length"]: r["report"] for r in lengths.length_report(counts, combined=True).collect()}
    assert combined[0] == " ;  ;  - - - 1 - - - 1"


def test_utf16_length_and_code_points(spark):
    df = spark.createDataFrame([("a\U0001F600",), ("",), ("é",)], "word string")
    got = df.select(utf16_length("word").alias("n"), code_points("word").alias("c")).collect()
    assert [r["n"] for r in got] == [3, 0, 1]
    assert [list(r["c"]) for r in got] == [["a", "\U0001F600"], [], ["é"]]


def test_file_text_stats_counts_repeated_rows_once(spark):
    rows = [("/f", 0, "a b"), ("/f", 0, "a b"), ("/f", 4, "  "), ("/f", 7, ""), ("/g", 0, " x")]
    df = spark.createDataFrame(rows, "path string, offset bigint, line string")
    got = {r["path"]: tuple(r)[1:] for r in words.file_text_stats(df).collect()}
    assert got["/f"] == (3, 2, 3, 3)
    assert got["/g"] == (1, 0, 2, 2)


def test_tokenizer_diff(spark):
    lines = _lines_df(spark, [" a\tb", "a b"])
    got = {r["word"]: tuple(r)[1:] for r in words.tokenizer_diff(lines).collect()}
    assert got == {"": (1, 0, 1), "a": (2, 2, 1), "a\tb": (0, 0, 1), "b": (2, 2, 1)}


def test_top_words_ties_by_word(spark):
    lines = _lines_df(spark, ["b a c", "c b"])
    got = [tuple(r) for r in words.top_words(words.count_words(lines, "regex"), 2).collect()]
    assert got == [(1, "b", 2), (2, "c", 2)]


def test_top_words_per_length_totals_before_cut(spark):
    lines = _lines_df(spark, ["aa ab ab ac ac ac x"])
    got = [tuple(r) for r in lengths.top_words_per_length(words.count_words(lines, "regex"), 2).orderBy("length", "rank").collect()]
    assert got == [(1, 1, "x", 1, 1), (2, 1, "ac", 3, 6), (2, 2, "ab", 2, 6)]


def test_rules_match_python_rules_on_many_random_lines(spark):
    rng = random.Random(11)
    alphabet = ["a", "b", "é", "\U0001F600", " ", " ", "\t", "\x0b", "\x0c", "\xa0", "\n", "\r"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 12))) for _ in range(2000)]
    for rule, fn in PY.items():
        got = _exploded(spark, lines, rule)
        for i, line in enumerate(lines):
            assert got[i] == fn(line), (rule, line)


def test_report_lines_join_to_the_report(spark):
    lines = _lines_df(spark, ["aa ab aa", "", "ab c aa", "ba bb x\U0001F600"])
    counts = words.count_words(lines, "regex")
    whole = {r["length"]: r["report"] for r in lengths.length_report(counts).collect()}
    for limit in (1, 12, 1 << 20):
        parts = {}
        for r in lengths.length_report_lines(counts, limit).orderBy("length", "part").collect():
            assert r["part"] == len(parts.setdefault(r["length"], [])) + 1
            parts[r["length"]].append(r["text"])
        assert {k: "".join(v) for k, v in parts.items()} == whole
        assert len(parts[2]) == {1: 7, 12: 4}.get(limit, 1)


def test_report_parts_of_one_very_frequent_word(spark):
    counts = spark.createDataFrame([("sol", 100_000), ("via", 1)], "word string, n long")
    parts = lengths.length_report_lines(counts, 6_000).orderBy("part").collect()
    assert len(parts) == 101 and max(len(r["text"]) for r in parts) <= 6_000
    assert "".join(r["text"] for r in parts) == " ; sol" * 100_000 + " ; via - - - 100001"
