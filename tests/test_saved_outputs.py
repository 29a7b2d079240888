"""Saved reports: their lines, their order across part files and their save modes."""

from __future__ import annotations

import glob
import json
import os

import pytest

from lexicell.plans import catalog, loading, text


def _lines(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def _key(word):
    return word.encode("utf-8")


def test_word_count_file_sorted_and_replaced(spark, small_dir, scratch):
    out = os.path.join(scratch, "wc")
    counts = {r["word"]: r["n"] for r in text.word_count(spark, small_dir, out).collect()}
    text.word_count(spark, small_dir, out)
    lines = _lines(out)
    pairs = [line.rsplit("\t", 1) for line in lines]
    assert [w for w, _ in pairs] == sorted(counts, key=_key)
    assert {w: int(n) for w, n in pairs} == counts
    assert "" in counts


def test_delims_count_refuses_existing_output(spark, small_dir, scratch):
    out = os.path.join(scratch, "delims")
    got = {r["word"]: r["n"] for r in text.word_count_delims(spark, small_dir, out).collect()}
    words = [line.rsplit("\t", 1)[0] for line in _lines(out)]
    assert words == sorted(got, key=_key) and "" not in got
    before = sorted(os.listdir(out))
    with pytest.raises(Exception):
        text.word_count_delims(spark, small_dir, out)
    assert sorted(os.listdir(out)) == before


def test_frequent_word_chars_single_line(spark, small_dir, scratch):
    out = os.path.join(scratch, "chars")
    pairs = sorted((r["ch"], r["n"]) for r in text.frequent_word_chars(spark, small_dir, 5, out).collect())
    assert _lines(out) == [", ".join(f"({c},{n})" for c, n in sorted(pairs, key=lambda p: _key(p[0])))]


def test_words_by_length_lines(spark, small_dir, scratch):
    out = os.path.join(scratch, "lengths")
    result = {r["length"]: r["report"] for r in text.words_by_length(spark, small_dir, out).collect()}
    lines = [line.split("\t", 1) for line in _lines(out)]
    assert [int(k) for k, _ in lines] == sorted(result)
    assert {int(k): v for k, v in lines} == result


def test_catalogue_reports(spark, small_dir, scratch):
    film = os.path.join(scratch, "film")
    ids = [r["person_id"] for r in catalog.filmography(spark, small_dir, film).collect()]
    lines = _lines(film)
    assert [line.split(" - ", 1)[0] for line in lines] == sorted(ids, key=_key)
    both = os.path.join(scratch, "both")
    ids = [r["person_id"] for r in catalog.actor_directors(spark, small_dir, both).collect()]
    assert _lines(both) == [f"IS ACTOR AND DIRECTOR - {i}" for i in sorted(ids, key=_key)]
    own = os.path.join(scratch, "own")
    roles = catalog.self_directed_roles(spark, small_dir, own).collect()
    assert sorted(_lines(own)) == sorted(r["line"] for r in roles)
    js = os.path.join(scratch, "json")
    docs = {r["row_key"]: r["json"] for r in catalog.movie_json_export(spark, small_dir, js).collect()}
    saved = _lines(js)
    assert sorted(saved) == sorted(docs.values())
    assert {json.loads(line)["movie"]["id"] for line in saved} == set(docs)


def test_cell_logs_saved(spark, small_dir, scratch):
    bad = os.path.join(scratch, "bad")
    n_bad = loading.quarantine_bad_cells(spark, small_dir, bad).count()
    assert spark.read.parquet(bad).count() == n_bad > 0
    log = os.path.join(scratch, "log")
    n = loading.dedupe_cell_writes(spark, small_dir, log).count()
    assert spark.read.parquet(log).select("write_id").distinct().count() == n


def test_kv_round_trip_keeps_awkward_keys(spark, scratch):
    from lexicell.sources.sinks import read_kv, write_kv

    # Made-up keys: empty, with a tab, with a vertical tab and with non-ASCII characters.
    rows = [("", 1), ("a\tb", 2), ("x\x0by", 3), ("é😀", 4)]
    df = spark.createDataFrame(rows, "word string, n bigint")
    out = os.path.join(scratch, "kv")
    write_kv(df, "word", "n", out)
    back = sorted((r["key"], r["value"]) for r in read_kv(spark, out).collect())
    assert back == sorted(rows)
    assert [line.rsplit("\t", 1)[0] for line in _lines(out)] == sorted((k for k, _ in rows), key=_key)
    with pytest.raises(Exception):
        write_kv(df, "word", "n", out, mode="errorifexists")


@pytest.mark.parametrize("job", [text.words_by_length, text.words_by_length_combined])
def test_length_reports_are_not_written_together(spark, scratch, job):
    lines = [(f"{i:0{size}}"[::-1],) for size in range(3, 9) for i in range(300)]
    spark.createDataFrame(lines, "line string").selectExpr("'/a' path", "0L offset", "line").write.parquet(f"{scratch}/text_lines.parquet")
    saved = job(spark, scratch, f"{scratch}/report")
    files = [open(path, encoding="utf-8").read().splitlines() for path in sorted(glob.glob(f"{scratch}/report/part-*"))]
    files = [found for found in files if found]
    assert files == [[f"{r.length}\t{r.report}"] for r in saved.orderBy("length").collect()]
    assert len(saved.inputFiles()) >= len(files) == 6
