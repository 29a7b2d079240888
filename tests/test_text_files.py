"""Reading raw file bodies and folders as lines."""

from __future__ import annotations

import os

from lexicell.sources.text_files import read_text_folder, scan_lines, split_lines

FILES = [
    (1, "/in/part-0", "a\r\nb\rc\n\nd\n"),
    (2, "/in/_SUCCESS", "marker"),
    (3, "/in/.part-0.crc", "crc"),
    (4, "/in/part-1", None),
    (5, "/in/part-2", ""),
    (6, "/in/part-3", "\ufeffx\ny"),
    (7, "/in/part-4", "\n"),
    (8, "/in/part-5", "\ufeff"),
]


def _files(spark):
    return spark.createDataFrame(FILES, "file_id bigint, path string, content string")


def _by_file(df):
    out = {}
    for r in df.orderBy("file_id", "line_no").collect():
        out.setdefault(r["file_id"], []).append((r["line_no"], r["line"]))
    return out


def test_scan_lines_like_a_file_reader(spark):
    got = _by_file(scan_lines(_files(spark)))
    assert got == {
        1: [(1, "a"), (2, "b"), (3, "c"), (4, ""), (5, "d")],
        6: [(1, "x"), (2, "y")],
        7: [(1, "")],
    }


def test_split_lines_keeps_every_file(spark):
    got = _by_file(split_lines(_files(spark)))
    assert got[1] == [(1, "a"), (2, "b"), (3, "c"), (4, ""), (5, "d")]
    assert got[2] == [(1, "marker")]
    assert got[3] == [(1, "crc")]
    assert got[6] == [(1, "\ufeffx"), (2, "y")]
    assert got[8] == [(1, "\ufeff")]
    assert 4 not in got and 5 not in got


def test_read_text_folder(spark, scratch):
    folder = os.path.join(scratch, "texts")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "wb") as fh:
        fh.write("\ufeffone\r\ntwo\rthree\n\nfour".encode())
    with open(os.path.join(folder, "_SUCCESS"), "wb") as fh:
        fh.write(b"skip me")
    with open(os.path.join(folder, ".hidden"), "wb") as fh:
        fh.write(b"skip me too")
    lines = [r["line"] for r in read_text_folder(spark, folder).collect()]
    assert lines == ["one", "two", "three", "", "four"]


def test_count_text_folder(spark, scratch):
    from lexicell.plans.text import count_text_folder

    folder = os.path.join(scratch, "corpus")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("aa ab aa\n\nab c aa\n")
    with open(os.path.join(folder, "_SUCCESS"), "w") as fh:
        fh.write("ignored words here")
    out = os.path.join(scratch, "counts")
    got = {r["word"]: r["n"] for r in count_text_folder(spark, folder, out).collect()}
    assert got == {"": 1, "aa": 3, "ab": 2, "c": 1}


def test_command_line_lists_jobs(capsys):
    from lexicell.__main__ import jobs, main

    assert {"word_count", "filmography", "upsert_cells", "streaming_word_count"} <= set(jobs())
    assert main(["--list"]) == 0
    assert "word_count" in capsys.readouterr().out.split()


def test_command_line_runs_a_job(spark, small_dir, scratch):
    from lexicell.__main__ import main

    out = os.path.join(scratch, "top")
    assert main(["top_words", small_dir, "--output", out]) == 0
    saved = spark.read.parquet(out)
    assert saved.columns == ["rank", "word", "n"] and saved.count() == 100


def test_byte_order_marks_inside_text_are_kept(spark, scratch):
    """A made-up file with a mark at its start and marks before words further down."""
    import os

    from lexicell.plans.text import count_text_folder

    os.mkdir(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w", encoding="utf-8") as out:
        out.write("\ufeffsol\n\ufeffmare sol\n")
    counts = count_text_folder(spark, f"{scratch}/in", f"{scratch}/out", "space")
    assert {r["word"]: r["n"] for r in counts.collect()} == {"sol": 2, "\ufeffmare": 1}
