"""The JSON export equals a plain-Python rendering of every movie, text for text."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest

from lexicell.plans import catalog
from lexicell.plans.loading import new_catalog
from lexicell.plans.stored import import_movie_json
from lexicell.sources import inputs

JSON_ID = re.compile(r"[ \t\n\x0b\x0c\r]*(-?[0-9]+)[ \t\n\x0b\x0c\r]*")


def _number(text):
    m = JSON_ID.fullmatch(text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


def _desc(entries):
    return sorted(entries, key=lambda kv: kv[0].encode("utf-8"), reverse=True)


def render(row):
    props = dict(row["m_properties"])
    doc = {
        "movie": {
            "id": row["row_key"],
            "m_name": props.get("m_name"),
            "first_night": props.get("first_night"),
            "genre": props.get("genre"),
            "runtime": props.get("runtime"),
            "roles": [{"role": k, "actor": _number(v)} for k, v in _desc(row["actors"])],
            "directors": [{"id": _number(k), "name": v} for k, v in _desc(row["directors"])],
        }
    }
    return json.dumps(doc, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_export_matches_python_rendering(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = pq.read_table(inputs.table_path(data_dir, "movie")).to_pylist()
    want = {r["row_key"]: render(r) for r in rows}
    got = {r["row_key"]: r["json"] for r in catalog.movie_json_export(spark, data_dir).collect()}
    assert got == want


def test_import_keeps_documents_and_sets_others_aside(spark, scratch):
    """Made-up lines: a repeated role, nulls, ids beyond 32 bits, and text that is no movie document."""
    good = (
        '{"movie":{"id":"1m","m_name":" A \\"b\\"\\n","first_night":null,"genre":"","runtime":"9","roles":'
        '[{"role":"x","actor":1},{"role":"y","actor":null},{"role":"x","actor":12345678901}],"directors":[{"id":-7,"name":"N"},{"id":8,"name":null}]}}'
    )
    empty = '{"movie":{"id":"2m","m_name":null,"first_night":null,"genre":null,"runtime":null,"roles":[],"directors":[]}}'
    bad = ["", "nonsense", "{}", '{"movie":5}', '{"movie":{"m_name":"no id","roles":[],"directors":[]}}', good[:-20]]
    spark.createDataFrame([(x,) for x in [bad[1], good, *bad, empty]], "value string").write.text(f"{scratch}/docs")
    database, folder = new_catalog(spark, "import_test")
    rows = {r.row_key: r[1:] for r in import_movie_json(spark, f"{scratch}/docs", database, folder).collect()}
    first = {"m_name": ' A "b"\n', "genre": "", "runtime": "9"}
    assert rows == {"1m": (first, {"x": "12345678901"}, {"-7": "N"}), "2m": ({}, {}, {})}
    assert sorted(r.value for r in spark.read.text(f"{folder}/rejected").collect()) == sorted([bad[1], *bad])
    with pytest.raises(Exception):
        import_movie_json(spark, f"{scratch}/absent", database, f"{folder}/again")
    assert spark.table(f"{database}.movie").count() == 2
