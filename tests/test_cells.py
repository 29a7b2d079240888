"""Cell write resolution, quarantine, row building and merging."""

from __future__ import annotations

import datetime

from lexicell.operators import cells
from tests.catalog_data import EDGE_MOVIES, movies_df

FAMILIES = [("movie", "actors"), ("movie", "directors"), ("movie", "m_properties"), ("person", "p_properties")]
WRITE_SCHEMA = (
    "write_id bigint, table_name string, row_key string, family string, qualifier string, value string, "
    "seq bigint, written_at timestamp"
)
T = datetime.datetime(2026, 1, 1)

WRITES = [
    (1, "person", "1", "p_properties", "person_name", "Ann", 10, T),
    (2, "person", "1", "p_properties", "person_name", "Anna", 20, T),
    (3, "person", "1", "p_properties", "person_name", "Old", 5, T),  # late: lower seq arrives last
    (4, "person", "2", "p_properties", "sex", "F", 7, T),
    (5, "person", "2", "p_properties", "sex", "M", 7, T),  # same seq: greater value wins
    (5, "person", "2", "p_properties", "sex", "M", 7, T),  # replay
    (6, "movie", "1m", "actors", "Lead", "1", 1, T),
    (7, "movie", "1m", "m_properties", "m_name", "", 1, T),  # empty value is valid
    (8, "Movie", "1m", "actors", "Lead", "2", 9, T),
    (9, "movie", "1m", "Actors", "Lead", "2", 9, T),
    (10, "movie", "1m", "actors", None, "2", 9, T),
    (11, None, "1m", "actors", "Lead", "2", 9, T),
    (12, "person", "1", "p_properties ", "sex", "X", 9, T),
]


def _writes(spark):
    return spark.createDataFrame(WRITES, WRITE_SCHEMA)


def test_latest_cells(spark):
    got = {(r["row_key"], r["qualifier"]): (r["value"], r["seq"]) for r in cells.latest_cells(_writes(spark), FAMILIES).collect()}
    assert got == {
        ("1", "person_name"): ("Anna", 20),
        ("2", "sex"): ("M", 7),
        ("1m", "Lead"): ("1", 1),
        ("1m", "m_name"): ("", 1),
    }


def test_quarantine_reasons(spark):
    got = {r["write_id"]: r["reason"] for r in cells.quarantine(_writes(spark), FAMILIES).collect()}
    assert got == {8: "unknown_table", 9: "unknown_family", 10: "null_field", 11: "null_field", 12: "unknown_family"}


def test_dedupe_and_version_counts(spark):
    assert cells.dedupe_writes(_writes(spark)).count() == 12
    counts = {(r["row_key"], r["qualifier"]): tuple(r)[4:] for r in cells.cell_version_counts(_writes(spark), FAMILIES).collect()}
    assert counts[("1", "person_name")] == (3, 3, 5, 20)
    assert counts[("2", "sex")] == (2, 2, 7, 7)


def test_bulk_load_rows(spark):
    movies = {r["row_key"]: r for r in cells.bulk_load(_writes(spark), FAMILIES, "movie").collect()}
    assert list(movies) == ["1m"]
    row = movies["1m"]
    assert row["actors"] == {"Lead": "1"} and row["m_properties"] == {"m_name": ""} and row["directors"] == {}
    people = {r["row_key"]: r["p_properties"] for r in cells.bulk_load(_writes(spark), FAMILIES, "person").collect()}
    assert people == {"1": {"person_name": "Anna"}, "2": {"sex": "M"}}


def test_merge_rows(spark):
    old = movies_df(spark, EDGE_MOVIES)
    new = movies_df(spark, [("e1", {}, {"Cook": "21", "Maid": "22"}, {}), ("n1", {"m_name": "New"}, {}, {})])
    fams = ["m_properties", "actors", "directors"]
    merged = {r["row_key"]: r for r in cells.merge_rows(old, new, fams).collect()}
    assert merged["e1"]["actors"] == {"Left": "10", "Right": "10", "Cook": "21", "Maid": "22"}
    assert merged["e1"]["directors"] == {"10": "Ten", "9": "Nine"}
    assert merged["n1"]["actors"] == {} and merged["n1"]["m_properties"] == {"m_name": "New"}
    again = {r["row_key"]: r for r in cells.merge_rows(cells.merge_rows(old, new, fams), new, fams).collect()}
    assert again == merged


def test_family_views(spark):
    m = movies_df(spark, EDGE_MOVIES)
    fams = ["m_properties", "actors", "directors"]
    assert cells.family_cells(m, fams).count() == 6 + 2 + 3 + 1
    entries = [tuple(r) for r in cells.family_entries(m, ["actors", "directors"]).where("row_key = 'e1'").orderBy("family", "pos").collect()]
    assert entries == [
        ("e1", "actors", 0, "Right", "10"),
        ("e1", "actors", 1, "Left", "10"),
        ("e1", "actors", 2, "Cook", "20"),
        ("e1", "directors", 0, "9", "Nine"),
        ("e1", "directors", 1, "10", "Ten"),
    ]
    profile = {r["family"]: tuple(r)[2:] for r in cells.family_profile(m, fams, "movie").collect()}
    assert profile["actors"] == (4, 3, 6, 6, 3)
    assert profile["directors"] == (4, 2, 3, 3, 2)


def test_patch_changes(spark):
    stored = movies_df(spark, EDGE_MOVIES)
    patches = spark.createDataFrame(
        [
            (1, "e1", {"m_name": "Twins"}, {"Cook": "99"}, None),
            (2, "e1", None, {"Cook": "21"}, {}),
            (3, "e9", {"m_name": "Fresh"}, None, None),
        ],
        "patch_id bigint, row_key string, m_properties map<string,string>, actors map<string,string>, directors map<string,string>",
    )
    fams = ["m_properties", "actors", "directors"]
    winners = cells.latest_patch_cells(patches, fams)
    changes = sorted(tuple(r) for r in cells.cell_changes(stored, winners, fams).select(
        "row_key", "family", "qualifier", "old_value", "new_value").collect())
    assert changes == [("e1", "actors", "Cook", "20", "21"), ("e9", "m_properties", "m_name", None, "Fresh")]
