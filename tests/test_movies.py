"""Catalogue queries on the made-up seed and edge catalogues."""

from __future__ import annotations

import datetime
import json

from lexicell.operators import movies as mv
from tests.catalog_data import EDGE_MOVIES, movies_df, people_df


def test_seed_reports(spark):
    m = movies_df(spark)
    film = [r["line"] for r in mv.filmography(m).orderBy("person_id").collect()]
    assert film == ["502 - The Salt Ferry", "504 - Paper Kites, The Salt Ferry", "509 - Night Bakery"]
    assert [r["line"] for r in mv.actor_directors(m).collect()] == ["IS ACTOR AND DIRECTOR - 502"]
    assert [r["line"] for r in mv.self_directed_roles(m).collect()] == ["502 play in and directed movie The Salt Ferry"]
    tags = [r["tag"] for r in mv.credits(m).collect()]
    assert tags.count("A") == 4 and tags.count("D") == 3


def test_seed_json(spark):
    got = {r["row_key"]: r["json"] for r in mv.movie_json(movies_df(spark)).collect()}
    assert got["70m"] == (
        '{"movie":{"id":"70m","m_name":"Paper Kites","first_night":"3.4.2009","genre":"family",'
        '"runtime":"88","roles":[{"role":"Teacher ","actor":504}],'
        '"directors":[{"id":507,"name":"Ines Falk"}]}}'
    )
    # Roles come in descending order of their names.
    assert '"roles":[{"role":"Stowaway","actor":504},{"role":"Captain","actor":502}]' in got["71m"]


def test_edge_catalogue(spark):
    m = movies_df(spark, EDGE_MOVIES)
    self_directed = sorted(tuple(r)[:4] for r in mv.self_directed_roles(m).collect())
    assert self_directed == [("e1", "Left", "10", "Twins"), ("e1", "Right", "10", "Twins")]
    assert sorted(r["person_id"] for r in mv.actor_directors(m).collect()) == ["10", "20"]
    film = {r["person_id"]: list(r["titles"]) for r in mv.filmography(m).collect()}
    assert film == {"09": ["Solo"], "10": ["Twins", "Twins"], "20": ["Twins"], "30": [], "x7": ["Solo"]}
    assert {r["person_id"] for r in mv.director_only(m).collect()} == {"9"}


def test_edge_json(spark):
    got = {r["row_key"]: r["json"] for r in mv.movie_json(movies_df(spark, EDGE_MOVIES)).collect()}
    for text in got.values():
        json.loads(text)
    assert '"directors":[{"id":9,"name":"Nine"},{"id":10,"name":"Ten"}]' in got["e1"]
    assert '"m_name":"Say \\"Hi\\""' in got["e2"] and '"roles":[]' in got["e2"]
    assert '"roles":[{"role":"Lead","actor":null},{"role":"Extra","actor":9}],"directors":[]' in got["e3"]
    assert '"m_name":null' in got["e4"]


def test_json_ids_and_escaping(spark):
    # Made-up ids and a title with characters that need escaping.
    actors = {f"r{i}": v for i, v in enumerate([" 123", "0123", "123.0", "-5", "+5", "", "99999999999999999999", "7 "])}
    rows = [("j1", {"m_name": 'a"b\\c\nd\x01é/'}, actors, {})]
    doc = json.loads(mv.movie_json(movies_df(spark, rows)).first()["json"])["movie"]
    assert doc["m_name"] == 'a"b\\c\nd\x01é/'
    assert [r["actor"] for r in doc["roles"]] == [7, None, None, None, -5, None, 123, 123]
    assert list(doc) == ["id", "m_name", "first_night", "genre", "runtime", "roles", "directors"]


def test_person_queries(spark):
    m, p = movies_df(spark), people_df(spark)
    summary = {r["person_id"]: tuple(r)[1:] for r in mv.person_credit_summary(m, p).collect()}
    assert summary["502"] == ("Oskar Lind", 1, 1, 1)
    assert summary["504"] == ("Mira Sand", 2, 2, 0)
    assert summary["509"] == (None, 1, 1, 0)
    assert [r["person_id"] for r in mv.people_without_credits(m, p).collect()] == []
    dangling = [tuple(r) for r in mv.dangling_person_refs(m, p).collect()]
    assert dangling == [("72m", "A", "509")]
    profiles = {r["person_id"]: r for r in mv.person_profiles(p).collect()}
    assert profiles["502"]["born_date"] == datetime.date(1981, 7, 9)
    assert profiles["502"]["name_is_date"] is False
    assert profiles["507"]["name_is_date"] is True and profiles["507"]["born"] is None


def test_date_parsing(spark):
    texts = ["5.3.2001", "05.03.2001", "31.2.2001", "29.2.2000", "29.2.2001", "1.1.0000", "2001-03-05",
             "unknown", "123.1.2001", "1.1.20010", " 1.1.2001", None]
    rows = [(f"{i}m", {"first_night": t} if t is not None else {}, {}, {}) for i, t in enumerate(texts)]
    got = {r["first_night"]: r["release_date"] for r in mv.movie_release_dates(movies_df(spark, rows)).collect()}
    assert got == {
        "5.3.2001": datetime.date(2001, 3, 5),
        "05.03.2001": datetime.date(2001, 3, 5),
        "31.2.2001": None,
        "29.2.2000": datetime.date(2000, 2, 29),
        "29.2.2001": None,
        "1.1.0000": None,
        "2001-03-05": None,
        "unknown": None,
        "123.1.2001": None,
        "1.1.20010": None,
        " 1.1.2001": None,
        None: None,
    }


def test_genre_and_runtime(spark):
    rows = [
        ("a", {"genre": "Drama ", "runtime": "100"}, {"x": "1"}, {}),
        ("b", {"genre": "DRAMA", "runtime": "1h 45m"}, {}, {}),
        ("c", {"genre": "  ", "runtime": "90"}, {}, {}),
        ("d", {"runtime": ""}, {}, {}),
    ]
    m = movies_df(spark, rows)
    per_genre = {r["genre"]: r["n_movies"] for r in mv.movies_per_genre(m).collect()}
    assert per_genre == {"drama": 2, "": 1, None: 1}
    stats = {r["genre"]: tuple(r)[1:] for r in mv.runtime_stats_by_genre(m).collect()}
    assert stats["drama"] == (2, 1, 100.0, 100, 100)
    assert stats[None] == (1, 0, None, None, None)


def test_invalid_ids_and_missing_properties(spark):
    m = movies_df(spark, EDGE_MOVIES)
    bad = sorted(tuple(r) for r in mv.invalid_person_ids(m).collect())
    assert bad == [("e3", "actors", "Extra", "09"), ("e3", "actors", "Lead", "x7")]
    missing = {r["row_key"]: list(r["missing"]) for r in mv.movies_missing_properties(m).collect()}
    assert missing["e4"] == ["m_name", "runtime", "genre", "first_night"]
    assert missing["e1"] == ["runtime", "genre", "first_night"]


def test_pairs_and_top(spark):
    m = movies_df(spark, EDGE_MOVIES)
    pairs = {(r["actor_id"], r["director_id"]): r["n_movies"] for r in mv.actor_director_pairs(m).collect()}
    assert pairs == {("10", "10"): 1, ("10", "9"): 1, ("20", "10"): 1, ("20", "9"): 1}
    top = [tuple(r) for r in mv.top_actors(m, 3).collect()]
    assert top == [(1, "09", 1), (2, "10", 1), (3, "20", 1)]
    sizes = {r["row_key"]: tuple(r)[1:] for r in mv.cast_size_per_movie(m).collect()}
    assert sizes["e1"] == (3, 2, 2)


def test_patterns_reject_a_final_newline(spark):
    # Made-up values that end in a line feed.
    rows = [("n1", {"first_night": "1.1.2001\n", "runtime": "90\n", "genre": "drama\n"}, {"r": "12\n"}, {})]
    m = movies_df(spark, rows)
    assert mv.movie_release_dates(m).first()["release_date"] is None
    assert [tuple(r)[3] for r in mv.invalid_person_ids(m).collect()] == ["12\n"]
    assert mv.runtime_stats_by_genre(m).first()["n_timed"] == 0
    assert mv.movies_per_genre(m).first()["genre"] == "drama"
