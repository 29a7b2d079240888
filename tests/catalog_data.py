"""Small made-up catalogues used by several tests."""

from __future__ import annotations

MOVIE_SCHEMA = (
    "row_key string, m_properties map<string,string>, actors map<string,string>, directors map<string,string>"
)
PERSON_SCHEMA = "row_key string, p_properties map<string,string>"


def _props(name, runtime, genre, first_night):
    return {"m_name": name, "runtime": runtime, "genre": genre, "first_night": first_night}


# One row per behaviour: 502 directs a movie and plays in it, 504 plays in two
# movies, 509 is cast but not stored, one role name ends in a space, and the
# name of 507 was overwritten by a date.
SEED_MOVIES = [
    ("70m", _props("Paper Kites", "88", "family", "3.4.2009"), {"Teacher ": "504"}, {"507": "Ines Falk"}),
    (
        "71m",
        _props("The Salt Ferry", "102", "mystery", "21.10.2015"),
        {"Captain": "502", "Stowaway": "504"},
        {"502": "Oskar Lind", "507": "Ines Falk"},
    ),
    ("72m", _props("Night Bakery", "95", "comedy", "8.2.2020"), {"Baker": "509"}, {}),
]

SEED_PEOPLE = [
    ("502", {"person_name": "Oskar Lind", "sex": "M", "born": "9.7.1981"}),
    ("504", {"person_name": "Mira Sand", "sex": "F", "born": "30.1.1990"}),
    ("507", {"person_name": "2.6.1972", "sex": "F"}),
]

# Edge cases: two roles for one person, ids that differ only as strings, an
# empty family, a missing title and a title that needs JSON escaping.
EDGE_MOVIES = [
    ("e1", {"m_name": "Twins"}, {"Left": "10", "Right": "10", "Cook": "20"}, {"10": "Ten", "9": "Nine"}),
    ("e2", {"m_name": 'Say "Hi"'}, {}, {"20": "Twenty"}),
    ("e3", {"m_name": "Solo"}, {"Lead": "x7", "Extra": "09"}, {}),
    ("e4", {}, {"Ghost": "30"}, {}),
]


def movies_df(spark, rows=SEED_MOVIES):
    return spark.createDataFrame(rows, MOVIE_SCHEMA)


def people_df(spark, rows=SEED_PEOPLE):
    return spark.createDataFrame(rows, PERSON_SCHEMA)
