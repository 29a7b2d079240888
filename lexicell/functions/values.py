"""Parsing and normalising the text values stored in catalogue cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A first-night or birth date as day.month.year, unpadded or padded.
DMY_DATE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"
# A canonical person id: '0', or a nonzero digit followed by digits.
CANONICAL_ID = r"^(0|[1-9][0-9]*)\z"
# A person id as written into JSON: optional white space, optional minus, digits.
JSON_ID = r"^[ \t\n\x0B\f\r]*(-?[0-9]+)[ \t\n\x0B\f\r]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy(text: Column | str) -> Column:
    """Parse ``d.M.yyyy`` (1-2 digit day and month, 4-digit year) to a DATE.

    Anything else, and impossible dates such as ``31.2.2001`` or year 0, give
    NULL.
    """
    text = _col(text)
    return F.when(
        text.rlike(DMY_DATE) & ~text.endswith(".0000"),
        F.try_to_date(text, "d.M.yyyy"),
    )


def is_canonical_id(person_id: Column | str) -> Column:
    """True when the id is a canonical decimal number (no sign, space or leading zero)."""
    return F.coalesce(_col(person_id).rlike(CANONICAL_ID), F.lit(False))


def id_as_number(person_id: Column | str) -> Column:
    """The id as a BIGINT when it is an optionally signed run of digits within 64 bits.

    Surrounding white space is ignored and leading zeros are dropped; anything
    else gives NULL.
    """
    digits = F.regexp_extract(_col(person_id), JSON_ID, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def normalise_genre(genre: Column | str) -> Column:
    """Genre with surrounding white space removed and lower-cased; NULL stays NULL."""
    return F.lower(F.regexp_replace(_col(genre), r"^\s+|\s+\z", ""))


def usable_runtime(runtime: Column | str) -> Column:
    """Runtime in minutes when the text is ASCII digits only, else NULL."""
    runtime = _col(runtime)
    return F.when(runtime.rlike(r"^[0-9]+\z"), runtime.try_cast("bigint"))
