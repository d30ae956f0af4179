"""Date and clock parsing expressions.

Free-text dates are read against an explicit list of shapes instead of a
locale-dependent parser: each shape is a whole-string regular expression
that rewrites the text to year-month-day, and the candidate is accepted
only if it is a real calendar date (``try_to_date`` with a strict
resolver).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date shapes, as (name, whole-text regex, rewrite to y-M-d).
# A two-digit year below 50 is 20yy, otherwise 19yy.
DATE_SHAPES: tuple[tuple[str, str, str], ...] = (
    ("M/d/yyyy", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "$3-$1-$2"),
    ("M-d-yyyy", r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z", "$3-$1-$2"),
    ("yyyy-M-d", r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", "$1-$2-$3"),
    ("yyyy/M/d", r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z", "$1-$2-$3"),
    ("yyyyMMdd", r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"),
    ("M/d/yy below 50", r"^([0-9]{1,2})/([0-9]{1,2})/([0-4][0-9])\z", "20$3-$1-$2"),
    ("M/d/yy from 50", r"^([0-9]{1,2})/([0-9]{1,2})/([5-9][0-9])\z", "19$3-$1-$2"),
)

_CANONICAL = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Date given to unreadable values where a default is wanted.
UNKNOWN_DATE = "1900-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_any(c: Column | str,
                   shapes: Sequence[tuple[str, str, str]] = DATE_SHAPES) -> Column:
    """Read the whole text as one of ``shapes``; NULL when none gives a real date.

    Each shape rewrites a matching text to ``y-M-d`` (the shapes cannot
    match each other's output, so they are applied in a chain); the result
    is then parsed strictly, which rejects impossible days such as 02/30.
    """
    text = _col(c)
    for _, pattern, rewrite in shapes:
        text = F.regexp_replace(text, pattern, rewrite)
    return F.when(text.rlike(_CANONICAL), F.try_to_date(text, "yyyy-M-d"))


def clean_date(c: Column | str, default: str | None = UNKNOWN_DATE,
               allowed: str = "0-9/-", max_len: int = 100) -> Column:
    """Repair a free-text date: strip junk characters, parse, else ``default``.

    ``default=None`` keeps unreadable values as NULL.
    """
    from cellarstar.functions.text import keep_chars
    parsed = parse_date_any(keep_chars(c, allowed, max_len))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast("date"))


def date_prefix(c: Column | str, fmt: str = "MM/dd/yyyy", length: int = 10) -> Column:
    """Date from the first ``length`` characters of a text timestamp.

    Uses the ANSI ``to_date`` so an impossible date fails the query instead
    of becoming NULL; the rest of the text (the clock) is ignored.
    """
    return F.to_date(F.substring(_col(c), 1, length), fmt)


_CLOCK = r"^.{10} +([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) *([aApP])\.?[mM]\.?"


def clock_seconds(c: Column | str) -> Column:
    """Seconds since midnight of a 12-hour clock written after the date.

    12 a.m. is hour 0 and 12 p.m. hour 12; a minute or second of 60 counts
    as written. NULL when no clock can be read.
    """
    col = _col(c)
    hh = F.regexp_extract(col, _CLOCK, 1)
    mm = F.regexp_extract(col, _CLOCK, 2)
    ss = F.regexp_extract(col, _CLOCK, 3)
    half = F.lower(F.regexp_extract(col, _CLOCK, 4))
    hour = F.pmod(hh.cast("int"), F.lit(12)) + F.when(half == "p", 12).otherwise(0)
    secs = hour * 3600 + mm.cast("int") * 60 + ss.cast("int")
    return F.when(col.rlike(_CLOCK), secs)


def clock_minute_or_second_60(c: Column | str) -> tuple[Column, Column]:
    """(minute is 60, second is 60) for a text timestamp; NULL without a clock."""
    col = _col(c)
    ok = col.rlike(_CLOCK)
    mm = F.regexp_extract(col, _CLOCK, 2).cast("int")
    ss = F.regexp_extract(col, _CLOCK, 3).cast("int")
    return F.when(ok, mm == 60), F.when(ok, ss == 60)


def elapsed_years(start: Column | str, end: Column | str) -> Column:
    """Whole years between two dates as floor(days / 365.25).

    Not calendar age: 2001-01-01 to 2002-01-01 is 0, and the result is
    negative when ``end`` precedes ``start``. NULL in, NULL out.
    """
    days = F.datediff(_col(end), _col(start))
    return F.floor(days / F.lit(365.25)).cast("int")


def year_start(c: Column | str) -> Column:
    return F.trunc(_col(c), "year")
