"""Cleansing expressions against a plain-Python statement of the same rules,
on random text built from digits, separators, letters and spaces."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellarstar.functions.dates import clean_date
from cellarstar.functions.text import keep_chars, normalize_code

UNKNOWN = dt.date(1900, 1, 1)


def python_clean_date(text):
    if text is None:
        return UNKNOWN
    kept = re.sub(r"[^0-9/-]", "", text[:100])
    shapes = [
        (r"(\d{1,2})/(\d{1,2})/(\d{4})", "mdy"), (r"(\d{1,2})-(\d{1,2})-(\d{4})", "mdy"),
        (r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"), (r"(\d{4})/(\d{1,2})/(\d{1,2})", "ymd"),
        (r"(\d{4})(\d{2})(\d{2})", "ymd"), (r"(\d{1,2})/(\d{1,2})/(\d{2})", "mdy"),
    ]
    for pattern, order in shapes:
        m = re.fullmatch(pattern, kept, flags=re.ASCII)
        if not m:
            continue
        parts = dict(zip(order, (int(g) for g in m.groups())))
        year = parts["y"]
        if len(m.group(order.index("y") + 1)) == 2:
            year += 2000 if year < 50 else 1900
        try:
            return dt.date(year, parts["m"], parts["d"])
        except ValueError:
            return UNKNOWN
    return UNKNOWN


def python_zip(text):
    if text is None:
        return None
    t = text.strip(" ")
    return t if re.fullmatch(r"[0-9]{5}", t, flags=re.ASCII) else "00000"


pieces = st.sampled_from(["1", "2", "3", "12", "31", "02", "29", "1980", "2024", "0", "/", "-",
                          " ", "x", "n/a", "19991231", "85", "07", "13", "é", "\t"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=7).map("".join))


@settings(max_examples=10, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_clean_date_matches_plain_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(clean_date("t")).collect()]
    assert got == [python_clean_date(v) for v in values]
    kept = [r[0] for r in df.select(keep_chars("t")).collect()]
    assert kept == [None if v is None else re.sub(r"[^0-9/-]", "", v[:100]) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_normalize_code_matches_plain_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(normalize_code(F.col("t"))).collect()]
    assert got == [python_zip(v) for v in values]
