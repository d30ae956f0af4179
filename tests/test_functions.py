import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cellarstar.functions.dates import (
    clean_date, clock_minute_or_second_60, clock_seconds, date_prefix, elapsed_years,
    parse_date_any,
)
from cellarstar.functions.text import (
    classify_keywords, is_blank, keep_chars, keyword_flag, normalize_code, normalize_text,
    parse_capacity, trimmed_int,
)

D = dt.date


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_date_repairs_and_defaults(spark):
    values = ["03/15/1980x", "1x2/0 3/19a80", "02/30/1980", "n/a", "", None, "1980-03-15",
              "19800315", "3-5-1990", "1990/3/5", "01/02/85", "01/02/25",
              "01/02/1990 00:00:00", "  08/04/1993 "]
    got = one_col(spark, values, clean_date)
    assert got == [D(1980, 3, 15), D(1980, 12, 3), D(1900, 1, 1), D(1900, 1, 1), D(1900, 1, 1),
                   D(1900, 1, 1), D(1980, 3, 15), D(1980, 3, 15), D(1990, 3, 5), D(1990, 3, 5),
                   D(1985, 1, 2), D(2025, 1, 2), D(1900, 1, 1), D(1993, 8, 4)]


def test_keep_chars_first_100_characters(spark):
    long = "1" * 99 + "x2" + "3"
    got = one_col(spark, ["a1/2-3b", None, long], keep_chars)
    assert got == ["1/2-3", None, "1" * 99]


def test_parse_date_any_requires_whole_text(spark):
    got = one_col(spark, ["12/31/1999", "12/31/1999 ", "2000-02-29", "1900-02-29", "123/1/1999"],
                  parse_date_any)
    assert got == [D(1999, 12, 31), None, D(2000, 2, 29), None, None]


def test_normalize_code(spark):
    got = one_col(spark, [" 10001 ", "04032", "4032", "123456", "A1B2C", "", None, "12345\n"],
                  normalize_code)
    assert got == ["10001", "04032", "00000", "00000", "00000", "00000", None, "00000"]


def test_normalize_text(spark):
    got = one_col(spark, ["  reno ", "   ", None, "élan"], lambda c: normalize_text(c, "SIN CIUDAD"))
    assert got == ["RENO", "", "SIN CIUDAD", "ÉLAN"]


def test_classify_and_diet(spark):
    names = ["Diet Ginger Beer", "Cola Beer", "Chocolate Milk", " Water ", None, "energy drink x"]
    assert one_col(spark, names, classify_keywords) == [
        "Beer", "Cola", "Cola", "Water", None, "Energy drink"]
    assert one_col(spark, names, lambda c: keyword_flag(c, "diet")) == [
        True, False, False, False, False, False]


def test_parse_capacity(spark):
    vols = ["2 Liter", "670 cm3", "1500 cm3", "750 cm3", None, "11 Liter", "330 cm3 can", "2 liter"]
    got = one_col(spark, vols, parse_capacity)
    assert got == [Decimal("2.000"), Decimal("0.670"), Decimal("0.500"), Decimal("0.000"),
                   Decimal("0.000"), Decimal("1.000"), Decimal("0.330"), Decimal("2.000")]


def test_date_prefix_ignores_clock_and_fails_on_bad_date(spark):
    got = one_col(spark, ["06/20/2003 09:60:60 p.m."], date_prefix)
    assert got == [D(2003, 6, 20)]
    df = spark.createDataFrame([("02/30/2003 01:00:00 a.m.",)], "x string")
    try:
        df.select(date_prefix("x")).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_clock_seconds_twelve_hour(spark):
    values = ["01/01/2003 12:00:00 a.m.", "01/01/2003 12:00:00 p.m.", "01/01/2003 01:60:60 p.m.",
              "01/01/2003 11:59:59 p.m.", "01/01/2003", None]
    assert one_col(spark, values, clock_seconds) == [0, 43200, 13*3600 + 3600 + 60, 86399, None,
                                                     None]
    df = spark.createDataFrame([(v,) for v in values[:3]], "x string")
    m, s = clock_minute_or_second_60("x")
    assert [tuple(r) for r in df.select(m, s).collect()] == [
        (False, False), (False, False), (True, True)]


def test_elapsed_years(spark):
    df = spark.createDataFrame([(D(2001, 1, 1), D(2002, 1, 1)), (D(2001, 1, 1), D(2005, 1, 1)),
                                (D(2001, 1, 1), D(2000, 12, 31)), (None, D(2001, 1, 1))],
                               "a date, b date")
    assert [r[0] for r in df.select(elapsed_years("a", "b")).collect()] == [0, 4, -1, None]


def test_blank_and_trimmed_int(spark):
    assert one_col(spark, [None, "", "   ", "\t", " x "], is_blank) == [
        True, True, True, False, False]
    assert one_col(spark, [" 62 ", "", "  ", None, "07"], trimmed_int) == [62, None, None, None, 7]
