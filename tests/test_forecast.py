"""Demand forecasts: learned from earlier sales only, and closer than last year's figures."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cellarstar.plans import forecast


def by_key(rows):
    return {(r["product_id"], r["month"]): r for r in rows}


def test_closer_than_last_year(spark, small_dir):
    rows = forecast.product_demand_forecast(spark, small_dir).collect()
    assert rows and len(by_key(rows)) == len(rows) == 12 * len({r["product_id"] for r in rows})
    assert all(r["forecast_units"] >= 0 for r in rows)
    missed = sum(abs(r["actual_units"] - r["forecast_units"]) for r in rows)
    assert missed <= sum(abs(r["actual_units"] - r["naive_units"]) for r in rows)


def test_odd_rows(spark, odd_dir):
    rows = forecast.product_demand_forecast(spark, odd_dir).collect()
    assert all(r["forecast_units"] is not None and r["forecast_units"] >= 0 for r in rows)


@pytest.fixture(scope="module")
def units(spark):
    # Made up for the test: product 1 sells more every December, product 2 stopped after a year, product 3 is new.
    rows = [(1, date(y, m, 1), 120 if m == 12 else 10) for y in (2001, 2002, 2003, 2004) for m in range(1, 13)]
    rows += [(2, date(2001, m, 1), 5) for m in range(1, 13)] + [(3, date(2004, 2, 1), 7)]
    return spark.createDataFrame(rows, "product_id long, month date, units long")


def test_seasons_and_new_products(units):
    got = by_key(forecast.forecast_year(units, date(2004, 1, 1)).collect())
    assert {p for p, _ in got} == {1, 2}
    assert got[1, date(2004, 12, 1)]["forecast"] > 5 * got[1, date(2004, 6, 1)]["forecast"]
    assert got[2, date(2004, 6, 1)]["forecast"] == 0


def test_sales_of_the_year_itself_are_unseen(units):
    start = date(2004, 1, 1)
    other = units.withColumn("units", F.when(F.col("month") >= F.lit(start), F.col("units") * 9 + 1).otherwise(F.col("units")))
    assert by_key(forecast.forecast_year(units, start).collect()) == by_key(forecast.forecast_year(other, start).collect())


def test_no_sales(units):
    assert forecast.forecast_year(units.limit(0), date(2004, 1, 1)).count() == 0
