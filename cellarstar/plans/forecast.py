"""Monthly demand per product, forecast for a year from the sales before it.

Several simple methods forecast the last year before the one wanted, each from what was known by then. The method
with the smallest total error there makes the forecast. All of them read a few sums per product, so after the
monthly totals the work grows with the catalogue and not with the sales.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarstar.plans.billing import build_unified_lines
from cellarstar.session import materialize
from cellarstar.sources.raw import Sources

YEAR = 12


def monthly_units(lines: DataFrame) -> DataFrame:
    """Units per product and month in which it has a dated line."""
    return (lines.where("sale_time IS NOT NULL AND product_id IS NOT NULL")
            .groupBy("product_id", F.trunc(F.to_date("sale_time"), "month").alias("month"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")))


def months_back(months: int, start: date) -> Column:
    """True for the ``months`` months before ``start``."""
    return (F.col("month") >= F.add_months(F.lit(start), -months)) & (F.col("month") < F.lit(start))


def methods(units: DataFrame, start: date) -> tuple[DataFrame, list[str]]:
    """Forecasts of every method for the 12 months from ``start``, from earlier months only, and the methods' names.

    Rows have product_id, month and last_year, the units of the same month a year earlier. The seasons are those of
    all products together, over up to three years.
    """
    past = units.where(F.col("month") < F.lit(start))
    recent = F.collect_list(F.when(months_back(YEAR, start), F.col("units")))
    padded = F.sort_array(F.concat(recent, F.array_repeat(F.lit(0).cast("bigint"), F.lit(YEAR) - F.size(recent))))
    products = past.groupBy("product_id").agg(
        padded.alias("year"), *[(F.coalesce(F.sum(F.when(months_back(n, start), F.col("units"))), F.lit(0)) / n).alias(f"level_{n}") for n in (3, YEAR, 2 * YEAR)])
    season = past.where(months_back(3 * YEAR, start)).groupBy(F.month("month").alias("of_year")).agg(F.sum("units").alias("sold"))
    whole = F.sum("sold").over(Window.partitionBy(F.lit(0)))  # twelve rows
    season = season.select("of_year", F.when(whole > 0, F.col("sold") * YEAR / whole).alias("season"))
    before = past.where(months_back(YEAR, start)).select("product_id", F.add_months("month", YEAR).alias("month"), F.col("units").alias("last_year"))
    months = F.sequence(F.lit(start), F.add_months(F.lit(start), YEAR - 1), F.expr("INTERVAL 1 MONTH"))
    grid = (products.withColumn("month", F.explode(months)).join(before, ["product_id", "month"], "left")
            .join(F.broadcast(season), F.month("month") == F.col("of_year"), "left"))
    season_of, last_year = F.coalesce("season", F.lit(1.0)), F.coalesce("last_year", F.lit(0))
    made = {
        "same_month": last_year.cast("double"),
        "typical_month": (F.col("year")[YEAR // 2 - 1] + F.col("year")[YEAR // 2]) / 2,
        "recent_level": F.col("level_3"),
        "year_level": F.col(f"level_{YEAR}"),
        "year_season": F.col(f"level_{YEAR}") * season_of,
        "two_year_season": F.col(f"level_{2 * YEAR}") * season_of,
        "half_same_month": (last_year + F.col(f"level_{YEAR}") * season_of) / 2,
    }
    return grid.select("product_id", "month", last_year.cast("bigint").alias("last_year"),
                       *[F.greatest(c, F.lit(0.0)).alias(name) for name, c in made.items()]), list(made)


def with_actual(forecasts: DataFrame, units: DataFrame) -> DataFrame:
    return forecasts.join(units, ["product_id", "month"], "left").withColumn("units", F.coalesce("units", F.lit(0)).cast("bigint"))


def forecast_year(units: DataFrame, start: date) -> DataFrame:
    """product_id, month, last_year and forecast for the 12 months from ``start``; of equal methods the first is taken."""
    earlier = date(start.year - 1, start.month, 1)
    tried, names = methods(units.where(F.col("month") < F.lit(start)), earlier)
    errors = with_actual(tried, units).agg(*[F.sum(F.abs(F.col("units") - F.col(n))).alias(n) for n in names]).first()
    best = min(names, key=lambda n: errors[n] or 0.0)
    return methods(units, start)[0].select("product_id", "month", "last_year", F.col(best).alias("forecast"))


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast and real units per product in the last 12 months with sales, beside those of a year earlier."""
    units = materialize(monthly_units(build_unified_lines(Sources(spark, source_dir))), "monthly-units")
    last = units.agg(F.max("month")).first()[0] or date(1970, 12, 1)
    start = date(last.year - (last.month < YEAR), last.month % YEAR + 1, 1)
    return with_actual(forecast_year(units, start), units).select(
        "product_id", "month", F.col("units").alias("actual_units"), F.col("last_year").alias("naive_units"), F.col("forecast").alias("forecast_units"))
