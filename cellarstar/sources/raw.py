"""Declared schemas of the twelve raw sources and a loader for them.

Every source is read with its declared schema, never an inferred one, so a
file whose column types disagree fails the read instead of silently
changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_DDL: dict[str, str] = {
    "billing": ("billing_id bigint, region string, branch_id bigint, "
                "billing_date timestamp_ntz, customer_id bigint, employee_id bigint"),
    "billing_detail": "billing_id bigint, product_id bigint, quantity smallint",
    "billing_legacy": ("id bigint, billing_id bigint, billing_date timestamp_ntz, "
                       "customer_id bigint, employee_id bigint, product_id bigint, "
                       "quantity int, region string"),
    "prices": "product_id bigint, price_date timestamp_ntz, price double",
    "discounts": ("discount_id bigint, valid_from timestamp_ntz, valid_until timestamp_ntz, "
                  "total_billing double, percentage smallint"),
    "retail_customers": ("customer_id bigint, full_name string, birth_date string, "
                         "city string, state string, zipcode string"),
    "wholesale_customers": ("customer_id bigint, full_name string, birth_date string, "
                            "city string, state string, zipcode string"),
    "employees": ("employee_id double, full_name string, category string, "
                  "employment_date string, birth_date string, education_level string, "
                  "gender string"),
    "zip_regions": "region string, state string, city string, zipcode string",
    "products": "product_code string, product_name string, volume string",
    "stock_readings": "product_code string, reading_time string, quantity string",
    "holidays": "holiday_date timestamp_ntz, holiday string",
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_DDL)

# Reference lists whose size does not grow with the sales volume.
REFERENCE_TABLES: tuple[str, ...] = ("prices", "discounts", "zip_regions", "products", "holidays")


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_DDL[name])


class Sources:
    """The raw tables of one load, read lazily from a folder.

    ``layout`` maps a table name to its path below ``folder``; the default
    expects one Parquet file or folder per table named ``<table>.parquet``.
    Each table is read once per ``Sources`` object and the DataFrame reused,
    so a composed plan scans every source once.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: str = "{name}.parquet",
                 fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.layout = layout
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{self.layout.format(name=name)}"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = (self.spark.read.schema(raw_schema(name))
                                  .format(self.fmt).load(self.path(name)))
        return self._frames[name]

    def rows(self, *names: str) -> int:
        """Row count of raw tables (summed), counted once per load.

        Used as a proven upper bound for frames filtered or aggregated from
        these tables, so size checks need not re-run derived plans.
        """
        missing = [n for n in names if n not in self._counts]
        if missing:
            self._count_tables(missing)
        return sum(self._counts[n] for n in names)

    def _count_tables(self, names: list[str]) -> None:
        """Count the requested tables, plus the fixed reference tables not
        counted yet, in one job; Parquet answers counts from file footers.
        Growing tables are counted only when asked for."""
        from pyspark.sql import functions as F
        extra = [n for n in REFERENCE_TABLES if n not in self._counts]
        wanted = list(dict.fromkeys(names + extra))
        parts = []
        for name in wanted:
            try:
                frame = self.table(name)
            except Exception:
                if name in names:
                    raise
                continue
            parts.append(frame.select(F.lit(name).alias("t")))
        combined = parts[0]
        for p in parts[1:]:
            combined = combined.unionByName(p)
        # The scans read no columns; partial aggregation leaves one row per
        # table and task before the single shuffle.
        found = {r["t"]: r["count"] for r in combined.groupBy("t").count().collect()}
        for name in wanted:
            if name in found or name in names:
                self._counts[name] = found.get(name, 0)

    def memo(self, key: str, build) -> DataFrame:
        """Build a derived DataFrame once per load and reuse it."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_DDL:
            return self.table(name)
        raise AttributeError(name)
