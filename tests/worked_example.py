"""A tiny hand-checked data set written as raw Parquet sources.

Names, dates and amounts are made up for the test.
"""

import datetime as dt

from cellarstar.sources.raw import RAW_DDL

T = dt.datetime

TABLES = {
    "products": [("01               ", "Sample Cola                    ", "1 Liter"),
                 ("02               ", "Diet Ginger Beer               ", "330 cm3 can")],
    "prices": [(1, T(2005, 1, 1), 2.0), (1, T(2006, 1, 1), 2.5), (2, T(2005, 6, 1), 4.0)],
    "retail_customers": [(100, "Doe, Ann", "03/15/1980x", " reno", "nv ", "89501")],
    "wholesale_customers": [(200, "Roe, Bo", "n/a", "Ely", "NV", "8950")],
    "employees": [(7.0, "Kim Lee", "Sales Rep", "07/01/2000", "07/01/1970", "University", "F")],
    "discounts": [(1, T(2005, 1, 1), T(2005, 12, 31), 50.0, 10),
                  (2, T(2005, 1, 1), None, 100.0, 5)],
    "billing": [(1, "North", 1, T(2005, 7, 1), 100, 7), (2, "North", 1, T(2006, 1, 1), 200, 99),
                (3, "North", 1, None, 999, 7), (4, "North", 1, T(2005, 7, 1), 100, 7),
                (5, "North", 1, T(2005, 12, 31, 10), 100, 7)],
    "billing_detail": [(1, 1, 10), (1, 2, 10), (2, 1, 40), (3, 1, 100), (5, 2, 15)],
    "billing_legacy": [(1, 6, T(2005, 8, 1), 100, 7, 1, 30, "South"),
                       (2, 6, T(2005, 8, 1), 100, 7, 1, 30, "South"),
                       (3, 7, T(2005, 2, 1), 100, 7, 2, 3, "South"),
                       (4, 8, T(2005, 2, 1), 100, 7, None, 5, "South")],
    "zip_regions": [("West  ", "NV  ", "Reno   ", "89501")],
    "stock_readings": [("01", "06/20/2005 09:60:60 p.m.", " 12"), ("02", "01/05/2005 10:00:00 a.m.", "")],
    "holidays": [(T(2005, 12, 25), "Winter Feast")],
}

# (invoice, date key, customer key, employee key, product key, band, customer age,
#  employee age, tenure, quantity, price, gross, rate, net, litres)
EXPECTED_FACT = [
    (1, dt.date(2005, 7, 1), 10, 10, 10, 3, 25, 35, 4, 10, 2.0, 20.0, 0.10, 18.0, 10.0),
    (1, dt.date(2005, 7, 1), 10, 10, 12, 3, 25, 35, 4, 10, 4.0, 40.0, 0.10, 36.0, 3.3),
    (2, dt.date(2006, 1, 1), 11, -1, 11, 6, 105, 0, 0, 40, 2.5, 100.0, 0.05, 95.0, 40.0),
    (3, dt.date(1900, 1, 1), -1, 10, None, None, 0, 0, 0, 100, 2.5, 250.0, 0.0, 250.0, 100.0),
    (5, dt.date(2005, 12, 31), 10, 10, 12, 3, 25, 35, 5, 15, 4.0, 60.0, 0.0, 60.0, 4.95),
    (6, dt.date(2005, 8, 1), 10, 10, 10, 3, 25, 35, 5, 60, 2.0, 120.0, 0.05, 114.0, 60.0),
    (7, dt.date(2005, 2, 1), 10, 10, None, 3, 24, 34, 4, 3, None, None, 0.0, None, 0.0),
]


def write_sources(spark, folder: str) -> str:
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_DDL[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return folder
