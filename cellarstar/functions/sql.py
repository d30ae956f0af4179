"""SQL-callable versions of the cleansing functions, for ad hoc SQL users."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Session-scoped SQL functions: name -> (signature, body).
SQL_FUNCTIONS = {
    "keep_date_chars": ("s STRING", "STRING",
                        "regexp_replace(substring(s, 1, 100), '[^0-9/-]', '')"),
    "normalize_zip": ("s STRING", "STRING",
                      "CASE WHEN s IS NULL THEN NULL WHEN trim(s) RLIKE '^[0-9]{5}$' "
                      "THEN trim(s) ELSE '00000' END"),
    "elapsed_years": ("d1 DATE, d2 DATE", "INT", "CAST(floor(datediff(d2, d1) / 365.25) AS INT)"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the session's temporary SQL functions (replacing older ones)."""
    for name, (args, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) "
                  f"RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)
