"""cellarstar: a Spark-native warehouse builder for a drinks distributor.

The package turns raw operational extracts (two billing systems, price and
discount lists, customer, employee, product, ZIP, stock and holiday files)
into a cleaned, enriched star schema, using DataFrame operators that let
Catalyst plan the work.

Layout:

* ``functions`` - Column-level cleansing and parsing expressions.
* ``operators`` - generic DataFrame operators (as-of joins, rule joins,
  dense keys, lookups, data-quality checks, consolidation).
* ``sources``   - readers and writers (Parquet sources, delimited text,
  XML, workbooks, JDBC, staging and warehouse tables).
* ``plans``     - the business compositions: masters, unified billing,
  enrichment, dimensions, facts, reports and the warehouse build.
* ``streaming`` - Structured Streaming versions of the running reports.
"""

__version__ = "0.1.0"
