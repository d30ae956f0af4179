"""Column expressions for cleansing, parsing and classifying raw values.

Every function takes and returns ``pyspark.sql.Column`` objects built from
built-in Spark functions, so they stay inside whole-stage code generation.
"""

from cellarstar.functions.text import (
    classify_keywords, has_digit, is_blank, keep_chars, keyword_flag,
    normalize_code, normalize_text, parse_capacity, trimmed_int,
    whitespace_flags,
)
from cellarstar.functions.dates import (
    clean_date, clock_minute_or_second_60, clock_seconds, date_prefix,
    elapsed_years, parse_date_any, year_start,
)
