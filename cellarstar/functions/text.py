"""Text cleansing and classification expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the date-repair step: ASCII digits, slash and hyphen.
DATE_CHARS = "0-9/-"

# Product-line keywords, tested in this order against the lower-cased name;
# the first one found gives the label.
PRODUCT_LINE_RULES: tuple[tuple[str, str], ...] = (
    ("cola", "Cola"),
    ("beer", "Beer"),
    ("soda", "Soda"),
    ("juice", "Juice"),
    ("energy drink", "Energy drink"),
)

# Package capacity in litres, by the first substring found in the
# lower-cased volume text, tested in this order; anything else is 0.
CAPACITY_RULES: tuple[tuple[str, str], ...] = (
    ("1 liter", "1"),
    ("2 liter", "2"),
    ("330", "0.33"),
    ("500", "0.5"),
    ("670", "0.67"),
)

# Labels for missing city and state values after cleaning.
NO_CITY = "SIN CIUDAD"
NO_STATE = "SIN ESTADO"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_chars(c: Column | str, allowed: str = DATE_CHARS, max_len: int = 100) -> Column:
    """Delete every character outside ``allowed`` from the first ``max_len``
    characters; NULL stays NULL. ``allowed`` is a regex character-class body."""
    return F.regexp_replace(F.substring(_col(c), 1, max_len), f"[^{allowed}]", "")


def normalize_code(c: Column | str, width: int = 5, fallback: str = "00000") -> Column:
    """Trim spaces; keep the value only if it is exactly ``width`` ASCII digits,
    otherwise return ``fallback``. NULL stays NULL; zeros are never added."""
    col = _col(c)
    t = F.trim(col)
    return (F.when(col.isNull(), F.lit(None).cast("string"))
            .when(t.rlike(rf"^[0-9]{{{width}}}\z"), t)
            .otherwise(F.lit(fallback)))


def normalize_text(c: Column | str, default: str) -> Column:
    """Trim spaces and upper-case; NULL becomes ``default``, blanks become ''."""
    col = _col(c)
    return F.when(col.isNull(), F.lit(default)).otherwise(F.upper(F.trim(col)))


def classify_keywords(c: Column | str, rules: Sequence[tuple[str, str]] = PRODUCT_LINE_RULES,
                      otherwise: Column | None = None) -> Column:
    """Label of the first keyword found in the lower-cased text.

    Rules are tested in order; when none matches the result is ``otherwise``
    (by default the trimmed input). A NULL input gives NULL.
    """
    col = _col(c)
    low = F.lower(col)
    expr = None
    for keyword, label in rules:
        cond = low.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.trim(col) if otherwise is None else otherwise
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(fallback))


def keyword_flag(c: Column | str, word: str) -> Column:
    """True when the lower-cased text contains ``word``; NULL gives false."""
    return F.coalesce(F.lower(_col(c)).contains(word.lower()), F.lit(False))


def parse_capacity(c: Column | str, rules: Sequence[tuple[str, str]] = CAPACITY_RULES,
                   precision: str = "decimal(4,3)") -> Column:
    """Capacity from the first rule substring in the lower-cased text, else 0."""
    low = F.lower(_col(c))
    expr = None
    for needle, litres in rules:
        value = F.lit(litres).cast(precision)
        cond = F.coalesce(low.contains(needle), F.lit(False))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit("0").cast(precision))


def trimmed_int(c: Column | str, to: str = "bigint") -> Column:
    """Trim spaces and cast to an integer type; empty text gives NULL.

    Any other non-numeric text fails the query (ANSI cast), because it
    means the source does not match its declared format.
    """
    t = F.trim(_col(c))
    return F.when(t == "", F.lit(None).cast(to)).otherwise(t.cast(to))


def is_blank(c: Column | str) -> Column:
    """NULL, empty, or made only of spaces (tabs and other white space count as text)."""
    col = _col(c)
    return col.isNull() | col.rlike(r"^ *\z")


def has_digit(c: Column | str) -> Column:
    return _col(c).rlike("[0-9]")


def whitespace_flags(c: Column | str) -> tuple[Column, Column, Column]:
    """(leading space, trailing space, two spaces in a row)."""
    col = _col(c)
    return col.startswith(" "), col.endswith(" "), col.contains("  ")
