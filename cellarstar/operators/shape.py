"""Shaping operators: conform to a target schema, drop rows without keys,
fill defaults and apply a percentage discount."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType | str, mapping: Mapping[str, str | Column] | None = None,
            date_formats: Mapping[str, str] | None = None) -> DataFrame:
    """Rename and strictly cast ``df`` to ``schema``.

    ``mapping`` maps a target column to a source column name or expression
    (default: the same name); targets with no source are NULL. Casts are
    ANSI, so a value that does not convert fails the query; text dates are
    read with ``date_formats[target]`` when given.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    mapping = dict(mapping or {})
    fmts = dict(date_formats or {})
    cols = []
    for field in struct.fields:
        source = mapping.get(field.name, field.name if field.name in df.columns else None)
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        expr = F.col(source) if isinstance(source, str) else source
        if field.name in fmts:
            expr = F.to_date(expr, fmts[field.name])
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is present."""
    return df.dropna(how="any", subset=list(cols))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs in the given columns by typed defaults (dates as ISO text)."""
    out = df
    for col, value in defaults.items():
        dtype = df.schema[col].dataType
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(dtype)))
    return out


def apply_discount(df: DataFrame, amount: str, pct: str, rate: str = "discount_rate",
                   net: str = "net") -> DataFrame:
    """rate = pct / 100 (NULL as 0); net = amount x (1 - rate), NULL amount stays NULL."""
    r = F.coalesce(F.col(pct).cast("double") / F.lit(100.0), F.lit(0.0))
    return df.withColumn(rate, r).withColumn(net, F.col(amount) * (F.lit(1.0) - F.col(rate)))
