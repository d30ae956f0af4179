"""Comparison helpers: multisets of rows with a float tolerance."""

import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _sort_key(row):
    return [(v is None, str(v)) for v in row]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9,
                                                                abs_tol=1e-6)
    return a == b


def rounded(row):
    return tuple(round(_norm(v), 4) if isinstance(_norm(v), float) else _norm(v) for v in row)


def assert_same_rows(actual, expected):
    a = sorted((rounded(tuple(r)) for r in actual), key=_sort_key)
    b = sorted((rounded(tuple(r)) for r in expected), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    for x, y in zip(a, b):
        assert len(x) == len(y), (x, y)
        assert all(_close(u, v) for u, v in zip(x, y)), f"{x} != {y}"
