"""Every query with a reference statement returns the same rows as DuckDB
running that statement over the same raw tables."""

import pytest

from cellarstar.plans import insights, profiles, publish, reconciliation, sales, star, stock
from cellarstar.plans.sql import available, reference_sql
from cellarstar.streaming import sales as streaming_sales
from cellarstar.streaming import stock as streaming_stock
from tests.conftest import duck_rows
from tests.helpers import assert_same_rows

MODULES = (insights, profiles, sales, star, stock, publish, reconciliation, streaming_sales, streaming_stock)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


CHECKED = [n for n in available() if job(n) is not None]


def test_most_queries_have_reference_sql():
    assert len(CHECKED) >= 50


@pytest.mark.parametrize("name", CHECKED)
def test_small_scale_matches_reference(spark, small_dir, name):
    assert_same_rows(job(name)(spark, small_dir).collect(), duck_rows(small_dir, reference_sql(name)))


@pytest.mark.parametrize("name", CHECKED)
def test_odd_rows_match_reference(spark, odd_dir, name):
    assert_same_rows(job(name)(spark, odd_dir).collect(), duck_rows(odd_dir, reference_sql(name)))
