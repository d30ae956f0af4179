"""Physical-plan checks on the sales path: no Python evaluation, no
Cartesian product or nested-loop join, growing tables never broadcast, and
lookups never multiply rows."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellarstar.operators.keys import assign_keys
from cellarstar.operators.temporal import interval_join, validity_intervals
from cellarstar.plans import billing, sales, warehouse
from cellarstar.plans.billing import build_enriched_lines, build_header_detail_lines, build_unified_lines
from cellarstar.plans.warehouse import build_star
from cellarstar.sources.raw import Sources
from tests.worked_example import write_sources

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enriched_plan_shape(spark, small_dir):
    src = Sources(spark, small_dir)
    plan = plan_text(build_enriched_lines(src, build_unified_lines(src)))
    for op in FORBIDDEN:
        assert op not in plan, op
    assert "SortMergeJoin" in plan
    scans = broadcast_scans(plan)
    assert any("prices.parquet" in x for x in scans)  # the price list is broadcast
    for scanned in scans:
        assert not any(t in scanned for t in ("billing.parquet", "billing_detail.parquet",
                                             "billing_legacy.parquet")), scanned


def broadcast_scans(plan: str) -> list[str]:
    """Scan lines found below any BroadcastExchange of a plan tree string."""
    lines = plan.splitlines()
    depth = [len(x) - len(x.lstrip(" :+-")) for x in lines]
    found = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            for j in range(i + 1, len(lines)):
                if depth[j] <= depth[i]:
                    break
                if "Scan parquet" in lines[j]:
                    found.append(lines[j])
    return found


def test_fact_rows_plan_has_no_python_or_products(spark, small_dir):
    star = build_star(Sources(spark, small_dir))
    plan = plan_text(star.fact_sales_rows)
    for op in FORBIDDEN:
        assert op not in plan, op


def test_enrichment_preserves_line_count(spark, odd_dir):
    src = Sources(spark, odd_dir)
    assert build_enriched_lines(src).count() == build_unified_lines(src).count()


stamps = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1999, 1, 1),
                                           max_value=dt.datetime(2008, 12, 31)))


@settings(max_examples=8, deadline=None)
@given(history=st.lists(st.tuples(st.integers(0, 3), stamps, st.integers(1, 9)), max_size=12),
       facts=st.lists(st.tuples(st.integers(-1, 4), stamps), min_size=1, max_size=25))
def test_interval_join_matches_brute_force(spark, history, facts):
    h = spark.createDataFrame(history, "k int, start timestamp_ntz, v int")
    per = h.groupBy("k", "start").agg(F.max("v").alias("v"))
    iv = validity_intervals(per, "k", "start")
    f = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(facts)],
                              "id int, k int, ts timestamp_ntz")
    strategy = random.choice(["broadcast", "bucketed"])
    got = {r["id"]: r["v"] for r in
           interval_join(f, iv, "k", "ts", ["v"], strategy=strategy).collect()}
    assert len(got) == len(facts)
    best = {}
    for k, s, v in history:
        if s is not None:
            best.setdefault(k, {})
            best[k][s] = max(v, best[k].get(s, v))
    for i, (k, t) in enumerate(facts):
        versions = sorted(best.get(k, {}).items())
        if t is None:
            want = versions[-1][1] if versions else None
        else:
            older = [v for s, v in versions if s <= t]
            want = older[-1] if older else None
        assert got[i] == want, (strategy, k, t, versions)


def test_large_header_joins_bound_the_rows_of_a_task(spark, scratch, monkeypatch):
    src = Sources(spark, write_sources(spark, scratch + "/src"))
    lines = src.rows("billing_detail")
    few = build_header_detail_lines(src)
    monkeypatch.setattr(billing, "DETAIL_ROWS_PER_TASK", 1)
    many = build_header_detail_lines(src)
    assert few.rdd.getNumPartitions() == 1 and many.rdd.getNumPartitions() > lines
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))


def test_finding_an_invoice_to_trace_reads_no_more_than_numbers(spark, scratch, monkeypatch):
    src = Sources(spark, write_sources(spark, scratch + "/src"))
    systems = {}
    for r in billing.build_unified_lines(src).collect():
        systems.setdefault(r.billing_id, set()).add(r.source_system)
    both = [n for n, s in systems.items() if n is not None and len(s) == 2]
    monkeypatch.setattr(billing, "consolidate", None)  # legacy rows need not be merged for this
    assert sales.default_trace_invoice(Sources(spark, src.folder)) == min(both or [n for n in systems if n is not None])


def test_amounts_are_not_sorted_with_the_sales_fact(spark, scratch, monkeypatch):
    src = Sources(spark, write_sources(spark, scratch + "/src"))
    rows = warehouse.build_star(src).fact_sales_rows
    sorted_columns = []

    def watched(df, *args, **kwargs):
        sorted_columns.extend(df.columns)
        return assign_keys(df, *args, **kwargs)

    monkeypatch.setattr(warehouse, "assign_keys", watched)
    keyed = warehouse.key_fact_sales(rows)
    assert "quantity" in sorted_columns and not {"gross", "net"} & set(sorted_columns)
    whole = assign_keys(rows, rows.columns, "sale_key").select(*keyed.columns)
    assert sorted(map(str, keyed.collect())) == sorted(map(str, whole.collect()))
