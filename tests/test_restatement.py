"""Late invoices restate only their months, once, and older discounts with them."""

import datetime as dt

from pyspark.sql import functions as F

from cellarstar.plans import restatement
from cellarstar.plans.billing import build_enriched_lines
from cellarstar.sources.raw import RAW_TABLES, Sources
from tests.worked_example import write_sources


def test_late_invoices_restate_their_months_once(spark, scratch):
    src_dir = write_sources(spark, scratch + "/src")
    late = {"billing": [(9001, dt.datetime(2001, 2, 3, 10)), (9002, None)], "billing_detail": [(9001, 1, 2), (9002, 1, 3)]}
    types = {"billing": "billing_id long, billing_date timestamp_ntz", "billing_detail": "billing_id long, product_id long, quantity int"}
    for name in RAW_TABLES:
        table = spark.read.parquet(f"{src_dir}/{name}.parquet")
        if name in late:
            more = spark.createDataFrame(late[name], types[name])
            table = table.unionByName(more.select(*[F.col(c).cast(table.schema[c].dataType) for c in more.columns]), allowMissingColumns=True)
        table.write.parquet(f"{scratch}/more/{name}.parquet")
    more = Sources(spark, f"{scratch}/more")
    reports = restatement.report_tables(spark, scratch + "/reports", "restatement_test")
    first = {r.month: r.lines for r in restatement.report_months(Sources(spark, src_dir), reports).collect()}
    assert {r.month for r in restatement.restate_months(more, reports).collect()} == {dt.date(2001, 2, 1), None}
    release = reports.current()
    assert restatement.restate_months(more, reports).count() == 0 and reports.current() == release
    report = {r.month: r for r in restatement.restatement_report(reports).collect()}
    assert {m: r.lines_before for m, r in report.items()} == {m: first.get(m, 0) for m in report}
    assert {m for m, r in report.items() if r.restated} == {dt.date(2001, 2, 1), None}
    whole = restatement.by_month(build_enriched_lines(more)).collect()
    assert {m: r.lines_after for m, r in report.items()} == {r.month: r.lines for r in whole}


def test_reported_invoices_need_no_merged_lines(spark, scratch, monkeypatch):
    src = Sources(spark, write_sources(spark, scratch + "/src"))
    expected = restatement.invoices_of(restatement.build_unified_lines(src)).collect()
    monkeypatch.setattr(restatement, "build_unified_lines", None)
    reports = restatement.report_tables(spark, scratch + "/reports", "reported_numbers")
    restatement.report_months(src, reports)
    assert sorted(map(str, reports.table("reported_invoices").collect())) == sorted(map(str, expected))
