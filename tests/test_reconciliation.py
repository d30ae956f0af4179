"""Every raw billing row is either set aside, unchanged, or becomes part of a sales line."""

from pyspark.sql import functions as F

from cellarstar.plans.reconciliation import LINES_OF, quarantine_tables, reconcile_load
from cellarstar.sources.raw import Sources


def test_rejected_rows_are_kept_unchanged(spark, odd_dir, scratch):
    src, quarantine = Sources(spark, odd_dir), quarantine_tables(spark, scratch, "quarantine_test")
    report = {(r["source_table"], r["outcome"]): r for r in reconcile_load(src, quarantine).collect()}
    for name in LINES_OF:
        aside = quarantine.table(name)
        reasons = {r["reason"]: r["count"] for r in aside.groupBy("reason").count().collect()}
        assert reasons == {o: r["source_rows"] for (t, o), r in report.items() if t == name and o != "loaded"}
        assert aside.drop("reason").exceptAll(src.table(name)).count() == 0
        assert sum(r["source_rows"] for (t, _), r in report.items() if t == name) == src.table(name).count()


def test_a_second_run_replaces_the_quarantine(spark, small_dir, scratch):
    src, quarantine = Sources(spark, small_dir), quarantine_tables(spark, scratch, "quarantine_twice")
    first = reconcile_load(src, quarantine).collect()
    n = quarantine.table("billing_legacy").count()
    assert sorted(reconcile_load(src, quarantine).collect()) == sorted(first)
    assert quarantine.table("billing_legacy").where(F.col("reason") == "no product").count() == n
