import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellarstar.plans import billing, publish
from cellarstar.plans.sales import invoice_trace
from cellarstar.plans.star import integrity_report
from cellarstar.plans.warehouse import STAR_TABLES, build_star
from cellarstar.sources.raw import RAW_TABLES, Sources
from cellarstar.sources.releases import ReleasedTables
from tests.worked_example import write_sources


class Stopped(BaseException):
    """Stands for a driver that dies."""


def stop_after(monkeypatch, steps):
    """Makes the step after ``steps`` more writes, view definitions and releases die; returns a way to set them anew."""
    left = [steps]

    def counted(original):
        def step(*args, **kwargs):
            if left[0] == 0:
                raise Stopped
            left[0] -= 1
            return original(*args, **kwargs)
        return step

    for name in ("write", "_define_view", "_point"):
        monkeypatch.setattr(ReleasedTables, name, counted(getattr(ReleasedTables, name)))
    return lambda steps: left.__setitem__(0, steps)


def test_a_load_that_dies_between_any_two_steps_leaves_one_whole_release(spark, scratch, monkeypatch):
    names = ["a", "b", "c"]

    def load(value):
        tables = ReleasedTables(spark, {n: "x long" for n in names}, "publish_steps", scratch)
        for n in names:
            tables.write(n, spark.range(value, value + 1).toDF("x"))
        tables.publish(replace=names)

    def seen():
        """What library code and another session's views read."""
        tables = ReleasedTables(spark, {n: "x long" for n in names}, "publish_steps", scratch).tables()
        other = spark.newSession()
        return [[r.x for r in t.collect()] for t in [*tables.values(), *(other.table(f"publish_steps.{n}") for n in names)]]

    load(1)
    again = stop_after(monkeypatch, 0)
    for steps in range(7):  # three writes, three views, one release
        again(steps)
        with pytest.raises(Stopped):
            load(2)
        assert seen() == [[1]] * 6
    again(7)
    load(2)
    assert seen() == [[2]] * 6


def test_failed_publication_leaves_the_earlier_warehouse(spark, scratch, monkeypatch):
    src_dir = write_sources(spark, scratch + "/src")
    warehouse = publish.warehouse_tables(spark, scratch + "/wh", "publish_whole")
    publish.rebuild_warehouse(Sources(spark, src_dir), warehouse)
    before = warehouse.current()
    stop_after(monkeypatch, 2 * len(STAR_TABLES))
    with pytest.raises(Stopped):
        publish.rebuild_warehouse(Sources(spark, src_dir), warehouse)
    assert warehouse.current() == before and set(before[1]) == set(STAR_TABLES)
    assert {t: spark.table(f"publish_whole.{t}").count() for t in STAR_TABLES} == {t: df.count() for t, df in warehouse.tables().items()}
    assert warehouse.table("fact_sales").count() == 7


def test_append_loads_late_undated_and_new_year_invoices_once(spark, scratch):
    src_dir = write_sources(spark, scratch + "/src")
    store = publish.warehouse_tables(spark, scratch + "/wh", "publish_append")
    publish.rebuild_warehouse(Sources(spark, src_dir), store)
    earlier = {tuple(r) for r in store.table("fact_sales").collect()}
    days = {9001: dt.datetime(2001, 2, 3, 10), 9002: None, 9003: dt.datetime(2009, 5, 6, 12)}
    headers = spark.createDataFrame(list(days.items()), "billing_id long, billing_date timestamp_ntz")
    lines = spark.createDataFrame([(i, 1, 2) for i in days], "billing_id long, product_id long, quantity int")
    more = scratch + "/more"
    for name in RAW_TABLES:
        table = spark.read.parquet(f"{src_dir}/{name}.parquet")
        added = {"billing": headers, "billing_detail": lines}.get(name)
        if added is not None:
            table = table.unionByName(added.select(*[F.col(f.name).cast(f.dataType) for f in table.schema if f.name in added.columns]),
                                      allowMissingColumns=True)
        table.write.parquet(f"{more}/{name}.parquet")
    added = publish.append_new_sales(Sources(spark, more), store)
    assert sorted(r.invoice_id for r in added.collect()) == [9001, 9002, 9003]
    after = {tuple(r) for r in store.table("fact_sales").collect()}
    assert earlier < after and len(after) == len(earlier) + 3
    assert integrity_report({t: store.table(t) for t in STAR_TABLES}).count() == 0
    assert publish.append_new_sales(Sources(spark, more), store).count() == 0
    assert store.table("dim_calendar").where("year = 2009").count() == 365
    assert store.table("loaded_invoices").distinct().count() == store.table("loaded_invoices").count()
    assert {r[0] for r in store.table("fact_sales").select("invoice_id").collect()} <= {r.invoice_id for r in store.table("loaded_invoices").collect()}


def test_invoices_wait_for_their_lines(spark, scratch):
    src_dir = write_sources(spark, scratch + "/src")
    tables = {name: spark.read.parquet(f"{src_dir}/{name}.parquet") for name in RAW_TABLES}
    first = tables["billing_detail"].agg(F.min("billing_id")).first()[0]

    def sources(folder, billing, detail):
        for name, table in tables.items():
            table.where({"billing": billing, "billing_detail": detail}.get(name, "true")).write.parquet(f"{folder}/{name}.parquet")
        return Sources(spark, folder)

    warehouse = publish.warehouse_tables(spark, scratch + "/wh", "publish_wait")
    publish.rebuild_warehouse(sources(scratch + "/1", f"billing_id <> {first}", f"billing_id <> {first}"), warehouse)
    assert publish.append_new_sales(sources(scratch + "/2", "true", f"billing_id <> {first}"), warehouse).count() == 0
    assert first in {r.invoice_id for r in warehouse.table("waiting_invoices").collect()}
    added = publish.append_new_sales(sources(scratch + "/3", "true", "true"), warehouse)
    assert {r.invoice_id for r in added.collect()} == {first}
    assert first not in {r.invoice_id for r in warehouse.table("waiting_invoices").collect()} and warehouse.table("fact_sales").count() == 7


def test_invoice_filter_reaches_every_billing_scan(spark, scratch):
    traced = invoice_trace(spark, write_sources(spark, scratch + "/src"), 1)
    scans = [s for s in traced._jdf.queryExecution().executedPlan().toString().split("FileScan")[1:] if "billing_id" in s.split("Batched")[0]]
    assert scans and all("EqualTo(billing_id,1)" in s for s in scans)
