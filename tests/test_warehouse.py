from pyspark.sql import functions as F

from cellarstar.plans.publish import rebuild_warehouse, warehouse_tables
from cellarstar.plans.star import integrity_report
from cellarstar.plans.warehouse import build_star
from cellarstar.sources.raw import Sources
from tests.worked_example import EXPECTED_FACT, write_sources


def fact_tuples(fact):
    cols = ["invoice_id", "date_key", "customer_key", "employee_key", "product_key",
            "age_band_key", "customer_age", "employee_age", "employee_tenure", "quantity",
            "unit_price", "gross", "discount_rate", "net", "litres"]
    out = []
    for r in fact.select(*cols).collect():
        t = list(r)
        t[-1] = float(t[-1]) if t[-1] is not None else None
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in t))
    return sorted(out, key=lambda t: (t[0], t[4] or 0))


def test_worked_example_fact_sales(spark, scratch):
    src = Sources(spark, write_sources(spark, scratch))
    star = build_star(src)
    fact = star.fact_sales
    assert fact_tuples(fact) == sorted(EXPECTED_FACT, key=lambda t: (t[0], t[4] or 0))
    totals = fact.agg(F.count(F.lit(1)), F.sum("gross"), F.sum("net"), F.sum("litres")).first()
    assert (totals[0], round(totals[1], 6), round(totals[2], 6), float(totals[3])) == (
        7, 590.0, 573.0, 218.25)
    assert sorted(r["sale_key"] for r in fact.collect()) == list(range(1, 8))


def test_worked_example_dimensions(spark, scratch):
    star = build_star(Sources(spark, write_sources(spark, scratch)))
    products = {(r["product_id"], str(r["valid_from"])[:10]): r["product_key"]
                for r in star.dim_product.collect()}
    assert products == {(1, "2005-01-01"): 10, (1, "2006-01-01"): 11, (2, "2005-06-01"): 12}
    cust = {r["customer_id"]: (r["customer_key"], r["geography_key"], r["customer_type"])
            for r in star.dim_customer.collect()}
    assert cust == {100: (10, 10, "Retail"), 200: (11, None, "Wholesale"),
                    -1: (-1, None, "Desconocido")}
    emp = {r["employee_id"]: r["employee_key"] for r in star.dim_employee.collect()}
    assert emp == {7: 10, -1: -1}
    cal = star.dim_calendar
    assert cal.where("year = 2005").count() == 365 and cal.where("year = 2006").count() == 365
    assert cal.where("date_key = date'1900-01-01' AND day_name = 'Desconocido'").count() == 1
    stock = sorted((r["product_id"], r["quantity"], r["product_key"])
                   for r in star.fact_stock.collect())
    assert stock == [(1, 12, 10), (2, None, None)]
    assert integrity_report(star.tables()).count() == 0


def test_rebuild_is_repeatable(spark, scratch):
    src_dir = write_sources(spark, scratch + "/src")
    first = warehouse_tables(spark, scratch + "/wh", "wh_repeat_a")
    counts = {r["table_name"]: r["row_count"] for r in
              rebuild_warehouse(Sources(spark, src_dir), first).collect()}
    assert counts["fact_sales"] == 7 and counts["dim_age_band"] == 6
    snapshot = {t: sorted(tuple(r) for r in first.table(t).collect()) for t in counts}
    second = warehouse_tables(spark, scratch + "/wh", "wh_repeat_a")
    rebuild_warehouse(Sources(spark, src_dir), second)
    again = {t: sorted(tuple(r) for r in second.table(t).collect()) for t in counts}
    assert snapshot == again
