"""Hand-written expectations for blank lines, repeated product ids and early sales."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from cellarstar.plans.profiles import birth_date_text_range, current_price_list, product_versions
from cellarstar.plans.warehouse import build_dim_calendar, dated_years
from cellarstar.sources.files import read_delimited, read_workbooks
from cellarstar.sources.raw import RAW_DDL, Sources
from cellarstar.streaming.runner import stream_table


def table(spark, folder, name, rows):
    spark.createDataFrame(rows, RAW_DDL[name]).write.parquet(f"{folder}/{name}.parquet")


def test_blank_fields_are_a_line(spark, scratch):
    with open(f"{scratch}/a.txt", "wb") as f:
        f.write(b"\t \t\r\n\t\t\n 7\tx\xe9\t1\n")
    rows = read_delimited(spark, f"{scratch}/a.txt", "a string, b string, c string", "\t").collect()
    assert [tuple(r) for r in rows] == [(None, " ", None), (None, None, None), (" 7", "xé", "1")]
    with pytest.raises(Exception, match="expected 2 fields"):
        read_delimited(spark, f"{scratch}/a.txt", "a string, b string", "\t").collect()


def test_workbook_keeps_empty_text_blank_rows_and_dates(spark, scratch):
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    text = '<c r="{}" t="inlineStr"><is><t>{}</t></is></c>'.format
    sheet = (f'<worksheet {main}><sheetData><row>{text("A1", "day")}{text("B1", "name")}</row><row/>'
             f'<row><c r="A3"><v>38353.5</v></c>{text("B3", "")}</row></sheetData></worksheet>')
    made = io.BytesIO()
    with zipfile.ZipFile(made, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="S" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                      '<Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>')
        book.writestr("xl/worksheets/s.xml", sheet)
    with open(f"{scratch}/a.xlsx", "wb") as f:
        f.write(made.getvalue())
    rows = read_workbooks(spark, scratch, "S", "day timestamp_ntz, name string").collect()
    assert {tuple(r) for r in rows} == {(None, None), (dt.datetime(2005, 1, 1, 12), "")}


def test_products_listed_twice_do_not_multiply_prices(spark, scratch):
    table(spark, scratch, "products", [("09", "Zeta cola", "1 Liter"), ("09 ", "Alpha beer", "1 Liter"), ("09", None, None)])
    table(spark, scratch, "prices", [(9, dt.datetime(2002, 1, 1), 2.0), (9, dt.datetime(2003, 1, 1), 3.0), (8, dt.datetime(2003, 1, 1), 1.0)])
    got = sorted((r.product_id, r.price, r.product_name) for r in product_versions(spark, scratch).collect())
    assert got == [(8, 1.0, None), (9, 2.0, "Alpha beer"), (9, 3.0, "Alpha beer")]
    assert sorted((r.product_id, r.price) for r in current_price_list(spark, scratch).collect()) == [(8, 1.0), (9, 3.0)]


def test_unknown_day_is_one_row_of_the_calendar(spark, small_dir):
    days = [(dt.date(1900, 1, 1),), (dt.date(1900, 6, 5),), (None,)]
    years = dated_years(spark.createDataFrame(days, "date_key date"))
    keys = [r.date_key for r in build_dim_calendar(Sources(spark, small_dir), years=years).collect()]
    assert len(keys) == len(set(keys)) == 365
    assert dated_years(spark.createDataFrame(days[::2], "date_key date")).count() == 0


def test_empty_customer_file_has_its_row(spark, scratch):
    table(spark, scratch, "retail_customers", [])
    table(spark, scratch, "wholesale_customers", [(1, "A, B", "1/2/1990", "x", "y", "z")])
    got = {r.customer_type: r.non_null for r in birth_date_text_range(spark, scratch).collect()}
    assert got == {"Retail": 0, "Wholesale": 1}


def test_tables_kept_as_folders_stream(spark, scratch):
    spark.createDataFrame([("1", "t", str(i)) for i in range(20)], RAW_DDL["stock_readings"]).repartition(4).write.parquet(
        f"{scratch}/stock_readings.parquet")
    rows = stream_table(Sources(spark, scratch), "stock_readings")
    query = rows.agg(F.count("*")).writeStream.format("memory").queryName("streamed_rows").outputMode("complete").trigger(availableNow=True).start()
    query.awaitTermination(60)
    assert spark.table("streamed_rows").first()[0] == 20
