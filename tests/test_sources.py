"""Round trips through the file, XML, workbook, JDBC and table sinks.

All names and values are made up for the tests.
"""

import datetime as dt
import io
import os
import uuid
import zipfile
from xml.sax.saxutils import escape

import pytest
from cellarstar.sources.files import read_delimited


def write(path, text, encoding="ISO-8859-1"):
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))


def customer_xml(rows):
    parts = ["<clientes>"]
    for r in rows:
        parts.append("<cliente>")
        for tag, value in zip(["CUSTOMER_ID", "FULL_NAME", "BIRTH_DATE", "CITY", "STATE",
                               "ZIPCODE"], r):
            if value is not None:
                parts.append(f"<{tag}>{escape(str(value))}</{tag}>")
        parts.append("</cliente>")
    parts.append("</clientes>")
    return "".join(parts)


def tiny_xlsx(sheet, rows):
    """A minimal workbook with inline strings and numbers, built for the test."""
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, float):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'
    body = "".join(f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r))
                   + "</row>" for i, r in enumerate(rows, start=1))
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="{pkg}"><Relationship Id="rId1" Type="{rel}/worksheet" '
                   f'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


HEADER = ["employee_id", "full_name", "category", "employment_date", "birth_date",
          "education_level", "gender"]


def test_delimited_text_that_does_not_convert_fails_without_ansi_mode(spark, scratch):
    spark.createDataFrame([("1|2",), ("x|2",)], "value string").coalesce(1).write.text(f"{scratch}/t")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="not a int: x"):
            read_delimited(spark, f"{scratch}/t", "a int, b int", "|").collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
