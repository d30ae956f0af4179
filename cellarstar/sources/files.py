"""File sources: delimited text, XML and workbooks.

All readers take an explicit schema and fail fast on malformed input, so a
bad extract stops the load instead of producing NULLs.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Callable, Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cellarstar.functions.casts import strict_cast

LATIN_1 = "ISO-8859-1"

# The workbook decoder runs inside tasks; shipping this module's functions
# by value means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_delimited(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str,
                   sep: str, encoding: str = LATIN_1, retain_nulls: bool = True) -> DataFrame:
    """Headerless, unquoted delimited text with values exactly as written.

    Padding is kept (no whitespace trimming), quoting is off, LF and CRLF
    line ends are both accepted, and a line with the wrong number of fields
    fails the read. An empty field is NULL when ``retain_nulls`` is true,
    otherwise the empty string. Lines are read as text and split here, because
    the CSV source skips lines whose fields are all blank.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths))
    fields = F.split(F.decode(F.col("value").cast("binary"), encoding), re.escape(sep), -1)
    wrong = F.raise_error(F.concat(F.lit(f"expected {len(struct)} fields: "), F.left(F.col("value"), F.lit(200))))
    rows = lines.select(F.when(F.size(fields) == len(struct), fields).otherwise(wrong.cast("array<string>")).alias("fields"))

    def field(i: int, f: StructField):
        empty_is_null = retain_nulls or f.dataType.simpleString() != "string"
        value = F.nullif(F.col("fields")[i], F.lit("")) if empty_is_null else F.col("fields")[i]
        return strict_cast(value, f.dataType).alias(f.name)

    return rows.select(*(field(i, f) for i, f in enumerate(struct.fields)))


def read_xml(spark: SparkSession, paths: str | Sequence[str], row_tag: str,
             schema: StructType | str, xsd_path: str | None = None) -> DataFrame:
    """One typed row per ``row_tag`` element, values as written.

    Surrounding spaces are kept, an empty element is the empty string and an
    absent child is NULL. A malformed element fails the read; ``xsd_path``
    additionally validates every row against an XML schema.
    """
    reader = (spark.read.format("xml").schema(schema).option("rowTag", row_tag)
              .option("mode", "FAILFAST").option("ignoreSurroundingSpaces", "false")
              .option("charset", "UTF-8"))
    if xsd_path:
        reader = reader.option("rowValidationXSDPath", xsd_path)
    return reader.load(paths if isinstance(paths, str) else list(paths))


# ---------------------------------------------------------------- workbooks

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)")
# Date cells hold days since this moment.
SERIAL_DAY_ZERO = dt.datetime(1899, 12, 30)


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def xlsx_sheet_rows(content: bytes, sheet: str) -> list[list[object]]:
    """Rows of one sheet of an Office Open XML workbook (.xlsx).

    Numeric cells become floats, text cells strings (spaces kept), empty
    or missing cells None. Raises ``KeyError`` when the sheet is absent.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    rel_id = None
    for node in workbook.iter(f"{_MAIN}sheet"):
        if node.get("name") == sheet:
            rel_id = node.get(f"{_REL}id")
    if rel_id is None:
        raise KeyError(f"workbook has no sheet {sheet!r}")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")
                  if r.get("Id") == rel_id)
    part = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    shared: list[str] = []
    if "xl/sharedStrings.xml" in book.namelist():
        for si in ET.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si"):
            shared.append("".join(t.text or "" for t in si.iter(f"{_MAIN}t")))
    rows: list[list[object]] = []
    for row in ET.fromstring(book.read(part)).iter(f"{_MAIN}row"):
        values: dict[int, object] = {}
        for cell in row.iter(f"{_MAIN}c"):
            kind = cell.get("t", "n")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in cell.iter(f"{_MAIN}t"))
            else:
                v = cell.find(f"{_MAIN}v")
                if v is None or v.text is None:
                    continue
                if kind == "s":
                    value = shared[int(v.text)]
                elif kind in ("str", "e"):
                    value = v.text
                elif kind == "b":
                    value = v.text == "1"
                else:
                    value = float(v.text)
            values[_column_index(cell.get("r"))] = value
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _coerce(value, type_name: str):
    if value is None or (value == "" and type_name != "string"):
        return None
    if type_name in ("date", "timestamp", "timestamp_ntz") and isinstance(value, float):
        moment = SERIAL_DAY_ZERO + dt.timedelta(seconds=round(value * 86_400))
        return moment.date() if type_name == "date" else moment
    if type_name in ("double", "float"):
        return float(value)
    if type_name in ("bigint", "int", "smallint", "tinyint"):
        return int(value)
    if type_name == "string":
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        return str(value)
    return value


def read_workbooks(spark: SparkSession, folder: str, sheet: str, schema: StructType | str,
                   decoder: Callable[[bytes, str], list[list[object]]] = xlsx_sheet_rows,
                   glob: str = "*.xlsx", headings: Sequence[str] | None = None) -> DataFrame:
    """Every workbook in ``folder``: sheet ``sheet``, first row the header.

    Workbooks are listed with the ``binaryFile`` source and decoded one per
    input row inside ``mapInPandas``, so the files are spread over the
    executors. The header must name the schema's columns in order, or
    ``headings`` where these differ; a missing sheet or header fails the job. A cell without a value is NULL, one with
    empty text the empty string, and a blank row a row of NULLs.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = [f.name for f in struct.fields]
    types = [f.dataType.simpleString() for f in struct.fields]
    expected = list(headings or names)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                rows = decoder(bytes(content), sheet)
                if not rows:
                    raise ValueError(f"{path}: sheet {sheet!r} has no header row")
                header = [str(h).strip() if h is not None else "" for h in rows[0]]
                if header[:len(names)] != expected:
                    raise ValueError(f"{path}: header {header} does not match {expected}")
                for row in rows[1:]:
                    padded = (list(row) + [None] * len(names))[:len(names)]
                    out.append([_coerce(v, t) for v, t in zip(padded, types)])
            yield pd.DataFrame(out, columns=names)

    return files.mapInPandas(decode, struct)
