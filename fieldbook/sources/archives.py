"""Sources for files Spark has no reader for: CSV members inside zip archives and sheets of spreadsheet
workbooks (.xlsx).

Files are listed and loaded with the ``binaryFile`` source, so each archive or workbook is one row and the files are
spread over the tasks. A task holds one packed file at a time; its rows are unpacked and handed on a few thousand at
once, however long the member is. Workbooks are read as stored values only (no formulas are evaluated, no styles).
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Rows handed on at a time.
ROWS_AT_ONCE = 5_000
_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}


def _binary_files(spark: SparkSession, path_glob: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path_glob).select("path", "content")


def _scan(
    spark: SparkSession, path_glob: str, schema: StructType | str, broken: str | None,
    read: Callable[[zipfile.ZipFile, list[str]], Iterator[list[str | None]]],
) -> DataFrame:
    """The rows that ``read`` finds in each file, as texts in the order of the schema's names, and then typed.

    A text that does not fit its column ends the job; if ``broken`` names a further column, the row stays with null for
    it, and the column lists such values as ``name=text``.
    """
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = [f.name for f in st.fields]
    texts = StructType([StructField(n, StringType()) for n in ("source_file", *names)])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    rows = read(archive, names)
                    while some := list(islice(rows, ROWS_AT_ONCE)):
                        yield pd.DataFrame([[path, *r] for r in some], columns=texts.names, dtype=object)

    typed, unfit = [], []
    for f in st.fields:
        value = F.col(f.name).try_cast(f.dataType)
        wrong = F.col(f.name).isNotNull() & value.isNull()
        shown = F.concat(F.lit(f"{f.name}="), F.col(f.name))
        if broken is None:
            value = F.when(wrong, F.raise_error(F.concat(F.lit("value does not fit its column: "), shown))).otherwise(value)
        typed.append(value.alias(f.name))
        unfit.append(F.when(wrong, shown))
    report = [] if broken is None else [F.array_compact(F.array(*unfit)).alias(broken)]
    return _binary_files(spark, path_glob).mapInPandas(parse, texts).select("source_file", *typed, *report)


# --------------------------------------------------------------------------------------------------
# CSV members of zip archives
# --------------------------------------------------------------------------------------------------


def zip_csv_scan(
    spark: SparkSession, path_glob: str, member: str, schema: StructType | str, broken: str | None = None
) -> DataFrame:
    """Rows of the CSV member named ``member`` (a header row first) in every archive matching ``path_glob``.

    They are typed by ``schema`` and tagged with the archive's path; columns are matched by header name, and an empty
    field is null. Archives without the member contribute no rows. See ``_scan`` for values that do not fit.
    """

    def read(archive: zipfile.ZipFile, names: list[str]) -> Iterator[list[str | None]]:
        if member in archive.namelist():
            with archive.open(member) as file:
                for row in csv.DictReader(io.TextIOWrapper(file, encoding="utf-8", newline="")):
                    yield [row.get(n) or None for n in names]

    return _scan(spark, path_glob, schema, broken, read)


# --------------------------------------------------------------------------------------------------
# Workbook sheets
# --------------------------------------------------------------------------------------------------


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, member path) in workbook order."""
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    out = []
    for s in book.findall("m:sheets/m:sheet", _NS):
        rid = s.get(f"{{{_NS['r']}}}id")
        target = targets[rid].lstrip("/")
        out.append((s.get("name"), target if target.startswith("xl/") else posixpath.join("xl", target)))
    return out


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    v = cell.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "true" if v.text == "1" else "false"
    return v.text


def _sheet_rows(zf: zipfile.ZipFile, member: str) -> Iterator[dict[int, str | None]]:
    """The cells of each row by column number; a row is forgotten once it is read."""
    shared, data = _shared_strings(zf), None
    with zf.open(member) as file:
        for event, element in ET.iterparse(file, events=("start", "end")):
            if event == "start" and element.tag == f"{{{_NS['m']}}}sheetData":
                data = element
            elif event == "end" and element.tag == f"{{{_NS['m']}}}row":
                cells = enumerate(element.findall("m:c", _NS))
                yield {_column_index(c.get("r")) if c.get("r") else i: _cell_text(c, shared) for i, c in cells}
                data.clear()


def workbook_sheets(spark: SparkSession, path_glob: str) -> DataFrame:
    """(source_file, sheet_index from 1, sheet_name) of every workbook matching ``path_glob``."""
    out_schema = "source_file string, sheet_index int, sheet_name string"

    def listing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    rows += [(path, i, name) for i, (name, _) in enumerate(_sheets(zf), 1)]
            yield pd.DataFrame(rows, columns=["source_file", "sheet_index", "sheet_name"])

    return _binary_files(spark, path_glob).mapInPandas(listing, out_schema)


def workbook_scan(
    spark: SparkSession, path_glob: str, sheet: str | None, schema: StructType | str, broken: str | None = None
) -> DataFrame:
    """Rows of the sheet named ``sheet`` (first row = header) from every workbook matching ``path_glob``.

    They are typed by ``schema``, see ``_scan``; with no sheet named, the listing of sheets instead.
    """
    if sheet is None:
        return workbook_sheets(spark, path_glob)

    def read(archive: zipfile.ZipFile, names: list[str]) -> Iterator[list[str | None]]:
        member = dict(_sheets(archive)).get(sheet)
        rows = _sheet_rows(archive, member) if member else iter(())
        header = {name: i for i, name in next(rows, {}).items()}
        for row in rows:
            yield [row.get(header.get(n)) for n in names]

    return _scan(spark, path_glob, schema, broken, read)
