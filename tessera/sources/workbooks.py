"""Spreadsheet workbooks (.xlsx) read in parallel: one task parses each workbook.

A workbook is a zip of XML parts. Files are listed by Spark's ``binaryFile``
source and each task opens its own files with ``zipfile`` and ``xml.etree``,
so no spreadsheet library is needed and nothing passes through the driver.
Named sheets of every workbook are stacked into one table: the first row of a
sheet is its header, cells are read as text and cast to the requested schema
(a bad cell becomes NULL).
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parsing import strip
from tessera.operators.relational import cast_columns

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
#: Text that counts as a number where a number is wanted.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _sheet_paths(z: zipfile.ZipFile) -> dict[str, str]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels}
    out = {}
    for s in wb.find("m:sheets", _NS):
        t = target[s.get(_REL)].lstrip("/")
        out[s.get("name")] = t if t.startswith("xl/") else f"xl/{t}"
    return out


def sheet_cells(content: bytes, sheets: Sequence[str]) -> Iterator[tuple[str, list[list[tuple[str | None, bool]]]]]:
    """Each of the named sheets that a workbook has, with its rows.

    A row is a list of cells: the cell's text (None if empty), and whether it is stored as text.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    paths, strings = _sheet_paths(z), _shared_strings(z)
    for sheet in sheets:
        if sheet in paths:
            yield sheet, _cells(ET.fromstring(z.read(paths[sheet])), strings)


def sheet_rows(content: bytes, sheet: str) -> list[list[str | None]]:
    """All rows of one sheet as lists of cell texts (None for empty cells)."""
    return [[text for text, _ in row] for _, rows in sheet_cells(content, [sheet]) for row in rows]


def _cells(root: ET.Element, strings: list[str]) -> list[list[tuple[str | None, bool]]]:
    rows = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, tuple[str | None, bool]] = {}
        for c in row.findall("m:c", _NS):
            m = _CELL_REF.match(c.get("r", ""))
            col = _column_index(m.group(1)) if m else len(cells)
            kind = c.get("t")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = strings[int(value)]
                elif kind == "b" and value is not None:
                    value = "true" if value == "1" else "false"
            cells[col] = value, kind not in (None, "n")
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i, (None, False)) for i in range(width)])
    return rows


def stack_cells(files: DataFrame, sheets: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Stack the cells of the named sheets of every workbook in ``files`` (workbook, content), as text.

    Output columns: ``workbook`` (as given), ``sheet``, ``row`` (1-based data row), ``stored_as_text`` (the
    columns whose cell is stored as text), then one column for each of ``names``, found by the sheet's headings.
    Columns that a sheet lacks are NULL, and other columns are left out. Rows without any filled cell are skipped.
    """
    schema = T.StructType(
        [files.schema["workbook"], T.StructField("sheet", T.StringType()), T.StructField("row", T.IntegerType()),
         T.StructField("stored_as_text", T.ArrayType(T.StringType()))] + [T.StructField(n, T.StringType()) for n in names]
    )
    wanted, empty = list(sheets), (None, False)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for p, content in zip(b["workbook"], b["content"]):
                out = []
                for sheet, rows in sheet_cells(bytes(content), wanted):
                    places = {text.strip(): i for i, (text, _) in enumerate(rows[0] if rows else []) if text}
                    for k, r in enumerate(rows[1:], start=1):
                        if any(text and not text.isspace() for text, _ in r):
                            found = [r[places[n]] if places.get(n, len(r)) < len(r) else empty for n in names]
                            out.append([p, sheet, k, [n for n, (_, kept) in zip(names, found) if kept], *(text for text, _ in found)])
                yield pd.DataFrame(out, columns=schema.fieldNames())

    return files.select("workbook", "content").where("content IS NOT NULL").mapInPandas(parse, schema)


def typed_cells(cells: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the columns of ``stack_cells`` to the types in ``schema``; cells that don't fit become NULL.

    Cells stored as text count as numbers only if they are plain decimal numbers, with or without white space around.
    """
    numbers = [f.name for f in schema.fields if isinstance(f.dataType, T.NumericType)]
    plain = {n: F.when(~F.array_contains("stored_as_text", n) | strip(n).rlike(PLAIN_NUMBER), strip(n)) for n in numbers}
    return cast_columns(cells.withColumns(plain), {f.name: f.dataType.simpleString() for f in schema.fields})


def stack_sheets(files: DataFrame, sheets: Sequence[str], schema: T.StructType) -> DataFrame:
    """Stack the named sheets of every workbook in ``files`` (workbook, content) into one typed table.

    Output columns: ``workbook``, ``sheet``, ``row`` and the fields of ``schema``; see ``stack_cells`` and ``typed_cells``.
    """
    return typed_cells(stack_cells(files, sheets, schema.fieldNames()), schema).drop("stored_as_text")


def read_workbooks(
    spark: SparkSession, path: str, sheets: Sequence[str], schema: T.StructType, glob: str = "*.xlsx"
) -> DataFrame:
    """``stack_sheets`` for every workbook file under ``path``; ``workbook`` is the file's path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return stack_sheets(files.select(F.col("path").alias("workbook"), "content"), sheets, schema)
