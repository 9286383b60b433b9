"""The .xlsx reader on a tiny workbook written here (made up for the test), using shared strings."""

import zipfile

import pandas as pd
import pytest
from conftest import DATA_ROOT
from pyspark.sql import types as T

from tessera.plans.readings import workbook_sheet_stack
from tessera.sources.workbooks import read_workbooks, sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _write(path):
    strings = ["code", "label", "amount", "alpha", "beta"]
    sheet = (
        f'<worksheet xmlns="{MAIN}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="s"><v>3</v></c><c r="C2"><v>2.5</v></c></row>'
        '<row r="3"><c r="A3"><v>2</v></c><c r="C3" t="s"><v>4</v></c></row>'
        "</sheetData></worksheet>"
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>'
                   '<sheet name="data" sheetId="1" r:id="rId1"/><sheet name="other" sheetId="2" r:id="rId2"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')


def test_reads_named_sheet_with_gaps_and_bad_cells(spark, tmp_path):
    _write(str(tmp_path / "book.xlsx"))
    schema = T.StructType([T.StructField("code", T.IntegerType()), T.StructField("label", T.StringType()),
                           T.StructField("amount", T.DoubleType()), T.StructField("missing", T.StringType())])
    rows = sorted(read_workbooks(spark, str(tmp_path), ["data", "other", "absent"], schema).collect(), key=lambda r: r.row)
    assert [(r.sheet, r.row, r.code, r.label, r.amount, r.missing) for r in rows] == [
        ("data", 1, 1, "alpha", 2.5, None),
        ("data", 2, 2, None, None, None),  # 'beta' in a number column becomes NULL
    ]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_readings_of_all_sheets_are_stacked(spark, name):
    want = []
    for book in pd.read_parquet(f"{DATA_ROOT}/{name}/workbooks.parquet").itertuples():
        for sheet in ("Sheet1", "Sheet2", "Sheet3", "Sheet4", "Sheet5"):
            header, *rows = sheet_rows(book.content, sheet) or [[]]
            for row in rows:
                if not any(text and text.strip() for text in row):
                    continue  # a blank row is no reading
                cells = dict(zip((h.strip() for h in header), row))
                numbers = pd.to_numeric(pd.Series([cells.get(c) for c in ("AT", "V", "AP", "RH", "PE")], dtype=object), errors="coerce")
                want.append((book.workbook_id, sheet, *(None if pd.isna(v) else float(v) for v in numbers)))
    got = [tuple(r) for r in workbook_sheet_stack(spark, f"{DATA_ROOT}/{name}").collect()]
    assert len(got) > 100 and sorted(got, key=str) == sorted(want, key=str)
