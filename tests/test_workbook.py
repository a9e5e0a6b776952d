"""Workbook reader: exact round trips through .xlsx files written here.

The workbooks are made up for these tests and written with a minimal writer
(a zip of the XML parts a spreadsheet needs). Cells cover shared, inline and
rich-text strings, integers beyond 2**53, fractions, booleans, date-styled
serials in both date systems, empty cells, reordered and extra columns.
"""

import datetime as dt
import os
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import types as T
from tabprep.sources.tables import RECORDS_SCHEMA
from tabprep.sources.workbook import read_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col_name(i):
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def write_xlsx(path, rows, sheet="Sayfa1", date1904=False, inline=False):
    """Write ``rows`` (lists of str/int/float/bool/datetime/None) as the only sheet of a workbook."""
    strings, index = [], {}
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    cells_xml = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{_col_name(c)}{r}"
            if v is None:
                continue
            if isinstance(v, bool):
                cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
            elif isinstance(v, dt.datetime):
                serial = (v - base) / dt.timedelta(days=1)
                cells.append(f'<c r="{ref}" s="1"><v>{serial!r}</v></c>')
            elif isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
            elif inline:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
            else:
                if v not in index:
                    index[v] = len(strings)
                    strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    sst = "".join(
        # One string written as two rich-text runs, to check that runs are joined.
        f'<si><r><t xml:space="preserve">{escape(s[:2])}</t></r><r><t xml:space="preserve">{escape(s[2:])}</t></r></si>'
        if i % 2 else f'<si><t xml:space="preserve">{escape(s)}</t></si>'
        for i, s in enumerate(strings))
    parts = {
        "[Content_Types].xml": '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "_rels/.rels": '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"/>',
        "xl/workbook.xml": f'<?xml version="1.0" encoding="UTF-8"?><workbook {NS} {RNS}>'
                           f'<workbookPr date1904="{int(date1904)}"/><sheets><sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/styles.xml": f'<?xml version="1.0" encoding="UTF-8"?><styleSheet {NS}><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm:ss"/></numFmts>'
                         '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f'<?xml version="1.0" encoding="UTF-8"?><sst {NS}>{sst}</sst>',
        "xl/worksheets/sheet1.xml": f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>{"".join(cells_xml)}</sheetData></worksheet>',
    }
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for name, body in parts.items():
            z.writestr(name, body)


SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("age", T.LongType()),
    T.StructField("allergy", T.StringType()),
    T.StructField("sessions", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("flag", T.BooleanType()),
])


def test_hand_built_workbooks(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    ts = dt.datetime(2024, 3, 1, 9, 15, 30)
    rows_a = [
        ["patient_id", "recorded_at", "age", "allergy", "sessions", "score", "flag", "unused"],
        [9007199254740993, ts, 41, "Polen, Toz", "15 Seans", 0.5, True, "x"],
        [2, None, None, "  çilek \"ve\" <süt> & ", "", None, False, None],
        [3, ts, 7, None, "5 Seans", 12.0, None, 1],
    ]
    write_xlsx(folder / "a.xlsx", rows_a)
    # Columns in another order, one missing, inline strings and the 1904 date system.
    rows_b = [["sessions", "patient_id", "recorded_at", "allergy"], ["10 Seans", 4, ts, "İlaç"], [None, None, None, None], ["1 Seans", 5, None, "ğ"]]
    write_xlsx(folder / "b.xlsx", rows_b, sheet="Veri", date1904=True, inline=True)
    (folder / "notes.txt").write_text("not a workbook")

    got = sorted(read_workbooks(spark, str(folder), SCHEMA).collect(), key=lambda r: (r.file_name, r.row_num))
    expect = [
        ("a.xlsx", "Sayfa1", 1, 9007199254740993, ts, 41, "Polen, Toz", "15 Seans", 0.5, True),
        ("a.xlsx", "Sayfa1", 2, 2, None, None, "  çilek \"ve\" <süt> & ", "", None, False),
        ("a.xlsx", "Sayfa1", 3, 3, ts, 7, None, "5 Seans", 12.0, None),
        ("b.xlsx", "Veri", 1, 4, ts, None, "İlaç", "10 Seans", None, None),
        ("b.xlsx", "Veri", 2, None, None, None, None, None, None, None),
        ("b.xlsx", "Veri", 3, 5, None, None, "ğ", "1 Seans", None, None),
    ]
    assert [tuple(r) for r in got] == expect


def test_round_trip_of_odd_records(spark, odd, tmp_path):
    """Every row of the odd records table, written into one workbook per export file, reads back unchanged."""
    records = spark.read.parquet(os.path.join(odd, "treatment_records.parquet"))
    schema = T.StructType([f for f in RECORDS_SCHEMA.fields if f.name not in ("file_id", "row_num")])
    rows = records.orderBy("file_id", "row_num").collect()
    folder = tmp_path / "odd"
    folder.mkdir()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_id, []).append(r)
    header = [f.name for f in schema.fields]
    for file_id, recs in by_file.items():
        body = [[None if r[c] is None else (int(r[c]) if isinstance(r[c], int) else r[c]) for c in header] for r in recs]
        write_xlsx(folder / f"{file_id}.xlsx", [header, *body])
    got = read_workbooks(spark, str(folder), schema)
    back = {(int(r.file_name.removesuffix(".xlsx")), r.row_num): tuple(r[c] for c in header) for r in got.collect()}
    want = {}
    for file_id, recs in by_file.items():
        for i, r in enumerate(recs, start=1):
            want[(file_id, i)] = tuple(r[c] for c in header)
    assert len(back) == len(rows)
    for key, value in want.items():
        got_row = back[key]
        for c, a, b in zip(header, got_row, value):
            if isinstance(b, dt.datetime):
                # Serial day fractions keep time to the microsecond.
                assert abs((a - b).total_seconds()) < 1e-5, (key, c)
            else:
                assert a == b, (key, c, a, b)


def test_fraction_in_integer_column_fails(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    write_xlsx(folder / "c.xlsx", [["age"], [1.5]])
    with pytest.raises(Exception, match="non-integer"):
        read_workbooks(spark, str(folder), T.StructType([T.StructField("age", T.LongType())])).collect()
