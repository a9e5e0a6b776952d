"""Reading a folder of exported .xlsx workbooks into one table.

Each workbook's first sheet is read with its first row as the header.
Spark lists and reads the files (``binaryFile``), and ``mapInPandas`` decodes
each workbook on an executor with the standard library: the package is a zip
of XML parts, the sheet is parsed as a stream and rows are emitted in
batches, so memory stays bounded by the shared-string table and one batch.
Cells are converted to the declared schema by header name; a header the
schema does not name is ignored and a declared column the sheet lacks is
null. Every row keeps ``file_name``, ``sheet_name`` and its 1-based
``row_num`` among the data rows, so record order survives the read.

One workbook is decoded by one task (a zip cannot be split), so the unit of
parallelism is the file; exports are many files of bounded size.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
BATCH_ROWS = 10_000

# Built-in number formats that display dates or times (ECMA-376, part 1, 18.8.30).
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_QUOTED = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
_DATE_TOKENS = re.compile(r"[ymdhs]", re.IGNORECASE)
_INTEGER = re.compile(r"-?[0-9]+")


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'AB12'."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text(el) -> str:
    """Text of an ``si`` or ``is`` element: its plain ``t`` and its rich-text runs; phonetic runs left out."""
    direct = [t.text or "" for t in el.findall(f"{MAIN}t")]
    runs = [t.text or "" for r in el.findall(f"{MAIN}r") for t in r.findall(f"{MAIN}t")]
    return "".join(direct + runs)


class _Package:
    """The parts of one workbook that decoding needs."""

    def __init__(self, data: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(data))
        self.names = set(self.zip.namelist())
        book = ET.fromstring(self.zip.read("xl/workbook.xml"))
        pr = book.find(f"{MAIN}workbookPr")
        self.date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        sheet = book.find(f"{MAIN}sheets/{MAIN}sheet")
        if sheet is None:
            raise ValueError("workbook has no sheet")
        self.sheet_name = sheet.get("name")
        rels = ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship") if r.get("Id") == sheet.get(f"{REL}id"))
        self.sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        self.strings = self._shared_strings()
        self.date_styles = self._date_styles()

    def _shared_strings(self) -> list[str]:
        if "xl/sharedStrings.xml" not in self.names:
            return []
        out = []
        with self.zip.open("xl/sharedStrings.xml") as f:
            for _, el in ET.iterparse(f):
                if el.tag == f"{MAIN}si":
                    out.append(_text(el))
                    el.clear()
        return out

    def _date_styles(self) -> set[int]:
        if "xl/styles.xml" not in self.names:
            return set()
        styles = ET.fromstring(self.zip.read("xl/styles.xml"))
        custom = {}
        for nf in styles.iter(f"{MAIN}numFmt"):
            code = _QUOTED.sub("", nf.get("formatCode", ""))
            custom[int(nf.get("numFmtId"))] = bool(_DATE_TOKENS.search(code))
        xfs = styles.find(f"{MAIN}cellXfs")
        out = set()
        for i, xf in enumerate(xfs.findall(f"{MAIN}xf") if xfs is not None else []):
            fid = int(xf.get("numFmtId", "0"))
            if fid in DATE_FORMAT_IDS or custom.get(fid, False):
                out.add(i)
        return out

    def serial_to_datetime(self, serial: float) -> dt.datetime:
        base = dt.datetime(1904, 1, 1) if self.date1904 else dt.datetime(1899, 12, 30)
        return base + dt.timedelta(microseconds=round(serial * 86_400_000_000))

    def rows(self) -> Iterator[list]:
        """Each sheet row as a list of decoded cell values (str, float, bool, datetime or None), gaps filled."""
        with self.zip.open(self.sheet_path) as f:
            for _, el in ET.iterparse(f):
                if el.tag != f"{MAIN}row":
                    continue
                values: list = []
                for c in el.findall(f"{MAIN}c"):
                    ref = c.get("r")
                    idx = _column_index(ref) if ref else len(values)
                    values.extend([None] * (idx - len(values) + 1))
                    values[idx] = self._cell(c)
                yield values
                el.clear()

    def _cell(self, c):
        kind = c.get("t", "n")
        v = c.find(f"{MAIN}v")
        if kind == "inlineStr":
            node = c.find(f"{MAIN}is")
            return _text(node) if node is not None else None
        if v is None or v.text is None:
            return None
        if kind == "s":
            return self.strings[int(v.text)]
        if kind in ("str", "e"):
            return v.text
        if kind == "b":
            return v.text == "1"
        if kind == "d":
            return dt.datetime.fromisoformat(v.text)
        number = int(v.text) if _INTEGER.fullmatch(v.text) else float(v.text)
        if int(c.get("s", "0")) in self.date_styles:
            return self.serial_to_datetime(number)
        return number


def _convert(value, dtype: T.DataType):
    """A decoded cell as the declared type; None when empty."""
    if value is None or (isinstance(value, str) and value == "" and not isinstance(dtype, T.StringType)):
        return None
    if isinstance(dtype, T.StringType):
        if isinstance(value, bool):
            return "TRUE" if value else "FALSE"
        if isinstance(value, int):
            return str(value)
        if isinstance(value, float):
            return str(int(value)) if value.is_integer() else repr(value)
        if isinstance(value, dt.datetime):
            return value.isoformat(sep=" ")
        return value
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        if isinstance(value, str):
            text = value.strip()
            value = int(text) if _INTEGER.fullmatch(text) else float(text)
        if isinstance(value, float) and not value.is_integer():
            raise ValueError(f"non-integer {value!r} in an integer column")
        return int(value)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(value)
    if isinstance(dtype, T.BooleanType):
        return bool(value) if not isinstance(value, str) else value.strip().upper() in ("TRUE", "1")
    if isinstance(dtype, T.TimestampType):
        return value if isinstance(value, dt.datetime) else pd.Timestamp(value).to_pydatetime()
    if isinstance(dtype, T.DateType):
        return (value if isinstance(value, dt.datetime) else pd.Timestamp(value)).date()
    return value


def decode_workbooks(batches: Iterator[pd.DataFrame], schema: T.StructType) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: (path, content) rows in, decoded sheet rows out in batches."""
    names = [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    columns = ["file_name", "sheet_name", "row_num", *names]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            book = _Package(bytes(content))
            rows = book.rows()
            header = next(rows, None)
            if header is None:
                continue
            position = {str(h).strip(): i for i, h in enumerate(header) if h is not None and str(h).strip() in types}
            file_name = posixpath.basename(path)
            out = []
            for row_num, values in enumerate(rows, start=1):
                rec = [file_name, book.sheet_name, row_num]
                for n in names:
                    i = position.get(n)
                    rec.append(_convert(values[i], types[n]) if i is not None and i < len(values) else None)
                out.append(rec)
                if len(out) >= BATCH_ROWS:
                    yield pd.DataFrame(out, columns=columns, dtype=object)
                    out = []
            if out:
                yield pd.DataFrame(out, columns=columns, dtype=object)


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.xlsx") -> DataFrame:
    """Rows of every workbook under ``path`` as ``file_name, sheet_name, row_num`` plus the declared columns."""
    out_schema = T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_num", T.LongType()),
        *schema.fields,
    ])
    # Spark packs whole files into read partitions by size, so a folder of many
    # workbooks is decoded by many tasks without shuffling file contents.
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(lambda it: decode_workbooks(it, schema), out_schema)
