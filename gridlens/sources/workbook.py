"""Reading spreadsheet workbooks (.xlsx) as a distributed Spark job.

Spark has no workbook source, so the files are listed with the `binaryFile` source and each
workbook's first sheet is decoded on the executors by `mapInPandas` with the standard library's
zip and XML readers. Many workbooks spread over many tasks; nothing passes through the Spark driver.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell values of the first sheet as text, row by row.

    Missing cells and cells without a value are None; a text cell holding empty text is ''.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(zf.read(_first_sheet_path(zf)))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str | None] = {}
        next_col = 0
        for cell in row.findall("m:c", _NS):
            ref = cell.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else next_col
            next_col = col + 1
            kind = cell.get("t")
            if kind == "inlineStr":
                node = cell.find("m:is", _NS)
                value = _text_of(node) if node is not None else None
            else:
                v = cell.find("m:v", _NS)
                raw = v.text if v is not None else None
                if raw is None:
                    value = None
                elif kind == "s":
                    value = shared[int(raw)]
                elif kind == "b":
                    value = "TRUE" if raw == "1" else "FALSE"
                else:
                    value = raw
            values[col] = value
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def workbook_scan(spark: SparkSession, folder: str, names: Sequence[str],
                  glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook in `folder`, header row dropped.

    Columns are named by position with `names`, whatever the header says; all values are text and
    empty cells read as null.
    """
    names = list(names)
    # Ship this module's decoding functions with the task, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = StructType([StructField(n, StringType(), True) for n in names])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[list[str | None]] = []
            for content in batch["content"]:
                for r in first_sheet_rows(bytes(content))[1:]:
                    out.append((r + [None] * len(names))[: len(names)])
            yield pd.DataFrame(out, columns=names, dtype=object)

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select("content").mapInPandas(decode, schema)
