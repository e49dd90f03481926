"""Spreadsheet workbooks (``.xlsx``) as a Spark data source.

``spark.read.format("workbook").schema(...).load(folder)`` reads the first
sheet of every workbook in a folder on storage that the driver and all
executors can open. Small files share a partition, and a sheet is parsed row by
row, so its size does not matter for memory.
"""

from __future__ import annotations

import datetime as dt
import re
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from xml.etree import ElementTree

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)\d+")
# Dates are stored as days since this one.
_DAY_ZERO = dt.datetime(1899, 12, 30, tzinfo=dt.timezone.utc)
BATCH_ROWS = 10_000


def _column_index(letters: str) -> int:
    n = 0
    for letter in letters:
        n = n * 26 + (ord(letter) - 64)
    return n - 1


def _first_sheet(book: zipfile.ZipFile) -> str:
    first = ElementTree.fromstring(book.read("xl/workbook.xml")).find(f"{_MAIN}sheets/{_MAIN}sheet")
    if first is not None and "xl/_rels/workbook.xml.rels" in book.namelist():
        for link in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")):
            if link.get("Id") == first.get(_REL):
                target = link.get("Target").lstrip("/")
                return target if target.startswith("xl/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def _elements(book: zipfile.ZipFile, name: str, parent: str, child: str) -> Iterator[ElementTree.Element]:
    """The ``child`` elements of ``parent``, each forgotten once the next is asked for."""
    with book.open(name) as stream:
        around = None
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start" and element.tag == _MAIN + parent:
                around = element
            elif event == "end" and element.tag == _MAIN + child:
                yield element
                around.clear()


def _texts(element: ElementTree.Element) -> str:
    return "".join(part.text or "" for part in element.iter(f"{_MAIN}t"))


def sheet_rows(file) -> Iterator[list[str | None]]:
    """Cell texts of the first sheet, row by row; empty cells are None and
    numbers stay as their stored text."""
    with zipfile.ZipFile(file) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_texts(item) for item in _elements(book, "xl/sharedStrings.xml", "sst", "si")]
        for row in _elements(book, _first_sheet(book), "sheetData", "row"):
            cells: dict[int, str | None] = {}
            for cell in row.findall(f"{_MAIN}c"):
                place = _CELL_REF.match(cell.get("r", ""))
                value = cell.findtext(f"{_MAIN}v")
                if cell.get("t") == "inlineStr":
                    value = _texts(cell)
                elif cell.get("t") == "s" and value is not None:
                    value = shared[int(value)]
                cells[_column_index(place[1]) if place else len(cells)] = value or None
            yield [cells.get(i) for i in range(max(cells, default=-1) + 1)]


def _timestamp(text: str) -> dt.datetime:
    try:
        return _DAY_ZERO + dt.timedelta(seconds=round(float(text) * 86400))
    except ValueError:
        found = dt.datetime.fromisoformat(text)
        return found if found.tzinfo else found.replace(tzinfo=dt.timezone.utc)


def _parser(kind: T.DataType) -> Callable[[str], object]:
    if isinstance(kind, T.IntegralType):
        return lambda text: int(text) if text.lstrip("-").isdigit() else int(float(text))
    if isinstance(kind, T.FractionalType) and not isinstance(kind, T.DecimalType):
        return float
    if isinstance(kind, T.TimestampType):
        return _timestamp
    if isinstance(kind, T.DateType):
        return lambda text: _timestamp(text).date()
    if isinstance(kind, T.BooleanType):
        return lambda text: text.lower() in ("1", "true")
    if isinstance(kind, T.StringType):
        return str
    raise ValueError(f"workbooks cannot be read as {kind.simpleString()}")


@dataclass
class WorkbookFiles(InputPartition):
    paths: list[str]


class WorkbookReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict):
        self.schema = schema
        self.folder = re.sub("^file:/+", "/", options["path"])
        self.most_bytes = int(options.get("maxPartitionBytes", 64 << 20))

    def partitions(self) -> list[WorkbookFiles]:
        store, folder = fs.FileSystem.from_uri(self.folder)
        found = [f for f in store.get_file_info(fs.FileSelector(folder, recursive=True)) if f.path.endswith(".xlsx")]
        groups, size = [], self.most_bytes
        for file in sorted(found, key=lambda f: f.path):
            if size + file.size > self.most_bytes:
                groups.append(WorkbookFiles([]))
                size = 0
            groups[-1].paths.append(file.path)
            size += file.size
        return groups or [WorkbookFiles([])]

    def read(self, partition: WorkbookFiles) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.folder)
        parsers = [_parser(field.dataType) for field in self.schema]
        kinds = to_arrow_schema(self.schema)

        def batch(rows: list[list]) -> pa.RecordBatch:
            columns = [pa.array(column, kind.type) for column, kind in zip(zip(*rows), kinds)]
            return pa.RecordBatch.from_arrays(columns, schema=kinds)

        for path in partition.paths:
            with store.open_input_file(path) as file:
                rows, found = sheet_rows(file), []
                header = {(name or "").strip(): i for i, name in enumerate(next(rows, []))}
                places = [header.get(name, len(header)) for name in self.schema.names]
                for row in rows:
                    if any(value is not None for value in row):
                        texts = [row[i] if i < len(row) else None for i in places]
                        found.append([None if text is None else parse(text) for parse, text in zip(parsers, texts)])
                    if len(found) == BATCH_ROWS:
                        yield batch(found)
                        found = []
                if found:
                    yield batch(found)


class WorkbookSource(DataSource):
    """The first row of each sheet names its columns; those that the schema lacks
    are left out, and those that a sheet lacks are NULL. Empty cells are NULL and
    empty rows are skipped. Times are UTC, written as text or as dates of the sheet."""

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def reader(self, schema: T.StructType) -> WorkbookReader:
        return WorkbookReader(schema, self.options)


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The workbooks of ``folder`` as one table with the given schema."""
    spark.dataSource.register(WorkbookSource)
    return spark.read.format("workbook").schema(schema).load(folder)
