"""Workbooks made up for the test, with shared strings, dates as numbers, gaps and missing columns."""

import datetime as dt
import zipfile

from sparkpulse.sources.workbooks import WorkbookReader, read_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _book(path, rows, shared=()):
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {MAIN}><sheets><sheet name="one"/></sheets></workbook>')
        if shared:
            book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>" + "".join(f"<si><r><t>{x}</t></r></si>" for x in shared) + "</sst>")
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")


def _text(ref, value):
    return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'


def test_folder_of_workbooks(spark, tmp_path):
    header = "<row>" + _text("A1", "id") + _text("B1", " name ") + _text("AA1", "seen") + _text("C1", "other") + "</row>"
    _book(tmp_path / "a.xlsx", header + '<row><c r="A2"><v>1</v></c><c r="B2" t="s"><v>1</v></c><c r="AA2"><v>45413.5</v></c></row>'
          '<row><c r="C3"/></row><row><c r="A4"><v>2.0</v></c>' + _text("AA4", "2024-05-01 10:20:30") + "</row>", ["unused", "Zoë"])
    (tmp_path / "more").mkdir()
    _book(tmp_path / "more/b.xlsx", "<row>" + _text("A1", "name") + "</row><row>" + _text("A2", "only") + "</row>")
    _book(tmp_path / "empty.xlsx", "")
    (tmp_path / "notes.txt").write_text("no workbook")
    got = read_workbooks(spark, str(tmp_path), "id long, name string, seen timestamp, absent double")
    noon = dt.datetime(2024, 5, 1, 12)
    rows = got.selectExpr("id", "name", "date_format(seen, 'yyyy-MM-dd HH:mm:ss')", "absent").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(1, "Zoë", str(noon), None), (2, None, "2024-05-01 10:20:30", None), (None, "only", None, None)], key=str)


def test_small_files_share_a_partition(tmp_path):
    for i in range(5):
        _book(tmp_path / f"{i}.xlsx", "")
    size = (tmp_path / "0.xlsx").stat().st_size
    reader = WorkbookReader(None, {"path": f"file:{tmp_path}", "maxPartitionBytes": 2 * size})
    assert [len(part.paths) for part in reader.partitions()] == [2, 2, 1]
