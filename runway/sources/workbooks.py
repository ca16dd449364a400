"""Reading workbook files (``.xlsx``) into untouched sheet rows.

A workbook is a ZIP archive of XML files. Tasks read it with the standard library,
row by row, so memory follows the file's compressed size and not its number of
rows. A file is read to its end before its first row is given out, so a file that
breaks off half-way gives no rows at all.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.sources.sheets import ENTITIES, LINEAGE, SHEET_COLUMNS

FILES_PER_TASK = 16
_ROWS = 4096
# Number formats that every workbook knows as dates or times, by their id.
DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
SCHEMA = "entity string, source_file string, source_row_num long, cell_values array<string>, refused string"


class Refused(ValueError):
    """Why a file gives no rows."""


def _tag(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _text(element: ElementTree.Element) -> str:
    """The text of a string item: all its runs, without reading aids."""
    if _tag(element) == "rPh":
        return ""
    own = element.text or "" if _tag(element) == "t" else ""
    return own + "".join(map(_text, element))


def _unescaped(text: str) -> str:
    """Characters that XML can't hold are written as _x and four hexadecimal digits."""
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text)


def plain_number(value: str) -> str:
    """A stored number as a decimal without an exponent or zeros at its end."""
    text = format(Decimal(repr(float(value))), "f")
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text == "-0" else text


def date_text(value: str) -> str:
    """A day count of the 1900 date system, to the nearest second."""
    days = Decimal(value)
    # The system counts a 29 February 1900, which there never was.
    start = datetime(1899, 12, 30) if days >= 60 else datetime(1899, 12, 31)
    return (start + timedelta(seconds=int(days * 86400 + Decimal("0.5")))).strftime("%Y-%m-%d %H:%M:%S")


def _column(reference: str) -> int:
    number = 0
    for letter in reference.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - 64
    return number - 1


class Workbook:
    """One open workbook file."""

    def __init__(self, content: bytes):
        self.files = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.files.namelist())
        book, links = (ElementTree.fromstring(self.files.read(f"xl/{n}")) for n in ("workbook.xml", "_rels/workbook.xml.rels"))
        targets = {link.get("Id"): link.get("Target") for link in links}
        self.sheets: dict[str, str] = {}
        for sheet in (s for s in book.iter() if _tag(s) == "sheet"):
            target = targets[next(v for k, v in sheet.attrib.items() if k.endswith("}id"))]
            self.sheets.setdefault(sheet.get("name").strip().lower(), target[1:] if target.startswith("/") else f"xl/{target}")
        shared = ElementTree.fromstring(self.files.read("xl/sharedStrings.xml")) if "xl/sharedStrings.xml" in names else []
        self.strings = [_unescaped(_text(item)) for item in shared]
        self.dates = self._date_styles() if "xl/styles.xml" in names else set()

    def _date_styles(self) -> set[int]:
        """Cell styles that show a number as a date or time."""
        styles = ElementTree.fromstring(self.files.read("xl/styles.xml"))
        dates = set(DATE_FORMATS)
        for own in (e for e in styles.iter() if _tag(e) == "numFmt"):
            # Quoted, escaped and bracketed parts are shown as they are.
            letters = re.sub(r'"[^"]*"|\\.|\[(?!h+\]|m+\]|s+\])[^]]*\]', "", own.get("formatCode").lower())
            (dates.add if re.search("[dmyhs]", letters) else dates.discard)(int(own.get("numFmtId")))
        used = next((e for e in styles if _tag(e) == "cellXfs"), [])
        return {i for i, style in enumerate(used) if int(style.get("numFmtId", 0)) in dates}

    def _value(self, cell: ElementTree.Element) -> str | None:
        parts = {_tag(e): e for e in cell}
        if "f" in parts and parts["f"].text:
            return "=" + parts["f"].text
        kind, value = cell.get("t", "n"), parts["v"].text if "v" in parts else None
        if kind == "inlineStr":
            return _unescaped(_text(parts["is"])) if "is" in parts else None
        if value is None:
            return None
        if kind == "s":
            return self.strings[int(value)]
        if kind == "b":
            return "TRUE" if value == "1" else "FALSE"
        if kind != "n":
            return _unescaped(value)
        return date_text(value) if int(cell.get("s", 0)) in self.dates else plain_number(value)

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, str | None]]]:
        """Number and cells (by column from 0) of every stored row."""
        number, data = 0, None
        with self.files.open(self.sheets[sheet]) as file:
            for event, element in ElementTree.iterparse(file, ("start", "end")):
                if event == "start":
                    data = element if _tag(element) == "sheetData" else data
                elif _tag(element) == "row":
                    number, cells, place = int(element.get("r", number + 1)), {}, -1
                    for cell in (e for e in element if _tag(e) == "c"):
                        place = _column(cell.get("r")) if cell.get("r") else place + 1
                        cells[place] = self._value(cell)
                    yield number, cells
                    data.clear()

    def data_rows(self, entity: str) -> Iterator[tuple[int, list[str | None]]]:
        """Rows 2 to the last stored one, with the business columns in their order.

        Rows that are not stored have only missing values.
        """
        if entity not in self.sheets:
            raise Refused(f"no sheet {entity}")
        columns, last = None, 1
        for number, cells in self.rows(entity):
            if columns is None:
                names: dict[str, int] = {}
                for place, name in sorted(cells.items()) if number == 1 else ():
                    names.setdefault((name or "").strip().lower(), place)
                missing = [c for c in SHEET_COLUMNS[entity] if c not in names]
                if missing:
                    raise Refused(f"sheet {entity} has no column {', '.join(missing)}")
                columns = [names[c] for c in SHEET_COLUMNS[entity]]
                continue
            for absent in range(last + 1, number):
                yield absent, [None] * len(columns)
            yield number, [cells.get(c) for c in columns]
            last = number
        if columns is None:
            raise Refused(f"sheet {entity} is empty")


def refusal(name: str, content: bytes | None) -> str | None:
    """Why a file cannot be loaded, or None if all of it can be read."""
    if name.rpartition("/")[2].startswith("~$"):
        return "editor lock file"
    try:
        book = Workbook(content or b"")
        for entity in ENTITIES:
            for _ in book.data_rows(entity):
                pass
    except Refused as reason:
        return str(reason)
    # Whatever a broken file makes the readers raise, it stops only this file.
    except Exception as error:
        return f"not a readable workbook: {type(error).__name__}"
    return None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.string()]
    names = ["entity", *LINEAGE, "cell_values", "refused"]
    batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)
    for files in batches:
        for i in range(len(files)):
            name, content = files["source_file"][i].as_py(), files["content"][i].as_py()
            reason = refusal(name, content)
            if reason is not None:
                yield batch([(None, name, None, None, reason)])
                continue
            book, rows = Workbook(content), []
            for entity in ENTITIES:
                for number, values in book.data_rows(entity):
                    rows.append((entity, name, number, values, None))
                    if len(rows) == _ROWS:
                        yield batch(rows)
                        rows = []
            if rows:
                yield batch(rows)


def read_workbooks(files: DataFrame) -> DataFrame:
    """``entity, source_file, source_row_num, cell_values, refused`` of workbook files.

    ``files`` has ``source_file`` and ``content``. Every row of the four sheets of
    an accepted file is a row, with ``refused`` NULL. A refused file is one row with
    its reason. Sheet names and headers are compared trimmed and without regard to
    case; other sheets and columns are ignored, and of two equal names the first
    counts. Without files there are no rows.
    """
    tasks = max(1, -(-files.count() // FILES_PER_TASK))
    return files.select("source_file", "content").repartition(tasks, "source_file").mapInArrow(_read, SCHEMA)


def sheet_of(rows: DataFrame, entity: str) -> DataFrame:
    """The rows of one sheet in the form of a sheet table."""
    columns = [F.col("cell_values")[i].alias(c) for i, c in enumerate(SHEET_COLUMNS[entity])]
    return rows.filter(F.col("entity") == entity).select(*LINEAGE, *columns)
