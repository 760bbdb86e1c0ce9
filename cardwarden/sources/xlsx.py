"""Parse the first sheet of an XLSX workbook into strings. This runs inside Spark tasks.

Elements are matched by local name because exporters use different XML namespaces.
"""

from __future__ import annotations

import io
import posixpath
import string
import zipfile
import zlib
from collections.abc import Collection, Iterator, Sequence
from contextlib import suppress
from datetime import date, timedelta
from xml.etree import ElementTree

# Exceptions raised when reading a truncated, encrypted or otherwise corrupt workbook.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
TWO_DIGIT_YEARS = range(1969, 2069)


class InvalidWorkbookError(Exception):
    """Raised when a workbook cannot be parsed. The message is the rejection reason."""


def read_columns(
    content: bytes | None, columns: Sequence[str], dates: Collection[str] = ()
) -> list[list[str | None]]:
    """Return the requested columns of each non-blank data row, with None for empty cells.

    Native date cells in the columns listed in ``dates`` are formatted as ``dd.MM.yy``.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            sheet = _Sheet(archive)
            rows = sheet.rows()
            header = {idx: sheet.text(cell) for idx, cell in next(rows, {}).items()}
            positions = [
                [idx for idx, name in header.items() if name == col] for col in columns
            ]
            if any(len(matches) != 1 for matches in positions):
                raise InvalidWorkbookError("bad_header")
            readers = {
                idx: sheet.day if header[idx] in dates else sheet.text
                for (idx,) in positions
            }
            values = (
                [
                    read(cells[idx]) if idx in cells else None
                    for idx, read in readers.items()
                ]
                for cells in rows
            )
            return [row for row in values if any(row)]
    except CORRUPT_WORKBOOK_ERRORS as error:
        raise InvalidWorkbookError("unreadable_file") from error


class _Sheet:
    """Reader for a workbook's first sheet that resolves shared strings and serial dates."""

    def __init__(self, archive: zipfile.ZipFile):
        self.package, self.shared, parts = archive, [], {}
        for rel in _iter_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts[rel.attrib["Id"]] = part
            if rel.attrib["Type"].endswith("/sharedStrings"):
                self.shared = [
                    _rich_text(item) for item in _iter_elements(archive, part, "si")
                ]
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        self.part = parts[
            {_strip_namespace(name): value for name, value in sheet.items()}["id"]
        ]
        uses_1904_epoch = any(
            element.get("date1904") in ("1", "true") for element in workbook
        )
        self.day_zero = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)

    def rows(self) -> Iterator[dict[int, ElementTree.Element]]:
        """Yield the cells of each row, keyed by column number."""
        for row in _iter_elements(self.package, self.part, "row"):
            cells, column = {}, 0
            for cell in row.iterfind("{*}c"):
                column = _column_number(cell.get("r", "")) or column + 1
                cells[column] = cell
            yield cells

    def text(self, cell: ElementTree.Element) -> str | None:
        if cell.get("t") == "inlineStr":
            return (
                "".join(_rich_text(inline) for inline in cell.iterfind("{*}is")) or None
            )
        value = cell.findtext("{*}v")
        return (
            self.shared[int(value)] if value and cell.get("t") == "s" else value
        ) or None

    def day(self, cell: ElementTree.Element) -> str | None:
        """Return the cell text, formatting serial dates in ``TWO_DIGIT_YEARS`` as ``dd.MM.yy``."""
        text = self.text(cell)
        if text and cell.get("t", "n") == "n":
            with suppress(OverflowError, ValueError):
                parsed_date = self.day_zero + timedelta(days=float(text))
                if parsed_date.year in TWO_DIGIT_YEARS:
                    return f"{parsed_date:%d.%m.%y}"
        return text


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if _strip_namespace(element.tag) == name:
                yield element
                element.clear()


def _rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip(string.digits):
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    return number
