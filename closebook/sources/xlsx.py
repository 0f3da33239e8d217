"""Read stored cell values from an .xlsx file (ECMA-376) using the standard library.

Spark has no reader for the format, so this is the only ingestion step that runs in Python.
"""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

# Exceptions that reading a truncated, encrypted or otherwise corrupt file can raise.
CORRUPT_FILE_ERRORS = (
    ArithmeticError,
    BadZipFile,
    EOFError,
    ElementTree.ParseError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    zlib.error,
)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_CHUNK_BYTES = 4096

# A cell's text and a flag that is true for numeric and boolean cells.
Cell = tuple[str, bool]


class Workbook:
    """An open .xlsx file. ``sheets`` maps sheet names to archive paths, in workbook order."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        if self._archive.testzip() is not None:
            raise BadZipFile("a part fails its checksum")
        workbook_part = self._links("")["officeDocument"]
        root = self._tree(workbook_part)
        self._tag = root.tag.removesuffix("workbook")
        self._parts = self._links(workbook_part)
        self.sheets = {
            sheet.attrib["name"]: self._parts[_attribute(sheet, "id")]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
        }
        uses_1904_epoch = any(
            options.get("date1904") in ("1", "true")
            for options in root.iterfind("{*}workbookPr")
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        strings_part = self._parts.get("sharedStrings")
        self._strings = (
            list(map(self._text, self._children(strings_part, "*")))
            if strings_part
            else []
        )
        self._date_styles = self._find_date_styles()

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield each row's number and its non-empty cells keyed by column number, both 1-based."""
        row_no = 0
        to_column_number = cache(_column_letters_to_number)
        for row in self._children(self.sheets[sheet], f"*/{self._tag}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            cells = {}
            column_no = 0
            for element in row:
                letters = element.get("r", "").rstrip("0123456789")
                column_no = to_column_number(letters) if letters else column_no + 1
                if (cell := self._cell(element))[0]:
                    cells[column_no] = cell
            yield row_no, cells

    def _cell(self, element: ElementTree.Element) -> Cell:
        cell_type = element.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, element.findall(self._tag + "is"))), False
        raw_value = element.findtext(self._tag + "v")
        if not raw_value:
            return "", False
        if cell_type == "s":
            return self._strings[int(raw_value)], False
        if cell_type == "d":
            return f"{datetime.fromisoformat(raw_value):%Y-%m-%d %H:%M:%S}", False
        if cell_type == "n" and element.get("s", "0") in self._date_styles:
            return self._moment(float(raw_value)), False
        if cell_type == "b":
            return ("1" if raw_value in ("1", "true") else "0"), True
        return (raw_value, True) if cell_type == "n" else (_unescape(raw_value), False)

    def _moment(self, days: float) -> str:
        # The 1900 date system includes a nonexistent 29 February 1900, offsetting earlier dates.
        if self._epoch.year < 1900 and 0 < days < 60:
            days += 1
        try:
            timestamp = self._epoch + timedelta(milliseconds=round(days * 86_400_000))
        except OverflowError:
            return "#VALUE!"
        return timestamp.isoformat(" ", "seconds")

    def _text(self, element: ElementTree.Element) -> str:
        """Extract plain or rich text, excluding phonetic hints."""
        text = element.findtext(self._tag + "t", "")
        for run in element.findall(self._tag + "r"):
            text += run.findtext(self._tag + "t", "")
        return _unescape(text)

    def _find_date_styles(self) -> set[str]:
        if "styles" not in self._parts:
            return set()
        styles = self._tree(self._parts["styles"])
        is_date_format = {str(fmt_id): True for fmt_id in _DATE_FORMAT_IDS}
        for custom_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERALS.sub("", custom_fmt.get("formatCode", "")).lower()
            is_date_format[custom_fmt.get("numFmtId")] = any(
                letter in code for letter in "ymdhs"
            )
        fmt_ids = (
            style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(index)
            for index, fmt_id in enumerate(fmt_ids)
            if is_date_format.get(fmt_id)
        }

    def _links(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._tree(posixpath.join(folder, "_rels", f"{name}.rels")):
            path = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = path
        return targets

    def _tree(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _children(self, part: str, path: str) -> Iterator[ElementTree.Element]:
        """Yield an element's children incrementally to avoid loading a whole sheet into memory."""
        builder = ElementTree.TreeBuilder()
        wrapper = builder.start("holder", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(part) as source:
            while chunk := source.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in wrapper.findall(path):
                    # The last child may not be fully parsed yet.
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from wrapper.iterfind(f"{path}/*")


def _attribute(element: ElementTree.Element, name: str) -> str:
    return {key.rpartition("}")[2]: value for key, value in element.items()}[name]


def _column_letters_to_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
