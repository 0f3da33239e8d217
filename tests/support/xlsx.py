"""Helpers for building .xlsx files cell by cell."""

import io
from collections.abc import Iterable, Sequence
from string import ascii_uppercase
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

from closebook.catalog import DATA_SHEET, SHEET_HEADERS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Styles by index: general, built-in date, custom date, and currency with quoted date format letters.
STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
<numFmt numFmtId="165" formatCode="[Red]#,##0.00 &quot;USD&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCell(NamedTuple):
    """A cell specified by the attributes and content of its XML element."""

    attributes: str
    content: str


def make_sheet_xml(rows: Iterable[Sequence]) -> str:
    """Build worksheet XML starting at cell A1, omitting None cells and all-None rows."""
    column_letters = [
        prefix + letter for prefix in ("", "A", "B") for letter in ascii_uppercase
    ]
    row_elements = []
    for row_no, values in enumerate(rows, start=1):
        cells = [
            (column, _to_raw_cell(v))
            for column, v in zip(column_letters, values)
            if v is not None
        ]
        cells_xml = "".join(
            f'<c r="{column}{row_no}" {c.attributes}>{c.content}</c>'
            for column, c in cells
        )
        row_elements.append(f'<row r="{row_no}">{cells_xml}</row>' if cells_xml else "")
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{"".join(row_elements)}</sheetData></worksheet>'


def make_workbook(
    sheets: dict[str, str], shared_strings: Sequence[str] = (), options: str = ""
) -> bytes:
    """Build an .xlsx file from worksheet XML keyed by sheet name and shared string XML."""
    parts = [
        ("worksheet", f"worksheets/s{n}.xml", xml)
        for n, xml in enumerate(sheets.values())
    ]
    strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    parts.append(("styles", "styles.xml", STYLES_XML))
    parts.append(
        (
            "sharedStrings",
            "texts.xml",
            f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>',
        )
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(s)} r:id="r{n}"/>' for n, s in enumerate(sheets)
    )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        archive.writestr(
            "_rels/.rels", _links([("officeDocument", "/xl/workbook.xml", "")])
        )
        archive.writestr("xl/_rels/workbook.xml.rels", _links(parts))
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{options}'
            f"<sheets>{sheets_xml}</sheets></workbook>",
        )
        for _, target, xml in parts:
            archive.writestr(f"xl/{target}", xml)
    return buffer.getvalue()


def make_deal_sheet(
    deals: Iterable[dict | None], headers: dict[str, str] = SHEET_HEADERS
) -> str:
    """Build data sheet XML. Deals default to Closed Won in May; None produces a blank row."""
    defaults = {"stage": "Closed Won", "eom": "2026-05-31"}
    rows = [
        [] if deal is None else list(map((defaults | deal).get, headers))
        for deal in deals
    ]
    return make_sheet_xml([["Deal"], list(headers.values()), *rows])


def make_deal_workbook(
    deals: Iterable[dict | None], headers: dict[str, str] = SHEET_HEADERS
) -> bytes:
    return make_workbook({DATA_SHEET: make_deal_sheet(deals, headers)})


def _to_raw_cell(value) -> RawCell:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, bool):
        return RawCell('t="b"', f"<v>{value:d}</v>")
    if isinstance(value, str):
        return RawCell(
            't="inlineStr"', f'<is><t xml:space="preserve">{escape(value)}</t></is>'
        )
    return RawCell("", f"<v>{value}</v>")


def _links(parts: Sequence[tuple[str, str, str]]) -> str:
    relationships = (
        f'<Relationship Id="r{n}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target, _) in enumerate(parts)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'
