"""Build XLSX test files covering the format variants that spreadsheet applications produce."""

import io
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

from tillmark.schemas import EXPORT_COLUMN_MAPPING

HEADER = tuple(EXPORT_COLUMN_MAPPING)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """The XML of a cell from its attributes on, such as ``t="b"><v>1</v>``."""


def _relationships_xml(*relationships: tuple[str, str]) -> str:
    elements = [
        f'<Relationship Id="r{n}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    ]
    return (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'
    )


def _rich_text_xml(text: str) -> str:
    halves = (text[: len(text) // 2], text[len(text) // 2 :])
    runs = [escape(half).replace("\r", "_x000D_") for half in halves]
    return (
        "".join(f"<r><t>{run}</t></r>" for run in runs)
        + "<rPh><t>reading aid</t></rPh>"
    )


def workbook(
    rows: Sequence[Sequence],
    shared_strings: bool = True,
    from_1904: bool = False,
    named_cells: bool = True,
    sheet_end: str = "</sheetData></worksheet>",
) -> bytes:
    """Build an XLSX workbook with ``rows`` in its first tab, which is not the first sheet in the ZIP archive."""
    string_table: list[str] = []
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def serialize_cell(value: object) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, str) and shared_strings:
            string_table.append(f"<si>{_rich_text_xml(value)}</si>")
            return f't="s"><v>{len(string_table) - 1}</v>'
        if isinstance(value, str):
            return f't="inlineStr"><is><t>{escape(value, {chr(13): "&#13;"})}</t></is>'
        if isinstance(value, datetime):
            value = (value - epoch) / timedelta(days=1)
        return ">" if value is None else f"><v>{value}</v>"

    def serialize_row(row_number: int, row: Sequence) -> str:
        if not named_cells:
            return f"<row>{''.join(f'<c {serialize_cell(value)}</c>' for value in row)}</row>"
        cells = [
            f'<c r="{chr(65 + column)}{row_number}" {serialize_cell(value)}</c>'
            for column, value in enumerate(row)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>' if cells else ""

    rows_xml = "".join(
        serialize_row(row_number, row) for row_number, row in enumerate(rows, 1)
    )
    parts = {
        "_rels/.rels": _relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/><sheets><sheet name="Lines" sheetId="2" r:id="r1"/>'
        '<sheet name="Drafts" sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": "<unfinished draft",
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}{sheet_end}',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(string_table)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
