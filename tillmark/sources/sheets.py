"""Stream cell text from the first sheet of an XLSX workbook. Type conversion and validation happen in Spark."""

import io
import posixpath
import re
import string
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from functools import lru_cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

_PLAIN_NUMBER_PATTERN = re.compile(r"[1-9][0-9]*(\.[0-9]*[1-9])?")
_NUMBER_PATTERN = re.compile(
    r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\s*", re.ASCII
)
# XML cannot contain control characters, so workbooks escape them, and a literal "_x", as _xHHHH_.
_ESCAPE_PATTERN = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

# XML parts up to this size are parsed in a single call to avoid per-element Python overhead.
_WHOLE_PART_BYTES = 2**20
_VALUE_CACHE_SIZE = 4096

# A cell's text, and whether the workbook stores it as a number.
Cell = tuple[str, bool]


def plain_number(text: str) -> str:
    """Normalize a number to have no exponent, padding or, for integers, fraction. Other text is unchanged."""
    if _PLAIN_NUMBER_PATTERN.fullmatch(text) or not _NUMBER_PATTERN.fullmatch(text):
        return text
    number = Decimal(text)
    integral = number.to_integral_value()
    return format(integral if integral == number else number, "f")


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    return number


class FirstSheetReader:
    """Reader for the first sheet in tab order, which may not be the first one in the archive."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = self._links("")["officeDocument"]
        workbook = ElementTree.fromstring(self._archive.read(workbook_path))
        relationships = self._links(workbook_path)
        self._namespace = workbook.tag.removesuffix("workbook")

        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        (relationship_id,) = (
            value for name, value in first_sheet.attrib.items() if name.endswith("}id")
        )
        self._path = relationships[relationship_id]
        self.counts_from_1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in workbook.findall("{*}workbookPr")
        )
        shared_items = (
            self._elements(relationships["sharedStrings"], "si")
            if "sharedStrings" in relationships
            else ()
        )
        self._shared_strings = [self._text(item) for item in shared_items]

    def rows(self) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield each row's number and its non-empty cells keyed by column number. Both numbers are 1-based."""
        row_number = 0
        cell_tag = self._namespace + "c"
        value_tag = self._namespace + "v"
        # Cache the conversions, since column letters and most numbers repeat across rows.
        parse_column = lru_cache(_VALUE_CACHE_SIZE)(_column_number)
        normalize_number = lru_cache(_VALUE_CACHE_SIZE)(plain_number)
        for row in self._elements(self._path, "row"):
            row_number = int(row.get("r", row_number + 1))
            column_number = 0
            cells = {}
            if not 0 < row_number < 2**31:
                raise ValueError(f"Impossible row number {row_number}")
            for cell in row.findall(cell_tag):
                cell_ref = cell.get("r")
                kind = cell.get("t", "n")
                value = cell.findtext(value_tag, "")
                column_number = (
                    parse_column(cell_ref.rstrip(string.digits))
                    if cell_ref
                    else column_number + 1
                )
                if text := (
                    normalize_number(value)
                    if kind == "n"
                    else self._cell_text(cell, kind, value)
                ):
                    cells[column_number] = text, kind == "n"
            yield row_number, cells

    def _cell_text(self, cell: Element, kind: str, value: str) -> str:
        match kind:
            case "s" if value:
                return self._shared_strings[int(value)]
            case "inlineStr":
                return "".join(map(self._text, cell.findall(self._namespace + "is")))
            case "b" if value:
                return "TRUE" if value == "1" else "FALSE"
            case "d":
                return value.replace("T", " ")
            case _:
                return value

    def _text(self, item: Element) -> str:
        """Concatenate and unescape plain text and rich text runs, ignoring phonetic hints."""
        text = item.findtext(self._namespace + "t", "")
        for run in item.findall(self._namespace + "r"):
            text += run.findtext(self._namespace + "t", "")
        return (
            _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _elements(self, path: str, name: str) -> Iterator[Element]:
        tag = self._namespace + name
        with self._archive.open(path) as part:
            if self._archive.getinfo(path).file_size <= _WHOLE_PART_BYTES:
                yield from ElementTree.parse(part).iter(tag)
                return
            for _, element in ElementTree.iterparse(part):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _links(self, path: str) -> dict[str, str]:
        """Return the archive paths of a part's relationship targets, keyed by both relationship ID and type."""
        directory, name = posixpath.split(path)
        rels_xml = self._archive.read(
            posixpath.join(directory, "_rels", f"{name}.rels")
        )
        relationships = {}
        for rel in ElementTree.fromstring(rels_xml):
            target = posixpath.normpath(
                posixpath.join(directory, rel.attrib["Target"])
            ).lstrip("/")
            relationships[rel.attrib["Id"]] = relationships[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return relationships
