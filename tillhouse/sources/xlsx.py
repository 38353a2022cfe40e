"""Parse the cell values of an .xlsx worksheet as strings, ignoring styles and formulas.

This module runs inside Spark tasks and uses only the standard library, so executors need no extra dependencies.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree


class MissingSheetError(LookupError):
    """Raised when the workbook has no sheet with the requested name."""


def iter_sheet_records(
    workbook: bytes, sheet_name: str, headers: Sequence[str]
) -> Iterator[list[str | None]]:
    """Yield the values for ``headers`` from each data row, with ``None`` for missing cells or headers."""
    with zipfile.ZipFile(io.BytesIO(workbook)) as archive:
        rows = _rows(archive, _find_sheet_part(archive, sheet_name))
        column_by_header = {
            header: column_no for column_no, header in reversed(next(rows, {}).items())
        }
        selected_columns = [column_by_header.get(header) for header in headers]
        for cells in rows:
            yield [cells.get(column_no) for column_no in selected_columns]


def _find_sheet_part(archive: zipfile.ZipFile, name: str) -> str:
    for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    ):
        if sheet.get("name") == name:
            [rel_id] = [
                value for attribute, value in sheet.items() if attribute.endswith("}id")
            ]
            relationships = ElementTree.fromstring(
                archive.read("xl/_rels/workbook.xml.rels")
            )
            target = {rel.get("Id"): rel.get("Target") for rel in relationships}[rel_id]
            return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
    raise MissingSheetError(name)


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Yield each element with local name ``name`` and its namespace, clearing the element after use."""
    with archive.open(part) as xml_file:
        for _, element in ElementTree.iterparse(xml_file):
            if element.tag.endswith("}" + name):
                yield element, element.tag[: -len(name)]
                element.clear()


def _rows(archive: zipfile.ZipFile, part: str) -> Iterator[dict[int, str]]:
    """Yield each non-empty row as a mapping of column number to string value."""
    strings_part = "xl/sharedStrings.xml"
    shared_strings = (
        [_extract_text(*item) for item in _iter_elements(archive, strings_part, "si")]
        if strings_part in archive.namelist()
        else []
    )
    for row, namespace in _iter_elements(archive, part, "row"):
        cells, column_no = {}, 0
        for cell in row.findall(namespace + "c"):
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            inline_string = cell.find(namespace + "is")
            value = cell.findtext(namespace + "v")
            if inline_string is not None:
                value = _extract_text(inline_string, namespace)
            elif value and cell.get("t") == "s":
                value = shared_strings[int(value)]
            if value:
                cells[column_no] = value
        if cells:
            yield cells


def _parse_column_number(cell_ref: str) -> int:
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no


def _extract_text(element: ElementTree.Element, namespace: str) -> str:
    """Extract plain or rich text, decoding the _xHHHH_ escapes used for characters that are invalid in XML."""
    text = "".join(
        run.findtext(namespace + "t", "")
        for run in [element, *element.findall(namespace + "r")]
    )
    if "_x" not in text:
        return text
    unescaped = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return unescaped.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
