"""Read the cells of a single `.xlsx` worksheet inside a Spark task.

The styles part is never opened, so corrupt styles are harmless and dates are returned as Excel serial numbers.
"""

import posixpath
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree


def sheet_rows(content: BinaryIO, sheet_name: str | None) -> Iterator[dict]:
    """Yield sheet_no, sheet, row_no and cells for each non-empty row of `sheet_name`, or of the first sheet if None."""
    with zipfile.ZipFile(content) as archive:
        relationships = list(
            ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        )
        parts_by_id = {rel.get("Id"): _resolve_part_name(rel) for rel in relationships}
        sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
            "{*}sheets/{*}sheet"
        )
        sheet_names = [sheet.get("name") for sheet in sheets]
        if sheet_name is not None and sheet_name not in sheet_names:
            raise LookupError(f"no sheet named {sheet_name!r}")
        index = 0 if sheet_name is None else sheet_names.index(sheet_name)
        rel_id = next(
            value for name, value in sheets[index].items() if name.endswith("}id")
        )
        shared_strings = [
            _text(item)
            for rel in relationships
            if rel.get("Type", "").endswith("/sharedStrings")
            and _resolve_part_name(rel) in archive.namelist()
            for item in _iter_elements(archive, _resolve_part_name(rel), "si")
        ]
        row_no = 0
        for row in _iter_elements(archive, parts_by_id[rel_id], "row"):
            row_no = int(row.get("r") or row_no + 1)
            if cells := _parse_row_cells(row, shared_strings):
                yield {
                    "sheet_no": index + 1,
                    "sheet": sheet_names[index],
                    "row_no": row_no,
                    "cells": cells,
                }


def _resolve_part_name(link: ElementTree.Element) -> str:
    return posixpath.normpath(posixpath.join("/xl", link.get("Target"))).lstrip("/")


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Stream the XML elements whose local tag is `name`, clearing each after use to free memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == name:
                yield element
                element.clear()


def _text(item: ElementTree.Element) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic hints."""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    runs = [item, *item.findall(namespace + "r")]
    return "".join(run.findtext(namespace + "t", "") for run in runs)


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> list[str | None]:
    """Return cell values as strings, from column A through the last non-empty cell."""
    namespace = row.tag.removesuffix("row")
    values: dict[int, str] = {}
    column_no = 0
    for cell in row.findall(namespace + "c"):
        column_no = _column_number(cell.get("r", "")) or column_no + 1
        inline_string = cell.find(namespace + "is")
        value = (
            cell.findtext(namespace + "v")
            if inline_string is None
            else _text(inline_string)
        )
        if value and cell.get("t") == "s":
            value = shared_strings[int(value)]
        elif value and cell.get("t") == "b":
            value = str(value == "1")
        if value:
            values[column_no] = value
    return [values.get(column_no) for column_no in range(1, max(values, default=0) + 1)]


def _column_number(address: str) -> int:
    letters = address.rstrip("0123456789")
    if len(letters) > 3:
        raise ValueError(f"bad cell address {address!r}")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters.upper()))
    )
