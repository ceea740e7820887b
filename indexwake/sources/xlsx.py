"""The cell values of a sheet in an xlsx file (ECMA-376). Runs inside tasks, a file at a time."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import NamedTuple
from xml.etree import ElementTree

Value = str | float | datetime | None

# The last row that the file format allows.
MAX_ROW_NUMBER = 1_048_576

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class Cell(NamedTuple):
    """A cell's typed ``value``, and its ``text`` as the file stores it."""

    value: Value
    text: str


class Workbook:
    """An xlsx file held in memory."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        main = dict(self._related_parts("").values())["officeDocument"]
        parts = self._related_parts(main)
        book = self._parse(main)

        self._tabs = []
        for tab in book.iterfind("{*}sheets/{*}sheet"):
            attributes = {name.rpartition("}")[2]: value for name, value in tab.items()}
            self._tabs.append((attributes["name"], parts[attributes["id"]][1]))

        shared = dict(parts.values()).get("sharedStrings")
        items = (
            self._parse(shared).iterfind("{*}si")
            if shared in self._archive.namelist()
            else ()
        )
        self._shared_texts = [_extract_text(item) for item in items]

        settings = book.find("{*}workbookPr")
        self._from_1904 = settings is not None and settings.get("date1904") in (
            "1",
            "true",
        )

    def find_sheet(self, sheet: str | int) -> str | None:
        """The part that stores a sheet, chosen by exact name or by position in tab order."""
        for position, (name, part) in enumerate(self._tabs):
            if sheet in (name, position):
                return part
        return None

    def rows(self, part: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Each stored row's number, from 1, with its values by column number."""
        number = 0
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith("}row"):
                    number = int(element.get("r", number + 1))
                    if not 0 < number <= MAX_ROW_NUMBER:
                        raise ValueError(f"A sheet cannot have a row {number}")
                    yield number, dict(self._cells(element))
                    element.clear()

    def serial_to_datetime(self, serial: float) -> datetime | None:
        """A day serial in this workbook's date system, to the second; ``None`` if out of range."""
        epoch = datetime(1904, 1, 1) if self._from_1904 else datetime(1899, 12, 30)
        if not self._from_1904 and 0 < serial < 60:
            # The 1900 system counts a 29 February that the year did not have.
            serial += 1
        try:
            return epoch + timedelta(seconds=round(serial * 86_400))
        except (OverflowError, ValueError):
            return None

    def _cells(self, row: ElementTree.Element) -> Iterator[tuple[int, Cell]]:
        namespace, column = row.tag.removesuffix("row"), 0
        for cell in row.findall(namespace + "c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            kind = cell.get("t", "n")
            stored = cell.findtext(namespace + "v")
            if kind == "inlineStr":
                text = "".join(map(_extract_text, cell.findall(namespace + "is")))
                yield column, Cell(text, text)
            elif stored and kind != "e":
                value = self._value(kind, stored)
                yield column, Cell(value, stored if kind in ("n", "b", "d") else value)

    def _value(self, kind: str, stored: str) -> Value:
        match kind:
            case "n":
                return float(stored)
            case "s":
                return self._shared_texts[int(stored)]
            case "b":
                return "TRUE" if stored == "1" else "FALSE"
            case "d":
                return datetime.fromisoformat(stored).replace(tzinfo=None)
            case _:
                return _unescape(stored)

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _related_parts(self, part: str) -> dict[str, tuple[str, str]]:
        """The kind and the archive name of every part that ``part`` points to, by link id."""
        folder, name = posixpath.split(part)
        return {
            link.attrib["Id"]: (
                posixpath.basename(link.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(folder, link.attrib["Target"])
                ).lstrip("/"),
            )
            for link in self._parse(posixpath.join(folder, "_rels", f"{name}.rels"))
        }


def _extract_text(item: ElementTree.Element) -> str:
    """Plain or rich text, without phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    runs = [item, *item.findall(namespace + "r")]
    return _unescape("".join(run.findtext(namespace + "t", "") for run in runs))


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda found: chr(int(found[1], 16)), text)


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter.upper()) - ord("A") + 1
    return number
