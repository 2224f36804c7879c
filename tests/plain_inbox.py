"""Naive, slow reference reader for the inbox table, written independently to verify the library."""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
from dataclasses import dataclass, field
from functools import cache
from xml.dom import minidom

import pyarrow as pa
import pyarrow.parquet as pq

from caseloom.schema import LISTING_COLUMNS, REQUIRED_COLUMNS
from tests.support import arrow_table, run_reference_sql


@dataclass
class File:
    """An inbox file with its status before (``read_status``) and after (``status``) validation."""

    read_status: str
    sha256: str | None = None
    header: list = field(default_factory=list)
    rows: list[dict] = field(default_factory=list)
    status: str | None = None

    @property
    def stored_rows(self) -> list[dict]:
        return self.rows if self.status == "loaded" else []


@cache
def inbox(data_dir: str) -> dict[str, File]:
    """Read and validate every inbox entry, returning the results keyed by path."""
    entries = pq.read_table(f"{data_dir}/inbox_files.parquet").to_pylist()
    files = {entry["file_path"]: _read_file(entry) for entry in entries}
    files_by_id = dict(enumerate(files.values()))
    invalid_cells = run_reference_sql(
        "invalid_cells", data_dir, line_listing=to_listing_table(files_by_id)
    )
    for dataset_id, file in files_by_id.items():
        if file.read_status != "ok":
            file.status = file.read_status
        elif not set(REQUIRED_COLUMNS) <= set(file.header):
            file.status = "missing_columns"
        else:
            file.status = (
                "invalid"
                if dataset_id in invalid_cells["dataset_id"].to_pylist()
                else "loaded"
            )
    return files


def deliveries(data_dir: str) -> list[tuple[int, int, File]]:
    """Return ``(delivery_id, dataset_id, file)`` tuples in ascending delivery ID order."""
    delivery_rows = (
        pq.read_table(f"{data_dir}/deliveries.parquet")
        .sort_by("delivery_id")
        .to_pylist()
    )
    missing_file = File("missing", status="missing")
    return [
        (
            row["delivery_id"],
            row["dataset_id"],
            inbox(data_dir).get(row["file_path"], missing_file),
        )
        for row in delivery_rows
    ]


def to_listing_table(files: dict[int, File]) -> pa.Table:
    """Combine the files' rows into a listing table, using each file's key as its dataset ID."""
    rows = [
        row | {"dataset_id": dataset_id}
        for dataset_id, file in files.items()
        for row in file.rows
    ]
    return arrow_table(
        "line_listing", (row | {"row_order": n} for n, row in enumerate(rows))
    )


def _read_file(entry: dict) -> File:
    content = entry["file_bytes"]
    path = entry["file_path"].lower()
    if entry["is_folder"]:
        return File("not_a_file")
    sha256 = None if content is None else hashlib.sha256(content).hexdigest()
    if not path.endswith((".csv", ".xlsx", ".xls")):
        return File("unsupported", sha256)
    if not content:
        return File("empty", sha256)
    try:
        records = (
            _parse_csv_records(content)
            if path.endswith(".csv")
            else _parse_sheet_records(content)
        )
    except (ValueError, KeyError, zipfile.BadZipFile):
        return File("unparsable", sha256)
    if len(records) < 2:
        return File("empty", sha256)
    header, *body = records
    record_dicts = (
        dict(reversed(list(zip(header, record + [""] * len(header)))))
        for record in body
    )
    rows = [
        {name: cells.get(name) or None for name in LISTING_COLUMNS}
        for cells in record_dicts
    ]
    return File("ok", sha256, header, rows)


def _parse_csv_records(content: bytes) -> list[list[str]]:
    text, position, records, record = content.decode("utf-8-sig") + "\n", 0, [], []
    field_pattern = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!")([^,\n]*?))(,|\r?\n)')
    while position < len(text):
        match = field_pattern.match(text, position)
        if not match:
            raise ValueError("open quote")
        quoted, unquoted, delimiter = match.groups()
        record.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if delimiter != ",":
            if len(record) > 1 or unquoted != "":
                records.append(record)
            record = []
        position = match.end()
    if any(len(record) > len(records[0]) for record in records):
        raise ValueError("long record")
    return records


def _parse_sheet_records(content: bytes) -> list[list[str]]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag_name: str) -> list:
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag_name)

    def get_text(node, tag_name: str) -> str:
        return "".join(
            c.data
            for tag in node.getElementsByTagName(tag_name)
            for c in tag.childNodes
        )

    first_sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute(
        "r:id"
    )
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }[first_sheet_rel_id]
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")]
        if has_shared_strings
        else []
    )

    grid = {}
    for y, row in enumerate(find_elements("xl/" + target.removeprefix("/xl/"), "row")):
        for x, cell in enumerate(row.getElementsByTagName("c")):
            if address := cell.getAttribute("r"):
                x, y = ord(address[0]) - ord("A"), int(address[1:]) - 1
            raw_value = get_text(cell, "v") or get_text(cell, "t")
            if value := (
                shared_strings[int(raw_value)]
                if cell.getAttribute("t") == "s"
                else raw_value
            ):
                grid[y, x] = value
    height, width = (
        max((coords[axis] + 1 for coords in grid), default=0) for axis in (0, 1)
    )
    return [[grid.get((y, x), "") for x in range(width)] for y in range(height)]
