"""Tests for reading CSV files and workbooks. All malformed files are synthetic."""

from __future__ import annotations

import hashlib
import io
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from caseloom.schema import TERMS
from caseloom.sources import inbox
from caseloom.sources.files import Extent
from tests.support import (
    to_csv_bytes,
    report_row,
    table,
    values,
    workbook,
    to_workbook_bytes,
)

CSV_DIALECT_CASES = [
    (b'\xef\xbb\xbf"a",b\r\n1,2\r\n', [["a", "b"], ["1", "2"]]),
    (b'a,b\n"x,\r\n\ny","go ""no"""', [["a", "b"], ["x,\r\n\ny", 'go "no"']]),
    (b'a,b\n5" high,c:\\\n', [["a", "b"], ['5" high', "c:\\"]]),
    (b'\n\na,b\n\n1\n\r\n,\n""\n \n', [["a", "b"], ["1"], ["", ""], [""], [" "]]),
    (b'a,b\r"x"y"z,2\r', [["a", "b"], ['xy"z', "2"]]),
    (b'"x\n\n,y",a\n1,2', [["x\n\n,y", "a"], ["1", "2"]]),
    ("a\nx\N{LINE SEPARATOR}\x0c\0y".encode(), [["a"], ["x\N{LINE SEPARATOR}\x0c\0y"]]),
]
LONG_FIELD_CASE = (b"a\n" + b"x" * 200_000, [["a"], ["x" * 200_000]])
MALFORMED_CSVS = [
    b'a,b\n1,"open\n',
    b'a\n"x""',
    b"a,b\n1,2,\n",
    b"a\nth\xe9\n",
    b'a,b\n1,"\n\n\n",3',
]


def expand_column_names(text: bytes) -> bytes:
    """Replace the placeholders ``a`` and ``b`` with listing column names."""
    return text.replace(b"a", b"safetyreportid").replace(b"b", b"serious")


def reference_csv_records(content: bytes) -> list[list[str]] | None:
    """Parse the CSV dialect one character at a time. Return None for malformed input."""
    if content.decode(errors="ignore").encode() != content:
        return None
    records, state = [], "between records"
    for character in content.decode("utf-8-sig"):
        if state != "quoted" and character in "\r\n":
            state = "between records"
            continue
        if state == "between records":
            records.append([""])
        if character == '"' and state not in ("plain", "closed"):
            state = "closed" if state == "quoted" else "quoted"
        elif character == "," and state != "quoted":
            records[-1].append("")
            state = "between fields"
        else:
            records[-1][-1] += character
            is_escaped_quote = (state, character) == ("closed", '"')
            state = "quoted" if state == "quoted" or is_escaped_quote else "plain"
    has_extra_fields = any(len(record) > len(records[0]) for record in records)
    return None if state == "quoted" or has_extra_fields else records


def make_extent(content: bytes) -> Extent:
    return Extent(pa.BufferReader(content), 0, len(content))


def test_reference_parser_follows_csv_dialect():
    assert all(
        reference_csv_records(content) == records
        for content, records in [*CSV_DIALECT_CASES, LONG_FIELD_CASE]
    )
    assert all(reference_csv_records(content) is None for content in MALFORMED_CSVS)


def test_error_in_last_byte_range_is_reported_and_rejects_entire_file(spark):
    malformed_endings = {"a.csv": b'"open', "b.csv": b"1,2", "c.csv": b"\xff"}
    files = [
        {
            "file_path": path,
            "is_folder": False,
            "file_bytes": b"serious\n" * 1000 + ending,
        }
        for path, ending in malformed_endings.items()
    ]
    decoded_df = inbox.decode_files(table(spark, "inbox_files", files), part_bytes=500)
    assert values(decoded_df, "file_path", "row_no", "problem") == [
        ("a.csv", 0, "the file ends inside a quoted field"),
        ("b.csv", 0, "a record has more fields than the header"),
        ("c.csv", 0, "byte 8000 is not UTF-8"),
    ]


@pytest.mark.parametrize("part_bytes", [1, 5, 64])
def test_reassembles_header_spanning_multiple_byte_ranges(spark, part_bytes):
    rng = random.Random(part_bytes)
    fields = [
        b"a",
        b"b",
        b'"b"',
        b'"ser"ious',
        b'""a',
        b'b""',
        b'"a"""',
        b" b",
        b"bx",
        b"",
    ]
    fields += [b'"x,b,\na,"', TERMS.encode(), b'"%s"' % TERMS.encode()]
    fields = [
        field if TERMS.encode() in field else expand_column_names(field)
        for field in fields
    ]
    columns = ("safetyreportid", "serious", TERMS)
    files = []
    expected_rows = []
    for index in range(120):
        header = b",".join(rng.choices(fields, k=5))
        content = (
            rng.choice([b"", b"\n\r", b"\xef\xbb\xbf"])
            + header
            + expand_column_names(b"\nb,a,3,4,5")
        )
        files.append(
            {"file_path": f"{index:03}.csv", "is_folder": False, "file_bytes": content}
        )
        names, cells = reference_csv_records(content)
        expected_cells = [
            cells[names.index(name)] if name in names else None for name in columns
        ]
        expected_rows.append((files[-1]["file_path"], *expected_cells))
    decoded_df = inbox.decode_files(
        table(spark, "inbox_files", files), part_bytes=part_bytes
    )
    assert (
        values(inbox.select_data_rows(decoded_df), "file_path", *columns)
        == expected_rows
    )


def test_sheet_rows_are_streamed_and_discarded_on_trailing_corruption(spark):
    row_xml = "<row><c><is><t>serious</t></is></c></row>"
    valid_bytes = workbook(row_xml * 30_000)
    corrupt_bytes = workbook(row_xml * 30_000 + "<row>")
    tracemalloc.start()
    type_counts = Counter(
        min(record)
        for record in inbox.inspect_workbook(make_extent(corrupt_bytes), with_rows=True)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert type_counts == {"cells": 29_999, "problem": 1} and peak_memory < 1 << 20

    contents = {"whole.xlsx": valid_bytes, "damaged.xlsx": corrupt_bytes}
    files = [
        {"file_path": p, "is_folder": False, "file_bytes": c}
        for p, c in contents.items()
    ]
    decoded_df = inbox.decode_files(table(spark, "inbox_files", files))
    assert values(decoded_df.groupBy("file_path", "status").count()) == [
        ("damaged.xlsx", "unparsable", 1),
        ("whole.xlsx", None, 29_999),
        ("whole.xlsx", "ok", 1),
    ]


def test_resolves_columns_from_each_file_header(spark):
    contents = {
        "a.csv": b"extra,occurcountry,safetyreportid,occurcountry\nx,NA, 07,second\ny\n",
        "b.csv": b'safetyreportid,Occurcountry\n"",NaN\n',
    }
    files = [
        {"file_path": p, "is_folder": False, "file_bytes": c}
        for p, c in contents.items()
    ]
    rows_df = inbox.select_data_rows(
        inbox.decode_files(table(spark, "inbox_files", files))
    )
    assert values(rows_df, "file_path", "row_no", "safetyreportid", "occurcountry") == [
        ("a.csv", 1, " 07", "NA"),
        ("a.csv", 2, None, None),
        ("b.csv", 1, None, None),
    ]


@pytest.mark.parametrize("source", ["folder", "archive"])
@pytest.mark.parametrize("name", ["large.csv", "large.xlsx"])
def test_large_file_is_decoded_by_multiple_tasks(spark, tmp_path, source, name):
    cells = ['two\n"lines",\n\n', "\ufeffé", None, '5" tall']
    rows = [report_row(id=str(n), terms=cells[n % 4]) for n in range(1, 2001)]
    serialize = to_csv_bytes if name.endswith(".csv") else to_workbook_bytes
    content = serialize(rows, [TERMS, "safetyreportid"])
    if source == "folder":
        (tmp_path / name).write_bytes(content)
        source_args = table(spark, "deliveries", [{"file_path": name}]), str(tmp_path)
    else:
        file = {"file_path": name, "is_folder": False, "file_bytes": content}
        source_args = table(spark, "inbox_files", [file]), None

    decoded_df = inbox.decode_files(*source_args, part_bytes=999).withColumn(
        "task", spark_partition_id()
    )
    actual = values(
        inbox.select_data_rows(decoded_df), "row_no", "safetyreportid", TERMS, "task"
    )
    assert [row[:3] for row in actual] == [
        (n, str(n), cells[n % 4]) for n in range(1, 2001)
    ]
    assert len({row[3] for row in actual}) > 4
    for summaries_df in (
        inbox.select_file_summaries(decoded_df),
        inbox.audit_files(*source_args, hashed=True),
    ):
        expected_summary = ("ok", hashlib.sha256(content).hexdigest(), 2000)
        assert values(summaries_df, "status", "sha256", "n_rows") == [expected_summary]
