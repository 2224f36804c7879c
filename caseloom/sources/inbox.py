"""Read delivered CSV files and workbooks into a single table of raw string cells.

Spark's CSV source is unsuitable here: it matches columns by position while headers vary by sender,
it cannot reject a whole file, and it reads a file with quoted line breaks in a single task.
Files are read in three steps instead:

1. Files are *inspected* in chunks. CSV files are split into byte ranges, inspected in parallel.
2. The chunk results are aggregated into one status per file. An audit stops here.
3. The ranges of the readable files are aligned to record boundaries and parsed in parallel.

A zipped worksheet is not splittable, so its rows are emitted during inspection and kept only if
the workbook turns out to be readable. In both formats, each cell is parsed at most once.

Input files are distinct rows with a ``file_path``. Rows from an archive table also have
``is_folder`` and ``file_bytes``. Files in a folder can be of any size and are opened directly by
the tasks, using ``stored_as`` as the name if that column exists.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    overlay,
    sequence,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseloom.functions.common import strings
from caseloom.schema import LISTING_COLUMNS
from caseloom.session import pickle_module_by_value, repartition_evenly
from caseloom.sources import csv_ranges
from caseloom.sources.csv_ranges import Reading, inspect_range
from caseloom.sources.files import Extent, Folder, write_files, qualify_path
from caseloom.sources.formats import DAMAGE, cells_at, csv_columns, workbook_records
from caseloom.sources.scratch import materialize, new_scratch_path

pickle_module_by_value(__name__)

PART_BYTES = 4 << 20
ROWS_PER_PART = 10_000

# Spark config key for a comma-separated list of strings that senders use to represent null.
NULL_MARKERS_KEY = "spark.caseloom.nullMarkers"

FILE_COLUMNS = ("status", "problem", "sha256", "header", "n_rows")

# Location of a file's content: `size` bytes starting at `offset` in the stored file `name`.
_LOCATION_SCHEMA = "is_folder boolean, name string, offset bigint, size bigint"
# A chunk is a CSV byte range, a worksheet row or a workbook summary.
_CHUNK_SCHEMA = (
    "start bigint, status string, problem string, sha256 string, cells array<string>, "
    + csv_ranges.READINGS
)
_COLUMN_INDEX_FIELDS = [f"place_of_{column}" for column in LISTING_COLUMNS]


def has_suffix(*suffixes: str, path: str = "file_path") -> Column:
    """Check whether the file path has one of the given extensions, ignoring case."""
    return col(path).rlike(rf"(?i)\.(?:{'|'.join(suffixes)})\z")


def unpack_archive(archive_df: DataFrame, folder: str) -> DataFrame:
    """Extract archived files to a folder and return each ``file_path`` with its ``stored_as`` name.

    Files are named by the hash of their path so that the names are valid on any file system.
    """
    hashed_path = overlay(sha2("file_path", 256), lit("/"), 3, 0)
    files_df = archive_df.where(~col("is_folder") & isnotnull("file_bytes")).select(
        struct("file_path", hashed_path.alias("stored_as")).alias("names"),
        hashed_path.alias("file_path"),
        "file_bytes",
    )
    return write_files(files_df, folder).select("names.*")


def audit_files(
    files_df: DataFrame,
    folder: str | None = None,
    part_bytes: int = PART_BYTES,
    hashed: bool = False,
) -> DataFrame:
    """Return one row per file, like ``select_file_summaries``, without parsing CSV cells."""
    chunks_df = _inspect_files(
        *_locate_files(files_df, folder), part_bytes, hashed, with_rows=False
    )
    return _summarize_files(csv_ranges.resolve(chunks_df))


def decode_files(
    files_df: DataFrame,
    folder: str | None = None,
    part_bytes: int = PART_BYTES,
    hashed: bool = True,
) -> DataFrame:
    """Parse each file based on its extension, keeping all input columns except the content.

    Each file produces a summary row with ``row_no`` 0 and the ``FILE_COLUMNS``. Files with status
    'ok' also produce data rows, starting at ``row_no`` 1. ``part_bytes`` does not affect the result.

    Empty cells and cells matching a marker configured under ``NULL_MARKERS_KEY`` become null.
    There are no default markers, since 'NA' is also a country code.

    SHA-256 cannot be parallelized, so it is the only step where one task reads an entire CSV file.
    The hash is null when ``hashed`` is false.
    """
    located_df, location = _locate_files(files_df, folder)
    chunks_df = materialize(
        _inspect_files(located_df, location, part_bytes, hashed, with_rows=True)
    )
    ranges_df = csv_ranges.resolve(chunks_df.where("not is_row").drop("cells"))
    parts_df = csv_ranges.whole_records(_filter_readable_ranges(ranges_df))
    rows_df = _read_csv_rows(parts_df, location).union(_extract_sheet_rows(chunks_df))
    summaries_df = _summarize_files(ranges_df).withColumn(
        "row_no", lit(0).cast("bigint")
    )
    data_df = rows_df.select("file.*", "row_no", *LISTING_COLUMNS)
    if null_markers := files_df.sparkSession.conf.get(NULL_MARKERS_KEY, ""):
        data_df = data_df.replace(null_markers.split(","), None, list(LISTING_COLUMNS))
    return summaries_df.unionByName(data_df, allowMissingColumns=True)


def select_data_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the data rows of the readable files."""
    return decoded_df.where("row_no > 0").drop(*FILE_COLUMNS)


def select_file_summaries(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file with its status, hash, listing columns (``header``) and row count."""
    return decoded_df.where("row_no = 0").drop("row_no", *LISTING_COLUMNS)


def inspect_workbook(file: Extent, with_rows: bool) -> Iterator[dict[str, Any]]:
    """Lazily yield one chunk per data row if ``with_rows`` is set, then the workbook summary."""
    try:
        records = workbook_records(file.whole())
        header, row_no = next(records, []), 0
        column_indices = [
            header.index(name) if name in header else None for name in LISTING_COLUMNS
        ]
        for row_no, cells in enumerate(cells_at(column_indices, records), start=1):
            if with_rows:
                yield {"start": row_no, "cells": cells}
        yield {
            "if_plain": Reading(n_records=row_no + 1, places_in_first=column_indices)
        }
    except DAMAGE as exc:
        yield {"problem": str(exc)}


def _locate_files(files_df: DataFrame, folder: str | None) -> tuple[DataFrame, str]:
    """Return each ``file`` with its ``stored`` location, along with the base folder.

    Archive contents are concatenated into a few scratch files so that any task can read them.
    """
    spark = files_df.sparkSession
    metadata_df = files_df.drop("is_folder", "file_bytes", "stored_as")
    location = (
        qualify_path(spark, folder) if folder else new_scratch_path(spark, "contents")
    )
    path_column = "stored_as" if "stored_as" in files_df.columns else "file_path"
    source_columns = [path_column] if folder else ["is_folder", "file_bytes"]
    keyed_df = files_df.select(
        struct(*metadata_df.columns).alias("file"), *source_columns
    )
    schema = StructType(
        [keyed_df.schema["file"], *StructType.fromDDL(_LOCATION_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def locate_in_folder(root: Folder, batch: pa.RecordBatch) -> list:
        folder_flags, sizes = zip(*map(root.describe, batch[path_column].to_pylist()))
        return [folder_flags, batch[path_column], [0] * len(batch), sizes]

    def stage_archive_batch(root: Folder, batch: pa.RecordBatch) -> list:
        contents = batch["file_bytes"].cast(pa.large_binary())
        scratch_name = uuid.uuid4().hex
        _, offsets, data = contents.buffers()
        root.write(scratch_name, data or b"")
        starts = np.frombuffer(offsets, np.int64)[contents.offset :][: len(batch)]
        return [
            batch["is_folder"],
            [scratch_name] * len(batch),
            starts,
            pc.binary_length(contents),
        ]

    def locate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = Folder(location)
        locate = locate_in_folder if folder else stage_archive_batch
        for batch in filter(len, batches):
            yield pa.record_batch(
                [batch["file"], *locate(root, batch)], schema=arrow_schema
            )

    location_struct = struct(*schema.names[1:]).alias("stored")
    return (
        keyed_df.mapInArrow(locate_batches, schema).select("file", location_struct),
        location,
    )


def _inspect_files(
    located_df: DataFrame, location: str, part_bytes: int, hashed: bool, with_rows: bool
) -> DataFrame:
    """Inspect all files and return their chunks, emitted incrementally in size-bounded batches."""
    file_format = when(has_suffix("csv", path="file.file_path"), "csv")
    file_format = file_format.when(
        has_suffix("xlsx", "xls", path="file.file_path"), "workbook"
    )
    last_byte = greatest(when(file_format == "csv", col("stored.size") - 1), lit(0))
    start = explode(sequence(lit(0), last_byte, lit(part_bytes))).alias("start")
    schema = StructType([*located_df.schema, *StructType.fromDDL(_CHUNK_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = Folder(location)
        buffer = []
        buffer_size = 0
        for file_range in (row for batch in batches for row in batch.to_pylist()):
            for chunk in _inspect_range(
                file_range, root, part_bytes, hashed, with_rows
            ):
                buffer.append(file_range | chunk)
                buffer_size += sum(map(len, filter(None, chunk.get("cells", ()))))
                if len(buffer) >= ROWS_PER_PART or buffer_size >= part_bytes:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    ranges_df = repartition_evenly(
        located_df.select("*", file_format.alias("kind"), start), "file", "start"
    )
    return ranges_df.mapInArrow(inspect_batches, schema).withColumn(
        "is_row", isnotnull("cells")
    )


def _inspect_range(
    file_range: dict[str, Any],
    root: Folder,
    part_bytes: int,
    hashed: bool,
    with_rows: bool,
) -> Iterator[dict[str, Any]]:
    """Yield the chunks for one byte range. The first range also reports file-level results."""
    (is_folder, name, offset, size), start = (
        file_range["stored"].values(),
        file_range["start"],
    )
    if is_folder is not False:
        yield {"status": "not_a_file" if is_folder else "missing"}
        return
    with root.open(name) as source:
        file = Extent(source, offset, size or 0)
        if hashed and not start and size is not None:
            yield {"start": -1, "sha256": file.sha256()}
        if not file_range["kind"] or not size:
            yield {"status": "empty" if file_range["kind"] else "unsupported"}
        elif file_range["kind"] == "workbook":
            yield from inspect_workbook(file, with_rows)
        else:
            yield inspect_range(file, start, start + part_bytes, LISTING_COLUMNS)


@cache
def _file_aggregates() -> dict[str, Column]:
    """Build the expressions that aggregate resolved ranges into file-level results."""
    commas_before = col("commas_before")
    column_indices = col("places")
    return {
        **{name: F.max(name) for name in ("status", "sha256", "n_fields", "width")},
        **{
            name: F.min(commas_before + column_indices[i])
            for i, name in enumerate(_COLUMN_INDEX_FIELDS)
        },
        "problem": min_by("problem", when(isnotnull("problem"), col("start"))),
        "ends_quoted": max_by("ends_quoted", "start"),
        "all_records": F.sum("n_records"),
    }


@cache
def _file_status_columns() -> dict[str, Column]:
    """Derive ``problem``, ``status`` and column indices (``places``) from the file aggregates."""
    error_message = coalesce(
        "problem",
        when(col("ends_quoted"), "the file ends inside a quoted field"),
        when(
            col("width") > col("n_fields"), "a record has more fields than the header"
        ),
    )
    parse_status = when(isnotnull(error_message), "unparsable").when(
        col("all_records") > 1, "ok"
    )
    status = coalesce("status", parse_status.otherwise("empty"))
    return {
        "problem": error_message,
        "status": status,
        "places": array(*_COLUMN_INDEX_FIELDS),
    }


def _summarize_files(ranges_df: DataFrame) -> DataFrame:
    aggregated_df = ranges_df.groupBy("file").agg(
        *(expr.alias(name) for name, expr in _file_aggregates().items())
    )
    header = F.filter(
        strings(LISTING_COLUMNS), lambda _, i: isnotnull(get("places", i))
    )
    is_ok = col("status") == "ok"
    n_rows = col("all_records") - 1
    summary_columns = {"header": when(is_ok, header), "n_rows": when(is_ok, n_rows)}
    return (
        aggregated_df.withColumns(_file_status_columns())
        .withColumns(summary_columns)
        .select("file.*", *FILE_COLUMNS)
    )


def _filter_readable_ranges(ranges_df: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file")
    aggregates = {
        name: expr.over(file_window) for name, expr in _file_aggregates().items()
    }
    return (
        ranges_df.withColumns(aggregates)
        .withColumns(_file_status_columns())
        .where("status = 'ok'")
    )


def _read_csv_rows(parts_df: DataFrame, location: str) -> DataFrame:
    """Parse record-aligned CSV ranges into data rows of ``file``, ``row_no`` and cells."""
    cells_ddl = ", ".join(f"{column} string" for column in LISTING_COLUMNS)
    schema = StructType(
        [parts_df.schema["file"], *StructType.fromDDL(f"row_no bigint, {cells_ddl}")]
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = Folder(location)
        for batch in batches:
            tables, buffer_size = [], 0
            for i, part in enumerate(batch.drop_columns("file").to_pylist()):
                table = _parse_csv_part(part, root)
                file_column = batch["file"].take(np.full(len(table), i))
                tables.append(table.add_column(0, "file", file_column))
                buffer_size += part["end"] - part["first_record"]
                if buffer_size >= PART_BYTES or i == len(batch) - 1:
                    yield from pa.concat_tables(tables).combine_chunks().to_batches()
                    tables, buffer_size = [], 0

    end = coalesce("end", "stored.size").alias("end")
    required_columns = [
        "file",
        "stored",
        "places",
        "first_record",
        end,
        "records_before",
        "n_records",
    ]
    data_parts_df = parts_df.where("records_before + n_records > 1").select(
        *required_columns
    )
    return repartition_evenly(data_parts_df, "file", "first_record").mapInArrow(
        decode_batches, schema
    )


def _parse_csv_part(part: dict[str, Any], root: Folder) -> pa.Table:
    """Parse one record-aligned range into ``row_no`` and listing columns, skipping the header."""
    _, name, offset, size = part["stored"].values()
    with root.open(name) as source:
        content = Extent(source, offset, size).read(part["first_record"], part["end"])
    columns = csv_columns(content, part["places"])
    if not columns or len(columns[0]) != part["n_records"]:
        raise OSError(f"{name} changed while it was being read")
    row_numbers = part["records_before"] + np.arange(part["n_records"])
    table = pa.table([row_numbers, *columns], ["row_no", *LISTING_COLUMNS])
    return table if part["records_before"] else table.slice(1)


def _extract_sheet_rows(chunks_df: DataFrame) -> DataFrame:
    """Return the file, row number and cells for each row of the fully readable workbooks."""
    is_workbook = ~has_suffix("csv", path="file.file_path")
    readable_workbooks_df = chunks_df.where(
        is_workbook & isnotnull("if_plain.n_records")
    )
    cell_exprs = [f"nullif(cells[{i}], '')" for i in range(len(LISTING_COLUMNS))]
    rows_df = chunks_df.where("is_row").join(readable_workbooks_df, "file", "left_semi")
    return repartition_evenly(
        rows_df.selectExpr("file", "start", *cell_exprs), "file", "start"
    )
