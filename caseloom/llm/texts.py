"""Shared helpers for corpus operators: document keys and size-bounded Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, struct, translate, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from caseloom.functions.common import fill_null

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1024

ID_COLUMNS = ("doc_id",)
PACKED_COLUMNS = ("doc_id", "text", "others")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return fill_null(column, "")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a non-null key that sorts by id and distinguishes different texts with the same id."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def get_passthrough_columns(
    carry: Sequence[str], result_columns: Sequence[str]
) -> list[str]:
    """Return the columns in ``carry`` whose names do not collide with a result column."""
    return [name for name in carry if name.lower() not in result_columns]


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows or rewrites texts, preserving all columns of ``docs``.

    ``transform`` receives and returns ``PACKED_COLUMNS``, so other input columns cannot collide
    with its intermediate columns.
    """
    core_columns = ("doc_id", "text")
    aliases = [
        name if name in core_columns else f"c{i}" for i, name in enumerate(docs.columns)
    ]
    others_struct = struct(*(alias for alias in aliases if alias != "text")).alias(
        "others"
    )
    transformed = transform(docs.toDF(*aliases).select("doc_id", "text", others_struct))
    return transformed.select("text", "others.*").select(*aliases).toDF(*docs.columns)


def map_slices(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence[Any]],
    result_ddl: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compute`` to slices of ``inputs``, returning the ``carry`` columns and its results.

    ``compute`` takes one Arrow array per input and returns one sequence per field in
    ``result_ddl``, all of the same length. Each call receives about ``SLICE_BYTES`` of the first
    input, or a single value that exceeds that limit.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough = get_passthrough_columns(carry, result_schema.names)
    names = passthrough + result_schema.names
    types = [to_arrow_type(field.dataType) for field in result_schema]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch, batch.column(len(passthrough))):
                result_arrays = map(
                    pa.array, compute(*batch_slice.columns[len(passthrough) :]), types
                )
                yield pa.record_batch(
                    [*batch_slice.columns[: len(passthrough)], *result_arrays], names
                )

    aliased_inputs = [column.alias(f"_input_{i}") for i, column in enumerate(inputs)]
    schema = StructType([*df.select(*passthrough).schema, *result_schema])
    return df.select(*passthrough, *aliased_inputs).mapInArrow(process_batches, schema)


def slices(batch: pa.RecordBatch, values: pa.Array) -> Iterator[pa.RecordBatch]:
    """Split a batch by the byte size of ``values``, which must be non-null strings or numeric lists."""
    if pa.types.is_list(values.type):
        sizes = pc.list_value_length(values).to_numpy() * np.int64(8)
    else:
        sizes = pc.binary_length(values).to_numpy()
    cumulative_sizes = np.cumsum(
        np.maximum(sizes, SLICE_BYTES // SLICE_ROWS), dtype=np.int64
    )
    start = 0
    while start < len(cumulative_sizes):
        limit = (cumulative_sizes[start - 1] if start else 0) + SLICE_BYTES
        stop = max(int(np.searchsorted(cumulative_sizes, limit, "right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()
