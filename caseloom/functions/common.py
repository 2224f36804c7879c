"""General-purpose column expression helpers."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    struct,
    timestamp_diff,
    transform,
    when,
)

from caseloom.schema import UNKNOWN


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def fill_null(value: Column | str, default: Any) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return coalesce(value, lit(default))


def fill_unknown(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 'unknown'."""
    return fill_null(value, UNKNOWN)


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a typed column that Spark constant-folds to a literal."""
    return from_json(lit(json.dumps(value)), data_type)


def strings(values: Iterable[str]) -> Column:
    """Build a string array literal."""
    return typed_literal(list(values), "array<string>")


def case_when(selector: Column, branches: Mapping[Any, Any]) -> Column:
    """Return the branch whose key equals ``selector``, or null if none matches."""
    case_expr = when(lit(False), None)
    for key, value in branches.items():
        case_expr = case_expr.when(selector == key, value)
    return case_expr


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if array lambdas in ``func`` use it."""
    return transform(array(value), lambda bound: func(bound))[0]


def explode_key_values(
    values: Mapping[str, Column], key_col: str, value_col: str
) -> Column:
    """Explode a mapping into one row per entry, with columns ``key_col`` and ``value_col``."""
    entries = [
        struct(lit(key).alias(key_col), column.alias(value_col))
        for key, column in values.items()
    ]
    return inline(array(*entries))


def epoch_micros(timestamp: Column | str) -> Column:
    """Return wall-clock microseconds since the Unix epoch, regardless of the session time zone."""
    return timestamp_diff(
        "MICROSECOND", lit("1970-01-01").cast("timestamp_ntz"), timestamp
    )
