"""Expressions that format numbers, lists and Markdown tables for display.

``label_counts`` arguments are arrays of ``struct<label, n>`` sorted by label.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    format_number,
    get,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from caseloom.functions.common import as_column


def text(*parts: Column | str) -> Column:
    """Concatenate columns and strings, treating each ``str`` as a literal, not a column name."""
    return concat(*map(lit, parts))


def lines(*parts: Column | str) -> Column:
    """Join strings and string arrays with newlines, skipping nulls."""
    return concat_ws("\n", *map(lit, parts))


def join_paragraphs(*parts: Column | str) -> Column:
    """Join paragraphs with the blank line that Markdown requires, skipping nulls."""
    return concat_ws("\n\n", *map(lit, parts))


def count(n: Column | str) -> Column:
    """Format a count with thousands separators. Most need none and skip the slow formatter."""
    n = as_column(n)
    return when((n >= 0) & (n < 1000), n.cast("string")).otherwise(format_number(n, 0))


def format_signed(n: Column) -> Column:
    """Format a number with an explicit sign, such as '+0' or '-1200'."""
    return text(when(n >= 0, "+").otherwise(""), n.cast("string"))


def format_percentage(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage with one decimal place, or '0.0' if the denominator is zero.

    ``format_number`` applies half-even rounding to the double's exact value, which neither
    ``round`` nor ``bround`` does.
    """
    return format_number(
        coalesce(try_divide(numerator * 100.0, denominator), lit(0.0)), 1
    )


def sort_by_count(label_counts: Column | str) -> Column:
    """Sort items by count descending, then by label."""

    def to_sort_key(item: Column) -> Column:
        return struct((-item["n"]).alias("key"), item["label"].alias("label"))

    def from_sort_key(item: Column) -> Column:
        return struct(item["label"].alias("label"), (-item["key"]).alias("n"))

    return transform(sort_array(transform(label_counts, to_sort_key)), from_sort_key)


def with_deltas(label_counts: Column | str) -> Column:
    """Add a ``delta`` field to each item with the change in count from the previous item."""

    def add_delta(item: Column, index: Column) -> Column:
        previous_count = coalesce(get(label_counts, index - 1)["n"], lit(0))
        return item.withField("delta", item["n"] - previous_count)

    return transform(label_counts, add_delta)


def format_comma_list(
    items: Column | str, format_item: Callable[[Column], Column]
) -> Column:
    """Apply ``format_item`` to each item and join the results with commas."""
    return array_join(transform(items, lambda item: format_item(item)), ", ")


def format_bullet_list(items: Column | str) -> Column:
    """Format items as a Markdown bullet list."""
    return lines(transform(items, lambda item: text("- ", item)))


def format_table_row(cells: Sequence[Column]) -> Column:
    """Format one Markdown table row. Cells are not escaped."""
    return text("| ", concat_ws(" | ", *cells), " |")


def format_table_header(headers: Sequence[str]) -> Column:
    """Return the header and separator rows of a Markdown table."""
    rows = (headers, ["---"] * len(headers))
    return lit([f"| {' | '.join(cells)} |" for cells in rows])


def table(
    headers: Sequence[str],
    items: Column | str,
    to_cells: Callable[[Column], Sequence[Column]],
) -> Column:
    """Return the lines of a Markdown table with one row per item."""
    return concat(
        format_table_header(headers),
        transform(items, lambda item: format_table_row(to_cells(item))),
    )
