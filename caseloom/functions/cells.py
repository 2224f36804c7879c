"""Expressions that turn the raw text cells of a listing into typed, normalized values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    isnotnull,
    lit,
    lower,
    octet_length,
    overlay,
    regexp_extract_all,
    replace,
    substring,
    when,
    width_bucket,
)

from caseloom.functions.common import as_column, case_when, fill_unknown
from caseloom.functions.text import matches, strip
from caseloom.schema import UNKNOWN

# Conversion factor from each supported age unit to years.
YEARS_PER_UNIT = {"year": 1.0, "month": 1 / 12, "week": 1 / 52.1775, "day": 1 / 365.25}

# Maps each age band to its exclusive upper bound in years.
AGE_BANDS = {"0-17": 18, "18-64": 65, "65-74": 75, "75-84": 85}
OLDEST_AGE_BAND = "85+"

_DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
_EIGHT_DIGIT_DATE_PATTERN = r"(?U)\A\s*+((?!0000)[0-9]{8})\s*+\z"
_LIST_ITEM_PATTERN = r"(?U)[^,\s](?:[^,]*[^,\s])?"


def seriousness(cell: Column) -> Column:
    """Normalize seriousness to 'serious', 'not_serious' or 'unknown'."""
    return fill_unknown(
        case_when(cell, {"serious": "serious", "not serious": "not_serious"})
    )


def expedited(cell: Column) -> Column:
    """Normalize the expedited flag to 'yes', 'no' or 'unknown'."""
    return when(cell.isin("yes", "no"), cell).otherwise(UNKNOWN)


def parse_double(cell: Column | str) -> Column:
    """Parse a double, returning null for non-numeric text and Java forms like 'NaN' or '5d'."""
    return _extract_first_match(cell, _DECIMAL_PATTERN).try_cast("double")


def age_in_years(age: Column | str, unit: Column | str) -> Column:
    """Convert an age to years, returning null if the age or its unit cannot be parsed."""
    unit_variants = as_column(unit), lower(strip(unit))
    return parse_double(age) * coalesce(
        *(case_when(variant, YEARS_PER_UNIT) for variant in unit_variants)
    )


def age_bucket(years: Column) -> Column:
    """Return the age band, or 'unknown' if null. Implausible ages get the first or last band."""
    band = when(years.isNull(), UNKNOWN)
    for label, upper_bound in AGE_BANDS.items():
        band = band.when(years < upper_bound, label)
    return band.otherwise(OLDEST_AGE_BAND)


def parse_date(cell: Column) -> Column:
    """Parse a YYYYMMDD string, returning null if it is not a valid calendar date."""
    digits = coalesce(
        _extract_digits_fast(cell),
        _extract_first_match(cell, _EIGHT_DIGIT_DATE_PATTERN),
    )
    dash = lit("-")
    return overlay(overlay(digits, dash, 7, 0), dash, 5, 0).try_cast("date")


def has_date_format(cell: Column) -> Column:
    """Check for a number with an eight-digit integer part, which need not be a valid date."""
    in_range = width_bucket(parse_double(cell), lit(1e7), lit(1e8), 1).eqNullSafe(1)
    return isnotnull(_extract_digits_fast(cell)) | in_range


def year_month(date: Column) -> Column:
    """Format a date as 'YYYY-MM'."""
    return substring(date.cast("string"), 1, 7)


def split_comma_separated(cell: Column | str) -> Column:
    """Split a cell on commas into trimmed, non-empty items. Null yields an empty array."""
    return matches(coalesce(cell, lit("")), _LIST_ITEM_PATTERN)


def count_commas(cell: Column | str) -> Column:
    """Count the commas in a cell, returning 0 for null."""
    comma_count = octet_length(cell) - octet_length(replace(cell, lit(",")))
    return coalesce(comma_count, lit(0))


def _extract_first_match(cell: Column | str, pattern: str) -> Column:
    return get(regexp_extract_all(cell, lit(pattern), 1), 0)


def _extract_digits_fast(cell: Column) -> Column:
    """Return the cell if it is a plain eight-digit number, avoiding a regex in the common case."""
    return when((octet_length(cell) == 8) & (cell.try_cast("int") >= 10_000_000), cell)
