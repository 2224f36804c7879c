"""Column names, keys and allowed values for adverse-event line listings and their reviews."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

CASE_ID = "safetyreportid"
TERMS = "patient_reaction_reactionmeddrapt"
OUTCOMES = "patient_reaction_reactionoutcome"

CASE_KEY = ["dataset_id", CASE_ID]
SECTION_KEY = ["dataset_id", "section_name"]

UNKNOWN = "unknown"

# Columns of a section's review entry, and the default status for unreviewed sections.
ENTRY_COLUMNS = ("status", "reviewer_notes", "edited_text")
PENDING = "pending"

# Columns required in every listing.
REQUIRED_COLUMNS = (
    "safetyreportid",
    "serious",
    "fulfillexpeditecriteria",
    "patient_patientsex",
    "patient_patientonsetage",
    "patient_patientonsetageunit",
    "occurcountry",
    "primarysource_reportercountry",
    "receivedate",
    "receivedateformat",
    "patient_reaction_reactionmeddrapt",
    "patient_reaction_reactionoutcome",
    "primarysource_qualification",
)

# Optional yes/no columns for the seriousness criteria.
CRITERIA_COLUMNS = (
    "seriousnessdeath",
    "seriousnesslifethreatening",
    "seriousnesshospitalization",
    "seriousnessdisabling",
    "seriousnesscongenitalanomali",
    "seriousnessother",
)

LISTING_COLUMNS = REQUIRED_COLUMNS + CRITERIA_COLUMNS

# Allowed values for each categorical column.
DOMAINS = {
    "serious": ("serious", "not serious"),
    "fulfillexpeditecriteria": ("yes", "no"),
    "patient_patientsex": ("female", "male"),
    "primarysource_qualification": (
        "physician",
        "pharmacist",
        "other health professional",
        "consumer or non-health professional",
    ),
    **dict.fromkeys(CRITERIA_COLUMNS, ("yes", "no")),
}


class SchemaError(ValueError):
    """Raised when an input table is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` if any of ``columns`` is missing."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")
    return df


def require_listing(listing: DataFrame) -> DataFrame:
    """Return ``listing`` unchanged, or raise ``SchemaError`` if required columns are missing."""
    return require_columns(
        listing, ("dataset_id", "row_order", *REQUIRED_COLUMNS), "the listing"
    )
