"""Read and write review states: one JSON document per dataset, with an entry per section.

States are stored as rows of ``dataset_id`` and ``state_json``, or as ``<dataset_id>.json`` files.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    forall,
    format_string,
    from_json,
    get,
    inline_outer,
    is_variant_null,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    reverse,
    schema_of_variant,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from caseloom.functions import display
from caseloom.functions.common import once, fill_null
from caseloom.schema import ENTRY_COLUMNS, PENDING, SECTION_KEY
from caseloom.session import force_evaluation, repartition_evenly
from caseloom.sources.files import fetch_files, write_files, list_root_entries

# Valid statuses for a saved entry.
STATUSES = ("pending", "approved", "flagged", "edited", "analysis_approved")

# Variants preserve the JSON type and distinguish an explicit null from a missing field.
_ENTRY_SCHEMA = (
    "struct<section:variant,status:variant,reviewer_notes:variant,edited_text:variant>"
)
_ENVELOPE_SCHEMA = f"states array<struct<reviews:map<string,{_ENTRY_SCHEMA}>>>, closed string, corrupt string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_states(files_df: DataFrame) -> DataFrame:
    """Parse ``state_json`` into an ``entries`` column, which is null if the state is unreadable.

    One invalid entry invalidates the whole state, since its approvals can no longer be determined.
    """
    return files_df.select("dataset_id", "state_json", _entries().alias("entries"))


def explode_state_entries(states_df: DataFrame) -> DataFrame:
    """Explode the readable states into one row per entry."""
    entries_df = states_df.select("dataset_id", inline_outer("entries"))
    return entries_df.filter(isnotnull("section_name"))


def unreadable_states(states_df: DataFrame) -> DataFrame:
    """Return the states that failed to parse, with their raw JSON."""
    return states_df.filter(isnull("entries")).select("dataset_id", "state_json")


def serialize_states(entries_df: DataFrame) -> DataFrame:
    """Serialize entries to one ``state_json`` per dataset, in the format ``parse_states`` reads."""
    entry = struct(coalesce("section", "section_name").alias("section"), *ENTRY_COLUMNS)
    reviews = map_from_entries(sort_array(collect_list(struct("section_name", entry))))
    document = to_json(
        struct(reviews.alias("reviews")),
        {"pretty": "true", "ignoreNullFields": "false"},
    )
    return entries_df.groupBy("dataset_id").agg(document.alias("state_json"))


def read_state_files(
    spark: SparkSession, folder: str, datasets_df: DataFrame | None = None
) -> DataFrame:
    """Read all state files in a folder, or skip listing it and read only those for ``datasets_df``.

    Files that are not valid UTF-8 are treated as empty.
    """
    if datasets_df is None:
        dataset_id = substring_index("file_path", ".", 1).try_cast("bigint")
        listed_df = list_root_entries(spark, folder).withColumn(
            "dataset_id", dataset_id
        )
        datasets_df = listed_df.filter(
            isnotnull("dataset_id") & (col("file_path") == _state_file_name())
        )
    paths_df = repartition_evenly(
        datasets_df.select("dataset_id", _state_file_name().alias("file_path")),
        "file_path",
    )
    text = fill_null(try_validate_utf8(col("file_bytes").cast("string")), "")
    files_df = fetch_files(paths_df, folder).filter(isnotnull("file_bytes"))
    return files_df.select("dataset_id", text.alias("state_json"))


def write_state_files(states_df: DataFrame, folder: str) -> None:
    """Create or overwrite one file per state. Each file is written atomically."""
    content = col("state_json").cast("binary").alias("file_bytes")
    files_df = repartition_evenly(states_df, "dataset_id").select(
        _state_file_name().alias("file_path"), content
    )
    force_evaluation(write_files(files_df, folder))


def write_changed_states(
    before_df: DataFrame, after_df: DataFrame, folder: str
) -> None:
    """Write the state file of each dataset with new or changed entries in ``after_df``."""
    compare_columns = [*SECTION_KEY, *ENTRY_COLUMNS]
    changed_df = (
        after_df[compare_columns]
        .subtract(before_df[compare_columns])
        .select("dataset_id")
    )
    write_state_files(
        serialize_states(after_df.join(changed_df, "dataset_id", "left_semi")), folder
    )


def _state_file_name() -> Column:
    return format_string("%s.json", "dataset_id")


@cache
def _entries() -> Column:
    def parse_entries(saved: Column) -> Column:
        all_valid = forall(
            saved, lambda item: fill_null(_is_valid_entry(item["value"]), False)
        )
        return when(all_valid, transform(saved, _parse_entry))

    def unwrap_envelope(envelope: Column) -> Column:
        reviews = get(envelope["states"], 0)["reviews"]
        is_reviews_missing = ~array_contains(json_object_keys("state_json"), "reviews")
        is_well_formed = (
            (envelope["closed"] == checksum)
            & (json_object_keys(envelope_json) == lit(["states", "closed"]))
            & envelope["corrupt"].isNull()
            & (size(envelope["states"]) == 1)
        )
        entries = coalesce(_deduplicate_map_entries(reviews), array())
        return when(
            is_well_formed & (reviews.isNotNull() | is_reviews_missing),
            once(entries, parse_entries),
        )

    # Spark stops parsing after the first JSON value, so wrap the input in an envelope to detect
    # trailing text. The envelope ends with the input's own hash, which the input cannot forge.
    checksum = sha2("state_json", 256)
    envelope_json = display.text(
        '{"states":[', col("state_json"), '],"closed":"', checksum, '"}'
    )
    return once(
        from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
        unwrap_envelope,
    )


def _deduplicate_map_entries(reviews: Column) -> Column:
    reversed_keys = reverse(map_keys(reviews))
    return F.filter(
        reverse(map_entries(reviews)),
        lambda saved, index: array_position(reversed_keys, saved["key"]) == index + 1,
    )


def _is_valid_entry(entry: Column) -> Column:
    def is_string(field: str) -> Column:
        return schema_of_variant(entry[field]) == "STRING"

    is_valid_status = is_string("status") & entry["status"].cast("string").isin(
        *STATUSES
    )
    is_text_null = entry["edited_text"].isNull() | is_variant_null(entry["edited_text"])
    return (
        is_string("section")
        & (entry["status"].isNull() | is_valid_status)
        & (entry["reviewer_notes"].isNull() | is_string("reviewer_notes"))
        & (is_text_null | is_string("edited_text"))
    )


def _parse_entry(saved: Column) -> Column:
    def get_field(name: str) -> Column:
        return saved["value"][name].cast("string")

    return struct(
        saved["key"].alias("section_name"),
        get_field("section").alias("section"),
        fill_null(get_field("status"), PENDING).alias("status"),
        fill_null(get_field("reviewer_notes"), "").alias("reviewer_notes"),
        get_field("edited_text").alias("edited_text"),
    )
