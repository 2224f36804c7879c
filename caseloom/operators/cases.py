"""Transform raw listing rows into case-level and reaction-level tables.

A case is keyed by dataset and non-null case id, compared as exact strings. All its attributes come
from its first row in the source; its reactions come from all of its rows.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from caseloom.functions import cells
from caseloom.functions.common import fill_null, fill_unknown
from caseloom.functions.text import strip
from caseloom.operators.groups import (
    skew_join_by_size,
    first_row_per_group,
    disable_broadcast,
    with_row_number,
    position_block,
)
from caseloom.schema import (
    CASE_ID,
    CASE_KEY,
    DOMAINS,
    OUTCOMES,
    REQUIRED_COLUMNS,
    TERMS,
    UNKNOWN,
)
from caseloom.sources.scratch import materialize

CASE_ATTRIBUTES = (
    "seriousness",
    "expedited",
    "sex",
    "age_bucket",
    "country",
    "country_source",
    "qualification",
    "received_date",
)


def normalized(df: DataFrame) -> DataFrame:
    """Add the case attributes and ``age_years``, derived independently for each raw row."""
    typed_df = df.withColumns(_case_columns())
    return typed_df.withColumn("age_bucket", cells.age_bucket(col("age_years")))


def filter_rows_with_case_id(df: DataFrame) -> DataFrame:
    """Return rows with a non-null case id."""
    return df.filter(col(CASE_ID).isNotNull())


def get_first_row_per_case(listing: DataFrame) -> DataFrame:
    """Return each case's first row, with both raw and normalized columns."""
    return normalized(
        first_row_per_group(filter_rows_with_case_id(listing), CASE_KEY, ["row_order"])
    )


def case_table(listing: DataFrame) -> DataFrame:
    """Return one normalized row per case. Later rows never fill in or overwrite the first."""
    return get_first_row_per_case(listing).select(
        *CASE_KEY, "row_order", *CASE_ATTRIBUTES
    )


def build_case_versions(listing: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Normalize each row into a standalone case version, as input for ``merge_versions``."""
    return normalized(filter_rows_with_case_id(listing)).select(
        *CASE_KEY,
        "row_order",
        *CASE_ATTRIBUTES,
        *extra_columns,
        lit(1).cast("bigint").alias("n_rows"),
    )


def merge_versions(
    versions: DataFrame, order_by: Column | str = "row_order"
) -> DataFrame:
    """Deduplicate to each case's first version by ``order_by``, summing ``n_rows`` across versions.

    This is a plain aggregation, so it also works on a stream and on its own previous output.
    """
    value_columns = [
        column for column in versions.columns if column not in (*CASE_KEY, "n_rows")
    ]
    merged = versions.groupBy(*CASE_KEY).agg(
        min_by(struct(*value_columns), order_by).alias("first"),
        F.sum("n_rows").alias("n_rows"),
    )
    return merged.select(*CASE_KEY, "first.*", "n_rows")


def count_rows_per_case(listing: DataFrame) -> DataFrame:
    """Return each case's raw row count and its first and last ``row_order``."""
    return (
        filter_rows_with_case_id(listing)
        .groupBy(*CASE_KEY)
        .agg(
            count("*").alias("n_rows"),
            F.min("row_order").alias("first_row_order"),
            F.max("row_order").alias("last_row_order"),
        )
    )


def build_reaction_table(listing: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each raw row into one row per term, paired with the outcome at the same position.

    Missing outcomes default to 'unknown' and extra ones are dropped. Flags, country and date come
    from the reaction's own row. Unlike in the case table, flags are trimmed before parsing.
    """
    pairs = arrays_zip(
        cells.split_comma_separated(TERMS).alias("term"),
        cells.split_comma_separated(OUTCOMES).alias("outcome"),
    )
    return (
        listing.withColumns(_reaction_columns())
        .select("*", posexplode(pairs).alias("position", "pair"))
        .filter(col("pair.term").isNotNull())
        .select(
            "row_order",
            (col("position") + 1).alias("term_no"),
            *CASE_KEY,
            "pair.term",
            fill_unknown("pair.outcome").alias("outcome"),
            *_reaction_columns(),
            *extra_columns,
        )
    )


def explode_terms(df: DataFrame) -> DataFrame:
    """Explode each raw row into one row per ``term``, for callers that don't need outcomes."""
    return df.select(
        "*", posexplode(cells.split_comma_separated(TERMS)).alias("term_index", "term")
    )


def collect_term_sets(
    df: DataFrame, group_by: list[str], *extra_aggs: Column, lower: bool = False
) -> DataFrame:
    """Collect the sorted distinct ``terms`` of each group, along with any extra aggregates.

    The sets are partially aggregated within each task, so cases with many rows don't cause skew.
    """
    terms = cells.split_comma_separated(F.lower(TERMS) if lower else TERMS)
    return (
        df.withColumn("term", explode_outer(terms))
        .groupBy(*group_by)
        .agg(sort_array(collect_set("term")).alias("terms"), *extra_aggs)
    )


def build_case_records(listing: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build one record per case: its raw and normalized first row, ``n_rows`` and ``extra_aggs``.

    Rows without a case id form one additional record per dataset, so the aggregates cover all rows.
    """
    excluded_columns = CASE_ID, OUTCOMES, "receivedateformat"
    raw_row = struct(
        "row_order",
        *(name for name in REQUIRED_COLUMNS if name not in excluded_columns),
    )
    # This is a sort-based aggregation. Leading with a hash lets most comparisons stop at one key.
    merged = (
        listing.withColumns({"_row": raw_row, "_hash": F.hash(*CASE_KEY)})
        .groupBy("_hash", *CASE_KEY)
        .agg(
            min_by("_row", "row_order").alias("first"),
            count("*").alias("n_rows"),
            *extra_aggs,
        )
    )
    key_and_agg_columns = merged.drop("_hash", "first").columns
    records = normalized(merged.select(*key_and_agg_columns, "first.*"))
    return records.select(
        *key_and_agg_columns, "row_order", *CASE_ATTRIBUTES, "occurcountry", TERMS
    )


def build_case_records_with_counters(listing: DataFrame) -> DataFrame:
    """Extend ``build_case_records`` with the row-level normalization counters, summed per case."""
    sizes = {
        "n_terms": size(cells.split_comma_separated(TERMS)),
        "n_outcomes": size(cells.split_comma_separated(OUTCOMES)),
    }
    sums = [F.sum(value).alias(name) for name, value in _row_counter_columns().items()]
    return build_case_records(listing.withColumns(sizes), *sums)


def normalization_counters(records: DataFrame) -> DataFrame:
    """Aggregate ``build_case_records_with_counters`` output into the normalization report."""
    has_case_id = isnotnull(CASE_ID)
    return records.groupBy("dataset_id").agg(
        F.sum("n_rows").alias("raw_rows"),
        *(F.sum(name).alias(name) for name in _row_counter_columns()),
        count_if(has_case_id).alias("unique_cases"),
        count_if(has_case_id & isnull("occurcountry")).alias("country_fallback_cases"),
        count_if(has_case_id & isnull("country")).alias("unknown_country_cases"),
        count_if(has_case_id & (col("age_bucket") == UNKNOWN)).alias(
            "unknown_age_cases"
        ),
    )


def build_normalization_report(listing: DataFrame) -> DataFrame:
    """Count the values that normalization padded, dropped or defaulted in each dataset."""
    return normalization_counters(build_case_records_with_counters(listing))


def build_case_index(
    records: DataFrame, listing: DataFrame, terms: DataFrame | None = None
) -> DataFrame:
    """Format each case for reporting, with its distinct terms in order of first appearance.

    ``records`` is the materialized output of ``build_case_records``, which is sufficient for
    single-row cases. The listing is not read if ``terms`` provides the output of
    ``collect_followup_terms``.
    """
    row_terms = array_distinct(cells.split_comma_separated(TERMS))
    single_row_cases = (
        filter_rows_with_case_id(records)
        .filter("n_rows = 1")
        .withColumn("terms", row_terms)
    )
    multi_row_cases = filter_rows_with_case_id(records).filter("n_rows > 1")
    terms = collect_followup_terms(records, listing) if terms is None else terms
    joined = multi_row_cases.join(disable_broadcast(terms), CASE_KEY, "left")
    return single_row_cases.unionByName(joined).select(
        *CASE_KEY,
        "row_order",
        fill_unknown(col("received_date").cast("string")).alias("received_date"),
        "seriousness",
        "expedited",
        fill_unknown("sex").alias("sex"),
        "age_bucket",
        fill_unknown("country").alias("country"),
        concat_ws("; ", "terms").alias("reactions"),
    )


def build_case_listing(listing: DataFrame) -> DataFrame:
    """Build the case index with ``case_no``, a per-dataset row number in source order."""
    records = materialize(build_case_records(filter_rows_with_case_id(listing)))
    index = build_case_index(records, listing)
    block = position_block("row_order")
    numbered = with_row_number(
        index, ["dataset_id"], ["row_order"], block, "case_no", outline=records
    )
    return numbered.select(
        *("case_no" if name == "row_order" else name for name in index.columns)
    )


def collect_followup_terms(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Collect ordered ``terms`` for multi-row cases, so only these few are shuffled by term."""
    case_sizes = (
        filter_rows_with_case_id(records)
        .filter("n_rows > 1")
        .select(*CASE_KEY, col("n_rows").alias("n"))
    )
    case_rows = skew_join_by_size(
        listing, case_sizes.drop("n"), CASE_KEY, case_sizes, ["row_order"], "left_semi"
    )
    ordered_terms = sort_array(collect_list(struct("place.*", "term")))["term"]
    return (
        explode_terms(case_rows)
        .groupBy(*CASE_KEY, "term")
        .agg(F.min(struct("row_order", "term_index")).alias("place"))
        .groupBy(*CASE_KEY)
        .agg(ordered_terms.alias("terms"))
    )


def _row_counter_columns() -> dict[str, Column]:
    n_extra_outcomes = col("n_outcomes") - col("n_terms")
    return {
        "reaction_tokens": col("n_terms"),
        "misaligned_rows": (n_extra_outcomes != 0).cast("int"),
        "padded_outcomes": greatest(-n_extra_outcomes, lit(0)),
        "dropped_outcomes": greatest(n_extra_outcomes, lit(0)),
        "rows_without_occurcountry": isnull("occurcountry").cast("int"),
    }


@cache
def _case_columns() -> dict[str, Column]:
    return {
        "seriousness": cells.seriousness(col("serious")),
        "expedited": cells.expedited(col("fulfillexpeditecriteria")),
        "sex": col("patient_patientsex"),
        "age_years": cells.age_in_years(
            "patient_patientonsetage", "patient_patientonsetageunit"
        ),
        "country": coalesce("occurcountry", "primarysource_reportercountry"),
        "country_source": fill_null("occurcountry", "fallback"),
        "qualification": col("primarysource_qualification"),
        "received_date": cells.parse_date(col("receivedate")),
    }


@cache
def _reaction_columns() -> dict[str, Column]:
    def trim_flag(flag: str) -> Column:
        return when(col(flag).isin(*DOMAINS[flag]), col(flag)).otherwise(strip(flag))

    return {
        "seriousness": cells.seriousness(trim_flag("serious")),
        "expedited": cells.expedited(trim_flag("fulfillexpeditecriteria")),
        "country": fill_unknown(_case_columns()["country"]),
        "received_date": _case_columns()["received_date"],
    }
