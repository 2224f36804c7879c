"""Render reports as Markdown. A report is a table of ordered lines rather than a single string.

Its parts are first rendered as *passages*: text fragments with a ``block_no`` and a ``position``.
Block 0 is the header, followed by the sections, the case index and the appendix.

``BLOCK_SEPARATOR`` (two blank lines) surrounds each section's text and precedes the appendix. It
appears nowhere else in these parts, so they can be parsed from a published file regardless of
their content.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_and,
    btrim,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    floor,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from caseloom.config import ReportConfig, Section, prompt_version
from caseloom.functions import display
from caseloom.functions.common import case_when, fill_null, fill_unknown
from caseloom.functions.text import split_non_empty_lines
from caseloom.operators.evidence import ANALYSIS_VERSION, display_value
from caseloom.operators.grounding import VERDICT_COLUMNS, allowed_numbers, with_verdict
from caseloom.operators.groups import position_block, with_running_total
from caseloom.operators.prompts import NOT_SUPPLIED
from caseloom.schema import SECTION_KEY
from caseloom.session import repartition_evenly
from caseloom.sources.scratch import materialize

CASES_PER_FILE = 25_000

CASE_INDEX_TITLE = "## Case Index"
APPENDIX_TITLE = "## Appendix - Traceability"
HASH_LABEL = "- **Dataset SHA-256:** "
BLOCK_SEPARATOR = "\n\n\n"


class ReportTable(NamedTuple):
    """A table below a section's text, with its first column's title and dimension (``tally``)."""

    section_name: str
    title: str
    tally: str


# Report tables, in display order.
REPORT_TABLES = (
    ReportTable("summary_analysis", "Age group", "age_group"),
    ReportTable("summary_analysis", "Sex", "sex"),
    ReportTable("summary_analysis", "Country", "country"),
    ReportTable("summary_analysis", "Reporter qualification", "reporter_qualification"),
    ReportTable("reaction_analysis", "Most frequent reactions", "term"),
    ReportTable("reaction_analysis", "Reaction outcome", "outcome"),
    ReportTable("serious_alerts", "Reactions in serious cases", "serious_term"),
    ReportTable("trends", "month", "month"),
)

# Maps each case index header to its source column.
CASE_INDEX_COLUMNS = {
    "safetyreportid": "safetyreportid",
    "received_date": "received_date",
    "seriousness": "seriousness",
    "expedited": "expedited",
    "sex": "sex",
    "age_group": "age_bucket",
    "country": "country",
    "reactions": "reactions",
}

# The stages within a block, in order.
_OPENING, _BODY, _CLOSING = range(3)


def render_report_tables(figures: DataFrame) -> DataFrame:
    """Render the count and trend tables of every report, one row per line."""
    tables = [
        struct(
            lit(table_no).alias("table_no"),
            lit(table.section_name).alias("section_name"),
            _table_lines(table).alias("lines"),
        )
        for table_no, table in enumerate(REPORT_TABLES, start=1)
    ]
    numbered = _explode_numbered_lines(
        figures.select("dataset_id", inline(array(*tables))), lit(0)
    )
    return numbered.select("dataset_id", "table_no", "line_no", "section_name", "line")


def render_case_index_lines(case_listing: DataFrame, datasets: DataFrame) -> DataFrame:
    """Render a table header for each dataset, then one line per row of ``case_listing``."""
    header = display.format_table_header(list(CASE_INDEX_COLUMNS))
    header_lines = _explode_numbered_lines(
        datasets.select("dataset_id", header.alias("lines")), lit(0)
    )
    case_lines = case_listing.select(
        "dataset_id", (col("case_no") + 2).alias("line_no"), _case_line().alias("line")
    )
    return header_lines.unionByName(case_lines)


def render_sections(
    drafts: DataFrame, config: ReportConfig, generated_at: str
) -> DataFrame:
    """Validate each section's draft and render everything that does not depend on review.

    ``drafts`` contains packets with their ``draft_text`` and ``model_name``. Report-level columns
    (``header``, ``note``, ``manifest``) are populated only on the first section's row.
    ``is_complete`` indicates whether all of a dataset's sections have a draft.
    """
    is_first = col("section_order") == min(s.section_order for s in config.sections)
    note = display.text("Note: ", array_join("limitations", "; "))
    is_complete = bool_and(isnotnull("draft_text")).over(
        Window.partitionBy("dataset_id")
    )
    grounding_input = repartition_evenly(drafts, "dataset_id").withColumns(
        {"allowed_numbers": allowed_numbers(), "is_complete": is_complete}
    )
    return with_verdict(grounding_input, config.claim_rules).select(
        *SECTION_KEY,
        "section_order",
        "title",
        "fixed_text",
        "draft_text",
        "model_name",
        "is_complete",
        *VERDICT_COLUMNS,
        _section_tables().alias("tables"),
        _trace_lines().alias("trace"),
        when(is_first, _header()).alias("header"),
        when(is_first & (size("limitations") > 0), note).alias("note"),
        when(is_first, _manifest(config, generated_at)).alias("manifest"),
    )


def build_report_manifests(rendered: DataFrame) -> DataFrame:
    """Return the lineage record of each complete report."""
    first_sections = rendered.filter(col("is_complete") & isnotnull("manifest"))
    return first_sections.select("dataset_id", "manifest.*")


def render_traceability_appendix(rendered: DataFrame) -> DataFrame:
    """Render each complete report's appendix: section evidence and verdicts, then the manifest."""
    traces = sort_array(collect_list(struct("section_order", "trace")))["trace"]
    lines = array_remove(concat("traces", _manifest_lines()), "")
    appendices = (
        rendered.filter("is_complete")
        .groupBy("dataset_id")
        .agg(flatten(traces).alias("traces"), F.max("manifest").alias("manifest"))
        .select("dataset_id", lines.alias("lines"))
    )
    return _explode_numbered_lines(appendices, lit(0))


def build_report_passages(
    reviewed_df: DataFrame, case_index: DataFrame, sections: Sequence[Section]
) -> DataFrame:
    """Build all report passages from the rendered sections after review and the case index."""
    case_passages = case_index.select("dataset_id", _case_passage(sections))
    return _build_section_passages(reviewed_df, sections).unionByName(case_passages)


def explode_report_lines(passages: DataFrame) -> DataFrame:
    """Explode passages into lines numbered across the whole report, for any case index size."""
    split_passages = passages.withColumn("lines", split_non_empty_lines("text"))
    order_cols = ["block_no", "stage", "position"]
    block = struct("block_no", "stage", position_block("position").alias("positions"))
    with_offsets = with_running_total(
        split_passages, ["dataset_id"], order_cols, block, size("lines"), "last_line_no"
    )
    numbered = _explode_numbered_lines(
        with_offsets, col("last_line_no") - size("lines")
    )
    return numbered.select("dataset_id", "line_no", "block_no", "line")


def render_report_files(
    reviewed_df: DataFrame,
    case_index: DataFrame,
    cases: DataFrame,
    sections: Sequence[Section],
    cases_per_file: int = CASES_PER_FILE,
) -> DataFrame:
    """Render the ``text`` per ``file_no`` of each report in ``reviewed_df``, without line numbers.

    The ``cases`` underlying the index are counted in ``row_order`` buckets of width
    ``cases_per_file``. Whole buckets are assigned to a file until it is full, so every file has
    fewer than ``2 * cases_per_file`` cases.
    """
    bucket = expr(f"(row_order - pmod(row_order, {cases_per_file}))").alias("stretch")
    bucket_window = Window.partitionBy("dataset_id").orderBy("stretch")
    file_no = (
        floor((F.sum("count").over(bucket_window) - col("count")) / cases_per_file) + 1
    )
    file_assignments = materialize(
        cases.groupBy("dataset_id", bucket)
        .count()
        .join(
            reviewed_df.filter(isnotnull("manifest")).select("dataset_id"), "dataset_id"
        )
        .select("dataset_id", "stretch", file_no.alias("file_no"))
    )
    assigned_cases = case_index.select("*", bucket).join(
        file_assignments, ["dataset_id", "stretch"]
    )
    last_files = file_assignments.groupBy("dataset_id").agg(
        F.max("file_no").alias("file_no")
    )
    follows_cases = struct("block_no", "stage") > struct(
        lit(_case_index_block_no(sections)).alias("block_no"), lit(_BODY).alias("stage")
    )
    texts = sort_array(collect_list(struct("block_no", "stage", "position", "text")))[
        "text"
    ]
    return (
        _build_section_passages(
            reviewed_df.join(last_files, "dataset_id", "left"), sections, "file_no"
        )
        .withColumn("file_no", fill_null(when(follows_cases, col("file_no")), 1))
        .unionByName(
            assigned_cases.select("dataset_id", "file_no", _case_passage(sections))
        )
        .groupBy("dataset_id", "file_no")
        .agg(display.text(display.lines(texts), "\n").alias("text"))
    )


def collapse_blank_lines(text: Column) -> Column:
    """Collapse consecutive blank lines into one, which renders the same in Markdown."""
    return regexp_replace(text, f"{BLOCK_SEPARATOR}+", "\n\n")


def _case_index_block_no(sections: Sequence[Section]) -> int:
    return max(section.section_order for section in sections) + 1


def _case_passage(sections: Sequence[Section]) -> Column:
    passage = _passage_struct(
        _case_index_block_no(sections), _BODY, col("row_order"), _case_line()
    )
    return inline(array(passage))


def _build_section_passages(
    reviewed_df: DataFrame, sections: Sequence[Section], *extra_cols: str
) -> DataFrame:
    """Build all report passages except the case index rows."""
    index_block = _case_index_block_no(sections)
    appendix_block = index_block + 1
    section_order = col("section_order")
    shown_version = col("shown")

    def prepend_blank_line(*lines: Column | str) -> Column:
        return display.lines("", *lines)

    def emit_once_per_report(*lines: Column | str) -> Column:
        return when(isnotnull("manifest"), prepend_blank_line(*lines))

    def normalize_newlines(text: Column) -> Column:
        return collapse_blank_lines(btrim(display.lines(text), lit("\n")))

    heading = display.join_paragraphs(
        display.text("## ", col("title")),
        when(
            shown_version == "draft", display.text("> Review required: ", col("status"))
        ),
    )
    footer = display.join_paragraphs(
        when(shown_version == "edited", "> Edited by reviewer"), col("tables")
    )
    suffix = when(
        footer != "", display.text(BLOCK_SEPARATOR, normalize_newlines(footer))
    ).otherwise("\n")
    section_text = display.text(
        normalize_newlines(heading),
        BLOCK_SEPARATOR,
        normalize_newlines(col("body")),
        suffix,
    )
    index_header = display.format_table_header(list(CASE_INDEX_COLUMNS))
    passages = array(
        _passage_struct(
            0, _BODY, 0, when(isnotnull("header"), normalize_newlines(col("header")))
        ),
        _passage_struct(section_order, _BODY, 1, prepend_blank_line(section_text)),
        _passage_struct(
            index_block,
            _OPENING,
            0,
            emit_once_per_report(CASE_INDEX_TITLE, "", index_header),
        ),
        _passage_struct(
            index_block,
            _CLOSING,
            0,
            when(isnotnull("note"), prepend_blank_line(col("note"))),
        ),
        _passage_struct(
            appendix_block, _OPENING, 0, emit_once_per_report("", APPENDIX_TITLE)
        ),
        _passage_struct(
            appendix_block,
            _BODY,
            section_order,
            prepend_blank_line(normalize_newlines(col("trace"))),
        ),
        _passage_struct(
            appendix_block,
            _CLOSING,
            0,
            emit_once_per_report(normalize_newlines(_manifest_lines())),
        ),
    )
    return reviewed_df.select("dataset_id", *extra_cols, inline(passages)).filter(
        isnotnull("text")
    )


def _explode_numbered_lines(df: DataFrame, line_offset: Column) -> DataFrame:
    """Explode the ``lines`` array into one row per ``line`` with its ``line_no``."""
    other_cols = [column for column in df.columns if column != "lines"]
    exploded_lines = posexplode_outer("lines").alias("_index", "line")
    line_no = (col("_before") + col("_index") + 1).cast("bigint").alias("line_no")
    exploded_df = df.select(*other_cols, line_offset.alias("_before"), exploded_lines)
    return exploded_df.select(*other_cols, line_no, "line")


def _passage_struct(
    block_no: Column | int, stage: int, position: Column | int, text: Column
) -> Column:
    return struct(
        lit(block_no).alias("block_no"),
        lit(stage).alias("stage"),
        lit(position).cast("bigint").alias("position"),
        text.alias("text"),
    )


@cache
def _table_lines(table: ReportTable) -> Column:
    if table.tally == "month":
        return display.table(
            (table.title, "cases", "delta vs prior month"),
            display.with_deltas(table.tally),
            lambda item: (
                item["label"],
                display.count(item["n"]),
                display.format_signed(item["delta"]),
            ),
        )
    return display.table(
        (table.title, "count"),
        display.sort_by_count(table.tally),
        lambda item: (item["label"], display.count(item["n"])),
    )


@cache
def _section_tables() -> Column:
    """Render the tables below a section's text, or null if it has none."""
    tables_by_section = {
        name: display.join_paragraphs(
            *(display.lines(_table_lines(table)) for table in tables)
        )
        for name, tables in groupby(REPORT_TABLES, lambda table: table.section_name)
    }
    return case_when(col("section_name"), tables_by_section)


def _case_line() -> Column:
    return display.format_table_row(
        [col(column) for column in CASE_INDEX_COLUMNS.values()]
    )


@cache
def _header() -> Column:
    start = display_value("case.period_start")
    end = display_value("case.period_end")
    return display.lines(
        display.text("# Periodic Report - ", col("product_name")),
        display.text("- **Reporting period:** ", start, " to ", end),
        display.text("- **Product:** ", col("product_name")),
        display.text("- **Report type:** ", col("report_type")),
        display.text(
            "- **Application number:** ", fill_null("application_number", NOT_SUPPLIED)
        ),
        display.text(HASH_LABEL, col("source_sha256")),
    )


@cache
def _trace_lines() -> Column:
    violations = array_join(
        array_remove(array("bad_numbers", "broken_rules"), ""), ", "
    )
    verdict = when(col("passed"), "passed").otherwise(
        display.text("FAILED: ", violations)
    )
    fields = ("evidence_id", "display_value", "kind", "provenance")
    return concat(
        array(display.text("### ", col("section_name")), lit("")),
        display.table(
            ("evidence_id", "value", "kind", "provenance"),
            "evidence",
            lambda item: [item[field] for field in fields],
        ),
        array(lit(""), display.text("grounding: ", verdict)),
    )


def _manifest(config: ReportConfig, generated_at: str) -> Column:
    section_evidence = "; ".join(
        f"{section.section_name}={','.join(section.required_evidence)}"
        for section in config.sections
    )
    return struct(
        col("source_sha256").alias("dataset_sha256"),
        lit(ANALYSIS_VERSION).alias("analysis_version"),
        fill_unknown("model_name").alias("model_name"),
        lit(prompt_version(config.templates)).alias("prompt_version"),
        lit(generated_at).alias("generated_at"),
        lit(section_evidence).alias("section_evidence"),
    )


@cache
def _manifest_lines() -> Column:
    fields = (
        "dataset_sha256",
        "analysis_version",
        "model_name",
        "prompt_version",
        "generated_at",
    )
    entries = [
        display.text(f"- {field.removesuffix('_name')}: ", col("manifest")[field])
        for field in fields
    ]
    return array(lit("### Manifest"), lit(""), *entries)
