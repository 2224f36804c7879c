"""Evaluate the Markdown of published reports against the current evidence.

A *finding* is an appendix figure that has ``drifted``, a section whose text is ``ungrounded``, or a
required fact that is ``unmentioned`` in its section.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    arrays_overlap,
    arrays_zip,
    avg,
    coalesce,
    concat,
    count,
    count_if,
    create_map,
    element_at,
    first,
    get,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    size,
    split,
    try_element_at,
    when,
)

from caseloom.config import ReportConfig, Section
from caseloom.functions.common import typed_literal, fill_null
from caseloom.functions.text import split_non_empty_lines, extract_numbers
from caseloom.operators.evidence import EVIDENCE, build_packets
from caseloom.operators.grounding import allowed_numbers, with_verdict
from caseloom.operators.rendering import (
    APPENDIX_TITLE,
    BLOCK_SEPARATOR,
    collapse_blank_lines,
)
from caseloom.schema import SECTION_KEY

DRIFTED, UNGROUNDED, UNMENTIONED = KINDS = ("drifted", "ungrounded", "unmentioned")

# Matches an appendix row: id, value, kind and provenance. Values may contain pipes and newlines.
_APPENDIX_ROW = r"(?s)\n\| (\w+\.\w+) \| (.*?) \| \w+ \| [\w.]+\(\) v[\d.]+ dataset:"


def parse_reports(files: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Parse each report into section ``texts``, keyed by name, and distinct appendix ``figures``.

    ``files`` holds the ``text`` of each report's first and last file. A section's text is null if
    its heading is not found, and ``figures`` is empty if there is no appendix.
    """
    blocks = F.col("pieces")

    def extract_section_text(title: str) -> Column:
        def follows_heading(_: Column, index: Column) -> Column:
            previous_block = concat(get(blocks, index - 1), lit("\n"))
            return (index % 2 == 1) & previous_block.contains(f"## {title}\n")

        return array_join(
            split_non_empty_lines(get(F.filter(blocks, follows_heading), 0)), "\n"
        )

    texts = create_map(
        *(
            col
            for section in sections
            for col in (lit(section.section_name), extract_section_text(section.title))
        )
    )
    last_block = element_at(blocks, -1)
    appendix = when(last_block.contains(APPENDIX_TITLE), last_block)
    ids, values = (
        regexp_extract_all(appendix, lit(_APPENDIX_ROW), group) for group in (1, 2)
    )
    figures = array_distinct(
        arrays_zip(ids.alias("evidence_id"), values.alias("published"))
    )
    is_last_file = F.col("file_no") == size("manifest.files") - 1
    return (
        files.withColumn("pieces", split("text", BLOCK_SEPARATOR))
        .groupBy("dataset_id")
        .agg(
            first(when(F.col("file_no") == 0, texts), ignorenulls=True).alias("texts"),
            coalesce(F.max(when(is_last_file, figures)), array()).alias("figures"),
        )
    )


def report_findings(
    reports: DataFrame, config: ReportConfig, mentions: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per ``finding`` in ``reports`` (current dossiers joined to ``parse_reports``).

    ``mentions`` maps each section to the evidence from which it must quote at least one number.
    Fixed texts are not checked. A text or figure missing from its report is also a finding.
    """
    if unknown_ids := {name for names in mentions.values() for name in names} - set(
        EVIDENCE
    ):
        raise ValueError(f"no such evidence: {', '.join(sorted(unknown_ids))}")
    texts = (
        build_packets(
            reports.withColumn("all_evidence", F.col("evidence")), config.sections
        )
        .filter(isnull("fixed_text"))
        .withColumn("draft_text", try_element_at("texts", "section_name"))
    )
    finding_dfs = [
        _find_ungrounded_sections(texts, config),
        _find_missing_mentions(texts, mentions),
        _find_drifted_evidence(reports, config.sections),
    ]
    findings = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), finding_dfs
    )
    return findings.select(
        "dataset_id",
        "finding",
        "section_name",
        "evidence_id",
        "published",
        "current",
        "offenders",
    )


def report_scores(reports: DataFrame, findings: DataFrame) -> DataFrame:
    """Count each report's findings by kind, and mark it ``passed`` if it has none."""
    counts = [count_if(F.col("finding") == kind).alias(f"n_{kind}") for kind in KINDS]
    joined = reports.select("dataset_id").join(findings, "dataset_id", "left")
    return joined.groupBy("dataset_id").agg(
        *counts, (count("finding") == 0).alias("passed")
    )


def aggregate_scores(scores: DataFrame) -> DataFrame:
    """Aggregate to one row. ``mention_share`` is the fraction of reports missing no mentions."""
    return scores.agg(
        count("*").alias("n_reports"),
        count_if("passed").alias("n_passed"),
        *(fill_null(F.sum(f"n_{kind}"), 0).alias(f"n_{kind}") for kind in KINDS),
        avg((F.col(f"n_{UNMENTIONED}") == 0).cast("int")).alias("mention_share"),
    )


def _find_drifted_evidence(
    reports: DataFrame, sections: Sequence[Section]
) -> DataFrame:
    required_ids = sorted(
        {name for section in sections for name in section.required_evidence}
    )
    published_figures = F.filter(
        "figures", lambda figure: figure.evidence_id == F.col("evidence_id")
    )
    mismatches = array_remove(
        published_figures.published, collapse_blank_lines(F.col("display_value"))
    )
    is_missing = F.col("evidence_id").isin(required_ids) & (
        size(published_figures) == 0
    )
    return (
        reports.select("dataset_id", "figures", inline("evidence"))
        .filter(is_missing | (size(mismatches) > 0))
        .select(
            "dataset_id",
            lit(DRIFTED).alias("finding"),
            "evidence_id",
            array_min(mismatches).alias("published"),
            F.col("display_value").alias("current"),
        )
    )


def _find_ungrounded_sections(texts: DataFrame, config: ReportConfig) -> DataFrame:
    with_context = texts.withColumn("allowed_numbers", allowed_numbers())
    checked = with_verdict(with_context, config.claim_rules)
    violations = array_join(
        array_remove(array("bad_numbers", "broken_rules"), ""), ", "
    )
    is_missing = isnull("draft_text")
    return checked.filter(is_missing | ~F.col("passed")).select(
        *SECTION_KEY,
        lit(UNGROUNDED).alias("finding"),
        when(is_missing, "the text cannot be found")
        .otherwise(violations)
        .alias("offenders"),
    )


def _find_missing_mentions(
    texts: DataFrame, mentions: Mapping[str, Sequence[str]]
) -> DataFrame:
    ids_by_section = typed_literal(dict(mentions), "map<string, array<string>>")
    required_ids = try_element_at(ids_by_section, "section_name")
    required_evidence = F.filter(
        "all_evidence", lambda item: array_contains(required_ids, item.evidence_id)
    )
    evidence_numbers = extract_numbers("display_value")
    quoted_numbers = extract_numbers(fill_null("draft_text", "")).alias("quoted")
    return (
        texts.select(*SECTION_KEY, quoted_numbers, inline(required_evidence))
        .filter(
            (size(evidence_numbers) > 0) & ~arrays_overlap(evidence_numbers, "quoted")
        )
        .select(
            *SECTION_KEY,
            lit(UNMENTIONED).alias("finding"),
            "evidence_id",
            F.col("display_value").alias("current"),
        )
    )
