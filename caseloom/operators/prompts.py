"""Build model prompts from evidence packets, and offline drafts for when no model is called."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, isnull, lit, size, struct, when

from caseloom.functions import display
from caseloom.functions.common import case_when, fill_null
from caseloom.operators.evidence import quoted
from caseloom.schema import SECTION_KEY

SYSTEM_TEMPLATE = "system"
OFFLINE_MODEL = "echo"
NOT_SUPPLIED = "not supplied"

_PLACEHOLDER_PATTERN = r"\{\{([a-z_]+)\}\}"


def render_evidence_markdown() -> Column:
    """Render a packet's evidence as a Markdown table."""
    rows = display.table(
        ("evidence_id", "value", "kind"),
        "evidence",
        lambda item: (item["evidence_id"], item["display_value"], item["kind"]),
    )
    return display.lines(rows)


def with_offline_drafts(packets: DataFrame) -> DataFrame:
    """Use each packet's evidence table as its draft, so it cannot contain ungrounded numbers."""
    return packets.withColumns(
        {"draft_text": render_evidence_markdown(), "model_name": lit(OFFLINE_MODEL)}
    )


def build_section_prompts(
    packets: DataFrame, templates: Mapping[str, str]
) -> DataFrame:
    """Build the system and user messages for each packet, or set ``error`` if that fails.

    Each template compiles to a single concatenation of its fixed text and the packet's values, so
    values are inserted literally and placeholders inside them are never expanded.
    """
    values = _placeholder_values()
    messages, template_is_valid = {}, {}
    for name, body in templates.items():
        segments = re.split(_PLACEHOLDER_PATTERN, body)
        template_is_valid[name] = set(segments[1::2]) <= set(values)
        if template_is_valid[name]:
            segments[1::2] = [
                col(f"slots.{placeholder}") for placeholder in segments[1::2]
            ]
            messages[name] = display.text(*segments)

    section = col("section_name")
    values_struct = struct(
        *(value.alias(placeholder) for placeholder, value in values.items())
    )
    is_valid = case_when(section, template_is_valid).cast("boolean")
    error = (
        when(
            is_valid.isNull() | lit(SYSTEM_TEMPLATE not in templates),
            "missing_template",
        )
        .when(~is_valid, "unknown_slot")
        .when(col("filled").rlike(_PLACEHOLDER_PATTERN), "leftover_slot")
    )
    system_message = lit(templates.get(SYSTEM_TEMPLATE)).cast("string")
    return (
        packets.select(*SECTION_KEY, values_struct.alias("slots"))
        .withColumn("filled", case_when(section, messages).cast("string"))
        .withColumn("error", error)
        .select(
            *SECTION_KEY,
            when(isnull("error"), system_message).alias("system_message"),
            when(isnull("error"), col("filled")).alias("user_message"),
            "error",
        )
    )


def _placeholder_values() -> dict[str, Column]:
    cited_ids = when(size("cited_case_ids") > 0, array_join("cited_case_ids", ", "))
    return {
        "section_title": col("title"),
        "period_start": fill_null(quoted("case.period_start"), NOT_SUPPLIED),
        "period_end": fill_null(quoted("case.period_end"), NOT_SUPPLIED),
        "evidence_table": render_evidence_markdown(),
        "case_ids": fill_null(cited_ids, NOT_SUPPLIED),
        "limitations": display.format_bullet_list("limitations"),
        "narration_rules": display.format_bullet_list("narration_rules"),
    }
