"""Create table-based streaming jobs by name and connect them to their inputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from caseloom.operators.evidence import build_dossiers, build_packets
from caseloom.operators.grounding import select_grounding_context
from caseloom.sources.settings import Settings
from caseloom.sources.store import Store
from caseloom.sources.warehouse import Warehouse
from caseloom.streaming import cases, intake, review
from caseloom.streaming.runtime import StreamingJob

JOB_NAMES = (
    "validation",
    "case_table",
    "monthly_cases",
    "expedited_alerts",
    "top_reactions",
    "review_state",
    "grounding",
    "overdue_reviews",
)


def create_table_job(
    name: str,
    read_stream: Callable[[str], DataFrame],
    tables: Warehouse,
    settings: Settings,
    store: Store,
) -> StreamingJob:
    """Create a job listed in ``JOB_NAMES``.

    ``read_stream`` opens a table as a streaming source; ``tables`` provides the static inputs.
    """
    match name:
        case "validation":
            return intake.validate_rows(read_stream("line_listing"), store)
        case "case_table":
            return cases.maintain_case_table(read_stream("line_listing"), store)
        case "monthly_cases":
            return cases.maintain_monthly_cases(read_stream("line_listing"), store)
        case "expedited_alerts":
            return cases.raise_expedited_alerts(read_stream("line_listing"), store)
        case "top_reactions":
            return cases.maintain_top_reactions(
                read_stream("line_listing"), tables["datasets"], store
            )
        case "review_state":
            return review.maintain_review_state(
                read_stream("review_events"), settings.sections, store
            )
        case "grounding":
            dossiers = build_dossiers(tables.listing, tables["datasets"])
            evidence = select_grounding_context(
                build_packets(dossiers, settings.sections)
            )
            return review.check_drafts(
                read_stream("narratives"), evidence, settings.claim_rules, store
            )
        case "overdue_reviews":
            drafts = read_stream("narratives")
            events = read_stream("review_events")
            return review.track_review_deadlines(
                drafts, events, settings.sections, store
            )
    raise ValueError(f"there is no streaming job {name}")
