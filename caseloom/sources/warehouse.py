"""Read input tables, stored in one folder as Parquet files or folders named ``<table>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from caseloom.config import ClaimRule, ReportConfig, Section
from caseloom.schema import LISTING_COLUMNS, require_listing
from caseloom.sources.files import exists

# Settings are embedded in query plans as literals, so their tables must stay small.
MAX_SETTING_ROWS = 1000

SCHEMAS = {
    "line_listing": "row_order bigint, dataset_id bigint, "
    + "".join(f"{column} string, " for column in LISTING_COLUMNS)
    + "reporttype string, patient_patientagegroup string, drugs string, report_date timestamp_ntz",
    "datasets": "dataset_id bigint, product_name string, report_type string, "
    "application_number string, source_sha256 string, limitations array<string>, "
    "cited_case_ids array<string>, locked_at timestamp_ntz",
    "deliveries": "delivery_id bigint, dataset_id bigint, file_path string, "
    "announced_at timestamp_ntz",
    "inbox_files": "file_path string, is_folder boolean, file_bytes binary, "
    "landed_at timestamp_ntz",
    "narratives": "draft_id bigint, dataset_id bigint, section_name string, model_name string, "
    "draft_text string, generated_at timestamp_ntz",
    "model_replies": "dataset_id bigint, section_name string, attempt int, model_name string, "
    "http_status int, reply_body string, replied_at timestamp_ntz",
    "review_events": "event_id bigint, dataset_id bigint, section_name string, "
    "review_action string, note string, edited_text string, acted_at timestamp_ntz",
    "review_files": "dataset_id bigint, state_json string",
    "report_sections": "section_name string, section_order int, title string, "
    "required_evidence array<string>, narration_rules array<string>, fixed_text string",
    "prompt_templates": "template_name string, template_body string",
    "claim_rules": "pattern_id bigint, rule_name string, pattern_index int, regex string, "
    "gate string, reason string",
}


class Warehouse:
    """Lazy access to the input tables; each table is opened on demand."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Check whether a table exists in the folder."""
        return exists(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table's folder as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            self.path(name)
        )

    @cached_property
    def listing(self) -> DataFrame:
        """The line listing with its inferred schema. Raises if a required column is missing."""
        return require_listing(self.spark.read.parquet(self.path("line_listing")))

    @cached_property
    def sections(self) -> list[Section]:
        """The sections of a report, in report order."""
        sections = [
            Section(**row.asDict()) for row in self._settings("report_sections")
        ]
        return sorted(sections, key=lambda section: section.section_order)

    @cached_property
    def templates(self) -> dict[str, str]:
        """The prompt templates, keyed by name."""
        return dict(self._settings("prompt_templates"))

    @cached_property
    def claim_rules(self) -> list[ClaimRule]:
        """The regex rules that detect unsupported claims."""
        rules = [ClaimRule(**row.asDict()) for row in self._settings("claim_rules")]
        return sorted(rules, key=lambda rule: rule.pattern_id)

    @property
    def config(self) -> ReportConfig:
        """The report config, combining sections, templates and claim rules."""
        return ReportConfig(self.sections, self.templates, self.claim_rules)

    def _settings(self, name: str) -> list[Row]:
        rows = self[name].take(MAX_SETTING_ROWS + 1)
        if len(rows) > MAX_SETTING_ROWS:
            raise ValueError(f"{name} has more than {MAX_SETTING_ROWS} rows")
        return rows
