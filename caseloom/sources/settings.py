"""Load a job's report settings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from caseloom import standard
from caseloom.config import ClaimRule, ReportConfig, Section
from caseloom.sources.warehouse import Warehouse


class MissingSettingsError(LookupError):
    """Raised when a required settings table is not found in any of the job's folders."""


class Settings:
    """Lazily load each settings table from the first folder that contains it.

    Sections and templates default to the standard report. Claim rules have no default, because
    the report owner must decide which claims are prohibited.
    """

    def __init__(self, spark: SparkSession, *folders: str | None) -> None:
        self._sources = [Warehouse(spark, folder) for folder in folders if folder]

    @property
    def sections(self) -> Sequence[Section]:
        """The sections of a report, in report order."""
        source = self._holding("report_sections")
        return source.sections if source else standard.SECTIONS

    @property
    def templates(self) -> Mapping[str, str]:
        """The prompt templates, keyed by name."""
        source = self._holding("prompt_templates")
        return source.templates if source else standard.TEMPLATES

    @property
    def claim_rules(self) -> Sequence[ClaimRule]:
        """The regex rules that detect unsupported claims."""
        if source := self._holding("claim_rules"):
            return source.claim_rules
        raise MissingSettingsError(
            "texts cannot be checked without the table claim_rules.parquet"
        )

    @property
    def config(self) -> ReportConfig:
        """The report config, combining sections, templates and claim rules."""
        return ReportConfig(self.sections, self.templates, self.claim_rules)

    def _holding(self, table_name: str) -> Warehouse | None:
        return next(
            (source for source in self._sources if source.has(table_name)), None
        )
