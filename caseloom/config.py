"""Report configuration: sections, prompt templates and claim rules."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Section:
    """A report section and the evidence that its text may cite."""

    section_name: str
    section_order: int
    title: str
    required_evidence: Sequence[str] = ()
    narration_rules: Sequence[str] = ()
    fixed_text: str | None = None


@dataclass(frozen=True)
class ClaimRule:
    """A regex rule for detecting claims that counts cannot support.

    ``@PRODUCT@`` in ``regex`` is a placeholder for the dataset's product name. If ``gate`` is set,
    the rule applies only to datasets whose limitations contain that lowercase phrase.
    """

    pattern_id: int
    rule_name: str
    pattern_index: int
    regex: str
    reason: str
    gate: str | None = None


@dataclass(frozen=True)
class ReportConfig:
    """Configuration for one report type. ``templates`` maps each template name to its text."""

    sections: Sequence[Section]
    templates: Mapping[str, str]
    claim_rules: Sequence[ClaimRule]


def prompt_version(templates: Mapping[str, str]) -> str:
    """Return a short hash that changes whenever any template changes."""
    text = "".join(name + body for name, body in sorted(templates.items()))
    return hashlib.sha256(text.encode()).hexdigest()[:12]
