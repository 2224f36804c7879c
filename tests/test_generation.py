"""Tests for prompts and model calls. All endpoints, API keys and responses are fake."""

from __future__ import annotations

import io
import json
import time
import urllib.error
import uuid
from dataclasses import replace

import pytest

from caseloom.config import Section
from caseloom.operators.evidence import build_dossiers, build_packets
from caseloom.operators.prompts import build_section_prompts
from caseloom.sources import models
from caseloom.sources.models import ModelConfig, ModelResponse, ModelRequest
from caseloom.sources.warehouse import Warehouse
from tests.support import dataset_row, listing, table, values, write_tables


def make_numbered_prompts(spark, n):
    return spark.range(n).selectExpr(
        "id as dataset_id",
        "'trends' as section_name",
        "'rules' as system_message",
        "string(id) as user_message",
        "string(null) as error",
    )


def test_prompts_use_only_section_evidence_and_report_template_errors(spark):
    templates = {
        "system": "Be exact. {{untouched}}",
        "dated": "{{period_start}}/{{period_end}} {{case_ids}} {{Kept}} {{{section_title}}}",
        "gaps": "{{limitations}}",
        "typo": "{{section_tilte}}",
    }
    sections = [
        Section(name, order, "$1 \\1", ["case.period_start"])
        for order, name in enumerate(["dated", "gaps", "typo", "unwritten"])
    ]
    datasets_df = table(
        spark, "datasets", [dataset_row(limitations=["see {{case_ids}}"])]
    )
    packets_df = build_packets(
        build_dossiers(listing(spark, {}), datasets_df), sections
    )
    prompts_df = build_section_prompts(packets_df, templates)
    assert values(prompts_df, "section_name", "user_message", "error") == [
        ("dated", "2025-01-15/not supplied not supplied {{Kept}} {$1 \\1}", None),
        ("gaps", None, "leftover_slot"),
        ("typo", None, "unknown_slot"),
        ("unwritten", None, "missing_template"),
    ]
    del templates["system"]
    assert set(values(build_section_prompts(packets_df, templates), "error")) == {
        "missing_template"
    }


def test_rejects_section_requiring_unknown_evidence(spark):
    with pytest.raises(ValueError, match="case.height"):
        build_packets(table(spark, "datasets"), [Section("s", 1, "S", ["case.height"])])


def no_api_key_options(send) -> dict:
    return {"send": send, "needs_key": False}


def test_hosted_model_sends_both_messages_and_api_key(monkeypatch):
    rate_limit_error = urllib.error.HTTPError(
        "", 429, "", None, io.BytesIO(b"slow down")
    )
    requests = []
    side_effects = [rate_limit_error, None]

    def fake_send(request, timeout):
        requests.append(request)
        if error := side_effects.pop(0):
            raise error
        response = io.BytesIO(b"body")
        response.status = 200
        return response

    monkeypatch.setenv(models.API_KEY_ENV_VAR, "made-up-key")
    client = models.create_hosted_model(
        "https://model.example/v1/", "tiny", send=fake_send
    ).connect()
    messages = [{"role": "system", "content": "a"}, {"role": "user", "content": "b"}]
    responses = [client(ModelRequest(messages, attempt, {})) for attempt in (1, 2)]

    assert responses == [
        ModelResponse(429, "slow down"),
        ModelResponse(200, "body", "tiny"),
    ]
    assert requests[0].full_url == "https://model.example/v1/chat/completions"
    assert requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert json.loads(requests[0].data)["messages"] == messages
    assert "max_tokens" not in json.loads(requests[0].data)


def test_loads_hosted_model_from_session_config(spark):
    session = spark.newSession()
    assert models.load_configured_model(session) is None
    for name, value in {
        "url": "https://model.example",
        "name": "tiny",
        "tasks": "2",
    }.items():
        session.conf.set(f"spark.caseloom.model.{name}", value)
    with pytest.raises(models.MissingApiKeyError, match=models.API_KEY_ENV_VAR):
        models.load_configured_model(session)
    session.conf.set(models.NEEDS_KEY, "false")
    assert models.load_configured_model(session).tasks == 2


def make_numbered_replay_model(spark, folder, n) -> ModelConfig:
    """Build a replay model that answers each ``make_numbered_prompts`` prompt with its number."""
    base_response = {
        "section_name": "trends",
        "attempt": 1,
        "model_name": "m",
        "http_status": 200,
    }
    bodies = (
        json.dumps({"choices": [{"message": {"content": str(dataset_id)}}]})
        for dataset_id in range(n)
    )
    rows = [
        base_response | {"dataset_id": dataset_id, "reply_body": body}
        for dataset_id, body in enumerate(bodies)
    ]
    warehouse = Warehouse(spark, write_tables(folder, model_replies=rows))
    return models.create_replay_model(warehouse["model_replies"])
