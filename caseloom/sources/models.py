"""Language model clients for the generate job: call a hosted endpoint or replay its responses."""

from __future__ import annotations

import http.client
import json
import os
import re
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, struct

from caseloom.schema import SECTION_KEY
from caseloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_ATTEMPTS = 3
HOSTED_MODEL_TASKS = 4
CALLS_PER_TASK = 4
API_KEY_ENV_VAR = "CASELOOM_API_KEY"
NEEDS_KEY = "spark.caseloom.model.needsKey"

# Quotes in the generated text are escaped, so this can only match the JSON field itself.
_INCOMPLETE_FINISH_PATTERN = re.compile(
    r'"finish_reason"\s*:\s*"(?:length|content_filter)"'
)


class MissingApiKeyError(RuntimeError):
    """Raised when the endpoint requires an API key that is not set on an executor."""

    def __str__(self) -> str:
        return (
            f"{API_KEY_ENV_VAR} is not set on the executors; set it there, or set "
            f"{NEEDS_KEY}=false if the endpoint takes calls without a key"
        )


class ModelRequest(NamedTuple):
    """A request to draft a section. ``attempt`` is 1-based and ``prompt`` is the prompt row."""

    messages: list[dict[str, str]]
    attempt: int
    prompt: Mapping[str, Any]


class ModelResponse(NamedTuple):
    """A raw endpoint response. ``status`` is None if no response arrived in time.

    ``is_cut`` marks a response as unusable because a length limit or content filter truncated it.
    """

    status: int | None = None
    body: str | None = None
    model_name: str | None = None
    is_cut: bool = False


Client = Callable[[ModelRequest], ModelResponse]


@dataclass(frozen=True)
class ModelConfig:
    """Connection, concurrency and retry settings for a model.

    ``connect`` runs once per task. Concurrency is capped at ``tasks * calls_per_task`` requests;
    if ``tasks`` is None, the whole cluster is used. ``context`` can supply extra columns per
    dataset and section, which are passed to the client in ``ModelRequest.prompt``.
    """

    connect: Callable[[], Client]
    tasks: int | None = None
    calls_per_task: int = 1
    max_attempts: int = MAX_ATTEMPTS
    first_pause_seconds: float = 1.0
    context: DataFrame | None = None


def create_hosted_model(
    base_url: str,
    model_name: str,
    *,
    tasks: int = HOSTED_MODEL_TASKS,
    calls_per_task: int = CALLS_PER_TASK,
    timeout_seconds: float = 120.0,
    temperature: float = 0.2,
    max_tokens: int | None = None,
    needs_key: bool = True,
    send: Callable[..., Any] = urllib.request.urlopen,
) -> ModelConfig:
    """Create a model config for a chat-completions endpoint.

    Executors read the API key from their own environment, so it never appears in a query plan or
    log. If ``needs_key`` is true, an executor without the key fails before its first request. A
    token limit is sent only if ``max_tokens`` is given.
    """
    url = f"{base_url.rstrip('/')}/chat/completions"
    model_params = {"model": model_name, "temperature": temperature}
    if max_tokens is not None:
        model_params["max_tokens"] = max_tokens

    def call_endpoint(request: ModelRequest) -> ModelResponse:
        body = json.dumps({**model_params, "messages": request.messages}).encode()
        http_request = urllib.request.Request(
            url, body, {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            http_request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        try:
            with send(http_request, timeout=timeout_seconds) as response:
                status = response.status
                text = response.read().decode(errors="replace")
        except urllib.error.HTTPError as exc:
            return ModelResponse(exc.code, exc.read().decode(errors="replace"))
        except http.client.HTTPException as exc:
            raise ConnectionError(repr(exc)) from exc
        return ModelResponse(
            status,
            text,
            model_name,
            is_cut=bool(_INCOMPLETE_FINISH_PATTERN.search(text)),
        )

    def connect() -> Client:
        if needs_key and not os.environ.get(API_KEY_ENV_VAR):
            raise MissingApiKeyError
        return call_endpoint

    return ModelConfig(connect, tasks, calls_per_task)


def load_configured_model(spark: SparkSession) -> ModelConfig | None:
    """The hosted model that the ``spark.caseloom.model.*`` settings name; None without a URL.

    An executor is asked whether it has the key, so that a job without one stops before any work.
    """
    get_conf = spark.conf.get
    url = get_conf("spark.caseloom.model.url", None)
    if not url:
        return None
    needs_key = get_conf(NEEDS_KEY, "true").lower() != "false"
    if (
        needs_key
        and spark.range(1, numPartitions=1)
        .mapInArrow(_pass_batches_if_api_key_set, "id bigint")
        .isEmpty()
    ):
        raise MissingApiKeyError
    return create_hosted_model(
        url,
        get_conf("spark.caseloom.model.name"),
        tasks=int(get_conf("spark.caseloom.model.tasks", str(HOSTED_MODEL_TASKS))),
        calls_per_task=int(
            get_conf("spark.caseloom.model.callsPerTask", str(CALLS_PER_TASK))
        ),
        max_tokens=int(get_conf("spark.caseloom.model.maxTokens", "0")) or None,
        needs_key=needs_key,
    )


def create_replay_model(
    responses_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> ModelConfig:
    """Create a model that replays logged responses, to reproduce a run without API costs."""
    response_struct = struct("attempt", "http_status", "reply_body", "model_name")
    recorded_df = (
        responses_df.filter(col("attempt").between(1, max_attempts))
        .groupBy(*SECTION_KEY)
        .agg(collect_set(response_struct).alias("recorded"))
    )

    def replay_response(request: ModelRequest) -> ModelResponse:
        for response in request.prompt["recorded"] or ():
            if response["attempt"] == request.attempt:
                return ModelResponse(
                    response["http_status"],
                    response["reply_body"],
                    response["model_name"],
                )
        return ModelResponse()

    return ModelConfig(
        lambda: replay_response,
        max_attempts=max_attempts,
        first_pause_seconds=0,
        context=recorded_df,
    )


def _pass_batches_if_api_key_set(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch for batch in batches if os.environ.get(API_KEY_ENV_VAR))
