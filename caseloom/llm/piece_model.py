"""Utilities for loading SentencePiece models."""

from __future__ import annotations

import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Appending these bytes to a serialised model sets normalizer_spec.add_dummy_prefix to false.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
# Input that normalisers commonly alter: repeated spaces, uppercase, a ligature, a combining accent.
_NORMALISATION_TEST_TEXT = " A  \ufb01\te\u0301 "


def load_model(path: str | None = None) -> SentencePieceProcessor:
    """Load a BPE model with byte fallback, defaulting to the model in ``$TOKENIZER_DIR``.

    The model is read on the driver and serialised with the tasks, so executors do not need the file.
    """
    model_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    model = SentencePieceProcessor(model_proto=model_file.read_bytes())
    if not model.is_byte(model.piece_to_id("<0x00>")) or _is_unigram_model(model):
        raise ValueError(
            f"{model_file} is not a merge-type (BPE) model with byte fallback"
        )
    return model


def build_continuation_model(model: SentencePieceProcessor) -> SentencePieceProcessor:
    """Return a copy of the model that adds no leading space, for chunks after the first."""
    continuation = SentencePieceProcessor(
        model_proto=model.serialized_model_proto() + _NO_LEADING_SPACE
    )
    if continuation.normalize(
        _NORMALISATION_TEST_TEXT
    ) != _NORMALISATION_TEST_TEXT.replace(" ", SPACE_MARKER):
        raise ValueError(
            "a text can only be encoded in parts if the model does not normalise it"
        )
    return continuation


def _is_unigram_model(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
