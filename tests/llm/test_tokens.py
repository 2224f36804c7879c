"""Compare chunked token counts and the merge encoder with SentencePiece on unchunked text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseloom.llm import piece_codec, token_counts
from caseloom.llm.piece_codec import MergeEncoder, decode_pieces, encode_pieces
from caseloom.llm.piece_model import load_model
from caseloom.llm.token_counts import ChunkedCounter, count_tokens
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_df,
    make_edge_case_docs,
    generate_prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = ["a", "aa" * 20, " ", " " * 33, "\n", "▁", "the", "tion", "=" * 70]
TEXT_FRAGMENTS += ["<s>", "😀", "𐍈", "\0", "1"]
texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=5), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def encoder(model):
    return MergeEncoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return piece_codec._build_decoder(model)


@pytest.fixture(scope="module")
def counters(model):
    return [
        ChunkedCounter(model, *sizes)
        for sizes in [(1, 1), (3, 1), (7, 2), (16, 4), (50, 200)]
    ]


@settings(deadline=None, database=None, max_examples=150)
@given(text=texts)
def test_token_count_is_independent_of_chunk_size(model, counters, text):
    assert {counter.count(text) for counter in counters} == {len(model.encode(text))}


def capture_encoded_lengths(
    counter: ChunkedCounter, text: str, monkeypatch
) -> list[int]:
    lengths, original_offsets = [], counter.offsets
    monkeypatch.setattr(
        counter,
        "offsets",
        lambda _, start, end: lengths.append(end - start)
        or original_offsets(text, start, end),
    )
    assert counter.count(text) == len(counter.opening.encode(text))
    return lengths


@pytest.mark.parametrize(
    "unit", [generate_prose(1, 500), "a", " ", "ab", "漢字", "𐍈"], ids=len
)
def test_large_text_is_encoded_in_bounded_chunks(model, unit, monkeypatch):
    text = "x" + unit * (60_000 // len(unit))
    assert (
        max(capture_encoded_lengths(ChunkedCounter(model, 1001, 8), text, monkeypatch))
        < 1200
    )


def test_overlap_expands_into_previous_chunks_until_tokens_align(model, monkeypatch):
    original_shared_token = token_counts._shared_token

    def shared_token_if_wide_span(left, right):
        return (
            original_shared_token(left, right)
            if right[-1, 1] - right[0, 0] > 330
            else None
        )

    monkeypatch.setattr(token_counts, "_shared_token", shared_token_if_wide_span)
    assert (
        max(
            capture_encoded_lengths(
                ChunkedCounter(model, 100, 2), generate_prose(2, 300), monkeypatch
            )
        )
        > 330
    )


@settings(deadline=None, database=None, max_examples=100)
@given(batch=st.lists(texts, min_size=1, max_size=4))
def test_merge_encoder_matches_sentencepiece_ids(model, encoder, batch):
    assert [ids.tolist() for ids in encoder.encode(batch)] == [
        model.encode(t) for t in batch
    ]


@pytest.mark.parametrize("array_agenda_pairs", [0, 10_000])
def test_heap_and_array_merge_queues_match_sentencepiece(
    model, encoder, array_agenda_pairs, monkeypatch
):
    monkeypatch.setattr(piece_codec, "ARRAY_AGENDA_PAIRS", array_agenda_pairs)
    text = (
        generate_prose(3, 400)
        + "".join(TEXT_FRAGMENTS)
        + generate_prose(4, 100).replace(" ", "")
    )
    assert encoder.encode([text])[0].tolist() == model.encode(text)


@settings(deadline=None, database=None, max_examples=40)
@given(text=texts)
def test_chunking_preserves_ids_and_decoded_text(model, encoder, decoder, text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(piece_codec, "STRETCH_CHARS", 1 + len(text) % 7)
        patch.setattr(piece_codec, "OVERLAP_PIECES", 1 + len(text) % 2)
        [ids] = encoder.encode([text])
        assert ids.tolist() == model.encode(text)
        assert decoder(np.int32([1, *ids, 2])) == model.decode([1, *ids.tolist(), 2])


@pytest.mark.parametrize("unit", ["ha", "=", " ", "a", "𐍈", "ꙮ"])
def test_long_repeated_sequence_is_merged_in_bounded_chunks(
    model, encoder, unit, monkeypatch
):
    lengths, original_checked = [], encoder._checked
    monkeypatch.setattr(piece_codec, "STRETCH_CHARS", 1001)
    monkeypatch.setattr(
        encoder,
        "_checked",
        lambda chunks, reference: lengths.append(len(*chunks))
        or original_checked(chunks, reference),
    )
    text = "x" + unit * 20_000
    assert (
        encoder.encode([text])[0].tolist() == model.encode(text) and max(lengths) < 1300
    )


def test_counts_encodes_and_decodes_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_docs()))
    rows = [
        (doc_id, text or "", model.encode(text or ""))
        for doc_id, text in make_edge_case_docs()
    ]
    assert collect_multiset(count_tokens(docs_df)) == Counter(
        (doc_id, len(text.encode()), len(ids)) for doc_id, text, ids in rows
    )

    encoded_df = encode_pieces(docs_df, decode=True)
    actual = Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in encoded_df.collect()
    )
    assert actual == Counter(
        (doc_id, (*ids, 2), text.replace("▁", " ")) for doc_id, text, ids in rows
    )
    assert collect_multiset(
        decode_pieces(encode_pieces(docs_df, add_bos=True))
    ) == collect_multiset(encoded_df.drop("ids"))


def test_decode_ignores_null_ids(spark, model):
    rows = [(1, None), (2, []), (3, [None, *model.encode("a b")])]
    decoded_df = decode_pieces(make_df(spark, rows, "doc_id bigint, ids array<bigint>"))
    assert dict(decoded_df.collect()) == {1: "", 2: "", 3: "a b"}


def test_sentencepiece_mismatch_fails_job(spark, model, monkeypatch):
    faulty_encoder = MergeEncoder(model)
    faulty_encoder.products[:-1] = model.piece_to_id("a")
    monkeypatch.setattr(piece_codec, "MergeEncoder", lambda _: faulty_encoder)
    with pytest.raises(Exception, match="differently"):
        encode_pieces(documents(spark, [(1, "the")])).collect()


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert count_tokens(docs_df).collect() == encode_pieces(docs_df).collect() == []
