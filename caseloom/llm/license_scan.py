"""Detect license names and notices in a corpus using an n-gram filter with diagonal voting.

The rolling hash of each word n-gram in each document is joined to the template n-grams. Each hit
votes for a *diagonal*: its position in the text minus its position in the template. An exact copy
puts all its votes on one diagonal, and each inserted or deleted word shifts later votes by one.
Nearby diagonals are therefore merged into bands, and each band with enough votes yields a
candidate span that is then verified word by word.

The filter has no false negatives. A passage within ``e`` edits of an ``m``-word template shares at
least ``m + 1 - n (e + 1)`` of its n-grams, on diagonals at most ``e`` apart (Jokinen and Ukkonen,
1991). That is the vote threshold, and short templates use an ``n`` small enough to keep it positive.

Candidate spans are joined back to their texts. A text with too few template n-grams to reach any
threshold cannot match, so only its word count enters that join, which avoids shuffling the corpus.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from caseloom.functions.common import typed_literal
from caseloom.llm.alignment import occurrences
from caseloom.llm.license_templates import TEMPLATES, LicenseTemplate
from caseloom.llm.texts import (
    ID_COLUMNS,
    get_passthrough_columns,
    document_key,
    map_slices,
    slices,
    text_or_empty,
    to_utf8_bytes,
)
from caseloom.llm.words import (
    TokenizedTexts,
    to_list_array,
    iter_word_segments,
    concat_ranges,
    rolling,
)
from caseloom.operators.groups import salted_join
from caseloom.sources.scratch import materialize

NGRAM_WORDS = 3
# Above this many template words in total, use a salted shuffle join instead of a broadcast join.
MAX_BROADCAST_PLACES = 1 << 20

_MATCHES_SCHEMA = (
    "matches array<struct<first_word: bigint, n_words: bigint, template_no: int, label: string, "
    "score: double>>"
)
# Fixed-point scale for fractions of a vote threshold. Scaled fractions are rounded up.
_THRESHOLD_SCALE = 1 << 20


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_WORDS,
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return each row's ``n_words`` and its template ``matches``, ordered by position in the text.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Matching is
    case-insensitive for ASCII letters. Each match has its span, the template's index in
    ``templates``, its label, and a ``score`` of 1 minus the fraction of edited words. All exact
    occurrences are reported, even if they overlap. Among overlapping fuzzy matches of a template,
    only the best is reported, with ties going to the first.

    Null and empty texts have no words and no matches. Each row is scanned in full and independently,
    even if its id is null or duplicated. Empty input returns no rows, and other columns are dropped
    unless listed in ``carry``.
    """
    if not templates or ngram_size < 1:
        raise ValueError("a scan needs templates, and k-grams of at least one word")
    columns = get_passthrough_columns(
        carry, ("_doc", "_spans", "_text", "n_words", "matches")
    )
    keyed_docs = docs.select(
        *dict.fromkeys([*columns, "text"]), document_key().alias("_doc")
    )
    prefiltered = prefilter_texts(keyed_docs, templates, ngram_size, [*columns, "_doc"])
    spans = materialize(
        find_candidate_spans(docs, templates, ngram_size)
        .groupBy(col("doc").alias("_doc"))
        .agg(
            sort_array(collect_list(struct("template_no", "start", "end"))).alias(
                "_spans"
            )
        )
    )
    joined = prefiltered.join(spans, "_doc", "left")
    inputs = [col("_text"), col("_spans")]
    return map_slices(
        joined, inputs, SpanVerifier(templates), _MATCHES_SCHEMA, [*columns, "n_words"]
    )


def prefilter_texts(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_WORDS,
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return each row's ``n_words`` and ``_text``, which is empty if no template can match.

    Each n-gram is weighted by the reciprocal of the lowest vote threshold among the templates that
    contain it, so the weights of any match sum to at least 1.
    """
    lengths = _compute_ngram_lengths(templates, ngram_size)
    template_ngrams = _hash_template_ngrams(templates, lengths)
    thresholds = np.take(
        _compute_ngram_thresholds(templates, lengths),
        template_ngrams["template_no"].to_numpy(),
    )
    weights = (
        pd.Series(-(-_THRESHOLD_SCALE // thresholds))
        .groupby(template_ngrams["gram"].to_numpy())
        .max()
    )

    def prefilter_slice(texts: pa.Array) -> list:
        scores = np.zeros(len(texts))
        for words, _, ngrams, counts in _iter_rolling_hashes(texts, lengths):
            weight_indices = weights.index.get_indexer(ngrams)
            hits = np.flatnonzero(weight_indices >= 0)
            text_indices = np.cumsum(counts).searchsorted(hits, "right")
            scores += np.bincount(
                text_indices, weights.to_numpy()[weight_indices[hits]], len(texts)
            )
            n_words = words.n_before + words.counts
        return [n_words, pc.if_else(scores >= _THRESHOLD_SCALE, texts, "")]

    return map_slices(
        docs, [text_or_empty()], prefilter_slice, "n_words bigint, _text string", carry
    )


def find_candidate_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_WORDS,
) -> DataFrame:
    """Return the word spans that meet the vote threshold, per ``doc`` key and ``template_no``."""
    lengths = _compute_ngram_lengths(templates, ngram_size)

    def lookup_by_template(values: list[int]) -> Column:
        return get(typed_literal(values, "array<int>"), "template_no")

    template_size = lookup_by_template([len(template.words) for template in templates])
    max_edits = lookup_by_template([template.max_edits for template in templates])
    doc_ngrams = _hash_document_ngrams(docs, lengths)
    template_ngrams = docs.sparkSession.createDataFrame(
        _hash_template_ngrams(templates, lengths)
    )
    if sum(len(template.words) for template in templates) <= MAX_BROADCAST_PLACES:
        hits = doc_ngrams.join(broadcast(template_ngrams), "gram")
    else:
        hits = salted_join(
            doc_ngrams, template_ngrams, ["gram"], salt_by=struct("doc", "word_no")
        )

    diagonal_window = Window.partitionBy("doc", "template_no").orderBy("diagonal")
    return (
        hits.groupBy(
            "doc", "template_no", (col("word_no") - col("place")).alias("diagonal")
        )
        .agg(count("*").alias("votes"))
        .withColumn(
            "is_apart",
            col("diagonal") - lag("diagonal").over(diagonal_window) > max_edits,
        )
        .withColumn("band", count_if("is_apart").over(diagonal_window))
        .groupBy("doc", "template_no", "band")
        .agg(
            greatest(F.min("diagonal") - max_edits, lit(0)).alias("start"),
            (F.max("diagonal") + template_size + max_edits).alias("end"),
            F.sum("votes").alias("votes"),
        )
        .where(
            col("votes")
            >= lookup_by_template(_compute_ngram_thresholds(templates, lengths))
        )
        .drop("band")
    )


class SpanVerifier:
    """Find template matches within the sorted candidate spans of a slice of texts.

    Words are dictionary-encoded against the template vocabulary, and spans and matches are stored
    in numeric arrays, so even a text full of license names creates no long-lived Python objects.
    """

    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        words = pa.array(
            [template.words for template in templates], pa.list_(pa.large_binary())
        )
        encoded = words.flatten().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._sizes = words.value_lengths().to_numpy()
        self._patterns = to_list_array(encoded.indices, self._sizes).to_pylist()
        self._max_edits = [template.max_edits for template in templates]
        self._labels = pa.array([template.label for template in templates])

    def __call__(self, texts: pa.Array, spans: pa.ListArray) -> list[pa.ListArray]:
        segments = [
            (words.counts, self._coded(words))
            for words in iter_word_segments(to_utf8_bytes(texts))
        ]
        counts = sum(counts for counts, _ in segments)
        word_ids = memoryview(np.concatenate([word_ids for _, word_ids in segments]))
        text_offsets = np.cumsum(counts) - counts
        match_buffer = array("q")
        for template_no, offset, limit in zip(
            *map(memoryview, _merge_overlapping_spans(spans, text_offsets, counts))
        ):
            pattern = self._patterns[template_no]
            max_edits = self._max_edits[template_no]
            for start, end, edits in occurrences(
                pattern, word_ids[offset:limit], max_edits
            ):
                match_buffer.extend((offset + start, end - start, template_no, edits))

        matches = np.frombuffer(match_buffer, np.int64).reshape(-1, 4).T
        starts, lengths, template_indices, edits = matches[:, np.lexsort(matches[::-1])]
        text_indices = text_offsets.searchsorted(starts, "right") - 1
        fields = {
            "first_word": starts - text_offsets[text_indices],
            "n_words": lengths,
            "template_no": template_indices.astype(np.int32),
            "label": self._labels.take(template_indices),
            "score": 1 - edits / self._sizes[template_indices],
        }
        match_structs = pa.record_batch(fields).to_struct_array()
        return [
            to_list_array(
                match_structs, np.bincount(text_indices, minlength=len(texts))
            )
        ]

    def _coded(self, words: TokenizedTexts) -> np.ndarray:
        return pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()


def _merge_overlapping_spans(
    spans: pa.ListArray, offsets: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping spans and return their template indices and slice-wide start/end word offsets."""
    text_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    fields = map(spans.flatten().field, ("template_no", "start", "end"))
    template_indices, starts, ends = (field.to_numpy() for field in fields)
    starts = offsets[text_indices] + starts
    ends = offsets[text_indices] + np.minimum(ends, counts[text_indices])
    is_boundary = np.ones(len(text_indices) + 1, bool)
    is_boundary[1:-1] = (template_indices[1:] != template_indices[:-1]) | (
        starts[1:] >= ends[:-1]
    )
    return [
        template_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    ]


def _compute_ngram_lengths(
    templates: Sequence[LicenseTemplate], ngram_size: int
) -> list[int]:
    return [
        min(ngram_size, len(template.words) // (template.max_edits + 1))
        for template in templates
    ]


def _compute_ngram_thresholds(
    templates: Sequence[LicenseTemplate], lengths: Sequence[int]
) -> list[int]:
    return [
        len(template.words) + 1 - n * (template.max_edits + 1)
        for template, n in zip(templates, lengths)
    ]


def _iter_rolling_hashes(
    texts: pa.Array, lengths: Sequence[int]
) -> Iterator[tuple[TokenizedTexts, int, np.ndarray, np.ndarray]]:
    """For each segment and n-gram length, yield the words and the new n-grams' start, hashes and counts."""
    for words in iter_word_segments(to_utf8_bytes(texts), overlap=max(lengths) - 1):
        hashes = words.hashes()
        for length in sorted(set(lengths)):
            n_seen = max(words.n_repeated - length + 1, 0)
            counts = np.maximum(words.counts - n_seen - length + 1, 0)
            ngrams = rolling(hashes, length)[
                concat_ranges(words.firsts[:-1] + n_seen, counts)
            ]
            yield words, words.n_before + n_seen, ngrams.view(np.int64), counts


def _hash_document_ngrams(docs: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return the hash (``gram``) and start position (``word_no``) of each n-gram of the given lengths."""
    keyed_docs = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    schema = StructType(
        [keyed_docs.schema[0], *StructType.fromDDL("start bigint, grams array<bigint>")]
    )

    def hash_slice(batch_slice: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for _, start, ngrams, counts in _iter_rolling_hashes(
            batch_slice["text"], lengths
        ):
            columns = [
                batch_slice["doc"],
                np.full(len(counts), start),
                to_list_array(ngrams, counts),
            ]
            yield pa.record_batch(columns, schema.names)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch, batch["text"]):
                yield from hash_slice(batch_slice)

    exploded = keyed_docs.mapInArrow(hash_batches, schema).select(
        "doc", "start", posexplode("grams")
    )
    return exploded.select(
        "doc",
        (exploded.start + exploded.pos).alias("word_no"),
        exploded.col.alias("gram"),
    )


def _hash_template_ngrams(
    templates: Sequence[LicenseTemplate], lengths: Sequence[int]
) -> pa.Table:
    """Return the hash (``gram``) and start position (``place``) of each template n-gram."""
    ngrams = [
        rolling(TokenizedTexts(template.words).hashes(), length)
        for template, length in zip(templates, lengths)
    ]
    counts = np.array([len(hashes) for hashes in ngrams])
    columns = {
        "gram": np.concatenate(ngrams).view(np.int64),
        "template_no": np.repeat(np.arange(len(templates), dtype=np.int32), counts),
        "place": concat_ranges(np.zeros_like(counts), counts),
    }
    return pa.table(columns)
