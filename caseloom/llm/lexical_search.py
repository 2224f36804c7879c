"""Top-k search over a bit-sliced signature index, with exact BM25 scores.

The bit slices can only overestimate term presence and frequency, so their query-weighted sum is an
upper bound on each document's score. Documents whose bound is below the current k-th best score
are safely pruned. The rest are scored from their exact term frequencies.

Scores are integers, so they do not depend on summation order. With ``N`` documents that have terms,
``L`` terms in the corpus and ``n`` in the document, and with every division rounded down::

    weight = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    length = 100 - b + (b n N) / L
    score  = sum of weight * ((10**9 tf) / (1000 tf + k1 length)) over the query's terms
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    ln,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from caseloom.functions.text import matches
from caseloom.llm.block_search import QUERIES_PER_BLOCK, TopKTracker, search_in_blocks
from caseloom.llm.signatures import COUNT_LEVELS, IndexBlock, build_index, hash_terms
from caseloom.llm.texts import lower_ascii, text_or_empty
from caseloom.llm.words import concat_ranges
from caseloom.operators.groups import top_k_per_group
from caseloom.sources.scratch import materialize, new_scratch_path

DEFAULT_TOP_K = 20
# Batch sizes for upper-bound computation and term frequency lookups, respectively.
TERMS_PER_BATCH = 2048
LOOKUPS_PER_BATCH = 1 << 20

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SATURATION_SCALE = 10**6


@dataclass(frozen=True)
class Bm25Params:
    """Fixed-point BM25 parameters: ``k1`` in tenths and ``b`` in hundredths."""

    k1: int = 12
    b: int = 25


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = DEFAULT_TOP_K,
    scoring: Bm25Params = Bm25Params(),
) -> DataFrame:
    """Build a temporary index of ``docs`` and query it with ``search_index``."""
    index = build_index(docs, new_scratch_path(docs.sparkSession, "signatures"))
    return search_index(index, items, k, scoring)


def search_index(
    index: DataFrame,
    items: DataFrame,
    k: int = DEFAULT_TOP_K,
    scoring: Bm25Params = Bm25Params(),
    items_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each item's top ``k`` documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``items`` must have ``item_id`` and ``text``; every occurrence of a query term counts. Only
    positive scores are returned. Ranks start at 1, and ties are broken by ``doc_id``, nulls last.
    Null and empty texts have no terms, so they never match and are excluded from all statistics.
    Texts are never truncated. Duplicate documents are counted and ranked separately. Duplicate
    items are deduplicated, but different texts with the same id are separate queries. Other columns
    are ignored. If either input is empty, no rows are returned.
    """
    doc_lengths = index.select(explode("n_terms").alias("n")).filter("n > 0")
    n_docs, n_terms = doc_lengths.agg(count("*"), F.sum("n")).first()
    queries = _build_weighted_queries(index, items, n_docs)
    hit_schema = StructType([queries.schema["item"]])
    hit_schema.add("doc_id", index.schema["doc_ids"].dataType.elementType).add(
        "score", "long"
    )
    search_factory = partial(
        ChunkSearch, k=k, scoring=scoring, n_docs=n_docs, n_terms=n_terms or 1
    )
    hits = search_in_blocks(
        index.drop("n_holders"), queries, search_factory, hit_schema, items_per_block
    )
    top_hits = top_k_per_group(
        hits, ["item"], [desc("score"), asc_nulls_last("doc_id")], k
    )
    return top_hits.select(
        "item.item_id", col("rank_no").alias("rank"), "doc_id", "score"
    )


class QueryBlock:
    """A block of queries flattened into (query, dictionary-encoded term, weight) entries."""

    def __init__(self, block: pa.RecordBatch) -> None:
        terms, weights = block["terms"].flatten().flatten()
        encoded = terms.dictionary_encode()
        self.terms = encoded.dictionary
        self.hashes = hash_terms(encoded.dictionary)
        self.sizes = block["terms"].value_lengths().to_numpy()
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.owners = np.repeat(np.arange(len(block)), self.sizes)
        self.term_nos = encoded.indices.to_numpy()
        self.weights = weights.to_numpy()

    def weight_matrix(self, start: int) -> np.ndarray:
        """Return the term-by-query weight matrix for the batch of terms beginning at ``start``."""
        matrix = np.zeros(
            (min(TERMS_PER_BATCH, len(self.terms) - start), len(self.sizes))
        )
        in_batch = (start <= self.term_nos) & (self.term_nos < start + len(matrix))
        matrix[self.term_nos[in_batch] - start, self.owners[in_batch]] = self.weights[
            in_batch
        ]
        return matrix


class ChunkSearch:
    """Top-k search over a chunk of index blocks. ``n_scored`` counts exact score evaluations."""

    def __init__(
        self, chunk: pa.Table, k: int, scoring: Bm25Params, n_docs: int, n_terms: int
    ) -> None:
        self.k, self.n_scored = k, 0
        self.blocks = [IndexBlock(row) for row in chunk.to_batches(1)]
        ids = pc.list_flatten(chunk["doc_ids"]).combine_chunks()
        id_order = pc.sort_indices(ids)
        self.ids, block_ends = ids.take(id_order), np.cumsum(
            [len(block) for block in self.blocks]
        )
        self.ranks = np.split(np.argsort(id_order.to_numpy()), block_ends)
        doc_lengths = pc.list_flatten(chunk["n_terms"]).to_pylist()
        norms = [
            100 - scoring.b + scoring.b * length * n_docs // n_terms
            for length in doc_lengths
        ]
        self.dampings = np.split(scoring.k1 * np.array(norms), block_ends)

    def __call__(self, items: pa.RecordBatch) -> list:
        queries = QueryBlock(items)
        top_k = TopKTracker(np.ones(len(items)), self.k)
        for block, ranks, length_norms in zip(self.blocks, self.ranks, self.dampings):
            bounds = compute_upper_bounds(block, queries, length_norms)
            # Score the documents with the highest bounds first, as that may prune all the others.
            is_top_candidate = np.zeros(bounds.shape, bool)
            top_idx = np.argpartition(-bounds, min(self.k, len(block)) - 1)[:, : self.k]
            np.put_along_axis(is_top_candidate, top_idx, True, axis=1)
            for mask in (is_top_candidate, ~is_top_candidate):
                query_idx, doc_idx = np.nonzero(
                    mask & (bounds >= top_k.floors[:, None])
                )
                if len(doc_idx):
                    scores = compute_exact_scores(
                        block, queries, length_norms, query_idx, doc_idx
                    )
                    top_k.offer(query_idx, scores, ranks[doc_idx])
                    self.n_scored += len(doc_idx)
        return [
            items["item"].take(top_k.contests),
            self.ids.take(top_k.ranks),
            top_k.scores,
        ]


def compute_upper_bounds(
    block: IndexBlock, queries: QueryBlock, length_norms: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the score of each query-document pair.

    A term that may reach a count level is assumed to have the highest frequency below the next.
    """
    max_saturations = [
        _compute_tf_saturation(min_tf - 1, length_norms) for min_tf in COUNT_LEVELS
    ]
    gains = np.diff([*max_saturations, np.full(len(block), _SATURATION_SCALE)], axis=0)
    bounds = np.zeros((len(queries.sizes), len(block)), np.int64)
    for start in range(0, len(queries.terms), TERMS_PER_BATCH):
        weights = queries.weight_matrix(start)
        levels = block.may_hold(queries.hashes[start : start + TERMS_PER_BATCH])
        for gain, (active_terms, bits) in zip(gains, levels):
            bounds += (weights[active_terms].T @ bits.astype(np.float64)).astype(
                np.int64
            ) * gain
    return bounds


def compute_exact_scores(
    block: IndexBlock,
    queries: QueryBlock,
    length_norms: np.ndarray,
    query_idx: np.ndarray,
    doc_idx: np.ndarray,
) -> np.ndarray:
    """Compute the exact BM25 score of each pair ``(query_idx[i], doc_idx[i])``."""
    block_term_ids = block.term_numbers(queries.terms)
    scores = []
    batch_size = max(1, LOOKUPS_PER_BATCH // int(queries.sizes.max()))
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(doc_idx), batch_size)
    ):
        sizes = queries.sizes[query_idx[batch]]
        entries = concat_ranges(queries.firsts[query_idx[batch]], sizes)
        entry_docs = np.repeat(doc_idx[batch], sizes)
        tf = block.occurrences(entry_docs, block_term_ids[queries.term_nos[entries]])
        term_scores = queries.weights[entries] * _compute_tf_saturation(
            tf, length_norms[entry_docs]
        )
        scores.append(np.add.reduceat(term_scores, np.cumsum(sizes) - sizes))
    return np.concatenate(scores)


def _compute_tf_saturation(
    tf: np.ndarray | int, length_norms: np.ndarray
) -> np.ndarray:
    return 1000 * _SATURATION_SCALE * tf // np.maximum(1000 * tf + length_norms, 1)


def _build_weighted_queries(
    index: DataFrame, items: DataFrame, n_docs: int
) -> DataFrame:
    """Return each distinct ``item`` with the IDF-weighted ``terms`` that can affect its scores."""
    key = struct("item_id", xxhash64(text_or_empty()).alias("text_hash")).alias("item")
    terms = explode(
        matches(lower_ascii(text_or_empty()), _TERM_PATTERN).cast("array<binary>")
    ).alias("term")
    query_terms = items.select("item_id", "text").distinct().select(key, terms)
    query_terms = materialize(
        query_terms.groupBy("item", "term").agg(count("*").alias("repeats"))
    )
    idf = floor(1000 * ln(lit(2.0 * n_docs + 2) / (2 * F.sum("n_holders") + 1)))
    weights = (
        index.select(
            inline(arrays_zip("terms", "n_holders")).alias("term", "n_holders")
        )
        .join(query_terms, "term", "left_semi")
        .groupBy("term")
        .agg(idf.alias("weight"))
        .filter("weight > 0")
    )
    entry = struct("term", (col("repeats") * col("weight")).alias("weight"))
    return (
        query_terms.join(weights, "term")
        .groupBy("item")
        .agg(collect_list(entry).alias("terms"))
    )
