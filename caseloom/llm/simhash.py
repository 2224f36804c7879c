"""Near-duplicate detection using SimHash fingerprints and bit-sliced comparison.

Fingerprints within Hamming distance ``radius`` match on at least one of ``radius + 1`` bands, so
comparing only those that share a band misses no pairs. Identical fingerprints are deduplicated
first. Oversized buckets are split recursively by banding their remaining bits. Any bucket still
too large for one task is divided into a few tiles, and each pair of tiles is compared
independently. Each task emits only a spanning forest of the edges it finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
)

from caseloom.functions.common import typed_literal
from caseloom.llm.bit_slices import find_hamming_neighbours, unpack_bits
from caseloom.llm.texts import (
    document_key,
    apply_preserving_columns,
    map_slices,
    slices,
    text_or_empty,
    to_utf8_bytes,
)
from caseloom.operators.components import connected_components
from caseloom.operators.groups import skew_join_by_size, first_row_per_group
from caseloom.sources.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE_SIZE = 4096
# At radius 2, four splits leave 14 bits unconstrained, so no bucket has more than four tiles.
MAX_SPLITS = 4
STRETCH_BYTES = 1 << 18

_WHITESPACE_PATTERN = re.compile(rb"\s")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle
    is treated as one shingle, and a text with no words has fingerprint zero.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for segment in _stretches(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + segment.lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    if words and not n_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"), "little"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint``, ``component_id`` and ``group_size``.

    Groups are connected components of the near-duplicate graph. ``component_id`` is the smallest
    id in the component, and is null only if all its ids are null. Null and empty texts have
    fingerprint zero and are matched like any other. Duplicate rows all count towards ``group_size``.

    Texts are hashed in full regardless of length. Empty input returns no rows, and other columns
    are ignored.
    """
    return _assign_components(docs, shingle_words, radius).select(
        "doc.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the smallest id in each component, breaking ties by hash.

    Near duplicates may no longer match if shared passages were removed from ``docs``. In that case,
    pass ``originals`` to group the original texts too: a row is then also dropped if its original's
    component contains a smaller id that is present in ``docs``. This extra check skips null ids and
    ids whose originals fall into different components.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        canonical_keys = (
            _assign_components(df, shingle_words, radius)
            .filter("doc = first")
            .select("doc")
            .distinct()
        )
        if originals is not None:
            duplicate_ids = _find_duplicate_ids(
                _assign_components(originals, shingle_words, radius), df
            )
            canonical_keys = canonical_keys.join(
                duplicate_ids, col("doc.doc_id") == col("doc_id"), "left_anti"
            )
        canonical_keys = materialize(canonical_keys)
        canonical_docs = df.join(canonical_keys, document_key() == canonical_keys.doc)
        return first_row_per_group(canonical_docs, ["doc"], [to_json("others")])

    return apply_preserving_columns(docs, deduplicate)


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints within Hamming distance ``radius``.

    Redundant edges may be omitted, but the connected components are the same as with all pairs.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius is a number of bits from 0 to 63")
    n_tiles = ceil(col("n") / tile_size)
    own_tile = col("own")
    other_tile = col("other")
    tile_pairs = (
        _build_lsh_buckets(fingerprints, radius, largest=(radius + 1) * tile_size)
        .withColumn("own", pmod(F.hash("fingerprint"), n_tiles))
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .groupBy("bucket", least(own_tile, other_tile), greatest(own_tile, other_tile))
        .agg(
            collect_list(when(own_tile <= other_tile, col("fingerprint"))).alias(
                "probes"
            ),
            collect_list(when(own_tile >= other_tile, col("fingerprint"))).alias(
                "targets"
            ),
        )
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch, batch["probes"]):
                yield _find_spanning_edges(
                    batch_slice["probes"], batch_slice["targets"], radius
                )

    return tile_pairs.select("probes", "targets").mapInArrow(
        compare_tiles, "a bigint, b bigint"
    )


def _stretches(text: bytes) -> Iterator[bytes]:
    """Yield segments ending at word boundaries, to avoid tokenizing a long text all at once."""
    start = 0
    while start < len(text):
        whitespace_match = _WHITESPACE_PATTERN.search(text, start + STRETCH_BYTES)
        end = whitespace_match.end() if whitespace_match else len(text)
        yield text[start:end]
        start = end


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint``, canonical key ``first`` and ``group_size``."""

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        unsigned = [fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)]
        return [np.array(unsigned, np.uint64).view(np.int64)]

    keyed_docs = docs.select(document_key().alias("doc"), "text")
    hashed_docs = materialize(
        map_slices(
            keyed_docs,
            [text_or_empty()],
            compute_fingerprints,
            "fingerprint bigint",
            ["doc"],
        )
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.count("*").alias("n"), F.min("doc").alias("first")
        )
    )
    roots = connected_components(find_near_duplicate_edges(fingerprints, radius))
    members = materialize(
        fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = materialize(
        members.groupBy("root")
        .agg(
            F.count("*").alias("n"),
            F.min("first").alias("first"),
            F.sum("n").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    group_lookup = skew_join_by_size(
        members.select("fingerprint", "root"),
        groups.drop("n"),
        ["root"],
        groups,
        ["fingerprint"],
    )
    joined = skew_join_by_size(
        hashed_docs,
        group_lookup.drop("root"),
        ["fingerprint"],
        fingerprints,
        ["doc"],
        "left",
    )
    return joined.withColumn("first", coalesce("first", "doc")).fillna(
        {"group_size": 1}
    )


def _find_duplicate_ids(components: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the ids in ``docs`` that share a component with a smaller id also in ``docs``."""
    members = materialize(
        components.groupBy(col("doc.doc_id").alias("doc_id"))
        .agg(F.min("first").alias("group"), F.max("first").alias("other_group"))
        .filter("group = other_group")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    canonical_ids = members.groupBy("group").agg(F.min("doc_id").alias("doc_id"))
    return members.select("doc_id").join(canonical_ids, "doc_id", "left_anti")


def _build_lsh_buckets(fingerprints: DataFrame, radius: int, largest: int) -> DataFrame:
    """Return a row per ``fingerprint`` and non-singleton LSH bucket, with the bucket size ``n``.

    Fingerprints in a bucket match on its masked bits. Any two within ``radius`` share a bucket.
    """
    entries, masks, finalized_dfs = (
        fingerprints.select("fingerprint", lit(0).alias("mask_no")),
        [0],
        [],
    )
    for depth in range(1, MAX_SPLITS + 1):
        masks = [
            mask | band
            for mask in masks
            for band in _split_mask_into_bands(~mask, radius + 1)
        ]
        signed_masks = typed_literal(
            np.array(masks, np.uint64).view(np.int64).tolist(), "array<bigint>"
        )
        first_mask_no = col("mask_no") * (radius + 1)
        masked_bits = col("fingerprint").bitwiseAND(get(signed_masks, "mask_no"))
        entries = entries.select(
            "fingerprint",
            explode(sequence(first_mask_no, first_mask_no + radius)).alias("mask_no"),
        ).withColumn("bucket", xxhash64("mask_no", masked_bits))
        bucket_sizes = materialize(
            entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
        )
        entries = skew_join_by_size(
            entries, bucket_sizes, ["bucket"], bucket_sizes, ["fingerprint"]
        )
        is_oversized = col("n") > largest
        if depth == MAX_SPLITS or bucket_sizes.filter(is_oversized).isEmpty():
            break
        entries = materialize(entries)
        finalized_dfs.append(entries.filter(~is_oversized))
        entries = entries.filter(is_oversized)
    return reduce(lambda acc, df: acc.unionByName(df), finalized_dfs, entries)


def _split_mask_into_bands(mask: int, count: int) -> list[int]:
    """Assign mask bits to bands round-robin, so the first bit planes read vary within any bucket."""
    bits = [1 << bit for bit in range(64) if mask >> bit & 1]
    return [sum(bits[band::count]) for band in range(count)]


def _find_spanning_edges(
    probes: pa.ListArray, targets: pa.ListArray, radius: int
) -> pa.RecordBatch:
    """Compare each row's probes and targets, and link fingerprints to their component's minimum."""
    probe_values, target_values = (
        side.flatten().to_numpy().view(np.uint64) for side in (probes, targets)
    )
    n_probes, n_targets = (
        side.value_lengths().to_numpy() for side in (probes, targets)
    )
    ends = np.cumsum(n_targets, dtype=np.int64)
    starts = np.repeat(ends - n_targets, n_probes)
    ends = np.repeat(ends, n_probes)

    nodes, node_indices = np.unique(
        np.concatenate([probe_values, target_values]).view(np.int64),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    for probe, target in find_hamming_neighbours(
        probe_values, target_values, starts, ends, radius
    ):
        roots = _union_find(
            roots, node_indices[probe], node_indices[len(probe_values) + target]
        )
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch([nodes[is_non_root], nodes[roots[is_non_root]]], ["a", "b"])


def _union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]``, and return each node's root (its set's minimum)."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
