"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    inline,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from caseloom.functions.common import typed_literal, fill_null
from caseloom.llm.decontamination import find_contamination
from caseloom.llm.exact_dedup import mark_exact_duplicates
from caseloom.llm.html_extraction import extract_main_text
from caseloom.llm.lexical_search import rank_documents
from caseloom.llm.license_scan import scan_licenses
from caseloom.llm.license_templates import FAMILY_NAMES, TEMPLATES
from caseloom.llm.line_dedup import remove_duplicate_chunks
from caseloom.llm.piece_codec import encode_pieces
from caseloom.llm.quality import score_quality
from caseloom.llm.simhash import find_near_duplicate_groups
from caseloom.llm.token_counts import count_tokens
from caseloom.llm.url_filter import classify_urls
from caseloom.sources.scratch import new_scratch_path

CONTEXT_TOKENS = 4096

# Default URL allow and block rules.
URL_RULES = [
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def query_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and boilerplate."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def query_deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing passages that occur earlier in the corpus."""
    return remove_duplicate_chunks(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        _size_as_bigint("removed").alias("n_chunks_removed"),
        col("n_lines_removed").cast("bigint"),
        col("n_passage_lines").cast("bigint"),
    )


def query_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"))
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def query_piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's piece ids and of the text decoded from them."""
    encoded_df = encode_pieces(read_table(spark, data_dir, "documents"), decode=True)
    return encoded_df.select("doc_id", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    joined_ids = concat_ws(" ", col("ids").cast("array<string>"))
    return [
        _size_as_bigint("ids").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _size_as_bigint("hit_words").alias("n_hit"),
        _size_as_bigint("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def query_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def query_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag from a model trained on the same corpus."""
    return score_quality(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES`` and report the matching rule."""
    rules = typed_literal(
        URL_RULES, "array<struct<verdict: string, host: string, path: string>>"
    )
    rules_df = spark.range(1, numPartitions=1).select(inline(rules))
    return classify_urls(read_table(spark, data_dir, "pages"), rules_df)


def query_license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, along with its best match score.

    The ``base`` columns cover only name matches for the three common license families.
    """
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    base_matches = F.filter(
        "matches", lambda match: match.template_no.isin(family_indices)
    )

    def format_labels(labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _size_as_bigint(base_matches).alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        fill_null(array_max("matches.score"), 0.0).alias("score"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, benchmark)


def _size_as_bigint(values: Column | str) -> Column:
    return size(values).cast("bigint")
