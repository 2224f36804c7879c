"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, regardless of name. Every stage handles empty
tables, null and duplicate ids, and texts of any length.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from caseloom.llm.decontamination import drop_contaminated
from caseloom.llm.line_dedup import drop_duplicate_chunks
from caseloom.llm.piece_codec import encode_pieces
from caseloom.llm.quality import drop_low_quality
from caseloom.llm.queries import read_table, round_trip_digests
from caseloom.llm.simhash import drop_near_duplicates
from caseloom.llm.texts import text_or_empty
from caseloom.session import build_session
from caseloom.sources.files import exists
from caseloom.sources.scratch import cleanup_scratch_folders, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those rejected by a quality classifier trained on ``docs``."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, drop documents emptied as a result, and recompute ``n_chars``.

    Null and empty input texts are kept, with length 0. Duplicate rows are transformed identically.
    """
    deduplicated = drop_duplicate_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length(text_or_empty()).cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words form a single cluster.

    Line deduplication has already reduced near-duplicates to the lines that differ, so rows are
    compared on both their current text and their original text, if ``sf_dir`` contains the
    ``documents`` table.
    """
    has_originals = exists(spark, f"{sf_dir}/documents.parquet")
    originals = read_table(spark, sf_dir, "documents") if has_originals else None
    return drop_near_duplicates(docs, shingle_words=3, radius=2, originals=originals)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Empty documents are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, with digests of the ids and of the decoded text.

    Every sequence ends with the EOS id. A null or empty text encodes to the EOS id alone.
    """
    return encode_pieces(docs, decode=True).select(
        "doc_id", *round_trip_digests(), "ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    try:
        run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)
    finally:
        cleanup_scratch_folders()


if __name__ == "__main__":
    main()
