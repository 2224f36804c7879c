"""Test the predefined queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from caseloom.llm import queries, statements
from caseloom.llm.piece_model import load_model
from caseloom.sources.scratch import materialize
from tests.llm import test_url_filter
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_df,
    make_edge_case_docs,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_quality import make_mixed_corpus


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.001")


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    values = pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()
    return list(zip(*(values[column] for column in columns)))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def license_names(spark, data_dir: str):
    return queries.query_license_findings(spark, data_dir).drop("labels", "score")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, statements.EXACT_DUPLICATES_SQL),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (license_names, statements.LICENSE_NAMES_SQL),
        (queries.ranked_documents, statements.RANKED_DOCUMENTS_SQL),
    ],
    ids=[
        "exact_copies",
        "benchmark_overlap",
        "url_verdicts",
        "license_names",
        "ranked_documents",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    result = query(spark, sample_dir).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in result.schema.names[:2]]
    assert (
        result.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )


def test_page_texts_match_article_content(spark, folder):
    expected = Counter()
    for page_id, url, page in table(folder, "pages", "page_id", "url", "html"):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected[page_id, url, text, len(text)] += 1
    assert collect_multiset(queries.query_page_texts(spark, folder)) == expected


def test_url_verdicts_match_reference(spark, folder):
    rules = [
        (rule["host"], rule["path"], rule["verdict"]) for rule in queries.URL_RULES
    ]
    expected = test_url_filter.expected_filter_results(
        table(folder, "pages", "page_id", "url"), rules
    )
    assert collect_multiset(queries.url_verdicts(spark, folder)) == expected


def test_line_dedup_preserves_all_distinct_lines(spark, folder):
    before = [
        line
        for [text] in table(folder, "documents", "text")
        for line in text.splitlines()
    ]
    rows = queries.query_deduplicated_lines(spark, folder).collect()
    after = [line for row in rows for line in row.text.splitlines()]
    assert set(after) == set(before)
    assert len(before) - len(after) == sum(row.n_lines_removed for row in rows) > 0


def test_quality_predictions_match_labels_used_to_tune_heuristics(spark, sample_dir):
    predictions = {
        row.doc_id: row.keep
        for row in queries.query_quality_scores(spark, sample_dir).collect()
    }
    labels = table(sample_dir, "labels", "doc_id", "quality")
    assert sum(
        predictions[doc_id] == quality for doc_id, quality in labels
    ) > 0.98 * len(labels)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    item = generate_prose("item", 30)
    footer = f"\n{generate_prose('foot', 9)}\n{generate_prose('note', 9)}"
    benchmark = make_df(spark, [(1, item)], "item_id bigint, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    lines = [generate_prose((806, i), 70) for i in range(30)]
    injected_rows = [
        (801, generate_prose(801, 99) + footer),
        (802, generate_prose(802, 99) + footer),
        (803, generate_prose(803, 999)),
        (804, generate_prose(803, 999).lower()),
        (805, f"{generate_prose(805, 99)} {item}"),
        (806, "\n".join(lines)),
        (807, "\n".join([f"Yet {lines[0]}", *lines[1:]])),
    ]
    docs = documents(
        spark, [*make_mixed_corpus(range(60)), *injected_rows, *make_edge_case_docs()]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", length("text").cast("bigint"))
    )
    columns, dropped_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        ids_before = collect_multiset(docs.select("doc_id"))
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        dropped_by_stage.append(
            {
                doc_id
                for [doc_id] in ids_before - collect_multiset(docs.select("doc_id"))
            }
        )
    low_quality_ids = {*range(0, 60, 5), 901, 902, 903, -906, None}
    assert dropped_by_stage == [low_quality_ids, set(), {804, 807, 904}, {805}]
    assert docs.filter("n_chars != length(text)").isEmpty()

    encoded = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).filter(
        "doc_id = 802"
    )
    assert encoded.first().ids == load_model().encode(
        generate_prose(802, 99), add_eos=True
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, key in ("documents", "doc_id"), ("benchmark", "item_id"):
        make_df(spark, [], f"{key} bigint, text string").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
