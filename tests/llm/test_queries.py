"""Tests for the corpus queries on the sample tables, checked against reference SQL where available."""

import re
from html import unescape
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, sorted_values
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, extract_words
from tests.test_executor_loss import lose_shuffle_outputs_and_cached_blocks
from tickloom.llm import queries


@pytest.fixture(scope="module")
def documents(sample_data) -> pa.Table:
    sample = pq.read_table(sample_data / "sf0.01" / "documents.parquet")
    edge_case_rows = [
        {"doc_id": -index, "text": text}
        for index, text in enumerate(EDGE_CASE_TEXTS * 5, 1)
    ]
    return pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
    )


@pytest.fixture(scope="module")
def data_dir(documents, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(documents, corpus_dir / "documents.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "sql_name"),
    [
        (queries.near_duplicate_components, "near_duplicate_components"),
        (queries.deduplicated_lines, "deduplicated_lines"),
        (queries.repetition_verdicts, "base_repetition_measures"),
    ],
)
def test_query_matches_reference_sql(spark, documents, data_dir, query, sql_name):
    sql = (
        Path(queries.__file__).with_name(f"{sql_name}.sql").read_text(encoding="utf-8")
    )
    expected = pa.table(duckdb.connect().register("documents", documents).sql(sql))
    assert_same_rows(query(spark, data_dir).select(expected.column_names), expected)


@pytest.mark.parametrize(
    "query",
    [queries.stored_token_ids, queries.license_findings, queries.shuffled_shards],
)
def test_query_returns_one_row_per_document(spark, documents, data_dir, query):
    assert sorted_values(query(spark, data_dir).toArrow(), "doc_id") == sorted_values(
        documents, "doc_id"
    )


@pytest.mark.parametrize(
    "query",
    [queries.deduplicated_lines, queries.mixed_documents, queries.packed_pieces],
)
def test_query_returns_same_rows_after_executor_data_loss(spark, data_dir, query):
    result = query(spark, data_dir)
    expected = result.toArrow()
    lose_shuffle_outputs_and_cached_blocks(spark)
    assert_same_rows(result, expected)


def test_mixture_exhausts_undersized_domain_and_keeps_others_proportional(
    spark, sample_data
):
    mixed = (
        queries.mixed_documents(spark, str(sample_data / "sf0.1")).toArrow().to_pandas()
    )
    assert set(mixed[mixed.domain == "crawl"].groupby("doc_id").size()) == {3}
    texts = pq.read_table(sample_data / "sf0.1" / "documents.parquet")[
        "text"
    ].to_pylist()
    remaining_tokens = (
        sum(len(extract_words(text)) for text in texts)
        - mixed[mixed.domain == "crawl"].n_tokens.sum()
    )
    for domain, weight in {"news": 5, "forums": 4, "books": 6}.items():
        domain_docs = mixed[mixed.domain == domain]
        max_overshoot = domain_docs.groupby(["lang", "source"]).n_tokens.max().sum()
        assert (
            -1
            < domain_docs.n_tokens.sum() - remaining_tokens * weight / 15
            < max_overshoot
        )


def test_main_text_matches_article_blocks_for_every_sample_page(spark, sample_data):
    def extract_article_text(html: str) -> str:
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        return "\n\n".join(
            " ".join(unescape(part).split()) for part in parts if part.strip()
        )

    pages = pq.read_table(sample_data / "sf0.1" / "pages.parquet").to_pylist()
    rows_by_id = index_by_id(
        queries.page_main_texts(spark, str(sample_data / "sf0.1")), "page_id"
    )
    assert [
        page["page_id"]
        for page in pages
        if rows_by_id[page["page_id"]]["text"] != extract_article_text(page["html"])
    ] == []
