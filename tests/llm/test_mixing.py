"""Tests for token budgets (against hand-computed values) and sampling (against a scan of each leaf's epochs)."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, lit, posexplode, xxhash64

from tests.comparison import physical_plan, sorted_rows
from tickloom.llm.mixing import Mixture, allocate_leaf_budgets, mix_sources
from tickloom.session import create_small_dataframe

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
LEAVES_SCHEMA = "domain string, lang string, source string, leaf_tokens long"
LEAF_ROWS = [
    ("web", "en", "a", 10),
    ("web", "en", "b", 200),
    ("web", "de", "c", 300),
    ("books", "en", "d", 5000),
]


@pytest.mark.parametrize(
    ("changes", "budgets"),
    [
        pytest.param({"total_tokens": 80}, [10, 10, 20, 40], id="weights alone"),
        pytest.param(
            {"total_tokens": 400},
            [10, 90, 100, 200],
            id="a sibling covers the shortage",
        ),
        pytest.param(
            {"total_tokens": 1000}, [10, 200, 290, 500], id="then the other language"
        ),
        pytest.param(
            {"total_tokens": 2000}, [10, 200, 300, 1490], id="then the other domain"
        ),
        pytest.param({"total_tokens": 10**15}, [10, 200, 300, 5000], id="all is spent"),
        pytest.param(
            {"total_tokens": 400, "max_epochs": 3},
            [30, 70, 100, 200],
            id="epochs add capacity",
        ),
        pytest.param(
            {"corpus_share": 0.1, "domain_weights": {"web": 0}}, [551], id="excluded"
        ),
        pytest.param(
            {"total_tokens": 400, "lang_weights": {"en": 3, "de": 1.0}},
            [10, 140, 50, 200],
            id="weighted",
        ),
    ],
)
def test_allocates_leaf_budgets(spark, changes, budgets):
    result = allocate_leaf_budgets(
        create_small_dataframe(spark, LEAF_ROWS, LEAVES_SCHEMA),
        replace(Mixture(max_epochs=1), **changes),
    )
    assert [budget for _, budget in sorted_rows(result, "source", "budget")] == budgets


def test_samples_each_leaf_in_epoch_order_until_budget_is_reached(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    sources = ["hot"] * 12 + ["warm"] * 3 + ["rare"]
    rows = [
        (doc_id, "w " * (1 + doc_id * 7 % 40), "en", sources[doc_id % 16])
        for doc_id in range(1600)
    ]
    docs = create_small_dataframe(spark, rows, DOCS_SCHEMA)
    mixture = Mixture(total_tokens=21_000, max_epochs=4, seed=5)
    sort_keys = [
        xxhash64(xxhash64(lit(5), "doc_id", "text"), lit(epoch).cast("long"))
        for epoch in range(4)
    ]
    candidates = sorted_rows(
        docs.select("*", posexplode(array(*sort_keys))),
        "pos",
        "col",
        "doc_id",
        "source",
        "text",
    )

    tokens_by_source, expected = defaultdict(int), []
    for epoch, _, doc_id, source, text in candidates:
        if tokens_by_source[source] < 7000:
            tokens_by_source[source] += len(text.split())
            expected.append((doc_id, epoch))
    mixed = mix_sources(docs.repartition(5), mixture)
    assert sorted_rows(mixed, "doc_id", "epoch") == sorted(expected)
    assert max(epoch for _, epoch in expected) == 3
    assert "Python" not in physical_plan(mixed)


def test_handles_nulls_duplicate_rows_long_texts_and_column_collisions(spark):
    rows = [
        (None, "a b", None, None),
        *[(1, "a", "en", "x")] * 2,
        (2, None, "en", "x"),
        (3, " ", "de", "y"),
    ]
    docs = create_small_dataframe(
        spark, [*rows, (4, "w " * 200_000, None, "x")], DOCS_SCHEMA
    )
    docs = docs.withColumns({"epoch": lit("old"), "domain": lit(1), "budget": lit(2)})
    mixed = mix_sources(
        docs, Mixture(domains={"x": "web"}, corpus_share=2, max_epochs=2)
    )
    assert Counter(
        sorted_rows(mixed, "doc_id", "lang", "domain", "n_tokens", "budget")
    ) == {
        (None, None, "unknown", 2, 2): 2,
        (1, "en", "web", 1, 2): 4,
        (4, None, "web", 200_000, 2): 2,
    }


def test_handles_empty_input(spark):
    assert (
        mix_sources(create_small_dataframe(spark, [], DOCS_SCHEMA), Mixture()).count()
        == 0
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture(source_weights={"a": -1})
