"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import chain, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.comparison import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    replace_random_words,
    random_text,
    extract_words,
)
from tickloom.llm import jaccard
from tickloom.llm.forests import reduce_to_local_stars
from tickloom.llm.jaccard import (
    drop_near_duplicates,
    degrees_from_pairs,
    similar_pairs,
    similarity_components,
)
from tickloom.llm.shingles import SimilarityConfig, shingle_sets
from tickloom.operators.components import connected_components
from tickloom.session import create_small_dataframe


def shingles_of(text: str | None, width: int = 5) -> frozenset:
    words = extract_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_edges(texts: list, config: SimilarityConfig) -> list[tuple[int, int]]:
    sets = enumerate(shingles_of(text, config.width) for text in texts)
    return [
        (a, b)
        for (a, x), (b, y) in combinations(sets, 2)
        if x and 100 * len(x & y) >= config.percent * len(x | y)
    ]


def expected_components(
    texts: list, config: SimilarityConfig = SimilarityConfig()
) -> list[tuple[int, int, int]]:
    labels = list(range(len(texts)))
    for a, b in brute_force_edges(texts, config):
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles_of(text, config.width)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def texts() -> list:
    """Return near-threshold duplicates, a chain with disjoint ends, a shared passage and duplicated edge cases."""
    base = random_text(1, 150)
    long_text = random_text(2, 40_000)
    chain_words = random_text(3, 400).split()
    threshold_words = random_text(4, 104).split()
    return [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(base, seed, seed % 7) for seed in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(300, -1, -10)),
        *(
            f"{random_text(5, 60)} {random_text(100 + count, count)}"
            for count in range(30)
        ),
        *(" ".join(threshold_words[:count]) for count in (104, 84)),
        " ".join(threshold_words[21:]),
        *(random_text(seed, 5 + seed % 30, 2) for seed in range(60)),
        base.upper().replace(" ", "\n\t"),
        long_text,
        replace_random_words(long_text, 1, 700),
        replace_random_words(long_text, 2, 1100),
    ]


def test_shingle_sets_have_expected_sizes_and_overlaps(texts):
    hashed = shingle_sets(pa.array([text or "" for text in texts]), 5)
    exact = list(map(shingles_of, texts))
    assert list(map(len, hashed)) == list(map(len, exact))
    assert len(np.unique(np.concatenate(hashed))) == len(frozenset().union(*exact))


@pytest.mark.parametrize("percent", [1, 50, 80, 99, 100])
def test_compatible_set_sizes_are_at_most_one_band_apart(percent):
    config = SimilarityConfig(percent=percent)
    sizes = np.arange(1, 3000)
    assert (config.bands(sizes * 100 // percent) - config.bands(sizes)).max() <= 1


@pytest.mark.parametrize("links_per_task", [50, 1000])
def test_local_stars_preserve_connectivity(spark, links_per_task):
    path_nodes = np.random.default_rng(1).permutation(300).tolist()
    edges = create_small_dataframe(
        spark, [*pairwise(path_nodes), (500, 501), (600, 600)], "a long, b long"
    )
    roots = connected_components(reduce_to_local_stars(edges, links_per_task))
    assert sorted_rows(roots) == [*((node, 0) for node in range(1, 300)), (501, 500)]


def test_components_match_brute_force(spark, texts):
    assert sorted_rows(
        similarity_components(documents(spark, enumerate(texts)))
    ) == expected_components(texts)


def test_components_are_exact_with_small_blocks_low_reach_growth_and_no_broadcast(
    spark, texts, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(jaccard, "REACH_GROWTH", 4)
    config = SimilarityConfig(width=3, percent=85)
    result = similarity_components(
        documents(spark, enumerate(texts)), config, block_sets=4
    )
    assert sorted_rows(result) == expected_components(texts, config)


def test_pairs_and_members_cover_all_edges(spark, texts):
    pairs, members = similar_pairs(documents(spark, enumerate(texts)), block_sets=8)
    node_by_doc = dict(sorted_rows(members, "doc_id", "node"))
    expected = {
        tuple(sorted((node_by_doc[a], node_by_doc[b])))
        for a, b in brute_force_edges(texts, SimilarityConfig())
        if node_by_doc[a] != node_by_doc[b]
    }
    assert sorted_rows(pairs, "a", "b") == sorted(expected)
    assert all(
        shingles_of(texts[doc_id]) == shingles_of(texts[node])
        for doc_id, node in node_by_doc.items()
    )
    assert min(value for (value,) in sorted_rows(pairs, "jaccard")) == 0.8
    degrees = Counter(chain.from_iterable(brute_force_edges(texts, SimilarityConfig())))
    assert sorted_rows(degrees_from_pairs(pairs, members)) == [
        (doc_id, degrees[doc_id]) for doc_id in range(len(texts))
    ]


def test_components_with_degrees_match_brute_force(spark, texts):
    result = jaccard.components_with_degrees(
        documents(spark, enumerate(texts)), block_sets=8
    )
    degrees = Counter(chain.from_iterable(brute_force_edges(texts, SimilarityConfig())))
    assert sorted_rows(result) == [
        (*row, degrees[row[0]]) for row in expected_components(texts)
    ]


def test_large_near_duplicate_cluster_avoids_quadratic_candidate_pairs(
    spark, monkeypatch
):
    original_verify = jaccard._verify
    candidate_counts = []
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda pairs, *args: candidate_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    base = random_text(1, 200)
    near_duplicates = documents(
        spark, [(seed, replace_random_words(base, seed, 1)) for seed in range(3000)]
    )
    assert sorted_rows(
        similarity_components(near_duplicates).select("component_id").distinct()
    ) == [(0,)]
    assert sum(candidate_counts) < 5 * 3000


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    text_a = "a " + random_text(1, 30)
    text_b = "b " + random_text(2, 30)
    docs = documents(
        spark,
        [
            (None, text_a),
            (1, text_a),
            (1, text_a),
            (2, text_a),
            (3, text_a),
            (3, text_b),
            (4, text_b),
        ],
    )
    docs = docs.withColumns({"component_id": lit(-1), "node": lit("own")})
    deduped_rows = sorted_rows(
        drop_near_duplicates(docs), "doc_id", "component_id", "node"
    )
    assert deduped_rows == [(doc_id, -1, "own") for doc_id in (None, 1, 1, 3, 3)]


def test_handles_empty_input(spark):
    assert similarity_components(documents(spark, [])).count() == 0
    assert sorted_rows(jaccard.components_with_degrees(documents(spark, []))) == []
