"""Tests for I-Match fingerprints, checked against term sets computed in Python."""

import math
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.comparison import physical_plan, sorted_rows, sorted_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    random_text,
)
from tickloom.llm import fingerprints
from tickloom.llm.fingerprints import (
    IMatchConfig,
    format_signatures,
    build_lexicon,
    fingerprint_documents,
    signature_similarity,
)
from tickloom.session import create_small_dataframe

BASE = random_text(0, 150, 3000)
VARIANTS = [
    f"THE {BASE.upper()}, typoxq!",
    " ".join(reversed(BASE.split())),
    replace_random_words(BASE, 1, 2),
    replace_random_words(BASE, 2, 40),
]
TEXTS = [
    BASE,
    *VARIANTS,
    *(f"the {random_text(seed, 150, 3000)}" for seed in range(1, 120)),
]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_signatures_match_iff_subset_terms_match(spark, settings, threshold):
    settings("spark.sql.autoBroadcastJoinThreshold", threshold)
    docs = documents(spark, enumerate(TEXTS))
    config = IMatchConfig(max_idf=3.5)
    lexicon = build_lexicon(docs, config)
    term_sets = [set(re.findall(r"\w+", text.lower())) for text in TEXTS]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    word_hashes = create_small_dataframe(
        spark, [(term,) for term in doc_freqs], "word string"
    ).withColumn("term", xxhash64("word"))
    subset_masks = dict(
        sorted_rows(lexicon.join(word_hashes, "term", "left"), "word", "subsets")
    )
    assert set(subset_masks) == {
        term
        for term, count in doc_freqs.items()
        if 2 <= math.log(len(TEXTS) / count) <= 3.5
    }

    result = fingerprint_documents(docs, lexicon, config)
    rows_by_id = index_by_id(result)
    for subset_index, share in enumerate(config.shares):
        subset = {
            term for term, mask in subset_masks.items() if mask >> subset_index & 1
        }
        assert len(subset) / len(subset_masks) == pytest.approx(share, abs=0.03)
        terms_and_signatures = [
            (terms & subset, rows_by_id[doc_id]["signatures"][subset_index])
            for doc_id, terms in enumerate(term_sets)
        ]
        assert all(
            (signature is None) == (not terms)
            for terms, signature in terms_and_signatures
        )
        assert all(
            (terms_a == terms_b) == (sig_a == sig_b)
            for (terms_a, sig_a), (terms_b, sig_b) in combinations(
                terms_and_signatures, 2
            )
        )
    assert "Python" not in physical_plan(result)


def test_similarity_decreases_as_texts_diverge(spark):
    docs = documents(spark, enumerate(TEXTS))
    fingerprints_df = fingerprint_documents(docs, build_lexicon(docs))
    base_signatures = lit(index_by_id(fingerprints_df)[0]["signatures"])
    similarities = [
        value
        for _, value in sorted_rows(
            fingerprints_df.select(
                "doc_id",
                signature_similarity("signatures", base_signatures).alias("near"),
            )
        )
    ]
    assert similarities[:3] == [1.0, 1.0, 1.0]
    assert (
        1
        > similarities[3]
        > similarities[4]
        > sum(similarities[5:]) / len(similarities[5:])
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_near_duplicates_making_up_a_third_of_corpus_remain_similar(
    spark, settings, threshold
):
    settings("spark.sql.autoBroadcastJoinThreshold", threshold)
    near_duplicates = [replace_random_words(BASE, seed, 1) for seed in range(58)]
    new_ending = " ".join([*BASE.split()[:120], random_text(500, 30, 3000)])
    unrelated = [random_text(seed, 150, 3000) for seed in range(1, 121)]
    docs = documents(spark, enumerate([BASE, *near_duplicates, new_ending, *unrelated]))
    fingerprints_df = fingerprint_documents(docs, build_lexicon(docs))
    rows_by_id = index_by_id(fingerprints_df)
    assert (
        rows_by_id[0]["n_terms"] == 0
        and rows_by_id[59]["n_terms"] > IMatchConfig().min_terms
    )
    base_signatures = lit(rows_by_id[0]["signatures"])
    similarities = [
        value
        for _, value in sorted_rows(
            fingerprints_df.select(
                "doc_id",
                signature_similarity("signatures", base_signatures).alias("near"),
            )
        )
    ]
    assert min(similarities[1:59]) > 0.5
    assert sum(similarities[1:59]) / 58 > similarities[59] > max(similarities[60:])


def test_texts_with_only_rare_terms_are_matched_on_rare_terms(spark):
    rare_text = random_text(1, 40)
    docs = documents(
        spark, enumerate([rare_text, f" {rare_text.upper()}!", random_text(2, 40)])
    )
    rows_by_id = index_by_id(
        fingerprint_documents(docs, build_lexicon(documents(spark, enumerate(TEXTS))))
    )
    assert (
        rows_by_id[0]["signatures"]
        == rows_by_id[1]["signatures"]
        != rows_by_id[2]["signatures"]
    )


def test_edge_case_texts_have_distinct_signatures_except_null_and_empty(spark):
    docs = documents(spark, enumerate([*EDGE_CASE_TEXTS, random_text(1, 200_000)]))
    fingerprints_df = fingerprint_documents(docs, build_lexicon(docs))
    signatures = [
        text
        for _, text in sorted_rows(
            fingerprints_df.select(
                "doc_id", format_signatures("signatures").alias("text")
            )
        )
    ]
    assert signatures[0] == signatures[1] and len(set(signatures)) == len(
        EDGE_CASE_TEXTS
    )
    assert set(
        sorted_values(
            fingerprints_df.select(
                signature_similarity("signatures", "signatures").alias("near")
            ),
            "near",
        )
    ) == {1.0}


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    docs = documents(spark, [(None, "a"), (1, "a"), (1, "a"), (1, "b")]).withColumn(
        "term", lit("own")
    )
    fingerprints_df = fingerprint_documents(
        docs, build_lexicon(docs), keys=["doc_id", "term"]
    )
    assert sorted_rows(fingerprints_df, "doc_id", "term") == [
        (None, "own"),
        (1, "own"),
        (1, "own"),
    ]
    empty_docs = documents(spark, [])
    assert fingerprint_documents(empty_docs, build_lexicon(empty_docs)).count() == 0


def test_term_collection_reduces_rows_without_replicating_lexicon(spark, monkeypatch):
    original_join = fingerprints.lookup_join
    join_inputs = []

    def recording_join(rows, table, *args, **kwargs):
        join_inputs.append((rows, table))
        return original_join(rows, table, *args, **kwargs)

    monkeypatch.setattr(fingerprints, "lookup_join", recording_join)
    docs = documents(spark, enumerate(TEXTS))
    lexicon = build_lexicon(docs)
    plan = physical_plan(fingerprint_documents(docs.repartition("doc_id"), lexicon))
    assert (
        join_inputs[-1][0].count() < sum(len(set(text.split())) for text in TEXTS) / 4
    )
    assert sum(table.count() for _, table in join_inputs) == lexicon.count()
    assert plan.count("Exchange hashpartitioning") == 1


def test_shuffled_lexicon_is_joined_once_and_matches_broadcast_on_edge_cases(
    spark, settings
):
    edge_case_rows = [(None, BASE), (None, None), (-1, BASE), (-1, BASE), (-1, "one")]
    docs = documents(spark, [*enumerate([*TEXTS, *EDGE_CASE_TEXTS]), *edge_case_rows])
    broadcast_rows = sorted_rows(fingerprint_documents(docs, build_lexicon(docs)))
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled_df = fingerprint_documents(docs, build_lexicon(docs))
    assert physical_plan(shuffled_df).count("Join") == 1
    assert (
        sorted_rows(shuffled_df) == broadcast_rows
        and len(broadcast_rows) == docs.count() - 1
    )
