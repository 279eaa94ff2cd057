"""Tests for the suffix automaton (against substring search) and for license scanning on synthetic files."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparison import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    index_by_id,
    documents,
    random_text,
)
from tickloom.llm.license_texts import NOTICES, TEMPLATES, LicenseTemplate
from tickloom.llm.licenses import LicenseRules, scan_licenses
from tickloom.llm.suffix_automaton import SuffixAutomaton

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BYTE_STRINGS = st.text("abc", max_size=14).map(str.encode)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(BYTE_STRINGS, min_size=1, max_size=4), BYTE_STRINGS)
def test_matching_statistics_equal_substring_search(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for stop, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        match_lengths = [
            max(
                size for size in range(stop + 1) if text[stop - size : stop] in sequence
            )
            for sequence in sequences
        ]
        assert length == max(match_lengths)
        assert sorted(automaton.occurrences(state, length, 1)) == [
            (sequence_index, end, size)
            for sequence_index, (sequence, size) in enumerate(
                zip(sequences, match_lengths)
            )
            for end in range(len(sequence) + 1)
            if size and sequence[:end].endswith(text[stop - size : stop])
        ]


def test_base_phrase_positions_match_naive_search(spark):
    rng = random.Random(1)
    parts = [
        *BASE_PHRASES,
        "Under THE",
        "mit-license",
        "CC",
        "by_nc",
        "cc by ncé",
        "\n",
    ]
    parts += ["Apache License,", "Version 2.0", "20"]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by",
        "nc",
        *(" ".join(rng.choices(parts, k=count % 12)) for count in range(200)),
    ]
    for doc_id, row in index_by_id(
        scan_licenses(documents(spark, enumerate(texts)).coalesce(1))
    ).items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(texts[doc_id])
        )
        matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in BASE_PHRASES.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        labels = {label for _, label in matches}
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["base_labels"] == ",".join(sorted(labels))
        assert (row["first_word"], row["last_word"]) == (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        assert labels <= set(row["labels"].split(","))


def test_each_template_matches_only_its_own_label(spark):
    texts = [
        f"{random_text(1, 20)}\n# {template.text.upper()}\n{random_text(2, 20)}"
        for template in TEMPLATES
    ]
    actual = sorted_rows(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "labels", "score"
    )
    assert actual == [
        (doc_id, template.label, 1.0) for doc_id, template in enumerate(TEMPLATES)
    ]


def test_matches_edited_notice_but_not_scattered_or_reordered_fragments(spark):
    words = re.findall(
        r"\w+", next(notice.text for notice in NOTICES if notice.label == "mit")
    )
    fragments = [" ".join(part) for part in (words[:16], words[18:34], words[34:])]
    texts = [
        f"{random_text(1, 200_000)} " + " made up clause ".join(fragments),
        f" {random_text(2, 40)} ".join(fragments),
        " ".join(reversed(fragments)),
        "any person of the software is in the public",
    ]
    rows_by_id = index_by_id(scan_licenses(documents(spark, enumerate(texts))))
    expected_span = {
        "label": "mit",
        "start": 200_000,
        "stop": 200_004 + len(words),
        "coverage": (len(words) - 2) / len(words),
    }
    assert rows_by_id[0]["license_spans"] == [expected_span]
    assert [
        (rows_by_id[doc_id]["labels"], rows_by_id[doc_id]["score"])
        for doc_id in (1, 2, 3)
    ] == [("", 0.0)] * 3


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    docs = documents(spark, [(None, "CC BY-NC"), (1, None), (1, None)]).withColumn(
        "labels", lit(5)
    )
    assert sorted_rows(scan_licenses(docs), "doc_id", "labels") == [
        (None, "cc-by-nc"),
        (1, ""),
        (1, ""),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_rejects_template_shorter_than_min_match(spark):
    with pytest.raises(ValueError, match="min_match"):
        scan_licenses(
            documents(spark, []), LicenseRules((LicenseTemplate("mit", "MIT License"),))
        )
