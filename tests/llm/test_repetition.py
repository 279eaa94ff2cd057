"""Test the suffix array against naive sorting and the repetition rules against brute-force n-gram counts."""

from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparison import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    extract_words,
)
from tickloom.llm.repetition import drop_repetitive, measure_repetition
from tickloom.llm.suffix_array import lcp_array, suffix_array


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    expected_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    expected_lcp = [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip([len(symbols), *expected_order], expected_order)
    ]
    array = np.array(symbols, np.int64)
    assert suffix_array(array).tolist() == expected_order
    assert lcp_array(array, suffix_array(array)).tolist() == expected_lcp


def repeated_ngram_starts(words: list[str], n: int) -> list[int]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]


def test_repetition_metrics_match_brute_force_ngram_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, seed * 3, 2 + seed % 4) for seed in range(40)),
        random_text(1, 30),
        random_text(1, 30),
    ]
    for doc_id, row in index_by_id(
        measure_repetition(documents(spark, enumerate(texts)).coalesce(1))
    ).items():
        words = extract_words(texts[doc_id])
        repeated_positions = sorted(
            {
                start + offset
                for start in repeated_ngram_starts(words, 5)
                for offset in range(5)
            }
        )
        longest_repeat = max(
            (n for n in range(5, len(words)) if repeated_ngram_starts(words, n)),
            default=0,
        )
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_repeat_words"], row["longest_repeat"]) == (
            len(repeated_positions),
            longest_repeat,
        )
        assert [
            position
            for span in row["repeat_spans"]
            for position in range(span["start"], span["stop"])
        ] == repeated_positions
        assert row["base_failed"] == (
            len(words) < 10 or 5 * len(repeated_positions) > len(words)
        )


def test_repetition_rules_at_threshold_boundaries(spark):
    def repeat_with_filler(passage: str, num_filler_words: int) -> str:
        return f"{passage} {random_text(9, num_filler_words)} {passage}"

    long_words = " ".join(letter * 30 for letter in "abcde")
    cases = {
        random_text(1, 9): (True, False),
        random_text(1, 10): (False, True),
        repeat_with_filler("a b c d e", 40): (False, True),
        repeat_with_filler("a b c d e", 39): (True, False),
        repeat_with_filler(long_words, 100): (False, False),
        repeat_with_filler(random_text(2, 50), 2000): (False, True),
        repeat_with_filler(random_text(2, 51), 2000): (False, False),
    }
    actual = sorted_rows(
        measure_repetition(documents(spark, enumerate(cases))),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_counts_symbols_and_duplicate_lines(spark):
    metrics_df = measure_repetition(
        documents(spark, [(1, "a #1\n \na #1\n \na #1 \n<b>|$\na #1"), (2, "a #1")])
    )
    assert sorted_rows(metrics_df, "doc_id", "n_symbols", "n_dup_lines") == [
        (1, 8, 2),
        (2, 1, 0),
    ]


def test_long_texts_are_measured_without_truncation(spark):
    texts = [
        "again " * 300_000,
        f"a b c d e f {random_text(3, 300_000, 10**9)} a b c d e f",
    ]
    metrics_df = measure_repetition(documents(spark, enumerate(texts)))
    assert sorted_rows(metrics_df, "doc_id", "n_repeat_words", "longest_repeat") == [
        (0, 300_000, 299_999),
        (1, 12, 6),
    ]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    clean_text = random_text(1, 20)
    docs_df = documents(
        spark, [(None, clean_text), (1, clean_text), (1, clean_text), (2, None)]
    )
    docs_df = docs_df.withColumns(
        {"kept": lit("own"), "n_words": lit(-1), "record": lit(7)}
    )
    assert sorted_rows(drop_repetitive(docs_df)) == [
        (doc_id, clean_text, "own", -1, 7) for doc_id in (None, 1, 1)
    ]
    assert sorted_rows(measure_repetition(docs_df), "n_words", "kept") == [
        (0, False),
        *[(20, True)] * 3,
    ]
    assert measure_repetition(documents(spark, [])).count() == 0
