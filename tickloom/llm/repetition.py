"""Quality metrics and filters for repetition within a document."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tickloom.llm.suffix_array import maximal_repeats
from tickloom.llm.texts import (
    Columns,
    annotate_texts,
    to_list_array,
    expand_ranges,
    split_lines,
    split_words,
    strings_to_buffers,
)

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, covered_fraction double, longest_repeat long, repeat_spans array<struct<start: long, stop: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter.

    A repeat is a sequence of at least `min_repeat` words that occurs more than once in a text. A text fails
    the base rules if it has fewer than `min_words` words, or if more than `max_word_percent` of its words
    are in repeats. Otherwise it is kept if repeats cover at most `max_covered_fraction` of its word
    characters and no repeat is longer than `max_repeat` words.
    """

    min_repeat: int = 5
    min_words: int = 10
    max_word_percent: int = 20
    max_covered_fraction: float = 0.2
    max_repeat: int = 50


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and the `base_failed` and `kept` flags to each row, without a shuffle.

    Maximal repeats of any length are found with a word-level suffix array. `repeat_spans` is their union as
    word ranges, including first occurrences; `n_repeat_words` and `covered_fraction` measure that union.
    `n_symbols` counts markup characters, and `n_dup_lines` counts non-blank lines that duplicate an earlier line.

    Words are split on ASCII whitespace and compared exactly. Null or empty texts have no words and fail.
    Long texts are not truncated. Rows are evaluated independently, so duplicate rows and null ids pass
    through. Other columns are preserved, except that those named after a metric are overwritten.
    """
    return annotate_texts(
        docs, "text", partial(_compute_metrics, rules=rules), METRICS_SCHEMA
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that `measure_repetition` flags as `kept`, with only their original columns."""
    wrapped = docs.select("text", struct("*").alias("record"))
    return measure_repetition(wrapped, rules).filter("kept").select("record.*")


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> Columns:
    words = split_words(texts)
    text_indices = words.owners
    starts, stops = maximal_repeats(words.symbols(), rules.min_repeat)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], stops - starts)

    starts, stops = _merge_spans(starts, stops, text_indices[starts])
    in_repeat = np.zeros(len(text_indices), bool)
    in_repeat[expand_ranges(starts, stops - starts)] = True
    text_starts = words.bounds[text_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )

    word_lengths = pc.utf8_length(words.values).to_numpy()
    n_words = words.counts
    word_chars = words.total(word_lengths)
    n_repeat_words = words.total(in_repeat)
    covered_fraction = words.total(word_lengths * in_repeat) / np.maximum(word_chars, 1)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_word_percent * n_words
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _count_symbols(texts),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (covered_fraction <= rules.max_covered_fraction)
        & (longest_repeat <= rules.max_repeat),
        "covered_fraction": covered_fraction,
        "longest_repeat": longest_repeat,
        "repeat_spans": to_list_array(spans, np.searchsorted(starts, words.bounds)),
    }


def _merge_spans(
    starts: np.ndarray, stops: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that are adjacent or overlapping within the same text."""
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > stops[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return starts[is_new_span], stops[np.roll(is_new_span, -1)]


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = strings_to_buffers(texts)
    return np.diff(np.searchsorted(np.flatnonzero(SYMBOLS[data]), offsets))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = split_lines(texts)
    is_duplicate = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    )
    is_duplicate[np.unique(lines.symbols(), return_index=True)[1]] = False
    return lines.total(is_duplicate)
