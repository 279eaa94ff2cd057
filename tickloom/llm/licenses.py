"""Detect licence phrases and notices, including modified ones, by streaming texts through a suffix automaton."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.license_texts import TEMPLATES, LicenseTemplate
from tickloom.llm.suffix_automaton import SuffixAutomaton
from tickloom.llm.texts import Columns, TextSegments, annotate_texts, split_words

WORD_BYTES = np.isin(
    np.arange(256), [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]
)

FINDINGS_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "license_spans array<struct<label: string, start: long, stop: long, coverage: double>>"
)


@dataclass(frozen=True)
class LicenseRules:
    """Templates and thresholds for licence detection.

    A match is a run of at least `min_match` consecutive words shared by a text and a template. Matches are
    chained if they appear in the same order in both, at most `max_gap` words apart. A notice is detected
    when a chain covers at least `min_coverage` of its words.
    """

    templates: tuple[LicenseTemplate, ...] = TEMPLATES
    min_match: int = 3
    max_gap: int = 12
    min_coverage: float = 0.6


class Match(NamedTuple):
    start: int
    template_start: int
    length: int


class Chain(NamedTuple):
    covered: int
    start: int
    stop: int
    template_stop: int


class Span(NamedTuple):
    label: str
    start: int
    stop: int
    coverage: float


def scan_licenses(docs: DataFrame, rules: LicenseRules = LicenseRules()) -> DataFrame:
    """Annotate each document with the licences named or quoted anywhere in its text, without a shuffle.

    ASCII letters are lowercased, and words are runs of ASCII letters, digits and non-ASCII characters.
    `license_spans` lists the matched word ranges, `labels` their sorted labels, and `score` the highest
    template coverage of any span, or 0. `n_base` counts base phrase occurrences, `first_word` and `last_word`
    are the start offsets of the first and last occurrence (null if none), and `base_labels` lists their labels.

    Null or empty texts have no words or labels. Rows are scanned independently, so duplicate rows and null
    ids pass through. Other columns are preserved unless an output column of the same name overwrites them.
    """
    _get_scanner(rules)
    return annotate_texts(docs, "text", partial(_scan, rules=rules), FINDINGS_SCHEMA)


def chain_matches(matches: Iterable[Match], max_gap: int) -> Iterator[Chain]:
    """For each match against a single template, yield the highest-coverage chain ending at that match."""
    active_chains: list[Chain] = []
    for start, template_start, length in sorted(matches):
        stop = start + length
        template_stop = template_start + length
        active_chains = [
            chain for chain in active_chains if start - chain.stop <= max_gap
        ]
        best = Chain(length, start, stop, template_stop)
        for chain in active_chains:
            gain = min(length, stop - chain.stop, template_stop - chain.template_stop)
            if gain > 0 and template_start - chain.template_stop <= max_gap:
                best = max(
                    best, Chain(chain.covered + gain, chain.start, stop, template_stop)
                )
        active_chains.append(best)
        yield best


class _LicenseScanner:
    def __init__(self, rules: LicenseRules):
        words = _words(
            pa.array([template.text for template in rules.templates], pa.string())
        )
        if rules.min_match < 1 or (words.counts < rules.min_match).any():
            raise ValueError(
                "every template needs at least min_match words, and min_match at least one"
            )
        encoded = words.values.dictionary_encode()
        symbols = encoded.indices.to_pylist()
        self._rules = rules
        self._vocabulary = encoded.dictionary
        self._sizes = words.counts.tolist()
        self._automaton = SuffixAutomaton(
            [symbols[start:stop] for start, stop in pairwise(words.bounds)]
        )

    def scan(self, texts: pa.Array) -> Columns:
        words = _words(texts)
        findings = [self._findings({})] * len(texts)
        for text_idx, matches in self._matches(words).items():
            findings[text_idx] = self._findings(matches)
        return {"n_words": words.counts} | {
            name: [row[name] for row in findings] for name in self._findings({})
        }

    def _matches(self, words: TextSegments) -> dict[int, dict[int, list[Match]]]:
        """Return maximal matches grouped by text and template. Out-of-vocabulary words reset the automaton,
        so only runs of in-vocabulary words are streamed through it."""
        symbols = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        text_indices = words.owners
        min_match = self._rules.min_match
        runs = np.where(symbols < 0, -1, text_indices)
        run_bounds = np.flatnonzero(np.diff(runs, prepend=-2, append=-2))
        is_eligible = (np.diff(run_bounds) >= min_match) & (runs[run_bounds[:-1]] >= 0)
        match_lengths = {}
        for start, stop in zip(
            run_bounds[:-1][is_eligible].tolist(), run_bounds[1:][is_eligible].tolist()
        ):
            statistics = self._automaton.matching_statistics(
                symbols[start:stop].tolist()
            )
            for end, (state, matched) in enumerate(statistics, start + 1):
                if matched >= min_match:
                    for (
                        template_idx,
                        template_end,
                        length,
                    ) in self._automaton.occurrences(state, matched, min_match):
                        match_lengths[
                            template_idx, end - length, template_end - length
                        ] = length

        matches: dict[int, dict[int, list[Match]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for (template_idx, start, template_start), length in match_lengths.items():
            text_idx = text_indices[start]
            matches[text_idx][template_idx].append(
                Match(start - int(words.bounds[text_idx]), template_start, length)
            )
        return matches

    def _findings(self, matches: dict[int, list[Match]]) -> dict:
        base_spans = []
        phrase_spans = []
        notice_scores = {}
        for template_idx, template_matches in matches.items():
            template, size = (
                self._rules.templates[template_idx],
                self._sizes[template_idx],
            )
            if template.notice:
                for chain in chain_matches(template_matches, self._rules.max_gap):
                    if (coverage := chain.covered / size) >= self._rules.min_coverage:
                        notice_scores[
                            Span(template.label, chain.start, chain.stop, coverage)
                        ] = (coverage, chain.covered)
            else:
                exact_spans = [
                    Span(template.label, start, start + size, 1.0)
                    for start, _, length in template_matches
                    if length == size
                ]
                (base_spans if template.base else phrase_spans).extend(exact_spans)
        spans = sorted(
            [*base_spans, *phrase_spans, *_resolve_overlapping_spans(notice_scores)],
            key=lambda span: (span.start, span),
        )
        return {
            "n_base": len(base_spans),
            "first_word": min((span.start for span in base_spans), default=None),
            "last_word": max((span.start for span in base_spans), default=None),
            "base_labels": ",".join(sorted({span.label for span in base_spans})),
            "labels": ",".join(sorted({span.label for span in spans})),
            "score": max((span.coverage for span in spans), default=0.0),
            "license_spans": spans,
        }


def _resolve_overlapping_spans(scores: dict[Span, tuple[float, int]]) -> list[Span]:
    """Keep only the best-scoring span where spans overlap, since related licences share most of their wording."""
    resolved: list[Span] = []
    for span in sorted(scores, key=lambda span: (span.start, span)):
        if not resolved or span.start >= resolved[-1].stop:
            resolved.append(span)
        elif scores[span] > scores[resolved[-1]]:
            resolved[-1] = span
    return resolved


def _words(texts: pa.Array) -> TextSegments:
    return split_words(pc.ascii_lower(texts), WORD_BYTES)


@lru_cache(maxsize=4)
def _get_scanner(rules: LicenseRules) -> _LicenseScanner:
    return _LicenseScanner(rules)


def _scan(texts: pa.Array, rules: LicenseRules) -> Columns:
    return _get_scanner(rules).scan(texts)
