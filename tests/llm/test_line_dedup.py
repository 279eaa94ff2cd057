"""Tests for the cuckoo filter and for line deduplication (against an in-memory reference implementation)."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparison import sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents, random_text
from tickloom.llm.cuckoo import CuckooFilter
from tickloom.llm.line_dedup import LineIndex, LineRules, dedup_lines, restore_lines

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def expected_dedup_rows(texts_by_id: dict[int, str | None]) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts_by_id.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    result = []
    for doc_id, text in sorted(texts_by_id.items()):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    line_pool = [random_text(seed, 8) for seed in range(60)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        " " + "é" * 40,
    ]
    formatters = [str, str.upper, " \t{}\r".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(rng.choice(line_pool))
            for _ in range(rng.randint(1, 8))
        )
        for _ in range(80)
    ]
    return dict(
        enumerate([f"{line_pool[0]}\nown\n" * 30_000, *texts, *EDGE_CASE_TEXTS * 5])
    )


def test_filter_retains_remaining_members_after_deletions():
    members, non_members = np.random.default_rng(1).integers(
        2**64, size=(2, 50_000), dtype=np.uint64
    )
    cuckoo_filter = CuckooFilter(CuckooFilter.holding(members).to_bytes())
    assert (
        cuckoo_filter.contains(members).all()
        and cuckoo_filter.contains(non_members).mean() < 0.001
    )
    cuckoo_filter.delete(members[::2])
    assert (
        cuckoo_filter.contains(members[1::2]).all()
        and cuckoo_filter.contains(members[::2]).mean() < 0.001
    )
    cuckoo_filter.delete(members[1::2])
    assert not any(cuckoo_filter.to_bytes())
    with pytest.raises(KeyError):
        cuckoo_filter.delete(members[:1])


def test_filter_reaches_high_load_factor_and_reports_overflow():
    members = np.random.default_rng(2).integers(2**64, size=4200, dtype=np.uint64)
    cuckoo_filter = CuckooFilter(bytes(2 * 4096))
    assert (
        cuckoo_filter.insert(members[:3800])
        and cuckoo_filter.contains(members[:3800]).all()
    )
    assert not cuckoo_filter.insert(members[3800:])


def test_members_with_colliding_fingerprints_are_deleted_independently():
    colliding_members = np.array([2**60 + 2**30, 2**60 + 2**31], np.uint64)
    cuckoo_filter = CuckooFilter.holding(colliding_members)
    cuckoo_filter.delete(colliding_members[:1])
    assert cuckoo_filter.contains(colliding_members[1:]).all()


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_dedup_is_exact_and_reversible(spark, corpus, settings, threshold):
    settings("spark.sql.autoBroadcastJoinThreshold", threshold)
    deduped = dedup_lines(documents(spark, corpus.items()))
    assert sorted_rows(deduped, *RESULT_COLUMNS) == expected_dedup_rows(corpus)
    assert sorted_rows(restore_lines(deduped)) == [
        (doc_id, text or "") for doc_id, text in corpus.items()
    ]


def test_incremental_inserts_replays_and_deletes_match_full_rebuild(
    spark, corpus, tmp_path
):
    docs = documents(spark, corpus.items())
    index = LineIndex.build(docs.filter("doc_id < 30"), LineRules(shards=2))
    index.insert(docs.filter("doc_id >= 20")).save(str(tmp_path / "index"))
    index = LineIndex.load(spark, str(tmp_path / "index"))
    deduped = index.dedup(docs)
    assert sorted_rows(deduped, *RESULT_COLUMNS) == expected_dedup_rows(corpus)

    index = index.delete(docs.filter("doc_id % 3 = 0").select("doc_id"))
    remaining_docs = restore_lines(deduped).filter("doc_id % 3 > 0")
    assert sorted_rows(
        index.dedup(remaining_docs), *RESULT_COLUMNS
    ) == expected_dedup_rows(
        {doc_id: corpus[doc_id] for doc_id in corpus if doc_id % 3}
    )

    empty_index = index.delete(docs)
    assert empty_index.counts.count() == 0
    assert not any(
        any(content) for (content,) in sorted_rows(empty_index.filters, "content")
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    line_in_four_docs = "4" * 40
    line_in_five_docs = "5" * 40
    rows = [
        (doc_id, f"{line_in_four_docs}\n{line_in_five_docs}")
        for doc_id in (None, 1, 1, 2, 3, 4)
    ] + [(4, f"{line_in_five_docs}\nother"), (5, line_in_five_docs)]
    docs = documents(spark, rows).withColumns(
        {"n_lines": lit("old"), "key": lit(1), "row": lit(2)}
    )
    expected = [(doc_id, line_in_four_docs) for doc_id in (None, 1, 1, 2, 3, 4)] + [
        (4, "other"),
        (5, line_in_five_docs),
    ]
    assert sorted_rows(dedup_lines(docs), "doc_id", "text", "key", "row") == [
        (*row, 1, 2) for row in expected
    ]


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
