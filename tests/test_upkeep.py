"""Tests for stateful batch jobs: merges, upserts, compaction, catch-up and the snapshot manifest."""

import pytest

from tests.comparison import sorted_rows, sorted_values
from tests.tables import append_tables, bitcoin_row, quote, utc
from tickloom.plans.fx.snapshots import fx_snapshot_manifest
from tickloom.plans.operations.timetable import day_part_catchup, progress_table
from tickloom.plans.upkeep.compaction import compact_raw_gold
from tickloom.plans.upkeep.upserts import (
    bar_table,
    latest_quote_table,
    merge_late_quotes_into_bars,
    upsert_latest_quotes,
)
from tickloom.sources.schemas import TABLES
from tickloom.sources.store import MergeTable
from tickloom.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "out"))


def fail_at_commit(monkeypatch, version):
    """Patch MergeTable.commit to raise InterruptedError when committing the given version."""
    original_commit = MergeTable.commit

    def commit(table, *args):
        if table.version() + 1 == version:
            raise InterruptedError
        original_commit(table, *args)

    monkeypatch.setattr(MergeTable, "commit", commit)


def test_late_quote_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path, warehouse
):
    late_arrival = {"create_at_bi": utc("2024-03-05")}
    quotes = [
        quote("2024-01-01 00:05", 1.0),
        quote("2024-02-01 00:05", 1.0),
        quote("2024-02-01 00:10", 2.0, **late_arrival),
        quote("2024-02-01 01:05", None),
        quote("2024-02-01 01:10", 3.0, **late_arrival),
        quote("2024-02-01 02:05", 4.0),
        quote("2024-02-01 02:10", None, **late_arrival),
        quote("2024-03-05 00:05", None),
    ]
    data_dir = append_tables(tmp_path, raw_gold=quotes)
    assert sorted_rows(
        merge_late_quotes_into_bars(spark, data_dir, warehouse.root),
        "price",
        "old_price",
        "action",
    ) == [
        (None, None, "inserted"),
        (1.0, 1.0, "unchanged"),
        (2.0, 1.0, "raised"),
        (3.0, None, "raised"),
        (4.0, 4.0, "unchanged"),
    ]
    table = bar_table(warehouse)
    rows_before_rerun = sorted_rows(table.read())
    assert set(
        sorted_values(
            merge_late_quotes_into_bars(spark, data_dir, warehouse.root), "action"
        )
    ) == {"unchanged"}
    assert sorted_rows(table.read()) == rows_before_rerun
    assert all("write=v1-" in file for file in table.read(["2024-01-01"]).inputFiles())


def test_upsert_resumes_from_failed_month_and_reprocesses_month_with_new_rows(
    spark, tmp_path, warehouse, monkeypatch
):
    late_quote = quote("2024-01-01", 9.0, create_at_bi=utc("2024-03-01"))
    quotes = [quote("2024-01-05", 1.0, "gone"), quote("2024-02-05", 2.0), late_quote]
    data_dir = append_tables(tmp_path, raw_gold=quotes)
    table = latest_quote_table(warehouse)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_at_commit(patch, 2)
        upsert_latest_quotes(spark, data_dir, warehouse.root)
    assert sorted_values(table.read(), "symbol") == ["gone"]

    assert sorted_values(
        upsert_latest_quotes(spark, data_dir, warehouse.root), "price"
    ) == [1.0, 2.0]
    assert table.version() == 3
    append_tables(tmp_path, raw_gold=[quote("2024-03-02", 3.0)])
    assert sorted_values(
        upsert_latest_quotes(spark, data_dir, warehouse.root), "price"
    ) == [1.0, 3.0]
    assert table.version() == 4


def test_compaction_keeps_whole_rows_partitions_by_date_and_reconciles_counts(
    spark, tmp_path, warehouse
):
    quote_time = "2024-01-01 18:00"
    correction = quote(quote_time, 1.0, bid=0.5, create_at_bi=utc("2024-01-03"))
    null_price_quote = quote(quote_time, None, create_at_bi=utc("2024-01-04"))
    quotes = [quote(quote_time, 2.0, bid=1.5)] * 2 + [
        correction,
        null_price_quote,
        quote(quote_time, 1.0, None),
        quote("2024-01-05", 5.0),
    ]
    compacted_df = compact_raw_gold(
        spark, append_tables(tmp_path, raw_gold=quotes), warehouse.root
    )

    partition_df = spark.read.parquet(
        warehouse.versions("gold_quotes").current_path() + "/quote_date=2024-01-02"
    )
    assert sorted_rows(partition_df, "price", "bid", "row_count", "price_versions") == [
        (1.0, 0.5, 4, 2)
    ]
    assert set(TABLES["raw_gold"].names) < set(partition_df.columns)
    quarantined_df = warehouse.read("quarantine/unkeyed_gold")
    assert sum(
        sorted_values(compacted_df, "row_count")
    ) + quarantined_df.count() == len(quotes)


def test_catchup_does_not_duplicate_intervals_after_failed_commit(
    spark, tmp_path, warehouse, monkeypatch
):
    schedule = {
        "schedule_id": 1,
        "exchange": "A",
        "earliest": utc("2024-01-01 12:00"),
        "catchup": True,
    }
    data_dir = append_tables(
        tmp_path,
        report_schedules=[schedule],
        raw_bitcoin=[bitcoin_row("2024-01-01 17:00", 5.0)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_at_commit(patch, 1)
        day_part_catchup(spark, data_dir, warehouse.root, utc("2024-01-02 01:00"))

    retry_time = utc("2024-01-02 18:00")
    assert sorted_values(
        day_part_catchup(spark, data_dir, warehouse.root, retry_time), "is_due"
    ) == [False, True]
    assert sorted_values(
        day_part_catchup(spark, data_dir, warehouse.root, retry_time), "is_due"
    ) == [False]
    assert sorted_rows(
        warehouse.append_table("day_parts/summaries").read(),
        "interval_end",
        "poll_count",
    ) == [
        (utc("2024-01-01 17:00"), 1),
        (utc("2024-01-02 00:30"), 0),
        (utc("2024-01-02 17:00"), 0),
    ]
    assert sorted_rows(progress_table(warehouse).read()) == [
        (1, utc("2024-01-02 17:00"))
    ]


def test_manifest_records_file_path_of_each_deduplicated_snapshot(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxRecordsPerFile", "1")

    def make_snapshot(ingested_at, published_at, rate_count):
        rates = rate_count and [{"currency": "THB", "rate": 35.0}] * rate_count
        return {
            "create_at_bi": utc(ingested_at),
            "timestamp": published_at,
            "rates": rates,
            "license": "small print",
        }

    snapshots = [
        make_snapshot("2024-01-01 00:00:05.9", None, 9),
        make_snapshot("2024-01-01 00:00:05.5", 7, 1),
        make_snapshot("2024-01-01 00:00:05.1", 7, 2),
        make_snapshot("2024-01-01 00:00:06", None, None),
    ]
    manifest = sorted_rows(
        fx_snapshot_manifest(spark, append_tables(tmp_path, fx_snapshots=snapshots))
    )
    assert [row[:-1] for row in manifest] == [
        (
            "exchange_rate_2024-01-01_00:00:05.parquet",
            utc("2024-01-01 00:00:05"),
            7,
            2,
            3,
        ),
        (
            "exchange_rate_2024-01-01_00:00:06.parquet",
            utc("2024-01-01 00:00:06"),
            None,
            0,
            1,
        ),
    ]
    for name, *_, file_path in manifest:
        assert sorted_rows(
            spark.read.parquet(file_path), "snapshot_name", "license"
        ) == [(name, "small print")]
