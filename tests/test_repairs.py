"""Tests for backfilling missing hours and replaying quarantined responses, using synthetic data."""

import pytest

from tests.comparison import sorted_rows, sorted_values
from tests.tables import append_tables, bitcoin_row, quote, response_row, utc
from tickloom.plans.ingest.backfill import backfill_missing_hours
from tickloom.plans.ingest.replay import replay_quarantined_responses
from tickloom.sources.store import MergeTable
from tickloom.sources.tables import scan_table
from tickloom.sources.warehouse import Warehouse


def test_backfill_uses_earliest_valid_response_and_is_idempotent(spark, tmp_path):
    def make_response(response_id, time, usd):
        return response_row(
            response_id,
            "bitcoin",
            {"USD": usd, "THB": 9},
            at=f"2024-01-01 {time}",
            exchange="A",
        )

    data_dir = append_tables(
        tmp_path,
        raw_bitcoin=[
            bitcoin_row("2024-01-01 00:59:59", None),
            bitcoin_row("2024-01-01 03:00", 3.0),
        ],
        raw_gold=[
            quote(f"2024-03-05 {time}", 1.0, "12") for time in ("00:00", "02:00")
        ],
        api_responses=[
            make_response(1, "00:10", 7),
            make_response(2, "01:00", -1),
            make_response(3, "01:01", "7"),
            make_response(5, "01:02", 7),
            make_response(4, "01:02", 0),
            response_row(6, "gold", {"symbol": 12, "price": 6}),
            response_row(7, "gold", '{"symbol": "12", "price": 1, "price": 7}'),
        ],
    )
    history_dir = str(tmp_path / "history")
    open_hour_row = ("btc", utc("2024-01-01 02:00"), "open", None, None)
    assert sorted_rows(
        backfill_missing_hours(spark, data_dir, history_dir).drop("series")
    ) == [
        ("btc", utc("2024-01-01 01:00"), "filled", 4, 0.0),
        open_hour_row,
        ("gold", utc("2024-03-05 01:00"), "filled", 7, 7.0),
    ]
    assert sorted_rows(
        backfill_missing_hours(spark, history_dir, history_dir, data_dir).drop("series")
    ) == [open_hour_row]
    assert sorted_rows(scan_table(spark, history_dir, "raw_bitcoin"), "usd", "thb") == [
        (None, None),
        (0.0, 9.0),
        (3.0, None),
    ]
    assert sorted_values(
        Warehouse.at(spark, history_dir).read("reports/open_hours"), "missing_hour"
    ) == [open_hour_row[1]]


def test_replay_recovers_correctable_responses_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    bodies = [
        '{"USD": 1, "usd": "x", "thb": 5}',
        '{"USD": "2e0", "THB": "5"}',
        '{"Usd": "x", "usd": 3, "thb": 5}',
        '{"usd": 4, "Usd": " 4"}',
        '{"uſd": 5}',
        "[]",
    ]
    responses = [
        response_row(response_id, "bitcoin", body)
        for response_id, body in enumerate(bodies)
    ]
    responses += [
        response_row(6, "gold", {"price": 1}, status=None),
        response_row(7, "Gold", {"price": 1}),
    ]
    data_dir = append_tables(tmp_path, api_responses=responses)
    output_dir = str(tmp_path / "out")

    first_replay_df = replay_quarantined_responses(
        spark, data_dir, output_dir, corrections={"bitcoin": {"quoted_numbers": True}}
    )
    assert sorted_values(
        first_replay_df.filter("outcome = 'recovered'"), "response_id"
    ) == [1]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MergeTable, "commit", lambda *_: 1 / 0)
        replay_quarantined_responses(spark, data_dir, output_dir)
    append_tables(
        tmp_path,
        api_responses=[
            response_row(8, "exchange_rate", {"TIMESTAMP": "8", "rates": {"THB": "35"}})
        ],
    )

    final_replay_df = replay_quarantined_responses(spark, data_dir, output_dir)
    assert sorted_rows(
        final_replay_df, "response_id", "outcome", "reason", "required_value"
    ) == [
        (0, "loaded", None, 1.0),
        (1, "recovered", None, 2.0),
        (2, "recovered", None, 3.0),
        (3, "quarantined", "schema_mismatch", None),
        (4, "quarantined", "schema_mismatch", None),
        (5, "quarantined", "unreadable_body", None),
        (6, "quarantined", "failed_call", None),
        (8, "recovered", None, 8.0),
    ]
    assert sorted_rows(scan_table(spark, output_dir, "raw_bitcoin"), "usd", "thb") == [
        (1.0, None),
        (2.0, 5.0),
        (3.0, 5.0),
    ]
    assert sorted_values(scan_table(spark, output_dir, "fx_snapshots"), "rates") == [
        [{"currency": "THB", "rate": 35.0}]
    ]
