"""Tests for the marts against hand-computed results, and for the build, quality gate and export jobs."""

from datetime import timedelta

import pytest

from tests.comparison import sorted_rows, sorted_values
from tests.tables import (
    append_tables,
    bitcoin_row,
    quote,
    response_row,
    utc,
    local_datetime,
)
from tickloom.plans.marts import rebuilds
from tickloom.plans.marts.build import (
    build_and_export_prices,
    build_marts_gated,
)
from tickloom.plans.marts.cycle import responses_to_cards
from tickloom.plans.marts.dashboard import get_recent_bars, series_change_cards
from tickloom.plans.marts.exports import export_marts, hourly_price_report
from tickloom.plans.quality.freshness import source_freshness
from tickloom.sources.warehouse import Warehouse

AS_OF = utc("2024-01-02 02:10")
GREEN, RED, GREY = (
    ("#188038", "#E6F4EA"),
    ("#D93025", "#FCE8E6"),
    ("#5F6368", "#F1F3F4"),
)

POLLS = [
    bitcoin_row("2024-01-01 23:05", 41900.0),
    bitcoin_row("2024-01-02 00:05", 41950.0),
    bitcoin_row("2024-01-02 00:40", 42000.0),
    bitcoin_row("2024-01-02 01:05", 42800.0),
    bitcoin_row("2024-01-02 02:05", 42420.0),
]
QUOTES = [
    quote("2024-01-01 19:05", 2050.0),
    quote("2024-01-01 19:40", 2045.0),
    quote("2024-01-01 21:05", 2060.0),
    quote("2024-01-02 00:05", 2030.0),
    quote("2024-01-02 02:05", 2030.0),
]


def hour(number):
    return local_datetime(f"2024-01-02 {number:02d}:00")


@pytest.fixture
def data_dir(tmp_path):
    return append_tables(tmp_path, raw_bitcoin=POLLS, raw_gold=QUOTES)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


def test_bars_are_sorted_by_timestamp_with_nulls_last(spark, tmp_path, data_dir):
    append_tables(tmp_path, raw_gold=[quote("2024-01-01 00:00", 1.0, timestamp=None)])
    hours = [
        row.rounded_timestamp
        for row in rebuilds.gold_price_hr(spark, data_dir).collect()
    ]
    assert hours == [hour(2), hour(4), hour(7), hour(9), None]


def test_daily_change_uses_current_bar_as_baseline_before_close(spark, data_dir):
    card_df = rebuilds.gold_price_day_and_hr_change(
        spark, data_dir, as_of=utc("2024-01-02 18:00")
    )
    actual = sorted_rows(
        card_df, "close_time", "close_price_timestamp", "one_day_change"
    )
    assert actual == [(local_datetime("2024-01-03 03:00"), hour(9), 0)]


def test_card_is_omitted_for_missing_bar_but_kept_for_null_price(spark, tmp_path):
    polls = [
        bitcoin_row("2024-01-02 00:05", 1.0, "one bar"),
        bitcoin_row("2024-01-02 01:05", 1.0, "after the open"),
        bitcoin_row("2024-01-02 02:05", 1.0, "after the open"),
        bitcoin_row("2024-01-02 00:05", 1.0, "null price"),
        bitcoin_row("2024-01-02 01:05", None, "null price"),
    ]
    data_dir = append_tables(tmp_path, raw_bitcoin=polls, raw_gold=[])
    assert sorted_rows(
        series_change_cards(spark, data_dir, AS_OF), "series", "one_hr_change"
    ) == [("null price", None)]
    assert get_recent_bars(spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    ("age", "error_after", "status"),
    [
        (timedelta(hours=2), None, "pass"),
        (timedelta(hours=2, microseconds=1), None, "warn"),
        (timedelta(days=30), None, "warn"),
        (timedelta(days=30), timedelta(days=1), "error"),
    ],
)
def test_freshness_thresholds(spark, data_dir, age, error_after, status):
    report_df = source_freshness(
        spark, data_dir, as_of=utc("2024-01-02 02:05") + age, error_after=error_after
    )
    assert (
        sorted_rows(report_df, "age_seconds", "status")
        == [(age.total_seconds(), status)] * 2
    )


def test_export_quarantines_invalid_ticks_and_overwrites_on_rerun(
    spark, tmp_path, data_dir, warehouse
):
    ts = "2024-01-02 02:05"
    append_tables(
        tmp_path,
        raw_gold=[quote(ts, -1.0), quote(ts, 0.0), quote(ts, None, timestamp=None)],
    )
    for _ in range(2):
        assert (
            build_and_export_prices(spark, data_dir, warehouse.root, AS_OF).count()
            == 11
        )
    reasons = sorted_values(warehouse.read("quarantine/ticks"), "reason")
    assert reasons == ["non_negative", "price_not_null,timestamp_not_null"]


def test_hourly_cycle_resumes_after_failure_without_duplicates(
    spark, tmp_path, warehouse, monkeypatch
):
    def make_response(response_id, ts, usd):
        return response_row(response_id, "bitcoin", {"USD": usd}, at=ts, exchange="A")

    data_dir = append_tables(
        tmp_path,
        api_responses=[
            make_response(1, "2024-01-02 00:05", 100),
            make_response(2, "2024-01-02 01:05", 110),
        ],
    )
    append_tables(tmp_path, api_responses=[response_row(8, "gold", {}, status=500)])
    assert responses_to_cards(spark, data_dir, warehouse.root, AS_OF).isEmpty()
    assert not warehouse.has_mart("exchange_price_hr")

    append_tables(tmp_path, api_responses=[response_row(9, "gold", {})])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "replace_mart", lambda *_: 1 / 0)
        responses_to_cards(spark, data_dir, warehouse.root, AS_OF)
    append_tables(
        tmp_path,
        api_responses=[
            make_response(3, "2024-01-02 02:05", 121),
            make_response(4, "2024-01-02 03:05", "n/a"),
        ],
    )
    cards_df = responses_to_cards(spark, data_dir, warehouse.root, AS_OF)

    assert sorted_rows(cards_df) == [
        ("bitcoin", "A", 100.0, 110.0, 121.0, hour(9), 21, 10)
    ]
    assert sorted_values(
        warehouse.append_table("raw_bitcoin.parquet").read(), "response_id"
    ) == [1, 2, 3, 4]
    sheet_path = warehouse.versions("sheets/exchange_change_cards").current_path()
    assert spark.read.csv(sheet_path, header=True).count() == 1
