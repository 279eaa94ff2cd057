"""Tests for streaming queries with out-of-order data, restarts and replayed micro-batches."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.comparison import sorted_rows, sorted_values
from tests.tables import (
    append_tables,
    bitcoin_row,
    quote,
    response_row,
    utc,
    local_datetime,
)
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import deliveries
from tickloom.streaming.closed_bars import stream_closed_bars
from tickloom.streaming.deliveries import stream_feeds_ready, stream_refresh_triggers
from tickloom.streaming.fx_files import stream_fx_imports
from tickloom.streaming.gold import stream_distinct_quotes, stream_hourly_bars
from tickloom.streaming.prices import (
    stream_bitcoin_gold_ratio,
    stream_change_cards,
    stream_latest_fx_rates,
)
from tickloom.streaming.responses import (
    stream_announce_deliveries,
    stream_failure_incidents,
    stream_ingest_responses,
)

STREAMS = [
    stream_ingest_responses,
    stream_announce_deliveries,
    stream_failure_incidents,
    stream_hourly_bars,
    stream_distinct_quotes,
    stream_change_cards,
    stream_bitcoin_gold_ratio,
    stream_latest_fx_rates,
    stream_feeds_ready,
    stream_refresh_triggers,
]


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out")


def fail_after_batch(monkeypatch, failing_batch_id):
    """Fail the given micro-batch after its output is written but before it is committed, forcing a replay."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            assert batch_id != failing_batch_id, "stopped by the test"

        return original_foreach_batch(writer, process_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch)


def test_wrong_timestamp_units_do_not_fail_stream(spark, tmp_path, output_dir):
    quote_time = "2024-01-01 00:05"
    for _ in range(2):
        quotes = [
            quote(quote_time, 1.0, timestamp=1_704_067_500 * scale)
            for scale in (1, 1_000, 1_000_000)
        ]
        bars_df = stream_hourly_bars(
            spark, append_tables(tmp_path, raw_gold=quotes), output_dir
        )
    assert sorted_rows(bars_df.selectExpr("year(rounded_timestamp)", "tick_count")) == [
        (2024, 2),
        (55969, 2),
    ]
    quarantined_df = (
        Warehouse.at(spark, output_dir)
        .append_table("quarantine/live_symbol_bars")
        .read()
    )
    assert (
        sorted_rows(quarantined_df, "timestamp", "reason")
        == [(1_704_067_500_000_000, "timestamp_out_of_range")] * 2
    )


def test_late_failure_merges_incidents_across_midnight(spark, tmp_path, output_dir):
    def ingest_failures(*timestamps):
        responses = [
            response_row(i, "gold", None, status=None, at=timestamp)
            for i, timestamp in enumerate(timestamps)
        ]
        incidents_df = stream_failure_incidents(
            spark, append_tables(tmp_path, api_responses=responses), output_dir
        )
        return sorted_rows(incidents_df, "started_at", "failure_count")

    assert (
        len(ingest_failures("2024-01-01 12:00", "2024-01-05 23:00", "2024-01-06 03:00"))
        == 3
    )
    assert ingest_failures("2024-01-06 01:00") == [
        (utc("2024-01-01 12:00"), 1),
        (utc("2024-01-05 23:00"), 3),
    ]


def test_refresh_consumes_pending_events_from_dates_not_reprocessed(
    spark, tmp_path, output_dir
):
    def ingest_events(**feeds_by_day):
        events = [
            {
                "event_id": int(day[1:]),
                "feed": feed,
                "exchange": "A",
                "emitted_at": utc(f"2024-01-{day[1:]}"),
            }
            for day, feed in feeds_by_day.items()
        ]
        triggers_df = stream_refresh_triggers(
            spark, append_tables(tmp_path, feed_events=events), output_dir
        )
        return sorted_rows(
            triggers_df, "run_number", "event_id", "waiting_since", "event_count"
        )

    first_refresh = (1, 2, utc("2024-01-01"), 2)
    assert ingest_events(d01="gold", d02="bitcoin", d03="gold", d04="gold") == [
        first_refresh
    ]
    assert ingest_events(d09="bitcoin") == [first_refresh, (2, 9, utc("2024-01-03"), 3)]
    assert ingest_events(d06="bitcoin") == [first_refresh, (2, 6, utc("2024-01-03"), 3)]


def test_change_cards_advance_open_price_and_reject_earlier_as_of_date(
    spark, tmp_path, output_dir
):
    days = range(1, 6)
    data_dir = append_tables(
        tmp_path,
        raw_bitcoin=[bitcoin_row(f"2024-01-0{day} 00:05", float(day)) for day in days],
    )
    for day in (2, 3):
        cards_df = stream_change_cards(
            spark, data_dir, output_dir, as_of=utc(f"2024-01-0{day} 12:00")
        )
        assert sorted_rows(
            cards_df, "open_price", "prev_hr_price", "current_price"
        ) == [(day, 4.0, 5.0)]
    sheet_path = (
        Warehouse.at(spark, output_dir)
        .versions("sheets/live_bitcoin_report")
        .current_path()
    )
    report_df = spark.read.csv(sheet_path, header=True)
    assert sorted_rows(report_df, "price_now", "day_change") == [
        ("$ 5.0 USD", "66.67 %")
    ]
    with pytest.raises(ValueError, match="later day"):
        stream_change_cards(spark, data_dir, output_dir, as_of=utc("2024-01-01 12:00"))


def test_closed_bars_are_final_and_late_quotes_are_counted(spark, tmp_path, output_dir):
    def ingest_quotes(*quotes):
        return sorted_rows(
            stream_closed_bars(
                spark, append_tables(tmp_path, raw_gold=list(quotes)), output_dir
            )
        )

    future_quote = quote("2024-01-01 09:05", 9.0, create_at_bi=utc("2024-01-01 00:00"))
    assert (
        ingest_quotes(
            quote("2024-01-01 00:05", 1.0), future_quote, quote("2024-01-01 02:59", 3.0)
        )
        == []
    )

    first_bar = "A", local_datetime("2024-01-01 07:00"), 2.0, 2
    assert ingest_quotes(
        quote("2024-01-01 00:50", 2.0), quote("2024-01-01 03:00", 4.0)
    ) == [(*first_bar, 0, 0)]

    late_quote = quote("2024-01-01 05:05", 8.0, create_at_bi=utc("2024-01-01 08:00"))
    assert ingest_quotes(
        quote("2024-01-01 00:55", 7.0), late_quote, quote("2024-01-01 12:00", 5.0)
    ) == [
        (*first_bar, 1, 0),
        ("A", local_datetime("2024-01-01 09:00"), 3.0, 1, 0, 0),
        ("A", local_datetime("2024-01-01 10:00"), 4.0, 1, 0, 0),
        ("A", local_datetime("2024-01-01 12:00"), None, 0, 1, 0),
        ("A", local_datetime("2024-01-01 16:00"), 9.0, 1, 0, 0),
    ]


@pytest.mark.parametrize("replayed_batch", [0, 1])
def test_batch_replay_does_not_duplicate_closed_bars(
    spark, tmp_path, output_dir, monkeypatch, replayed_batch
):
    data_dir = append_tables(
        tmp_path,
        raw_gold=[quote("2024-01-01 00:05", 1.0), quote("2024-01-01 05:05", 2.0)],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        fail_after_batch(patch, replayed_batch)
        stream_closed_bars(spark, data_dir, output_dir)
    assert sorted_rows(stream_closed_bars(spark, data_dir, output_dir)) == [
        ("A", local_datetime("2024-01-01 07:00"), 1.0, 1, 0, 0)
    ]


def test_stream_rejects_existing_output_without_checkpoint(spark, tmp_path, output_dir):
    data_dir = append_tables(tmp_path, raw_gold=[quote("2024-01-01 00:05", 1.0)])
    stream_hourly_bars(spark, data_dir, output_dir)
    copy_dir = shutil.copytree(
        output_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoints")
    )
    with pytest.raises(FileNotFoundError, match="is gone"):
        stream_hourly_bars(spark, data_dir, str(copy_dir))


def test_stream_can_consume_output_of_upstream_stream(spark, tmp_path, output_dir):
    raw_dir = str(tmp_path / "raw")
    for i in (1, 2):
        response = response_row(
            i, "gold", {"symbol": "A", "timestamp": 1_704_067_500, "price": i}
        )
        stream_ingest_responses(
            spark, append_tables(tmp_path, api_responses=[response]), raw_dir
        )
        assert sorted_rows(
            stream_hourly_bars(spark, raw_dir, output_dir), "price", "tick_count"
        ) == [(i, i)]


def test_running_stream_processes_new_files(spark, tmp_path, output_dir):
    data_dir = append_tables(tmp_path, raw_gold=[quote("2024-01-01 00:05", 1.0)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_hourly_bars, spark, data_dir, output_dir, timedelta(milliseconds=200)
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                append_tables(tmp_path, raw_gold=[quote("2024-01-01 00:10", 2.0)])
                query.processAllAvailable()
            finally:
                query.stop()
        assert sorted_values(future.result(), "tick_count") == [2]


def test_far_future_quotes_are_counted_without_growing_state(
    spark, tmp_path, output_dir
):
    quote_times = [
        utc("2024-01-01 00:05") + timedelta(hours=hour) for hour in range(200)
    ]
    quotes = [
        quote(
            f"{quote_time:%F %T}",
            1.0,
            symbol,
            timestamp=int(quote_time.timestamp()) * scale,
        )
        for quote_time in quote_times
        for symbol, scale in {"seconds": 1, "millis": 10**3, "micros": 10**6}.items()
    ]
    bars_df = stream_closed_bars(
        spark, append_tables(tmp_path, raw_gold=quotes), output_dir
    )
    totals_df = bars_df.groupBy("symbol").sum("tick_count", "late_count", "ahead_count")
    assert sorted_rows(totals_df) == [
        ("micros", 0, 0, 197),
        ("millis", 0, 0, 197),
        ("seconds", 197, 0, 0),
    ]
    assert (
        spark.read.format("statestore")
        .load(f"{output_dir}/checkpoints/closed_bars")
        .count()
        == 3
    )


def test_late_event_reprocesses_only_affected_exchange(
    spark, tmp_path, output_dir, monkeypatch
):
    def make_events(first_id, *arrivals):
        return [
            {
                "event_id": event_id,
                "exchange": exchange,
                "feed": feed,
                "emitted_at": utc(f"2024-01-0{day}"),
            }
            for event_id, (exchange, feed, day) in enumerate(arrivals, first_id)
        ]

    history = make_events(
        0,
        *(
            (exchange, *feed_and_day)
            for exchange in "ABC"
            for feed_and_day in [("gold", 1), ("bitcoin", 3)]
        ),
    )
    stream_refresh_triggers(
        spark, append_tables(tmp_path, feed_events=history), output_dir
    )
    reprocessed_dfs = []
    original_summarise = deliveries.summarise_slices
    monkeypatch.setattr(
        deliveries,
        "summarise_slices",
        lambda df, key: reprocessed_dfs.append(df) or original_summarise(df, key),
    )
    new_events = make_events(10, ("A", "bitcoin", 2), ("B", "gold", 5))
    triggers_df = stream_refresh_triggers(
        spark, append_tables(tmp_path, feed_events=new_events), output_dir
    )
    assert sorted_rows(triggers_df, "exchange", "event_id") == [
        ("A", 10),
        ("B", 3),
        ("C", 5),
    ]
    assert sorted_values(reprocessed_dfs[0], "event_id") == [1, 10, 11]


def test_ingestion_events_mark_feeds_ready_once_after_replay(
    spark, tmp_path, output_dir, monkeypatch
):
    responses = [
        response_row(1, "bitcoin", {"USD": 1}, at="2024-01-01 00:05", exchange="A"),
        response_row(2, "gold", "cut off {", at="2024-01-01 00:06", exchange="A"),
        response_row(3, "gold", {"price": 1}, at="2024-01-01 00:07", exchange="A"),
    ]
    data_dir = append_tables(tmp_path, api_responses=responses)
    raw_dir = str(tmp_path / "raw")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        fail_after_batch(patch, 0)
        stream_ingest_responses(spark, data_dir, raw_dir)
    stream_ingest_responses(spark, data_dir, raw_dir)
    assert sorted_values(
        spark.read.parquet(f"{raw_dir}/feed_events.parquet"), "event_id"
    ) == [1, 3]
    assert sorted_values(
        stream_feeds_ready(spark, raw_dir, output_dir), "ready_at"
    ) == [utc("2024-01-01 00:07")]


def test_fx_import_is_idempotent_and_retries_missing_files(
    spark, tmp_path, output_dir, monkeypatch
):
    first_file, second_file = (
        f"exchange_rate_2024-01-31_23:00:0{i}.parquet" for i in (1, 2)
    )
    (tmp_path / "fx_archive").mkdir()

    def write_snapshot(name, **columns):
        pq.write_table(
            pa.table({"create_at_bi": ["2024-01-31 23:00:01"]} | columns),
            tmp_path / "fx_archive" / name,
        )

    def ingest_file_events(*file_names):
        event = {
            "event_id": 1,
            "feed": "exchange_rate",
            "emitted_at": utc("2024-02-01"),
        }
        data_dir = append_tables(
            tmp_path, feed_events=[event | {"file_name": name} for name in file_names]
        )
        return sorted_rows(
            stream_fx_imports(spark, data_dir, output_dir),
            "file_name",
            "status",
            "currency",
            "rate",
        )

    write_snapshot(first_file, rates=[{"THB": 35, "EUR": 0.0}])
    (tmp_path / "fx_archive" / "never announced").write_text("not Parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        fail_after_batch(patch, 0)
        ingest_file_events(first_file, first_file)
    imported_rows = [
        (first_file, "imported", "EUR", 0.0),
        (first_file, "imported", "THB", 35.0),
    ]
    assert ingest_file_events(first_file, second_file, None) == [
        *imported_rows,
        (second_file, "missing", None, None),
    ]
    write_snapshot(second_file)
    assert ingest_file_events(second_file) == [
        *imported_rows,
        (second_file, "imported", None, None),
    ]
