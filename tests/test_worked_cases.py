"""Test each report against hand-computed results on small synthetic inputs covering boundaries, nulls and ties.

A time like "00:05" is on 2024-03-05 and "04 23:05" on the 4th. Inputs and `at` use UTC; `local_time` uses the
market time zone (UTC+7). Reports run as of 09:10 UTC.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.comparison import sorted_rows
from tests.tables import (
    append_tables,
    bitcoin_row,
    quote,
    response_row,
    utc,
    local_datetime,
)
from tickloom.cli import find_jobs
from tickloom.market import QUOTA_MESSAGE
from tickloom.sources.schemas import TABLES

FOURTH, FIFTH, SIXTH = (date(2024, 3, day) for day in (4, 5, 6))
CASES: dict[str, tuple[str, dict, list[str], list[tuple]]] = {}


def case(name: str, columns: str, expected: list[tuple], **tables: list[dict]) -> None:
    """Register a test case. `name` is the job name, optionally followed by a colon and a scenario description."""
    assert name not in CASES
    CASES[name] = name.partition(":")[0], tables, columns.split(), expected


def full(time: str) -> str:
    return f"2024-03-{time}" if " " in time else f"2024-03-05 {time}"


def at(time: str) -> datetime:
    return utc(full(time))


def local_time(time: str) -> datetime:
    return local_datetime(full(time))


def seconds(time: str) -> int:
    return int(at(time).timestamp())


def btc(time: str, *values, **others) -> dict:
    return bitcoin_row(full(time), *values, **others)


def gold(time: str, *values, loaded: str | None = None, **others) -> dict:
    return quote(full(time), *values, create_at_bi=at(loaded or time), **others)


def hourly(row_factory, prices: list[float], *values, **others) -> list[dict]:
    return [
        row_factory(f"{hour:02d}:05", price, *values, **others)
        for hour, price in enumerate(prices)
    ]


def rates(
    time: str, loaded: str | None = None, base: str | None = "USD", **rates_by_currency
) -> dict:
    entries = [
        {"currency": currency, "rate": rate}
        for currency, rate in rates_by_currency.items()
    ]
    return {
        "timestamp": seconds(time),
        "create_at_bi": at(loaded or time),
        "base": base,
        "rates": entries,
    }


def gold_response(
    response_id: int,
    status: int | None,
    key_number: int,
    exchange: str | None = "A",
    time: str = "01:05",
    **others,
) -> dict:
    body = QUOTA_MESSAGE if status == 403 else "{}"
    return response_row(
        response_id,
        "gold",
        body,
        status,
        full(time),
        exchange=exchange,
        key_number=key_number,
        **others,
    )


def notice(
    event_id: int, feed: str, time: str, exchange: str | None = "A", **others
) -> dict:
    return {
        "event_id": event_id,
        "feed": feed,
        "exchange": exchange,
        "emitted_at": at(time),
    } | others


def anchor_rows(*anchors: tuple[str | None, str | None]) -> list[dict]:
    return [
        {"anchor_id": anchor_id, "symbol": symbol, "anchor_at": time and at(time)}
        for anchor_id, (symbol, time) in enumerate(anchors)
    ]


# Data quality checks

VALID_TABLES = {
    "raw_bitcoin": [btc("00:00", 0.0), btc("01:59:59", -1.0)],
    "raw_gold": [
        gold("04 20:00", 0.0, currency=None),
        gold("04 21:59:59", 1.0, metal=None),
    ],
}
for check in find_jobs():
    if check.startswith("check_"):
        case(f"{check}: passing", "", [], **VALID_TABLES)

case(
    "check_not_null_ticks",
    "type column_name timestamp",
    [
        *[("btc", "price", local_time("07:05"))] * 2,
        ("gold", "price", None),
        ("gold", "timestamp", None),
    ],
    raw_bitcoin=[btc("00:05", None)] * 2,
    raw_gold=[gold("00:05", None, timestamp=None)],
)
case(
    "check_non_negative_gold",
    "symbol price timestamp",
    [(None, -5.0, None), *[("A", -0.01, local_time("07:05"))] * 2],
    raw_gold=[
        *[gold("00:05", -0.01)] * 2,
        gold("00:05", None),
        gold("00:05", -5.0, None, timestamp=None),
    ],
)
case(
    "check_accepted_values",
    "column_name bad_value row_count",
    [("metal", "XAU ", 1), ("metal", "xau", 2)],
    raw_gold=[
        gold("00:05", 1.0, metal=metal) for metal in ("XAU", "xau", "xau", "XAU ", None)
    ],
)
case(
    "check_card_hour_gap",
    "type series current_price_timestamp gap_hours",
    [("btc", "A", local_time("09:00"), 2)],
    raw_bitcoin=[
        btc("00:59:59", None),
        btc("02:00", 1.0),
        btc("01:00", 1.0, "no card"),
        btc("05:00", 1.0, "no card"),
    ],
)
case(
    "check_card_anchor_hour",
    "type series found_hour expected_hour",
    [("btc", "A", 23, 0), ("gold", "A", 2, 3)],
    raw_bitcoin=[
        btc("04 23:59:59", 1.0),
        btc("01:00", 1.0),
        btc("04 00:05", 1.0, "B"),
        btc("01:00", 1.0, "B"),
    ],
    raw_gold=[
        gold("04 19:59:59", 1.0),
        gold("04 21:00", 1.0),
        gold("04 19:00", 1.0, "one bar"),
    ],
)
case(
    "check_gold_payload_consistency",
    "symbol check_name",
    [
        ("X:XAUEUR", "symbol_matches_codes"),
        ("change", "change_matches_close"),
        ("day", "quoted_on_its_day"),
        ("gram", "gram_matches_ounce"),
        ("micros", "timestamp_in_range"),
    ],
    raw_gold=[
        gold(
            "00:00",
            2000.0,
            "X:XAUUSD",
            exchange="X",
            prev_close_price=1990.0,
            ch=12.0,
            open_time=seconds("00:00"),
        ),
        gold("00:00", 2000.0, "X:XAUEUR", exchange="X", price_gram_24k=64.3),
        gold("00:00", 2000.0, "change", prev_close_price=1990.0, ch=12.02),
        gold("00:00", 2000.0, "day", open_time=seconds("04 00:00")),
        gold("00:00", 200.0, "gram", price_gram_24k=64.3),
        gold("00:00", 2000.0, "micros", timestamp=seconds("00:00") * 10**6),
    ],
)
case(
    "daily_quality_summary",
    "check_name row_count failure_count status",
    [
        ("bid_within_ask", 3, 2, "warn"),
        ("non_negative", 3, 0, "pass"),
        ("price_not_null", 3, 2, "error"),
        ("price_within_range", 3, 0, "pass"),
        ("timestamp_not_null", 3, 0, "pass"),
    ],
    raw_gold=[
        *[gold("00:00", None, bid=2.0, ask=1.0)] * 2,
        gold("23:59:59", 0.0, bid=1.0, ask=1.0, low_price=0.0),
    ],
)
case(
    "series_freshness",
    "series load_status quote_status",
    [
        ("just", "pass", "pass"),
        ("old", "warn", "warn"),
        ("stuck", "pass", "warn"),
        ("untimed", "pass", "warn"),
    ],
    raw_bitcoin=[
        btc("07:10", None, "just"),
        btc("07:09:59.999999", 1.0, "old"),
        btc("00:00", 1.0, None),
    ],
    raw_gold=[
        gold("01:00", 1.0, "stuck", loaded="12:00"),
        gold("09:00", 1.0, "untimed", timestamp=None),
    ],
)
case(
    "frozen_quote_runs",
    "first_loaded_at last_loaded_at load_count",
    [(at("04:00"), at("06:00:01"), 2)],
    raw_gold=[
        *(
            gold("00:00", 1.0, loaded=time)
            for time in ("00:00", "02:00", "03:00", "04:00", "04:00", "06:00:01")
        ),
        gold("00:00", 2.0, loaded="03:00"),
        gold("00:00", None, loaded="05:00"),
    ],
)
case(
    "missing_hour_ranges",
    "type first_missing last_missing missing_hours",
    [("btc", at("02:00"), at("03:00"), 2), ("gold", at("01:00"), at("01:00"), 1)],
    raw_bitcoin=[
        btc("00:00", 1.0),
        btc("01:59:59", None),
        btc("04:00", 1.0),
        btc("02:30", 1.0, None),
    ],
    raw_gold=[gold("01:00", 1.0, loaded="00:00"), gold("01:00", 1.0, loaded="02:00")],
)
case(
    "bar_settling_times",
    "hours_waited bar_count settled_share",
    [(0, 1, 0.5), (3, 1, 1.0)],
    raw_gold=[
        *(gold("01:05", 5.0, loaded=time) for time in ("00:05", "08:00")),
        *(
            gold("01:05", price, "B", loaded=time)
            for price, time in [(5.0, "01:05"), (6.0, "04:00"), (None, "09:00")]
        ),
    ],
)

# Per-series analytics

case(
    "stage_gold_ticks",
    "type price currency unit timestamp",
    [
        ("gold", None, "USD", "/oz", None),
        *[("gold", -1.0, "usd ", "/oz", local_time("02:05"))] * 2,
    ],
    raw_gold=[
        *[gold("04 19:05", -1.0, metal="XAG", currency="usd ")] * 2,
        gold("00:00", None, timestamp=None),
    ],
)
case(
    "btc_and_gold_price",
    "type price unit timestamp",
    [
        *[("btc", None, "/1 btc", local_time("07:00:00.5"))] * 2,
        ("gold", 2.0, "/oz", None),
    ],
    raw_bitcoin=[btc("00:00:00.5", None)] * 2,
    raw_gold=[gold("00:00", 2.0, timestamp=None)],
)
case(
    "latest_series_prices",
    "type price prev_hr_price one_hr_change",
    [("btc", 183.0, 160.0, Decimal("14.38")), ("gold", 5.0, None, None)],
    raw_bitcoin=[
        btc("00:05", 160.0),
        btc("03:00", 183.0),
        btc("03:59", 170.0),
        btc("05:00", 1.0, None),
    ],
    raw_gold=[gold("08:05", 5.0)],
)
case(
    "hourly_change_history",
    "rounded_timestamp one_hr_change hr_font_color",
    [
        (local_time("07:00"), None, "#5F6368"),
        (local_time("08:00"), 0, "#5F6368"),
        (local_time("09:00"), -100, "#D93025"),
        (local_time("10:00"), None, "#5F6368"),
        (local_time("11:00"), 900, "#188038"),
        (local_time("12:00"), None, "#5F6368"),
    ],
    raw_gold=hourly(gold, [100.0, 100.004, 0.0, 1.0, 10.0, 110.0]),
)
case(
    "daily_card_history",
    "card_date close_price prev_hr_price current_price one_day_change",
    [(FIFTH, 100.0, 120.0, 150.0, 50), (SIXTH, None, 150.0, None, None)],
    raw_gold=[
        gold("04 12:00", 90.0),
        gold("04 20:59:59", 100.0),
        gold("04 21:00", 120.0),
        gold("16:59:59", 150.0),
        gold("17:00", None),
    ],
)
case(
    "price_candles",
    "grain period_start open_price high_price low_price close_price tick_count",
    [
        ("day", local_time("03 00:00"), 9.0, 9.0, 9.0, 9.0, 1),
        ("day", local_time("04 00:00"), 2.0, 3.0, 2.0, 3.0, 3),
        ("hour", local_time("03 23:00"), 9.0, 9.0, 9.0, 9.0, 1),
        ("hour", local_time("04 00:00"), 2.0, 3.0, 2.0, 3.0, 3),
        ("month", local_time("01 00:00"), 9.0, 9.0, 2.0, 3.0, 4),
        ("week", local_datetime("2024-02-26"), 9.0, 9.0, 9.0, 9.0, 1),
        ("week", local_time("04 00:00"), 2.0, 3.0, 2.0, 3.0, 3),
    ],
    raw_bitcoin=[
        btc("03 16:59:59", 9.0),
        *(btc("03 17:00", price) for price in (3.0, 2.0, 2.0, 0.0)),
    ],
)
case(
    "filled_hourly_bars",
    "rounded_timestamp price is_filled",
    [
        (local_time("07:00"), 1.0, False),
        (local_time("08:00"), 1.0, True),
        (local_time("09:00"), 1.0, True),
        (local_time("10:00"), 2.0, False),
    ],
    raw_gold=hourly(gold, [1.0, None, 0.0, 2.0, -1.0]),
)
case(
    "rolling_day_statistics",
    "rounded_timestamp bar_count mean_price stddev_price",
    [
        (local_time("04 07:00"), 1, 2.0, None),
        (local_time("06:00"), 2, 2.0, 0.0),
        (local_time("07:00"), 2, 3.0, pytest.approx(2**0.5)),
    ],
    raw_gold=[
        gold("04 00:05", 2.0),
        gold("04 23:05", 2.0),
        gold("00:00", 4.0),
        gold("00:01", 1.0),
    ],
)
case(
    "smoothed_hourly_price",
    "symbol price fast_price slow_price",
    [
        ("A", 100.0, 100.0, 100.0),
        ("A", 451.0, pytest.approx(154), pytest.approx(126)),
        ("B", 7.0, 7.0, 7.0),
    ],
    raw_gold=[*hourly(gold, [100.0, 0.0, None, 451.0]), gold("09:00", 7.0, "B")],
)
case(
    "time_weighted_daily_price",
    "price_date covered_seconds mean_price",
    [(date(2024, 3, 3), 3600, 10.0), (FOURTH, 86400, 10.0), (FIFTH, 4 * 3600, 25.0)],
    raw_bitcoin=[
        btc("03 16:00", 10.0),
        btc("03 16:00", 5.0),
        btc("04 18:00", 30.0),
        btc("04 21:00", 99.0),
    ],
)
case(
    "karat_price_list",
    "karat low_price high_price last_price",
    [(10, 4.0, 4.0, 4.0), (24, 1.0, 9.0, 2.0)],
    raw_gold=[
        gold("01:00", None, price_gram_24k=9.0, price_gram_10k=4.0),
        *(
            gold(
                "01:00", None, loaded="02:00", price_gram_24k=price, price_gram_10k=0.0
            )
            for price in (1.0, 2.0)
        ),
        gold("03:00", None, metal="XAG", price_gram_24k=50.0),
    ],
)
case(
    "asof_price_lookup",
    "anchor_id price price_timestamp",
    [
        (0, None, None),
        (1, 2.0, local_time("08:00")),
        (2, None, local_time("10:00")),
        (3, None, None),
        (4, None, None),
    ],
    raw_gold=[gold("01:05", 1.0), gold("01:55", 2.0), gold("03:05", None)],
    price_anchors=anchor_rows(
        ("A", "00:59:59"), ("A", "01:00"), ("A", "23:00"), (" A", "02:00"), ("A", None)
    ),
)
case(
    "price_as_known",
    "anchor_id price",
    [(0, None), (1, 2.0), (2, 2.0), (3, None)],
    raw_gold=[
        *(gold("01:00", price, loaded="02:00") for price in (1.0, 2.0)),
        gold("00:00", 9.0, loaded="03:00"),
    ],
    price_anchors=anchor_rows(
        ("A", "01:59:59"), ("A", "02:00"), ("A", "04:00"), (None, "04:00")
    ),
)
case(
    "max_drawdown",
    "exchange peak_at trough_at drawdown",
    [("A", at("00:05"), at("02:05"), 0.5), ("rising", at("00:05"), at("00:05"), 0.0)],
    raw_bitcoin=[
        *hourly(btc, [8.0, 8.0, 4.0, 0.0, 10.0, 5.0]),
        btc("02:05", 1.0),
        *hourly(btc, [1.0, 2.0], "rising"),
    ],
)
case(
    "trend_streaks",
    "first_hour direction bar_count from_price to_price",
    [
        (local_time("08:00"), "up", 3, 1.0, 100.0),
        (local_time("12:00"), "flat", 3, 100.0, 100.0),
    ],
    raw_bitcoin=hourly(
        btc, [1.0, 2.0, None, 3.0, 100.0, 100.004, 100.0, 100.0, 99.0, 98.0]
    ),
)
case(
    "price_move_alerts",
    "alert_number alerted_at price reference_price direction",
    [
        (1, at("02:05"), 102.0, 100.0, "up"),
        (2, at("05:05"), 50.0, 102.0, "down"),
        (3, at("06:05"), 49.0, 50.0, "down"),
    ],
    raw_bitcoin=[
        *hourly(btc, [100.0, 101.9, 102.0, 0.0, 100.0, 50.0, 49.0]),
        btc("04:05", 1.0),
    ],
)

# Cross-exchange analytics

case(
    "consensus_outliers",
    "symbol price median_price peer_count",
    [(None, 89.0, 100.0, 8), ("A", 111.0, 100.0, 8), ("A", 111.0, 100.0, 8)],
    raw_gold=[
        *(
            gold("00:05", price)
            for price in (90.0, 95.0, 99.0, 101.0, 110.0, 111.0, 111.0, 0.0)
        ),
        gold("00:59:59", 89.0, None),
        *(gold("01:00", price) for price in (1.0, 100.0)),
    ],
)
case(
    "clipped_consensus_price",
    "poll_count kept_count consensus_price round_count",
    [(1, 1, 7.0, 0), (22, 20, 100.0, 2)],
    raw_bitcoin=[
        *(btc("00:05", price, None) for price in [100.0] * 20 + [110.0, 1000.0, 0.0]),
        btc("01:00", 7.0),
    ],
)
case(
    "relayed_feed_groups",
    "symbol group_symbol group_size link_count",
    [
        ("A", "A", 3, 1),
        ("B", "A", 3, 2),
        ("C", "A", 3, 1),
        ("D", "D", 1, 0),
        ("E", "E", 1, 0),
    ],
    raw_gold=[
        gold("00:05", float(price), symbol, bid=None if symbol == "E" else 1.0, ask=2.0)
        for symbol, prices in {
            "A": "123",
            "B": "123456",
            "C": "456",
            "D": "1122",
            "E": "123",
        }.items()
        for price in prices
    ],
)
case(
    "best_bid_and_ask",
    "exchange_count best_bid bid_exchange best_ask ask_exchange",
    [(3, 5.0, "B", 4.0, "c")],
    raw_gold=[
        gold(time, None, exchange=exchange, bid=bid, ask=ask)
        for time, exchange, bid, ask in [
            ("00:01", "a", 9.0, 9.0),
            ("00:02", "a", 5.0, 6.0),
            ("00:02", "B", 5.0, 5.0),
            ("00:02", "c", 3.0, 4.0),
            ("00:03", "c", 8.0, 1.0),
        ]
    ],
)
case(
    "top_daily_movers",
    "side place symbol change_percent",
    [
        *(
            ("gainer", rank, symbol, 100.0)
            for rank, symbol in enumerate("ABCDEFGHIJ", 1)
        ),
        ("loser", 1, "down", -50.0),
    ],
    raw_gold=[
        *(gold("04 20:59", 2.0, symbol) for symbol in [*"ABCDEFGHIJK", "down", "flat"]),
        *(
            gold("08:00", 4.0, symbol)
            for symbol in [*"ABCDEFGHIJK", "0 without a close"]
        ),
        gold("08:00", 1.0, "down"),
    ],
)
case(
    "bitcoin_gold_correlation",
    "exchange hour_count correlation",
    [("A", 3, pytest.approx(-1)), ("B", 2, None)],
    raw_bitcoin=[
        *hourly(btc, [1.0, 2.0, 8.0, 4.0, None, 5.0]),
        *hourly(btc, [1.0, 2.0, 8.0], "B"),
    ],
    raw_gold=[
        row
        for name in "AB"
        for row in hourly(gold, [8.0, 4.0, 1.0, 2.0, 3.0, 9.0], exchange=name)
    ],
)
case(
    "fit_market_beta",
    "exchange hour_count beta r_squared",
    [
        ("calm", 10, None, None),
        pytest.approx(("market", 10, 1, 1)),
        pytest.approx(("wild", 10, 2, 1)),
    ],
    raw_bitcoin=[
        *hourly(btc, [1.0] * 11, "calm"),
        *hourly(btc, [1.0, 2.0] * 6, "market"),
        *hourly(btc, [1.0, 4.0] * 6, "wild"),
    ],
)

# Exchange rates

BAHT_RATES = [
    rates("01:00", THB=30.0, EUR=0.5),
    *(rates("01:00", "05:00", THB=rate) for rate in (20.0, 25.0, 25.0)),
    rates("02:00", THB=40.0, EUR=0.0),
    rates("02:30", base="EUR", THB=99.0),
]
case(
    "bitcoin_baht_premium",
    "poll_count mean_ratio min_ratio max_ratio",
    [(4, 1.25, 1.0, 2.0)],
    raw_bitcoin=[
        btc("00:59:59", 1.0, thb=1.0),
        btc("01:00", 2.0, thb=100.0),
        *[btc("03:00", 1.0, thb=40.0)] * 3,
        btc("03:00", 1.0, thb=None),
    ],
    fx_snapshots=BAHT_RATES,
)
case(
    "gold_bars_in_baht",
    "currency rounded_timestamp currency_rate baht_rate price_baht",
    [
        ("EUR", local_time("07:00"), None, None, None),
        ("EUR", local_time("08:00"), 0.5, 25.0, 100.0),
        ("EUR", local_time("09:00"), 0.5, 40.0, 160.0),
        ("USD", local_time("09:00"), None, 40.0, None),
    ],
    raw_gold=[*hourly(gold, [2.0] * 3, currency="EUR"), gold("02:00", 2.0)],
    fx_snapshots=BAHT_RATES,
)
case(
    "fx_rate_revisions",
    "currency version_count first_rate final_rate last_revised_at",
    [("THB", 3, 30.0, 25.0, at("05:00"))],
    fx_snapshots=BAHT_RATES,
)
case(
    "fx_daily_cross_rates",
    "rate_date from_currency to_currency rate",
    [(FIFTH, "EUR", "THB", 80.0), (FIFTH, "THB", "EUR", 0.0125)],
    fx_snapshots=[*BAHT_RATES, rates("04 23:59:59", JPY=150.0)],
)
case(
    "fx_change_cards",
    "currency open_rate prev_hr_rate current_rate one_day_change one_hr_change",
    [("THB", 32.0, 30.0, 40.0, 25, Decimal("33.33"))],
    fx_snapshots=[*BAHT_RATES, rates("00:59:59", THB=32.0)],
)
case(
    "stream_latest_fx_rates",
    "base currency rate",
    [("EUR", "THB", 99.0), ("USD", "EUR", 0.5), ("USD", "THB", 40.0)],
    fx_snapshots=[*BAHT_RATES, rates("09:00", base=None, THB=1.0)],
)
FX_FILE_NAME = "exchange_rate_2024-03-05_{}.parquet".format
case(
    "reconcile_fx_events",
    "file_name save_count notice_count status",
    [
        (FX_FILE_NAME("01:00:00"), 2, 1, "matched"),
        (FX_FILE_NAME("01:00:01"), 1, 0, "unannounced"),
        ("other", 0, 1, "missing"),
    ],
    fx_snapshots=[
        rates("01:00", time) for time in ("01:00:00", "01:00:00.999999", "01:00:01")
    ],
    feed_events=[
        *[notice(1, "exchange_rate", "02:00", file_name=FX_FILE_NAME("01:00:00"))] * 2,
        notice(2, "exchange_rate", "02:00", file_name="other"),
        notice(3, "gold", "02:00", file_name=FX_FILE_NAME("01:00:01")),
    ],
)

# Polling and scheduling

case(
    "classify_responses",
    "response_id outcome",
    list(enumerate(["ok", "quota", "error", "error", "error", "error"])),
    api_responses=[
        response_row(response_id, "gold", body, status)
        for response_id, (status, body) in enumerate(
            [
                (399, QUOTA_MESSAGE),
                (403, f"<p>{QUOTA_MESSAGE}.</p>"),
                (403, QUOTA_MESSAGE.lower()),
                (403, None),
                (400, QUOTA_MESSAGE),
                (None, "{}"),
            ]
        )
    ],
)
GOLD_RESPONSES = [
    gold_response(1, 403, 2),
    gold_response(3, 200, 3),
    gold_response(2, 200, 3),
    gold_response(4, 403, 8, "spent"),
    gold_response(5, 500, 1, "spent"),
    gold_response(6, None, 1, None),
    gold_response(
        7, 403, 8, None, time="01 00:00", logical_time=utc("2024-02-29 23:00")
    ),
]
case(
    "poll_outcomes",
    "exchange attempt_count quota_count outcome first_ok_id",
    [
        (None, 1, 0, "failed", None),
        (None, 1, 1, "exhausted", None),
        ("A", 3, 1, "ok", 2),
        ("spent", 2, 1, "exhausted", None),
    ],
    api_responses=GOLD_RESPONSES,
)
case(
    "monthly_quota_usage",
    "exchange key_number ok_count quota_count error_count month_exhausted",
    [
        (None, 1, 0, 0, 1, False),
        (None, 8, 0, 1, 0, True),
        ("A", 2, 0, 1, 0, False),
        ("A", 3, 2, 0, 0, False),
        ("spent", 1, 0, 0, 1, True),
        ("spent", 8, 0, 1, 0, True),
    ],
    api_responses=GOLD_RESPONSES,
)
case(
    "current_gold_keys",
    "exchange next_key_number keys_left last_ok_at",
    [(None, 1, 8, None), ("A", 3, 6, at("01:05")), ("spent", None, 0, None)],
    api_responses=[*GOLD_RESPONSES, gold_response(8, 403, 3, time="09:10:01")],
)
case(
    "load_dry_run",
    "verdict fetch_date response_count example_id",
    [
        ("accepted", FIFTH, 2, 2),
        ("failed_call", FIFTH, 1, 5),
        ("no_body", FIFTH, 1, 8),
        ("not_one_json_object", FIFTH, 1, 9),
        ("quota_refused", date(2024, 3, 1), 1, 7),
        ("quota_refused", FIFTH, 2, 1),
        ("timed_out", FIFTH, 1, 6),
        ("unknown_feed", FIFTH, 1, 10),
    ],
    api_responses=[
        *GOLD_RESPONSES,
        response_row(8, "gold", None),
        response_row(9, "gold", "[]"),
        response_row(10, "Gold", "{}"),
    ],
)
case(
    "day_part_calendar",
    "schedule_id interval_number interval_end",
    [
        (0, 1, at("04 17:00")),
        (0, 2, at("00:30")),
        (1, 1, at("17:00")),
        (2, 1, at("17:00")),
    ],
    report_schedules=[
        {
            "schedule_id": schedule_id,
            "catchup": False,
            "earliest": earliest and at(earliest),
            "latest": latest and at(latest),
        }
        for schedule_id, (earliest, latest) in enumerate(
            [
                ("04 17:00", "04 17:00"),
                ("00:30:01", None),
                ("09:00", "00:30"),
                ("09:00", "00:29:59"),
                (None, "09:00"),
            ]
        )
    ],
)
case(
    "day_part_summary",
    "type interval_end tick_count min_price max_price",
    [
        ("btc", at("00:30"), 3, -1.0, 2.0),
        ("btc", at("17:00"), 1, None, None),
        ("gold", at("17:00"), 1, 3.0, 3.0),
    ],
    raw_bitcoin=[
        btc("04 17:00:00.000001", -1.0),
        *[btc("00:30", 2.0)] * 2,
        btc("00:30:00.000001", None),
    ],
    raw_gold=[gold("17:00", 3.0), gold("17:00", 9.0, None)],
)

# Streaming jobs and timestamps in the wrong epoch unit

MIXED_EPOCH_UNIT_QUOTES = [
    gold("00:00", 1.0, timestamp=seconds("00:00") * scale)
    for scale in (1, 10**3, 10**6)
]
case(
    "stream_distinct_quotes",
    "timestamp price",
    [
        (seconds("00:00"), -2.0),
        *((row["timestamp"], 1.0) for row in MIXED_EPOCH_UNIT_QUOTES),
    ],
    raw_gold=[
        *MIXED_EPOCH_UNIT_QUOTES * 2,
        gold("00:00", -2.0),
        gold("00:00", None),
        gold("00:00", 3.0, None),
    ],
)
case(
    "approx_distinct_quotes",
    "grain row_count quote_estimate",
    [("all", 6, 3), ("day", 6, 3), ("month", 6, 3)],
    raw_gold=[*MIXED_EPOCH_UNIT_QUOTES * 2, gold("00:00", 1.0, timestamp=None)],
)
case(
    "stream_feeds_ready",
    "exchange period_start ready_at",
    [("A", at("01:00"), at("01:20"))],
    feed_events=[
        *(
            notice(event_id, "gold", time)
            for event_id, time in enumerate(["01:40", "01:20", "02:59:59"])
        ),
        *(
            notice(event_id, "bitcoin", time)
            for event_id, time in enumerate(["01:00", "03:00"], 3)
        ),
        *(
            notice(event_id, feed, "01:00", None)
            for event_id, feed in enumerate(["bitcoin", "gold"], 5)
        ),
    ],
)
case(
    "stream_bitcoin_gold_ratio",
    "rounded_timestamp ounces_per_btc",
    [(local_time("07:00"), 20.0)],
    raw_bitcoin=hourly(btc, [40.0, 40.0, 0.0]),
    raw_gold=[
        *hourly(gold, [2.0, None, 2.0], exchange="A"),
        gold("00:05", 9.0, exchange="A", currency="EUR"),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected cases, run concurrently because a single case leaves most cores idle."""
    jobs = find_jobs()

    def run_case(name, data_dir):
        job_name, tables, columns, _ = CASES[name]
        return sorted_rows(
            jobs[job_name](
                spark, append_tables(data_dir, **dict.fromkeys(TABLES, []) | tables)
            ),
            *columns,
        )

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp("case"))
            for name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(name, results):
    assert results[name].result() == CASES[name][-1]
