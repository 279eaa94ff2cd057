"""Test column functions against reference values computed in Python."""

import math
import random
from datetime import datetime, time
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.comparison import sorted_rows
from tests.tables import utc, local_datetime
from tickloom.functions import clock
from tickloom.functions.changes import pct_change, trend_colors, trend_direction
from tickloom.functions.dayparts import day_part_bounds, day_part_index
from tickloom.functions.labels import format_labels, format_plain_number, snapshot_name
from tickloom.session import create_small_dataframe


def evaluate(spark, schema, rows, *expressions):
    """Evaluate the expressions on each row and return the results in input order."""
    indexed_rows = [
        (index, *row) if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    value_columns = [
        expression.alias(f"value_{index}")
        for index, expression in enumerate(expressions)
    ]
    results = sorted_rows(
        create_small_dataframe(spark, indexed_rows, f"place int, {schema}").select(
            "place", *value_columns
        )
    )
    return [row[1] if len(expressions) == 1 else row[1:] for row in results]


def expected_pct_change(base, current):
    if base is None or current is None or base == 0:
        return None
    change = Decimal(f"{(current - base) / base * 100:.15g}")
    return (
        change.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(change) < Decimal("999.995")
        else None
    )


def test_pct_change_matches_known_values(spark):
    cases = {
        (160.0, 183.0): "14.38",
        (160.0, 201.0): "25.63",
        (800.0, 801.0): "0.13",
        (800.0, 799.0): "-0.13",
        (100000.0, 100004.0): "0.00",
        (100.0, 1099.99): "999.99",
        (100.0, 1099.995): None,
        (1e-300, 1e300): None,
        (0.0, 1.0): None,
        (None, 1.0): None,
        (1.0, None): None,
    }
    changes = evaluate(
        spark, "base double, current double", list(cases), pct_change("current", "base")
    )
    assert changes == [text and Decimal(text) for text in cases.values()]


def test_pct_change_matches_decimal_rounding_near_ties(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(3000):
        base = rng.choice([100.0, -100.0, 160.0, 2030.4, 0.3])
        midpoint = (int(10 ** rng.uniform(-1, 5)) + 0.5) / 100 * rng.choice([1, -1])
        current = base * (1 + midpoint / 100)
        pairs += [(base, current + ulps * math.ulp(current)) for ulps in range(-4, 5)]
    changes = evaluate(
        spark, "base double, current double", pairs, pct_change("current", "base")
    )
    assert changes == [expected_pct_change(*pair) for pair in pairs]


@pytest.mark.parametrize("pair", [(0.0, 1.0), (1.0, 11.0)])
def test_strict_pct_change_raises_on_zero_base_or_overflow(spark, pair):
    with pytest.raises(PySparkException, match="zero base or is too large"):
        create_small_dataframe(spark, [pair], "base double, current double").select(
            pct_change("current", "base", True)
        ).collect()


def test_trend_colors_and_direction_use_rounded_change(spark):
    colors = trend_colors(pct_change("current", lit(100000.0)), "hr").values()
    direction = trend_direction("current", lit(100000.0))
    actual = evaluate(
        spark,
        "current double",
        [100005.0, 100004.0, 99995.0, None, 1e9],
        *colors,
        direction,
    )
    assert actual == [
        ("#188038", "#E6F4EA", "up"),
        ("#5F6368", "#F1F3F4", "flat"),
        ("#D93025", "#FCE8E6", "down"),
        ("#5F6368", "#F1F3F4", "flat"),
        ("#5F6368", "#F1F3F4", "up"),
    ]


def test_format_plain_number_uses_shortest_positional_notation(spark):
    rng = random.Random(5)
    numbers = [
        0.0,
        1.5,
        -0.89,
        2030.0,
        12345678.5,
        2e23,
        1e-7,
        0.1 + 0.2,
        232954314.0,
        100.0,
    ]
    numbers += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 12), rng.randint(1, 4)) + 0.0
        for _ in range(500)
    ]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert evaluate(
        spark, "number double", [*numbers, None], format_plain_number("number")
    ) == [*expected, None]


def test_label_is_null_when_value_is_null(spark):
    labels = format_labels("price", lit("USD"), "hour", "day", lit("#D93025")).values()
    schema = "price double, hour decimal(5,2), day decimal(5,2)"
    actual = evaluate(spark, schema, [(2030.5, Decimal("1.50"), None)], *labels)
    assert actual == [("D93025", "$ 2030.5 USD", "1.5 %", None)]


def test_wall_clock_round_trip_across_session_timezone_dst_transitions(spark):
    timestamps = [
        utc(start) + half_hours * clock.HOUR / 2
        for start in (
            "2024-03-09 18:00:00.000001",
            "2024-11-02 17:00:00",
            "1969-12-31 16:00:00.5",
        )
        for half_hours in range(30)
    ]
    local_time_col = clock.to_wall_clock("at")
    actual = evaluate(
        spark,
        "at timestamp",
        timestamps,
        local_time_col,
        clock.from_wall_clock(local_time_col),
        clock.local_date("at"),
    )
    expected_local_times = [
        (ts + 7 * clock.HOUR).replace(tzinfo=None) for ts in timestamps
    ]
    assert actual == [
        (local_time, ts, local_time.date())
        for local_time, ts in zip(expected_local_times, timestamps)
    ]


def test_anchors_use_market_specific_calendars(spark):
    timestamps = [utc("2024-01-02 02:10"), utc("2024-01-02 18:00")]
    assert evaluate(
        spark,
        "at timestamp",
        timestamps,
        clock.btc_open_anchor("at"),
        clock.gold_close_anchor("at"),
    ) == [
        (local_datetime("2024-01-02 07:00"), local_datetime("2024-01-02 03:00")),
        (local_datetime("2024-01-02 07:00"), local_datetime("2024-01-03 03:00")),
    ]


def test_instant_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        clock.instant(datetime(2024, 1, 1))


def test_snapshot_name_uses_utc_time_truncated_to_seconds(spark):
    actual = evaluate(
        spark, "at timestamp", [utc("2024-01-31 23:00:05.999999")], snapshot_name("at")
    )
    assert actual == ["exchange_rate_2024-01-31_23:00:05.parquet"]


def test_day_part_end_boundary_is_inclusive(spark):
    night = utc("2024-01-01 17:00"), utc("2024-01-02 00:30")
    day = utc("2024-01-02 00:30"), utc("2024-01-02 17:00")
    cases = {
        utc("2024-01-01 17:00:00.000001"): night,
        utc("2024-01-02 00:00"): night,
        utc("2024-01-02 00:30"): night,
        utc("2024-01-02 00:30:01"): day,
        utc("2024-01-02 17:00"): day,
        utc("1969-12-31 18:00"): (utc("1969-12-31 17:00"), utc("1970-01-01 00:30")),
    }
    assert evaluate(
        spark, "at timestamp", list(cases), *day_part_bounds(day_part_index("at"))
    ) == list(cases.values())


def test_day_parts_support_custom_boundaries(spark):
    cutoff_times = [time(12), time(0), time(18, 15)]
    bounds = day_part_bounds(day_part_index("at", cutoff_times), cutoff_times)
    assert evaluate(
        spark,
        "at timestamp",
        [utc("2024-01-02 00:00"), utc("2024-01-02 13:00")],
        *bounds,
    ) == [
        (utc("2024-01-01 18:15"), utc("2024-01-02 00:00")),
        (utc("2024-01-02 12:00"), utc("2024-01-02 18:15")),
    ]
