"""Warning-level checks for cards whose hourly or daily change does not cover the expected period."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, when

from tickloom.functions.clock import hour_in_zone, hours_between
from tickloom.market import BTC, BTC_OPEN_HOUR, DEFAULT_AS_OF, GOLD_CLOSE_HOUR
from tickloom.operators.checks import WARN, Check, hour_gap, find_violations
from tickloom.plans.marts.dashboard import series_change_cards
from tickloom.plans.quotes import SERIES_KEYS


def check_card_hour_gap(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return cards whose hourly change spans more than one hour because the previous hour's bar is missing."""
    violations = find_violations(
        series_change_cards(spark, data_dir, as_of), [hour_gap()]
    )
    gap_hours = hours_between(
        "prev_hr_price_timestamp", "current_price_timestamp"
    ).alias("gap_hours")
    return violations.select(
        *SERIES_KEYS,
        "current_price_timestamp",
        "prev_hr_price_timestamp",
        gap_hours,
        "severity"
    )


def check_card_anchor_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return cards whose daily change uses a base bar outside the bitcoin open hour or gold close hour."""
    is_btc = col("type") == BTC
    actual_hour = when(is_btc, hour_in_zone("base_price_timestamp", "UTC")).otherwise(
        hour("base_price_timestamp")
    )
    expected_hour = when(is_btc, BTC_OPEN_HOUR).otherwise(GOLD_CLOSE_HOUR)
    cards = series_change_cards(spark, data_dir, as_of).withColumns(
        {"found_hour": actual_hour, "expected_hour": expected_hour}
    )
    violations = find_violations(
        cards, [Check("base_bar_hour", col("found_hour") != col("expected_hour"), WARN)]
    )
    return violations.select(
        *SERIES_KEYS, "base_price_timestamp", "found_hour", "expected_hour", "severity"
    )
