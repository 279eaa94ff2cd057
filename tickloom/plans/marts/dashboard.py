"""Dashboard datasets for each bitcoin exchange and gold symbol."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tickloom.functions.changes import pct_change, trend_colors
from tickloom.functions.clock import (
    HOUR,
    btc_open_anchor,
    floor_hour,
    gold_close_anchor,
    instant,
    shift_instant,
    to_wall_clock,
)
from tickloom.market import BTC, DEFAULT_AS_OF, GOLD_CLOSE_HOUR
from tickloom.operators.bars import (
    BAR_TIME,
    filter_by_cutoff,
    hourly_max,
    get_latest_bars,
    with_previous_price,
)
from tickloom.operators.cards import (
    build_change_cards,
    build_cards_from_reference_bars,
    get_daily_reference_bars,
    rename_anchor_columns,
)
from tickloom.plans.quotes import SERIES_KEYS, read_series_ticks, read_symbol_bars


def asset_anchor(as_of: datetime) -> Column:
    """Return the anchor time for a row's `type`: the open for bitcoin, the close for gold."""
    as_of_ts = instant(as_of)
    return when(col("type") == BTC, btc_open_anchor(as_of_ts)).otherwise(
        gold_close_anchor(as_of_ts)
    )


def series_change_cards(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build a change card for each bitcoin exchange and gold symbol, relative to its asset's anchor time."""
    return build_change_cards(
        hourly_max(read_series_ticks(spark, data_dir), SERIES_KEYS),
        SERIES_KEYS,
        asset_anchor(as_of),
    )


def latest_series_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar and hourly change per series, including series with too little history for a card."""
    bars = with_previous_price(
        hourly_max(read_series_ticks(spark, data_dir), SERIES_KEYS), SERIES_KEYS
    )
    return _with_hour_change(get_latest_bars(bars, SERIES_KEYS))


def hourly_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hourly gold bar with the symbol's previous bar, the percent change and its trend colors."""
    return _with_hour_change(
        with_previous_price(read_symbol_bars(spark, data_dir), ["symbol"])
    )


def daily_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold symbol's historical change cards, as of its last bar of each day."""
    reference_bars = get_daily_reference_bars(
        read_symbol_bars(spark, data_dir), ["symbol"], GOLD_CLOSE_HOUR
    )
    return rename_anchor_columns(
        build_cards_from_reference_bars(reference_bars, ["symbol", "card_date"]),
        "close",
    ).drop("close_time")


def get_recent_bars(
    spark: SparkSession, data_dir: str, lookback_hours: int = 24
) -> DataFrame:
    """Return each series' bars for the `lookback_hours` up to `cutoff`, the earlier of the two assets' latest hours.

    Ticks are filtered to that time range before the shuffle.
    """
    ticks = read_series_ticks(spark, data_dir).withColumn(
        "hour", floor_hour("quoted_at")
    )
    latest_hour_per_asset = ticks.groupBy("type").agg(F.max("hour").alias("hour"))
    cutoff = latest_hour_per_asset.agg(when(count("*") == 2, F.min("hour")))
    recent_ticks = filter_by_cutoff(ticks, "hour", cutoff).filter(
        col("hour") > shift_instant("cutoff", -lookback_hours * HOUR)
    )
    bars = hourly_max(recent_ticks, [*SERIES_KEYS, "cutoff"])
    return bars.select(
        *SERIES_KEYS, BAR_TIME, "price", to_wall_clock("cutoff").alias("cutoff")
    )


def _with_hour_change(bars: DataFrame) -> DataFrame:
    bars_with_change = bars.withColumn(
        "one_hr_change", pct_change("price", "prev_hr_price")
    )
    return bars_with_change.withColumns(trend_colors("one_hr_change", "hr"))
