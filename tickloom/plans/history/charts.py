"""Chart series: OHLC candles, forward-filled bars, rolling statistics and exponential moving averages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    max_by,
    min_by,
    stddev_samp,
    struct,
    trunc,
)

from tickloom.functions.clock import to_hour_index
from tickloom.operators.bars import BAR_TIME, forward_fill_hours, aggregate_hourly
from tickloom.operators.smoothing import with_exponential_moving_averages
from tickloom.plans.quotes import read_exchange_ticks, read_priced_symbol_bars


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bitcoin OHLC candles per exchange by hour, day, week and month.

    Ticks are read once to build hourly candles, which are then rolled up to the coarser grains.
    """
    tick = struct("quoted_at", "price")
    hourly = aggregate_hourly(
        read_exchange_ticks(spark, data_dir),
        ["exchange"],
        F.min(tick)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(tick)["price"].alias("close_price"),
        count("*").alias("tick_count"),
    )
    day = col(BAR_TIME).cast("date")
    period_starts = {
        "hour": col(BAR_TIME),
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    return (
        hourly.withColumns(
            {
                grain: start.cast("timestamp_ntz")
                for grain, start in period_starts.items()
            }
        )
        .unpivot(hourly.columns, list(period_starts), "grain", "period_start")
        .groupBy("exchange", "grain", "period_start")
        .agg(
            min_by("open_price", BAR_TIME).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", BAR_TIME).alias("close_price"),
            F.sum("tick_count").alias("tick_count"),
        )
    )


def filled_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a price for every hour of each gold symbol's history, forward-filling missed polls and weekends."""
    return forward_fill_hours(read_priced_symbol_bars(spark, data_dir), ["symbol"])


def rolling_day_statistics(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Return each gold bar with the count, mean, min, max and standard deviation over the trailing `hours`."""
    bars = read_priced_symbol_bars(spark, data_dir)
    rolling_window = (
        Window.partitionBy("symbol").orderBy("hour").rangeBetween(1 - hours, 0)
    )
    return bars.withColumn("hour", to_hour_index(BAR_TIME)).select(
        *bars.columns,
        count("*").over(rolling_window).cast("int").alias("bar_count"),
        avg("price").over(rolling_window).alias("mean_price"),
        F.min("price").over(rolling_window).alias("min_price"),
        F.max("price").over(rolling_window).alias("max_price"),
        stddev_samp("price").over(rolling_window).alias("stddev_price"),
    )


def smoothed_hourly_price(
    spark: SparkSession, data_dir: str, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute fast and slow exponential moving averages of each gold symbol's hourly bars."""
    spans = {"fast_price": fast_span, "slow_price": slow_span}
    return with_exponential_moving_averages(
        read_priced_symbol_bars(spark, data_dir), ["symbol"], spans
    )
