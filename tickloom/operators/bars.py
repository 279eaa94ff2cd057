"""Hourly bars: one row per series key and `rounded_timestamp`, with a `price`.

A series has at most 8,784 bars a year regardless of tick volume, so windows over bars avoid data skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    log,
    sequence,
    timestamp_add,
    try_divide,
    when,
)

from tickloom.functions.clock import floor_hour, hours_between, to_wall_clock

BAR_TIME = "rounded_timestamp"

SEQUENCE_CHUNK_SIZE = 2**16


def aggregate_hourly(
    ticks: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key and hour of `quoted_at`, labeling each hour with its start in market local time.

    The time zone conversion runs after grouping, once per hour instead of once per tick.
    """
    bars = ticks.groupBy(*keys, floor_hour("quoted_at").alias(BAR_TIME)).agg(
        *aggregates
    )
    return bars.withColumn(BAR_TIME, to_wall_clock(BAR_TIME))


def hourly_max(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum price per key and hour. An hour without ticks has no bar."""
    return aggregate_hourly(ticks, keys, F.max("price").alias("price"))


def time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by ascending bar time."""
    return Window.partitionBy(*keys).orderBy(BAR_TIME)


def with_previous_price(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the previous bar's price and timestamp, regardless of its age and even if its price is null."""
    return bars.withColumns(
        {
            "prev_hr_price": lag("price").over(time_ordered_window(keys)),
            "prev_hr_price_timestamp": lag(BAR_TIME).over(time_ordered_window(keys)),
        }
    )


def get_latest_bars(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest bar of each series."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(desc(BAR_TIME)))
    return (
        bars.withColumn("_place", row_number)
        .filter(f"_place = 1 AND {BAR_TIME} IS NOT NULL")
        .drop("_place")
    )


def order_by_time(bars: DataFrame) -> DataFrame:
    """Sort bars by ascending timestamp, with nulls last."""
    return bars.orderBy(asc_nulls_last(BAR_TIME))


def filter_by_cutoff(
    df: DataFrame, time_col: str, cutoff: DataFrame, strict: bool = False
) -> DataFrame:
    """Keep rows up to the single value in `cutoff` (exclusive if `strict`) and add it as a `cutoff` column."""
    with_cutoff = df.withColumn("cutoff", cutoff.scalar())
    return with_cutoff.filter(
        col(time_col) < col("cutoff") if strict else col(time_col) <= col("cutoff")
    )


def log_return(keys: Sequence[str], price_col: str = "price") -> Column:
    """Compute the log return relative to the bar exactly one hour earlier; null across a gap."""
    is_adjacent = (
        hours_between(lag(BAR_TIME).over(time_ordered_window(keys)), BAR_TIME) == 1
    )
    return when(
        is_adjacent,
        log(try_divide(price_col, lag(price_col).over(time_ordered_window(keys)))),
    )


def next_hour_price(keys: Sequence[str]) -> Column:
    """Return the price of the bar exactly one hour later, or null if that bar is missing."""
    is_adjacent = (
        hours_between(BAR_TIME, lead(BAR_TIME).over(time_ordered_window(keys))) == 1
    )
    return when(is_adjacent, lead("price").over(time_ordered_window(keys)))


def forward_fill_hours(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward-fill missing hours between bars; `source_timestamp` identifies the bar each price came from."""
    hours_to_next = coalesce(
        hours_between(BAR_TIME, lead(BAR_TIME).over(time_ordered_window(keys))), lit(1)
    )
    return replicate_rows(
        bars.withColumn("_hours", hours_to_next), "_hours", "_age"
    ).select(
        *keys,
        timestamp_add("HOUR", "_age", BAR_TIME).alias(BAR_TIME),
        "price",
        col(BAR_TIME).alias("source_timestamp"),
        (col("_age") > 0).alias("is_filled"),
    )


def replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` (at least 1) times, numbered from 0 in `index_col`. Chunking bounds array size."""
    last_index = col(count_col) - 1
    chunks = df.withColumn(
        index_col, explode(sequence(lit(0), last_index, lit(SEQUENCE_CHUNK_SIZE)))
    )
    return chunks.withColumn(
        index_col,
        explode(
            sequence(
                index_col, least(col(index_col) + SEQUENCE_CHUNK_SIZE - 1, last_index)
            )
        ),
    )
