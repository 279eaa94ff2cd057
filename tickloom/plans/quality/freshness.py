"""Freshness and completeness checks for the raw feeds."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from tickloom.functions.clock import (
    HOUR,
    SECOND,
    epoch_to_instant,
    floor_hour,
    instant,
    micros,
    shift_instant,
)
from tickloom.market import BITCOIN_FEED, DEFAULT_AS_OF, GOLD_FEED, STALE_AFTER
from tickloom.operators.checks import ERROR, PASS, WARN
from tickloom.operators.slices import SLICE, with_slices
from tickloom.operators.stretches import find_long_runs
from tickloom.operators.winners import keep_greatest
from tickloom.plans.quotes import SERIES_KEYS, read_all_ticks, read_symbol_quotes
from tickloom.sources.tables import scan_table
from tickloom.sources.warehouse import Warehouse

FRESHNESS_REPORT = "reports/source_freshness"


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    warn_after: timedelta = STALE_AFTER,
    error_after: timedelta | None = None,
) -> DataFrame:
    """Report the time since each raw table was last loaded. Stale tables do not raise an exception."""
    return report_freshness(
        Warehouse.at(spark, output_dir), data_dir, as_of, warn_after, error_after
    )


def report_freshness(
    warehouse: Warehouse,
    data_dir: str,
    as_of: datetime,
    warn_after: timedelta = STALE_AFTER,
    error_after: timedelta | None = None,
) -> DataFrame:
    """Write and return the freshness report for this run. Only the load-time column is read."""

    def get_latest_load(source: str, table: str) -> DataFrame:
        raw_df = scan_table(warehouse.spark, data_dir, table)
        return raw_df.agg(
            lit(source).alias("source"), F.max("create_at_bi").alias("max_loaded_at")
        )

    latest_loads = get_latest_load(BITCOIN_FEED, "raw_bitcoin").union(
        get_latest_load(GOLD_FEED, "raw_gold")
    )
    age_seconds = (unix_micros(instant(as_of)) - unix_micros("max_loaded_at")) / micros(
        SECOND
    )
    status = freshness_status("max_loaded_at", as_of, warn_after, error_after)
    report = latest_loads.withColumns(
        {"age_seconds": age_seconds, "status": status, "as_of": instant(as_of)}
    )
    return warehouse.replace(FRESHNESS_REPORT, report).drop("as_of")


def freshness_status(
    timestamp_col: str,
    as_of: datetime,
    warn_after: timedelta,
    error_after: timedelta | None = None,
) -> Column:
    """Return `pass`, `warn` or `error` based on the age of `timestamp_col`. Nulls exceed every threshold."""

    def is_older_than(threshold: timedelta) -> Column:
        return col(timestamp_col).isNull() | (
            col(timestamp_col) < shift_instant(instant(as_of), -threshold)
        )

    status = when(is_older_than(warn_after), WARN).otherwise(PASS)
    return (
        status
        if error_after is None
        else when(is_older_than(error_after), ERROR).otherwise(status)
    )


def series_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    warn_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Report load-time and quote-time freshness for each bitcoin exchange and gold symbol."""
    latest_timestamps = (
        read_all_ticks(spark, data_dir)
        .filter("series IS NOT NULL")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("create_at_bi").alias("max_loaded_at"),
            F.max("quoted_at").alias("max_quoted_at"),
        )
    )
    return latest_timestamps.withColumns(
        {
            "load_status": freshness_status("max_loaded_at", as_of, warn_after),
            "quote_status": freshness_status("max_quoted_at", as_of, warn_after),
        }
    )


def frozen_quote_runs(
    spark: SparkSession, data_dir: str, longer_than: timedelta = STALE_AFTER
) -> DataFrame:
    """Find periods when a gold symbol kept loading an identical quote, which load-time checks cannot detect."""
    priced_quotes = read_symbol_quotes(spark, data_dir).filter("price IS NOT NULL")
    loads = (
        with_slices(priced_quotes, ["symbol"], unix_micros("create_at_bi"))
        .groupBy("create_at_bi", "symbol", SLICE)
        .agg(F.max(struct("timestamp", "price")).alias("quote"))
    )
    return find_long_runs(
        loads, ["symbol"], "create_at_bi", "quote", longer_than
    ).select(
        "symbol",
        col("first_at").alias("first_loaded_at"),
        col("last_at").alias("last_loaded_at"),
        col("row_count").alias("load_count"),
        epoch_to_instant("quote.timestamp").alias("quoted_at"),
        "quote.price",
    )


def bar_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly gold bars by the number of hours from window end until their final price arrived.

    `settled_share` is the fraction of bars that would be correct if finalized after that many hours. Use it
    to choose a stream's allowed lateness. Only the first arrival of the final price counts.
    """
    quotes = (
        read_symbol_quotes(spark, data_dir)
        .filter("price IS NOT NULL")
        .withColumn("hour", floor_hour("quoted_at"))
    )
    hours_after_end = floor(
        (unix_micros("create_at_bi") - unix_micros("hour")) / micros(HOUR)
    )
    delays = quotes.select(
        "hour",
        "symbol",
        "price",
        greatest(hours_after_end, lit(0)).alias("hours_waited"),
    )
    final_bars = keep_greatest(
        delays, ["hour", "symbol"], ["price", -col("hours_waited")]
    )
    bar_counts = final_bars.groupBy("hours_waited").agg(count("*").alias("bar_count"))
    # Unpartitioned windows are safe here because the aggregate has only one row per hour of delay.
    cumulative_window = Window.orderBy("hours_waited")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bar_counts.withColumn(
        "settled_share",
        F.sum("bar_count").over(cumulative_window)
        / F.sum("bar_count").over(total_window),
    )


def missing_hour_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges to backfill: hours with no loads between each series' first and last load."""
    ticks = read_all_ticks(spark, data_dir).filter("series IS NOT NULL")
    loaded_hours = ticks.select(
        *SERIES_KEYS, floor_hour("create_at_bi").alias("hour")
    ).distinct()
    previous_hour = lag("hour").over(Window.partitionBy(*SERIES_KEYS).orderBy("hour"))
    gaps = loaded_hours.select(
        *SERIES_KEYS,
        shift_instant(previous_hour, HOUR).alias("first_missing"),
        shift_instant("hour", -HOUR).alias("last_missing")
    )
    gap_hours = (unix_micros("last_missing") - unix_micros("first_missing")) / micros(
        HOUR
    ) + 1
    return gaps.withColumn("missing_hours", gap_hours.cast("bigint")).filter(
        "missing_hours > 0"
    )
