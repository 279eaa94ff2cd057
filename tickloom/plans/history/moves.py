"""Bitcoin price movement per exchange: trend streaks, maximum drawdown and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.changes import trend_direction
from tickloom.operators.bars import BAR_TIME, time_ordered_window, with_previous_price
from tickloom.operators.deadband import Deadband, apply_deadband_filter
from tickloom.operators.slices import with_running_aggregate
from tickloom.operators.stretches import assign_run_ids
from tickloom.operators.winners import keep_greatest
from tickloom.plans.quotes import read_exchange_bars, read_exchange_polls


def trend_streaks(spark: SparkSession, data_dir: str, min_bars: int = 3) -> DataFrame:
    """Return each exchange's runs of at least `min_bars` hourly bars with the same trend direction."""
    window = time_ordered_window(["exchange"])
    price_changes = (
        with_previous_price(read_exchange_bars(spark, data_dir), ["exchange"])
        .filter("prev_hr_price IS NOT NULL")
        .withColumn("direction", trend_direction("price", "prev_hr_price"))
    )
    return (
        assign_run_ids(
            price_changes, col("direction") == lag("direction").over(window), window
        )
        .groupBy("exchange", "stretch", "direction")
        .agg(
            F.min(BAR_TIME).alias("first_hour"),
            F.max(BAR_TIME).alias("last_hour"),
            count("*").alias("bar_count"),
            min_by("prev_hr_price", BAR_TIME).alias("from_price"),
            max_by("price", BAR_TIME).alias("to_price"),
        )
        .filter(col("bar_count") >= min_bars)
        .select(
            "exchange",
            "first_hour",
            "last_hour",
            "direction",
            "bar_count",
            "from_price",
            "to_price",
        )
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange's largest peak-to-trough decline over all its polls; ties go to the earliest."""
    tiebreaker = (-unix_micros("quoted_at")).alias("earliness")
    polls = read_exchange_polls(spark, data_dir)
    with_peak = with_running_aggregate(
        polls, ["exchange"], "quoted_at", F.max, struct("price", tiebreaker), "peak"
    )
    peak_price = col("peak.price")
    return keep_greatest(
        with_peak, ["exchange"], [-(col("price") / peak_price), tiebreaker]
    ).select(
        "exchange",
        timestamp_micros(-col("peak.earliness")).alias("peak_at"),
        peak_price.alias("peak_price"),
        col("quoted_at").alias("trough_at"),
        col("price").alias("trough_price"),
        ((peak_price - col("price")) / peak_price).alias("drawdown"),
    )


def price_move_alerts(
    spark: SparkSession,
    data_dir: str,
    fall_ratio: float = 0.98,
    rise_ratio: float = 1.02,
) -> DataFrame:
    """Emit an alert whenever an exchange's price moves by the threshold (default 2%) from its last alerted price."""
    moves = apply_deadband_filter(
        read_exchange_polls(spark, data_dir),
        "exchange",
        "quoted_at",
        Deadband(fall_ratio, rise_ratio),
    )
    return moves.select(
        "exchange",
        col("move_number").alias("alert_number"),
        col("quoted_at").alias("alerted_at"),
        "price",
        col("moved_from").alias("reference_price"),
        when(col("price") > col("moved_from"), "up")
        .otherwise("down")
        .alias("direction"),
    )
