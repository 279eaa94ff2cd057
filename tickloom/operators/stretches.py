"""Gaps-and-islands operators: find runs of equal values and merge nearby time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, when

from tickloom.functions.clock import floor_instant, shift_instant
from tickloom.operators.slices import SLICE


def assign_run_ids(
    df: DataFrame, continues_run: Column, window: WindowSpec
) -> DataFrame:
    """Add the run ID column `stretch`, which increments at every row where `continues_run` is false or null."""
    start_flags = df.withColumn("stretch", when(continues_run, 0).otherwise(1))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return start_flags.withColumn("stretch", F.sum("stretch").over(running_window))


def find_long_runs(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    value_col: str,
    threshold: timedelta,
) -> DataFrame:
    """Find runs of consecutive rows with the same `value_col` that last longer than `threshold`.

    `df` must have a `slice` column, and `ts_col` must be unique within a key. The result has `first_at`,
    `last_at` and `row_count`. Runs are first detected within slices. Only long runs and those at a slice
    boundary are then merged per key, so that step is bounded by the time range and the number of slices.
    """
    is_long = col("last_at") > shift_instant("first_at", threshold)
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(ts_col)
    with_boundaries = df.withColumns(
        {
            "_opens": lag(ts_col).over(slice_window).isNull(),
            "_closes": lead(ts_col).over(slice_window).isNull(),
        }
    )
    partial_runs = (
        assign_run_ids(
            with_boundaries,
            col(value_col) == lag(value_col).over(slice_window),
            slice_window,
        )
        .groupBy(*keys, SLICE, "stretch", value_col)
        .agg(
            F.min(ts_col).alias("first_at"),
            F.max(ts_col).alias("last_at"),
            count("*").alias("row_count"),
            F.max("_opens").alias("_opens"),
            F.max("_closes").alias("_closes"),
        )
        .filter(col("_opens") | col("_closes") | is_long)
    )
    key_window = Window.partitionBy(*keys).orderBy("first_at")
    continues_run = col("_opens") & (col(value_col) == lag(value_col).over(key_window))
    return (
        assign_run_ids(partial_runs, continues_run, key_window)
        .groupBy(*keys, "stretch", value_col)
        .agg(*_interval_aggs("first_at", "last_at", ["row_count"]))
        .filter(is_long)
        .drop("stretch")
    )


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    count_cols: Sequence[str],
    max_gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart, summing their `count_cols`.

    Intervals that start in the same `max_gap`-wide time bucket always merge, so they are pre-aggregated
    before sorting.
    """
    aggs = _interval_aggs(start_col, end_col, count_cols)
    pre_aggregated = df.groupBy(
        *keys, floor_instant(start_col, max_gap).alias("_period")
    ).agg(*aggs)
    key_window = Window.partitionBy(*keys).orderBy(start_col)
    previous_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = assign_run_ids(
        pre_aggregated,
        col(start_col) <= shift_instant(previous_end, max_gap),
        key_window,
    )
    return with_run_ids.groupBy(*keys, "stretch").agg(*aggs).drop("stretch")


def _interval_aggs(
    start_col: str, end_col: str, count_cols: Sequence[str]
) -> list[Column]:
    return [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(c).alias(c) for c in count_cols),
    ]
