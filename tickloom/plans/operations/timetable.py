"""Reports over the timetable's two daily intervals of unequal length."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
    zeroifnull,
)

from tickloom.functions.clock import instant
from tickloom.functions.dayparts import (
    day_part_bounds,
    day_part_index,
    day_part_range,
    last_boundary_index,
)
from tickloom.market import DEFAULT_AS_OF
from tickloom.operators.joins import lookup_join
from tickloom.plans.quotes import SERIES_KEYS, read_series_ticks
from tickloom.session import materialize
from tickloom.sources.store import AppendTable, MergeTable
from tickloom.sources.tables import scan_table
from tickloom.sources.warehouse import Warehouse

SUMMARIES = "day_parts/summaries"
PROGRESS = "day_parts/progress"


def day_part_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick count and price range per series for each interval in which it has ticks."""
    summary = (
        read_series_ticks(spark, data_dir)
        .groupBy(*SERIES_KEYS, day_part_index("quoted_at").alias("part"))
        .agg(
            count("*").alias("tick_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    return summary.select(
        *SERIES_KEYS, *day_part_bounds("part"), "tick_count", "min_price", "max_price"
    )


def day_part_calendar(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Generate each schedule's contiguous intervals; an open-ended schedule runs up to `as_of`."""
    interval_indices = day_part_range(
        day_part_index("earliest"),
        last_boundary_index(coalesce("latest", instant(as_of))),
    )
    return (
        scan_table(spark, data_dir, "report_schedules")
        .select("schedule_id", posexplode(interval_indices).alias("place", "part"))
        .select(
            "schedule_id",
            (col("place") + 1).alias("interval_number"),
            *day_part_bounds("part"),
        )
    )


def day_part_catchup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Summarize bitcoin polls for each schedule's pending intervals and return the summaries.

    Ended intervals are written and advance the schedule's progress; the in-progress interval is only returned.
    """
    warehouse = Warehouse.at(spark, output_dir)
    summaries = warehouse.append_table(SUMMARIES)
    progress = progress_table(warehouse)
    if summaries.has_load(_next_run_id(progress)):
        _update_progress(progress, summaries)

    saved_progress = progress.read().withColumnRenamed("last_end", "recorded_end")
    schedules = (
        scan_table(spark, data_dir, "report_schedules")
        .join(saved_progress, "schedule_id", "left")
        .withColumn("last_end", greatest("last_end", "recorded_end"))
    )
    pending_summaries = materialize(
        summarize_pending_intervals(
            schedules, scan_table(spark, data_dir, "raw_bitcoin"), as_of
        )
    )
    summaries.append(
        pending_summaries.filter("is_due").drop("is_due"), _next_run_id(progress)
    )
    _update_progress(progress, summaries)
    return pending_summaries


def summarize_pending_intervals(
    schedules: DataFrame, raw_bitcoin: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per schedule and unprocessed interval that has started by `as_of`.

    Only polls since the start of the earliest pending interval are read. They are pre-aggregated by exchange
    and interval, so all schedules for an exchange share the same aggregation.
    """
    as_of_ts = instant(as_of)
    first_run = when(
        col("catchup") | (col("earliest") > as_of_ts), col("earliest")
    ).when(col("earliest").isNotNull(), as_of_ts)
    first_index = coalesce(last_boundary_index("last_end"), day_part_index(first_run))
    last_index = least(day_part_index(as_of_ts), last_boundary_index("latest"))
    intervals = schedules.select(
        "schedule_id",
        "exchange",
        explode(day_part_range(first_index, last_index)).alias("part"),
    )
    start, end = day_part_bounds("part")
    earliest_start = intervals.agg(F.min("part").alias("part")).select(start)
    poll_stats = (
        raw_bitcoin.filter(col("create_at_bi") > earliest_start.scalar())
        .groupBy("exchange", day_part_index("create_at_bi").alias("part"))
        .agg(count("*").alias("poll_count"), F.max("usd").alias("max_usd"))
    )
    return lookup_join(intervals, poll_stats, ["exchange", "part"], "left").select(
        "schedule_id",
        start,
        end,
        (col("part") < last_boundary_index(as_of_ts)).alias("is_due"),
        zeroifnull("poll_count").alias("poll_count"),
        "max_usd",
    )


def progress_table(warehouse: Warehouse) -> MergeTable:
    """Return the high-water mark table: the end of each schedule's last written interval, if any."""
    return warehouse.merge_table(PROGRESS, "schedule_id bigint, last_end timestamp")


def _next_run_id(progress: MergeTable) -> str:
    """Derive the next run ID from the progress table version; summaries with that ID indicate an interrupted run."""
    return f"run-{progress.version() + 1}"


def _update_progress(progress: MergeTable, summaries: AppendTable) -> None:
    run_id = _next_run_id(progress)
    interval_ends = summaries.read(run_id).select(
        "schedule_id", col("interval_end").alias("last_end")
    )
    progress.merge(
        interval_ends,
        run_id,
        lambda df: df.groupBy("schedule_id").agg(F.max("last_end").alias("last_end")),
    )
