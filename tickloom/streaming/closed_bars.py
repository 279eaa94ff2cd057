"""Finalized hourly bars for consumers that cannot handle updates."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window, zeroifnull

from tickloom.functions.clock import DAY, HOUR, floor_hour, shift_instant, to_wall_clock
from tickloom.operators.bars import BAR_TIME, filter_by_cutoff
from tickloom.plans.quotes import stream_symbol_quotes
from tickloom.session import cached, run_concurrently
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import make_upsert_handler, run_stream

# The load timestamp is one polling period before the API call, so a valid quote can be this far ahead of it.
DEFAULT_MAX_LEAD = timedelta(hours=3, minutes=30)

BAR_SCHEMA = "symbol string, hour timestamp, price double, tick_count bigint"
ARRIVAL_SCHEMA = "symbol string, hour timestamp, arrivals bigint"
FUTURE_QUOTE_SCHEMA = "symbol string, hour timestamp, timestamp bigint, ahead_price double, ahead_count bigint"


def stream_closed_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    lateness: timedelta = timedelta(hours=2),
    max_lead: timedelta = DAY,
) -> DataFrame:
    """Emit each hourly gold bar once, `lateness` after its window ends, and count the excluded quotes.

    Only open windows are kept in state. A quote dated more than `max_lead` after its load time would keep one
    open indefinitely, so it is written to `quarantine/closed_bars` under its load hour.

    Returns one row per symbol and closed hour with the final `price`, `tick_count` (quotes in the bar),
    `late_count` (quotes dropped as late) and `ahead_count` (quarantined future-dated quotes). The price is null
    for an hour without ticks. Every quote of a closed hour is included in one of the three counts.
    """
    warehouse = Warehouse.at(spark, output_dir)
    bars_table = warehouse.append_table("closed_bars", BAR_SCHEMA)
    arrivals_table = warehouse.append_table("closed_bar_arrivals", ARRIVAL_SCHEMA)
    quarantine_table = warehouse.append_table(
        "quarantine/closed_bars", FUTURE_QUOTE_SCHEMA
    )
    event_time_table = warehouse.merge_table("closed_bar_clock", "clock timestamp")

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        aggs = [F.max(name).alias(name) for name in ("price", "tick_count", "clock")]
        arrivals = count_if(col("tick_count").isNull()).alias("arrivals")
        with cached(
            batch_df.groupBy("symbol", "hour", "timestamp", "ahead_price").agg(
                arrivals, *aggs
            )
        ) as hourly_df:
            # Force evaluation even if a replay has nothing to append, or Spark will not commit the window state.
            hourly_df.count()
            quarantined_df = hourly_df.filter(
                "timestamp IS NOT NULL"
            ).withColumnRenamed("arrivals", "ahead_count")
            accepted_df = hourly_df.filter("timestamp IS NULL AND arrivals > 0")
            writes = [
                (
                    arrivals_table.append,
                    accepted_df.select("symbol", "hour", "arrivals"),
                ),
                (
                    quarantine_table.append,
                    quarantined_df.drop("price", "tick_count", "clock"),
                ),
                (
                    bars_table.append,
                    hourly_df.filter("tick_count > 0").select(
                        "symbol", "hour", "price", "tick_count"
                    ),
                ),
                (
                    make_upsert_handler(event_time_table, {"clock": F.max}),
                    hourly_df.select("clock"),
                ),
            ]
            run_concurrently(
                spark, [partial(write, df, load_id) for write, df in writes]
            )

    quotes_df = stream_symbol_quotes(spark, data_dir, files_per_batch)
    run_stream(
        _union_bars_and_arrivals(quotes_df, lateness, max_lead),
        warehouse,
        "closed_bars",
        write_batch,
        every,
    )
    received_df = arrivals_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    last_closed_hour_df = event_time_table.read().select(
        shift_instant("clock", -lateness - HOUR)
    )
    return _with_counts(
        bars_table.read(), filter_by_cutoff(received_df, "hour", last_closed_hour_df)
    )


def _union_bars_and_arrivals(
    df: DataFrame, lateness: timedelta, max_lead: timedelta
) -> DataFrame:
    """Union closed bars with one row per incoming quote, because Spark does not report which rows it drops.

    A quote is late if the watermark has passed its window, or if it was loaded at least `lateness` after the
    window ended. The second rule keeps backlog processing consistent with a live run. A quote dated implausibly
    far in the future, but within `max_lead`, is included in its bar without advancing the watermark, which
    would otherwise close every other symbol's open windows.
    """
    within_lead = (
        col("quoted_at") <= shift_instant("create_at_bi", max_lead)
    ).eqNullSafe(True)
    is_on_time = within_lead & (
        shift_instant("create_at_bi", -HOUR - lateness) < col("hour")
    )
    is_plausible = col("quoted_at") <= shift_instant("create_at_bi", DEFAULT_MAX_LEAD)
    df = df.withColumn(
        "hour",
        floor_hour(when(within_lead, col("quoted_at")).otherwise(col("create_at_bi"))),
    )
    on_time_df = df.filter(is_on_time).select(
        "symbol", "quoted_at", "price", is_plausible.alias("is_plausible")
    )
    closed_bars_df = (
        on_time_df.filter("is_plausible")
        .withWatermark("quoted_at", f"{lateness.total_seconds():.0f} seconds")
        .union(on_time_df.filter("NOT is_plausible"))
        .groupBy("symbol", window("quoted_at", "1 hour"))
        .agg(F.max("price").alias("price"), count("*").alias("tick_count"))
        .select("symbol", col("window.start").alias("hour"), "price", "tick_count")
    )
    arrivals_df = df.select(
        "symbol",
        "hour",
        when(is_on_time & is_plausible, col("quoted_at")).alias("clock"),
        when(~within_lead, col("timestamp")).alias("timestamp"),
        when(~within_lead, col("price")).alias("ahead_price"),
    )
    return closed_bars_df.unionByName(arrivals_df, allowMissingColumns=True)


def _with_counts(bars_df: DataFrame, received_df: DataFrame) -> DataFrame:
    def sum_or_zero(name: str) -> Column:
        return zeroifnull(F.sum(name))

    return (
        received_df.unionByName(bars_df, allowMissingColumns=True)
        .groupBy("symbol", to_wall_clock("hour").alias(BAR_TIME))
        .agg(
            F.max("price").alias("price"),
            sum_or_zero("tick_count").alias("tick_count"),
            (sum_or_zero("arrivals") - sum_or_zero("tick_count")).alias("late_count"),
            sum_or_zero("ahead_count").alias("ahead_count"),
        )
    )
