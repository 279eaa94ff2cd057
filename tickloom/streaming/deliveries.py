"""Streaming jobs that use feed delivery events to determine when to rebuild an exchange's marts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, unix_date, unix_micros, when

from tickloom.functions.clock import floor_hour, utc_date
from tickloom.market import BITCOIN_FEED, GOLD_FEED
from tickloom.operators.joins import prepare_lookup_table
from tickloom.operators.rendezvous import (
    SUMMARY_COLUMNS,
    find_triggered_runs,
    compute_slice_initial_states,
    summarise_slices,
)
from tickloom.operators.slices import SLICE, with_slices
from tickloom.sources.store import MergeTable
from tickloom.sources.tables import stream_table
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import make_upsert_handler, run_stream

PERIOD_SCHEMA = """
    exchange string, period_start timestamp, bitcoin_at timestamp, gold_at timestamp, ready_at timestamp, day date
"""
EVENT_SCHEMA = (
    "exchange string, event_id bigint, feed string, emitted_at timestamp, day date"
)
LOG_SCHEMA = """
    exchange string, run_number bigint, event_id bigint, triggered_at timestamp,
    waiting_since timestamp, event_count bigint, day date
"""


def stream_feeds_ready(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the time by which both the bitcoin and gold feeds had delivered, per exchange and hour.

    An hour with only one feed stays pending in the table until the other feed's event arrives, however late.
    """
    warehouse = Warehouse.at(spark, output_dir)
    table = period_table(warehouse)
    events_df = stream_table(spark, data_dir, "feed_events", files_per_batch).drop(
        "file_name"
    )
    run_stream(
        events_df, warehouse, "feed_periods", partial(record_deliveries, table), every
    )
    return table.read().filter("ready_at IS NOT NULL").drop("day")


def period_table(warehouse: Warehouse) -> MergeTable:
    """Return the table of each feed's first delivery time and when both were ready, per exchange and hour."""
    return warehouse.merge_table("feed_periods", PERIOD_SCHEMA, "day")


def record_deliveries(periods: MergeTable, notices: DataFrame, load_id: str) -> None:
    """Upsert the delivery events in `notices` into their hourly periods. Reprocessing an event is idempotent."""
    deliveries_df = _select_delivery_events(notices).select(
        "exchange",
        floor_hour("emitted_at").alias("period_start"),
        *(
            when(col("feed") == feed, col("emitted_at")).alias(f"{feed}_at")
            for feed in (BITCOIN_FEED, GOLD_FEED)
        ),
        "day",
    )
    has_both_feeds = col("bitcoin_at").isNotNull() & col("gold_at").isNotNull()
    ready_at = when(has_both_feeds, greatest("bitcoin_at", "gold_at"))
    make_upsert_handler(
        periods, {"bitcoin_at": F.min, "gold_at": F.min}, {"ready_at": ready_at}
    )(deliveries_df, load_id)


def stream_refresh_triggers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Log a rebuild trigger for an exchange whenever both feeds have delivered since its previous trigger.

    A late event can shift every subsequent trigger for its exchange, so each batch recomputes the log of every
    affected exchange from the date of its earliest event in the batch. Earlier dates contribute only their
    one-row summaries, and other exchanges' rows are carried over unchanged.
    """
    warehouse = Warehouse.at(spark, output_dir)
    events_table = warehouse.merge_table("refresh_events", EVENT_SCHEMA, "day")
    summaries = warehouse.merge_table(
        "refresh_summaries", f"exchange string, {SUMMARY_COLUMNS}, day date", "day"
    )
    trigger_log = warehouse.merge_table("refresh_triggers", LOG_SCHEMA, "day")

    def recompute_triggers(batch_df: DataFrame, load_id: str) -> None:
        cutoffs_df = prepare_lookup_table(
            batch_df.groupBy("exchange").agg(F.min("day").alias("redo_from"))
        )
        (start_date,) = cutoffs_df.agg(F.min("redo_from").cast("string")).first()
        if start_date is None:
            return

        def read_recent(table: MergeTable, affected: bool) -> DataFrame:
            df = table.read(table.dates(since=start_date)).join(
                cutoffs_df, "exchange", "left"
            )
            return df.filter(
                expr("coalesce(day >= redo_from, false)") == affected
            ).drop("redo_from")

        def replace_affected(
            table: MergeTable, df: DataFrame, timestamp_column: str
        ) -> None:
            merged_df = read_recent(table, affected=False).unionByName(
                df.withColumn("day", utc_date(timestamp_column))
            )
            table.commit(merged_df, load_id, table.dates(since=start_date))

        events_table.merge(batch_df, load_id, DataFrame.distinct)
        affected_df = _with_daily_slices(read_recent(events_table, affected=True))
        replace_affected(
            summaries, summarise_slices(affected_df, "exchange"), "first_at"
        )
        states_df = compute_slice_initial_states(
            summaries.read().join(cutoffs_df, "exchange", "left_semi"), "exchange"
        )
        replace_affected(
            trigger_log,
            find_triggered_runs(affected_df, states_df, "exchange"),
            "triggered_at",
        )

    events_df = _select_delivery_events(
        stream_table(spark, data_dir, "feed_events", files_per_batch)
    )
    run_stream(events_df, warehouse, "refresh_triggers", recompute_triggers, every)
    return trigger_log.read().drop("day")


def _with_daily_slices(events_df: DataFrame) -> DataFrame:
    """Assign slices that end at midnight, with IDs ordered by date first so they are comparable across batches."""
    sliced_df = with_slices(events_df, ["exchange"], unix_micros("emitted_at"))
    return sliced_df.withColumn(SLICE, unix_date("day") * 2**32 + col(SLICE))


def _select_delivery_events(notices: DataFrame) -> DataFrame:
    deliveries_df = notices.filter(
        col("exchange").isNotNull() & col("feed").isin(BITCOIN_FEED, GOLD_FEED)
    )
    return deliveries_df.select(
        "exchange",
        "event_id",
        "feed",
        "emitted_at",
        utc_date("emitted_at").alias("day"),
    )
