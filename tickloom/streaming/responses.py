"""Streaming jobs for landed API responses."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_entries, try_element_at

from tickloom.functions.clock import floor_hour, shift_instant, utc_date
from tickloom.functions.payloads import OK, QUOTA, response_outcome
from tickloom.market import (
    BAHT,
    BITCOIN_FEED,
    FEEDS,
    FX_FEED,
    GOLD_FEED,
    LAST_KEY_NUMBER,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.stretches import merge_intervals
from tickloom.plans.ingest.decoding import (
    FEED_EVENTS_TABLE,
    RAW_TABLES,
    RESPONSE_QUARANTINE,
    get_accepted_rows,
    decode_responses,
    get_rejected_rows,
    build_response_events,
)
from tickloom.session import cached, run_concurrently, create_small_dataframe
from tickloom.sources.schemas import TABLES
from tickloom.sources.store import AppendTable
from tickloom.sources.tables import stream_table
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.deliveries import period_table, record_deliveries
from tickloom.streaming.runner import run_stream

ROUTING_SCHEMA = (
    "response_id bigint, destination string, create_at_bi timestamp, price double"
)
INCIDENT_SCHEMA = """
    feed string, exchange string, started_at timestamp, last_failed_at timestamp,
    failure_count bigint, timeout_count bigint, last_failed_on date
"""


def stream_ingest_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route each landed response exactly once to its feed's raw table or to the quarantine table.

    Returns each response's destination, with its stored load time and headline price.
    """
    warehouse = Warehouse.at(spark, output_dir)
    route_responses(warehouse, data_dir, every, files_per_batch)
    price_by_feed = {
        BITCOIN_FEED: col("usd"),
        GOLD_FEED: col("price"),
        FX_FEED: try_element_at(map_from_entries("rates"), lit(BAHT)),
    }
    routed_df = create_small_dataframe(spark, [], ROUTING_SCHEMA)
    for destination, table_name in (
        RAW_TABLES | {"quarantine": RESPONSE_QUARANTINE}
    ).items():
        table = warehouse.append_table(table_name)
        if table.is_loaded():
            feed_columns = (
                ["create_at_bi", price_by_feed[destination].alias("price")]
                if destination in FEEDS
                else []
            )
            df = table.read().select(
                "response_id", lit(destination).alias("destination"), *feed_columns
            )
            routed_df = routed_df.unionByName(df, allowMissingColumns=True)
    return routed_df


def stream_announce_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest responses, publish their feed events, and mark an exchange's hour ready once both feeds deliver.

    Returns every event with the `ready_at` of its exchange and hour, which is null while a feed is missing.
    """
    warehouse = Warehouse.at(spark, output_dir)
    events_table = feed_events_table(warehouse)
    periods = period_table(warehouse)

    def update_readiness(load_id: str) -> None:
        record_deliveries(periods, events_table.read(load_id), f"notices-{load_id}")

    route_responses(
        warehouse, data_dir, every, files_per_batch, on_announced=update_readiness
    )
    events_df = events_table.read().withColumn("period_start", floor_hour("emitted_at"))
    ready_df = (
        periods.read()
        .filter("ready_at IS NOT NULL")
        .select("exchange", "period_start", "ready_at")
    )
    joined_df = lookup_join(
        events_df,
        ready_df,
        ["exchange", "period_start"],
        "left",
        spread_by=["event_id"],
    )
    return joined_df.select(*TABLES["feed_events"].names, "ready_at")


def feed_events_table(warehouse: Warehouse) -> AppendTable:
    """Return the table of delivery events for all loads, which other jobs read as their `feed_events` input."""
    return warehouse.append_table(FEED_EVENTS_TABLE, TABLES["feed_events"].toDDL())


def route_responses(
    warehouse: Warehouse,
    data_dir: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    on_announced: Callable[[str], None] | None = None,
) -> None:
    """Decode the responses that have landed since the last call, and append them to their tables.

    A batch's feed events are published only after its rows are readable. `on_announced` is then called with
    the batch's load ID.
    """

    def route_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(decode_responses(batch_df)) as decoded_df:
            warehouse.append_table(RESPONSE_QUARANTINE).append(
                get_rejected_rows(decoded_df), load_id
            )
            append_tasks = (
                partial(
                    warehouse.append_table(table_name).append,
                    get_accepted_rows(decoded_df, feed),
                    load_id,
                )
                for feed, table_name in RAW_TABLES.items()
            )
            run_concurrently(warehouse.spark, append_tasks)
            feed_events_table(warehouse).append(
                build_response_events(decoded_df), load_id
            )
        if on_announced:
            on_announced(load_id)

    responses_df = stream_table(
        warehouse.spark, data_dir, "api_responses", files_per_batch
    )
    run_stream(responses_df, warehouse, "responses", route_batch, every)


def stream_failure_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    max_gap: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Group failed API calls into incidents per feed and exchange, so that an outage produces a single alert.

    Quota errors are ignored while another API key remains to be tried. A late failure may merge two incidents,
    so each batch recomputes the date partitions from `max_gap` before its earliest failure onward.
    """
    warehouse = Warehouse.at(spark, output_dir)
    table = warehouse.merge_table(
        "failure_incidents", INCIDENT_SCHEMA, "last_failed_on"
    )

    def merge_incidents(batch_df: DataFrame, load_id: str) -> None:
        (start_date,) = batch_df.agg(
            utc_date(shift_instant(F.min("started_at"), -max_gap)).cast("string")
        ).first()
        if start_date is None:
            return
        affected_dates = table.dates(since=start_date)
        spans_df = (
            table.read(affected_dates).drop("last_failed_on").unionByName(batch_df)
        )
        incidents_df = merge_intervals(
            spans_df,
            ["feed", "exchange"],
            "started_at",
            "last_failed_at",
            ["failure_count", "timeout_count"],
            max_gap,
        )
        table.commit(
            incidents_df.withColumn("last_failed_on", utc_date("last_failed_at")),
            load_id,
            affected_dates,
        )

    responses_df = stream_table(spark, data_dir, "api_responses", files_per_batch)
    run_stream(
        _failures_to_incidents(responses_df),
        warehouse,
        "failure_incidents",
        merge_incidents,
        every,
    )
    return table.read().drop("last_failed_on")


def _failures_to_incidents(responses_df: DataFrame) -> DataFrame:
    """Return one incident per failed call, excluding quota errors that can be retried with another API key."""
    outcome = response_outcome()
    is_retryable_quota_error = (outcome == QUOTA) & (
        col("key_number") < LAST_KEY_NUMBER
    ).eqNullSafe(True)
    return responses_df.filter((outcome != OK) & ~is_retryable_quota_error).select(
        "feed",
        "exchange",
        col("fetched_at").alias("started_at"),
        col("fetched_at").alias("last_failed_at"),
        lit(1).alias("failure_count"),
        col("status").isNull().cast("int").alias("timeout_count"),
    )
