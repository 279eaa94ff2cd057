"""Batch loads of landed responses.

A load writes the raw rows, writes rejected responses with their reason to `quarantine/responses`, and only
then publishes events to `feed_events.parquet`. Rerunning with the same `load_id` is idempotent and completes
any missing writes; without a `load_id` every call is a new load. The output directory can be passed to any
other job as its `data_dir`.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    inline_outer,
    lit,
    trunc,
    when,
    xxhash64,
)

from tickloom.functions.clock import utc_date
from tickloom.functions.labels import snapshot_name
from tickloom.market import BITCOIN_FEED, FX_FEED, GOLD_FEED
from tickloom.operators.winners import keep_greatest
from tickloom.plans.ingest.decoding import (
    FEED_EVENTS_TABLE,
    RAW_TABLES,
    RESPONSE_QUARANTINE,
    get_accepted_rows,
    decode_responses,
    get_rejected_rows,
)
from tickloom.session import cached
from tickloom.sources.store import MergeTable
from tickloom.sources.tables import scan_table
from tickloom.sources.warehouse import Warehouse

SNAPSHOT_STORE = "fx_snapshot_store"
SNAPSHOT_SCHEMA = """
    snapshot_name string, create_at_bi timestamp, response_id bigint, fetched_at timestamp,
    disclaimer string, license string, timestamp bigint, base string,
    rates array<struct<currency: string, rate: double>>, load_month date
"""


def ingest_bitcoin_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append the landed bitcoin responses to the raw table and return the full table."""
    responses = scan_table(spark, data_dir, "api_responses")
    return append_raw(responses, BITCOIN_FEED, Warehouse.at(spark, output_dir), load_id)


def ingest_gold_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append the landed gold responses to the raw table and return the full table."""
    responses = scan_table(spark, data_dir, "api_responses")
    return append_raw(
        responses, GOLD_FEED, Warehouse.at(spark, output_dir), load_id
    ).drop("polled_exchange")


def ingest_fx_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Store the landed FX rates as one snapshot per load second and return one row per stored rate."""
    responses = scan_table(spark, data_dir, "api_responses")
    snapshots = upsert_snapshots(responses, Warehouse.at(spark, output_dir), load_id)
    return snapshots.select(
        "snapshot_name",
        "create_at_bi",
        "response_id",
        "timestamp",
        "base",
        inline_outer("rates"),
    )


def append_raw(
    responses: DataFrame, feed: str, warehouse: Warehouse, load_id: str | None = None
) -> DataFrame:
    """Load the bitcoin or gold responses into their append-only table, creating it if it is missing."""
    raw_table = warehouse.append_table(RAW_TABLES[feed])
    _load_feed(responses, feed, warehouse, load_id, raw_table.append)
    return raw_table.read()


def upsert_snapshots(
    responses: DataFrame, warehouse: Warehouse, load_id: str | None = None
) -> DataFrame:
    """Upsert full FX payloads by snapshot name, keeping the latest response regardless of load order."""
    store = snapshot_store(warehouse)
    keep_latest = partial(
        keep_greatest, keys=["snapshot_name"], ranked_by=["fetched_at", "response_id"]
    )

    def upsert(snapshots: DataFrame, feed_load_id: str) -> None:
        named = snapshots.withColumn("snapshot_name", snapshot_name("create_at_bi"))
        store.merge(
            named.withColumn("load_month", trunc(utc_date("create_at_bi"), "month")),
            feed_load_id,
            keep_latest,
        )

    _load_feed(responses, FX_FEED, warehouse, load_id, upsert)
    return store.read()


def snapshot_store(warehouse: Warehouse) -> MergeTable:
    """Return the snapshot table. Each snapshot is a nested row, not a file, to avoid the small files problem."""
    return warehouse.merge_table(SNAPSHOT_STORE, SNAPSHOT_SCHEMA, "load_month")


def _load_feed(
    responses: DataFrame,
    feed: str,
    warehouse: Warehouse,
    load_id: str | None,
    write_rows: Callable[[DataFrame, str], None],
) -> None:
    feed_load_id = f"{feed}-{load_id or uuid.uuid4().hex}"
    with cached(
        decode_responses(responses.filter(col("feed") == feed), [feed])
    ) as decoded:
        write_rows(get_accepted_rows(decoded, feed), feed_load_id)
        warehouse.append_table(RESPONSE_QUARANTINE).append(
            get_rejected_rows(decoded), feed_load_id
        )
        warehouse.append_table(FEED_EVENTS_TABLE).append(
            _build_feed_events(decoded.filter("reason IS NULL"), feed_load_id),
            feed_load_id,
        )


def _build_feed_events(accepted: DataFrame, feed_load_id: str) -> DataFrame:
    """Build one event per exchange with accepted responses, or one per snapshot name for the FX feed."""
    file_name = when(col("feed") == FX_FEED, snapshot_name("fetched_at")).alias(
        "file_name"
    )
    deliveries = accepted.select("feed", "exchange", file_name).distinct()
    event_id = xxhash64(lit(feed_load_id), "exchange", "file_name").alias("event_id")
    return deliveries.select(
        event_id,
        "feed",
        "exchange",
        current_timestamp().alias("emitted_at"),
        "file_name",
    )
