"""Decode landed responses into raw rows, or into rejected rows with a reason."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from tickloom.functions import payloads
from tickloom.functions.clock import floor_second
from tickloom.functions.labels import snapshot_name
from tickloom.market import BITCOIN_FEED, FEEDS, FX_FEED, GOLD_FEED
from tickloom.sources.schemas import PAYLOADS, TABLES

RAW_TABLES = {
    BITCOIN_FEED: "raw_bitcoin.parquet",
    GOLD_FEED: "raw_gold.parquet",
    FX_FEED: "fx_snapshots.parquet",
}
FEED_EVENTS_TABLE = "feed_events.parquet"
RESPONSE_QUARANTINE = "quarantine/responses"


def decode_responses(responses: DataFrame, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Parse each body once against its feed's payload schema, without a shuffle.

    Each response gets either a typed payload, in the column named after its feed, or a rejection `reason`.
    Only rejected responses keep their body, so the result is cheap to cache for multiple writes.
    """
    payloads.allow_duplicate_json_keys(responses.sparkSession)

    def parse_body(feed: str) -> Column:
        body = when(col("feed") == feed, payloads.successful_response_body())
        return payloads.parse_with_sentinel(
            body, payloads.to_variant_schema(PAYLOADS[feed])
        )

    def build_payload(feed: str) -> Column:
        return when(
            col(feed).isNotNull(),
            struct(*payloads.json_fields(col(feed), PAYLOADS[feed])),
        )

    is_rejected = expr(" AND ".join(f"{feed} IS NULL" for feed in feeds))
    return (
        responses.withColumns({feed: parse_body(feed) for feed in feeds})
        .withColumns({feed: payloads.extract_valid_object(col(feed)) for feed in feeds})
        .withColumns(
            {feed: build_payload(feed) for feed in feeds}
            | {"reason": when(is_rejected, _rejection_reason(feeds))}
        )
        .withColumn("body", when(col("reason").isNotNull(), col("body")))
    )


def get_accepted_rows(decoded: DataFrame, feed: str, *extra_columns: str) -> DataFrame:
    """Return one feed's raw rows: the payload fields plus lineage columns that identify the API call."""
    lineage_columns = {
        BITCOIN_FEED: col("exchange"),
        GOLD_FEED: col("exchange").alias("polled_exchange"),
        FX_FEED: col("fetched_at"),
    }
    accepted = decoded.filter(col("reason").isNull() & (col("feed") == feed))
    df = accepted.select(
        "response_id",
        f"{feed}.*",
        get_load_time(feed),
        lineage_columns[feed],
        *extra_columns,
    )
    return df.toDF(*map(str.lower, df.columns))


def get_rejected_rows(decoded: DataFrame) -> DataFrame:
    """Return the rejected responses with all their original columns and the rejection reason."""
    return decoded.filter("reason IS NOT NULL").select(
        *TABLES["api_responses"].names, "reason"
    )


def build_response_events(decoded: DataFrame) -> DataFrame:
    """Build one feed event per accepted response, using the response's ID and fetch time."""
    return decoded.filter("reason IS NULL").select(
        col("response_id").alias("event_id"),
        "feed",
        "exchange",
        col("fetched_at").alias("emitted_at"),
        when(col("feed") == FX_FEED, snapshot_name("fetched_at")).alias("file_name"),
    )


def get_load_time(feed: str) -> Column:
    """Return `create_at_bi`: the scheduled run time for gold, otherwise the fetch time truncated to the second."""
    return (
        col("logical_time") if feed == GOLD_FEED else floor_second("fetched_at")
    ).alias("create_at_bi")


def _rejection_reason(feeds: Sequence[str]) -> Column:
    outcome = payloads.response_outcome()
    return (
        when(~col("feed").isin(*feeds), "unknown_feed")
        .when(col("status").isNull(), "timed_out")
        .when(outcome == payloads.QUOTA, "quota_refused")
        .when(outcome == payloads.ERROR, "failed_call")
        .when(col("body").isNull(), "no_body")
        .otherwise("not_one_json_object")
    )
