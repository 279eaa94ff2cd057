"""Backfill gaps in the raw history from responses that were landed but never loaded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, timestamp_micros, unix_micros, when
from pyspark.sql.types import StructType

from tickloom.functions import payloads
from tickloom.functions.clock import HOUR, floor_hour, micros
from tickloom.market import BITCOIN_FEED, BTC, GOLD, GOLD_FEED
from tickloom.operators.bars import replicate_rows
from tickloom.plans.ingest.decoding import (
    RAW_TABLES,
    get_accepted_rows,
    decode_responses,
)
from tickloom.session import materialize, run_concurrently
from tickloom.sources.files import Folder
from tickloom.sources.tables import scan_table
from tickloom.sources.warehouse import Warehouse

UNFILLED_HOURS_REPORT = "reports/open_hours"
SERIES_HOUR_KEYS = ["series", "missing_hour"]

# Feed -> (tick type, raw series column, raw price column).
_FEEDS = {BITCOIN_FEED: (BTC, "exchange", "usd"), GOLD_FEED: (GOLD, "symbol", "price")}


def backfill_missing_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    responses_dir: str | None = None,
) -> DataFrame:
    """Backfill each missing hour of a series with its earliest valid response, and report unfilled hours.

    An hour is missing if it has no load and falls between the series' first and last loads. Responses are read
    from `responses_dir`, which defaults to `data_dir`. To backfill in place, set `output_dir` to `data_dir`;
    otherwise the history is copied to the output first. Reruns are idempotent: existing rows are never changed,
    and filled hours are no longer missing. Returns each missing hour with the status `filled` or `open`.
    """
    warehouse = Warehouse.at(spark, output_dir)
    responses = scan_table(spark, responses_dir or data_dir, "api_responses")
    tasks = [
        lambda feed=feed: _backfill_feed(warehouse, data_dir, responses, feed)
        for feed in _FEEDS
    ]
    hours = DataFrame.union(*run_concurrently(spark, tasks))
    warehouse.replace(
        UNFILLED_HOURS_REPORT,
        hours.filter("status = 'open'").select("type", *SERIES_HOUR_KEYS),
    )
    return hours


def find_missing_hours(loads: DataFrame) -> DataFrame:
    """Return the clock hours with no rows between the first and last `create_at_bi` of each `series`."""
    hours = loads.filter("series IS NOT NULL").select(
        "series", unix_micros(floor_hour("create_at_bi")).alias("start")
    )
    gap = lead("start").over(Window.partitionBy("series").orderBy("start")) - col(
        "start"
    )
    gaps = (
        hours.distinct()
        .withColumn("missed", (gap / micros(HOUR)).cast("bigint") - 1)
        .filter("missed > 0")
    )
    missing_hour = timestamp_micros(col("start") + (col("number") + 1) * micros(HOUR))
    return replicate_rows(gaps, "missed", "number").select(
        "series", missing_hour.alias("missing_hour")
    )


def _backfill_feed(
    warehouse: Warehouse, data_dir: str, responses: DataFrame, feed: str
) -> DataFrame:
    spark = warehouse.spark
    table_name = RAW_TABLES[feed].removesuffix(".parquet")
    tick_type, series_col, price_col = _FEEDS[feed]
    table = warehouse.append_table(RAW_TABLES[feed])
    if warehouse.root != Folder(spark, data_dir).path:
        table.append(scan_table(spark, data_dir, table_name), "history")
    history = (
        table.read()
        if table.is_loaded()
        else scan_table(spark, warehouse.root, table_name)
    )

    candidates = _decode_feed_rows(responses, feed).filter(col(price_col) >= 0)
    candidates = candidates.withColumns(
        {"series": col(series_col), "missing_hour": floor_hour("create_at_bi")}
    )
    row_number = F.row_number().over(
        Window.partitionBy(SERIES_HOUR_KEYS).orderBy("fetched_at", "response_id")
    )
    earliest = (
        candidates.withColumn("place", row_number)
        .filter("place = 1")
        .drop("place", "fetched_at")
    )
    missing_hours = find_missing_hours(history.withColumn("series", col(series_col)))
    hours = materialize(missing_hours.join(earliest, SERIES_HOUR_KEYS, "left"))

    backfill_number = (
        sum(load_id.startswith("backfill-") for load_id in table.loads()) + 1
    )
    table.append(
        hours.filter("response_id IS NOT NULL").drop(*SERIES_HOUR_KEYS),
        f"backfill-{backfill_number}",
    )
    status = (
        when(col("response_id").isNull(), "open").otherwise("filled").alias("status")
    )
    return hours.select(
        lit(tick_type).alias("type"),
        *SERIES_HOUR_KEYS,
        status,
        "response_id",
        col(price_col).alias("price"),
    )


def _decode_feed_rows(responses: DataFrame, feed: str) -> DataFrame:
    """Return the feed's raw rows with `fetched_at`, skipping gold responses whose symbol is not a JSON string."""
    feed_responses = responses.filter(col("feed") == feed)
    if feed == GOLD_FEED:
        document = payloads.parse_with_sentinel(
            payloads.successful_response_body(), StructType.fromDDL("symbol variant")
        )
        feed_responses = feed_responses.filter(
            payloads.json_type(payloads.extract_valid_object(document)["symbol"])
            == "string"
        )
    return get_accepted_rows(
        decode_responses(feed_responses, [feed]), feed, "fetched_at"
    )
