"""Streaming jobs for gold quotes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tickloom.functions.clock import floor_hour, to_wall_clock
from tickloom.operators.bars import BAR_TIME
from tickloom.plans.quotes import stream_symbol_quotes
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import make_upsert_handler, run_stream

BAR_SCHEMA = "symbol string, rounded_timestamp timestamp_ntz, price double, tick_count bigint, quote_date date"
QUOTE_SCHEMA = "symbol string, timestamp bigint, price double, quote_date date"

# Fallback partition for quotes whose timestamp is too large to convert to a date.
UNKNOWN_DATE = date(1970, 1, 1)


def stream_hourly_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly bars and tick counts for each gold symbol, including arbitrarily late quotes.

    Quotes with an out-of-range `timestamp` are written to `quarantine/live_symbol_bars` instead.
    """
    warehouse = Warehouse.at(spark, output_dir)
    table = warehouse.merge_table("live_symbol_bars", BAR_SCHEMA, "quote_date")
    upsert_bars = make_upsert_handler(table, {"price": F.max, "tick_count": F.sum})

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        invalid_df = batch_df.filter("quoted_at IS NULL").select(
            "symbol", "timestamp", "price", "create_at_bi"
        )
        if not invalid_df.isEmpty():
            quarantined_df = invalid_df.withColumn(
                "reason", lit("timestamp_out_of_range")
            )
            warehouse.append_table("quarantine/live_symbol_bars").append(
                quarantined_df, load_id
            )
        single_tick_bars_df = batch_df.filter("quoted_at IS NOT NULL").select(
            "symbol",
            to_wall_clock(floor_hour("quoted_at")).alias(BAR_TIME),
            "price",
            lit(1).alias("tick_count"),
            "quote_date",
        )
        upsert_bars(single_tick_bars_df, load_id)

    source_df = stream_symbol_quotes(spark, data_dir, files_per_batch)
    quotes_df = source_df.select(
        "symbol", "timestamp", "price", "create_at_bi", "quoted_at", "quote_date"
    )
    run_stream(quotes_df, warehouse, "live_symbol_bars", process_batch, every)
    return table.read().drop("quote_date")


def stream_distinct_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append quotes deduplicated by symbol, timestamp and price, however late a duplicate arrives.

    The output table serves as the deduplication state: each batch is anti-joined against only the date
    partitions it touches.
    """
    warehouse = Warehouse.at(spark, output_dir)
    table = warehouse.merge_table("distinct_quotes", QUOTE_SCHEMA, "quote_date")
    dedup_keys = ["symbol", "timestamp", "price"]

    def append_new_quotes(batch_df: DataFrame, load_id: str) -> None:
        existing_df = table.read(table.dates_touched_by(batch_df))
        table.append(
            batch_df.distinct().join(existing_df, dedup_keys, "left_anti"), load_id
        )

    priced_df = stream_symbol_quotes(spark, data_dir, files_per_batch).filter(
        "price IS NOT NULL"
    )
    quotes_df = priced_df.select(
        *dedup_keys, coalesce("quote_date", lit(UNKNOWN_DATE)).alias("quote_date")
    )
    run_stream(quotes_df, warehouse, "distinct_quotes", append_new_quotes, every)
    return table.read().drop("quote_date")
