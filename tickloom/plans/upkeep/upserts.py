"""Incremental upserts from the gold feed into the hourly bar and latest quote tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, coalesce, col, greatest, lit, trunc, when

from tickloom.functions.clock import day_start, instant, local_date, utc_date
from tickloom.operators.bars import BAR_TIME, hourly_max
from tickloom.operators.winners import keep_greatest
from tickloom.plans.quotes import read_symbol_quotes
from tickloom.sources.store import MergeTable
from tickloom.sources.warehouse import Warehouse

DEFAULT_LOAD_START = datetime(2024, 3, 4, 18, tzinfo=UTC)

# `merged_in` is the table version that last changed a bar; `old_price` is its price before that merge.
BAR_SCHEMA = """
    symbol string, rounded_timestamp timestamp_ntz, price double,
    old_price double, action string, merged_in bigint, bar_date date
"""
QUOTE_SCHEMA = "symbol string, quoted_at timestamp, price double, bid double, ask double, create_at_bi timestamp"


def merge_late_quotes_into_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_start: datetime = DEFAULT_LOAD_START,
) -> DataFrame:
    """Merge quotes loaded at or after `load_start` into the bar table and return each bar with its merge action.

    If the table does not exist yet, it is first initialized from the earlier quotes.
    """
    table = bar_table(Warehouse.at(spark, output_dir))
    quotes = read_symbol_quotes(spark, data_dir)
    is_new = col("create_at_bi") >= instant(load_start)
    if table.version() == 0:
        merge_into_bars(table, quotes.filter(~is_new))
    merge_into_bars(table, quotes.filter(is_new))

    is_changed = col("merged_in") == table.version()
    return table.read().select(
        "symbol",
        BAR_TIME,
        "price",
        when(is_changed, col("old_price")).otherwise(col("price")).alias("old_price"),
        when(is_changed, col("action")).otherwise("unchanged").alias("action"),
    )


def merge_into_bars(table: MergeTable, quotes: DataFrame) -> None:
    """Idempotently upsert `quotes` into hourly maximum-price bars, rewriting only the affected date partitions."""
    next_version = table.version() + 1
    incoming_bars = hourly_max(quotes, ["symbol"]).withColumnRenamed("price", "offer")
    affected_dates = table.dates_touched_by(
        quotes.select(local_date("quoted_at").alias("bar_date"))
    )

    is_price_increase = ~greatest("price", "offer").eqNullSafe(col("price"))
    action = when(col("merged_in").isNull(), "inserted").when(
        is_price_increase, "raised"
    )
    merged_bars = (
        table.read(affected_dates)
        .join(incoming_bars, ["symbol", BAR_TIME], "full")
        .withColumns(
            {
                "price": greatest("price", "offer"),
                "old_price": when(action.isNull(), col("old_price")).otherwise(
                    col("price")
                ),
                "action": coalesce(action, "action"),
                "merged_in": when(action.isNull(), col("merged_in")).otherwise(
                    next_version
                ),
                "bar_date": col(BAR_TIME).cast("date"),
            }
        )
    )
    table.commit(merged_bars, f"merge-{next_version}", affected_dates)


def bar_table(warehouse: Warehouse) -> MergeTable:
    """Return the table of hourly bars per gold symbol, partitioned by date."""
    return warehouse.merge_table("symbol_price_hr", BAR_SCHEMA, "bar_date")


def upsert_latest_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each gold symbol's latest quote, one batch per UTC load month, and return the table.

    A month is skipped if it was already merged with the same row count. An interrupted job therefore resumes
    at the first unfinished month, and later runs process only months with new rows.
    """
    table = latest_quote_table(Warehouse.at(spark, output_dir))
    quotes = read_symbol_quotes(spark, data_dir).filter("price >= 0")
    monthly_counts = (
        quotes.groupBy(trunc(utc_date("create_at_bi"), "month")).count().collect()
    )
    for month, row_count in sorted(monthly_counts):
        start = day_start(lit(month), "UTC")
        end = day_start(add_months(lit(month), 1), "UTC")
        batch_df = quotes.filter(
            (col("create_at_bi") >= start) & (col("create_at_bi") < end)
        )
        table.merge(batch_df, f"{month:%Y-%m}-rows-{row_count}", newest_quotes)
    return table.read()


def newest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per symbol. Ties break deterministically, so batching does not affect the result."""
    return keep_greatest(
        quotes, ["symbol"], ["quoted_at", "create_at_bi", "price", "bid", "ask"]
    )


def latest_quote_table(warehouse: Warehouse) -> MergeTable:
    """Return the table holding the latest quote per gold symbol."""
    return warehouse.merge_table("latest_quotes", QUOTE_SCHEMA)
