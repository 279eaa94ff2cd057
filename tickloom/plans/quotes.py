"""Shared readers and staging transforms that expose the raw tables as ticks, polls, bars and rates.

The results are intentionally wide: column pruning and predicate pushdown limit each scan to what a job uses.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, unix_micros

from tickloom.functions.clock import (
    epoch_sql,
    epoch_to_instant,
    local_date,
    wall_clock_sql,
)
from tickloom.market import BTC, DOLLAR, GOLD, GOLD_METAL
from tickloom.operators.bars import hourly_max
from tickloom.operators.slices import SLICE, with_slices
from tickloom.sources.tables import scan_table, stream_table

TICK_COLUMNS = ("type", "price", "currency", "unit", "timestamp")
SERIES_KEYS = ("type", "series")
HAS_SYMBOL_AND_TIMESTAMP = "symbol IS NOT NULL AND timestamp IS NOT NULL"

# When a currency has multiple rates, the effective rate is the one that sorts highest by these columns.
RATE_PRECEDENCE = ("published_at", "create_at_bi", "rate")


def _build_tick_exprs(
    asset_type: str, unit: str, price: str, currency: str, series: str, quoted_at: str
) -> list[str]:
    """Build SQL expressions for `TICK_COLUMNS`, followed by the series, quote instant and load time."""
    return [
        f"'{asset_type}' AS type",
        f"{price} AS price",
        f"{currency} AS currency",
        f"'{unit}' AS unit",
        f"{wall_clock_sql(quoted_at)} AS timestamp",
        f"{series} AS series",
        f"{quoted_at} AS quoted_at",
        "create_at_bi",
    ]


TICK_SQL = {
    "raw_bitcoin": _build_tick_exprs(
        BTC, "/1 btc", "usd", f"'{DOLLAR}'", "exchange", "create_at_bi"
    ),
    "raw_gold": _build_tick_exprs(
        GOLD, "/oz", "price", "currency", "symbol", epoch_sql("timestamp")
    ),
}


def stage_btc(raw_bitcoin: DataFrame) -> DataFrame:
    """Convert each bitcoin poll to a tick, using load time as event time and the exchange as `series`."""
    return raw_bitcoin.selectExpr(*TICK_SQL["raw_bitcoin"])


def stage_gold(raw_gold: DataFrame) -> DataFrame:
    """Convert each gold poll to a tick, using the provider timestamp as event time and the symbol as `series`."""
    return raw_gold.selectExpr(*TICK_SQL["raw_gold"])


def union_prices(*tick_dfs: DataFrame) -> DataFrame:
    """Union tick DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tick_dfs)


def read_btc_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all bitcoin polls as ticks."""
    return stage_btc(scan_table(spark, data_dir, "raw_bitcoin"))


def read_gold_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all gold polls as ticks."""
    return stage_gold(scan_table(spark, data_dir, "raw_gold"))


def read_all_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all gold and bitcoin polls as ticks."""
    return union_prices(
        read_gold_ticks(spark, data_dir), read_btc_ticks(spark, data_dir)
    )


def read_series_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read gold and bitcoin ticks with a non-null series and quote time."""
    return read_all_ticks(spark, data_dir).filter(
        "series IS NOT NULL AND quoted_at IS NOT NULL"
    )


def filter_timestamped_gold(raw_gold: DataFrame) -> DataFrame:
    """Keep raw gold rows with a valid quote time and add that time as `quoted_at`.

    Rows with an out-of-range `timestamp` are dropped; `check_gold_payload_consistency` reports them.
    """
    timestamped_df = raw_gold.withColumn("quoted_at", epoch_to_instant("timestamp"))
    return timestamped_df.filter("timestamp IS NOT NULL AND quoted_at IS NOT NULL")


def gold_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw gold rows with a valid quote time, adding `quoted_at`."""
    return filter_timestamped_gold(scan_table(spark, data_dir, "raw_gold"))


def read_symbol_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read gold rows with a non-null symbol and a valid quote time, keeping all columns."""
    return gold_quotes(spark, data_dir).filter("symbol IS NOT NULL")


def stream_symbol_quotes(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream gold rows with a non-null symbol and `timestamp`. `quoted_at` is null for out-of-range timestamps."""
    quotes = stream_table(spark, data_dir, "raw_gold", files_per_batch).filter(
        HAS_SYMBOL_AND_TIMESTAMP
    )
    timestamped_df = quotes.withColumn("quoted_at", epoch_to_instant("timestamp"))
    return timestamped_df.withColumn("quote_date", local_date("quoted_at"))


def read_symbol_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bars per gold symbol. As in the marts, all prices are included, even nulls."""
    return hourly_max(read_symbol_quotes(spark, data_dir), ["symbol"])


def read_priced_symbol_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bars per gold symbol from positive prices only, for ratios and statistics."""
    return hourly_max(
        read_symbol_quotes(spark, data_dir).filter("price > 0"), ["symbol"]
    )


def read_exchange_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `exchange`, `quoted_at` and `price` for bitcoin polls with a non-null exchange and a positive price."""
    polls = scan_table(spark, data_dir, "raw_bitcoin").filter(
        "exchange IS NOT NULL AND usd > 0"
    )
    return polls.selectExpr("exchange", "create_at_bi AS quoted_at", "usd AS price")


def read_exchange_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum positive bitcoin price per exchange and `quoted_at`, with a time slice column."""
    ticks = with_slices(
        read_exchange_ticks(spark, data_dir), ["exchange"], unix_micros("quoted_at")
    )
    return ticks.groupBy("exchange", SLICE, "quoted_at").agg(
        F.max("price").alias("price")
    )


def read_exchange_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bitcoin bars per exchange from positive prices only."""
    return hourly_max(read_exchange_ticks(spark, data_dir), ["exchange"])


def union_usd_prices(raw_bitcoin: DataFrame, raw_gold: DataFrame) -> DataFrame:
    """Union each exchange's positive USD quotes into rows with either a `btc_price` or a `gold_price`.

    Aggregating the result aligns the two assets without a join.
    """
    btc = raw_bitcoin.filter("usd > 0").selectExpr(
        "exchange", "create_at_bi AS quoted_at", "usd AS btc_price"
    )
    is_valid_usd_gold = (
        (col("metal") == GOLD_METAL) & (col("currency") == DOLLAR) & (col("price") > 0)
    )
    gold = (
        filter_timestamped_gold(raw_gold)
        .filter(is_valid_usd_gold)
        .selectExpr("exchange", "quoted_at", "price AS gold_price")
    )
    return btc.unionByName(gold, allowMissingColumns=True).filter(
        "exchange IS NOT NULL"
    )


def extract_published_rates(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots into one row per valid rate: `base`, `currency`, `rate`, `published_at`, `create_at_bi`."""
    rates = snapshots.withColumn("published_at", epoch_to_instant("timestamp")).select(
        "base", inline("rates"), "published_at", "create_at_bi"
    )
    return rates.filter(
        "base IS NOT NULL AND published_at IS NOT NULL AND currency IS NOT NULL AND rate > 0"
    )


def read_usd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read published exchange rates, in units of each currency per USD."""
    return extract_published_rates(
        scan_table(spark, data_dir, "fx_snapshots").filter(col("base") == DOLLAR)
    )
