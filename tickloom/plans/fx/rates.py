"""Change cards and daily cross rates for currency pairs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tickloom.functions.clock import btc_open_anchor, instant, utc_date
from tickloom.market import DEFAULT_AS_OF
from tickloom.operators.bars import hourly_max
from tickloom.operators.cards import build_change_cards, rename_anchor_columns
from tickloom.plans.quotes import (
    RATE_PRECEDENCE,
    read_usd_rates,
    extract_published_rates,
)
from tickloom.sources.tables import scan_table


def fx_change_cards(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build a change card for each currency pair. As with bitcoin, the trading day opens at midnight UTC."""
    keys = ["base", "currency"]
    rates = extract_published_rates(scan_table(spark, data_dir, "fx_snapshots"))
    bars = hourly_max(
        rates.withColumnsRenamed({"rate": "price", "published_at": "quoted_at"}), keys
    )
    cards = rename_anchor_columns(
        build_change_cards(bars, keys, btc_open_anchor(instant(as_of))), "open"
    ).drop("open_time")
    return cards.toDF(*(name.replace("price", "rate") for name in cards.columns))


def fx_daily_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each UTC day's closing cross rates between all currencies from their USD rates.

    Snapshots are first aggregated to one close per currency and day, so the size of the self-join matches
    the result regardless of polling frequency.
    """
    closes = (
        read_usd_rates(spark, data_dir)
        .groupBy(utc_date("published_at").alias("rate_date"), "currency")
        .agg(F.max(struct(*RATE_PRECEDENCE))["rate"])
    )
    from_rates = closes.toDF("rate_date", "from_currency", "from_close")
    to_rates = closes.toDF("rate_date", "to_currency", "to_close")
    return (
        from_rates.join(to_rates, "rate_date")
        .filter("from_currency <> to_currency")
        .selectExpr(
            "rate_date", "from_currency", "to_currency", "to_close / from_close AS rate"
        )
    )
