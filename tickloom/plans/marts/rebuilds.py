"""Standalone jobs that publish a single staging view or rebuild a single mart."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.market import DEFAULT_AS_OF
from tickloom.operators.bars import order_by_time
from tickloom.plans.marts import models
from tickloom.plans.marts.build import audit_model, raise_on_error
from tickloom.plans.quotes import read_all_ticks, read_btc_ticks, read_gold_ticks
from tickloom.sources.warehouse import Warehouse


def stage_bitcoin_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the bitcoin staging view, with one tick per raw poll in the market time zone."""
    models.materialize_view(models.BTC_TICKS, spark, data_dir)
    return spark.table(models.BTC_TICKS)


def stage_gold_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the gold staging view, with one tick per raw poll in the market time zone."""
    models.materialize_view(models.GOLD_TICKS, spark, data_dir)
    return spark.table(models.GOLD_TICKS)


def btc_and_gold_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the combined bitcoin and gold tick mart, and validate that it contains no other asset type."""
    prices = models.combined_prices(read_all_ticks(spark, data_dir))
    mart_df = Warehouse.at(spark, output_dir).replace_mart(models.ALL_PRICES, prices)
    raise_on_error(audit_model(models.ALL_PRICES, mart_df))
    return mart_df


def btc_price_hr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of hourly maximum bitcoin prices and return it in chronological order."""
    bars = models.asset_bars(read_btc_ticks(spark, data_dir))
    return order_by_time(
        Warehouse.at(spark, output_dir).replace_mart(models.BTC_BARS, bars)
    )


def gold_price_hr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of hourly maximum gold prices per currency and return it in chronological order."""
    bars = models.asset_bars(read_gold_ticks(spark, data_dir))
    return order_by_time(
        Warehouse.at(spark, output_dir).replace_mart(models.GOLD_BARS, bars)
    )


def btc_price_day_and_hr_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the bitcoin card: the current price and its changes since the open and the previous bar."""
    card = models.btc_change_card(
        models.asset_bars(read_btc_ticks(spark, data_dir)), as_of
    )
    return Warehouse.at(spark, output_dir).replace_mart(models.BTC_CARD, card)


def gold_price_day_and_hr_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the gold cards: the current price per currency and its changes since the close and the previous bar."""
    cards = models.gold_change_card(
        models.asset_bars(read_gold_ticks(spark, data_dir)), as_of
    )
    return Warehouse.at(spark, output_dir).replace_mart(models.GOLD_CARDS, cards)
