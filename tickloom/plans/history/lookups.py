"""Point-in-time gold price lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from tickloom.functions.clock import floor_hour, from_wall_clock
from tickloom.operators.asof import ASOF_TIME, asof_join
from tickloom.operators.bars import BAR_TIME
from tickloom.plans.quotes import read_symbol_bars, read_symbol_quotes
from tickloom.sources.tables import scan_table


def asof_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol's latest hourly bar starting at or before each anchor time, with no lookback limit."""
    anchors = scan_table(spark, data_dir, "price_anchors").withColumn(
        ASOF_TIME, floor_hour("anchor_at")
    )
    bars = read_symbol_bars(spark, data_dir).withColumn(
        ASOF_TIME, from_wall_clock(BAR_TIME)
    )
    matched = asof_join(anchors, bars, ["symbol"], [BAR_TIME, "price"], hourly=True)
    return matched.select(
        "anchor_id",
        "symbol",
        "anchor_at",
        "price",
        col(BAR_TIME).alias("price_timestamp"),
    )


def price_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote that was both quoted and loaded by each anchor time.

    Later loads and corrections never change a result, so audits and backtests are free of look-ahead bias.
    """
    precedence = ["quoted_at", "create_at_bi", "price"]
    anchors = scan_table(spark, data_dir, "price_anchors").withColumnRenamed(
        "anchor_at", ASOF_TIME
    )
    available_at = greatest("quoted_at", "create_at_bi").alias(ASOF_TIME)
    quotes = (
        read_symbol_quotes(spark, data_dir)
        .filter("price > 0")
        .select("symbol", available_at, *precedence)
    )
    matched = asof_join(anchors, quotes, ["symbol"], precedence)
    return matched.select("anchor_id", "price", "quoted_at", "create_at_bi")
