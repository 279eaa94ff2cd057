"""Hourly consensus prices across exchanges and outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.clock import floor_hour, to_wall_clock
from tickloom.operators.bars import BAR_TIME
from tickloom.operators.clipping import sigma_clipped_mean
from tickloom.operators.joins import lookup_join
from tickloom.operators.median import median_from_value_counts
from tickloom.plans.quotes import read_btc_ticks, gold_quotes
from tickloom.session import materialize


def consensus_outliers(
    spark: SparkSession,
    data_dir: str,
    low_ratio: float = 0.9,
    high_ratio: float = 1.1,
    min_peers: int = 3,
) -> DataFrame:
    """Return metal quotes that are outliers relative to the median price for their metal, currency and hour.

    Bars use the maximum price, so a single undetected decimal-point error could set a bar's price.
    """
    group_keys = ["metal", "currency", "hour"]
    quotes = (
        gold_quotes(spark, data_dir)
        .filter("metal IS NOT NULL AND currency IS NOT NULL AND price > 0")
        .select(
            "symbol",
            "metal",
            "currency",
            "quoted_at",
            "price",
            floor_hour("quoted_at").alias("hour"),
        )
    )
    price_counts = materialize(quotes.groupBy(*group_keys, "price").count())
    medians = median_from_value_counts(price_counts, group_keys, "price").toDF(
        *group_keys, "median_price", "peer_count"
    )
    outlier_prices = (
        lookup_join(
            price_counts.drop("count"),
            medians.filter(col("peer_count") >= min_peers),
            group_keys,
            spread_by=["price"],
        )
        .withColumn("price_ratio", col("price") / col("median_price"))
        .filter(~col("price_ratio").between(low_ratio, high_ratio))
    )
    outlier_quotes = lookup_join(
        quotes, outlier_prices, [*group_keys, "price"], tallies=price_counts
    )
    return outlier_quotes.select(
        *quotes.drop("hour").columns, "median_price", "peer_count", "price_ratio"
    )


def clipped_consensus_price(
    spark: SparkSession, data_dir: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Return the hourly mean bitcoin price across all exchanges, sigma-clipped until no outliers remain."""
    ticks = (
        read_btc_ticks(spark, data_dir)
        .filter("price > 0")
        .withColumn("hour", floor_hour("quoted_at"))
    )
    return sigma_clipped_mean(ticks, "hour", "price", num_stddevs).select(
        to_wall_clock("hour").alias(BAR_TIME),
        col("value_count").alias("poll_count"),
        "kept_count",
        col("mean").alias("consensus_price"),
        col("clip_count").alias("round_count"),
    )
