"""Best bid and ask prices and bid-ask spread statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, struct

from tickloom.functions.clock import floor_hour, local_date, to_wall_clock
from tickloom.operators.bars import BAR_TIME
from tickloom.operators.winners import keep_greatest
from tickloom.plans.quotes import gold_quotes

IS_TWO_SIDED = "bid > 0 AND ask >= bid"
RELATIVE_SPREAD_SQL = "(ask - bid) / bid"

SPREAD_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def best_bid_and_ask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest bid and lowest ask among the exchanges' latest quotes per metal, currency and hour."""
    group_keys = ["metal", "currency", "hour"]
    quotes = (
        gold_quotes(spark, data_dir)
        .filter(
            f"metal IS NOT NULL AND currency IS NOT NULL AND exchange IS NOT NULL AND {IS_TWO_SIDED}"
        )
        .withColumn("hour", floor_hour("quoted_at"))
        .select(*group_keys, "exchange", "timestamp", "create_at_bi", "bid", "ask")
    )
    latest_quotes = keep_greatest(
        quotes,
        [*group_keys, "exchange"],
        ["timestamp", "create_at_bi", "bid", -col("ask")],
    )
    best_prices = latest_quotes.groupBy(*group_keys).agg(
        count("*").alias("exchange_count"),
        F.max("bid").alias("best_bid"),
        F.min(struct(-col("bid"), "exchange"))["exchange"].alias("bid_exchange"),
        F.min("ask").alias("best_ask"),
        F.min(struct("ask", "exchange"))["exchange"].alias("ask_exchange"),
    )
    return best_prices.withColumn("hour", to_wall_clock("hour")).withColumnRenamed(
        "hour", BAR_TIME
    )


def approx_spread_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate relative spread quantiles per currency and day, within a rank error of `1 / accuracy`."""
    quantiles = percentile_approx(
        expr(RELATIVE_SPREAD_SQL), list(SPREAD_QUANTILES.values()), accuracy
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(SPREAD_QUANTILES)
    ]
    return (
        gold_quotes(spark, data_dir)
        .filter(f"currency IS NOT NULL AND {IS_TWO_SIDED}")
        .groupBy("currency", local_date("quoted_at").alias("price_date"))
        .agg(count("*").alias("quote_count"), *quantile_cols)
    )
