"""Correlation and market beta of hourly returns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from tickloom.operators.bars import BAR_TIME, log_return, aggregate_hourly
from tickloom.operators.joins import lookup_join
from tickloom.operators.median import exact_median
from tickloom.plans.quotes import union_usd_prices, read_exchange_bars
from tickloom.session import materialize
from tickloom.sources.tables import scan_table


def bitcoin_gold_correlation(
    spark: SparkSession, data_dir: str, min_hours: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of hourly bitcoin and gold USD returns for each exchange."""
    prices = union_usd_prices(
        scan_table(spark, data_dir, "raw_bitcoin"),
        scan_table(spark, data_dir, "raw_gold"),
    )
    bars = aggregate_hourly(
        prices,
        ["exchange"],
        F.max("btc_price").alias("btc"),
        F.max("gold_price").alias("gold"),
    )
    returns = bars.select(
        "exchange",
        *(log_return(["exchange"], asset).alias(asset) for asset in ("btc", "gold"))
    )
    return (
        returns.dropna()
        .groupBy("exchange")
        .agg(
            count("*").alias("hour_count"),
            when(_can_fit("btc", "gold", min_hours), _safe_corr("btc", "gold")).alias(
                "correlation"
            ),
        )
    )


def fit_market_beta(
    spark: SparkSession, data_dir: str, min_exchanges: int = 3, min_hours: int = 10
) -> DataFrame:
    """Fit a least-squares regression of each exchange's hourly bitcoin return on the market's median return.

    `beta` is the sensitivity to the market and `r_squared` the goodness of fit. All regressions are computed
    from a single aggregation of moments, without collecting any exchange's rows.
    """
    exchange_return = log_return(["exchange"]).alias("own")
    returns = materialize(
        read_exchange_bars(spark, data_dir)
        .select("exchange", BAR_TIME, exchange_return)
        .dropna()
    )
    medians = exact_median(returns, [BAR_TIME], "own").filter(
        col("value_count") >= min_exchanges
    )
    can_fit = _can_fit("own", "market", min_hours)
    return (
        lookup_join(
            returns, medians.select(BAR_TIME, col("median").alias("market")), [BAR_TIME]
        )
        .groupBy("exchange")
        .agg(
            count("*").alias("hour_count"),
            when(can_fit, regr_slope("own", "market")).alias("beta"),
            when(can_fit, _safe_corr("own", "market") ** 2).alias("r_squared"),
        )
    )


def _can_fit(col1: str, col2: str, min_rows: int) -> Column:
    """Check for enough rows and non-constant columns, using the range because variance is prone to rounding error."""
    return (
        (count("*") >= min_rows)
        & (F.min(col1) < F.max(col1))
        & (F.min(col2) < F.max(col2))
    )


def _safe_corr(col1: str, col2: str) -> Column:
    """Compute the correlation without `corr`, which fails on a constant column in ANSI mode even when guarded."""
    return try_divide(covar_pop(col1, col2), stddev_pop(col1) * stddev_pop(col2))
