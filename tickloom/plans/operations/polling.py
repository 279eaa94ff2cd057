"""Polling metrics: response outcomes, quota usage and redundant API calls."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.clock import instant, utc_date
from tickloom.functions.payloads import ERROR, OK, QUOTA, response_outcome
from tickloom.market import DEFAULT_AS_OF, GOLD_FEED, LAST_KEY_NUMBER
from tickloom.plans.quotes import HAS_SYMBOL_AND_TIMESTAMP
from tickloom.sources.tables import scan_table

# 2^14 buckets give a standard error of 0.8 percent.
SKETCH_LOG2_BUCKETS = 14


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each scheduled poll's attempts into one row: `ok`, `exhausted` (all API keys over quota) or `failed`."""
    is_ok = col("outcome") == OK
    is_over_quota = col("outcome") == QUOTA
    first_ok = F.min(when(is_ok, struct("fetched_at", "response_id")))
    last_key_exhausted = bool_or(is_over_quota & (col("key_number") == LAST_KEY_NUMBER))
    outcome = (
        when(first_ok.isNotNull(), OK)
        .when(last_key_exhausted, "exhausted")
        .otherwise("failed")
    )
    return (
        _read_classified_responses(spark, data_dir)
        .groupBy("feed", "exchange", "logical_time")
        .agg(
            count("*").alias("attempt_count"),
            count_if(is_over_quota).alias("quota_count"),
            outcome.alias("outcome"),
            first_ok["response_id"].alias("first_ok_id"),
            first_ok["fetched_at"].alias("first_ok_at"),
        )
    )


def monthly_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gold API calls by outcome per exchange, month and API key, and flag months that exhausted all keys."""
    is_over_quota = col("outcome") == QUOTA
    usage = (
        _read_classified_responses(spark, data_dir)
        .filter(col("feed") == GOLD_FEED)
        .groupBy(
            "exchange",
            trunc(utc_date("logical_time"), "month").alias("month_start"),
            "key_number",
        )
        .agg(
            *(
                count_if(col("outcome") == outcome).alias(f"{outcome}_count")
                for outcome in (OK, QUOTA, ERROR)
            ),
            F.min(when(is_over_quota, col("fetched_at"))).alias("first_refused_at"),
        )
    )
    last_key_exhausted = col("key_number").eqNullSafe(LAST_KEY_NUMBER) & (
        col("quota_count") > 0
    )
    month_window = Window.partitionBy("exchange", "month_start")
    return usage.withColumn(
        "month_exhausted", bool_or(last_key_exhausted).over(month_window)
    )


def current_gold_keys(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the starting API key for each exchange's next gold poll and the number of keys remaining.

    The next key follows the highest one that exceeded its quota in the current UTC month. It resets to 1 each
    month and is null once the last key is exhausted. Deriving key rotation from the response log avoids
    a separate counter that could drift.
    """
    as_of_ts = instant(as_of)
    is_current_month = trunc(utc_date("logical_time"), "month") == trunc(
        utc_date(as_of_ts), "month"
    )
    max_exhausted_key = zeroifnull(
        F.max(when(is_current_month & (col("outcome") == QUOTA), col("key_number")))
    )
    return (
        _read_classified_responses(spark, data_dir)
        .filter((col("feed") == GOLD_FEED) & (col("fetched_at") <= as_of_ts))
        .groupBy("exchange")
        .agg(
            when(max_exhausted_key < LAST_KEY_NUMBER, max_exhausted_key + 1).alias(
                "next_key_number"
            ),
            greatest(LAST_KEY_NUMBER - max_exhausted_key, lit(0)).alias("keys_left"),
            F.max(when(col("outcome") == OK, col("fetched_at"))).alias("last_ok_at"),
        )
    )


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gold rows loaded per day, per month and overall, with approximate distinct symbol and quote counts.

    The difference between row and quote counts measures redundant polling. HyperLogLog sketches are built
    once at the daily grain and merged for the coarser grains.
    """
    daily_sketches = (
        scan_table(spark, data_dir, "raw_gold")
        .filter(HAS_SYMBOL_AND_TIMESTAMP)
        .groupBy(utc_date("create_at_bi").alias("day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("symbol"), SKETCH_LOG2_BUCKETS).alias("symbols"),
            hll_sketch_agg(xxhash64("symbol", "timestamp"), SKETCH_LOG2_BUCKETS).alias(
                "quotes"
            ),
        )
    )
    return (
        daily_sketches.withColumns(
            {"month": trunc("day", "month"), "all": lit(None).cast("date")}
        )
        .unpivot(
            ["row_count", "symbols", "quotes"],
            ["day", "month", "all"],
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("symbol_estimate"),
            hll_sketch_estimate(hll_union_agg("quotes")).alias("quote_estimate"),
        )
    )


def _read_classified_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "api_responses").withColumn(
        "outcome", response_outcome()
    )
