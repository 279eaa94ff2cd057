"""Row-level data quality checks for ticks. Each check returns its violations, so an empty result is a pass."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, substring_index, try_subtract

from tickloom.functions.clock import DAY, epoch_to_instant, utc_date
from tickloom.market import (
    BITCOIN_FEED,
    BTC,
    GOLD,
    GOLD_FEED,
    GOLD_METAL,
    GRAMS_PER_OUNCE,
)
from tickloom.operators.checks import (
    WARN,
    Check,
    accepted_values,
    checks_from_config,
    non_negative,
    not_null,
    summarize_checks,
    find_violations,
)
from tickloom.plans.quotes import read_all_ticks, read_gold_ticks
from tickloom.sources.tables import scan_table

CheckConfig = Mapping[str, Sequence[Mapping[str, str]]]

SOURCE_TABLES = {BITCOIN_FEED: "raw_bitcoin", GOLD_FEED: "raw_gold"}

DAILY_CHECKS: CheckConfig = {
    BITCOIN_FEED: [
        {"name": "price_not_null", "fails": "usd IS NULL", "severity": "error"},
        {
            "name": "timestamp_not_null",
            "fails": "create_at_bi IS NULL",
            "severity": "error",
        },
    ],
    GOLD_FEED: [
        {"name": "price_not_null", "fails": "price IS NULL", "severity": "error"},
        {
            "name": "timestamp_not_null",
            "fails": "timestamp IS NULL",
            "severity": "error",
        },
        {"name": "non_negative", "fails": "price < 0", "severity": "error"},
        {"name": "bid_within_ask", "fails": "bid > ask", "severity": "warn"},
        {
            "name": "price_within_range",
            "fails": "price < low_price OR price > high_price",
            "severity": "warn",
        },
    ],
}


def check_not_null_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bitcoin and gold ticks with a null price or timestamp, one row per null value."""
    violations = find_violations(
        read_all_ticks(spark, data_dir), [not_null("price"), not_null("timestamp")]
    )
    column_name = substring_index("check_name", "_not_null", 1).alias("column_name")
    return violations.select(
        "type", column_name, "price", "currency", "timestamp", "create_at_bi"
    )


def check_non_negative_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold ticks with a negative price."""
    violations = read_gold_ticks(spark, data_dir).filter(non_negative("price").fails)
    return violations.select(
        col("series").alias("symbol"), "price", "currency", "timestamp", "create_at_bi"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for each asset type other than bitcoin or gold, and each metal other than gold."""

    def count_invalid_values(
        df: DataFrame, column: str, allowed_values: Sequence[str]
    ) -> DataFrame:
        violations = df.filter(accepted_values(column, allowed_values).fails)
        counts = violations.groupBy(col(column).alias("bad_value")).agg(
            count("*").alias("row_count")
        )
        return counts.select(lit(column).alias("column_name"), "*")

    invalid_metals = count_invalid_values(
        scan_table(spark, data_dir, "raw_gold"), "metal", [GOLD_METAL]
    )
    return count_invalid_values(
        read_all_ticks(spark, data_dir), "type", [BTC, GOLD]
    ).union(invalid_metals)


def check_gold_payload_consistency(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Return warnings for gold payloads with inconsistent fields, one row per violated rule.

    Each payload expresses its price in three ways, so a misplaced decimal point can be detected without
    comparing exchanges. To allow for provider rounding, prices may differ by the relative `tolerance` plus a cent.
    """
    price = col("price")

    def differs_from_price(derived_price: Column) -> Column:
        return F.abs(derived_price - price) > tolerance * F.abs(price) + 0.01

    seconds_since_open = try_subtract("timestamp", "open_time")
    rules = {
        "symbol_matches_codes": col("symbol")
        != concat("exchange", lit(":"), "metal", "currency"),
        "change_matches_close": differs_from_price(col("prev_close_price") + col("ch")),
        "gram_matches_ounce": differs_from_price(
            col("price_gram_24k") * GRAMS_PER_OUNCE
        ),
        "quoted_on_its_day": (seconds_since_open < 0)
        | (seconds_since_open >= DAY.total_seconds()),
        "timestamp_in_range": col("timestamp").isNotNull()
        & epoch_to_instant("timestamp").isNull(),
    }
    checks = [
        Check(name, failure_condition, WARN)
        for name, failure_condition in rules.items()
    ]
    return find_violations(scan_table(spark, data_dir, "raw_gold"), checks).select(
        "symbol",
        epoch_to_instant("timestamp").alias("quoted_at"),
        "create_at_bi",
        "price",
        "check_name",
        "severity",
    )


def daily_quality_summary(
    spark: SparkSession, data_dir: str, checks: CheckConfig = DAILY_CHECKS
) -> DataFrame:
    """Return failure counts and a status per source, UTC load date and check, scanning each source once.

    `checks` maps each source to its check definitions: a name, a SQL failure condition and a severity.
    """

    def summarize_source(source: str) -> DataFrame:
        source_df = scan_table(spark, data_dir, SOURCE_TABLES[source]).withColumn(
            "load_date", utc_date("create_at_bi")
        )
        summary = summarize_checks(
            source_df, checks_from_config(checks[source]), by=["load_date"]
        )
        return summary.select(lit(source).alias("source"), "*")

    return reduce(DataFrame.unionByName, map(summarize_source, checks))
