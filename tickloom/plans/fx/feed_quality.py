"""Data quality checks for the exchange-rate feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tickloom.functions.changes import raw_pct_change
from tickloom.plans.quotes import extract_published_rates
from tickloom.sources.tables import scan_table


def fx_rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publications whose rate was revised between loads, with the first and final rates.

    Conversions use the most recently loaded version, so previously reported figures for these hours are no
    longer reproducible. Repeated polls are deduplicated into distinct versions before any other shuffle.
    """
    publication_keys = ["base", "currency", "published_at"]
    versions = (
        extract_published_rates(scan_table(spark, data_dir, "fx_snapshots"))
        .groupBy(*publication_keys, "rate")
        .agg(
            F.min("create_at_bi").alias("first_loaded_at"),
            F.max("create_at_bi").alias("last_loaded_at"),
        )
    )
    summary = versions.groupBy(*publication_keys).agg(
        count("*").alias("version_count"),
        F.min(struct("first_loaded_at", "rate"))["rate"].alias("first_rate"),
        F.max(struct("last_loaded_at", "rate"))["rate"].alias("final_rate"),
        F.max("first_loaded_at").alias("last_revised_at"),
    )
    return summary.filter("version_count > 1").withColumn(
        "change_percent", raw_pct_change("final_rate", "first_rate")
    )
