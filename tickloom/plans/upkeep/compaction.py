"""Compact the append-only gold history by deduplicating it to one row per quote."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, count_distinct, desc, isnull, row_number

from tickloom.functions.clock import epoch_to_instant, local_date
from tickloom.operators.checks import not_null, split_valid_invalid
from tickloom.session import run_concurrently
from tickloom.sources.tables import scan_table
from tickloom.sources.warehouse import Warehouse

COMPACTED_GOLD = "gold_quotes"
UNKEYED_GOLD = "quarantine/unkeyed_gold"

QUOTE_KEYS = ("timestamp", "symbol")


def compact_raw_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one full row per symbol and quote time to a table partitioned by `quote_date`.

    Rows with a null key are quarantined. The raw table is not modified.
    """
    warehouse = Warehouse.at(spark, output_dir)
    valid_df, invalid_df = split_valid_invalid(
        scan_table(spark, data_dir, "raw_gold"),
        [not_null(column) for column in QUOTE_KEYS],
    )
    compacted_df, _ = run_concurrently(
        spark,
        [
            lambda: warehouse.replace(
                COMPACTED_GOLD, deduplicate_quotes(valid_df), partition_by="quote_date"
            ),
            lambda: warehouse.replace(UNKEYED_GOLD, invalid_df),
        ],
    )
    return compacted_df.select(
        "symbol",
        "timestamp",
        "quote_date",
        "price",
        "create_at_bi",
        "row_count",
        "price_versions",
    )


def deduplicate_quotes(df: DataFrame) -> DataFrame:
    """Keep the latest row per quote, preferring non-null prices, and add row and distinct price counts.

    Keeping the latest row lets corrections replace earlier values. The counts need only three columns, and each
    task shuffles only its top-ranked full row per quote, because Spark applies the `row_number` limit both
    before and after the shuffle.
    """
    counts = df.groupBy(*QUOTE_KEYS).agg(
        count("*").alias("row_count"), count_distinct("price").alias("price_versions")
    )
    dedup_window = Window.partitionBy(*QUOTE_KEYS).orderBy(
        isnull("price"), desc("create_at_bi"), desc("price")
    )
    deduplicated_df = (
        df.withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .join(counts, list(QUOTE_KEYS))
    )
    quote_date = local_date(epoch_to_instant("timestamp")).alias("quote_date")
    return deduplicated_df.select(
        *df.columns, "row_count", "price_versions", quote_date
    )
