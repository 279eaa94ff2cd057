"""Publish stored exchange-rate snapshots and reconcile them with consumer notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    when,
    zeroifnull,
)

from tickloom.functions.clock import floor_second
from tickloom.functions.labels import snapshot_name
from tickloom.market import FX_FEED
from tickloom.operators.winners import keep_greatest
from tickloom.sources.fx_archive import read_fx_archive
from tickloom.sources.tables import scan_table
from tickloom.sources.warehouse import Warehouse

PUBLISHED_SNAPSHOTS = "fx/snapshots"
MANIFEST = "fx/manifest"
ARCHIVED_RATES = "fx/archived_rates"


def fx_snapshot_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one snapshot per load second, then write and return a manifest mapping snapshots to files.

    Snapshots saved in the same second are deduplicated by latest publication time, then highest rate count.
    Each file covers one range of load times, so a time-range read opens few files.
    """
    warehouse = Warehouse.at(spark, output_dir)
    snapshots = scan_table(spark, data_dir, "fx_snapshots").withColumns(
        {
            "create_at_bi": floor_second("create_at_bi"),
            "rate_count": zeroifnull(array_size("rates")),
        }
    )
    deduped = keep_greatest(
        snapshots,
        ["create_at_bi"],
        ["timestamp", "rate_count"],
        count("*").alias("save_count"),
    )
    named_snapshots = deduped.withColumn("snapshot_name", snapshot_name("create_at_bi"))
    published = warehouse.replace(
        PUBLISHED_SNAPSHOTS, named_snapshots.orderBy("create_at_bi")
    )
    manifest = published.select(
        "snapshot_name",
        "create_at_bi",
        "timestamp",
        "rate_count",
        "save_count",
        "_metadata.file_path",
    )
    return warehouse.replace(MANIFEST, manifest.withMetadata("file_path", {}))


def reconcile_fx_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile notifications with saved snapshots, marking each file `matched`, `unannounced` or `missing`."""
    snapshots = (
        scan_table(spark, data_dir, "fx_snapshots")
        .groupBy(floor_second("create_at_bi").alias("second"))
        .agg(count("*").alias("save_count"))
        .select(snapshot_name("second").alias("file_name"), "save_count")
    )
    notifications = (
        scan_table(spark, data_dir, "feed_events")
        .filter((col("feed") == FX_FEED) & col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(
            count_distinct("event_id").alias("notice_count"),
            F.min("emitted_at").alias("first_emitted_at"),
        )
    )
    status = (
        when(col("notice_count") == 0, "unannounced")
        .when(col("save_count") == 0, "missing")
        .otherwise("matched")
    )
    joined = snapshots.join(notifications, "file_name", "full").fillna(
        {"save_count": 0, "notice_count": 0}
    )
    return joined.withColumn("status", status)


def unify_fx_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the rates from all Parquet files under `data_dir` as one long-format table.

    Currency columns and their types are inferred per file, so the files' schemas may differ.
    """
    return Warehouse.at(spark, output_dir).replace(
        ARCHIVED_RATES, read_fx_archive(spark, data_dir).drop("file_name")
    )
