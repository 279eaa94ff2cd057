"""Streaming import of the exchange-rate files referenced by feed events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from tickloom.market import FX_FEED
from tickloom.session import materialize
from tickloom.sources.fx_archive import LONG_RATES_SCHEMA, read_snapshot_files
from tickloom.sources.tables import stream_table
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import run_stream

IMPORTED, MISSING = "imported", "missing"


def stream_fx_imports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Import each file referenced by an FX event into the rate history once, and record missing files.

    Files are read from `archive_dir` (by default `fx_archive` in `data_dir`) and never modified. A missing file
    is retried when another event references it. Returns the history, in which a file without rates has one
    row, plus a row for each file that is still missing.
    """
    warehouse = Warehouse.at(spark, output_dir)
    history_table = warehouse.append_table("fx/imported_rates", LONG_RATES_SCHEMA)
    import_log = warehouse.append_table(
        "fx/import_attempts", "file_name string, found boolean"
    )

    def import_files(batch_df: DataFrame, load_id: str) -> None:
        pending_df = materialize(
            batch_df.distinct().join(
                import_log.read().filter("found"), "file_name", "left_anti"
            )
        )
        history_table.append(
            read_snapshot_files(
                spark, archive_dir or f"{data_dir}/fx_archive", pending_df
            ),
            load_id,
        )
        found_df = (
            history_table.read(load_id)
            .select("file_name", lit(True).alias("found"))
            .distinct()
        )
        import_log.append(
            pending_df.join(found_df, "file_name", "left").fillna(False), load_id
        )

    events_df = stream_table(spark, data_dir, "feed_events", files_per_batch)
    file_names_df = events_df.filter(
        (col("feed") == FX_FEED) & col("file_name").isNotNull()
    ).select("file_name")
    run_stream(file_names_df, warehouse, "fx_imports", import_files, every)

    missing_df = (
        import_log.read()
        .groupBy("file_name")
        .agg(bool_or("found").alias("found"))
        .filter("NOT found")
    )
    rates_df = history_table.read().withColumn("status", lit(IMPORTED))
    return missing_df.select("file_name", lit(MISSING).alias("status")).unionByName(
        rates_df, allowMissingColumns=True
    )
