"""Helpers for running streaming queries and upserting their micro-batches."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame

from tickloom.sources.files import Folder
from tickloom.sources.store import MergeTable
from tickloom.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, str], None]


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    every: timedelta | None = None,
) -> None:
    """Pass each micro-batch to `handler` with a load ID that stays the same if the batch is replayed on restart.

    Without the checkpoint, batch IDs would restart from zero and the tables would skip new batches as already
    loaded. A stream that has run before therefore raises FileNotFoundError if its checkpoint is missing.
    """
    root = Folder(warehouse.spark, warehouse.root)
    checkpoint = f"checkpoints/{name}"
    started_marker = f"_{name}.started"
    if root.exists(started_marker) and not root.exists(checkpoint):
        raise FileNotFoundError(
            f"{warehouse.path(checkpoint)} is gone; restore it or use a new output folder"
        )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not root.exists(started_marker):
            root.publish_text(started_marker, "")
        handler(batch_df, f"batch-{batch_id}")

    trigger = (
        {"processingTime": f"{every.total_seconds():.3f} seconds"}
        if every
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", warehouse.path(checkpoint))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def make_upsert_handler(
    table: MergeTable,
    aggs: Mapping[str, Callable[[str], Column]],
    derived_columns: Mapping[str, Column] | None = None,
) -> BatchHandler:
    """Return a handler that upserts each micro-batch into `table`.

    `aggs` maps each value column to its aggregate function, and `derived_columns` are recomputed from the
    aggregated values. The remaining columns form the merge key.
    """
    derived_columns = dict(derived_columns or {})

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        key_columns = [
            name
            for name in df.columns
            if name not in aggs and name not in derived_columns
        ]
        aggregated_df = df.groupBy(*key_columns).agg(
            *(agg_func(name).alias(name) for name, agg_func in aggs.items())
        )
        return aggregated_df.withColumns(derived_columns)

    return lambda batch_df, load_id: table.merge(
        batch_df.withColumns(derived_columns), load_id, aggregate_by_key
    )
