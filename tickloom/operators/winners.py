"""Deduplicate rows by keeping the highest-ranked row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from tickloom.functions.columns import ColumnOrName


def keep_greatest(
    rows: DataFrame,
    keys: Sequence[str],
    ranked_by: Sequence[ColumnOrName],
    *totals: Column
) -> DataFrame:
    """Return the row with the greatest `ranked_by` per key (nulls rank lowest), plus any `totals` aggregates.

    Uses an aggregation rather than a window, so each task shuffles only its local top row for a hot key.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    top_row = max_by(struct(*value_cols), struct(*ranked_by)).alias("_winner")
    aggregated = rows.groupBy(*keys).agg(top_row, *totals)
    total_cols = aggregated.columns[len(keys) + 1 :]
    return aggregated.select(*keys, "_winner.*", *total_cols).select(
        *rows.columns, *total_cols
    )
