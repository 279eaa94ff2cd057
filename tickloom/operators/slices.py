"""Ordered processing of series that are too long for one task.

`with_slices` range-partitions series into consecutive slices. Operators then process the slices in parallel
and propagate state between them through one small summary row per slice.
"""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, lit, pmod, xxhash64

SLICE = "slice"
IS_HOT_KEY = "_crowded"

SLICES_PER_PARTITION = 4
KEY_BUCKETS = 2**16
KEY_BUCKET_WIDTH = 2.0**53


def with_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Column, mark_crowded: bool = False
) -> DataFrame:
    """Add a `slice` ID that is non-decreasing in the numeric `order_by` within each key.

    Rows are mapped to a single numeric range by key hash and `order_by`, then split at its quantiles. No slice
    holds much more than a quarter of an average shuffle partition, regardless of key or time skew, and most
    short series are not split at all. Computing the splits takes a separate pass, so call this on rows read
    directly from the files, before any shuffle.

    Rows with the same key and `order_by` cannot be split. `mark_crowded` adds `IS_HOT_KEY`, which is true where
    such rows span two consecutive quantiles, so the caller can pre-aggregate just those before its shuffle.
    """
    num_slices = SLICES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_bucket = pmod(xxhash64(*keys), lit(KEY_BUCKETS)) if keys else lit(0)
    positions = rows.withColumn("_position", key_bucket * KEY_BUCKET_WIDTH + order_by)
    quantiles = positions.approxQuantile(
        "_position", [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketed = Bucketizer(
        splits=splits, inputCol="_position", outputCol="_bucket"
    ).transform(positions)
    extra_cols = [col("_bucket").cast("int").alias(SLICE)]
    if mark_crowded:
        hot_positions = sorted(
            {split for split, next_split in pairwise(quantiles) if split == next_split}
        )
        extra_cols.append(
            (
                col("_position").isin(hot_positions) if hot_positions else lit(False)
            ).alias(IS_HOT_KEY)
        )
    return bucketed.select(*rows.columns, *extra_cols)


def with_running_aggregate(
    sliced: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    name: str,
    include_current: bool = True,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add column `name` with the running `agg_func` (`F.max`, `F.min` or `F.sum`) of `value` for each key.

    `order_col` must be non-null. `then_by` breaks ties; any remaining ties are ordered arbitrarily, so only
    those rows' results are nondeterministic. Each slice is aggregated, and the aggregate of all preceding slices
    is prepended to it as a seed row. No window then spans more than one slice, or one row per slice.
    """
    with_value = sliced.withColumn("_value", value)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = with_value.groupBy(*keys, SLICE).agg(
        agg_func("_value").alias("_value")
    )
    seeds = slice_totals.withColumn(
        "_value", agg_func("_value").over(preceding_slices)
    ).filter("_value IS NOT NULL")

    running_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(asc_nulls_first(order_col), *then_by)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        with_value.unionByName(seeds, allowMissingColumns=True)
        .withColumn(name, agg_func("_value").over(running_window))
        .filter(col(order_col).isNotNull())
        .drop("_value")
    )
