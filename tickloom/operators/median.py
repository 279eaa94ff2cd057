"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log, percentile_approx, when

from tickloom.functions.columns import clamp
from tickloom.operators.joins import lookup_join

SKETCH_ACCURACY = 10_000
BUCKETS_PER_LOG_UNIT = 100_000


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return the exact `median` and `value_count` of the non-null values for each non-null key.

    Spark's built-in `median` collects a group's values in one task's memory. Instead, a quantile sketch first
    finds bounds guaranteed to contain the median. Clamping values to these bounds preserves the median and
    leaves only about `6 / accuracy` of a group's rows distinct. These are then ranked by cumulative count.
    """
    values = df.select(*keys, col(value_col).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    margin = 2 / accuracy
    quantiles = percentile_approx("_value", [0.5 - margin, 0.5 + margin], accuracy)
    bounds = values.groupBy(*keys).agg(
        quantiles[0].alias("_low"), quantiles[1].alias("_high")
    )
    clamped_value = clamp("_value", col("_low"), col("_high")).alias("_value")
    value_counts = (
        lookup_join(values, bounds, keys).groupBy(*keys, clamped_value).count()
    )

    value_window = Window.partitionBy(*keys).orderBy("_value")
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = value_counts.withColumns(
        {
            "_reached": F.sum("count").over(value_window),
            "_total": F.sum("count").over(group_window),
        }
    )
    return _median_from_ranks(ranked, keys)


def median_from_value_counts(
    value_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute `exact_median` from pre-aggregated input: one row per key and positive value, with its `count`.

    Counts are first summed into logarithmic buckets 0.001% wide. Only the values in the one or two buckets
    that contain a group's median are then ranked.
    """
    bucket = floor(log(value_col) * BUCKETS_PER_LOG_UNIT).alias("_cell")
    values = value_counts.select(*keys, col(value_col).alias("_value"), "count", bucket)
    bucket_counts = values.groupBy(*keys, "_cell").agg(F.sum("count").alias("_held"))
    offsets = bucket_counts.withColumns(
        {
            "_before": F.sum("_held").over(Window.partitionBy(*keys).orderBy("_cell"))
            - col("_held"),
            "_total": F.sum("_held").over(Window.partitionBy(*keys)),
        }
    )
    candidates = values.join(
        offsets.filter("_total BETWEEN 2 * _before AND 2 * (_before + _held)"),
        [*keys, "_cell"],
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_cell").orderBy("_value")
    )
    return _median_from_ranks(
        candidates.withColumn("_reached", col("_before") + running_count), keys
    )


def _median_from_ranks(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    lower = F.min(when(col("_reached") * 2 >= col("_total"), col("_value")))
    upper = F.min(when(col("_reached") * 2 > col("_total"), col("_value")))
    return ranked.groupBy(*keys).agg(
        (lower / 2 + upper / 2).alias("median"), F.max("_total").alias("value_count")
    )
