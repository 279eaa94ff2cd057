"""Sigma clipping: compute a mean after iteratively removing outliers until none remain."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from tickloom.operators.joins import lookup_join
from tickloom.session import materialize, ship_package

TAIL_VALUES = 1000

_CLIP_RESULT_SCHEMA = "value_count bigint, kept_count bigint, mean double, clip_count int, low double, high double"


def sigma_clipped_mean(
    df: DataFrame,
    key: str,
    value_col: str,
    num_stddevs: float,
    tail_size: int = TAIL_VALUES,
) -> DataFrame:
    """Compute `value_count`, `kept_count`, the final `mean` and the number of passes `clip_count` per key.

    Each pass drops all values more than `num_stddevs` (at least 1) sample standard deviations from the mean of
    the remaining values. Iteration stops at the first pass that drops nothing, which is not counted.

    Clipping only removes extremes, so a task receives a group's `tail_size` lowest and highest distinct values,
    and the rest (the core) as three sums. If an entire tail is clipped, the group is re-aggregated without it.
    """
    ship_package(df.sparkSession)

    @pandas_udf(_CLIP_RESULT_SCHEMA)
    def clip_groups(groups: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            _clip(*group, num_stddevs) for group in groups.itertuples(index=False)
        )

    value_counts = df.groupBy(key, col(value_col).alias("value")).count()
    results = []
    while True:
        summaries = _aggregate_clip_inputs(value_counts, key, tail_size)
        clipped = summaries.select(
            key, clip_groups(struct(summaries.columns[1:])).alias("outcome")
        )
        results.append(materialize(clipped.select(key, "outcome.*")))
        unconverged = results[-1].where("kept_count IS NULL").select(key, "low", "high")
        if unconverged.isEmpty():
            break
        with_bounds = lookup_join(value_counts, unconverged, [key], spread_by=["value"])
        value_counts = materialize(
            with_bounds.where("value BETWEEN low AND high").drop("low", "high")
        )

    final_aggs = (
        F.max(name).alias(name) for name in ("value_count", "kept_count", "mean")
    )
    clip_count = F.sum("clip_count").cast("int").alias("clip_count")
    return reduce(DataFrame.union, results).groupBy(key).agg(*final_aggs, clip_count)


def _aggregate_clip_inputs(
    value_counts: DataFrame, key: str, tail_size: int
) -> DataFrame:
    """Aggregate the arguments of `_clip` per key. Each task shuffles only its own most extreme values."""

    def select_tail(is_low: bool) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(key).orderBy(asc("value") if is_low else desc("value"))
        )
        return value_counts.withColumns(
            {"place": row_number, "is_low": lit(is_low)}
        ).where(col("place") <= tail_size)

    tails = materialize(
        select_tail(True)
        .union(select_tail(False))
        .groupBy(key)
        .agg(
            sort_array(collect_set(struct("value", "count"))).alias("tails"),
            expr("max(value) FILTER (WHERE is_low) AS origin"),
            expr("min(value) FILTER (WHERE NOT is_low) AS limit"),
        )
    )
    # Sum offsets from the core's lower bound, since squaring raw prices would cause catastrophic cancellation.
    core_sums = (
        lookup_join(
            value_counts,
            tails.where("origin < limit").drop("tails"),
            [key],
            spread_by=["value"],
        )
        .where("value > origin AND value < limit")
        .groupBy(key)
        .agg(
            array(
                *(
                    expr(f"sum(count * pow(value - origin, {power}))")
                    for power in range(3)
                )
            ).alias("sums")
        )
    )
    sums = coalesce("sums", lit([0.0] * 3)).alias("sums")
    return tails.join(core_sums, key, "left").select(
        key, "tails.value", "tails.count", "origin", sums
    )


def _clip(
    values: np.ndarray,
    counts: np.ndarray,
    origin: float,
    sums: np.ndarray,
    num_stddevs: float,
) -> tuple:
    """Return a `_CLIP_RESULT_SCHEMA` row: the final count and mean, or the bounds of a pass that reached the core."""
    core_count = int(sums[0])
    mean_offset = sums[1] / max(sums[0], 1)
    core_mean = origin + mean_offset
    core_sum_squares = max(sums[2] - sums[1] * mean_offset, 0.0)
    core_bounds = values[np.searchsorted(values, origin) :][:2]
    value_count, passes = counts.sum() + core_count, 0
    while len(values) > 1:
        count = counts.sum() + core_count
        mean = (counts @ values + core_count * core_mean) / count
        sum_squares = (
            counts @ (values - mean) ** 2
            + core_sum_squares
            + core_count * (core_mean - mean) ** 2
        )
        max_deviation = num_stddevs * np.sqrt(sum_squares / (count - 1))
        low = mean - max_deviation
        high = mean + max_deviation
        in_bounds = (low <= values) & (values <= high)
        if in_bounds.all():
            return value_count, count, mean, passes, None, None
        passes += 1
        if core_count and not low <= core_bounds[0] <= core_bounds[1] <= high:
            return value_count, None, None, passes, low, high
        values = values[in_bounds]
        counts = counts[in_bounds]
    return value_count, counts[0], values[0], passes, None, None
