"""As-of lookups: find the highest-ranked fact known for a key at a given time.

Facts and requests both have the key columns and a `moment` timestamp: when a fact became known, or the time
to look up. They are unioned into one timeline and scanned, so the cost scales with the sum of their row
counts. An inequality join would scale with the product.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros

from tickloom.operators.joins import lookup_join
from tickloom.operators.slices import (
    IS_HOT_KEY,
    SLICE,
    with_running_aggregate,
    with_slices,
)

ASOF_TIME = "moment"


def asof_values(
    requests: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    ranked_by: Sequence[str],
    hourly: bool = False,
) -> DataFrame:
    """Return the `ranked_by` columns of the highest-ranked fact as of each distinct requested key and timestamp.

    The fact with the greatest `ranked_by` values is selected regardless of age; without one the columns are null.
    Every fact must have a non-null `moment`. Set `hourly` only if all timestamps are whole hours with at most one
    fact per key and hour. The time range then bounds each key's row count, so slicing is skipped.
    """
    fact_rows = facts.select(
        *keys, ASOF_TIME, lit(False).alias("_asks"), struct(*ranked_by).alias("_fact")
    )
    request_rows = requests.select(*keys, ASOF_TIME, lit(True).alias("_asks")).dropna()
    if hourly:
        timeline = fact_rows.unionByName(
            request_rows.distinct(), allowMissingColumns=True
        )
        resolved = timeline.withColumn(
            "_best",
            F.max("_fact").over(Window.partitionBy(*keys).orderBy(ASOF_TIME, "_asks")),
        )
    else:
        timeline = _partition_timeline(
            fact_rows.unionByName(request_rows, allowMissingColumns=True), keys
        )
        resolved = with_running_aggregate(
            timeline, keys, ASOF_TIME, F.max, col("_fact"), "_best", then_by=["_asks"]
        )
    return resolved.filter("_asks").select(*keys, ASOF_TIME, "_best.*")


def asof_join(
    requests: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    ranked_by: Sequence[str],
    hourly: bool = False,
) -> DataFrame:
    """Left join each request to the `ranked_by` columns returned by `asof_values`."""
    matches = asof_values(requests, facts, keys, ranked_by, hourly)
    return lookup_join(requests, matches, [*keys, ASOF_TIME], "left")


def _partition_timeline(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partition facts and deduplicated requests into slices of bounded size.

    The scan handles multiple facts per timestamp, and pre-aggregating them would shuffle every fact twice.
    They are therefore aggregated only where they would make a slice too large, such as after a bulk load.
    """
    sliced = with_slices(timeline, keys, unix_micros(ASOF_TIME), mark_crowded=True)
    needs_dedup = col("_asks") | col(IS_HOT_KEY)
    deduplicated = (
        sliced.filter(needs_dedup)
        .groupBy(*keys, SLICE, ASOF_TIME, "_asks")
        .agg(F.max("_fact").alias("_fact"))
    )
    return deduplicated.unionByName(sliced.filter(~needs_dedup).drop(IS_HOT_KEY))
