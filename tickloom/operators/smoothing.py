"""Exponential smoothing of hourly bars."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.functions.clock import to_hour_index, from_hour_index
from tickloom.operators.bars import BAR_TIME
from tickloom.operators.walk import batches_to_arrays, apply_to_sorted_groups


def with_exponential_moving_averages(
    bars: DataFrame, keys: Sequence[str], spans: Mapping[str, int]
) -> DataFrame:
    """Add one exponential moving average (EMA) column per entry in `spans`, with `alpha = 2 / (span + 1)`.

    Each EMA starts at the series' first price and advances per bar, not per hour. Prices must be non-null. Each
    series is loaded into memory as one array, whose size is bounded by the number of hours it covers.
    """

    def compute_emas(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        hours, prices = batches_to_arrays(batches)
        emas = (
            pd.Series(prices).ewm(span=span, adjust=False).mean().to_numpy()
            for span in spans.values()
        )
        return [hours, prices, *emas]

    indexed_bars = bars.withColumn(BAR_TIME, to_hour_index(BAR_TIME))
    output_fields = [
        f"{BAR_TIME} bigint",
        *(f"{name} double" for name in ("price", *spans)),
    ]
    smoothed = apply_to_sorted_groups(
        indexed_bars, keys, [BAR_TIME, "price"], compute_emas, ", ".join(output_fields)
    )
    return smoothed.withColumn(BAR_TIME, from_hour_index(BAR_TIME))
