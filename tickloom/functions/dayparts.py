"""Variable-length daily intervals, each running from one boundary (exclusive) to the next (inclusive).

Boundaries are indexed from the epoch, and each interval takes the index of its start boundary. Consecutive
intervals can therefore be represented as a range of integers.
"""

from collections.abc import Sequence
from datetime import time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    get,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.clock import DAY, micros, shift_instant
from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.market import DAY_PART_BOUNDARIES


def last_boundary_index(
    ts: ColumnOrName, boundaries: Sequence[time] = DAY_PART_BOUNDARIES
) -> Column:
    """Return the index of the latest boundary at or before the timestamp."""
    epoch_micros = unix_micros(ts)
    time_of_day = pmod(epoch_micros, lit(micros(DAY)))
    epoch_day = call_function("div", epoch_micros - time_of_day, lit(micros(DAY)))
    boundaries_passed = sum(
        (time_of_day >= offset).cast("int") for offset in _boundary_offsets(boundaries)
    )
    return epoch_day * len(boundaries) + boundaries_passed - 1


def day_part_index(
    ts: ColumnOrName, boundaries: Sequence[time] = DAY_PART_BOUNDARIES
) -> Column:
    """Return the index of the interval containing the timestamp; the end boundary is inclusive."""
    return last_boundary_index(shift_instant(ts, -timedelta.resolution), boundaries)


def day_part_bounds(
    index: ColumnOrName, boundaries: Sequence[time] = DAY_PART_BOUNDARIES
) -> list[Column]:
    """Return the `interval_start` and `interval_end` columns for an interval index."""
    index = as_column(index)
    return [
        _boundary_timestamp(index, boundaries).alias("interval_start"),
        _boundary_timestamp(index + 1, boundaries).alias("interval_end"),
    ]


def day_part_range(first: Column, last: Column) -> Column:
    """Return the interval indices from `first` to `last` inclusive, or null if either is null or `first > last`."""
    return when(first <= last, sequence(first, last))


def _boundary_timestamp(index: Column, boundaries: Sequence[time]) -> Column:
    index_in_day = pmod(index, lit(len(boundaries)))
    epoch_day = call_function("div", index - index_in_day, lit(len(boundaries)))
    return timestamp_micros(
        epoch_day * micros(DAY)
        + get(lit(_boundary_offsets(boundaries)), index_in_day.cast("int"))
    )


def _boundary_offsets(boundaries: Sequence[time]) -> list[int]:
    if not boundaries or len(set(boundaries)) < len(boundaries):
        raise ValueError("a timetable needs at least one cut, and no cut twice")
    return sorted(
        micros(timedelta(hours=t.hour, minutes=t.minute, seconds=t.second))
        for t in boundaries
    )
