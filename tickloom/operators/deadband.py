"""Deadband filter: emit a price (a move) only when it exits a band around the last emitted price.

Each move depends on the previous one, which no window function can express. To avoid processing a long series
in a single task, it is partitioned into slices and handled in three steps:

1. For any initial reference price, a slice's first move is a new running high or low within the slice. For
   each such candidate that an earlier price could trigger, compute the slice's final reference price. Slices
   are summarized in parallel, one row each.
2. Scan each series' summaries in order to find the initial reference price of every slice.
3. Replay every slice from its initial reference price, again in parallel.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from tickloom.operators.slices import SLICE
from tickloom.operators.walk import batches_to_arrays, apply_to_sorted_groups

_INT64_MIN = -(2**63)


@dataclass(frozen=True)
class Deadband:
    """Thresholds as ratios of the last emitted price. A price at or beyond either one is emitted."""

    low: float
    high: float

    def __post_init__(self) -> None:
        if not 0 < self.low < 1 < self.high:
            raise ValueError("a band needs 0 < low < 1 < high")

    def is_left(
        self,
        min_price: np.ndarray,
        max_price: np.ndarray,
        reference_price: np.ndarray | float,
    ) -> np.ndarray:
        """Return whether the range from `min_price` to `max_price` exits the band around `reference_price`."""
        return (min_price / reference_price <= self.low) | (
            max_price / reference_price >= self.high
        )

    def may_hold(self, min_price: np.ndarray, max_price: np.ndarray) -> np.ndarray:
        """Return False only if no reference price has both prices in its band, with a tolerance for rounding."""
        return max_price * self.low < min_price * self.high * 1.000001


def apply_deadband_filter(
    polls: DataFrame, key: str, time_col: str, band: Deadband
) -> DataFrame:
    """Return the polls that exit the band, with `move_number` and the previous reference price `moved_from`.

    `polls` must already be sliced and have positive prices, and `time_col` must be unique within a key. A
    series' first poll sets its initial reference price.
    """
    sliced = polls.select(key, SLICE, unix_micros(time_col).alias("at"), "price")
    initial_states = apply_to_sorted_groups(
        summarize_slices(sliced, key, band),
        [key],
        [SLICE, "prices", "exit_prices", "later_moves"],
        partial(_compute_slice_initial_states, band=band),
        f"{SLICE} int, price double, moves bigint",
    )
    seeded = initial_states.withColumn("at", lit(_INT64_MIN)).unionByName(
        sliced.withColumn("moves", lit(0))
    )
    moves = apply_to_sorted_groups(
        seeded,
        [key, SLICE],
        ["at", "price", "moves"],
        partial(_replay_slice, band=band),
        "move_number bigint, at bigint, price double, moved_from double",
    )
    return moves.select(
        key,
        "move_number",
        timestamp_micros("at").alias(time_col),
        "price",
        "moved_from",
    )


def summarize_slices(sliced: DataFrame, key: str, band: Deadband) -> DataFrame:
    """Return each slice's candidate first-move `prices`, each with its final price and subsequent move count."""
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    extremes = array_compact(
        array(
            F.min("lowest").over(preceding_slices),
            F.max("highest").over(preceding_slices),
        )
    )
    seeds = (
        sliced.groupBy(key, SLICE)
        .agg(F.min("price").alias("lowest"), F.max("price").alias("highest"))
        .withColumn("extremes", extremes)
        .select(
            key, SLICE, lit(_INT64_MIN).alias("at"), explode("extremes").alias("price")
        )
    )
    return apply_to_sorted_groups(
        sliced.unionByName(seeds),
        [key, SLICE],
        ["at", "price"],
        partial(_summarize_slice, band=band),
        "prices array<double>, exit_prices array<double>, later_moves array<bigint>",
    )


def find_next_band_exits(prices: np.ndarray, band: Deadband) -> np.ndarray:
    """For each poll, return the index of the first later poll that exits its band, or `len(prices)` if none does.

    A segment tree stores the minimum and maximum price of each range. The search is vectorized over all polls:
    it skips ranges that stay within the band and descends into the first one that does not.
    """
    count = len(prices)
    size = 1 << count.bit_length()
    min_tree, max_tree = np.zeros((2, 2 * size))
    min_tree[size : size + count] = max_tree[size : size + count] = prices
    for level in reversed(range(count.bit_length())):
        parents = slice(1 << level, 2 << level)
        children = slice(2 << level, 4 << level)
        min_tree[parents] = np.minimum(
            min_tree[children][::2], min_tree[children][1::2]
        )
        max_tree[parents] = np.maximum(
            max_tree[children][::2], max_tree[children][1::2]
        )

    exit_indices = np.empty(count, np.int64)
    pending = np.arange(count)
    nodes = size + pending + 1
    while len(pending):
        contains_exit = band.is_left(min_tree[nodes], max_tree[nodes], prices[pending])
        is_found = contains_exit & (nodes >= size)
        exit_indices[pending[is_found]] = nodes[is_found] - size
        pending = pending[~is_found]
        nodes = np.where(contains_exit, 2 * nodes, (nodes + 1) >> (nodes & 1))[
            ~is_found
        ]
    return exit_indices


def _summarize_slice(
    rows: Iterator[pa.RecordBatch], band: Deadband
) -> list[list[np.ndarray]]:
    timestamps, prices = batches_to_arrays(rows)
    prior_extremes, prices = (
        prices[timestamps == _INT64_MIN],
        prices[timestamps > _INT64_MIN],
    )
    running_min = np.minimum.accumulate(prices)[:-1]
    running_max = np.maximum.accumulate(prices)[:-1]
    is_candidate = np.zeros(len(prices), bool)
    is_candidate[0] = True
    if len(prior_extremes):
        may_exit_low = (prices[1:] < running_min) & (
            prices[1:] / prior_extremes.max() <= band.low
        )
        may_exit_high = (prices[1:] > running_max) & (
            prices[1:] / prior_extremes.min() >= band.high
        )
        is_candidate[1:] = (may_exit_low | may_exit_high) & band.may_hold(
            running_min, running_max
        )

    next_exits = find_next_band_exits(prices, band)
    move_counts = (next_exits < len(prices)).astype(np.int64)
    last_indices = np.where(move_counts, next_exits, np.arange(len(prices)))
    while (additional_moves := move_counts[last_indices]).any():
        move_counts, last_indices = (
            move_counts + additional_moves,
            last_indices[last_indices],
        )
    return [
        [values[is_candidate]] for values in (prices, prices[last_indices], move_counts)
    ]


def _compute_slice_initial_states(
    summaries: Iterator[pa.RecordBatch], band: Deadband
) -> list[tuple]:
    """Compute a series' reference price and cumulative move count at the start of each slice."""
    states, reference_price, move_count = [], None, -1
    for batch in summaries:
        for slice_id, *list_fields in zip(*batch.columns):
            prices, exit_prices, later_moves = (
                field.values.to_numpy() for field in list_fields
            )
            triggered = (
                np.flatnonzero(band.is_left(prices, prices, reference_price))
                if states
                else [0]
            )
            states.append(
                (slice_id.as_py(), reference_price, move_count)
                if states
                else (slice_id.as_py(), prices[0], 0)
            )
            if len(triggered):
                reference_price = exit_prices[triggered[0]]
                move_count = move_count + 1 + later_moves[triggered[0]]
    return list(zip(*states))


def _replay_slice(rows: Iterator[pa.RecordBatch], band: Deadband) -> list[np.ndarray]:
    """Compute a slice's moves by pointer doubling. The first row holds the slice's initial state."""
    timestamps, prices, move_counts = batches_to_arrays(rows)
    jump_table = np.append(find_next_band_exits(prices, band), len(prices))
    path = np.zeros(1, np.int64)
    while path[-1] < len(prices):
        path = np.append(path, jump_table[path])
        jump_table = jump_table[jump_table]
    path = path[path < len(prices)]
    return [
        move_counts[0] + np.arange(1, len(path)),
        timestamps[path[1:]],
        prices[path[1:]],
        prices[path[:-1]],
    ]
