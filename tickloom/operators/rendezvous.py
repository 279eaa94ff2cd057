"""Trigger a run whenever both feeds have delivered an event since the previous run.

The rule looks sequential but has a closed form. An event triggers a run if its feed differs from the previous
event's and that event did not trigger one. The triggering events are therefore exactly those at odd offsets
from the latest *repeat* (an event from the same feed as its predecessor, or the very first event).

This allows a long series to be processed slice by slice. `summarise_slices` aggregates each slice to one row,
`compute_slice_initial_states` derives each slice's initial state from those rows alone, and
`find_triggered_runs` lists the runs in any set of slices. Events must have `feed`, `emitted_at`, a unique
`event_id` and a `slice` that is non-decreasing over time.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tickloom.operators.slices import SLICE

_OUTCOME_TYPE = "struct<runs: bigint, last_place: int, next_at: timestamp>"
SUMMARY_COLUMNS = f"""
    {SLICE} bigint, events bigint, first_at timestamp, first_feed string, last_feed string,
    last_repeat int, if_first_fires {_OUTCOME_TYPE}, if_first_waits {_OUTCOME_TYPE}
"""


def summarise_slices(events: DataFrame, key: str) -> DataFrame:
    """Return one row per key and slice, with the outcomes if its first event does and does not trigger a run."""

    def aggregate_outcome(first_triggers: bool) -> Column:
        trigger_position = when(_triggers_run(lit(first_triggers)), col("place"))
        return struct(
            count(trigger_position).alias("runs"),
            F.max(trigger_position).alias("last_place"),
            max_by("next_at", trigger_position).alias("next_at"),
        )

    return (
        _with_event_positions(events, key)
        .groupBy(key, SLICE)
        .agg(
            count("*").alias("events"),
            F.min("emitted_at").alias("first_at"),
            min_by("feed", "place").alias("first_feed"),
            max_by("feed", "place").alias("last_feed"),
            F.max("last_repeat").alias("last_repeat"),
            aggregate_outcome(True).alias("if_first_fires"),
            aggregate_outcome(False).alias("if_first_waits"),
        )
    )


def compute_slice_initial_states(summaries: DataFrame, key: str) -> DataFrame:
    """Return, per slice, whether its first event triggers a run, the prior run count and the pending-event state."""
    key_window = Window.partitionBy(key).orderBy(SLICE)
    preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = col("offset")

    starts_with_repeat = coalesce(
        col("first_feed") == lag("last_feed").over(key_window), lit(True)
    )
    with_offsets = summaries.withColumns(
        {
            "offset": zeroifnull(F.sum("events").over(preceding)),
            "opens_with_repeat": starts_with_repeat,
        }
    )
    latest_repeat = F.max(
        offset + coalesce("last_repeat", when(col("opens_with_repeat"), 1))
    ).over(preceding)
    first_triggers = ~col("opens_with_repeat") & ((offset + 1 - latest_repeat) % 2 == 1)

    outcome = when(col("first_fires"), col("if_first_fires")).otherwise(
        col("if_first_waits")
    )
    next_event_at = coalesce(outcome["next_at"], lead("first_at").over(key_window))
    resolved = with_offsets.withColumn("first_fires", first_triggers).withColumn(
        "reopened_at", when(outcome["runs"] > 0, next_event_at)
    )
    return resolved.select(
        key,
        SLICE,
        "first_fires",
        zeroifnull(F.sum(outcome["runs"]).over(preceding)).alias("runs_before"),
        (
            offset - zeroifnull(F.max(offset + outcome["last_place"]).over(preceding))
        ).alias("waiting_count"),
        coalesce(
            F.max("reopened_at").over(preceding), F.min("first_at").over(key_window)
        ).alias("waiting_since"),
    )


def find_triggered_runs(events: DataFrame, states: DataFrame, key: str) -> DataFrame:
    """Return one row per run triggered in the slices of `events`, numbered from 1 over the key's full history."""
    slice_window = _slice_window(key)
    triggers = (
        _with_event_positions(events, key)
        .join(states, [key, SLICE])
        .filter(_triggers_run(col("first_fires")))
    )
    previous_position = coalesce(lag("place").over(slice_window), -col("waiting_count"))
    return triggers.select(
        key,
        (col("runs_before") + row_number().over(slice_window)).alias("run_number"),
        "event_id",
        col("emitted_at").alias("triggered_at"),
        coalesce(lag("next_at").over(slice_window), "waiting_since").alias(
            "waiting_since"
        ),
        (col("place") - previous_position).alias("event_count"),
    )


def _slice_window(key: str) -> WindowSpec:
    return Window.partitionBy(key, SLICE).orderBy("emitted_at", "event_id")


def _with_event_positions(events: DataFrame, key: str) -> DataFrame:
    slice_window = _slice_window(key)
    numbered = events.withColumns(
        {
            "place": row_number().over(slice_window),
            "repeats": col("feed") == lag("feed").over(slice_window),
            "next_at": lead("emitted_at").over(slice_window),
        }
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return numbered.withColumn(
        "last_repeat", F.max(when(col("repeats"), col("place"))).over(running_window)
    )


def _triggers_run(first_triggers: Column) -> Column:
    base_position = coalesce("last_repeat", when(first_triggers, 0).otherwise(1))
    return (col("place") - base_position) % 2 == 1
