"""Change cards: compare a series' current bar with its previous bar and the bar at its daily anchor time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, hour, lag, max_by, min_by, row_number, when

from tickloom.functions.changes import pct_change, trend_colors
from tickloom.functions.clock import date_at_time
from tickloom.operators.bars import BAR_TIME, with_previous_price

CARD_COLUMNS = (
    "anchor_time",
    "base_price",
    "base_price_timestamp",
    "current_price",
    "current_price_timestamp",
    "prev_hr_price",
    "prev_hr_price_timestamp",
    "one_day_change",
    "one_hr_change",
)


def build_change_cards(
    bars: DataFrame, keys: Sequence[str], anchor: Column, strict: bool = False
) -> DataFrame:
    """Build one card per series that has a current bar, a previous bar and a bar at or before `anchor`.

    The current bar is the latest overall. A bar may have a null price but must have a timestamp. The three
    lookups share one shuffle and need no join. With `strict`, an undefined change raises instead of being null.
    """
    base_time = when(col(BAR_TIME) <= anchor, col(BAR_TIME))
    with_previous = with_previous_price(bars, keys)
    reference_bars = with_previous.groupBy(*keys).agg(
        max_by("price", base_time).alias("base_price"),
        F.max(base_time).alias("base_price_timestamp"),
        *_latest_two_bars_aggs(),
    )
    return build_cards_from_reference_bars(
        reference_bars.withColumn("anchor_time", anchor), keys, strict
    )


def get_daily_reference_bars(
    bars: DataFrame, keys: Sequence[str], anchor_hour: int
) -> DataFrame:
    """Return each series' base, current and previous bars at the end of every `card_date`, null where missing.

    The base is the date's last bar at or before the anchor, falling back to the last bar before that date.
    """
    dated_bars = with_previous_price(bars, keys).withColumn(
        "card_date", col(BAR_TIME).cast("date")
    )
    base_time = when(hour(BAR_TIME) <= anchor_hour, col(BAR_TIME))

    def get_base_value(value_col: str, fallback_col: str) -> Column:
        has_same_day_base = F.max(base_time).isNotNull()
        return when(has_same_day_base, max_by(value_col, base_time)).otherwise(
            min_by(fallback_col, BAR_TIME)
        )

    reference_bars = dated_bars.groupBy(*keys, "card_date").agg(
        get_base_value("price", "prev_hr_price").alias("base_price"),
        get_base_value(BAR_TIME, "prev_hr_price_timestamp").alias(
            "base_price_timestamp"
        ),
        *_latest_two_bars_aggs(),
    )
    return reference_bars.withColumn(
        "anchor_time", date_at_time("card_date", anchor_hour)
    )


def build_cards_from_reference_bars(
    reference_bars: DataFrame, keys: Sequence[str], strict: bool = False
) -> DataFrame:
    """Build cards from rows that have all three reference bars; rows with a missing bar are dropped."""
    complete = reference_bars.dropna(
        subset=["base_price_timestamp", "prev_hr_price_timestamp"]
    )
    return complete.withColumns(
        {
            "one_day_change": pct_change("current_price", "base_price", strict),
            "one_hr_change": pct_change("current_price", "prev_hr_price", strict),
        }
    ).select(*keys, *CARD_COLUMNS)


def rename_anchor_columns(cards: DataFrame, prefix: str) -> DataFrame:
    """Rename the anchor columns with a market-specific prefix, e.g. `open_time` and `open_price` for `open`."""
    return cards.withColumnsRenamed(
        {
            "anchor_time": f"{prefix}_time",
            "base_price": f"{prefix}_price",
            "base_price_timestamp": f"{prefix}_price_timestamp",
        }
    )


def with_trend_colors(cards: DataFrame) -> DataFrame:
    """Add the dashboard colors for the daily and hourly changes."""
    return cards.withColumns(
        trend_colors("one_day_change", "day") | trend_colors("one_hr_change", "hr")
    )


def prune_card_bars(bars: DataFrame, keys: Sequence[str], anchor: Column) -> DataFrame:
    """Drop bars that no card anchored at or after `anchor` can need, regardless of what data arrives later."""
    latest_first = Window.partitionBy(*keys).orderBy(desc(BAR_TIME))
    is_needed = (row_number().over(latest_first) <= 2) | (
        lag(BAR_TIME).over(latest_first) > anchor
    )
    return bars.withColumn("_needed", is_needed).filter("_needed").drop("_needed")


def _latest_two_bars_aggs() -> list[Column]:
    return [
        max_by("price", BAR_TIME).alias("current_price"),
        F.max(BAR_TIME).alias("current_price_timestamp"),
        max_by("prev_hr_price", BAR_TIME).alias("prev_hr_price"),
        F.max("prev_hr_price_timestamp").alias("prev_hr_price_timestamp"),
    ]
