"""Feature engineering for next-bar prediction models.

An exchange's quote is the market price plus exchange-specific noise. The noise decays within the hour, while
market returns tend to have momentum. The signals measure both, using only the current and earlier bars.
"""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    log,
    size,
    sort_array,
    when,
)

from tickloom.functions.clock import HOUR, instant, to_wall_clock
from tickloom.market import MARKET_ZONE
from tickloom.operators.bars import (
    BAR_TIME,
    time_ordered_window,
    log_return,
    next_hour_price,
)
from tickloom.operators.joins import lookup_join
from tickloom.session import materialize

DEFAULT_TRAIN_UNTIL = datetime(2024, 3, 2, tzinfo=ZoneInfo(MARKET_ZONE))

SIGNALS = ("market_return", "excess_return", "stretch")
LOOKBACK_BARS = 9

# Default absolute log return at which a quote is treated as bad, e.g. due to a misplaced decimal point.
JUMP_THRESHOLD = 0.05


def compute_bar_signals(
    bars: DataFrame, key: str, jump: float = JUMP_THRESHOLD
) -> DataFrame:
    """Return each bar with its `next_price`, `sound_price` and non-null signal columns.

    `market_return` is the hour's mean return across all series, and `excess_return` is the series' return
    minus that mean. `stretch` is the deviation of the cumulative excess return from its rolling median.
    `sound_price` is the price, or the rolling median price just after an absolute log return of `jump` or more.
    """
    returns = materialize(
        bars.withColumns(
            {"own_return": log_return([key]), "next_price": next_hour_price([key])}
        )
    )
    is_inlier = F.abs("own_return") < jump
    market_returns = (
        returns.filter(is_inlier)
        .groupBy(BAR_TIME)
        .agg(avg("own_return").alias("market_return"))
    )

    excess_return = when(is_inlier, col("own_return") - col("market_return")).otherwise(
        0.0
    )
    cumulative_window = time_ordered_window([key]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_jumped = ~is_inlier.eqNullSafe(True) & (
        F.abs(log(col("price") / col("usual_price"))) >= jump
    )
    signals = (
        lookup_join(returns, market_returns, [BAR_TIME], "left")
        .fillna({"market_return": 0.0})
        .withColumns(
            {
                "excess_return": excess_return,
                "level": F.sum(excess_return).over(cumulative_window),
            }
        )
        .withColumns(
            {
                "usual_level": _recent_median("level", key),
                "usual_price": _recent_median("price", key),
            }
        )
        .withColumn("stretch", col("level") - col("usual_level"))
        .withColumn(
            "sound_price", when(has_jumped, col("usual_price")).otherwise(col("price"))
        )
    )
    return materialize(
        signals.select(key, BAR_TIME, "price", "next_price", "sound_price", *SIGNALS)
    )


def split_train_test_by_time(
    signals: DataFrame, train_until: datetime
) -> tuple[DataFrame, DataFrame]:
    """Assemble `features` and split into training bars (outcome before `train_until`) and test bars (from then on)."""
    assembled = VectorAssembler(
        inputCols=list(SIGNALS), outputCol="features"
    ).transform(signals)
    outcome_before_cutoff = col(BAR_TIME) < to_wall_clock(instant(train_until - HOUR))
    train_df = assembled.filter(outcome_before_cutoff & col("next_price").isNotNull())
    return train_df, assembled.filter(
        col(BAR_TIME) >= to_wall_clock(instant(train_until))
    )


def describe_training(train_df: DataFrame, is_used: Column) -> dict[str, int | bool]:
    """Return the used and excluded example counts, and `model_fitted`, which requires at least two distinct labels."""
    label = when(is_used, col("label"))
    summary = train_df.agg(
        count(label).alias("examples_used"),
        (count("*") - count(label)).alias("examples_left_out"),
        (F.min(label) < F.max(label)).eqNullSafe(True).alias("model_fitted"),
    )
    return summary.first().asDict()


def _recent_median(column: str, key: str) -> Column:
    recent_values = collect_list(column).over(
        time_ordered_window([key]).rowsBetween(1 - LOOKBACK_BARS, Window.currentRow)
    )
    return get(sort_array(recent_values), (size(recent_values) / 2).cast("int"))
