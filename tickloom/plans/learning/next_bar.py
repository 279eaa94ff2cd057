"""Models that predict a series' next hourly bar, evaluated on a time-based train/test split."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, least, lit, log

from tickloom.functions.columns import clamp
from tickloom.operators.bars import BAR_TIME
from tickloom.plans.learning.signals import (
    DEFAULT_TRAIN_UNTIL,
    JUMP_THRESHOLD,
    compute_bar_signals,
    describe_training,
    split_train_test_by_time,
)
from tickloom.plans.quotes import read_exchange_bars, read_priced_symbol_bars
from tickloom.session import create_small_dataframe
from tickloom.sources.warehouse import Warehouse

FORECAST_REPORT = "reports/forecast_error"
DIRECTION_REPORT = "reports/direction_quality"

# Cap each error so that a single bad quote cannot dominate the mean.
ERROR_CAP = 0.05

# Ridge penalties weighted like roughly one example, so they stabilize small training sets and barely affect large ones.
RETURN_PRIOR = 0.005
DIRECTION_PRIOR = 1.0


def forecast_next_hour_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
    jump: float = JUMP_THRESHOLD,
) -> DataFrame:
    """Forecast the next hour's price for every gold bar from `train_until` on, and report the error.

    All symbols share one linear model of the next log return, so a new symbol needs no history. Absolute log
    returns of `jump` or more are treated as bad quotes and excluded from training, and predictions are clamped
    to that threshold. With fewer than two distinct training labels, the forecast falls back to `sound_price`.
    The report includes the used and excluded example counts, and whether a model was fitted.
    """
    signals = compute_bar_signals(
        read_priced_symbol_bars(spark, data_dir), "symbol", jump
    )
    train_df, test_df = split_train_test_by_time(signals, train_until)
    train_df = train_df.withColumn("label", log(col("next_price") / col("sound_price")))
    is_inlier = F.abs("label") < jump
    training_stats = describe_training(train_df, is_inlier)
    if training_stats["model_fitted"]:
        penalty = RETURN_PRIOR / training_stats["examples_used"]
        regression = LinearRegression(
            solver="normal", fitIntercept=False, regParam=penalty
        )
        test_df = regression.fit(train_df.filter(is_inlier)).transform(test_df)
    else:
        test_df = test_df.withColumn("prediction", lit(0.0))

    predicted_price = col("sound_price") * exp(clamp("prediction", -jump, jump))
    forecasts = test_df.select(
        "symbol",
        BAR_TIME,
        "price",
        "next_price",
        predicted_price.alias("predicted_price"),
    )
    Warehouse.at(spark, output_dir).replace(
        FORECAST_REPORT, _with_training_stats(forecast_error(forecasts), training_stats)
    )
    return forecasts


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Compute the mean capped relative error of the forecasts and of a naive no-change baseline."""

    def mean_error(prediction_col: str) -> Column:
        return avg(
            least(F.abs(col(prediction_col) / col("next_price") - 1), lit(ERROR_CAP))
        )

    return forecasts.filter("next_price IS NOT NULL").agg(
        count("*").alias("scored_bars"),
        mean_error("predicted_price").alias("model_error"),
        mean_error("price").alias("unchanged_price_error"),
    )


def predict_next_hour_direction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
) -> DataFrame:
    """Predict the probability of a next-hour price increase for every bitcoin bar from `train_until` on.

    All exchanges share one logistic regression model, whose ROC AUC is reported. If the training data does
    not contain both classes, every probability is 0.5 and the report shows that no model was fitted.
    """
    signals = compute_bar_signals(read_exchange_bars(spark, data_dir), "exchange")
    train_df, test_df = split_train_test_by_time(
        signals.withColumn("went_up", col("next_price") > col("price")), train_until
    )
    train_df = train_df.withColumn("label", col("went_up").cast("double"))
    training_stats = describe_training(train_df, lit(True))
    if training_stats["model_fitted"]:
        penalty = DIRECTION_PRIOR / training_stats["examples_used"]
        model = LogisticRegression(maxIter=25, tol=1e-5, regParam=penalty).fit(train_df)
        test_df = model.transform(test_df).withColumn(
            "up_probability", vector_to_array("probability")[1]
        )
    else:
        test_df = test_df.withColumn("up_probability", lit(0.5))

    predictions = test_df.select("exchange", BAR_TIME, "went_up", "up_probability")
    Warehouse.at(spark, output_dir).replace(
        DIRECTION_REPORT,
        _with_training_stats(direction_quality(predictions), training_stats),
    )
    return predictions


def direction_quality(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC over bars with a known outcome; it is null unless both classes are present."""
    scored = predictions.filter("went_up IS NOT NULL").withColumn(
        "label", col("went_up").cast("double")
    )
    bar_count, positive_count = scored.agg(count("*"), count_if("went_up")).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="up_probability")
    auc = evaluator.evaluate(scored) if 0 < positive_count < bar_count else None
    return create_small_dataframe(
        predictions.sparkSession,
        [(bar_count, auc)],
        "scored_bars bigint, area_under_roc double",
    )


def _with_training_stats(
    report: DataFrame, training_stats: dict[str, int | bool]
) -> DataFrame:
    return report.withColumns(
        {name: lit(value) for name, value in training_stats.items()}
    )
