"""Anomaly detection for gold payloads: fit a baseline and rank new quotes for review.

Every price field is converted to a ratio that is independent of the currency and price level. For each
feature, the model stores the median, scale and missing rate. Using medians and quantiles makes the baseline
robust to bad quotes in the training period.
"""

import math
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    floor,
    get,
    lit,
    log,
    log1p,
    percentile_approx,
    sort_array,
    struct,
    try_divide,
)

from tickloom.functions.clock import epoch_to_instant, floor_hour, instant
from tickloom.operators.joins import lookup_join
from tickloom.operators.slices import SLICE, with_running_aggregate
from tickloom.plans.learning.signals import DEFAULT_TRAIN_UNTIL
from tickloom.session import materialize, create_small_dataframe
from tickloom.sources.schemas import GRAM_COLUMNS
from tickloom.sources.tables import scan_table
from tickloom.sources.warehouse import Warehouse

BASELINE_REPORT = "reports/payload_norms"

OUNCE_FIELDS = (
    "prev_close_price",
    "open_price",
    "low_price",
    "high_price",
    "price",
    "ask",
    "bid",
)
PRICE_FIELDS = (*OUNCE_FIELDS, *GRAM_COLUMNS.values())
FEATURES = ("level", *PRICE_FIELDS, "ch", "chp")

# Providers round their numbers, so deviations below this are never informative.
MIN_SCALE = 1e-4
DEGREES_OF_FREEDOM = 3


@dataclass(frozen=True)
class FeatureBaseline:
    """Baseline statistics for one payload feature."""

    trait: str
    center: float
    scale: float
    missing_share: float

    def surprise(self) -> Column:
        """Return the value's negative log-likelihood under a Student's t distribution, relative to the center."""
        z_score = (col(f"traits.{self.trait}") - self.center) / self.scale
        neg_log_likelihood = (
            log1p(z_score * z_score / DEGREES_OF_FREEDOM) * (DEGREES_OF_FREEDOM + 1) / 2
        )
        return coalesce(neg_log_likelihood, lit(-math.log(self.missing_share)))


def learn_quote_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
) -> DataFrame:
    """Fit feature baselines on rows loaded before `train_until`, and rank all later rows for review.

    `anomaly_score` is a row's highest feature score plus its mean feature score, so a single bad field
    stands out and multiple bad fields rank higher still. `most_unusual` names the highest-scoring feature,
    and `review_rank` is 1 for the highest anomaly score; ties share a rank.
    """
    quotes = with_features(scan_table(spark, data_dir, "raw_gold"))
    is_new = col("create_at_bi") >= instant(train_until)
    baselines = fit_baselines(quotes.filter(~is_new))
    report = create_small_dataframe(
        spark,
        map(astuple, baselines),
        "trait string, center double, scale double, missing_share double",
    )
    Warehouse.at(spark, output_dir).replace(BASELINE_REPORT, report)

    scored = materialize(score_quotes(quotes.filter(is_new), baselines))
    return lookup_join(scored, _rank_scores(scored), ["anomaly_score"]).select(
        *scored.columns, "review_rank"
    )


def with_features(raw_gold: DataFrame) -> DataFrame:
    """Add the feature struct `traits`; features that cannot be computed are null.

    A payload's price level is the median of its price, bid and ask, which is robust to one bad field. Every
    field is compared with that level, and `level` itself with the median price for the same metal, currency
    and hour, which detects payloads in which all prices are wrong.
    """
    group_keys = ["metal", "currency", "hour"]
    quoted_at = epoch_to_instant("timestamp")
    sorted_prices = sort_array(array_compact(array("price", "bid", "ask")))
    quotes = raw_gold.withColumns(
        {
            "quoted_at": quoted_at,
            "hour": floor_hour(quoted_at),
            "level": coalesce(get(sorted_prices, 1), get(sorted_prices, 0)),
        }
    )
    market_medians = (
        quotes.filter("price > 0")
        .groupBy(*group_keys)
        .agg(percentile_approx("price", 0.5, 100).alias("market"))
    )
    change = col("level") - col("prev_close_price")
    features = struct(
        log(try_divide("level", "market")).alias("level"),
        *(log(try_divide(field, "level")).alias(field) for field in PRICE_FIELDS),
        try_divide(col("ch") - change, "level").alias("ch"),
        (col("chp") / 100 - try_divide(change, "prev_close_price")).alias("chp"),
    )
    joined = lookup_join(
        quotes,
        market_medians,
        group_keys,
        "left",
        spread_by=["symbol", "timestamp", "create_at_bi"],
    )
    return joined.withColumn("traits", features)


def fit_baselines(quotes: DataFrame) -> list[FeatureBaseline]:
    """Fit all baselines in one pass using approximate quantiles; the scale is a quarter of the central 95% range."""
    summaries = (
        struct(
            count(f"traits.{feature}"),
            percentile_approx(f"traits.{feature}", [0.025, 0.5, 0.975], 1000),
        )
        for feature in FEATURES
    )
    row_count, *feature_stats = quotes.agg(count("*"), *summaries).first()
    baselines = []
    for feature, (non_null_count, quantiles) in zip(
        FEATURES, feature_stats, strict=True
    ):
        low, center, high = quantiles or (0.0, 0.0, 0.0)
        missing_share = (row_count - non_null_count + 1) / (row_count + 1)
        baselines.append(
            FeatureBaseline(
                feature, center, max((high - low) / 4, MIN_SCALE), missing_share
            )
        )
    return baselines


def score_quotes(quotes: DataFrame, baselines: list[FeatureBaseline]) -> DataFrame:
    """Compute each quote's `anomaly_score` and `most_unusual` feature."""
    max_score = array_max("surprises")
    mean_score = aggregate("surprises", lit(0.0), lambda acc, score: acc + score) / len(
        baselines
    )
    feature_names = lit([baseline.trait for baseline in baselines])
    return quotes.withColumn(
        "surprises", array(*(baseline.surprise() for baseline in baselines))
    ).select(
        "symbol",
        "quoted_at",
        "create_at_bi",
        "price",
        F.round(max_score + mean_score, 4).alias("anomaly_score"),
        element_at(
            feature_names, array_position("surprises", max_score).cast("int")
        ).alias("most_unusual"),
    )


def _rank_scores(scored: DataFrame) -> DataFrame:
    """Rank the distinct scores using a running count to avoid a single-partition sort."""
    score_counts = (
        scored.groupBy("anomaly_score")
        .count()
        .withColumn("order", -col("anomaly_score"))
    )
    running_counts = with_running_aggregate(
        score_counts.withColumn(SLICE, floor("order")),
        [],
        "order",
        F.sum,
        col("count"),
        "reached",
    )
    return running_counts.selectExpr(
        "anomaly_score", "reached - count + 1 AS review_rank"
    )
