"""Cluster gold symbols by bid-ask spread and volatility."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, when

from tickloom.operators.bars import log_return
from tickloom.operators.median import exact_median
from tickloom.plans.markets.dealing import RELATIVE_SPREAD_SQL, IS_TWO_SIDED
from tickloom.plans.quotes import read_priced_symbol_bars, read_symbol_quotes
from tickloom.session import materialize, run_concurrently, create_small_dataframe

CLUSTER_SCHEMA = """
    symbol string, log_spread double, log_move double, cluster_id int, center_spread double, center_move double
"""


def cluster_symbols(
    spark: SparkSession, data_dir: str, clusters: int = 4, restarts: int = 6
) -> DataFrame:
    """Cluster gold symbols into `clusters` groups using k-means on their median spread and absolute hourly return.

    A single k-means run can converge to a poor local optimum, so the best of `restarts` runs is kept.
    """
    features = materialize(_build_symbol_features(spark, data_dir))
    if features.isEmpty():
        return create_small_dataframe(spark, [], CLUSTER_SCHEMA)
    assembled = VectorAssembler(
        inputCols=["log_spread", "log_move"], outputCol="features"
    ).transform(features)

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=clusters,
            seed=seed,
            initSteps=4,
            maxIter=200,
            tol=1e-3,
            predictionCol="cluster_id",
        ).fit(assembled)

    models = run_concurrently(spark, [partial(fit, seed) for seed in range(restarts)])
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    center = lit([center.tolist() for center in best_model.clusterCenters()])[
        col("cluster_id")
    ]
    return best_model.transform(assembled).select(
        *features.columns,
        "cluster_id",
        center[0].alias("center_spread"),
        center[1].alias("center_move"),
    )


def _build_symbol_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logarithms of each symbol's median relative spread and median absolute hourly return."""
    quotes = read_symbol_quotes(spark, data_dir).filter(f"price > 0 AND {IS_TWO_SIDED}")
    spreads = quotes.select(
        "symbol", lit("spread").alias("trait"), expr(RELATIVE_SPREAD_SQL).alias("size")
    )
    abs_returns = read_priced_symbol_bars(spark, data_dir).select(
        "symbol", lit("move"), F.abs(log_return(["symbol"]))
    )
    samples = materialize(spreads.union(abs_returns).dropna())
    medians = exact_median(samples, ["symbol", "trait"], "size").filter("median > 0")
    log_medians = [
        F.max(when(col("trait") == feature, log("median"))).alias(f"log_{feature}")
        for feature in ("spread", "move")
    ]
    return medians.groupBy("symbol").agg(*log_medians).dropna()
