"""Test that jobs with intermediate results recover from losing all shuffle outputs and cached blocks."""

import pytest

from tests.comparison import assert_matches_sql
from tickloom.plain_sql import load_reference_sql
from tickloom.plans.history.lookups import price_as_known
from tickloom.plans.markets.comovement import fit_market_beta
from tickloom.plans.markets.relays import relayed_feed_groups


def lose_shuffle_outputs_and_cached_blocks(spark):
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job",
    [price_as_known, fit_market_beta, relayed_feed_groups],
    ids=lambda job: job.__name__,
)
def test_result_is_recomputed_from_shared_storage(spark, sample_data, settings, job):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = str(sample_data / "sf0.001")
    result_df = job(spark, data_dir)
    result_df.toArrow()
    lose_shuffle_outputs_and_cached_blocks(spark)
    assert_matches_sql(result_df, load_reference_sql(job), data_dir)
