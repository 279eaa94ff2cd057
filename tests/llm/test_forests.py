"""Tests for the local edge reduction that runs before connected components."""

from pyspark.sql.functions import spark_partition_id

from tests.comparison import sorted_rows
from tickloom.llm.forests import reduce_to_local_stars
from tickloom.operators.components import connected_components
from tickloom.session import materialize, get_shuffle_partitions


def test_small_graph_is_distributed_across_all_partitions(spark):
    stars = materialize(
        reduce_to_local_stars(spark.range(100).selectExpr("id AS a", "id + 1 AS b"))
    )
    assert stars.select(
        spark_partition_id()
    ).distinct().count() == get_shuffle_partitions(spark)
    assert sorted_rows(connected_components(stars)) == [
        (node, 0) for node in range(1, 101)
    ]
