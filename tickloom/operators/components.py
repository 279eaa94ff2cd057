"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and
even a long chain needs only a logarithmic number of steps in practice.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from tickloom.operators.joins import lookup_join
from tickloom.session import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, map each non-root `node` to its `root`, the smallest node in its component."""
    pointers = edges.filter("a <> b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    pointers = materialize_as_table(pointers.distinct(), "components")
    steps = cycle((_large_star, _small_star))
    while not _has_converged(pointers):
        pointers = materialize_as_table(next(steps)(pointers).distinct(), "components")
    return pointers


def _has_converged(pointers: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = pointers.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    out_degree = count_if("points")
    is_unconverged = ((out_degree > 0) & (count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("node").agg(is_unconverged).filter("unsettled").isEmpty()


def _find_min_neighbours(pointers: DataFrame) -> DataFrame:
    return pointers.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(pointers: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour, if that is smaller than the target."""
    min_neighbours = _find_min_neighbours(pointers).withColumnRenamed("node", "root")
    joined = lookup_join(pointers, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(pointers: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    joined = lookup_join(pointers, _find_min_neighbours(pointers), ["node"])
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("smallest").alias("root"))
