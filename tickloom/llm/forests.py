"""Reduce an edge list to star graphs within each partition, as a combiner for connected components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tickloom.llm.texts import Columns, map_batches
from tickloom.session import get_shuffle_partitions

EDGES_PER_TASK = 1_000_000


def reduce_to_local_stars(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return an edge list `(a, b)` with the same connectivity as the input and at most as many edges.

    Edges are partitioned by `b`, so that column must not be heavily skewed.
    """
    n_partitions = max(
        get_shuffle_partitions(edges.sparkSession),
        math.ceil(edges.count() / edges_per_task),
    )
    partitioned = edges.select("a", "b").repartitionById(
        n_partitions, pmod(xxhash64("b"), lit(n_partitions)).cast("int")
    )
    return map_batches(partitioned, _build_star_edges, "a long, b long")


def find_component_roots(edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given a two-row array of zero-based edge endpoints."""
    roots = np.arange(edges.max(initial=-1) + 1)
    while (unmerged := roots[edges[0]] != roots[edges[1]]).any():
        edges = np.sort(roots[edges[:, unmerged]], axis=0)
        np.minimum.at(roots, edges[1], edges[0])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edge_arrays := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = nodes[find_component_roots(endpoints.reshape(2, -1))]
        yield {"a": roots[roots < nodes], "b": nodes[roots < nodes]}
