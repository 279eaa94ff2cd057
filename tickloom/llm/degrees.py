"""Compute exact node degrees within connected components without materializing the edges.

Each component is split into blocks. A task processes one pair of blocks (a cell) at a time, computing the set
intersection sizes as a matrix product and emitting only a count per node. The work is still quadratic in the number
of distinct sets in a component, but it is parallelized across cells.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    pmod,
    size,
    xxhash64,
)

from tickloom.llm.shingles import SimilarityConfig
from tickloom.llm.texts import Columns, map_batches, iter_sorted_groups
from tickloom.operators.joins import lookup_join, prepare_lookup_table

SHINGLES_PER_BLOCK = 2**20
SHINGLES_PER_CHUNK = 2**12
COUNTS_PER_BATCH = 2**14


def compute_degrees(
    nodes: DataFrame, sets: DataFrame, similarity: SimilarityConfig, block_sets: int
) -> DataFrame:
    """Return each `node` that has edges, with `n_links`: the number of documents similar to each of its documents.

    `nodes` has `node`, `component` and `copies` (the node's document count); `sets` has `node` and `shingles`.
    """
    node_sizes = nodes.join(sets.select("node", size("shingles").alias("size")), "node")
    n_blocks = ceil(
        greatest(count("*") / block_sets, F.sum("size") / SHINGLES_PER_BLOCK)
    )
    components = node_sizes.groupBy("component").agg(
        count("*").alias("sets"), n_blocks.alias("blocks")
    )
    node_blocks = lookup_join(
        nodes,
        components.filter("sets > 1").drop("sets"),
        ["component"],
        spread_by=["node"],
    )

    own_block = pmod(xxhash64("node"), "blocks")
    other_block = col("other")
    replicated = sets.join(prepare_lookup_table(node_blocks), "node").withColumn(
        "other", explode(expr("sequence(0L, blocks - 1)"))
    )
    cells = replicated.select(
        xxhash64(
            "component", least(own_block, other_block), greatest(own_block, other_block)
        ).alias("cell"),
        (own_block <= other_block).alias("in_row"),
        (own_block >= other_block).alias("in_column"),
        *("node", "copies", "shingles"),
    )
    count_edges = partial(_count_cell_edges, similarity=similarity)
    inter_node_counts = map_batches(
        cells.repartition("cell").sortWithinPartitions("cell"),
        count_edges,
        "node long, n_links long",
    )
    intra_node_counts = nodes.filter("copies > 1").select("node", col("copies") - 1)
    return (
        inter_node_counts.union(intra_node_counts)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _count_cell_edges(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[Columns]:
    buffer, n_buffered = [], 0
    for _, cell_batches in iter_sorted_groups(batches, "cell"):
        buffer.append(_count(pa.concat_batches(list(cell_batches)), similarity))
        n_buffered += buffer[-1].shape[1]
        if n_buffered >= COUNTS_PER_BATCH:
            yield dict(zip(("node", "n_links"), np.hstack(buffer)))
            buffer, n_buffered = [], 0
    if buffer:
        yield dict(zip(("node", "n_links"), np.hstack(buffer)))


def _count(cell: pa.RecordBatch, similarity: SimilarityConfig) -> np.ndarray:
    """For each node in the cell, count the similar documents belonging to other nodes in the opposite block.

    Returns a two-row array of node IDs and counts.
    """
    node_ids, copies, in_row, in_column = (
        cell[name].to_numpy(zero_copy_only=False)
        for name in ("node", "copies", "in_row", "in_column")
    )
    rows = np.flatnonzero(in_row)
    columns = np.flatnonzero(in_column)
    sizes = pc.list_value_length(cell["shingles"]).to_numpy().astype(np.int64)
    adjacency = similarity.reached(
        _intersection_sizes(cell["shingles"], sizes, rows, columns),
        sizes[rows, None],
        sizes[columns],
    )
    adjacency &= rows[:, None] != columns
    counts = np.zeros(len(node_ids), np.int64)
    counts[rows] = adjacency @ copies[columns]
    counts[columns] = copies[rows] @ adjacency
    return np.stack([node_ids, counts])


def _intersection_sizes(
    sets: pa.Array, sizes: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set indexed by `rows` with every other set indexed by `columns`."""
    shingle_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    mask = is_shared[shingle_ids]
    set_idx = np.repeat(np.arange(len(sets)), sizes)[mask]
    shingle_idx = (np.cumsum(is_shared) - 1)[shingle_ids[mask]]

    # Process shingles in chunks to bound the matrix size and keep the sums exact in float32.
    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    n_shared = np.count_nonzero(is_shared)
    for start in range(0, n_shared, SHINGLES_PER_CHUNK):
        incidence = np.zeros(
            (len(sets), min(SHINGLES_PER_CHUNK, n_shared - start)), np.float32
        )
        in_chunk = (start <= shingle_idx) & (shingle_idx < start + SHINGLES_PER_CHUNK)
        incidence[set_idx[in_chunk], shingle_idx[in_chunk] - start] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlaps
