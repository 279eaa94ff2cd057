"""Candidate pair generation for set similarity, by comparing bitmaps within size-banded tiles.

A tile contains the sets in one size band that share a token, plus those with the same token in the next
band up (flagged `visitor`). Large tiles are split into blocks. A task compares one pair of blocks, called
a cell, at a time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_xor,
    ceil,
    concat,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    max_by,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.shingles import SimilarityConfig
from tickloom.llm.texts import Columns, map_batches, iter_sorted_groups
from tickloom.operators.joins import lookup_join
from tickloom.session import materialize

SETS_PER_BLOCK = 512
WORDS_PER_CHUNK = 2**18
PAIRS_PER_BATCH = 2**16


def generate_candidate_pairs(
    nodes: DataFrame,
    similarity: SimilarityConfig,
    reach: int,
    block_size: int = SETS_PER_BLOCK,
) -> tuple[DataFrame, bool]:
    """Return node pairs `(a, b)` from different components that share a token and pass the bitmap filter.

    `nodes` must have `node`, `component`, `n_shingles`, `band`, `bitmap` and `tokens`. To avoid a quadratic
    number of pairs for large near-duplicate clusters, only the first `reach` blocks of a tile are compared
    with the others, and each node emits only its first `reach` candidates per cell. The returned flag is
    true if nothing was truncated. Otherwise the caller should merge the matches found and retry with a
    larger `reach`.
    """
    members = nodes.select(
        "node", "component", "band", explode("tokens").alias("token")
    ).select(
        "node", "component", "band", "token", explode(lit([0, 1])).alias("visitor")
    )
    members = members.withColumn(
        "tile", xxhash64("token", F.col("band") - F.col("visitor"))
    ).drop("token", "band")
    candidate_members = lookup_join(
        members, _select_candidate_tiles(members), ["tile"], spread_by=["node"]
    )
    enriched = candidate_members.join(
        nodes.select("node", "n_shingles", "bitmap").hint("merge"), "node"
    )
    cells = (
        _replicate_to_cells(enriched, reach, block_size)
        .repartition("cell")
        .sortWithinPartitions("cell", "rank")
    )

    compare = partial(_compare_cells, similarity=similarity, reach=reach)
    candidates = materialize(map_batches(cells, compare, "a long, b long").distinct())
    return candidates.filter("a <> b"), candidates.filter("a = b").count() == 0


def _select_candidate_tiles(members: DataFrame) -> DataFrame:
    """Return the tiles that span multiple components, deduplicating tiles with identical members."""
    component_stats = members.groupBy("tile", "component").agg(
        count("*").alias("size"),
        F.min("visitor").alias("visitor"),
        bit_xor(xxhash64("node", "visitor")).alias("roster"),
    )
    tile_stats = component_stats.groupBy("tile").agg(
        F.sum("size").alias("size"),
        F.max("size").alias("insiders"),
        max_by("component", "size").alias("largest"),
        F.min("visitor").alias("visitor"),
        bit_xor("roster").alias("roster"),
    )
    by_membership = tile_stats.filter("insiders < size AND visitor = 0").groupBy(
        "roster", "size", "insiders"
    )
    return by_membership.agg(
        F.min("tile").alias("tile"), F.min("largest").alias("largest")
    ).drop("roster")


def _replicate_to_cells(members: DataFrame, reach: int, block_size: int) -> DataFrame:
    """Replicate each tile member to every cell that involves its block.

    In a large tile, the largest (main) component gets separate blocks, numbered after the others. These are
    never compared with each other, so an already merged cluster has only linear cost. Blocks are hash
    ranges, so the same nodes come first in every tile and different tiles emit the same candidate pairs.
    """
    is_large = F.col("size") > block_size
    main_size = when(is_large, F.col("insiders")).otherwise(0)
    n_other_blocks = ceil((F.col("size") - main_size) / block_size)
    n_main_blocks = ceil(main_size / block_size)
    rank = shiftrightunsigned(xxhash64("node"), 12)
    main_block = n_other_blocks + floor(rank / 2.0**52 * n_main_blocks)
    block_expr = when(is_large & (F.col("component") == F.col("largest")), main_block)
    with_blocks = members.withColumns(
        {
            "block": block_expr.otherwise(floor(rank / 2.0**52 * n_other_blocks)),
            "rank": when(is_large, rank).otherwise(F.col("node")),
            "rows": least(n_other_blocks, lit(reach)),
            "columns": n_other_blocks + n_main_blocks,
            "cut_short": n_other_blocks > reach,
        }
    )
    block = F.col("block")
    rows = sequence(lit(0).cast("long"), least(block, F.col("rows") - 1))
    columns = sequence(
        block, when(block < F.col("rows"), F.col("columns") - 1).otherwise(block)
    )
    cells = concat(
        transform(rows, lambda row: struct(row.alias("row"), block.alias("column"))),
        transform(
            array_remove(columns, block),
            lambda col: struct(block.alias("row"), col.alias("column")),
        ),
    )
    return with_blocks.select("*", inline(cells)).select(
        xxhash64("tile", "row", "column").alias("cell"),
        (F.col("row") == block).alias("in_row"),
        (F.col("column") == block).alias("in_column"),
        *("rank", "node", "component", "visitor", "n_shingles", "bitmap", "cut_short"),
    )


def _compare_cells(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, reach: int
) -> Iterator[Columns]:
    buffer, n_pairs = [], 0
    for _, cell_batches in iter_sorted_groups(batches, "cell"):
        buffer.append(
            _compare_cell(pa.concat_batches(list(cell_batches)), similarity, reach)
        )
        n_pairs += buffer[-1].shape[1]
        if n_pairs + len(buffer) >= PAIRS_PER_BATCH:
            yield dict(zip("ab", np.hstack(buffer)))
            buffer, n_pairs = [], 0
    if buffer:
        yield dict(zip("ab", np.hstack(buffer)))


def _compare_cell(
    cell: pa.RecordBatch, similarity: SimilarityConfig, reach: int
) -> np.ndarray:
    """Return the cell's candidate pairs as a 2 x N array of nodes. A self-pair is a sentinel for truncation."""
    node, component, is_upper_band, size, in_row, in_column = (
        cell[name].to_numpy(zero_copy_only=False)
        for name in (
            "node",
            "component",
            "visitor",
            "n_shingles",
            "in_row",
            "in_column",
        )
    )
    bitmaps = _fold_bitmaps(cell["bitmap"].to_pylist())
    rows = np.flatnonzero(in_row)[:, None]
    columns = np.flatnonzero(in_column)
    is_candidate = (component[rows] != component[columns]) & (
        is_upper_band[rows] + is_upper_band[columns] < 2
    )
    is_candidate &= ~in_column[rows] | (rows < columns)

    row_bitmaps = bitmaps[rows]
    column_bitmaps = bitmaps[columns]
    chunk_size = max(1, WORDS_PER_CHUNK // max(1, column_bitmaps.size))
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        hamming_distance = np.bitwise_count(row_bitmaps[chunk] ^ column_bitmaps).sum(
            axis=2, dtype=np.int32
        )
        size_a, size_b = size[rows[chunk]], size[columns]
        max_overlap = np.minimum(
            (size_a + size_b - hamming_distance) // 2, np.minimum(size_a, size_b)
        )
        is_candidate[chunk] &= similarity.reached(max_overlap, size_a, size_b)

    row_indices, column_indices = np.nonzero(
        is_candidate & (is_candidate.cumsum(axis=0) <= reach)
    )
    pairs = np.stack([node[rows[row_indices, 0]], node[columns[column_indices]]])
    is_truncated = cell["cut_short"].true_count or len(row_indices) < np.count_nonzero(
        is_candidate
    )
    return np.hstack([pairs, np.full((2, 1), node[0])]) if is_truncated else pairs


def _fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold the bitmaps to the narrowest width among them and return them as rows of 64-bit words."""
    n_words = min(map(len, bitmaps)) // 8
    segments = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, n_words)
    return np.bitwise_xor.reduceat(
        segments, np.cumsum([0, *map(len, bitmaps[:-1])]) // (8 * n_words)
    )
