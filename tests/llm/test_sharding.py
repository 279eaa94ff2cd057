"""Test the Fisher-Yates column expression against an in-place shuffle, and verify the written shards."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, sequence, transform, when

from tests.comparison import physical_plan, sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tickloom.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    swap_target,
    write_shards,
)


def test_fisher_yates_matches_in_place_shuffle(spark):
    count = when(col("id") == 0, 20_000).otherwise(col("id") % 70 + 1)
    key = col("id")
    targets = transform(
        sequence(lit(0), count - 1), lambda step: swap_target(key, step)
    )
    for swaps, positions in (
        spark.range(300).select(targets, fisher_yates(count, key)).collect()
    ):
        permutation = list(range(len(swaps)))
        for step, target in enumerate(swaps):
            permutation[step], permutation[target] = (
                permutation[target],
                permutation[step],
            )
        assert np.argsort(permutation).tolist() == positions


def test_permutations_are_uniformly_distributed(spark):
    permutation_counts = (
        spark.range(24_000)
        .groupBy(fisher_yates(lit(4), col("id")).alias("order"))
        .count()
        .collect()
    )
    assert len(permutation_counts) == 24 and all(
        880 < row["count"] < 1120 for row in permutation_counts
    )


def test_shards_are_balanced_contiguous_shuffled_and_written_in_slot_order(
    spark, tmp_path
):
    rows = list(enumerate([*EDGE_CASE_TEXTS, *["copy"] * 1000, *map(str, range(2000))]))
    shards_df = write_shards(
        documents(spark, rows), str(tmp_path / "shards"), 8, seed=3, bucket_bytes=60_000
    )
    assert sorted_rows(shards_df, "doc_id", "text") == rows
    assignments = sorted_rows(shards_df, "shard", "slot", "doc_id")
    shard_sizes = Counter(shard for shard, _, _ in assignments)
    assert sorted(shard_sizes) == list(range(8)) and set(shard_sizes.values()) == {
        376,
        377,
    }
    assert (
        abs(
            np.corrcoef(range(len(rows)), [doc_id for _, _, doc_id in assignments])[
                0, 1
            ]
        )
        < 0.06
    )
    for shard, size in shard_sizes.items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_shuffle_depends_on_seed_but_not_input_partitioning(spark):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(500)])
    baseline, repartitioned, reseeded = (
        sorted_rows(
            shuffle_into_shards(docs_df.repartition(num_partitions), 3, seed, 20_000)
        )
        for num_partitions, seed in [(1, 0), (7, 0), (1, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_plan_has_one_shuffle_and_no_python_udfs_or_broadcasts(spark):
    plan = physical_plan(
        shuffle_into_shards(
            documents(spark, enumerate(EDGE_CASE_TEXTS)), bucket_bytes=1000
        )
    )
    assert "Python" not in plan and "Broadcast" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark, tmp_path):
    docs_df = documents(spark, [(None, None), (None, None), (1, "a"), (1, "a")])
    docs_df = docs_df.withColumns(
        {"shard": lit("old"), "bucket": lit("own"), "place": lit(9)}
    )
    shards_df = write_shards(docs_df, str(tmp_path / "odd"), 2)
    assert sorted_rows(shards_df, "shard", "slot", "bucket", "place") == [
        (*divmod(index, 2), "own", 9) for index in range(4)
    ]
    assert write_shards(documents(spark, []), str(tmp_path / "empty")).count() == 0
