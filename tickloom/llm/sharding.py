"""Seeded two-pass external shuffle of a corpus into equal-sized shards. Uses only built-in expressions."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    call_function,
    ceil,
    col,
    get,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.scatter import hash_records

BUCKET_BYTES = 32 * 1024**2

# Per-record memory overhead, excluding the text. Limits the rows per bucket when texts are short.
RECORD_BYTES = 256


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int = 8,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` to the new directory `path` and return the stored rows.

    Each shard is a partition directory `shard=N`. Reading its files in name order gives its rows in slot order.
    """
    shuffled = shuffle_into_shards(docs, n_shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def shuffle_into_shards(
    docs: DataFrame, n_shards: int = 8, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle rows uniformly into equal-sized shards, adding `shard` and `slot` (the position in the shard).

    The first pass partitions rows by a seeded hash into buckets of about `bucket_bytes`, one per task. The
    second applies a Fisher-Yates shuffle to each bucket. Shard sizes differ by at most one row, and slots are
    consecutive from 0. The order depends on the rows and arguments, but not on the input partitioning.

    Every row appears exactly once, regardless of nulls or text length. Duplicate texts are distributed like
    any others. Rows with the same id and text each get a slot, and share a bucket unless they would overflow
    it. Other columns are preserved, except an existing `shard` or `slot`. Empty input produces no shards.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    records, n_rows, total_bytes = hash_records(
        docs.drop("shard", "slot"), seed, bucket_bytes, RECORD_BYTES
    )
    n_buckets = max(1, math.ceil(total_bytes / bucket_bytes))
    records = records.withColumn("bucket", pmod("hash", lit(n_buckets)).cast("int"))

    permutations = (
        records.groupBy("bucket")
        .count()
        .withColumn(
            "first_place", F.sum("count").over(Window.orderBy("bucket")) - col("count")
        )
        .repartitionById(n_buckets, "bucket")
        .withColumn("places", fisher_yates(col("count"), xxhash64(lit(seed), "bucket")))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("bucket").orderBy("record.doc_id", "hash"))
        - 1
    )
    shuffled = (
        records.repartitionById(n_buckets, "bucket")
        .withColumn("arrival", index_in_bucket)
        .join(permutations.hint("merge"), "bucket")
        .select(
            "record", (col("first_place") + get("places", "arrival")).alias("place")
        )
        .withColumn(
            "shard", _integer_divide(col("place") * n_shards, lit(max(n_rows, 1)))
        )
    )
    shard_start = _integer_divide(col("shard") * n_rows + n_shards - 1, lit(n_shards))
    return shuffled.select(
        "record.*", (col("place") - shard_start).alias("slot"), col("shard").cast("int")
    )


def swap_target(seed: Column, step: Column) -> Column:
    """Return the index in `[0, step]` that is swapped with index `step` for this seed."""
    return pmod(xxhash64(seed, step), step + 1)


def fisher_yates(count: Column, seed: Column) -> Column:
    """Return the final positions of `count` items after swapping each index, from 0 up, with its `swap_target`.

    Spark arrays are immutable, so the swaps are traced rather than applied. Step `i` moves item `i` to its
    target. After that, the next step `k` that targets the item's position moves it to position `k`. These
    moves are found by sorting the accesses to each position and resolved by pointer doubling. This takes
    O(n log n) and matches the sequential algorithm exactly.
    """
    steps = sequence(lit(0).cast("long"), count - 1)
    target_accesses = transform(
        steps, lambda step: swap_target(seed, step) * count + step
    )
    accesses = sort_array(
        array_union(target_accesses, transform(steps, lambda step: step * count + step))
    )

    def build_moves(sorted_accesses: Column) -> Column:
        def to_move(access: Column, index: Column) -> Column:
            position = _integer_divide(access, count)
            next_access = get(sorted_accesses, index + 1)
            next_pos = when(
                _integer_divide(next_access, count) == position, next_access % count
            ).otherwise(position)
            return struct(
                (access % count).alias("step"),
                position.alias("cell"),
                next_pos.alias("next"),
            )

        return transform(sorted_accesses, to_move)

    def resolve_positions(moves: Column) -> Column:
        successors = F.filter(moves, lambda move: move["cell"] == move["step"])["next"]
        rounds = sequence(lit(0), ceil(log2(count)))
        chain_ends = aggregate(
            rounds,
            successors,
            lambda pointers, _: transform(pointers, lambda i: pointers[i]),
        )
        initial = sort_array(
            F.filter(
                moves, lambda move: move["cell"] == swap_target(seed, move["step"])
            )
        )

        def follow_pointers(ends: Column) -> Column:
            return transform(
                initial,
                lambda move: when(move["next"] == move["cell"], move["cell"]).otherwise(
                    ends[move["next"]]
                ),
            )

        return _evaluate_once(chain_ends, follow_pointers)

    return _evaluate_once(_evaluate_once(accesses, build_moves), resolve_positions)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda it would otherwise be evaluated per element."""
    return transform(array(value), func)[0]


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
