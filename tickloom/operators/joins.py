"""Many-to-one joins that broadcast based on measured size and salt hot keys to mitigate skew."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tickloom.session import materialize, get_shuffle_partitions

SALT = "_salt"

CHUNKS_PER_PARTITION = 8
LOOKUP_BROADCAST_BYTES = 32 * 1024**2
BYTES_PER_TASK = 4 * 1024**2
WORD_BYTES = 8


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    broadcast_bytes: int | None = None,
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` with one row per join key; `how` is `inner`, `left` or `left_semi`.

    The table is materialized and its size measured. If it fits within `broadcast_bytes` (by default the
    session's threshold), it is broadcast to avoid shuffling `rows`. Otherwise hot keys are salted; see
    `salt_hot_keys` for `spread_by` and `tallies`.
    """
    materialized, size_bytes = _materialize_with_size(table)
    if _can_broadcast(rows.sparkSession, size_bytes, broadcast_bytes):
        return rows.join(broadcast(materialized), list(keys), how)
    return salted_join(rows, materialized, keys, how, spread_by, tallies)


def prepare_lookup_table(
    table: DataFrame, broadcast_bytes: int = LOOKUP_BROADCAST_BYTES
) -> DataFrame:
    """Materialize and hint `table` for a join on unskewed keys whose other side is expensive to shuffle.

    It is broadcast if its size is at most `broadcast_bytes` and broadcasts are enabled for the session.
    Otherwise the join is a sort-merge join.
    """
    materialized, size_bytes = _materialize_with_size(table)
    return materialized.hint(
        "broadcast"
        if _can_broadcast(table.sparkSession, size_bytes, broadcast_bytes)
        else "merge"
    )


def materialize_and_check_broadcast(
    table: DataFrame, broadcast_bytes: int = LOOKUP_BROADCAST_BYTES
) -> tuple[DataFrame, bool]:
    """Return the materialized `table` and whether `lookup_join` would broadcast it given `broadcast_bytes`."""
    materialized, size_bytes = _materialize_with_size(table)
    return materialized, _can_broadcast(table.sparkSession, size_bytes, broadcast_bytes)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Run a salted shuffle join that distributes each key of `rows` across tasks in proportion to its row count."""
    salted_rows, replicated_table = salt_hot_keys(rows, table, keys, spread_by, tallies)
    return salted_rows.join(replicated_table.hint("merge"), [*keys, SALT], how).drop(
        SALT
    )


def salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    tallies: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT` to both sides, splitting hot keys in `rows` and replicating their `table` rows for each salt.

    The target chunk size is a fraction of a partition, so two chunks hashing to the same partition cause little
    skew. Only keys larger than one chunk are split. There are fewer such keys than chunks, which bounds both
    the hot key list and the replication of their table rows.

    The salt is deterministic, so a retried task assigns each row the same salt. `spread_by` names a few columns
    that vary within a key; hashing only those preserves predicate pushdown and column pruning. Without it the
    salt hashes the whole row and its partition id, which also separates exact duplicates across partitions.
    Pass `tallies`, the keys with their row `count`, to skip the counting pass.
    """
    num_buckets = _salt_bucket_count(
        rows.select(*keys, lit(1).alias("count")) if tallies is None else tallies, keys
    )
    row_hash = (
        xxhash64(*spread_by)
        if spread_by
        else xxhash64(*rows.columns, spark_partition_id())
    )
    salt_values = explode(sequence(lit(0).cast("bigint"), num_buckets - 1))
    return rows.withColumn(SALT, pmod(row_hash, num_buckets)), table.withColumn(
        SALT, salt_values
    )


def _salt_bucket_count(tallies: DataFrame, keys: Sequence[str]) -> Column:
    """Return the salt bucket count for a row's key: the number of chunks it fills, rounded up to a power of two."""
    num_chunks = CHUNKS_PER_PARTITION * get_shuffle_partitions(tallies.sparkSession)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    counts = (
        tallies.selectExpr(f"{key_hash} AS key", "count")
        .rollup("key")
        .agg(F.sum("count").alias("count"))
    )
    top_counts = dict(counts.orderBy(desc("count"), "key").head(num_chunks + 1))
    total = top_counts.pop(None, 0)
    keys_by_exponent = defaultdict(list)
    for key, count in top_counts.items():
        if exponent := (
            min(count, math.ceil(count * num_chunks / total)) - 1
        ).bit_length():
            keys_by_exponent[exponent].append(f"{key}L")
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hot_keys)}) THEN {2**exponent}"
        for exponent, hot_keys in keys_by_exponent.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else lit(1)


def _materialize_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `table` and estimate its size in bytes from the rows, as compressed files can be far smaller."""
    row_bytes = sum(
        map(_estimate_field_bytes, table.schema), lit(WORD_BYTES).cast("bigint")
    )
    materialized = materialize(table)
    size_bytes = materialized.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    return materialized.coalesce(size_bytes // BYTES_PER_TASK + 1), size_bytes


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return zeroifnull(octet_length(field.name)) + 2 * WORD_BYTES
    if isinstance(field.dataType, AtomicType):
        return lit(WORD_BYTES)
    raise TypeError(
        f"a lookup table must be flat, but {field.name} is {field.dataType.simpleString()}"
    )


def _can_broadcast(spark: SparkSession, size_bytes: int, max_bytes: int | None) -> bool:
    threshold = _broadcast_threshold(spark)
    return threshold >= 0 and size_bytes <= (
        threshold if max_bytes is None else max_bytes
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(prefix or " ")
