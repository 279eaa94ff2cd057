"""Seeded row hashing that distributes a corpus evenly despite duplicate rows. Uses only built-in expressions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tickloom.llm.texts import text_or_empty
from tickloom.operators.joins import lookup_join
from tickloom.session import get_shuffle_partitions

COPIES_AT_ONCE = 2**16


class HashedRecords(NamedTuple):
    """Hashed rows (`hash` and the struct `record`), with the row count `rows` and the total `size` in bytes."""

    records: DataFrame
    rows: int
    size: int


def hash_records(
    docs: DataFrame, seed: int, flood_bytes: int, record_bytes: int
) -> HashedRecords:
    """Hash each row by id and text. Row size is estimated as the text's byte length plus `record_bytes`.

    Rows with the same id and text share a hash unless their total size exceeds `flood_bytes`, as can happen
    with empty rows from a failed crawl. Such hot keys are salted so that each row gets its own hash. Hashes
    do not depend on the partitioning or order of `docs`, so task retries are deterministic.
    """
    records = docs.select(
        xxhash64(lit(seed), "doc_id", "text").alias("hash"), struct("*").alias("record")
    )
    total_bytes = F.sum(
        octet_length(text_or_empty("record.text")).cast("long") + record_bytes
    )
    key_stats = records.groupBy("hash").agg(
        count("*").alias("rows"), total_bytes.alias("size")
    )
    key_stats = key_stats.withColumn(
        "flood", (col("rows") > 1) & (col("size") > flood_bytes)
    )
    n_rows, total_bytes, n_hot_keys = key_stats.agg(
        F.sum("rows"), F.sum("size"), count_if("flood")
    ).first()
    if n_hot_keys:
        records = _salt_hot_keys(
            records, key_stats.filter("flood").select("hash", "flood")
        )
    return HashedRecords(records, n_rows or 0, total_bytes or 0)


def _salt_hot_keys(records: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Give each row of a hot key its own hash.

    Duplicates are indistinguishable, so they are counted before the shuffle and regenerated with an index as salt.
    """
    with_origin = records.withColumn("origin", spark_partition_id())
    flagged = lookup_join(with_origin, hot_keys, ["hash"], "left", spread_by=["origin"])
    duplicate_counts = flagged.filter("flood").groupBy("hash", "record").count()
    max_salt = col("count") - 1
    chunks = duplicate_counts.withColumn(
        "copy", explode(sequence(lit(0), max_salt, lit(COPIES_AT_ONCE)))
    )
    chunks = chunks.withColumn(
        "hash", xxhash64("hash", to_json("record", {"timeZone": "UTC"}), "copy")
    )
    salted = chunks.repartition(
        get_shuffle_partitions(records.sparkSession), "hash"
    ).withColumn(
        "copy",
        explode(sequence("copy", least(col("copy") + COPIES_AT_ONCE - 1, max_salt))),
    )
    unsalted = flagged.filter("flood IS NULL").select("hash", "record")
    return unsalted.union(salted.select(xxhash64("hash", "copy"), "record"))
