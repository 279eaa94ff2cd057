"""Test hash distribution on a skewed corpus where a third of the rows are identical."""

from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit

from tests.comparison import physical_plan, sorted_rows
from tests.llm.corpus import documents
from tickloom.llm import scatter as scattering
from tickloom.llm.scatter import hash_records
from tickloom.llm.sharding import shuffle_into_shards

ROWS = [
    *[(None, None)] * 1000,
    (1, "twice"),
    (1, "twice"),
    *((doc_id, "text") for doc_id in range(2, 2000)),
]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_hot_key_is_distributed_evenly_without_losing_rows(
    spark, settings, monkeypatch, threshold
):
    settings("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr(scattering, "COPIES_AT_ONCE", 64)
    docs_df = documents(spark, ROWS).withColumn("copy", create_map(lit("own"), lit(1)))
    baseline, repartitioned = (
        hash_records(
            docs_df.repartition(num_partitions), 0, flood_bytes=1000, record_bytes=10
        )
        for num_partitions in (1, 7)
    )
    assert (baseline.rows, baseline.size) == (
        3000,
        sum(len(text or "") + 10 for _, text in ROWS),
    )

    actual = sorted_rows(
        baseline.records.select(
            "hash", "record.doc_id", "record.text", "record.copy.own"
        )
    )
    assert Counter(row[1:] for row in actual) == Counter((*row, 1) for row in ROWS)
    assert len({row[0] for row in actual}) == len(ROWS) - 1
    assert max(Counter(row[0] % 10 for row in actual).values()) < 360
    assert sorted_rows(repartitioned.records, "hash") == [row[:1] for row in actual]


def test_hot_key_is_balanced_across_shards(spark):
    shuffled_df = shuffle_into_shards(documents(spark, ROWS), 4, bucket_bytes=20_000)
    assignments = sorted_rows(shuffled_df, "shard", "slot", "doc_id")
    assert [assignment[:2] for assignment in assignments] == [
        divmod(index, 750) for index in range(3000)
    ]
    hot_key_counts = Counter(
        shard for shard, _, doc_id in assignments if doc_id is None
    )
    assert all(200 < hot_key_counts[shard] < 300 for shard in range(4))
    assert "Python" not in physical_plan(shuffled_df)
