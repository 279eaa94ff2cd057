"""Apply array functions to sorted groups, for the few recurrences that window functions cannot express."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.session import ship_package

GroupFunction = Callable[[Iterator[pa.RecordBatch]], Sequence[Sequence]]


def apply_to_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    func: GroupFunction,
    output_ddl: str,
) -> DataFrame:
    """Apply `func` to each non-null key's `columns`, passed as Arrow batches sorted by the first column.

    `func` returns one array per column in `output_ddl`; the result has the keys followed by these columns. Spark
    sorts the rows, so unlike `applyInPandas` this holds a whole group in memory only if `func` does.
    """
    num_keys = len(keys)
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, keyed_batches in groupby(
            _split_batches_by_key(batches, num_keys), itemgetter(0)
        ):
            results = func(map(itemgetter(1), keyed_batches))
            if num_rows := len(results[0]):
                yield pa.record_batch(
                    [*(pa.repeat(value, num_rows) for value in key), *results],
                    schema=arrow_schema,
                )

    ship_package(df.sparkSession)
    sorted_df = (
        df.select(*keys, *columns)
        .repartition(*keys)
        .sortWithinPartitions(*keys, columns[0])
    )
    return sorted_df.mapInArrow(process_partition, schema)


def batches_to_arrays(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """Concatenate a group's batches into one NumPy array per column."""
    return [column.to_numpy() for column in pa.Table.from_batches(batches).columns]


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], num_keys: int
) -> Iterator[tuple[list[pa.Scalar], pa.RecordBatch]]:
    for batch in batches:
        keys, values = batch.columns[:num_keys], batch.select(
            range(num_keys, batch.num_columns)
        )
        key_changed = np.any(
            [
                pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
                for key in keys
            ],
            axis=0,
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(key_changed) + 1, batch.num_rows]
        ):
            yield [key[start] for key in keys], values[start:stop]
