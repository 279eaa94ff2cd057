"""Read archived exchange-rate files with inconsistent schemas.

A loader that infers types per payload stores `rates` as a struct with one field per currency, typed as an integer
when the rate is a whole number. Spark's Parquet reader can neither merge nor widen such schemas. Instead, tasks
read only the Parquet footers, files are grouped by compatible schema, and Spark scans each group with the union
of its columns.

Planning such a scan costs a task and a few kilobytes per path, about the size of a one-row file. Small files are
therefore decoded directly in tasks, unless there are only a few. Spark casts the values in both cases.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    expr,
    inline_outer,
    lit,
    replace,
    substring_index,
    timestamp_micros,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.clock import from_wall_clock
from tickloom.session import (
    materialize,
    ship_package,
    create_small_dataframe,
    new_scratch_path,
)
from tickloom.sources.files import Folder
from tickloom.sources.listing import list_files, open_file

LONG_RATES_SCHEMA = "file_name string, create_at_bi timestamp, timestamp bigint, base string, currency string, rate double"
FILES_PER_SCAN = 1_000
FILES_PER_TASK = 1_000
SMALL_FILE_BYTES = 2**20
SNAPSHOTS_PER_BATCH = 500
# Up to this many paths, Spark plans a scan without launching a listing task per path.
FEW_FILES = 32

_HEADER_COLUMNS = ("create_at_bi", "timestamp", "base")
_RATE_PREFIX = "rates."
_VOID, _NANOS = "void", "nanoseconds"
_DOUBLE = pa.float64()
_SPARK_TYPES = {
    "INT32": "int",
    "INT64": "bigint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BYTE_ARRAY": "string",
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    _NANOS: pa.int64(),
}
# Each header field has one column per source type; a decoded snapshot populates the one matching its file.
_DECODED_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "currencies": pa.list_(pa.string()),
        "rates": pa.list_(pa.float64()),
    }
    | {
        f"{name}_{type_name}": arrow_type
        for name in _HEADER_COLUMNS
        for type_name, arrow_type in _ARROW_TYPES.items()
    }
)

# Hadoop's default local file system looks up a checksum file for each file, which fails if the name contains a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Prevent Spark from treating brackets or asterisks in file names as glob patterns.
_NO_GLOB_OPTIONS = {"__globPaths__": "false"}

# Maps each lowercase column name to its original name and type.
_Columns = dict[str, tuple[str, str]]


@dataclass
class _SnapshotChunk:
    """Consecutive rows of a file, with its `_DECODED_SCHEMA` header columns and its rates in column-major order."""

    file_name: str
    count: int
    header: dict[str, pa.Array]
    currencies: list[str]
    rates: pa.Array


def read_fx_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per snapshot and non-null rate from all non-hidden files under `archive_dir`."""
    return read_snapshot_files(spark, archive_dir).where("rate IS NOT NULL")


def read_snapshot_files(
    spark: SparkSession, archive_dir: str, file_names: DataFrame | None = None
) -> DataFrame:
    """Like `read_fx_archive`, but keep one row per snapshot without rates and optionally filter by `file_names`.

    The archive is listed once on the executors, and the files are loaded into a table in the shared scratch folder.
    Only the paths of large files and of at most `FEW_FILES` small files are collected, in bounded batches.
    """
    ship_package(spark)
    files = _list_archive_files(spark, archive_dir).withColumn(
        "file_name", substring_index("path", "/", -1)
    )
    if file_names is not None:
        files = files.join(file_names, "file_name", "left_semi")
    files = materialize(files.hint("rebalance"))
    is_small = col("length") < SMALL_FILE_BYTES
    file_count, small_file_count = files.agg(F.count("*"), count_if(is_small)).first()
    if not file_count:
        return create_small_dataframe(spark, [], LONG_RATES_SCHEMA)

    scratch_path = new_scratch_path(spark, "fx-rates")
    if small_file_count > FEW_FILES:
        _read_in_tasks(_spread(files.where(is_small), small_file_count)).write.parquet(
            scratch_path
        )
        files = files.where(~is_small)
        file_count = file_count - small_file_count
    if file_count:
        for rates in _scan_file_batches(spark, archive_dir, _spread(files, file_count)):
            rates.hint("rebalance").write.mode("append").parquet(scratch_path)
    return spark.read.schema(LONG_RATES_SCHEMA).parquet(scratch_path)


def _list_archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each file's `path` and `length`. Globs, single files and invalid paths are delegated to Spark."""
    archive = Folder(spark, archive_dir)
    if archive.is_folder():
        return list_files(spark, archive.path)
    return (
        _create_reader(spark, archive_dir)
        .format("binaryFile")
        .load(archive_dir)
        .select("path", "length")
    )


def _spread(files: DataFrame, file_count: int) -> DataFrame:
    """Repartition by file count, since the size of a path does not reflect the cost of opening the file."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(
        max(min(file_count, parallelism), math.ceil(file_count / FILES_PER_TASK))
    )


def _scan_file_batches(
    spark: SparkSession, archive_dir: str, files: DataFrame
) -> Iterator[DataFrame]:
    """Yield a DataFrame of rates for each batch of files with compatible schemas."""
    files = materialize(
        files.select(
            "path", arrow_udf(_read_file_schemas, "string")("path").alias("layout")
        )
    )
    counts_by_schema = dict(files.groupBy("layout").count().collect())
    groups, group_ids = _group_compatible_schemas(sorted(counts_by_schema))
    grouped_files = files.join(
        broadcast(
            create_small_dataframe(
                spark, group_ids.items(), "layout string, number int"
            )
        ),
        "layout",
    )
    for group_id, paths in _iter_path_batches(
        grouped_files.select("number", "path"), sum(counts_by_schema.values())
    ):
        yield _scan(spark, archive_dir, groups[group_id], paths)


def _group_compatible_schemas(
    schemas: list[str],
) -> tuple[list[_Columns], dict[str, int]]:
    """Group compatible JSON-encoded schemas, returning each group's merged columns and each schema's group ID."""
    groups: list[_Columns] = []
    group_ids = {}
    for schema_json in schemas:
        columns = {
            name.lower(): (name, type_name)
            for name, type_name in json.loads(schema_json).items()
        }
        compatible_ids = (
            group_id
            for group_id, group in enumerate(groups)
            if group | columns == columns | group
        )
        group_ids[schema_json] = group_id = next(compatible_ids, len(groups))
        if group_id == len(groups):
            groups.append({})
        groups[group_id] |= columns
    return groups, group_ids


def _iter_path_batches(
    files: DataFrame, file_count: int
) -> Iterator[tuple[int, list[str]]]:
    """Yield `(group_id, paths)` batches of at most `FILES_PER_SCAN` paths, fetching about that many at a time."""
    partitioned_files = files.repartitionByRange(
        math.ceil(file_count / FILES_PER_SCAN), "number", "path"
    )
    rows = partitioned_files.sortWithinPartitions("number", "path").toLocalIterator()
    for group_id, group_rows in groupby(rows, lambda row: row.number):
        while paths := [row.path for row in islice(group_rows, FILES_PER_SCAN)]:
            yield group_id, paths


def _create_reader(spark: SparkSession, archive_dir: str) -> DataFrameReader:
    is_local = urlparse(Folder(spark, archive_dir).path).scheme == "file"
    return spark.read.options(
        recursiveFileLookup=True, **_NO_CHECKSUM_OPTIONS if is_local else {}
    )


def _file_name() -> Column:
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def _read_file_schemas(paths: pa.Array) -> pa.Array:
    def read_schema_json(path: str) -> str:
        with open_file(path) as file:
            return json.dumps(
                _extract_column_types(pq.read_metadata(file).schema), sort_keys=True
            )

    return pa.array(map(read_schema_json, paths.to_pylist()), pa.string())


def _extract_column_types(columns: pq.ParquetSchema) -> dict[str, str]:
    column_types = {
        column.path: _kind(column)
        for column in columns
        if column.path.split(".")[0] in (*_HEADER_COLUMNS, "rates")
    }
    if any(name.startswith(_RATE_PREFIX) for name in column_types):
        column_types["rates"] = "record"
    return column_types


def _kind(column: pq.ColumnSchema) -> str:
    logical_type = column.logical_type
    if logical_type.type == "UNKNOWN":
        return _VOID
    if logical_type.type == "TIMESTAMP" or column.physical_type == "INT96":
        return _NANOS if _NANOS in logical_type.to_json() else "timestamp"
    return _SPARK_TYPES[column.physical_type]


def _scan(
    spark: SparkSession, archive_dir: str, group: _Columns, paths: list[str]
) -> DataFrame:
    column_types = {
        name: type_name for name, type_name in group.values() if type_name != _VOID
    }
    if _NANOS in column_types.values():
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    currencies = [
        name.removeprefix(_RATE_PREFIX)
        for name in column_types
        if name.startswith(_RATE_PREFIX)
    ]
    rates_ddl = ", ".join(
        f"`{currency.replace('`', '``')}`: {column_types[_RATE_PREFIX + currency]}"
        for currency in currencies
    )
    columns = [
        f"{name} {column_types[name].replace(_NANOS, 'bigint')}"
        for name in _HEADER_COLUMNS
        if name in column_types
    ]
    columns += [f"rates struct<{rates_ddl}>"] if currencies else []
    schema = StructType.fromDDL(f"struct<{', '.join(columns)}>")
    snapshots = (
        _create_reader(spark, archive_dir)
        .options(**_NO_GLOB_OPTIONS)
        .schema(schema)
        .parquet(*paths)
    )
    header = [
        _cast_header_column(
            name,
            column_types.get(name),
            col(name) if name in column_types else lit(None),
        )
        for name in _HEADER_COLUMNS
    ]
    rates = expr("array(rates.*)" if currencies else "array()").cast("array<double>")
    return _explode_rates(
        snapshots.select("*", _file_name()),
        header,
        lit(currencies).cast("array<string>"),
        rates,
    )


def _read_in_tasks(files: DataFrame) -> DataFrame:
    snapshots = files.mapInArrow(_decode_files, from_arrow_schema(_DECODED_SCHEMA))
    header = [
        coalesce(
            *(
                _cast_header_column(name, type_name, col(f"{name}_{type_name}"))
                for type_name in _ARROW_TYPES
            )
        )
        for name in _HEADER_COLUMNS
    ]
    return _explode_rates(snapshots, header, col("currencies"), col("rates"))


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode files into batches of snapshots, buffering across files to avoid single-row batches."""
    chunks, row_count = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        for chunk in _read_snapshot_chunks(file["file_name"], file["path"]):
            chunks.append(chunk)
            row_count += chunk.count
            if row_count >= SNAPSHOTS_PER_BATCH:
                yield _concat_chunks(chunks)
                chunks, row_count = [], 0
    if chunks:
        yield _concat_chunks(chunks)


def _read_snapshot_chunks(file_name: str, path: str) -> Iterator[_SnapshotChunk]:
    """Read a small file in chunks. There is one column per currency, so per-column work is kept to a minimum."""
    reader = pq.ParquetReader()
    with open_file(path) as source:
        reader.open(source.read_buffer(), coerce_int96_timestamp_unit="us")
    names = map(".".join, reader.column_paths)
    selected_columns = {
        index: name
        for index, name in enumerate(names)
        if name.startswith(_RATE_PREFIX) or name in _HEADER_COLUMNS
    }
    for batch in reader.iter_batches(
        SNAPSHOTS_PER_BATCH,
        range(reader.num_row_groups),
        list(selected_columns),
        use_threads=False,
    ):
        header, rates = {}, {}
        for (index, name), values in zip(
            selected_columns.items(), _iter_leaf_columns(batch), strict=True
        ):
            type_name = (
                "double"
                if values.type == _DOUBLE
                else _kind(reader.metadata.schema.column(index))
            )
            if type_name == _VOID:
                continue
            if name in _HEADER_COLUMNS:
                header[f"{name}_{type_name}"] = _cast_array(
                    values, _ARROW_TYPES[type_name]
                )
            else:
                rates[name.removeprefix(_RATE_PREFIX)] = _cast_array(values, _DOUBLE)
        column_major_rates = (
            pa.concat_arrays(rates.values()) if rates else pa.array([], _DOUBLE)
        )
        yield _SnapshotChunk(
            file_name, batch.num_rows, header, list(rates), column_major_rates
        )


def _iter_leaf_columns(batch: pa.RecordBatch) -> Iterator[pa.Array]:
    """Yield the Parquet leaf columns, flattening each struct into one array per field."""
    for column in batch.columns:
        yield from column.flatten() if pa.types.is_struct(column.type) else [column]


def _concat_chunks(chunks: list[_SnapshotChunk]) -> pa.RecordBatch:
    """Concatenate chunks into a `_DECODED_SCHEMA` batch, building each column once rather than once per file."""
    chunk_indices = np.repeat(np.arange(len(chunks)), [chunk.count for chunk in chunks])
    currencies = pa.array(
        [chunk.currencies for chunk in chunks], pa.list_(pa.string())
    ).take(chunk_indices)
    row_major_indices, offset = [], 0
    for chunk in chunks:
        row_major_indices.append(
            offset
            + np.arange(len(chunk.rates))
            .reshape(len(chunk.currencies), chunk.count)
            .T.ravel()
        )
        offset += len(chunk.rates)
    rates = pa.concat_arrays([chunk.rates for chunk in chunks]).take(
        np.concatenate(row_major_indices)
    )

    columns = {
        field.name: pa.nulls(len(chunk_indices), field.type)
        for field in _DECODED_SCHEMA
    } | {
        "file_name": pa.array([chunk.file_name for chunk in chunks], pa.string()).take(
            chunk_indices
        ),
        "currencies": currencies,
        "rates": pa.ListArray.from_arrays(currencies.offsets, rates),
    }
    for name in {name for chunk in chunks for name in chunk.header}:
        arrow_type = _DECODED_SCHEMA.field(name).type
        values = [
            (
                chunk.header[name]
                if name in chunk.header
                else pa.nulls(chunk.count, arrow_type)
            )
            for chunk in chunks
        ]
        columns[name] = pa.concat_arrays(values)
    return pa.record_batch(columns, schema=_DECODED_SCHEMA)


def _cast_array(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    return (
        values if values.type == target_type else values.cast(target_type, safe=False)
    )


def _cast_header_column(name: str, source_type: str | None, stored: Column) -> Column:
    """Cast a header column from `source_type` to its type in `LONG_RATES_SCHEMA`."""
    if name != "create_at_bi":
        return stored.cast("bigint" if name == "timestamp" else "string")
    if source_type == "string":
        return from_wall_clock(stored.cast("timestamp_ntz"), "UTC")
    if source_type == _NANOS:
        return timestamp_micros(call_function("div", stored, lit(1000)))
    return stored.cast("timestamp")


def _explode_rates(
    snapshots: DataFrame, header: list[Column], currencies: Column, rates: Column
) -> DataFrame:
    entries = arrays_zip(currencies, rates).cast(
        "array<struct<currency: string, rate: double>>"
    )
    non_null_entries = F.filter(entries, lambda entry: entry["rate"].isNotNull())
    return snapshots.withColumns(dict(zip(_HEADER_COLUMNS, header))).select(
        "file_name", *_HEADER_COLUMNS, inline_outer(non_null_entries)
    )
