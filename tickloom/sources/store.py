"""Idempotent table overwrites, appends and upserts, so that an interrupted job can be safely rerun.

Each table assumes a single writer at a time. Nothing is deleted here because readers may still be using a
superseded folder. Cleanup is left to a retention policy, which can use `find_superseded_folders`.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from itertools import groupby
from posixpath import dirname

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tickloom.session import create_small_dataframe
from tickloom.sources.files import Folder

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"

_UNPARTITIONED = ""
_VERSION_PATTERN = "v" + "[0-9]" * 8


def table_writer(df: DataFrame, partition_by: str | None = None) -> DataFrameWriter:
    """Return a writer that creates a `_SUCCESS` marker on completion, regardless of the cluster default.

    Partitioned output is rebalanced, so a small partition produces one file and a large one is split across tasks.
    """
    writer = (
        df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else df.write
    )
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def _validate_load_id(load_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_-]+", load_id):
        raise ValueError(
            f"a load id holds only letters, digits, '_' and '-', not {load_id!r}"
        )
    return load_id


class VersionedDataset:
    """A dataset that is fully replaced by writing a new version folder. The latest completed version is current.

    Overwriting in place would leave readers without data during a rebuild or after a failed one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def next_path(self) -> str:
        """Return the path for the next version, numbered after all completed and abandoned versions."""
        latest_version = self._folder.last_name(_VERSION_PATTERN) or "v0"
        return f"{self._folder.path}/v{int(latest_version[1:]) + 1:08d}"

    def current_path(self) -> str | None:
        """Return the path of the latest completed version, or None if there is none."""
        latest_marker = self._folder.last_name(f"{_VERSION_PATTERN}/{SUCCESS_MARKER}")
        return latest_marker and f"{self._folder.path}/{dirname(latest_marker)}"


class AppendTable:
    """An append-only table with one folder per load.

    Any Parquet reader can read its path, but only `read` excludes partially published loads.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, path)

    def has_load(self, load_id: str) -> bool:
        """Return whether the load has completed."""
        return self._folder.exists(
            f"load_id={_validate_load_id(load_id)}/{SUCCESS_MARKER}"
        )

    def has_begun(self, load_id: str) -> bool:
        """Return whether the load has been at least partially published."""
        return self._folder.exists(f"load_id={_validate_load_id(load_id)}")

    def is_loaded(self) -> bool:
        """Return whether any load has completed, even an empty one."""
        return self._folder.last_name(f"load_id=*/{SUCCESS_MARKER}") is not None

    def loads(self) -> list[str]:
        """Return the IDs of all completed loads."""
        return [
            dirname(name).removeprefix("load_id=")
            for name in self._folder.names(f"load_id=*/{SUCCESS_MARKER}")
        ]

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append a load unless it has already completed.

        The load is written to a hidden staging folder and then moved into the table. An interrupted move is
        resumed without rewriting the data, so streaming readers never see the same rows in two files.
        """
        if self.has_load(load_id):
            log.info("%s already has load %s", self._folder.path, load_id)
            return
        staging = VersionedDataset(
            self._spark, f"{self._folder.path}/_attempts/{load_id}"
        )
        if staging.current_path() is None:
            table_writer(df).parquet(staging.next_path())
        Folder(self._spark, staging.current_path()).move_into(
            self._load_path(load_id), ["part-*", SUCCESS_MARKER]
        )
        log.info("appended load %s to %s", load_id, self._folder.path)

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read one or all completed loads. If none match, return an empty DataFrame, or raise if no schema is set."""
        load_ids = [load_id] * self.has_load(load_id) if load_id else self.loads()
        if load_ids:
            reader = (
                self._spark.read.schema(self._schema)
                if self._schema
                else self._spark.read
            )
            return reader.parquet(*map(self._load_path, load_ids))
        if not self._schema:
            raise FileNotFoundError(f"{self._folder.path} has no such finished load")
        return create_small_dataframe(self._spark, [], self._schema)

    def _load_path(self, load_id: str) -> str:
        return f"{self._folder.path}/load_id={_validate_load_id(load_id)}"


class MergeTable:
    """A table whose date partitions can be rewritten safely while they are being read.

    A plain Parquet write cannot overwrite its own input, and an interrupted overwrite loses rows. Each load
    therefore writes its changed partitions to a new folder, then publishes a small commit file listing the
    folders of every partition. Until that file exists, readers see the previous version.

    Dates are passed as ISO strings because a malformed quote can have a date outside Python's supported range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._date_column = date_column
        self._data = Folder(spark, f"{path}/data")
        self._commits = Folder(spark, f"{path}/commits")

    def has_load(self, load_id: str) -> bool:
        """Return whether the load has been committed."""
        return (
            self._commits.last_name(f"*.{_validate_load_id(load_id)}.json") is not None
        )

    def version(self) -> int:
        """Return the table version, which is the number of committed loads."""
        return _read_latest_commit(self._commits)[0]

    def dates(self, since: str = "") -> list[str]:
        """Return the dates of non-empty partitions on or after `since`."""
        return sorted(
            day for day in _read_latest_commit(self._commits)[1] if day >= since
        )

    def dates_touched_by(self, df: DataFrame) -> list[str]:
        """Return the existing partition dates that appear in `df`. Distinct dates are few enough to collect."""
        existing_dates = self.dates()
        if not existing_dates:
            return []
        dates_df = (
            df.select(self._date_column)
            .distinct()
            .selectExpr(f"string({self._date_column})")
        )
        return sorted(
            {day for (day,) in dates_df.collect()}.intersection(existing_dates)
        )

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read committed rows, optionally limited to `dates`. Other partitions are pruned before file listing."""
        partitions = _read_latest_commit(self._commits)[1]
        paths = [
            f"{self._data.path}/{folder}"
            for key in _select_partition_keys(dates, partitions)
            for folder in partitions[key]
        ]
        if not paths:
            return create_small_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._data.path
        )
        return reader.parquet(*paths).select(self._columns)

    def commit(
        self, df: DataFrame, load_id: str, replacing: Collection[str] | None = None
    ) -> None:
        """Atomically drop the date partitions in `replacing` (all by default) and add the rows of `df`."""
        if self.has_load(load_id):
            return
        version, partitions = _read_latest_commit(self._commits)
        for key in _select_partition_keys(replacing, partitions):
            del partitions[key]
        for key, folder in self._write(df, version + 1).items():
            partitions.setdefault(key, []).append(folder)
        if self.version() != version:
            raise RuntimeError(
                f"another job wrote to {self._data.path} during load {load_id}"
            )
        self._commits.publish_text(
            f"{version + 1:012d}.{load_id}.json", json.dumps(partitions)
        )
        log.info(
            "committed load %s as version %d in %s",
            load_id,
            version + 1,
            self._commits.path,
        )

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append rows without modifying existing data."""
        self.commit(df, load_id, replacing=[])

    def merge(
        self, df: DataFrame, load_id: str, fold: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert `df`. `fold` reduces the union of the new rows and the affected partitions to one row per key."""
        if self.has_load(load_id):
            return
        affected_dates = self.dates_touched_by(df) if self._date_column else None
        self.commit(
            fold(df.select(self._columns).unionByName(self.read(affected_dates))),
            load_id,
            affected_dates,
        )

    def _write(self, df: DataFrame, version: int) -> dict[str, str]:
        """Write to a new folder, and return the subfolder of each partition."""
        write_dir = f"write=v{version}-{uuid.uuid4().hex[:12]}"
        table_writer(df.select(self._columns), self._date_column).parquet(
            f"{self._data.path}/{write_dir}"
        )
        if not self._date_column:
            return {_UNPARTITIONED: write_dir}
        return {
            folder.rpartition("=")[2]: folder
            for folder in self._data.names(f"{write_dir}/{self._date_column}=*")
        }


def find_superseded_folders(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the paths of old versions and replaced partitions for all tables up to two levels below `root`."""
    root_folder = Folder(spark, root)
    for table_glob in ("*", "*/*"):
        for table, versions in groupby(
            root_folder.names(f"{table_glob}/{_VERSION_PATTERN}"), dirname
        ):
            current_path = (
                VersionedDataset(spark, f"{root_folder.path}/{table}").current_path()
                or ""
            )
            yield from (
                path
                for name in versions
                if (path := f"{root_folder.path}/{name}") < current_path
            )
        for commits_dir in root_folder.names(f"{table_glob}/commits"):
            _, partitions = _read_latest_commit(
                Folder(spark, f"{root_folder.path}/{commits_dir}")
            )
            referenced_dirs = {
                name
                for folders in partitions.values()
                for folder in folders
                for name in (folder, dirname(folder))
            }
            data_folder = Folder(
                spark, f"{root_folder.path}/{dirname(commits_dir)}/data"
            )
            for write_dir in data_folder.names("write=*"):
                folders = (
                    data_folder.names(f"{write_dir}/*=*")
                    if write_dir in referenced_dirs
                    else [write_dir]
                )
                yield from (
                    f"{data_folder.path}/{folder}"
                    for folder in folders
                    if folder not in referenced_dirs
                )


def _read_latest_commit(commits_folder: Folder) -> tuple[int, dict[str, list[str]]]:
    """Return the latest commit's version number and its mapping of partition keys to folders."""
    name = commits_folder.last_name("*.json")
    return (
        (int(name.split(".")[0]), json.loads(commits_folder.read_text(name)))
        if name
        else (0, {})
    )


def _select_partition_keys(
    dates: Collection[str] | None, partitions: dict[str, list[str]]
) -> list[str]:
    return (
        list(partitions)
        if dates is None
        else [day for day in dates if day in partitions]
    )
