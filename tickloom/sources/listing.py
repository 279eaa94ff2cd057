"""List and open files on executors, for folders with too many files for Spark's file index."""

import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from tickloom.session import (
    materialize,
    ship_package,
    get_shuffle_partitions,
    create_small_dataframe,
)

ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` and `length` of all files under `folder`, an absolute path with a URI scheme.

    Hidden and empty files are skipped, as in Spark's readers. Folders at the same depth are listed in parallel.
    """
    ship_package(spark)
    folders = create_small_dataframe(spark, [(folder,)], "path string")
    folder_count = 1
    files_by_depth = []
    while folder_count:
        folders = folders.repartition(min(folder_count, get_shuffle_partitions(spark)))
        entries = materialize(
            folders.mapInArrow(_list_children, "path string, length bigint")
        )
        files_by_depth.append(entries.filter("length > 0"))
        folders = entries.filter("length IS NULL")
        folder_count = folders.count()
    return reduce(DataFrame.union, files_by_depth)


def open_file(path: str) -> pa.NativeFile:
    """Open a listed file for reading."""
    folder, _, name = path.rpartition("/")
    file_system, fs_path = _locate(folder)
    return file_system.open_input_file(f"{fs_path}/{name}")


@lru_cache
def _locate(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe=":/@"))


def _list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the direct children of the given folders. Subfolders have a null `length`."""
    entries = (
        (
            f"{folder.rstrip('/')}/{entry.base_name}",
            entry.size if entry.is_file else None,
        )
        for batch in batches
        for folder in batch["path"].to_pylist()
        for entry in _iter_folder_entries(folder)
        if entry.type in (FileType.File, FileType.Directory)
        and not _is_hidden(entry.base_name)
    )
    while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
        paths, lengths = zip(*chunk)
        yield pa.record_batch({"path": paths, "length": pa.array(lengths, pa.int64())})


def _iter_folder_entries(folder: str) -> Iterator[FileInfo]:
    """Yield a folder's entries. Local paths use `os.scandir` because Arrow loads the whole listing into memory."""
    file_system, fs_path = _locate(folder)
    if isinstance(file_system, LocalFileSystem):
        with os.scandir(fs_path.encode()) as entries:
            yield from (
                file_system.get_file_info(entry.path.decode(errors="replace"))
                for entry in entries
            )
    else:
        yield from file_system.get_file_info(FileSelector(fs_path))


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or name.endswith("._COPYING_")
        or (name.startswith("_") and "=" not in name)
    )
