"""Identify superseded table data for retention cleanup."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import create_small_dataframe
from tickloom.sources.store import find_superseded_folders


def list_superseded_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the folders under an output directory that are not referenced by any table's current version.

    Jobs never delete data, because readers may still be using an earlier version. Run this between loads, and
    let a retention policy remove the folders once those readers have finished.
    """
    return create_small_dataframe(
        spark,
        [(folder,) for folder in find_superseded_folders(spark, data_dir)],
        "folder string",
    )
