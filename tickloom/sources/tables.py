"""Readers for input tables. Each table is a single file or a folder at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import Folder
from tickloom.sources.schemas import TABLES

# Process a large backlog in micro-batches of this size to limit reprocessing after a failure and keep state bounded.
BATCH_BYTES = 256 * 1024**3


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    schema = TABLES[name]
    return (
        spark.read.schema(schema)
        .parquet(f"{data_dir}/{name}.parquet")
        .selectExpr(*schema.names)
    )


def table_sql_identifier(data_dir: str, name: str) -> str:
    """Return the table's path-based Spark SQL identifier."""
    return f"parquet.`{str(data_dir).replace('`', '``')}/{name}.parquet`"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream. The table need not exist yet, but `data_dir` must."""
    if not Folder(spark, data_dir).exists():
        raise FileNotFoundError(f"there is no folder {data_dir}")
    # By default, Spark skips files more than a week older than the newest one, which would drop backfilled data.
    reader = spark.readStream.schema(TABLES[name]).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    trigger_limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", BATCH_BYTES)
    )
    # The file stream source rejects a plain path to a single file but accepts a glob, which also matches a folder.
    return reader.option(*trigger_limit).parquet(f"{data_dir}/{{{name}.parquet}}")
