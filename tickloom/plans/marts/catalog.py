"""Publish the seven models to the catalog and profile their columns for consumers."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tickloom.market import DEFAULT_AS_OF
from tickloom.plans.marts import models
from tickloom.plans.marts.build import build_marts_unchecked, publish_views
from tickloom.session import create_small_dataframe
from tickloom.sources.warehouse import MART_SCHEMA, Warehouse

DESCRIPTION = "reports/model_catalog"


def publish_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish both tick models as persistent views and the five marts as tables in schema `fact`; profile them.

    The views reflect changes to the raw tables in `data_dir`, while the marts are snapshots. Unlike other jobs,
    this one modifies the catalog even without `output_dir`.
    """
    warehouse = get_catalog_warehouse(spark, output_dir)
    publish_all_models(warehouse, data_dir, as_of)
    return describe_models(warehouse)


def get_catalog_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Return a warehouse that registers its marts in the catalog, even if it uses a scratch directory."""
    return Warehouse(spark, Warehouse.at(spark, output_dir).root)


def publish_all_models(warehouse: Warehouse, data_dir: str, as_of: datetime) -> None:
    """Create or replace all seven models."""
    publish_views(warehouse, data_dir)
    build_marts_unchecked(warehouse, data_dir, as_of)


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Write and return each model's kind and columns, with row, null and distinct counts per column.

    Models are resolved by name in a new session, so the profile includes only what consumers can see.
    """
    consumer_session = warehouse.spark.newSession()
    column_metadata, unpivoted_dfs = [], []
    for model in (*models.TICK_SOURCES, *models.MARTS):
        df = consumer_session.table(f"{MART_SCHEMA}.{model}")
        table_type = (
            "view"
            if consumer_session.catalog.getTable(f"{MART_SCHEMA}.{model}").tableType
            == "VIEW"
            else "table"
        )
        column_metadata += [(model, table_type, name) for name in df.columns]
        unpivoted_dfs.append(_unpivot_as_strings(df).withColumn("model", lit(model)))
    value_counts = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("model", "column_name", "value")
        .count()
    )
    column_stats = value_counts.groupBy("model", "column_name").agg(
        F.sum("count").alias("row_count"),
        expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
        count("value").alias("distinct_count"),
    )
    metadata_df = create_small_dataframe(
        consumer_session,
        column_metadata,
        "model string, kind string, column_name string",
    )
    profile_df = metadata_df.join(
        column_stats, ["model", "column_name"], "left"
    ).fillna(0)
    return warehouse.replace(
        DESCRIPTION, profile_df.select(*metadata_df.columns, *column_stats.columns[2:])
    )


def _unpivot_as_strings(df: DataFrame) -> DataFrame:
    """Unpivot all columns into (`column_name`, `value`) strings. Adding zero normalizes -0.0 to 0.0."""
    string_cols = (
        (col(name) + 0.0 if dtype == "double" else col(name)).cast("string")
        for name, dtype in df.dtypes
    )
    return (
        df.select(*string_cols)
        .toDF(*df.columns)
        .unpivot([], df.columns, "column_name", "value")
    )
