"""Detect feeds that republish another feed's quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from tickloom.operators.components import connected_components
from tickloom.operators.joins import lookup_join
from tickloom.operators.overlap import find_overlap_links
from tickloom.session import materialize
from tickloom.sources.tables import scan_table

QUOTE_KEYS = ("currency", "timestamp", "price", "bid", "ask")


def relayed_feed_groups(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Group gold symbols into connected components by shared quotes, so each source is counted once.

    Two symbols are linked if they share at least `min_shared` distinct quotes. Each group is identified
    by its smallest symbol, and an unlinked symbol forms a singleton group.
    """
    raw_gold = scan_table(spark, data_dir, "raw_gold").filter("symbol IS NOT NULL")
    links = find_overlap_links(
        raw_gold.filter("price > 0")
        .select(col("symbol").alias("holder"), *QUOTE_KEYS)
        .dropna(),
        min_shared,
    )
    non_root_symbols = connected_components(links.edges).toDF("symbol", "group_symbol")
    group_sizes = non_root_symbols.groupBy("group_symbol").agg(
        (count("*") + 1).alias("group_size")
    )
    symbols = (
        materialize(raw_gold.select("symbol").distinct())
        .join(non_root_symbols, "symbol", "left")
        .join(links.counts.withColumnRenamed("holder", "symbol"), "symbol", "left")
        .withColumn("group_symbol", coalesce("group_symbol", "symbol"))
    )
    symbols_with_sizes = lookup_join(
        symbols, group_sizes, ["group_symbol"], "left"
    ).fillna({"group_size": 1, "link_count": 0})
    return symbols_with_sizes.select(
        "symbol", "group_symbol", "group_size", "link_count"
    )
