"""Exact set-overlap join that links holders with shared items, avoiding a pair explosion on hot items.

Items with few holders generate holder pairs directly, a bounded number per row. Hot items (those with many
holders) never do. Instead, holders with identical sets of hot items form a *cohort*, and overlaps are
counted between cohorts. A quote repeated by a million symbols therefore needs only one cohort. Cohorts are
compared using bitmaps of 1,024 items each, so two that share many items still produce few join rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.operators.joins import lookup_join, salted_join
from tickloom.session import materialize

HOT_ITEM_THRESHOLD = 32
BLOCK_WORDS = 16
BLOCK_ITEMS = 64 * BLOCK_WORDS
BLOCK_KEYS = ("anchor", "scale", "part", "sheet")
COHORT_PAIR_KEYS = ("cohort_a", "cohort_b")


@dataclass(frozen=True)
class Links:
    """`counts` has the `link_count` of each linked `holder`; `edges` `(a, b)` preserve the links' connectivity."""

    counts: DataFrame
    edges: DataFrame


def find_overlap_links(
    holdings: DataFrame, min_shared: int, crowd_size: int = HOT_ITEM_THRESHOLD
) -> Links:
    """Link holders that share at least `min_shared` distinct items.

    `holdings` has a `holder` column; its other columns form the composite item key. No column may be null.
    Items with more than `crowd_size` holders are treated as hot.
    """
    item_cols = [name for name in holdings.columns if name != "holder"]
    holdings = materialize(holdings.distinct())
    holder_counts = (
        holdings.groupBy(*item_cols)
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_holdings = materialize(
        lookup_join(holdings, holder_counts, item_cols, spread_by=["holder"])
    )
    hot_holdings = shared_holdings.filter(col("holders") > crowd_size)
    pairs = _count_pair_overlaps(
        shared_holdings.filter(col("holders") <= crowd_size), item_cols
    )
    if hot_holdings.isEmpty():
        return _build_direct_links(pairs.filter(col("shared") >= min_shared))

    members = materialize(_assign_cohorts(hot_holdings, item_cols))
    pairs = materialize(_with_cohorts(pairs, members))
    cohort_items = materialize(
        lookup_join(hot_holdings, members.filter("holder = cohort"), ["holder"]).drop(
            "holder"
        )
    )
    overlaps = materialize(
        _count_cohort_overlaps(cohort_items, item_cols, min_shared, also_for=pairs)
    )
    by_cohort = _build_cohort_links(
        members, overlaps.filter(col("crowded") >= min_shared)
    )
    # Exclude pairs already linked through their cohorts to avoid double counting.
    remaining_pairs = lookup_join(pairs, overlaps, COHORT_PAIR_KEYS).filter(
        col("crowded") < min_shared
    )
    direct = _build_direct_links(
        remaining_pairs.filter(col("shared") + col("crowded") >= min_shared)
    )
    counts = (
        direct.counts.union(by_cohort.counts)
        .groupBy("holder")
        .agg(F.sum("link_count").alias("link_count"))
    )
    return Links(counts, direct.edges.union(by_cohort.edges))


def _count_pair_overlaps(cold_holdings: DataFrame, item_cols: list[str]) -> DataFrame:
    """Count the items `shared` by each holder pair `a < b`, expanding each distinct holder set only once."""
    holder_sets = cold_holdings.groupBy(*item_cols).agg(
        sort_array(collect_list("holder")).alias("circle")
    )
    exploded = (
        holder_sets.groupBy("circle")
        .count()
        .select("*", posexplode("circle").alias("place", "a"))
    )
    pairs = exploded.withColumn(
        "b", explode(F.slice("circle", col("place") + 2, size("circle")))
    )
    return pairs.groupBy("a", "b").agg(F.sum("count").alias("shared"))


def _build_direct_links(pairs: DataFrame) -> Links:
    edges = materialize(pairs.select("a", "b"))
    endpoints = edges.select(explode(array("a", "b")).alias("holder"))
    return Links(endpoints.groupBy("holder").agg(count("*").alias("link_count")), edges)


def _assign_cohorts(hot_holdings: DataFrame, item_cols: list[str]) -> DataFrame:
    """Group holders by a 128-bit fingerprint of their item set, using the smallest holder as the `cohort` ID."""
    hash_sums = [
        F.sum(xxhash64(lit(seed), *item_cols).cast("decimal(38,0)")) for seed in (1, 2)
    ]
    fingerprints = hot_holdings.groupBy("holder").agg(
        concat_ws(":", count("*"), *hash_sums).alias("fingerprint")
    )
    cohort_ids = fingerprints.groupBy("fingerprint").agg(
        F.min("holder").alias("cohort")
    )
    return lookup_join(fingerprints, cohort_ids, ["fingerprint"]).select(
        "holder", "cohort"
    )


def _count_cohort_overlaps(
    items: DataFrame, item_cols: list[str], min_shared: int, also_for: DataFrame
) -> DataFrame:
    """Count shared hot items (`crowded`) for all cohort pairs that reach `min_shared` and those in `also_for`.

    The result includes both orderings and self-pairs. Candidates come from prefix filtering: an overlap of
    `min_shared` items must include one outside a cohort's `min_shared - 1` most frequent. Those most frequent
    items are therefore only checked for existing candidate pairs and never generate candidates.
    """
    frequency_window = Window.partitionBy("cohort_a").orderBy(
        desc("holders"), *item_cols
    )
    items = materialize(
        lookup_join(
            items,
            _assign_bit_positions(items, item_cols),
            item_cols,
            spread_by=["cohort"],
        )
    )
    left = items.withColumnRenamed("cohort", "cohort_a")
    right = items.withColumnRenamed("cohort", "cohort_b")
    top_items = left.withColumn("place", row_number().over(frequency_window)).filter(
        col("place") < min_shared
    )
    top_items = top_items.select("cohort_a", *item_cols)
    prefix = left.join(top_items, ["cohort_a", *item_cols], "left_anti")

    def add_overlap_counts(
        totals: DataFrame, matches: DataFrame, increment: Column
    ) -> DataFrame:
        combined = totals.union(
            matches.filter(increment > 0).select(*COHORT_PAIR_KEYS, increment)
        )
        return combined.groupBy(*COHORT_PAIR_KEYS).agg(
            F.sum("crowded").alias("crowded")
        )

    requested_pairs = also_for.select(*COHORT_PAIR_KEYS, lit(0).alias("crowded"))
    joined = salted_join(
        _build_bitmaps(prefix, "cohort_a"),
        _build_bitmaps(right, "cohort_b"),
        BLOCK_KEYS,
        spread_by=["cohort_a"],
    )
    shared_count = sum(
        expr(f"bit_count(cohort_a_{word} & cohort_b_{word})")
        for word in range(BLOCK_WORDS)
    )
    candidates = materialize(add_overlap_counts(requested_pairs, joined, shared_count))
    top_matches = salted_join(candidates, top_items, ["cohort_a"]).join(
        right, ["cohort_b", *item_cols], "left_semi"
    )
    return add_overlap_counts(candidates, top_matches, lit(1))


def _assign_bit_positions(items: DataFrame, item_cols: list[str]) -> DataFrame:
    """Assign each item a bitmap block (`BLOCK_KEYS`) and a `bit` position within it.

    Items are grouped if they have similar holder counts and the same anchor: the cohort with the fewest items
    among those holding them. Such items tend to share their other holders too. Items of a large anchor are
    hash-partitioned into parts.
    """
    with_sizes = lookup_join(
        items, items.groupBy("cohort").count(), ["cohort"], spread_by=item_cols
    )
    item_anchors = with_sizes.groupBy(*item_cols, "holders").agg(
        F.min(struct("count", "cohort")).alias("least")
    )
    partitioned = item_anchors.select(
        *item_cols,
        col("least.cohort").alias("anchor"),
        floor(log2("holders")).alias("scale"),
        pmod(xxhash64(*item_cols), ceil(col("least.count") / (16 * BLOCK_ITEMS))).alias(
            "part"
        ),
    )
    item_index = (
        row_number().over(
            Window.partitionBy("anchor", "scale", "part").orderBy(*item_cols)
        )
        - 1
    )
    return partitioned.withColumns(
        {"sheet": floor(item_index / BLOCK_ITEMS), "bit": item_index % BLOCK_ITEMS}
    )


def _build_bitmaps(items: DataFrame, cohort_col: str) -> DataFrame:
    word_aggs = (
        expr(f"bit_or(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0L))").alias(
            f"{cohort_col}_{word}"
        )
        for word in range(BLOCK_WORDS)
    )
    return items.groupBy(cohort_col, *BLOCK_KEYS).agg(*word_aggs)


def _build_cohort_links(members: DataFrame, linked_pairs: DataFrame) -> Links:
    """Link all members of linked cohorts, using cohort sizes for counts and one star graph per cohort for edges."""
    cohort_sizes = members.groupBy(col("cohort").alias("cohort_b")).count()
    neighbors = lookup_join(linked_pairs, cohort_sizes, ["cohort_b"]).groupBy(
        col("cohort_a").alias("cohort")
    )
    link_counts = lookup_join(
        members, neighbors.agg((F.sum("count") - 1).alias("link_count")), ["cohort"]
    )
    edges = (
        link_counts.select("holder", "cohort")
        .union(linked_pairs.select("cohort_a", "cohort_b"))
        .toDF("a", "b")
    )
    return Links(
        link_counts.select("holder", "link_count").filter("link_count > 0"), edges
    )


def _with_cohorts(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add the cohort of each side of a pair. A holder with no hot items gets its own cohort with no items."""
    for side, cohort in zip(("a", "b"), COHORT_PAIR_KEYS, strict=True):
        pairs = lookup_join(
            pairs, members.toDF(side, cohort), [side], "left"
        ).withColumn(cohort, coalesce(cohort, side))
    return pairs
