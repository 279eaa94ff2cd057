"""Mix sources to target weights over a domain, language and source hierarchy, using only built-in expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.texts import WORD_PATTERN, text_or_empty
from tickloom.operators.joins import lookup_join
from tickloom.session import materialize

LEVELS = ["domain", "lang", "source"]
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Mixture:
    """Sampling weights and token budget for a corpus.

    `domains` maps each source to its domain. Unmapped sources, null sources and null languages fall under
    `unknown`. Weights are relative among siblings that have tokens; missing weights fall back to
    `default_weight`, and a weight of 0 excludes the node. The budget is `total_tokens` if set, otherwise
    `corpus_share` times the corpus token count. No document is sampled more than `max_epochs` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        explicit_weights = [
            *self.domain_weights.values(),
            *self.lang_weights.values(),
            *self.source_weights.values(),
        ]
        if (
            min(
                [
                    *explicit_weights,
                    self.default_weight,
                    self.corpus_share,
                    self.total_tokens or 0,
                ]
            )
            < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "weights and budgets must not be negative, and there must be at least one epoch"
            )

    def weight(self, level: str) -> Column:
        weights = {
            "domain": self.domain_weights,
            "lang": self.lang_weights,
            "source": self.source_weights,
        }[level]
        return _lookup_or_default(weights, col(level), self.default_weight).cast(
            "double"
        )


def mix_sources(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding or replacing `domain`, `n_tokens` and `epoch` (0-based).

    Each leaf of the hierarchy is an unbounded stream of epochs, each a new seeded permutation of its
    documents. Documents that start within the leaf's budget (see `allocate_leaf_budgets`) are sampled, so the
    budget is exceeded by less than one document. `token_count` gives each document's size and defaults to its
    word count. Sampling uses only sizes and reduces to one threshold per leaf, so texts are not shuffled as
    long as the leaf table is small enough to broadcast.

    Documents without tokens, such as null or empty texts, are never sampled, and long ones are not truncated.
    Rows with the same id and text count separately but are sampled together. Null ids are sampled normally,
    other columns are preserved, and empty input produces empty output.
    """
    token_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        if token_count is None
        else token_count
    )
    source = coalesce("source", lit(UNKNOWN))
    keyed_docs = docs.select(
        _lookup_or_default(mixture.domains, source, UNKNOWN).alias("domain"),
        coalesce("lang", lit(UNKNOWN)).alias("lang"),
        source.alias("source"),
        xxhash64(lit(mixture.seed), "doc_id", "text").alias("identity"),
        token_count.cast("long").alias("n_tokens"),
        struct("*").dropFields("domain", "n_tokens", "epoch").alias("record"),
    )
    doc_sizes = materialize(keyed_docs.drop("record")).filter("n_tokens > 0")
    leaves = doc_sizes.groupBy(*LEVELS).agg(
        F.sum("n_tokens").alias("leaf_tokens"), count("*").alias("leaf_docs")
    )
    epochs = allocate_leaf_budgets(materialize(leaves), mixture).selectExpr(
        *LEVELS,
        "leaf_docs",
        "budget div leaf_tokens AS whole_epochs",
        "budget % leaf_tokens AS remainder",
    )
    epochs = materialize(epochs)
    sampling_plan = epochs.join(
        _sampling_cutoffs(doc_sizes, epochs), LEVELS, "left"
    ).select(*LEVELS, "whole_epochs", "last_draw")

    n_epochs = col("whole_epochs") + when(
        _sampling_key() <= col("last_draw"), 1
    ).otherwise(0)
    epoch_indices = when(
        (n_epochs > 0) & (col("n_tokens") > 0),
        sequence(lit(0), (n_epochs - 1).cast("int")),
    )
    docs_with_plan = lookup_join(
        keyed_docs, sampling_plan, LEVELS, spread_by=["identity"]
    )
    return docs_with_plan.withColumn("epoch", explode(epoch_indices)).select(
        "record.*", "domain", "n_tokens", "epoch"
    )


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add an integer token `budget` to `leaves`, which holds `leaf_tokens` per `domain`, `lang` and `source`.

    A node's capacity is `max_epochs` times the tokens in its subtree. Budgets are split top-down among
    children by weight, and any excess over a child's capacity is redistributed to its siblings. A shortfall
    therefore reaches an ancestor's siblings only when the whole subtree is exhausted. Excluded leaves are dropped.
    """
    weights = {f"{level}_weight": mixture.weight(level) for level in LEVELS}
    eligible_leaves = leaves.withColumns(weights).filter(least(*weights) > 0)
    eligible_leaves = eligible_leaves.withColumn(
        "capacity", col("leaf_tokens") * mixture.max_epochs
    )
    default_budget = leaves.agg(
        F.round(F.sum("leaf_tokens") * mixture.corpus_share).cast("long")
    ).scalar()
    total_budget = (
        default_budget if mixture.total_tokens is None else lit(mixture.total_tokens)
    )

    budgets = None
    for depth, level in enumerate(LEVELS):
        parent_cols = LEVELS[:depth]
        nodes = eligible_leaves.groupBy(
            *parent_cols, level, col(f"{level}_weight").alias("weight")
        )
        nodes = nodes.agg(F.sum("capacity").alias("capacity"))
        with_parent_budget = (
            nodes.join(budgets, parent_cols)
            if parent_cols
            else nodes.withColumn("budget", total_budget)
        )
        budgets = _allocate_child_budgets(with_parent_budget, parent_cols, level)
    return leaves.join(budgets, LEVELS)


def _allocate_child_budgets(
    children: DataFrame, parent_cols: Sequence[str], level: str
) -> DataFrame:
    """Allocate budgets by water-filling: each child gets its weight times a common rate, capped at its capacity.

    With children sorted by capacity / weight, the rate is the maximum over all children of the budget left
    after the preceding ones are filled, divided by the remaining weight. Rounding is applied to the running
    total so that no tokens are lost.
    """
    sibling_window = Window.partitionBy(*parent_cols)
    ordered_window = sibling_window.orderBy(col("capacity") / col("weight"), level)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = col("budget") - zeroifnull(
        F.sum("capacity").over(preceding_window)
    )
    remaining_weight = F.sum("weight").over(sibling_window) - zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    share = least(
        col("capacity").cast("double"),
        col("weight") * F.max("rate").over(sibling_window),
    )
    return (
        children.withColumn(
            "rate", remaining_budget / greatest(remaining_weight, "weight")
        )
        .withColumn("share", share)
        .withColumn("so_far", F.round(F.sum("share").over(ordered_window)).cast("long"))
        .select(
            *parent_cols,
            level,
            (col("so_far") - lag("so_far", 1, 0).over(ordered_window)).alias("budget"),
        )
    )


def _sampling_cutoffs(doc_sizes: DataFrame, epochs: DataFrame) -> DataFrame:
    """Return, per leaf, the sampling key of the last document starting within its partial epoch's `remainder`.

    A leaf of n documents is split into about sqrt(n) buckets by sampling key range. Bucket totals locate the
    cutoff's bucket, and only that bucket is scanned, so no task sees more than about sqrt(n) rows of the leaf.
    """
    candidates = lookup_join(
        doc_sizes, epochs.filter("remainder > 0"), LEVELS, spread_by=["identity"]
    )
    bucket = floor(col("draw") / 2.0**64 * ceil(sqrt("leaf_docs")))
    candidates = candidates.withColumn("draw", _sampling_key()).withColumn(
        "stretch", bucket
    )

    def find_cutoff_group(df: DataFrame, group_col: str) -> DataFrame:
        totals = df.groupBy(*LEVELS, "remainder", group_col).agg(
            F.sum("n_tokens").alias("held")
        )
        preceding_tokens = F.sum("held").over(
            Window.partitionBy(*LEVELS).orderBy(group_col)
        ) - col("held")
        with_remainder = totals.withColumn(
            "remainder", col("remainder") - preceding_tokens
        )
        return with_remainder.filter("remainder BETWEEN 1 AND held").drop("held")

    cutoff_buckets = find_cutoff_group(candidates, "stretch")
    cutoff_candidates = lookup_join(
        candidates.drop("remainder"),
        cutoff_buckets,
        [*LEVELS, "stretch"],
        spread_by=["identity"],
    )
    return find_cutoff_group(cutoff_candidates, "draw").select(
        *LEVELS, col("draw").alias("last_draw")
    )


def _sampling_key() -> Column:
    """Return the hash that orders documents within their leaf's final epoch."""
    return xxhash64("identity", "whole_epochs")


def _lookup_or_default(mapping: Mapping, key: Column, default: str | float) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(try_element_at(lookup_map, key), lit(default))
