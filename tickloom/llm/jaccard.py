"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Four filters prune the candidate pairs without introducing false negatives:

1. A document with too many shingles unique to it cannot match any other. This eliminates most of a corpus.
2. Identical sets are deduplicated into one node, identified by their smallest document ID.
3. Prefix and length filtering: matching sets share one of their rarest shingles and have sizes in neighboring
   bands, so they are assigned to a common tile (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for
   Similarity Joins", 2006).
4. Within a tile, the Hamming distance between two sets' bitmaps gives an upper bound on their overlap.

The remaining pairs are verified by intersecting their sorted shingles. Shingles are compared as 64-bit hashes.

Null, empty or blank texts have no shingles and match nothing, and long texts are not truncated. Rows are
deduplicated by `doc_id`, keeping the lexicographically greatest text, and rows with a null `doc_id` are skipped.
Other columns are ignored, and empty input produces an empty result.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickloom.llm.degrees import compute_degrees
from tickloom.llm.forests import reduce_to_local_stars
from tickloom.llm.shingles import SimilarityConfig, overlaps, probes, signatures
from tickloom.llm.texts import annotate_texts
from tickloom.llm.tiles import SETS_PER_BLOCK, generate_candidate_pairs
from tickloom.operators.components import connected_components
from tickloom.operators.joins import (
    SALT,
    lookup_join,
    salt_hot_keys,
    salted_join,
    prepare_lookup_table,
)
from tickloom.session import materialize

SEED_TOKENS = 2
FIRST_REACH, REACH_GROWTH = 2, 64
RARE_SHINGLE_THRESHOLD = 32
UNLIMITED = 2**31 - 1


class Corpus(NamedTuple):
    """`members` maps documents to nodes, `nodes` has the node metadata used for tiling, and `sets` has the shingles."""

    members: DataFrame
    nodes: DataFrame
    sets: DataFrame


def similarity_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest ID in its connected component.

    Edges within a component do not affect the result, so large clusters of near-duplicates are never compared
    pairwise. A cheap first pass, tiled on each set's smallest hashes, merges most of each cluster. The exact
    passes then compare only nodes in different components, until a pass covers every candidate pair.
    """
    corpus = _build_corpus(docs, similarity)
    labels = _label_components(corpus, similarity, block_sets)
    labelled = lookup_join(
        corpus.members,
        labels.filter("component < node"),
        ["node"],
        "left",
        spread_by=["doc_id"],
    )
    return labelled.select(
        "doc_id", "n_shingles", coalesce("component", "node").alias("component_id")
    )


def components_with_degrees(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Like `similarity_components`, but also return `n_links`: the exact number of documents similar to each one.

    Edges never cross components, so only distinct sets within the same component are compared.
    """
    corpus = _build_corpus(docs, similarity)
    labels = _label_components(corpus, similarity, block_sets)
    members = materialize(corpus.members)
    nodes = materialize(
        labels.join(members.groupBy("node").agg(count("*").alias("copies")), "node")
    )
    degrees = labels.join(
        compute_degrees(nodes, corpus.sets, similarity, block_sets), "node"
    )
    return lookup_join(members, degrees, ["node"], "left", spread_by=["doc_id"]).select(
        "doc_id",
        "n_shingles",
        coalesce("component", "node").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def _label_components(
    corpus: Corpus, similarity: SimilarityConfig, block_sets: int
) -> DataFrame:
    """Label each `node` with its connected `component`."""
    labels = corpus.nodes.select("node", col("node").alias("component"))

    def run_merge_pass(
        tokens: DataFrame, labels: DataFrame, candidate_limit: int
    ) -> tuple[DataFrame, bool]:
        pairs, is_complete = generate_candidate_pairs(
            materialize(tokens.join(labels, "node")),
            similarity,
            candidate_limit,
            block_sets,
        )
        return (
            _merge_components(labels, _verify(pairs, corpus.sets, similarity)),
            is_complete,
        )

    labels, _ = run_merge_pass(corpus.nodes, labels, 1)
    prefixes = materialize(_with_prefixes(corpus, labels, similarity))
    candidate_limit, is_complete = FIRST_REACH, False
    while not is_complete:
        labels, is_complete = run_merge_pass(prefixes, labels, candidate_limit)
        candidate_limit *= REACH_GROWTH
    return labels


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_sets: int = SETS_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (nodes `a` < `b`, with `jaccard`), and each document's `node`."""
    corpus = _build_corpus(docs, similarity)
    labels = corpus.nodes.select("node", col("node").alias("component"))
    prefixes = materialize(
        _with_prefixes(corpus, labels, similarity).withColumn("component", col("node"))
    )
    pairs, _ = generate_candidate_pairs(prefixes, similarity, UNLIMITED, block_sets)
    distinct_pairs = pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    return _verify(distinct_pairs, corpus.sets, similarity), corpus.members


def degrees_from_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute `n_links`, the number of similar documents for each `doc_id`, from the output of `similar_pairs`.

    Documents with identical sets are counted from their node's size, without enumerating their pairs.
    """
    node_sizes = members.groupBy("node").count()
    edges = pairs.select("a", "b").union(pairs.select("b", "a")).toDF("node", "partner")
    inter_node_counts = lookup_join(
        edges, node_sizes.toDF("partner", "count"), ["partner"], spread_by=["node"]
    ).select("node", "count")
    intra_node_counts = node_sizes.filter("count > 1").select("node", col("count") - 1)
    node_degrees = (
        inter_node_counts.union(intra_node_counts)
        .groupBy("node")
        .agg(F.sum("count").alias("n_links"))
    )
    doc_degrees = lookup_join(
        members, node_degrees, ["node"], "left", spread_by=["doc_id"]
    )
    return doc_degrees.select("doc_id", zeroifnull("n_links").alias("n_links"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates from `docs`, keeping the document with the smallest ID in each component."""
    duplicates = (
        similarity_components(docs, similarity)
        .filter("component_id < doc_id")
        .select("doc_id")
    )
    lookup = prepare_lookup_table(duplicates.toDF("doc_id"))
    return docs.alias("docs").join(
        lookup.alias("copies"), expr("docs.doc_id = copies.doc_id"), "left_anti"
    )


def _build_corpus(docs: DataFrame, similarity: SimilarityConfig) -> Corpus:
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    prefiltered = materialize(_prefilter_singletons(texts, similarity))
    candidates = texts.join(
        prepare_lookup_table(prefiltered.filter("n_shingles IS NULL").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    annotated = annotate_texts(
        candidates.groupBy(col("doc_id").alias("node")).agg(
            F.max("text").alias("text")
        ),
        "text",
        partial(signatures, similarity=similarity),
        "n_shingles long, band int, digest binary, bitmap binary, shingles array<long>",
    )
    sets = materialize(annotated.drop("text"))

    seeded = sets.filter("n_shingles > 0").withColumn(
        "tokens", F.slice("shingles", 1, SEED_TOKENS)
    )
    nodes = seeded.groupBy("digest", "n_shingles", "band", "bitmap", "tokens").agg(
        F.min("node").alias("node")
    )
    nodes = materialize(nodes)
    digests = sets.select(col("node").alias("doc_id"), "n_shingles", "digest")
    doc_nodes = lookup_join(
        digests,
        nodes.select("digest", "node"),
        ["digest"],
        "left",
        spread_by=["doc_id"],
    )
    members = doc_nodes.unionByName(
        prefiltered.filter("n_shingles IS NOT NULL"), allowMissingColumns=True
    )
    return Corpus(
        members.select(
            "doc_id", "n_shingles", coalesce("node", "doc_id").alias("node")
        ),
        nodes.drop("digest"),
        sets.select("node", "shingles"),
    )


def _prefilter_singletons(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return every `doc_id`, with `n_shingles` set only if the document provably has no matches.

    Shingles in one slice of the hash range are counted across all documents. Those that occur once give a lower
    bound on the number of shingles unique to a document, which is enough to rule out most documents.
    """
    sampled = annotate_texts(
        texts,
        "text",
        partial(probes, similarity=similarity),
        "n_shingles long, probes array<long>",
    )
    doc_frequencies = (
        sampled.select("doc_id", "n_shingles", explode_outer("probes").alias("shingle"))
        .filter("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("n_shingles"),
        )
    )
    unshared_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("doc_id", "n_shingles")
        .agg(count("*").alias("alone"))
    )
    singletons = unshared_counts.filter(~_can_meet_threshold(col("alone"), similarity))
    ids = texts.select("doc_id", lit(1).alias("rows")).unionByName(
        singletons.drop("alone"), allowMissingColumns=True
    )
    return ids.groupBy("doc_id").agg(
        when(F.sum("rows") == 1, F.max("n_shingles")).alias("n_shingles")
    )


def _can_meet_threshold(n_unshared: Column, similarity: SimilarityConfig) -> Column:
    """Check whether a set can still meet the similarity threshold when `n_unshared` of its shingles cannot match."""
    max_overlap = col("n_shingles") - n_unshared
    return similarity.reached(max_overlap, max_overlap, col("n_shingles"))


def _with_prefixes(
    corpus: Corpus, labels: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that could match outside their component, with their rarest shingles as prefix `tokens`.

    A shingle confined to one component ranks as rarest and needs no tile. The frequency aggregation also records
    the smallest and largest node containing each shingle, which prunes most nodes before any shingle lookup.
    """

    def explode_shingles(nodes: DataFrame) -> DataFrame:
        node_sets = corpus.sets.join(prepare_lookup_table(nodes), "node")
        return node_sets.select(*nodes.columns, explode("shingles").alias("shingle"))

    shingle_stats = (
        explode_shingles(labels)
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("node").alias("first"),
            F.max("node").alias("last"),
            (F.min("component") < F.max("component")).alias("contested"),
        )
    )
    shingle_key = when(
        col("contested") | (col("holders") > RARE_SHINGLE_THRESHOLD), col("shingle")
    ).alias("shingle")
    grouped_stats = materialize(
        shingle_stats.groupBy(
            shingle_key, "holders", "first", "last", "contested"
        ).count()
    )
    unshared_counts = grouped_stats.filter("NOT contested").select(
        explode(array_distinct(array("first", "last"))), "count"
    )
    unshared_counts = (
        unshared_counts.toDF("node", "count")
        .groupBy("node")
        .agg(F.sum("count").alias("private"))
    )
    candidates = corpus.nodes.join(unshared_counts, "node", "left").filter(
        _can_meet_threshold(zeroifnull("private"), similarity)
    )

    shared_shingles = grouped_stats.filter("contested").select("shingle", "holders")
    key_counts = grouped_stats.filter("shingle IS NOT NULL").select(
        "shingle", col("holders").alias("count")
    )
    ranked = (
        salted_join(
            explode_shingles(candidates.select("node")),
            shared_shingles,
            ["shingle"],
            spread_by=["node"],
            tallies=key_counts,
        )
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("holders", "shingle")))["shingle"].alias(
                "ranked"
            )
        )
    )
    min_overlap = ceil(col("n_shingles") * similarity.percent / 100)
    prefix_length = (size("ranked") - min_overlap + 1).cast("int")
    prefixed = corpus.nodes.join(ranked.hint("merge"), "node").filter(prefix_length > 0)
    return prefixed.withColumn(
        "tokens", F.slice("ranked", 1, greatest(prefix_length, lit(0)))
    ).drop("ranked")


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the similarity threshold. Many pairs may share `a`, so that join key is salted."""
    candidate_nodes = prepare_lookup_table(
        pairs.select(explode(array("a", "b")).alias("node")).distinct()
    )
    sets = sets.join(candidate_nodes, "node", "left_semi")
    salted_pairs, salted_sets = salt_hot_keys(
        pairs, sets.toDF("a", "set_a"), ["a"], spread_by=["b"]
    )
    joined = salted_pairs.join(sets.toDF("b", "set_b").hint("merge"), "b").join(
        salted_sets.hint("merge"), ["a", SALT]
    )
    overlap = arrow_udf(overlaps, "long")("set_a", "set_b")
    scored = joined.select(
        "a",
        "b",
        overlap.alias("overlap"),
        (size("set_a") + size("set_b")).alias("sizes"),
    )
    matches = materialize(scored).filter(
        similarity.reached(col("overlap"), col("sizes"), 0)
    )
    return matches.select(
        "a", "b", expr("overlap / (sizes - overlap)").alias("jaccard")
    )


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges`, labeling each node with the smallest node in its component."""
    if edges.isEmpty():
        return labels
    roots = connected_components(
        reduce_to_local_stars(
            edges.select("a", "b").union(labels.select("component", "node"))
        )
    )
    return materialize(
        labels.join(roots, "node", "left").select(
            "node", coalesce("root", "node").alias("component")
        )
    )
