"""I-Match fingerprints with lexicon randomization, using only built-in Spark expressions.

Chowdhury et al., "Collection Statistics for Fast Duplicate Document Detection" (2002), and Kołcz, Chowdhury
and Alspector, "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon Randomization" (2004).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline_outer,
    lit,
    log,
    lower,
    nullif,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.texts import text_or_empty
from tickloom.operators.joins import (
    LOOKUP_BROADCAST_BYTES,
    lookup_join,
    materialize_and_check_broadcast,
)

SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
MAX_SUBSETS = 24
# Must be a power of two, since the low bits of a term's hash select its column.
TERMS_PER_ROW = 8


@dataclass(frozen=True)
class IMatchConfig:
    """Settings for I-Match fingerprinting.

    The lexicon contains terms that occur in at least `min_docs` documents and whose IDF, ln(N / document
    frequency), is between `min_idf` and `max_idf`.

    Each entry in `shares` is the sampling fraction for one lexicon subset, which yields one signature. Large
    subsets match only near-duplicates, while small ones include few of a text's terms and tolerate heavy edits,
    so the fraction of matching signatures falls gradually as texts diverge.

    The lexicon does not adequately cover a text if it contains fewer than `min_terms` of its terms, or a fraction
    below `min_coverage`. For example, a large cluster of near-duplicates pushes all its shared terms out of the IDF
    range, leaving only each document's edits. For such a text, the terms outside the range serve as a secondary
    lexicon and are sampled into the same subsets.
    """

    min_idf: float = 2.0
    max_idf: float = 9.0
    min_docs: int = 2
    min_terms: int = 5
    shares: tuple[float, ...] = (
        1.0,
        *[0.67] * 3,
        *[0.1] * 2,
        *[0.03] * 4,
        *[0.01] * 6,
        *[0.003] * 5,
        *[0.001] * 3,
    )
    seed: int = 0
    min_coverage: float = 1 / 3

    def __post_init__(self):
        if not 0 < len(self.shares) <= MAX_SUBSETS:
            raise ValueError(f"there must be 1 to {MAX_SUBSETS} subsets")


def build_lexicon(docs: DataFrame, config: IMatchConfig = IMatchConfig()) -> DataFrame:
    """Build the lexicon from all of `docs`: each hashed `term`, its `idf`, and a `subsets` membership bitmask.

    Every row counts as a document. The lexicon size is bounded regardless of corpus size: it has at most
    exp(`max_idf`) times as many terms as an average document.
    """
    terms = docs.select(explode(_distinct_terms()).alias("term")).filter("term <> ''")
    doc_frequencies = terms.groupBy(xxhash64("term").alias("term")).count()
    idf = log(docs.agg(count("*")).scalar() / col("count"))
    lexicon = doc_frequencies.filter(col("count") >= config.min_docs).withColumn(
        "idf", idf
    )
    lexicon = lexicon.filter(col("idf").between(config.min_idf, config.max_idf))
    return lexicon.select(
        "term", "idf", _subset_mask(col("term"), config).alias("subsets")
    )


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    config: IMatchConfig = IMatchConfig(),
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's `keys`, its lexicon term count `n_terms`, and its `signatures`, one per subset.

    A signature is the hash of the text's sorted distinct terms in the subset, or null if there are none. Terms
    are lowercased runs of letters and digits from the full text. Identical texts have identical signatures.
    The first signature is never null: if there are no terms, it falls back to the hash of the text itself.

    Null text is treated as empty. Rows are deduplicated on `keys` and text, with null keys treated as ordinary
    values. Other columns are ignored, and empty input produces an empty result.
    """
    # Hash the full text before exploding the terms to avoid rehashing it for every term.
    hashed_docs = docs.select(
        *(col(key).alias(f"key_{i}") for i, key in enumerate(keys)),
        xxhash64(text_or_empty()).alias("whole"),
        transform(_distinct_terms(), lambda term: xxhash64(term)).alias("terms"),
    )
    group_keys = hashed_docs.columns[:-1]
    split_terms = _split_by_lexicon(hashed_docs, group_keys, lexicon)

    n_terms = size("known")
    is_covered = (n_terms >= config.min_terms) & (
        n_terms >= config.min_coverage * (n_terms + size("other"))
    )
    secondary_codes = transform(
        "other", lambda term: _encode_term(term, _subset_mask(term, config))
    )
    codes = when(is_covered, col("known")).otherwise(concat("known", secondary_codes))
    encoded_docs = split_terms.select(
        *group_keys, n_terms.alias("n_terms"), sort_array(codes).alias("codes")
    )

    def hash_subset(subset_idx: int) -> Column:
        subset_codes = F.filter(
            "codes", lambda code: code.bitwiseAND(1 << subset_idx) != 0
        )
        return nullif(xxhash64(subset_codes), xxhash64(array().cast("array<long>")))

    signatures = array(
        coalesce(hash_subset(0), "whole"),
        *map(hash_subset, range(1, len(config.shares))),
    )
    key_cols = [col(column).alias(key) for column, key in zip(group_keys, keys)]
    return encoded_docs.select(*key_cols, "n_terms", signatures.alias("signatures"))


def signature_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching signatures (0 to 1) among the subsets in which either text has terms."""
    matches = zip_with(
        first, second, lambda a, b: when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    comparisons = array_compact(matches)
    return size(array_remove(comparisons, False)) / size(comparisons)


def format_signatures(signatures: Column | str) -> Column:
    """Format signatures as dot-separated hexadecimal, rendering nulls as empty strings."""
    return lower(
        array_join(transform(signatures, lambda signature: F.hex(signature)), ".", "")
    )


def _split_by_lexicon(
    hashed_docs: DataFrame, group_keys: list[str], lexicon: DataFrame
) -> DataFrame:
    """Split each document's hashed `terms` into `known` (encoded lexicon terms) and `other` (unmatched terms).

    To reaggregate the terms, Spark sorts all rows in a task, each carrying two copies of `group_keys`. To reduce
    the row count, the lexicon is split into disjoint shards and each row holds one term per shard. A lexicon
    that is too large to broadcast is not sharded, since every join with it requires a shuffle.
    """
    codes, can_broadcast = materialize_and_check_broadcast(
        lexicon.select("term", _encode_term(col("term"), col("subsets")).alias("code"))
    )
    shards = range(TERMS_PER_ROW if can_broadcast else 1)

    def get_shard(term: Column) -> Column:
        return term.bitwiseAND(len(shards) - 1)

    def get_shard_terms(shard: int) -> Column:
        return F.filter("terms", lambda term: get_shard(term) == shard).alias(
            f"term_{shard}"
        )

    exploded = hashed_docs.select(
        *group_keys, inline_outer(arrays_zip(*map(get_shard_terms, shards)))
    )
    matched_aggs, unmatched_aggs = [], []
    for shard in shards:
        term_col = f"term_{shard}"
        code_col = f"code_{shard}"
        lookup = codes.filter(get_shard(col("term")) == shard).toDF(term_col, code_col)
        exploded = lookup_join(
            exploded,
            lookup,
            [term_col],
            "left",
            spread_by=group_keys,
            broadcast_bytes=LOOKUP_BROADCAST_BYTES,
        )
        matched_aggs.append(collect_set(code_col))
        unmatched_aggs.append(collect_set(when(col(code_col).isNull(), col(term_col))))
    return exploded.groupBy(group_keys).agg(
        array_distinct(concat(*matched_aggs)).alias("known"),
        array_remove(concat(*unmatched_aggs), xxhash64(lit(""))).alias("other"),
    )


def _subset_mask(term: Column, config: IMatchConfig) -> Column:
    """Return a bitmask of the subsets that the hashed term is sampled into."""
    draws = [
        xxhash64(lit(config.seed), lit(i), term) / 2.0**64 + 0.5
        for i in range(MAX_SUBSETS)
    ]
    return sum(
        when(draws[i] <= fraction, 1 << i).otherwise(0)
        for i, fraction in enumerate(config.shares)
    )


def _encode_term(term: Column, subset_mask: Column) -> Column:
    """Replace the low bits of the term's hash with its subset bitmask."""
    return shiftleft(shiftright(term, MAX_SUBSETS), MAX_SUBSETS).bitwiseOR(subset_mask)


def _distinct_terms() -> Column:
    """Tokenize the text into distinct terms. The array is never empty: text without terms yields one empty string."""
    return array_distinct(split(lower(text_or_empty()), SEPARATORS))
