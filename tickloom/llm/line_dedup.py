"""Incremental, reversible deduplication of lines shared by many documents."""

from dataclasses import astuple, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    inline_outer,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tickloom.llm.cuckoo import CuckooFilter
from tickloom.llm.texts import (
    Columns,
    annotate_texts,
    to_list_array,
    split_lines,
    strings_to_buffers,
    text_or_empty,
)
from tickloom.operators.joins import (
    SALT,
    lookup_join,
    salt_hot_keys,
    prepare_lookup_table,
)
from tickloom.session import (
    materialize,
    ship_package,
    get_shuffle_partitions,
    create_small_dataframe,
)

FILTERS_SCHEMA = "shard int, content binary"
RULES_SCHEMA = "min_length int, min_docs int, shards int"
_TABLES = ("references", "counts", "filters")


@dataclass(frozen=True)
class LineRules:
    """Settings for line deduplication.

    A line's key is its text with ASCII whitespace trimmed and ASCII letters lowercased. A key of at least
    `min_length` code points is a duplicate once it appears in `min_docs` documents. `shards` is the number
    of cuckoo filters and defaults to the number of shuffle partitions when the index is built.
    """

    min_length: int = 40
    min_docs: int = 5
    shards: int | None = None


@dataclass(frozen=True)
class LineIndex:
    """An incremental index of the duplicate lines in a corpus. `insert` and `delete` return a new index.

    `references` has one row per key and document. `counts` stores each key's exact document count (`n_docs`)
    and highest document id (`keeper`). `filters` has one cuckoo filter of duplicate keys per shard. A key is
    added to its filter when its count reaches `min_docs` and removed when it drops below that. Only lines
    that pass the filter are looked up in `counts`, so a false positive causes an extra lookup but never
    drops a line. Keys are stored as 128-bit hashes.

    Rows that share a `doc_id` count as one document, and rows with a null `doc_id` are not counted.
    """

    rules: LineRules
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, rules: LineRules = LineRules()) -> "LineIndex":
        return cls._of_lines(_explode_eligible_lines(docs, rules), rules)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        rules = LineRules(*spark.read.parquet(f"{path}/rules").first())
        return cls(rules, *(spark.read.parquet(f"{path}/{name}") for name in _TABLES))

    def save(self, path: str) -> None:
        """Write the index to a new directory. Rules are written last, so a partial write cannot be loaded."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        create_small_dataframe(
            self.counts.sparkSession, [astuple(self.rules)], RULES_SCHEMA
        ).write.parquet(f"{path}/rules")

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Upsert documents by `doc_id`. Existing versions are replaced, so replays are idempotent."""
        doc_ids = docs.select(col("doc_id").cast("long"))
        return self._changed(
            doc_ids,
            materialize(
                _distinct_references(_explode_eligible_lines(docs, self.rules))
            ),
        )

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove documents by `doc_id`, as if they had never been indexed. Their text is not required."""
        return self._changed(
            doc_ids.select(col("doc_id").cast("long")),
            self.references.filter(lit(False)),
        )

    def dedup(self, docs: DataFrame) -> DataFrame:
        """Remove the lines that this index marks as duplicates from `docs`; see `dedup_lines`."""
        return self._dedup(docs, materialize(_explode_eligible_lines(docs, self.rules)))

    @classmethod
    def _of_lines(cls, lines: DataFrame, rules: LineRules) -> "LineIndex":
        rules = replace(
            rules, shards=rules.shards or get_shuffle_partitions(lines.sparkSession)
        )
        references = materialize(_distinct_references(lines))
        counts = materialize(_count(references))
        keys = counts.filter(col("n_docs") >= rules.min_docs).select(
            _shard_id(rules), "key"
        )
        return cls(
            rules,
            references,
            counts,
            materialize(
                keys.groupBy("shard").applyInArrow(_build_filter, FILTERS_SCHEMA)
            ),
        )

    def _changed(self, doc_ids: DataFrame, added_refs: DataFrame) -> "LineIndex":
        """Replace the references of `doc_ids` with `added_refs`, updating only the affected counts and filters."""
        ship_package(doc_ids.sparkSession)
        doc_ids = prepare_lookup_table(doc_ids.distinct())
        removed_refs = self.references.join(doc_ids, "doc_id", "left_semi")
        references = materialize(
            self.references.join(doc_ids, "doc_id", "left_anti").unionByName(added_refs)
        )
        affected_keys = materialize(
            removed_refs.select("key").union(added_refs.select("key")).distinct()
        )
        updated_counts = _count(
            lookup_join(
                references, affected_keys, ["key"], "left_semi", spread_by=["doc_id"]
            )
        )
        counts = materialize(
            self.counts.join(affected_keys, "key", "left_anti").unionByName(
                updated_counts
            )
        )

        old_duplicates = self._repeated().select("key", lit(True).alias("before"))
        new_duplicates = counts.filter(col("n_docs") >= self.rules.min_docs).select(
            "key", lit(True).alias("now")
        )
        keys = (
            old_duplicates.join(new_duplicates, "key", "full")
            .fillna(False)
            .select(_shard_id(self.rules), "*")
        )
        filters = (
            keys.groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
            .applyInArrow(_update_filter, FILTERS_SCHEMA)
        )
        return LineIndex(self.rules, references, counts, materialize(filters))

    def _repeated(self) -> DataFrame:
        return self.counts.filter(col("n_docs") >= self.rules.min_docs)

    def _dedup(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Drop duplicate lines. Hot shards are salted across tasks, each with a copy of the shard's filter."""
        salted_lines, filters = salt_hot_keys(
            lines.select(_shard_id(self.rules), "*"), self.filters, ["shard"], ["row"]
        )
        cogrouped = salted_lines.groupBy("shard", SALT).cogroup(
            filters.groupBy("shard", SALT)
        )
        candidates = materialize(
            cogrouped.applyInArrow(_probe_filter, salted_lines.schema).drop(
                "shard", SALT
            )
        )
        duplicates = lookup_join(
            candidates,
            self._repeated().select("key", "keeper"),
            ["key"],
            spread_by=["row"],
        )
        lines_to_drop = duplicates.filter("NOT doc_id <=> keeper").select(
            "doc_id", "row", "line"
        )
        return _drop_lines(
            docs,
            lines_to_drop.groupBy("doc_id", "row").agg(
                collect_set("line").alias("doomed")
            ),
        )


def dedup_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Drop every line with a duplicate key, except in the highest `doc_id` containing that key.

    `text` is replaced with the remaining lines. `n_lines` is the original line count and `n_dropped` the
    number removed. `dropped` lists the removed lines with their line numbers for use by `restore_lines`.

    A null or empty text counts as one empty line and is returned empty. Long texts are not truncated. Each
    input row, including duplicates, produces one output row; rows with a null id never retain a duplicate
    line. Other columns are preserved unless one of the three new columns overwrites them. Empty input
    produces empty output.
    """
    lines = materialize(_explode_eligible_lines(docs, rules))
    return LineIndex._of_lines(lines, rules)._dedup(docs, lines)


def restore_lines(deduped: DataFrame) -> DataFrame:
    """Restore the lines removed by `dedup_lines`, for example to deduplicate again after deletions.

    Each dropped line is inserted before the retained line whose index equals the dropped line's original
    index minus the number of lines dropped before it.
    """

    def make_entry(position: Column, order: Column, text: Column) -> Column:
        return struct(position.alias("place"), order.alias("order"), text.alias("text"))

    lines = F.slice(
        split("text", "\n"), 1, (col("n_lines") - col("n_dropped")).cast("int")
    )
    retained_entries = transform(
        lines, lambda text, position: make_entry(position, size("dropped"), text)
    )
    dropped_entries = transform(
        "dropped",
        lambda item, order: make_entry(item["line"] - order, order, item["text"]),
    )
    text = array_join(
        sort_array(concat(retained_entries, dropped_entries))["text"], "\n"
    )
    return deduped.withColumn("text", text).drop("n_lines", "n_dropped", "dropped")


def _explode_eligible_lines(docs: DataFrame, rules: LineRules) -> DataFrame:
    """Return one row per line that meets `min_length`, with `doc_id`, `row` hash, `line` number and `key`."""
    texts = docs.select(col("doc_id").cast("long"), "text").withColumn(
        "row", _row_hash()
    )
    compute_keys = partial(_line_keys, min_length=rules.min_length)
    keyed = annotate_texts(
        texts, "text", compute_keys, "lines array<struct<line: int, key: binary>>"
    )
    return keyed.select("doc_id", "row", inline_outer("lines")).filter(
        "key IS NOT NULL"
    )


def _distinct_references(lines: DataFrame) -> DataFrame:
    return lines.filter("doc_id IS NOT NULL").select("doc_id", "key").distinct()


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    )


def _drop_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    records = docs.select(
        col("doc_id").cast("long").alias("id"),
        _row_hash().alias("own"),
        struct("*").alias("record"),
    )
    joined = records.join(
        lines_to_drop.hint("merge"), expr("id <=> doc_id AND own = row"), "left"
    ).select(
        "record",
        split(text_or_empty("record.text"), "\n").alias("lines"),
        coalesce(sort_array("doomed"), array().cast("array<int>")).alias("doomed"),
    )
    lines = col("lines")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "doomed")
    field_updates = {
        "text": array_join(transform(retained_indices, lambda idx: lines[idx]), "\n"),
        "n_lines": size(lines).cast("long"),
        "n_dropped": size("doomed").cast("long"),
        "dropped": transform(
            "doomed", lambda idx: struct(idx.alias("line"), lines[idx].alias("text"))
        ),
    }
    record = col("record")
    for name, value in field_updates.items():
        record = record.withField(name, value)
    return joined.select(record.alias("record")).select("record.*")


def _row_hash() -> Column:
    """Hash the id and text to distinguish different texts that share a `doc_id`."""
    return xxhash64(col("doc_id").cast("long"), "text")


def _shard_id(rules: LineRules) -> Column:
    return pmod(xxhash64("key"), lit(rules.shards)).cast("int").alias("shard")


def _line_keys(texts: pa.Array, min_length: int) -> Columns:
    lines = split_lines(pc.ascii_lower(texts))
    keys = pc.ascii_trim_whitespace(lines.values)
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    hashes = pa.array(
        map(
            xxhash.xxh3_128_digest,
            keys.take(eligible_indices).cast(pa.large_binary()).to_pylist(),
        ),
        pa.binary(),
    )
    entries = pa.StructArray.from_arrays(
        [eligible_indices - lines.bounds[lines.owners[eligible_indices]], hashes],
        ["line", "key"],
    )
    return {
        "lines": to_list_array(entries, np.searchsorted(eligible_indices, lines.bounds))
    }


def _key_hashes(rows: pa.Table) -> np.ndarray:
    """Return the first 64 bits of each 128-bit key."""
    return strings_to_buffers(rows["key"].combine_chunks())[0].view("<u8")[::2]


def _build_filter(shard: tuple[pa.Scalar], keys: pa.Table) -> pa.Table:
    return _filter_row(shard, CuckooFilter.holding(_key_hashes(keys)))


def _update_filter(
    shard: tuple[pa.Scalar], keys: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply deletes and inserts to a shard's filter. On overflow, rebuild a larger one from the exact keys."""
    was_duplicate = pc.field("before")
    is_duplicate = pc.field("now")
    if stored.num_rows:
        cuckoo_filter = CuckooFilter(stored["content"][0].as_py())
        cuckoo_filter.delete(_key_hashes(keys.filter(was_duplicate & ~is_duplicate)))
        if cuckoo_filter.insert(
            _key_hashes(keys.filter(is_duplicate & ~was_duplicate))
        ):
            return _filter_row(shard, cuckoo_filter)
    return _build_filter(shard, keys.filter(is_duplicate))


def _filter_row(shard: tuple[pa.Scalar], cuckoo_filter: CuckooFilter) -> pa.Table:
    return pa.table(
        {"shard": pa.array(shard, pa.int32()), "content": [cuckoo_filter.to_bytes()]}
    )


def _probe_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
    if not stored.num_rows or not lines.num_rows:
        return lines.slice(0, 0)
    return lines.filter(
        CuckooFilter(stored["content"][0].as_py()).contains(_key_hashes(lines))
    )
