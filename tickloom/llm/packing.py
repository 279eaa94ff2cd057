"""Pack documents into training sequences of several context sizes."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
)

from tickloom.llm.scatter import hash_records
from tickloom.llm.texts import (
    Columns,
    lengths_to_offsets,
    to_list_array,
    map_batches,
    expand_ranges,
    iter_slice_bounds,
    iter_sorted_groups,
    text_or_empty,
)
from tickloom.llm.tiers import balance_steps, pack_tiers
from tickloom.llm.tokenizing import checksums, encoder_for, read_vocabulary
from tickloom.session import get_shuffle_partitions

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "tier int, step_id long, ids array<int>"
)

# Sequence and step ids hold the group number in the high bits and a per-group counter in this many low bits.
COUNTER_BITS = 32
# Per-document overhead added to the text size. Bounds the rows per group when texts are short.
DOCUMENT_BYTES = 64


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: context sizes in ascending order, tokens per training step, and target bytes per group.

    `seed` determines which texts are packed together.
    """

    tiers: tuple[int, ...] = (256, 512, 1024)
    step_tokens: int = 8192
    group_bytes: int = 2 * 1024**2
    seed: int = 0

    def __post_init__(self):
        if (
            not self.tiers
            or list(self.tiers) != sorted(set(self.tiers))
            or self.tiers[0] < 1
        ):
            raise ValueError("tiers must be positive and ascending")
        if (
            any(self.step_tokens % size for size in self.tiers)
            or self.step_tokens < self.tiers[-1]
        ):
            raise ValueError(
                "a step must hold a whole number of sequences of every tier"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and return one row per piece with its `ids` and their checksum.

    A piece is a slice of `length` tokens, beginning at `start`, of a document with `doc_tokens` tokens. It is
    placed at `offset` in sequence `sequence_id`, and every token belongs to exactly one piece. `tier` is the
    sequence's context size. Sequences with the same `step_id` share a tier and total `step_tokens`, and steps
    within a tier and group have roughly equal attention cost. See `tiers.pack_tiers` for the layout.

    Texts are shuffled only once, by hash into groups of about `group_bytes`, so the result does not depend on
    the input partitioning. Per group, at most one sequence needs padding, and at most one step per tier is
    incomplete.

    A null or empty text encodes to just `end_id`, and a long one spans multiple sequences. Each row is a
    separate document, even with a null or duplicate id, and heavily duplicated rows are distributed across all
    groups. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    records, _, total_bytes = hash_records(
        texts, packing.seed, packing.group_bytes, DOCUMENT_BYTES
    )
    n_groups = max(1, math.ceil(total_bytes / packing.group_bytes))
    with_group = records.select(
        "record.*", pmod("hash", lit(n_groups)).cast("int").alias("group")
    )
    n_partitions = min(n_groups, get_shuffle_partitions(docs.sparkSession))
    sorted_docs = with_group.repartitionById(
        n_partitions, "group"
    ).sortWithinPartitions("group", "doc_id", "text")
    pack = partial(
        _pack_groups,
        vocabulary=read_vocabulary(tokenizer_file),
        end_id=end_id,
        packing=packing,
    )
    return map_batches(sorted_docs, pack, PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with `ids` padded to its `tier` and `piece_lengths` for the attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("step_id", "sequence_id", "tier").agg(
        sorted_pieces, F.sum("length").alias("used")
    )
    padding = array_repeat(lit(pad_id), (col("tier") - col("used")).cast("int"))
    return sequences.select(
        "step_id",
        "sequence_id",
        "tier",
        concat(flatten("pieces.ids"), padding).alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def _pack_groups(
    batches: Iterator[pa.RecordBatch],
    vocabulary: str,
    end_id: int,
    packing: PackingConfig,
) -> Iterator[Columns]:
    for group, group_batches in iter_sorted_groups(batches, "group"):
        next_sequence_id = next_step_id = group << COUNTER_BITS
        for docs in _chunk_by_bytes(group_batches, 8 * packing.group_bytes):
            texts = docs["text"]
            encoded = [
                encoder_for(vocabulary).encode(texts[start:stop], end_id)
                for start, stop in iter_slice_bounds(texts)
            ]
            ids = np.concatenate([ids for ids, _ in encoded])
            lengths = np.concatenate([np.diff(bounds) for _, bounds in encoded])
            pieces = _build_piece_layout(
                lengths, packing, next_sequence_id, next_step_id
            )
            doc_indices, start, length = (
                pieces.pop("doc"),
                pieces["start"],
                pieces["length"],
            )
            piece_ids = to_list_array(
                ids[
                    expand_ranges(
                        lengths_to_offsets(lengths)[doc_indices] + start, length
                    )
                ],
                lengths_to_offsets(length),
            )
            yield pieces | {
                "doc_id": docs["doc_id"].take(doc_indices),
                "doc_tokens": lengths[doc_indices],
                "ids": piece_ids,
                "ids_crc32": checksums(piece_ids),
            }
            next_sequence_id = pieces["sequence_id"][-1] + 1
            next_step_id = pieces["step_id"][-1] + 1


def _chunk_by_bytes(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a group into chunks of about `chunk_bytes`. Only very long texts produce more than one chunk."""

    def assign_chunk_ids() -> Iterator[pa.RecordBatch]:
        byte_offset = 0
        for batch in batches:
            bounds = byte_offset + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + DOCUMENT_BYTES
            )
            yield batch.append_column("load", pa.array(bounds[:-1] // chunk_bytes))
            byte_offset = bounds[-1]

    return (
        pa.concat_batches(list(parts))
        for _, parts in iter_sorted_groups(assign_chunk_ids(), "load")
    )


def _build_piece_layout(
    lengths: np.ndarray, packing: PackingConfig, sequence_id: int, step_id: int
) -> dict[str, np.ndarray]:
    rows = []
    for tier, windows in pack_tiers(lengths.tolist(), packing.tiers).items():
        for step in balance_steps(windows, packing.step_tokens // tier):
            for window in step:
                offset = 0
                for piece in window:
                    rows.append((*piece, sequence_id, offset, tier, step_id))
                    offset += piece.length
                sequence_id += 1
            step_id += 1
    column_names = (
        "length",
        "doc",
        "start",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )
    return dict(zip(column_names, np.array(rows, np.int64).T))
