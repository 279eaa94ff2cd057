"""Test that the encoder, token store and sequence packing exactly reproduce the tokenizer's output."""

import random
import struct
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain, pairwise

import hypothesis
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, pre_tokenizers

from tests.comparison import physical_plan, sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tickloom.llm.packing import PackingConfig, assemble_sequences, pack_documents
from tickloom.llm.tiers import Piece, attention_cost, balance_steps, pack_tiers
from tickloom.llm.token_store import FileLayout, TokenStore
from tickloom.llm.tokenizing import Encoder, vocabulary_file

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(0, 60_000),
    *(random_text(seed, seed % 17 * seed % 300) for seed in range(400)),
]
FRAGMENTS = [*" \n\t\r\x1c\x85\xa0  　́aZé漢1.'<Σ", " ", "\n", "'s", "<|endoftext|>"]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_file(name))


@cache
def forgetful_encoder(name: str) -> Encoder:
    return Encoder(tokenizer(name), slot_bits=5)


def expected_token_ids(text: str | None, name: str, end_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@hypothesis.settings(max_examples=400, deadline=None, database=None)
@hypothesis.given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_tokenizer(name, texts):
    ids, offsets = forgetful_encoder(name).encode(pa.array(texts), 7)
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        expected_token_ids(text, name, 7) for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_alphabetic_added_token_is_matched_inside_words(name):
    extended_tokenizer = Tokenizer.from_file(vocabulary_file(name))
    extended_tokenizer.add_tokens(["the"])
    ids, _ = Encoder(extended_tokenizer, slot_bits=5).encode(
        pa.array(["an other Theme, rather"]), 7
    )
    assert ids.tolist() == [*extended_tokenizer.encode("an other Theme, rather").ids, 7]


def test_encodes_full_text_when_splitting_would_change_tokens():
    prefix_space_tokenizer = Tokenizer.from_file(vocabulary_file(BYTE_BPE))
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    ids, _ = Encoder(prefix_space_tokenizer).encode(pa.array(["one\ntwo three"]), 7)
    assert ids.tolist() == [*prefix_space_tokenizer.encode("one\ntwo three").ids, 7]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_writes_all_tokens_in_order_with_configured_layout(
    spark, tmp_path, settings, encoding, stored_as
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = random.Random(1).sample(list(enumerate(TEXTS)), len(TEXTS))
    layout = FileLayout(encoding, row_group_bytes=64 * 1024, page_rows=16)
    store = TokenStore.write(
        documents(spark, rows), str(tmp_path), vocabulary_file(WORD_BPE), 1, layout
    )

    ids = [expected_token_ids(text, WORD_BPE, 1) for text in TEXTS]
    start_offsets = accumulate(map(len, ids), initial=0)
    assert sorted_rows(store.documents()) == list(
        zip(range(len(ids)), start_offsets, map(len, ids), ids)
    )
    files = [
        pq.ParquetFile(file) for file in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(range(len(ids)))
    assert len(files) > 1 and max(file.num_row_groups for file in files) > 1
    row_group = files[-1].metadata.row_group(0)
    assert stored_as in row_group.column(4).encodings
    assert row_group.column(0).has_column_index and row_group.column(4).has_offset_index

    token_stream = list(chain.from_iterable(ids))
    span_rows = sorted_rows(
        store.span(len(token_stream) - 30_000, len(token_stream) - 5), "start", "ids"
    )
    assert (
        list(chain.from_iterable(token_ids for _, token_ids in span_rows))
        == token_stream[-30_000:-5]
    )
    assert "ids" not in physical_plan(store.metadata())


def test_store_handles_duplicates_null_ids_column_collisions_and_empty_input(
    spark, tmp_path
):
    docs_df = documents(spark, [(2, "b"), (2, "a"), (2, "a"), (None, None)]).withColumn(
        "ids", lit("own")
    )
    store = TokenStore.write(
        docs_df, str(tmp_path / "odd"), vocabulary_file(WORD_BPE), 1
    )
    a_ids = expected_token_ids("a", WORD_BPE, 1)
    b_ids = expected_token_ids("b", WORD_BPE, 1)
    assert sorted_rows(store.documents()) == [
        (None, 0, 1, [1]),
        (2, 1, 2, a_ids),
        (2, 3, 2, a_ids),
        (2, 5, 2, b_ids),
    ]
    empty_store = TokenStore.write(
        documents(spark, []), str(tmp_path / "empty"), vocabulary_file(WORD_BPE), 1
    )
    assert empty_store.documents().count() == empty_store.span(0, 10).count() == 0


def test_long_windows_fill_from_shorter_tiers_and_remainders_keep_their_tier():
    assert pack_tiers([11, 5, 4, 3, 2, 2], (2, 4, 8)) == {
        8: [[Piece(8, 0, 0)], [Piece(5, 1, 0), Piece(3, 3, 0)]],
        4: [[Piece(4, 2, 0)], [Piece(3, 0, 8), Piece(1, 4, 0)]],
        2: [[Piece(2, 5, 0)], [Piece(1, 4, 1)]],
    }


def test_attention_cost_is_balanced_across_steps():
    windows = [
        [Piece(length, 0, 0), Piece(1024 - length, 1, 0)]
        for length in range(512, 1024, 5)
    ]
    *full_steps, partial_step = balance_steps(windows, 8)
    costs = [sum(map(attention_cost, step)) for step in full_steps]
    assert {len(step) for step in full_steps} == {8} and len(partial_step) == 7
    assert max(costs) < 1.02 * min(costs)


def test_packing_includes_each_token_once_with_minimal_padding(spark):
    config = PackingConfig(group_bytes=300_000)
    docs_df = documents(spark, enumerate(TEXTS))
    packed_df = pack_documents(docs_df, vocabulary_file(BYTE_BPE), 0, config)
    tokens_by_doc = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    tiers_by_step = defaultdict(set)
    pieces = packed_df.toArrow().to_pylist()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(tokens_by_doc[piece["doc_id"]])
        assert piece["ids_crc32"] == zlib.crc32(
            struct.pack(f"<{piece['length']}I", *piece["ids"])
        )
        tokens_by_doc[piece["doc_id"]] += piece["ids"]
    assert tokens_by_doc == {
        doc_id: expected_token_ids(text, BYTE_BPE, 0)
        for doc_id, text in enumerate(TEXTS)
    }

    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == len(tokens_by_sequence[piece["sequence_id"]])
        assert piece["doc_tokens"] == len(tokens_by_doc[piece["doc_id"]])
        tokens_by_sequence[piece["sequence_id"]] += piece["ids"]
        tiers_by_step[piece["step_id"]].add(piece["tier"])
    assembled = sorted_rows(
        assemble_sequences(packed_df, -1), "sequence_id", "tier", "ids"
    )
    assert all(
        ids
        == tokens_by_sequence[seq_id] + [-1] * (tier - len(tokens_by_sequence[seq_id]))
        for seq_id, tier, ids in assembled
    )
    assert all(len(ids) == tier for _, tier, ids in assembled)
    assert sum(-1 in ids for _, _, ids in assembled) <= 3
    assert {len(tiers) for tiers in tiers_by_step.values()} == {1}

    repartitioned_df = pack_documents(
        docs_df.repartition(3), vocabulary_file(BYTE_BPE), 0, config
    )
    assert sorted_rows(repartitioned_df.drop("ids")) == sorted_rows(
        packed_df.drop("ids")
    )


def test_packing_handles_skew_null_ids_column_collisions_and_empty_input(spark):
    docs_df = documents(spark, [(1, "a b c")] * 2000 + [(None, None)]).withColumn(
        "group", lit("own")
    )
    packed_df = pack_documents(
        docs_df, vocabulary_file(BYTE_BPE), 0, PackingConfig(group_bytes=4000)
    )
    pieces = sorted_rows(packed_df, "sequence_id", "offset", "length")
    assert sum(length for *_, length in pieces) == 2000 * 4 + 1
    assert len({piece[:2] for piece in pieces}) == len(pieces)
    assert (
        pack_documents(documents(spark, []), vocabulary_file(BYTE_BPE), 0).count() == 0
    )
