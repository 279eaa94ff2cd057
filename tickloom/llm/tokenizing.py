"""Text encoding with a `tokenizers` vocabulary file, tokenizing each distinct word only once."""

import os
import re
import string
import zlib
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Encoding, Tokenizer

from tickloom.llm.texts import (
    lengths_to_offsets,
    expand_ranges,
    mix_hashes,
    strings_from_buffers,
    strings_to_buffers,
)

# Each worker caches two million words within these byte and id limits, using about 100 MB.
SLOT_BITS = 21
MAX_WORD_BYTES = 24
MAX_IDS_PER_WORD = 12

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_LETTERS = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PUNCTUATION = np.isin(
    np.arange(256), list(string.punctuation.replace("'", "").encode())
)
_PROBE_TEXT = "It's a  trial:\n\n of the Words,\n12 34 \xa0 é ΟΔΟΣ ́x\r\n\tend \n.\n\nLast_one.com "
# This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """Read the tokenizer definition. It is serialized with the tasks, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def checksums(id_lists: pa.Array) -> pa.Array:
    """Return the CRC-32 of each id list, with the ids encoded as little-endian unsigned 32-bit integers."""
    ids = id_lists.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy()).tolist()
    return pa.array(
        [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)], pa.int64()
    )


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> "Encoder":
    """Return the Python worker's shared encoder, so that its word cache is reused across tasks."""
    # Spark already runs a task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(vocabulary))


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    In common BPE vocabularies, tokens never cross the boundary at a word's leading space or between a letter
    and following punctuation. Texts are split at these boundaries, and only uncached words are tokenized.
    Words of ASCII letters bypass the expensive normalizer and pre-tokenizer and go directly to the model. If
    this changes the encoding of a probe text plus the added tokens, the encoder falls back to whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, slot_bits: int = SLOT_BITS):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._tokenizer = tokenizer
        self._model = Tokenizer(tokenizer.model)
        self._spell = _get_ascii_word_transform(tokenizer, added_tokens)
        self._starts_word = ~np.isin(
            np.arange(256),
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in added_tokens],
        )
        self._ends_word = _PUNCTUATION & ~np.isin(
            np.arange(256), list("".join(added_tokens).encode())
        )

        # Direct-mapped cache: a word's hash selects its slot, and a collision evicts the previous entry.
        self._slot_bits = slot_bits
        self._words = np.full(
            (2**slot_bits, MAX_WORD_BYTES), _PAD_BYTE, np.uint8
        ).view(np.uint64)
        self._ids = np.zeros(
            (2**slot_bits, MAX_IDS_PER_WORD),
            np.min_scalar_type(max(tokenizer.get_vocab().values())),
        )
        self._counts = np.zeros(2**slot_bits, np.uint8)

        probe = " ".join([_PROBE_TEXT, *added_tokens])
        if (
            self.encode(pa.array([probe]), 0)[0][:-1].tolist()
            != tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            self._starts_word[:] = self._ends_word[:] = False
            self._words.view(np.uint8)[:] = _PAD_BYTE
            self._spell = None

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the offsets delimiting the texts."""
        data, offsets = strings_to_buffers(texts)
        word_offsets = self._cuts(data, offsets)
        words = strings_from_buffers(data, word_offsets).dictionary_encode()
        ids, starts, counts = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = starts[word_indices]
        counts = counts[word_indices]
        id_offsets = lengths_to_offsets(counts)[np.searchsorted(word_offsets, offsets)]
        return np.insert(
            ids[expand_ranges(starts, counts)], id_offsets[1:], end_id
        ), id_offsets + np.arange(len(id_offsets))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        separator_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[
            separator_indices[self._starts_word[data[separator_indices + 1]]]
        ] = True
        punctuation_indices = np.flatnonzero(self._ends_word[data])
        is_boundary[punctuation_indices[_LETTERS[data[punctuation_indices - 1]]]] = True
        # Do not split at a text's last byte: the lookahead byte belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct words, returning an id buffer and each word's start offset and id count."""
        keys, slots, fits_key = self._locate(words)
        is_cached = fits_key & (self._words.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_cached)
        misses, encodings = self._tokenize(words, np.flatnonzero(~is_cached))
        new_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )

        starts, counts = np.empty((2, len(words)), np.int64)
        counts[misses], counts[hits] = (
            list(map(len, encodings)),
            self._counts[slots[hits]],
        )
        starts[misses], starts[hits] = lengths_to_offsets(counts[misses])[:-1], len(
            new_ids
        ) + MAX_IDS_PER_WORD * np.arange(len(hits))
        cached_ids = self._ids.take(slots[hits], axis=0)
        id_buffer = np.concatenate(
            [new_ids, cached_ids.ravel(), [0] * MAX_IDS_PER_WORD], dtype=np.int32
        )

        cacheable = misses[fits_key[misses] & (counts[misses] <= MAX_IDS_PER_WORD)]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self._words[target_slots], self._counts[target_slots] = (
            keys[to_cache],
            counts[to_cache],
        )
        self._ids[target_slots] = sliding_window_view(id_buffer, MAX_IDS_PER_WORD)[
            starts[to_cache]
        ]
        return id_buffer, starts, counts

    def _tokenize(
        self, words: pa.Array, indices: np.ndarray
    ) -> tuple[np.ndarray, list[Encoding]]:
        """Tokenize the words at `indices`, returning the indices, possibly reordered, and the matching encodings."""
        if self._spell is None:
            return indices, _encodings(self._tokenizer, words.take(indices))
        is_ascii_word = pc.match_substring_regex(
            words.take(indices), "^ [A-Za-z]+$"
        ).to_numpy(zero_copy_only=False)
        ascii_indices = indices[is_ascii_word]
        other_indices = indices[~is_ascii_word]
        encodings = _encodings(self._model, self._spell(words.take(ascii_indices)))
        encodings += _encodings(self._tokenizer, words.take(other_indices))
        return np.concatenate([ascii_indices, other_indices]), encodings

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's fixed-width cache key, its slot, and whether it fits the key without truncation."""
        data, offsets = strings_to_buffers(words)
        lengths = np.diff(offsets)
        padded = sliding_window_view(np.pad(data, (0, MAX_WORD_BYTES)), MAX_WORD_BYTES)[
            offsets[:-1]
        ]
        padded[np.arange(MAX_WORD_BYTES) >= lengths[:, None]] = _PAD_BYTE
        keys = padded.view(np.uint64)
        hashes = np.zeros(len(words), np.uint64)
        for column in keys.T:
            hashes = mix_hashes(hashes + column)
        return (
            keys,
            (hashes >> (64 - self._slot_bits)).astype(np.int64),
            lengths <= MAX_WORD_BYTES,
        )


def _get_ascii_word_transform(
    tokenizer: Tokenizer, added_tokens: list[str]
) -> Callable[[pa.Array], pa.Array] | None:
    """Return a function mapping space-prefixed ASCII words to model input; None if they may not reach the model intact."""
    letters = string.ascii_letters
    word = (
        tokenizer.normalizer.normalize_str(f" {letters}")
        if tokenizer.normalizer
        else f" {letters}"
    )
    pre_tokens = (
        tokenizer.pre_tokenizer.pre_tokenize_str(word)
        if tokenizer.pre_tokenizer
        else [(word, None)]
    )
    if len(pre_tokens) != 1 or any(
        re.fullmatch("[ A-Za-z]+", token) for token in added_tokens
    ):
        return None
    prefix = pre_tokens[0][0][: -len(letters)]
    normalized = pre_tokens[0][0][-len(letters) :]

    def transform(words: pa.Array) -> pa.Array:
        return pc.binary_replace_slice(
            words if normalized == letters else pc.ascii_lower(words), 0, 1, prefix
        )

    return transform if normalized in (letters, letters.lower()) else None


def _encodings(tokenizer: Tokenizer, words: pa.Array) -> list[Encoding]:
    return tokenizer.encode_batch_fast(
        words.to_numpy(zero_copy_only=False).tolist(), add_special_tokens=False
    )
