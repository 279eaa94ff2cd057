"""Sorted sets of hashed word shingles, with size bands and bitmap signatures for similarity filtering."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.texts import (
    Columns,
    lengths_to_offsets,
    to_list_array,
    mix_hashes,
    split_words,
)

MIN_BITMAP_BITS, MAX_BITMAP_BITS = 64, 8192
BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `width`-word shingles is at least `percent` / 100."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and percent lies from 1 to 100"
            )

    def reached(self, overlap, size_a, size_b):
        """Return whether this overlap and these set sizes meet the threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)

    def bands(self, sizes: np.ndarray) -> np.ndarray:
        """Return the size band of each set. Matching sets are always in the same or adjacent bands."""
        edges = [1]
        while edges[-1] <= sizes.max(initial=0):
            edges.append(edges[-1] * 100 // self.percent + 1)
        return np.searchsorted(edges, sizes, side="right")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than `width`
    words produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    encoded = words.values.dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
        encoded.indices.to_numpy()
    ]
    words_remaining = np.repeat(words.bounds[1:], words.counts) - np.arange(
        len(word_hashes)
    )
    shingles = np.zeros(len(word_hashes), np.uint64)
    for offset in range(width):
        shingles = mix_hashes(
            shingles + np.roll(word_hashes, -offset) * (words_remaining > offset)
        )

    def deduplicate_shingles(start: int, stop: int) -> np.ndarray:
        hashes = np.sort(
            shingles[start : max(stop - width + 1, min(start + 1, stop))].view(np.int64)
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    return [
        deduplicate_shingles(start, stop)
        for start, stop in pairwise(words.bounds.tolist())
    ]


def probes(texts: pa.Array, similarity: SimilarityConfig) -> Columns:
    """Return each set's size and the shingles that fall in a fixed fraction of the hash range.

    The fraction is 1.5 times the largest share of a set's shingles that can be missing from a matching set.
    """
    max_hash = (
        min(math.ceil(1.5 * (100 - similarity.percent) / 100 * 2**64), 2**64 - 1)
        - 2**63
    )
    sets = shingle_sets(texts, similarity.width)
    return {
        "n_shingles": list(map(len, sets)),
        "probes": _to_arrow_lists([s[s <= max_hash] for s in sets]),
    }


def signatures(texts: pa.Array, similarity: SimilarityConfig) -> Columns:
    """Return each text's shingle set with its size, band, bitmap and 128-bit digest."""
    sets = shingle_sets(texts, similarity.width)
    sizes = np.array(list(map(len, sets)))
    return {
        "n_shingles": sizes,
        "band": similarity.bands(sizes),
        "digest": list(map(xxhash.xxh3_128_digest, sets)),
        "bitmap": list(map(bitmap, sets)),
        "shingles": _to_arrow_lists(sets),
    }


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two width in which each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is at most the size of their sets'
    symmetric difference. See Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins
    with Bitwise Operations" (2017). XORing a bitmap's halves gives the same set's bitmap at half the width.
    """
    target_bits = 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length()
    n_bits = min(max(target_bits, MIN_BITMAP_BITS), MAX_BITMAP_BITS)
    return np.packbits(
        np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def overlaps(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the exact intersection size for each pair of non-empty sorted lists."""

    def count_overlap(first: np.ndarray, second: np.ndarray) -> int:
        return np.count_nonzero(
            first.take(np.searchsorted(first, second), mode="clip") == second
        )

    return pa.array(
        map(count_overlap, _to_numpy_arrays(left), _to_numpy_arrays(right)), pa.int64()
    )


def _to_arrow_lists(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(np.concatenate(sets), lengths_to_offsets(list(map(len, sets))))


def _to_numpy_arrays(sets: pa.Array) -> list[np.ndarray]:
    return np.split(
        sets.flatten().to_numpy(), np.cumsum(pc.list_value_length(sets).to_numpy())
    )[:-1]
