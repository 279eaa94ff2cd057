"""A cuckoo filter: a probabilistic set of hashes that supports deletion.

Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom" (2014).
"""

import math

import numpy as np

SLOTS_PER_BUCKET = 4
INITIAL_LOAD_FACTOR = 0.7
MAX_KICKS = 500
EMPTY_SLOT = 0

# An odd multiplier that distributes 16-bit fingerprints across bucket indices.
_HASH_MULTIPLIER = 0x9E3779B1


class CuckooFilter:
    """Stores each item as a 16-bit fingerprint in one of two buckets. The false positive rate is about 1 in 10,000.

    All operations take arrays of unsigned 64-bit hashes.
    """

    def __init__(self, content: bytes):
        self._slots = np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct hashes, with spare capacity for later inserts."""
        n_buckets = (
            1
            << math.ceil(
                len(hashes) / SLOTS_PER_BUCKET / INITIAL_LOAD_FACTOR
            ).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        buckets, fingerprints = self._locate(hashes)
        candidates = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False on overflow, in which case the filter has lost items and must be rebuilt.

        Each pass inserts at most one fingerprint per bucket. If the bucket is full, an existing fingerprint is
        evicted to its alternate bucket.
        """
        buckets, fingerprints = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprints):
                break
            targets, first = np.unique(buckets, return_index=True)
            free = self._slots[targets] == EMPTY_SLOT
            slots = np.where(
                free.any(axis=1),
                free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(first)),
            )
            fingerprints[first], self._slots[targets, slots] = (
                self._slots[targets, slots],
                fingerprints[first],
            )
            buckets[first] = self._other(targets, fingerprints[first])
            buckets = buckets[fingerprints != EMPTY_SLOT]
            fingerprints = fingerprints[fingerprints != EMPTY_SLOT]
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted hashes. Other items with the same fingerprint keep their own slots."""
        buckets, fingerprints = self._locate(hashes)
        while len(fingerprints):
            use_alternate = ~(self._slots[buckets] == fingerprints[:, None]).any(axis=1)
            buckets[use_alternate] = self._other(buckets, fingerprints)[use_alternate]
            matches = self._slots[buckets] == fingerprints[:, None]
            if not matches.any(axis=1).all():
                raise KeyError("only members can be deleted from a cuckoo filter")
            slots_to_clear, first = np.unique(
                buckets * SLOTS_PER_BUCKET + matches.argmax(axis=1), return_index=True
            )
            self._slots.flat[slots_to_clear] = EMPTY_SLOT
            buckets = np.delete(buckets, first)
            fingerprints = np.delete(fingerprints, first)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes % len(self._slots)).astype(np.int64), np.maximum(
            hashes >> 48, 1
        ).astype(np.uint16)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (
            buckets ^ (fingerprints.astype(np.int64) * _HASH_MULTIPLIER >> 8)
        ) % len(self._slots)
