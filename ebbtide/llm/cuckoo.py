"""A cuckoo filter over 64-bit hashes (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from __future__ import annotations

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_INITIAL_LOAD_FACTOR = 0.75
_MAX_EVICTIONS = 500

# The MurmurHash2 multiplier, used to distribute tags across buckets.
_HASH_MULTIPLIER = 0x5BD1E995


class FilterFullError(Exception):
    """Raised when an insertion finds no free slot. The filter is unusable afterwards."""


class CuckooFilter:
    """An approximate set with no false negatives and a false positive rate of about 1 in 10,000.

    Each member is stored as a 16-bit fingerprint (tag) in one of two buckets. Either bucket can be
    derived from the other and the tag, so tags can be relocated and deleted. All operations are
    vectorized over arrays.
    """

    def __init__(self, content: bytes):
        self._tags = np.frombuffer(content, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter from distinct hashes, leaving spare capacity."""
        n_buckets = (
            2
            << int(
                len(hashes) / _MAX_INITIAL_LOAD_FACTOR / _SLOTS_PER_BUCKET / 2
            ).bit_length()
        )
        while True:
            cuckoo_filter = cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))
            try:
                cuckoo_filter.insert(hashes)
                return cuckoo_filter
            except FilterFullError:
                n_buckets *= 2

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return self._tags.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        tags, buckets = self._locate(hashes)
        stored_tags = np.hstack(
            [self._tags[buckets], self._tags[self._other(buckets, tags)]]
        )
        return (stored_tags == tags[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Insert hashes. Each bucket accepts one tag per pass, evicting another if it is full."""
        tags, buckets = self._locate(hashes)
        if len(tags) > np.count_nonzero(self._tags == 0):
            raise FilterFullError
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            targets, indices = np.unique(buckets, return_index=True)
            is_free = self._tags[targets] == 0
            random_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(indices))
            slots = np.where(is_free.any(axis=1), is_free.argmax(axis=1), random_slots)
            tags[indices], self._tags[targets, slots] = (
                self._tags[targets, slots],
                tags[indices],
            )
            buckets[indices] = self._other(targets, tags[indices])
            tags, buckets = tags[tags != 0], buckets[tags != 0]
            if not len(tags):
                return
        raise FilterFullError

    def remove(self, hashes: np.ndarray) -> None:
        """Remove previously inserted hashes. Removing a non-member may delete a member's tag."""
        tags, buckets = self._locate(hashes)
        while len(tags):
            in_bucket = (self._tags[buckets] == tags[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, tags))
            targets, indices = np.unique(buckets, return_index=True)
            matches = self._tags[targets] == tags[indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("Not a member of the filter")
            self._tags[targets, matches.argmax(axis=1)] = 0
            tags = np.delete(tags, indices)
            buckets = np.delete(buckets, indices)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's tag and primary bucket. Tag 0 is reserved for empty slots."""
        return ((hashes >> 32) % 0xFFFF + 1).astype(np.uint16), hashes & (
            len(self._tags) - 1
        )

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return (buckets ^ (tags.astype(np.int64) * _HASH_MULTIPLIER | 1)) & (
            len(self._tags) - 1
        )
