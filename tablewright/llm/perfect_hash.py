"""Minimal perfect hashing using hash-and-displace (Belazzougui et al., 2009).

Maps n distinct 64-bit hashes to slots 0 to n - 1. Hashes are grouped into buckets with an average
size of two. Each bucket stores one ``pilot``: either a seed that maps its keys to free slots, or a
negative number encoding the slot of its only key. This costs 16 bits per key and one probe per
lookup.
"""

import numpy as np

PILOT_TYPE = np.dtype("<i4")

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def bucket_count(size: int) -> int:
    """Return the number of buckets (one pilot each) for a table of ``size`` keys."""
    return (size + 1) // 2


def bucket_indices(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the bucket index of each hash, used to look up its pilot."""
    return _seeded_hash_mod(hashes, 0, bucket_count(size))


def slot_indices(hashes: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    """Return the slot of each hash, given its pilot. Unknown hashes map to an arbitrary slot."""
    return np.where(pilots < 0, ~pilots, _seeded_hash_mod(hashes, pilots, size))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket so that the hashes map to slots without collisions."""
    size = len(hashes)
    if len(np.unique(hashes)) < size:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = bucket_indices(hashes, size)
    order = np.lexsort((hashes, buckets))
    hashes, buckets = hashes[order], buckets[order]
    bucket_sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(bucket_count(size), PILOT_TYPE)
    occupied = np.zeros(size, bool)

    # Place the largest buckets first, while most slots are free. Each pilot is tried on all
    # buckets of the same size at once.
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = hashes[bucket_sizes == bucket_size].reshape(-1, bucket_size)
        pilot = 0
        while len(pending):
            pilot += 1
            slots = _seeded_hash_mod(pending, pilot, size)
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            is_first_claim = np.zeros((len(candidates), bucket_size), bool)
            is_first_claim.flat[np.unique(slots[candidates], return_index=True)[1]] = (
                True
            )
            placed = candidates[is_first_claim.all(axis=1)]
            occupied[slots[placed]] = True
            pilots[bucket_indices(pending[placed, 0], size)] = pilot
            pending = np.delete(pending, placed, axis=0)
    pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
    return pilots


def _seeded_hash_mod(
    hashes: np.ndarray, seeds: np.ndarray | int, modulus: int
) -> np.ndarray:
    mixed = hashes.astype(np.uint64) + np.atleast_1d(seeds).astype(np.uint64) * _GAMMA
    mixed = (mixed ^ mixed >> 30) * _FIRST_MULTIPLIER
    mixed = (mixed ^ mixed >> 27) * _SECOND_MULTIPLIER
    return ((mixed ^ mixed >> 31) % modulus).astype(np.int64)
