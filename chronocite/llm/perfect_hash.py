"""Store counts in a minimal perfect hash table (BBHash; Limasset et al., 2017).

Each level is a bit array in which a key sets its bit if no other key hashes to the same position;
colliding keys move on to the next level. A key's slot is the rank of its bit among all set bits.
This takes about 3.3 bits per key. The keys are not stored, so fingerprints detect unknown keys.
"""

import numpy as np

from chronocite.llm.arrays import GOLDEN_RATIO_64, counts_to_offsets, mix

SHARD_COLUMNS = (
    "level_bits array<bigint>, bits binary, fingerprints binary, counts binary"
)
MAX_COUNT = 2**32 - 1
_BITS_PER_KEY = 2


class CountShard:
    """Maps keys, each a 64-bit hash and a 64-bit fingerprint, to counts."""

    def __init__(
        self,
        level_bits: list[int],
        bits: bytes,
        fingerprints: bytes = b"",
        counts: bytes = b"",
    ) -> None:
        self._level_bits = level_bits
        self._words = np.frombuffer(bits, "<u8")
        self._ranks = counts_to_offsets(np.bitwise_count(self._words))
        self._fingerprints = np.frombuffer(fingerprints, "<i8")
        self._counts = np.frombuffer(counts, "<u4")

    def slots(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return the unique slot of each stored key. Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(hashes), -1)
        pending, level_offset = np.arange(len(hashes)), 0
        for level, size in enumerate(self._level_bits):
            positions = level_offset + _hash_to_slots(
                hashes[pending], fingerprints[pending], level, size
            )
            prefix_bits = self._words[positions >> 6] << (63 - (positions & 63)).view(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            ranks = self._ranks[positions >> 6] + np.bitwise_count(prefix_bits) - 1
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots

    def counts(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return the count of each key, or 0 if the key is not stored."""
        slots = self.slots(hashes, fingerprints)
        is_stored = (slots >= 0) & (self._fingerprints[slots] == fingerprints)
        return np.where(is_stored, self._counts[slots], 0)


def build_shard(
    hashes: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray
) -> dict:
    """Build the ``SHARD_COLUMNS`` for one or more distinct keys. Counts saturate at ``MAX_COUNT``."""
    levels, pending = [], np.arange(len(hashes))
    while len(pending):
        size = 64 * (_BITS_PER_KEY * len(pending) // 64 + 1)
        positions = _hash_to_slots(
            hashes[pending], fingerprints[pending], len(levels), size
        )
        levels.append(np.bincount(positions, minlength=size) == 1)
        pending = pending[~levels[-1][positions]]
    hash_params = {
        "level_bits": [len(level) for level in levels],
        "bits": np.packbits(np.concatenate(levels), bitorder="little").tobytes(),
    }
    slot_order = np.argsort(CountShard(**hash_params).slots(hashes, fingerprints))
    return hash_params | {
        "fingerprints": fingerprints[slot_order].astype("<i8").tobytes(),
        "counts": np.minimum(counts[slot_order], MAX_COUNT).astype("<u4").tobytes(),
    }


def _hash_to_slots(
    hashes: np.ndarray, fingerprints: np.ndarray, level: int, size: int
) -> np.ndarray:
    salts = mix(
        fingerprints.view(np.uint64) + np.uint64(level * GOLDEN_RATIO_64 % 2**64)
    )
    return (mix(hashes.view(np.uint64) ^ salts) % size).view(np.int64)
