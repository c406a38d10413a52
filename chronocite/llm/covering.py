"""A radius-1 covering code over 64-bit strings, whose codewords serve as anchors.

The syndrome of a bit string is the XOR of the positions of its set bits. Anchors are the strings
with syndrome 0: the perfect Hamming code on bits 1 to 63, with bit 0 unconstrained. Flipping the
bit indexed by the syndrome maps any string to its home anchor.
"""

import numpy as np

from chronocite.llm.arrays import equi_join_indices

COVERING_RADIUS = 1
MAX_HAMMING_DISTANCE = 3
_PARITY_CHECK_MASKS = [
    sum(1 << pos for pos in range(64) if pos >> bit & 1) for bit in range(6)
]


def compute_syndromes(points: np.ndarray) -> np.ndarray:
    """Compute the syndrome (0 to 63) of each unsigned 64-bit value."""
    parities = (np.bitwise_count(points & mask) & 1 for mask in _PARITY_CHECK_MASKS)
    return sum(parity << bit for bit, parity in enumerate(parities)).astype(np.int64)


def find_home_anchors(points: np.ndarray) -> np.ndarray:
    """Return an anchor within ``COVERING_RADIUS`` of each point."""
    syndromes = compute_syndromes(points).view(np.uint64)
    return points ^ (np.minimum(syndromes, 1) << syndromes)


class CoveringCode:
    """Enumerates anchors within ``COVERING_RADIUS + max_distance`` of points, one shard at a time.

    Anchors are sharded by their leading ``shard_bits`` bits. The code is linear, so the XOR masks
    that map a point to its anchors depend only on its syndrome and can be precomputed.
    """

    def __init__(self, max_distance: int, shard_bits: int) -> None:
        if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
            raise ValueError(
                f"the bit distance must lie between 0 and {MAX_HAMMING_DISTANCE}"
            )
        self._shard_bits = shard_bits
        bit_flips = np.array([0, *(1 << pos for pos in range(64))], np.uint64)
        xor_masks = bit_flips[:1]
        for _ in range(COVERING_RADIUS + max_distance):
            xor_masks = np.unique(xor_masks[:, None] | bit_flips)
        keys = self._route(xor_masks, 0)
        order = np.argsort(keys)
        self._steps = xor_masks[order]
        self._routes = keys[order]
        self._distinct = np.unique(keys)

    def shards(self, anchors: np.ndarray) -> np.ndarray:
        """Return the shard ID of each anchor."""
        return (anchors >> (64 - self._shard_bits)).view(np.int64)

    def shards_near(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices paired with each shard that contains one of the point's anchors."""
        rows, matches = equi_join_indices(
            compute_syndromes(points), self._distinct >> self._shard_bits
        )
        return rows, self.shards(points)[rows] ^ (
            self._distinct[matches] % 2**self._shard_bits
        )

    def anchors_near(
        self, points: np.ndarray, shard: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices paired with each of the point's anchors in ``shard``."""
        rows, matches = equi_join_indices(self._route(points, shard), self._routes)
        return rows, points[rows] ^ self._steps[matches]

    def _route(self, points: np.ndarray, shard: int) -> np.ndarray:
        """Compute the lookup key of the XOR masks that map each point to an anchor in ``shard``.

        The key packs the mask's syndrome and its leading bits.
        """
        return (compute_syndromes(points) << self._shard_bits) | (
            self.shards(points) ^ shard
        )
