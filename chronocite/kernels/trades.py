"""Array kernels for one round of edge swaps between citations.

An edge partition (``cell``) contains all citations of a set of citing papers, and a matching
partition (``market``) all proposals in a set of hash buckets (``lots``). Each citation has a
current target: a cited paper and its ``pool`` id, which is twice the index of its year pair, plus
one if the paper is flagged as crowded. Edge partitions propose swaps, matching partitions pair up
the proposals, and edge partitions accept each valid offer. A rejected offer is sent back, which
restores the partner's previous target before the next round.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chronocite.kernels.packing import (
    make_single_row_table,
    pack,
    pack_by_key,
    unpack,
    unpack_all,
)

CELL = "cell int, ends binary, held binary"
MESSAGE_SCHEMA = "cell int, market int, rows binary"
SWAP_RESULT_SCHEMA = pa.schema(
    {
        "cell": pa.int32(),
        "held": pa.binary(),
        "partners": pa.list_(pa.int32()),
        "returns": pa.list_(pa.binary()),
    }
)
SWAP_SCHEMA = "src bigint, dst bigint, new_dst bigint, pool bigint"

_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


class SwapRound(NamedTuple):
    """Parameters of one round: the hash ``salt`` and each pool's first bucket and bucket count."""

    salt: int
    first_lots: np.ndarray
    lots: np.ndarray
    markets: int

    def draw(
        self, edges: np.ndarray, pools: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the salted hash and the bucket of each citation."""
        salts = np.full(len(edges), self.salt, np.int64)
        hashes = _xxhash64(edges[:, 1], _xxhash64(edges[:, 0], salts))
        return hashes, self.first_lots[pools] + hashes % self.lots[pools]

    def by_market(
        self, edges: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the citations' row indices in proposal order, and their matching partitions."""
        match_partitions = self.draw(edges, targets[:, 1])[1] % self.markets
        positions = np.argsort(match_partitions, kind="stable")
        return positions, match_partitions[positions]


def gather(deal: pa.Table) -> pa.Table:
    """Pack one partition's ``SWAP_SCHEMA`` rows into a single ``CELL`` row."""
    rows = np.column_stack(
        [deal[name].to_numpy() for name in ("src", "dst", "new_dst", "pool")]
    )
    edges, targets = np.hsplit(rows[np.lexsort((rows[:, 1], rows[:, 0]))], 2)
    return make_single_row_table(
        cell=deal["cell"][0], ends=pack(edges, ascending=1), held=pack(targets)
    )


def propose_swaps(swap_round: SwapRound, cell: pa.Table, letters: pa.Table) -> pa.Table:
    """Build a message per matching partition with each citation's index, endpoints and target."""
    edges, targets = _unpack_partition(cell, letters)
    positions, match_partitions = swap_round.by_market(edges, targets)
    proposals = np.column_stack([positions, edges[positions], targets[positions]])
    match_partitions, rows = pack_by_key(match_partitions, proposals, ascending=2)
    partition_ids = pa.repeat(cell["cell"][0], len(rows))
    return pa.table({"cell": partition_ids, "market": match_partitions, "rows": rows})


def match_swap_partners(swap_round: SwapRound, letters: pa.Table) -> pa.Table:
    """Pair up proposals and reply to each with its partner's partition, row index and target.

    An unmatched proposal receives its own values.
    """
    proposals = unpack_all(letters["rows"])
    partition_ids = np.repeat(
        letters["cell"].to_numpy(), [len(batch) for batch in proposals]
    )
    positions, edges, targets = np.hsplit(np.concatenate(proposals), [1, 3])
    hashes, buckets = swap_round.draw(edges, targets[:, 1])
    order = np.lexsort((edges[:, 1], edges[:, 0], hashes, buckets))
    buckets = buckets[order]
    partners = np.arange(len(order))
    odd = np.flatnonzero((partners - np.searchsorted(buckets, buckets)) % 2)
    partners[order[odd]], partners[order[odd - 1]] = order[odd - 1], order[odd]
    partition_ids, rows = pack_by_key(
        partition_ids, np.column_stack([partition_ids, positions, targets])[partners]
    )
    return pa.table({"cell": partition_ids, "market": letters["market"], "rows": rows})


def resolve_swaps(swap_round: SwapRound, cell: pa.Table, letters: pa.Table) -> pa.Table:
    """Accept offers that create neither a self-loop nor a duplicate of a citation or offer."""
    edges, targets = _unpack_partition(cell, letters)
    replies = letters.filter(letters["market"].is_valid()).sort_by("market")
    offers = np.empty((len(edges), 4), np.int64)
    offers[swap_round.by_market(edges, targets)[0]] = np.concatenate(
        unpack_all(replies["rows"])
    )
    partition_id = cell["cell"][0].as_py()
    paired = np.flatnonzero(
        (offers[:, 0] != partition_id) | (offers[:, 1] != np.arange(len(edges)))
    )
    offers = offers[paired]
    citing = np.searchsorted(edges[:, 0], edges[:, 0])
    cited = np.unique_inverse(
        np.concatenate([targets[:, 0], offers[:, 2]])
    ).inverse_indices
    edge_keys = np.unique_inverse(
        np.concatenate([citing, citing[paired]]) * len(cited) + cited
    )[1]
    is_valid = (np.bincount(edge_keys)[edge_keys[len(edges) :]] == 1) & (
        offers[:, 2] != edges[paired, 0]
    )
    targets[paired[is_valid]], rejected = offers[is_valid, 2:], offers[~is_valid]
    rejected = rejected[np.lexsort((rejected[:, 1], rejected[:, 0]))]
    partners, rollbacks = pack_by_key(rejected[:, 0], rejected[:, 1:], ascending=1)
    row = partition_id, pack(targets), partners, rollbacks.to_pylist()
    return pa.table([[value] for value in row], SWAP_RESULT_SCHEMA)


def spread(cell: pa.Table, letters: pa.Table) -> pa.Table:
    """Unpack an edge partition into ``SWAP_SCHEMA`` rows."""
    edges, targets = _unpack_partition(cell, letters)
    return pa.table([*edges.T, *targets.T], ["src", "dst", "new_dst", "pool"])


def _unpack_partition(
    cell: pa.Table, letters: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a partition's edges and targets. Messages with a null ``market`` roll back swaps."""
    targets = unpack(cell["held"][0].as_py())
    for rollback in unpack_all(letters["rows"].filter(letters["market"].is_null())):
        targets[rollback[:, 0]] = rollback[:, 1:]
    return unpack(cell["ends"][0].as_py()), targets


def _xxhash64(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each 64-bit value with its corresponding seed."""
    prime1, prime2, prime3, prime4, prime5 = map(np.uint64, _XXHASH_PRIMES)
    acc = (
        seeds.view(np.uint64) + prime5 + 8
        ^ _rotate_left(values.view(np.uint64) * prime2, 31) * prime1
    )
    acc = _rotate_left(acc, 27) * prime1 + prime4
    acc = (acc ^ acc >> 33) * prime2
    acc = (acc ^ acc >> 29) * prime3
    return (acc ^ acc >> 32).view(np.int64)


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> 64 - bits
