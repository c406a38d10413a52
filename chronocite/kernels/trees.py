"""Build shortest-path trees from a few landmarks within one mesh cell (graph partition).

This is a bit-parallel multi-source BFS, with one bit (a *lane*) per landmark. After the search,
each paper sends its degree and depths to its neighbors, which use them to select their parents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from chronocite.kernels.mesh import (
    OF_HUB,
    SHARING,
    Cell,
    Letter,
    State,
    is_shared,
    narrow,
)
from chronocite.kernels.packing import pack, find_run_starts, unpack

VISITED_SCHEMA = "paper_id bigint, label bigint, degree bigint, depths array<int>, parents array<bigint>"
ADJACENCY_SCHEMA = "paper_id bigint, neighbors array<bigint>, degrees array<int>"
EDGES_SCHEMA = "src bigint, dst bigint"

# Adjacency lists longer than this are split across multiple rows.
ADJACENCY_LIST_LENGTH = 256

_FAR = np.iinfo(np.int32).max
_NO_ID = np.iinfo(np.int64).max
# Depths of adjacent papers differ by at most one, so they can be compared modulo this value.
_DEPTH_MODULUS = 3


def start(landmarks: np.ndarray, cell: Cell, _: list[Letter]) -> State:
    """Initialize the BFS state with each landmark at depth 0 in its own lane."""
    is_root = cell["papers"][:, np.newaxis] == landmarks
    return State(
        [pack(np.where(is_root, 0, _FAR).astype(np.int32).ravel())], is_root.sum()
    )


def send_lanes(depth: int, cell: Cell, _: list[Letter]) -> Iterator[Letter]:
    """Send each paper's neighbors a bitmask of the lanes in which it is at ``depth``."""
    frontier = np.packbits(_unpack_state_by_lane(cell) == depth, axis=1)
    owners = cell["owners"]
    for bundle, edges in cell.outgoing(frontier.any(axis=1)[owners]):
        channels = cell["channels"][edges]
        lanes = frontier[owners[edges]]
        starts = find_run_starts(channels)
        yield cell.letter(
            bundle, channels[starts], pack(np.bitwise_or.reduceat(lanes, starts))
        )


def receive_lanes(depth: int, cell: Cell, letters: list[Letter]) -> State:
    """Assign ``depth`` to each paper in the lanes that visit it for the first time."""
    depths = _unpack_state_by_lane(cell)
    received = np.packbits(np.zeros(depths.shape, bool), axis=1)
    for message in letters:
        rows, edges = cell.reached_by(message)
        np.bitwise_or.at(
            received, cell["owners"][edges], unpack(message.parts[1])[rows]
        )
    is_new = (np.unpackbits(received, axis=1, count=depths.shape[1]) > 0) & (
        depths == _FAR
    )
    depths[is_new] = depth
    return State([pack(depths.ravel())], is_new.sum())


def introduce(cell: Cell, _: list[Letter]) -> Iterator[Letter]:
    """Send each paper's depths and degree to its neighbors.

    Messages to hubs are pre-aggregated to the minimum depth per lane and the lowest ID at that depth.
    """
    depths = _unpack_state_by_lane(cell)
    degrees = narrow(cell["strengths"])
    for bundle, edges in cell.outgoing(np.ones(len(cell["owners"]), bool)):
        channels = cell["channels"][edges]
        owners = cell["owners"][edges]
        sent_depths = depths.take(owners, axis=0)
        payload = degrees[owners]
        if is_shared(bundle):
            channels, starts, inverse = np.unique(
                channels, return_index=True, return_inverse=True
            )
            min_depths = np.minimum.reduceat(sent_depths, starts)
            ids = np.where(
                sent_depths == min_depths[inverse],
                cell["papers"][owners, np.newaxis],
                _NO_ID,
            )
            sent_depths = min_depths
            payload = np.minimum.reduceat(ids, starts)
        remainders = (sent_depths % _DEPTH_MODULUS).astype(np.uint8)
        yield cell.letter(
            bundle, channels, pack(remainders.ravel()), pack(payload.ravel())
        )


def choose_parents(cell: Cell, letters: list[Letter]) -> State:
    """Select the lowest-ID neighbor closer to the landmark as each paper's parent in each lane.

    The returned state holds the depths, the parents and the neighbor's degree for each edge.
    """
    depths = _unpack_state_by_lane(cell)
    degrees = np.zeros(len(cell["owners"]), np.int64)
    num_lanes = depths.shape[1]
    parents = np.full(depths.size, _NO_ID)
    parent_remainders = ((depths - 1) % _DEPTH_MODULUS).astype(np.uint8)
    is_hub_edge = cell.roles() == OF_HUB
    for message in letters:
        (rows, edges), (remainders, payload) = cell.reached_by(message), map(
            unpack, message.parts[1:]
        )
        owners = cell["owners"][edges].astype(np.int64)
        remainders = remainders.reshape(rows[-1] + 1, num_lanes)
        matches, lanes = np.nonzero(
            remainders.take(rows, axis=0) == parent_remainders.take(owners, axis=0)
        )
        if is_hub_edge[edges[0]]:
            ids = payload[matches * num_lanes + lanes]
        else:
            ids, degrees[edges] = cell["neighbors"][edges[matches]], payload[rows]
        np.minimum.at(parents, owners[matches] * num_lanes + lanes, ids)
    return State([cell.kept()[0], pack(parents), pack(degrees)])


def list_reached(landmarks: np.ndarray, cell: Cell) -> pa.Table:
    """Return visited papers (``VISITED_SCHEMA``), labeled by their component's first landmark."""
    visited = (_unpack_state_by_lane(cell) < _FAR).any(axis=1)
    depths = _unpack_state_by_lane(cell)[visited]
    parents = _unpack_state_by_lane(cell, part=1)[visited]
    offsets = np.arange(len(depths) + 1, dtype=np.int32) * len(landmarks)
    rows, lanes = np.nonzero(depths < _FAR)

    def to_list_array(values: np.ndarray, null_mask: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            offsets, pa.array(values.ravel(), mask=null_mask.ravel())
        )

    return pa.table(
        {
            "paper_id": cell["papers"][visited],
            "label": landmarks[lanes[find_run_starts(rows)]],
            "degree": cell["strengths"][visited],
            "depths": to_list_array(depths, depths == _FAR),
            "parents": to_list_array(parents, (depths == _FAR) | (depths == 0)),
        }
    )


def list_neighbors(landmarks: np.ndarray, cell: Cell) -> pa.Table:
    """Return adjacency lists with neighbor degrees (``ADJACENCY_SCHEMA``), excluding landmarks."""
    edges = _select_edges(cell, ~np.isin(cell["papers"], landmarks))
    order = np.flatnonzero(
        ~np.isin(edges[0], landmarks) & ~np.isin(edges[1], landmarks)
    )
    order = order[np.argsort(edges[0][order])]
    papers, neighbors, degrees = (column[order] for column in edges)
    starts = find_run_starts(papers)
    positions = np.arange(len(papers)) - np.repeat(
        starts, np.diff(starts, append=len(papers))
    )
    offsets = np.r_[
        np.flatnonzero(positions % ADJACENCY_LIST_LENGTH == 0), len(papers)
    ].astype(np.int32)
    return pa.table(
        {
            "paper_id": papers[offsets[:-1]],
            "neighbors": pa.ListArray.from_arrays(offsets, neighbors),
            "degrees": pa.ListArray.from_arrays(offsets, degrees.astype(np.int32)),
        }
    )


def list_unreached(cell: Cell) -> pa.Table:
    """Return the edges (``EDGES_SCHEMA``) of connected components that contain no landmark."""
    src, dst, _ = _select_edges(cell, (_unpack_state_by_lane(cell) == _FAR).all(axis=1))
    return pa.table({"src": src[src < dst], "dst": dst[src < dst]})


def _select_edges(cell: Cell, paper_mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return ``(paper, neighbor, neighbor degree)`` arrays for the papers in ``paper_mask``.

    Edges out of hubs are obtained by reversing the edges that point to them.
    """
    roles = cell.roles()
    edges = np.flatnonzero(paper_mask[cell["owners"]] & (roles != OF_HUB))
    owners = cell["owners"][edges]
    neighbors = cell["neighbors"][edges]
    to_hub = roles[edges] == SHARING
    papers = cell["papers"][owners]
    degrees = np.r_[unpack(cell.kept()[2])[edges], cell["strengths"][owners[to_hub]]]
    return np.r_[papers, neighbors[to_hub]], np.r_[neighbors, papers[to_hub]], degrees


def _unpack_state_by_lane(cell: Cell, part: int = 0) -> np.ndarray:
    return unpack(cell.kept()[part]).reshape(len(cell["papers"]), -1)
