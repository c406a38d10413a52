"""Multi-source breadth-first search (BFS) over the tiles of one task.

A tile consists of one component's edges and a slice of its source vertices. A source is encoded
as a row whose ``src`` equals its ``dst``. All tiles in a task are searched together: each source
in a tile is assigned one lane, and lanes are reused across tiles.

In a folded (contracted) graph, such a row with a non-null ``depth`` is a weight rather than a
source: its ``papers`` column counts the vertices folded into that vertex at that depth.
"""

import copy
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chronocite.kernels.components import find_component_roots
from chronocite.kernels.numbering import (
    assign_group_ids,
    build_vertex_index,
    rebatch_by_group,
    build_keyed_batch,
)

_WORD_BITS = 64
# Cap on lanes times edges, which bounds memory in searches with state per source and vertex.
_MAX_STEPS = 8_000_000
# With under one in this many vertices in the frontier, following its edges beats a full scan.
_SPARSITY_FACTOR = 32


class BfsLevel(NamedTuple):
    """The BFS frontier at one distance, with an entry per newly reached (source, vertex) pair."""

    papers: np.ndarray
    best_parent: np.ndarray  # for each entry, the parent entry with the lowest paper id
    parents: (
        np.ndarray
    )  # edges into this level, as entry indices in the previous and this level
    children: np.ndarray


class CsrAdjacency:
    """Directed edges in compressed sparse row (CSR) format."""

    def __init__(self, tails: np.ndarray, heads: np.ndarray) -> None:
        self.heads = heads[np.argsort(tails)]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(tails))])

    def leaving(self, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each outgoing edge as the position of its tail in ``vertices`` and its head."""
        ends = self.starts[vertices + 1]
        degree = ends - self.starts[vertices]
        positions = np.repeat(np.arange(len(vertices)), degree)
        edge_indices = np.arange(len(positions)) + (ends - np.cumsum(degree))[positions]
        return positions, self.heads[edge_indices]


class Tiles:
    """A task's tiles combined into one graph, with vertices indexed contiguously by tile."""

    def __init__(
        self, links: pa.RecordBatch, keys: Sequence[str], directed: bool
    ) -> None:
        self._links, self._keys = links, keys
        tile_ids = assign_group_ids(links, [*keys, "slice"])
        is_edge = links["src"].to_numpy() != links["dst"].to_numpy()
        is_weight = np.zeros(len(links), bool)
        if "depth" in links.schema.names:
            is_weight = links["depth"].is_valid().to_numpy(zero_copy_only=False)
        is_source = ~is_edge & ~is_weight
        # Order tiles by descending source count so later sweeps cover only a prefix of the arrays.
        tile_ids = np.argsort(np.argsort(-np.bincount(tile_ids, is_source)))[tile_ids]
        self.ids, self._rows, src, dst = build_vertex_index(links, tile_ids)
        self.tile_of = tile_ids[self._rows]
        self.guests = _count_folded_vertices(
            links.filter(is_weight), src[is_weight], len(self.ids)
        )
        # Group weighted sources into the same sweeps so most sweeps have only unit-weight lanes.
        sources = src[is_source]
        has_folded = self.guests[sources].any(axis=1)
        self._sources = sources[
            np.lexsort([sources, has_folded, self.tile_of[sources]])
        ]
        self._is_link, self._directed = is_edge, directed
        self._lay_out(src[is_edge], dst[is_edge])

    def through(self, year: int) -> "Tiles":
        """Return a snapshot with the same vertices and sources, but only edges up to ``year``.

        The edges must have a ``year`` column.
        """
        in_snapshot = self._links["year"].filter(self._is_link).to_numpy() <= year
        snapshot = copy.copy(self)
        snapshot._lay_out(*(endpoints[in_snapshot] for endpoints in self._ends))
        return snapshot

    def components(self) -> np.ndarray:
        """Return, for each vertex, the lowest vertex index in its connected component."""
        return find_component_roots(len(self.ids), *self._ends)

    def output(self, vertices: np.ndarray, **columns: object) -> pa.RecordBatch:
        """Build a result batch keyed by the tiles that contain ``vertices``."""
        return build_keyed_batch(
            self._links, self._keys, self._rows[vertices], **columns
        )

    def sweeps(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield up to ``width`` sources per tile, their lanes and the number of active vertices."""
        tile_ids = self.tile_of[self._sources]
        sweep_ids, lanes = np.divmod(
            np.arange(len(tile_ids)) - np.searchsorted(tile_ids, tile_ids), width
        )
        for sweep_id in np.unique(sweep_ids):
            in_sweep = sweep_ids == sweep_id
            size = np.searchsorted(self.tile_of, tile_ids[in_sweep][-1], side="right")
            yield self._sources[in_sweep], lanes[in_sweep], size

    def spread(
        self, frontier: np.ndarray, bits: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Propagate the frontier's ``bits`` to its in-neighbors, combining them by bitwise OR."""
        if len(frontier) * _SPARSITY_FACTOR < size:
            senders, heads = self._backward.leaving(frontier)
            reached, slots = np.unique(heads, return_inverse=True)
            merged_bits = np.zeros(len(reached), np.uint64)
            np.bitwise_or.at(merged_bits, slots, bits[senders])
            return reached, merged_bits
        dense_bits = np.zeros(size, np.uint64)
        dense_bits[frontier] = bits
        starts = self._forward.starts
        heads = self._forward.heads[: starts[size]]
        return np.arange(size), np.bitwise_or.reduceat(dense_bits[heads], starts[:size])

    def bit_levels(
        self, sources: np.ndarray, lanes: np.ndarray, size: int, max_hops: int | None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each distance, the newly reached vertices and bitmasks of the lanes reaching them.

        Each lane is one bit, so a single machine word advances 64 searches along an edge at once.
        """
        frontier = sources
        bits = _lane_bitmasks(lanes)
        visited = np.zeros(size, np.uint64)
        for hops in itertools.islice(itertools.count(1), max_hops):
            visited[frontier] |= bits
            frontier, bits = self.spread(frontier, bits, size)
            bits &= ~visited[frontier]
            newly_reached = np.flatnonzero(bits)
            if not newly_reached.size:
                return
            frontier = frontier[newly_reached]
            bits = bits[newly_reached]
            yield hops, frontier, bits

    def searches(self) -> Iterator[tuple[np.ndarray, Iterator[BfsLevel]]]:
        """Yield the sources of each sweep with an iterator over their BFS levels."""
        width = int(np.clip(_MAX_STEPS // len(self._forward.heads), 1, _WORD_BITS))
        for sources, lanes, size in self.sweeps(width):
            yield sources, self._levels(sources * width + lanes, size, width)

    def _lay_out(self, src: np.ndarray, dst: np.ndarray) -> None:
        # Self-loops do not affect reachability, but guarantee that no adjacency list is empty.
        loops = np.arange(len(self.ids))
        tails = np.concatenate([loops, src] if self._directed else [loops, src, dst])
        heads = np.concatenate([loops, dst] if self._directed else [loops, dst, src])
        self._ends, self._forward = (src, dst), CsrAdjacency(tails, heads)
        self._backward = CsrAdjacency(heads, tails) if self._directed else self._forward

    def _levels(
        self, frontier: np.ndarray, size: int, width: int
    ) -> Iterator[BfsLevel]:
        visited = np.zeros(size * width, bool)
        while True:
            visited[frontier] = True
            vertices, lanes = np.divmod(frontier, width)
            parents, heads = self._forward.leaving(vertices)
            targets = heads * width + lanes[parents]
            is_new = ~visited[targets]
            if not is_new.any():
                return
            parents = parents[is_new]
            frontier, first_edges, children = np.unique(
                targets[is_new], return_index=True, return_inverse=True
            )
            yield BfsLevel(frontier // width, parents[first_edges], parents, children)


SearchKernel = Callable[[Tiles], Iterator[pa.RecordBatch]]


def run(
    batches: Iterable[pa.RecordBatch],
    search: SearchKernel,
    keys: Sequence[str],
    directed: bool,
    rows: int,
) -> Iterator[pa.RecordBatch]:
    """Apply ``search`` to a task's sorted tiles, about ``rows`` rows at a time."""
    for links in rebatch_by_group(batches, [*keys, "slice"], rows):
        yield from search(Tiles(links, keys, directed))


def count_pairs(
    tiles: Tiles, per_paper: bool, max_hops: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Count the sources at each distance from each paper, either per paper or summed per tile."""
    for sweep in tiles.sweeps(_WORD_BITS):
        for hops, frontier, bits in tiles.bit_levels(*sweep, max_hops):
            pairs = np.bitwise_count(bits).astype(np.int64)
            if per_paper:
                yield tiles.output(
                    frontier,
                    paper_id=tiles.ids[frontier],
                    hops=_full_hops_array(frontier, hops),
                    pairs=pairs,
                )
            else:
                starts = np.flatnonzero(np.diff(tiles.tile_of[frontier], prepend=-1))
                sums = np.add.reduceat(pairs, starts)
                yield tiles.output(
                    frontier[starts], hops=_full_hops_array(starts, hops), pairs=sums
                )


def count_folded_pairs(
    tiles: Tiles, max_hops: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Count pairs per tile and distance, including vertices folded into sources and targets."""
    has_folded = tiles.guests.any(axis=1)
    num_depths = tiles.guests.shape[1]
    for sources, lanes, size in tiles.sweeps(_WORD_BITS):
        masks = list(_iter_weight_masks(tiles, sources, lanes))
        for hops, frontier, bits in tiles.bit_levels(sources, lanes, size, max_hops):
            tile_ids = tiles.tile_of[frontier]
            weighted = np.flatnonzero(has_folded[frontier])
            starts = np.flatnonzero(np.diff(tile_ids, prepend=-1))
            weighted_tiles, weighted_starts = np.unique(
                np.searchsorted(starts, weighted, "right") - 1, True
            )
            sums = np.zeros((len(starts), 2 * num_depths - 1), np.int64)
            for depth, weight, mask in masks:
                pairs = weight * np.bitwise_count(bits & mask[tile_ids]).astype(
                    np.int64
                )
                sums[:, depth] += np.add.reduceat(pairs, starts)
                folded_pairs = (
                    pairs[weighted, np.newaxis] * tiles.guests[frontier[weighted]]
                )
                sums[weighted_tiles, depth : depth + num_depths] += np.add.reduceat(
                    folded_pairs, weighted_starts
                )
            rows, extra_hops = nonzero = np.nonzero(sums)
            yield tiles.output(
                frontier[starts[rows]],
                hops=np.int32(hops + extra_hops),
                pairs=sums[nonzero],
            )


def count_closer_pairs(
    tiles: Tiles, years: Sequence[int], since: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Count the pairs connected in a baseline year, by year, distance and whether it decreased.

    The baseline is the first of ``years``, or the earlier year ``since``, which is not reported.
    Counts are summed across all tiles and emitted under the keys of a single tile.
    """
    baseline = tiles.through(years[0] if since is None else since)
    base_roots = baseline.components()
    num_vertices = len(tiles.ids)
    for year in years:
        snapshot = tiles.through(year)
        for sources, lanes, size in tiles.sweeps(_WORD_BITS):
            component_bits, base_visited = np.zeros((2, num_vertices), np.uint64)
            np.bitwise_or.at(component_bits, base_roots[sources], _lane_bitmasks(lanes))
            searches = (
                graph.bit_levels(sources, lanes, size, None)
                for graph in (baseline, snapshot)
            )
            for (hops, base_frontier, base_bits), (_, frontier, bits) in zip(
                *searches, strict=False
            ):
                # Bits from earlier hops need no reset: the snapshot search has visited those pairs.
                base_visited[base_frontier] = base_bits
                total = np.bitwise_count(
                    bits & component_bits[base_roots[frontier]]
                ).sum(dtype=np.int64)
                unchanged = np.bitwise_count(bits & base_visited[frontier]).sum(
                    dtype=np.int64
                )
                pairs = np.array([unchanged, total - unchanged])
                categories = np.flatnonzero(pairs)
                yield tiles.output(
                    np.zeros_like(categories),
                    snapshot_year=_full_hops_array(categories, year),
                    closer=categories > 0,
                    hops=_full_hops_array(categories, hops),
                    pairs=pairs[categories],
                )


def list_pairs(
    tiles: Tiles, with_paths: bool, upward: bool = True
) -> Iterator[pa.RecordBatch]:
    """Yield the distance, and optionally a shortest path, from each source to reachable papers.

    If ``upward`` is set, only papers with a higher id than the source are included.
    """
    for sources, levels in tiles.searches():
        paths = tiles.ids[sources, np.newaxis]
        for hops, level in enumerate(levels, start=1):
            prefixes = paths if with_paths else paths[:, :1]
            paths = np.column_stack(
                [prefixes[level.best_parent], tiles.ids[level.papers]]
            )
            selector = paths[:, 0] < paths[:, -1] if upward else slice(None)
            selected = paths[selector]
            columns = {
                "src": selected[:, 0],
                "dst": selected[:, -1],
                "hops": _full_hops_array(selected, hops),
            }
            if with_paths:
                offsets = np.arange(0, selected.size + 1, hops + 1, dtype=np.int32)
                columns["path"] = pa.ListArray.from_arrays(offsets, selected.ravel())
            yield tiles.output(level.papers[selector], **columns)


def sum_dependencies(tiles: Tiles) -> Iterator[pa.RecordBatch]:
    """Sum each paper's betweenness dependencies over all sources (Brandes 2001)."""
    totals = np.zeros(len(tiles.ids))
    for sources, search in tiles.searches():
        levels = list(search)
        path_counts = _count_shortest_paths(sources, levels)
        dependency = np.zeros(len(path_counts[-1]))
        for level in reversed(levels):
            np.add.at(totals, level.papers, dependency)
            credit = ((1 + dependency) / path_counts.pop())[level.children]
            dependency = path_counts[-1] * np.bincount(
                level.parents, credit, len(path_counts[-1])
            )
    yield tiles.output(np.arange(len(totals)), paper_id=tiles.ids, dependency=totals)


def sum_far_dependencies(tiles: Tiles) -> Iterator[pa.RecordBatch]:
    """Sum dependencies, weighting a path by 0 before its midpoint, 1 at it and 2 beyond it."""
    totals = np.zeros(len(tiles.ids))
    for sources, search in tiles.searches():
        levels = list(search)
        path_counts = _count_shortest_paths(sources, levels)
        deps_by_length = {}
        for hops, level in reversed(list(enumerate(levels, start=1))):
            for length, dependency in deps_by_length.items():
                np.add.at(
                    totals, level.papers, (2 if length < 2 * hops else 1) * dependency
                )
            child_counts = path_counts.pop()
            child_deps = deps_by_length | {hops: 1}
            deps_by_length = {}
            for length in range(hops, min(len(levels), 2 * (hops - 1)) + 1):
                credit = (child_deps[length] / child_counts)[level.children]
                deps_by_length[length] = path_counts[-1] * np.bincount(
                    level.parents, credit, len(path_counts[-1])
                )
    yield tiles.output(np.arange(len(totals)), paper_id=tiles.ids, dependency=totals)


def _count_shortest_paths(
    sources: np.ndarray, levels: Sequence[BfsLevel]
) -> list[np.ndarray]:
    """Count the shortest paths to each entry of each level, starting with the sources."""
    path_counts = [np.ones(len(sources))]
    for level in levels:
        path_counts.append(np.bincount(level.children, path_counts[-1][level.parents]))
    return path_counts


def _count_folded_vertices(
    weights: pa.RecordBatch, vertices: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Return the number of vertices folded into each vertex, indexed by vertex and depth."""
    if not len(vertices):
        return np.zeros((num_vertices, 1), np.int64)
    depths = weights["depth"].to_numpy()
    folded_counts = np.zeros((num_vertices, depths.max() + 1), np.int64)
    folded_counts[vertices, depths] = weights["papers"].to_numpy()
    return folded_counts


def _iter_weight_masks(
    tiles: Tiles, sources: np.ndarray, lanes: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Decompose the source weights at each depth into powers of two.

    Yields the depth, the power of two and a per-tile mask of the lanes whose weight includes it.
    """
    weights = tiles.guests[sources]
    tile_ids = tiles.tile_of[sources]
    weights[:, 0] += 1
    for depth, depth_weights in enumerate(weights.T):
        for power in range(int(depth_weights.max()).bit_length()):
            if (has_bit := depth_weights >> power & 1 == 1).any():
                mask = np.zeros(tile_ids[-1] + 1, np.uint64)
                np.bitwise_or.at(
                    mask, tile_ids[has_bit], _lane_bitmasks(lanes[has_bit])
                )
                yield depth, 2**power, mask


def _lane_bitmasks(lanes: np.ndarray) -> np.ndarray:
    return np.uint64(1) << lanes.astype(np.uint64)


def _full_hops_array(template: np.ndarray, hops: int) -> np.ndarray:
    return np.full(len(template), hops, np.int32)
