"""Brute-force reference implementations of graph metrics for small in-memory graphs."""

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

AdjacencyMap = Mapping[int, set[int]]


def neighbors(
    edges: Iterable[tuple[int, int]], directed: bool = False
) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].update([] if directed else [src])
    return dict(adjacency)


def distances_from(adjacency: AdjacencyMap, source: int) -> dict[int, int]:
    """Return the BFS distance from ``source`` to every other reachable node, nearest first."""
    dist, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in dist:
                dist[neighbor] = dist[node] + 1
                queue.append(neighbor)
    del dist[source]
    return dist


def distances(adjacency: AdjacencyMap) -> dict[tuple[int, int], int]:
    return {
        (a, b): hops
        for a in adjacency
        for b, hops in distances_from(adjacency, a).items()
    }


def profiles(adjacency: AdjacencyMap) -> dict[int, Counter]:
    """Return each node's histogram of distances to the other reachable nodes."""
    return {
        node: Counter(distances_from(adjacency, node).values()) for node in adjacency
    }


def histogram(adjacency: AdjacencyMap) -> Counter:
    return sum(profiles(adjacency).values(), Counter())


def effective_diameter(pair_counts: Mapping[int, int], quantile: float) -> float:
    remaining = quantile * sum(pair_counts.values())
    for hops in sorted(pair_counts):
        if pair_counts[hops] >= remaining:
            return hops - 1 + remaining / pair_counts[hops]
        remaining -= pair_counts[hops]
    raise ValueError("the histogram is empty")


def component_ids(adjacency: AdjacencyMap) -> dict[int, int]:
    labels = {}
    for node in sorted(adjacency):
        if node not in labels:
            labels |= dict.fromkeys([node, *distances_from(adjacency, node)], node)
    return labels


def betweenness(adjacency: AdjacencyMap) -> dict[int, float]:
    """Compute betweenness centrality by enumerating all shortest paths between all pairs."""
    dist = distances(adjacency)
    centrality = dict.fromkeys(adjacency, 0.0)
    for (src, dst), hops in dist.items():
        paths = [[src]]
        for remaining_hops in range(hops - 1, 0, -1):
            paths = [
                [*p, n]
                for p in paths
                for n in adjacency[p[-1]]
                if dist.get((n, dst)) == remaining_hops
            ]
        for node in itertools.chain.from_iterable(path[1:] for path in paths):
            centrality[node] += 0.5 / len(paths)
    return centrality


def core_numbers(adjacency: AdjacencyMap) -> dict[int, int]:
    """Compute k-core numbers by repeatedly removing a node of minimum degree."""
    remaining = {node: set(adjacent) for node, adjacent in adjacency.items()}
    cores, k = {}, 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        cores[node] = k = max(k, len(remaining[node]))
        for neighbor in remaining.pop(node):
            remaining[neighbor].remove(node)
    return cores


def modularity(edges: list[tuple[int, int]], community: Mapping[int, int]) -> float:
    volumes = Counter(community[node] for edge in edges for node in edge)
    num_internal_edges = sum(community[src] == community[dst] for src, dst in edges)
    return num_internal_edges / len(edges) - sum(
        (v / (2 * len(edges))) ** 2 for v in volumes.values()
    )


def strongly_connected_components(
    edges: Iterable[tuple[int, int]],
) -> dict[int, frozenset[int]]:
    adjacency = neighbors(edges, directed=True)
    reachable = {node: {node, *distances_from(adjacency, node)} for node in adjacency}
    return {
        a: frozenset(b for b in reachable[a] if a in reachable[b]) for a in adjacency
    }


def related_papers(adjacency: AdjacencyMap, top_k: int) -> list[tuple]:
    rows = []
    for node, adjacent in adjacency.items():
        common_counts = Counter(
            other
            for neighbor in adjacent
            for other in adjacency[neighbor] - adjacent - {node}
        )
        ranked = sorted(common_counts.items(), key=lambda item: (-item[1], item[0]))
        rows += [
            (node, rank, *item) for rank, item in enumerate(ranked[:top_k], start=1)
        ]
    return rows


def articulation_points(adjacency: AdjacencyMap) -> list[tuple]:
    """Find articulation points by removing each node in turn."""
    rows = []
    for node, adjacent in adjacency.items():
        subgraph, sizes, visited = {**adjacency, node: set()}, [], set()
        for start in adjacent:
            if start not in visited:
                component = {start, *distances_from(subgraph, start)} - {node}
                visited |= component
                sizes.append(len(component))
        if len(sizes) > 1:
            disconnected_pairs = sum(a * b for a, b in itertools.permutations(sizes, 2))
            rows.append((node, len(sizes), max(sizes), disconnected_pairs))
    return rows


def bridges(adjacency: AdjacencyMap) -> list[tuple]:
    """Find bridges by removing, in turn, each edge that is not part of a triangle."""
    rows = []
    for a, b in (
        (a, b)
        for a in adjacency
        for b in adjacency[a]
        if a < b and not adjacency[a] & adjacency[b]
    ):
        subgraph = {**adjacency, a: adjacency[a] - {b}, b: adjacency[b] - {a}}
        if b not in (reachable := distances_from(subgraph, a)):
            sizes = 1 + len(reachable), 1 + len(distances_from(subgraph, b))
            rows.append((a, b, min(sizes), 2 * sizes[0] * sizes[1]))
    return rows
