"""Single-machine reference implementations of the graph algorithms, used to verify the Spark jobs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping

Pairs = Iterable[tuple[Hashable, Hashable]]


def build_adjacency(edges: Pairs, directed: bool = False) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].update([] if directed else [src])
    return dict(adjacency)


def bfs_distances(
    adjacency: Mapping[Hashable, set], source: Hashable
) -> dict[Hashable, int]:
    """Return the hop count to each node reachable from `source`, nearest first."""
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def components(edges: Pairs, directed: bool = False) -> list[tuple]:
    """Return (node, smallest member, size) for each node's component, strongly connected if `directed`."""
    adjacency = build_adjacency(edges, directed)
    reachable = {node: bfs_distances(adjacency, node) for node in adjacency}
    members = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in adjacency
    }
    return [
        (node, min(component), len(component)) for node, component in members.items()
    ]


def betweenness(adjacency: Mapping[Hashable, set]) -> dict[Hashable, float]:
    """Compute betweenness centrality with Brandes' algorithm, normalized by the number of pairs of other nodes."""
    centrality = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        hops = bfs_distances(adjacency, source)
        predecessors = {
            node: [other for other in adjacency[node] if hops[other] < hops[node]]
            for node in hops
        }
        path_counts, dependency = {}, Counter()
        for node in hops:
            path_counts[node] = (
                sum(path_counts[other] for other in predecessors[node]) or 1
            )
        for node in reversed(hops):
            for other in predecessors[node]:
                dependency[other] += (
                    path_counts[other] / path_counts[node] * (1 + dependency[node])
                )
            centrality[node] += dependency[node] if node != source else 0
    return {
        node: score / max(1, (len(adjacency) - 1) * (len(adjacency) - 2))
        for node, score in centrality.items()
    }


def modularity(edges: list[tuple], community: Mapping) -> float:
    volumes = Counter(community[node] for edge in edges for node in edge)
    internal_edges = sum(community[src] == community[dst] for src, dst in edges)
    return internal_edges / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def sequential_louvain(edges: list[tuple]) -> dict:
    """Return each node's Louvain community, moving one node at a time until every level converges."""
    community = {node: node for edge in edges for node in edge}
    while True:
        weights = defaultdict(Counter)
        for src, dst in edges:
            weights[community[src]][community[dst]] += 1
            weights[community[dst]][community[src]] += 1
        labels = _move_until_converged(weights, 2 * len(edges))
        if len(set(labels.values())) == len(labels):
            return community
        community = {node: labels[supernode] for node, supernode in community.items()}


def _move_until_converged(
    weights: Mapping[Hashable, Counter], total_degree: int
) -> dict:
    labels = {node: node for node in weights}
    degree = {node: weights[node].total() for node in weights}
    volume, moved = dict(degree), True
    while moved:
        moved = False
        for node in sorted(weights):
            old_label = labels[node]
            volume[old_label] -= degree[node]
            weight_to = Counter({old_label: 0})
            for neighbour, weight in weights[node].items():
                weight_to[labels[neighbour]] += weight if neighbour != node else 0
            labels[node] = max(
                weight_to,
                key=lambda label: weight_to[label] * total_degree
                - volume[label] * degree[node],
            )
            volume[labels[node]] += degree[node]
            moved |= labels[node] != old_label
    return labels


def great_circle_distance_m(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    """Return the great-circle distance in metres between two (latitude, longitude) points."""
    lat_term, lon_term = (
        math.sin(math.radians(end - start) / 2) ** 2
        for start, end in zip(point_a, point_b)
    )
    haversine = (
        lat_term
        + math.cos(math.radians(point_a[0]))
        * math.cos(math.radians(point_b[0]))
        * lon_term
    )
    return 2 * 6_378_140 * math.asin(math.sqrt(min(1, haversine)))
