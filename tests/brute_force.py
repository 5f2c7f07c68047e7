"""Unoptimized reference graph algorithms. Edges are dicts of (source, target) to weight or cost."""

import heapq
from collections import defaultdict


def pagerank(nodes, weights, damping=0.85):
    out_weights = defaultdict(int)
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        next_scores = dict.fromkeys(
            nodes, (1 - damping + damping * dangling_mass) / len(nodes)
        )
        for (source, target), weight in weights.items():
            next_scores[target] += (
                damping * scores[source] * weight / out_weights[source]
            )
        scores = next_scores
    return scores


def shortest_paths(costs):
    """Return all-pairs shortest paths (Dijkstra) as sorted (source, target, cost, hops) tuples."""
    neighbours = defaultdict(list)
    for (source, target), cost in costs.items():
        neighbours[source].append((target, cost))
    paths = []
    for source in list(neighbours):
        distances, queue = {}, [(0, 0, source)]
        while queue:
            cost, hops, node = heapq.heappop(queue)
            if node not in distances:
                distances[node] = (cost, hops)
                for target, edge_cost in neighbours[node]:
                    heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
        paths += [
            (source, target, *distances[target])
            for target in distances
            if target != source
        ]
    return sorted(paths)
