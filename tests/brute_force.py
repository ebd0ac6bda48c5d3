"""Naive single-machine reference implementations for verifying the distributed algorithms."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations


def count_pairs(basket_items: Iterable[tuple]) -> Counter:
    """Count the baskets in which each pair of items co-occurs."""
    baskets = defaultdict(set)
    for basket, item in basket_items:
        baskets[basket].add(item)
    return Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )


def build_adjacency(edge_weights: Counter) -> dict:
    adjacency = defaultdict(dict)
    for (a, b), weight in edge_weights.items():
        adjacency[a][b] = adjacency[b][a] = weight
    return adjacency


def pagerank(adjacency: dict, iterations: int) -> dict:
    out_weights = {
        node: sum(neighbors.values()) for node, neighbors in adjacency.items()
    }
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(
                scores[neighbor] * weight / out_weights[neighbor]
                for neighbor, weight in neighbors.items()
            )
            for node, neighbors in adjacency.items()
        }
    return scores


def components(edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def great_circle_km(a: tuple, b: tuple) -> float:
    def to_unit_vector(point: tuple) -> tuple:
        lat, lng = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(1.0, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )
