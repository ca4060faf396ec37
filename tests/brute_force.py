"""Brute-force reference implementations of algorithms that can't be expressed in SQL."""

from itertools import pairwise
from math import inf

import numpy as np


def find_timezone(lon: float, lat: float, zones: list[dict]) -> str | None:
    def count_ray_crossings(zone: dict) -> int:
        return sum(
            (a["lat"] > lat) != (b["lat"] > lat)
            and lon
            < a["lon"]
            + (lat - a["lat"]) / (b["lat"] - a["lat"]) * (b["lon"] - a["lon"])
            for ring in zone["rings"]
            for a, b in pairwise(ring)
        )

    return min(
        (zone["timezone"] for zone in zones if count_ray_crossings(zone) % 2),
        default=None,
    )


def compute_page_rank(
    edges: list[tuple[str, str, float]], damping: float = 0.85
) -> dict[str, float]:
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T,
        np.full(len(nodes), 1 - damping),
    )
    return {node: score / len(nodes) for node, score in zip(nodes, scores, strict=True)}


def distances(edges: list[tuple[str, str, float]], source: str) -> dict[str, float]:
    min_distances, changed = {source: 0}, True
    while changed:
        changed = False
        for src, dst, weight in edges:
            if min_distances.get(src, inf) + weight < min_distances.get(dst, inf):
                min_distances[dst], changed = min_distances[src] + weight, True
    return min_distances


def fit_ridge_regression(features: np.ndarray, target: np.ndarray) -> list[float]:
    """Return the intercept, slopes and RMSE, applying an L2 penalty of 1 by augmenting the design matrix."""
    design = np.column_stack([np.ones(len(target)), features])
    penalties = np.eye(design.shape[1])[1:]
    coefficients, *_ = np.linalg.lstsq(
        np.vstack([design, penalties]), np.append(target, np.zeros(len(penalties)))
    )
    return [*coefficients, np.sqrt(np.mean((design @ coefficients - target) ** 2))]


def is_near_quantile(
    estimate: float, values: np.ndarray, quantile: float, slack: float
) -> bool:
    """Check whether the estimate's relative rank is within ``slack`` of ``quantile``, allowing one extra rank."""
    count = len(values)
    return bool(
        values.min() <= estimate <= values.max()
        and (values < estimate).sum() <= (quantile + slack) * count + 1
        and (values <= estimate).sum() >= (quantile - slack) * count - 1
    )
