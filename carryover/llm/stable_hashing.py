"""Multi-probe locality-sensitive hashing (LSH) for Euclidean distance using 2-stable projections.

See Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004), and
Lv et al., "Multi-Probe LSH" (2007).
"""

from __future__ import annotations

import heapq
from itertools import product
from typing import NamedTuple

import numpy as np

MAX_HASHES = 24
MAX_TABLES = 64
# Slot widths to try when fitting, as multiples of a high quantile of true neighbour distances.
_SLOT_WIDTHS = (2.0, 3.0, 4.5)
_MAX_SLOT = 2.0**62


def generate_perturbation_sets(hashes: int, probes: int) -> np.ndarray:
    """Generate the perturbation sets most likely to find a neighbour, most probable first.

    Row i is a mask of the slot boundaries that probe i crosses; the first probe crosses none.
    Boundaries are ranked from nearest to farthest, so ranks r and ``2 * hashes - 1 - r`` bound the
    same slot and are mutually exclusive. A set's success probability decreases as its sum of
    expected squared distances increases.
    """
    rank = np.arange(1, hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = [*near_costs, *(1 - rank / (hashes + 1) + near_costs)[::-1]]
    perturbations: list[tuple[int, ...]] = [()]
    heap = [(costs[0], (0,))] if hashes else []
    while heap and len(perturbations) < probes:
        score, boundaries = heapq.heappop(heap)
        if not any(len(costs) - 1 - boundary in boundaries for boundary in boundaries):
            perturbations.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < len(costs):
            score += costs[next_boundary]
            heapq.heappush(
                heap, (score - costs[boundaries[-1]], (*boundaries[:-1], next_boundary))
            )
            heapq.heappush(heap, (score, (*boundaries, next_boundary)))
    masks = np.zeros((len(perturbations), len(costs)), np.int64)
    for probe, boundaries in enumerate(perturbations):
        masks[probe, list(boundaries)] = 1
    return masks


class HashTables:
    """LSH tables that each quantize ``hashes`` Gaussian projections into fixed-width slots.

    A bucket id is a random linear function of its slot numbers, modulo 2**64. This makes ids unique
    across tables, and computing an adjacent bucket's id takes a single addition. With zero hashes,
    each table has a single bucket.
    """

    def __init__(
        self,
        dimension: int,
        tables: int,
        hashes: int,
        width: float,
        probes: int,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        self.tables, self.hashes = tables, hashes
        self._directions = rng.standard_normal((dimension, tables * hashes)) / width
        self._shifts = rng.random(tables * hashes)
        self._factors = rng.integers(-(2**63), 2**63, (tables, hashes))
        self._origins = rng.integers(-(2**63), 2**63, tables)
        self._perturbations = generate_perturbation_sets(hashes, probes)

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        positions = (vectors @ self._directions + self._shifts).clip(
            -_MAX_SLOT, _MAX_SLOT
        )
        return positions.reshape(len(vectors), self.tables, self.hashes)

    def _names(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self._factors).sum(
            -1
        ) + self._origins

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        return self._names(self._positions(vectors))

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's bucket ids to probe, by table, then estimated success probability."""
        positions = self._positions(queries)
        fractions = positions - np.floor(positions)
        boundary_order = np.argsort(
            np.concatenate([fractions, 1 - fractions], -1), -1, kind="stable"
        )
        steps = np.concatenate([-self._factors, self._factors], -1)[None]
        id_deltas = (
            np.take_along_axis(steps, boundary_order, -1) @ self._perturbations.T
        )
        return (self._names(positions)[..., None] + id_deltas).reshape(len(queries), -1)


def build_single_bucket_table(dimension: int) -> HashTables:
    """Build a single-bucket table in which every vector is a candidate for every query."""
    return HashTables(dimension, tables=1, hashes=0, width=1.0, probes=1, seed=0)


class HashTablesFit(NamedTuple):
    """Fitted tables, with their recall and candidate fraction measured on the sampled queries."""

    tables: HashTables
    recall: float
    candidate_share: float


def fit_tables(
    queries: np.ndarray,
    neighbours: list[np.ndarray],
    background: np.ndarray,
    recall: float,
    tables: int,
    probes: int,
    seed: int,
) -> HashTablesFit:
    """Grid-search for the tables that reach the target ``recall`` with the fewest candidates.

    ``neighbours`` holds each query's true neighbours. Candidates are counted among the
    ``background`` vectors. The number of tables is doubled until the target recall is reached;
    raises ``ValueError`` if that would exceed :data:`MAX_TABLES`.
    """
    dimension = queries.shape[1]
    distances = [
        np.linalg.norm(vectors - query, axis=1)
        for query, vectors in zip(queries, neighbours)
    ]
    radius = np.quantile(np.concatenate(distances), recall) or background.std() or 1.0
    best_tables, min_candidates, best_recall = None, np.inf, 0.0
    rejected_widths: set[float] = set()
    for hashes, width in product(range(2, MAX_HASHES + 1, 2), _SLOT_WIDTHS):
        if width in rejected_widths:
            continue
        trial = HashTables(dimension, tables, hashes, width * radius, probes, seed)
        probed_buckets = trial.probes(queries)
        hits = [
            np.isin(trial.buckets(vectors), buckets).any(1)
            for buckets, vectors in zip(probed_buckets, neighbours)
        ]
        if (trial_recall := np.concatenate(hits).mean()) < recall:
            rejected_widths.add(width)
            continue
        sorted_probes, background_buckets = np.sort(
            probed_buckets, None
        ), trial.buckets(background)
        num_candidates = (
            sorted_probes.searchsorted(background_buckets, "right")
            - sorted_probes.searchsorted(background_buckets)
        ).sum()
        if num_candidates <= min_candidates:
            best_tables, min_candidates, best_recall = (
                trial,
                num_candidates,
                trial_recall,
            )
    if best_tables:
        background_buckets = best_tables.buckets(background)
        candidate_masks = [
            np.isin(background_buckets, buckets).any(1)
            for buckets in best_tables.probes(queries)
        ]
        return HashTablesFit(best_tables, best_recall, np.mean(candidate_masks))
    if 2 * tables > MAX_TABLES:
        raise ValueError(
            f"{tables} tables do not reach a recall of {recall}; allow more probes"
        )
    return fit_tables(queries, neighbours, background, recall, 2 * tables, probes, seed)
