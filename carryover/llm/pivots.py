"""Compute nearest-pivot signatures for vectors, relative to a centre fitted to the data.

Pivots are seeded Gaussian points, and the nearest pivot is the one with the largest inner product.
The correlation between two vectors' scores then equals their cosine similarity, in any dimension.
Pivots sampled from the data would concentrate in large near-duplicate clusters and fragment them.

Real embeddings share a common direction, which would skew most of them into a few inverted lists.
Moving the centre towards their mean spreads them out, but also separates similar pairs. The centre
is therefore shifted only as far as recall, measured on a sample, allows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from carryover.llm.vectors import normalize_vectors

_ELEMENTS_PER_BATCH = 1 << 21
_MAX_PIVOT_ELEMENTS = 1 << 25
_MAX_SLICE_ELEMENTS = 1 << 22
_MIN_PIVOTS = _FEWEST_SLICE_ROWS = 256
# Fractions of the mean to try as the centre, and the maximum allowed ratio of a trial's false
# positives to those of the best centre so far.
_CENTRE_SHIFTS = (0.5, 0.7, 0.8, 0.9, 1.0)
_MAX_CANDIDATE_RATIO = 0.8


@dataclass(frozen=True)
class PivotOptions:
    """Signature and retrieval options. The defaults suit cosine similarities of 0.95 and above.

    Attributes:
        pivots: Number of pivots. By default it scales with the square root of the vector count to
            balance signature and comparison costs, capped at 256 MB of pivots.
        described: Number of nearest pivots in a vector's signature.
        indexed: Number of nearest pivots a vector is indexed under. Each adds one shuffled copy.
        min_shared: Minimum number of signature pivots two vectors must share to be candidates.
        slice_rows: Inverted lists longer than this are split into slices, which are compared
            pairwise in separate tasks. Defaults to three times the average list length or 32 MB
            of vectors, whichever is smaller.
        crowd_sample: Maximum sample size for finding the centres of large near-duplicate clusters.
            Clusters missed by the sample are compared pairwise.
        centre_sample: Maximum sample size for fitting the pivot centre.
        recall: Minimum recall, on sample pairs exactly at the threshold, required to move the
            centre away from the origin.
        seed: Random seed for the pivots and sampling.
    """

    pivots: int | None = None
    described: int = 24
    indexed: int = 8
    min_shared: int = 6
    slice_rows: int | None = None
    crowd_sample: int = 2048
    centre_sample: int = 512
    recall: float = 0.95
    seed: int = 0

    def __post_init__(self):
        if not (
            1 <= self.indexed <= self.described and self.min_shared <= self.described
        ):
            raise ValueError("indexed and min_shared cannot exceed described")

    def pivots_for(self, count: int, dimension: int) -> int:
        """Return the number of pivots to use for ``count`` vectors."""
        target = min(
            self.indexed * math.isqrt(count), _MAX_PIVOT_ELEMENTS // max(dimension, 1)
        )
        return max(self.pivots or max(target, _MIN_PIVOTS), self.described)

    def slice_rows_for(self, count: int, dimension: int) -> int:
        """Return the number of rows per slice for ``count`` vectors."""
        avg_list_size = count * self.indexed // self.pivots_for(count, dimension)
        max_rows = min(
            3 * avg_list_size, _MAX_SLICE_ELEMENTS // max(dimension, self.described)
        )
        return self.slice_rows or max(max_rows, _FEWEST_SLICE_ROWS)


class Pivots:
    """Random Gaussian pivots, generated deterministically from the options."""

    def __init__(self, count: int, dimension: int, options: PivotOptions):
        self._points = np.random.default_rng(options.seed).standard_normal(
            (dimension, count)
        )
        self._described = options.described

    def describe(self, vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """Return each vector's signature: the ids of its nearest pivots, nearest first."""
        batch_size = max(1, _ELEMENTS_PER_BATCH // self._points.shape[1])
        signatures = []
        for start in range(0, len(vectors), batch_size):
            neg_scores = (
                centre - normalize_vectors(vectors[start : start + batch_size])
            ) @ self._points
            nearest = np.argpartition(neg_scores, self._described - 1)[
                :, : self._described
            ]
            order = np.argsort(np.take_along_axis(neg_scores, nearest, 1))
            signatures.append(np.take_along_axis(nearest, order, 1).astype(np.int32))
        return np.concatenate(signatures)


def count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = np.inf
) -> np.ndarray:
    """Count the shared pivot ids less than ``below`` for each pair of left and right signatures."""
    pivots, left_indices = np.unique(left, return_inverse=True)
    right_indices = np.searchsorted(pivots, right).clip(max=len(pivots) - 1)
    is_shared = (pivots[right_indices] == right) & (right < below)
    inverted_lists = np.zeros((len(pivots), len(right)), np.uint8)
    inverted_lists[right_indices[is_shared], np.nonzero(is_shared)[0]] = 1
    return inverted_lists[left_indices.T].sum(0, dtype=np.uint16)


class Centre(NamedTuple):
    """A centre used to rank pivots, with its metrics on a sample.

    Attributes:
        point: Coordinates of the centre.
        recall: Fraction of pairs at the threshold that become candidates.
        needless: Fraction of all pairs that are false positives, sharing an inverted list despite
            being below the threshold.
    """

    point: np.ndarray
    recall: float
    needless: float


def _rotate_to_cosine(unit_vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Rotate each vector towards another so its similarity to the original equals ``cosine``."""
    directions = np.roll(unit_vectors, 1, 0) + 1e-6 * np.random.default_rng(
        seed
    ).standard_normal(unit_vectors.shape)
    directions = normalize_vectors(
        directions - (directions * unit_vectors).sum(1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * directions


def fit_centre(
    sample: np.ndarray, pivots: Pivots, threshold: float, options: PivotOptions
) -> Centre:
    """Shift the centre towards the sample mean to reduce false positives while preserving recall.

    Falls back to the origin if no shift both meets the recall target and prunes enough pairs.
    """
    unit_vectors = normalize_vectors(sample)
    num_indexed = options.indexed
    rotated = (
        _rotate_to_cosine(unit_vectors, threshold, options.seed)
        if unit_vectors.shape[1] > 1
        else unit_vectors
    )
    is_below_threshold = unit_vectors @ unit_vectors.T < threshold

    def evaluate_centre(point: np.ndarray) -> Centre:
        signatures = pivots.describe(unit_vectors, point)
        rotated_signatures = pivots.describe(rotated, point)
        is_candidate = (
            count_shared_pivots(
                signatures[:, :num_indexed], rotated_signatures[:, :num_indexed]
            ).diagonal()
            > 0
        )
        is_candidate &= (
            count_shared_pivots(signatures, rotated_signatures).diagonal()
            >= options.min_shared
        )
        shares_list = (
            count_shared_pivots(
                signatures[:, :num_indexed], signatures[:, :num_indexed]
            )
            > 0
        )
        return Centre(
            point, is_candidate.mean(), (shares_list & is_below_threshold).mean()
        )

    best = evaluate_centre(np.zeros(unit_vectors.shape[1]))
    for trial in (
        evaluate_centre(shift * unit_vectors.mean(0)) for shift in _CENTRE_SHIFTS
    ):
        if (
            trial.recall >= options.recall
            and trial.needless < _MAX_CANDIDATE_RATIO * best.needless
        ):
            best = trial
    return best
