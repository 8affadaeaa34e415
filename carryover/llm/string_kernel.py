"""Gap-weighted subsequence kernel for word similarity.

See Lodhi et al., "Text Classification Using String Kernels" (2002). Words are similar if they share
short, possibly non-contiguous subsequences, with a decay factor applied per skipped character. This
makes the similarity robust to inserted, repeated, masked or deleted characters.

Two insertions break most short subsequences of a short word, so the full-length landmark words are
also used as subsequence features. Spaces are treated as ordinary characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from carryover.llm.arrays import (
    iter_batch_spans,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from carryover.llm.whole_words import WholeWordMatcher

# Each occurrence is packed into one integer sort key: word index, subsequence hash, gap count.
_HASH_BITS, _GAP_BITS = 44, 4
_CHARACTERS_PER_BATCH = 4096
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Polynomial cosine kernel over short subsequences, plus a term for shared landmark matches.

    Attributes:
        order: Subsequence length; the word's start and end markers count as characters.
        max_gaps: Maximum skipped characters per occurrence. Pruning the rest keeps the cost linear.
        decay: Decay factor per skipped character.
        degree: Exponent applied to the cosine to suppress weak similarity between unrelated words.
        whole_weight: Weight added when two words both match the same landmark as a whole word.
        whole_decay: Decay factor per skipped or missing character in a whole-word match.
    """

    order: int = 3
    max_gaps: int = 2
    decay: float = 0.7
    degree: int = 3
    whole_weight: float = 2.0
    whole_decay: float = 0.95

    def __post_init__(self):
        if not (
            self.order >= 2 and self.degree >= 1 and 0 <= self.max_gaps < 2**_GAP_BITS
        ):
            raise ValueError(
                "order must be at least 2, degree at least 1 and max_gaps 0 to 15"
            )

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors for up to 65,536 words as (word index, hash, weight) arrays."""
        encoded = "".join(f"<{word}>" for word in words).encode("utf-32-le")
        code_points = np.frombuffer(encoded, "<u4").astype(np.uint64)
        word_ids = owners(np.array([len(word) + 2 for word in words], np.int64)).astype(
            np.uint64
        )
        occurrences = []
        for shifts in combinations(
            range(1, self.order + self.max_gaps), self.order - 1
        ):
            size = max(0, len(code_points) - shifts[-1])
            hashed = code_points[:size] * _GOLDEN_RATIO
            for shift in shifts:
                hashed = (
                    hashed ^ hashed >> 29 ^ code_points[shift:][:size]
                ) * _GOLDEN_RATIO
            keys = word_ids[:size] << _HASH_BITS | hashed >> 64 - _HASH_BITS
            valid_keys = keys[word_ids[:size] == word_ids[shifts[-1] :]]
            occurrences.append(valid_keys << _GAP_BITS | shifts[-1] + 1 - self.order)
        ordered = np.sort(np.concatenate(occurrences))
        keys = (ordered >> _GAP_BITS).view(np.int64)
        decays = self.decay ** np.arange(2**_GAP_BITS)
        is_new = np.diff(keys, prepend=-1) != 0
        weights = np.bincount(
            is_new.cumsum() - 1, decays[ordered.view(np.int64) & len(decays) - 1]
        )
        word_idx = keys[is_new] >> _HASH_BITS
        hashes = keys[is_new] & 2**_HASH_BITS - 1
        return (
            word_idx,
            hashes,
            weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
        )


class Landmarks:
    """Reference words for kernel evaluation, stored in an inverted index by subsequence."""

    def __init__(self, kernel: SubsequenceKernel, words: list[str]):
        self.kernel, self.words = kernel, words
        landmark_ids, hashes, weights = kernel.features(words)
        order = np.argsort(hashes, kind="stable")
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        self._subsequences = pd.Index(unique_hashes)
        self._counts = np.append(counts, 0)
        self._starts = lengths_to_offsets(counts)
        self._landmarks = landmark_ids[order]
        self._weights = weights[order]
        self._wholes = WholeWordMatcher(words, kernel.max_gaps)
        self._holders: list[list[tuple[int, float]]] = [[] for _ in words]
        for idx, target_idx, gaps in self._wholes.within(pa.array(words, pa.string())):
            self._holders[target_idx].append(
                (idx, kernel.whole_weight * kernel.whole_decay**gaps)
            )

    def _similarities(self, words: pa.Array) -> Iterator[np.ndarray]:
        num_landmarks = len(self.words)
        yield np.zeros((0, num_landmarks))
        lengths = pc.utf8_length(words).to_numpy() + 2
        for start, stop in iter_batch_spans(
            lengths_to_offsets(lengths), _CHARACTERS_PER_BATCH
        ):
            word_idx, hashes, weights = self.kernel.features(
                words[start:stop].to_pylist()
            )
            feature_idx = self._subsequences.get_indexer(hashes)
            counts = self._counts[feature_idx]
            postings = concat_ranges(self._starts[feature_idx], counts)
            flat_idx = (
                np.repeat(word_idx * num_landmarks, counts) + self._landmarks[postings]
            )
            products = np.repeat(weights, counts) * self._weights[postings]
            cosines = np.bincount(flat_idx, products, (stop - start) * num_landmarks)
            scores = cosines.astype(np.float64)
            for _ in range(self.kernel.degree - 1):
                scores *= cosines
            for row, target_idx, gaps in self._wholes.within(words[start:stop]):
                for col, weight in self._holders[target_idx]:
                    scores[row * num_landmarks + col] += (
                        weight * self.kernel.whole_decay**gaps
                    )
            yield scores.reshape(stop - start, num_landmarks)

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix with one row per word and one column per landmark."""
        return np.concatenate(list(self._similarities(words)))

    def expansion(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return each word's weighted sum of :meth:`similarities`, batched to limit memory use."""
        sums = [
            np.einsum("wl,l->w", block, coefficients)
            for block in self._similarities(words)
        ]
        return np.concatenate(sums)
