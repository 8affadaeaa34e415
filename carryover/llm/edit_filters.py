"""Blocked Bloom filters, one per word length, for probing edits without building edited strings.

A word's hash is a position-weighted sum of its code points, so the hash of any single edit can be
derived from it in constant time. Following Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters" (2007), all bits for a word are stored in one 64-byte block.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carryover.llm.arrays import lengths_to_offsets, owners, concat_ranges

LANES = 8
BLOCK_BYTES = 8 * LANES
NO_BLOCK = -1

# Longer words have more edits and costlier false positives, so they get more bits per word.
_LEAST_BITS_PER_WORD, _BITS_PER_LETTER = 16, 2


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, using its published constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.append(np.uint64(0), values.cumsum())


class CodePointBatch:
    """A batch of words stored as a flat array of code points.

    For each code point, ``word`` holds its word index and ``place`` its position in that word.
    """

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.word = owners(self.lengths)
        self.place = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        utf32_bytes = "".join(words.to_pylist()).encode("utf-32-le")
        self._letters = np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)
        self._weights = _splitmix64_mix(self.place.astype(np.uint64))
        self._offsets = lengths_to_offsets(self.lengths)
        self._before = _prefix_sums(self._letters * self._weights)
        self._sums = np.diff(self._before[self._offsets])

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return _splitmix64_mix(self._sums)

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code point indices and resulting hashes of single-character deletions.

        Only the first character in a run of identical characters is deleted.
        """
        indices = np.flatnonzero(
            (self.place == 0) | (self._letters != np.roll(self._letters, 1))
        )
        shifted_sums = _prefix_sums(self._letters * np.roll(self._weights, 1))
        prefix_sums = (
            self._before[indices] - self._before[self._offsets[self.word[indices]]]
        )
        suffix_sums = (
            shifted_sums[self._offsets[self.word[indices] + 1]]
            - shifted_sums[indices + 1]
        )
        return indices, _splitmix64_mix(prefix_sums + suffix_sums)

    def replacements(self, char: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of code points below ``char`` and the hashes after substituting it."""
        indices = np.flatnonzero(self._letters < ord(char))
        deltas = (np.uint64(ord(char)) - self._letters[indices]) * self._weights[
            indices
        ]
        return indices, _splitmix64_mix(self._sums[self.word[indices]] + deltas)


class ShardLayout:
    """Maps each word length to its filter's range in a contiguous array of blocks."""

    def __init__(self, words_per_length: Mapping[int, int]):
        self._lengths = np.array(sorted(words_per_length), np.int64)
        word_counts = np.array(
            [words_per_length[length] for length in self._lengths], np.int64
        )
        num_bits = word_counts * np.maximum(
            _LEAST_BITS_PER_WORD, _BITS_PER_LETTER * self._lengths
        )
        self._sizes = -(-num_bits // (8 * BLOCK_BYTES))
        self._firsts = lengths_to_offsets(self._sizes)
        self.blocks = int(self._firsts[-1])

    def lengths_within(self, blocks: range) -> tuple[int, int]:
        """Return the minimum and maximum word lengths whose filters overlap ``blocks``."""
        shards = np.searchsorted(self._firsts, [blocks[0], blocks[-1]], "right") - 1
        return tuple(self._lengths[shards].tolist())

    def blocks_of(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the block index of each hash, or ``NO_BLOCK`` if its word length has no filter."""
        shards = np.searchsorted(self._lengths, lengths).clip(
            max=len(self._lengths) - 1
        )
        blocks = (
            self._firsts[shards] + (hashes >> 1).astype(np.int64) % self._sizes[shards]
        )
        return np.where(self._lengths[shards] == lengths, blocks, NO_BLOCK)


def lane_bits(hashes: np.ndarray, lane: int) -> np.ndarray:
    """Return each hash's single-bit mask for the given lane of its block."""
    return np.uint64(1) << (_splitmix64_mix(hashes) >> 6 * lane & 63)


@dataclass(frozen=True)
class FilterWindow:
    """Filter blocks starting at ``first_block``. ``bits`` has one row of lanes per block."""

    shards: ShardLayout
    first_block: int
    bits: np.ndarray

    def positives(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the indices of hashes whose block is in this window and has all their bits set."""
        rows = self.shards.blocks_of(hashes, lengths) - self.first_block
        matches = np.flatnonzero((rows >= 0) & (rows < len(self.bits)))
        for lane in range(LANES):
            matches = matches[
                self.bits[rows[matches], lane] & lane_bits(hashes[matches], lane) != 0
            ]
        return matches

    def promising_edits(
        self, words: CodePointBatch, alphabet: str
    ) -> Iterator[tuple[str, np.ndarray]]:
        """Yield (replacement character, code point indices) for edits that pass the Bloom filter.

        An empty replacement is a deletion. Insertions and substitutions with a lower code point are
        the inverses of the edits probed, so they are skipped and each pair is found exactly once.
        """
        for char in ("", *alphabet):
            indices, hashes = words.replacements(char) if char else words.deletions()
            lengths = words.lengths[words.word[indices]] + len(char) - 1
            yield char, indices[self.positives(hashes, lengths)]
