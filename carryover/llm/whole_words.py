"""Gap-tolerant whole-word matching within a longer word or across two adjacent words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carryover.llm.texts import get_bytes_and_offsets

# Minimum length at which a word is still recognisable with one letter deleted.
LEGIBLE_LETTERS = 8

# A word's hash slot combines five bits each from its first byte, last byte and length.
_FIELD_BITS = 32
# Letter masks use only 31 bits, so no word can match the all-ones mask of an empty slot.
_LETTER_BITS = (1 << np.arange(256) % 31).astype(np.uint32)


class _WordSignatures(NamedTuple):
    """Word signatures for insertion-tolerant prefiltering: end bytes, length and letter bitmask."""

    first: np.ndarray
    last: np.ndarray
    length: np.ndarray
    letters: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> _WordSignatures:
        data, offsets = get_bytes_and_offsets(words)
        data = np.append(data, np.uint8(0))
        letter_masks = np.bitwise_or.reduceat(_LETTER_BITS[data], offsets)[:-1]
        lengths = pc.utf8_length(words).to_numpy()
        return cls(data[offsets[:-1]], data[offsets[1:] - 1], lengths, letter_masks)

    def spaced(self, left: np.ndarray, right: np.ndarray) -> _WordSignatures:
        """Return the signatures of the words at ``left`` and ``right`` joined by a space."""
        length = self.length[left] + 1 + self.length[right]
        letter_masks = self.letters[left] | self.letters[right]
        return _WordSignatures(self.first[left], self.last[right], length, letter_masks)

    def slots(self) -> np.ndarray:
        slot_prefix = self.length % _FIELD_BITS * _FIELD_BITS + self.first % _FIELD_BITS
        return slot_prefix * _FIELD_BITS + self.last % _FIELD_BITS


def _generate_search_forms(word: str, max_gaps: int) -> Iterator[tuple[str, int, int]]:
    """Yield (pattern, matching word length, gap count) for each search variant of ``word``."""
    for gaps in range(max_gaps + 1):
        yield word, len(word) + gaps, gaps
    if max_gaps and len(word) >= LEGIBLE_LETTERS:
        for variant in sorted(
            {word[:i] + word[i + 1 :] for i in range(1, len(word) - 1)}
        ):
            yield variant, len(variant), 1


class WholeWordMatcher:
    """Match target words as subsequences anchored at both ends, with at most ``max_gaps`` gaps.

    Long targets also match with one interior letter deleted, which counts as a gap. A vectorized
    signature prefilter rejects nearly all words with no false negatives. The remaining candidates
    are verified character by character.
    """

    def __init__(self, words: list[str], max_gaps: int):
        self._by_ends = defaultdict(list)
        self._required = np.full(_FIELD_BITS**3, 2**32 - 1, np.uint32)
        forms = [
            (i, *form)
            for i, word in enumerate(words)
            for form in _generate_search_forms(word, max_gaps)
        ]
        for target_idx, pattern, length, gaps in forms:
            self._by_ends[pattern[:1], pattern[-1:], length].append(
                (target_idx, pattern, gaps)
            )
        signatures = _WordSignatures.of(
            pa.array([pattern for _, pattern, _, _ in forms], pa.string())
        )
        expected = signatures._replace(
            length=np.array([length for *_, length, _ in forms], np.int64)
        )
        np.bitwise_and.at(self._required, expected.slots(), expected.letters)

    def _possible(self, signatures: _WordSignatures) -> np.ndarray:
        return np.flatnonzero(
            self._required[signatures.slots()] & ~signatures.letters == 0
        )

    def within(self, words: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield (input word index, target word index, gap count) for each match."""
        candidate_indices = self._possible(_WordSignatures.of(words))
        for word_idx, word in zip(
            candidate_indices, words.take(candidate_indices).to_pylist()
        ):
            for target_idx, pattern, gaps in self._by_ends.get(
                (word[:1], word[-1:], len(word)), ()
            ):
                remaining_chars = iter(word)
                if all(char in remaining_chars for char in pattern):
                    yield word_idx, target_idx, gaps

    def across_spaces(
        self, vocabulary: pa.Array, words: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the start positions and joined text of adjacent word pairs that match a target."""
        positions = self._possible(
            _WordSignatures.of(vocabulary).spaced(words[:-1], words[1:])
        )
        pair_words = vocabulary.take(words[positions]), vocabulary.take(
            words[positions + 1]
        )
        pairs = pc.binary_join_element_wise(
            *pair_words, pa.scalar(" ", vocabulary.type)
        )
        match_indices = np.unique(
            np.array([idx for idx, _, _ in self.within(pairs)], np.int64)
        )
        return positions[match_indices], pairs.take(match_indices)
