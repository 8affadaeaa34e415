"""Test gapped whole-word matching against brute-force string comparison on synthetic words."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from carryover.llm.whole_words import LEGIBLE_LETTERS, WholeWordMatcher

# A small alphabet makes matches common. Word signatures treat "A" as "a" at either end of a word.
LETTERS = "aAbcé"


def without(word, num_deletions):
    """Yield every variant of ``word`` with ``num_deletions`` interior characters removed."""
    for deleted_indices in combinations(range(1, len(word) - 1), num_deletions):
        yield "".join(
            letter for i, letter in enumerate(word) if i not in deleted_indices
        )


def reference_matches(word, targets, max_gaps):
    gaps_by_variant = {
        variant: gaps for gaps in range(max_gaps + 1) for variant in without(word, gaps)
    }
    for target_index, target in enumerate(targets):
        if target in gaps_by_variant:
            yield target_index, gaps_by_variant[target]
        elif max_gaps and len(target) >= LEGIBLE_LETTERS and word in without(target, 1):
            yield target_index, 1


@pytest.mark.parametrize("max_gaps", [0, 2])
def test_search_matches_brute_force_within_words_and_across_spaces(max_gaps):
    rng = random.Random(3)
    random_words = [
        "".join(rng.choices(LETTERS, k=rng.randint(2, 9))) for _ in range(600)
    ]
    targets = random_words[:60]
    words = [*random_words, *[word[:3] + word[4:] for word in targets]]
    matcher = WholeWordMatcher(targets, max_gaps)
    expected = [
        (n, *match)
        for n, word in enumerate(words)
        for match in reference_matches(word, targets, max_gaps)
    ]
    assert list(matcher.within(pa.array(words))) == expected

    word_ids = rng.choices(range(len(words)), k=2000)
    bigrams = [
        f"{words[left]} {words[right]}" for left, right in zip(word_ids, word_ids[1:])
    ]
    expected_bigrams = [
        (n, bigram)
        for n, bigram in enumerate(bigrams)
        if list(reference_matches(bigram, targets, max_gaps))
    ]
    positions, matches = matcher.across_spaces(pa.array(words), np.array(word_ids))
    assert list(zip(positions, matches.to_pylist())) == expected_bigrams
    assert bool(expected_bigrams) == bool(max_gaps)


def test_handles_empty_targets_and_empty_input():
    assert not list(WholeWordMatcher([], 2).within(pa.array(["word"])))
    assert not list(WholeWordMatcher(["word"], 2).within(pa.array([], pa.string())))
