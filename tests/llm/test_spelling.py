"""Test spelling groups against an all-pairs comparison. The misspellings are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from carryover.llm.queries import spelling_variants
from carryover.llm.spelling import (
    count_words,
    group_spellings,
    promising_edits,
    extract_word_occurrences,
)
from tests.comparison import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, load_sample_texts

WORD_COUNTS_SCHEMA = "word string, n bigint"


def tokenize(text):
    tokens = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [token.encode().lower().decode() for token in tokens]


def count_frequent_words(words):
    return {word: n for word, n in Counter(words).items() if len(word) >= 6 and n >= 5}


def are_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_len = next(
        (n for n, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def groups(counts):
    """Compute the expected ``group_spellings`` rows from a mapping of word to count."""
    neighbours = defaultdict(list)
    for left, right in combinations(counts, 2):
        if abs(len(left) - len(right)) < 2 and are_one_edit_apart(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)
    top_neighbour = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbours.items()
    }
    corrections = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def random_counts(alphabet, num_words, lengths):
    rng = random.Random(41)
    words = (
        "".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(num_words)
    )
    return {word: rng.choice([1, 4, 5, 25, 125, 700]) for word in words}


@pytest.mark.parametrize(
    "filter_bytes", [1 << 20, 512], ids=["one pass", "several passes"]
)
def test_dense_vocabulary_matches_brute_force(spark, filter_bytes):
    counts = random_counts("abé￮\U00020bb7", 1500, [1, 2, 3, 4, 5, 7])
    result_df = group_spellings(
        create_df(spark, counts.items(), WORD_COUNTS_SCHEMA), filter_bytes=filter_bytes
    )
    assert rows(result_df) == groups(counts)


def test_job_matches_brute_force(spark, data_root):
    counts = count_frequent_words(
        token
        for text in load_sample_texts(data_root).values()
        for token in tokenize(text)
    )
    assert rows(spelling_variants(spark, data_root / "sf0.001")) == groups(counts)


def test_few_false_positive_edits_reach_the_shuffle(spark):
    counts = random_counts("abcdefghijklmnopqrstuvwxyz", 20_000, [6, 7, 8, 9])
    num_candidates = sum(13 * len(word) for word in counts)
    assert (
        0
        < promising_edits(create_df(spark, counts.items(), WORD_COUNTS_SCHEMA)).count()
        < 0.002 * num_candidates
    )


def test_resolves_long_chain_to_root_and_breaks_ties_alphabetically(spark):
    counts = {"x" * (6 + n): 5**n for n in range(12)} | {
        "colur": 2,
        "color": 10,
        "colour": 10,
    }
    actual = rows(group_spellings(create_df(spark, counts.items(), WORD_COUNTS_SCHEMA)))
    assert actual == groups(counts)
    assert actual[2][:2] == ("colur", "color") and actual[3][2] == "x" * 17


def test_handles_edge_case_rows_long_words_and_conflicting_columns(spark):
    long_word = "ab" * 20_000
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCLAIRS×2 Éclair, éclair_ECLAIR",
        f"{long_word} {long_word[1:]}",
    ]
    documents = [*enumerate(texts), (None, "eclair " * 100_000)] * 5
    df = create_df(spark, documents).selectExpr(
        "*", "1 AS word", "2 AS n", "3 AS run", "4 AS key"
    )
    counts = count_frequent_words(
        token for _, text in documents for token in tokenize(text)
    )
    assert rows(group_spellings(count_words(extract_word_occurrences(df)))) == groups(
        counts
    )


def test_drops_invalid_counts_and_sums_duplicates(spark):
    counts = [
        (None, 9),
        ("", 9),
        ("ab", None),
        ("ac", 0),
        ("ad", 1),
        ("ae", 2),
        ("ae", 3),
    ]
    assert rows(
        group_spellings(create_df(spark, counts, WORD_COUNTS_SCHEMA))
    ) == groups({"ad": 1, "ae": 5})
    with pytest.raises(ValueError, match="circle"):
        group_spellings(create_df(spark, counts, WORD_COUNTS_SCHEMA), ratio=1)


def test_handles_empty_input(spark):
    assert group_spellings(
        count_words(extract_word_occurrences(create_df(spark, [])))
    ).isEmpty()
