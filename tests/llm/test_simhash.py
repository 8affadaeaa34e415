"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash

from carryover.llm import bk_trees
from carryover.llm.bk_trees import BKForest, build_trees, hamming
from carryover.llm.queries import simhash_duplicates
from carryover.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_physical_plan,
    generate_text,
    load_sample_texts,
    reference_connected_components,
)


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(texts, radius):
    fingerprints = [plain_fingerprint(text) for text in texts]
    adjacency = np.array(
        [[(a ^ b).bit_count() <= radius for a in fingerprints] for b in fingerprints]
    )
    return list(zip(fingerprints, reference_connected_components(adjacency)))


def generate_near_duplicates(count):
    rng = random.Random(5)
    words = generate_text(rng, 400).split()
    variants = []
    for _ in range(count):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        variants.append(" ".join(words))
    rng.shuffle(variants)
    return variants


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_tree_search_returns_exactly_the_nodes_within_radius(radius):
    random_bits = np.random.default_rng(1).integers(-(2**63), 2**63, (5, 600))
    values = np.unique(np.bitwise_and.reduce(random_bits))
    offsets = np.array([0, 1, 150, len(values)])
    forest = BKForest(values, build_trees(values, offsets), offsets)
    tree_ids = np.arange(len(values)) % 3
    actual = [
        pair
        for batch in forest.within(values, tree_ids, radius)
        for pair in zip(*batch)
    ]
    in_tree = (
        np.searchsorted(offsets, np.arange(len(values)), "right") - 1
        == tree_ids[:, None]
    )
    in_radius = hamming(values[:, None], values) <= radius
    assert sorted(actual) == list(zip(*np.nonzero(in_tree & in_radius)))


def test_tree_search_prunes_most_nodes(monkeypatch):
    values = np.random.default_rng(2).integers(-(2**63), 2**63, 4000)
    offsets = np.array([0, 4000])
    forest = BKForest(values, build_trees(values, offsets), offsets)
    visits = []
    monkeypatch.setattr(
        bk_trees, "hamming", lambda a, b: visits.append(len(a)) or hamming(a, b)
    )
    list(forest.within(values[:100], np.zeros(100, int), 2))
    assert sum(visits) < 0.1 * 100 * len(values)


@pytest.mark.parametrize(
    "radius, options",
    [(2, {}), (2, {"tree_nodes": 4, "broadcast_nodes": 0}), (0, {}), (5, {})],
)
def test_groups_match_brute_force(spark, radius, options):
    texts = [
        *generate_near_duplicates(60),
        *EDGE_CASE_TEXTS,
        "two words",
        *["ONE"] * 30,
    ]
    actual = rows(
        near_duplicate_groups(create_df(spark, enumerate(texts)), 3, radius, **options)
    )
    assert [
        (fingerprint % 2**64, group) for _, fingerprint, group in actual
    ] == reference_groups(texts, radius)


def test_job_matches_brute_force(spark, data_root):
    texts = [text for _, text in sorted(load_sample_texts(data_root).items())]
    groups = enumerate(reference_groups(texts, 2))
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, (fingerprint, group) in groups
    ]
    assert rows(simhash_duplicates(spark, data_root / "sf0.001")) == expected


def test_fingerprints_long_text_without_truncation(spark):
    prefix = generate_text(random.Random(6), 20_000)
    texts = [prefix, f"{prefix} {'and so on ' * 20_000}"]
    actual = rows(
        near_duplicate_groups(create_df(spark, enumerate(texts))),
        "doc_id",
        "fingerprint",
    )
    assert [fingerprint % 2**64 for _, fingerprint in actual] == list(
        map(plain_fingerprint, texts)
    )
    assert actual[0][1] != actual[1][1]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    documents = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, None),
        (4, ""),
        (None, "a b"),
        (5, "c"),
    ]
    conflicting_df = create_df(spark, documents).selectExpr(
        "*", "0 AS key", "1 AS component_id"
    )
    assert rows(drop_near_duplicates(conflicting_df)) == [
        (None, "a b", 0, 1),
        (1, "a b", 0, 1),
        (3, None, 0, 1),
        (5, "c", 0, 1),
    ]


def test_distinct_texts_with_same_key_are_grouped_independently(spark):
    documents_df = create_df(
        spark, [(1, "a"), (5, "a"), (5, "b"), (7, "b"), (8, "c"), (8, "d"), (9, "d")]
    )
    assert rows(drop_near_duplicates(documents_df)) == [
        (1, "a"),
        (5, "b"),
        (8, "c"),
        (8, "d"),
    ]
    groups = rows(near_duplicate_groups(documents_df), "doc_id", "component_id")
    assert groups == [(1, 1), (5, 1), (5, 5), (7, 5), (8, 8), (8, 8), (9, 8)]


def test_keeps_exactly_one_row_per_group_with_duplicate_keys(spark):
    rng = random.Random(8)
    texts = [*generate_near_duplicates(40), *EDGE_CASE_TEXTS] * 2
    documents = [(rng.randrange(12), text) for text in texts] * 2
    group_by_text = {
        text: group for text, (_, group) in zip(texts, reference_groups(texts, 2))
    }
    min_key_by_group = {
        group_by_text[text]: key
        for key, text in sorted(documents, key=lambda row: -row[0])
    }
    actual = drop_near_duplicates(create_df(spark, documents)).collect()
    assert sorted((group_by_text[text], key) for key, text in actual) == sorted(
        min_key_by_group.items()
    )


def test_dropping_few_duplicates_does_not_shuffle_texts(spark):
    deduplicated_df = drop_near_duplicates(
        create_df(spark, [(1, "a"), (2, "a"), (3, "b")])
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_df(spark, [])).isEmpty()
