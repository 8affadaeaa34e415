"""Tests for manifests and inclusion proofs against an in-memory Merkle tree. The rows are synthetic."""

import hashlib
from collections import Counter
from itertools import batched

import pytest

from carryover.llm.merkle import (
    Manifest,
    build_manifest,
    check_proofs,
    diff_manifest,
    prove_rows,
    verify_leaves,
)
from carryover.llm.queries import (
    MANIFEST_FIELDS,
    changed_documents,
    document_manifest,
    verified_documents,
)
from tests.comparison import sort_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, get_physical_plan
from tests.shuffles import count_recursion_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)
PROOF_COLUMNS = (
    "doc_id",
    "leaf",
    "subroot",
    "root",
    "siblings",
    "folded_root",
    "verified",
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def compute_merkle_path(level, index, node_hash):
    """Return the root, the sibling path at ``index``, and the root recomputed from ``node_hash``."""
    siblings = []
    while len(level) > 1:
        pairs = list(batched(level, 2))
        pair = list(pairs[index // 2])
        siblings.append(pair[1 - index % 2] if len(pair) == 2 else None)
        pair[index % 2] = node_hash
        level = [digest(*children) for children in pairs]
        index = index // 2
        node_hash = digest(*pair)
    return level[0], siblings, node_hash


def reference_proofs(documents, transform=lambda row: row):
    """Yield the ``PROOF_COLUMNS`` values for each row. ``transform`` maps a row to its current state."""
    trees = {}
    for lang, _, leaf, row in sort_rows(
        (row[2], row[0], leaf_of(row), row) for row in documents
    ):
        trees.setdefault(lang, []).append((leaf, row))
    leaf_levels = [[leaf for leaf, _ in tree] for tree in trees.values()]
    subroots = [compute_merkle_path(level, 0, "")[0] for level in leaf_levels]
    for tree_index, tree in enumerate(trees.values()):
        for index, (leaf, row) in enumerate(tree):
            subroot, lower_path, recomputed = compute_merkle_path(
                leaf_levels[tree_index], index, leaf_of(transform(row))
            )
            root, upper_path, recomputed = compute_merkle_path(
                subroots, tree_index, recomputed
            )
            yield row[0], leaf, subroot, root, tuple(
                lower_path + upper_path
            ), recomputed, recomputed == root


def collect_proofs(df):
    return Counter(
        (*row[:4], tuple(row[4]), *row[5:])
        for row in df.select(*PROOF_COLUMNS).collect()
    )


def every_third_altered(row):
    return (*row[:4], "altered") if row[0] and row[0] % 3 == 0 else row


@pytest.mark.parametrize(("tile_levels", "lane_leaves"), [(1, 4096), (3, 7), (8, 64)])
def test_proofs_match_reference_across_tile_sizes(spark, tile_levels, lane_leaves):
    lang_counts = {None: 2, "": 1, "Z": 37, "de": 64, "é": 5}
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    documents = [
        (n * 37 % 211 - 50, "s", lang, n, f"text {n}") for n, lang in enumerate(langs)
    ]
    df = create_df(spark, documents, DOCUMENTS_SCHEMA)
    manifest = build_manifest(df, MANIFEST_FIELDS, tile_levels=tile_levels)
    altered_df = create_df(spark, map(every_third_altered, documents), DOCUMENTS_SCHEMA)
    result_df = verify_leaves(manifest, altered_df, tile_levels, lane_leaves)
    assert collect_proofs(result_df) == Counter(
        reference_proofs(documents, every_third_altered)
    )
    assert "UnionLoop" in get_physical_plan(result_df)


@pytest.mark.parametrize("size", [256, 257], ids=["whole tiles", "one level more"])
def test_recursive_cte_batches_leaves_by_tile(spark, session_conf, size):
    session_conf({"spark.sql.cteRecursionRowLimit": "5"})
    documents = [(n, "s", "en", n, "copy") for n in range(size)]
    df = create_df(spark, documents, DOCUMENTS_SCHEMA)
    manifest = build_manifest(df, MANIFEST_FIELDS)
    verified_df = verify_leaves(manifest, df, tile_levels=4, lane_leaves=24)
    assert 0 < count_recursion_rows(verified_df) < size / 4
    assert (
        0
        < count_recursion_rows(prove_rows(manifest, df, tile_levels=4, lane_leaves=24))
        < size / 4
    )
    assert collect_proofs(verified_df) == Counter(reference_proofs(documents))


def test_computes_root_in_single_task(spark, many_partitions):
    documents = [(n, "s", "en", n, "copy") for n in range(40)]
    manifest = build_manifest(
        create_df(spark, documents, DOCUMENTS_SCHEMA), MANIFEST_FIELDS
    )
    assert len(manifest.nodes.inputFiles()) == 1
    assert manifest.root() == next(reference_proofs(documents))[3]


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark, session_conf):
    session_conf({"spark.sql.cteRecursionRowLimit": "5"})
    documents = [
        (n, None, "xx", None, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "é" * 10**6])
    ]
    documents += [documents[3], documents[4], (1, "s", "xx", 0, ""), (None,) * 5]
    extra_columns = (
        "1 AS key",
        "2 AS hash",
        "3 AS `group`",
        "4 AS node_id",
        "5 AS leaf",
    )
    before_df, after_df = (
        create_df(spark, records, DOCUMENTS_SCHEMA).selectExpr("*", *extra_columns)
        for records in (documents, map(every_third_altered, documents))
    )
    result_df = verify_leaves(build_manifest(before_df, MANIFEST_FIELDS), after_df)
    assert collect_proofs(result_df) == Counter(
        reference_proofs(documents, every_third_altered)
    )


@pytest.mark.parametrize(
    "documents", [[], [(3, "s", "en", 1, "a")]], ids=["no row", "one row"]
)
def test_handles_empty_and_single_row_input(spark, documents):
    df = create_df(spark, documents, DOCUMENTS_SCHEMA)
    manifest = build_manifest(df, MANIFEST_FIELDS)
    assert manifest.root() == next(map(leaf_of, documents), None)
    assert collect_proofs(verify_leaves(manifest, df)) == Counter(
        reference_proofs(documents)
    )
    assert rows(prove_rows(manifest, df)) == [
        (3, leaf_of(row), 1, []) for row in documents
    ]


def test_saved_manifest_detects_removed_altered_and_added_rows(spark, tmp_path):
    before = [(n, "s", "en" if n else "de", 1, "a") for n in range(4)]
    after = [*before[:2], (2, "s", "fr", 1, "a"), (9, "s", "en", 1, "a")]
    for name, documents in {"before": before, "after": after}.items():
        create_df(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    manifest_dir = str(tmp_path / "manifest")
    summary_df = document_manifest(spark, tmp_path / "before", manifest_dir)
    de_proof, en_proof, *_ = reference_proofs(before)
    assert rows(summary_df) == [("de", 1, *de_proof[2:4]), ("en", 3, *en_proof[2:4])]
    result_df = verified_documents(spark, tmp_path / "after", manifest_dir)
    assert rows(result_df.selectExpr("doc_id", "verified", "folded_root IS NULL")) == [
        (0, True, False),
        (1, True, False),
        (2, False, False),
        (3, False, True),
    ]
    diff_df = diff_manifest(
        Manifest.load(spark, manifest_dir), create_df(spark, after, DOCUMENTS_SCHEMA)
    )
    assert rows(diff_df, "key", "listed", "found") == [
        (2, 0, 1),
        (2, 1, 0),
        (3, 1, 0),
        (9, 0, 1),
    ]
    changed_df = changed_documents(spark, tmp_path / "after", manifest_dir)
    assert rows(changed_df) == [(2, "altered"), (3, "removed"), (9, "added")]


def test_verifies_rows_using_only_proofs_and_root(spark):
    documents = [(n, None, "en" if n % 4 else None, n, f"text {n}") for n in range(23)]
    df = create_df(spark, documents, DOCUMENTS_SCHEMA)
    manifest = build_manifest(df, MANIFEST_FIELDS)
    proofs = rows(verify_leaves(manifest, df), "doc_id", "leaf_id", "siblings")
    proof_rows = [
        (*every_third_altered(row), *proof[1:], 1)
        for row, proof in zip(documents, proofs)
    ]
    proofs_df = create_df(
        spark,
        proof_rows,
        f"{DOCUMENTS_SCHEMA}, leaf_id bigint, siblings array<string>, leaf int",
    )
    result_df = check_proofs(proofs_df, MANIFEST_FIELDS, manifest.root())
    expected = [
        (proof[0], 1, *proof[5:])
        for proof in reference_proofs(documents, every_third_altered)
    ]
    assert rows(result_df, "doc_id", "leaf", "folded_root", "verified") == sorted(
        expected
    )
    assert check_proofs(proofs_df.limit(0), MANIFEST_FIELDS, manifest.root()).isEmpty()


def test_rejects_missing_proofs_and_proofs_forged_from_hash_in_text(spark):
    forged_leaf = leaf_of(["never listed"])
    proof_rows = [
        (forged_leaf, 1, []),
        ("never listed", 3, ["64:"]),
        (forged_leaf, None, []),
        (forged_leaf, 1, None),
    ]
    proofs_df = create_df(
        spark, proof_rows, "text string, leaf_id bigint, siblings array<string>"
    )
    result_df = check_proofs(proofs_df, ["text"], root=leaf_of([forged_leaf]))
    assert rows(result_df.where("verified"), *proofs_df.columns) == proof_rows[:1]
    assert rows(result_df.where("NOT verified"), "folded_root") == [(None,)] * 3


def test_subset_proofs_match_full_table_proofs(spark):
    documents = [(n, None, "en" if n % 9 else None, n, f"text {n}") for n in range(28)]
    documents += [documents[5], (None, "s", "de", None, "é" * 10**6)]
    manifest = build_manifest(
        create_df(spark, documents, DOCUMENTS_SCHEMA), MANIFEST_FIELDS
    )
    valid_rows = [documents[n] for n in (0, 5, 26, -1)]
    altered_row = every_third_altered(documents[3])
    subset_df = create_df(
        spark, [*valid_rows, documents[5], altered_row], DOCUMENTS_SCHEMA
    ).selectExpr("*", "1 AS hash")
    proofs = rows(prove_rows(manifest, subset_df, tile_levels=3, lane_leaves=4))
    first_proof_by_leaf = {
        proof[1]: list(proof[4])
        for proof in reversed(list(reference_proofs(documents)))
    }
    assert [(doc_id, siblings) for doc_id, _, _, siblings in proofs] == sort_rows(
        (row[0], first_proof_by_leaf.get(leaf_of(row)))
        for row in [*valid_rows, altered_row]
    )
    proof_rows = [
        (*row, *proof[2:])
        for row, proof in zip(sort_rows([*valid_rows, altered_row]), proofs)
    ]
    proofs_df = create_df(
        spark, proof_rows, f"{DOCUMENTS_SCHEMA}, leaf_id bigint, siblings array<string>"
    )
    result_df = check_proofs(proofs_df, MANIFEST_FIELDS, manifest.root())
    assert rows(result_df.where("NOT verified"), "doc_id") == [(3,)]
