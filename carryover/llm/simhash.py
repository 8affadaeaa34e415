"""Detect near-duplicate documents using SimHash fingerprints and sharded BK-trees.

If two fingerprints within Hamming distance r are split into r + 1 bit blocks, at least one block
matches exactly. Distinct fingerprints that share a block form a shard, so each fingerprint only
needs to search the trees of its own r + 1 shards to find every match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from carryover.llm.arrays import build_list_array, owners, flatten_list_array
from carryover.llm.bk_trees import BITS, BKForest, build_trees
from carryover.llm.components import connected_components, merge_roots
from carryover.llm.frames import column, pack_record, unpack_record
from carryover.llm.slicing import explode_slices, assign_slice
from carryover.llm.texts import make_text_udf
from carryover.operators.joins import aggregate_per_key
from carryover.runtime import apply_default_conf
from carryover.scratch import materialize

HASH_SEED = 42
TREE_NODES = 4096
# At 12 bytes per node plus about 100 per tree (two or more nodes), the broadcast is at most 16 MB.
BROADCAST_NODES = 250_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of
    ``shingle_words`` words (or the whole text, if shorter) is joined with spaces and hashed with
    XXH64. A bit is set if it is set in more than half of the hashes. Null or blank text gives 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(doc, shingle_words) for doc in encoded], pa.int64()
        )

    return make_text_udf(lambda: fingerprint_batch, "bigint")(text)


def _explode_shard_keys(max_distance: int) -> Column:
    """Emit one shard key per bit block of the fingerprint, hashing the block's index and bits."""
    bounds = [BITS * block // (max_distance + 1) for block in range(max_distance + 2)]
    blocks = [
        shiftrightunsigned(shiftleft("fingerprint", BITS - high), BITS - high + low)
        for low, high in pairwise(bounds)
    ]
    return explode(array(*[xxhash64(lit(i), bits) for i, bits in enumerate(blocks)]))


def _build_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints, offsets = flatten_list_array(batch["fingerprints"])
        yield batch.append_column(
            "parents", build_list_array(build_trees(fingerprints, offsets), offsets)
        )


def _build_shard_trees(
    unique_fingerprints: DataFrame, max_distance: int, tree_nodes: int
) -> DataFrame:
    """Return one row per BK-tree, splitting large shards and skipping single-fingerprint shards."""
    members = unique_fingerprints.select(
        "fingerprint", _explode_shard_keys(max_distance).alias("shard")
    )
    sizes = aggregate_per_key(members, ["shard"], count("*").alias("count")).where(
        "count > 1"
    )
    sizes = sizes.selectExpr("shard", f"int(ceil(count / {tree_nodes})) AS slices")
    slices = (
        members.join(sizes, "shard")
        .groupBy("shard", "slices", assign_slice("fingerprint").alias("slice"))
        .agg(collect_list("fingerprint").alias("fingerprints"))
    )
    output_template = slices.withColumn("parents", lit(None).cast("array<int>"))
    return slices.mapInArrow(_build_tree_batches, output_template.schema.toNullable())


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each row's tree for the row's probes, and emit a spanning forest of the matches."""
    for batch in batches:
        fingerprints, offsets = flatten_list_array(batch["fingerprints"])
        probes, probe_offsets = flatten_list_array(batch["probes"])
        forest = BKForest(
            fingerprints, flatten_list_array(batch["parents"])[0], offsets
        )
        vertices, vertex_ids = np.unique(
            np.append(probes, fingerprints), return_inverse=True
        )
        probe_vertex_ids, node_vertex_ids = np.split(vertex_ids, [len(probes)])
        roots = np.arange(len(vertices))
        for probe, node in forest.within(
            probes, owners(np.diff(probe_offsets)), radius
        ):
            roots = merge_roots(roots, probe_vertex_ids[probe], node_vertex_ids[node])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            [vertices[non_roots], vertices[roots[non_roots]]], names=["one", "other"]
        )


def _find_near_duplicate_edges(
    unique_fingerprints: DataFrame,
    max_distance: int,
    tree_nodes: int,
    broadcast_nodes: int,
) -> DataFrame:
    """Return edges connecting fingerprints within ``max_distance``, without listing all pairs."""
    trees = materialize(
        _build_shard_trees(unique_fingerprints, max_distance, tree_nodes), "trees"
    )
    probes = trees.select(
        "shard",
        explode_slices(first=col("slice")).alias("slice"),
        col("fingerprints").alias("probes"),
    )
    num_nodes = trees.agg(F.sum(size("parents"))).first()[0] or 0
    hinted_trees = (
        broadcast(trees) if num_nodes <= broadcast_nodes else trees.hint("merge")
    )
    searches = probes.join(hinted_trees, ["shard", "slice"])
    return searches.mapInArrow(
        partial(_search_trees, radius=max_distance), "one bigint, other bigint"
    )


def _with_groups(
    fingerprints: DataFrame, max_distance: int, tree_nodes: int, broadcast_nodes: int
) -> DataFrame:
    """Add the group's ``root`` and ``leader`` to each row of ``key`` and ``fingerprint``.

    ``root`` is the smallest fingerprint and identifies the group. ``leader`` is the smallest key,
    which cannot identify the group because the same key may be the smallest in several groups.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    apply_default_conf(fingerprints.sparkSession)
    fingerprints = materialize(fingerprints, "fingerprints")
    unique_fingerprints = (
        fingerprints.where("key IS NOT NULL")
        .groupBy("fingerprint")
        .agg(expr("min(key) key"))
    )
    unique_fingerprints = materialize(unique_fingerprints, "classes")
    roots = connected_components(
        _find_near_duplicate_edges(
            unique_fingerprints, max_distance, tree_nodes, broadcast_nodes
        )
    )
    members = roots.selectExpr(
        "explode(array(node, root)) AS fingerprint", "root"
    ).distinct()
    leaders = aggregate_per_key(
        members.join(unique_fingerprints, "fingerprint"),
        ["root"],
        expr("min(key) leader"),
    )
    groups = unique_fingerprints.join(
        members.join(leaders, "root"), "fingerprint", "left"
    ).selectExpr(
        "fingerprint",
        "coalesce(root, fingerprint) AS root",
        "coalesce(leader, key) AS leader",
    )
    # Materialize so that AQE can split join partitions skewed by heavily duplicated texts.
    return fingerprints.join(materialize(groups, "groups"), "fingerprint", "left")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
    tree_nodes: int = TREE_NODES,
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``key``, ``fingerprint`` (see :func:`simhash`) and
    ``component_id``, the smallest key in its group. Null and empty texts have fingerprint 0 and
    are matched normally. Rows with duplicate keys are each grouped by their own text. Rows with a
    null key are not grouped and have a null ``component_id``. Empty input produces empty output.
    Other columns are ignored.

    Exact duplicates share one tree node. Each tree holds up to about ``tree_nodes`` nodes. Trees
    are broadcast if their total node count is at most ``broadcast_nodes``; otherwise they are
    sort-merge joined to their probes. Neither setting affects the result.
    """
    fingerprint = simhash(column(text), shingle_words).alias("fingerprint")
    fingerprints = documents.select(column(key).alias("key"), fingerprint)
    grouped = _with_groups(fingerprints, max_distance, tree_nodes, broadcast_nodes)
    component = when(isnotnull("key"), col("leader"))
    return grouped.select(
        col("key").alias(key), "fingerprint", component.alias("component_id")
    )


def _find_versions_with_duplicates(grouped: DataFrame) -> DataFrame:
    """Find each ``version`` (key, text hash) with rows to drop; ``stays`` means one row is kept."""
    keyed = grouped.where("key IS NOT NULL")
    versions = keyed.groupBy("root", "leader", "key", "text_hash").count()
    canonical = aggregate_per_key(
        versions.where("key = leader"), ["root"], expr("min(text_hash) chosen")
    )
    return (
        versions.join(canonical, "root")
        .withColumn("stays", expr("key = leader AND text_hash = chosen"))
        .where("count > 1 OR NOT stays")
        .select(struct("key", "text_hash").alias("version"), "stays")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents to one full row per group from :func:`near_duplicate_groups`.

    Keeps the row with the smallest key, breaking ties by content hash. Dissimilar texts with the
    same key belong to different groups, so each may be kept. Rows with a null key are always kept.
    Texts are shuffled only if the list of rows to drop is too large to broadcast.
    """
    version_cols = [column(key).alias("key"), xxhash64(column(text)).alias("text_hash")]
    fingerprints = documents.select(
        *version_cols, simhash(column(text), shingle_words).alias("fingerprint")
    )
    grouped = _with_groups(fingerprints, max_distance, TREE_NODES, BROADCAST_NODES)
    duplicate_versions = materialize(
        _find_versions_with_duplicates(grouped), "contested"
    )
    records = documents.select(
        struct(*version_cols).alias("version"), pack_record(documents)
    )
    deduplicated = records.join(duplicate_versions, "version", "left_anti")
    if not (retained_versions := duplicate_versions.where("stays")).isEmpty():
        window = Window.partitionBy("version").orderBy(expr("xxhash64(string(record))"))
        duplicates = records.join(retained_versions, "version", "left_semi")
        first_rows = duplicates.withColumn("repeat", row_number().over(window)).where(
            "repeat = 1"
        )
        deduplicated = deduplicated.unionByName(first_rows.drop("repeat"))
    return unpack_record(deduplicated, {})
