"""Build a table's Merkle manifest and generate per-row inclusion proofs with a recursive CTE.

Each group has a tree whose leaves are its rows. The group roots (subroots) are in turn the leaves
of a top-level tree. Every node is stored as a row that references its parent. Node IDs use binary
heap numbering: the root is 1, and the children of n are 2n and 2n + 1.

Construction and traversal both operate on *tiles*: subtrees spanning a fixed number of levels.
A tile has bounded size and needs only one shuffle for all its levels. Its leaves share the path
from the tile root to the tree root, so the recursive query computes that path once per tile.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carryover.functions.text import quoted
from carryover.llm.frames import column, pack_record, unpack_record
from carryover.operators.conform import union_all
from carryover.operators.joins import (
    keep_matching,
    aggregate_per_key,
    hint_shuffle_join,
)
from carryover.operators.ordering import assign_ids
from carryover.runtime import apply_default_conf
from carryover.scratch import materialize

ROOT_ID = 1
TILE_LEVELS = 8
# Replicate tiles once per lane (a bucket of this many leaves) to avoid join skew near the root.
LEAVES_PER_LANE = 4096

_MAX_DEPTH = 62
_MAX_TASKS = 2**31 - 1
_NODE_SCHEMA = """node_id bigint, hash binary, first_leaf bigint, last_leaf bigint, below_subroot int,
    parent_id bigint, sibling binary"""


class _Node(NamedTuple):
    node_id: int
    hash: bytes
    first_leaf: int
    last_leaf: int
    below_subroot: int
    parent_id: int | None = None
    sibling: bytes | None = None


@dataclass(frozen=True)
class Manifest:
    """The stored Merkle tree of a table.

    Attributes:
        leaves: One row per source row, with its ``key``, ``group``, ``hash``, global leaf index
            (``leaf_no``) and ``node_id``.
        nodes: One row per node, with its ``node_id``, ``hash``, ``parent_id``, ``sibling`` hash,
            leaf range (``first_leaf`` to ``last_leaf``) and relative depth (``below_subroot``).
        fields: The columns included in the leaf hash.
        key: The column that identifies a row.
    """

    leaves: DataFrame
    nodes: DataFrame
    fields: Sequence[str]
    key: str

    def root(self) -> str | None:
        """Return the Merkle root as a hex string, or None for an empty table."""
        root_row = self.nodes.where(col("node_id") == ROOT_ID).first()
        return root_row and root_row["hash"].hex()

    def depth(self) -> int:
        """Return the number of edges between the deepest leaf and the root."""
        max_node_id = self.leaves.agg(F.max("node_id")).first()[0] or ROOT_ID
        return max_node_id.bit_length() - 1

    def summary(self) -> DataFrame:
        """Return each ``group`` with its count of ``leaves``, its ``subroot`` and the ``root``."""
        subroots = self.nodes.where("below_subroot = 0").selectExpr(
            "first_leaf leaf_no",
            "last_leaf - first_leaf + 1 leaves",
            f"{_hex('hash')} subroot",
        )
        summary_df = self.leaves.join(subroots, "leaf_no").select(
            "group", "leaves", "subroot"
        )
        return summary_df.withColumn("root", lit(self.root()).cast("string"))

    def save(self, path: str) -> Manifest:
        """Write the manifest to a new directory and return the reloaded copy."""
        metadata = {"fields": list(self.fields), "key": self.key}
        self.nodes.write.parquet(f"{path}/nodes")
        self.leaves.withMetadata("hash", metadata).write.parquet(f"{path}/leaves")
        return Manifest.load(self.nodes.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a saved manifest from a directory."""
        leaves, nodes = (
            spark.read.parquet(f"{path}/{name}") for name in ("leaves", "nodes")
        )
        return cls(leaves, nodes, **leaves.schema["hash"].metadata)


def leaf_hash(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of the fields, each as ``<UTF-8 length>:<value>``, or ``-`` if null."""
    values = [column(field).cast("string") for field in fields]
    encoded = [
        concat(octet_length(val).cast("string"), lit(":"), val) for val in values
    ]
    return unhex(sha2(concat(*[coalesce(val, lit("-")) for val in encoded]), 256))


def _hex(digest: str) -> str:
    return f"lower(hex({digest}))"


def _depth(node_id: str) -> str:
    return f"(length(bin({node_id})) - 1)"


@dataclass(frozen=True)
class _Tiling:
    """A partitioning of a tree of the given ``depth`` into tiles of height ``levels``.

    Tiles are aligned to the deepest leaves, so the bottom tiles are full height and leave few tile
    roots to process. The root tile covers the remaining levels.
    """

    depth: int
    levels: int

    def rung(self, node_id: str) -> str:
        """Return SQL for the distance from a node to its tile root, or 0 for the tree root."""
        level = _depth(node_id)
        return (
            f"least({self.levels} - ({self.depth} - {level}) % {self.levels}, {level})"
        )

    def top(self, node_id: str) -> str:
        return f"shiftright({node_id}, {self.rung(node_id)})"


def _limit_partitions(tiles: DataFrame, tile_depth: int) -> DataFrame:
    """Cap the partition count at the maximum number of tile roots at ``tile_depth``."""
    return tiles.coalesce(min(1 << max(tile_depth, 0), _MAX_TASKS))


def _build_tile(tile_root_id: int, input_nodes: Iterable[_Node]) -> Iterator[_Node]:
    """Yield a tile's linked nodes bottom-up, followed by the tile root, which has no parent yet."""
    unlinked = {node.node_id: node for node in input_nodes}
    while tile_root_id not in unlinked:
        level_start_id = 1 << max(unlinked).bit_length() - 1
        level_ids = sorted(node_id for node_id in unlinked if node_id >= level_start_id)
        for parent_id, child_ids in groupby(level_ids, lambda node_id: node_id >> 1):
            children = [unlinked.pop(node_id) for node_id in child_ids]
            digest = hashlib.sha256(
                "".join(node.hash.hex() for node in children).encode()
            ).digest()
            span = children[0].first_leaf, children[-1].last_leaf
            unlinked[parent_id] = _Node(
                parent_id, digest, *span, children[0].below_subroot - 1
            )
            for node, sibling in zip(children, reversed(children)):
                yield _Node(
                    *node[:5], parent_id, None if sibling is node else sibling.hash
                )
    yield unlinked[tile_root_id]


def _build_tiles(input_nodes: DataFrame, tiling: _Tiling, tile_depth: int) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(_NODE_SCHEMA))

    def build_partition_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        nodes = chain.from_iterable(
            _build_tile(tile_root_id, (_Node(*row[1:]) for row in tile_rows))
            for tile_root_id, tile_rows in groupby(rows, lambda row: row[0])
        )
        for node_batch in batched(nodes, 10_000):
            yield pa.record_batch(
                list(map(list, zip(*node_batch))), schema=arrow_schema
            )

    tiled_df = input_nodes.selectExpr(
        f"{tiling.top('node_id')} AS tile", *_Node._fields[:5]
    )
    shuffled_df = _limit_partitions(tiled_df.repartition("tile"), tile_depth)
    return shuffled_df.sortWithinPartitions("tile").mapInArrow(
        build_partition_tiles, _NODE_SCHEMA
    )


def _assign_leaf_positions(hashed_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the leaves with their index, node ID and group height, along with the tree depth."""
    indexed_df = assign_ids(
        materialize(hashed_df, "hashes"), "leaf_no", ["group", "key", "hash"], 0
    )
    groups = indexed_df.groupBy(col("group").alias("tree")).agg(
        F.min("leaf_no").alias("first_leaf"),
        expr("IF(count(*) = 1, 0, length(bin(count(*) - 1))) AS height"),
    )
    groups = assign_ids(groups, "tree_no", ["first_leaf"], 0)
    num_groups, max_height = groups.agg(
        count("*"), coalesce(F.max("height"), lit(0))
    ).first()
    subroot_depth = max(num_groups - 1, 0).bit_length()
    if subroot_depth + max_height > _MAX_DEPTH:
        raise ValueError(
            f"the tree would be over {_MAX_DEPTH} levels deep; use fewer groups"
        )
    node_id = f"shiftleft({ROOT_ID << subroot_depth}L + tree_no, height) + leaf_no - first_leaf AS node_id"
    joined_df = indexed_df.join(groups, expr("`group` <=> tree"))
    leaves = joined_df.selectExpr(
        "key", "`group`", "hash", "leaf_no", node_id, "height"
    )
    return materialize(leaves, "leaves"), subroot_depth + max_height


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str],
    key_col: str = "doc_id",
    group_col: str = "lang",
    tile_levels: int = TILE_LEVELS,
) -> Manifest:
    """Hash every row (see :func:`leaf_hash`) and build a Merkle tree over the hashes.

    Leaves are sorted by key within each group. Each parent is the SHA-256 of the concatenated hex
    digests of two adjacent nodes, or of a trailing unpaired node, up to the group's subroot. The
    subroots are combined the same way, in group order. ``tile_levels`` does not affect the tree.

    Null groups and keys are valid and sort first. Ties on the key are broken by hash, and each
    duplicate row gets its own leaf. Texts are hashed in full, and only their hashes are shuffled.
    Other columns are ignored. An empty table produces no nodes.
    """
    apply_default_conf(documents.sparkSession)
    id_cols = [column(key_col).alias("key"), column(group_col).alias("group")]
    leaves, depth = _assign_leaf_positions(
        documents.select(*id_cols, leaf_hash(fields).alias("hash"))
    )
    leaf_nodes = leaves.selectExpr(
        "node_id",
        "hash",
        "leaf_no first_leaf",
        "leaf_no last_leaf",
        "height below_subroot",
        "bigint(NULL) parent_id",
        "binary(NULL) sibling",
    )
    linked_dfs = []
    tile_roots = leaf_nodes.limit(0)
    tiling = _Tiling(depth, tile_levels)
    for tile_depth in range(depth - tile_levels, -tile_levels, -tile_levels):
        in_depth_range = expr(_depth("node_id")).between(
            tile_depth + 1, tile_depth + tile_levels
        )
        input_nodes = tile_roots.union(leaf_nodes.where(in_depth_range))
        tile_nodes = materialize(_build_tiles(input_nodes, tiling, tile_depth), "nodes")
        linked_dfs.append(tile_nodes.where("parent_id IS NOT NULL"))
        tile_roots = tile_nodes.where("parent_id IS NULL")
    nodes = union_all([*linked_dfs, tile_roots]) if linked_dfs else leaf_nodes
    return Manifest(leaves.drop("height"), nodes, fields, key_col)


def diff_manifest(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Return each (``key``, ``hash``) whose row count differs between manifest and documents.

    ``listed`` is the manifest count and ``found`` is the document count. A modified row appears
    twice: once with its old hash and once with its new hash.
    """
    expected_df = manifest.leaves.select("key", "hash", lit(1).alias("listed"))
    leaf_cols = [
        column(manifest.key).alias("key"),
        leaf_hash(manifest.fields).alias("hash"),
    ]
    combined_df = union_all(
        [expected_df, documents.select(*leaf_cols, lit(1).alias("found"))]
    )
    counts = [count(side).alias(side) for side in ("listed", "found")]
    return combined_df.groupBy("key", "hash").agg(*counts).where("listed != found")


def _join_current_hashes(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Join each leaf to the current hash of its document, or null if there is none."""
    diff_df = materialize(diff_manifest(manifest, documents), "changes")
    added_df = diff_df.where("listed = 0").selectExpr("key AS new_key", "hash")
    new_hashes = aggregate_per_key(
        added_df, ["new_key"], F.min("hash").alias("substitute")
    )
    missing_df = diff_df.where("found < listed").join(
        new_hashes, expr("key <=> new_key"), "left"
    )
    missing_df = missing_df.selectExpr("hash", "substitute", "true AS lost")
    current_hash = expr("IF(lost, substitute, hash)")
    return manifest.leaves.join(missing_df, "hash", "left").withColumn(
        "presented", current_hash
    )


def _slot(node_id: str, local_depth: str) -> str:
    """Return SQL for a node's tile-local index: its ID if the tile were the whole tree."""
    return (
        f"int({node_id} % shiftleft(1L, {local_depth}) + shiftleft(1L, {local_depth}))"
    )


def _group_links_by_tile(nodes: DataFrame, tiling: _Tiling) -> DataFrame:
    """Return one row per tile, with its leaf range and its nodes' ``links`` indexed by slot."""
    link = "struct(parent_id, sibling, IF(below_subroot = 0, hash, NULL) AS subroot)"
    slot = _slot("node_id", tiling.rung("node_id"))
    tiles = (
        nodes.where("parent_id IS NOT NULL")
        .groupBy(expr(f"{tiling.top('node_id')} AS top_id"))
        .agg(
            expr(f"map_from_entries(collect_list(struct({slot}, {link}))) AS by_slot"),
            F.min("first_leaf").alias("first_leaf"),
            F.max("last_leaf").alias("last_leaf"),
        )
    )
    links = (
        "transform(sequence(0, array_max(map_keys(by_slot))), slot -> by_slot[slot])"
    )
    return tiles.withColumn("links", expr(links)).drop("by_slot")


def _replicate_upper_tiles(
    nodes: DataFrame, tiling: _Tiling, lane_leaves: int
) -> DataFrame:
    """Replicate each tile above the bottom layer once per ``lane`` in its leaf range."""
    upper_nodes = nodes.where(
        col("node_id") < 2 << max(tiling.depth - tiling.levels, 0)
    )
    tiles = _limit_partitions(
        _group_links_by_tile(upper_nodes, tiling), tiling.depth - 2 * tiling.levels
    )
    lanes = f"explode(sequence(first_leaf DIV {lane_leaves}, last_leaf DIV {lane_leaves})) AS lane"
    return tiles.selectExpr("top_id", "links", lanes)


def _get_tile_roots(leaves: DataFrame, tiling: _Tiling, lane_leaves: int) -> DataFrame:
    """Return the root (``top_id``) and assigned ``lane`` of each tile containing a given leaf."""
    tiles = leaves.groupBy(expr(f"{tiling.top('node_id')} AS top_id"))
    return tiles.agg(expr(f"min(leaf_no) DIV {lane_leaves} AS lane"))


def _init_proof_path(node_id: str) -> str:
    """Return SQL for an initial proof path, with no siblings or subroot."""
    return f"""named_struct(
        'node_id', {node_id},
        'siblings', CAST(array() AS array<binary>),
        'subroot', binary(NULL))"""


def _extend_proof_path(path: str, tiling: _Tiling) -> str:
    """Return SQL that extends a proof path along its current tile's ``links`` to the tile root."""
    link = f"links[{_slot('at.node_id', 'rung')}]"
    return f"""aggregate(
        array_remove(sequence({tiling.rung(f"{path}.node_id")}, 0, -1), 0),
        {path},
        (at, rung) -> named_struct(
            'node_id', {link}.parent_id,
            'siblings', array_append(at.siblings, {link}.sibling),
            'subroot', coalesce(at.subroot, {link}.subroot)))"""


def _build_upper_proof_paths(
    tile_roots: DataFrame, tiles: DataFrame, tiling: _Tiling
) -> DataFrame:
    """Build the proof path ``above`` each tile root, traversing one tile per recursive step."""
    query = f"""
        WITH RECURSIVE climb (top_id, lane, way) AS (
            SELECT top_id, lane, {_init_proof_path("top_id")} FROM {{tops}}
            UNION ALL
            SELECT /*+ SHUFFLE_HASH(tile) */ climb.top_id, climb.lane,
                {_extend_proof_path("way", tiling)}
            FROM climb JOIN {{tiles}} AS tile
                ON tile.top_id = {tiling.top("way.node_id")} AND tile.lane = climb.lane
            WHERE way.node_id != {ROOT_ID})
        SELECT top_id, way AS above FROM climb WHERE way.node_id = {ROOT_ID} LIMIT ALL"""
    return tile_roots.sparkSession.sql(
        query, tops=tile_roots, tiles=materialize(tiles, "tiles")
    )


def _with_proofs(
    leaves: DataFrame, nodes: DataFrame, upper_paths: DataFrame, tiling: _Tiling
) -> DataFrame:
    """Add ``siblings`` and ``subroot`` by combining each leaf's in-tile path with its upper path.

    A leaf that is also the root has no links. With a single group, no path includes the subroot.
    """
    links = _group_links_by_tile(nodes, tiling).select("top_id", "links")
    tiles = upper_paths.join(hint_shuffle_join(links), "top_id", "left")
    tiled_df = leaves.withColumn("top_id", expr(tiling.top("node_id")))
    initial_paths = tiled_df.join(hint_shuffle_join(tiles), "top_id").withColumn(
        "way", expr(_init_proof_path("node_id"))
    )
    return initial_paths.withColumn(
        "below", expr(_extend_proof_path("way", tiling))
    ).selectExpr(
        *map(quoted, leaves.columns),
        f"transform(below.siblings || above.siblings, sibling -> {_hex('sibling')}) AS siblings",
        f"{_hex('coalesce(below.subroot, above.subroot)')} AS subroot",
    )


def _compute_root_from_proof(leaf: str, leaf_id: str) -> str:
    """Return SQL that recomputes the hex root hash from a leaf hash and its ``siblings``."""
    steps = f"""transform(siblings, (sibling, level) ->
        struct(coalesce(sibling, '') AS other, shiftright({leaf_id}, level) % 2 = 1 AS is_left))"""
    parent_hash = (
        "sha2(IF(step.is_left, step.other || below, below || step.other), 256)"
    )
    return f"aggregate({steps}, {_hex(leaf)}, (below, step) -> {parent_hash})"


def verify_leaves(
    manifest: Manifest,
    documents: DataFrame,
    tile_levels: int = TILE_LEVELS,
    lane_leaves: int = LEAVES_PER_LANE,
) -> DataFrame:
    """Generate an inclusion proof for every leaf and verify the current documents against it.

    Returns each leaf's key, ``leaf_id``, ``leaf``, ``subroot``, ``root`` and ``siblings`` from the
    manifest. Siblings are ordered from leaf to root, with null for an unpaired node. The bits of
    ``leaf_id``, least significant first, are 1 where the sibling is on the left. ``folded_root`` is
    recomputed from the current row and its siblings, and ``verified`` is true if it matches the root.

    A leaf whose row is missing is matched to the smallest new hash with the same key. If there is
    none, ``folded_root`` is null. All duplicates of a row fail if any one is missing. Added rows
    have no leaf; use :func:`diff_manifest` to list them. An empty manifest returns an empty result.
    ``tile_levels`` and ``lane_leaves`` affect only the query plan: with one level per tile, each
    recursive step follows one parent link.
    """
    apply_default_conf(documents.sparkSession)
    tiling = _Tiling(manifest.depth(), tile_levels)
    tile_roots = _get_tile_roots(manifest.leaves, tiling, lane_leaves)
    upper_paths = _build_upper_proof_paths(
        tile_roots, _replicate_upper_tiles(manifest.nodes, tiling, lane_leaves), tiling
    )
    proofs = _with_proofs(
        _join_current_hashes(manifest, documents), manifest.nodes, upper_paths, tiling
    )
    root_cols = {
        "root": lit(manifest.root()).cast("string"),
        "folded_root": expr(_compute_root_from_proof("presented", "node_id")),
    }
    result_df = proofs.withColumns(root_cols).selectExpr(
        "key",
        "node_id AS leaf_id",
        f"{_hex('hash')} AS leaf",
        "coalesce(subroot, root) AS subroot",
        "root",
        "siblings",
        "folded_root",
        "folded_root <=> root AS verified",
    )
    return result_df.withColumnRenamed("key", manifest.key)


def _filter_proof_nodes(
    nodes: DataFrame, leaves: DataFrame, tiling: _Tiling
) -> DataFrame:
    """Keep only the nodes in tiles on the proof paths of the given leaves."""
    tile_id = tiling.top("shiftright(node_id, up)")
    tile_ids = (
        f"array_distinct(transform(sequence(0, {_depth('node_id')}), up -> {tile_id}))"
    )
    path_tiles = leaves.selectExpr(f"explode({tile_ids}) AS tile")
    non_root_nodes = nodes.where("parent_id IS NOT NULL")
    tiled_df = non_root_nodes.withColumn("tile", expr(tiling.top("node_id")))
    return keep_matching(tiled_df, path_tiles, ["tile"]).drop("tile")


def prove_rows(
    manifest: Manifest,
    subset_df: DataFrame,
    tile_levels: int = TILE_LEVELS,
    lane_leaves: int = LEAVES_PER_LANE,
) -> DataFrame:
    """Generate inclusion proofs for a subset of a table, such as a shard, without a full scan.

    Returns each distinct row's key and ``leaf``, plus the ``leaf_id`` and ``siblings`` required by
    :func:`check_proofs`. The last two are null if the row's current hash is not in the manifest.
    Only the subset is hashed, and only the tiles on its proof paths are assembled and traversed.

    Duplicates share the proof of their first leaf. Nulls and texts of any length are hashed as in
    :func:`build_manifest`. Other columns are ignored, and empty input returns an empty result.
    """
    apply_default_conf(subset_df.sparkSession)
    leaf_cols = [
        column(manifest.key).alias("key"),
        leaf_hash(manifest.fields).alias("hash"),
    ]
    requested_df = materialize(subset_df.select(*leaf_cols).distinct(), "wanted")
    matched_leaves = keep_matching(manifest.leaves, requested_df, ["hash"])
    min_exprs = [F.min(name).alias(name) for name in ("node_id", "leaf_no")]
    leaves = materialize(
        aggregate_per_key(matched_leaves, ["hash"], *min_exprs), "starts"
    )
    tiling = _Tiling(manifest.depth(), tile_levels)
    nodes = materialize(_filter_proof_nodes(manifest.nodes, leaves, tiling), "nodes")
    tile_roots = _get_tile_roots(leaves, tiling, lane_leaves)
    tiles = keep_matching(
        _replicate_upper_tiles(nodes, tiling, lane_leaves), tile_roots, ["lane"]
    )
    paths = _with_proofs(
        leaves, nodes, _build_upper_proof_paths(tile_roots, tiles, tiling), tiling
    )
    proofs = requested_df.join(paths, "hash", "left").selectExpr(
        "key", f"{_hex('hash')} AS leaf", "node_id AS leaf_id", "siblings"
    )
    return proofs.withColumnRenamed("key", manifest.key)


def check_proofs(df: DataFrame, fields: Sequence[str], root: str) -> DataFrame:
    """Verify each row's inclusion proof against a published Merkle root, without the manifest.

    Each row must have its ``fields``, plus ``leaf_id`` and ``siblings`` from :func:`verify_leaves`
    or :func:`prove_rows`. All rows and columns are returned, including duplicates, with
    ``folded_root`` and ``verified`` added or replaced. No shuffle is required.

    A null proof, or one with a malformed sibling hash, gets a null ``folded_root`` and fails.
    Accepting arbitrary text as a sibling would allow a forged proof for any row whose hash appears
    in the text of a row in the manifest.
    """
    is_well_formed = """leaf_id IS NOT NULL AND forall(siblings,
        sibling -> sibling IS NULL OR length(sibling) = 64 AND sibling NOT RLIKE '[^0-9a-f]')"""
    computed_root = (
        f"IF({is_well_formed}, {_compute_root_from_proof('leaf', 'leaf_id')}, NULL)"
    )
    hashed_df = df.select(
        pack_record(df), "leaf_id", "siblings", leaf_hash(fields).alias("leaf")
    )
    output_cols = {
        "folded_root": col("folded"),
        "verified": col("folded").eqNullSafe(root.lower()),
    }
    return unpack_record(
        hashed_df.withColumn("folded", expr(computed_root)), output_cols
    )
