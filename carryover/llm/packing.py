"""Pack tokenized documents into as few training sequences as possible, avoiding unnecessary splits.

Documents are tokenized within their input partitions. A histogram of piece lengths determines one
packing plan for the whole corpus, and each piece is placed by its rank among pieces of the same
length. Only counts are shuffled: token ids are materialized once and ranked without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    map_from_entries,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from carryover.llm.arrays import lengths_to_offsets, owners, concat_ranges
from carryover.llm.byte_pairs import Encoder, TokenizerFile
from carryover.llm.frames import broadcast, column, pack_record, unpack_record
from carryover.llm.linear_grouping import Pattern, plan_sequences
from carryover.llm.texts import iter_chunks, from_bytes
from carryover.operators.buckets import BucketSpec
from carryover.operators.ordering import POSITION_IN_TASK
from carryover.runtime import apply_default_conf
from carryover.scratch import materialize

SEQUENCE_TOKENS = 2048
_CHUNK_BYTES = 3 << 20
_PIECE_SCHEMA = "piece int, start bigint, length bigint, token_ids binary"


def _pieces(
    keys: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_len: int
) -> list[pa.Array]:
    piece_counts = -(-lengths // max_len)
    doc_indices = owners(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        lengths[doc_indices] - (piece_counts[doc_indices] - 1 - piece_indices) * max_len
    )
    starts = (ends - max_len).clip(0)
    token_ids = from_bytes(
        ids.view(np.uint8), lengths_to_offsets(ends - starts) * ids.itemsize
    )
    metadata = [
        pa.array(piece_indices, pa.int32()),
        pa.array(starts),
        pa.array(ends - starts),
    ]
    return [keys.take(doc_indices), *metadata, token_ids.cast(pa.binary())]


def tokenize_and_split_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    id_bytes: int = 4,
    key: str = "doc_id",
    text: str = "text",
    split_special_tokens: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split documents longer than one sequence.

    Returns one row per piece: ``key``, ``piece`` (0-based), ``start`` (token offset within the
    document), ``length`` and ``token_ids`` (little-endian unsigned integers of ``id_bytes`` bytes).
    Only a document's first piece can be shorter than a sequence. The job fails if an id overflows
    ``id_bytes``. A null or empty text produces one piece containing only ``eos_id``. Rows with null
    or duplicate keys are processed normally. Other columns are ignored.

    By default, special token strings in the text are encoded as the tokenizer's special tokens.
    ``split_special_tokens`` encodes them as plain text, so they cannot inject document boundaries.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence holds at least one token")
    apply_default_conf(documents.sparkSession)
    tokenizer_broadcast = broadcast(
        documents.sparkSession, TokenizerFile(tokenizer_path)
    )
    texts = documents.select(
        column(key).alias("key"), column(text).cast("string").alias("text")
    )
    schema = StructType([texts.schema["key"], *StructType.fromDDL(_PIECE_SCHEMA)])

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value, split_special_tokens)
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                ids, offsets = encoder.encode(batch["text"][chunk].fill_null(""))
                ids = np.insert(ids, offsets[1:], eos_id)
                if int(ids.max()) >= 256**id_bytes:
                    raise ValueError(
                        f"token id {ids.max()} does not fit {id_bytes} bytes"
                    )
                ids = ids.astype(f"<u{id_bytes}")
                doc_lengths = np.diff(offsets) + 1
                pieces = _pieces(batch["key"][chunk], ids, doc_lengths, sequence_tokens)
                yield pa.record_batch(pieces, names=schema.names)
        # Python workers are reused, so release the memory held by the encoder's word cache.
        del encoder
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(tokenize_partition, schema).withColumnRenamed("key", key)


def _compute_rank_offsets(runs: DataFrame) -> DataFrame:
    """Compute per-block offsets from a piece's local position to its global rank for its length."""
    window = Window.partitionBy("length").orderBy("block")
    offsets = runs.withColumn("shift", F.sum("n").over(window) - col("n") - col("head"))
    offset_by_length = map_from_entries(collect_list(struct("length", "shift")))
    return offsets.groupBy("block").agg(offset_by_length.alias("shifts"))


def _place_by_rank(
    plan: list[Pattern], counts: np.ndarray, size_col: str, rank_col: str
) -> Column:
    """Look up each piece's ``sequence_id`` and ``offset`` in the plan by its length and rank."""
    runs, first_sequence_id = [], 0
    for pattern in plan:
        offset = 0
        for length, count in pattern.runs:
            runs.append(
                (length, first_sequence_id, offset, count, count * pattern.sequences)
            )
            offset += length * count
        first_sequence_id += pattern.sequences
    run_table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    first_ranks = lengths_to_offsets(run_table[:, -1])
    length_offsets = lengths_to_offsets(counts)

    @arrow_udf("sequence_id bigint, offset bigint")
    def get_placement(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        overall_ranks = length_offsets[sizes.to_numpy()] + ranks.to_numpy()
        run_index = np.searchsorted(first_ranks, overall_ranks, "right") - 1
        lengths, first_sequence_ids, offsets, per_sequence, _ = run_table[run_index].T
        sequence_index, position = np.divmod(
            overall_ranks - first_ranks[run_index], per_sequence
        )
        columns = [first_sequence_ids + sequence_index, offsets + position * lengths]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return get_placement(size_col, rank_col)


def pack_pieces(
    pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    groups: int = 384,
    small_share: float = 0.3,
    key: str = "doc_id",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Only ``length`` and ``key`` are read; the key's hash orders equal-length pieces within a
    partition. ``groups`` and ``small_share`` are passed to :func:`plan_sequences`. All rows and
    columns are preserved, including duplicates, except that existing ``sequence_id`` and ``offset``
    columns are overwritten. Empty input produces empty output. Raises ``ValueError`` if a length
    is null or outside the range 1 to ``sequence_tokens``.
    """
    length = when(col("length").between(1, sequence_tokens), col("length")).otherwise(0)
    indexed = (
        pieces.select(pack_record(pieces), length.cast("int").alias("length"))
        .sortWithinPartitions("length", xxhash64(col("record")[key]))
        .selectExpr(
            "*", "spark_partition_id() AS block", f"{POSITION_IN_TASK} AS position"
        )
    )
    # Each block is one task's partition, so bucketing by block needs no shuffle.
    bucket_spec = BucketSpec.like_shuffles(pieces.sparkSession, ["block"])
    stored = materialize(indexed, "pieces", bucket_spec.save)
    runs = stored.groupBy("block", "length").agg(
        expr("count(*) n"), expr("min(position) head")
    )
    runs = materialize(runs, "lengths")
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for piece_length, count in runs.groupBy("length").sum("n").collect():
        counts[piece_length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces have no length from 1 to {sequence_tokens}"
        )
    placement = _place_by_rank(
        plan_sequences(counts, groups, small_share), counts, "length", "rank"
    )
    packed = (
        stored.join(_compute_rank_offsets(runs).hint("shuffle_hash"), "block")
        .selectExpr("record", "length", "position + shifts[length] AS rank")
        .withColumn("place", placement)
    )
    return unpack_record(
        packed, {name: col("place")[name] for name in ("sequence_id", "offset")}
    )


def assemble_sequences(packed_pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``token_ids`` and ``spans``.

    Each span holds a piece's ``offset``, ``length``, ``key`` and ``piece``, for attention masks.
    """
    span = struct("offset", "length", column(key), "piece").alias("span")
    parts = sort_array(collect_list(struct(span, "token_ids"))).alias("parts")
    concat_expr = (
        "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr("sequence_id", concat_expr, "parts.span AS spans")
