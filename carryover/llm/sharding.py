"""Shuffle a larger-than-memory table into shards in two passes.

The first pass assigns records to buckets by a seeded hash. The second permutes each bucket in
memory and writes it. Concatenating the buckets gives a uniform shuffle of the table, which is then
split into shards. Only DataFrame functions are used: Spark's array ``shuffle`` implements the
Fisher-Yates algorithm.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    pmod,
    shuffle,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from carryover.llm.frames import column, pack_record, unpack_record
from carryover.operators.ordering import with_running_total
from carryover.scratch import materialize

BUCKET_BYTES = 32 << 20
# Duplicate records share a hash. Above this fraction of a bucket, they are salted to avoid skew.
_HEAVY_KEY_FRACTION = 1 / 16
_CELL_BYTES = 16
_COPIES_PER_BATCH = 65_536


def _records(df: DataFrame, seed: int) -> DataFrame:
    """Pack each row into a ``record`` with a seeded content ``hash`` and estimated ``bytes``."""
    hash_inputs: list[Column] = []
    row_bytes = lit(_CELL_BYTES * (len(df.columns) + 2)).cast("bigint")
    for field in df.schema:
        is_nested = not isinstance(field.dataType, AtomicType)
        value = column(field.name).cast("string") if is_nested else column(field.name)
        hash_inputs += [value, value.isNull()]
        if is_nested or isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(value), lit(0))
    content_hash = xxhash64(lit(seed), *hash_inputs)
    return df.select(
        pack_record(df), content_hash.alias("hash"), row_bytes.alias("bytes")
    )


def _explode_copies(counts: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering ``copy`` from 0; batching bounds array size."""
    batches = counts.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_BATCH})) first"
    )
    copy_ids = f"sequence(first, least(first + {_COPIES_PER_BATCH}, copies) - 1)"
    return batches.selectExpr("*", f"explode({copy_ids}) AS copy").drop(
        "first", "copies"
    )


def _partition_by_bucket(
    records: DataFrame, bucket_bytes: int
) -> tuple[DataFrame, int]:
    """Repartition records into one partition per bucket and return them with the record count.

    An extra row per bucket holds its ``start`` offset, the number of records in earlier buckets.
    """
    stats = records.groupBy("hash").agg(
        count("*").alias("copies"), expr("sum(bytes) bytes")
    )
    stats = materialize(stats, "census")
    is_heavy = (col("copies") > 1) & (col("bytes") > bucket_bytes * _HEAVY_KEY_FRACTION)
    num_rows, total_bytes, num_heavy_keys = stats.agg(
        F.sum("copies"), F.sum("bytes"), count_if(is_heavy)
    ).first()
    num_buckets = max(1, math.ceil((total_bytes or 0) / bucket_bytes))
    bucket = (
        pmod(xxhash64("hash", "copy"), lit(num_buckets)).cast("int").alias("bucket")
    )

    counts = stats.where(~is_heavy).selectExpr("hash", "0L AS copy", "copies")
    salted = records.selectExpr("hash", "record", "0L AS copy")
    if num_heavy_keys:
        heavy_keys = materialize(stats.where(is_heavy), "crowds")
        counts = counts.union(
            _explode_copies(heavy_keys).selectExpr("hash", "copy", "1L")
        )
        duplicates = records.join(heavy_keys, "hash", "left_semi").groupBy(
            "hash", "record"
        )
        duplicates = _explode_copies(duplicates.agg(count("*").alias("copies")))
        salted = salted.join(heavy_keys, "hash", "left_anti").unionByName(duplicates)

    bucket_sizes = counts.groupBy(bucket).agg(F.sum("copies").alias("records"))
    end_offsets = with_running_total(bucket_sizes, [], ["bucket"], "records", "end")
    entries = salted.select(bucket, struct("hash", "record").alias("entry"))
    start_offsets = end_offsets.selectExpr("bucket", "end - records AS start")
    bucketed = entries.unionByName(start_offsets, allowMissingColumns=True)
    return bucketed.repartitionById(num_buckets, "bucket"), num_rows or 0


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a random ``shard`` and a ``slot`` within it, both contiguous from 0.

    Shard row counts differ by at most one. The order depends only on row content, ``seed`` and
    ``bucket_bytes``, so input partitioning and task retries do not affect it. Each task holds a
    few copies of one bucket of about ``bucket_bytes``. Increase it along with executor memory to
    limit the number of buckets, and therefore of shuffle partitions.

    All rows are returned, including nulls, duplicates and rows larger than a bucket. Empty input
    produces empty output. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    bucketed, num_rows = _partition_by_bucket(_records(df, seed), bucket_bytes)
    num_shards = min(num_shards, max(num_rows, 1))
    num_rows = max(num_rows, 1)
    # Record order is nondeterministic, so sort each bucket before applying the seeded permutation.
    sorted_entries = expr(
        """
        array_sort(collect_list(entry), (a, b) -> int(a.hash > b.hash) - int(a.hash < b.hash))"""
    )
    sharded = (
        bucketed.groupBy("bucket")
        .agg(F.max("start").alias("start"), sorted_entries.alias("entries"))
        .select("start", shuffle("entries.record", seed).alias("records"))
        .selectExpr("start", "posexplode(records) AS (place, record)")
        .selectExpr("record", "start + place AS position")
        .selectExpr("*", f"position * {num_shards} div {num_rows} AS shard")
    )
    slot = expr(f"position - (shard * {num_rows} + {num_shards - 1}) div {num_shards}")
    return unpack_record(sharded, {"shard": col("shard").cast("int"), "slot": slot})


def write_shards(
    df: DataFrame,
    output_dir: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write :func:`shuffle_into_shards` output to a new Parquet directory and read it back.

    Each shard is a ``shard=<n>`` partition whose files contain consecutive slots in order.
    """
    sharded = shuffle_into_shards(df, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    written = df.sparkSession.read.schema(sharded.schema).parquet(output_dir)
    return written.select(*map(column, sharded.columns))
