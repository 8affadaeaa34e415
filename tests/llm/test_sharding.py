"""Tests for shuffling a DataFrame into shards."""

import random
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import xxhash
from pyspark.sql.functions import spark_partition_id

from carryover.llm.queries import sharded_documents
from carryover.llm.sharding import shuffle_into_shards, write_shards
from tests.comparison import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_physical_plan,
    load_sample_texts,
)


def assert_balanced_and_contiguous(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(sizes) == list(range(num_shards))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted(assignments) == [
        (n, slot) for n in range(num_shards) for slot in range(sizes[n])
    ]


def spark_hash(format_codes, *values):
    """Reproduce Spark's xxhash64 for integers, where each value's hash seeds the next."""
    digest = 42
    for format_code, value in zip(format_codes, values):
        digest = xxhash.xxh64_intdigest(struct.pack(f"<{format_code}", value), digest)
    return digest - (digest >> 63 << 64)


def fisher_yates(items, seed):
    """Apply an inside-out Fisher-Yates shuffle, matching Spark's Mersenne Twister draws."""
    rng, shuffled = random.Random(seed << 32), []
    for count, item in enumerate(items, 1):
        bits = rng.getrandbits(31)
        swap_index = count * bits >> 31 if count.bit_count() == 1 else bits % count
        shuffled.append(item)
        shuffled[swap_index], shuffled[-1] = item, shuffled[swap_index]
    return shuffled


def test_order_matches_reference_bucketed_shuffle(spark):
    seed, buckets = 5, [[], [], [], []]
    for digest, key in sorted(
        (spark_hash("iqi", seed, key, False), key) for key in range(400)
    ):
        buckets[spark_hash("qq", digest, 0) % 4].append(key)
    expected = [
        key
        for n, bucket in enumerate(buckets)
        for key in fisher_yates(bucket, seed + n)
    ]
    sharded_df = shuffle_into_shards(spark.range(400), 3, seed, bucket_bytes=5000)
    assert [key for _, _, key in rows(sharded_df, "shard", "slot", "id")] == expected


def test_job_manifest_matches_written_shards(spark, data_root, tmp_path):
    manifest_df = sharded_documents(
        spark, data_root / "sf0.001", str(tmp_path / "shards")
    )
    texts = {
        doc_id: text.encode() for doc_id, text in load_sample_texts(data_root).items()
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert rows(manifest_df, "doc_id", "size", "text_crc32") == sorted(expected)
    assert_balanced_and_contiguous(rows(manifest_df, "shard", "slot"), 24)
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    assert len(files) == 24
    for file in files:
        assert (np.diff(pq.ParquetFile(file).read()["slot"].to_numpy()) == 1).all()


def test_order_is_uniform_and_depends_only_on_seed(spark, session_conf):
    def get_assignments(num_partitions, seed):
        df = spark.range(3001, numPartitions=num_partitions)
        return rows(shuffle_into_shards(df, 7, seed, bucket_bytes=20_000))

    baseline = get_assignments(2, seed=1)
    session_conf({"spark.sql.shuffle.partitions": "3"})
    assert get_assignments(5, seed=1) == baseline != get_assignments(2, seed=2)
    assert_balanced_and_contiguous([row[1:] for row in baseline], 7)
    order = np.array([row[0] for row in sorted(baseline, key=lambda row: row[1:])])
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.06
    assert abs((np.diff(order) > 0).mean() - 0.5) < 0.03


def test_duplicate_rows_do_not_cause_bucket_skew(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 2000, NULL, id) AS doc_id", "'same' AS text"
    )
    sharded_df = shuffle_into_shards(df, 4, bucket_bytes=20_000)
    actual = rows(sharded_df.withColumn("task", spark_partition_id()))
    assert [row[:2] for row in actual] == rows(df)
    assert_balanced_and_contiguous([row[2:4] for row in actual], 4)
    assert max(Counter(row[4] for row in actual).values()) < 400


def test_shuffles_records_once_without_python_udfs(spark):
    plan = get_physical_plan(
        shuffle_into_shards(spark.range(500), 3, bucket_bytes=5000)
    )
    assert plan.partition("Union")[0].count("Exchange") == 1
    assert "Python" not in plan


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (1, ""),
        (99, "x" * 100_000),
    ]
    extra_columns = ("map('k', doc_id) AS record", "1 AS hash", "'old' AS shard")
    sharded_df = shuffle_into_shards(
        create_df(spark, documents).selectExpr("*", *extra_columns), 24, 0, 20_000
    )
    assert rows(sharded_df, "doc_id", "text") == sort_rows(documents)
    assert sharded_df.columns == ["doc_id", "text", "record", "hash", "shard", "slot"]
    assert_balanced_and_contiguous(rows(sharded_df, "shard", "slot"), len(documents))


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(create_df(spark, []), str(tmp_path / "shards"), 24).isEmpty()
