"""Tests for range filters built from a key set and the data skipping they enable."""

import pytest

from carryover.operators.pruning import build_range_filter
from carryover.runtime import create_local_df
from tests.comparison import rows


def ids(spark, values):
    return create_local_df(spark, [(value,) for value in values], "id bigint")


@pytest.mark.parametrize(
    "keys, ranges, covered",
    [
        ([3, 3, 5, 20, 21, 30, None], 1, range(3, 31)),
        ([3, 3, 5, 20, 21, 30, None], 3, [3, 4, 5, 20, 21, 30]),
        ([3, 3, 5, 20, 21, 30, None], 9, [3, 5, 20, 21, 30]),
        ([-(2**63), 7, 9, 2**63 - 1], 3, [7, 8, 9]),
        ([None], 3, []),
    ],
)
def test_range_filter_excludes_widest_gaps(
    spark, many_partitions, keys, ranges, covered
):
    range_filter = build_range_filter(ids(spark, keys), "id", ranges)
    assert rows(spark.range(40).where(range_filter)) == [(key,) for key in covered]


def test_range_filter_skips_most_of_sorted_parquet_file(spark, tmp_path):
    spark.range(0, 2_000_000, 1, 1).write.parquet(str(tmp_path / "sorted"))
    keys_df = spark.range(0, 18_000, 3).union(spark.range(1_982_000, 2_000_000, 3))
    filtered_df = spark.read.parquet(str(tmp_path / "sorted")).where(
        build_range_filter(keys_df, "id", 128)
    )
    assert set(filtered_df.collect()) >= set(keys_df.collect())
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000
