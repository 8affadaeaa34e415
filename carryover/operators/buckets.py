"""Bucketed storage that avoids a shuffle in later joins on the bucket keys."""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, isnull, pmod, when, xxhash64

from carryover.filesystem import qualify_path
from carryover.functions.text import quoted
from carryover.operators.conform import union_all
from carryover.operators.joins import lookup
from carryover.operators.skew import MAX_LISTED_KEYS
from carryover.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class BucketSpec:
    """A hash bucketing layout. Tables that share a layout can be joined without a shuffle."""

    keys: Sequence[str]
    count: int

    @classmethod
    def like_shuffles(cls, spark: SparkSession, keys: Sequence[str]) -> BucketSpec:
        """Use one bucket per shuffle partition, as that count is already sized for the cluster."""
        settings = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        return cls(keys, min(int(spark.conf.get(setting)) for setting in settings))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket keys so that each task holds one bucket and writes one file."""
        return df.repartition(self.count, *self.keys)

    def save(self, df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` to a new directory as bucketed Parquet and read it back as a bucketed table.

        Spark only reads bucketing metadata from its catalog. The returned DataFrame retains that
        metadata, so the table is dropped immediately. It is external, so its files are preserved.
        """
        spark = df.sparkSession
        table_name = f"carryover_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(self.count, *self.keys)
        if sort_by:
            writer = writer.sortBy(*sort_by)
        writer.saveAsTable(table_name, format="parquet", path=qualify_path(spark, path))
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


@dataclass(frozen=True)
class SlicedBucketSpec:
    """A salted bucketing layout for skewed joins. Tables are joined on their keys and slice.

    Each bucket is read by one task, and adaptive query execution cannot split it without a shuffle.
    Rows with a hot key are therefore salted into *slices*, with the slice number included in the
    bucket key. The dimension table replicates that key's row once per slice.

    Attributes:
        count: The number of buckets.
        slices: The slice count for each hot value of the first key, keyed by the value as a string.
    """

    count: int
    slices: Mapping[str, tuple[int]]

    @classmethod
    def for_tables(
        cls, tables: Collection[DataFrame], key: str, rows_per_slice: int
    ) -> SlicedBucketSpec:
        """Build a spec by detecting hot keys, scanning only the key column.

        At most the 10,000 most frequent keys are salted, so any key excluded by that limit
        accounts for no more than 1/10,000 of the rows.
        """
        keys_df = union_all(table.select(key) for table in tables)
        counts_df = (
            keys_df.dropna().groupBy(key).count().where(col("count") > rows_per_slice)
        )
        hot_keys = counts_df.orderBy(desc("count"), key).take(MAX_LISTED_KEYS)
        slice_counts = {
            str(value): (math.ceil(row_count / rows_per_slice),)
            for value, row_count in hot_keys
        }
        return cls(
            BucketSpec.like_shuffles(keys_df.sparkSession, [key]).count, slice_counts
        )

    def store_facts(
        self, df: DataFrame, keys: Sequence[str], leading_sort_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Store each fact row once, choosing its slice by row hash. Null keys are also salted."""
        row_hash = xxhash64(*map(quoted, df.columns))
        slice_count = when(isnull(keys[0]), self.count).otherwise(
            expr("nvl(_slices, 1)")
        )
        salt = when(slice_count > 1, pmod(row_hash, slice_count)).otherwise(0)
        salted_df = self._with_slices(df, keys[0]).withColumn(SLICE_COLUMN, salt)
        return self._store(salted_df, keys, leading_sort_cols)

    def store_dimension(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Store a dimension table with one row per key, replicating hot keys to all their slices."""
        all_salts = expr("explode(sequence(0L, nvl(_slices, 1) - 1L))")
        return self._store(
            self._with_slices(df, keys[0]).withColumn(SLICE_COLUMN, all_salts), keys
        )

    def _with_slices(self, df: DataFrame, key: str) -> DataFrame:
        return lookup(df, [col(key).cast("string")], self.slices, "_slices int")

    def _store(
        self, df: DataFrame, keys: Sequence[str], leading_sort_cols: Sequence[str] = ()
    ) -> DataFrame:
        bucket_spec = BucketSpec([*keys, SLICE_COLUMN], self.count)
        save = partial(
            bucket_spec.save, sort_by=[*leading_sort_cols, *bucket_spec.keys]
        )
        return materialize(bucket_spec.gathered(df.drop("_slices")), "buckets", save)
