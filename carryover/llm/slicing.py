"""Salt heavy keys into slices so that no single task processes all rows of a skewed key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from carryover.scratch import materialize


def find_heavy_keys(
    df: DataFrame, key: str, rows_per_slice: int, slices_col: str = "slices"
) -> DataFrame:
    """Return keys with more than ``rows_per_slice`` rows and the number of slices each needs.

    The result is materialized so that Spark knows its size and broadcasts it only if it is small.
    """
    heavy_keys = df.groupBy(key).count().where(col("count") > rows_per_slice)
    num_slices = ceil(col("count") / rows_per_slice).cast("int")
    return materialize(heavy_keys.select(key, num_slices.alias(slices_col)), "crowded")


def with_slice_counts(df: DataFrame, heavy_keys: DataFrame) -> DataFrame:
    """Add the slice counts from :func:`find_heavy_keys`, defaulting to 1 for all other keys."""
    key, slices_col = heavy_keys.columns
    return df.join(heavy_keys, key, "left").fillna({slices_col: 1})


def assign_slice(id_col: str, slices_col: str = "slices") -> Column:
    """Assign each row to a slice by hashing ``id_col``, which should be unique within its key."""
    return pmod(xxhash64(id_col), col(slices_col)).cast("int")


def explode_slices(slices_col: str = "slices", first: Column | int = 0) -> Column:
    """Emit one row per slice of the key, starting at slice ``first``."""
    return explode(sequence(lit(first), col(slices_col) - 1))
