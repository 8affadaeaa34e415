"""Validation, sampling and normalisation of vectors for similarity comparison."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, xxhash64

from carryover.llm.arrays import list_array_to_matrix
from carryover.llm.frames import column
from carryover.runtime import collect_bookkeeping
from carryover.scratch import materialize

# Spark orders NaN above infinity, so one comparison rules out both.
_IS_USABLE = """
    id IS NOT NULL
    AND forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))
    AND exists(vector, x -> x != 0)"""


@dataclass(frozen=True)
class Vectors:
    """Materialized ``id`` and ``vector`` rows, with their row count and shared dimension."""

    rows: DataFrame
    count: int
    dimension: int


def get_valid_vectors(
    df: DataFrame, key_col: str, vector_col: str
) -> dict[int, Vectors]:
    """Return rows with a non-null key and a finite, non-zero vector, grouped by dimension.

    Rows are deduplicated by key, keeping the lexicographically smallest vector.
    """
    projected = df.select(
        column(key_col).alias("id"), column(vector_col).alias("vector")
    )
    deduped = (
        projected.where(_IS_USABLE).groupBy("id").agg(F.min("vector").alias("vector"))
    )
    materialized = materialize(
        deduped.withColumn("dimension", size("vector")), "vectors"
    )
    counts = collect_bookkeeping(
        materialized.groupBy("dimension").count(), "lengths of vectors"
    )
    return {
        dim: Vectors(
            materialized.where(col("dimension") == dim).drop("dimension"), count, dim
        )
        for dim, count in sorted(counts)
    }


def sample_vectors(df: DataFrame, sample_size: int, seed: int) -> pa.Table:
    """Collect up to ``sample_size`` rows, selected by a seeded hash of ``id``."""
    return df.orderBy(xxhash64("id", lit(seed)), "id").limit(sample_size).toArrow()


def rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale vectors by powers of two to keep squares in float range without changing cosines."""
    values = list_array_to_matrix(vectors)
    return np.ldexp(values, -np.frexp(np.abs(values).max(1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
