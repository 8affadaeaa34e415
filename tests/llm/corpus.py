"""Helpers for building small test corpora and vector tables. All text here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from carryover.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "  Two  WORDS ",
    "it's 42nd, isn't it?\n\nYes.\n No!\r\n\x0b\x0c\x00 x \u00a0y \u2003 z\x1f w ",
    "Größe ÉTÉ 日本語のテキスト 🙂🙂 \U00020bb7 <|endoftext|> <s>",
    "a" * 3000,
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [1.0, float("-inf")],
    [1.0],
]

_SYLLABLES = "ba ke li mo nu pa re si to vu wen dar fel gro hus jin".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random sentences of synthetic words."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with the rows distributed across three partitions."""
    return create_local_df(spark, rows, schema).repartition(3)


def create_vector_df(spark: SparkSession, vectors: np.ndarray) -> DataFrame:
    """Create an embeddings DataFrame from a matrix, with IDs starting at 0."""
    return create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)


def load_sample_texts(data_root: Path, scale: str = "sf0.001") -> dict[int, str]:
    """Load the sample document texts, keyed by ``doc_id``."""
    table = pq.read_table(data_root / scale / "documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def reference_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of an adjacency matrix with the smallest node ID reachable from it."""
    labels = np.arange(len(adjacency))
    adjacency = adjacency | np.eye(len(adjacency), dtype=bool)
    while (
        (new_labels := np.where(adjacency, labels, len(adjacency)).min(1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
