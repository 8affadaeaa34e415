"""Helpers for reading corpus tables and passing input columns through an operator unchanged."""

from __future__ import annotations

import os
import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from carryover.functions.text import quoted


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class _PickleByValue:
    """A wrapper that unpickles as its value, even if the value's class cannot be imported."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object from this package, sending it once per worker."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots."""
    return col(quoted(name))


def pack_record(df: DataFrame) -> Column:
    """Pack all columns into a ``record`` struct to avoid name collisions with temporary columns."""
    return struct(*map(column, df.columns)).alias("record")


def unpack_record(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Expand the ``record`` struct and append ``results``, replacing fields with the same name."""
    fields = df.schema["record"].dataType.names
    columns = {name.lower(): col("record")[name].alias(name) for name in fields}
    columns |= {name.lower(): result.alias(name) for name, result in results.items()}
    return df.select(*columns.values())
