"""Bloom filter pruning to avoid shuffling rows that cannot match a join.

An update of a million accounts among billions is too large to broadcast, but a plain join would
shuffle every account. A Bloom filter on the update's join keys uses two bytes per key and lets
almost all unmatched accounts bypass the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from carryover.functions.text import quoted
from carryover.operators.conform import union_all
from carryover.scratch import materialize

# The filter is stored as a table of 64-bit words. This caps the number of words broadcast.
MAX_WORDS = 1 << 21

_BITS_SET_PER_KEY = 4
# The false positive rate is about 0.5% at the target density and 50% at the maximum density.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 30


class KeyBloomFilter:
    """A blocked Bloom filter over the keys of a materialized DataFrame.

    Each key maps to a single word, so a probe is a broadcast hash join on the word index and stays
    within whole-stage codegen. If there are too many keys for the filter to be selective, it is
    not built and every row is treated as a possible match.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._fields = [rows.schema[key] for key in keys]
        row_count = rows.count()
        self._size = min(MAX_WORDS, max(1, math.ceil(row_count / _KEYS_PER_WORD)))
        self._words: DataFrame | None = None
        if row_count <= self._size * _MOST_KEYS_PER_WORD:
            word_index, mask = self._place()
            words_df = rows.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_bits")
            )
            self._words = broadcast(materialize(words_df, "filter"))

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key may be in the filter, including false positives."""
        return rows if self._words is None else self._probe(rows, "left_semi")

    def around(
        self, rows: DataFrame, join_func: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``join_func`` to possible matches only, then union the remaining rows back in.

        The join must leave unmatched rows unchanged. Rows that bypass it get nulls in any columns
        it adds.
        """
        if self._words is None:
            return join_func(rows)
        return union_all(
            [join_func(self.possible(rows)), self._probe(rows, "left_anti")]
        )

    def _place(self) -> tuple[Column, Column]:
        """Return the word index and bit mask for a row's key.

        Keys are cast first because equal numbers only hash to the same value if their types match.
        """
        key_hash = xxhash64(
            *[col(quoted(f.name)).try_cast(f.dataType) for f in self._fields]
        )
        mask = lit(0).cast("bigint")
        for i in range(_BITS_SET_PER_KEY):
            bit_index = shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(call_function("shiftleft", expr("1L"), bit_index))
        return shiftrightunsigned(key_hash, 6 * _BITS_SET_PER_KEY) % self._size, mask

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, mask = self._place()
        might_contain = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(self._words, might_contain, how)
