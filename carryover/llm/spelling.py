"""Group the words of a corpus under much more frequent spellings at edit distance 1.

Each word has hundreds of possible edits, and almost none are in the vocabulary. Edits are therefore
prefiltered map-side against broadcast Bloom filters of the vocabulary. Only the few that pass are
built as strings and shuffled to an exact join, which removes false positives.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    split,
    translate,
    when,
)

from carryover.llm.edit_filters import (
    BLOCK_BYTES,
    LANES,
    FilterWindow,
    ShardLayout,
    CodePointBatch,
    lane_bits,
)
from carryover.llm.frames import broadcast, column
from carryover.llm.texts import iter_chunks
from carryover.operators.conform import union_all
from carryover.runtime import collect_bookkeeping, create_local_df, apply_default_conf
from carryover.scratch import materialize

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 6
FILTER_BYTES = 64 << 20

_CHUNK_BYTES = 256 << 10
_LANE_NAMES = [f"lane_{lane}" for lane in range(LANES)]
_EDIT_SCHEMA = "word string, n bigint, place bigint, letter string"


def extract_word_occurrences(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    letters: str = LETTERS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row of ``key`` and ``word`` per maximal run of at least ``min_length`` letters.

    ``letters`` is the body of a regex character class. Only ASCII letters are lowercased. Texts are
    scanned in full. Null and empty texts produce no rows, and input rows are not deduplicated.
    """
    matches = regexp_extract_all(column(text), lit(f"[{letters}]{{{min_length},}}"), 0)
    lowercased = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    occurrences = documents.select(
        column(key).alias("key"), explode(matches).alias("run")
    )
    return occurrences.select(col("key").alias(key), lowercased.alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 5
) -> DataFrame:
    """Count each ``word`` of at least ``min_length`` code points, keeping ``n >= min_count``."""
    long_words = occurrences.where(length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_count)
    )


def _build_filter_window(
    words: DataFrame, layout: ShardLayout, blocks: range
) -> FilterWindow:
    """Build a range of Bloom filter blocks on the executors, collecting one row per block."""

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["word"], _CHUNK_BYTES):
                code_points = CodePointBatch(batch["word"][chunk])
                hashes = code_points.hashes()
                lanes = [
                    lane_bits(hashes, lane).view(np.int64) for lane in range(LANES)
                ]
                block_ids = layout.blocks_of(hashes, code_points.lengths)
                yield pa.record_batch(
                    [block_ids, *lanes], names=["block", *_LANE_NAMES]
                )

    schema = ", ".join(f"{name} bigint" for name in ["block", *_LANE_NAMES])
    block_masks = (
        words.select("word")
        .mapInArrow(compute_bit_masks, schema)
        .where(col("block").between(blocks[0], blocks[-1]))
        .groupBy("block")
        .agg(*[bit_or(name).alias(name) for name in _LANE_NAMES])
        .toArrow()
    )
    bits = np.zeros((len(blocks), LANES), np.int64)
    rows = block_masks["block"].to_numpy() - blocks[0]
    for lane, name in enumerate(_LANE_NAMES):
        bits[rows, lane] = block_masks[name].to_numpy()
    return FilterWindow(layout, blocks[0], bits.view(np.uint64))


def _probe_filter_window(
    words: DataFrame, window: FilterWindow, alphabet: str
) -> DataFrame:
    """Return edits that pass the filter window, materialized so its broadcast can be destroyed."""
    broadcast_window = broadcast(words.sparkSession, window)

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["word"], _CHUNK_BYTES):
                code_points = CodePointBatch(batch["word"][chunk])
                for letter, indices in broadcast_window.value.promising_edits(
                    code_points, alphabet
                ):
                    candidates = batch[chunk].take(code_points.word[indices])
                    edits = candidates.append_column(
                        "place", pa.array(code_points.place[indices])
                    )
                    yield edits.append_column("letter", pa.repeat(letter, len(indices)))

    try:
        return materialize(words.mapInArrow(probe_batches, _EDIT_SCHEMA), "edits")
    finally:
        broadcast_window.destroy()


def promising_edits(
    vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Return each word's candidate ``edited`` forms that pass the vocabulary's Bloom filters.

    ``vocabulary`` must be materialized, with one row per distinct ``word`` and its count ``n``.
    At most ``filter_bytes`` are collected or broadcast at a time. Larger filters are processed in
    multiple passes, each reading only the words whose edits fall in its length range.
    """
    length_counts = vocabulary.groupBy(length("word")).count()
    layout = ShardLayout(dict(collect_bookkeeping(length_counts, "word lengths")))
    letters = vocabulary.select(explode(split("word", ""))).distinct()
    alphabet = "".join(
        sorted(letter for (letter,) in collect_bookkeeping(letters, "letters"))
    )
    edit_dfs = [create_local_df(vocabulary.sparkSession, [], _EDIT_SCHEMA)]
    blocks_per_pass = filter_bytes // BLOCK_BYTES
    for first_block in range(0, layout.blocks, blocks_per_pass):
        blocks = range(first_block, min(first_block + blocks_per_pass, layout.blocks))
        min_length, max_length = layout.lengths_within(blocks)
        words = vocabulary.where(length("word").between(min_length, max_length + 1))
        edit_dfs.append(
            _probe_filter_window(
                words, _build_filter_window(words, layout, blocks), alphabet
            )
        )
    edited_expr = "overlay(word, letter, int(place) + 1, 1) AS edited"
    return union_all(edit_dfs).selectExpr("word", "n", edited_expr)


def _roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a ``form``, using pointer doubling."""
    roots = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = roots.selectExpr("word AS root", "root AS beyond")
        joined = materialize(roots.join(next_hops, "root", "left"), "roots")
        roots = joined.selectExpr("word", "coalesce(beyond, root) AS root")
        if joined.where("beyond IS NOT NULL").isEmpty():
            return roots


def group_spellings(
    word_counts: DataFrame, ratio: float = 5, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Map each ``word``, given with its count ``n``, to its canonical spelling.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point.
    Returns one row per word with its count ``n`` and neighbour count ``n_near``. ``form`` is the
    most frequent neighbour (the first in code point order on ties), provided its count ``form_n``
    is at least ``ratio`` times ``n``. ``root`` is the end of the chain of forms, or the word itself
    if it has no form.

    Null words, empty words and rows without a positive count are dropped. Counts of duplicate words
    are summed. Words may have any length, other columns are ignored, and empty input produces
    empty output. ``filter_bytes`` limits the broadcast size and does not affect the result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    if filter_bytes < BLOCK_BYTES:
        raise ValueError(f"filter_bytes must be at least {BLOCK_BYTES}")
    apply_default_conf(word_counts.sparkSession)
    valid_counts = word_counts.where("word != '' AND n > 0")
    totals = valid_counts.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    vocabulary = materialize(totals, "vocabulary")
    lookup = vocabulary.selectExpr("word AS edited", "n AS edited_n")
    pairs = promising_edits(vocabulary, filter_bytes).join(lookup, "edited")
    edges = pairs.selectExpr(
        "stack(2, word, edited, edited_n, edited, word, n) AS (word, near, m)"
    )
    top_neighbour = "min(IF(near IS NULL, NULL, struct(-m AS rarity, near))) AS best"
    words = (
        union_all([vocabulary, edges])
        .groupBy("word")
        .agg(F.max("n").alias("n"), count("near").alias("n_near"), expr(top_neighbour))
    )
    is_variant = -col("best.rarity") >= ratio * col("n")
    form_cols = {"form": col("best.near"), "form_n": -col("best.rarity")}
    forms = words.withColumns(
        {name: when(is_variant, value) for name, value in form_cols.items()}
    )
    forms = materialize(forms.drop("best"), "forms")
    return forms.join(_roots(forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
