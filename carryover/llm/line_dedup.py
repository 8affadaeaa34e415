"""Remove boilerplate lines that occur on many different sites.

A line's site count is the number of distinct sites on which it occurs; repeats within a site are
ignored. Only built-in DataFrame functions are used. Detection shuffles only hashes, and removal
runs map-side unless there are too many boilerplate hashes to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    col,
    collect_set,
    count_distinct,
    exists,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from carryover.functions.literals import typed_literal
from carryover.llm.frames import column, pack_record, unpack_record
from carryover.operators.bloom import KeyBloomFilter
from carryover.operators.joins import aggregate_per_key
from carryover.runtime import apply_default_conf
from carryover.scratch import materialize

# Trust an HLL estimate only beyond this many standard errors, and sites, from the threshold.
_MARGIN_STD_ERRORS = 6
_MARGIN_SITES = 2

# Maximum number of boilerplate hashes to broadcast to every task (about 2 MB).
MAX_BROADCAST_LINES = 250_000
_HASHES_PER_SLOT = 8


def _trim_line(line: Column | str) -> Column:
    return btrim(line, lit(" \t\r"))


def extract_line_occurrences(
    documents: DataFrame, key_col: str, text_col: str, site_col: str
) -> DataFrame:
    """Explode documents into one narrow row per non-blank line.

    Returns the document's ``key``, ``text_hash``, ``text_bytes`` and ``site_hash``, and the line's
    ``position``, ``line_hash`` and ``line_bytes``.
    """
    hashed_docs = documents.select(
        column(key_col).alias("key"),
        xxhash64(column(text_col)).alias("text_hash"),
        octet_length(column(text_col)).alias("text_bytes"),
        when(column(site_col).isNotNull(), xxhash64(column(site_col))).alias(
            "site_hash"
        ),
        column(text_col).alias("text"),
    )
    lines = hashed_docs.select(
        "*", posexplode(split("text", "\n")).alias("position", "line")
    )
    line_columns = {
        "line_hash": xxhash64(_trim_line("line")),
        "line_bytes": octet_length("line"),
    }
    return (
        lines.where(_trim_line("line") != "")
        .withColumns(line_columns)
        .drop("text", "line")
    )


def find_frequent_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return the ``line_hash`` and ``sites`` count of each line on at least ``min_sites`` sites.

    Each task builds a HyperLogLog sketch of each line's sites with ``2 ** sketch_bits`` registers.
    The aggregation merges them, so even a line on every page costs only one sketch per task. If an
    estimate is too close to the threshold, an exact distinct count is used and ``exact`` is true.
    """
    apply_default_conf(occurrences.sparkSession)
    with_site = occurrences.where("site_hash IS NOT NULL")
    sketch = hll_sketch_agg("site_hash", sketch_bits)
    standard_error = 1.04 / math.sqrt(2**sketch_bits) * min_sites
    error_margin = max(_MARGIN_SITES, math.ceil(_MARGIN_STD_ERRORS * standard_error))
    estimates = with_site.groupBy("line_hash").agg(
        hll_sketch_estimate(sketch).alias("sites")
    )
    candidates = materialize(
        estimates.where(col("sites") >= min_sites - error_margin), "spread"
    )
    is_above_margin = col("sites") >= min_sites + error_margin
    exact_counts = (
        with_site.join(candidates.where(~is_above_margin), "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(count_distinct("site_hash").alias("sites"), lit(True).alias("exact"))
        .where(col("sites") >= min_sites)
    )
    return (
        candidates.where(is_above_margin)
        .withColumn("exact", lit(False))
        .unionByName(exact_counts)
    )


def _exclude_copied_documents(
    occurrences: DataFrame, frequent_lines: DataFrame, copy_share: float
) -> DataFrame:
    """Return frequent-line occurrences, except in texts where their share exceeds ``copy_share``."""
    matched = materialize(
        occurrences.join(frequent_lines, "line_hash", "left_semi"), "shared"
    )
    lines = matched.select(
        "text_hash", "text_bytes", "position", "line_bytes"
    ).distinct()
    byte_shares = aggregate_per_key(
        lines, ["text_hash"], expr("sum(line_bytes) / max(text_bytes) AS share")
    )
    return matched.join(
        byte_shares.where(col("share") > copy_share), "text_hash", "left_anti"
    )


def _remove_by_lookup(
    records: DataFrame, original_text: Column, hashes: Sequence[int]
) -> DataFrame:
    """Filter each text's ``lines`` against a hash table embedded in the query plan as a literal."""
    buckets: list[list[int]] = [[] for _ in range(len(hashes) // _HASHES_PER_SLOT + 1)]
    for line_hash in hashes:
        buckets[line_hash % len(buckets)].append(line_hash)
    hash_table = typed_literal(buckets, "array<array<bigint>>")

    def is_boilerplate(line_hash: Column) -> Column:
        return array_contains(
            get(hash_table, pmod(line_hash, len(buckets)).cast("int")), line_hash
        )

    def should_keep(line: Column) -> Column:
        return ~exists(array(xxhash64(_trim_line(line))), is_boilerplate)

    with_lines = records.withColumn("lines", split(original_text, "\n"))
    return with_lines.withColumn("remaining", F.filter("lines", should_keep))


def _remove_by_join(
    records: DataFrame, original_text: Column, lines_to_remove: DataFrame
) -> DataFrame:
    """Remove lines by joining their positions to the documents that pass a Bloom filter."""
    removals = lines_to_remove.groupBy(
        struct("key", "text_hash").alias("document")
    ).agg(sort_array(collect_set("position")).alias("removed"))
    removals = materialize(removals, "removals")
    with_removals = KeyBloomFilter(removals, ["document"]).around(
        records, lambda candidates: candidates.join(removals, "document", "left")
    )
    # Slice the ranges between removed lines, so the cost is linear however many lines are removed.
    remaining = expr(
        """
        flatten(zip_with(array_prepend(removed, -1), array_append(removed, size(lines)),
                         (above, below) -> slice(lines, above + 2, below - above - 1)))"""
    )
    with_lines = with_removals.withColumn(
        "lines", when(isnotnull("removed"), split(original_text, "\n"))
    )
    return with_lines.withColumn("remaining", remaining)


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 10,
    sketch_bits: int = 12,
    key_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    copy_share: float | None = None,
    broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from every document.

    Lines are split on newlines and compared by a 64-bit hash after trimming spaces, tabs and
    carriage returns. Blank lines are always kept, and line order is preserved.

    Every line of a widely syndicated article is frequent. If ``copy_share`` is set, a document in
    which frequent lines exceed that fraction of the bytes is treated as an exact or near duplicate
    and excluded from site counts. It keeps its body for downstream deduplication and loses only
    the lines that are also frequent in non-duplicate documents.

    Returns all input rows and columns, with ``text_col`` rewritten and ``lines_removed`` added,
    overwriting any column of that name. Null texts stay null, and texts containing only boilerplate
    become empty. Documents with a null site are excluded from site counts but are still cleaned.
    Keys may be null or duplicated; they only reduce skew when many documents have the same text.
    Texts may be any length, and an empty input returns an empty DataFrame.

    With up to ``broadcast_lines`` distinct boilerplate lines, no text is shuffled. Above that limit,
    documents that may contain boilerplate are shuffled once. Both strategies give the same result.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    occurrences = materialize(
        extract_line_occurrences(documents, key_col, text_col, site_col), "lines"
    )
    boilerplate = materialize(
        find_frequent_lines(occurrences, min_sites, sketch_bits), "boilerplate"
    )
    if copy_share is not None:
        without_copies = materialize(
            _exclude_copied_documents(occurrences, boilerplate, copy_share), "counted"
        )
        boilerplate = materialize(
            find_frequent_lines(without_copies, min_sites, sketch_bits), "boilerplate"
        )
    join_key = struct(
        column(key_col).alias("key"), xxhash64(column(text_col)).alias("text_hash")
    )
    records = documents.select(pack_record(documents), join_key.alias("document"))
    original_text = col("record")[text_col]
    hashes = (
        boilerplate.select("line_hash")
        .limit(broadcast_lines + 1)
        .toArrow()["line_hash"]
    )
    if len(hashes) <= broadcast_lines:
        filtered = _remove_by_lookup(records, original_text, hashes.to_pylist())
    else:
        lines_to_remove = occurrences.join(boilerplate, "line_hash", "left_semi")
        filtered = _remove_by_join(records, original_text, lines_to_remove)
    removed_count = expr("coalesce(array_size(lines) - array_size(remaining), 0)")
    cleaned_text = when(removed_count > 0, array_join("remaining", "\n")).otherwise(
        original_text
    )
    return unpack_record(
        filtered, {text_col: cleaned_text, "lines_removed": removed_count}
    )
