"""Read individual files that are too large for a single column value or task.

Spark's text source reads a file in splits, line by line, but a line break inside quotes does not
end a record, and a split cannot tell whether it starts inside quotes. Lines are therefore grouped
into blocks, and each block is scanned for both starting states. The resulting flags propagate the
quote state through the file. When a record spans blocks, its remainder is moved to the preceding
block, producing *parts* that contain only complete records.
"""

from __future__ import annotations

import codecs
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lag, last, lead, min_by

from carryover import filesystem
from carryover.functions import delimited
from carryover.functions.charsets import (
    HEAD_BYTES,
    decode_content,
    detect_head_encoding,
    is_ascii,
)
from carryover.operators.aggregate import ordered_concat
from carryover.operators.conform import union_all
from carryover.runtime import collect_bookkeeping, map_concurrently, create_local_df
from carryover.scratch import materialize
from carryover.sources.drop_folder import file_name_sql

BLOCK_LINES = 8192

# Maps each encoding to its byte order mark (BOM) and line feed bytes.
_ENCODINGS = {
    "cp1252": (b"", b"\n"),
    "utf-8": (codecs.BOM_UTF8, b"\n"),
    "utf-16-le": (codecs.BOM_UTF16_LE, b"\n\0"),
    "utf-16-be": (codecs.BOM_UTF16_BE, b"\0\n"),
}
_BLOCK_KEYS = ["file_name", "split", "block"]
_PART_KEYS = ["file_name", "part_no"]


class _LargeFile(NamedTuple):
    name: str
    uri: str
    encoding: str
    has_mark: bool
    has_ascii_head: bool
    ends_with_line_feed: bool


def _inspect_large_files(files: DataFrame) -> list[_LargeFile]:
    """Detect each large file's encoding and trailing line feed from its first and last bytes."""
    spark = files.sparkSession

    def inspect_file(file: tuple[str, str, int]) -> _LargeFile:
        name, uri, size = file
        head = filesystem.read_bytes(spark, uri, 0, HEAD_BYTES)
        encoding = detect_head_encoding(head)
        bom, line_feed = _ENCODINGS[encoding]
        has_bom = bool(bom) and head.startswith(bom)
        ends_with_line_feed = filesystem.read_bytes(
            spark, uri, max(0, size - 2), 2
        ).endswith(line_feed)
        return _LargeFile(
            name, uri, encoding, has_bom, head.isascii(), ends_with_line_feed
        )

    large_df = files.where("large_file IS NOT NULL").select(
        "file_name", "large_file", "size_bytes"
    )
    return map_concurrently(
        spark, inspect_file, collect_bookkeeping(large_df, "large files")
    )


def _read_raw_lines(
    spark: SparkSession, files: Sequence[_LargeFile], line_feed: bytes
) -> DataFrame:
    """Read undecoded lines, each with its input ``split`` and its sort key within it, ``place``."""
    paths = [filesystem.to_glob_escaped_path(spark, file.uri) for file in files]
    return spark.read.text(paths, lineSep=line_feed.decode()).selectExpr(
        file_name_sql("_metadata.file_name"),
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )


def _read_blocks(
    spark: SparkSession, files: Sequence[_LargeFile], encoding: str
) -> DataFrame:
    """Read decoded blocks of lines, with the metadata needed by :func:`_chain_blocks`."""
    bom, line_feed = _ENCODINGS[encoding]
    lines_df = _read_raw_lines(spark, files, line_feed).selectExpr(
        "*", f"place DIV {BLOCK_LINES} AS block"
    )
    blocks_df = ordered_concat(
        lines_df, _BLOCK_KEYS, "line", ["place"], line_feed.decode()
    )
    # Decoding strips one BOM. The text source has already stripped a UTF-8 BOM, but not a UTF-16 one.
    has_bom_sql = (
        f"{len(bom) == 2} AND split = 0 AND startswith(binary(line), X'{bom.hex()}')"
    )
    content_sql = f"concat(IF({has_bom_sql}, X'', X'{bom.hex()}'), binary(line), X'{line_feed.hex()}')"
    with_bom_df = blocks_df.selectExpr(*_BLOCK_KEYS, f"{content_sql} AS content")
    return with_bom_df.withColumn(
        "text", decode_content("content", f"'{encoding}'")
    ).selectExpr(
        *_BLOCK_KEYS,
        "text",
        "octet_length(text) - octet_length(replace(text, '\\n')) AS lines",
        f"length(content) % {len(line_feed)} != 0 AS is_torn",
        f"{delimited.has_unbalanced_quotes('text')} AS has_odd_quotes",
        f"{delimited.ends_in_quotes('text', starts_in_quotes=False)} AS opens",
        f"{delimited.ends_in_quotes('text', starts_in_quotes=True)} AS stays_open",
        f"{delimited.find_quoted_record_end('text')} AS first_record_end",
    )


def _chain_blocks(blocks_df: DataFrame) -> DataFrame:
    """Propagate the quote state across blocks and assign each block to a part.

    Each row has its file's ``damaged`` flag and ``hands_back``, the number of leading characters
    that belong to the previous part.

    A block either ends in a fixed state however it starts, or passes its starting state through,
    possibly inverted. Its end state thus follows from the last fixed-state block and the number of
    inversions since.
    """
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy("split", "block")
    return (
        blocks_df.drop("text")
        .withColumn("damaged", count_if("has_odd_quotes").over(file_window) % 2 == 1)
        .withColumn("is_last", lead("block").over(running_window).isNull())
        .withColumn(
            "inverted",
            count_if(expr("opens > stays_open")).over(running_window) % 2 == 1,
        )
        .withColumn("settled", expr("IF(opens = stays_open, opens != inverted, NULL)"))
        .withColumn("settled", last("settled", ignorenulls=True).over(running_window))
        .withColumn(
            "is_open", expr("NOT damaged AND coalesce(settled, false) != inverted")
        )
        .withColumn("continues", lag("is_open", default=False).over(running_window))
        .withColumn("hands_back", expr("IF(continues, first_record_end, 0)"))
        .withColumn(
            "part_no",
            count_if(expr("NOT continues OR hands_back > 0")).over(running_window),
        )
        .withColumn("lines_before", F.sum("lines").over(running_window) - col("lines"))
        .select(
            *_BLOCK_KEYS, "damaged", "is_last", "hands_back", "part_no", "lines_before"
        )
    )


def _with_headers(parts: DataFrame) -> DataFrame:
    """Prepend a file's header to each later part, so that it can be parsed as a standalone file."""
    first_records_df = parts.selectExpr(
        *_PART_KEYS, f"{delimited.first_record('text', 'damaged')} AS header"
    )
    headers_df = (
        first_records_df.where("header != ''")
        .groupBy("file_name")
        .agg(
            F.min("part_no").alias("header_part"),
            min_by("header", "part_no").alias("header"),
        )
    )
    needs_header = "(part_no > header_part) IS TRUE"
    return parts.join(
        materialize(headers_df, "headers"), "file_name", "left"
    ).selectExpr(
        *_PART_KEYS,
        "damaged",
        rf"IF({needs_header}, header || '\r\n' || text, text) AS text",
        f"lines_before - int({needs_header}) AS lines_before",
    )


def read_in_parts(files: DataFrame) -> tuple[DataFrame, list[str]]:
    """Split the large delivered files into parts that can be parsed like small files.

    A part has ``file_name``, ``part_no``, the file's ``damaged`` flag, ``text`` and the line offset
    ``lines_before``. Also returns the URIs of files that must be read whole instead: files with no
    lines, and UTF-16 files in which the bytes of two adjacent characters look like a line feed.
    """
    spark = files.sparkSession
    large_files = _inspect_large_files(files)
    if not large_files:
        schema = "file_name string, part_no long, damaged boolean, text string, lines_before long"
        return create_local_df(spark, [], schema), []
    files_by_encoding = defaultdict(list)
    for file in large_files:
        files_by_encoding[file.encoding].append(file)
    blocks_df = union_all(
        _read_blocks(spark, group, encoding)
        for encoding, group in files_by_encoding.items()
    )
    blocks_df = materialize(blocks_df, "blocks")
    is_splittable = dict(
        blocks_df.groupBy("file_name").agg(~bool_or("is_torn")).collect()
    )
    splittable_files = [
        (file.name, file.ends_with_line_feed)
        for file in large_files
        if is_splittable.get(file.name)
    ]
    endings_df = create_local_df(
        spark, splittable_files, "file_name string, ended boolean"
    )
    fragments_df = (
        blocks_df.join(
            materialize(
                _chain_blocks(blocks_df).join(endings_df, "file_name"), "chain"
            ),
            _BLOCK_KEYS,
        )
        .withColumn(
            "text",
            expr("IF(is_last AND NOT ended, left(text, length(text) - 1), text)"),
        )
        .selectExpr(
            *_BLOCK_KEYS,
            "damaged",
            "lines_before",
            """stack(2, IF(hands_back > 0, part_no - 1, NULL), left(text, hands_back),
                part_no, substring(text, hands_back + 1)) AS (part_no, text)""",
        )
        .where("part_no IS NOT NULL")
    )
    part_aggs = {"damaged": F.max, "lines_before": F.min}
    parts = ordered_concat(
        fragments_df, _PART_KEYS, "text", ["split", "block"], combine=part_aggs
    )
    unsplit_uris = [
        file.uri for file in large_files if not is_splittable.get(file.name)
    ]
    return _with_headers(materialize(parts, "parts")), unsplit_uris


def detect_large_file_encodings(files: DataFrame) -> DataFrame:
    """Return ``encoding``, ``has_bom`` and ``late_non_ascii`` for each large file.

    ``late_non_ascii`` is true if the leading bytes are all ASCII but non-ASCII bytes appear later.
    """
    spark = files.sparkSession
    large_files = _inspect_large_files(files)
    late_non_ascii_names: set[str] = set()
    if ascii_head_files := [file for file in large_files if file.has_ascii_head]:
        non_ascii_df = _read_raw_lines(spark, ascii_head_files, b"\n").where(
            f"NOT {is_ascii('binary(line)')}"
        )
        late_non_ascii_names = {
            name for (name,) in non_ascii_df.select("file_name").distinct().collect()
        }
    rows = [
        (file.name, file.encoding, file.has_mark, file.name in late_non_ascii_names)
        for file in large_files
    ]
    schema = (
        "file_name string, encoding string, has_bom boolean, late_non_ascii boolean"
    )
    encodings_df = create_local_df(spark, rows, schema)
    return encodings_df.replace(["utf-16-le", "utf-16-be"], "utf-16", "encoding")
