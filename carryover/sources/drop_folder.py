"""Read delivered files into a DataFrame and route them by file name.

A delivery is either a folder of individual files or, when there are millions, a table of files
already bundled into Parquet. Downstream code expects one row per file: ``file_name``,
``dropped_at``, ``size_bytes``, and either the ``content`` or the file's URI in ``large_file``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from carryover.filesystem import list_input_files
from carryover.functions.literals import null_safe_isin
from carryover.scratch import materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_MARKER_PATTERN = r"(?:\A|_)RC(?=_|\z)"
_KEYWORD_PATTERN = rf"{_MARKER_PATTERN}((?:_(?!\d{{4}}(?:_|\z))[^_]*)*)"
_SEQUENCE_PATTERN = r"_(\d{4})\z"


def file_name_sql(uri: str) -> str:
    """Return SQL that derives ``file_name`` from a file's URI or its last path segment."""
    return (
        f"url_decode(replace(substring_index({uri}, '/', -1), '+', '%2B')) AS file_name"
    )


def normalize_bundled_files(bundled_df: DataFrame) -> DataFrame:
    """Extend rows of ``file_name``, ``dropped_at`` and ``content`` to the common file schema."""
    return bundled_df.selectExpr(
        "*", "bigint(length(content)) size_bytes", "string(NULL) large_file"
    )


def _normalize_loose_files(files_df: DataFrame, whole: bool) -> DataFrame:
    """Convert a ``binaryFile`` scan to the common file schema.

    Taking the name from ``_metadata`` lets a filter on it prune files without opening them.
    """
    return files_df.selectExpr(
        file_name_sql("_metadata.file_name"),
        "CAST(modificationTime AS timestamp_ntz) AS dropped_at",
        "content" if whole else "binary(NULL) AS content",
        "length AS size_bytes",
        f"{'string(NULL)' if whole else '_metadata.file_path'} AS large_file",
    )


def read_whole_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read individual files with their full content, regardless of size."""
    return _normalize_loose_files(
        spark.read.format("binaryFile").load(paths), whole=True
    )


def list_empty_and_large_files(
    spark: SparkSession, folder: str, whole_file_bytes: int
) -> DataFrame:
    """List a folder's empty and large files, which the content scan skips.

    Spark lists zero-byte files but returns no rows for them, and they still count toward a delivery.
    """
    files_df = spark.read.format("binaryFile").load(folder)
    non_empty_df = _normalize_loose_files(files_df, whole=False)
    listing_df = list_input_files(files_df).selectExpr(file_name_sql("uri"))
    empty_df = listing_df.join(non_empty_df, "file_name", "left_anti")
    empty_df = empty_df.selectExpr(
        "file_name", "CAST(NULL AS timestamp_ntz) dropped_at", "X'' content"
    )
    large_df = non_empty_df.where(f"size_bytes > {whole_file_bytes}")
    return materialize(
        normalize_bundled_files(empty_df).union(large_df), "unscanned-files"
    )


def read_drop_folder(
    spark: SparkSession, folder: str, whole_file_bytes: int
) -> DataFrame:
    """Return one row per file in a folder, with content for files up to ``whole_file_bytes``."""
    small_df = read_whole_files(spark, folder).where(
        f"size_bytes <= {whole_file_bytes}"
    )
    return small_df.union(list_empty_and_large_files(spark, folder, whole_file_bytes))


def stream_drop_folder(
    spark: SparkSession, folder: str, whole_file_bytes: int, **options
) -> DataFrame:
    """Stream files that are neither empty nor large, passing ``options`` to Spark's file source."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**options)
    )
    return _normalize_loose_files(
        reader.load(folder).where(f"length <= {whole_file_bytes}"), whole=True
    )


def route_files(files_df: DataFrame, keywords: Collection[str]) -> DataFrame:
    """Keep the ``.csv`` files and parse each name as ``<db>_<client>_RC_<KEYWORD>[_NNNN].csv``.

    Adds ``source_db``, ``client_code``, ``keyword``, ``sequence_no`` and ``known``, which is true
    if the keyword is in ``keywords``.
    """
    stem = "substring(file_name, 1, length(file_name) - 4)"
    matched_stem = f"IF({stem} RLIKE r'{_MARKER_PATTERN}', {stem}, NULL)"
    routed_df = files_df.where("endswith(file_name, '.csv')").selectExpr(
        "*",
        f"get(split({matched_stem}, '_'), 0) AS source_db",
        f"get(split({matched_stem}, '_'), 1) AS client_code",
        f"upper(substring(regexp_extract({matched_stem}, r'{_KEYWORD_PATTERN}', 1), 2)) AS keyword",
        f"int('0' || regexp_extract({stem}, r'{_SEQUENCE_PATTERN}', 1)) AS sequence_no",
    )
    return routed_df.withColumn("known", null_safe_isin("keyword", keywords))
