"""Read CSV extracts whose files vary in encoding and header and may be malformed.

Each file is decoded and parsed in the JVM by the task that scans it, so reading needs no shuffle.
Only large unbundled files are first split into parts, each of which is then parsed like a file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, get, lit, xxhash64

from carryover.codes.codebook import Codebook
from carryover.filesystem import to_glob_escaped_path
from carryover.functions import delimited
from carryover.functions.charsets import decode_content, detect_encoding
from carryover.functions.literals import typed_literal, null_safe_isin, sql_literal
from carryover.functions.text import clean_text, quoted, strip_sql
from carryover.operators.conform import (
    AS_DELIVERED,
    DeclaredColumn,
    coerce_array,
    coerce_types,
    detect_coercion_issue,
)
from carryover.scratch import materialize
from carryover.settings import Settings
from carryover.sources.drop_folder import read_whole_files, route_files
from carryover.sources.large_files import read_in_parts

# Maps each staged table to the keyword of its source extract.
KEYWORDS = {
    "accounts": "ACCOUNT_EXTRACT",
    "payments": "PAYMENTS",
    "notes": "NOTES_EXTRACT",
    "costs": "COSTS_EXTRACT",
}

FILE_COLUMNS = ("file_name", "client_code", "keyword", "sequence_no")

# Up to this many columns, casting is faster with a separate expression per column.
NARROW_COLUMNS = 32

_DECLARED_COLUMNS_TYPE = (
    "map<string, array<struct<header string, name string, kind string, width int>>>"
)

_HEADER_NAMES_SQL = f"transform({delimited.split_cells('first', 'damaged')}, cell -> {strip_sql('cell')})"

_VALID_HEADER_NAMES_SQL = """transform(names, (name, i) -> IF(
    name = '' OR startswith(name, 'Unnamed') OR array_position(names, name) <= i, NULL, name))"""

# A line is split to check for a repeated header only if it contains one of the header names.
_RECORDS_SQL = f"""filter(body, line -> NOT (
    damaged AND size(split(line, ',')) > size(header)
    OR contains(line, clue) AND array_min(zip_with(
        header, {delimited.split_cells("line", "damaged")},
        (name, cell) -> name IS NULL OR name <=> {strip_sql("cell")}))))"""

_REJECTS_SQL = """filter(
    transform(IF(damaged, lines, array()), (line, i) -> struct(
        lines_before + i + 1 AS line_no,
        line AS raw_line,
        array_size(header) AS expected_cells,
        size(split(line, ',')) AS found_cells)),
    line -> line.found_cells > line.expected_cells)"""

# Hash each record with its position in the file, so the result is the same however it is split.
_RECORDS_HASH_SQL = """aggregate(
    transform(records, (record, i) -> xxhash64(record_offset + i, record)), 0L, (a, b) -> a ^ b)"""


@dataclass(frozen=True)
class Extracts:
    """A delivery's recognized files and the columns declared for each keyword."""

    files: DataFrame
    rules: Mapping[str, Sequence[DeclaredColumn]]
    null_tokens: bool = True
    has_large_files: bool = False

    @classmethod
    def among(
        cls,
        files_df: DataFrame,
        codebook: Codebook,
        settings: Settings,
        loose: bool = False,
    ) -> Extracts:
        """Select the delivered files with a known keyword. Other files are never opened."""
        rules = get_declared_columns(codebook)
        known_df = (
            route_files(files_df, rules).where("known").drop("known", "source_db")
        )
        has_large_files = (
            loose and not known_df.where("large_file IS NOT NULL").isEmpty()
        )
        return cls(known_df, rules, settings.null_tokens, has_large_files)

    def where(self, condition: Column) -> Extracts:
        """Filter the extracts by a condition on their routing columns."""
        return replace(self, files=self.files.where(condition))

    def without(self, others: DataFrame) -> Extracts:
        """Exclude the extracts whose ``file_name`` appears in ``others``."""
        return replace(self, files=self.files.join(others, "file_name", "left_anti"))

    def parsed(self) -> Extracts:
        """Parse and materialize the extracts, for jobs that read them more than once."""
        return replace(self, files=materialize(self.split().drop("body"), "records"))

    def damaged(self) -> Extracts:
        """Return the extracts with unbalanced quotes, already :meth:`parsed`."""
        # Use explode: with a filter, Spark would inline the decoding into every use of the text.
        damaged_filter = expr("explode(array_repeat(0, int(damaged IS NOT FALSE)))")
        candidates_df = (
            _decode_files(self.files)
            .select("*", damaged_filter)
            .select(self.files.columns)
        )
        return replace(self, files=candidates_df).parsed().where(col("damaged"))

    def columns(self, keyword: str) -> list[DeclaredColumn]:
        """Return a keyword's staging columns, keeping the first rule for each column name."""
        columns = {}
        for column in self.rules.get(keyword, ()):
            if column.name is not None:
                columns.setdefault(column.name.lower(), column)
        return list(columns.values())

    def split(self) -> DataFrame:
        """Parse the extracts into one row per file, or per part of a large file.

        ``header`` has one name per column, null for dropped columns, and is itself null for an
        empty file. ``body`` holds every non-empty record after the header. ``records`` is the body
        without repeated headers and rejected lines, and ``rejects`` holds the rejected lines.
        A file is ``damaged`` if its quotes are unbalanced; they are then treated as literal text.
        """
        if "records" in self.files.columns:
            return self.files
        small_df = _parse_files(_decode_files(self.files.where("large_file IS NULL")))
        parsed_df = small_df.selectExpr("*", "0L AS record_offset")
        if self.has_large_files:
            parsed_df = parsed_df.unionByName(self._split_large_files())
        return parsed_df.selectExpr("*", f"{_RECORDS_HASH_SQL} AS records_hash")

    def per_file(
        self, rows: DataFrame, combine: Mapping[str, Callable[[str], Column]]
    ) -> DataFrame:
        """Aggregate per-part metrics derived from :meth:`split` to the file level."""
        if not self.has_large_files:
            return rows
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in combine.items()]
        return (
            rows.groupBy(rows.drop(*combine).columns)
            .agg(*agg_exprs)
            .select(rows.columns)
        )

    def inventory(self) -> DataFrame:
        """Return one row per file with its header, counts, and a hash of its name and content."""
        parts_df = self.split().selectExpr(
            *FILE_COLUMNS,
            "array_compact(header) AS header",
            "record_count",
            "bigint(size(rejects)) AS rejected_count",
            "records_hash",
        )
        count_aggs = dict.fromkeys(("record_count", "rejected_count"), F.sum)
        files_df = self.per_file(
            parts_df, {"header": F.max, **count_aggs, "records_hash": bit_xor}
        )
        return files_df.withColumn(
            "fingerprint", xxhash64("file_name", "header", "records_hash")
        )

    def rejected_lines(self) -> DataFrame:
        """Return the lines of damaged files that have more cells than the header."""
        return self.split().selectExpr(
            "file_name", "client_code", "keyword", "inline(rejects)"
        )

    def cells(self, keyword: str, headers: Mapping[str, str]) -> DataFrame:
        """Return a keyword's records as strings; ``headers`` maps output columns to CSV headers."""
        names = list(map(quoted, headers))
        record_cols = (*FILE_COLUMNS, "record_no")
        return (
            self._placed_cells(keyword, headers.values())
            .selectExpr(
                *record_cols,
                "damaged",
                *[f"get(cells, places[{i}]) {n}" for i, n in enumerate(names)],
            )
            .selectExpr(
                *record_cols,
                *[f"{delimited.unquote(name, 'damaged')} {name}" for name in names],
            )
            .selectExpr(
                *record_cols, *[f"{self._or_null(name)} {name}" for name in names]
            )
        )

    def cells_by_header(self, *keep: str) -> DataFrame:
        """Return all records as header-to-value maps in ``cells``, plus the ``keep`` file columns."""
        value_sql = self._or_null("cell")
        entries_sql = (
            f"zip_with(header, texts, (name, cell) -> struct(name, {value_sql}))"
        )
        cells_sql = f"map_from_entries(filter({entries_sql}, entry -> entry.name IS NOT NULL)) AS cells"
        return (
            _number_records(self.split())
            .selectExpr("*", f"{delimited.split_cells('record', 'damaged')} AS texts")
            .selectExpr(*FILE_COLUMNS, *keep, "record_no", cells_sql)
        )

    def typed(self, keyword: str) -> DataFrame:
        """Cast a keyword's records to its staging schema.

        The original values of truncated or nulled cells are kept in ``as_delivered``.
        """
        columns = self.columns(keyword)
        if len(columns) <= NARROW_COLUMNS:
            return coerce_types(
                self.cells(keyword, {c.name: c.header for c in columns}), columns
            )
        unquoted_sql = delimited.unquote("get(cells, place)", "damaged")
        values_sql = f"transform(transform(places, place -> {unquoted_sql}), t -> {self._or_null('t')})"
        records_df = self._placed_cells(keyword, [column.header for column in columns])
        aligned_df = records_df.selectExpr(
            *FILE_COLUMNS, "record_no", f"{values_sql} AS cells"
        )
        return coerce_array(aligned_df, "cells", columns)

    def long_cells(self, kind: str | None = None) -> DataFrame:
        """Unpivot to one row per record and staging column, with its cleaned ``value``.

        If ``kind`` is given, only columns of that kind are included. All keywords are covered in
        one scan. A file without records yields one row per column, with a null value.
        """
        columns_by_keyword = {
            keyword: [
                asdict(column)
                for column in self.columns(keyword)
                if kind in (None, column.kind)
            ]
            for keyword in self.rules
        }
        indexed_columns_sql = """transform(declared, column -> struct(
            column.name AS column_name, column.kind, column.width,
            int(array_position(header, column.header)) - 1 AS place)) AS columns"""
        table_cols = ("client_code", "keyword")
        cell_cols = (*table_cols, "column_name", "kind", "width")
        return (
            self.where(
                null_safe_isin(
                    "keyword",
                    [name for name, columns in columns_by_keyword.items() if columns],
                )
            )
            .split()
            .withColumn(
                "declared",
                typed_literal(columns_by_keyword, _DECLARED_COLUMNS_TYPE)[
                    col("keyword")
                ],
            )
            .selectExpr("*", indexed_columns_sql)
            .selectExpr(
                *table_cols, "damaged", "columns", "explode_outer(records) AS record"
            )
            .selectExpr(
                "*", f"{delimited.split_raw_cells('record', 'damaged')} AS cells"
            )
            .selectExpr(*table_cols, "damaged", "cells", "inline_outer(columns)")
            .selectExpr(
                *cell_cols,
                f"{delimited.unquote('get(cells, place)', 'damaged')} AS value",
            )
            .selectExpr(*cell_cols, f"{self._or_null('value')} AS value")
            .withColumn("value", clean_text("value"))
        )

    def lost_cells(self) -> DataFrame:
        """Return one row per cell that type coercion would truncate or null, with its ``issue``."""
        # Use explode: with a filter, Spark would inline the cleaning into every use of the value.
        cells_df = self.long_cells().withColumn(
            "issue", detect_coercion_issue("value", "kind", "width")
        )
        return cells_df.selectExpr("*", "explode(array_repeat(0, nvl2(issue, 1, 0)))")

    def coercion_issues(self, keyword: str, typed_df: DataFrame) -> DataFrame:
        """Return the same issues as :meth:`lost_cells`, derived from a keyword's staged records."""
        columns = self.columns(keyword)
        originals_sql = ", ".join(
            f"{AS_DELIVERED}.{quoted(column.name)}" for column in columns
        )
        issues = [
            {"column_name": column.name, "issue": column.issue} for column in columns
        ]
        issue_lookup = typed_literal(
            issues, "array<struct<column_name string, issue string>>"
        )
        return (
            typed_df.selectExpr(
                "*",
                f"posexplode(CAST(array({originals_sql}) AS array<string>)) AS (_place, _lost)",
            )
            .where("_lost IS NOT NULL")
            .withColumn("_column", get(issue_lookup, "_place"))
            .selectExpr("client_code", "keyword", "_column.*", "_lost AS value")
        )

    def column_drift(self, inventory_df: DataFrame) -> DataFrame:
        """Report schema drift per file: ``missing`` declared columns and ``extra`` undeclared ones."""
        columns_by_keyword = {
            keyword: list(map(asdict, rules)) for keyword, rules in self.rules.items()
        }
        missing_sql = "array_distinct(filter(declared, c -> NOT array_contains(header, c.header)).name)"
        extra_sql = "array_except(header, declared.header)"
        drift_sql = f"""concat(
            transform({missing_sql}, name -> struct('missing' AS drift, name AS column_name)),
            transform({extra_sql}, name -> struct('extra' AS drift, name AS column_name)))"""
        files_df = inventory_df.withColumn(
            "declared",
            typed_literal(columns_by_keyword, _DECLARED_COLUMNS_TYPE)[col("keyword")],
        )
        return files_df.selectExpr("file_name", "client_code", f"inline({drift_sql})")

    def _placed_cells(self, keyword: str, headers: Iterable[str]) -> DataFrame:
        """Return a keyword's records as raw ``cells``, with the index of each header in ``places``."""
        headers_sql = (
            f"CAST(array({', '.join(map(sql_literal, headers))}) AS array<string>)"
        )
        indexes_sql = f"transform({headers_sql}, name -> int(array_position(header, name)) - 1) places"
        files_df = (
            self.where(null_safe_isin("keyword", [keyword]))
            .split()
            .selectExpr("*", indexes_sql)
        )
        cells_sql = f"{delimited.split_raw_cells('record', 'damaged')} AS cells"
        return _number_records(files_df).selectExpr("*", cells_sql)

    def _or_null(self, cell: str) -> str:
        return delimited.nullify_missing(cell, self.null_tokens)

    def _split_large_files(self) -> DataFrame:
        spark = self.files.sparkSession
        large_df = self.files.where("large_file IS NOT NULL")
        parts_df, unsplit_uris = read_in_parts(large_df)
        if unsplit_uris:
            unsplit_df = _decode_files(
                read_whole_files(
                    spark, [to_glob_escaped_path(spark, uri) for uri in unsplit_uris]
                )
            )
            parts_df = parts_df.union(
                unsplit_df.withColumn("part_no", lit(1)).select(parts_df.columns)
            )
        parts_df = materialize(_parse_files(parts_df), "split-parts")
        running_count = F.sum("record_count").over(
            Window.partitionBy("file_name").orderBy("part_no")
        )
        record_offset = (running_count - col("record_count")).alias("record_offset")
        offsets_df = parts_df.select("file_name", "part_no", record_offset)
        offsets_df = offsets_df.join(large_df.drop("content"), "file_name")
        return parts_df.join(
            materialize(offsets_df, "places"), ["file_name", "part_no"]
        ).drop("part_no")


def _decode_files(files: DataFrame) -> DataFrame:
    return (
        files.withColumn("encoding", detect_encoding("content"))
        .withColumn("text", decode_content("content", "encoding"))
        .selectExpr(
            "*", f"{delimited.has_unbalanced_quotes('text')} damaged", "0L lines_before"
        )
    )


def _parse_files(decoded_df: DataFrame) -> DataFrame:
    passthrough_cols = decoded_df.drop(
        "content", "encoding", "text", "lines_before"
    ).columns
    return (
        decoded_df.selectExpr(
            "*", f"{delimited.split_records('text', 'damaged')} AS lines"
        )
        .selectExpr("*", "array_remove(lines, '') AS filled")
        .selectExpr(
            "*", "get(filled, 0) AS first", "slice(filled, 2, size(filled)) AS body"
        )
        .selectExpr("*", f"{_HEADER_NAMES_SQL} AS names")
        .selectExpr("*", f"{_VALID_HEADER_NAMES_SQL} AS header")
        .selectExpr(
            "*", """substring_index(coalesce(array_max(header), ''), '"', 1) AS clue"""
        )
        .selectExpr(
            *passthrough_cols,
            "header",
            "body",
            f"{_RECORDS_SQL} AS records",
            f"{_REJECTS_SQL} AS rejects",
        )
        .selectExpr("*", "bigint(size(records)) AS record_count")
    )


def staging_table(keyword: str) -> str:
    """Return the staging table name for a keyword."""
    return f"staged_{keyword.lower()}"


def get_declared_columns(codebook: Codebook) -> dict[str, list[DeclaredColumn]]:
    """Return the declared columns for each keyword, in rule order."""
    columns_by_keyword: dict[str, list[DeclaredColumn]] = {}
    for rule in codebook.rules("column"):
        if rule.scope is not None:
            column = DeclaredColumn(rule.code or "", rule.label, rule.kind, rule.width)
            columns_by_keyword.setdefault(rule.scope, []).append(column)
    return columns_by_keyword


def summarize_issues(issues_df: DataFrame) -> DataFrame:
    """Count affected cells and distinct values per client, column and issue, with an example."""
    group_cols = ("client_code", "keyword", "column_name", "issue")
    return (
        issues_df.groupBy(*group_cols, "value")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("cells"),
            count("*").alias("distinct_values"),
            F.min("value").alias("example"),
        )
    )


def _number_records(files: DataFrame) -> DataFrame:
    # A plain posexplode would first check whether the array is empty, parsing each file twice.
    records_df = files.selectExpr("*", "posexplode_outer(records) AS (index, record)")
    record_no_sql = "record_offset + index + 1 AS record_no"
    return records_df.where("record IS NOT NULL").selectExpr("*", record_no_sql)
