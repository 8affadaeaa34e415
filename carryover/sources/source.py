"""Input tables in one folder: staged legacy data, target rows, lookups and mapping rules."""

from __future__ import annotations

import copy
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.types import StructType

from carryover import filesystem
from carryover.codes.codebook import Codebook
from carryover.operators.conform import clean_columns, conform_columns, flatten_struct
from carryover.operators.retention import compute_debt_retention, with_retention_flags
from carryover.runtime import apply_default_conf
from carryover.settings import DEFAULTS, Settings
from carryover.sources import layouts
from carryover.sources.drop_folder import normalize_bundled_files, read_drop_folder
from carryover.sources.extracts import Extracts


class Source:
    """Lazy access to the ``<name>.parquet`` tables of one folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        """Open a folder. ``overrides`` replace its tables, e.g. to try out draft rules."""
        apply_default_conf(spark)
        self._given = dict(overrides or {})
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.codes = Codebook(self.declared)
        self.debt_key: tuple[str, ...] = ("debt_code",)
        self._staged: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return a table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether a table exists in the folder."""
        return filesystem.exists(self.spark, self.path(name))

    def listing_hash(self) -> int | None:
        """Hash the path, size and modification time of each staged table and codebook file."""
        pattern = self.path("{legacy_*,lookup_labels,mapping_rules}")
        files_df = self.spark.read.format("binaryFile").load(
            pattern, recursiveFileLookup=True
        )
        return files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def is_given(self, name: str) -> bool:
        """Return whether a table is overridden by a supplied DataFrame."""
        return name in self._given

    def stored(self, name: str) -> DataFrame:
        """Read a table with all of its stored columns."""
        if name in self._given:
            return self._given[name]
        return self.spark.read.parquet(self.path(name))

    def declared(self, name: str) -> DataFrame:
        """Read a table with its declared schema, if any, without cleaning it."""
        if name not in layouts.SCHEMAS_BY_TABLE:
            return self.stored(name)
        if name in self._given:
            return conform_columns(
                self._given[name], StructType.fromDDL(layouts.SCHEMAS_BY_TABLE[name])
            )
        return self.spark.read.schema(layouts.SCHEMAS_BY_TABLE[name]).parquet(
            self.path(name)
        )

    def staged(self, table: str, *columns: str) -> DataFrame:
        """Return a legacy table, or the selected columns, with strings cleaned.

        Struct fields are cleaned when they are flattened.
        """
        if table in self._staged:
            return (
                self._staged[table].select(*columns) if columns else self._staged[table]
            )
        df = self.declared(f"legacy_{table}")
        if columns:
            return clean_columns(df.selectExpr(*columns), layouts.UPPER_CASE_COLUMNS)
        return self._staged.setdefault(
            table, clean_columns(df, layouts.UPPER_CASE_COLUMNS)
        )

    def counted(self, table: str, *columns: str) -> DataFrame:
        """Group a stored table by ``columns`` and return the cleaned values with a ``row_count``.

        Aggregation runs first, so values are cleaned once per group rather than once per row.
        Groups that become equal after cleaning remain separate rows.
        """
        counts_df = self.declared(f"legacy_{table}").groupBy(*columns).count()
        cleaned_df = clean_columns(counts_df, layouts.UPPER_CASE_COLUMNS)
        return cleaned_df.selectExpr(
            f"'legacy_{table}' AS table_name", *columns, "count AS row_count"
        )

    def events(self, origin: str) -> DataFrame:
        """Return one origin's activity rows, with the details struct flattened and cleaned."""
        df = self.staged("activity").where(col("origin") == origin)
        details = layouts.EVENT_DETAILS[origin]
        return flatten_struct(
            df.drop(*set(layouts.EVENT_DETAILS.values()) - {details}), details
        )

    def dropped_files(
        self, drop_folder: str | None = None, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Read the files in ``drop_folder``, defaulting to those bundled in ``extract_files``."""
        if drop_folder:
            return read_drop_folder(
                self.spark, str(drop_folder), settings.whole_file_bytes
            )
        return normalize_bundled_files(self.declared("extract_files"))

    def extracts(
        self, drop_folder: str | None = None, settings: Settings = DEFAULTS
    ) -> Extracts:
        """Return the delivered files that are recognized as extracts."""
        files_df = self.dropped_files(drop_folder, settings)
        return Extracts.among(files_df, self.codes, settings, loose=bool(drop_folder))

    def flagged_accounts(self, settings: Settings) -> DataFrame:
        """Return every account row with its retention flags."""
        return with_retention_flags(
            self.staged("accounts"), self._paid(), settings, self.debt_key
        )

    def debts(self, settings: Settings) -> DataFrame:
        """Return every debt that has an account row, with its ``kept`` retention flag."""
        accounts_df = self.staged("accounts", *self.debt_key, "closed", "last_pay_date")
        return compute_debt_retention(
            accounts_df, self._paid(), settings, self.debt_key
        )

    def retained(self, df: DataFrame, settings: Settings) -> DataFrame:
        """Filter to rows whose debt has at least one retained account row."""
        return df.join(
            self.debts(settings).where("kept"), list(self.debt_key), "left_semi"
        )

    def with_custom_fields(self) -> Source:
        """Return a copy of this source with all stored account columns, including ``debt_info``."""
        accounts_df = clean_columns(
            self.stored("legacy_accounts"), layouts.UPPER_CASE_COLUMNS
        )
        return self.with_staging({"accounts": accounts_df})

    def with_staging(
        self,
        tables: Mapping[str, DataFrame],
        codes: Codebook | None = None,
        debt_key: tuple[str, ...] | None = None,
    ) -> Source:
        """Return a copy of this source that uses the given, already cleaned, staged tables."""
        source_copy = copy.copy(self)
        source_copy._staged = {**self._staged, **tables}
        source_copy.debt_key = debt_key or self.debt_key
        source_copy.codes = codes or self.codes
        return source_copy

    def _paid(self) -> DataFrame:
        return self.staged("payments", *self.debt_key, "date_time_entered")
