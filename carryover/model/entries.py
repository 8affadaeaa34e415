"""Diary entries from notes and treatment steps, aggregated into histories or migrated per row."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, expr, length, lit

from carryover.codes.codebook import Codebook, upper
from carryover.codes.users import with_user
from carryover.errors import MappingError
from carryover.functions.dates import newest_first, format_day_first_minutes
from carryover.functions.text import CRLF, join_fields, utf16_bytes
from carryover.model.accounts import accounts
from carryover.model.build import (
    DEBT_KEY,
    OWNER_COLUMNS,
    Build,
    Output,
    after,
    create_single_load_build,
)
from carryover.operators.aggregate import require_equal_totals
from carryover.operators.notes import (
    BLOCK_SEPARATOR,
    fold_entries,
    fold_histories,
    fold_notes,
    build_history_pages,
    repartition_by_debt,
    concat_blocks,
    validate_history_sizes,
    enforce_history_limit,
)
from carryover.operators.skew import HeavyKeys
from carryover.scratch import discarding_intermediates, materialize
from carryover.settings import DEFAULTS, Settings
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse

NOTE_ENTRY_TYPE_ID = 45
TREATMENT_ENTRY_TYPE = "TreatmentService Entry Type"

_TREATMENT_FIELDS = (
    "step",
    "treatment_type",
    "result_code",
    "result",
    "code",
    "description",
)


def _is_intact() -> Column:
    return utf16_bytes("entry") == col("folded_bytes")


def find_heavy_debts(rows: DataFrame, settings: Settings) -> HeavyKeys:
    """Find skewed debt keys, such as holding accounts, with too many rows for a single task."""
    return HeavyKeys.among(rows, "debt_code", settings.heavy_rows)


def require_lossless(notes: DataFrame, histories: DataFrame) -> None:
    """Raise unless the histories' source row total matches the count of lines with a debt code."""
    expected_lines = notes.where("debt_code IS NOT NULL").selectExpr("1 AS lines")
    require_equal_totals(
        "note histories", expected_lines, histories.selectExpr("source_rows AS lines")
    )


def build_unpaged_histories(notes: DataFrame, settings: Settings) -> DataFrame:
    """Concatenate each debt's notes. An oversized history fails with an error naming the debt."""
    heavy_keys = find_heavy_debts(notes, settings)
    max_chars = settings.max_entry_characters
    return fold_histories(notes, heavy_keys, settings.newest_notes_first, max_chars)


def _compute_debt_sizes(rows: DataFrame, text: str) -> DataFrame:
    """Materialize ``lines`` and ``characters`` counts per debt so all checks share one scan."""
    aggregations = (count("*").alias("lines"), F.sum(length(text)).alias("characters"))
    return materialize(rows.groupBy(*DEBT_KEY).agg(*aggregations), "sizes")


def _build_history_entries(
    build: Build,
    rows: DataFrame,
    debt_sizes: DataFrame,
    concat_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Build one entry per debt, or per page if pagination is enabled, and assign entry IDs.

    ``concat_fn(rows, split, page_size)`` concatenates the rows' text. A history over the size limit
    always fails; if these loads contain a very large debt, ``debt_sizes`` is used to fail fast.
    """
    settings = build.settings
    max_chars = build.settings.max_entry_characters
    heavy_keys = HeavyKeys.among(debt_sizes, "debt_code", settings.heavy_rows, "lines")
    if settings.entry_page_characters:
        pages = heavy_keys.apart(
            rows, partial(concat_fn, page_size=settings.entry_page_characters)
        )
        return build.number(pages, "entry", ["account_id", "page_no"])
    if heavy_keys.any_large:
        validate_history_sizes(debt_sizes, max_chars, build.owners(), "characters")
    return build.number_by_account(
        enforce_history_limit(heavy_keys.apart(rows, concat_fn), max_chars), "entry"
    )


def _select_entry_columns(
    build: Build, rows: DataFrame, kind: str, type_id: int, *columns: str
) -> DataFrame:
    user_expr = (
        "user_id" if "user_id" in rows.columns else f"{build.settings.default_user_id}L"
    )
    metadata_exprs = (
        f"'{kind}' AS entry_kind",
        f"{type_id}L AS entry_type_id",
        f"{user_expr} AS user_id",
    )
    return rows.selectExpr(
        "entry_id", *OWNER_COLUMNS, *metadata_exprs, "entry", "entry_date", *columns
    )


@after(accounts)
def note_entries(build: Build) -> list[Output]:
    """Build one note history entry per debt, validating its integrity before publishing."""
    notes = build.staged("notes")
    debt_sizes = _compute_debt_sizes(notes, "text")

    def concat_notes(
        rows: DataFrame, split: bool, page_size: int | None = None
    ) -> DataFrame:
        descending = build.settings.newest_notes_first
        return fold_entries(rows, split, descending, build.owners(), page_size)

    def validate_entries(written_df: DataFrame) -> None:
        debts = build.migrated(debt_sizes)
        count_exprs = (
            "load_id",
            "int(page_no = 1) AS entries",
            "source_rows AS lines",
            "torn",
        )
        require_equal_totals(
            "note entries",
            debts.selectExpr("load_id", "1 AS entries", "lines", "0 AS torn"),
            written_df.withColumn("torn", (~_is_intact()).cast("int")).selectExpr(
                *count_exprs
            ),
        )

    histories = _build_history_entries(build, notes, debt_sizes, concat_notes)
    dated_histories = histories.withColumn(
        "entry_date", coalesce("last_note_date", build.now)
    )
    audit_columns = (
        "page_no",
        "source_rows",
        "record_count AS source_records",
        "folded_bytes",
    )
    entries = _select_entry_columns(
        build, dated_histories, "notes", NOTE_ENTRY_TYPE_ID, *audit_columns
    )
    return [Output("entry", entries, check=validate_entries)]


@after(accounts)
def line_entries(build: Build) -> list[Output]:
    """Build one entry per display line, attributed to that line's user.

    The migration never rewrites operator codes on notes, so operator aliases still apply here.
    """
    lines = with_user(
        build.migrated(build.staged("notes")), build.codes.complete, build.settings
    )
    projected_df = lines.selectExpr(
        *OWNER_COLUMNS, "text entry", "date_entered entry_date", "user_id", "line_no"
    )
    entries = build.number(projected_df, "entry", ["account_id", "line_no"])
    return [
        Output(
            "entry",
            _select_entry_columns(
                build, entries, "note line", NOTE_ENTRY_TYPE_ID, "line_no"
            ),
        )
    ]


def get_treatment_entry_type(codes: Codebook) -> int:
    """Look up the treatment entry type ID, ignoring separators, which vary by installation."""

    def normalize_label(label: str | None) -> str:
        return re.sub("[ \t-]", "", upper(label))

    for label in codes.labels("entry_type"):
        if normalize_label(label.label) == normalize_label(TREATMENT_ENTRY_TYPE):
            return label.label_id
    raise MappingError(f"no entry type is called {TREATMENT_ENTRY_TYPE!r}")


@after(accounts)
def treatment_entries(build: Build) -> list[Output]:
    """Build entries from dated treatment steps: one per debt (newest first) or one per step."""
    events = build.source.events("TREATMENT").dropna(subset=["debt_code", "event_time"])
    steps = events.select(
        "debt_code",
        "client_code",
        join_fields(" - ", *_TREATMENT_FIELDS).alias("entry"),
        col("event_time").alias("entry_date"),
        expr("1L AS source_rows"),
    )

    def concat_treatments(
        rows: DataFrame, split: bool, page_size: int | None = None
    ) -> DataFrame:
        heading = (
            lit(f"{BLOCK_SEPARATOR}--- "),
            format_day_first_minutes("entry_date"),
            lit(f" ---{CRLF}"),
        )
        blocks = repartition_by_debt(rows, split, build.owners()).withColumns(
            {"entry": concat(*heading, "entry"), "age": newest_first("entry_date")}
        )
        aggregations = {"entry_date": F.max, "source_rows": F.sum}
        return concat_blocks(
            blocks, OWNER_COLUMNS, ["age"], aggregations, split, page_size
        )

    load_steps = build.with_load(steps)
    if build.settings.fold_notes:
        entries = _build_history_entries(
            build,
            load_steps,
            _compute_debt_sizes(load_steps, "entry"),
            concat_treatments,
        )
    else:
        step_entries = build.migrated(load_steps).selectExpr("*", "1L AS page_no")
        entries = build.number(step_entries, "entry", ["account_id", "entry_date"])
    type_id = get_treatment_entry_type(build.codes)
    output_df = _select_entry_columns(
        build, entries, "treatments", type_id, "page_no", "source_rows"
    )
    return [Output("entry", output_df)]


@discarding_intermediates()
def consolidate_notes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Concatenate note lines into one history per debt and stage the result as ``note_history``.

    Operators keep their legacy codes. Nothing is published if the line counts do not reconcile.
    """
    notes = Source(spark, data_dir).staged("notes")
    warehouse = Warehouse(spark, output_dir)
    pending_write = warehouse.write(
        "note_history", build_unpaged_histories(notes, settings).drop("record_count")
    )
    require_lossless(notes, warehouse.read_back(pending_write))
    warehouse.commit(pending_write)
    return warehouse.read("note_history")


def fold_logical_notes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct the original notes from their wrapped lines."""
    notes = Source(spark, data_dir).staged("notes")
    return fold_notes(notes, find_heavy_debts(notes, settings)).select(
        "debt_code",
        "note_no",
        "first_record",
        "last_record",
        "note_date",
        "operator",
        "source_rows",
        "note_text",
    )


def page_note_histories(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    page_size: int = 65_536,
) -> DataFrame:
    """Paginate note histories to support debts whose history is too large for a single value."""
    notes = Source(spark, data_dir).staged("notes")
    return build_history_pages(
        notes, find_heavy_debts(notes, settings), settings.newest_notes_first, page_size
    )


def build_note_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each retained debt's note history and return a summary with an integrity flag."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        note_entries
    )
    return (
        build.table("entry")
        .where("entry_kind = 'notes'")
        .select(
            "debt_code",
            col("entry_type_id").cast("int"),
            "user_id",
            "entry_date",
            "source_rows",
            "source_records",
            _is_intact().alias("intact"),
        )
    )


def build_line_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each note line of a retained debt as a separate entry on its new account."""
    build = create_single_load_build(spark, data_dir, output_dir, settings).run(
        line_entries
    )
    entries = build.table("entry").where("entry_kind = 'note line'")
    return entries.select("line_no", "debt_code", "entry", "entry_date", "user_id")


def build_treatment_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the treatment history of every retained debt.

    Nothing is written if the target system has no treatment entry type.
    """
    build = create_single_load_build(spark, data_dir, output_dir, settings)
    get_treatment_entry_type(build.codes)
    entries = (
        build.run(treatment_entries).table("entry").where("entry_kind = 'treatments'")
    )
    return entries.selectExpr(
        "debt_code",
        "entry_type_id",
        "entry",
        "entry_date",
        "source_rows AS treatment_count",
    )
