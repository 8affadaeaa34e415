"""Reassemble word-wrapped diary lines into records, notes and histories.

The legacy system exports a note as display lines numbered ``record*sub``. A record's lines form
one sentence, consecutive records with the same timestamp and operator form one note, and a debt's
notes in time order form its history. Each line is flagged with the boundaries it starts, so any of
these levels can be built with a single ordered concatenation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    first,
    format_string,
    get,
    isnotnull,
    lag,
    length,
    lit,
    min_by,
    raise_error,
    struct,
    trim,
    when,
)

from carryover.errors import MigrationError
from carryover.functions.dates import (
    newest_first,
    oldest_first,
    format_day_first_minutes,
)
from carryover.functions.numbers import parse_integer
from carryover.functions.text import CRLF, utf16_bytes
from carryover.operators.aggregate import ordered_concat, paged_concat
from carryover.operators.joins import hint_shuffle_join
from carryover.operators.ordering import label_islands
from carryover.operators.skew import HeavyKeys
from carryover.settings import DEFAULTS

DEBT_KEY = ("debt_code",)
BLOCK_SEPARATOR = CRLF + CRLF

_OVERLONG_MESSAGE = (
    "the history of debt {} is longer than {:,} characters; ask for pages"
)
_MAX_REPORTED_DEBTS = 20

_LINE_ORDER = ("record", "sub", "line_no")
_HISTORY_ORDER = ("turn", *_LINE_ORDER)
_HISTORY_AGGREGATES = {
    "last_note_date": F.max,
    **dict.fromkeys(("note_count", "record_count", "source_rows"), F.sum),
}


def with_record_id(notes: DataFrame) -> DataFrame:
    """Split ``zid`` on its first ``*`` into ``record`` and ``sub``, each 0 if invalid or missing."""
    parts_df = notes.withColumn("_pieces", F.split("zid", r"\*", 2)).withColumns(
        {"record": trim(get("_pieces", 0)), "sub": trim(get("_pieces", 1))}
    )
    id_exprs = {
        name: coalesce(parse_integer(name), lit(0)) for name in ("record", "sub")
    }
    return parts_df.withColumns(id_exprs).drop("_pieces")


def _get_debt_key(owners: DataFrame | None) -> Sequence[str]:
    """Return the key columns, ``debt_code`` first: Spark sorts fastest on a selective first key."""
    return (
        DEBT_KEY
        if owners is None
        else list(dict.fromkeys([*DEBT_KEY, *owners.columns]))
    )


def repartition_by_debt(
    df: DataFrame, split: bool, owners: DataFrame | None = None
) -> DataFrame:
    """Repartition by debt unless ``split`` is set, then join to ``owners`` if given.

    ``owners`` may be broadcast only for split debts: there are few of them, and their rows stay
    distributed across partitions.
    """
    shared_keys = [name for name in _get_debt_key(owners) if name in df.columns]
    if not split:
        df = df.repartition(*shared_keys)
    if owners is None:
        return df
    return df.join(owners if split else owners.hint("merge"), shared_keys)


def _mark_note_boundaries(
    notes: DataFrame,
    split: bool,
    owners: DataFrame | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Add the note's date and operator to each line, and flag record and note boundaries.

    The ``note_no`` column is guaranteed only if ``numbered`` is set.
    """
    debt_key = _get_debt_key(owners)
    shared_keys = [name for name in debt_key if name in notes.columns]
    lines = with_record_id(notes).selectExpr(
        *shared_keys,
        *_LINE_ORDER,
        "date_entered",
        "coalesce(operator, '') AS operator",
        "coalesce(text, '') AS text",
    )
    lines = repartition_by_debt(lines, split, owners)
    return (
        _mark_across_tasks(lines, debt_key, numbered)
        if split
        else _mark_within_task(lines, debt_key)
    )


def _mark_within_task(lines: DataFrame, debt_key: Sequence[str]) -> DataFrame:
    """Flag boundaries with windows that, like the later aggregation, reuse the shuffle by debt."""
    debt_window = Window.partitionBy(*debt_key).orderBy(*_LINE_ORDER)
    record_window = (
        Window.partitionBy(*debt_key, "record")
        .orderBy("sub", "line_no")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )

    def has_changed(name: str) -> Column:
        return coalesce(col(name) != lag(name).over(debt_window), lit(True))

    dated_df = lines.withColumns(
        {
            "note_date": first("date_entered", ignorenulls=True).over(record_window),
            "operator": first("operator").over(record_window),
        }
    )
    flagged_df = dated_df.withColumns(
        {
            "starts_record": has_changed("record"),
            "starts_note": has_changed("record")
            & (has_changed("note_date") | has_changed("operator")),
        }
    )
    running_window = debt_window.rowsBetween(Window.unboundedPreceding, 0)
    return flagged_df.withColumn(
        "note_no", F.sum(col("starts_note").cast("bigint")).over(running_window)
    )


def _mark_across_tasks(
    lines: DataFrame, debt_key: Sequence[str], numbered: bool
) -> DataFrame:
    """Find note boundaries on record headers, which exclude the text, and join them to the lines."""
    record_key = ["record", *debt_key]
    line_order = struct("sub", "line_no")
    record_headers = (
        lines.groupBy(*record_key)
        .agg(
            min_by("date_entered", when(isnotnull("date_entered"), line_order)).alias(
                "note_date"
            ),
            F.min(struct("sub", "line_no", "operator")).alias("first"),
        )
        .selectExpr(*record_key, "note_date", "first.operator", "first.line_no AS head")
    )
    islands = label_islands(
        record_headers, debt_key, ["record"], ["note_date", "operator"], numbered
    )
    return (
        lines.drop("operator")
        .join(islands.withColumnRenamed("island", "note_no"), record_key)
        .withColumn("starts_record", expr("line_no = head"))
        .withColumn("starts_note", expr("starts_record AND starts_island"))
    )


def _prepend_separator(note_separator: Column) -> Column:
    """Prefix a line's text with the note, record or line separator, as appropriate."""
    separator = when(col("starts_note"), note_separator).when(
        col("starts_record"), CRLF
    )
    return concat(separator.otherwise(" "), "text")


def fold_notes(notes: DataFrame, heavy_keys: HeavyKeys) -> DataFrame:
    """Aggregate cleaned lines into one row per debt and note. ``line_no`` must be unique."""

    def concat_lines(df: DataFrame, split: bool) -> DataFrame:
        fragments = _mark_note_boundaries(df, split, numbered=True).withColumns(
            {
                "note_text": _prepend_separator(lit("")),
                "first_record": col("record"),
                "last_record": col("record"),
                "source_rows": lit(1),
            }
        )
        note_key = [*DEBT_KEY, "note_no", "note_date", "operator"]
        aggregates = {"first_record": F.min, "last_record": F.max, "source_rows": F.sum}
        return ordered_concat(
            fragments, note_key, "note_text", _LINE_ORDER, "", aggregates, split
        )

    return heavy_keys.apart(notes.where("debt_code IS NOT NULL"), concat_lines)


def _build_history_pieces(
    notes: DataFrame, split: bool, newest: bool, owners: DataFrame | None
) -> DataFrame:
    """Format lines as history fragments. Every note, even the first, starts with a separator."""
    heading = concat(
        lit(f"{BLOCK_SEPARATOR}--- "),
        format_day_first_minutes("note_date"),
        lit(" | "),
        "operator",
        lit(f" ---{CRLF}"),
    )
    flagged_df = _mark_note_boundaries(notes, split, owners).selectExpr(
        "*",
        "note_date AS last_note_date",
        "int(starts_note) AS note_count",
        "int(starts_record) AS record_count",
        "1 AS source_rows",
    )
    sort_key = (newest_first if newest else oldest_first)("note_date")
    return flagged_df.withColumns(
        {"turn": sort_key, "entry": _prepend_separator(heading)}
    )


def concat_blocks(
    fragments: DataFrame,
    debt_key: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Callable[[str], Column]],
    split: bool,
    page_size: int | None,
) -> DataFrame:
    """Concatenate each debt's ``entry`` fragments into a single value or into pages.

    The leading block separator is removed. ``folded_bytes`` sums the UTF-16 sizes of the fragments
    for use as an integrity check on the result.
    """
    size = utf16_bytes("entry").alias("folded_bytes")
    sized_df = fragments.select(*debt_key, *order_by, *aggregates, "entry", size)
    aggregates = {**aggregates, "folded_bytes": F.sum}
    if page_size is None:
        pages = ordered_concat(
            sized_df, debt_key, "entry", order_by, "", aggregates, split
        )
        pages = pages.selectExpr("*", "1L AS page_no")
    else:
        pages = paged_concat(
            sized_df,
            debt_key,
            "entry",
            [*order_by, "entry"],
            page_size,
            aggregates,
            split,
        )
    offset = f"IF(page_no = 1, {len(BLOCK_SEPARATOR)}, 0)"
    trim_exprs = {
        "entry": f"substring(entry, {offset} + 1)",
        "folded_bytes": f"folded_bytes - 2 * {offset}",
    }
    return pages.withColumns({name: expr(sql) for name, sql in trim_exprs.items()})


def fold_entries(
    notes: DataFrame,
    split: bool,
    newest: bool,
    owners: DataFrame | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Build each debt's history in ``entry``, optionally paginated, newest first if ``newest``.

    If ``owners`` (one row per debt) is given, only its debts are included and its columns are added
    to the result. That join reuses the aggregation's single shuffle.
    """
    fragments = _build_history_pieces(
        notes.where("debt_code IS NOT NULL"), split, newest, owners
    )
    return concat_blocks(
        fragments,
        _get_debt_key(owners),
        _HISTORY_ORDER,
        _HISTORY_AGGREGATES,
        split,
        page_size,
    )


def validate_history_sizes(
    df: DataFrame,
    limit: int,
    owners: DataFrame | None = None,
    size_expr: str = "length(text)",
) -> None:
    """Raise before concatenation if a debt's total ``text`` length alone exceeds ``limit``.

    The error reports the debts, and their load ids if present. If ``owners`` is given, only those
    debts are checked. Use ``size_expr`` to supply precomputed lengths in place of the text.
    """
    debt_key = [name for name in _get_debt_key(owners) if name in df.columns]
    sizes = df.groupBy(*debt_key).agg(expr(f"sum({size_expr}) AS size"))
    oversized_df = sizes.where(f"debt_code IS NOT NULL AND size > {limit:d}")
    if owners is not None:
        oversized_df = oversized_df.join(
            hint_shuffle_join(owners), debt_key, "left_semi"
        )
    if violations := oversized_df.orderBy(*debt_key).take(_MAX_REPORTED_DEBTS):
        debt_codes = ", ".join(str(row.debt_code) for row in violations)
        load_ids = [row.load_id for row in violations if "load_id" in debt_key]
        raise MigrationError(_OVERLONG_MESSAGE.format(debt_codes, limit), load_ids)


def enforce_history_limit(histories: DataFrame, limit: int) -> DataFrame:
    """Add a lazy check that raises, with the debt code, if a history is longer than ``limit``."""
    error_expr = raise_error(
        format_string(_OVERLONG_MESSAGE.format("%d", limit), "debt_code")
    )
    checked_entry = when(length("entry") > limit, error_expr).otherwise(col("entry"))
    return histories.withColumn("entry", checked_entry)


def fold_histories(
    notes: DataFrame,
    heavy_keys: HeavyKeys,
    newest: bool,
    limit: int = DEFAULTS.max_entry_characters,
) -> DataFrame:
    """Return one row per debt with its full history, which must not exceed ``limit`` characters."""
    if heavy_keys.any_large:
        validate_history_sizes(notes, limit)
    histories = heavy_keys.apart(notes, partial(fold_entries, newest=newest))
    return enforce_history_limit(histories, limit).select(
        *DEBT_KEY, "entry", *_HISTORY_AGGREGATES
    )


def build_history_pages(
    notes: DataFrame, heavy_keys: HeavyKeys, newest: bool, page_size: int
) -> DataFrame:
    """Paginate histories every ``page_size`` characters. A line stays on the page it starts on."""
    pages = heavy_keys.apart(
        notes, partial(fold_entries, newest=newest, page_size=page_size)
    )
    return pages.select(*DEBT_KEY, "page_no", "entry", "source_rows")
