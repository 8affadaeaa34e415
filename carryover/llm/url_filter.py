"""Point-in-time URL filtering of crawl captures against blocklists and allowlists.

Each list is a timestamped change log. The changes to an entry are converted to validity intervals,
and an as-of join matches each capture to the interval, if any, that was active at fetch time. The
join sorts both sides into one range-partitioned timeline, which avoids row fan-out and prevents
skew from hot hosts or entries with long histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    lit,
    lower,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    trim,
    try_url_decode,
    when,
)

from carryover.llm.frames import column, pack_record, unpack_record
from carryover.operators.ordering import with_previous_non_null
from carryover.runtime import apply_default_conf
from carryover.scratch import materialize

# Actions in ascending precedence, used to break ties between changes with the same timestamp.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, then the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#]*?)?(?:[?#]|\s*$)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*|[\d.]+)$"
_ENTRY_KEY = ["pattern", "list_name"]


def _with_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    """Add lowercase host ``labels`` and path ``segments``. An IP address is a single label."""
    host = lower(regexp_extract(url_col, _URL_PATTERN, 1))
    path = regexp_extract(url_col, _URL_PATTERN, 2)
    path = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    labels = when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
        split(host, r"\.")
    )
    parts = {"labels": labels, "segments": split(path, "/")}
    return df.withColumns(
        {name: array_remove(part, "") for name, part in parts.items()}
    )


def _build_canonical_pattern(host_depth: Column, path_depth: Column) -> Column:
    """Build a pattern from the last ``host_depth`` labels and the first ``path_depth`` segments."""
    host = array_join(F.slice("labels", -host_depth, host_depth), ".")
    return concat_ws("/", host, F.slice("segments", 1, path_depth))


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log into validity intervals for each list entry.

    A change has a ``list_name``, a ``pattern`` (a host or URL prefix), an ``action`` (see
    :data:`ACTIONS`), an ``effective_at`` and optionally an ``expires_at``. It is valid until it
    expires or is superseded by the next change to the same pattern on the same list.

    Returns ``list_name``, the canonical ``pattern`` with its ``host_depth`` and ``path_depth``,
    ``action``, ``valid_from`` (inclusive; null for an undated change, meaning no lower bound) and
    ``valid_to`` (exclusive; null if open-ended). Null list names become empty strings. Changes are
    deduplicated, and those without a host or a known action are ignored.
    """
    time_type = changes.schema["effective_at"].dataType
    expiry = col("expires_at") if "expires_at" in changes.columns else lit(None)
    action = lower(trim("action"))
    normalized = changes.select(
        coalesce("list_name", lit("")).alias("list_name"),
        "pattern",
        col("effective_at").alias("valid_from"),
        struct(
            array_position(lit(list(ACTIONS)), action).alias("strength"),
            expiry.isNull().alias("endless"),
            expiry.cast(time_type).alias("expires_at"),
            action.alias("action"),
        ).alias("change"),
    )
    deduped = (
        _with_url_parts(normalized, "pattern")
        .where("size(labels) > 0 AND change.strength > 0")
        .withColumns({"host_depth": size("labels"), "path_depth": size("segments")})
        .withColumn(
            "pattern", _build_canonical_pattern(col("host_depth"), col("path_depth"))
        )
        .groupBy(*_ENTRY_KEY, "host_depth", "path_depth", "valid_from")
        .agg(F.max("change").alias("change"))
    )
    end_dated = with_previous_non_null(
        deduped, _ENTRY_KEY, [desc("valid_from")], "valid_from", "replaced_at"
    )
    intervals = end_dated.selectExpr(
        *_ENTRY_KEY,
        "host_depth",
        "path_depth",
        "change.action",
        "valid_from",
        "least(replaced_at, change.expires_at) AS valid_to",
    )
    return intervals.where(
        "action != 'remove' AND (valid_from >= valid_to) IS NOT TRUE"
    )


def _match_list_entries(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per fetch and list entry matching its URL, regardless of validity period."""
    host_depth, path_depth = intervals.agg(
        F.max("host_depth"), F.max("path_depth")
    ).first()
    candidates = (
        _with_url_parts(fetches, "url")
        .where("size(labels) > 0 AND moment IS NOT NULL")
        .selectExpr(
            "*",
            f"explode(sequence(1, least(size(labels), {host_depth or 1}))) AS hosts",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(size(segments), {path_depth or 0}))) AS paths",
        )
        .select(
            "url",
            "moment",
            _build_canonical_pattern(col("hosts"), col("paths")).alias("pattern"),
        )
    )
    return candidates.join(
        materialize(intervals.select(*_ENTRY_KEY).distinct(), "entries"), "pattern"
    )


def _join_intervals_as_of(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each lookup to the interval containing its timestamp, returned as ``entry``."""
    start_events = intervals.selectExpr(
        *_ENTRY_KEY, "valid_from AS moment", "struct(*) AS opened"
    )
    timeline = start_events.unionByName(lookups, allowMissingColumns=True)
    # Start events have a null URL, so they sort before fetches with the same timestamp.
    joined = with_previous_non_null(
        timeline, _ENTRY_KEY, ["moment", "url"], "opened", "entry"
    )
    is_active = "entry IS NOT NULL AND (moment >= entry.valid_to) IS NOT TRUE"
    return joined.where(f"url IS NOT NULL AND {is_active}").select(
        "url", "moment", "entry"
    )


def flag_blocked_captures(
    captures: DataFrame,
    changes: DataFrame,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Flag captures whose URL was blocked at fetch time.

    See :func:`build_validity_intervals` for the schema of ``changes``. An entry matches its host
    and all subdomains (ignoring case, scheme, user, port and query) and paths that start with its
    segments. The active entry with the most host labels takes precedence, then the one with the
    most path segments. Ties are broken by block over allow, then by the list name that sorts last.

    Returns all rows and columns plus ``blocked``, the ``active_entries`` count, and the selected
    entry's ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``, replacing existing columns
    with those names. Duplicate captures get the same result. Captures with a null fetch time or a
    null or hostless URL match nothing and are not blocked. Empty lists block nothing.
    """
    apply_default_conf(captures.sparkSession)
    intervals = materialize(build_validity_intervals(changes), "intervals")
    fetch_time = column(fetched_at).cast(intervals.schema["valid_from"].dataType)
    fetch_key = struct(
        column(url).cast("string").alias("url"), fetch_time.alias("moment")
    )
    records = captures.select(pack_record(captures), fetch_key.alias("fetch"))
    lookups = _match_list_entries(records.select("fetch.*"), intervals).distinct()
    precedence = (
        "entry.host_depth, entry.path_depth, entry.action = 'block', entry.list_name"
    )
    best_matches = (
        _join_intervals_as_of(lookups, intervals)
        .groupBy(struct("url", "moment").alias("fetch"))
        .agg(
            expr(f"max_by(entry, struct({precedence})) AS entry"),
            expr("count(*) active"),
        )
    )
    entry_columns = ("list_name", "pattern", "valid_from", "valid_to")
    return unpack_record(
        records.join(materialize(best_matches, "verdicts"), "fetch", "left"),
        {
            "blocked": expr("entry.action <=> 'block'"),
            "active_entries": expr("coalesce(active, 0)"),
            **{name: col("entry")[name] for name in entry_columns},
        },
    )
