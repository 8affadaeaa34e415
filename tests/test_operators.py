"""Tests for the generic operators on edge cases and skewed data."""

import random
from collections import deque
from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from carryover.errors import MappingError
from carryover.operators import graph, joins, skew
from carryover.operators.aggregate import (
    control_totals,
    merge_duplicates,
    ordered_concat,
)
from carryover.operators.conform import DeclaredColumn, coerce_types, conform_columns
from carryover.operators.ordering import (
    assign_ids,
    label_islands,
    with_previous_non_null,
    with_running_total,
)
from carryover.operators.reshape import (
    split_positional,
    unpivot_attributes,
    zip_explode,
)
from carryover.runtime import create_local_df
from tests.comparison import sort_rows, rows


@pytest.fixture
def frame(spark):
    return lambda schema, *records: create_local_df(spark, records, schema)


@pytest.fixture
def lopsided():
    """Return sorted (key, position, value) rows; half share one key and some have a null key."""
    rng = random.Random(2)
    keys = [None, *range(2, 12), *[1] * 11]
    return sort_rows(
        (rng.choice(keys), n * 3, rng.choice([None, 1, 1, 1, 2])) for n in range(600)
    )


def test_coerce_types_preserves_raw_text_of_lossy_casts(frame):
    columns = [
        DeclaredColumn("", "a.b", "string", 4),
        DeclaredColumn("", "n", "bigint"),
    ]
    raw_df = frame(
        "`a.b` string, n string", (" abc ef", "1.5"), ("ab", " 12.0"), (" ", None)
    )
    assert rows(coerce_types(raw_df, columns), "`a.b`", "n", "as_delivered.*") == [
        (None, None, None, None),
        ("ab", 12, None, None),
        ("abc ", None, "abc ef", "1.5"),
    ]


def test_conform_columns_adds_drops_reorders_and_parses(frame):
    schema = StructType.fromDDL("missing int, time timestamp_ntz")
    result_df = conform_columns(
        frame("extra int, time string", (1, "2/10/2020")), schema
    )
    assert rows(result_df) == [(None, datetime(2020, 10, 2))]


@pytest.mark.parametrize("size", [0, 3, joins.MAX_INLINE_ENTRIES + 1])
def test_inline_and_broadcast_lookups_match(frame, size):
    entries = {(n, "x"): (n * 10, None) for n in range(size)}
    keys_df = frame(
        "n bigint, t string", (1, "x"), (1, "x"), (1, None), (None, "x"), (2, "y")
    )
    result_df = joins.lookup(
        keys_df, [col("n"), col("t")], entries, "id bigint, note string"
    )
    assert result_df.columns == ["n", "t", "id", "note"]
    assert rows(result_df, "id") == [(None,)] * 3 + [(10 if size else None,)] * 2


def test_joins_do_not_fan_out_or_match_null_keys(frame):
    child_df = frame("k int", (1,), (1,), (2,), (None,))
    parent_df = frame("k int, id int", (1, 9), (1, 7), (None, 3))
    assert rows(joins.resolve_keys(child_df, parent_df, ["k"], "id")) == [
        (None, None),
        (1, 7),
        (1, 7),
        (2, None),
    ]
    assert rows(joins.keep_matching(child_df, parent_df, ["k"])) == [(1,), (1,)]
    assert rows(joins.find_missing_rows(child_df, parent_df, ["k"])) == [(None,), (2,)]


def test_best_match_prefers_active_then_lowest_id(frame):
    users_df = frame(
        "name string, id int, active boolean",
        ("a", 3, False),
        ("a", 9, True),
        ("a", 7, True),
    )
    assert rows(
        joins.select_best_match(users_df, ["name"], [~col("active"), "id"]), "id"
    ) == [(7,)]


def test_update_from_reads_pre_update_values(frame):
    target_df = frame("k int, a int, b int", (1, 10, 20), (2, 30, 40), (3, 50, 60))
    assignments = {"a": col("b"), "b": col("a"), "c": col("given")}
    source_df = frame("k int, given int", (1, 5), (2, 6))
    assert rows(
        joins.update_from(target_df, source_df, ["k"], assignments, col("given") < 6)
    ) == [
        (1, 20, 10, 5),
        (2, 30, 40, None),
        (3, 50, 60, None),
    ]


def test_zip_explode_row_count_follows_first_list(frame):
    lists_df = frame(
        "a string, b string, c string, d string", ("'1'|| 3", "x", "p|q|r|s", None)
    )
    result_df = zip_explode(
        lists_df, {"w": "a", "x": "b", "y": "c", "z": "d"}, remove="'"
    )
    assert rows(result_df, "position", *"wxyz") == [
        (1, "1", "x", "p", None),
        (2, None, None, "q", None),
        (3, "3", None, "r", None),
    ]
    assert rows(split_positional(lists_df, "a", "mnop"), *"mnop") == [
        ("'1'", None, "3", None)
    ]


def test_unpivot_routes_attributes_to_typed_value_columns(frame):
    wide_df = frame(
        "k int, n int, day date, t string, m decimal(9,2)",
        (1, 0, date(2020, 1, 2), None, None),
    )
    assert rows(unpivot_attributes(wide_df, ["k"])) == [
        (1, "day", None, None, None, datetime(2020, 1, 2)),
        (1, "n", None, 0, None, None),
    ]


def test_merge_duplicates_ignores_case_and_keeps_min_per_column(frame):
    people_df = frame(
        "a string, b string, n int",
        ("Ab", "x", 1),
        ("ab", "X", 2),
        (None, "x", 3),
        (None, "x", 4),
    )
    assert rows(merge_duplicates(people_df, {"n": F.max})) == [
        (None, "x", 4),
        ("Ab", "X", 2),
    ]


def test_control_totals_skip_nulls_and_reject_unknown_aggregates(frame):
    amounts_df = frame(
        "m decimal(18,2)", (Decimal("1.10"),), (None,), (Decimal("2.30"),)
    )
    totals_df = amounts_df.agg(
        *control_totals({kind: (kind, "m") for kind in ("sum", "count", "avg")})
    )
    assert rows(totals_df) == [(Decimal("3.40"), 2, Decimal("1.70"))]
    with pytest.raises(MappingError, match="median"):
        control_totals({"middle": ("median", "m")})


def test_ids_are_consecutive_and_independent_of_partitioning(
    frame, lopsided, many_partitions
):
    df = frame("k int, place int, v int", *lopsided, *[lopsided[-1]] * 200)
    first, second = (
        rows(assign_ids(df.repartition(n), "id", ["k"], 100)) for n in (2, 7)
    )
    assert first == second
    assert [row[0] for row in first] == list(range(100, 900))
    assert [row[1:2] for row in first] == rows(df, "k")
    assert rows(assign_ids(df.limit(0), "id", ["k"])) == []


def test_compared_last_columns_only_break_ties(spark, many_partitions):
    def get_rows_in_id_order(offset):
        tied_rows = [(0, name, offset + n) for name in "abcdefgh" for n in (2, 1)]
        df = create_local_df(spark, tied_rows, "k int, name string, owner int")
        numbered_rows = rows(assign_ids(df, "id", ["k"], compared_last=["owner"]))
        return [(name, owner - offset) for _, _, name, owner in numbered_rows]

    baseline = get_rows_in_id_order(0)
    assert get_rows_in_id_order(500) == baseline
    assert [owner for _, owner in baseline] == [1, 2] * 8


def test_running_totals_span_segments(frame, lopsided, many_partitions):
    df = frame("k int, place int, v int", *lopsided).repartition(3)
    groups = [
        [position for _, position, _ in group]
        for _, group in groupby(lopsided, lambda row: row[0])
    ]
    expected = [
        pair for positions in groups for pair in zip(positions, accumulate(positions))
    ]
    result_df = with_running_total(df, ["k"], ["place"], "place", "t")
    assert rows(result_df, "place", "t") == sorted(expected)


def test_islands_span_segments(frame, lopsided, many_partitions):
    expected, previous, island = [], ("none", None), 0
    for key, position, value in lopsided:
        island = (island if key == previous[0] else 0) + (
            value is None or (key, value) != previous
        )
        expected.append((position, island))
        previous = (key, value)
    df = frame("k int, place int, v int", *lopsided).repartition(3)
    result_df = label_islands(df, ["k"], ["place"], ["v"])
    assert rows(result_df, "place", "island") == sorted(expected)


@pytest.mark.parametrize("split", [False, True])
def test_concatenation_is_ordered(frame, lopsided, many_partitions, split):
    df = frame("k int, place int, v int", *lopsided).repartition(3)
    df = df.selectExpr("*", "string(place) AS t")
    expected = [
        (key, "+".join(str(row[1]) for row in group))
        for key, group in groupby(lopsided, lambda row: row[0])
    ]
    assert rows(ordered_concat(df, ["k"], "t", ["place"], "+", split=split)) == expected


@pytest.mark.parametrize(("listable", "split_keys"), [(5, [1, 2]), (1, [1, 2, 3])])
def test_all_groups_are_split_when_skewed_keys_exceed_limit(
    frame, monkeypatch, listable, split_keys
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listable)
    df = frame("k int", (1,), (1,), (2,), (2,), (3,))
    flagged_df = skew.HeavyKeys.among(df, "k", 1).apart(
        df, lambda subset_df, is_split: subset_df.withColumn("s", lit(is_split))
    )
    assert rows(flagged_df) == [(key, key in split_keys) for key in (1, 1, 2, 2, 3)]


def test_group_within_per_core_share_is_not_split(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 10)
    df = spark.range(1000).selectExpr(
        "CASE WHEN id < 300 THEN 1 WHEN id < 380 THEN 2 ELSE id END k"
    )
    assert skew.HeavyKeys.among(df, "k", 50).values == [1]
    assert sorted(skew.HeavyKeys.among(df, "k", 5).values) == [1, 2]


def test_dependents_match_breadth_first_search_on_long_chain(frame, monkeypatch):
    monkeypatch.setattr(graph, "PLAIN_PASSES", 1)
    edges = {n: (n - 1, None) for n in range(1, 400)}
    edges.update(
        {
            0: (399, None),
            150: (149, 40),
            500: (501, 7),
            501: (500, None),
            600: (600, 999),
        }
    )
    depths, queue = {0: 0}, deque([0])
    while queue:
        parent = queue.popleft()
        for child in [
            n
            for n, parent_ids in edges.items()
            if parent in parent_ids and n not in depths
        ]:
            depths[child] = depths[parent] + 1
            queue.append(child)
    df = frame(
        "row_id bigint, up bigint, side bigint",
        *[(n, *parent_ids) for n, parent_ids in edges.items()]
    )
    result_df = graph.dependents(df, df.where("row_id = 0"), ["up", "side"], "up")
    assert rows(result_df, "row_id", "depth") == sorted(depths.items())


def test_previous_non_null_forward_fills_across_all_null_segments(
    spark, many_partitions
):
    df = spark.range(400).selectExpr(
        "id DIV 390 key", "id", "IF(id IN (5, 300), id, NULL) mark"
    )
    filled_rows = rows(
        with_previous_non_null(df, ["key"], ["id"], "mark", "seen"), "id", "seen"
    )
    assert [previous for _, previous in filled_rows] == [None] * 6 + [5] * 295 + [
        300
    ] * 89 + [None] * 10
