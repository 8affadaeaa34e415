"""Tests for local and distributed connected components."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from carryover.llm import components
from carryover.llm.components import connected_components, merge_roots
from tests.comparison import rows
from tests.llm.corpus import (
    create_df,
    get_physical_plan,
    reference_connected_components,
)

EDGES_SCHEMA = "a bigint, b bigint"


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))), st.integers(0, 30))
def test_merging_in_two_batches_matches_transitive_closure(edges, split_index):
    endpoints = np.array(edges, int).reshape(-1, 2)
    adjacency = np.zeros((20, 20), bool)
    adjacency[*endpoints.T] = True
    roots = merge_roots(
        merge_roots(np.arange(20), *endpoints[:split_index].T),
        *endpoints[split_index:].T,
    )
    assert roots.tolist() == reference_connected_components(adjacency | adjacency.T)


def test_handles_long_path_hub_and_degenerate_edges(spark):
    path = np.random.default_rng(0).permutation(40).tolist()
    hub_edges = [(1000, leaf) for leaf in range(100, 400)]
    degenerate_edges = [(-5, 2000), (-5, 2000), (7, 7), (3000, 3000), (None, 4000)]
    edges = create_df(
        spark, [*zip(path, path[1:]), *hub_edges, *degenerate_edges], EDGES_SCHEMA
    )
    actual = dict(rows(connected_components(edges)))
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 1000], 100
    )
    assert actual == expected | {2000: -5}


def test_hub_edges_use_skew_join_in_both_steps(
    spark, session_conf, many_partitions, monkeypatch
):
    session_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    plans = []
    original_materialize = components.materialize

    def capture_plan_and_materialize(df, label):
        df.toArrow()
        plans.append(get_physical_plan(df))
        return original_materialize(df, label)

    monkeypatch.setattr(components, "materialize", capture_plan_and_materialize)
    two_hubs = spark.range(1, 40_000).selectExpr("id AS a", "id % 2 * 40000 AS b")
    assert rows(connected_components(two_hubs).groupBy("root").count()) == [
        (0, 19999),
        (1, 20000),
    ]
    assert max(plan.count("skew=true") for plan in plans) >= 2


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(create_df(spark, [], EDGES_SCHEMA)).isEmpty()
