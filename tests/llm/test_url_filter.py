"""Tests for point-in-time blocklist matching of captures. All hosts and lists are synthetic."""

import random
from datetime import datetime, timedelta

from carryover.llm.url_filter import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.comparison import rows
from tests.llm.corpus import create_df

CHANGES_SCHEMA = """list_name string, pattern string, action string, effective_at timestamp_ntz,
    expires_at timestamp_ntz"""
CAPTURES_SCHEMA = "n int, url string, fetched_at timestamp_ntz"


def day(number):
    return None if number is None else datetime(2024, 1, 1) + timedelta(days=number)


def changes(spark, entries):
    return create_df(
        spark, [(*entry[:3], *map(day, entry[3:])) for entry in entries], CHANGES_SCHEMA
    )


def captures(spark, fetches):
    return create_df(
        spark,
        [(n, url, day(fetch_day)) for n, (url, fetch_day) in enumerate(fetches)],
        CAPTURES_SCHEMA,
    )


def test_builds_validity_intervals_from_changes(spark):
    history = [
        ("spam", "A.example", "block", 1, None),
        ("spam", "https://a.example/", "block", 1, 2),
        ("spam", "a.example.", "remove", 5, None),
        ("spam", "a.example", "remove", 8, None),
        ("spam", "a.example", " Block", 8, 9),
        ("spam", "a.example", "block", 20, 20),
        (None, "b.example/x/", "allow", None, None),
        ("spam", None, "block", 1, None),
        ("spam", "c.example", "ponder", 1, None),
    ]
    intervals_df = build_validity_intervals(changes(spark, history))
    assert rows(
        intervals_df, "list_name", "pattern", "action", "valid_from", "valid_to"
    ) == [
        ("", "b.example/x", "allow", None, None),
        ("spam", "a.example", "block", day(1), day(5)),
        ("spam", "a.example", "block", day(8), day(9)),
    ]


def test_matches_patterns_and_handles_edge_case_captures(spark):
    history = [
        ("spam", "a.example", "block", 1, 5),
        ("appeals", "a.example/open", "allow", 2, None),
        ("spam", "192.0.2.1", "block", None, None),
        ("spam", "[2001:db8::1]", "block", None, None),
    ]
    cases = [
        ("http://a.example", 0, False),
        ("http://a.example", 1, True),
        ("http://a.example", 1, True),
        ("http://a.example", 5, False),
        (" HTTPS://me@WWW.A.example.:8080/x?y#z ", 3, True),
        ("http://nota.example/", 3, False),
        ("http://a.example@b.example/?to=a.example", 3, False),
        ("http://a.example/open/page", 1, True),
        ("http://a.example/%6Fpen/page", 2, False),
        ("http://a.example/opened", 2, True),
        ("http://" + "x." * 2000 + "a.example" + "/%y" * 20_000, 2, True),
        ("192.0.2.1/x", -900, True),
        ("http://[2001:DB8::1]:80/", 0, True),
        ("http://a.example", None, False),
        (None, 3, False),
        ("", 3, False),
    ]
    captures_df = captures(spark, [case[:2] for case in cases]).selectExpr(
        "*", "1 fetch", "2 blocked"
    )
    actual = rows(
        flag_blocked_captures(captures_df, changes(spark, history)),
        "n",
        "fetch",
        "blocked",
    )
    assert actual == [(n, 1, case[2]) for n, case in enumerate(cases)]


def test_skewed_host_with_long_history_matches_changelog_replay(spark, many_partitions):
    rng = random.Random(10)
    patterns = ["a.example", "a.example/x", "w.a.example"]
    history = [
        (
            rng.choice("pq"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            effective_day,
            None,
        )
        for effective_day in rng.choices(range(100), k=120)
    ]
    patterns_by_url = {
        "a.example/y": patterns[:1],
        "a.example/x": patterns[:2],
        "w.a.example/x": patterns,
    }
    fetches = [
        (rng.choice(list(patterns_by_url)), rng.randrange(-20, 440) / 4)
        for _ in range(900)
    ]

    def replay_changes(url, fetch_day):
        ordered = sorted(
            history, key=lambda change: (change[3], ACTIONS.index(change[2]))
        )
        latest_actions = {
            change[:2]: change[2] for change in ordered if change[3] <= fetch_day
        }
        active = [
            (patterns.index(pattern), action)
            for (_, pattern), action in latest_actions.items()
            if pattern in patterns_by_url[url] and action != "remove"
        ]
        return bool(active) and max(active)[1] == "block", len(active)

    flagged_df = flag_blocked_captures(
        captures(spark, fetches), changes(spark, history).drop("expires_at")
    )
    assert rows(flagged_df, "n", "blocked", "active_entries") == [
        (n, *replay_changes(*fetch)) for n, fetch in enumerate(fetches)
    ]


def test_handles_empty_inputs(spark):
    captures_df = captures(spark, [("http://a.example", 1)])
    assert rows(flag_blocked_captures(captures_df, changes(spark, [])), "blocked") == [
        (False,)
    ]
    changes_df = changes(spark, [("spam", "a.example", "block", 1, None)])
    assert flag_blocked_captures(captures(spark, []), changes_df).isEmpty()
