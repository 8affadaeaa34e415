"""Tests for removing boilerplate lines shared across many sites. The texts are synthetic."""

import random
from collections import defaultdict

import pytest

from carryover.llm.line_dedup import (
    extract_line_occurrences,
    remove_boilerplate,
    find_frequent_lines,
)
from carryover.llm.queries import documents_without_boilerplate
from carryover.llm.sql import BOILERPLATE_FREE_TEXTS
from tests.comparison import assert_matches_sql, rows
from tests.llm.corpus import create_df, get_physical_plan, generate_text
from tests.shuffles import count_shuffled_rows

PAGES_SCHEMA = "doc_id bigint, source string, text string"


def test_job_matches_reference_sql_without_python_udfs(spark, data_root):
    result_df = documents_without_boilerplate(spark, data_root / "sf0.01")
    assert_matches_sql(result_df, BOILERPLATE_FREE_TEXTS, data_root / "sf0.01")
    assert result_df.where("lines_removed > 0").count() > 100
    assert "Python" not in get_physical_plan(result_df)


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    pages = [
        (1, "a", "menu\nfirst\n\nmenu\nhouse style"),
        (2, "b", "second\n\n \tmenu\r"),
        (3, "c", "menu"),
        (4, None, "menu\nfourth\nhouse style\n"),
        (5, "b", "house style\nMenu"),
        *[(6 + n, "a", "house style") for n in range(5)],
    ]
    cleaned_df = remove_boilerplate(create_df(spark, pages, PAGES_SCHEMA), min_sites=3)
    assert rows(cleaned_df, "doc_id", "text", "lines_removed")[:6] == [
        (1, "first\n\nhouse style", 2),
        (2, "second\n", 1),
        (3, "", 1),
        (4, "fourth\nhouse style\n", 1),
        (5, "house style\nMenu", 0),
        (6, "house style", 0),
    ]


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    site_counts = [5, *range(90, 111), 400]
    pages = [
        (
            site,
            f"site {site}",
            "\n".join(f"on {count}" for count in site_counts if site < count),
        )
        for site in range(400)
    ]
    occurrences_df = extract_line_occurrences(
        create_df(spark, pages, PAGES_SCHEMA), "doc_id", "text", "source"
    )
    *exact_rows, approx_row = rows(
        find_frequent_lines(occurrences_df, min_sites=100, sketch_bits=6),
        "sites",
        "exact",
    )
    assert exact_rows == [(count, True) for count in range(100, 111)]
    assert approx_row[0] > 250 and not approx_row[1]


@pytest.mark.parametrize("broadcast_lines", [1000, 0], ids=["in place", "by a join"])
def test_matches_brute_force_on_random_pages(spark, session_conf, broadcast_lines):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(5)
    sites_by_line = defaultdict(set)
    pages = [
        (
            n,
            f"site {n % 30}",
            [f"line {int(rng.paretovariate(0.05))}" for _ in range(2)],
        )
        for n in range(2000)
    ]
    for _, site, lines in pages:
        for line in lines:
            sites_by_line[line].add(site)
    expected = [
        (n, [line for line in lines if len(sites_by_line[line]) < 10])
        for n, _, lines in pages
    ]
    df = create_df(
        spark, [(n, site, "\n".join(lines)) for n, site, lines in pages], PAGES_SCHEMA
    )
    cleaned_df = remove_boilerplate(df, broadcast_lines=broadcast_lines)
    assert rows(cleaned_df, "doc_id", "text") == [
        (n, "\n".join(lines)) for n, lines in expected
    ]
    changed_count = sum(len(lines) < 2 for _, lines in expected)
    assert 0 < changed_count < 700
    assert count_shuffled_rows(cleaned_df, "record") <= (
        0 if broadcast_lines else changed_count + 40
    )


def test_keeps_body_and_removes_footer_of_duplicated_articles(spark):
    rng = random.Random(6)
    body = [generate_text(rng, 30) for _ in range(6)]
    texts = ["\n".join(body)] * 6
    texts += ["\n".join([generate_text(rng, 30), *body[1:]]) for _ in range(14)]
    texts += [generate_text(rng, 40) for _ in range(10)]
    pages = [
        (n, f"site {n}", f"{text}\nShare this page") for n, text in enumerate(texts)
    ]
    cleaned_df = remove_boilerplate(
        create_df(spark, pages * 2, PAGES_SCHEMA), copy_share=0.5
    )
    assert rows(cleaned_df, "doc_id", "text") == sorted([*enumerate(texts)] * 2)


@pytest.mark.parametrize("broadcast_lines", [1000, 0], ids=["in place", "by a join"])
def test_handles_edge_cases_and_column_name_collisions(spark, broadcast_lines):
    long_text = "\n".join(f"ad\nline {n}" for n in range(20_000))
    pages = [(1, "a", None), (2, "a", ""), (None, "a", "ad\nx"), (None, "b", "y\nad")]
    pages += [
        (3, "a", "ad\nz"),
        (3, "a", "ad\nz"),
        (3, "a", "z\nad"),
        (4, "a", long_text),
    ]
    extra_columns = (
        "7 AS record",
        "8 AS removed",
        "9 AS `a.b`",
        "'old' AS LINES_REMOVED",
    )
    df = create_df(spark, pages, PAGES_SCHEMA).selectExpr("*", *extra_columns)
    cleaned_df = remove_boilerplate(df, min_sites=2, broadcast_lines=broadcast_lines)
    assert cleaned_df.columns[3:] == ["record", "removed", "a.b", "lines_removed"]
    assert rows(cleaned_df, "doc_id", "text", "lines_removed", "removed") == [
        (None, "x", 1, 8),
        (None, "y", 1, 8),
        (1, None, 0, 8),
        (2, "", 0, 8),
        *[(3, "z", 1, 8)] * 3,
        (4, long_text.replace("ad\n", ""), 20_000, 8),
    ]


def test_handles_empty_input(spark):
    assert remove_boilerplate(create_df(spark, [], PAGES_SCHEMA)).isEmpty()
