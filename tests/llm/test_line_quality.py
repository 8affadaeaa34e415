"""Tests for line filters and text statistics against a Python reference. The pages are synthetic."""

import random
import re
import string
from collections import Counter

import pytest

from carryover.llm import line_quality
from carryover.llm.frames import read_table
from carryover.llm.line_quality import (
    clean_lines,
    get_removed_lines,
    with_text_statistics,
)
from carryover.llm.queries import document_quality
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_physical_plan,
    load_sample_texts,
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
ARTICLE = "The river rose overnight, and by morning the lower fields were under water."


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_statistics(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def is_low_quality_line(line):
    items = re.split("[|»›·•]| [>/] ", line)
    label = re.sub(r"\A[\W\d_]+|[\W\d_]+\Z", "", line.lower())
    return bool(line) and (
        len(items) > 2
        and len(words_of(" ".join(items))) <= 4 * len(items)
        or label in line_quality.NAVIGATION_LABELS
        or len(line) <= 200
        and any(p in line.lower() for p in line_quality.BOILERPLATE_PHRASES)
        or not re.search(r"""[。！？।؟]|[.!?…]["'”’»)\]]*(\s|\Z)""", line, re.ASCII)
        or sum(char in string.punctuation for char in line) > max(0.2 * len(line), 5)
    )


def reference_clean_text(text):
    lines = [(line, line.strip(line_quality.SPACES)) for line in text.split("\n")]
    total_chars = sum(len(stripped) for _, stripped in lines)
    removed_chars = sum(
        len(stripped) for _, stripped in lines if is_low_quality_line(stripped)
    )
    cleaned = "\n".join(
        line for line, stripped in lines if not is_low_quality_line(stripped)
    )
    return (
        cleaned,
        removed_chars / max(total_chars, 1),
        removed_chars < total_chars and removed_chars / total_chars <= 0.3,
    )


def test_job_matches_reference_without_shuffle(spark, data_root):
    result_df = document_quality(spark, data_root / "sf0.01")
    expected = []
    for doc_id, text in sorted(load_sample_texts(data_root, "sf0.01").items()):
        stats, (_, removed_ratio, is_kept) = reference_statistics(
            text
        ), reference_clean_text(text)
        failed = stats[0] < 50 or 100 * stats[4] > 50 * stats[0]
        expected.append((doc_id, *stats, failed, is_kept and not failed, removed_ratio))
    assert rows(result_df.drop("lines_removed")) == expected
    assert "Exchange" not in get_physical_plan(result_df)


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, data_root):
    labels_df = read_table(spark, data_root / "sf0.1", "labels")
    quality_df = document_quality(spark, data_root / "sf0.1").join(labels_df, "doc_id")
    confusion_matrix = Counter(
        rows(quality_df.where("n_words >= 50"), "quality", "kept")
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_attributes_removed_lines_to_expected_rule(spark):
    expected_rules = {
        "Home | World news | Sport | About us.": "navigation",
        "Shop > Garden > Hoses": "navigation",
        "« Previous page": "navigation",
        "This site uses cookies.": "boilerplate",
        "A heading without an end": "punctuation",
        "WIN!!! NOW!!! $$$ ###": "punctuation",
        f"{ARTICLE} {ARTICLE} Nobody had read the terms of use of the dam. {ARTICLE}": None,
        f"Either a | b | c is valid here. {ARTICLE}": None,
        'She said: "Go home."': None,
        "川が増水した。畑は水没": None,
        " \t": None,
    }
    cleaned_rows = (
        clean_lines(create_df(spark, enumerate(expected_rules)))
        .orderBy("doc_id")
        .collect()
    )
    failed_rules = [
        [rule for rule, n in row.removed_by.asDict().items() if n]
        for row in cleaned_rows
    ]
    assert failed_rules == [[rule] if rule else [] for rule in expected_rules.values()]


@pytest.mark.parametrize(("junk", "kept"), [(3, True), (4, False)])
def test_rejects_document_when_removed_ratio_exceeds_threshold(spark, junk, kept):
    df = create_df(spark, [(1, f" {'x' * junk}\r\n\nIt was.\n")])
    assert rows(clean_lines(df), "text", "lines_removed", "kept") == [
        ("\nIt was.\n", 1, kept)
    ]


def test_custom_rules_replace_defaults(spark):
    custom_rules = {"quoted": lambda line: line.startswith(">")}
    cleaned_df = clean_lines(
        create_df(spark, [(1, "> earlier\nreply")]), custom_rules, max_lost_share=0.7
    )
    assert rows(cleaned_df, "text", "removed_by.quoted", "kept") == [("reply", 1, True)]


def test_handles_edge_cases_long_texts_and_column_name_collisions(spark):
    rng = random.Random(31)
    fragments = [*"ab é\n\n.|#\t\x1f\x85", "a b ", "Home"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a",
        f"{ARTICLE}\nmenu\n" * 60_000,
        "!" * 1_000_000,
    ]
    documents = [*enumerate(texts), (0, texts[0]), (None, ARTICLE)]
    extra_columns = (
        "1 AS record",
        "2 AS lines",
        "3 AS `a.b`",
        "4 AS KEPT",
        "5 AS n_words",
        "6 AS size",
    )
    result_df = clean_lines(
        with_text_statistics(
            create_df(spark, documents).selectExpr("*", *extra_columns)
        )
    )
    actual = rows(
        result_df,
        "doc_id",
        *STATISTIC_COLUMNS,
        "text",
        "lost_share",
        "kept",
        "lines",
        "size",
    )
    expected = []
    for doc_id, text in documents:
        cleaned, *quality_fields = reference_clean_text(text or "")
        expected.append(
            (
                doc_id,
                *reference_statistics(text or ""),
                text and cleaned,
                *quality_fields,
                2,
                6,
            )
        )
    assert Counter(actual) == Counter(expected)


def test_handles_empty_input(spark):
    assert clean_lines(with_text_statistics(create_df(spark, []))).isEmpty()


def test_cleaned_text_and_removed_lines_reconstruct_original(spark, data_root):
    sample_df = read_table(spark, data_root / "sf0.001", "documents")
    texts = [text for (text,) in rows(sample_df, "text")]
    texts += [
        *EDGE_CASE_TEXTS,
        " Home\r\n\nA full sentence.\nWe use cookies.\n" + "x" * 10**5,
    ]
    df = create_df(spark, enumerate(texts), "doc_id bigint, text string")
    df = df.selectExpr("*", "1 AS line", "2 AS rule", "3 AS key")
    removed_rows = rows(get_removed_lines(df))
    last_doc_removals = [row[1:3] for row in removed_rows if row[0] == len(texts) - 1]
    assert last_doc_removals == [
        (0, "navigation"),
        (3, "boilerplate"),
        (4, "punctuation"),
    ]
    for doc_id, cleaned, removed_count in rows(
        clean_lines(df), "doc_id", "text", "lines_removed"
    ):
        removed_lines = {
            line_no: line for key, line_no, _, line in removed_rows if key == doc_id
        }
        lines = (texts[doc_id] or "").split("\n")
        remaining_lines = iter((cleaned or "").split("\n"))
        assert [
            removed_lines[n] if n in removed_lines else next(remaining_lines)
            for n in range(len(lines))
        ] == lines
        assert len(removed_lines) == removed_count
    assert get_removed_lines(df.limit(0)).isEmpty()
