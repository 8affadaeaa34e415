"""Tests for license detection using the Dice coefficient. Copyright lines and prose are synthetic."""

import random
import textwrap
from itertools import combinations, pairwise

import pytest

from carryover.llm.license_templates import (
    COMMON_TEMPLATES,
    HEADERS,
    TEXTS,
    Template,
    read_templates,
)
from carryover.llm.licenses import (
    TemplateIndex,
    extract_bigrams,
    tokenize_words,
    scan_licenses,
)
from carryover.llm.queries import document_licenses
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_physical_plan,
    generate_text,
    load_sample_texts,
)

INDEX = TemplateIndex(COMMON_TEMPLATES, 0.8)


def dice(left, right):
    a = extract_bigrams(left)
    b = extract_bigrams(right)
    return 2 * len(a & b) / (len(a) + len(b))


def brute_force_best_evidence(words, templates, threshold=0.8):
    """Return the highest evidence score for each template that matches any span of words."""
    template_features = [
        (t, extract_bigrams(t.text), extract_bigrams(*t.marks)) for t in templates
    ]
    best_scores = {}
    for start, stop in combinations(range(len(words) + 1), 2):
        span_bigrams = set(pairwise(words[start:stop]))
        for template, bigrams, required in template_features:
            overlap = len(span_bigrams & bigrams)
            if (
                required <= span_bigrams
                and 2 * overlap / (len(span_bigrams) + len(bigrams)) >= threshold
            ):
                score = overlap - len(span_bigrams ^ bigrams)
                best_scores[template] = max(score, best_scores.get(template, score))
    return best_scores


def indexed_best_evidence(index, words):
    sorted_passages = sorted(
        index.passages(words), key=lambda passage: passage.evidence
    )
    return {passage.like.template: passage.evidence for passage in sorted_passages}


def test_every_template_matches_itself():
    for template in COMMON_TEMPLATES:
        assert [match[:3] for match in INDEX.matches(template.text)] == [
            (*template[:2], 1.0)
        ]


def test_size_pruning_preserves_brute_force_matches():
    rng = random.Random(8)
    short_templates = [t for t in COMMON_TEMPLATES if len(t.text) < 600]
    for template in rng.sample(short_templates, 40) + short_templates[:3]:
        drop_rate = rng.random() * 0.25
        words = [
            word for word in tokenize_words(template.text) if rng.random() > drop_rate
        ]
        assert indexed_best_evidence(INDEX, words) == brute_force_best_evidence(
            words, COMMON_TEMPLATES
        )
    assert len(INDEX.candidates(tokenize_words(TEXTS["MIT"]))) == 1


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_passage_scores_match_brute_force_on_repetitive_text(threshold):
    rng = random.Random(10)
    texts = [" ".join(rng.choices("abcde", k=size)) for size in (3, 4, 6, 9, 14)]
    templates = [
        Template(text, "text", text, (text[:3],) * (len(text) > 8)) for text in texts
    ]
    index = TemplateIndex(templates, threshold)
    for _ in range(60):
        words = " ".join(rng.choices([*texts, *"abcdexyz"], k=12)).split()
        assert indexed_best_evidence(index, words) == brute_force_best_evidence(
            words, templates, threshold
        )


def test_detects_truncated_and_edited_licenses_but_rejects_unknown_version():
    rng = random.Random(11)
    for name, text in TEXTS.items():
        words = text.partition("END OF TERMS AND CONDITIONS")[0].split()
        noisy_words = [
            word if n < 20 or rng.random() > 0.01 else "x"
            for n, word in enumerate(words)
        ]
        assert [match[:2] for match in INDEX.matches(" ".join(noisy_words))] == [
            (name, "text")
        ]
    unknown_version = TEXTS["MPL-2.0"].replace("2.0", "2.5")
    assert INDEX.matches(unknown_version) == []


def test_detects_spans_of_wrapped_and_commented_licenses():
    comment = textwrap.indent(textwrap.fill(TEXTS["BSD-3-Clause"], 57), " * ")
    comment = comment.replace("the copyright holder", "Example Widgets")
    filler = generate_text(random.Random(9), 3000)
    text = f"{filler}\n * Copyright 2020 A. Nobody\n{comment}\n{HEADERS['Apache-2.0']}\n{filler}"
    bsd, apache = INDEX.matches(text)
    assert (bsd.license, apache.license, apache.kind) == (
        "BSD-3-Clause",
        "Apache-2.0",
        "header",
    )
    assert text[apache.start : apache.end] == HEADERS["Apache-2.0"].strip("\n.")
    assert bsd.dice == pytest.approx(
        dice(text[bsd.start : bsd.end], TEXTS["BSD-3-Clause"])
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Some words. RELEASED under the MIT Licence! More words.", ["MIT"]),
        ("Licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("She studied at MIT and holds a driving license under the rules.", []),
        (TEXTS["MIT"][:400], []),
        ("All rights reserved.\n" * 2000, ["LicenseRef-All-Rights-Reserved"] * 2000),
        ("Released under the MIT License, " * 5, ["MIT"] * 5),
        ("Released under the MIT " * 50_000 + "License", ["MIT"]),
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("This work is not licensed under the MIT License.", []),
        ("It isn't available under the MIT License but under the GPLv3.", ["GPL-3.0"]),
        ("Do not remove. Licensed under the Apache License v2", ["Apache-2.0"]),
        ("// SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1"]),
        ("Licensed under the GNU General Public License, version 2.5.", []),
        ("Licensed under the Apache License, Version 1.1.", []),
    ],
    ids=lambda value: str(value)[:30],
)
def test_detects_notices_without_false_positives(text, expected):
    assert [match.license for match in INDEX.matches(text)] == expected


def test_job_detects_exactly_the_notices_in_sample_data(spark, data_root):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    result_df = document_licenses(spark, data_root / "sf0.01")
    assert dict(rows(result_df, "doc_id", "licenses")) == {
        doc_id: [name for name, notice in notices.items() if notice in text]
        for doc_id, text in load_sample_texts(data_root, "sf0.01").items()
    }
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_cases_column_name_collisions_and_custom_templates(
    spark, tmp_path
):
    (tmp_path / "House-1.txt").write_text("You may look but you must not touch.")
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "you may look, but you must not touch")] * 2,
    ]
    df = create_df(spark, documents).selectExpr("*", "1 AS record", "2 AS matches")
    scanned_df = scan_licenses(df, read_templates(tmp_path))
    assert rows(scanned_df, "doc_id", "record", "license", "dice", "licenses") == [
        *[(None, 1, "House-1", 1.0, ["House-1"])] * 2,
        *[(n, 1, None, None, []) for n in range(len(EDGE_CASE_TEXTS))],
    ]
    assert scan_licenses(df, []).where("license IS NOT NULL").isEmpty()
    assert scan_licenses(create_df(spark, [])).isEmpty()
