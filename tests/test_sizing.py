"""Tests that approximate counts and quantiles stay within their stated error bounds."""

import math
import random
from collections import Counter

import pytest

from carryover.audit.sizing import approx_key_profile, note_volume_quantiles
from tests.comparison import rows
from tests.tables import write_tables


@pytest.fixture(scope="module")
def notes():
    rng = random.Random(4)
    lines = [
        {
            "debt_code": rng.randrange(90_000),
            "operator": f"op{n % 700}",
            "text": "\U0001f600" * (n % 90),
        }
        for n in range(120_000)
    ]
    return [*lines, {"operator": "OP1"}, {"client_code": " b"}]


@pytest.fixture(scope="module")
def data(spark, notes, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("sizing"), legacy_notes=notes)


def test_distinct_counts_are_within_five_percent(spark, data, notes):
    debt_count = len({line.get("debt_code") for line in notes}) - 1
    assert rows(approx_key_profile(spark, data)) == [
        (
            "legacy_notes",
            "A",
            120_001,
            1,
            pytest.approx(debt_count, rel=0.05),
            pytest.approx(700, rel=0.05),
        ),
        ("legacy_notes", "B", 1, 1, 0, 0),
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, data, notes):
    chars_by_debt = Counter()
    for line in notes[:-2]:
        chars_by_debt[line["debt_code"]] += len(line["text"])
    sizes = sorted(chars_by_debt.values())
    [(client, debt_count, max_size, *quantiles)] = rows(
        note_volume_quantiles(spark, data)
    )
    assert (client, debt_count, max_size) == ("A", len(sizes), sizes[-1])
    for prob, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
        min_rank = math.floor((prob - 0.005) * debt_count)
        max_rank = math.ceil((prob + 0.005) * debt_count)
        assert sizes[min_rank - 1] <= estimate <= sizes[max_rank - 1]
