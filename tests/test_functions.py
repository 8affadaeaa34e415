"""Scalar functions, tested on fixed examples and against a Python reference on random input."""

import codecs
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, right

from carryover.codes.codebook import to_match_key
from carryover.functions import charsets
from carryover.functions.dates import (
    moment,
    newest_first,
    parse_mixed_date,
    format_day_first_minutes,
)
from carryover.functions.literals import null_safe_isin
from carryover.functions.numbers import money_average, parse_integer, parse_money
from carryover.functions.text import (
    clean_reference,
    clean_text,
    classify_by_keyword,
    join_fields,
    match_key,
    normalize_label,
)
from carryover.runtime import create_local_df
from tests import brute_force
from tests.comparison import rows


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        df = create_local_df(spark, enumerate(values), f"n int, x {data_type}")
        return [value for _, value in rows(df.select("n", expression))]

    return evaluate_expression


def generate_random_strings(alphabet, count, max_length):
    rng = random.Random(1)
    return [
        alphabet[0][:0].join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_clean_text_matches_python_reference(evaluate):
    texts = [
        None,
        *generate_random_strings(
            [*" \t\r\n\u00a0\u2003\u0085\u3000\u200ba~!é\U0001f600"], 3000, 5
        ),
    ]
    assert evaluate(clean_text("x"), texts) == [
        brute_force.clean(text) for text in texts
    ]


def test_match_keys_agree_between_spark_and_python(evaluate):
    texts = ["N.S.W.", "direct-debit", None, "Straße 1", "é"]
    expected = ["NSW", "DIRECTDEBIT", "", "STRASSE1", ""]
    assert (
        evaluate(match_key("x"), texts)
        == [to_match_key(text) for text in texts]
        == expected
    )


def test_normalize_label_repairs_mojibake_before_uppercasing(evaluate):
    # The mojibake is synthetic test data.
    texts = ["held â€“ dispute", "Â\u00a0a—b \t c\ufffd", None]
    assert evaluate(normalize_label("x"), texts) == ["HELD - DISPUTE", "A-B C-", ""]


def test_clean_reference_removes_only_spaces_and_line_breaks(evaluate):
    assert evaluate(clean_reference("x"), ["A 1\r\n2\t3"]) == ["A12\t3"]


def test_rule_order_takes_precedence_over_keyword_position(evaluate):
    category = classify_by_keyword("x", [("fire", "Fire"), ("WATER", "Flood")])
    texts = ["water damage from FIRE", "underwater", "hail", None]
    assert evaluate(category, texts) == ["Fire", "Flood", None, None]


def test_join_fields_keeps_separator_for_null_field(evaluate):
    assert evaluate(join_fields(" - ", "x", "n", "x"), [None]) == [" - 0 - "]


def test_null_safe_isin_handles_special_characters_and_nulls(evaluate):
    texts = ["it's", "back\\slash", "${env:HOME}", "\U0001f600\n", "", None]
    assert evaluate(null_safe_isin("x", texts), [*texts, "other"]) == [True] * len(
        texts
    ) + [False]
    assert evaluate(null_safe_isin("x", []), ["a", None]) == [False, False]


def test_date_parsing_matches_python_reference(evaluate):
    dates = [
        pattern.format(y=year, m=month, d=day)
        for pattern in ("{y}-{m}-{d}", "{d}/{m}/{y}", "{d}-{m}-{y}", "{d}/{m}-{y}")
        for year in ("0000", "0001", "0202", "1582", "2024", "2503", "9999", "24")
        for month in ("2", "02", "10", "13", "00")
        for day in ("2", "06", "10", "29", "31")
    ]
    times = (
        "",
        " 02:30",
        "T23:59:59",
        " 24:00",
        " 1:00",
        " 10:00:60",
        " 10:00:00.5",
        "\n",
        "Z",
    )
    texts = [
        None,
        "",
        "junk",
        "now",
        *[date + time for date in dates for time in times],
    ]
    assert evaluate(parse_mixed_date("x"), texts) == [
        brute_force.date(text) for text in texts
    ]


def test_timestamps_in_dst_gap_are_not_shifted_or_reordered(spark, evaluate):
    timestamps = [
        None,
        datetime(202, 1, 2, 3, 4),
        datetime(2024, 10, 6, 2, 30),
        datetime(2024, 10, 6, 3, 10),
    ]
    expected = ["", "02/01/0202 03:04", "06/10/2024 02:30", "06/10/2024 03:10"]
    assert (
        evaluate(format_day_first_minutes("x"), timestamps, "timestamp_ntz") == expected
    )
    df = create_local_df(spark, enumerate(timestamps), "n int, x timestamp_ntz")
    assert [row.n for row in df.orderBy(newest_first("x")).select("n").collect()] == [
        3,
        2,
        1,
        0,
    ]


def test_subtracting_months_preserves_time_of_day(evaluate):
    assert evaluate(moment(datetime(2025, 3, 31, 9, 5), 1), [""]) == [
        datetime(2025, 2, 28, 9, 5)
    ]


def test_number_parsing_matches_python_reference(evaluate):
    texts = """12.0 1e3 1.5e1 0.005 -0.005 2.675 $5 1,000 NaN Infinity 1d 0x1F 0e99 1e-30 1e400
        9223372036854775807 9223372036854775808 9999999999999999.995 12.00000000000000000001
        1e-999999999 1e999999999 1e00000002""".split()
    texts += [None, *generate_random_strings([*"0011599..e+-"], 4000, 7)]
    assert evaluate(parse_money("x"), texts) == [
        brute_force.money(text) for text in texts
    ]
    assert evaluate(parse_integer("x"), texts) == [
        brute_force.integer(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("200.00", 40_001, "0.00"),
        ("1.00", 0, "0"),
    ],
)
def test_money_average_is_rounded_once(spark, total, count, mean):
    amounts_df = spark.range(count).selectExpr(
        f"CAST(IF(id = 0, {total}, 0) AS decimal(18,2)) x"
    )
    assert amounts_df.agg(money_average("x")).first()[0] == Decimal(mean)


def test_decoding_matches_python_reference_on_corrupt_bytes(spark):
    # The corrupt byte sequences are synthetic test data.
    alphabet = [
        bytes([byte])
        for byte in b"a\x00\x80\x81\x96\xa0\xc3\xa9\xe2\xed\xf0\x9f\xd8\xdc\xff"
    ]
    boms = (b"", codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
    contents = [
        bom + body
        for bom in boms
        for body in generate_random_strings(alphabet, 1500, 9)
    ]
    padding = b"a" * (charsets.HEAD_BYTES - 1)
    suffixes = (
        b"a\x96",
        b"\xc3\xa9\xff",
        b"\xc3",
        b"\xe0\xa4\x85",
        b"\xf0\x9f\x98\x80",
        b"\x96a",
    )
    contents += [padding + suffix for suffix in suffixes]
    df = create_local_df(spark, enumerate(contents), "n int, x binary")
    df = df.withColumn("encoding", charsets.detect_encoding("x"))
    actual = rows(
        df.select(
            "n", "encoding", right(charsets.decode_content("x", "encoding"), lit(20))
        )
    )
    for (_, encoding, text), content in zip(actual, contents, strict=True):
        assert encoding == brute_force.encoding(content), content[-12:]
        expected = content.decode(
            encoding.replace("utf-8", "utf-8-sig"), errors="replace"
        )
        assert text == expected[-20:], content[-12:]
