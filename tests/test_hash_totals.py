"""Hash totals used to compare two migrations."""

import re

from carryover.functions.numbers import signed_total_sql
from carryover.plans.comparison import _aggregate_totals
from carryover.runtime import create_local_df


def test_signed_totals_are_exact_beyond_64_bits(spark):
    terms = (
        [(2**63 - 1, 1)] * 3
        + [(-(2**63), -1)] * 2
        + [(-1, 1), (2**22, -1), (-(2**44) - 5, 1)]
    )
    df = create_local_df(spark, terms, "value bigint, sign int")
    [total] = df.selectExpr(signed_total_sql("value", "sign")).first()
    assert total == sum(value * sign for value, sign in terms)


def test_column_comparison_avoids_per_cell_decimal_sums(spark, capsys):
    signed_rows = [
        (-1, 2**63 - 1, 1),
        (-1, 2**63 - 1, 2),
        (1, 2**63 - 1, 2),
        (1, 2**63 - 1, 2**44 + 1),
    ]
    hashed_df = create_local_df(
        spark, signed_rows, "sign int, kept bigint, altered bigint"
    ).selectExpr(
        "'A' client_code",
        "'sms' table_name",
        "sign",
        "struct(kept, altered) cells",
        "altered hash",
    )
    totals_df = _aggregate_totals(hashed_df)
    totals_df.explain()
    assert not re.search(r"partial_sum\([^\]]*decimal", capsys.readouterr().out)
    assert tuple(totals_df.first()) == ("A", "sms", 2, 2, ["altered"], True)
