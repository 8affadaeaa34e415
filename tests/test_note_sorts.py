"""Sort keys used for note lines during a migration."""

import re

from carryover.operators.notes import fold_entries


def test_leading_sort_key_is_always_debt_code(spark, session_conf, capsys):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    accounts_df = spark.range(4).selectExpr(
        "id % 2 AS load_id", "id + 1 AS account_id", "id debt_code"
    )
    notes_df = spark.range(8).selectExpr(
        "id % 2 AS load_id",
        "id % 4 AS debt_code",
        "id AS line_no",
        "id || '*1' AS zid",
        "TIMESTAMP_NTZ '2025-01-02 03:04:00' AS date_entered",
        "'ab' AS operator",
        "'called' AS text",
    )
    fold_entries(notes_df, False, True, accounts_df).explain()
    assert set(re.findall(r"Sort \[(\w+)", capsys.readouterr().out)) == {"debt_code"}
