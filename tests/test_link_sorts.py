"""Sort keys and shuffle volume of the link comparison."""

import re

from carryover.plans.link_comparison import _resolve_links, _match_links
from tests.shuffles import count_shuffled_rows


def test_leading_sort_key_is_parent_id_or_content(spark, session_conf, capsys):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    digests_df = spark.range(8).selectExpr(
        "string(id % 2) AS client_code",
        "IF(id < 4, 'account', 'cost') AS table_name",
        "id",
        "xxhash64(id) AS content",
        "id % 4 AS debt",
        "array(struct('account_id' column_name, 'account' parent_table, id % 4 parent_id)) links",
        "id % 3 = 0 AS later",
    )
    _resolve_links(digests_df).explain()
    assert set(re.findall(r"Sort \[(\w+)", capsys.readouterr().out)) == {
        "parent_id",
        "content",
    }


def test_only_mismatched_links_are_reshuffled(spark):
    links_df = spark.range(4000).selectExpr(
        "'A' AS client_code",
        "'cost' AS table_name",
        "'account_id' AS column_name",
        "id DIV 2 AS content",
        "IF(id = 1, -1, id DIV 2) AS leads_to",
        "id % 2 = 1 AS later",
    )
    totals_df = _match_links(links_df).groupBy().sum("paired", "stayed")
    assert totals_df.collect() == [(2000, 1999)]
    assert 0 < count_shuffled_rows(totals_df, "unsettled") < 20
