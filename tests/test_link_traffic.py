"""The referential integrity check must not send model IDs through the Spark driver."""

from carryover.audit.model import _count_references
from carryover.model import accounts
from carryover.model.build import create_single_load_build
from carryover.settings import DEFAULTS
from tests.comparison import rows
from tests.tables import write_tables
from tests.test_driver_traffic import has_non_broadcast_join


def test_parent_ids_are_not_broadcast(spark, tmp_path, capsys):
    data = write_tables(
        tmp_path, legacy_accounts=[{"debt_code": debt} for debt in (1, 1, 2, None)]
    )
    build = create_single_load_build(spark, data, None, DEFAULTS).run(accounts.accounts)
    _, references_df = _count_references(build.warehouse)
    assert has_non_broadcast_join(references_df, capsys)
    assert rows(references_df, "table_name", "found", "row_count") == [
        ("debt_crosswalk", True, 2)
    ]
