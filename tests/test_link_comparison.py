"""Foreign key comparison of two models, on fixed cases and against brute force. Data is synthetic."""

import random
from collections import Counter

import pytest

from carryover.plans.comparison import compare_migrations
from carryover.plans.link_comparison import compare_links
from carryover.runtime import create_local_df
from carryover.settings import Settings
from carryover.sources.warehouse import Warehouse
from tests.comparison import rows
from tests.three_clients import migrate, staged

CONTACT = "contact_id bigint, debt_code bigint, name string"
PHONE_SCHEMA = "contact_id bigint, debt_code bigint, number string"
CONTACTS = [(1, 7, "Ash"), (2, 7, "Birch"), (3, 8, "Cedar")]
PHONES = [(1, 7, "111"), (2, 7, "222"), (2, 7, "222"), (3, 8, "333"), (None, 8, "444")]


def publish_tables(spark, contacts, phones):
    warehouse = Warehouse(spark)
    tables = {
        name: create_local_df(spark, records, schema).selectExpr(
            "*", "1L load_id", "1 record_status_id"
        )
        for name, records, schema in [
            ("contact", contacts, CONTACT),
            ("phone", phones, PHONE_SCHEMA),
        ]
    }
    warehouse.commit(*warehouse.write_all(tables, "load_id", [1]))
    return warehouse.root


def renumbered(table):
    return [(row[0] and 1000 - row[0], *row[1:]) for row in table]


def compare_links_brute_force(earlier, later):
    """Count compared and moved phones, matching by content and contact, then by content alone."""
    common_contacts = {row[1:] for row in earlier[0]} & {row[1:] for row in later[0]}

    def count_resolved_links(contacts, phones):
        contacts_by_id = {
            row[0]: row[1:] if row[1:] in common_contacts else row[1:2]
            for row in contacts
        }
        return Counter(
            (row[1:], row[0] and contacts_by_id.get(row[0], "dangling"))
            for row in phones
        )

    before = count_resolved_links(*earlier)
    after = count_resolved_links(*later)
    removed, added = (
        Counter(row for row, _ in diff.elements())
        for diff in (before - after, after - before)
    )
    moved_count = (removed & added).total()
    return (before & after).total() + moved_count, moved_count


@pytest.fixture(scope="module")
def earlier(spark):
    return publish_tables(spark, CONTACTS, PHONES)


def test_detects_swapped_links_when_row_content_is_unchanged(spark, earlier):
    swapped = [(2, 7, "111"), (1, 7, "222"), *PHONES[2:]]
    later = publish_tables(spark, renumbered(CONTACTS), renumbered(swapped))
    assert compare_migrations(spark, later, earlier).where("rows_added > 0").isEmpty()
    assert rows(compare_links(spark, later, earlier)) == [
        (None, "phone", "contact_id", 5, 2)
    ]
    assert rows(compare_links(spark, later, earlier, ["name"]), "rows_moved") == [(0,)]


def test_updated_parent_does_not_count_as_moved_link(spark, earlier):
    renamed = [(1, 7, "Alder"), (2, 7, "Birch"), (3, 8, None)]
    later = publish_tables(spark, renumbered(renamed), renumbered(PHONES))
    assert rows(
        compare_links(spark, later, earlier), "rows_compared", "rows_moved"
    ) == [(5, 0)]


def test_empty_model_has_no_rows_to_compare(spark, earlier):
    result_df = compare_links(spark, publish_tables(spark, [], []), earlier)
    assert rows(result_df, "rows_compared", "rows_moved") == [(0, 0)]


def test_duplicates_nulls_and_dangling_links_match_brute_force(spark):
    rng = random.Random(3)

    def generate_model():
        debts, names = [None, *range(6)], [None, *"abcde"]
        contacts = [(n, rng.choice(debts), rng.choice(names)) for n in range(1, 40)]
        contact_ids = [None, *[1] * 20, *range(1, 45)]
        phones = [(rng.choice(contact_ids), 7, rng.choice(names)) for _ in range(400)]
        return contacts, phones

    first, second = generate_model(), generate_model()
    later = publish_tables(spark, *map(renumbered, second))
    result_df = compare_links(spark, later, publish_tables(spark, *first))
    assert rows(result_df, "rows_compared", "rows_moved") == [
        compare_links_brute_force(first, second)
    ]


def test_migrations_with_different_ids_have_equivalent_links(spark, tmp_path):
    data = staged(tmp_path)
    for name, first_id in {"earlier": 1, "later": 70}.items():
        migrate(spark, data, tmp_path / name, settings=Settings(first_id=first_id))
    assert rows(compare_links(spark, tmp_path / "later", tmp_path / "earlier")) == [
        (client, table, "account_id", rows_per_debt * debt_count, 0)
        for client, debt_count in {"A": 1, "B": 2, "C": 1}.items()
        for table, rows_per_debt in {"cost": 2, "debt_crosswalk": 1, "entry": 1}.items()
    ]
