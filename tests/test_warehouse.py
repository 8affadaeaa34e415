"""Tests for warehouse table publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from carryover import runtime
from carryover.errors import MigrationError
from carryover.runtime import create_local_df
from carryover.scratch import discarding_intermediates, materialize, new_scratch_path
from carryover.sources.warehouse import Warehouse
from tests.comparison import rows


@pytest.fixture
def frame(spark):
    return lambda *records: create_local_df(spark, records, "n int, client string")


@pytest.mark.parametrize("partitioned", [False, True])
def test_slice_overwrite_preserves_other_slices(spark, frame, tmp_path, partitioned):
    warehouse = Warehouse(spark, tmp_path)
    initial_df = frame((1, "a"), (2, "b/1"), (3, "007"), (4, None))
    snapshot_df = warehouse.publish(
        "t", initial_df, "client", ["a", "b/1", "007", None], partitioned=partitioned
    )
    warehouse.publish(
        "t", frame((5, "a")), "client", ["a", "b/1"], partitioned=partitioned
    )
    assert rows(Warehouse(spark, tmp_path).read("t")) == [
        (3, "007"),
        (4, None),
        (5, "a"),
    ]
    assert snapshot_df.count() == 4


def test_rows_are_invisible_until_committed(spark, frame, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish("t", frame((1, "a")))
    pending_write = warehouse.write("t", frame((2, "b")), replaces=False)
    assert rows(Warehouse(spark, tmp_path).read("t")) == [(1, "a")]
    warehouse.commit(pending_write)
    assert rows(Warehouse(spark, tmp_path).read("t")) == [(1, "a"), (2, "b")]


def test_deleting_all_rows_preserves_schema(spark, frame):
    warehouse = Warehouse(spark)
    warehouse.publish("t", frame((1, "a")), "client", ["a"])
    warehouse.commit(warehouse.removal("t", ["a"]))
    assert (warehouse.read("t").columns, rows(warehouse.read("t"))) == (
        ["n", "client"],
        [],
    )
    assert warehouse.slices("t") == set()


def test_commit_from_stale_writer_is_rejected(spark, frame, tmp_path):
    stale_writer = Warehouse(spark, tmp_path)
    Warehouse(spark, tmp_path).publish("t", frame((1, "a")))
    with pytest.raises(MigrationError, match="another application"):
        stale_writer.publish("t", frame((2, "b")))


def test_only_unreferenced_warehouse_directories_are_listed_for_cleanup(
    spark, frame, tmp_path
):
    (tmp_path / "somebody" / "else").mkdir(parents=True)
    warehouse = Warehouse(spark, tmp_path)
    old_write = warehouse.write("t", frame((0, "a")))
    new_write = warehouse.write(
        "t", frame((1, "a"), (2, "b/1")), "client", partitioned=True
    )
    warehouse.commit(old_write, new_write)
    warehouse.commit(warehouse.removal("t", ["b/1"]))
    superseded_dirs = Warehouse(spark, f"{tmp_path}/").superseded_folders()
    assert set(map(Path, superseded_dirs)) == {
        tmp_path / old_write.folder,
        tmp_path / new_write.folder / "client=b%2F1",
    }
    assert all(Path(folder).exists() for folder in superseded_dirs)


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MigrationError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "x")


def test_collect_over_row_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BOOKKEEPING_ROWS", 2)
    with pytest.raises(MigrationError, match="more than 2 clients"):
        runtime.collect_bookkeeping(spark.range(3), "clients")


def test_shared_slice_is_retained_after_source_overwrite(spark, frame, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish(
        "t", frame((1, "a"), (2, "b")), "client", ["a", "b"], partitioned=True
    )
    warehouse.commit(*warehouse.shared("t", ["a"], "kept"))
    warehouse.publish("t", frame((3, "a")), "client", ["a", "b"], partitioned=True)
    assert rows(warehouse.read("kept")) == [(1, "a")]
    assert [Path(folder).name for folder in warehouse.superseded_folders()] == [
        "client=b"
    ]


def test_only_intermediates_created_in_scope_are_deleted(spark):
    outer_df = materialize(spark.range(1), "earlier")
    with discarding_intermediates():
        runtime.map_concurrently(
            spark, lambda n: materialize(spark.range(n), "inside"), [1, 2]
        )
        assert (
            len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*-inside-*")))
            == 2
        )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*-inside-*"))
    assert outer_df.count() == 1


def test_grouped_commits_are_atomic(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(ZeroDivisionError), warehouse.as_one_commit():
        warehouse.publish("lost", spark.range(1))
        raise ZeroDivisionError
    with warehouse.as_one_commit():
        with warehouse.as_one_commit():
            warehouse.publish("first", spark.range(1))
        warehouse.publish("second", warehouse.read("first"))
        assert Warehouse(spark, tmp_path).tables() == []
    assert Warehouse(spark, tmp_path).tables() == ["first", "second"]
