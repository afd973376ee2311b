"""Test warehouse commits, consumer progress tracking and intermediate tables."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr

from tests.support import collect_sorted_rows, create_table
from tillhouse.sources.scratch import pin, shared_folder
from tillhouse.sources.warehouse import ConcurrentLoadError, Warehouse


@pytest.fixture
def branches(tmp_path):
    return lambda *branch_ids: create_table(
        tmp_path, "nds_branch", [(branch_id, "A", 1) for branch_id in branch_ids]
    )


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df, "id")]


def test_failed_transaction_rolls_back(spark, warehouse, branches):
    with warehouse.transaction():
        warehouse.append("nds_branch", branches(1))
    with pytest.raises(ZeroDivisionError), warehouse.transaction():
        warehouse.replace("nds_branch", branches(2))
        assert ids(Warehouse(spark, warehouse.root).read("nds_branch")) == [1]
        warehouse.marks["done"] = True
        raise ZeroDivisionError
    for instance in (warehouse, Warehouse(spark, warehouse.root)):
        assert (ids(instance.read("nds_branch")), instance.marks) == ([1], {})
    assert len(
        warehouse.unused_parts()
    ) == 1 and warehouse.unused_parts() != warehouse.paths("nds_branch")


def test_concurrent_write_conflict_requires_retry(spark, warehouse, branches):
    other_warehouse = Warehouse(spark, warehouse.root)
    with pytest.raises(ConcurrentLoadError), other_warehouse.transaction():
        other_warehouse.append("nds_branch", branches(2))
        with warehouse.transaction():
            warehouse.append("nds_branch", branches(1))
    assert ids(Warehouse(spark, warehouse.root).read("nds_branch")) == [1]
    with other_warehouse.transaction():
        other_warehouse.append("nds_branch", branches(2))
    assert ids(Warehouse(spark, warehouse.root).read("nds_branch")) == [1, 2]


def test_warehouse_opens_at_latest_commit(spark, warehouse):
    for commit_number in range(1, 12):
        with warehouse.transaction():
            warehouse.marks["number"] = commit_number
        assert Warehouse(spark, warehouse.root).marks == {"number": commit_number}


def test_copied_warehouse_uses_its_own_files(spark, warehouse, branches, tmp_path):
    with warehouse.transaction():
        warehouse.append("nds_branch", branches(1))
        warehouse.mark_read("nds_branch", "report")
    copy = Warehouse(
        spark, str(shutil.copytree(urlparse(warehouse.root).path, tmp_path / "copy"))
    )
    assert all("/copy/" in path for path in copy.read("nds_branch").inputFiles())
    assert (
        ids(copy.read("nds_branch")),
        copy.unused_parts(),
        copy.unread("nds_branch", "report"),
    ) == ([1], [], None)


def test_consumers_read_incrementally_and_reset_after_overwrite(warehouse, branches):
    def consume_unread():
        unread = warehouse.unread("nds_branch", "report")
        warehouse.mark_read("nds_branch", "report")
        return unread and (ids(unread.rows), unread.is_whole_table)

    warehouse.append("nds_branch", branches(1))
    assert [consume_unread(), consume_unread()] == [([1], True), None]
    warehouse.append("nds_branch", branches(2))
    assert consume_unread() == ([2], False)
    warehouse.replace("nds_branch", branches(3))
    assert consume_unread() == ([3], True)


def test_append_where_returns_appended_and_unmatched_rows(warehouse, branches):
    with warehouse.transaction():
        appended_df, unmatched_df = warehouse.append_where(
            "nds_branch", branches(1, 2, 3), expr("nullif(id, 3) = 1")
        )
        assert (ids(appended_df), ids(unmatched_df)) == ([1], [2, 3])
    assert ids(warehouse.read("nds_branch")) == [1]
    assert warehouse.unused_parts() == []


def test_intermediate_tables_use_shared_folder_and_are_deleted_after_transaction(
    spark, warehouse, branches
):
    source_df = branches(1)
    outer_df = pin(source_df)
    with warehouse.transaction():
        inner_path = Path(urlparse(pin(outer_df).inputFiles()[0]).path)
        assert inner_path.is_relative_to(urlparse(shared_folder(spark)).path)
    assert not inner_path.exists()
    assert ids(outer_df) == ids(source_df) == [1]
