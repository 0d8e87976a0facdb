"""Tests that stored tables and runs recover from an interruption at any point."""

import pytest

from barsift.storage.stored_table import KeyedTable, StoredTable
from barsift.storage.workspace import Workspace
from tests.support import collect_column


def test_failed_write_leaves_table_unchanged(spark, out_dir):
    table = StoredTable(spark, out_dir, "id bigint", seed=lambda: spark.range(1))
    table.append(spark.range(1, 2), "first")
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            spark.range(8).selectExpr(
                "if(id < 7, id, raise_error('stopped midway')) AS id"
            ),
            "second",
        )
    assert collect_column(table.read(), "id", "id") == [0, 1]
    table.append(spark.range(2, 3), "meanwhile")
    table.replace(table.read(before="second").selectExpr("id + 10 AS id"), "second")
    assert collect_column(table.read(), "id", "id") == [10, 11, 12]
    assert collect_column(table.read(before="second"), "id", "id") == [0, 1, 2]


def test_append_is_idempotent_per_tag(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.append(spark.range(2), "batch")
    assert (
        table.append(spark.range(5), "batch").count()
        == StoredTable(spark, out_dir).read().count()
        == 2
    )


def test_upsert_keeps_latest_record_per_key_before_and_after_compaction(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["id"])
    table.append(spark.range(2).selectExpr("id", "'old' AS state"), "first")
    table.append(spark.range(1, 3).selectExpr("id", "'new' AS state"), "second")
    assert collect_column(table.read(), "state", "id") == ["old", "new", "new"]
    assert table.compact("compaction").count() == 3
    table.append(spark.range(1).selectExpr("id", "'newest' AS state"), "third")
    assert collect_column(table.read(), "state", "id") == ["newest", "new", "new"]


def test_resumes_interrupted_run_but_not_completed_run(spark, tmp_path, out_dir):
    workspace = Workspace(spark, str(tmp_path), out_dir)
    with pytest.raises(KeyboardInterrupt), workspace.run("job") as interrupted_run:
        interrupted_run.step("numbers", lambda: spark.range(3))
        interrupted_run.once("count", lambda: 0)
        raise KeyboardInterrupt
    with workspace.run("job") as resumed_run:
        assert resumed_run.at == interrupted_run.at
        assert resumed_run.step("numbers", lambda: spark.range(9)).count() == 3
        assert resumed_run.once("count", lambda: 9) == 0
    with workspace.run("job") as new_run:
        assert new_run.at > interrupted_run.at


def test_missing_input_folder_raises_but_missing_log_reads_as_empty(spark, tmp_path):
    assert Workspace(spark, str(tmp_path)).read("meta").isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        Workspace(spark, str(tmp_path / "mistyped")).read("meta")
