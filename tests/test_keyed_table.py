import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from cohortloom import KeyedTable, SpecError
from cohortloom.filesystem import HadoopPath
from tests.helpers import assert_rows

SCHEMA = "id string, v int"


@pytest.fixture
def table(spark, frame, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "table [1]"), "id", max_change_sets=3
    )
    keyed_table.replace(frame(SCHEMA, [("a", 1), ("b", 1), ("c", 1), (None, 1)]))
    return keyed_table


def test_merge_upserts_and_deletes_idempotently(frame, table):
    for _ in range(2):
        table.merge(
            frame(SCHEMA, [("a", None), ("d", 2), (None, 2)]),
            delete=frame("id string", [("a",), ("b",)]),
        )
        assert_rows(table.read(), [("a", None), ("c", 1), ("d", 2), (None, 2)])


def test_read_returns_latest_change_before_and_after_compaction(frame, table):
    table.merge(frame(SCHEMA, []), delete=frame("id string", [("a",), ("b",)]))
    for value in range(2, 5):
        table.merge(frame(SCHEMA, [("a", value)]))
        assert_rows(table.read(), [("a", value), ("c", 1), (None, 1)])
    assert len(table.unused_folders()) == 4


def test_compacts_small_change_sets_without_rewriting_large_snapshot(
    spark, frame, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "id", max_change_sets=2)
    table.replace(
        spark.range(100_000).select(col("id").cast("string"), F.hash("id").alias("v"))
    )
    snapshot_files = set(table.read().inputFiles())
    table.merge(frame(SCHEMA, [("0", 1)]), delete=frame("id string", [("1",)]))
    table.merge(frame(SCHEMA, [("0", 2)]))
    KeyedTable(spark, str(tmp_path), "id").merge(frame(SCHEMA, [("2", 3)]))
    assert (
        snapshot_files < set(table.read().inputFiles())
        and len(table.unused_folders()) == 2
    )
    assert_rows(table.read().filter("id IN ('0', '1', '2')"), [("0", 2), ("2", 3)])


def test_failed_write_or_commit_leaves_table_unchanged(
    spark, frame, table, monkeypatch
):
    original_rows = table.read().collect()
    with pytest.raises(Exception, match="stop"):
        table.merge(
            spark.range(9).select(
                lit("a").alias("id"), raise_error("stop").cast("int").alias("v")
            )
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopPath, "move_to", lambda *_: 1 / 0)
        table.merge(frame(SCHEMA, [("a", 9)]))
    assert_rows(KeyedTable(spark, table.path, "id").read(), original_rows)
    table.merge(frame(SCHEMA, [("b", 2)]))
    assert_rows(table.read(), [("a", 1), ("b", 2), ("c", 1), (None, 1)])


def test_merge_rejects_schema_mismatch(frame, table):
    with pytest.raises(SpecError):
        table.merge(frame("id string, v double", []))


def test_read_fails_until_table_is_created(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(frame(SCHEMA, []).schema)
    assert table.read().collect() == []
