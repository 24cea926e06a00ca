"""Tests for persistent and temporary tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from txnrisk.plans.catalog import save_named_table
from txnrisk.sources import files, tables
from txnrisk.sources.scratch import materialize, get_checkpoint_folder, temp_table_scope
from txnrisk.sources.tables import KeyedTable, Table


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id bigint, value string"
    ).coalesce(1)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "keyed"), ["id"])


def test_overwrite_replaces_rows_and_schema(spark, warehouse, pairs):
    warehouse.landing.overwrite(pairs((1, "a")))
    warehouse.landing.overwrite(spark.range(5, 7).toDF("other"))
    assert warehouse.create_views() == ["bronze_landing"]
    assert collect_sorted_rows(spark.sql("SELECT * FROM bronze_landing")) == [
        (5,),
        (6,),
    ]


def test_append_batch_is_idempotent_and_before_batch_excludes_current_batch(
    spark, tmp_path, pairs
):
    table = Table(spark, str(tmp_path / "table"))
    schema = table.overwrite(pairs((0, "backfill"))).schema
    table.append_batch(pairs((1, "a")), 0)
    table.append_batch(pairs((2, "b")), 1)
    assert collect_sorted_rows(table.append_batch(pairs((2, "replayed")), 1)) == [
        (2, "b")
    ]
    assert collect_sorted_rows(table.before_batch(1, schema)) == [
        (0, "backfill"),
        (1, "a"),
    ]
    assert table.read().count() == 3


def test_interrupted_overwrite_preserves_existing_rows(
    spark, tmp_path, pairs, monkeypatch
):
    table = Table(spark, str(tmp_path / "table"))
    original_rename = files.rename
    table.overwrite(pairs((1, "a")))
    with pytest.raises(Exception, match="lost an executor"):
        table.overwrite(
            pairs((2, "b")).withColumn(
                "value", F.raise_error("lost an executor").cast("string")
            )
        )
    assert collect_sorted_rows(table.read()) == [(1, "a")]

    def rename_then_interrupt(*args):
        original_rename(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(files, "rename", rename_then_interrupt)
        table.overwrite(pairs((2, "b")))
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.append_batch(pairs((3, "c")), 0)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (3, "c")]
    assert collect_sorted_rows(table.overwrite(pairs((2, "b")))) == [(2, "b")]


def test_published_table_is_fully_overwritten_and_supports_partition_pruning(
    spark, tmp_path
):
    days = spark.range(6).selectExpr("id", "int(id % 3) AS day")
    save_named_table(days, "storage_test.days", str(tmp_path), "day")
    save_named_table(
        days.filter("day > 0").withColumn("note", F.lit("new")),
        "storage_test.days",
        str(tmp_path),
        "day",
    )
    assert collect_sorted_rows(spark.sql("SHOW PARTITIONS storage_test.days")) == [
        ("day=1",),
        ("day=2",),
    ]
    # Deliberately corrupt the day=2 partition so the query fails unless that partition is pruned.
    for file in tmp_path.glob("storage_test/days/day=2/*.parquet"):
        file.write_bytes(b"not parquet")
    assert collect_sorted_rows(
        spark.sql("SELECT id, note FROM storage_test.days WHERE day = 1")
    ) == [(1, "new"), (4, "new")]


def test_merge_upserts_deletes_and_preserves_unmatched_rows(keyed, pairs):
    keyed.merge(pairs((1, "a"), (2, "b"), (4, "gone")))
    for _ in range(2):
        keyed.merge(pairs((2, None), (3, "d")), deleted=pairs((4, None)))
        assert collect_sorted_rows(keyed.read()) == [(1, "a"), (2, None), (3, "d")]


@pytest.mark.parametrize(
    "rows", [[(None, "x")], [(2, "x"), (2, "y")]], ids=["null", "repeated"]
)
def test_merge_rejects_null_or_duplicate_keys_before_writing(keyed, pairs, rows):
    keyed.merge(pairs((1, "a")))
    with pytest.raises(ValueError, match="unique and not null"):
        keyed.merge(pairs(*rows))
    assert len(list(Path(keyed.path).iterdir())) == 1


def test_failed_merge_preserves_existing_rows_and_can_be_retried(keyed, pairs):
    keyed.merge(pairs((1, "a"), (2, "b")))
    with pytest.raises(Exception, match="lost an executor"):
        keyed.merge(
            pairs((2, "c")).withColumn(
                "value", F.raise_error("lost an executor").cast("string")
            )
        )
    assert collect_sorted_rows(keyed.read()) == [(1, "a"), (2, "b")]
    keyed.merge(pairs((2, "c")))
    assert collect_sorted_rows(keyed.read()) == [(1, "a"), (2, "c")]


def test_merge_batch_compacts_changes_into_snapshots_and_skips_replays(
    keyed, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "CHANGES_PER_SNAPSHOT", 2)
    for batch_id in range(5):
        keyed.merge_batch(
            pairs((batch_id, "new"), (99, str(batch_id))),
            batch_id,
            deleted=pairs((batch_id - 2, None)),
        )
        keyed.merge_batch(pairs((99, "replayed")), batch_id)
        remaining_rows = [
            (key, "new") for key in range(max(batch_id - 1, 0), batch_id + 1)
        ]
        assert collect_sorted_rows(keyed.read()) == [
            *remaining_rows,
            (99, str(batch_id)),
        ]
        assert len(keyed.current_folders()) <= 3


def test_temp_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with temp_table_scope():
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert file.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)
    assert not file.exists()
    assert outer_df.count() == 3
