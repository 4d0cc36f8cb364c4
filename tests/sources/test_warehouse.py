from __future__ import annotations

import random
import shutil
from collections import deque
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from tripmart.session import run_concurrently
from tripmart.sources import ConnectorWarehouse, Load, Warehouse
from tripmart.workspace import (
    clean_up_unscoped_tables,
    intermediate_tables,
    materialize,
    get_shared_folder,
    materialize_with_metrics,
)

NO_GRACE = timedelta()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse"))


def create_sales_df(spark, *rows):
    return create_df(spark, "month string, amount int", rows)


def names(folders) -> list[str]:
    return [Path(folder).name for folder in folders]


def test_failed_load_leaves_tables_unchanged_and_no_orphan_files(spark, warehouse):
    warehouse.publish({"a": spark.range(1), "b": spark.range(2)}, {"mark": 1})
    failing_df = spark.range(9).where(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(Exception, match="is not true"):
        warehouse.publish({"a": spark.range(5), "b": failing_df}, {"mark": 2})
    reopened = Warehouse(spark, warehouse.folder.path)
    assert {name: df.count() for name, df in reopened.items()} == {"a": 1, "b": 2}
    assert reopened.properties == {"mark": 1} and reopened.expired(NO_GRACE) == []
    assert warehouse.publish({"b": spark.range(7)}) == {"b": 7}


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, warehouse):
    warehouse.publish({"a": spark.range(3)})
    snapshot_df = warehouse["a"]
    old_folders = warehouse.folders("a")
    warehouse.publish({"a": create_sales_df(spark, ("2024-05", 1))})
    assert snapshot_df.count() == 3 and warehouse["a"].columns == ["month", "amount"]
    assert names(warehouse.expired(NO_GRACE)) == names(old_folders)
    assert warehouse.expired(timedelta(hours=1)) == []


def test_concurrent_publishes_preserve_all_tables(spark, warehouse):
    def publish(name):
        Warehouse(spark, warehouse.folder.path).publish({name: spark.range(1)})

    run_concurrently(spark, publish, "abcdef")
    assert sorted(warehouse) == list("abcdef")


def test_partitions_can_be_overwritten_cleared_and_read_selectively(spark, warehouse):
    warehouse.publish(
        {"s": Load(create_sales_df(spark, ("01", 1), ("02", 2), ("03", 3)), "month")}
    )
    warehouse.publish(
        {"s": Load(create_sales_df(spark, ("02", 20)), "month", replacing=["02", "03"])}
    )
    assert_same_rows(warehouse["s"], [("01", 1), ("02", 20)])
    assert_same_rows(warehouse.read("s", ["02", "04"]), [("02", 20)])
    assert [folder[-2:] for folder in warehouse.expired(NO_GRACE)] == ["02", "03"]
    assert warehouse.read("s", ["03"]).schema == warehouse["s"].schema


def test_partition_overwrite_rejects_unpartitioned_table(spark, warehouse):
    warehouse.publish({"s": create_sales_df(spark, ("01", 1))})
    with pytest.raises(ValueError, match="isn't stored by month"):
        warehouse.publish(
            {"s": Load(create_sales_df(spark, ("02", 2)), "month", replacing=["02"])}
        )


def test_repeated_appends_trigger_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tripmart.sources.warehouse.MAX_APPENDS", 2)
    warehouse.publish({"s": Load(create_sales_df(spark), "month")})
    for amount in range(5):
        warehouse.publish(
            {"s": warehouse.appending("s", create_sales_df(spark, ("01", amount)))}
        )
    assert_same_rows(warehouse["s"], [("01", amount) for amount in range(5)])
    assert len(warehouse.folders("s")) <= 2


def test_intermediate_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    shared_folder = Path(get_shared_folder(spark))
    assert str(shared_folder) == spark.conf.get("spark.checkpoint.dir")
    unscoped_df = materialize(spark.range(3))
    initial_paths = set(shared_folder.iterdir())
    with intermediate_tables():
        run_concurrently(
            spark, lambda row_count: materialize(spark.range(row_count)), [1, 2]
        )
        assert len(set(shared_folder.iterdir()) - initial_paths) == 2
    assert set(shared_folder.iterdir()) == initial_paths and unscoped_df.count() == 3


def test_unscoped_intermediate_tables_expire_by_age(spark, monkeypatch):
    monkeypatch.setattr("tripmart.workspace._leftovers", deque())
    folder = Path(materialize_with_metrics(spark.range(3)).folder.path)
    clean_up_unscoped_tables(timedelta(hours=1))
    assert folder.exists()
    clean_up_unscoped_tables(NO_GRACE)
    assert not folder.exists()


def test_keyed_deltas_are_applied_merged_and_eventually_compacted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tripmart.sources.deltas.MAX_DELTAS", 3)
    schema = "id long, month string, note int"
    rng = random.Random(4)
    written_counts = []
    expected = [(id_, f"0{id_ % 2}", 0) for id_ in range(140)]
    warehouse.publish(
        {"t": Load(create_df(spark, schema, expected), "month", hidden=["note"])}
    )
    for step in range(1, 10):
        keys = rng.sample(range(130, 150), 3)
        rows = [
            (id_, rng.choice(["00", "02"]), step) for id_ in (keys[0], keys[0], keys[1])
        ]
        expected = [row for row in expected if row[0] not in keys] + rows
        load = warehouse.changing(
            "t", create_df(spark, "id long", zip(keys)), create_df(spark, schema, rows)
        )
        written_counts.append(warehouse.publish({"t": load})["t"])
        assert_same_rows(warehouse["t"], [row[:2] for row in expected])
        if step == 3:
            assert_same_rows(
                warehouse.read("t", ["02"]), [r for r in expected if r[1] == "02"]
            )
            with pytest.raises(ValueError, match="compact it first"):
                warehouse.folders("t")
    assert written_counts[:3] == [6, 6, 6] and 6 < written_counts[3] < 30
    assert len([count for count in written_counts if count > 100]) == 1


def test_delta_is_rejected_after_concurrent_overwrite(spark, warehouse):
    warehouse.publish({"a": spark.range(50)})
    load = warehouse.changing("a", spark.range(1), spark.range(0))
    warehouse.publish({"a": spark.range(60)})
    with pytest.raises(RuntimeError, match="replaced while"):
        warehouse.publish({"a": load})
    assert len(warehouse.free_own_loads(NO_GRACE)) == 2 and warehouse["a"].count() == 60


def test_direct_parquet_read_fails_instead_of_mixing_loads(spark, warehouse):
    for _ in range(2):
        warehouse.publish({"a": spark.range(3)})
    for path in (warehouse.folder / "a", warehouse.folder.path):
        with pytest.raises(AnalysisException):
            spark.read.parquet(path)


def test_cleanup_deletes_only_owned_expired_loads_and_old_manifests_are_optional(
    spark, warehouse, tmp_path
):
    for size in (1, 2, 3):
        warehouse.publish({"a": spark.range(size), f"only{size}": spark.range(0)})
    data_dir = Path(warehouse.folders("a")[0]).parent
    (data_dir / "notes").mkdir()
    shutil.copytree(
        data_dir.parent, tmp_path / "copy", ignore=shutil.ignore_patterns("*[12].json")
    )
    copied = Warehouse(spark, str(tmp_path / "copy"))
    assert len(copied.expired(NO_GRACE)) == 2 and copied.free_own_loads(NO_GRACE) == []
    assert copied["a"].count() == 3

    assert (
        len(warehouse.free_own_loads(NO_GRACE)) == 2
        and warehouse.expired(NO_GRACE) == []
    )
    assert len(list(data_dir.iterdir())) == 5
    deleted = [
        version for version, retained in warehouse.versions().items() if not retained
    ]
    assert deleted == [("a", 2), ("a", 1)]
    assert [df.count() for df in warehouse.values()] == [3, 0, 0, 0]


def test_in_progress_load_does_not_expire(spark, warehouse, monkeypatch):
    create_text = warehouse.folder.create_text
    cleanup_results = []

    def create_text_after_cleanup(*args):
        cleanup_results.append(warehouse.free_own_loads(NO_GRACE))
        return create_text(*args)

    monkeypatch.setattr(warehouse.folder, "create_text", create_text_after_cleanup)
    warehouse.publish({"a": spark.range(3)})
    assert cleanup_results == [[]] and warehouse["a"].count() == 3


def test_connector_tables_are_intact_after_failed_publish_and_reconnect(
    spark, tmp_path
):
    def connect():
        return ConnectorWarehouse(
            spark, "parquet", {}, table_option="path", prefix=f"{tmp_path}/"
        )

    connect().publish({"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(9).where(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(Exception, match="is not true"):
        connect().publish({"a": spark.range(5), "b": failing_df})
    reopened = connect()
    assert [name in reopened for name in "abc"] == [True, True, False]
    assert {name: df.count() for name, df in reopened.items()} == {"a": 1, "b": 2}
