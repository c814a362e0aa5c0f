"""Tests that warehouse commits are atomic and stored data files are immutable."""

from datetime import date
from pathlib import Path

import pytest

from tests.support.tables import assert_same_rows, parse_ts
from tillwatch.functions.dates import OPEN_END
from tillwatch.plans.audits import fact_dedup_rewrite
from tillwatch.schemas import CARDS, DELIVERED_TRANSACTIONS, TRANSACTIONS, Table
from tillwatch.session import (
    CHECKPOINT_DIR_SETTING,
    discard,
    run_in_parallel,
    materialize,
    create_small_df,
)
from tillwatch.sources.files import FileSystemClient
from tillwatch.sources.tables import open_tables
from tillwatch.warehouse.lifecycle import compact_transactions, take_over
from tillwatch.warehouse.store import Warehouse

UNPARTITIONED_TABLE = Table("plain", {"id": "bigint"})
PARTITIONED_TABLE = Table("parted", {"id": "bigint"}, part_by="concat('a/', id % 2)")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    new_warehouse = Warehouse(spark, str(tmp_path / "a warehouse"))
    new_warehouse.create(UNPARTITIONED_TABLE, PARTITIONED_TABLE)
    new_warehouse.publish()
    return new_warehouse


def ids(warehouse: Warehouse, table: Table, partitions=None) -> list[int]:
    return sorted(row.id for row in warehouse.read(table, partitions).collect())


def test_publish_is_atomic_across_tables(spark, warehouse):
    warehouse.append(UNPARTITIONED_TABLE, spark.range(2))
    warehouse.append(PARTITIONED_TABLE, spark.range(3))
    snapshot_before = Warehouse(spark, warehouse.root)
    warehouse.publish()
    snapshot_after = Warehouse(spark, warehouse.root)
    assert (
        ids(snapshot_before, UNPARTITIONED_TABLE),
        ids(snapshot_before, PARTITIONED_TABLE),
    ) == ([], [])
    assert (
        ids(snapshot_after, UNPARTITIONED_TABLE),
        ids(snapshot_after, PARTITIONED_TABLE),
    ) == ([0, 1], [0, 1, 2])


def test_publish_fails_on_concurrent_write_conflict(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    warehouse.publish()
    with pytest.raises(FileExistsError):
        concurrent_writer.publish()


def test_table_can_be_overwritten_by_query_that_reads_it(spark, warehouse):
    warehouse.append(UNPARTITIONED_TABLE, spark.range(3))
    warehouse.replace(
        UNPARTITIONED_TABLE,
        warehouse.read(UNPARTITIONED_TABLE).selectExpr("id * 10 AS id"),
    )
    assert ids(warehouse, UNPARTITIONED_TABLE) == [0, 10, 20]


def test_partitions_are_read_and_overwritten_independently(spark, warehouse):
    warehouse.append(PARTITIONED_TABLE, spark.range(4))
    assert ids(warehouse, PARTITIONED_TABLE, ["a/1"]) == [1, 3]
    warehouse.replace_parts(PARTITIONED_TABLE, spark.range(7, 8))
    assert ids(warehouse, PARTITIONED_TABLE) == [0, 2, 7]
    warehouse.replace(PARTITIONED_TABLE, spark.range(0), ["a/0"])
    assert ids(warehouse, PARTITIONED_TABLE) == [7]


def test_attached_external_data_is_never_modified(spark, warehouse, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "given"))
    warehouse.attach(PARTITIONED_TABLE, str(tmp_path / "given"))
    assert ids(warehouse, PARTITIONED_TABLE, ["a/0"]) == [0, 1]
    warehouse.truncate(PARTITIONED_TABLE)
    warehouse.drop(PARTITIONED_TABLE, PARTITIONED_TABLE)
    warehouse.publish()
    assert spark.read.parquet(str(tmp_path / "given")).count() == 2
    with pytest.raises(LookupError):
        warehouse.read(PARTITIONED_TABLE)


def test_new_scd2_version_defaults_to_open_ended_and_not_deleted(spark):
    row = ("C1", "A1", parse_ts("2024-01-01 10:00"))
    input_df = create_small_df(
        spark,
        [row],
        "card_num string, account_num string, effective_from_dt timestamp_ntz",
    )
    assert_same_rows(CARDS.history.conform(input_df), [(*row, OPEN_END, 0)])
    with pytest.raises(ValueError, match="account_num"):
        CARDS.history.conform(input_df.drop("account_num"))


def test_rewritten_fact_table_is_partitioned_by_day(spark, odd_dir, tmp_path):
    counts_by_day = {
        row.trans_day: row.rows_after
        for row in fact_dedup_rewrite(spark, odd_dir, str(tmp_path)).collect()
    }
    day = date(2024, 3, 9)
    assert (
        Warehouse(spark, str(tmp_path / "warehouse")).read(TRANSACTIONS, [day]).count()
        == counts_by_day[day]
    )
    assert (
        fact_dedup_rewrite(spark, str(tmp_path / "warehouse"))
        .filter("rows_before <> rows_after")
        .isEmpty()
    )


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    spark, odd_dir, tmp_path
):
    fact_table = DELIVERED_TRANSACTIONS
    day = date(2024, 3, 9)
    original_rows = (
        take_over(spark, str(tmp_path), open_tables(spark, odd_dir))
        .read(fact_table)
        .collect()
    )
    warehouse = compact_transactions(spark, str(tmp_path))
    assert not warehouse.has_attached(fact_table)
    other_day_paths = set(warehouse.paths(fact_table)) - set(
        warehouse.paths(fact_table, [day])
    )

    late_row = ("late", parse_ts("2024-03-09 10:00"), *[None] * 5, date(2024, 3, 12))
    warehouse.append(fact_table, create_small_df(spark, [late_row], fact_table.ddl))
    warehouse.publish()
    compacted = compact_transactions(spark, str(tmp_path))
    assert len(compacted.paths(fact_table, [day])) == 1 and other_day_paths < set(
        compacted.paths(fact_table)
    )
    assert_same_rows(compacted.read(fact_table), [*original_rows, late_row])
    assert compact_transactions(spark, str(tmp_path)).version == compacted.version


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_run_in_parallel_raises_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_stale_folders_lists_only_superseded_paths(spark, warehouse):
    warehouse.append(UNPARTITIONED_TABLE, spark.range(1))
    warehouse.append(PARTITIONED_TABLE, spark.range(4))
    stale_paths = [
        *warehouse.paths(UNPARTITIONED_TABLE),
        *warehouse.paths(PARTITIONED_TABLE, ["a/1"]),
    ]
    warehouse.replace(UNPARTITIONED_TABLE, spark.range(2))
    warehouse.replace_parts(PARTITIONED_TABLE, spark.range(7, 8))
    warehouse.publish()
    warehouse.append(UNPARTITIONED_TABLE, spark.range(3))
    assert sorted(Warehouse(spark, warehouse.root).stale_folders()) == sorted(
        stale_paths
    )


def test_filesystem_calls_on_open_do_not_grow_with_version_count(
    spark, warehouse, monkeypatch
):
    calls = []
    original_locate = FileSystemClient._locate
    monkeypatch.setattr(
        FileSystemClient,
        "_locate",
        lambda fs, path: calls.append(path) or original_locate(fs, path),
    )
    monkeypatch.setattr(FileSystemClient, "entries", None)

    def count_calls_on_open(version: int) -> int:
        calls.clear()
        assert Warehouse(spark, warehouse.root).version == version
        return len(calls)

    baseline_calls = count_calls_on_open(1)
    versions_dir = Path(warehouse.root.removeprefix("file:"), "_versions")
    for version in range(2, 10_000):
        (versions_dir / f"{version:08d}.json").touch()
    warehouse.version = 9_999
    warehouse.publish()
    assert count_calls_on_open(10_000) == baseline_calls < 10


@pytest.mark.parametrize("pointer", [b"1", b"", b"99"])
def test_resolves_latest_version_with_stale_or_corrupt_pointer(
    spark, warehouse, pointer
):
    warehouse.publish()
    warehouse.publish()
    warehouse.files.write_bytes(
        f"{warehouse.root}/_versions/_latest", pointer, overwrite=True
    )
    assert Warehouse(spark, warehouse.root).version == 3


def test_compaction_limits_folders_per_partition_and_skips_large_folders(
    spark, warehouse
):
    warehouse.append(PARTITIONED_TABLE, spark.range(100, 20_000))
    large_folders = warehouse.paths(PARTITIONED_TABLE)
    for batch in range(8):
        warehouse.append(PARTITIONED_TABLE, spark.range(2 * batch, 2 * batch + 2))
        warehouse.merge_small_folders(PARTITIONED_TABLE, max_folders=3)
        assert len(warehouse.paths(PARTITIONED_TABLE, ["a/0"])) <= 3
    assert set(large_folders) < set(warehouse.paths(PARTITIONED_TABLE))
    assert ids(warehouse, PARTITIONED_TABLE) == [*range(16), *range(100, 20_000)]


def test_discard_deletes_only_materialized_results(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    [file_path, *_] = materialized_df.inputFiles()
    discard(materialized_df)
    FileSystemClient(spark).discard(str(tmp_path))
    assert not FileSystemClient(spark).exists(file_path) and tmp_path.exists()
