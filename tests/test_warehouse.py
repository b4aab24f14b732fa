"""Tests for warehouse commits, upserts and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull

from tests.support import local_path, rows, count_shuffles_with_column
from tillbook.operators.frames import literal_rows
from tillbook.schemas import Table
from tillbook.session import run_concurrently
from tillbook.sources import warehouse as warehouse_module
from tillbook.sources.scratch import materialize, new_scratch_path, scratch_scope
from tillbook.sources.warehouse import Transaction, Warehouse, WriteConflict

STOCK = Table("stock", "item bigint, units int", key=("item",))
STOCK_COPY = Table("stock_copy", STOCK.ddl)


def stock(tx, *items):
    return literal_rows(tx.spark, items, STOCK.ddl)


@pytest.fixture
def stocked(warehouse):
    with warehouse.transaction() as tx:
        tx.replace(STOCK, stock(tx, (1, 10), (2, 20), (3, 30)))
    return warehouse


def test_changes_are_visible_to_other_readers_only_after_commit(stocked):
    old_snapshot = stocked.snapshot()
    with stocked.transaction() as tx:
        tx.replace(STOCK, stock(tx, (9, 90)))
        assert rows(tx.read(STOCK)) == [(9, 90)]
        assert stocked.read(STOCK).count() == 3
    assert rows(stocked.read(STOCK)) == [(9, 90)]
    assert old_snapshot.read(STOCK).count() == 3


def test_failed_transaction_cleans_up_written_files(stocked):
    files_before = set(local_path(stocked.root).rglob("*"))
    with pytest.raises(KeyboardInterrupt), stocked.transaction() as tx:
        tx.replace(STOCK, stock(tx, (9, 90)))
        raise KeyboardInterrupt
    assert set(local_path(stocked.root).rglob("*")) == files_before


def test_concurrent_writes_to_same_table_raise_conflict_on_second_commit(
    spark, stocked
):
    with pytest.raises(WriteConflict), stocked.transaction() as slow_tx:
        slow_tx.replace(STOCK, stock(slow_tx, (8, 80)))
        with Warehouse(spark, str(stocked.root)).transaction() as fast_tx:
            fast_tx.replace(STOCK, stock(fast_tx, (9, 90)))
    assert rows(stocked.read(STOCK)) == [(9, 90)]


def test_concurrent_change_to_source_table_raises_conflict(stocked):
    with pytest.raises(WriteConflict), stocked.transaction() as slow_tx:
        slow_tx.replace(STOCK_COPY, slow_tx.read(STOCK))
        with stocked.transaction() as fast_tx:
            fast_tx.upsert(STOCK, stock(fast_tx, (9, 90)))
    assert not stocked.snapshot().has(STOCK_COPY)


def test_concurrent_writes_to_different_tables_both_commit(stocked):
    with stocked.transaction() as slow_tx:
        slow_tx.replace(STOCK_COPY, slow_tx.start.read(STOCK))
        with stocked.transaction() as fast_tx:
            fast_tx.upsert(STOCK, stock(fast_tx, (9, 90)))
        assert (
            stocked.superseded_folders(keep_versions=1)
            == slow_tx.start.folders[STOCK.name]
        )
    assert (stocked.read(STOCK_COPY).count(), stocked.read(STOCK).count()) == (3, 4)


@pytest.mark.parametrize("bucket_bytes", [2**20, 300])
def test_rebucketing_and_compaction_preserve_upserts(
    stocked, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(warehouse_module, "BUCKET_BYTES", bucket_bytes)
    for changes in (
        [(1, 11), (1, 12), (2, None)],
        [(4, 40), (3, None)],
        [(3, 31)],
        [(4, None)],
    ):
        with stocked.transaction() as tx:
            tx.upsert(STOCK, stock(tx, *changes), remove=isnull("units"))
    expected = [(1, 11), (1, 12), (3, 31)]
    assert rows(stocked.read(STOCK)) == expected
    with stocked.transaction() as tx:
        tx.compact(STOCK)
    assert rows(stocked.read(STOCK)) == expected
    assert stocked.snapshot().read_with_removed(STOCK).count() == 5


def test_small_upsert_rewrites_one_bucket_of_large_table(spark, stocked, monkeypatch):
    monkeypatch.setattr(warehouse_module, "BUCKET_BYTES", 10_000)
    with stocked.transaction() as tx:
        tx.upsert(STOCK, spark.range(20_000).selectExpr("id AS item", "0 AS units"))
        tx.spread(STOCK)
    old_paths = set(tx.folders[STOCK.name])
    with stocked.transaction() as tx:
        tx.upsert(STOCK, stock(tx, (7, 3)))
    assert len(old_paths) == len(tx.folders[STOCK.name]) > 4
    assert (
        stocked.superseded_folders(keep_versions=1).count(
            *old_paths - set(tx.folders[STOCK.name])
        )
        == 1
    )
    assert not any(
        path.startswith(tuple(stocked.superseded_folders(1)))
        for path in tx.folders[STOCK.name]
    )
    assert rows(stocked.read(STOCK).where("item = 7 OR units > 0")) == [(7, 3)]
    assert stocked.read(STOCK).count() == 20_000


def test_partition_paths_distinguish_null_from_empty_string(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "BUCKET_BYTES", 1000)
    table = Table(
        "places", "n int, state string", key=("state",), partition_by=("state",)
    )
    places = list(enumerate([None, "", "_", "007", "tx", "TX", "a/b=c"]))
    with warehouse.transaction() as tx:
        tx.replace(table, literal_rows(spark, places, table.ddl))
        tx.upsert(table, literal_rows(spark, places[:2], table.ddl))
    assert rows(warehouse.read(table)) == places


def test_superseded_folders_are_listed_but_not_deleted(spark, stocked):
    initial_paths = stocked.snapshot().folders[STOCK.name]
    for units in range(2):
        with stocked.transaction() as tx:
            tx.replace(STOCK, stock(tx, (1, units)))
            assert stocked.superseded_folders() == []
    reopened = Warehouse(spark, str(stocked.root))
    assert (reopened.version(), reopened.snapshot().tables) == (3, [STOCK])
    assert reopened.superseded_folders() == initial_paths
    assert local_path(initial_paths[0]).exists()


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="stock"):
        warehouse.read(STOCK)


def test_scratch_scope_cleans_up_files_from_worker_threads(spark):
    with scratch_scope(spark):
        (materialized_df,) = run_concurrently(
            spark, [lambda: materialize(spark.range(5))]
        )
        files = [local_path(file) for file in materialized_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_upsert_shuffles_unchanged_rows_only_to_compact_small_files(
    spark, stocked, large_batches, written_plans, monkeypatch
):
    monkeypatch.setattr(Transaction, "_buckets_needed", lambda *_: 2)
    monkeypatch.setattr("tillbook.operators.batches.MAX_BROADCAST_ROWS", 20)
    with stocked.transaction() as tx:
        tx.upsert(STOCK, spark.range(100).selectExpr("id AS item", "0 AS units"))
        for max_files, shuffles in ((100, 1), (0, 2)):
            monkeypatch.setattr(warehouse_module, "_FILES_PER_FOLDER", max_files)
            written_plans.clear()
            tx.upsert(
                STOCK,
                spark.range(0, 100, 2).selectExpr(
                    "id AS item", f"id + {shuffles} AS units"
                ),
            )
            assert count_shuffles_with_column("units", *written_plans) == shuffles
    assert rows(stocked.read(STOCK)) == [(n, 0 if n % 2 else n + 2) for n in range(100)]
