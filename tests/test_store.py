"""Tests for store guarantees: atomic commits, historical snapshots and merges by key."""

from types import SimpleNamespace

import pytest

from closebook.errors import ClosebookError, StoreError
from closebook.jobs.balances import load_balances
from closebook.plans import revenue
from closebook.sources.keyed_table import KeyedTable
from closebook.sources.scratch import scratch_folder
from closebook.sources.store import Store
from tests.support.tables import make_df, collect_sorted_rows, write_warehouse


def make_key_value_df(spark, *rows):
    values = ", ".join(map(str, rows))
    return spark.sql(f"VALUES {values} AS pairs(key, value)")


def test_multi_table_commit_is_atomic(spark, store, crash):
    store.write_tables(a=spark.range(1), b=spark.range(1))
    with crash():
        store.write_tables(a=spark.range(2), b=spark.range(2))
    with store.commit() as txn:
        txn.replace("a", spark.range(3))
        assert (store.read("a").count(), txn.read("a").count()) == (1, 3)
    assert (store.read("a").count(), store.read("b").count()) == (3, 1)
    assert store.snapshot(1).read("a").count() == 1


def test_new_reader_finds_latest_commit(spark, store):
    for number in range(1, 12):
        with store.commit() as txn:
            txn.notes["number"] = number
        assert Store(spark, store.location).snapshot().notes == {"number": number}


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(StoreError, match="Another job"), store.commit():
        Store(spark, store.location).write_table("a", spark.range(1))
    assert store.read("a").count() == 1
    with pytest.raises(StoreError, match="no table b"):
        store.read("b")


def test_merge_upserts_and_deletes_and_compaction_preserves_rows(spark, store):
    table = KeyedTable("t", key="key")
    base_df = spark.range(10, 20_000).selectExpr(
        "int(id) AS key", "string(id) AS value"
    )
    store.write_table(
        table.base,
        base_df.union(make_key_value_df(spark, (1, "a"), (2, "b"), (2, "b"), (3, "c"))),
    )
    with store.commit() as txn:
        table.merge(
            txn,
            make_key_value_df(spark, (2, "x"), (4, "d")),
            keys=make_key_value_df(spark, (3, ""), (2, "")),
        )
    with store.commit() as txn:
        table.merge(
            txn,
            make_key_value_df(spark, (3, "y"), (3, "y")),
            keys=make_key_value_df(spark, (4, "")),
        )
    expected = [(1, "a"), (2, "x"), (3, "y"), (3, "y")]
    assert collect_sorted_rows(table.read(txn).filter("key < 10")) == expected
    assert txn.tables[table.base] == store.snapshot(1).tables[table.base]

    with store.commit() as txn:
        table.fold(txn)
    assert collect_sorted_rows(store.read(table.base).filter("key < 10")) == expected


def test_oversized_deltas_are_compacted_into_base_table(spark, store):
    table = KeyedTable("t", key="key")
    store.write_table(table.base, make_key_value_df(spark, (1, "a")))
    for row in [(1, "b"), (2, "c")]:
        with store.commit() as txn:
            table.merge(txn, make_key_value_df(spark, row))
    assert collect_sorted_rows(store.read(table.base)) == [(1, "b")]
    assert collect_sorted_rows(table.read(txn)) == [(1, "b"), (2, "c")]


def test_balance_load_atomically_overwrites_only_its_date_partition(
    spark, store, crash
):
    def load_rows(*rows):
        load_balances(store, make_df(spark, "arr_balances", rows))

    def get_latest_balances():
        return collect_sorted_rows(
            revenue.latest_arr_balances(spark, store.location), "balance_date", "arr"
        )

    april = {"balance_date": "2026-04-30", "arr": 1}
    june = {"balance_date": "2026-06-30", "arr": 4}
    load_rows(april, april, {"arr": 2}, {"arr": 2})
    load_rows({"arr": 3})
    with crash():
        load_rows(june)
    assert get_latest_balances() == [("2026-05-31", 3)]
    load_rows(june)
    assert get_latest_balances() == [("2026-06-30", 4)]
    assert collect_sorted_rows(store.read("arr_balances"), "arr") == [
        (1,),
        (1,),
        (3,),
        (4,),
    ]


def test_partition_load_returns_totals_per_stored_date(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path, arr_balances=[{"arr": 5}, {"arr": -2}, {"ucid": None}]
    )
    assert collect_sorted_rows(revenue.arr_partition_load(spark, data_dir)) == [
        ("2026-05-31", 3, 1, 1, 3)
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///c/"}
    )
    assert scratch_folder(cluster_session).startswith("hdfs:///c/closebook-")
    with pytest.raises(ClosebookError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_folder_falls_back_to_temp_dir_in_local_mode():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(sparkContext=context, conf={})
    first = scratch_folder(local_session)
    second = scratch_folder(local_session)
    assert (
        first != second
        and len(checkpoint_dirs) == 2
        and first.startswith(checkpoint_dirs[-1])
    )
