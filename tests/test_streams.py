"""Tests that streams match their batch queries regardless of micro-batch boundaries or crashes."""

import os
import random
from datetime import date
from pathlib import Path

import pytest

from closebook.errors import StoreError
from closebook.plans import streams
from closebook.plans.definitions import build_query
from closebook.sources.warehouse import Warehouse
from closebook.streaming import ledgers, uploads
from tests.support.compare import assert_same_table, run_sql
from tests.support.messy import generate_messy_tables
from tests.support.tables import add_file, collect_sorted_rows, write_warehouse

SOURCE_TABLES = {
    streams.stream_flash_restatement: "flash_rows",
    streams.stream_opportunity_upsert: "crm_opportunity_changes",
    streams.stream_live_bookings: "crm_opportunity_changes",
    streams.stream_locked_period_alerts: "crm_opportunity_changes",
    streams.stream_daily_stage_moves: "crm_opportunity_changes",
    streams.stream_arr_refresh: "arr_balances",
    streams.stream_expense_postings: "expense_lines",
}


def remove_checkpoint_commit(store, batch_id: int) -> None:
    """Simulate a crash between a batch's store commit and its checkpoint commit."""
    (commits_dir,) = Path(store.location).glob("checkpoints/*/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("stream", SOURCE_TABLES)
def test_matches_batch_despite_reordering_crashes_and_replays(
    spark, store, tmp_path, crash, stream
):
    tables = generate_messy_tables(seed=1)
    source_table = SOURCE_TABLES[stream]
    rows = random.Random(0).sample(tables[source_table], len(tables[source_table]))
    data_dir = write_warehouse(tmp_path, **tables | {source_table: rows[0::3]})
    stream(spark, data_dir, output=store.location)

    add_file(tmp_path, source_table, rows[1::3])
    with crash():
        stream(spark, data_dir, output=store.location)
    stream(spark, data_dir, output=store.location)

    remove_checkpoint_commit(store, 1)
    add_file(tmp_path, source_table, rows[2::3])
    result_df = stream(spark, data_dir, output=store.location)

    assert_same_table(result_df, run_sql(build_query(stream.__name__), data_dir))


def test_running_arr_refresh_advances_to_newer_date_and_ignores_older(
    spark, store, tmp_path
):
    stream_df = Warehouse(spark, write_warehouse(tmp_path)).stream("arr_balances")
    query = ledgers.start_arr_refresh(stream_df, store, every="100 milliseconds")

    def ingest_balance(balance_date: str, geo: str) -> list[tuple]:
        add_file(tmp_path, "arr_balances", [{"balance_date": balance_date, "geo": geo}])
        query.processAllAvailable()
        return collect_sorted_rows(
            store.read("arr_totals"), "geo", "n_rows", "n_customers"
        )

    try:
        assert ingest_balance("2026-04-30", "AMER") == [("AMER", 1, 1)]
        assert ingest_balance("2026-05-31", "EMEA") == [("EMEA", 1, 1)]
        assert ingest_balance("2026-04-30", "APAC") == [("EMEA", 1, 1)]
        assert ingest_balance("2026-05-31", "EMEA") == [("EMEA", 2, 1)]
    finally:
        query.stop()


def test_store_with_missing_checkpoint_is_rejected(spark, store, tmp_path):
    with store.commit() as txn:
        txn.notes["restatement_batch"] = 3
    stream_df = Warehouse(spark, write_warehouse(tmp_path)).stream("flash_rows")
    with pytest.raises(StoreError, match="is gone"):
        uploads.start_restatement(stream_df, store, date(2026, 6, 15))


def test_live_bookings_are_recomputed_on_new_month_or_fx_rates(spark, store, tmp_path):
    def compute_won_usd(run_date: date) -> list[tuple]:
        totals_df = streams.stream_live_bookings(
            spark, data_dir, run_date, output=store.location
        )
        return collect_sorted_rows(totals_df, "won_acv_usd")

    slipped_deal = {"close_date": "2026-07-02", "currency": "EUR", "alder_sl": 8}
    data_dir = write_warehouse(
        tmp_path,
        crm_accounts=[{}],
        crm_opportunities=[{"alder_sl": 1}, {"alder_sl": 2}],
        crm_opportunity_changes=[slipped_deal],
    )
    assert compute_won_usd(date(2026, 6, 30)) == [(2,)]
    assert compute_won_usd(date(2026, 7, 1)) == [(8,)]
    add_file(tmp_path, "fx_rates", [{"start_date": "2026-07-01", "rate": 2}])
    assert compute_won_usd(date(2026, 7, 1)) == [(4,)]


def test_new_file_with_old_modification_time_is_processed(spark, store, tmp_path):
    data_dir = write_warehouse(tmp_path, arr_balances=[{}])
    streams.stream_arr_refresh(spark, data_dir, output=store.location)
    os.utime(add_file(tmp_path, "arr_balances", [{}]), (1e9, 1e9))
    totals_df = streams.stream_arr_refresh(spark, data_dir, output=store.location)
    assert collect_sorted_rows(totals_df, "n_rows") == [(2,)]
