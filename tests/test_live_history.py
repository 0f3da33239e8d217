"""Tests for backfilling and incrementally refreshing the stored live facts."""

from datetime import date

from closebook.jobs.live_history import FACTS_TABLE, backfill, merge_batch, refresh
from closebook.periods import RUN_DATE
from tests.support.tables import crm, make_df, collect_sorted_rows


def make_monthly_deals(amount: int, months=(3, 4, 5)) -> list[dict]:
    return [
        {"opportunity_id": month, "close_date": f"2026-0{month}-10", "alder_sl": amount}
        for month in months
    ]


def read_stored_facts(store) -> list[tuple]:
    return collect_sorted_rows(
        FACTS_TABLE.read(store.snapshot()),
        "opportunity_id",
        "month(period)",
        "alder_sl",
    )


def make_changes_df(spark, *rows):
    return make_df(spark, "crm_opportunity_changes", rows)


def test_backfill_overwrites_only_months_in_range_including_empty_ones(spark, store):
    backfill(store, crm(spark, make_monthly_deals(1)), RUN_DATE)
    updated_tables = crm(spark, make_monthly_deals(2, months=(3, 5)))
    backfill(store, updated_tables, RUN_DATE, date(2026, 4, 1), date(2026, 5, 1))
    assert read_stored_facts(store) == [(3, 3, 1), (5, 5, 2)]


def test_batched_backfill_resumes_from_last_commit(spark, store, crash):
    with crash(2):
        backfill(
            store, crm(spark, make_monthly_deals(1)), RUN_DATE, months_per_commit=2
        )
    assert read_stored_facts(store) == [(3, 3, 1), (4, 4, 1)]
    backfill(store, crm(spark, make_monthly_deals(2)), RUN_DATE, months_per_commit=2)
    assert read_stored_facts(store) == [(3, 3, 1), (4, 4, 1), (5, 5, 2)]
    assert "backfill" not in store.snapshot().notes


def test_merge_applies_inserts_updates_and_deletes_exactly_once(spark, store, crash):
    tables = crm(spark, make_monthly_deals(1), rates=[{"rate": 2}])
    backfill(store, tables, RUN_DATE)
    batch = make_changes_df(
        spark,
        {"opportunity_id": 3, "currency": "EUR", "alder_sl": 8},
        {"opportunity_id": 4, "is_deleted": True},
        {"opportunity_id": 5, "alder_sl": 99, "modified_at": "2026-01-01 00:00:00"},
        {"opportunity_id": 6, "alder_sl": 6},
    )
    with crash():
        merge_batch(store, tables, batch, "monday", RUN_DATE)
    assert read_stored_facts(store) == [(3, 3, 1), (4, 4, 1), (5, 5, 1)]

    for batch_id in ("monday", "monday", "resent"):
        merge_batch(store, tables, batch, batch_id, RUN_DATE)
    expected = [(3, 6, 4), (5, 5, 1), (6, 6, 6)]
    assert read_stored_facts(store) == expected
    assert store.snapshot().notes["merged_batches"] == ["monday", "resent"]

    backfill(store, tables, RUN_DATE, date(2026, 3, 1), date(2026, 4, 1))
    assert read_stored_facts(store) == expected


def test_refresh_resumes_from_last_merged_batch(spark, store, crash):
    tables = crm(spark, make_monthly_deals(1, months=(5,)))
    backfill(store, tables, RUN_DATE)
    publish_times = {7: "2026-06-20 00:00:00", 8: "2026-06-22 00:00:00"}
    feed = make_changes_df(
        spark,
        *({"opportunity_id": n, "published_at": ts} for n, ts in publish_times.items()),
    )
    with crash(2):
        refresh(store, tables, feed, RUN_DATE)
    assert read_stored_facts(store) == [(5, 5, 1), (7, 6, 0)]

    refresh(store, tables, feed, RUN_DATE, batches=1)
    version = store.snapshot().version
    refresh(store, tables, feed, RUN_DATE)
    assert read_stored_facts(store) == [(5, 5, 1), (7, 6, 0), (8, 6, 0)]
    assert store.snapshot().version == version


def test_refresh_loads_unchanged_deals_when_horizon_advances(spark, store):
    tables = crm(spark, make_monthly_deals(1, months=(8, 9)))
    refresh(store, tables, make_changes_df(spark), RUN_DATE)
    assert read_stored_facts(store) == [(8, 8, 1)]
    refresh(store, tables, make_changes_df(spark), date(2026, 7, 1))
    assert read_stored_facts(store) == [(8, 8, 1), (9, 9, 1)]


def test_late_arriving_changes_are_merged(spark, store):
    tables = crm(spark, make_monthly_deals(1, months=(5,)))
    first_change = {"opportunity_id": 7, "published_at": "2026-06-22 00:00:00"}
    refresh(store, tables, make_changes_df(spark, first_change), RUN_DATE)
    same_ts_change = first_change | {"opportunity_id": 8}
    late_change = {
        "opportunity_id": 5,
        "alder_sl": 9,
        "published_at": "2026-06-17 00:00:00",
    }
    refresh(
        store,
        tables,
        make_changes_df(spark, first_change, same_ts_change, late_change),
        RUN_DATE,
    )
    assert read_stored_facts(store) == [(5, 6, 9), (7, 6, 0), (8, 6, 0)]
