"""Inputs shared by the pre- and post-delivery states are read once and never go stale."""

import pytest

from closebook.books import Books
from closebook.catalog import SALES_AND_MARKETING
from closebook.jobs import dashboard
from closebook.jobs.balances import load_balances
from closebook.operators.arr import arr_momentum
from closebook.plans import close, revenue
from closebook.sources.scratch import workspace
from tests.support.metrics import steps_run
from tests.support.tables import add_file, make_df, collect_sorted_rows, write_warehouse
from tests.support.xlsx import make_deal_workbook

# All customers, deals and amounts here are synthetic test data.
BALANCE_HISTORY = [
    {"balance_date": day, "ucid": ucid, "geo": geo, "product": product, "arr": arr}
    for n, day in enumerate(("2024-04-30", "2025-04-30", "2025-05-31", "2026-04-15"))
    for ucid, geo, product, arr in (
        ("C1", "AMER", "fir", 10 + n),
        ("C1", "AMER", "fir", 10 + n),
        ("C2", None, None, 8 - 3 * n),
        ("C3", "EMEA", "oak", None),
        (None, "EMEA", f"only on {day}", 5),
    )
]


def write_input_files(
    tmp_path, balances: list[dict], sheet_rows: list[dict]
) -> tuple[str, str]:
    (upload_dir := tmp_path / "uploads" / "9").mkdir(parents=True)
    (upload_dir / "1__2026-06-15__flash.xlsx").write_bytes(
        make_deal_workbook(sheet_rows)
    )
    add_file(tmp_path / "balances", "arr_balances", balances)
    return str(tmp_path / "balances"), str(tmp_path / "uploads")


def test_unchanged_inputs_are_scanned_for_only_one_state(
    spark, store, settings, tmp_path
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    data_dir = write_warehouse(
        tmp_path,
        flash_rows=[{"eom": "2026-04-30"}],
        crm_accounts=[{}],
        crm_opportunities=[{}, {"close_date": "2026-05-10"}],
        crm_nacv=[{"nacv": 1}],
        expense_lines=[{"department": "Sales", "amount_usd": 1}],
        arr_balances=[{"balance_date": "2026-04-30", "arr": 1}] * 100,
    )
    revenue.arr_partition_load(spark, data_dir, store.location)
    input_dirs = write_input_files(tmp_path, [{"arr": 1}], [{}])
    with steps_run(spark) as steps:
        close.deliveries_to_dashboard(spark, data_dir, *input_dirs, store.location)
    for table in ("crm_opportunities", "crm_nacv", "expense_lines"):
        assert sum(f"{table}.parquet" in step.description for step in steps) == 1, table
    # The balance history is aggregated once by product and once by customer.
    assert (
        200
        <= sum(step.rows for step in steps if "data/arr_balances" in step.description)
        < 300
    )


@pytest.mark.parametrize(
    ("is_history_stored", "days"),
    [
        pytest.param(True, ["2026-05-31"], id="a new month"),
        pytest.param(True, ["2025-04-30"], id="an old date restated"),
        pytest.param(
            True, ["2026-04-30", "2025-05-02"], id="other days of known months"
        ),
        pytest.param(True, [], id="an empty delivery"),
        pytest.param(False, ["2025-04-30"], id="the first balances of a store"),
        pytest.param(False, [], id="no balances left"),
    ],
)
def test_incremental_totals_match_full_recompute(
    spark, store, tmp_path, is_history_stored, days
):
    books = Books(spark, write_warehouse(tmp_path, arr_balances=BALANCE_HISTORY))
    if is_history_stored:
        load_balances(store, books.balances)
    rows = [
        {"arr": 7},
        {"arr": 7},
        {"ucid": "C2", "arr": -1},
        {"ucid": None, "geo": "APAC"},
    ]
    delivery = [row | {"balance_date": day} for day in days for row in rows]
    with workspace(spark) as materialize:
        books_before = books.reading(store)
        totals = dashboard.compute_totals(books_before, materialize)
        load_balances(store, make_df(spark, "arr_balances", delivery))
        books_after = books.reading(store)
        updated = dashboard.update_totals(
            totals, books_before, books_after, materialize
        )
        momentum = arr_momentum(updated.product_arr, books_after.balance_months)
        assert collect_sorted_rows(momentum) == collect_sorted_rows(
            arr_momentum(books_after.balances, books_after.balance_months)
        )
        assert collect_sorted_rows(updated.retention) == collect_sorted_rows(
            dashboard.compute_totals(books_after, materialize).retention
        )


@pytest.mark.parametrize("last_locked", ["2026-04-30", "2026-05-31", "2026-07-31"])
def test_delivery_output_matches_close_and_refresh_on_edge_cases(
    spark, store, settings, tmp_path, last_locked
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    null_cases = [
        {"account_id": None},
        {"is_deleted": None},
        {"stage": None},
        {"currency": None},
    ]
    deals = [
        {"close_date": day, "alder_sl": 10} | fields
        for day in (None, *(f"2026-0{month}-10" for month in range(2, 10)))
        for fields in ({}, {"currency": "EUR"}, {"opportunity_id": 1}, *null_cases)
    ]
    data_dir = write_warehouse(
        tmp_path,
        flash_rows=[
            {"eom": "2026-03-31"},
            {"eom": last_locked, "uploaded_on": last_locked},
        ],
        crm_accounts=[{}],
        crm_opportunities=deals,
        crm_nacv=[
            {"opportunity_id": deal_id, "period_number": period, "nacv": nacv}
            for deal_id in (None, *range(1, len(deals), 2))
            for period, nacv in ((1, 3), (1, 4), (1, None), (2, 50), (None, 60))
        ],
        fx_rates=[{"rate": 2}, {"rate": 4}],
        arr_balances=BALANCE_HISTORY,
        hr_employees=[{"department": SALES_AND_MARKETING}, {}, {"hire_date": None}],
        expense_lines=[
            {"line_id": 1, "department": SALES_AND_MARKETING, "amount_usd": 6}
        ]
        * 2,
    )
    revenue.arr_partition_load(spark, data_dir, store.location)
    balances = [{"arr": 9}, {"balance_date": "2025-04-30", "arr": 2}]
    input_dirs = write_input_files(
        tmp_path, balances, [{"geo": "AMER", "total_acv_usd": 40}]
    )
    close.deliveries_to_dashboard(spark, data_dir, *input_dirs, store.location)
    delivery_snapshot = store.snapshot()

    close.monthly_close(spark, data_dir, output=store.location)
    close.dashboard_refresh(spark, data_dir, output=store.location)
    tabs = [table for table in delivery_snapshot.tables if table.startswith("tab_")]
    for table in (
        *tabs,
        "headlines",
        "unified_facts",
        "validation_log",
        "close_summary",
    ):
        assert collect_sorted_rows(
            delivery_snapshot.read(table)
        ) == collect_sorted_rows(store.read(table)), table
