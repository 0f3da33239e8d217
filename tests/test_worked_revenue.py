"""Test the recurring revenue, headcount and expense reports against hand-calculated results."""

from closebook.plans import close, costs, revenue, streams
from tests.support.tables import collect_sorted_rows

MARCH, APRIL, MAY = (f"2026-0{month}-01" for month in (3, 4, 5))
SALES = "Sales & Marketing"

# Each customer's month-end ARR for March, April and May.
ARR_HISTORY = {
    "grows": (10, 15, 15),
    "shrinks": (20, 20, 12),
    "returns": (10, None, 3),
    "credited": (None, 7, -1),
}
BALANCES = [
    {"ucid": customer, "balance_date": balance_date, "arr": arr}
    for customer, amounts in ARR_HISTORY.items()
    for balance_date, arr in zip(("2026-03-31", "2026-04-30", "2026-05-31"), amounts)
    if arr
] + [{"ucid": "mid-month", "balance_date": "2026-05-15", "arr": 99}]

DEPARTMENT_HIERARCHY = [
    {"map_name": "department", "child_name": child, "parent_name": parent}
    for child, parent in [
        ("Field", "Sales"),
        ("Field", SALES),
        ("Sales", SALES),
        (SALES, None),
    ]
]
LEDGER = [
    *[{"line_id": 10, "department": "Field", "gl_account": "Travel", "amount_usd": 8}]
    * 2,
    {"department": "Sales", "amount_usd": -3, "entered_at": "2026-06-01 00:00:00"},
    {"department": "Legal", "amount_usd": 50},
    {"department": "Field", "amount_usd": 70, "posting_date": None},
]
STAFF = [
    {"geo": "AMER", "department": "Field", "hire_date": "2026-04-30"},
    {
        "geo": "AMER",
        "department": "Field",
        "hire_date": APRIL,
        "termination_date": "2026-04-30",
    },
    {"geo": "EMEA", "hire_date": "2026-05-02", "termination_date": "2026-05-30"},
    {"geo": "EMEA", "hire_date": None},
    {"hire_date": "2026-05-31"},
]


def test_arr_walk_assigns_each_change_to_one_category(run):
    # Columns after the period: opening, new, returning, expansion, contraction, churn, closing.
    assert collect_sorted_rows(run(revenue.arr_walk, arr_balances=BALANCES)) == [
        (APRIL, 40, 7, 0, 5, 0, -10, 42),
        (MAY, 42, 0, 3, 0, -8, -7, 30),
    ]


def test_arr_cohorts_include_returning_customers_and_fully_churned_cohorts(run):
    assert collect_sorted_rows(run(revenue.arr_cohorts, arr_balances=BALANCES)) == [
        (MARCH, MARCH, 0, 3, 40, 1),
        (MARCH, APRIL, 1, 2, 35, 0.875),
        (MARCH, MAY, 2, 3, 30, 0.75),
        (APRIL, APRIL, 0, 1, 7, 1),
        (APRIL, MAY, 1, 0, 0, 0),
    ]


def test_arr_momentum_compares_only_with_months_that_have_balances(run):
    balances = [
        {"product": "fir", "arr": 8, "balance_date": "2025-05-31"},
        {"product": "fir", "arr": 9, "balance_date": "2026-04-30"},
        *[{"product": "fir", "arr": 5, "ucid": None}] * 2,
        {"arr": 2},
    ]
    momentum_df = run(revenue.arr_momentum, arr_balances=balances).filter(
        "year(period) = 2026"
    )
    assert collect_sorted_rows(momentum_df.drop("geo")) == [
        (APRIL, None, 0, None, None, None),
        (APRIL, "fir", 9, None, None, None),
        (MAY, None, 2, 2, 2, None),
        (MAY, "fir", 10, 1, 2, 0.25),
    ]


def test_arr_bands_have_inclusive_lower_bounds(run):
    amounts = [("a", 1), ("b", 99_999), ("c", 60_000), ("d", 1_000_000), ("e", 0)]
    balances = [
        {"ucid": customer, "arr": arr, "product": "fir"} for customer, arr in amounts
    ]
    balances.append({"ucid": "c", "arr": 40_000, "product": "elm"})
    assert collect_sorted_rows(
        run(revenue.customer_arr_bands, arr_balances=balances).drop("period")
    ) == [
        ("100k_to_1m", 1, 100_000, 100_000, 1),
        ("1m_plus", 1, 1_000_000, 1_000_000, 0),
        ("under_100k", 2, 100_000, 50_000, 0),
    ]


def test_headcount_is_measured_at_month_end(run):
    assert collect_sorted_rows(run(costs.headcount_monthly, hr_employees=STAFF)) == [
        (APRIL, "AMER", "Field", 2, 2, 0),
        (MAY, None, None, 1, 1, 0),
        (MAY, "AMER", "Field", 1, 0, 1),
    ]


def test_headcount_check_requires_exact_match_for_reported_months(run):
    reported_headcounts = [(None, 1), ("AMER", 1), ("AMER", 1), ("EMEA", 0)]
    figures = [
        {"metric": "headcount", "geo": geo, "reported_value": n}
        for geo, n in reported_headcounts
    ]
    figures.append({"metric": "headcount", "report_month": APRIL})
    assert collect_sorted_rows(
        run(close.check_headcount, hr_employees=STAFF, reported_figures=figures)
    ) == [
        (MAY, None, 1, 1, 0, True),
        (MAY, "AMER", 1, 2, -1, False),
        (MAY, "EMEA", None, 0, None, False),
    ]


def test_sales_expense_deduplicates_lines_and_hierarchy_paths(run):
    expense_df = run(
        costs.sm_expense_monthly,
        expense_lines=LEDGER,
        dimension_maps=DEPARTMENT_HIERARCHY,
    )
    assert collect_sorted_rows(expense_df) == [
        (MAY, None, 1, -3),
        (MAY, "Travel", 1, 8),
    ]


def test_expense_rolls_up_to_all_ancestor_departments(run):
    rollup_df = run(
        costs.department_expense_rollup,
        expense_lines=LEDGER,
        dimension_maps=DEPARTMENT_HIERARCHY,
    )
    assert collect_sorted_rows(rollup_df.drop("period")) == [
        ("Field", 8, 8, 1),
        ("Legal", 50, 50, 1),
        ("Sales", -3, 5, 2),
        (SALES, 0, 5, 2),
    ]


def test_expense_stream_deduplicates_postings_and_reports_late_entries(run):
    assert collect_sorted_rows(
        run(streams.stream_expense_postings, expense_lines=LEDGER)
    ) == [
        (None, "Field", 1, 70, 0),
        (MAY, "Field", 1, 8, 0),
        (MAY, "Legal", 1, 50, 0),
        (MAY, "Sales", 1, -3, -3),
    ]


def test_sales_efficiency_ratio_is_null_when_expense_is_zero(run):
    efficiency_df = run(
        costs.sales_efficiency,
        flash_rows=[{"total_acv_usd": 20}, {"total_acv_usd": 10, "eom": "2026-04-30"}],
        expense_lines=LEDGER,
        hr_employees=STAFF,
        dimension_maps=DEPARTMENT_HIERARCHY,
    )
    assert collect_sorted_rows(efficiency_df)[26:] == [
        (MARCH, 0, 0, 0, None, None, None),
        (APRIL, 10, 0, 2, None, 5, None),
        (MAY, 20, 5, 1, 4, 20, 6),
    ]


def test_dimension_map_check_reports_fault_types(run):
    unused_mapping = {
        "map_name": "booking_team",
        "child_name": "North",
        "parent_name": "Field",
    }
    faults_df = run(
        close.dimension_map_check,
        expense_lines=LEDGER,
        dimension_maps=[*DEPARTMENT_HIERARCHY, unused_mapping],
    )
    assert collect_sorted_rows(
        faults_df.filter("map_name <> 'product'"), "child_name", "fault"
    ) == [
        ("Field", "several_parents"),
        ("Legal", "unmapped"),
        ("North", "unused"),
    ]
    assert (
        collect_sorted_rows(faults_df.filter("map_name = 'product'"), "fault")
        == [("unmapped",)] * 15
    )
