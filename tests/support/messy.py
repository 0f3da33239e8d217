"""Generate a small synthetic warehouse with dirty but schema-valid data in every column."""

import random
from pathlib import Path

from closebook.catalog import AMOUNTS, BOOKED_STAGES, PRODUCTS, USD_AMOUNTS
from tests.support.tables import write_warehouse

GEOS = ["AMER", "AMER", "EMEA", "emea", "", " ", "#N/A", None]
CUSTOMERS = ["C1", "C1", "C1", "C2", "C3", "c3", "C4", "É5", "", None]
NAMES = [
    "Acme",
    " ACME\t",
    "Acne",
    "Ac",
    "a",
    "Bolt  Ltd",
    "bolt\xa0ltd",
    "Bölt Lt",
    " ",
    "",
    None,
]
DEAL_KEYS = ["D1", "D1", "D2", "d2", "D3", "D4", "D5", "", None]
STAGES = [
    *BOOKED_STAGES * 3,
    "closed won  ",
    " Closed Won",
    "Closed Won\n",
    "Closed Lost",
    None,
]
CURRENCIES = ["USD", "EUR", "EUR", "JPY", "eur", "", None]
DEPARTMENTS = [
    "Sales & Marketing",
    "Sales",
    "Field",
    "Brand",
    "Finance",
    "sales",
    "",
    None,
]
CENTS = [
    "0",
    "2.01",
    "-2.01",
    "100",
    "0.01",
    "99999.99",
    "100000",
    "1000000",
    "-500",
    None,
]
CELLS = [
    "0",
    "12.5",
    "-3",
    " 7\xa0",
    "1e3",
    ".5",
    "0.0000005",
    "1,000",
    "-",
    "nan",
    "1e12",
    "",
]
MONTHS = [
    "2024-12",
    "2025-04",
    "2025-05",
    "2025-06",
    "2026-03",
    "2026-04",
    "2026-05",
    "2026-06",
]
TIMESTAMPS = [
    f"2026-06-{day} {hour}"
    for day in (14, 15, 16)
    for hour in ("00:00:00", "23:59:59.5")
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def generate_rows(count: int, **column_values) -> list[dict]:
        return [
            {name: choice(values) for name, values in column_values.items()}
            for _ in range(count)
        ]

    def add_amounts(rows: list[dict], columns, values) -> list[dict]:
        return [
            row | {name: choice(values) for name in rng.sample(columns, 6)}
            for row in rows
        ]

    def add_ids_and_duplicates(rows: list[dict], id_column: str) -> list[dict]:
        keyed_rows = [{id_column: row_id, **row} for row_id, row in enumerate(rows)]
        return rng.sample(
            keyed_rows + keyed_rows[::3], len(keyed_rows) + len(keyed_rows[::3])
        )

    dates = [f"{month}-{day}" for month in MONTHS for day in ("01", "15", "30")] + [
        "2026-05-31"
    ]
    deal_values = {
        "account_id": [1, 1, 1, *range(1, 28), None],
        "uoid": DEAL_KEYS,
        "sfdc_opp_id": DEAL_KEYS,
        "close_date": [*dates, *dates[-4:] * 3, "2026-08-31", "2026-09-01", None],
        "stage": STAGES,
        "deal_type": [
            "New Business",
            "NEW BUSINESS ",
            " New Business",
            "Renewal",
            None,
        ],
        "via_reseller": [True, False, False, None],
        "lead_source": ["PARTNER", "a\npartner", 'x, "y"', "", None],
        "currency": CURRENCIES,
        "is_deleted": [False] * 6 + [True, None],
        "booking_team": ["North", "South", "north", None],
        "modified_at": TIMESTAMPS,
    }
    decision_values = {
        "opportunity_id": [*range(170), None],
        "decided_at": TIMESTAMPS[:2],
    }
    approval_values = {"approved_acv_usd": CENTS}
    overwrite_values = {
        "geo": [*GEOS, None, None],
        "segment": ["\u2003Core ", "core", " ", None],
        "new_vs_existing": ["New", "", None],
        "excluded": [True, False, False, None],
    }
    sheet_values = {
        "source_file": ["a.xlsx", "B.xlsx"],
        "ucid": CUSTOMERS,
        "account_name": NAMES,
        "uoid": DEAL_KEYS,
        "sfdc_opp_id": [*DEAL_KEYS, "D9"],
        "close_date": [
            "2026-5-3",
            "5/3/2026",
            "2026-02-30",
            "6/1/2026 0:00",
            " ",
            None,
        ],
        "geo": GEOS,
        "tier": ["Enterprise", " Non-Enterprise", "Tier 1", " ", None],
        "enterprise_flag": ["Enterprise", None],
        "segment": ["Core", "CPI", None],
        "fulfillment_channel": ["#N/A", "Direct", None],
        "new_vs_existing": ["New", " ", None],
        "stage": STAGES,
        "total_acv_usd": CELLS,
        "uploaded_on": ["2026-06-15", "2026-05-20"],
    }
    flash_rows = [
        *generate_rows(
            90, upload_id=[1], eom=[*dates[:18], "TBD", None], **sheet_values
        ),
        *generate_rows(
            60,
            upload_id=[5],
            eom=["2026-03-31 00:00:00", "5/31/2026", "2026-06-30"],
            **sheet_values,
        ),
        *generate_rows(
            20, upload_id=[7], eom=["2025-04-30", "2025-06-15"], **sheet_values
        ),
        *generate_rows(6, upload_id=[0, 9], eom=["2027-01-31"], **sheet_values),
    ]
    flash_rows = add_amounts(flash_rows, USD_AMOUNTS, CELLS)
    flash_rows += [*flash_rows[::9], {"stage": "", "eom": None}]
    changes = generate_rows(
        150,
        **deal_values,
        opportunity_id=[1] * 40 + [*range(120, 170)],
        published_at=TIMESTAMPS,
    )
    expense_lines = generate_rows(
        120,
        posting_date=[*dates, None],
        entered_at=[
            "2026-05-31 23:59:59",
            "2026-06-01 00:00:00",
            "2025-01-01 00:00:00",
        ],
        department=DEPARTMENTS,
        gl_account=["6000", "", None],
        amount_usd=CENTS,
    )
    return {
        "crm_accounts": generate_rows(
            25,
            ucid=[*CUSTOMERS, *(f"K{n}" for n in range(20))],
            account_name=[*NAMES, *(f"Firm {n**3}" for n in range(20))],
            geo=GEOS,
            tier=["Tier 1", "tier 2 ", " Tier 1", "Tier 3", None],
            parent_account_id=[*range(1, 28), None],
        ),
        "crm_opportunities": add_amounts(
            generate_rows(160, **deal_values), AMOUNTS, CENTS
        ),
        "crm_opportunity_changes": add_ids_and_duplicates(
            add_amounts(changes, AMOUNTS, CENTS), "change_id"
        ),
        "crm_nacv": generate_rows(
            250,
            opportunity_id=[*range(170), None],
            period_number=[1, 1, 2, None],
            nacv=CENTS,
            uplift=CENTS,
        ),
        "fx_rates": generate_rows(
            70,
            currency=CURRENCIES,
            start_date=[*dates, *dates[:-1:3] * 3, "2027-01-01", None],
            rate=["2", "0.8", "3", "156.376829", "0", "-2", None],
            loaded_at=TIMESTAMPS[:2],
        ),
        "flash_rows": [
            row | {"row_no": row_no} for row_no, row in enumerate(flash_rows, start=3)
        ],
        "arr_balances": generate_rows(
            300,
            ucid=CUSTOMERS,
            balance_date=[*dates[2:-4:3] * 4, "2026-05-15", "2025-05-01"],
            subscription_id=[1, 2, 3, None],
            product=["alder", "birch", "Alder", None],
            geo=GEOS,
            arr=[*CENTS, "-3000000"],
        )
        + [{"ucid": None, "balance_date": "2025-12-31"}],
        "hr_employees": generate_rows(
            40,
            manager_id=[*range(1, 43), None],
            department=DEPARTMENTS,
            geo=GEOS,
            hire_date=[*dates, "1999-12-31", None],
            termination_date=[*dates, "9999-12-31", *[None] * 25],
        ),
        "expense_lines": add_ids_and_duplicates(expense_lines, "line_id"),
        "reported_figures": generate_rows(
            200,
            metric=["acv", "arr", "headcount", "grr", "nrr", "watch_arr", "other"],
            report_month=dates[-10:],
            geo=GEOS,
            ucid=CUSTOMERS,
            reported_value=["0", "1", "1", "0.5", "-3", None],
        ),
        "dimension_maps": [
            *generate_rows(
                14,
                map_name=["department"],
                child_name=DEPARTMENTS,
                parent_name=DEPARTMENTS,
            ),
            *generate_rows(
                16,
                map_name=["product"],
                child_name=PRODUCTS,
                parent_name=["b", "B", "", None],
            ),
            *generate_rows(
                4,
                map_name=["booking_team"],
                child_name=["North", None],
                parent_name=["x", "Y"],
            ),
        ],
        "finance_approvals": add_ids_and_duplicates(
            generate_rows(150, **decision_values, **approval_values), "decision_id"
        ),
        "finance_overwrites": add_ids_and_duplicates(
            generate_rows(200, **decision_values, **overwrite_values), "decision_id"
        ),
    }


def write_messy_warehouse(data_dir: Path, seed: int = 0) -> str:
    return write_warehouse(data_dir, **generate_messy_tables(seed))
