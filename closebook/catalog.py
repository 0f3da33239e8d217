"""Business definitions: products, deal stages, sheet headers and fact table columns.

All schemas and generated expressions in the library derive from this module, so adding a
product or renaming a header only requires changing this file.
"""

from collections.abc import Iterable

# Products sold, in column order.
PRODUCTS = (
    "alder",
    "birch",
    "cedar",
    "dogwood",
    "elm",
    "fir",
    "ginkgo",
    "hazel",
    "ivy",
    "juniper",
    "kapok",
    "larch",
    "maple",
    "nutmeg",
    "olive",
)

# Products that Finance includes in the control totals for the open month.
CONTROL_PRODUCTS = (
    "alder",
    "birch",
    "ginkgo",
    "hazel",
    "ivy",
    "juniper",
    "nutmeg",
    "olive",
)

# Non-product amount columns included in a deal's total, keyed by short name.
SERVICES = {"advisory_services": "advisory_services_acv", "support": "support_acv"}

# Stage labels used by the CRM and by Finance's workbook.
WON_STAGES = ("Closed Won", "Stage 5 - Closed Won")
PENDING_STAGES = ("Stage 4 - Closed Pending", "6 - Closed/Pending")
LOST_STAGES = ("Closed Lost",)
BOOKED_STAGES = WON_STAGES + PENDING_STAGES

# CRM labels used to classify deals.
ENTERPRISE_TIERS = ("Tier 1", "Tier 2")
NEW_CUSTOMER_DEAL_TYPES = ("New Business",)
PARTNER_LEAD_FRAGMENT = "artner"
RESELLER_CHANNEL = "Solex"

# Maps legacy tier labels in older workbooks to their current names.
RETIRED_TIERS = {"Enterprise": "Tier 1/2", "Non-Enterprise": "Tier 3"}

REPORTING_CURRENCY = "USD"
SALES_AND_MARKETING = "Sales & Marketing"
DATA_SHEET = "2026 Data"


def get_amount_columns(products: Iterable[str]) -> tuple[str, ...]:
    """Return each product's sales-led and price-uplift columns, then services and support."""
    product_columns = (
        f"{product}_{suffix}" for product in products for suffix in ("sl", "cpi")
    )
    return (*product_columns, *SERVICES.values())


AMOUNTS = get_amount_columns(PRODUCTS)
USD_AMOUNTS = ("nacv_usd", "nacv_uplift_usd", "total_acv_usd", *AMOUNTS)

# Maps each column name to its header in Finance's workbook.
SHEET_HEADERS = {
    "ucid": "UCID",
    "account_name": "Account Name",
    "uoid": "UOID",
    "sfdc_opp_id": "SFDC Opportunity ID (18)",
    "eom": "EOM",
    "close_date": "Close Date",
    "geo": "GEO_ADJ",
    "tier": "Current Segment (Tier)",
    "enterprise_flag": "Enterprise vs. Non",
    "segment": "Segment",
    "fulfillment_channel": "Fulfillment Channel",
    "new_vs_existing": "New vs. Existing",
    "deal_type": "Type",
    "stage": "Stage",
    "nacv_usd": "NACV (converted)",
    "nacv_uplift_usd": "NACV Uplift (converted)",
    "total_acv_usd": "Total ACV",
    **{
        f"{product}_{suffix}": f"{product.capitalize()} {title}"
        for product in PRODUCTS
        for suffix, title in (("sl", "Sales Led"), ("cpi", "CPI"))
    },
    "advisory_services_acv": "Advisory Services Acv",
    "support_acv": "Support ACV",
    # These two headers don't follow the naming pattern in the workbook template.
    "birch_sl": "BirchSales Led",
    "kapok_cpi": "KAPOK CPI",
}

SHEET_COLUMNS = tuple(SHEET_HEADERS)
SHEET_DATE_COLUMNS = ("eom", "close_date")
DEAL_ATTRIBUTES = tuple(name for name in SHEET_COLUMNS if name not in USD_AMOUNTS)
SHEET_TEXT_COLUMNS = tuple(
    name for name in DEAL_ATTRIBUTES if name not in SHEET_DATE_COLUMNS
)

# Bookings fact columns common to all sources.
FACT_COLUMNS = (
    *DEAL_ATTRIBUTES,
    "is_closed_won",
    "is_closed_pending",
    *USD_AMOUNTS,
    "data_source",
)

# Additional columns on CRM-sourced facts.
FX_COLUMNS = ("fx_rate", "native_currency")
