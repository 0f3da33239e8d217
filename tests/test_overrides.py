"""Tests for applying Finance overrides to live facts."""

from closebook.plans.crm import finance_overrides_merge
from tests.support.tables import collect_rows, collect_sorted_rows, write_warehouse


def test_applies_latest_overrides_with_audit_trail(spark, store, tmp_path):
    even_split_deal = {"alder_sl": 10, "fir_cpi": 10, "support_acv": 10}
    duplicate_rate_deal = even_split_deal | {"currency": "EUR"}
    data_dir = write_warehouse(
        tmp_path,
        crm_opportunities=[
            even_split_deal,
            even_split_deal,
            {"alder_sl": 5, "fir_cpi": -5},
            duplicate_rate_deal,
            duplicate_rate_deal,
        ],
        crm_accounts=[{}],
        fx_rates=[{"rate": 2}, {"rate": 2}],
    )
    spark.sql("""VALUES (1, DATE '2026-06-01', 999), (1, DATE '2026-06-02', 100),
                  (2, DATE '2026-06-01', 999), (2, DATE '2026-06-02', NULL),
                  (4, DATE '2026-06-01', 3), (77, DATE '2026-06-01', 1)
           AS log(opportunity_id, decided_at, approved_acv_usd)""").write.parquet(
        f"{data_dir}/amounts"
    )
    spark.sql(
        """VALUES (2, DATE '2026-06-01', 'EMEA', NULL), (3, DATE '2026-06-01', NULL, true)
           AS log(opportunity_id, decided_at, geo, excluded)"""
    ).write.parquet(f"{data_dir}/overwrites")

    facts = finance_overrides_merge(
        spark,
        data_dir,
        f"{data_dir}/amounts",
        f"{data_dir}/overwrites",
        output=store.location,
    )

    columns = (
        "opportunity_id",
        "crm_acv_usd",
        "total_acv_usd",
        "alder_sl",
        "fir_cpi",
        "support_acv",
    )
    assert collect_sorted_rows(facts, *columns, "geo", "excluded", "overridden") == [
        (1, 30, 100, 33.33, 33.34, 33.33, "AMER", False, ["total_acv_usd"]),
        (2, 30, 30, 10, 10, 10, "EMEA", False, ["geo"]),
        (3, 0, 0, 0, 0, 0, "AMER", True, []),
        (4, 15, 3, 1, 1, 1, "AMER", False, ["total_acv_usd"]),
        (5, 15, 15, 5, 5, 5, "AMER", False, []),
        (5, 15, 15, 5, 5, 5, "AMER", False, []),
    ]
    assert collect_rows(store.read("unmatched_decisions"), "opportunity_id") == [(77,)]
