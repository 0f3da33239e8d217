"""Tests for period locks and restatement: source precedence per month and upload revisions."""

import pytest

from closebook.errors import StoreError
from closebook.jobs import uploads
from closebook.periods import RUN_DATE
from closebook.plans import bookings
from tests.support.tables import add_file, make_df, collect_sorted_rows, write_warehouse

FIRST_UPLOAD = [
    {"upload_id": 1, "eom": f"2026-{month}-28", "total_acv_usd": 1}
    for month in (1, 2, 3, 4)
]
SECOND_UPLOAD = [
    {"upload_id": 2, "eom": f"2026-{month}-28", "total_acv_usd": 2} for month in (1, 3)
]
FUTURE_ONLY_UPLOAD = [{"upload_id": 3, "eom": "2026-07-31"}]


def ingest_uploads(spark, store, rows):
    return uploads.store_uploads(store, make_df(spark, "flash_rows", rows), RUN_DATE)


def test_empty_locked_month_does_not_fall_back_to_other_sources(spark, store, tmp_path):
    def compute_sources_by_month():
        bookings.unified_facts(spark, data_dir, output=store.location)
        return collect_sorted_rows(
            store.read("unified_facts"), "month(period)", "upload_id"
        )

    deals = [{"close_date": f"2026-0{month}-10"} for month in (2, 5)]
    data_dir = write_warehouse(
        tmp_path, flash_rows=FIRST_UPLOAD, crm_opportunities=deals, crm_accounts=[{}]
    )
    assert compute_sources_by_month() == [(1, 1), (2, 1), (3, 1), (4, 1), (5, None)]
    add_file(tmp_path, "flash_rows", SECOND_UPLOAD)
    assert compute_sources_by_month() == [(1, 2), (3, 2), (4, 1), (5, None)]


def test_reupload_with_same_row_count_but_different_content_is_rejected(spark, store):
    rows = [{"row_no": 3, "alder_sl": 100}, {"row_no": 4}]
    version = ingest_uploads(spark, store, rows).version
    resent_rows = [row | {"uploaded_on": "2026-06-16"} for row in reversed(rows)]
    assert ingest_uploads(spark, store, resent_rows).version == version
    for correction in ({"alder_sl": 250}, {"alder_cpi": 100}):
        with pytest.raises(StoreError, match="Upload 1 has changed"):
            ingest_uploads(spark, store, [{"row_no": 3, **correction}, rows[1]])
