"""Tests for loading CSV extracts. The malformed records are synthetic."""

import pytest

from closebook.errors import SchemaError
from closebook.plans.crm import crm_extract_load
from closebook.sources.extracts import DEAL_FIELDS
from tests.support.tables import collect_sorted_rows

HEADER = ",".join(DEAL_FIELDS)


def make_csv_record(**fields) -> str:
    return ",".join(str(fields.get(name, "")) for name in DEAL_FIELDS)


def load(spark, store, tmp_path, *files: list[str], line_end: str = "\n"):
    extract_dir = tmp_path / "extract"
    extract_dir.mkdir()
    for index, lines in enumerate(files):
        (extract_dir / f"part{index}.csv").write_bytes(
            line_end.join([*lines, ""]).encode()
        )
    return crm_extract_load(spark, str(extract_dir), output=store.location)


def test_preserves_text_and_distinguishes_null_from_empty_string(
    spark, store, tmp_path
):
    texts = [
        "",
        " padded\t",
        'a, "b"',
        "one\ntwo\r\nthree\r",
        "Ünï 株式",
        "\\N\\",
        "#1",
        "x" * 9000,
    ]
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts] + [""]
    lines = [
        make_csv_record(opportunity_id=n, lead_source=text)
        for n, text in enumerate(quoted)
    ]
    loaded = load(
        spark, store, tmp_path, [HEADER, *lines[:4]], [HEADER, *lines[4:]], [HEADER]
    )
    accepted = collect_sorted_rows(
        loaded.filter("accepted"), "opportunity_id", "lead_source"
    )
    assert accepted == list(enumerate([*texts, None]))


def test_parses_crlf_line_endings_and_preserves_precision(spark, store, tmp_path):
    line = make_csv_record(
        support_acv="-0.01", created_at="1970-01-01T01:00:00.000007+01:00"
    )
    loaded = load(spark, store, tmp_path, [HEADER, line], line_end="\r\n")
    assert collect_sorted_rows(loaded, "support_acv", "unix_micros(created_at)") == [
        (-0.01, 7)
    ]


def test_malformed_records_are_quarantined_with_full_raw_text(spark, store, tmp_path):
    malformed = [
        make_csv_record(
            opportunity_id=2,
            close_date="TBD",
            lead_source='"' + "long\nremark" * 900 + '"',
        ),
        make_csv_record(opportunity_id=3, alder_sl="lots"),
        make_csv_record(opportunity_id=4, close_date="2026-02-30"),
        make_csv_record(opportunity_id=5, is_deleted="maybe"),
        "6,too few",
    ]
    valid_record = make_csv_record(opportunity_id=1, stage="Closed Won")
    loaded = load(spark, store, tmp_path, [HEADER, *malformed, valid_record])
    assert collect_sorted_rows(
        loaded, "opportunity_id", "accepted", "stage", "lead_source"
    ) == [
        (1, True, "Closed Won", None),
        *((deal_id, False, None, None) for deal_id in range(2, 7)),
    ]
    quarantined = collect_sorted_rows(store.read("malformed_records"), "raw_record")
    assert [text.removesuffix("\n") for (text,) in quarantined] == malformed


@pytest.mark.parametrize(
    "header", [HEADER.replace("uoid,sfdc_opp_id", "sfdc_opp_id,uoid"), "a,b"]
)
def test_header_mismatch_raises_schema_error_with_file_name(
    spark, store, tmp_path, header
):
    with pytest.raises(SchemaError, match="part1.csv"):
        load(
            spark,
            store,
            tmp_path,
            [HEADER, make_csv_record(opportunity_id=1)],
            [header, make_csv_record()],
        )
    assert not store.snapshot().tables


def test_values_requiring_lossy_coercion_are_quarantined(spark, store, tmp_path):
    invalid_records = [
        make_csv_record(
            opportunity_id=1, alder_sl='"12,50"', uoid='""', stage=" padded "
        ),
        make_csv_record(opportunity_id=2, alder_sl="1.239"),
        make_csv_record(opportunity_id=3, created_at="2026"),
        make_csv_record(opportunity_id=4, created_at="2026-06-01 00:00:00.0000001"),
        make_csv_record(opportunity_id=5, close_date="2026-06-01 and so on"),
        make_csv_record(opportunity_id=6, account_id="1.5"),
        make_csv_record(opportunity_id=7, alder_sl="1" * 17),
    ]
    loaded = load(
        spark,
        store,
        tmp_path,
        [HEADER, *invalid_records, make_csv_record(alder_sl="1.2300")],
    )
    assert collect_sorted_rows(loaded.filter("accepted"), "alder_sl") == [(1.23,)]
    assert collect_sorted_rows(store.read("malformed_records"), "raw_record") == [
        (text,) for text in invalid_records
    ]
