"""Tests for workbook ingestion, from input folder to reports. Corrupt files are synthetic."""

import os
import time
from datetime import UTC, date, datetime

import pytest

from closebook.catalog import DATA_SHEET, FACT_COLUMNS, SHEET_HEADERS
from closebook.errors import SchemaError
from closebook.operators.workbooks import schema_check, staged_rows
from closebook.periods import RUN_DATE
from closebook.plans import streams, workbooks
from closebook.sources.workbooks import ROWS_PER_BATCH, decode
from closebook.streaming import uploads
from tests.support.tables import (
    make_df,
    collect_rows,
    collect_sorted_rows,
    write_warehouse,
)
from tests.support.xlsx import (
    RawCell,
    make_deal_sheet,
    make_deal_workbook,
    make_sheet_xml,
    make_workbook,
)

VALID_WORKBOOK = make_deal_workbook([{"uoid": "U1", "total_acv_usd": 10}])
MISSPELT_HEADERS = SHEET_HEADERS | {"ucid": "ucid", "kapok_cpi": "Kapok CPI"}
INVALID_WORKBOOKS = {
    "cut.xlsx": VALID_WORKBOOK[:-40],
    "renamed.xlsx": make_workbook(
        {"Summary": make_sheet_xml([]), "2026 data": make_deal_sheet([{}])}
    ),
    "headers.xlsx": make_deal_workbook([{}], MISSPELT_HEADERS),
}


def decoded(spark, *files: bytes, **options):
    return decode(
        make_df(spark, "flash_workbooks", [{"file_bytes": f} for f in files]), **options
    )


def write_folder(tmp_path, files: dict[str, bytes]) -> str:
    folder = tmp_path / "inbox"
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def test_all_cell_types_are_parsed_as_strings(spark):
    cell_cases = {
        "ucid": (30000001, "30000001"),
        "account_name": (RawCell('t="s"', "<v>1</v>"), " Bold & plain\r"),
        "uoid": (RawCell('t="str"', "<f>A1</f><v>U1</v>"), "U1"),
        "sfdc_opp_id": ("0", "0"),
        "eom": (RawCell('s="1"', "<v>46173</v>"), "2026-05-31 00:00:00"),
        "close_date": (RawCell('s="2"', "<v>46173.75</v>"), "2026-05-31 18:00:00"),
        "geo": (0.0, None),
        "tier": (False, None),
        "enterprise_flag": (True, "1"),
        "segment": (RawCell('t="s"', "<v>0</v>"), None),
        "fulfillment_channel": (RawCell('t="e"', "<v>#N/A</v>"), "#N/A"),
        "deal_type": (RawCell('t="d"', "<v>2026-05-31</v>"), "2026-05-31 00:00:00"),
        "alder_sl": (RawCell('s="3"', "<f>B1</f><v>1.5E+3</v>"), "1.5E+3"),
        "alder_cpi": (0, "0"),
        "birch_sl": (False, "0"),
        "birch_cpi": (RawCell('s="1"', ""), None),
        "cedar_sl": (RawCell('s="1"', "<v>1e15</v>"), "#VALUE!"),
    }
    rich_text = (
        "<r><t> Bold &amp;</t></r><r><t> plain_x000D_</t></r><rPh><t>hint</t></rPh>"
    )
    sheet = make_deal_sheet([{name: cell for name, (cell, _) in cell_cases.items()}])
    staged_df = staged_rows(
        decoded(spark, make_workbook({DATA_SHEET: sheet}, ["<t/>", rich_text]))
    )
    assert collect_rows(staged_df, *cell_cases) == [
        tuple(text for _, text in cell_cases.values())
    ]


def test_parses_1904_date_system(spark):
    sheet = make_deal_sheet([{"eom": RawCell('s="1"', "<v>44711</v>")}])
    content = make_workbook({DATA_SHEET: sheet}, options='<workbookPr date1904="1"/>')
    assert collect_rows(staged_rows(decoded(spark, content)), "eom") == [
        ("2026-05-31 00:00:00",)
    ]


def test_columns_are_mapped_per_file_using_rightmost_duplicate_header(spark, tmp_path):
    headers = {
        "old": "Stage",
        "note": "Notes",
        "gap": " ",
        **dict(reversed(SHEET_HEADERS.items())),
    }
    headers["stage"] = "\xa0Stage\n"
    note_only_row = {"note": "see below", "stage": None, "eom": None}
    reordered = make_deal_workbook(
        [None, note_only_row, {"old": "Closed Lost", "uoid": "U2"}], headers
    )
    assert collect_sorted_rows(
        staged_rows(decoded(spark, VALID_WORKBOOK, reordered)),
        "row_no",
        "uoid",
        "stage",
    ) == [
        (3, "U1", "Closed Won"),
        (5, "U2", "Closed Won"),
    ]

    data_dir = write_warehouse(tmp_path, flash_workbooks=[{"file_bytes": reordered}])
    fields = collect_sorted_rows(
        workbooks.workbook_field_map(spark, data_dir).drop("workbook_id")
    )
    assert fields[:3] == [
        (1, "Stage", "stage", "shadowed"),
        (2, "Notes", None, "extra"),
        (4, "Support ACV", "support_acv", "bound"),
    ]
    assert sum(binding == "bound" for *_, binding in fields) == len(SHEET_HEADERS)


def test_schema_check_reports_rejection_reasons(spark, tmp_path):
    files = [
        {"file_bytes": content}
        for content in (VALID_WORKBOOK, *INVALID_WORKBOOKS.values(), b"")
    ]
    data_dir = write_warehouse(tmp_path, flash_workbooks=files)
    assert collect_sorted_rows(
        workbooks.workbook_schema_check(spark, data_dir).drop("source_file")
    ) == [
        (1, "ok", [DATA_SHEET], []),
        (2, "unreadable", None, None),
        (3, "no_sheet", ["Summary", "2026 data"], None),
        (4, "missing_headers", [DATA_SHEET], ["KAPOK CPI", "UCID"]),
        (5, "unreadable", None, None),
    ]
    audit_df = workbooks.workbook_ingest_audit(spark, data_dir)
    assert collect_sorted_rows(audit_df, "workbook_id", "rows_out", "won_acv_usd")[
        :2
    ] == [(1, 1, 10), (2, 0, 0)]


@pytest.mark.parametrize("with_rows", [True, False])
def test_corruption_at_end_of_long_sheet_rejects_entire_workbook(spark, with_rows):
    n_deals = ROWS_PER_BATCH + 10
    sheet = make_deal_sheet([{"uoid": f"U{n}"} for n in range(n_deals)])
    valid_file = make_workbook({DATA_SHEET: sheet})
    corrupt_files = [
        make_workbook({DATA_SHEET: sheet[:-30]}),
        valid_file.replace(b">U8200<", b">X8200<"),
    ]
    decoded_df = decoded(spark, valid_file, *corrupt_files, with_rows=with_rows)
    assert collect_sorted_rows(schema_check(decoded_df), "status") == [
        ("ok",),
        ("unreadable",),
        ("unreadable",),
    ]
    assert staged_rows(decoded_df).count() == (n_deals if with_rows else 0)


def test_ingests_folder_and_logs_rejected_and_empty_workbooks(
    spark, store, tmp_path, caplog
):
    deals = [
        {"total_acv_usd": 5},
        None,
        {"stage": "6 - Closed/Pending"},
        {"eom": "2026-06-30"},
    ]
    files = {
        "7__2026-06-15__a+b%2Fc.xlsx": make_deal_workbook(deals),
        "none.xlsx": make_deal_workbook([]),
    }
    folder = write_folder(tmp_path, files | INVALID_WORKBOOKS)

    facts_df = workbooks.workbook_facts(spark, folder, output=store.location)

    assert collect_sorted_rows(facts_df, "workbook_id", "source_file", "row_no") == [
        (7, "a+b/c.xlsx", 3),
        (7, "a+b/c.xlsx", 5),
    ]
    receipt_df = store.read("workbook_receipts").filter("workbook_id = 7")
    assert collect_rows(
        receipt_df, "cutoff", "rows_in", "won_rows", "pending_rows", "periods"
    ) == [("2026-06-15", 4, 1, 1, ["2026-05-31"])]
    for message in (
        "(cut.xlsx) is refused",
        "'2026 data'",
        "'KAPOK CPI'",
        "(none.xlsx) yields",
    ):
        assert message in caplog.text


def test_cutoff_defaults_to_modification_date_for_undated_filename(spark, tmp_path):
    folder = write_folder(
        tmp_path, {"may.xlsx": make_workbook({"Deals": make_deal_sheet([{}])})}
    )
    mid_may = datetime(2026, 5, 15, tzinfo=UTC).timestamp()
    os.utime(f"{folder}/may.xlsx", (mid_may, mid_may))
    default_cutoff_df = workbooks.workbook_facts(spark, folder, sheet="Deals")
    assert default_cutoff_df.isEmpty() and set(FACT_COLUMNS) < set(
        default_cutoff_df.columns
    )
    assert (
        workbooks.workbook_facts(
            spark, folder, "Deals", cutoff=date(2026, 5, 31)
        ).count()
        == 1
    )


def test_staging_keeps_all_deal_stages_and_records_rejected_files(
    spark, store, tmp_path
):
    folder = write_folder(
        tmp_path,
        {"a.xlsx": make_deal_workbook([{"stage": " lost "}])} | INVALID_WORKBOOKS,
    )
    staged_df = workbooks.workbook_rows(spark, folder, output=store.location)
    assert collect_rows(staged_df, "stage") == [(" lost ",)]
    assert store.read("workbook_checks").filter("status <> 'ok'").count() == len(
        INVALID_WORKBOOKS
    )


def test_builds_three_reports_per_workbook(spark, store, tmp_path):
    deals = [
        {
            "geo": "EMEA",
            "uoid": "U1",
            "new_vs_existing": "New",
            "total_acv_usd": 6,
            "fir_cpi": -4,
        },
        {"geo": "AMER", "total_acv_usd": 3, "support_acv": 3},
        {"total_acv_usd": 10, "olive_sl": 10},
    ]
    files = {
        f"{workbook_id}__2026-06-15__f.xlsx": make_deal_workbook(deals)
        for workbook_id in (1, 2)
    }
    reports_df = workbooks.flash_report_pack(
        spark, write_folder(tmp_path, files), output=store.location
    )

    second_workbook_df = reports_df.filter("workbook_id = 2")
    assert collect_sorted_rows(
        second_workbook_df, "report", "geo", "product", "total_acv_usd", "deal_count"
    ) == [
        ("geo", "AMER", None, 3, 0),
        ("geo", "EMEA", None, 6, 1),
        ("new_existing", "EMEA", None, 6, None),
        ("product", None, "fir", -4, None),
        ("product", None, "olive", 10, None),
    ]
    ranking = collect_rows(store.read("report_product"), "workbook_id", "product")
    assert ranking == [(1, "olive"), (1, "fir"), (2, "olive"), (2, "fir")]


def test_upload_locks_its_periods_unless_a_file_is_rejected(spark, store, tmp_path):
    folder = write_folder(tmp_path, {"may.xlsx": VALID_WORKBOOK})
    locks_df = workbooks.workbook_upload(spark, folder, 4, store.location)
    assert collect_sorted_rows(locks_df) == [
        ("2026-05-01", "flash", 4, 1, 10),
        ("2026-06-01", "live", None, 0, 0),
    ]
    with pytest.raises(SchemaError, match="Upload 5 is not stored"):
        workbooks.workbook_upload(
            spark, write_folder(tmp_path, INVALID_WORKBOOKS), 5, store.location
        )
    assert store.snapshot().partitions("upload_facts") == ["4"]


def test_inbox_ingests_each_file_exactly_once_after_crash(
    spark, store, tmp_path, crash
):
    def ingest_files(files):
        folder = write_folder(tmp_path, files)
        return collect_sorted_rows(
            streams.stream_workbook_inbox(spark, folder, output=store.location)
        )

    assert ingest_files({}) == []
    ingest_files(
        {
            "1__2026-06-15__a.xlsx": VALID_WORKBOOK,
            "2__2026-06-15__b.xlsx": INVALID_WORKBOOKS["cut.xlsx"],
        }
    )
    with crash():
        ingest_files({"3__2026-06-15__a.xlsx": VALID_WORKBOOK})

    assert ingest_files({}) == [
        (1, "ok", 1, 10, "2026-05-31"),
        (2, "unreadable", 0, 0, None),
        (3, "ok", 1, 10, "2026-05-31"),
    ]
    assert collect_sorted_rows(store.read("workbook_facts"), "workbook_id") == [
        (1,),
        (3,),
    ]
    assert collect_rows(store.read("refused_workbooks"), "file_bytes") == [
        (INVALID_WORKBOOKS["cut.xlsx"],)
    ]


def write_edge_case_files(tmp_path) -> str:
    files = {
        "amer.xlsx": VALID_WORKBOOK,
        "_emea 50%.xlsx": VALID_WORKBOOK,
        ".latam.xlsx": VALID_WORKBOOK,
        "apac.xlsx": b"",
    }
    return write_folder(tmp_path, files | {"_SUCCESS": b""})


EXPECTED_RECEIPTS = [
    (".latam.xlsx", "ok", 1),
    ("_emea 50%.xlsx", "ok", 1),
    ("amer.xlsx", "ok", 1),
    ("apac.xlsx", "unreadable", 0),
]


@pytest.mark.parametrize(
    "job", [workbooks.workbook_facts, streams.stream_workbook_inbox]
)
def test_empty_and_hidden_files_get_one_receipt_each(spark, store, tmp_path, job):
    folder = write_edge_case_files(tmp_path)
    for _ in range(2):
        job(spark, folder, output=store.location)
    receipts_df = store.read("workbook_receipts")
    assert (
        collect_sorted_rows(receipts_df, "source_file", "status", "rows_in")
        == EXPECTED_RECEIPTS
    )


def test_running_inbox_detects_hidden_file_without_other_input(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(uploads, "SWEEP_SECONDS", 0.1)
    query = uploads.start_workbook_ingestion(
        write_folder(tmp_path, {}), store, every="100 milliseconds"
    )
    try:
        (tmp_path / "whole").write_bytes(VALID_WORKBOOK)
        (tmp_path / "whole").rename(f"{write_folder(tmp_path, {})}/_late.xlsx")
        deadline = time.monotonic() + 60
        while store.read("workbook_receipts").isEmpty() and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(store.read("workbook_receipts"), "source_file") == [
        ("_late.xlsx",)
    ]


def test_rejected_uploads_do_not_block_valid_uploads(
    spark, store, tmp_path, crash, caplog
):
    def ingest_files(files: dict[str, bytes]) -> list[tuple]:
        for name, content in files.items():
            (path := tmp_path / "uploads" / name).parent.mkdir(
                parents=True, exist_ok=True
            )
            path.write_bytes(content)
        uploads_dir = str(tmp_path / "uploads")
        return collect_sorted_rows(
            workbooks.workbook_uploads(
                spark, uploads_dir, store.location, cutoff=RUN_DATE
            )
        )

    quarter_file = make_deal_workbook(
        [{"eom": "2026-03-31", "total_acv_usd": 3}, {"total_acv_usd": 5}]
    )
    files = {
        "1/a.xlsx": quarter_file,
        "2/a.xlsx": VALID_WORKBOOK,
        "2/_twice.xlsx": VALID_WORKBOOK,
        "stray.xlsx": VALID_WORKBOOK,
    }
    with crash():
        ingest_files(
            files
            | {"3/a.xlsx": quarter_file, "3/b.xlsx": INVALID_WORKBOOKS["headers.xlsx"]}
        )
    assert not store.snapshot().tables
    expected = [
        ("2026-03-01", "flash", 1, 1, 3),
        ("2026-04-01", "flash", 1, 0, 0),
        ("2026-05-01", "flash", 2, 2, 20),
        ("2026-06-01", "live", None, 0, 0),
    ]
    assert ingest_files({}) == ingest_files({"2/a.xlsx": quarter_file}) == expected
    for message in (
        "Upload 3 is not",
        "(b.xlsx) is refused",
        "other content",
        "not named by an id",
    ):
        assert message in caplog.text
    assert collect_sorted_rows(
        store.read("upload_receipts"), "count(*)", "count_if(accepted)"
    ) == [(8, 3)]


def test_rejected_file_log_messages_are_capped(spark, tmp_path, caplog):
    workbooks.workbook_facts(
        spark, write_folder(tmp_path, {f"{n}.txt": b"x" for n in range(25)})
    )
    assert caplog.text.count("is refused") == 20
    assert "5 more such files are listed in workbook_receipts" in caplog.text
