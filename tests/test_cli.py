"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from closebook.cli import build_parser, main, discover_queries
from tests.support.tables import collect_rows, write_warehouse


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, query in discover_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in readme


def test_run_date_defaults_to_today():
    assert (
        build_parser().parse_args(["live_facts", "anywhere"]).run_date == date.today()
    )


def test_options_are_passed_to_query(spark, tmp_path):
    deals = [
        {"stage": "6 - Closed/Pending", "alder_sl": 4},
        {"close_date": "2026-07-01"},
    ]
    data_dir = write_warehouse(tmp_path, crm_opportunities=deals, crm_accounts=[{}])
    output_path = str(tmp_path / "report")
    options = ["--run-date", "2026-04-01", "--include-pending", "--save", output_path]
    assert main(["acv_by_geo", data_dir, *options]) == 0
    assert collect_rows(spark.read.parquet(output_path), "period", "total_acv_usd") == [
        ("2026-06-01", 4)
    ]


def test_invalid_input_returns_exit_code_one(spark, tmp_path, caplog):
    (tmp_path / "deals.csv").write_text("id,amount\n1,2\n")
    assert main(["crm_extract_load", str(tmp_path)]) == 1
    assert "deals.csv lacks the header" in caplog.text
