"""Test the command-line interface."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from tests.comparison import sorted_rows
from tests.tables import append_tables, bitcoin_row, utc
from tickloom import cli


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = append_tables(
        tmp_path, raw_bitcoin=[bitcoin_row("2024-01-01 00:00", 5.0)], raw_gold=[]
    )

    def run_job(job, *options):
        cli.main([job, data_dir, "--result-dir", f"{tmp_path}/result", *options])
        return spark.read.parquet(f"{tmp_path}/result")

    return run_job


def test_options_are_passed_to_job(run):
    report_df = run(
        "source_freshness", "--as-of", "2024-01-01T08:00+07:00", "--warn-after", "30m"
    )
    assert sorted_rows(report_df, "source", "age_seconds", "status") == [
        ("bitcoin", 3600.0, "warn"),
        ("gold", None, "warn"),
    ]


def test_quality_checks_are_loaded_from_file(run, tmp_path):
    checks_path = tmp_path / "checks.json"
    checks_path.write_text(
        json.dumps(
            {
                "bitcoin": [
                    {"name": "plausible", "fails": "usd < 100", "severity": "warn"}
                ]
            }
        )
    )
    summary_df = run("daily_quality_summary", "--checks", str(checks_path))
    assert sorted_rows(summary_df, "check_name", "status") == [("plausible", "warn")]


def test_exits_with_error_when_fail_if_condition_matches(run):
    with pytest.raises(SystemExit, match="status = 'error'"):
        run("source_freshness", "--error-after", "1d", "--fail-if", "status = 'error'")


def test_streaming_job_raises_on_missing_input_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        cli.find_jobs()["stream_hourly_bars"](spark, str(tmp_path / "mistyped"))


def test_as_of_defaults_to_current_time():
    args = cli.build_parser(cli.find_jobs()).parse_args(
        ["series_change_cards", "tables"]
    )
    assert abs(args.as_of - datetime.now(UTC)) < timedelta(minutes=1)
    assert cli.parse_moment("2024-03-05 09:10") == utc("2024-03-05 09:10")
