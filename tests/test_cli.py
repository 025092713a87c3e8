"""End-to-end CLI tests covering operator workflows across the warehouse lifecycle."""

from datetime import date

import pytest

from meterhouse import cli
from meterhouse.dataset import INPUT_SCHEMAS
from meterhouse.tables import RAW_ZONE_SCHEMA
from tests.samples import at, make_delivery, collect_rows, trip, write_parquet, zone


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args) -> int:
        return cli.main([*map(str, args), "--warehouse", str(tmp_path / "warehouse")])

    return run_command


def test_query_results_include_refreshed_delivered_streamed_and_reprocessed_trips(
    spark, tmp_path, run
):
    trips_path = write_parquet(tmp_path / "trips", [trip(), trip(PULocationID=8)])
    zones_path = write_parquet(tmp_path / "zones", [zone(1), zone(2)], RAW_ZONE_SCHEMA)
    assert (
        run(
            "refresh",
            "--trips",
            trips_path,
            "--zones",
            zones_path,
            "--zones-format",
            "parquet",
        )
        == 0
    )

    manifest_path = write_parquet(
        tmp_path / "files", [make_delivery(1, "a", 1)], INPUT_SCHEMAS["landing_files"]
    )
    write_parquet(tmp_path / "landing/file_id=1/a", [trip("2026-01-06 08:00")])
    assert (
        run(
            "receive",
            "silver",
            "--files",
            manifest_path,
            "--landing",
            tmp_path / "landing",
        )
        == 0
    )

    write_parquet(
        tmp_path / "feed/b", [trip("2026-01-07 08:00"), trip("2026-02-01 00:00")]
    )
    assert run("stream", "silver", "daily-mart", "--feed", tmp_path / "feed") == 0

    revision_rows = [(1, at("2026-02-01"), *zone(8))]
    revisions_path = write_parquet(
        tmp_path / "revisions", revision_rows, INPUT_SCHEMAS["zone_revisions"]
    )
    assert run("revise", "--revisions", revisions_path) == 0

    assert run("ask", "--month", "2026-01", "--output", tmp_path / "out") == 0
    assert len(list((tmp_path / "out").iterdir())) == 10
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out/total_valid_trips"))
    ) == [(4,)]


def test_failed_job_exits_with_code_one_and_appears_in_audit_log(run, capsys):
    for _ in range(2):
        assert run("refresh", "--trips", "absent", "--zones", "absent") == 1
    assert run("rebuild") == 1
    for command, expected_output in {
        ("compact", "audit.load_audit"): "audit/load_audit/v000000",
        ("audit",): "FAILED",
        (
            "sql",
            "SELECT max(target_table) FROM audit.load_audit",
        ): "bronze.raw_taxi_trips",
    }.items():
        assert run(*command) == 0
        assert expected_output in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "shown"),
    [("zone_weekly_trend", "2025-12-31")],
)
def test_report_runs_on_input_directory(spark, small_inputs, capsys, name, shown):
    assert (
        cli.main(["report", name, "--inputs", small_inputs, "--month", "2025-12"]) == 0
    )
    assert shown in capsys.readouterr().out


def test_month_parses_to_half_open_date_range():
    assert cli.month("2025-12") == (date(2025, 12, 1), date(2026, 1, 1))
    assert cli.month("2026-02") == (date(2026, 2, 1), date(2026, 3, 1))
