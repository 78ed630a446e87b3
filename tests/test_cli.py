"""End-to-end tests for common CLI workflows."""

import json
import logging
from datetime import date

import pytest

from slotlake.cli import main
from slotlake.queries.sql import statement
from slotlake.sources.csv_export import read_export
from slotlake.sources.store import Store
from slotlake.tables import SILVER
from tests.support import (
    assert_matches_sql,
    utc_time,
    make_df,
    make_silver_row,
    values,
    write_file,
)


@pytest.fixture
def command(spark, tmp_path):
    def run_cli(*args):
        main(
            [
                "--store",
                f"{tmp_path}/store",
                "--as-of",
                "2025-07-02T12:00",
                *map(str, args),
            ]
        )

    yield run_cli
    logging.getLogger("slotlake").setLevel(logging.NOTSET)


def test_copy_report_save_and_refresh(spark, command, test_data, tmp_path, capsys):
    data_dir = test_data / "sf0.001"
    command("copy", data_dir, "--mode", "overwrite")
    command("report", "status")
    assert "upcoming_classes" in capsys.readouterr().out

    command("--out", tmp_path / "out", "report", "dashboard")
    command("save", data_dir / "raw_items.parquet")
    command("--out", tmp_path / "out", "refresh")
    for table, query_name in {
        "scorecard": "dashboard_report",
        "changes": "save_refresh_report",
    }.items():
        output_df = spark.read.parquet(f"{tmp_path}/out/{table}.parquet")
        assert_matches_sql(output_df, statement(query_name), data_dir)


def test_streaming_landing_files_produces_alerts(spark, command, tmp_path):
    item = {"date": "09/06/2025", "time": "09:00", "title": "Flow"}
    for day, occupancy in {1: "8 / 8", 2: "6 / 8"}.items():
        content = json.dumps({**item, "available": occupancy})
        write_file(
            tmp_path / f"landing/feed-a_2025060{day}_080000.json",
            content,
            utc_time("06-03"),
        )
        command(
            "stream",
            "import",
            tmp_path / "landing",
            "--progress",
            tmp_path / "imported",
        )
        command("stream", "alerts", "--progress", tmp_path / "alerted")
    with pytest.raises(SystemExit, match="published"):
        command(
            "stream",
            "alerts",
            tmp_path / "store/schedule_snapshots",
            "--progress",
            tmp_path,
        )
    command("compact")
    command("--out", tmp_path / "out", "report", "streams")

    alerts_df = spark.read.parquet(f"{tmp_path}/out/alerts.parquet")
    assert values(alerts_df, "opened_at", "free_places") == [
        (utc_time("06-02 08:00"), 2)
    ]
    folders = Store(spark, f"{tmp_path}/store").current().folders
    # The captures fall on a Sunday and a Monday, so bronze keeps two weekly partitions.
    assert {table: len(table_folders) for table, table_folders in folders.items()} == {
        "scrape_runs": 1,
        "schedule_snapshots": 2,
        "class_readings": 1,
        "reopened_alerts": 1,
    }


def test_report_options(spark, command, tmp_path):
    common_columns = {"class_name": "Flow", "spots_available": 1, "capacity": 4}
    rows = [
        make_silver_row(
            str(day),
            start_ts=utc_time(f"07-0{day} 09:00"),
            location=f"Room {day}",
            **common_columns,
        )
        for day in range(3, 8)
    ]
    Store(spark, f"{tmp_path}/store").write(
        {SILVER: make_df(spark, SILVER, rows)}, "append"
    )

    def run_and_read(table, *args):
        command("--out", tmp_path / table, *args)
        return spark.read.parquet(f"{tmp_path}/{table}/{table}.parquet")

    assert (
        run_and_read("upcoming", "upcoming", "--hours", 72, "--limit", 9).count() == 3
    )
    assert run_and_read("found", "search", "flow", "--limit", 2).count() == 2
    options = ["--location", "room 4", "--counts-booked", "feed-a"]
    profile_df = run_and_read("location_time_profile", "report", "demand", *options)
    assert values(profile_df, "location", "avg_availability_pct") == [("Room 4", 75.0)]


def test_retract_export_and_flow(spark, command, test_data, tmp_path):
    data_dir = test_data / "sf0.001"
    command("copy", data_dir, "--mode", "overwrite")
    command("retract", "date(started_at) = '2025-06-30'")
    command("export", tmp_path / "csv")
    exported_df = read_export(spark, str(tmp_path / "csv"), date(2025, 7, 2)).drop(
        "file_name"
    )
    expected_sql = (
        f"SELECT * EXCLUDE (action) FROM ({statement('retract_capture_runs')})"
    )
    assert_matches_sql(exported_df, expected_sql, data_dir)

    command("--out", tmp_path / "out", "flow", data_dir / "occupancy_polls.parquet")
    output_df = spark.read.parquet(f"{tmp_path}/out/booking_flow.parquet")
    assert_matches_sql(output_df, statement("daily_booking_flow"), data_dir)


def test_unknown_site_family_exits_with_usage_error(command, capsys):
    with pytest.raises(SystemExit):
        command("capture", "pages", "--family", "unheard-of")
    assert "invalid choice" in capsys.readouterr().err
