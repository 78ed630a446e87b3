"""Test the built-in queries on small datasets with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from slotlake.operators.counts import CountMeaning
from slotlake.operators.dashboard import Selection
from slotlake.plans import reporting
from slotlake.queries import checks, reports, studies
from slotlake.queries.inputs import AS_OF
from slotlake.tables import BRONZE, REFRESH_LOG, RUNS, SILVER
from tests.support import (
    utc_time,
    make_df,
    run,
    make_silver_row,
    make_snapshot_row,
    values,
    write_tables,
)


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, tables: query(spark, write_tables(tmp_path, tables))


def make_list_snapshot(id, day, occupancy="1 / 8", name="Flow", **columns):
    item = {
        "date": f"{day}/2025",
        "time": "09:00 - 09:50",
        "class_name": name,
        "location": "Hall",
    }
    return make_snapshot_row(
        id, "list-a", {**item, "availability": occupancy}, **columns
    )


def test_reconciliation_compares_slots_by_row_count_then_pairwise(result):
    def make_slot(day, **columns):
        return {"start_ts": utc_time(f"06-0{day}"), **columns}

    silver_rows = [
        make_silver_row("a", **make_slot(1, capacity=8)),
        make_silver_row("b", **make_slot(2, source_snapshot_id=None, status="late")),
        make_silver_row(
            "c",
            **make_slot(2, source_snapshot_id=9, status="early", url="", capacity=1),
        ),
        make_silver_row("d", **make_slot(3)),
        make_silver_row("undated"),
    ]
    bronze_slots = [
        make_slot(1, capacity=8),
        make_slot(2, status="early"),
        make_slot(2, status="late"),
        make_slot(4),
    ]
    tables = {
        SILVER: silver_rows,
        BRONZE: [make_snapshot_row(id, **row) for id, row in enumerate(bronze_slots)],
    }
    reconciled_df = result(checks.reconcile_latest_with_history, tables)
    assert values(reconciled_df, *reconciled_df.columns[3:], order="start_ts") == [
        (1, 1, "match", []),
        (2, 2, "differs", ["capacity", "url"]),
        (1, 0, "count_mismatch", []),
        (0, 1, "count_mismatch", []),
    ]


def test_flags_captures_below_half_of_trailing_median(result):
    sizes = [8, 0, 4, 2, 2]
    runs = [run(str(n), started_at=utc_time(f"06-0{n + 1}")) for n in range(5)]
    rows = [
        make_snapshot_row(10 * n + k, run_id=str(n))
        for n in range(5)
        for k in range(sizes[n])
    ]
    flagged_df = result(checks.flag_short_captures, {RUNS: runs, BRONZE: rows})
    assert values(flagged_df, "usual_size", "verdict", order="run_id") == [
        (None, "ok"),
        (8, "empty"),
        (8, "ok"),
        (6, "short"),
        (4, "ok"),
    ]


def test_class_date_histogram_has_thirty_bins(result):
    days = ["01/05", "02/05", "03/05", "31/05", "30/06", "31/06"]
    rows = [make_list_snapshot(id, day) for id, day in enumerate(days)]
    histogram_df = result(studies.class_date_histogram, {BRONZE: rows})
    expected_counts = {0: 2, 1: 1, 15: 1, 29: 1}
    assert values(histogram_df, "observations", order="bin") == [
        expected_counts.get(n, 0) for n in range(30)
    ]


def test_focused_trajectories_selects_series_per_focus(result):
    # Map each series' start time to its snapshot count.
    snapshot_counts = {"06-01 06": 3, "06-02 07": 3, "06-05 08": 2, "06-06 09": 2}
    snapshot_counts |= {"06-09 10": 3, "06-09 11": 1}
    rows = [
        {
            "start_ts": utc_time(start),
            "end_ts": utc_time(f"{start}:50"),
            "scraped_at": utc_time(f"05-0{n + 1}"),
        }
        for start, count in snapshot_counts.items()
        for n in range(count)
    ]
    bronze_rows = [
        make_snapshot_row(id, instructor="Kim", **row) for id, row in enumerate(rows)
    ]
    latest_df = result(studies.focused_trajectories, {BRONZE: bronze_rows}).where(
        "step = 0"
    )
    selected_series = values(
        latest_df.selectExpr("focus", "hour(start_ts) AS hour"), "focus", "hour"
    )
    expected_hours = {
        "all": [6, 7, 8, 9, 10],
        "popular": [6, 7, 8, 10],
        "recent": [9, 10],
    }
    assert sorted(selected_series) == [
        (focus, hour) for focus in expected_hours for hour in expected_hours[focus]
    ]


def test_daily_revenue_applies_source_family_prices_and_computes_totals(result):
    classes = [
        ("list-a", "06-01", 2),
        ("card-a", "06-01", 1),
        ("list-a", "06-03", None),
    ]
    classes += [("grid-a", "06-03", 3), ("a-test", "06-03", 9), ("list-a", "01-01", 9)]
    rows = [
        make_silver_row(str(id), source, start_ts=utc_time(day), spots_available=count)
        for id, (source, day, count) in enumerate(classes)
    ]
    revenue_df = result(reports.daily_revenue, {SILVER: rows})
    assert values(
        revenue_df, *revenue_df.columns[1:], order=["class_date", "source"]
    ) == [
        ("card-a", 30, 80, 80),
        ("list-a", 50, 80, 80),
        ("grid-a", 84, 84, 164),
        ("list-a", 0, 84, 164),
    ]


def test_flat_price_revenue_uses_latest_count_per_class(result):
    rows = [
        make_list_snapshot(1, "02/06", "1 / 8"),
        make_list_snapshot(2, "02/06", "3/8", scraped_at=utc_time("05-20")),
    ]
    rows += [
        make_list_snapshot(3, "02/06", "? / 8", "Barre"),
        make_list_snapshot(4, "04/06", "2 / 8"),
    ]
    revenue_df = result(studies.flat_price_revenue, {BRONZE: rows})
    assert values(revenue_df, *revenue_df.columns[1:], order="class_date") == [
        (date(2025, 6, 2), 0, 75, 75, 125),
        (date(2025, 6, 4), 2, 50, 125, 125),
    ]


def test_latest_known_values_takes_last_non_null_value_per_column(result):
    common_fields = {
        "date": "maandag 05 mei",
        "time": "10:00 - 10:50",
        "instructor": "Kim",
    }
    items = [{"capacity": "1/4", "description": "Pilates"}, {"capacity": "3/4"}, {}]
    rows = [
        make_snapshot_row(
            n, "modal-a", common_fields | item, scraped_at=utc_time(f"05-0{n}")
        )
        for n, item in enumerate([*items, {"instructor": None}], 1)
    ]
    latest_df = result(studies.latest_known_values, {BRONZE: rows})
    assert values(latest_df, *latest_df.columns[4:]) == [
        ("3/4", "Pilates", None, utc_time("05-03"), 3)
    ]


def test_only_snapshots_before_watermark_count_as_missed(result):
    log_rows = [{"id": 1, "status": "completed", "completed_at": utc_time("06-01")}]
    rows = [
        make_list_snapshot(1, "09/06"),
        make_list_snapshot(2, "09/06", scraped_at=utc_time("05-20")),
    ]
    rows += [
        make_list_snapshot(3, "10/06", scraped_at=utc_time("06-02")),
        make_list_snapshot(4, "11/06", run_id="unknown"),
    ]
    missed_df = result(
        checks.missed_snapshots,
        {BRONZE: rows, RUNS: [run("run")], REFRESH_LOG: log_rows},
    )
    assert values(missed_df, "gap", "snapshot_id") == [("missing", 2)]


def test_count_direction_infers_booked_from_mostly_increasing_counts(result):
    deltas_by_source = {
        "up": [1] * 6 + [-1] * 3,
        "down": [-1] * 5 + [0],
        "few": [1] * 4,
        "mixed": [1, -1] * 5,
    }
    rows = [
        {
            "source": source,
            "class_name": str(n),
            "spots_available": count,
            "scraped_at": utc_time(day),
        }
        for source, deltas in deltas_by_source.items()
        for n, delta in enumerate(deltas)
        for day, count in [("06-01", 4), ("06-02", 4 + delta)]
    ]
    bronze_rows = [
        make_snapshot_row(id, start_ts=utc_time("06-09"), capacity=8, **row)
        for id, row in enumerate(rows)
    ]
    inferred_semantics = values(
        result(checks.count_direction, {BRONZE: bronze_rows}), "source", "count_means"
    )
    assert dict(inferred_semantics) == {
        "up": "booked",
        "down": "free",
        "few": "unknown",
        "mixed": "unknown",
    }


def test_samples_up_to_three_classes_per_non_test_source(result):
    sources = ["large"] * 9 + ["small", "a-test"]
    rows = [make_silver_row(str(id), source) for id, source in enumerate(sources)]
    sample_df = result(checks.sample_classes_per_source, {SILVER: rows})
    sampled_rows = sorted(values(sample_df, "source", "sample_no"))
    assert sampled_rows == [("large", 1), ("large", 2), ("large", 3), ("small", 1)]


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (reports.classes_in_period, "start_ts", True),
        (reports.popular_classes, "avg_booking_rate", True),
        (reports.run_history, "started_at", True),
        (reports.upcoming_schedule, "start_ts", False),
        (checks.duplicate_class_groups, "dup_count", True),
    ],
)
def test_reports_return_rows_in_sort_order(spark, test_data, query, column, descending):
    actual = values(query(spark, str(test_data / "sf0.01")), column)
    assert len(set(actual)) > 1
    assert actual == sorted(
        actual, key=lambda value: (value is None, value), reverse=descending
    )


def test_status_report_auxiliary_tables(spark):
    def build_report(hour_offsets):
        rows = [
            make_silver_row(str(n), start_ts=AS_OF + timedelta(hours=n), **counts)
            for n in hour_offsets
        ]
        return reporting.status_report(make_df(spark, SILVER, rows), log_df, AS_OF)

    counts = {"spots_available": 2, "capacity": 8}
    log_df = make_df(
        spark,
        REFRESH_LOG,
        [{"id": n, "started_at": utc_time(f"06-0{n}")} for n in range(1, 9)],
    )
    report = build_report([0, 72, 73])
    assert values(report["upcoming"], "class_id", "availability") == [("72", "2/8")]
    assert values(report["availability"], "total_classes", "avg_availability_pct") == [
        (2, 25.0)
    ]
    assert values(report["recent_refreshes"], "id") == [8, 7, 6, 5, 4]
    assert values(build_report(range(20))["upcoming"], "class_id") == [
        str(n) for n in range(1, 11)
    ]


def test_dashboard_and_audit_report_auxiliary_tables(spark):
    common_fields = {
        "start_ts": utc_time("06-02 09:00"),
        "end_ts": utc_time("06-02 10:00"),
        "capacity": 4,
    }
    rows = [
        make_silver_row("a", spots_available=1, **common_fields),
        make_silver_row("b", spots_available=3, **common_fields),
    ]
    silver_df = make_df(
        spark,
        SILVER,
        [*rows, make_silver_row("old", "feed-b", start_ts=utc_time("01-01"))],
    )

    dashboard_report = reporting.dashboard_report(
        silver_df, Selection.around(AS_OF.date())
    )
    assert values(dashboard_report["sources"], "source") == ["feed-a", "feed-b"]
    assert values(dashboard_report["daily_revenue"], "revenue") == [100]
    assert values(dashboard_report["fill_heatmap"], "h09") == [50.0, *[None] * 6]
    assert values(dashboard_report["preview"], "class_id") == ["a", "b"]

    audit_report = reporting.build_silver_audit_report(silver_df)
    completeness_df = audit_report["completeness"].where("column_name = 'capacity'")
    assert values(completeness_df, "source", "non_null_count") == [("feed-a", 2)]
    assert values(audit_report["duplicates"], "source", "dup_count") == [("feed-a", 2)]
    assert values(audit_report["last_classes"], "class_id") == ["a"]
    assert audit_report["samples"].count() == 3


@pytest.mark.parametrize(
    ("meaning", "booked", "free"),
    [
        (CountMeaning(), 8, 8),
        (CountMeaning(booked=["list-a"]), 8, 0),
        (CountMeaning(free=["list-a"]), 0, 8),
    ],
    ids=["unknown", "booked", "free"],
)
def test_reports_respect_count_semantics(spark, meaning, booked, free):
    silver_row = make_silver_row(
        "a", "list-a", start_ts=utc_time("07-03"), spots_available=8, capacity=8
    )
    silver_df = make_df(spark, SILVER, [silver_row])
    log_df = make_df(spark, REFRESH_LOG, [])
    bronze_df = make_df(
        spark,
        BRONZE,
        [make_list_snapshot(1, "03/07", "8 / 8", scraped_at=utc_time("07-01"))],
    )

    dashboard_report = reporting.dashboard_report(
        silver_df, Selection.around(AS_OF.date()), meaning
    )
    assert values(dashboard_report["daily_revenue"], "revenue") == [25 * booked]
    studio_report = reporting.build_studio_report(bronze_df, meaning)
    assert values(studio_report["revenue"], "revenue") == [25 * booked]
    assert values(studio_report["slot_heatmap"], "avg_fill") == (
        [1.0] if booked else []
    )

    status_report = reporting.status_report(silver_df, log_df, AS_OF, meaning)
    assert values(status_report["upcoming"], "availability") == [f"{free}/8"]
    lead_times_df = reporting.build_booking_velocity_report(bronze_df, meaning=meaning)[
        "lead_times"
    ]
    assert values(lead_times_df, "days_in_advance") == ([] if free else [2])
