"""Tests for reports and studies: hand-computed examples, options and approximate aggregations."""

from collections import Counter
from datetime import date

import pytest

from slotlake.operators import (
    classes,
    dashboard,
    lead_times,
    observations,
    schedule,
    studies,
)
from slotlake.operators.counts import CountMeaning, convert_to_booked
from slotlake.operators.dashboard import Selection
from slotlake.operators.trajectories import (
    compute_fill_bands,
    get_trajectories_by_dimension,
)
from slotlake.queries import studies as study_queries
from slotlake.tables import BRONZE, SILVER
from tests.support import (
    utc_time,
    make_df,
    collect_records,
    run_sql,
    make_silver_row,
    make_snapshot_row,
    values,
)


def make_silver_row_with_counts(id, count, capacity, **overrides):
    overrides = {"start_ts": utc_time("06-02 09:00"), **overrides}
    return make_silver_row(id, spots_available=count, capacity=capacity, **overrides)


def test_scorecard_fill_metrics_skip_classes_without_fill_rate(spark):
    rows = [
        make_silver_row_with_counts("a", 5, 5),
        make_silver_row_with_counts("b", 2, 4),
        make_silver_row_with_counts("c", 1, 0),
    ]
    rows += [
        make_silver_row_with_counts("d", None, 4, is_cancelled=True),
        make_silver_row_with_counts("e", 0, 9, source="unselected"),
    ]
    dashboard_filter = Selection(
        date(2025, 6, 1), date(2025, 6, 3), ["feed-a", "closed"]
    )
    scorecard_df = dashboard.build_scorecard(
        make_df(spark, SILVER, rows), dashboard_filter
    )
    assert values(scorecard_df, *scorecard_df.columns, order="source") == [
        ("all", None, 4, 75.0, 50.0, 25.0, "Average"),
        ("source", "closed", 0, 0.0, 0.0, 0.0, "Low"),
        ("source", "feed-a", 4, 75.0, 50.0, 25.0, "Average"),
    ]


def test_dashboard_filter_date_range_and_sources(spark):
    today = date(2025, 7, 2)
    assert Selection.around(today) == Selection(date(2025, 4, 3), date(2025, 8, 1))
    assert Selection.around(today, start=date(2025, 6, 1)).end == date(2025, 6, 8)

    silver_df = make_df(
        spark,
        SILVER,
        [
            make_silver_row_with_counts("a", 1, 2),
            make_silver_row_with_counts("b", 2, 2, source="a-Test"),
        ],
    )
    for sources, expected in [(None, ["a"]), ([], ["a", "b"]), (["a-Test"], ["b"])]:
        filtered_df = Selection.around(today, sources=sources).of(silver_df)
        assert values(filtered_df, "class_id", order="class_id") == expected


def test_reports_support_filters_and_free_to_booked_conversion(spark):
    rows = [
        make_silver_row_with_counts("a", 1, 4, location="Main Hall"),
        make_silver_row_with_counts("b", 1, 4, source="feed-b"),
    ]
    silver_df = convert_to_booked(
        make_df(spark, SILVER, rows), CountMeaning(free=["feed-b"]).counts_free()
    )
    assert values(dashboard.fill_heatmap(silver_df, "feed-b"), "h09") == [
        75.0,
        *[None] * 6,
    ]
    profile_df = classes.location_time_profile(
        silver_df, utc_time("06-01 00:00"), location="n hALL"
    )
    assert values(profile_df, "location", "day_of_week", "avg_availability_pct") == [
        ("Main Hall", 1, 25.0)
    ]


def test_sampling_is_deterministic_and_uniform(spark):
    rows = [
        make_silver_row(f"{n}:{k}", f"feed-{n}", capacity=k)
        for n in range(500)
        for k in range(6)
    ]
    rows += [
        make_silver_row("only", "feed-small"),
        make_silver_row("hidden", "feed-test"),
    ]

    def draw_sample(silver_rows, seed):
        sample_df = classes.sample_per_source(
            make_df(spark, SILVER, silver_rows), seed=seed
        )
        return values(sample_df, "source", "capacity", order=["source", "sample_no"])

    sample = draw_sample(rows, 0)
    assert sample == draw_sample(rows[::-1], 0) != draw_sample(rows, 1)
    assert len(set(sample)) == 500 * 3 + 1
    frequencies = Counter(capacity for _, capacity in sample)
    assert all(200 < frequencies[k] < 300 for k in range(6))


def make_list_snapshot(id, occupancy, name="Flow", **overrides):
    item = {
        "date": "03/07/2025",
        "time": "09:00 - 09:50",
        "class_name": name,
        "location": "Hall",
    }
    return make_snapshot_row(
        id, "list-a", {**item, "availability": occupancy}, **overrides
    )


def test_slot_fill_rates_round_half_even_to_one_decimal(spark):
    rows = [
        make_list_snapshot(id, text, name=text)
        for id, text in enumerate(["1/4", "3/4", "1/20"])
    ]
    heatmap_df = studies.slot_heatmap(
        observations.get_latest_per_class(make_df(spark, BRONZE, rows))
    )
    assert values(heatmap_df, "weekday", "start_label", "classes", "avg_fill") == [
        ("Thursday", "09:00", 2, 0.5)
    ]


def test_lead_time_limit_applies_to_first_fully_booked_observation(spark):
    rows = [
        make_list_snapshot(1, "0 / 8", scraped_at=utc_time("06-30 23:00")),
        make_list_snapshot(2, "0 / 8", "Barre", scraped_at=utc_time("06-30 23:00")),
        make_list_snapshot(3, "0 / 8", "Barre", scraped_at=utc_time("06-01 08:00")),
    ]
    lead_times_df = lead_times.compute_booking_lead_times(make_df(spark, BRONZE, rows))
    assert values(lead_times_df, "readable_key", "days_in_advance") == [
        ("2025-07-03_09:00 - 09:50_Flow_Hall", 3)
    ]


def test_drill_down_filters_and_item_history(spark):
    rows = [
        make_list_snapshot(1, "5 / 5", instructor="Kim", item_uid="x"),
        make_list_snapshot(2, "5/5", item_uid="y"),
    ]
    snapshots_df = make_df(spark, BRONZE, rows)
    text_fields_df = observations.add_raw_text_fields(snapshots_df)
    assert values(
        observations.filter_at_capacity(text_fields_df, date(2025, 7, 3)), "id"
    ) == [1]
    assert observations.filter_at_capacity(text_fields_df, date(2025, 7, 4)).isEmpty()
    dated_df = observations.add_class_date(text_fields_df)
    filtered_df = observations.filter_observations(
        dated_df, class_date=date(2025, 7, 3), instructor="Kim"
    )
    assert values(filtered_df, "id") == [1]
    assert observations.filter_observations(dated_df, before=date(2025, 7, 3)).isEmpty()
    assert values(schedule.get_item_history(snapshots_df, "y"), "id") == [2]


@pytest.fixture
def three_series(spark):
    slot = {
        "start_ts": utc_time("06-09 09:00"),
        "end_ts": utc_time("06-09 09:50"),
        "capacity": 100,
    }
    rows = [
        make_snapshot_row(
            n,
            instructor=name,
            spots_available=n,
            scraped_at=utc_time(f"06-0{n}"),
            **slot,
        )
        for name, counts in {"Kim": [1, 2, 3], "Jo": [4, 6], "Max": [9]}.items()
        for n in counts
    ]
    return make_df(spark, BRONZE, rows)


def test_short_series_are_padded_with_oldest_value(three_series):
    assert values(
        compute_fill_bands(three_series), "step", "mean_pct", "p25_pct", order="step"
    ) == [
        (-2, 2.5, 1.75),
        (-1, 3.0, 2.5),
        (0, 4.5, 3.75),
    ]


def test_trajectories_filter_by_dimension_values(three_series):
    trajectories_df = get_trajectories_by_dimension(
        three_series, {"instructor": ["Jo", "Max"], "date": ["2025-01-01"]}
    )
    assert values(trajectories_df, "dimension_value", "step", order="step") == [
        ("Jo", -1),
        ("Jo", 0),
    ]
    with pytest.raises(ValueError):
        get_trajectories_by_dimension(three_series, {"room": ["Hall"]})


def test_approx_class_counts_are_within_tolerance(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    exact = run_sql(
        """SELECT date_trunc('week', scraped_at)::DATE AS week_start, source, count(*) AS seen,
            count(DISTINCT (source, start_ts, class_name, location)) AS classes
        FROM schedule_snapshots WHERE start_ts IS NOT NULL
        GROUP BY GROUPING SETS ((week_start), (week_start, source))""",
        data_dir,
    )
    expected_by_key = {
        (row["week_start"], row["source"]): row for row in exact.to_pylist()
    }
    estimates = collect_records(study_queries.approx_weekly_classes(spark, data_dir))
    assert len(estimates) == len(expected_by_key)
    for row in estimates:
        expected = expected_by_key[row["week_start"], row["source"]]
        assert row["observations"] == expected["seen"]
        assert row["approx_classes"] == pytest.approx(
            expected["classes"], rel=0.03, abs=1
        )


def test_approx_quartiles_are_within_rank_tolerance(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    exact = run_sql(
        """SELECT start_ts::DATE - scraped_at::DATE AS lead_days,
            list(100 * spots_available::DOUBLE / capacity) AS fills
        FROM schedule_snapshots
        WHERE capacity > 0 AND spots_available IS NOT NULL AND lead_days BETWEEN 0 AND 30
        GROUP BY lead_days ORDER BY lead_days""",
        data_dir,
    )
    estimates = collect_records(
        study_queries.approx_fill_by_lead_day(spark, data_dir).orderBy("lead_days")
    )
    for row, fill_rates in zip(estimates, exact["fills"].to_pylist(), strict=True):
        assert row["observations"] == len(fill_rates)
        for percentile in (25, 50, 75):
            estimate = row[f"p{percentile}_fill"]
            assert 100 * sum(rate < estimate for rate in fill_rates) <= (
                percentile + 1
            ) * len(fill_rates)
            assert 100 * sum(rate <= estimate for rate in fill_rates) >= (
                percentile - 1
            ) * len(fill_rates)
