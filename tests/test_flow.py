"""Tests for daily bookings and releases, using hand-computed cases."""

from datetime import date, timedelta

from slotlake.operators.flow import compute_daily_flow
from slotlake.tables import POLLS
from tests.support import utc_time, make_df, physical_plan, values


def make_poll_rows(source, class_name, counts, capacities=None):
    """Build one poll row per count, at 12-hour intervals starting on June 1."""
    return [
        {
            "id": step,
            "source": source,
            "class_name": class_name,
            "start_ts": utc_time("06-20"),
        }
        | {"scraped_at": utc_time("06-01") + timedelta(hours=12 * step)}
        | {"spots_available": count, "capacity": capacities[step] if capacities else 20}
        for step, count in enumerate(counts)
    ]


def collect_booking_flow(spark, rows):
    flow_df = compute_daily_flow(make_df(spark, POLLS, rows))
    return values(flow_df, *flow_df.columns[1:], order="booking_date")


def test_isolated_outlier_is_not_counted_as_bookings(spark):
    rows = make_poll_rows("live-a", None, [2, 2, 19, 3, None, 21, 3, 1])
    duplicates = [row | {"id": 100, "spots_available": 9} for row in rows[:2]] * 500
    assert collect_booking_flow(spark, rows + duplicates) == [
        (date(2025, 6, 1), False, 1, 0, 0),
        (date(2025, 6, 2), False, 1, 1, 0),
        (date(2025, 6, 4), False, 1, 0, 2),
    ]


def test_inferring_free_spots_requires_five_classes_with_decreasing_counts(spark):
    four_class_rows = [
        row for name in "abcd" for row in make_poll_rows("live-a", name, [9, 7])
    ]
    assert collect_booking_flow(spark, four_class_rows) == [
        (date(2025, 6, 1), False, 4, 0, 8)
    ]
    reduced_capacity_rows = make_poll_rows("live-a", "e", [9, 5], capacities=[20, 15])
    assert collect_booking_flow(spark, four_class_rows + reduced_capacity_rows) == [
        (date(2025, 6, 1), True, 5, 8, 1)
    ]


def test_polls_are_scanned_once(spark, test_data):
    polls_df = spark.read.parquet(str(test_data / "sf0.001/occupancy_polls.parquet"))
    assert physical_plan(compute_daily_flow(polls_df)).count("FileScan") == 1
