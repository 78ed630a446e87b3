"""Analytical queries over bronze observations: cleaning, revenue, lead times and trajectories."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotlake.operators import (
    estimates,
    flow,
    lead_times,
    observations,
    studies,
    trajectories,
)
from slotlake.plans import reporting
from slotlake.queries.inputs import read, read_for_parsing
from slotlake.sites import BUILT_IN_SITES, CARD, MODAL, matches_source_prefix
from slotlake.tables import BRONZE, POLLS


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, BRONZE)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.add_raw_text_fields(_read_snapshots(spark, data_dir))


def _read_dated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.add_class_date(_texts(spark, data_dir))


def clean_class_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's raw date string and parsed class date."""
    return _read_dated_observations(spark, data_dir).select(
        "id", "source", "date_text", "class_date"
    )


def repair_swapped_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card sites' date strings, with day and month swapped in ISO dates."""
    repaired = observations.repair_swapped_dates(
        _texts(spark, data_dir).where(matches_source_prefix(CARD))
    )
    return repaired.select("id", "source", "date_text", "fixed_text", "changed")


def lenient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's occupancy string and the counts leniently parsed from it."""
    with_counts = observations.add_lenient_counts(_texts(spark, data_dir))
    return with_counts.select(
        "id", "occupancy", "leading_count", "left_count", "right_count"
    )


def readable_class_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a human-readable key for each observation from a list, card or pop-up site."""
    listing_observations = _read_dated_observations(spark, data_dir).where(
        BUILT_IN_SITES.has_listing()
    )
    return observations.add_readable_key(listing_observations).select(
        "id", "source", "readable_key"
    )


def latest_snapshot_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation of each class from the list, card and pop-up sites."""
    return observations.get_latest_per_class(_read_snapshots(spark, data_dir)).select(
        "id", *observations.CLASS_COLUMNS, "occupancy", "scraped_at", "observations"
    )


def latest_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known value of each field for the pop-up sites' classes."""
    return observations.get_latest_pop_up_values(_read_snapshots(spark, data_dir))


def prefer_described_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pop-up sites' classes, dropping those with no description that share a slot."""
    latest = observations.get_latest_per_class(
        _read_snapshots(spark, data_dir).where(matches_source_prefix(MODAL))
    )
    return observations.prefer_titled_rows(latest).selectExpr(
        *(
            "id",
            "source",
            "class_date",
            "slot",
            "detail AS instructor",
            "title AS description",
        ),
        "occupancy",
        "slot_rows",
    )


def slice_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an example drill-down: single-spot classes before July 2025 with occupancy ``1 / 1``."""
    filtered = observations.filter_observations(
        _read_dated_observations(spark, data_dir),
        before=date(2025, 7, 1),
        occupancy="1 / 1",
    )
    return filtered.select(
        "id",
        "source",
        "class_date",
        "slot",
        "instructor",
        "location",
        "occupancy",
        "scraped_at",
    )


def at_capacity_observations(
    spark: SparkSession, data_dir: str, class_date: date | None = None
) -> DataFrame:
    """Return observations whose count equals their capacity, optionally for one class date."""
    at_capacity = observations.filter_at_capacity(_texts(spark, data_dir), class_date)
    return at_capacity.select(
        "id", "source", "class_name", "class_date", "places", "scraped_at"
    )


def flat_price_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative revenue per studio from each class's latest occupancy string."""
    latest = latest_snapshot_per_class(spark, data_dir)
    return studies.compute_flat_price_revenue(studies.drop_untitled_duplicates(latest))


def slot_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each studio's mean fill rate by weekday and start time label."""
    return studies.slot_heatmap(latest_snapshot_per_class(spark, data_dir))


def class_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count classes per studio and title."""
    return studies.value_counts(
        latest_snapshot_per_class(spark, data_dir), "title", "classes"
    )


def class_date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each studio's observations by class date."""
    return studies.build_date_histogram(_read_dated_observations(spark, data_dir))


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many days in advance each class was first observed fully booked."""
    return lead_times.compute_booking_lead_times(_read_snapshots(spark, data_dir))


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each studio's classes by booking lead time in days."""
    return reporting.build_booking_velocity_report(_read_snapshots(spark, data_dir))[
        "histogram"
    ]


def booking_velocity_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare studios by how far in advance their classes are fully booked."""
    return reporting.build_booking_velocity_report(_read_snapshots(spark, data_dir))[
        "summary"
    ]


def occupancy_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten observations of each class."""
    return trajectories.build_trajectories(read(spark, data_dir, BRONZE))


def trajectory_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rate mean and quartiles per studio over each class's last ten observations."""
    return trajectories.compute_fill_bands(read(spark, data_dir, BRONZE))


_TRAJECTORY_COLUMNS = (
    "id",
    *trajectories.SERIES_KEY,
    "step",
    "scraped_at",
    "spots_available",
)


def most_observed_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trajectories of each studio's 12 most frequently observed classes."""
    trajectories_df = trajectories.get_most_observed_trajectories(
        read(spark, data_dir, BRONZE)
    )
    return trajectories_df.select(*_TRAJECTORY_COLUMNS, "class_rank", "observations")


def trajectories_by_dimension(
    spark: SparkSession,
    data_dir: str,
    values: Mapping[str, Collection[str]] | None = None,
) -> DataFrame:
    """Return trajectories for each studio's most frequent instructors, slots and dates.

    Pass ``values`` to select specific dimension values instead.
    """
    trajectories_df = trajectories.get_trajectories_by_dimension(
        read(spark, data_dir, BRONZE), values
    )
    return trajectories_df.select("dimension", "dimension_value", *_TRAJECTORY_COLUMNS)


def focused_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15 trajectories per studio, from its latest days, popular slots and all classes."""
    return trajectories.get_trajectories_by_focus(read(spark, data_dir, BRONZE)).select(
        "focus", *_TRAJECTORY_COLUMNS
    )


def approx_weekly_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct class count per capture week."""
    return estimates.estimate_weekly_classes(read(spark, data_dir, BRONZE))


def approx_fill_by_lead_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fill rate quartiles by number of days before the class."""
    return estimates.estimate_fill_by_lead_day(read(spark, data_dir, BRONZE))


def daily_booking_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spots booked and released per day for each polled studio."""
    return flow.compute_daily_flow(read(spark, data_dir, POLLS))
