"""Reporting queries over the silver table, and views over the bronze table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.functions.occupancy import booking_rate, count_pct
from slotlake.operators import classes, dashboard, schedule
from slotlake.operators.counts import CountMeaning
from slotlake.operators.dashboard import Selection
from slotlake.plans import reporting
from slotlake.queries.inputs import AS_OF, read, read_for_parsing
from slotlake.tables import BRONZE, PAYLOAD_COLUMNS, REFRESH_LOG, RUNS, SILVER

DEFAULT_SELECTION = Selection.around(AS_OF.date())


def dashboard_report(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the dashboard KPIs, overall and per studio."""
    return reporting.dashboard_report(read(spark, data_dir, SILVER), selection)[
        "scorecard"
    ]


def corrected_studio_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    declared: CountMeaning = CountMeaning(),
) -> DataFrame:
    """Return fill rate, revenue and booking velocity per studio, corrected for count semantics."""
    snapshots = read_for_parsing(spark, data_dir, BRONZE)
    silver = read(spark, data_dir, SILVER)
    return reporting.build_corrected_report(snapshots, silver, as_of, declared)[
        "studios"
    ]


def list_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sources that can be selected in the dashboard."""
    return dashboard.list_selectable_sources(read(spark, data_dir, SILVER))


def classes_in_period(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the selected classes, latest first, with a percentage per count interpretation."""
    classes_with_rates = selection.of(read(spark, data_dir, SILVER)).select(
        "class_id",
        "source",
        "class_name",
        "instructor",
        "location",
        "start_ts",
        "capacity",
        "spots_available",
        "is_cancelled",
        count_pct().alias("fill_pct"),
        booking_rate().alias("booking_rate"),
    )
    return classes_with_rates.orderBy(F.desc("start_ts"), "class_id")


def preview_classes(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the 100 selected classes with the latest start times."""
    return dashboard.preview(selection.of(read(spark, data_dir, SILVER)))


def daily_revenue(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Estimate revenue per day and studio, with daily and running totals."""
    return dashboard.daily_revenue(selection.of(read(spark, data_dir, SILVER)))


def fill_heatmap(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    source: str | None = None,
) -> DataFrame:
    """Compute the mean fill rate by weekday and start hour, optionally for a single source."""
    return dashboard.fill_heatmap(selection.of(read(spark, data_dir, SILVER)), source)


def status_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return class counts per studio and overall."""
    silver = read(spark, data_dir, SILVER)
    refresh_log = read(spark, data_dir, REFRESH_LOG)
    return reporting.status_report(silver, refresh_log, as_of)["summary"]


def search_classes(
    spark: SparkSession, data_dir: str, term: str = "Ri_e%o", as_of: datetime = AS_OF
) -> DataFrame:
    """Return the first 50 recent or future classes that match ``term``."""
    classes_df = read(spark, data_dir, SILVER).select(
        "class_id",
        "source",
        "class_name",
        "instructor",
        "location",
        "start_ts",
        "end_ts",
        "spots_available",
        "capacity",
        "status",
        "is_cancelled",
    )
    return classes.search(classes_df, term, as_of)


def upcoming_classes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the next 20 non-cancelled classes that start within a day."""
    return classes.get_upcoming_classes(read(spark, data_dir, SILVER), as_of)


def availability_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize the available spots in each studio's upcoming classes."""
    return classes.summarize_availability(read(spark, data_dir, SILVER), as_of)


def location_time_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Aggregate upcoming classes and their availability by location, weekday and hour."""
    return classes.location_time_profile(read(spark, data_dir, SILVER), as_of, location)


def popular_classes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank class and location pairs by booking rate, from 30 days before ``as_of`` onward."""
    return classes.rank_popular_classes(read(spark, data_dir, SILVER), as_of)


def weekly_availability(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute mean availability per studio and week, from eight weeks before ``as_of`` onward."""
    return classes.compute_weekly_availability(read(spark, data_dir, SILVER), as_of)


def peak_times(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute class counts and booking rates by weekday and hour, from four weeks ago onward."""
    return classes.compute_peak_times(read(spark, data_dir, SILVER), as_of)


def last_class_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class with the latest start time for each studio."""
    last_classes = classes.get_last_class_per_source(read(spark, data_dir, SILVER))
    return last_classes.select("source", "class_id", *PAYLOAD_COLUMNS)


def latest_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze item as of its latest run and register the ``latest_schedule`` view."""
    latest = schedule.get_latest_schedule(
        read(spark, data_dir, BRONZE), read(spark, data_dir, RUNS)
    )
    latest.createOrReplaceTempView("latest_schedule")
    return latest


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest capture run per source and register the ``latest_runs`` view."""
    latest = schedule.get_latest_runs(read(spark, data_dir, RUNS))
    latest.createOrReplaceTempView("latest_runs")
    return latest


def upcoming_schedule(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the future classes in the latest bronze schedule, earliest first."""
    snapshots = read(spark, data_dir, BRONZE)
    runs = read(spark, data_dir, RUNS)
    return schedule.get_upcoming_schedule(snapshots, runs, as_of).select(
        "id", "source", "class_name", "location", "start_ts", "spots_available"
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class count of each capture run, newest first."""
    return schedule.get_run_history(
        read(spark, data_dir, RUNS), read(spark, data_dir, BRONZE)
    )


def item_history(
    spark: SparkSession, data_dir: str, item_uid: str | None = None
) -> DataFrame:
    """Return the observations of one item, or of all items with an ID, numbered newest first."""
    return schedule.get_item_history(read(spark, data_dir, BRONZE), item_uid)


def source_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the class locations observed for each source."""
    return schedule.list_source_locations(read(spark, data_dir, BRONZE))


def bronze_extent(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize the time range, size and freshness of the bronze table."""
    return schedule.bronze_extent(read(spark, data_dir, BRONZE), as_of)
