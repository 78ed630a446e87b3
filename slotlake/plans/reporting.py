"""Multi-table reports, returned as DataFrames keyed by name. The first is the primary table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.operators import (
    bookings,
    captures,
    classes,
    dashboard,
    duplicates,
    lead_times,
    observations,
    quality,
    studies,
)
from slotlake.operators.counts import CountMeaning, convert_to_booked, convert_to_free
from slotlake.operators.frames import union_by_name
from slotlake.operators.groups import lookup_join
from slotlake.operators.repair import repair
from slotlake.session import checkpoint
from slotlake.sites import BUILT_IN_SITES, SiteRegistry

Report = Mapping[str, DataFrame]


def dashboard_report(
    silver: DataFrame,
    dashboard_filter: dashboard.Selection,
    meaning: CountMeaning = CountMeaning(),
) -> Report:
    """Build all dashboard tables for the selected period and sources."""
    silver = convert_to_booked(silver, meaning.counts_free())
    filtered_classes = dashboard_filter.of(silver)
    return {
        "scorecard": dashboard.build_scorecard(silver, dashboard_filter),
        "sources": dashboard.list_selectable_sources(silver),
        "daily_revenue": dashboard.daily_revenue(filtered_classes),
        "fill_heatmap": dashboard.fill_heatmap(filtered_classes),
        "preview": dashboard.preview(filtered_classes),
    }


def status_report(
    silver: DataFrame,
    refresh_log: DataFrame,
    as_of: datetime,
    meaning: CountMeaning = CountMeaning(),
) -> Report:
    """Report operational status: class counts, availability, recent refreshes, upcoming classes."""
    silver = convert_to_free(silver, meaning.counts_free())
    return {
        "summary": classes.summary(silver, as_of),
        "availability": classes.summarize_availability(silver, as_of),
        "recent_refreshes": quality.recent_refreshes(refresh_log, limit=5),
        "upcoming": classes.get_upcoming_classes(silver, as_of, hours=72, limit=10),
    }


def build_demand_report(
    silver: DataFrame,
    as_of: datetime,
    location: str | None = None,
    meaning: CountMeaning = CountMeaning(),
) -> Report:
    """Report demand by location and time. ``location`` filters the profile of upcoming classes."""
    silver = convert_to_free(silver, meaning.counts_free())
    return {
        "location_time_profile": classes.location_time_profile(silver, as_of, location),
        "popular_classes": classes.rank_popular_classes(silver, as_of),
        "weekly_availability": classes.compute_weekly_availability(silver, as_of),
        "peak_times": classes.compute_peak_times(silver, as_of),
    }


def build_studio_report(
    snapshots: DataFrame, meaning: CountMeaning = CountMeaning()
) -> Report:
    """Report each studio's flat-price revenue, and its fill rate by weekday and start time."""
    latest_snapshots = checkpoint(
        convert_to_booked(
            observations.get_latest_per_class(snapshots), meaning.counts_free()
        )
    )
    return {
        "revenue": studies.compute_flat_price_revenue(
            studies.drop_untitled_duplicates(latest_snapshots)
        ),
        "slot_heatmap": studies.slot_heatmap(latest_snapshots),
    }


def build_corrected_report(
    snapshots: DataFrame,
    silver: DataFrame,
    as_of: datetime,
    declared_semantics: CountMeaning = CountMeaning(),
) -> Report:
    """Compare studios by fill rate, revenue and lead time, using each source's count semantics.

    A source's counts are treated as free spots if ``declared_semantics`` says so or, absent a
    declaration, if they mostly decrease over time. All other counts are treated as booked spots.
    """
    count_directions = bookings.infer_count_direction(
        bookings.filter_pre_start_readings(repair(snapshots))
    )
    is_inferred_free = F.bool_or(F.col("count_means").eqNullSafe("free"))
    source_semantics = checkpoint(
        union_by_name(
            snapshots.select("source"), silver.select("source"), count_directions
        )
        .groupBy("source")
        .agg(
            F.coalesce(declared_semantics.counts_free(), is_inferred_free).alias(
                "counts_free"
            )
        )
    )

    def add_count_semantics(df: DataFrame, salt_col: str) -> DataFrame:
        return lookup_join(df, source_semantics, ["source"], spread_by=[salt_col])

    counts_free = F.col("counts_free")
    silver = add_count_semantics(silver, "class_id")
    silver = silver.withColumn(
        "spots_available", F.col("spots_available").cast("bigint")
    )
    filtered_classes = dashboard.Selection.around(as_of.date()).of(
        convert_to_booked(silver, counts_free)
    )
    latest_snapshots = add_count_semantics(
        checkpoint(observations.get_latest_per_class(snapshots)), "id"
    )
    latest_snapshots = convert_to_booked(latest_snapshots, counts_free)
    daily_revenue = dashboard.daily_revenue(filtered_classes)
    flat_revenue = studies.compute_flat_price_revenue(
        studies.drop_untitled_duplicates(latest_snapshots)
    )
    class_lead_times = lead_times.compute_booking_lead_times(
        add_count_semantics(snapshots, "id"), counts_free=counts_free
    )
    availability = classes.summarize_availability(
        convert_to_free(silver, counts_free), as_of
    )

    combined_metrics = union_by_name(
        source_semantics,
        dashboard.compute_kpis(filtered_classes).select(
            "source", "avg_fill_rate", "fully_booked_pct"
        ),
        daily_revenue.select("source", "revenue"),
        flat_revenue.select("source", F.col("revenue").alias("flat_revenue")),
        availability.select("source", F.col("fully_booked").alias("upcoming_full")),
        class_lead_times.select("source", "days_in_advance"),
    )
    sum_cols = (
        "avg_fill_rate",
        "fully_booked_pct",
        "revenue",
        "flat_revenue",
        "upcoming_full",
    )
    studios = (
        combined_metrics.where(classes.is_real_source())
        .groupBy("source")
        .agg(
            F.bool_or("counts_free").alias("counts_free"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in sum_cols),
            F.count("days_in_advance").alias("filled_classes"),
            F.avg("days_in_advance").alias("mean_days"),
        )
    )
    return {
        "studios": studios,
        "daily_revenue": daily_revenue,
        "flat_price_revenue": flat_revenue,
        "lead_times": class_lead_times,
        "fill_heatmap": dashboard.fill_heatmap(filtered_classes),
        "slot_heatmap": studies.slot_heatmap(latest_snapshots),
    }


def build_silver_audit_report(silver: DataFrame) -> Report:
    """Audit silver per source: quality issues, completeness, duplicates, samples and last class."""
    return {
        "defects": quality.count_quality_issues(silver),
        "completeness": quality.compute_completeness(silver),
        "duplicates": duplicates.find_duplicate_groups(silver),
        "samples": classes.sample_per_source(silver),
        "last_classes": classes.get_last_class_per_source(silver),
    }


def build_booking_velocity_report(
    snapshots: DataFrame,
    sites: SiteRegistry = BUILT_IN_SITES,
    meaning: CountMeaning = CountMeaning(),
) -> Report:
    """Report how many days in advance classes fill up: per source, per class and as a histogram."""
    class_lead_times = lead_times.compute_booking_lead_times(
        snapshots, sites=sites, counts_free=meaning.counts_free()
    )
    sources = lead_times.get_lead_time_sources(snapshots, sites)
    return {
        "summary": lead_times.summarize_lead_times(class_lead_times, sources),
        "lead_times": class_lead_times,
        "histogram": lead_times.build_lead_time_histogram(class_lead_times, sources),
    }


def build_capture_file_report(
    files: DataFrame, sites: SiteRegistry = BUILT_IN_SITES
) -> Report:
    """Report the latest observation per class and unparsable dates, directly from capture files."""
    items = captures.file_items(files).where(sites.has_listing())
    items_with_dates = observations.add_class_date(
        observations.add_raw_text_fields(items, sites)
    )
    return {
        "latest_classes": observations.get_latest_per_class(
            items, sites, ties=["file_path", "pos"]
        ),
        "unparsable_dates": quality.find_unparsable_dates(items_with_dates),
    }


def write_report(report: Report, folder: str) -> None:
    """Write each report table to ``<folder>/<name>.parquet``, which must not already exist."""
    for name, df in report.items():
        df.write.parquet(f"{folder}/{name}.parquet")
