"""Booking lead times: how many days ahead classes fill up. Counts are read as free places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.occupancy import COUNT_SEPARATOR
from slotlake.functions.text import parse_int_part, extract_first_number
from slotlake.operators.counts import convert_to_free
from slotlake.operators.items import field
from slotlake.operators.observations import (
    add_class_date,
    add_readable_key,
    add_raw_text_fields,
)
from slotlake.sites import BUILT_IN_SITES, SiteRegistry

MAX_LEAD_DAYS = 30


def get_lead_time_sources(
    snapshots: DataFrame, sites: SiteRegistry = BUILT_IN_SITES
) -> DataFrame:
    """Return the distinct sources for which lead times can be computed."""
    return snapshots.where(sites.has_listing()).select("source").distinct()


def compute_booking_lead_times(
    snapshots: DataFrame,
    max_days: int = MAX_LEAD_DAYS,
    sites: SiteRegistry = BUILT_IN_SITES,
    counts_free: Column | None = None,
) -> DataFrame:
    """Compute the calendar days from each class's first fully booked observation to its date.

    Classes first seen full more than ``max_days`` ahead, or after their date, are excluded.
    Where ``counts_free`` is false, the occupancy text is first converted to free places.
    """
    parsed = add_raw_text_fields(snapshots.where(sites.has_listing()), sites)
    free_count, capacity = (
        parse_int_part(F.col("occupancy"), COUNT_SEPARATOR, index) for index in (0, 1)
    )
    fully_booked = (
        parsed if counts_free is None else convert_to_free(parsed, counts_free)
    ).where(free_count == 0)
    details = F.struct(
        "class_date",
        "slot",
        F.coalesce(field("instructor"), F.lit("Unknown")).alias("instructor"),
        capacity.alias("capacity"),
        F.col("scraped_at").alias("first_full_at"),
        F.datediff("class_date", F.to_date("scraped_at")).alias("days_in_advance"),
    )
    return (
        add_readable_key(add_class_date(fully_booked), sites)
        .where(F.isnotnull("readable_key"))
        .groupBy("source", "readable_key")
        .agg(F.min_by(details, F.struct("scraped_at", "id")).alias("first_full"))
        .select("source", "readable_key", "first_full.*")
        .where(F.col("days_in_advance").between(0, max_days))
    )


def build_lead_time_histogram(
    lead_times: DataFrame, sources: DataFrame, max_days: int = MAX_LEAD_DAYS
) -> DataFrame:
    """Count classes per source and lead day, zero-filling every day from 0 to ``max_days``."""
    lead_days = F.explode(F.sequence(F.lit(0), F.lit(max_days))).alias(
        "days_in_advance"
    )
    return (
        lead_times.unionByName(
            sources.select("source", lead_days), allowMissingColumns=True
        )
        .groupBy("source", "days_in_advance")
        .agg(F.count("readable_key").alias("classes"))
    )


def summarize_lead_times(lead_times: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute lead time statistics and the most common class start hour for each source."""
    lead_days = F.col("days_in_advance")
    return (
        lead_times.unionByName(sources, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.count(lead_days).alias("classes"),
            F.avg(lead_days).alias("mean_days"),
            F.stddev_samp(lead_days).alias("stddev_days"),
            F.min(lead_days).alias("min_days"),
            F.max(lead_days).alias("max_days"),
            F.mode(extract_first_number(F.col("slot")), deterministic=True).alias(
                "popular_hour"
            ),
        )
    )
