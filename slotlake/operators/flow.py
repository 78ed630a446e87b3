"""Daily counts of places booked and released, derived from polled booking counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slotlake.operators.bookings import is_dominant_direction

POLLED_CLASS_KEY = ("source", "start_ts", "class_name", "instructor", "location")


def smooth_readings(polls: DataFrame) -> DataFrame:
    """Return each class's valid readings before its start, with a median-filtered ``count``.

    A three-point rolling median removes isolated outliers; the first and last readings are left
    unchanged. Readings with the same timestamp are deduplicated before the shuffle, keeping the
    lowest id, so each class has one row per poll.
    """
    raw_count = F.col("spots_available")
    capacity = F.col("capacity")
    is_valid = (
        (capacity > 0)
        & raw_count.between(0, capacity)
        & F.expr("scraped_at < start_ts")
    )
    readings = (
        polls.where(is_valid)
        .groupBy(*POLLED_CLASS_KEY, "scraped_at")
        .agg(
            *(
                F.min_by(name, "id").alias(name)
                for name in ("spots_available", "capacity")
            )
        )
    )
    prev_count = F.lag(raw_count).over(_class_time_window())
    next_count = F.lead(raw_count).over(_class_time_window())
    median = F.greatest(
        F.least(prev_count, next_count),
        F.least(F.greatest(prev_count, next_count), raw_count),
    )
    is_interior = prev_count.isNotNull() & next_count.isNotNull()
    return readings.withColumn(
        "count", F.when(is_interior, median).otherwise(raw_count).cast("long")
    )


def compute_daily_flow(polls: DataFrame) -> DataFrame:
    """Compute ``places_booked`` and ``places_released`` per source and ``booking_date``.

    Each delta is relative to the class's previous reading, regardless of its age. If a source's
    counts mostly decrease, ``counts_free`` is set and they are interpreted as free places. Both
    interpretations are aggregated, so one pass over the polls yields both the flag and the totals.
    """
    count = F.col("count")
    free_count = F.col("capacity") - F.col("count")
    is_last = F.lead("count").over(_class_time_window()).isNull()
    deltas = smooth_readings(polls).select(
        *POLLED_CLASS_KEY,
        F.to_date("scraped_at").alias("booking_date"),
        (count - F.lag(count).over(_class_time_window())).alias("if_booked"),
        (free_count - F.lag(free_count).over(_class_time_window())).alias("if_free"),
        F.when(is_last, count - F.first(count).over(_class_time_window())).alias(
            "overall"
        ),
    )
    metrics = {
        f"{direction}_{delta_col}": F.greatest(sign * F.col(delta_col), F.lit(0))
        for direction, sign in (("booked", 1), ("released", -1))
        for delta_col in ("if_booked", "if_free")
    }
    metrics |= {
        "rising": F.expr("if(overall > 0, 1, 0)"),
        "falling": F.expr("if(overall < 0, 1, 0)"),
    }
    per_day = (
        deltas.where(F.isnotnull("if_booked"))
        .groupBy(*POLLED_CLASS_KEY, "booking_date")
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
        .groupBy("source", "booking_date")
        .agg(
            F.count("*").alias("classes"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )
    # Each window partition has only one row per calendar day.
    falling, rising = (
        F.sum(name).over(Window.partitionBy("source")) for name in ("falling", "rising")
    )
    return per_day.withColumn(
        "counts_free", is_dominant_direction(falling, rising)
    ).selectExpr(
        *("source", "booking_date", "counts_free", "classes"),
        "if(counts_free, booked_if_free, booked_if_booked) AS places_booked",
        "if(counts_free, released_if_free, released_if_booked) AS places_released",
    )


def _class_time_window() -> WindowSpec:
    return Window.partitionBy(*POLLED_CLASS_KEY).orderBy("scraped_at")
