"""Fit per-studio baselines for how classes fill, and flag anomalous readings.

A baseline is the median and spread of two measures, per studio and lead time: ``fill``
(occupancy) and ``pace`` (its change per day since the class's previous reading). Medians and
quartiles are used because the outliers being detected would distort a mean. Fitting per studio
also handles sites that report a decreasing count of available spots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.occupancy import count_pct
from slotlake.operators.bookings import (
    CLASS_KEY,
    deduplicate_readings,
    filter_pre_start_readings,
)
from slotlake.operators.groups import salted_join, add_previous_values
from slotlake.operators.repair import repair
from slotlake.session import checkpoint
from slotlake.sites import BUILT_IN_SITES, SiteRegistry

MEASURES = ("fill", "pace")

# Lead-time bands double in width: under 1, 3, 7 and 15 days, then 15 days or more.
_MAX_LEAD_BAND = 4
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_MIN_SPREAD_PCT = 5.0
_MEASURE_LIMIT = 200


def compute_measures(
    snapshots: DataFrame, sites: SiteRegistry = BUILT_IN_SITES
) -> DataFrame:
    """Return repaired readings with ``lead_band``, plus ``fill`` and ``pace`` in percentage points."""
    readings = deduplicate_readings(
        filter_pre_start_readings(repair(snapshots, sites))
    ).withColumn("fill", count_pct())
    elapsed_days = F.greatest(
        _days_between("previous.scraped_at", "scraped_at"), F.lit(1.0)
    )
    lead_band = F.floor(F.log2(1 + _days_between("scraped_at", "start_ts")))
    return add_previous_values(readings, CLASS_KEY, ["fill", "scraped_at"]).select(
        *readings.columns,
        ((F.col("fill") - F.col("previous.fill")) / elapsed_days).alias("pace"),
        F.least(lead_band, F.lit(_MAX_LEAD_BAND)).cast("int").alias("lead_band"),
    )


def _days_between(start_col: str, end_col: str) -> Column:
    return (F.unix_seconds(end_col) - F.unix_seconds(start_col)) / 86_400


def fit_baselines(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Compute each measure's median (``usual_*``) and ``*_spread`` per source and lead band.

    A source with fewer than ``min_readings`` values in a band falls back to that band's baseline
    across all sources, then to the global baseline. Measures are rounded to whole points and
    clipped to a limit, which preserves their order, so the exact quartiles need only a few hundred
    counters.
    """

    def compute_quartiles(*keys: str, min_count: int = min_readings) -> DataFrame:
        aggregations = []
        for name in MEASURES:
            clipped = F.when(
                F.abs(name) > _MEASURE_LIMIT, F.signum(name) * _MEASURE_LIMIT
            ).otherwise(F.rint(name))
            quartiles = F.when(
                F.count(clipped) >= min_count, F.percentile(clipped, [0.25, 0.5, 0.75])
            )
            aggregations.append(quartiles.alias(name))
        return readings.groupBy(*keys).agg(F.struct(*aggregations).alias("quartiles"))

    # Safe to broadcast: there is only one row for each of the five bands.
    band_quartiles = F.broadcast(
        compute_quartiles("lead_band").withColumnRenamed("quartiles", "of_band")
    )
    candidates = compute_quartiles("source", "lead_band").join(
        band_quartiles, "lead_band"
    )
    baseline_columns = []
    for name in MEASURES:
        quartiles = F.coalesce(
            *(f"{level}.{name}" for level in ("quartiles", "of_band", "of_all"))
        )
        baseline_columns += [
            quartiles[1].alias(f"usual_{name}"),
            ((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV).alias(f"{name}_spread"),
        ]
    candidates = candidates.withColumn(
        "of_all", compute_quartiles(min_count=1).scalar()
    )
    return candidates.select("source", "lead_band", *baseline_columns)


def flag_anomalies(
    readings: DataFrame, baselines: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return readings with an impossible count or a robust z-score above ``threshold``.

    ``score`` is the larger of the absolute fill and pace z-scores. ``reason`` is
    ``impossible_count``, ``sudden_change`` or ``unusual_level``. The spread is floored at the
    equivalent of one spot, so a single booking in a small class is not flagged.
    """
    min_spread = F.greatest(100 / F.col("capacity"), F.lit(_MIN_SPREAD_PCT))
    fill_score, pace_score = (
        F.abs(F.col(name) - F.col(f"usual_{name}"))
        / F.greatest(f"{name}_spread", min_spread)
        for name in MEASURES
    )
    reason = (
        F.when(~F.col("fill").between(0, 100), "impossible_count")
        .when(pace_score > threshold, "sudden_change")
        .when(fill_score > threshold, "unusual_level")
    )
    return (
        salted_join(
            readings, baselines, ["source", "lead_band"], "left", spread_by=["id"]
        )
        .select(
            "id",
            *CLASS_KEY,
            "scraped_at",
            "spots_available",
            "capacity",
            "fill",
            "usual_fill",
            "pace",
            "usual_pace",
            F.greatest(fill_score, pace_score).alias("score"),
            reason.alias("reason"),
        )
        .where(F.isnotnull("reason"))
    )


def detect_anomalies(
    snapshots: DataFrame, threshold: float = 5.0, sites: SiteRegistry = BUILT_IN_SITES
) -> DataFrame:
    """Fit baselines on ``snapshots`` and flag anomalies in the same data."""
    readings = checkpoint(compute_measures(snapshots, sites))
    return flag_anomalies(readings, fit_baselines(readings), threshold)
