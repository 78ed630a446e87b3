"""Approximate, sketch-based aggregations over the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.functions.dates import week_start
from slotlake.functions.occupancy import count_pct, has_counts

# 2^14 HLL registers give a standard error of about 0.8%, and are near exact at low cardinality.
SKETCH_PRECISION = 14
# Quantiles have a relative rank error of at most 1/1000.
QUANTILE_ACCURACY = 1000


def estimate_weekly_classes(snapshots: DataFrame) -> DataFrame:
    """Estimate the number of distinct classes per capture week, per source and overall.

    Bronze is scanned once; the overall estimate is the union of the per-source HLL sketches.
    """
    # xxhash64 skips nulls, so without the null flag (name=x, location=null) would collide with
    # (name=null, location=x).
    class_hash = F.xxhash64(
        "source", "start_ts", "class_name", F.isnull("class_name"), "location"
    )
    per_source = (
        snapshots.where(F.isnotnull("start_ts"))
        .groupBy(week_start("scraped_at").alias("week_start"), "source")
        .agg(
            F.count("*").alias("observations"),
            F.hll_sketch_agg(class_hash, SKETCH_PRECISION).alias("sketch"),
        )
    )
    source_in_scope = F.when(F.col("scope") == "source", F.col("source"))
    return (
        per_source.withColumn("scope", F.explode(F.lit(["source", "all"])))
        .groupBy("week_start", "scope", source_in_scope.alias("source"))
        .agg(
            F.sum("observations").alias("observations"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_classes"),
        )
    )


def estimate_fill_by_lead_day(snapshots: DataFrame, max_days: int = 30) -> DataFrame:
    """Estimate the booking curve: fill rate quartiles by calendar days before the class."""
    quartiles = F.percentile_approx(count_pct(), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        snapshots.where(has_counts())
        .withColumn(
            "lead_days", F.datediff(F.to_date("start_ts"), F.to_date("scraped_at"))
        )
        .where(F.col("lead_days").between(0, max_days))
        .groupBy("lead_days")
        .agg(
            F.count("*").alias("observations"),
            quartiles[0].alias("p25_fill"),
            quartiles[1].alias("p50_fill"),
            quartiles[2].alias("p75_fill"),
        )
    )
