"""Per-studio analyses of revenue, fill rate and supply, based on cleaned observations.

Windows partitioned by source run over at most one row per calendar day, never over observations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlake.functions.dates import SLOT_SEPARATOR, weekday_name
from slotlake.functions.text import parse_int_part, pieces
from slotlake.operators.dashboard import DEFAULT_PRICE, price_per_place
from slotlake.operators.frames import compute_once
from slotlake.operators.groups import add_row_numbers
from slotlake.operators.observations import prefer_titled_rows
from slotlake.session import checkpoint
from slotlake.sites import MODAL, matches_source_prefix

# Each studio's single-class price in whole euros, keyed by source prefix.
FLAT_PRICES = {"list-": 25, "card-": 19, "modal-": 22}


def drop_untitled_duplicates(latest: DataFrame) -> DataFrame:
    """Drop the untitled duplicates that modal sites produce from the latest class observations."""
    modal_rows = prefer_titled_rows(latest.where(matches_source_prefix(MODAL)))
    return latest.where(~matches_source_prefix(MODAL)).unionByName(
        modal_rows.drop("slot_rows")
    )


def compute_flat_price_revenue(
    latest: DataFrame, prices: Mapping[str, int] = FLAT_PRICES
) -> DataFrame:
    """Compute daily, cumulative and total revenue per source, using the count as booked spots."""
    booked = F.zeroifnull(parse_int_part(F.col("occupancy"), "/", 0))
    daily_revenue = (
        latest.where(F.isnotnull("class_date"))
        .groupBy("source", "class_date", F.weekday("class_date").alias("weekday"))
        .agg(F.sum(booked * price_per_place(prices, DEFAULT_PRICE)).alias("revenue"))
    )
    source_window = Window.partitionBy("source")
    return daily_revenue.withColumns(
        {
            "cumulative_revenue": F.sum("revenue").over(
                source_window.orderBy("class_date")
            ),
            "total_revenue": F.sum("revenue").over(source_window),
        }
    )


def slot_heatmap(latest: DataFrame) -> DataFrame:
    """Compute the mean fill rate (1 is full) per source, weekday and start label.

    Fill rates are first rounded half to even, to one decimal place, or two for modal sites because
    their classes are small. Classes whose rounded fill rate is zero are excluded.
    """
    occupancy = F.col("occupancy")
    count, capacity = (parse_int_part(occupancy, "/", i) for i in (0, 1))
    scale = F.when(matches_source_prefix(MODAL), 100).otherwise(10)
    fill_rate = F.rint(F.try_divide(count, capacity) * scale) / scale
    valid_rows = latest.dropna(subset=["class_date", "slot"]).where(
        F.array_size(pieces(occupancy, "/")) == 2
    )
    return (
        compute_once(valid_rows, "fill", fill_rate)
        .where(F.col("fill") > 0)
        .groupBy(
            "source",
            weekday_name(F.weekday("class_date")).alias("weekday"),
            F.substring_index("slot", SLOT_SEPARATOR, 1).alias("start_label"),
        )
        .agg(F.count("*").alias("classes"), F.avg("fill").alias("avg_fill"))
    )


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Count each non-null value of ``column`` per source; ``position`` 1 is the most frequent."""
    non_null_rows = df.where(F.isnotnull(column))
    counts = checkpoint(
        non_null_rows.groupBy("source", column).agg(F.count("*").alias(count_name))
    )
    return add_row_numbers(counts, ["source"], [F.desc(count_name), column]).select(
        *counts.columns, F.col("position").cast("int")
    )


def build_date_histogram(df: DataFrame, bins: int = 30) -> DataFrame:
    """Count observations per source in equal-width bins spanning its range of class dates.

    Incorrectly parsed dates show up as outlier bins. Empty bins are included.
    """
    source_window = Window.partitionBy("source")
    daily_counts = (
        df.where(F.isnotnull("class_date"))
        .groupBy("source", "class_date")
        .count()
        .withColumns(
            {
                "first_date": F.min("class_date").over(source_window),
                "last_date": F.max("class_date").over(source_window),
            }
        )
    )
    day_offset = F.datediff("class_date", "first_date")
    span_days = F.greatest(F.datediff("last_date", "first_date"), F.lit(1))
    last_bin = F.lit(bins - 1)
    bin_index = F.least(
        F.floor(day_offset.cast("bigint") * bins / span_days).cast("int"), last_bin
    )
    # Explode the first date across all bins so that empty bins still get a row.
    output_bins = F.when(day_offset == 0, F.sequence(F.lit(0), last_bin)).otherwise(
        F.array(bin_index)
    )
    observations = F.when(F.col("bin") == bin_index, F.col("count")).otherwise(0)
    return (
        daily_counts.withColumn("bin", F.explode(output_bins))
        .groupBy("source", "bin", "first_date", "last_date")
        .agg(F.sum(observations).alias("observations"))
    )
