"""Weekly aggregates and trends per studio. ``spots_available`` is interpreted as booked spots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlake.functions.dates import week_start
from slotlake.functions.occupancy import count_pct
from slotlake.operators.classes import is_real_source
from slotlake.operators.dashboard import DEFAULT_PRICE, PRICES, price_per_place

# Number of preceding weeks in the trend lookback window.
TREND_WEEKS = 3


def aggregate_weekly_totals(silver: DataFrame) -> DataFrame:
    """Aggregate the base counts and sums for all metrics, per real source and ``week_start``."""
    fill_rate = count_pct()
    class_revenue = F.zeroifnull("spots_available") * price_per_place(
        PRICES, DEFAULT_PRICE
    )
    return (
        silver.where(is_real_source() & F.isnotnull("start_ts"))
        .groupBy("source", week_start("start_ts").alias("week_start"))
        .agg(
            F.count("*").alias("total_classes"),
            F.sum(class_revenue).alias("revenue"),
            F.count(fill_rate).alias("rated_classes"),
            F.sum(fill_rate).alias("fill_sum"),
            F.count_if(fill_rate >= 100).alias("full_classes"),
            F.count_if("is_cancelled").alias("cancelled_classes"),
        )
    )


def add_rates_and_trends(weekly_totals: DataFrame) -> DataFrame:
    """Add rate and trend columns. The windows run over one row per source and calendar week."""
    source_window = Window.partitionBy("source").orderBy(F.unix_date("week_start"))
    previous_week = source_window.rangeBetween(-7, -7)
    rolling_window = source_window.rangeBetween(-7 * TREND_WEEKS, 0)
    rates = {
        "avg_fill_rate": F.try_divide("fill_sum", "rated_classes"),
        "fully_booked_pct": F.try_divide(100 * F.col("full_classes"), "rated_classes"),
        "cancelled_pct": F.try_divide(
            100 * F.col("cancelled_classes"), "total_classes"
        ),
    }
    rolling_fill_rate = F.try_divide(
        F.sum("fill_sum").over(rolling_window),
        F.sum("rated_classes").over(rolling_window),
    )
    revenue_change = F.col("revenue") - F.sum("revenue").over(previous_week)
    rate_cols = {name: F.zeroifnull(rate) for name, rate in rates.items()}
    return weekly_totals.withColumns(
        rate_cols
        | {"revenue_change": revenue_change, "four_week_fill": rolling_fill_rate}
    )
