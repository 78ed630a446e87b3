"""Dashboard tables. ``spots_available`` is interpreted as the number of booked places.

Cancelled classes are included in fill rate and revenue; their percentage is reported separately.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlake.functions.dates import weekday_name
from slotlake.functions.occupancy import count_pct
from slotlake.operators.classes import aggregate_by_source_and_overall, is_real_source
from slotlake.operators.groups import salted_join, get_top_n

# Assumed price of a place in whole euros, by source prefix.
PRICES = {"list-": 25, "modal-": 20, "card-": 30, "grid-": 28}
DEFAULT_PRICE = 25

# Mean fill rate thresholds for studio ratings. The epsilon absorbs floating-point error.
GOOD_FILL_THRESHOLD = 75
AVERAGE_FILL_THRESHOLD = 50
_THRESHOLD_EPSILON = 1e-9


@dataclass(frozen=True)
class Selection:
    """Date range and source filter for the classes shown on a dashboard.

    Both bounds are inclusive and evaluated at midnight UTC, so nearly all of the end date is
    excluded. ``sources=None`` selects all non-test sources; an empty list selects every source.
    """

    start: date
    end: date
    sources: Collection[str] | None = None

    @classmethod
    def around(
        cls,
        today: date,
        start: date | None = None,
        end: date | None = None,
        sources: Collection[str] | None = None,
    ) -> Selection:
        """Build a filter that defaults to 90 days before ``today`` through 30 days after.

        If ``start`` is given without ``end``, the range is seven days.
        """
        default_end = start + timedelta(days=7) if start else today + timedelta(days=30)
        return cls(start or today - timedelta(days=90), end or default_end, sources)

    def has_source(self) -> Column:
        if self.sources is None:
            return is_real_source()
        return F.col("source").isin(*self.sources) if self.sources else F.lit(True)

    def of(self, silver: DataFrame) -> DataFrame:
        """Return the classes in ``silver`` that match this filter."""
        lower_bound, upper_bound = (
            datetime.combine(day, time(), UTC) for day in (self.start, self.end)
        )
        return silver.where(
            F.col("start_ts").between(lower_bound, upper_bound) & self.has_source()
        )


def list_selectable_sources(silver: DataFrame) -> DataFrame:
    """Return the distinct sources that a user can select, sorted by name."""
    return silver.select("source").distinct().where(is_real_source()).orderBy("source")


def _percentage(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator * 100.0, denominator), F.lit(0.0))


def compute_kpis(classes: DataFrame) -> DataFrame:
    """Compute dashboard KPIs per source and overall.

    The KPIs are class count, mean fill rate, fully booked and cancelled percentages, and a rating.
    Fill metrics ignore classes with a null fill rate. A metric with a zero denominator is 0.
    """
    fill_rate = count_pct()
    class_count = F.count("class_id")
    kpis = aggregate_by_source_and_overall(
        classes,
        class_count.alias("total_classes"),
        F.coalesce(F.avg(fill_rate), F.lit(0.0)).alias("avg_fill_rate"),
        _percentage(F.count_if(fill_rate >= 100), F.count(fill_rate)).alias(
            "fully_booked_pct"
        ),
        _percentage(F.count_if("is_cancelled"), class_count).alias("cancelled_pct"),
    )
    avg_fill = F.col("avg_fill_rate") - _THRESHOLD_EPSILON
    band = (
        F.when(avg_fill > GOOD_FILL_THRESHOLD, "Good")
        .when(avg_fill > AVERAGE_FILL_THRESHOLD, "Average")
        .otherwise("Low")
    )
    return kpis.withColumn("band", band)


def build_scorecard(silver: DataFrame, dashboard_filter: Selection) -> DataFrame:
    """Run :func:`compute_kpis` on the filtered classes. Selected sources with none get zeros."""
    if dashboard_filter.sources:
        source_col = F.explode(F.lit(list(dashboard_filter.sources))).alias("source")
        sources = silver.sparkSession.range(1).select(source_col)
    else:
        sources = (
            silver.select("source").distinct().where(dashboard_filter.has_source())
        )
    return compute_kpis(
        dashboard_filter.of(silver).unionByName(sources, allowMissingColumns=True)
    )


def price_per_place(prices: Mapping[str, int], default: int) -> Column:
    """Look up a row's price by the longest prefix in ``prices`` that matches its source."""
    price = F.lit(default)
    for prefix in sorted(prices, key=len):
        price = F.when(F.col("source").startswith(prefix), prices[prefix]).otherwise(
            price
        )
    return price.cast("bigint")


def daily_revenue(
    classes: DataFrame,
    prices: Mapping[str, int] = PRICES,
    default_price: int = DEFAULT_PRICE,
) -> DataFrame:
    """Compute revenue per day and source, with daily and cumulative totals across all sources."""
    revenue = F.zeroifnull("spots_available") * price_per_place(prices, default_price)
    per_source = classes.groupBy(
        F.to_date("start_ts").alias("class_date"), "source"
    ).agg(F.sum(revenue).alias("revenue"))
    # The unpartitioned window is safe because there is only one row per calendar day.
    per_day = (
        per_source.groupBy("class_date")
        .agg(F.sum("revenue").alias("day_revenue"))
        .withColumn(
            "cumulative_revenue",
            F.sum("day_revenue").over(Window.orderBy("class_date")),
        )
    )
    return salted_join(per_source, per_day, ["class_date"], spread_by=["source"])


def fill_heatmap(classes: DataFrame, source: str | None = None) -> DataFrame:
    """Pivot mean fill rate by weekday (rows) and start hour (columns). Empty cells are null."""
    filtered = classes if source is None else classes.where(F.col("source") == source)
    cells = filtered.groupBy(
        F.weekday("start_ts").alias("day"),
        F.date_format("start_ts", "'h'HH").alias("hour"),
    ).agg(F.avg(count_pct()).alias("fill"))
    weekdays = classes.sparkSession.range(7, numPartitions=1).selectExpr(
        "int(id) AS day"
    )
    day = F.col("day")
    return (
        cells.where(day.isNotNull())
        .unionByName(weekdays, allowMissingColumns=True)
        .groupBy((day + 1).alias("weekday_no"), weekday_name(day).alias("weekday"))
        .pivot("hour", [f"h{hour:02d}" for hour in range(24)])
        .max("fill")
        .orderBy("weekday_no")
    )


def preview(classes: DataFrame, limit: int = 100) -> DataFrame:
    """Return the display columns of the ``limit`` classes with the latest start times."""
    display_df = classes.select(
        "class_id",
        "source",
        "class_name",
        "instructor",
        "location",
        "start_ts",
        "capacity",
        "spots_available",
        "status",
    )
    return get_top_n(display_df, [F.desc("start_ts"), "class_id"], limit)
