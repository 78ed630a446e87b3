"""Time series of each class's count over its most recent observations.

A *series* is the set of snapshots that share a non-null source, start, end and instructor.
Series are selected from aggregated counts and truncated to their latest steps before the two sides
are joined, so even a heavily skewed series shuffles only a few rows.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlake.functions.dates import SLOT_SEPARATOR
from slotlake.functions.occupancy import count_pct
from slotlake.operators.frames import union_by_name
from slotlake.operators.groups import (
    latest_first_order,
    add_running_totals,
    salted_join,
    get_top_n_per_group,
)
from slotlake.session import checkpoint

SERIES_ORDER = ("start_ts", "end_ts", "instructor")
SERIES_KEY = ("source", *SERIES_ORDER)
DEFAULT_MAX_POINTS = 10


def _get_latest_snapshots(snapshots: DataFrame, max_points: int) -> DataFrame:
    valid_snapshots = snapshots.dropna(subset=list(SERIES_KEY))
    return get_top_n_per_group(
        valid_snapshots, SERIES_KEY, latest_first_order(), max_points
    ).select(
        "id",
        *SERIES_KEY,
        (1 - F.col("position")).alias("step"),
        "scraped_at",
        "spots_available",
        "capacity",
    )


def _count_series_observations(snapshots: DataFrame) -> DataFrame:
    valid_snapshots = snapshots.dropna(subset=list(SERIES_KEY))
    return valid_snapshots.groupBy(*SERIES_KEY).agg(F.count("*").alias("observations"))


def _has_multiple_observations() -> Column:
    return F.col("observations") >= 2


def _build_series_trajectories(
    snapshots: DataFrame, series: DataFrame, max_points: int
) -> DataFrame:
    return _get_latest_snapshots(snapshots, max_points).join(
        series.where(_has_multiple_observations()), list(SERIES_KEY)
    )


def _slot_label() -> Column:
    start, end = (
        F.date_format(col_name, "HH:mm") for col_name in ("start_ts", "end_ts")
    )
    return F.concat(start, F.lit(SLOT_SEPARATOR), end)


def _filter_top_values(
    series: DataFrame, group_cols: list[str], value_col: str, limit: int
) -> DataFrame:
    """Keep series whose ``value_col`` ranks in its group's top ``limit`` by snapshot count."""
    totals = series.groupBy(*group_cols, value_col).agg(
        F.sum("observations").alias("total")
    )
    top_values = get_top_n_per_group(
        totals, group_cols, [F.desc("total"), value_col], limit
    )
    return salted_join(
        series,
        top_values,
        [*group_cols, value_col],
        "left_semi",
        spread_by=SERIES_ORDER,
    )


def build_trajectories(
    snapshots: DataFrame, max_points: int = DEFAULT_MAX_POINTS
) -> DataFrame:
    """Return the latest ``max_points`` snapshots of each series that has at least two.

    The most recent snapshot is ``step`` 0.
    """
    observation_count = F.count("*").over(Window.partitionBy(*SERIES_KEY))
    steps = _get_latest_snapshots(snapshots, max(max_points, 2)).withColumn(
        "observations", observation_count
    )
    return steps.where(
        _has_multiple_observations() & (F.col("step") > -max_points)
    ).drop("observations")


def get_most_observed_trajectories(
    snapshots: DataFrame, limit: int = 12, max_points: int = DEFAULT_MAX_POINTS
) -> DataFrame:
    """Return the trajectories of each source's most observed series, with their ``class_rank``."""
    order_by = [F.desc("observations"), *SERIES_ORDER]
    top_series = get_top_n_per_group(
        _count_series_observations(snapshots), ["source"], order_by, limit, "class_rank"
    )
    return _build_series_trajectories(snapshots, top_series, max_points)


def get_trajectories_by_dimension(
    snapshots: DataFrame,
    values: Mapping[str, Collection[str]] | None = None,
    limit: int = 6,
    max_points: int = DEFAULT_MAX_POINTS,
) -> DataFrame:
    """Return trajectories grouped by the ``instructor``, ``slot`` and ``date`` dimensions.

    ``values`` maps each dimension to the values to include, e.g. ``{"slot": ["09:00 - 09:50"]}``.
    It defaults to each source's ``limit`` most frequent values in all three dimensions.
    """
    dimensions = {
        "instructor": F.col("instructor"),
        "slot": _slot_label(),
        "date": F.date_format("start_ts", "yyyy-MM-dd"),
    }
    if values is not None and not (values and set(values) <= set(dimensions)):
        raise ValueError(f"Name values for one or more of {list(dimensions)}")
    dimension_structs = [
        F.struct(
            F.lit(name).alias("dimension"), dimensions[name].alias("dimension_value")
        )
        for name in values or dimensions
    ]
    series = checkpoint(_count_series_observations(snapshots)).select(
        "*", F.inline(F.array(*dimension_structs))
    )
    if values is None:
        selected_series = _filter_top_values(
            series, ["source", "dimension"], "dimension_value", limit
        )
    else:
        requested_pairs = [
            f"{name}={value}" for name in values for value in values[name]
        ]
        selected_series = series.where(
            F.concat_ws("=", "dimension", "dimension_value").isin(requested_pairs)
        )
    return _build_series_trajectories(snapshots, selected_series, max_points)


def get_trajectories_by_focus(
    snapshots: DataFrame,
    focuses: Collection[str] = ("recent", "popular", "all"),
    limit: int = 15,
    max_points: int = DEFAULT_MAX_POINTS,
) -> DataFrame:
    """Return the trajectories of the first ``limit`` series per source and ``focus``.

    ``recent`` covers the source's last class date and the three days before it, ``popular`` covers
    its four most observed slots, and ``all`` covers every series.
    """
    series = checkpoint(_count_series_observations(snapshots)).withColumn(
        "slot", _slot_label()
    )
    last_class_dates = series.groupBy("source").agg(
        F.to_date(F.max("start_ts")).alias("last_day")
    )
    series_by_focus = {
        "recent": salted_join(
            series, last_class_dates, ["source"], spread_by=SERIES_ORDER
        ).where(F.datediff("last_day", F.to_date("start_ts")) <= 3),
        "popular": _filter_top_values(series, ["source"], "slot", 4),
        "all": series,
    }
    candidates = union_by_name(
        *(series_by_focus[focus].withColumn("focus", F.lit(focus)) for focus in focuses)
    )
    selected_series = get_top_n_per_group(
        candidates.where(_has_multiple_observations()),
        ["source", "focus"],
        SERIES_ORDER,
        limit,
    )
    return _build_series_trajectories(
        snapshots,
        selected_series.select("focus", *SERIES_KEY, "observations"),
        max_points,
    )


def compute_fill_bands(
    snapshots: DataFrame, max_points: int = DEFAULT_MAX_POINTS
) -> DataFrame:
    """Compute the mean and exact quartiles of the fill rate per source and step.

    Shorter series are left-padded with their oldest value to the length of the source's longest.
    Quartiles come from cumulative counts per distinct fill rate, so no single task has to collect
    all of a source's values.
    """
    steps = build_trajectories(snapshots, max_points).withColumn(
        "oldest_step", F.min("step").over(Window.partitionBy(*SERIES_KEY))
    )
    padding_start = F.when(
        F.col("step") == F.col("oldest_step"), 1 - max_points
    ).otherwise(F.col("step"))
    frequencies = checkpoint(
        steps.withColumn("step", F.explode(F.sequence(padding_start, "step")))
        .groupBy("source", "step", count_pct().alias("fill"))
        .agg(
            F.count(count_pct()).alias("series"),
            F.min("oldest_step").alias("oldest_step"),
        )
    )
    return (
        add_running_totals(frequencies, ["source", "step"], ["fill"], F.col("series"))
        .groupBy("source", "step")
        .agg(
            F.sum("series").alias("series_count"),
            F.try_divide(F.sum(F.col("fill") * F.col("series")), F.sum("series")).alias(
                "mean_pct"
            ),
            _fill_quantile(0.25).alias("p25_pct"),
            _fill_quantile(0.75).alias("p75_pct"),
            F.min("oldest_step").alias("oldest_step"),
        )
        .where(F.col("step") >= F.col("oldest_step"))
        .drop("oldest_step")
    )


def _fill_quantile(quantile: float) -> Column:
    """Compute a fill rate quantile by linear interpolation between the two closest ranks."""
    fractional_rank = quantile * (F.col("total") - 1)
    lower, upper = (
        F.min(F.when(F.col("running") > rank, F.col("fill")))
        for rank in (F.floor(fractional_rank), F.ceil(fractional_rank))
    )
    return lower + (upper - lower) * F.max(fractional_rank - F.floor(fractional_rank))
