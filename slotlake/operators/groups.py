"""Ranking, row numbering and joins that stay exact and balanced under data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlake.operators.frames import (
    fits_one_task,
    get_shuffle_partitions,
    unique_column_name,
)
from slotlake.session import checkpoint, get_size_setting_bytes

SortOrder = Sequence[Column | str]

# Session config key for the maximum number of rows of one group that a single task may sort.
MAX_GROUP_ROWS_SETTING = "spark.slotlake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Keys with fewer rows than this are never worth salting.
MIN_ROWS_PER_SPLIT = 250


def latest_first_order(time: str = "scraped_at") -> list[Column]:
    """Return the standard sort order for observations: latest time first, then lowest id."""
    return [F.desc(time), F.asc("id")]


def recency(ties: Sequence[str] = ("id",)) -> Column:
    """Return an ascending sort key: latest observation first, then lowest ``ties`` values."""
    return F.struct((-F.unix_micros("scraped_at")).alias("age"), *ties)


def get_latest_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *aggregations: Column,
    ties: Sequence[str] = ("id",),
) -> DataFrame:
    """Return ``columns`` from each group's latest observation, plus any ``aggregations``.

    Partial aggregation means that each map task shuffles only one row per group.
    """
    latest = F.min_by(F.struct(*columns), recency(ties)).alias("_newest")
    return (
        rows.groupBy(*keys)
        .agg(latest, *aggregations)
        .select("*", "_newest.*")
        .drop("_newest")
    )


def get_top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position_col``.

    Spark also applies the limit before the shuffle (by default for limits up to 1,000), so each
    map task shuffles at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(position_col, row_number).where(F.col(position_col) <= limit)


def get_first_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return get_top_n_per_group(rows, keys, order, 1, "_position").drop("_position")


def get_top_n(rows: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a leading ``position`` column, avoiding a full sort."""
    position = F.row_number().over(Window.orderBy(*order)).alias("position")
    return rows.orderBy(*order).limit(limit).select(position, "*")


def add_running_totals(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, weight: Column
) -> DataFrame:
    """Add each group's inclusive cumulative sum of ``weight`` as ``running``, and its ``total``.

    ``order`` must be unique within a group and ``weight`` non-negative. Checking group sizes costs
    an extra scan of ``rows``, so checkpoint expensive inputs. If a group is too large for one
    task, the rows are range-partitioned and each partition is offset by the preceding subtotals.
    """
    max_group_rows = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    if rows.groupBy(*keys).count().where(F.col("count") > max_group_rows).isEmpty():
        return _add_window_totals(rows, keys, order, weight)

    partitioned = checkpoint(
        rows.repartitionByRange(get_shuffle_partitions(rows), *keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumn("_group", F.struct(*keys))
    subtotals = partitioned.groupBy("_group", "_range").agg(
        F.sum(weight).alias("_share")
    )
    # Only a partition's first and last groups can span other partitions, so at most two rows per
    # partition are broadcast.
    offsets = (
        _add_window_totals(subtotals, ["_group"], ["_range"], F.col("_share"))
        .where(F.col("total") > F.col("_share"))
        .select(
            "_group",
            "_range",
            (F.col("running") - F.col("_share")).alias("_before"),
            (F.col("total") - F.col("_share")).alias("_elsewhere"),
        )
    )
    return (
        _add_window_totals(partitioned, ["_group", "_range"], order, weight)
        .join(F.broadcast(offsets), ["_group", "_range"], "left")
        .select(
            *rows.columns,
            (F.col("running") + F.zeroifnull("_before")).alias("running"),
            (F.col("total") + F.zeroifnull("_elsewhere")).alias("total"),
        )
    )


def _add_window_totals(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, weight: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        F.sum(weight).over(running_window).alias("running"),
        F.sum(weight).over(full_window).alias("total"),
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Groups of any size are numbered in parallel, as in :func:`add_running_totals`.
    """
    numbered = add_running_totals(rows, keys, order, F.lit(1))
    return numbered.withColumnsRenamed({"running": "position", "total": "group_size"})


def add_previous_values(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the group's preceding observation.

    ``scraped_at`` must be unique within a group. The first window is partitioned by day, and only
    each day's first and last rows are compared across days, so no task sorts the whole group.
    """
    values = F.struct(*columns)
    day_window = Window.partitionBy(*keys, F.to_date("scraped_at")).orderBy(
        "scraped_at"
    )
    with_daily_lag = rows.withColumns(
        {
            "previous": F.lag(values).over(day_window),
            "_next": F.lead("scraped_at").over(day_window),
        }
    )
    is_interior = F.col("previous").isNotNull() & F.col("_next").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, F.when(is_interior, F.col("scraped_at"))
    ).orderBy("scraped_at")
    previous = F.coalesce("previous", F.lag(values).over(boundary_window))
    return with_daily_lag.withColumn("previous", previous).drop("_next")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting skewed join keys.

    The keys of ``rows`` are counted first, so checkpoint expensive inputs. A key with more rows
    than the average shuffle partition is split by the hash of ``spread_by`` into buckets of about
    that size. Only the lookup rows of these hot keys are replicated. Do not use for right or full
    joins, which would duplicate unmatched lookup rows. An empty ``spread_by`` declares that the
    keys of ``rows`` are unique and disables salting.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema.toNullable()[name].dataType) for name in on)
    )
    hot_keys = _hot_keys(rows, key_hash) if spread_by else {}
    if not hot_keys:
        return rows.join(lookup, list(on), how)
    buckets_by_key = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in hot_keys.items())})"
    )
    num_buckets = F.coalesce(F.try_element_at(buckets_by_key, key_hash), F.lit(1))
    salt_col = unique_column_name(rows, "_salt")
    salted = rows.withColumn(salt_col, F.pmod(F.hash(*spread_by), num_buckets))
    replicated_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated_lookup, [*on, salt_col], how).drop(salt_col)


def _hot_keys(rows: DataFrame, key: Column) -> dict[int, int]:
    """Map each key with more rows than the average shuffle partition to its salt bucket count.

    There are always fewer hot keys than shuffle partitions, regardless of the data.
    """
    if fits_one_task(rows):
        return {}
    num_partitions = get_shuffle_partitions(rows)
    counts = rows.select(key.alias("key")).rollup("key").count()
    top_counts = dict(
        counts.orderBy(F.desc("count")).limit(num_partitions + 1).collect()
    )
    rows_per_bucket = max(top_counts.pop(None, 0) / num_partitions, MIN_ROWS_PER_SPLIT)
    return {
        key: math.ceil(count / rows_per_bucket)
        for key, count in top_counts.items()
        if count > rows_per_bucket
    }


def estimate_total_bytes(*columns: str) -> Column:
    """Return an aggregate estimating the byte size of ``columns``; it is 0 only for empty input."""
    byte_lengths = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string"))) for name in columns
    )
    return F.zeroifnull(F.sum(sum(byte_lengths, F.lit(8))))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[Column | str] = (),
    size: int | None = None,
) -> DataFrame:
    """Join wide ``rows`` to a usually small ``lookup`` with a few scalar columns.

    The lookup is scanned to estimate its size unless ``size`` is given, so checkpoint an expensive
    one. If it fits the session's broadcast threshold, it is broadcast to avoid shuffling ``rows``;
    otherwise this falls back to :func:`salted_join`.
    """
    if size is None:
        size = lookup.agg(estimate_total_bytes(*lookup.columns)).first()[0]
    if not size:
        return rows.join(lookup.limit(0), list(on), how)
    if size <= get_size_setting_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    ):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how, spread_by=spread_by)


def exclude_keys(
    rows: DataFrame,
    excluded: DataFrame,
    key: str,
    *,
    spread_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Anti-join ``rows`` on ``key`` against ``excluded``, which is usually small or empty."""
    if excluded.isEmpty():
        return rows
    excluded_keys = checkpoint(excluded.select(key))
    return lookup_join(rows, excluded_keys, [key], "left_anti", spread_by=spread_by)
