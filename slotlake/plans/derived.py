"""Build the derived tables: gold from silver, and the class history from bronze."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import functions as F

from slotlake.operators.changes import build_class_versions
from slotlake.operators.frames import repartition_small_scan
from slotlake.operators.weekly import (
    TREND_WEEKS,
    aggregate_weekly_totals,
    add_rates_and_trends,
)
from slotlake.sites import BUILT_IN_SITES, SiteRegistry
from slotlake.sources.store import Transaction, Store
from slotlake.tables import BRONZE, CHANGED_WEEKS, PAYLOAD_SCHEMA, SILVER, Table

GOLD_METRICS = Table(
    "gold_weekly",
    """source string, week_start date, total_classes bigint, avg_fill_rate double,
    fully_booked_pct double, cancelled_pct double, revenue bigint, revenue_change bigint,
    four_week_fill double""",
    time_column="week_start",
    grain="week",
)

# The same table plus the totals needed to recompute trends without rescanning unchanged weeks.
GOLD = Table(
    GOLD_METRICS.name,
    f"""{GOLD_METRICS.schema}, rated_classes bigint, fill_sum double, full_classes bigint,
    cancelled_classes bigint""",
    time_column="week_start",
    grain="week",
)

CLASS_HISTORY = Table(
    "class_history",
    f"""class_id string, version int, source string, {PAYLOAD_SCHEMA}, valid_from timestamp,
    valid_to timestamp, last_seen_at timestamp, first_snapshot_id bigint, observations bigint""",
    time_column="valid_from",
    grain="month",
)

_GOLD_WATERMARK_KEY = "last change of silver in gold"


def build_history(store: Store, sites: SiteRegistry = BUILT_IN_SITES) -> None:
    """Rebuild ``CLASS_HISTORY`` from bronze, with one row per class version (SCD Type 2)."""
    with store.change() as txn:
        versions = build_class_versions(
            repartition_small_scan(txn.read(BRONZE), "id"), sites
        )
        txn.replace(CLASS_HISTORY, CLASS_HISTORY.by_period(versions))


def update_gold(store: Store) -> None:
    """Incrementally update ``GOLD`` with all changes to silver since the last update.

    Every job that modifies silver logs the weeks it changed. Only those weeks are re-aggregated,
    and only they and the weeks whose trends depend on them are rewritten.
    """
    with store.change() as txn:
        watermark = txn.notes.get(_GOLD_WATERMARK_KEY, -1)
        pending_changes = txn.read(CHANGED_WEEKS).where(F.col("change_no") > watermark)
        week_ordinal = F.datediff("week_start", F.lit(date.min.isoformat())) + 1
        is_unknown_week = F.isnull("week_start") | ~week_ordinal.between(
            1, date.max.toordinal()
        )
        max_change_no, changed_weeks, needs_full_refresh = pending_changes.agg(
            F.max("change_no"), F.collect_set(week_ordinal), F.bool_or(is_unknown_week)
        ).first()
        if needs_full_refresh or _GOLD_WATERMARK_KEY not in txn.notes:
            txn.replace(
                GOLD,
                GOLD.by_period(
                    add_rates_and_trends(aggregate_weekly_totals(txn.read(SILVER)))
                ),
            )
        elif changed_weeks:
            _recompute_weeks(txn, set(changed_weeks))
        txn.notes[_GOLD_WATERMARK_KEY] = (
            watermark if max_change_no is None else max_change_no
        )


def _recompute_weeks(txn: Transaction, changed_weeks: set[int]) -> None:
    """Recompute the weeks starting on the given date ordinals, and any dependent trends."""
    affected_weeks = {
        week + 7 * offset for week in changed_weeks for offset in range(TREND_WEEKS + 1)
    }
    required_weeks = {
        week - 7 * offset
        for week in affected_weeks
        for offset in range(TREND_WEEKS + 1)
    }
    months = {
        f"{day[:7]}-01"
        for day in _ordinals_to_iso_dates(
            week + offset for week in changed_weeks for offset in (0, 6)
        )
    }

    new_totals = aggregate_weekly_totals(txn.read(SILVER, periods=months))
    new_totals = new_totals.where(
        F.col("week_start").cast("string").isin(_ordinals_to_iso_dates(changed_weeks))
    )
    stored_totals = txn.read(
        GOLD, periods=_ordinals_to_iso_dates(required_weeks - changed_weeks)
    ).select(new_totals.columns)
    updated_metrics = add_rates_and_trends(new_totals.union(stored_totals)).where(
        GOLD.period().isin(_ordinals_to_iso_dates(affected_weeks))
    )
    txn.replace(
        GOLD, GOLD.by_period(updated_metrics), _ordinals_to_iso_dates(affected_weeks)
    )


def _ordinals_to_iso_dates(ordinals: Iterable[int]) -> list[str]:
    return [
        str(date.fromordinal(ordinal))
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    ]
