"""Backfill times and counts that failed to parse at load time from the item's raw fields."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions import dates
from slotlake.functions.text import parse_int, pieces, trim_whitespace
from slotlake.operators.frames import compute_once
from slotlake.operators.items import field, parse_item_fields
from slotlake.sites import BUILT_IN_SITES, CountRepair, SiteRegistry, TimeRepair


def repair_times(
    snapshots: DataFrame, sites: SiteRegistry = BUILT_IN_SITES, year: int | None = None
) -> DataFrame:
    """Backfill ``start_ts`` and ``end_ts`` where the start is null and both can be derived.

    Dates without a year use ``year``, which defaults to the capture year. Adds ``times_repaired``.
    """
    return _add_repaired_times(
        _parse_items_if_needed(_lacks_times(), snapshots, sites), sites, year
    )


def repair_counts(
    snapshots: DataFrame, sites: SiteRegistry = BUILT_IN_SITES
) -> DataFrame:
    """Re-parse the occupancy text where ``capacity`` is null or 0. Adds ``counts_repaired``.

    Only the capacity has to parse: ``? / 5`` sets the capacity and leaves the count unchanged.
    """
    return _add_repaired_counts(
        _parse_items_if_needed(_lacks_counts(), snapshots, sites), sites
    )


def repair(
    snapshots: DataFrame, sites: SiteRegistry = BUILT_IN_SITES, year: int | None = None
) -> DataFrame:
    """Repair times and counts, keeping the columns of ``snapshots``."""
    parsed = _parse_items_if_needed(_lacks_times() | _lacks_counts(), snapshots, sites)
    return _add_repaired_counts(
        _add_repaired_times(parsed, sites, year), sites
    ).selectExpr(*snapshots.columns)


def _lacks_times() -> Column:
    return F.isnull("start_ts")


def _lacks_counts() -> Column:
    return F.zeroifnull("capacity") == 0


def _parse_items_if_needed(
    needs_repair: Column, snapshots: DataFrame, sites: SiteRegistry
) -> DataFrame:
    fields = sites.fields(
        lambda rules: (*rules.time_repair.fields(), rules.count_repair.occupancy)
    )
    return parse_item_fields(snapshots, fields, only_if=needs_repair)


def _add_repaired_times(
    parsed: DataFrame, sites: SiteRegistry, year: int | None
) -> DataFrame:
    time_inputs, times, repaired_columns = _build_time_repair_columns(sites, year)
    with_times = compute_once(parsed.withColumn("_clues", time_inputs), "_times", times)
    return with_times.withColumns(repaired_columns).drop("_clues", "_times")


@lru_cache
def _build_time_repair_columns(
    sites: SiteRegistry, year: int | None
) -> tuple[Column, Column, dict[str, Column]]:
    """Build expressions for the inputs (``_clues``), parsed ``_times`` and repaired columns."""
    class_year = F.year("scraped_at") if year is None else F.lit(year)

    def build_time_inputs(rule: TimeRepair) -> Column:
        date_candidates = [F.lit(None).cast("date")]
        if rule.day_first_date:
            date_candidates.append(dates.day_first_date(field(rule.day_first_date)))
        if rule.worded_date:
            date_candidates.append(
                dates.worded_date(field(rule.worded_date), class_year, rule.months)
            )
        return F.struct(
            F.coalesce(*date_candidates).alias("date"),
            pieces(field(rule.slot), dates.SLOT_SEPARATOR).alias("ends"),
            field(rule.start).alias("start"),
            F.lit(rule.minutes).alias("minutes"),
        )

    date = F.col("_clues.date")
    slot_parts = F.col("_clues.ends")
    start_text = F.col("_clues.start")
    slot_times = F.array(
        *(
            dates.parse_24h_time(date, trim_whitespace(F.get(slot_parts, i)))
            for i in (0, 1)
        )
    )
    parsed_start = F.coalesce(
        dates.parse_12h_time(date, start_text), dates.parse_24h_time(date, start_text)
    )
    times = F.when(F.array_size(slot_parts) == 2, slot_times).otherwise(
        F.array(parsed_start)
    )
    start = F.get("_times", 0)
    end = F.when(F.array_size("_times") == 2, F.get("_times", 1)).otherwise(
        F.timestamp_add("MINUTE", "_clues.minutes", start)
    )
    is_repaired = _lacks_times() & start.isNotNull() & end.isNotNull()
    repaired_columns = {
        "start_ts": F.when(is_repaired, start).otherwise(F.col("start_ts")),
        "end_ts": F.when(is_repaired, end).otherwise(F.col("end_ts")),
        "times_repaired": is_repaired,
    }
    return (
        sites.choose(lambda rules: rules.time_repair, build_time_inputs),
        times,
        repaired_columns,
    )


def _add_repaired_counts(parsed: DataFrame, sites: SiteRegistry) -> DataFrame:
    occupancy_parts, counts, repaired_columns = _build_count_repair_columns(sites)
    with_counts = compute_once(
        parsed.withColumn("_sides", occupancy_parts), "_numbers", counts
    )
    return with_counts.withColumns(repaired_columns).drop("_sides", "_numbers")


@lru_cache
def _build_count_repair_columns(
    sites: SiteRegistry,
) -> tuple[Column, Column, dict[str, Column]]:
    """Build expressions for the split text (``_sides``), parsed ``_numbers`` and repaired columns."""

    def split_occupancy(rule: CountRepair) -> Column:
        return pieces(field(rule.occupancy), rule.separator)

    counts = F.array(*(parse_int(trim_whitespace(F.get("_sides", i))) for i in (0, 1)))
    counts_if_needed = F.when(_lacks_counts() & (F.array_size("_sides") == 2), counts)
    new_count = F.get("_numbers", 0)
    new_capacity = F.get("_numbers", 1)
    capacity = F.coalesce(new_capacity, "capacity")
    count = F.coalesce(F.when(new_capacity.isNotNull(), new_count), "spots_available")
    is_unchanged = F.equal_null(capacity, "capacity") & F.equal_null(
        count, "spots_available"
    )
    repaired_columns = {
        "capacity": capacity,
        "spots_available": count,
        "counts_repaired": ~is_unchanged,
    }
    return (
        sites.choose(lambda rules: rules.count_repair, split_occupancy),
        counts_if_needed,
        repaired_columns,
    )
