"""Data quality checks for the completeness and consistency of captures, snapshots and classes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.functions import json_text
from slotlake.functions.text import null_if_empty
from slotlake.operators.classes import is_real_source
from slotlake.operators.groups import (
    latest_first_order,
    add_row_numbers,
    add_running_totals,
    salted_join,
    get_top_n,
    get_top_n_per_group,
)
from slotlake.operators.items import field, parse_item_fields
from slotlake.operators.schedule import count_snapshots_per_run
from slotlake.session import checkpoint
from slotlake.sites import CARD, GRID


@dataclass(frozen=True)
class FieldRequirement:
    """Required fields for items whose source starts with ``prefix``."""

    prefix: str
    fields: Sequence[str]
    allow_empty: bool = False


FIELD_REQUIREMENTS = (
    FieldRequirement(
        CARD.prefix, ("name", "date", "hour", "address", "instructor", "availability")
    ),
    FieldRequirement(GRID.prefix, ("status", "details"), allow_empty=True),
)

RECONCILED_COLUMNS = (
    "capacity",
    "class_name",
    "instructor",
    "location",
    "spots_available",
    "status",
    "url",
)


def count_quality_issues(silver: DataFrame) -> DataFrame:
    """Count classes per source with a missing name or start, or invalid capacity or availability."""
    return silver.groupBy("source").agg(
        F.count("*").alias("total_classes"),
        F.count_if(F.isnull("class_name")).alias("missing_class_name"),
        F.count_if(F.isnull("start_ts")).alias("missing_start_time"),
        F.count_if(F.zeroifnull("capacity") <= 0).alias("invalid_capacity"),
        F.count_if(F.col("spots_available") < 0).alias("negative_availability"),
    )


def compute_completeness(df: DataFrame) -> DataFrame:
    """Count non-null values per real source and column in one scan, omitting all-null columns."""
    columns = [name for name in df.columns if name != "source"]
    return (
        df.where(is_real_source())
        .groupBy("source")
        .agg(*(F.count(name).alias(name) for name in columns))
        .unpivot("source", columns, "column_name", "non_null_count")
        .where(F.col("non_null_count") > 0)
    )


def missing_fields(
    items: DataFrame,
    requirements: Sequence[FieldRequirement] = FIELD_REQUIREMENTS,
    max_examples: int = 5,
) -> DataFrame:
    """Count the items missing each required field per capture, and list their first positions."""
    has_requirement = F.lit(False)
    missing_field_exprs = []
    for requirement in requirements:
        matches_prefix = F.col("source").startswith(requirement.prefix)
        has_requirement |= matches_prefix
        for name in requirement.fields:
            value = (
                field(name) if requirement.allow_empty else null_if_empty(field(name))
            )
            missing_field_exprs.append(F.when(matches_prefix & value.isNull(), name))
    keys = ["run_id", "source", "field"]
    violations = (
        parse_item_fields(
            items.where(has_requirement),
            (name for rule in requirements for name in rule.fields),
        )
        .withColumn("field", F.explode(F.array(*missing_field_exprs)))
        .where(F.isnotnull("field"))
        .select(*keys, "id", "pos")
        .distinct()
    )
    first_positions = (
        get_top_n_per_group(violations, keys, ["pos"], max_examples)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("pos")).alias("first_positions"))
    )
    return (
        violations.groupBy(*keys)
        .agg(F.count("*").alias("missing_count"))
        .join(first_positions, keys)
    )


def profile_field_drift(snapshots: DataFrame) -> DataFrame:
    """Profile top-level JSON fields per source: presence, non-empty counts, first and last seen."""
    # Also count each snapshot under a null field name to get per-source totals in the same pass.
    parser = json_text.StrictJsonParser(json_text.OBJECT_SCHEMA)
    item = parser.value(F.col("parsed"))
    field_names = F.ifnull(F.array_distinct(F.map_keys(item)), F.array())
    counts = checkpoint(
        snapshots.withColumn("parsed", parser.parse(F.col("raw")))
        .withColumn(
            "field", F.explode(F.array_append(field_names, F.lit(None).cast("string")))
        )
        .groupBy("source", "field")
        .agg(
            F.count("*").alias("present"),
            F.count_if(item[F.col("field")] != "").alias("filled"),
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
        )
    )
    totals = counts.where(F.isnull("field")).select(
        "source", F.col("present").alias("total")
    )
    field_counts = counts.where(F.isnotnull("field"))
    field_stats = salted_join(field_counts, totals, ["source"], spread_by=["field"])
    absent = (F.col("total") - F.col("present")).alias("absent")
    return field_stats.select(
        "source", "field", "present", "filled", absent, "first_seen", "last_seen"
    )


def find_unparsable_dates(df: DataFrame) -> DataFrame:
    """Count each ``date_text`` with a null ``class_date``, alongside its source's parsable count."""
    unparsable_text = F.when(F.isnull("class_date"), F.col("date_text")).alias(
        "date_text"
    )
    counts = checkpoint(
        df.where(F.isnotnull("date_text"))
        .groupBy("source", unparsable_text)
        .agg(F.count("*").alias("occurrences"))
    )
    parsable_counts = counts.where(F.isnull("date_text")).select(
        "source", F.col("occurrences").alias("source_parsable")
    )
    unparsable_counts = counts.where(F.isnotnull("date_text"))
    joined = salted_join(
        unparsable_counts, parsable_counts, ["source"], "left", spread_by=["date_text"]
    )
    return joined.fillna({"source_parsable": 0})


def flag_short_captures(
    runs: DataFrame, snapshots: DataFrame, lookback_runs: int = 10
) -> DataFrame:
    """Classify each run as ``empty``, ``short`` or ``ok``.

    A run is short if its snapshot count is below half of ``usual_size``, the median over its
    source's previous ``lookback_runs`` non-empty runs. Short captures cause classes that are still
    scheduled to be marked as cancelled.
    """
    run_sizes = checkpoint(
        count_snapshots_per_run(
            runs.select("run_id", "source", "started_at"), snapshots
        )
    )
    is_non_empty = (F.col("snapshots") > 0).cast("int")
    running_counts = add_running_totals(
        run_sizes, ["source"], ["started_at", "run_id"], is_non_empty
    )
    # Explode each non-empty run into every lookback window that contains it.
    window_index = F.explode(
        F.sequence("running", F.least(F.col("running") + lookback_runs - 1, "total"))
    )
    baselines = (
        running_counts.where(F.col("snapshots") > 0)
        .withColumn("filled_before", window_index)
        .groupBy("source", "filled_before")
        .agg(F.median("snapshots").alias("usual_size"))
    )
    runs_with_baseline = salted_join(
        running_counts.withColumn("filled_before", F.col("running") - is_non_empty),
        baselines,
        ["source", "filled_before"],
        "left",
        spread_by=["run_id"],
    )
    verdict = (
        F.when(F.col("snapshots") == 0, "empty")
        .when(F.col("snapshots") * 2 < F.col("usual_size"), "short")
        .otherwise("ok")
    )
    return runs_with_baseline.select(
        *run_sizes.columns, "usual_size", verdict.alias("verdict")
    )


def reconcile(silver: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Reconcile silver with bronze per slot, keyed by source, start time and end time.

    Where the row counts match, rows are paired in load order and ``differing_columns`` lists the
    columns that differ in any pair. Only slots with matching counts are sorted.
    """

    def normalize_side(
        df: DataFrame, is_latest: bool, load_order_col: str, tiebreak_col: str | None
    ) -> DataFrame:
        return df.where(F.isnotnull("start_ts")).select(
            F.struct("source", "start_ts", "end_ts").alias("slot"),
            F.lit(is_latest).alias("is_latest"),
            F.col(load_order_col).alias("load_order"),
            (F.col(tiebreak_col) if tiebreak_col else F.lit("")).alias("tie"),
            F.struct(*RECONCILED_COLUMNS).alias("values"),
        )

    is_latest = F.col("is_latest")
    combined = normalize_side(silver, True, "source_snapshot_id", "class_id").union(
        normalize_side(snapshots, False, "id", None)
    )
    counts = checkpoint(
        combined.groupBy("slot").agg(
            F.count_if(is_latest).alias("latest_count"),
            F.count_if(~is_latest).alias("history_count"),
        )
    )
    equal_count_slots = counts.where(
        F.col("latest_count") == F.col("history_count")
    ).select("slot")
    comparable_rows = checkpoint(
        salted_join(
            combined,
            equal_count_slots,
            ["slot"],
            "left_semi",
            spread_by=["load_order", "tie"],
        )
    )
    pairs = (
        add_row_numbers(
            comparable_rows,
            ["slot", "is_latest"],
            [F.asc_nulls_last("load_order"), "tie"],
        )
        .groupBy("slot", "position")
        .agg(F.min("values").alias("one"), F.max("values").alias("other"))
    )
    diff_exprs = [
        F.when(F.bool_or(~F.col("one")[name].eqNullSafe(F.col("other")[name])), name)
        for name in RECONCILED_COLUMNS
    ]
    differences = pairs.groupBy("slot").agg(
        F.array_compact(F.array(*diff_exprs)).alias("columns")
    )
    verdict = (
        F.when(F.isnull("columns"), "count_mismatch")
        .when(F.array_size("columns") > 0, "differs")
        .otherwise("match")
    )
    return counts.join(differences, "slot", "left").select(
        "slot.*",
        "latest_count",
        "history_count",
        verdict.alias("verdict"),
        F.ifnull("columns", F.array()).alias("differing_columns"),
    )


def recent_refreshes(
    refresh_log: DataFrame, limit: int = 10, status: str | None = None
) -> DataFrame:
    """Return the most recently started refreshes, optionally filtered by ``status``."""
    filtered = (
        refresh_log if status is None else refresh_log.where(F.col("status") == status)
    )
    return get_top_n(filtered, latest_first_order("started_at"), limit)
