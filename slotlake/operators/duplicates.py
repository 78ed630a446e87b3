"""Duplicate detection and record linkage for classes, without pairwise row comparison."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.functions.text import null_if_empty, trim_whitespace
from slotlake.operators.components import find_connected_components
from slotlake.operators.groups import add_row_numbers, salted_join
from slotlake.session import checkpoint

LABEL_COLUMNS = ("class_name", "instructor", "location")


def find_duplicate_groups(silver: DataFrame) -> DataFrame:
    """Return classes stored in silver under multiple ids, by descending duplicate count."""
    return (
        silver.groupBy("source", *LABEL_COLUMNS, "start_ts", "end_ts")
        .agg(F.count("*").alias("dup_count"))
        .where(F.col("dup_count") > 1)
        .orderBy(F.desc("dup_count"))
    )


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate ``keys``, adding ``group_size``. Requires an ``id`` column."""
    numbered = add_row_numbers(checkpoint(df), keys, ["id"])
    return numbered.where(F.col("group_size") > 1).drop("position")


def link_classes(silver: DataFrame) -> DataFrame:
    """Cluster probable duplicates and return each class's ``group_id`` and ``group_size``.

    Classes are linked if they share source and start time and match on two of name, instructor
    and location. Each group is a connected component, identified by its lowest ``class_id``.
    """
    # Classes with the same blocking key link to their anchor, the lowest class_id in the block.
    # Only classes with multiple anchors connect blocks, which keeps the remaining graph small.
    blocking_keys = _build_blocking_keys(silver)
    anchors = (
        blocking_keys.groupBy("clue")
        .agg(F.min("class_id").alias("anchor"), F.count("*").alias("classes"))
        .where(F.col("classes") > 1)
    )
    linked = checkpoint(
        salted_join(blocking_keys, anchors, ["clue"], spread_by=["class_id"])
        .groupBy("class_id")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    edges = linked.select(
        F.explode("anchors").alias("high"), F.array_min("anchors").alias("low")
    )
    components = find_connected_components(edges.where(F.col("high") != F.col("low")))

    min_anchors = linked.select("class_id", F.array_min("anchors").alias("high"))
    memberships = salted_join(
        min_anchors, components, ["high"], "left", spread_by=["class_id"]
    ).select("class_id", F.coalesce("low", "high").alias("group_id"))
    group_sizes = memberships.groupBy("group_id").agg(F.count("*").alias("group_size"))
    with_sizes = salted_join(
        memberships, group_sizes, ["group_id"], spread_by=["class_id"]
    )
    return silver.join(with_sizes, "class_id", "left").select(
        "class_id",
        F.coalesce("group_id", "class_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _build_blocking_keys(silver: DataFrame) -> DataFrame:
    """Return up to three rows per class, each with a blocking key in ``clue``.

    A key consists of the source, the start time and a pair of non-empty labels.
    """
    normalized = silver.where(F.isnotnull("start_ts")).withColumns(
        {
            name: null_if_empty(F.lower(trim_whitespace(F.col(name))))
            for name in LABEL_COLUMNS
        }
    )
    blocking_keys = [
        F.struct(
            "source",
            "start_ts",
            F.lit(pair_index).alias("pair"),
            F.col(first).alias("first"),
            F.col(second).alias("second"),
        )
        for pair_index, (first, second) in enumerate(combinations(LABEL_COLUMNS, 2))
    ]
    return normalized.select(
        "class_id", F.explode(F.array(*blocking_keys)).alias("clue")
    ).where(F.isnotnull("clue.first") & F.isnotnull("clue.second"))
