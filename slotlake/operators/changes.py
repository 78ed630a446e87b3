"""Collapse consecutive duplicate bronze snapshots into a version history per class (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.operators.groups import add_running_totals, add_previous_values
from slotlake.operators.identity import add_class_id
from slotlake.operators.repair import repair
from slotlake.session import checkpoint
from slotlake.sites import BUILT_IN_SITES, SiteRegistry
from slotlake.tables import PAYLOAD_COLUMNS


def build_class_versions(
    snapshots: DataFrame, sites: SiteRegistry = BUILT_IN_SITES
) -> DataFrame:
    """Return one row per class ``version``: a run of consecutive snapshots identical after repair.

    A version is valid from ``valid_from`` until ``valid_to``, which is null for the current one.
    Ties on capture time are broken by lowest id. Raw items are not shuffled, and no single task
    processes all snapshots of a heavily skewed class.
    """
    keyed = add_class_id(snapshots, sites).select("class_id", *snapshots.columns)
    payload = F.struct("source", *PAYLOAD_COLUMNS)
    deduplicated = (
        repair(keyed, sites)
        .groupBy("class_id", "scraped_at")
        .agg(F.min("id").alias("id"), F.min_by(payload, "id").alias("values"))
    )
    is_new_version = ~F.col("values").eqNullSafe(F.col("previous.values"))
    with_previous = add_previous_values(deduplicated, ["class_id"], ["values"])
    flagged = checkpoint(
        with_previous.withColumn("is_first", is_new_version).drop("previous")
    )
    numbered = add_running_totals(
        flagged, ["class_id"], ["scraped_at"], F.col("is_first").cast("int")
    )

    version = F.col("running").cast("int")
    versions = numbered.groupBy("class_id", version.alias("version"), "values").agg(
        F.min("scraped_at").alias("valid_from"),
        F.max("scraped_at").alias("last_seen_at"),
        F.min_by("id", "scraped_at").alias("first_snapshot_id"),
        F.count("*").alias("observations"),
    )
    version_ends = numbered.where("is_first").select(
        "class_id",
        (version - 1).alias("version"),
        F.col("scraped_at").alias("valid_to"),
    )
    with_valid_to = versions.join(version_ends, ["class_id", "version"], "left")
    return with_valid_to.select("*", "values.*").drop("values")
