"""Spark session configuration and helpers for writing intermediate data to shared storage."""

from __future__ import annotations

import functools
import json
import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from types import SimpleNamespace
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Maximum Bloom filter size in bytes. Every running task holds a copy of the filter.
FILTER_SIZE_SETTING = "spark.slotlake.maxFilterBytes"
# Number of buckets that silver sources are distributed across. Safe to change at any time.
BUCKETS_SETTING = "spark.slotlake.sourceBuckets"

Stored = TypeVar("Stored")

# Session defaults, applied only where the user has not already set a value.
TUNING_SETTINGS = {
    # Parquet keeps min/max statistics for this timestamp type, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, which makes the widest projections twice as slow.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    FILTER_SIZE_SETTING: "32m",
    BUCKETS_SETTING: "64",
}

# Static settings that can only be applied at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("slotlake")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply the slotlake defaults and any ``extra_defaults`` to an existing session.

    Class times are wall-clock times labelled as UTC, so dates and hours must be extracted in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = {**TUNING_SETTINGS, **(extra_defaults or {})}
    if _is_local_mode(spark):
        # Spark's default shuffle and file-listing parallelism is sized for clusters.
        num_cores = str(spark.sparkContext.defaultParallelism)
        defaults["spark.sql.shuffle.partitions"] = num_cores
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = num_cores
        defaults[BUCKETS_SETTING] = "4"
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_size_setting_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as ``64MB`` into bytes."""
    number, unit = re.match(
        r"(-?\d+)([kmgtp]?)", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not _is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _get_local_temp_folder().name


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="slotlake-", ignore_cleanup_errors=True)


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if folder not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    Unlike :func:`checkpoint`, this lets downstream readers benefit from column pruning.
    """
    folder = new_work_folder(rows.sparkSession, label)
    rows.write.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_with_metrics(
    rows: DataFrame,
    store: Callable[[DataFrame], Stored] = checkpoint,
    /,
    **metrics: Column,
) -> tuple[Stored, SimpleNamespace]:
    """Return the result of ``store(rows)`` and aggregate ``metrics`` collected in the same pass.

    The metrics are returned as decoded JSON values. ``store`` must not shuffle the rows again:
    retried tasks are counted exactly once only in a job's final stage.
    """
    observation = Observation()
    metrics_struct = F.struct(*(metric.alias(name) for name, metric in metrics.items()))
    metrics_json = F.to_json(metrics_struct, {"ignoreNullFields": "false"}).alias(
        "figures"
    )
    result = store(rows.observe(observation, metrics_json))
    return result, SimpleNamespace(**json.loads(observation.get["figures"]))
