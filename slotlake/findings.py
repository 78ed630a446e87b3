"""Diagnostic side outputs of a job, saved in full and summarised in its log."""

from __future__ import annotations

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


def new_findings_path(output_path: str, job_name: str) -> str:
    """Return a unique path for a job's findings, which readers of ``output_path`` ignore."""
    return f"{output_path}/_findings/{job_name}-{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"


def save_findings(
    df: DataFrame, folder: str, name: str, level: int = logging.INFO
) -> DataFrame:
    """Write ``df`` to ``<folder>/<name>.parquet``, log the row count and return the saved data."""
    path = f"{folder}/{name}.parquet"
    df.write.parquet(path)
    saved = df.sparkSession.read.schema(df.schema).parquet(path)
    if logger.isEnabledFor(level) and (count := saved.count()):
        logger.log(level, "%s: %d rows in %s", name, count, path)
    return saved
