"""Queries that train models on bronze to forecast held-out classes and detect anomalies."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.models import anomalies, forecast
from slotlake.operators.frames import union_by_name
from slotlake.queries.inputs import read, read_for_parsing
from slotlake.session import new_work_folder
from slotlake.tables import BRONZE

# Train/test split: classes that start before this time are used for training; the rest are held out.
TRAINING_CUTOFF = datetime(2025, 6, 20, tzinfo=UTC)


def _run_backtest(
    spark: SparkSession,
    data_dir: str,
    task: forecast.ForecastTask,
    model_dir: str | None,
) -> forecast.BacktestResult:
    model_path = model_dir or new_work_folder(spark, "model")
    return forecast.backtest(
        read(spark, data_dir, BRONZE), task, TRAINING_CUTOFF, model_path
    )


def predict_full_classes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict, two days ahead, the probability that each held-out class ends up fully booked."""
    return _run_backtest(spark, data_dir, forecast.ENDS_FULL, model_dir).predictions


def forecast_final_fill(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Forecast the final fill rate of each held-out class five days ahead."""
    return _run_backtest(spark, data_dir, forecast.FINAL_FILL, model_dir).predictions


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout error metrics of both models and their baselines."""
    reports = []
    for task in (forecast.ENDS_FULL, forecast.FINAL_FILL):
        errors = _run_backtest(spark, data_dir, task, None).errors
        reports.append(errors.select(F.lit(task.outcome).alias("outcome"), "*"))
    return union_by_name(*reports)


def detect_occupancy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations whose occupancy deviates from their studio's typical booking curve."""
    return anomalies.detect_anomalies(read_for_parsing(spark, data_dir, BRONZE))
