"""Forecast a class's final occupancy from data available some days before it starts.

Both tasks are generalised linear models over the same features: the class's booking progress and
the historical outcomes of its studio and weekly slot. Training takes a few passes over one row per
class, and scoring is a join and a dot product.

A saved model is two Parquet tables: historical outcome statistics in ``records``, and the fitted
``weights``. A backtest also writes its holdout errors to ``errors.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.findings import save_findings
from slotlake.functions.occupancy import count_pct
from slotlake.operators.bookings import CLASS_KEY, is_full, filter_pre_start_readings
from slotlake.operators.groups import recency, salted_join
from slotlake.session import checkpoint

# A class's outcome is known only if it has a reading less than this long before its start.
OUTCOME_WINDOW = timedelta(hours=48)

# Priors for a studio with no history, and the weight of each level's prior as a pseudo-count.
_PRIOR_FILL = 0.5
_PRIOR_FULL_RATE = 0.15
_PRIOR_WEIGHTS = {"studio": 3, "slot": 1}

_REGULARISATION = 0.001
_OUTCOME_STATS_SCHEMA = (
    "source string, weekly_slot string, classes bigint, fill double, full double"
)
_WEIGHT_SCHEMA = "intercept double, weights array<double>"


@dataclass(frozen=True)
class ForecastTask:
    """A prediction target, forecast from readings at least ``horizon`` before the class starts.

    ``outcome`` names the label column and ``prediction`` the output column, which holds either a
    probability or a fill percentage from 0 to 100.
    """

    horizon: timedelta
    outcome: str
    prediction: str
    is_probability: bool


ENDS_FULL = ForecastTask(
    timedelta(hours=48), "ended_full", "probability", is_probability=True
)
FINAL_FILL = ForecastTask(
    timedelta(hours=120), "final_fill", "predicted_fill", is_probability=False
)


@dataclass(frozen=True)
class BacktestResult:
    """``predictions`` for held-out classes, and the ``errors`` of the model and its baselines."""

    predictions: DataFrame
    errors: DataFrame


def build_class_histories(snapshots: DataFrame, task: ForecastTask) -> DataFrame:
    """Return one row per class with early readings, with their summary and the outcome if known."""
    lead_time = F.col("start_ts") - F.col("scraped_at")
    lead_hours = (F.unix_micros("start_ts") - F.unix_micros("scraped_at")) / 3.6e9
    reading = F.struct(
        count_pct().alias("fill"), "capacity", lead_hours.alias("lead_hours")
    )
    outcome_order = F.when(lead_time < OUTCOME_WINDOW, recency())
    return (
        filter_pre_start_readings(snapshots)
        .groupBy(*CLASS_KEY)
        .agg(
            F.min_by(count_pct(), F.struct("scraped_at", "id")).alias("first_fill"),
            F.min_by(reading, F.when(lead_time >= task.horizon, recency())).alias(
                "early"
            ),
            F.min_by(count_pct(), outcome_order).alias("final_fill"),
            F.min_by(is_full(), outcome_order).alias("ended_full"),
        )
        .where(F.isnotnull("early"))
    )


def train(histories: DataFrame, task: ForecastTask, path: str) -> None:
    """Fit a model to the class histories with a known outcome and save it to a new directory."""
    spark = histories.sparkSession
    labelled = histories.where(F.isnotnull(task.outcome))
    fill = _clip_to_unit_interval(F.col("final_fill") / 100)
    full = F.col("ended_full").cast("double")
    outcome_stats = (
        labelled.withColumn("weekly_slot", _weekly_slot())
        .groupingSets([["source"], ["source", "weekly_slot"]], "source", "weekly_slot")
        .agg(
            F.count("*").alias("classes"),
            F.sum(fill).alias("fill"),
            F.sum(full).alias("full"),
        )
    )
    outcome_stats.write.parquet(f"{path}/records")

    # Exclude each training class from its own statistics to avoid target leakage.
    def leave_one_out(stats: Column) -> Column:
        contribution = {"classes": 1, "fill": fill, "full": full}
        return F.struct(
            *((stats[name] - value).alias(name) for name, value in contribution.items())
        )

    features = _build_features(task)
    examples = (
        _add_outcome_stats(labelled, path)
        .withColumns({name: leave_one_out(F.col(name)) for name in ("studio", "slot")})
        .select(F.array(*features), full if task.is_probability else fill, F.lit(1.0))
    )
    # Add low-weight examples with labels 0 and 1 so that fitting works on an empty training set.
    dummy_examples = spark.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(features)),
        F.col("id").cast("double"),
        F.lit(0.01),
    )
    training = checkpoint(
        examples.union(dummy_examples).toDF("values", "label", "weight")
    )
    model = GeneralizedLinearRegression(
        family="binomial" if task.is_probability else "gaussian",
        regParam=_REGULARISATION,
        weightCol="weight",
    ).fit(training.withColumn("features", array_to_vector("values")))

    weights = spark.range(1, numPartitions=1).select(
        F.lit(model.intercept).alias("intercept"),
        F.lit(model.coefficients.toArray().tolist()).alias("weights"),
    )
    weights.write.parquet(f"{path}/weights")


def score(histories: DataFrame, task: ForecastTask, path: str) -> DataFrame:
    """Add predictions from the model at ``path`` to class histories, labelled or not."""
    weights_df = histories.sparkSession.read.schema(_WEIGHT_SCHEMA).parquet(
        f"{path}/weights"
    )
    intercept, weights = weights_df.first()
    terms = (
        weight * feature
        for weight, feature in zip(weights, _build_features(task), strict=True)
    )
    linear = sum(terms, F.lit(intercept))
    estimate = (
        1 / (1 + F.exp(-linear))
        if task.is_probability
        else 100 * _clip_to_unit_interval(linear)
    )
    # Round for reproducibility: the last digits depend on task completion order.
    prediction = F.round(estimate, 6).alias(task.prediction)
    return _add_outcome_stats(histories, path).select(*histories.columns, prediction)


def backtest(
    snapshots: DataFrame, task: ForecastTask, cutoff: datetime, path: str
) -> BacktestResult:
    """Train on the classes that start before ``cutoff``, save to ``path``, and predict the rest."""
    labelled = checkpoint(
        build_class_histories(snapshots, task).where(F.isnotnull(task.outcome))
    )
    training = labelled.where(F.col("start_ts") < cutoff)
    train(training, task, path)
    scored = score(labelled.where(F.col("start_ts") >= cutoff), task, path)
    errors = save_findings(
        _compute_error_metrics(scored, training, task), path, "errors"
    )
    return BacktestResult(
        scored.select(*CLASS_KEY, task.outcome, task.prediction), errors
    )


def _compute_error_metrics(
    scored: DataFrame, training: DataFrame, task: ForecastTask
) -> DataFrame:
    """Return one error row per ``predictor``: the model and each naive baseline."""
    label = F.col(task.outcome).cast("double")
    predictions = {
        "model": F.col(task.prediction),
        "training_mean": training.agg(F.avg(label)).scalar(),
    }
    if task.is_probability:
        metric, power = "mean_squared_error", 2
    else:
        metric, power = "mean_absolute_error", 1
        predictions["newest_early_fill"] = F.col("early.fill")
    losses = {
        name: F.abs(prediction - label) ** power
        for name, prediction in predictions.items()
    }
    return (
        scored.withColumns(losses)
        .agg(
            F.count("*").alias("classes"), *(F.avg(name).alias(name) for name in losses)
        )
        .unpivot("classes", list(losses), "predictor", "error")
        .select("predictor", F.lit(metric).alias("metric"), "error", "classes")
    )


def _clip_to_unit_interval(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))


def _weekly_slot() -> Column:
    return F.concat_ws(" ", F.date_format("start_ts", "E HH:mm"), "location")


def _add_outcome_stats(histories: DataFrame, path: str) -> DataFrame:
    """Add ``studio`` and ``slot`` structs with the training outcome totals at each level."""
    outcome_stats = histories.sparkSession.read.schema(_OUTCOME_STATS_SCHEMA).parquet(
        f"{path}/records"
    )
    totals = F.struct("classes", "fill", "full")
    studio_stats = outcome_stats.where(F.isnull("weekly_slot")).select(
        "source", totals.alias("studio")
    )
    slot_stats = outcome_stats.select("source", "weekly_slot", totals.alias("slot"))
    keyed = histories.withColumn("weekly_slot", _weekly_slot())
    with_slot = salted_join(
        keyed, slot_stats, ["source", "weekly_slot"], "left", spread_by=CLASS_KEY
    )
    return salted_join(with_slot, studio_stats, ["source"], "left", spread_by=CLASS_KEY)


def _smoothed_mean(level: str, outcome: str, prior: Column | float) -> Column:
    """Return the mean outcome at ``level``, shrunk towards ``prior`` for small samples."""
    prior_weight = _PRIOR_WEIGHTS[level]
    total = F.zeroifnull(f"{level}.{outcome}")
    class_count = F.zeroifnull(f"{level}.classes")
    return (total + prior * prior_weight) / (class_count + prior_weight)


def _build_features(task: ForecastTask) -> list[Column]:
    # A high first reading indicates a site that reports free places, so its count decreases.
    counts_down = (F.col("first_fill") > 50).cast("double")
    direction = 1 - 2 * counts_down
    progress = F.abs(counts_down - _clip_to_unit_interval(F.col("early.fill") / 100))
    freshness = task.horizon / timedelta(hours=1) / F.col("early.lead_hours")
    studio_fill = _smoothed_mean("studio", "fill", _PRIOR_FILL)
    return [
        counts_down,
        direction * progress,
        direction * F.sqrt(progress),
        direction * freshness,
        direction * freshness * F.sqrt(progress),
        1 / F.col("early.capacity"),
        studio_fill,
        _smoothed_mean("slot", "fill", studio_fill),
        _smoothed_mean(
            "slot", "full", _smoothed_mean("studio", "full", _PRIOR_FULL_RATE)
        ),
    ]
