"""Tests for forecasts on held-out classes and anomaly detection on injected anomalies."""

import math
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from slotlake.models import anomalies, forecast
from slotlake.models.forecast import ENDS_FULL, FINAL_FILL
from slotlake.operators.bookings import CLASS_KEY
from slotlake.queries.inputs import read
from slotlake.queries.predictions import (
    TRAINING_CUTOFF,
    detect_occupancy_anomalies,
    forecast_errors,
    forecast_final_fill,
    predict_full_classes,
)
from slotlake.tables import BRONZE
from tests.support import (
    assert_same_rows,
    utc_time,
    make_df,
    collect_records,
    run_sql,
    make_snapshot_row,
    values,
    write_tables,
)


def run_backtest(snapshots_df, task, output_dir):
    return forecast.backtest(snapshots_df, task, TRAINING_CUTOFF, str(output_dir))


@pytest.mark.parametrize(
    ("task", "power"), [(ENDS_FULL, 2), (FINAL_FILL, 1)], ids=["full", "fill"]
)
def test_models_outperform_baselines(spark, test_data, tmp_path, task, power):
    snapshots_df = read(spark, str(test_data / "sf0.1"), BRONZE)
    result = run_backtest(snapshots_df, task, tmp_path)
    pairs = values(result.predictions, task.outcome, task.prediction)
    errors = dict(
        values(spark.read.parquet(f"{tmp_path}/errors.parquet"), "predictor", "error")
    )

    upper_bound = 1 if task.is_probability else 100
    assert len(pairs) > 1000 and all(
        0 <= predicted <= upper_bound for _, predicted in pairs
    )
    model_error = errors.pop("model")
    assert model_error == pytest.approx(
        fmean(abs(actual - predicted) ** power for actual, predicted in pairs)
    )
    assert model_error < 0.75 * min(errors.values())


@pytest.mark.parametrize(
    ("query", "hours", "outcome"),
    [
        (predict_full_classes, 48, "ended_full"),
        (forecast_final_fill, 120, "final_fill"),
    ],
)
def test_every_eligible_class_gets_a_prediction(
    spark, awkward_dir, query, hours, outcome
):
    expected = run_sql(
        f"""SELECT source, start_ts, class_name, location,
            first(spots_available >= capacity ORDER BY scraped_at DESC, id) AS ended_full,
            first(100 * spots_available::DOUBLE / capacity ORDER BY scraped_at DESC, id) final_fill
        FROM schedule_snapshots
        WHERE capacity > 0 AND spots_available IS NOT NULL AND scraped_at < start_ts
            AND start_ts >= '2025-06-20'
        GROUP BY ALL
        HAVING min(scraped_at) <= start_ts - to_hours({hours})
            AND max(scraped_at) > start_ts - to_hours(48)""",
        awkward_dir,
    ).select([*CLASS_KEY, outcome])
    predictions = collect_records(query(spark, awkward_dir))
    assert predictions and all(math.isfinite(row.popitem()[1]) for row in predictions)
    assert_same_rows(predictions, expected.to_pylist())


def test_no_data_leakage_from_after_forecast_horizon(spark, test_data, tmp_path):
    snapshots_df = read(spark, str(test_data / "sf0.01"), BRONZE)
    is_after_horizon = (F.col("start_ts") >= TRAINING_CUTOFF) & (
        F.col("start_ts") - F.col("scraped_at") < FINAL_FILL.horizon
    )
    perturbed_df = snapshots_df.withColumn(
        "spots_available",
        F.col("spots_available") + F.when(is_after_horizon, 7).otherwise(0),
    ).repartition(3)

    def collect_predictions_by_class(scored_df):
        return {
            row[:-1]: row[-1] for row in values(scored_df, *CLASS_KEY, "predicted_fill")
        }

    original_predictions, perturbed_predictions = (
        collect_predictions_by_class(
            run_backtest(df, FINAL_FILL, tmp_path / name).predictions
        )
        for name, df in {"first": snapshots_df, "second": perturbed_df}.items()
    )
    assert perturbed_predictions == pytest.approx(original_predictions, abs=1e-5)

    truncated_histories_df = forecast.build_class_histories(
        snapshots_df.where(~is_after_horizon), FINAL_FILL
    )
    rescored_predictions = collect_predictions_by_class(
        forecast.score(truncated_histories_df, FINAL_FILL, str(tmp_path / "first"))
    )
    assert {
        key: rescored_predictions[key] for key in original_predictions
    } == original_predictions


def test_model_predicts_with_empty_training_set(spark, tmp_path):
    edge_case_columns = {
        "start_ts": utc_time("06-28 09:00"),
        "capacity": 1,
        "spots_available": -4,
    }
    rows = [
        make_snapshot_row(day, scraped_at=utc_time(f"06-{day}"), **edge_case_columns)
        for day in (20, 28)
    ]
    result = run_backtest(make_df(spark, BRONZE, rows), ENDS_FULL, tmp_path)
    assert values(result.predictions, "ended_full", "probability") == [
        (False, pytest.approx(0.5))
    ]


def test_anomaly_detection_uses_per_studio_baselines(spark, tmp_path):
    rows = {}
    for source in ("counts booked", "counts free"):
        for class_index in range(40):
            start = utc_time("06-20 09:00") + timedelta(hours=class_index)
            for lead_days in range(1, 11):
                booked = 20 - 2 * lead_days + class_index % 3
                rows[source, class_index, lead_days] = make_snapshot_row(
                    len(rows),
                    source,
                    start_ts=start,
                    scraped_at=start - timedelta(days=lead_days),
                    capacity=20,
                    spots_available=(
                        booked if source == "counts booked" else 20 - booked
                    ),
                )
    injected_anomalies = {
        ("counts booked", 3, 10): (20, "unusual_level"),
        ("counts booked", 3, 9): (2, "sudden_change"),
        ("counts free", 5, 1): (20, "sudden_change"),
        ("counts free", 8, 1): (-1, "impossible_count"),
    }
    for key, (count, _) in injected_anomalies.items():
        rows[key]["spots_available"] = count

    anomalies_df = detect_occupancy_anomalies(
        spark, write_tables(tmp_path, {BRONZE: [*rows.values()]})
    )
    expected = {
        rows[key]["id"]: reason for key, (_, reason) in injected_anomalies.items()
    }
    assert dict(values(anomalies_df, "id", "reason")) == expected


def test_small_studios_use_pooled_baselines_and_outliers_keep_their_rank(spark):
    rows = [("large", 0, float(fill), 1.0) for fill in [*range(10, 30), *[900] * 19]]
    rows += [
        ("small", 0, 0.0, None),
        ("small", 0, 0.0, None),
        ("small", 4, 900.0, None),
    ]
    measurements_df = spark.createDataFrame(
        rows, "source string, lead_band int, fill double, pace double"
    )
    baselines_df = anomalies.fit_baselines(measurements_df)
    assert values(
        baselines_df, "usual_fill", "usual_pace", order=["source", "lead_band"]
    ) == [
        (29.0, 1.0),
        (28.0, 1.0),
        (28.5, 1.0),
    ]


def test_baseline_forecast_errors(spark, tmp_path):
    # Per class: (date, spots booked one week before start, spots booked one hour before), out of 10.
    classes = [("06-10", 2, 10), ("06-11", 2, 6), ("06-25", 3, 10), ("06-26", 4, 5)]
    readings = [
        {
            "start_ts": utc_time(day),
            "scraped_at": utc_time(day) - lead_time,
            "spots_available": count,
        }
        for day, early_count, late_count in classes
        for lead_time, count in [
            (timedelta(days=7), early_count),
            (timedelta(hours=1), late_count),
        ]
    ]
    rows = [
        make_snapshot_row(id, capacity=10, **reading)
        for id, reading in enumerate(readings)
    ]
    errors_df = forecast_errors(spark, write_tables(tmp_path, {BRONZE: rows}))
    assert set(values(errors_df, "classes")) == {2} and errors_df.count() == 5
    baseline_errors = values(
        errors_df.where("predictor != 'model'"), "outcome", "predictor", "error"
    )
    assert sorted(baseline_errors) == [
        ("ended_full", "training_mean", 0.25),
        ("final_fill", "newest_early_fill", 40.0),
        ("final_fill", "training_mean", 25.0),
    ]
