"""Tests for the physical plan and session properties that determine how the jobs scale."""

import re
from types import SimpleNamespace

import pytest

from slotlake.models import forecast
from slotlake.operators import groups, merge
from slotlake.operators.frames import repartition_small_scan
from slotlake.operators.pages import EXTRACTORS, extract_items
from slotlake.operators.schedule import get_latest_schedule
from slotlake.plans.maintenance import archive_runs
from slotlake.queries import loading, merging, pages, reports, studies
from slotlake.queries.inputs import AS_OF, read
from slotlake.session import checkpoint, materialize, get_shared_folder
from slotlake.sources.store import Store
from slotlake.streaming.alerts import READINGS, start_alerts
from slotlake.streaming.batches import Published
from slotlake.streaming.volume import COUNTED_ITEMS, get_uncounted_items
from slotlake.tables import BRONZE, PAGES, RAW_ITEMS, RUNS, SILVER
from tests.support import (
    utc_time,
    make_df,
    physical_plan,
    get_operator_row_counts,
    run,
    make_snapshot_row,
)


@pytest.fixture
def plan(spark, test_data, capsys):
    def explain(query):
        query(spark, str(test_data / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        studies.slice_observations,
        studies.at_capacity_observations,
        studies.booking_lead_times,
        studies.slot_heatmap,
        studies.class_date_histogram,
    ],
)
def test_filters_on_parsed_values_do_not_reparse_json(plan, query):
    assert plan(query).count("from_json(") == 1


@pytest.mark.parametrize(
    "query",
    [
        loading.ingest_custom_source,
        loading.flatten_week_grids,
        merging.replay_daily_refreshes,
        reports.daily_revenue,
        studies.lead_time_histogram,
        studies.trajectories_by_dimension,
    ],
)
def test_jobs_avoid_python_udfs_and_non_equi_joins(plan, query):
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan(query))


def test_page_parsing_uses_single_map_in_arrow(plan):
    assert len(re.findall(r"\(\d+\) MapInArrow", plan(pages.resolve_date_headers))) == 1


@pytest.mark.parametrize(
    "query",
    [
        reports.latest_schedule,
        reports.last_class_per_source,
        studies.occupancy_trajectories,
    ],
)
def test_window_group_limit_applies_before_shuffle(plan, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan(query))


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan(merging.new_snapshots)
    assert "GreaterThan(scraped_at," in plan_text and "raw:" not in plan_text
    plan_text = plan(reports.daily_revenue)
    assert "GreaterThanOrEqual(start_ts," in plan_text and "raw_data:" not in plan_text


def test_all_layouts_share_one_scan_and_one_parse(spark, test_data, monkeypatch):
    materialized_plans = []

    def spy_materialize(df, *args, **kwargs):
        materialized_plans.append(physical_plan(df))
        return materialize(df, *args, **kwargs)

    monkeypatch.setattr("slotlake.operators.pages.materialize", spy_materialize)
    items_by_layout = extract_items(
        read(spark, str(test_data / "sf0.001"), PAGES), *EXTRACTORS
    )
    [parse_plan] = materialized_plans
    assert parse_plan.count("FileScan") == parse_plan.count("MapInArrow") == 1
    for extraction_plan in map(physical_plan, items_by_layout.values()):
        assert "html" not in extraction_plan and extraction_plan.count("Exchange") == 1


def test_cancellation_pushes_down_future_class_filter(plan):
    def build_merge_decisions(spark, data_dir):
        silver_df = read(spark, data_dir, SILVER)
        return merge.decide(silver_df, silver_df.limit(3), AS_OF, cancel=True)

    assert re.search(
        r"PushedFilters: .*GreaterThan\(start_ts,", plan(build_merge_decisions)
    )


def test_redeliveries_are_deduplicated_in_jvm_before_shuffle(spark):
    duplicates_df = make_df(spark, RAW_ITEMS, [make_snapshot_row(1)] * 5000)
    uncounted_df = get_uncounted_items(
        duplicates_df, make_df(spark, COUNTED_ITEMS, [{"id": 2}])
    )
    assert len(uncounted_df.collect()) == 1 and not re.search(
        "Python|InArrow", physical_plan(uncounted_df)
    )
    assert (
        max(get_operator_row_counts(uncounted_df, "Exchange", "shuffleRecordsWritten"))
        <= 64
    )


def _run_archive(snapshots, runs, folder):
    store, archive = (
        Store(runs.sparkSession, f"{folder}/{name}") for name in ("live", "old")
    )
    store.write({BRONZE: snapshots, RUNS: runs}, "append")
    archive_runs(store, archive, AS_OF)
    return archive.read(BRONZE)


def _run_alerts(snapshots, _runs, folder):
    store = Store(snapshots.sparkSession, f"{folder}/store")
    store.write({BRONZE: snapshots}, "append")
    start_alerts(
        Published(store, BRONZE), store, f"{folder}/progress"
    ).awaitTermination()
    return store.read(READINGS)


def _run_forecast(snapshots, _runs, folder):
    single_slot_df = snapshots.withColumn("class_name", snapshots["id"].cast("string"))
    histories_df = forecast.build_class_histories(single_slot_df, forecast.FINAL_FILL)
    forecast.train(histories_df, forecast.FINAL_FILL, folder)
    return forecast.score(histories_df, forecast.FINAL_FILL, folder)


SKEWED_JOINS = {
    "latest schedule": (
        lambda snapshots, runs, _: get_latest_schedule(snapshots, runs),
        "run_id",
    ),
    "new snapshots": (
        lambda snapshots, runs, _: merge.get_new_snapshots(
            snapshots, runs, utc_time("01-01")
        ),
        "run_id",
    ),
    "archive": (_run_archive, "run_id"),
    "alerts": (_run_alerts, "class"),
    "forecast": (_run_forecast, "weekly_slot"),
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_skewed_join_key_is_split(cluster_like, tmp_path, monkeypatch, name):
    job, key_column = SKEWED_JOINS[name]
    original_hot_keys = groups._hot_keys
    split_counts = []

    def spy_hot_keys(df, key):
        hot_keys = original_hot_keys(df, key)
        split_counts.extend(hot_keys.values() if key_column in str(key) else [])
        return hot_keys

    monkeypatch.setattr(groups, "_hot_keys", spy_hot_keys)
    common_fields = {
        "start_ts": utc_time("06-09 09:00"),
        "capacity": 8,
        "spots_available": 1,
    }
    keys = [str(id % 2 * id) for id in range(3000)]
    rows = [
        make_snapshot_row(n, run_id=k, location=k, item_uid=str(n), **common_fields)
        for n, k in enumerate(keys)
    ]
    runs_df = make_df(cluster_like, RUNS, [run(key) for key in set(keys)])
    assert (
        job(make_df(cluster_like, BRONZE, rows), runs_df, str(tmp_path)).count() == 3000
    )
    assert split_counts and set(split_counts) == {4}


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    partitioned_df = spark.range(
        100, numPartitions=spark.sparkContext.defaultParallelism
    )
    assert repartition_small_scan(partitioned_df, "id") is partitioned_df


def test_checkpoint_uses_configured_directory(spark):
    assert checkpoint(spark.range(3)).count() == 3
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
