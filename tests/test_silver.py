"""Tests for the silver merge rules and the jobs that apply them."""

import logging
import re
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from slotlake.operators import history, merge
from slotlake.plans import silver
from slotlake.plans.silver import BackfillResult, RefreshCounts, BronzeStats
from slotlake.queries import merging
from slotlake.session import BUCKETS_SETTING, configure
from slotlake.sources.folder import TableFolder
from slotlake.sources.store import Store
from slotlake.tables import BRONZE, REFRESH_LOG, RUNS, SILVER
from tests.support import (
    utc_time,
    make_df,
    physical_plan,
    collect_records,
    get_operator_row_counts,
    run,
    run_sql,
    make_silver_row,
    make_snapshot_row,
    values,
)

NOW = utc_time("06-10 12:00")
AHEAD = utc_time("06-11 09:00")
OVER = utc_time("06-09 09:00")

# Maps class_id to (existing row, incoming row, expected merge action).
SCENARIO = {
    "new": (None, {"start_ts": AHEAD}, "inserted"),
    "new and past": (None, {"start_ts": OVER, "is_past": True}, "inserted"),
    "open": ({"start_ts": AHEAD, "capacity": 8}, {"start_ts": AHEAD}, "updated"),
    "unflagged": ({"start_ts": OVER, "is_past": None}, {"is_past": True}, "updated"),
    "back again": ({"start_ts": AHEAD, "is_cancelled": True}, {}, "updated"),
    "past": ({"start_ts": OVER, "is_past": True}, {"capacity": 1}, "frozen"),
    "seen as recently": (
        {"start_ts": AHEAD, "last_scraped_at": NOW},
        {"capacity": 1},
        "unchanged",
    ),
    "vanished": ({"start_ts": AHEAD}, None, "cancelled"),
    "vanished before": ({"start_ts": AHEAD, "is_cancelled": True}, None, "unchanged"),
    "flag unknown": ({"start_ts": AHEAD, "is_cancelled": None}, None, "unchanged"),
    "other source": ({"start_ts": AHEAD, "source": "feed-b"}, None, "unchanged"),
    "over": ({"start_ts": OVER}, None, "unchanged"),
    "undated": ({}, None, "unchanged"),
    "starting now": ({"start_ts": NOW}, None, "unchanged"),
}


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_applies_all_merge_rules(request, session):
    spark = request.getfixturevalue(session)
    batch_timestamps = dict.fromkeys(
        ["first_seen_at", "last_updated_at", "last_scraped_at"], NOW
    )
    existing_rows, batch_rows, expected = [], [], {}
    for class_id, (old, new, action) in SCENARIO.items():
        existing_rows += [] if old is None else [make_silver_row(class_id, **old)]
        batch_rows += (
            []
            if new is None
            else [make_silver_row(class_id, **new, **batch_timestamps)]
        )
        expected_row = (
            batch_rows[-1] if action in ("inserted", "updated") else existing_rows[-1]
        )
        if action == "updated":
            expected_row = {
                **expected_row,
                "first_seen_at": existing_rows[-1]["first_seen_at"],
            }
        if action == "cancelled":
            expected_row = {
                **expected_row,
                "is_cancelled": True,
                "last_updated_at": NOW,
            }
        expected[class_id] = {
            **dict.fromkeys(SILVER.columns),
            **expected_row,
            "action": action,
        }

    existing_df = make_df(spark, SILVER, existing_rows)
    batch_df = make_df(spark, SILVER, batch_rows)
    decisions_df = merge.decide(existing_df, batch_df, NOW, cancel=True)
    merged_df = merge.add_merge_actions(
        merge.apply_decisions(existing_df, decisions_df, NOW), decisions_df
    )
    assert {row["class_id"]: row for row in collect_records(merged_df)} == expected


def make_card_snapshot(id, name, start, scraped_at, **columns):
    """Build a card-source snapshot row whose class ID depends on its name but not its start time."""
    timestamps = {
        "start_ts": start and utc_time(start),
        "scraped_at": utc_time(scraped_at),
    }
    return make_snapshot_row(
        id, "card-a", {"name": name}, class_name=name, **timestamps, **columns
    )


def load(spark, store, *snapshots):
    store.write({BRONZE: make_df(spark, BRONZE, list(snapshots))}, "append")
    store.write({RUNS: make_df(spark, RUNS, [run("run")])}, "overwrite")


def test_refresh_rewrites_only_changed_month_partitions(spark, store):
    load(
        spark,
        store,
        make_card_snapshot(1, "over", "05-20 09:00", "06-10 08:00"),
        make_card_snapshot(2, "moved", "06-20 09:00", "06-10 08:00"),
        make_card_snapshot(3, "dropped", "08-01 09:00", "06-10 08:00"),
        make_card_snapshot(4, "too old for a first run", "06-20 09:00", "06-09 12:00"),
        make_card_snapshot(
            5, "unregistered", "06-20 09:00", "06-10 08:00", run_id="unknown"
        ),
    )
    assert silver.refresh(store, NOW).counts == RefreshCounts(processed=3, inserted=3)
    may_folders = [
        folder for folder in store.current().folders[SILVER.name] if "2025-05" in folder
    ]

    load(
        spark,
        store,
        make_card_snapshot(6, "moved", "07-04 09:00", "06-11"),
        make_card_snapshot(7, "over", None, "06-11"),
    )
    result = silver.refresh(store, utc_time("06-11 12:00"), "second")
    assert result.counts == RefreshCounts(processed=2, updated=1, cancelled=1)
    assert values(
        result.classes, "class_name", "start_ts", "action", order="start_ts"
    ) == [
        ("over", utc_time("05-20 09:00"), "frozen"),
        ("moved", utc_time("07-04 09:00"), "updated"),
        ("dropped", utc_time("08-01 09:00"), "cancelled"),
    ]
    assert may_folders and set(may_folders) < set(store.current().folders[SILVER.name])
    log_rows = values(
        store.read(REFRESH_LOG), "id", "run_id", "records_processed", order="id"
    )
    assert log_rows == [(1, "silver_agg_20250610_120000", 3), (2, "second", 2)]


def test_small_batch_does_not_shuffle_history(spark, store):
    history_rows = [
        make_silver_row(str(n), start_ts=OVER, is_past=True) for n in range(5000)
    ]
    store.write({SILVER: make_df(spark, SILVER, history_rows)}, "append")
    batch_df = make_df(spark, SILVER, [make_silver_row("7"), make_silver_row("new")])
    decisions_df = merge.decide(store.read(SILVER), batch_df, NOW, cancel=True)
    merged_df = merge.apply_decisions(store.read(SILVER), decisions_df, NOW)
    assert (len(decisions_df.collect()), len(merged_df.collect())) == (2, 5001)
    for df in (decisions_df, merged_df):
        assert "FullOuter" not in physical_plan(df)
        assert (
            max(get_operator_row_counts(df, "Exchange", "shuffleRecordsWritten")) <= 2
        )


def test_shuffle_size_is_nearly_independent_of_history_size_without_broadcast(
    cluster_like, tmp_path, checkpointed
):
    def count_shuffled_rows(history_size):
        store = Store(cluster_like, str(tmp_path / str(history_size)))
        load(
            cluster_like,
            store,
            *(make_card_snapshot(n, str(n), "06-20", "06-10 08:00") for n in range(60)),
        )
        initial_df = merge.to_silver_rows(
            merge.get_latest_snapshots(store.read(BRONZE)), NOW
        )
        past_df = make_df(
            cluster_like, SILVER, [make_silver_row("", "card-a", start_ts=OVER)]
        )
        id_col = F.explode(F.sequence(F.lit(1), F.lit(history_size)))
        runs_df = store.read(RUNS).withColumn("run_id", id_col)
        store.write(
            {SILVER: past_df.withColumn("class_id", id_col), RUNS: runs_df}, "append"
        )
        store.write({SILVER: initial_df}, "append")
        batch_rows = [
            make_card_snapshot(100 + n, str(n), "06-20", "06-11") for n in range(20, 80)
        ]
        store.write({BRONZE: make_df(cluster_like, BRONZE, batch_rows)}, "append")

        checkpointed.clear()
        existing_df = store.read(SILVER)
        result = silver.refresh(store, utc_time("06-11 12:00"))
        assert result.counts == RefreshCounts(
            processed=60, inserted=20, updated=40, cancelled=20
        )
        merged_df = merge.apply_decisions(
            existing_df, result.decisions, NOW
        ).checkpoint()
        assert merged_df.count() == store.read(SILVER).count() == history_size + 80
        shuffle_counts = (
            get_operator_row_counts(df, "Exchange", "shuffleRecordsWritten")
            for df in checkpointed
        )
        return sum(map(sum, shuffle_counts))

    assert count_shuffled_rows(30_000) < 1.2 * count_shuffled_rows(3_000) < 3_000


@pytest.fixture
def many_sources(spark, tmp_path):
    """Return a 16-bucket store with one upcoming silver class for each of twelve sources."""
    session = configure(spark.newSession())
    session.conf.set(BUCKETS_SETTING, "16")
    store = Store(session, str(tmp_path / "store"))
    rows = [
        make_card_snapshot(n, "flow", "06-20", "06-10 08:00") | {"source": f"card-{n}"}
        for n in range(12)
    ]
    load(session, store, *rows)
    silver.refresh(store, NOW)
    load(
        session,
        store,
        make_card_snapshot(20, "barre", "06-20", "06-11") | {"source": "card-3"},
    )
    return store


def test_single_source_batch_reads_and_rewrites_only_its_bucket(
    many_sources, checkpointed
):
    before = set(many_sources.current().folders[SILVER.name])
    assert silver.refresh(many_sources, utc_time("06-12")).counts == RefreshCounts(
        1, inserted=1, cancelled=1
    )
    after = set(many_sources.current().folders[SILVER.name])
    assert len(before) > 5 and len(before - after) == len(after - before) == 1
    unused = {
        folder for folder in many_sources.unused_folders() if SILVER.name in folder
    }
    assert unused == {f"{many_sources.uri}/{folder}" for folder in before - after}
    decisions_df = checkpointed[-1]
    assert re.search(r"PartitionFilters: \[bucket_of_16", physical_plan(decisions_df))
    assert set(get_operator_row_counts(decisions_df, "Scan parquet ", "numFiles")) == {
        1
    }


def test_refresh_handles_changed_bucket_count(many_sources):
    many_sources.spark.conf.set(BUCKETS_SETTING, "3")
    actions = values(silver.refresh(many_sources, utc_time("06-12")).classes, "action")
    assert sorted(actions) == ["cancelled", "inserted"] + ["unchanged"] * 11
    assert all(
        "bucket_of_3=" in folder
        for folder in many_sources.current().folders[SILVER.name]
    )


def test_refresh_matches_class_stored_under_different_source(many_sources):
    relabelled_df = many_sources.read(SILVER).replace(
        "card-4", "renamed by hand", "source"
    )
    many_sources.write({SILVER: relabelled_df}, "overwrite")
    new_snapshot = make_card_snapshot(21, "flow", "06-20", "06-11") | {
        "source": "card-4"
    }
    load(many_sources.spark, many_sources, new_snapshot)
    classes_df = silver.refresh(many_sources, utc_time("06-12")).classes
    assert values(classes_df.where("source_snapshot_id = 21"), "source", "action") == [
        ("renamed by hand", "updated")
    ]


def test_backfill_logs_bronze_stats_without_extra_scans(
    spark, test_data, caplog, checkpointed
):
    data_dir = str(test_data / "sf0.001")
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "backfill")
    with caplog.at_level(logging.INFO, silver.logger.name):
        merging.backfill_silver(spark, data_dir)
    sc.setLocalProperty("spark.jobGroup.id", None)

    stats_sql = (
        "SELECT count(*), min(scraped_at), max(scraped_at) FROM schedule_snapshots"
    )
    [expected] = run_sql(stats_sql, data_dir).to_pylist()
    assert (
        "Bronze has {} rows, from {} to {}".format(*expected.values())
        in caplog.messages
    )
    assert len(sc.statusTracker().getJobIdsForGroup("backfill")) <= 14
    assert [df.columns[0] for df in checkpointed] == ["run_id"]


def test_refresh_log_records_64_bit_counts_and_wall_clock_start_time(
    spark, store, test_data
):
    store.link(TableFolder(spark, str(test_data / "sf0.001")), REFRESH_LOG)
    test_started_at = datetime.now(UTC)
    with store.change() as txn:
        silver.log_run(txn, "huge", NOW, RefreshCounts(processed=3_000_000_000))
    *earlier_entries, latest_entry = collect_records(
        store.read(REFRESH_LOG).orderBy("id")
    )
    assert (latest_entry["records_processed"], latest_entry["completed_at"]) == (
        3_000_000_000,
        NOW,
    )
    assert earlier_entries and test_started_at <= latest_entry[
        "started_at"
    ] <= datetime.now(UTC)


def test_failed_refresh_is_logged_and_retry_catches_up(spark, store, monkeypatch):
    original_write_decisions = silver.write_decisions

    def write_and_fail(*args):
        original_write_decisions(*args)
        raise RuntimeError("lost the cluster")

    load(spark, store, make_card_snapshot(1, "flow", "06-20 09:00", "06-10 08:00"))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(silver, "write_decisions", write_and_fail)
        silver.refresh(store, NOW)
    assert store.read(SILVER).isEmpty()

    silver.refresh(store, NOW)
    silver.refresh(store, NOW)
    log_df = store.read(REFRESH_LOG)
    assert values(
        log_df, "status", "records_inserted", "error_message", order="id"
    ) == [
        ("failed", None, "RuntimeError: lost the cluster"),
        ("completed", 1, None),
        ("completed", 0, None),
    ]
    assert store.read(SILVER).count() == 1


def test_backfill_freezes_past_classes_and_rebuild_uses_latest_snapshot(spark, store):
    scrape_times = ["05-01 08:00", "05-08 07:59", "05-08 08:00"]
    rows = [
        make_card_snapshot(first_id + i, name, start, scraped_at, spots_available=i)
        for first_id, name, start in [
            (0, "over", "05-09 09:00"),
            (3, "ahead", "07-01 09:00"),
        ]
        for i, scraped_at in enumerate(scrape_times)
    ]
    load(
        spark,
        store,
        *rows,
        make_card_snapshot(8, "stray", None, "05-30 00:00:00.000001", run_id="unknown"),
    )

    def get_spots_by_class():
        return dict(values(store.read(SILVER), "class_name", "spots_available"))

    bronze_stats = BronzeStats(
        utc_time("05-01 08:00"), utc_time("05-30 00:00:00.000001"), snapshots=7
    )
    assert silver.backfill(store, NOW) == BackfillResult(
        bronze_stats, RefreshCounts(4, inserted=2, updated=1)
    )
    assert get_spots_by_class() == {"over": 1, "ahead": 2}
    load(
        spark,
        store,
        make_card_snapshot(9, "ahead", "07-01 09:00", "05-20 08:00", spots_available=9),
    )
    assert silver.backfill(store, NOW).counts == RefreshCounts(processed=5, updated=1)
    assert get_spots_by_class() == {"over": 1, "ahead": 9}
    folders = store.current().folders[SILVER.name]
    assert silver.backfill(store, NOW).counts == RefreshCounts(processed=5)
    assert store.current().folders[SILVER.name] == folders
    silver.rebuild(store, NOW)
    assert get_spots_by_class() == {"over": 2, "ahead": 9}


def test_daily_replay_matches_daily_refresh_counts(spark, store):
    days_seen = {"always": "1234", "returns": "13", "late": "24", "soon": "134"}
    start_times = {"soon": "06-03 09:00"}
    rows = [
        make_card_snapshot(
            10 * i + int(day),
            name,
            start_times.get(name, "06-09 09:00"),
            f"06-0{day} 08:00",
        )
        for i, (name, days) in enumerate(days_seen.items())
        for day in days
    ]
    refresh_counts = []
    for day in (1, 2, 3, 4):
        load(spark, store, *(row for row in rows if row["scraped_at"].day == day))
        refresh_counts.append(
            silver.refresh(
                store, utc_time(f"06-0{day} 00:00") + timedelta(days=1)
            ).counts
        )

    replay_df = history.replay_daily(make_df(spark, BRONZE, rows))
    replay_counts = values(
        replay_df, "processed", "inserted", "updated", "cancelled", order="batch_date"
    )
    assert [RefreshCounts(*row) for row in replay_counts] == refresh_counts
    assert tuple(replay_df.agg(F.sum("restored"), F.sum("frozen")).first()) == (3, 1)
