"""Tests for retracting a faulty load, using a hand-computed example."""

import pytest
from pyspark.sql import functions as F

from slotlake.operators import merge
from slotlake.operators.weekly import aggregate_weekly_totals, add_rates_and_trends
from slotlake.plans import derived, silver
from slotlake.plans.retraction import retract_runs
from slotlake.queries.inputs import create_scratch_store
from slotlake.sources.store import Store
from slotlake.tables import BRONZE, REFRESH_LOG, RUNS, SILVER, STORED_TABLES
from tests.support import (
    assert_same_rows,
    utc_time,
    make_df,
    collect_records,
    run,
    count_table_scans,
    make_snapshot_row,
    values,
    write_tables,
)

NOW = utc_time("06-12 12:00")


def is_faulty_commit():
    return F.col("git_sha") == "faulty"


def load(store, run_id, scraped_at, classes, git_sha=None):
    """Append a run and its snapshots. ``classes`` maps snapshot id to (source, name, start)."""
    rows = [
        make_snapshot_row(id, source, {"name": name}, run_id=run_id, class_name=name)
        | {"start_ts": utc_time(start), "scraped_at": utc_time(scraped_at)}
        for id, (source, name, start) in classes.items()
    ]
    runs_df = make_df(store.spark, RUNS, [run(run_id, git_sha=git_sha)])
    store.write({BRONZE: make_df(store.spark, BRONZE, rows), RUNS: runs_df}, "append")


@pytest.fixture
def spoiled(cluster_like, tmp_path):
    """Return a store corrupted by a faulty run.

    The run froze one class by dating it in the past, inserted a spurious class and
    cancelled two others. One of those two is also missing from a valid run.
    """
    store = Store(cluster_like, str(tmp_path / "store"))
    future_classes = {
        1: ("card-a", "misdated"),
        2: ("card-a", "left out"),
        3: ("card-b", "really gone"),
    }
    load(
        store,
        "good",
        "06-01 08:00",
        {id: (*fields, "07-20") for id, fields in future_classes.items()},
    )
    silver.refresh(store, utc_time("06-01 12:00"))
    faulty_classes = {
        4: ("card-a", "misdated", "05-20"),
        5: ("card-b", "invented", "06-20"),
    }
    load(store, "bad", "06-10 08:00", faulty_classes, git_sha="faulty")
    load(store, "also good", "06-10 09:00", {6: ("card-b", "other", "06-20")})
    silver.refresh(store, utc_time("06-10 12:00"))
    load(store, "after the mark", "06-11 08:00", {7: ("card-a", "misdated", "07-21")})
    return store


def test_retraction_is_atomic_and_idempotent(spoiled, monkeypatch):
    derived.update_gold(spoiled)
    version_before = spoiled.current()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("slotlake.operators.retraction.decide", None)
        retract_runs(spoiled, is_faulty_commit(), NOW)
    assert spoiled.current().number == version_before.number

    result = retract_runs(spoiled, is_faulty_commit(), NOW)
    columns = [
        "class_name",
        "action",
        "source_snapshot_id",
        "is_cancelled",
        "last_updated_at",
    ]
    assert values(result.classes, *columns, order="source_snapshot_id") == [
        ("misdated", "reverted", 1, False, NOW),
        ("left out", "restored", 2, False, NOW),
        ("really gone", "unchanged", 3, True, utc_time("06-10 12:00")),
        ("other", "unchanged", 6, False, utc_time("06-10 12:00")),
    ]
    version_after = spoiled.current()
    assert (result.runs, result.snapshots, version_after.read(RUNS).count()) == (
        1,
        2,
        3,
    )
    assert values(version_after.read(BRONZE), "id", order="id") == [1, 2, 3, 6, 7]
    assert version_before.folders[BRONZE.name][0] in version_after.folders[BRONZE.name]
    assert merge.get_high_water_mark(version_after.read(REFRESH_LOG), NOW) == utc_time(
        "06-10 12:00"
    )

    assert (
        values(retract_runs(spoiled, is_faulty_commit(), NOW).classes, "action")
        == ["unchanged"] * 4
    )
    assert spoiled.current().number == version_after.number

    derived.update_gold(spoiled)
    recomputed_df = derived.GOLD.conform(
        add_rates_and_trends(aggregate_weekly_totals(spoiled.read(SILVER)))
    )
    assert_same_rows(
        collect_records(spoiled.read(derived.GOLD)), collect_records(recomputed_df)
    )


def test_retraction_scans_bronze_four_times_and_handles_edge_case_rows(
    spark, spoiled, tmp_path
):
    def make_bronze_row(id, source, name, run_id, scraped_at):
        return make_snapshot_row(
            id, source, {"name": name}, run_id=run_id, scraped_at=scraped_at
        )

    tables = {table: collect_records(spoiled.read(table)) for table in STORED_TABLES}
    tables[RUNS] += [run("bad"), run("good")]
    tables[BRONZE] += [
        *[make_bronze_row(8, "card-a", "misdated", "good", utc_time("06-01 08:00"))]
        * 2,
        make_bronze_row(9, "card-a", "misdated", "unregistered", utc_time("06-09")),
        make_bronze_row(10, "card-a", "misdated", "also good", utc_time("06-10 13:00")),
        make_bronze_row(11, "card-b", "invented", None, utc_time("06-02")),
        make_bronze_row(12, None, "misdated", "good", utc_time("06-02")),
        make_bronze_row(13, "card-a", "misdated", "bad", None),
        make_bronze_row(14, "card-a", "misdated", "good", None),
    ]
    store = create_scratch_store(
        spark, write_tables(tmp_path / "tables", tables), *STORED_TABLES
    )
    scan_count = count_table_scans(
        spark, BRONZE, lambda: retract_runs(store, is_faulty_commit(), NOW)
    )

    states = values(store.read(SILVER), "source_snapshot_id", "is_cancelled")
    assert sorted(states) == [
        (1, False),
        (2, False),
        (3, True),
        (6, False),
        (11, False),
    ]
    assert values(store.read(BRONZE), "id", order="id") == [
        1,
        2,
        3,
        6,
        7,
        8,
        8,
        9,
        10,
        11,
        12,
        14,
    ]
    # One scan each for the summary, the affected weeks, the other weeks in the same folder,
    # and the replacement snapshots.
    assert scan_count == 4


@pytest.mark.parametrize(
    "snapshots", [[], [make_snapshot_row(1)]], ids=["no bronze", "other runs"]
)
def test_retracting_run_without_snapshots_only_deletes_run_record(
    spark, store, snapshots
):
    runs_df = make_df(spark, RUNS, [run("empty", git_sha="faulty"), run("run")])
    store.write({RUNS: runs_df, BRONZE: make_df(spark, BRONZE, snapshots)}, "append")
    bronze_folders = store.current().folders[BRONZE.name]
    result = retract_runs(store, is_faulty_commit(), NOW)
    assert (result.runs, result.snapshots, result.classes.count()) == (1, 0, 0)
    assert store.current().folders[BRONZE.name] == bronze_folders
