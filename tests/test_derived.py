"""Tests for catch-up, ID migration, gold, class history and outages, using hand-computed cases."""

from datetime import date

import pytest

from slotlake.operators import merge, outages
from slotlake.operators.counts import CountMeaning
from slotlake.operators.weekly import aggregate_weekly_totals, add_rates_and_trends
from slotlake.plans import derived, maintenance, reporting, silver
from slotlake.plans.derived import CLASS_HISTORY, GOLD, GOLD_METRICS
from slotlake.queries import merging
from slotlake.sites import BUILT_IN_SITES, SiteRules
from slotlake.tables import BRONZE, CLASS_ID_MAP, REFRESH_LOG, RUNS, SILVER
from tests.support import (
    assert_same_rows,
    utc_time,
    make_df,
    collect_records,
    run,
    make_silver_row,
    make_snapshot_row,
    values,
    write_tables,
)

NOW = utc_time("06-10 12:00")


def add(store, table, *rows):
    store.write({table: make_df(store.spark, table, list(rows))}, "append")


def make_class_snapshot(id, name, scraped_at, start="06-20 09:00", **columns):
    times = {"start_ts": utc_time(start), "scraped_at": utc_time(scraped_at)}
    return make_snapshot_row(
        id, "card-a", {"name": name}, class_name=name, **times, **columns
    )


def test_catch_up_preserves_cancellations_and_high_water_mark(store):
    add(store, RUNS, run("run"))
    add(
        store,
        BRONZE,
        make_class_snapshot(1, "gone", "06-01 08:00"),
        make_class_snapshot(2, "over", "06-01 08:00", "06-01 09:00"),
    )
    silver.refresh(store, utc_time("06-01 12:00"))
    add(store, BRONZE, make_class_snapshot(3, "other", "06-05 08:00"))
    silver.refresh(store, utc_time("06-05 12:00"))
    late_rows = [
        make_class_snapshot(4, "gone", "06-02"),
        make_class_snapshot(5, "over", "06-02"),
        make_class_snapshot(6, "unheard of", "06-02"),
    ]
    add(
        store,
        BRONZE,
        *late_rows,
        make_class_snapshot(7, "for the next refresh", "06-09"),
    )

    result = silver.catch_up(store, NOW)
    columns = ["class_name", "action", "source_snapshot_id", "is_cancelled"]
    assert values(result.classes, *columns, order="class_name") == [
        ("gone", "updated", 4, True),
        ("other", "unchanged", 3, False),
        ("over", "frozen", 2, False),
        ("unheard of", "inserted", 6, False),
    ]
    assert result.counts == silver.RefreshCounts(processed=3, inserted=1, updated=1)
    assert silver.catch_up(store, NOW).counts == silver.RefreshCounts(processed=1)
    assert merge.get_high_water_mark(store.read(REFRESH_LOG), NOW) == utc_time(
        "06-05 12:00"
    )


def test_id_migration_merges_duplicates_and_maps_all_old_ids(store):
    lineage = {"raw_data": '{"class_name": "Flow"}', "source_snapshot_id": 1}
    newer_lineage = lineage | {
        "raw_data": '{"class_name": " FLOW"}',
        "last_scraped_at": utc_time("06-01"),
    }
    duplicates = [make_silver_row("a", **lineage, first_seen_at=utc_time("04-01"))]
    duplicates += [
        make_silver_row("b", **newer_lineage, status="kept"),
        make_silver_row("c", **newer_lineage),
    ]
    add(store, SILVER, *duplicates, make_silver_row("by hand"))

    migrated_df = maintenance.migrate_class_ids(store)
    assert values(
        migrated_df,
        "kept_id",
        "merged_rows",
        "status",
        "first_seen_at",
        order="kept_id",
    ) == [
        ("b", 3, "kept", utc_time("04-01")),
        ("by hand", 1, None, utc_time("05-01")),
    ]
    rows_before_rerun = {
        table: collect_records(store.read(table)) for table in (SILVER, CLASS_ID_MAP)
    }
    maintenance.migrate_class_ids(store)
    for table, rows in rows_before_rerun.items():
        assert_same_rows(collect_records(store.read(table)), rows)

    rekeyed_sites = BUILT_IN_SITES.register(SiteRules(prefix="feed-", key=["status"]))
    remigrated_df = maintenance.migrate_class_ids(store, rekeyed_sites).where(
        "status = 'kept'"
    )
    [(second_id, third_id)] = values(remigrated_df, "kept_id", "class_id")
    expected = dict.fromkeys(["a", "b", "c", second_id], third_id) | {
        "by hand": "by hand"
    }
    assert sorted(values(store.read(CLASS_ID_MAP), "old_id", "class_id")) == sorted(
        expected.items()
    )


def test_gold_update_rewrites_only_changed_weeks_and_dependent_trends(store):
    def make_class_row(day, booked, **columns):
        return make_silver_row(
            day, start_ts=utc_time(day), spots_available=booked, capacity=4, **columns
        )

    def update_and_compare():
        derived.update_gold(store)
        recomputed_df = GOLD.conform(
            add_rates_and_trends(aggregate_weekly_totals(store.read(SILVER)))
        )
        assert_same_rows(
            collect_records(store.read(GOLD)), collect_records(recomputed_df)
        )
        return set(store.current().folders[GOLD.name])

    demo_row = make_class_row("05-21", 4, source_run_id="demo_run_1")
    add(
        store,
        SILVER,
        make_class_row("01-08", 1),
        make_class_row("04-25", 2),
        demo_row,
        make_class_row("06-01", 1),
        make_class_row("06-10", 2),
    )
    partitions_before = update_and_compare()
    june_df = store.read(GOLD_METRICS).where("week_start > '2025-05-25'")
    assert values(june_df, *june_df.columns[1:], order="week_start") == [
        (date(2025, 5, 26), 1, 25.0, 0.0, 0.0, 25, -75, 62.5),
        (date(2025, 6, 9), 1, 50.0, 0.0, 0.0, 50, None, pytest.approx(175 / 3)),
    ]

    maintenance.purge_runs(store)
    add(store, SILVER, make_class_row("05-01", 0), make_class_row("05-31", 3))
    partitions_after = update_and_compare()
    assert sorted(folder[-10:] for folder in partitions_before & partitions_after) == [
        "2025-01-06",
        "2025-04-21",
    ]
    version = store.current().number
    derived.update_gold(store)
    assert store.current().number == version


def test_refresh_gold_weekly_skips_unaffected_partitions(spark, tmp_path):
    days = ["06-04", "07-01", "07-15", "08-20"]
    tables = {
        SILVER: [make_silver_row(day, start_ts=utc_time(day)) for day in days],
        BRONZE: [make_class_snapshot(1, "new", "07-02 08:00", "07-08 09:00")],
        RUNS: [run("run")],
    }
    gold_df = merging.refresh_gold_weekly(spark, write_tables(tmp_path, tables))
    write_dir_by_week = {
        file.split("/")[-2][-5:]: file.split("/")[-3] for file in gold_df.inputFiles()
    }
    rewritten_weeks = {
        week
        for week, write_dir in write_dir_by_week.items()
        if write_dir == write_dir_by_week["07-07"]
    }
    assert (len(write_dir_by_week), rewritten_weeks) == (5, {"07-07", "07-14"})


@pytest.mark.usefixtures("tiny_group_limit")
def test_reverted_values_create_new_history_version(store):
    states = [
        (1, "06-01", None),
        (2, "06-02", None),
        (9, "06-03", "full"),
        (3, "06-04", None),
    ]
    rows = [
        make_class_snapshot(id, "flow", day, status=status)
        for id, day, status in states
    ]
    add(
        store,
        BRONZE,
        *rows,
        make_class_snapshot(10, "flow", "06-02", status="loaded again"),
    )
    derived.build_history(store)
    assert values(
        store.read(CLASS_HISTORY), *CLASS_HISTORY.columns[-5:], order="version"
    ) == [
        (utc_time("06-01"), utc_time("06-03"), utc_time("06-02"), 1, 2),
        (utc_time("06-03"), utc_time("06-04"), utc_time("06-03"), 9, 1),
        (utc_time("06-04"), None, utc_time("06-04"), 3, 1),
    ]


def test_only_gaps_longer_than_one_day_are_outages(spark):
    scrape_times = [
        "06-01 08:00",
        "06-02 08:00",
        "06-02 20:00",
        "06-09 12:00",
        "06-20 00:00",
    ]
    snapshots_df = make_df(
        spark,
        BRONZE,
        [make_class_snapshot(id, "flow", time) for id, time in enumerate(scrape_times)],
    )
    runs = [
        run("empty", source="card-a"),
        run("mute", source="card-b", started_at=utc_time("06-08")),
    ]
    start_times = ["06-02 20:00", "06-03 09:00", "06-09 12:00", "06-09 12:01"]
    rows = [
        make_silver_row(start, "card-a", start_ts=utc_time(start), is_cancelled=None)
        for start in start_times
    ]
    rows += [
        make_silver_row("off", "card-a", start_ts=utc_time("06-04"), is_cancelled=True)
    ]

    gaps_df = outages.find_delivery_gaps(snapshots_df, make_df(spark, RUNS, runs), NOW)
    outages_df = outages.add_affected_class_counts(
        gaps_df, make_df(spark, SILVER, rows)
    )
    assert values(outages_df, *outages_df.columns, order="source") == [
        ("card-a", utc_time("06-02 20:00"), utc_time("06-09 12:00"), False, 2),
        ("card-b", utc_time("06-08"), NOW, True, 0),
    ]


def test_decreasing_counts_are_inferred_as_free_spots_unless_overridden(spark):
    def make_availability_snapshot(id, name, scraped_at, count):
        item = {
            "date": "20/06/2025",
            "time": "09:00",
            "class_name": name,
            "location": "Hall",
        }
        columns = {"class_name": name, "spots_available": count, "capacity": 8}
        times = {
            "start_ts": utc_time("06-20 09:00"),
            "scraped_at": utc_time(scraped_at),
        }
        return make_snapshot_row(
            id, "list-a", item | {"availability": f"{count} / 8"}, **columns, **times
        )

    rows = [make_availability_snapshot(n, str(n), "06-01", 8) for n in range(5)]
    rows += [make_availability_snapshot(5 + n, str(n), "06-10", 0) for n in range(5)]
    silver_row = make_silver_row(
        "a", "list-a", start_ts=utc_time("06-20"), spots_available=0, capacity=8
    )
    tables = make_df(spark, BRONZE, rows), make_df(spark, SILVER, [silver_row])
    for semantics, expected in [
        (CountMeaning(), (True, 100.0, 100.0, 200, 1000, 1, 5, 10.0)),
        (CountMeaning(booked=["list-a"]), (False, 0.0, 0.0, 0, 0, 0, 5, 19.0)),
    ]:
        report = reporting.build_corrected_report(*tables, NOW, semantics)
        assert values(report["studios"], *report["studios"].columns[1:]) == [expected]
        assert values(report["slot_heatmap"], "classes") == [5] * expected[0]
        assert values(report["fill_heatmap"], "h00")[4] == expected[1]
