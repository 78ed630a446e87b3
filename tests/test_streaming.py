"""Test that streaming results match batch results regardless of arrival order and restarts."""

import shutil
from random import Random

import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from slotlake.operators.daily import get_changed_daily_latest
from slotlake.operators.history import get_latest_per_day
from slotlake.operators.identity import add_class_id
from slotlake.plans.ingest import import_files, invalid_files, save_items
from slotlake.plans.maintenance import compact
from slotlake.queries.sql import statement
from slotlake.sources.arrivals import FileArrivalStreamReader, FileArrivalDataSource
from slotlake.sources.capture_folder import read_file_contents
from slotlake.sources.store import Store
from slotlake.streaming.alerts import ALERTS, start_alerts
from slotlake.streaming.batches import Published, stream_table
from slotlake.streaming.imports import start_import
from slotlake.streaming.silver import DAILY_LATEST, merge_daily_latest, start_refresh
from slotlake.streaming.volume import CAPTURE_VOLUME, start_volume
from slotlake.tables import (
    BRONZE,
    CAPTURE_FILES,
    RAW_ITEMS,
    REFRESH_LOG,
    RUNS_WITH_ORIGIN,
    SILVER,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    assert_self_contained,
    utc_time,
    make_df,
    collect_records,
    get_operator_row_counts,
    run_sql,
    count_table_scans,
    make_snapshot_row,
    values,
    write_file,
    write_tables,
)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Write rows to a new landing file and run the stream from its checkpoint to completion."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(start_stream, table, rows):
        file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(table.schema, rows), landing_dir / file_name)
        stream_source = stream_table(spark, str(landing_dir), table)
        start_stream(
            stream_source, store, str(tmp_path / "progress")
        ).awaitTermination()

    return write_and_process


def delete_last_checkpoint_commit(checkpoint_dir):
    """Simulate a crash after the store publishes a batch but before Spark commits it."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / file_name).unlink()


@pytest.mark.parametrize(
    ("start", "source", "result", "name"),
    [
        (start_refresh, BRONZE, SILVER, "silver_by_capture_day"),
        (start_alerts, BRONZE, ALERTS, "reopened_alerts"),
        (start_volume, RAW_ITEMS, CAPTURE_VOLUME, "capture_volume"),
    ],
    ids=["silver", "alerts", "volume"],
)
def test_stream_matches_batch_result_after_late_rows_and_crash(
    store, deliver, tmp_path, start, source, result, name
):
    rows = generate_edge_case_tables()[source]
    Random(1).shuffle(rows)
    late_rows = rows[:200]
    on_time_rows = sorted(rows[200:], key=lambda row: row["scraped_at"])
    deliver(start, source, on_time_rows[: len(on_time_rows) // 2])
    deliver(start, source, late_rows)
    delete_last_checkpoint_commit(tmp_path / "progress")
    deliver(start, source, on_time_rows[len(on_time_rows) // 2 :])

    expected = run_sql(
        statement(name), write_tables(tmp_path / "tables", {source: rows})
    )
    assert expected.num_rows
    actual_df = store.read(result).select(expected.column_names)
    assert_same_rows(collect_records(actual_df), expected.to_pylist())
    if result is SILVER:
        assert values(store.read(REFRESH_LOG), "id", order="id") == [1, 2, 3]


def test_late_snapshot_clears_is_past_and_later_capture_cancels_class(store, deliver):
    def make_snapshot(id, name, start_ts, scraped_at):
        timestamps = {
            "start_ts": utc_time(start_ts),
            "scraped_at": utc_time(scraped_at),
        }
        return make_snapshot_row(
            id, "card-a", {"name": name}, class_name=name, **timestamps
        )

    def get_class_state():
        flow_df = store.read(SILVER).where("class_name = 'flow'")
        return values(flow_df, "source_snapshot_id", "is_past", "is_cancelled")

    wrong_start_row = make_snapshot(1, "flow", "06-01 09:00", "06-01 08:00")
    deliver(
        start_refresh,
        BRONZE,
        [wrong_start_row, make_snapshot(2, "flow", "06-09 09:00", "06-02 08:00")],
    )
    assert get_class_state() == [(1, True, False)]
    deliver(
        start_refresh, BRONZE, [make_snapshot(3, "flow", "06-09 09:00", "06-01 20:00")]
    )
    assert get_class_state() == [(2, False, False)]
    deliver(
        start_refresh, BRONZE, [make_snapshot(4, "other", "06-09 09:00", "06-05 08:00")]
    )
    assert get_class_state() == [(2, False, True)]


def make_occupancy_snapshot(id, scraped_at, booked):
    counts = {"spots_available": booked, "capacity": 8}
    return make_snapshot_row(
        id, start_ts=utc_time("06-09 09:00"), scraped_at=utc_time(scraped_at), **counts
    )


def test_late_snapshot_replaces_subsequent_alert(store, deliver):
    deliver(
        start_alerts,
        BRONZE,
        [
            make_occupancy_snapshot(1, "06-01 08:00", 8),
            make_occupancy_snapshot(2, "06-03 08:00", 6),
        ],
    )
    assert values(store.read(ALERTS), "id", "free_places") == [(2, 2)]
    deliver(start_alerts, BRONZE, [make_occupancy_snapshot(3, "06-02 08:00", 7)])
    assert values(store.read(ALERTS), "id", "last_full_at") == [
        (3, utc_time("06-01 08:00"))
    ]


def test_batch_merges_only_changed_daily_latest_rows(store, deliver):
    def make_snapshot(id, source, day):
        return make_snapshot_row(
            id, source, {"name": str(id)}, scraped_at=utc_time(f"06-{day:02d} 08:00")
        )

    history = [make_snapshot(day, "card-a", day) for day in range(1, 20)] + [
        make_snapshot(50, "card-b", 10)
    ]
    deliver(start_refresh, BRONZE, history)
    deliver(
        start_refresh,
        BRONZE,
        [make_snapshot(20, "card-a", 20), make_snapshot(51, "card-b", 1)],
    )
    assert values(store.read(REFRESH_LOG), "records_processed", order="id") == [20, 2]

    folders_before = store.current().folders[SILVER.name]
    deliver(start_refresh, BRONZE, [*history, history[4] | {"id": 99}])
    assert values(store.read(REFRESH_LOG), "records_processed", order="id") == [
        20,
        2,
        0,
    ]
    assert store.current().folders[SILVER.name] == folders_before
    assert store.read(DAILY_LATEST).count() == 22


def test_batch_scans_new_and_existing_daily_latest_rows_once_each(
    spark, store, deliver
):
    def count_batch_scans(id):
        url = Random(id).randbytes(20_000 * id).hex()
        rows = [make_snapshot_row(id, "card-a", {"name": str(id)}, url=url)]
        return count_table_scans(
            spark, DAILY_LATEST, lambda: deliver(start_refresh, BRONZE, rows)
        )

    # The synthetic URLs keep each batch larger than silver, so silver is not pre-filtered.
    assert [count_batch_scans(1), count_batch_scans(3)] == [1, 2]


def test_duplicate_and_incomplete_snapshots_do_not_cause_cancellations(store, deliver):
    def make_snapshot(id, source, scraped_at):
        timestamps = {
            "start_ts": utc_time("06-20"),
            "scraped_at": scraped_at and utc_time(scraped_at),
        }
        return make_snapshot_row(id, source, {"name": str(id)}, **timestamps)

    initial_rows = [
        make_snapshot(1, "card-a", "06-02"),
        make_snapshot(2, "card-b", "06-03"),
    ]
    deliver(start_refresh, BRONZE, initial_rows * 2)
    deliver(start_refresh, BRONZE, [])
    incomplete_rows = [
        make_snapshot(4, None, "06-04"),
        make_snapshot(5, "card-b", None),
    ]
    deliver(
        start_refresh,
        BRONZE,
        [*initial_rows, make_snapshot(3, "card-a", "06-03"), *incomplete_rows],
    )
    deliver(start_refresh, BRONZE, [*initial_rows, make_snapshot(6, "card-c", "06-01")])
    states = values(store.read(SILVER), "source_snapshot_id", "is_cancelled")
    assert sorted(states) == [(1, True), (2, False), (3, False), (5, None), (6, False)]


def test_stateful_batch_writes_one_file_per_week_partition(store, deliver):
    days = [utc_time("06-02 08:00"), utc_time("06-09 08:00")]
    rows = [
        make_snapshot_row(id, "card-a", {"name": str(id)}, scraped_at=days[id % 2])
        for id in range(200)
    ]
    deliver(start_refresh, BRONZE, rows)
    daily_latest_df = store.read(DAILY_LATEST)
    assert (daily_latest_df.count(), len(daily_latest_df.inputFiles())) == (200, 2)


def test_recomputing_ambiguous_class_prunes_partitions_before_batch(
    spark, store, checkpointed
):
    def merge_snapshots(*snapshots):
        rows = [
            make_snapshot_row(
                id,
                "card-a",
                {"name": "flow"},
                scraped_at=utc_time(scraped_at),
                start_ts=utc_time(start_ts),
            )
            for id, scraped_at, start_ts in snapshots
        ]
        with store.change() as change:
            merge_daily_latest(
                change, get_latest_per_day(make_df(spark, BRONZE, rows)), change.number
            )
        return values(store.read(SILVER), "source_snapshot_id", "is_past")

    wrong_start_snapshot = (2, "06-10 08:00", "06-10 09:00")
    assert merge_snapshots(
        (1, "05-05", "06-20"), wrong_start_snapshot, (3, "06-17", "06-20")
    ) == [(2, True)]
    assert merge_snapshots((4, "06-10 20:00", "06-20")) == [(3, False)]
    scanned_files = [
        path for path in checkpointed[-1].inputFiles() if DAILY_LATEST.name in path
    ]
    assert {path.split("/")[-2] for path in scanned_files} == {
        "period=2025-06-09",
        "period=2025-06-16",
    }
    assert merge_snapshots((5, "05-12 08:00", "05-12 09:00")) == [(5, True)]


def test_daily_latest_rows_are_not_duplicated_in_checkpoint_state(
    store, deliver, tmp_path
):
    deliver(start_refresh, BRONZE, [make_snapshot_row(1)])
    assert store.read(DAILY_LATEST).count() == 1
    assert not (tmp_path / "progress" / "state").exists()


def test_batch_is_shuffled_once_with_existing_rows_for_matching_days_only(spark, store):
    def make_snapshot(id, name, scraped_at, source="card-a"):
        return make_snapshot_row(
            id, source, {"name": name}, scraped_at=utc_time(scraped_at)
        )

    existing_rows = [
        make_snapshot(id, name, "06-02 08:00") for id, name in enumerate("abcd", 10)
    ]
    other_source_rows = [
        make_snapshot(id, str(id), "06-02 08:00", "card-b") for id in range(100, 200)
    ]
    store.write(
        {
            DAILY_LATEST: get_latest_per_day(
                make_df(spark, BRONZE, existing_rows + other_source_rows)
            )
        },
        "append",
    )
    latest_rows = [
        make_snapshot(1, "a", "06-02 08:00"),
        make_snapshot(20, "b", "06-02 09:00"),
        make_snapshot(21, "c", "06-09"),
    ]
    discarded_rows = [
        make_snapshot(2, "b", "06-02 08:30"),
        make_snapshot(22, "c", "06-02 08:00"),
        existing_rows[3],
    ]
    batch_df = make_df(spark, BRONZE, latest_rows + discarded_rows)
    changed_df = get_changed_daily_latest(
        batch_df, lambda _weeks: store.read(DAILY_LATEST)
    )
    assert sorted(row.id for row in changed_df.collect()) == [1, 20, 21]
    assert get_operator_row_counts(changed_df, "Exchange", "shuffleRecordsWritten") == [
        10
    ]


def test_large_week_is_split_across_tasks_and_skewed_class_is_preaggregated(
    spark, store
):
    name_col = (
        F.when(F.col("id") < 30_000, F.col("id"))
        .otherwise(-1)
        .cast("string")
        .alias("name")
    )
    template_df = make_df(spark, BRONZE, [make_snapshot_row(0, "card-a")]).drop(
        "id", "raw"
    )
    batch_df = spark.range(90_000).crossJoin(F.broadcast(template_df))
    changed_df = get_changed_daily_latest(
        batch_df.withColumn("raw", F.to_json(F.struct(name_col))),
        lambda _weeks: store.read(DAILY_LATEST),
    ).select("id", F.spark_partition_id().alias("task"))
    rows = changed_df.collect()
    assert sorted(row.id for row in rows) == list(range(30_001))
    assert len({row.task for row in rows}) > 1
    assert (
        max(get_operator_row_counts(changed_df, "Exchange", "shuffleRecordsWritten"))
        < 31_000
    )


def test_daily_rows_are_preaggregated_per_class_before_silver_merge(
    cluster_like, tmp_path, checkpointed
):
    store = Store(cluster_like, str(tmp_path / "store"))
    rows = [
        make_snapshot_row(day, scraped_at=utc_time(f"06-{day:02d} 08:00"))
        for day in range(1, 30)
    ]
    for batch_id, batch_rows in enumerate([rows[:1], rows[1:]]):
        with store.change() as change:
            merge_daily_latest(
                change,
                get_latest_per_day(make_df(cluster_like, BRONZE, batch_rows)),
                batch_id,
            )
    assert values(store.read(SILVER), "source_snapshot_id") == [29]
    comparison_df = [df for df in checkpointed if "is_doubtful" in df.columns][-1]
    assert (
        max(get_operator_row_counts(comparison_df, "Exchange", "shuffleRecordsWritten"))
        <= 4
    )


def test_merge_ignores_superseded_snapshots_and_preserves_frozen_class(spark, store):
    def merge_snapshots(*snapshots):
        rows = [
            make_snapshot_row(
                id,
                "card-a",
                {"name": name},
                scraped_at=utc_time(scraped_at),
                start_ts=utc_time(start_ts),
            )
            for id, name, scraped_at, start_ts in snapshots
        ]
        with store.change() as change:
            merge_daily_latest(
                change, get_latest_per_day(make_df(spark, BRONZE, rows)), change.number
            )

    merge_snapshots(
        (1, "open", "06-10 20:00", "06-20"), (2, "frozen", "06-10 08:00", "06-10 09:00")
    )
    merge_snapshots(
        *[(3, "open", "06-10 08:00", "06-10 09:00"), (4, "open", "06-11", "06-20")],
        *[(5, "frozen", "06-09", "06-20"), (6, "frozen", "06-11", "06-20")],
    )
    states = values(store.read(SILVER), "source_snapshot_id", "is_past")
    assert sorted(states) == [(2, True), (4, False)]
    counters = values(
        store.read(REFRESH_LOG), "records_processed", "records_updated", order="id"
    )
    assert counters == [(2, 0), (2, 1)]


def test_class_id_codegen_stays_within_huge_method_limit(spark, store):
    store.write({BRONZE: make_df(spark, BRONZE, [make_snapshot_row(1)])}, "append")
    keyed_df = add_class_id(store.read(BRONZE)).select("class_id", *BRONZE.columns)
    stages = keyed_df._jdf.queryExecution().debug().codegenToSeq()
    max_method_size = max(
        stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size())
    )
    assert max_method_size <= int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))


def test_stateless_batches_produce_same_silver_in_any_order(spark, store, tmp_path):
    rng = Random(0)

    def random_timestamp():
        return utc_time(f"06-0{rng.randint(1, 6)} {rng.choice(['08', '20'])}:00")

    rows = [
        make_snapshot_row(
            id, f"card-{id % 7}", {"name": str(id % 140)}, scraped_at=random_timestamp()
        )
        | {
            "start_ts": rng.choice(
                [random_timestamp(), utc_time("06-06 09:00"), utc_time("06-20"), None]
            )
        }
        for id in rng.sample(range(5000), 600)
    ]
    for batch_id in range(3):
        with store.change() as change:
            merge_daily_latest(
                change,
                get_latest_per_day(make_df(spark, BRONZE, rows[batch_id::3])),
                batch_id,
            )
    tables_dir = write_tables(tmp_path / "tables", {BRONZE: rows})
    expected = run_sql(statement("silver_by_capture_day"), tables_dir)
    assert_same_rows(
        collect_records(store.read(SILVER)[expected.column_names]), expected.to_pylist()
    )


def test_alerts_are_not_rewritten_unless_one_is_retracted(store, deliver):
    deliver(
        start_alerts,
        BRONZE,
        [
            make_occupancy_snapshot(1, "06-01 08:00", 8),
            make_occupancy_snapshot(2, "06-02 08:00", 6),
        ],
    )
    folders_before = store.current().folders[ALERTS.name]
    deliver(start_alerts, BRONZE, [make_occupancy_snapshot(3, "06-03 08:00", 5)])
    assert store.current().folders[ALERTS.name] == folders_before


def test_capture_volume_includes_late_items_and_ignores_duplicates(store, deliver):
    duplicate_rows = [make_snapshot_row(1, scraped_at=utc_time("06-20 09:00"))] * 3
    deliver(start_volume, RAW_ITEMS, duplicate_rows)
    late_rows = [make_snapshot_row(2, item="[]", scraped_at=utc_time("06-20 15:59"))]
    late_rows += [make_snapshot_row(3, scraped_at=utc_time("01-01 00:00"))]
    deliver(start_volume, RAW_ITEMS, duplicate_rows + late_rows)
    volume_df = store.read(CAPTURE_VOLUME)
    assert values(volume_df, *volume_df.columns[1:], order="period_start") == [
        (utc_time("01-01 00:00"), 1, 0, utc_time("01-01 00:00")),
        (utc_time("06-20 08:00"), 2, 1, utc_time("06-20 15:59")),
    ]


def test_stream_reads_only_published_changes(spark, store, tmp_path, monkeypatch):
    def save_item(title):
        item = make_snapshot_row(1, item={"title": title}, run_id=title)
        save_items(store, make_df(spark, RAW_ITEMS, [item]))

    stream_source = Published(store, BRONZE)
    stream = start_refresh(
        stream_source, store, str(tmp_path / "progress"), every="0.2 seconds"
    )
    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", lambda _change: None)
        save_item("Lost")
    for title in ("Barre", "Flow"):
        save_item(title)
        stream.processAllAvailable()
    compact(store)
    stream.processAllAvailable()
    stream.stop()
    assert values(store.read(DAILY_LATEST), "class_name", order="id") == [
        "Barre",
        "Flow",
    ]
    assert "Lost" not in values(store.read(SILVER), "class_name")
    assert store.read(REFRESH_LOG).count() == 2


def test_landing_files_are_imported_exactly_once_regardless_of_age(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"

    def run_import(checkpoint_name):
        start_import(
            str(landing_dir), store, str(tmp_path / checkpoint_name)
        ).awaitTermination()

    write_file(
        landing_dir / "june/feed-a_latest.json",
        '[{"title": "June"}]',
        utc_time("06-30 08:00"),
    )
    # The truncated file is synthetic test data.
    write_file(
        landing_dir / "feed-a_cut.json", '[{"title": "Ju', utc_time("06-30 08:00")
    )
    run_import("progress")
    write_file(
        landing_dir / "march/feed-a_latest.json",
        '[{"title": "March"}]',
        utc_time("03-01 08:00"),
    )
    shutil.copytree(landing_dir / "june", landing_dir / "backup")
    run_import("progress")
    delete_last_checkpoint_commit(tmp_path / "progress")
    write_file(landing_dir / "_old/x.json", '{"title": "Old"}', utc_time("01-01 08:00"))
    write_file(landing_dir / "feed-a_empty.json", "", utc_time("06-30 08:00"))
    run_import("progress")
    run_import("progress that was lost")

    assert sorted(values(store.read(BRONZE), "class_name", "scraped_at")) == [
        *[("June", utc_time("06-30 08:00"))] * 2,
        ("March", utc_time("03-01 08:00")),
        ("Old", utc_time("01-01 08:00")),
    ]
    runs_df = store.read(RUNS_WITH_ORIGIN)
    assert runs_df.count() == 6
    invalid_paths = values(invalid_files(runs_df), "file_path", order="file_path")
    assert invalid_paths == ["feed-a_cut.json", "feed-a_empty.json"]


def test_running_stream_detects_single_hidden_or_empty_file(store, tmp_path):
    landing_dir = tmp_path / "landing 100%"
    landing_dir.mkdir()
    stream = start_import(
        str(landing_dir), store, str(tmp_path / "progress"), every="0.1 seconds"
    )
    for expected_count, (file_name, content) in enumerate(
        {"_x.json": "{}", "feed-a_1.json": ""}.items(), 1
    ):
        write_file(landing_dir / "incomplete", content, utc_time("01-01"))
        (landing_dir / "incomplete").rename(landing_dir / file_name)
        # Wait twice: a trigger that listed the directory just before the rename reports no new data.
        for _ in range(2):
            stream.processAllAvailable()
        assert store.read(RUNS_WITH_ORIGIN).count() == expected_count
    stream.stop()


def test_directory_is_listed_once_per_trigger_and_batches_are_replayable(
    tmp_path, monkeypatch
):
    def make_reader():
        return FileArrivalStreamReader(
            f"{tmp_path}/in", f"{tmp_path}/listings", 2, 2**20, max_files=4
        )

    def read_file_paths(reader, start, end):
        partitions = reader.partitions({"listing": start}, {"listing": end})
        return [
            batch["file_path"].to_pylist()
            for partition in partitions
            for batch in reader.read(partition)
        ]

    files = ["z.json", "_a/.b/c.json", "_a/d.json", "e/f.json", "a.json"]
    for day, name in enumerate([*files, "notes.txt"], 1):
        write_file(tmp_path / "in" / name, "", utc_time(f"06-0{day}"))
    listed_dirs = []
    original_selector = fs.FileSelector
    monkeypatch.setattr(
        fs,
        "FileSelector",
        lambda path, **_: listed_dirs.append(path) or original_selector(path),
    )

    assert make_reader().latestOffset() == {"listing": 1}
    assert len(listed_dirs) == len(set(listed_dirs)) == 4
    single_file_reader = FileArrivalStreamReader(
        f"{tmp_path}/in", f"{tmp_path}/backlog", 2, 2**20, max_files=1
    )
    assert [single_file_reader.latestOffset()["listing"] for _ in files] == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert len(listed_dirs) == 8 and read_file_paths(single_file_reader, 0, 5) == [
        [name] for name in files
    ]
    restarted_reader = make_reader()
    assert [restarted_reader.latestOffset() for _ in range(2)] == [{"listing": 2}] * 2
    assert read_file_paths(restarted_reader, 0, 2) == [files[:2], files[2:4], files[4:]]


def test_stream_imports_backlog_in_bounded_batches_then_stops(store, tmp_path):
    for day in range(1, 4):
        write_file(
            tmp_path / f"in/feed-a_{day}.json",
            f'{{"title": {day}}}',
            utc_time(f"06-0{day}"),
        )
    stream = start_import(
        f"{tmp_path}/in", store, f"{tmp_path}/progress", max_files_per_batch=2
    )
    stream.awaitTermination()
    assert [
        batch.numInputRows for batch in stream.recentProgress if batch.numInputRows
    ] == [2, 1]
    assert values(store.read(BRONZE), "class_name", order="id") == ["1", "2", "3"]


def test_missing_file_fails_batch_unless_ignore_missing_files_is_set(spark, tmp_path):
    store = Store(spark.newSession(), str(tmp_path / "store"))
    write_file(tmp_path / "in/kept.json", "{}", utc_time("06-01"))
    rows = [
        {"file_path": name, "modified_at": utc_time("06-01")}
        for name in ("kept.json", "gone.json")
    ]
    files_df = make_df(store.spark, CAPTURE_FILES, rows)
    with pytest.raises(PythonException, match="gone.json"):
        import_files(store, read_file_contents(files_df, f"{tmp_path}/in"))
    store.spark.conf.set("spark.sql.files.ignoreMissingFiles", "true")
    import_result = import_files(store, read_file_contents(files_df, f"{tmp_path}/in"))
    assert import_result.rows_inserted == 1
    assert values(import_result.invalid_files, "file_path") == ["gone.json"]


def test_file_arrival_data_source_is_self_contained():
    assert_self_contained(FileArrivalDataSource)
