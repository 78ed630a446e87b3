"""Tests for store transactions, ingestion and table maintenance."""

import json
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from slotlake.operators.groups import MAX_GROUP_ROWS_SETTING
from slotlake.plans import ingest, maintenance
from slotlake.queries.loading import files_to_scorecard
from slotlake.sources.capture_folder import read_capture_folder
from slotlake.sources.database import Database
from slotlake.sources.fallback import read_fallback
from slotlake.sources.folder import MissingColumnsError, TableFolder
from slotlake.sources.store import Transaction, WriteConflictError, Store
from slotlake.tables import (
    BRONZE,
    BRONZE_WITH_ORIGIN,
    CAPTURE_FILES,
    RAW_ITEMS,
    RUNS,
    SILVER,
    STORED_TABLES,
)
from tests.support import (
    assert_same_rows,
    utc_time,
    make_df,
    physical_plan,
    collect_records,
    get_operator_row_counts,
    run,
    make_silver_row,
    make_snapshot_row,
    values,
    write_file,
    write_tables,
)


def test_transactions_are_atomic_and_isolated(spark, store):
    with pytest.raises(RuntimeError), store.change() as txn:
        txn.append(RUNS, make_df(spark, RUNS, [run("lost")]))
        assert values(txn.read(RUNS), "run_id") == ["lost"]
        assert store.read(RUNS).isEmpty()
        raise RuntimeError
    store.write({RUNS: make_df(spark, RUNS, [run("first")])}, "append")
    previous_version_df = store.read(RUNS)
    store.write({RUNS: make_df(spark, RUNS, [run("second")])}, "overwrite")

    assert values(previous_version_df, "run_id") == ["first"]
    assert values(store.read(RUNS), "run_id") == ["second"]
    assert len(store.unused_folders()) == 2


def test_unused_folders_include_uncommitted_tables(spark, store, tmp_path):
    assert store.unused_folders() == []
    with pytest.raises(RuntimeError), store.change() as failed_txn:
        failed_txn.append(RUNS, make_df(spark, RUNS, [run("lost")]))
        raise RuntimeError
    incomplete_folder = f"{SILVER.name}/{'0' * 32}"
    for folder in (
        f"{incomplete_folder}/_temporary",
        f"_findings/{'0' * 32}",
        "notes/june",
    ):
        write_file(
            tmp_path / "store" / folder / "file", "text", utc_time("06-01 10:00")
        )
    unused = [*failed_txn.folders[RUNS.name], incomplete_folder]
    assert store.unused_folders() == sorted(
        f"{store.uri}/{folder}" for folder in unused
    )

    rows = [
        make_snapshot_row(1, scraped_at=utc_time("06-02 00:00")),
        make_snapshot_row(2, scraped_at=utc_time("06-09 00:00")),
    ]
    store.write(
        {BRONZE: make_df(spark, BRONZE, rows), RUNS: make_df(spark, RUNS, [])}, "append"
    )
    with store.change() as txn:
        unused.append(txn.folders[BRONZE.name][0])
        txn.replace(BRONZE, make_df(spark, BRONZE, rows[:1]), ["2025-06-02"])
    assert store.unused_folders() == sorted(
        f"{store.uri}/{folder}" for folder in unused
    )


def test_concurrent_transactions_conflict_only_on_same_table(spark, store):
    with store.change() as txn:
        txn.append(SILVER, make_df(spark, SILVER, [make_silver_row("a")]))
        store.write({RUNS: make_df(spark, RUNS, [run("first")])}, "append")
    with pytest.raises(WriteConflictError), store.change() as txn:
        txn.replace(RUNS, make_df(spark, RUNS, [run("refused")]))
        store.write({RUNS: make_df(spark, RUNS, [run("second")])}, "append")

    assert values(store.read(SILVER), "class_id") == ["a"]
    assert values(store.read(RUNS), "run_id", order="run_id") == ["first", "second"]


def test_simultaneous_commits_to_different_tables_succeed(store):
    barrier = Barrier(2)

    def commit_repeatedly(table):
        for trial in range(50):
            with store.change() as txn:
                txn.folders[table] = [*txn.folders.get(table, []), f"{table}/{trial}"]
                barrier.wait(timeout=60)

    with ThreadPoolExecutor() as pool:
        list(pool.map(commit_repeatedly, "ab"))
    assert store.current().folders == {
        t: [f"{t}/{trial}" for trial in range(50)] for t in "ab"
    }
    assert store.current().number == 100


def test_read_since_prunes_earlier_week_partitions(spark, store):
    scrape_times = ["06-01 23:59", "06-02 00:00", "06-04 00:00", "06-09 00:00"]
    rows = [
        make_snapshot_row(id, scraped_at=utc_time(time))
        for id, time in enumerate(scrape_times)
    ]
    store.write({BRONZE: make_df(spark, BRONZE, rows)}, "append")
    recent_df = store.current().read(BRONZE, since=utc_time("06-03 00:00"))
    assert values(recent_df, "id", order="id") == [2, 3]
    assert not any("2025-05-26" in file for file in recent_df.inputFiles())


def test_save_items_keeps_ids_unique_and_skips_existing_runs(spark, store, tmp_path):
    ingest.save_items(store, make_df(spark, RAW_ITEMS, []))
    assert not (tmp_path / "store").exists()

    first_batch = [make_snapshot_row(5), make_snapshot_row(5), make_snapshot_row(9)]
    second_batch = [
        make_snapshot_row(1, run_id="later"),
        make_snapshot_row(3, run_id="later"),
    ]
    ingest.save_items(store, make_df(spark, RAW_ITEMS, first_batch))
    ingest.save_items(store, make_df(spark, RAW_ITEMS, first_batch + second_batch))
    assert values(store.read(BRONZE), "id", order="id") == [5, 9, 10, 12]
    assert values(store.read(RUNS), "run_id", order="run_id") == ["later", "run"]


def test_saving_small_batch_does_not_shuffle_unrelated_runs(
    cluster_like, tmp_path, checkpointed
):
    store = Store(cluster_like, str(tmp_path / "store"))
    store.write(
        {RUNS: make_df(cluster_like, RUNS, [run(str(n)) for n in range(5000)])},
        "append",
    )
    items = [make_snapshot_row(id, run_id=str(4998 + id % 4)) for id in range(100)]
    ingest.save_items(store, make_df(cluster_like, RAW_ITEMS, items).coalesce(1))
    assert (store.read(BRONZE).count(), store.read(RUNS).count()) == (50, 5002)
    shuffle_counts = [
        get_operator_row_counts(df, "Exchange", "shuffleRecordsWritten")
        for df in checkpointed
    ]
    assert max(sum(shuffle_counts, [])) == 4


def test_import_assigns_partition_independent_ids_without_shuffling_items(
    spark, tmp_path, monkeypatch
):
    original_append, plans = Transaction.append, []

    def append_and_record_plan(txn, table, df):
        plans.extend([physical_plan(df)] if table.name == BRONZE.name else [])
        return original_append(txn, table, df)

    monkeypatch.setattr(Transaction, "append", append_and_record_plan)
    files = [
        (utc_time(f"06-0{1 + n % 3}"), f"{n}/feed-a.json", n % 5) for n in range(40)
    ]
    rows = [
        {
            "modified_at": modified_at,
            "file_path": path,
            "content": json.dumps([{}] * item_count),
        }
        for modified_at, path, item_count in files
    ]
    expected_order = [
        (path, pos)
        for _, path, item_count in sorted(files)
        for pos in range(item_count)
    ]
    for num_partitions, max_group_rows in [(2, 1000), (8, 5)]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set(MAX_GROUP_ROWS_SETTING, max_group_rows)
        store = Store(session, str(tmp_path / str(num_partitions)))
        ingest.import_files(
            store, make_df(session, CAPTURE_FILES, rows).repartition(num_partitions)
        )
        actual = values(
            store.read(BRONZE_WITH_ORIGIN), "id", "file_path", "pos", order="id"
        )
        assert actual == [(id, *origin) for id, origin in enumerate(expected_order, 1)]
    assert len(plans) == 2 and not any("partitioning(" in plan for plan in plans)


def test_fallback_preserves_items_exactly_when_commit_fails(
    spark, store, tmp_path, monkeypatch
):
    def fail_publish(_txn):
        raise OSError("disk full")

    # The truncated item is synthetic test data.
    rows = [
        make_snapshot_row(
            1,
            item='{"name": "Éveil 🔥\n\\',
            scraped_at=utc_time("05-14 08:00:00.000007"),
        )
    ]
    items_df = make_df(spark, RAW_ITEMS, rows)
    fallback_dir = str(tmp_path / "fallback")
    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", fail_publish)
        assert ingest.save_items(store, items_df, fallback=fallback_dir) == "fallback"
        with pytest.raises(OSError):
            ingest.save_items(store, items_df)
    ingest.save_items(None, items_df, fallback=fallback_dir)

    assert store.read(BRONZE).isEmpty()
    assert collect_records(read_fallback(spark, fallback_dir)) == collect_records(
        items_df
    )


def test_capture_folder_import_is_idempotent(spark, store, tmp_path):
    def write_capture(name, content):
        write_file(tmp_path / "saved 100%" / name, content, utc_time("06-01 10:00"))

    def run_import():
        return ingest.import_files(
            store, read_capture_folder(spark, str(tmp_path / "saved 100%"))
        )

    day_schedule = {
        "date": "18/05/2025",
        "classes": [{"details": ["Flow", "13:00", "", "", "", "1/2"]}],
    }
    write_capture(
        "may/GR-a_schedule_20250514_080000.json",
        json.dumps({"Week 1 Zondag": day_schedule}, indent=2),
    )
    write_capture(
        "feed-a_latest.json", '{"items": [{"title": "Éveil"}, 3, {"title": "Éveil"}]}'
    )
    # The truncated file is synthetic test data.
    write_capture("feed-a_cut.json", '[{"title": "Fl')
    write_capture("feed-a_notes.txt", "[{}]")
    first_result = run_import()
    assert (first_result.files_read, first_result.rows_inserted) == (3, 3)
    assert values(first_result.invalid_files, "file_path") == ["feed-a_cut.json"]

    version = store.current().number
    assert run_import().files_read == 0 and store.current().number == version

    write_capture("backup/feed-a_latest.json", '{"title": "Copy"}')
    assert run_import().rows_inserted == 1
    bronze_df = store.read(BRONZE_WITH_ORIGIN)
    assert values(
        bronze_df, "source", "class_name", "start_ts", "scraped_at", order="file_path"
    ) == [
        ("feed-a", "Copy", None, utc_time("06-01 10:00")),
        *[("feed-a", "Éveil", None, utc_time("06-01 10:00"))] * 2,
        ("grid-a", "Flow", utc_time("05-18 13:00"), utc_time("05-14 08:00")),
    ]
    assert len(set(values(bronze_df, "id"))) == 4
    assert values(store.read(RUNS), "git_sha") == ["migration"] * 4


def test_import_includes_empty_and_hidden_files(spark, store, tmp_path):
    names = [
        "feed-a_2.json",
        "_feed_1.json",
        "_old/feed-a_1.json",
        "a/.b/c.json",
        "_k=v/d.json",
    ]
    for name in names:
        write_file(
            tmp_path / "saved" / name,
            json.dumps({"title": name}),
            utc_time("06-01 10:00"),
        )
    empty_files = [f"june/feed-a_{n:02d}.json" for n in range(25)]
    for name in (*empty_files, "_notes.txt"):
        write_file(tmp_path / "saved" / name, "", utc_time("06-01 10:00"))

    result = ingest.import_files(
        store, read_capture_folder(spark, str(tmp_path / "saved"))
    )
    assert (result.files_read, store.read(RUNS).count()) == (30, 30)
    bronze_df = store.read(BRONZE_WITH_ORIGIN)
    actual = values(bronze_df, "file_path", "class_name", "scraped_at", order="id")
    assert actual == [(name, name, utc_time("06-01 10:00")) for name in sorted(names)]
    [report_path] = (tmp_path / "store/_findings").glob("*/invalid_files.parquet")
    assert (
        values(spark.read.parquet(str(report_path)), "file_path", order="file_path")
        == empty_files
    )


def test_file_is_read_once_and_not_reimported_after_archiving(spark, store, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def read_file(_path):
        read_count.add(1)
        return '{"title": "Flow"}'

    listing_df = make_df(
        spark, CAPTURE_FILES, [{"file_path": "feed-a_20250501_080000.json"}]
    )
    files_df = listing_df.withColumn("content", F.udf(read_file)("file_path"))
    archive = Store(spark, str(tmp_path / "archive"))
    for _ in range(2):
        ingest.import_files(store, files_df)
        maintenance.archive_runs(store, archive, utc_time("06-01 00:00"))
    assert (
        store.read(BRONZE).count(),
        archive.read(BRONZE).count(),
        read_count.value,
    ) == (0, 1, 1)


def test_queries_read_captures_from_json_files(spark, tmp_path):
    content = '{"results": [{"title": "Flow", "available": "4 of 5"}]}'
    write_file(
        tmp_path / "capture_files/june/feed-a_latest.json",
        content,
        utc_time("06-01 10:00"),
    )
    scorecard_df = files_to_scorecard(spark, str(tmp_path))
    assert values(scorecard_df, "source", "avg_fill_rate", "band") == [
        ("feed-a", 80.0, "Good")
    ]


def test_purge_inserts_replacements_and_rejects_duplicate_ids(spark, store):
    rows = [
        make_silver_row("demo", source_run_id="demo_run_1"),
        make_silver_row("real"),
    ]
    store.write({SILVER: make_df(spark, SILVER, rows)}, "append")
    with pytest.raises(ValueError, match="class_id"):
        maintenance.purge_runs(
            store, replacements=make_df(spark, SILVER, [make_silver_row("real")])
        )
    assert store.read(SILVER).count() == 2

    counts_df = maintenance.purge_runs(
        store, replacements=make_df(spark, SILVER, [make_silver_row("demo")])
    )
    assert values(counts_df, "deleted", "remaining") == [(1, 2)]
    assert values(maintenance.purge_runs(store), "deleted") == [0]


def test_archiving_resumes_after_interruption_between_commits(
    spark, store, tmp_path, monkeypatch
):
    runs = [
        run("old", started_at=utc_time("06-01 00:00")),
        run("new", started_at=utc_time("06-16 00:00")),
    ]
    rows = [
        make_snapshot_row(1, run_id="old"),
        make_snapshot_row(2, run_id="new"),
        make_snapshot_row(3, run_id="unknown"),
    ]
    store.write(
        {RUNS: make_df(spark, RUNS, runs), BRONZE: make_df(spark, BRONZE, rows)},
        "append",
    )
    archive = Store(spark, str(tmp_path / "archive"))
    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", lambda _txn: None)
        maintenance.archive_runs(store, archive, utc_time("06-16 00:00"))
    assert store.read(BRONZE).count() == 3

    for _ in range(2):
        maintenance.archive_runs(store, archive, utc_time("06-16 00:00"))
        assert values(store.read(BRONZE), "id", order="id") == [2, 3]
        assert collect_records(archive.read(BRONZE)) == collect_records(
            make_df(spark, BRONZE, rows[:1])
        )
        assert values(archive.read(RUNS), "run_id") == ["old"]


def test_compaction_merges_folders_and_preserves_rows(spark, store):
    for id in (1, 2):
        tables = {BRONZE: [make_snapshot_row(id)], RUNS: [run(f"run {id}")]}
        store.write(
            {table: make_df(spark, table, rows) for table, rows in tables.items()},
            "append",
        )
    maintenance.compact(store)
    assert [len(folders) for folders in store.current().folders.values()] == [1, 1]
    assert values(store.read(BRONZE), "id", order="id") == [1, 2]


def test_copy_tables_rejects_missing_columns(spark, store, tmp_path):
    make_df(spark, RUNS, [run("a")]).drop("git_sha").write.parquet(
        f"{tmp_path}/{RUNS.name}.parquet"
    )
    with pytest.raises(MissingColumnsError, match="git_sha"):
        maintenance.copy_tables(TableFolder(spark, str(tmp_path)), store)


def test_jdbc_round_trip_preserves_rows(spark, store, tmp_path):
    # Derby ships with Spark. It runs here as an in-memory database in Spark's JVM, without a port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = Database(spark, "jdbc:derby:memory:copies;create=true", connections=2)
    tables = {
        RUNS: [
            run("a"),
            run("b", started_at=utc_time("06-01 00:00:00.000001"), git_sha=""),
        ],
        BRONZE: [make_snapshot_row(1, class_name="Éveil 呼吸 🔥", capacity=0)],
        SILVER: [
            make_silver_row("a", start_ts=utc_time("06-01 09:00")),
            make_silver_row("b", is_past=None),
        ],
    }
    folder = TableFolder(spark, write_tables(tmp_path / "tables", tables))
    maintenance.copy_tables(folder, database)
    maintenance.copy_tables(folder, database, "append", [RUNS])
    maintenance.copy_tables(database, store)
    for table in STORED_TABLES:
        num_copies = 2 if table is RUNS else 1
        assert_same_rows(
            collect_records(store.read(table)),
            collect_records(folder.read(table)) * num_copies,
        )
