"""Check that each predefined query with a reference SQL statement returns the same result."""

import json
from importlib.resources import files

import pytest

from slotlake.queries import checks, loading, merging, reports, sql, studies
from tests.support import assert_matches_sql, collect_records, run_sql, write_tables

QUERIES = {
    name: query
    for module in (loading, merging, reports, studies, checks)
    for name, query in vars(module).items()
    if (files(sql) / f"{name}.sql").is_file()
}

# Queries that compute row numbers or counts within groups of unbounded size.
NUMBERING = (
    "item_history source_locations class_title_counts prefer_described_classes trajectory_bands "
    "duplicate_observations flag_short_captures reconcile_latest_with_history"
).split()


def check(spark, query_name, data_dir):
    assert_matches_sql(
        QUERIES[query_name](spark, str(data_dir)), sql.statement(query_name), data_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_report",
        "status_report",
        "fill_heatmap",
        "bronze_extent",
        "backfill_silver",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    check(spark, name, write_tables(tmp_path, {}))


def index_by_file_position(rows, json_column="raw"):
    """Index rows by (file_path, pos), parsing the JSON so whitespace and key order are ignored."""
    return {
        (row["file_path"], row["pos"]): {
            "item": json.loads(row.pop(json_column)),
            **row,
        }
        for row in rows
    }


def test_read_capture_items_matches_sql(spark, test_data, awkward_dir):
    for data_dir in (str(test_data / "sf0.01"), awkward_dir):
        sql_result = run_sql(sql.statement("file_items"), data_dir)
        columns = ["file_path", "pos", "container", "element"]
        expected = index_by_file_position(
            sql_result.select(columns).to_pylist(), "element"
        )
        for row in expected.values():
            row["field_names"] = sorted(row["item"])
        assert (
            index_by_file_position(
                collect_records(loading.read_capture_items(spark, data_dir))
            )
            == expected
        )


def test_import_capture_files_matches_sql(spark, test_data, awkward_dir):
    for data_dir in (str(test_data / "sf0.01"), awkward_dir):
        imported_rows = collect_records(loading.import_capture_files(spark, data_dir))
        file_run_pairs = {
            (row["file_path"], row.pop("run_id")) for row in imported_rows
        }
        assert (
            len(file_run_pairs)
            == len(dict(file_run_pairs))
            == len(set(dict(file_run_pairs).values()))
        )
        expected = run_sql(sql.statement("imported_snapshots"), data_dir).to_pylist()
        assert index_by_file_position(imported_rows) == index_by_file_position(expected)
