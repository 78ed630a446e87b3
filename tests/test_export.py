"""Tests that CSV exports round-trip every value through both Python's CSV reader and our own."""

import csv
from datetime import date
from pathlib import Path

import pytest

from slotlake.sources.csv_export import export_classes, read_export
from slotlake.sources.filesystem import Folder
from slotlake.tables import SILVER
from tests.support import (
    assert_same_rows,
    utc_time,
    make_df,
    collect_records,
    make_silver_row,
    values,
)

DAY = date(2025, 7, 2)

# Synthetic strings that exercise CSV quoting, escaping and null handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    "\\",
    'a\\",b',
    "x\r\ny\rz\n",
    "\ufeff é🔥\t",
    "NULL",
    "\x00#",
]
ESCAPED_SOURCE_NAMES = {
    "_a": "_a",
    "": "",
    "../É b": "%2E%2E%2F%C3%89%20b",
    "Card-a": "Card-a",
    "5%": "5%25",
}


def test_export_round_trips_values_and_escapes_file_names(spark, tmp_path):
    rows = [
        make_silver_row(
            f"{source} {n}", source, class_name=text, raw_data=text, capacity=-n or None
        )
        | {
            "start_ts": utc_time("06-01 09:00:00.000001"),
            "is_past": [None, True, False][n % 3],
        }
        for source in ESCAPED_SOURCE_NAMES
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    silver_df = make_df(
        spark, SILVER, [*rows, make_silver_row("long", "5%", url="a\n" * 2**21)]
    )
    export_classes(silver_df, str(tmp_path / "out 1%"), DAY)
    exported_df = read_export(spark, str(tmp_path / "out 1%"), DAY)
    assert exported_df.dtypes == [("file_name", "string"), *silver_df.dtypes]
    assert_same_rows(
        collect_records(exported_df.drop("file_name")), collect_records(silver_df)
    )
    expected = {
        source: f"{name}_processed_20250702.csv"
        for source, name in ESCAPED_SOURCE_NAMES.items()
    }
    assert dict(values(exported_df, "source", "file_name")) == expected

    [path] = tmp_path.rglob("Card-a_*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file, strict=True)
    assert header == SILVER.columns
    assert sorted(record[2] for record in records) == sorted(
        text or "" for text in EDGE_CASE_TEXTS
    )


def test_large_source_is_split_across_multiple_files(cluster_like, tmp_path):
    rows = [
        make_silver_row(str(n), "chain" if n % 3 else str(n % 30)) for n in range(1500)
    ]
    export_classes(
        make_df(cluster_like, SILVER, rows), str(tmp_path), DAY, rows_per_file=200
    )
    row_counts = [
        len(path.read_text().splitlines()) - 1 for path in tmp_path.rglob("chain_*.csv")
    ]
    assert (len(row_counts), sum(row_counts), len(list(tmp_path.rglob("*.csv")))) == (
        5,
        1000,
        15,
    )
    assert max(row_counts) < 260


def test_rerun_atomically_replaces_only_its_export_date(spark, tmp_path, monkeypatch):
    def export_sources(day, *sources):
        silver_df = make_df(
            spark, SILVER, [make_silver_row(source, source) for source in sources]
        )
        return export_classes(silver_df, str(tmp_path), day)

    def read_sources(day):
        return values(read_export(spark, str(tmp_path), day), "source", order="source")

    with pytest.raises(FileNotFoundError):
        read_sources(DAY)
    export_sources(date(2025, 7, 1), "earlier")
    first_export_path = export_sources(DAY, "a", "b")
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "create_text", lambda *_: None)
        export_sources(DAY, "stopped")
    assert read_sources(DAY) == ["a", "b"]
    export_sources(DAY, "b", "c")
    assert (read_sources(DAY), read_sources(date(2025, 7, 1))) == (
        ["b", "c"],
        ["earlier"],
    )
    export_sources(DAY)
    assert (
        read_sources(DAY) == []
        and Path(first_export_path.removeprefix("file:")).is_dir()
    )
