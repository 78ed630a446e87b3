"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
import json
import math
import os
import pickle
import re
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from slotlake.tables import CAPTURE_FILES, PAGES, POLLS, RAW_ITEMS, STORED_TABLES, Table

ALL_TABLES = (*STORED_TABLES, RAW_ITEMS, CAPTURE_FILES, PAGES, POLLS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Result columns of type int (32-bit). All other integer columns are bigint (64-bit).
_INT_COLUMNS = (
    """attempt bin capacity chunk_no class_rank day_of_week days_in_advance hour_of_day
    lead_days leading_count left_count max_days min_days parent_pos places popular_hour pos position
    recency records_cancelled records_inserted records_processed records_updated right_count
    sample_no spots_available step version weekday weekday_no""".split()
)


def utc_time(text: str) -> datetime:
    """Parse a string such as ``06-10 12:00`` as a UTC timestamp in 2025."""
    return datetime.fromisoformat(f"2025-{text}").replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from a flat DDL schema. Columns missing from a row are null."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(spark: SparkSession, table: Table | str, rows: list[dict]) -> DataFrame:
    schema = table if isinstance(table, str) else table.schema
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, rows_by_table: dict[Table, list[dict]]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Tables not in ``rows_by_table`` are empty."""
    data_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        arrow_table = make_arrow_table(table.schema, rows_by_table.get(table, []))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def write_file(path: Path, content: str, modified_at: datetime) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content, encoding="utf-8")
    os.utime(path, (modified_at.timestamp(),) * 2)


def run(run_id: str, **columns) -> dict:
    """Build a capture run row with defaults for the required columns."""
    return {
        "run_id": run_id,
        "source": "feed-a",
        "started_at": utc_time("05-14 08:00"),
        **columns,
    }


def make_snapshot_row(
    id: int, source: str = "feed-a", item: dict | str | None = None, **columns
) -> dict:
    """Build a bronze or raw item row with defaults for the required columns."""
    raw = item if isinstance(item, str) else json.dumps(item or {}, ensure_ascii=False)
    defaults = {"run_id": "run", "scraped_at": utc_time("05-14 08:00"), "pos": id}
    return {"id": id, "source": source, "raw": raw, **defaults, **columns}


def make_silver_row(class_id: str, source: str = "feed-a", **columns) -> dict:
    """Build a silver row with defaults for the required columns."""
    timestamps = dict.fromkeys(
        ("first_seen_at", "last_updated_at", "last_scraped_at"), utc_time("05-01")
    )
    flags = {"is_cancelled": False, "is_past": False}
    return {"class_id": class_id, "source": source, **timestamps, **flags, **columns}


def collect_records(rows: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with UTC timestamps regardless of the local time zone."""
    return rows.toArrow().to_pylist()


def values(
    rows: DataFrame, *columns: str, order: str | list[str] | None = None
) -> list:
    """Collect the given columns as tuples, or as scalars for a single column."""
    selected_df = (rows.orderBy(order) if order else rows).select(*columns)
    records = [tuple(row.values()) for row in collect_records(selected_df)]
    return [row[0] for row in records] if len(columns) == 1 else records


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final executed plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def get_operator_row_counts(
    rows: DataFrame, operator: str, metric: str = "numOutputRows"
) -> list[int]:
    """Return the row count metric of each ``operator`` node in the plan. Call after ``collect``."""
    counts = []
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        if node.nodeName() == operator:
            counts.append(node.metrics().apply(metric).value())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return counts


def count_table_scans(
    spark: SparkSession, table: Table, job: Callable[[], object]
) -> int:
    """Run ``job`` and count the file scans of ``table`` across all of its SQL executions."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return {executions.apply(n).executionId() for n in range(executions.size())}

    previous_ids = get_execution_ids()
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        job()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    plans = [
        status_store.planGraph(id).allNodes()
        for id in get_execution_ids() - previous_ids
    ]
    nodes = (plan.apply(n).desc() for plan in plans for n in range(plan.size()))
    return sum(bool(re.match(rf"FileScan .*/{table.name}\b", node)) for node in nodes)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in ALL_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for doubles."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        within_tolerance = {
            name: expected_row[name]
            for name, value in actual_row.items()
            if isinstance(value, float)
            and expected_row.get(name) is not None
            and math.isclose(value, expected_row[name], rel_tol=1e-9, abs_tol=1e-9)
        }
        assert actual_row | within_tolerance == expected_row


def _sort_key(row: dict) -> list[str]:
    non_floats = (row[name] for name in sorted(row) if not isinstance(row[name], float))
    return [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in non_floats
    ]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.column_names
    for (name, spark_type), arrow_type in zip(result.dtypes, expected.schema.types):
        if pa.types.is_integer(arrow_type) or spark_type.endswith("int"):
            assert (name, spark_type) == (
                name,
                "int" if name in _INT_COLUMNS else "bigint",
            )
        elif pa.types.is_floating(arrow_type):
            assert (name, spark_type) == (name, "double")
    assert_same_rows(collect_records(result), expected.to_pylist())


def assert_self_contained(code: object) -> None:
    """Assert that ``code``, as pickled by Spark, can be unpickled without importing this package."""

    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module: str, name: str) -> object:
            assert not module.startswith(
                "slotlake"
            ), f"{module}.{name} is sent only by name"
            return super().find_class(module, name)

    RestrictedUnpickler(io.BytesIO(cloudpickle.dumps(code))).load()
