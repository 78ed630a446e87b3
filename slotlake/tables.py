"""Schema definitions for the stored tables and their inputs."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.session import BUCKETS_SETTING, configure

UNDATED_PARTITION = "undated"
# Bucket for rows with a null bucket key. It is included whenever any other bucket is read.
SHARED_BUCKET = -1


@dataclass(frozen=True)
class Table:
    """A table's name, schema, and the time column used to partition it by week or month.

    If ``bucket_key`` (a SQL expression) is set, each time partition is also bucketed by its hash.
    """

    name: str
    schema: str
    time_column: str | None = None
    grain: str | None = None
    bucket_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns from ``df`` and cast them to the declared types."""
        fields = (field.split() for field in self.schema.split(","))
        return df.selectExpr(
            *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in fields)
        )

    def period(self, time: Column | str | None = None) -> Column:
        """Return the partition value of a row or ``time``: its week or month start, as a string."""
        start = F.trunc(
            F.to_date(self.time_column if time is None else time), self.grain
        )
        return F.coalesce(start.cast("string"), F.lit(UNDATED_PARTITION))

    def bucket(self, num_buckets: int) -> Column:
        """Return a row's hash bucket, or ``SHARED_BUCKET`` if its bucket key is null."""
        key = F.expr(self.bucket_key)
        return F.when(key.isNull(), SHARED_BUCKET).otherwise(
            F.pmod(F.hash(key), F.lit(num_buckets))
        )

    def by_period(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the table's partition columns to avoid writing small files.

        After a shuffle on another key, each task would otherwise write one file per partition.
        Spark splits any partition that is too large for one task.
        """
        partition_cols = {"_period": self.period()}
        if self.bucket_key:
            partition_cols["_bucket"] = self.bucket(get_bucket_count(df.sparkSession))
        return (
            df.withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
            .drop(*partition_cols)
        )


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets that this session is configured to write."""
    return int(
        spark.conf.get(BUCKETS_SETTING, None)
        or configure(spark).conf.get(BUCKETS_SETTING)
    )


# Class attributes captured in a snapshot. These columns are shared by bronze and silver.
PAYLOAD_SCHEMA = """class_name string, instructor string, location string, start_ts timestamp,
    end_ts timestamp, capacity int, spots_available int, status string, url string"""
PAYLOAD_COLUMNS = tuple(field.split()[0] for field in PAYLOAD_SCHEMA.split(","))

RUNS = Table(
    "scrape_runs",
    "run_id string, source string, started_at timestamp, git_sha string",
    time_column="started_at",
)

# ``RUNS`` plus the source file of each imported run and whether that file was valid JSON.
RUNS_WITH_ORIGIN = replace(
    RUNS, schema=f"{RUNS.schema}, file_path string, is_valid boolean"
)

BRONZE = Table(
    "schedule_snapshots",
    f"""id bigint, run_id string, source string, item_uid string, {PAYLOAD_SCHEMA},
    scraped_at timestamp, raw string""",
    time_column="scraped_at",
    grain="week",
)

# ``BRONZE`` plus lineage columns: each row's source file or page and its position within it.
# These columns are null for rows that were loaded without them.
BRONZE_WITH_ORIGIN = replace(
    BRONZE, schema=f"{BRONZE.schema}, file_path string, page_id bigint, pos int"
)

# A batch looks up classes by source and by id, which is prefixed with the source. An imported row
# whose id prefix does not match its source gets a null bucket key, so that both lookups find it.
_CLASS_SOURCE_SQL = """if(
    NOT contains(class_id, ':') OR class_id = source || ':' || substring_index(class_id, ':', -1),
    source, NULL
)"""

SILVER = Table(
    "silver_classes",
    f"""class_id string, source string, {PAYLOAD_SCHEMA}, first_seen_at timestamp,
    last_updated_at timestamp, last_scraped_at timestamp, is_cancelled boolean, is_past boolean,
    source_run_id string, source_snapshot_id bigint, raw_data string""",
    time_column="start_ts",
    grain="month",
    bucket_key=_CLASS_SOURCE_SQL,
)

# The class weeks modified by each silver transaction. A null week means all weeks.
CHANGED_WEEKS = Table("changed_weeks", "change_no bigint, week_start date")

REFRESH_LOG = Table(
    "silver_aggregation_log",
    """id bigint, run_id string, source string, started_at timestamp, completed_at timestamp,
    records_processed bigint, records_inserted bigint, records_updated bigint,
    records_cancelled bigint, status string, error_message string""",
    time_column="started_at",
)

# ``REFRESH_LOG`` with the 32-bit counters that external systems produce and expect. Spark widens
# them to bigint when the table is read as ``REFRESH_LOG``.
REFRESH_LOG_32_BIT = replace(
    REFRESH_LOG, schema=re.sub(r"(records_\w+) bigint", r"\1 int", REFRESH_LOG.schema)
)

STORED_TABLES = (RUNS, BRONZE, SILVER, REFRESH_LOG)

# Tracks archived runs so that they are not ingested again.
ARCHIVED_RUNS = Table(
    "archived_runs", "run_id string, started_at timestamp", "started_at"
)

# Maps every pre-migration silver class id to its replacement.
CLASS_ID_MAP = Table("class_id_map", "old_id string, class_id string")

RAW_ITEMS = Table(
    "raw_items",
    "id bigint, run_id string, source string, scraped_at timestamp, pos int, raw string",
    time_column="scraped_at",
)

CAPTURE_FILES = Table(
    "capture_files",
    "file_path string, modified_at timestamp, content string",
    time_column="modified_at",
)

PAGES = Table(
    "captured_pages",
    """page_id bigint, run_id string, source string, layout string, scraped_at timestamp,
    page_no int, html string""",
    time_column="scraped_at",
)

POLLS = Table(
    "occupancy_polls",
    """id bigint, source string, class_name string, instructor string, location string,
    start_ts timestamp, capacity int, spots_available int, scraped_at timestamp""",
    time_column="scraped_at",
)
