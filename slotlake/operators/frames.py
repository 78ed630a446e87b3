"""General-purpose DataFrame and partitioning helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.session import checkpoint, get_size_setting_bytes
from slotlake.sources.filesystem import Folder


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def compute_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters read it instead of recomputing it.

    Predicate pushdown inlines a column's expression into every filter pushed below the projection.
    Producing the column with a generator blocks this; filters on other columns are still pushed.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def repartition_small_scan(scan: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan with too few input splits so that expensive parsing uses every core.

    Any sizeable table has more splits than there are cores and is returned without a shuffle.
    """
    return (
        scan.repartition(_default_parallelism(scan), unique_key)
        if _has_few_splits(scan)
        else scan
    )


def deduplicate_by_key(scan: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``, assuming that rows with the same key are identical.

    Duplicates are combined map-side, however many there are. A small table is then repartitioned
    as in :func:`repartition_small_scan`.
    """
    deduplicated = scan.dropDuplicates([key])
    return (
        deduplicated.repartition(_default_parallelism(scan))
        if _has_few_splits(scan)
        else deduplicated
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the advisory partition size."""
    advisory_bytes = get_size_setting_bytes(
        rows.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return _estimate_input_bytes(rows) <= advisory_bytes


def has_larger_input(rows: DataFrame, other: DataFrame) -> bool:
    """Return whether the estimated input size of ``rows`` exceeds that of ``other``."""
    return _estimate_input_bytes(rows) > _estimate_input_bytes(other)


def packed_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and coalesce small partitions, as Spark does when reading small files."""
    checkpointed = checkpoint(rows)
    max_partition_bytes = get_size_setting_bytes(
        rows.sparkSession, "spark.sql.files.maxPartitionBytes"
    )
    return checkpointed.coalesce(
        max(
            _estimate_input_bytes(checkpointed) // max_partition_bytes + 1,
            _default_parallelism(rows),
        )
    )


def _estimate_input_bytes(rows: DataFrame) -> int:
    spark, total_bytes = rows.sparkSession, 0
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRDD"
            and leaf.rdd().getCheckpointFile().isDefined()
        ):
            # Use the size on disk: Spark estimates a checkpointed join as the product of its sides.
            total_bytes += Folder(spark, leaf.rdd().getCheckpointFile().get()).size()
        else:
            total_bytes += int(str(leaf.stats().sizeInBytes()))
    return total_bytes


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _has_few_splits(scan: DataFrame) -> bool:
    return scan.rdd.getNumPartitions() * 2 <= _default_parallelism(scan)
