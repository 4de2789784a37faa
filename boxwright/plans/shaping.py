"""Helpers for controlling partitioning, stage boundaries and expression evaluation."""

import math

from pyspark.sql import DataFrame

from boxwright.functions.sql import exprs
from boxwright.plans.limits import Limits


def task_count(rows: DataFrame) -> int:
    """Return the number of tasks to use for a step that is compute-heavy relative to its input size."""
    spark = rows.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition, optionally by key, before a step that has a high fan-out or is expensive per row.

    The partition count is explicit because AQE sizes partitions by bytes and would otherwise coalesce them.
    """
    return rows.repartition(task_count(rows), *keys)


def repartition_for_sort(rows: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Repartition up to ``max_rows`` rows by key, before several sorts that buffer them at the same time.

    AQE sizes partitions by compressed bytes and never exceeds the session's shuffle partition count, so its tasks grow
    with the table. It only chooses the count when there are at most ``Limits.task_rows`` rows per core.
    """
    num_partitions = math.ceil(max_rows / Limits.of(rows).task_rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > cores
        else rows.repartition(*keys)
    )


def partition_count(rows: DataFrame) -> int:
    """Return a scan's partition count: its bucket or repartition count, falling back to the number of file splits."""
    return _planned_partition_count(rows) or rows.rdd.getNumPartitions()


def has_enough_partitions(rows: DataFrame) -> bool:
    """Check whether a scan can use every core. Spark gives small files one split per core, most of them empty."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return _planned_partition_count(rows) >= cores or partition_count(rows) > cores


def _planned_partition_count(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().sparkPlan().outputPartitioning().numPartitions()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has too few partitions to use every core."""
    return (
        rows
        if has_enough_partitions(rows)
        else rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )


def with_stage_boundary(aggregated_df: DataFrame) -> DataFrame:
    """Force a shuffle after a per-key aggregation, before joining it back to rows that may be skewed.

    AQE applies its skew join optimization only if both sides of the join come directly from a shuffle.
    """
    return aggregated_df.hint("rebalance")


def with_columns_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns via a single-element explode, so Spark does not re-evaluate them in filters or loops."""
    for name, expression in expressions.items():
        rows = rows.withColumns(exprs(**{name: f"explode(array({expression}))"}))
    return rows
