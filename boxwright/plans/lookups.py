"""Broadcast join helpers that rely on measured sizes rather than estimates."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema

from boxwright.plans.limits import Limits
from boxwright.plans.workspace import materialize


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Eagerly compute an aggregate of a large table, so that joining it back does not shuffle the large table.

    The result is broadcast if it has at most ``Limits.broadcast_rows`` rows, or else materialized for a regular join.
    """
    return materialize_lookup_and_check_rows(df)[0]


def materialize_lookup_and_check_rows(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the result of ``materialize_lookup`` and whether it has any rows."""
    max_rows = Limits.of(df).broadcast_rows
    # A final limit makes every task send its rows to the driver. With coalesce(1), one task applies the limit instead.
    rows = df.limit(max_rows + 1).coalesce(1).collect()
    if len(rows) > max_rows:
        return materialize(df), True
    table = pa.Table.from_pylist(
        [row.asDict(recursive=True) for row in rows], to_arrow_schema(df.schema)
    )
    return broadcast(df.sparkSession.createDataFrame(table)), bool(rows)


def materialize_small_side(df: DataFrame) -> DataFrame:
    """Materialize the small side of a join against large rows, such as images, and add a join strategy hint.

    Uses a broadcast join if its files fit Spark's auto-broadcast threshold, and a sort-merge join otherwise. Without
    this, Spark would start shuffling the large side before sizes are known, or broadcast it based on a bad estimate.
    """
    materialized_df = materialize(df)
    n_bytes = int(
        str(materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    broadcast_threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return materialized_df.hint(
        "broadcast" if n_bytes <= broadcast_threshold else "merge"
    )
