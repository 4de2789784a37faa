"""Helpers for applying a Python function to each row and returning the results in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxwright.imaging.rows import Row, from_arrow_batches, to_arrow_batches


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[Row]], Iterable[tuple[Row, Row]]],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Stream each partition through ``func``, which yields ``(input_row, result)`` pairs.

    The output has the input row's ``keep`` columns, followed by the result's ``schema`` columns.
    """
    output_schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {**{name: row[name] for name in keep}, **result}
            for row, result in func(from_arrow_batches(batches))
        )
        return to_arrow_batches(rows, arrow_schema)

    return df.mapInArrow(map_batches, output_schema)


def flat_map_rows(
    df: DataFrame,
    func: Callable[[Row], Iterable[Row]],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Like ``map_partitions``, but ``func`` takes a single row and returns zero or more results."""
    return map_partitions(
        df,
        lambda rows: ((row, result) for row in rows for result in func(row)),
        schema,
        keep,
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], group_start_col: str
) -> Iterator[pa.RecordBatch]:
    """Re-chunk sorted batches so that no group spans batches. ``group_start_col`` is true in each group's first row."""

    def concat_batches(chunks: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        return [
            batch
            for batch in pa.Table.from_batches(chunks).combine_chunks().to_batches()
            if len(batch)
        ]

    pending = []
    for batch in batches:
        if len(group_starts := np.flatnonzero(batch[group_start_col])):
            yield from concat_batches([*pending, batch.slice(0, group_starts[-1])])
            pending, batch = [], batch.slice(group_starts[-1])
        pending.append(batch)
    if pending:
        yield from concat_batches(pending)
