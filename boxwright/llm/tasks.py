"""Helpers for running NumPy code on size-bounded batches inside Spark tasks."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from boxwright.llm.arrays import change_mask, group_offsets
from boxwright.plans.shaping import partition_count

# Small enough that the arrays built from a chunk roughly fit in the CPU cache.
_CHUNK_BYTES = 2**19
_SUMS_PER_TASK = 64


def broadcast(rows: DataFrame, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its code, so executors don't need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return rows.sparkSession.sparkContext.broadcast(CloudpickleWrapper())


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (start row, texts as bytes) in chunks of about 512 KiB. Texts are never split, and nulls become empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    boundaries = [
        *np.flatnonzero(change_mask(group_offsets(sizes) // _CHUNK_BYTES)).tolist(),
        len(texts),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield start, [
            text or b""
            for text in texts[start:end]
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        ]


def make_text_udf(
    func: Callable[[list[bytes]], Sequence], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from a function that returns one value per text in a chunk. Other columns stay in the JVM."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_type) for _, chunk in iter_text_chunks(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it once for a filter and again for the output.
    return arrow_udf(process_batch, spark_type).asNondeterministic()


def map_texts(
    rows: DataFrame,
    func: Callable[[list[bytes]], tuple[Sequence[int], dict]],
    schema: str,
) -> DataFrame:
    """Flat-map each row's ``text`` to zero or more rows, passing its other columns through.

    ``func`` takes a chunk of texts and returns each output row's index into that chunk, plus the columns in ``schema``.
    """
    passthrough_schema = rows.drop("text").schema
    added_schema = DataType.fromDDL(schema)
    passthrough_cols = passthrough_schema.names
    added_fields = to_arrow_schema(added_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, chunk in iter_text_chunks(batch["text"]):
                source_idx, columns = func(chunk)
                result = batch.select(passthrough_cols).take(
                    start + np.asarray(source_idx, np.int64)
                )
                for field in added_fields:
                    result = result.append_column(
                        field, pa.array(columns[field.name], field.type)
                    )
                yield result

    return rows.mapInArrow(
        process_partition, StructType([*passthrough_schema, *added_schema])
    )


def map_rows(
    rows: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, buffering its output into batches of a few megabytes."""
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*buffer))), schema=arrow_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in func(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        ):
            buffer.append(row)
            n_bytes += sum(
                len(value) if isinstance(value, (bytes, str)) else 64 for value in row
            )
            if n_bytes >= 8 * _CHUNK_BYTES:
                yield to_record_batch(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return rows.toDF(*(f"column_{n}" for n in range(len(rows.columns)))).mapInArrow(
        process_partition, schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[dict]],
    schema: str,
    portion_bytes: int = 2**22,
) -> DataFrame:
    """Shuffle by non-null numeric keys and apply ``func`` to batches of complete groups.

    ``func`` receives the rows and their ascending group IDs, and yields dictionaries of the columns in ``schema``. A
    batch can exceed ``portion_bytes`` by up to about one group, so callers must split oversized groups beforehand.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, keys, portion_bytes):
            for columns in func(batch, np.cumsum(_group_starts(batch, keys)) - 1):
                yield pa.record_batch(columns).select(arrow_schema.names).cast(
                    arrow_schema
                )

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def _group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return change_mask(*(batch[key].to_numpy() for key in keys))


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], size: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        starts = np.flatnonzero(_group_starts(buffer, keys))
        boundaries = starts[
            change_mask(starts * buffer.nbytes // max(1, len(buffer) * size))
        ].tolist() or [0]
        yield from (buffer[start:end] for start, end in zip(boundaries, boundaries[1:]))
        buffer = buffer[boundaries[-1] :]
    if buffer:
        yield buffer


def sum_over_texts(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, list[bytes]], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Tree-aggregate ``text`` into one fixed-size array. ``accumulate`` adds each chunk to a partial sum in place."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize

    def serialize(total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"total": [pa.compress(total.tobytes(), "zstd", asbytes=True)]}
        )

    def sum_partials(partials: Iterable[bytes]) -> np.ndarray:
        total = np.zeros(shape, dtype)
        for partial in partials:
            total += np.frombuffer(
                pa.decompress(partial, n_bytes, "zstd"), dtype
            ).reshape(shape)
        return total

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"]):
                accumulate(total, chunk)
        yield serialize(total)

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize(
            sum_partials(
                partial.as_py() for batch in batches for partial in batch["total"]
            )
        )

    texts = rows.select("text")
    partial_sums, n_tasks = texts.mapInArrow(aggregate_partition, "total binary"), max(
        2, partition_count(texts)
    )
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / _SUMS_PER_TASK)
        repartitioned = partial_sums.withColumn(
            "task", spark_partition_id()
        ).repartitionById(n_tasks, "task")
        partial_sums = repartitioned.mapInArrow(merge_partials, "total binary")
    return sum_partials(row.total for row in partial_sums.collect())
