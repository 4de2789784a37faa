"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxwright.imaging import png
from boxwright.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def box(x1: float | None, y1: float | None, x2: float | None, y2: float | None) -> dict:
    return {"x1": x1, "y1": y1, "x2": x2, "y2": y2}


def corners(row: Mapping) -> tuple:
    return row["x1"], row["y1"], row["x2"], row["y2"]


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from mappings or sequences, given a DDL schema or standard table name. Missing values are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write every standard table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def encode_image(spark: SparkSession, image_format: str, pixels: np.ndarray) -> bytes:
    """Encode BGR pixels in a format supported by Java ImageIO, such as ``jpg``."""
    jvm = spark._jvm
    output_stream = spark._jvm.java.io.ByteArrayOutputStream()
    image = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(png.encode(pixels))
    )
    assert jvm.javax.imageio.ImageIO.write(image, image_format, output_stream)
    return bytes(output_stream.toByteArray())


def make_hadoop_only_uri(spark: SparkSession, folder: Path) -> str:
    """Mount a local folder in ViewFS and return a URI that only Spark's Hadoop connectors can resolve."""
    mount_table = f"table{abs(hash(folder))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./mounted", folder.as_uri()
    )
    return f"viewfs://{mount_table}/mounted"


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))),
        key=_sort_key,
    )


@cache
def sql_result(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def new_session_with_limits(spark: SparkSession, **limits: int) -> SparkSession:
    """Create a separate Spark session with the given per-task limits."""
    session = spark.newSession()
    for name, value in limits.items():
        session.conf.set(f"spark.boxwright.{name}", value)
    return session


def largest_shuffle_share(df: DataFrame) -> float:
    """Return the largest fraction of any shuffle's bytes sent to one partition. Adaptive execution must be off."""

    def iter_shuffle_shares(node: object) -> Iterator[float]:
        if node.nodeName() == "Exchange":
            partition_sizes = list(
                node.mapOutputStatisticsFuture().get().bytesByPartitionId()
            )
            yield max(partition_sizes) / max(1, sum(partition_sizes))
        for n in range(node.children().size()):
            yield from iter_shuffle_shares(node.children().apply(n))

    return max(iter_shuffle_shares(df._jdf.queryExecution().executedPlan()))


def get_exchanged_columns(df: DataFrame) -> set[str]:
    """Return the columns that the physical plan shuffles or broadcasts. Adaptive execution must be off."""

    def iter_exchanged_columns(node: object) -> Iterator[str]:
        if "Exchange" in node.nodeName():
            yield from node.schema().fieldNames()
        for n in range(node.children().size()):
            yield from iter_exchanged_columns(node.children().apply(n))

    return set(iter_exchanged_columns(df._jdf.queryExecution().executedPlan()))


def run_concurrently(
    func: Callable[[Hashable], object], cases: Iterable[Hashable]
) -> Iterator[dict[Hashable, Future]]:
    """Yield futures keyed by case for a fixture. Cases run concurrently because a small job leaves most cores idle."""
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(func, case) for case in cases}
    pool.shutdown(cancel_futures=True)


def reference_iou(a: Sequence[float], b: Sequence[float], offset: int) -> float:
    overlap_w = min(a[2], b[2]) - max(a[0], b[0]) + offset
    overlap_h = min(a[3], b[3]) - max(a[1], b[1]) + offset
    if overlap_w <= 0 or overlap_h <= 0:
        return 0.0
    area_a, area_b = (
        (x2 - x1 + offset) * (y2 - y1 + offset) for x1, y1, x2, y2 in (a, b)
    )
    return overlap_w * overlap_h / (area_a + area_b - overlap_w * overlap_h)


def is_finite(*values: float | None) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping],
    expected: Iterable[Mapping],
    rel: float = 1e-9,
) -> None:
    """Assert that rows match on the columns of ``actual``, ignoring row order and using a tolerance for floats."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = sorted(
        actual[0] if actual else [],
        key=lambda name: any(isinstance(row[name], float) for row in actual),
    )
    sorted_rows = [
        sorted((tuple(row[c] for c in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        assert all(
            _is_close(a, b, rel) for a, b in zip(actual_row, expected_row)
        ), f"{columns}: {actual_row} instead of {expected_row}"


def _sort_key(values: tuple) -> list:
    normalized = (
        repr(v) if isinstance(v, list) else round(v, 6) if isinstance(v, float) else v
        for v in values
    )
    return [(value is None, value) for value in normalized]


def _is_close(a: object, b: object, rel: float) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b
