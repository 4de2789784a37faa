"""Temporary paths and intermediate tables on storage shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from boxwright.filesystem import Location

_scope: ContextVar[ExitStack | None] = ContextVar("interim_scope", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="boxwright-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the checkpoint directory and read it back.

    The table survives executor loss, allows column pruning downstream, and gives the optimizer accurate size statistics.
    It is deleted by ``release``, or when the application or the enclosing ``interim_scope`` exits.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "interim")
    rows.write.parquet(path)
    cleanup = Location(spark, path).remove_on_exit()
    if scope := _scope.get():
        scope.callback(cleanup)
    table = spark.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[table] = cleanup
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()


@contextmanager
def interim_scope() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so that they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
