"""Replay stored tables through a streaming job for backfills or testing."""

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from boxwright.filesystem import Location
from boxwright.functions.sql import exprs, named
from boxwright.plans.lookups import materialize_lookup
from boxwright.sinks.store import Store
from boxwright.streaming.outputs import StreamJob

_BATCH_BYTES_PER_CORE = 2**28
# Keep unbounded state on disk. The caller's session configuration overrides these defaults.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Batches are few and large. Recovery from a changelog replays every write, while a snapshot is just copied.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # The row count is only used for metrics, and costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def replay(
    tables: Mapping[str, DataFrame],
    job_factory: Callable[..., StreamJob],
    folder: str,
    deliveries: int = 3,
) -> StreamJob:
    """Split whole Parquet tables into ``deliveries`` chunks and stream them through the job from ``job_factory``.

    Rows arrive in their order within each file. The job stops after each chunk and resumes from its checkpoint for
    the next. Large chunks are processed in several micro-batches of bounded size. Rerunning with the same folder
    replays only the remaining data.
    """
    spark = next(iter(tables.values())).sparkSession
    staged = Store(spark, f"{folder}/undelivered").build_once(
        lambda: {
            name: _assign_replay_batches(table, deliveries)
            for name, table in tables.items()
        },
        ["delivery"],
    )
    input_dirs = {name: f"{folder}/inbox/{name}" for name in tables}
    for input_dir in input_dirs.values():
        Location(spark, input_dir).make_folder()

    def build_job(session: SparkSession) -> StreamJob:
        readers = {
            name: session.readStream.schema(table.schema)
            for name, table in tables.items()
        }
        max_bytes = _BATCH_BYTES_PER_CORE * session.sparkContext.defaultParallelism
        options = {"recursiveFileLookup": True, "maxBytesPerTrigger": max_bytes}
        return job_factory(
            **{
                name: readers[name].options(**options).parquet(input_dirs[name])
                for name in tables
            }
        )

    job = build_job(
        _build_replay_session(
            spark, max(table.rdd.getNumPartitions() for table in tables.values())
        )
    )
    for delivery in range(deliveries):
        for name, input_dir in input_dirs.items():
            for partition_path in Location(spark, staged.path(name)).glob(
                f"delivery={delivery}"
            ):
                Location(spark, partition_path).move_into(Location(spark, input_dir))
        job.catch_up()
    return build_job(spark)


def _assign_replay_batches(table: DataFrame, deliveries: int) -> DataFrame:
    indexed = table.withColumns(
        exprs(_file="_metadata.file_path", _row="_metadata.row_index")
    )
    file_row_counts = indexed.groupBy("_file").agg(*named(_length="max(_row) + 1"))
    delivery = named(delivery=f"_row * {deliveries} DIV _length")
    return indexed.join(materialize_lookup(file_row_counts), "_file").select(
        *table.columns, *delivery
    )


def _build_replay_session(spark: SparkSession, input_partitions: int) -> SparkSession:
    """Clone the session's configuration, sizing the state partition count to the input as it cannot change later."""
    session = spark.newSession()
    for key, value in (
        _ROCKSDB_STATE_SETTINGS | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as exc:
            # A reused session lists static configs from later builders, which never took effect.
            if not (exc.getCondition() or "").startswith("CANNOT_MODIFY"):
                raise
    # State partitions take equally long, so exceeding the core count by one would double every batch's duration.
    cores = spark.sparkContext.defaultParallelism
    session.conf.set(
        "spark.sql.shuffle.partitions", cores * max(1, round(input_partitions / cores))
    )
    return session
