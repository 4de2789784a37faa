"""Tables bucketed by the hash of a key, so that joins on that key do not need to shuffle them."""

import hashlib
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boxwright.filesystem import Location
from boxwright.functions.sql import literal
from boxwright.plans.shaping import partition_count, task_count


@dataclass(frozen=True)
class Buckets:
    """The bucketing spec of a table.

    Spark only supports bucketing for tables in its catalog. This spec is stored with the data instead, and any session
    that reads the table first registers it as an external table, so the catalog does not own the files.

    Attributes:
        key: The bucketing column.
        count: The number of buckets, which is also the number of tasks in a join.
        divide_by: The partition columns. Each partition directory has the full set of buckets.
        serial: A unique ID that distinguishes this table from earlier tables at the same location.
    """

    key: str
    count: int
    divide_by: tuple[str, ...] = ()
    serial: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def like(cls, source: DataFrame, key: str, *partition_cols: str) -> "Buckets":
        """Create a spec with one bucket per partition of ``source``, and at least enough to use every core."""
        max_buckets = int(
            source.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        return cls(
            key,
            min(max_buckets, max(task_count(source), partition_count(source))),
            partition_cols,
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucketing column into one partition per bucket."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, path: str, prepartitioned: bool = False) -> None:
        """Write one file per bucket and directory. Set ``prepartitioned`` if ``df`` retains ``deal``'s partitioning."""
        location = Location(df.sparkSession, path).name
        writer = (
            (df if prepartitioned else self.deal(df))
            .write.format("parquet")
            .option("path", location)
        )
        writer = writer.partitionBy(*self.divide_by) if self.divide_by else writer
        writer.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
            self._table_name(location)
        )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        location = Location(spark, path).name
        name = self._table_name(location)
        if not spark.catalog.tableExists(name):
            partition_clause = (
                f"PARTITIONED BY ({', '.join(self.divide_by)})"
                if self.divide_by
                else ""
            )
            spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause}
                          CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS
                          LOCATION {literal(location)}"""
            )
        if self.divide_by:
            spark.catalog.recoverPartitions(name)
        return spark.table(name)

    def _table_name(self, location: str) -> str:
        return (
            "boxwright_"
            + hashlib.sha256(f"{self.serial} {location}".encode()).hexdigest()[:24]
        )
