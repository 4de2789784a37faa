"""Versioned output directories with atomic publishing.

Each write attempt puts its tables in a new subdirectory (``v00001``, ``v00002``, ...) and commits by adding a manifest.
The current version is the latest one with a manifest, so incomplete attempts are never read.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_json, inline
from pyspark.sql.types import StructType

from boxwright.filesystem import Location
from boxwright.operators.anchors import Geometry
from boxwright.operators.assignment import unpack_targets
from boxwright.plans.concurrency import run_concurrently
from boxwright.plans.workspace import new_temp_path
from boxwright.sinks.buckets import Buckets

MANIFEST = "_manifest.json"
# JSON array format with one record per line, prefixed by "[" or ",", and the closing bracket on the last line.
ARRAY_LINES = "json_array_lines"


@dataclass
class Version:
    """One version of an output: a directory of named tables, stored as Parquet unless ``readers`` says otherwise."""

    spark: SparkSession
    folder: str
    schemas: dict[str, StructType] = field(default_factory=dict)
    readers: dict[str, dict] = field(default_factory=dict)

    @classmethod
    def from_manifest(cls, spark: SparkSession, manifest_path: str) -> "Version":
        tables = json.loads(Location(spark, manifest_path).read_text())
        schemas = {name: StructType.fromJson(schema) for name, schema in tables.items()}
        readers = {name: entry.get("reader", {}) for name, entry in tables.items()}
        return cls(spark, manifest_path.removesuffix(f"/{MANIFEST}"), schemas, readers)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(
        self,
        tables: Mapping[str, DataFrame],
        divide_by: Sequence[str] = (),
        buckets: Mapping[str, Buckets] | None = None,
        prepartitioned: bool = False,
    ) -> "Version":
        """Write Parquet tables concurrently.

        A table is bucketed if it has a spec in ``buckets``, and otherwise partitioned by the ``divide_by`` columns it has.
        ``prepartitioned`` is passed through to ``Buckets.write``.
        """
        write_jobs = {}
        for name, df in tables.items():
            if bucket_spec := (buckets or {}).get(name):
                write_jobs[name] = partial(
                    bucket_spec.write, df, self.path(name), prepartitioned
                )
                self.readers[name] = {"buckets": asdict(bucket_spec)}
            else:
                writer = df.write.partitionBy(
                    [key for key in divide_by if key in df.columns]
                )
                write_jobs[name] = partial(writer.parquet, self.path(name))
        run_concurrently(self.spark, write_jobs)
        self.schemas |= {name: df.schema for name, df in tables.items()}
        return self

    def publish(self) -> "Version":
        """Commit the version by writing its manifest, which stores the schemas so that empty tables stay readable."""
        tables = {name: schema.jsonValue() for name, schema in self.schemas.items()}
        for name, options in self.readers.items():
            tables[name]["reader"] = options
        Location(self.spark, self.path(MANIFEST)).create_text(json.dumps(tables))
        logging.getLogger(__name__).info("published %s", self.folder)
        return self

    def read(self, name: str) -> DataFrame:
        schema = self.schemas[name]
        options = {"format": "parquet", **self.readers.get(name, {})}
        if "buckets" in options:
            return (
                Buckets(**options["buckets"])
                .read(self.spark, self.path(name), schema)
                .select(*schema.names)
            )
        if options["format"] == ARRAY_LINES:
            return _read_array_lines(
                self.spark, self.path(name), schema, options["divided_by"]
            )
        geometry = options.pop("packed_for", None)
        df = self.spark.read.load(self.path(name), schema=schema, **options).select(
            *schema.names
        )
        return (
            unpack_targets(df, Geometry.from_json(geometry).anchors) if geometry else df
        )


def _read_array_lines(
    spark: SparkSession, path: str, schema: StructType, partition_cols: Sequence[str]
) -> DataFrame:
    """Read JSON arrays as text, which is splittable. Spark's JSON source would read each file in a single task."""
    record_schema = StructType(
        [column for column in schema if column.name not in partition_cols]
    )
    text_schema = StructType(
        [
            *StructType.fromDDL("value string"),
            *(schema[name] for name in partition_cols),
        ]
    )
    lines = spark.read.schema(text_schema).text(path).filter("value != ']'")
    records = inline(array(from_json(expr("substring(value, 2)"), record_schema)))
    return lines.select(*partition_cols, records).select(*schema.names)


@dataclass(frozen=True)
class Store:
    """Versioned storage for one output. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def current(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        manifests = Location(self.spark, self.folder).glob(f"v[0-9]*/{MANIFEST}")
        return Version.from_manifest(self.spark, manifests[-1]) if manifests else None

    def draft(self) -> Version:
        """Return an empty, unpublished version with the next version number."""
        version_dirs = Location(self.spark, self.folder).glob("v" + "[0-9]" * 5)
        return Version(
            self.spark,
            f"{self.folder}/v{int(version_dirs[-1][-5:]) + 1 if version_dirs else 1:05d}",
        )

    def replace(
        self, tables: Mapping[str, DataFrame], divide_by: Sequence[str] = ()
    ) -> Version:
        """Write the tables and publish them as the current version."""
        return self.draft().write(tables, divide_by).publish()

    def build_once(
        self,
        build_tables: Callable[[], Mapping[str, DataFrame]],
        divide_by: Sequence[str] = (),
    ) -> Version:
        """Return the current version, calling ``build_tables`` to create it only if none exists."""
        return self.current() or self.replace(build_tables(), divide_by)


@dataclass(frozen=True)
class Journal:
    """An incremental output made of numbered entries, such as epochs or micro-batches. Each entry is a ``Store``."""

    spark: SparkSession
    folder: str

    def entry(self, number: int) -> Store:
        return Store(self.spark, f"{self.folder}/entry_{number}")

    def manifests(self) -> dict[int, str]:
        """Return the manifest path of each published entry, keyed by entry number in ascending order."""
        paths = Location(self.spark, self.folder).glob(f"entry_*/v[0-9]*/{MANIFEST}")
        return dict(
            sorted(
                (int(path.split("/")[-3].removeprefix("entry_")), path)
                for path in paths
            )
        )

    def read(
        self, name: str, schema: StructType | str, since: int | None = None
    ) -> DataFrame:
        """Read a table in a single scan from all published entries, or only those numbered ``since`` or higher."""
        manifests = [
            path
            for number, path in self.manifests().items()
            if since is None or number >= since
        ]
        return self.spark.read.schema(schema).parquet(
            *(path.removesuffix(MANIFEST) + name for path in manifests)
        )

    def read_last(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table from the latest published entry."""
        return self.read(name, schema, since=max(self.manifests(), default=0))


def get_output_store(
    spark: SparkSession, folder: str | None, temp_prefix: str
) -> Store:
    """Return the store at ``folder``, defaulting to a new temporary path on shared storage."""
    return Store(spark, folder or new_temp_path(spark, temp_prefix))
