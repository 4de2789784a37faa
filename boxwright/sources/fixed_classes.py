"""Static class maps, defined by a format or a caller rather than read from a file."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from boxwright.functions.sql import literal


def build_class_map(spark: SparkSession, labels: Mapping[str, int]) -> DataFrame:
    """Build a class map DataFrame from a mapping of class names to labels."""
    columns = {
        "class_name": list(labels),
        "label": list(labels.values()),
        "line_no": range(1, len(labels) + 1),
    }
    return spark.createDataFrame(
        pa.table(columns), "class_name string, label bigint, line_no bigint"
    )


def label_lookup_expr(name_expr: str, labels: Mapping[str, int]) -> str:
    """Return a SQL expression that maps the class name in ``name_expr`` to its label, or to null if unknown."""
    return f"bigint(map_from_arrays({literal(labels.keys())}, {literal(labels.values())})[{name_expr}])"
