"""Lookups in a class map: rows of ``class_name``, ``label``, ``line_no`` and optionally ``category_id``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from boxwright.functions.sql import named


def map_labels(
    df: DataFrame, class_map: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Look up ``target_col`` by ``source_col``. Each must be ``class_name``, ``label`` or ``category_id``.

    Duplicate keys in the class map resolve to the entry with the highest ``line_no``. Unmatched rows are dropped.
    """
    return df.join(
        _deduplicate_class_map(class_map, source_col, target_col), source_col
    )


def _deduplicate_class_map(
    class_map: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    return class_map.groupBy(source_col).agg(
        *named(**{target_col: f"max_by({target_col}, line_no)"})
    )


def with_class_names(df: DataFrame, class_map: DataFrame) -> DataFrame:
    """Add each label's ``class_name``, dropping rows whose label is not in the class map."""
    return map_labels(df, class_map, "label", "class_name")


def filter_known_labels(df: DataFrame, class_map: DataFrame) -> DataFrame:
    """Keep the rows whose label is in the class map."""
    return df.join(class_map, "label", "left_semi")


def cross_join_classes(groups: DataFrame, class_map: DataFrame) -> DataFrame:
    """Expand each report group, such as an epoch or a split, to one row per class so that absent classes show as 0.

    The groups are already aggregated, and the number of classes is bounded by the network's output size.
    """
    classes = (
        _deduplicate_class_map(class_map, "label", "class_name")
        .agg(expr("collect_list(struct(*))"))
        .scalar()
    )
    return groups.withColumn("_classes", classes).select(
        *groups.columns, inline("_classes")
    )
