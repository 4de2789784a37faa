"""Filtering of one Open Images edition to a subset of its classes."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from boxwright.functions.sql import named
from boxwright.plans.ordered import over, top_per_group
from boxwright.plans.workspace import materialize
from boxwright.sources.dataset import Dataset


def select_labels(dataset: Dataset, names: Sequence[str]) -> Dataset:
    """Keep the named classes, renumbered in list order.

    Unknown names are ignored. A name shared by several classes resolves to the lowest label.
    """
    position = array_position(lit(list(names)).cast("array<string>"), col("class_name"))
    selected_classes = dataset.classes.withColumn("place", position).filter("place > 0")
    return _filter_and_renumber(
        dataset, top_per_group(selected_classes, ["edition", "class_name"], ["label"])
    )


def select_label_subtree(
    dataset: Dataset, hierarchy: DataFrame, parent: str
) -> Dataset:
    """Keep the class named ``parent`` and its descendants, renumbered in pre-order. Boxes keep their own class."""
    root = dataset.classes.filter(col("class_name") == parent).orderBy("label").first()
    if root is None:
        raise LookupError(f"there is no class named {parent!r}")
    members = materialize(
        _subtree_members(dataset.classes, hierarchy).filter(
            col("root_code") == root.code
        )
    )
    if members.isEmpty():
        raise LookupError(
            f"the class {parent!r} ({root.code}) does not stand in the class tree"
        )
    return _filter_and_renumber(dataset, members)


def subtree_box_counts(dataset: Dataset, hierarchy: DataFrame) -> DataFrame:
    """Count the classes, boxes and images in the subtree rooted at each class of the hierarchy."""
    members = materialize(
        _subtree_members(dataset.classes, hierarchy).selectExpr(
            "root_code AS code", "label"
        )
    )
    per_image = (
        dataset.boxes.groupBy("label", "image_key").count().join(members, "label")
    )
    subtree_counts = per_image.groupBy("code").agg(
        *named(n_boxes="sum(count)", n_images="count(DISTINCT image_key)")
    )
    return (
        dataset.classes.join(
            members.groupBy("code").agg(*named(n_classes="count(*)")), "code"
        )
        .join(subtree_counts, "code", "left")
        .select("label", "class_name", "n_classes", "n_boxes", "n_images")
        .fillna(0)
    )


def _subtree_members(classes: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return the classes at or below the first node of each ``root_code``, with their first position as ``place``."""
    nodes = hierarchy.join(classes, "edition", "left_semi")
    first_nodes = top_per_group(nodes, ["edition", "code"], ["node_no"])
    subtree_cols = named(
        root_code="code", node_no="explode(sequence(node_no, node_no + n_below))"
    )
    subtree_nodes = first_nodes.select("edition", *subtree_cols)
    by_code = subtree_nodes.join(nodes, ["edition", "node_no"]).groupBy(
        "edition", "root_code", "code"
    )
    return by_code.agg(*named(place="min(node_no)")).join(classes, ["edition", "code"])


def _filter_and_renumber(dataset: Dataset, selected_classes: DataFrame) -> Dataset:
    """Keep the selected classes, renumbered from 0 by ``place``, their boxes, and the images containing those boxes."""
    new_label = (
        f"row_number() {over(['edition'], ['place', 'label'])} - 1L AS new_label"
    )
    label_mapping = selected_classes.selectExpr(*dataset.classes.columns, new_label)

    def relabel(df: DataFrame) -> DataFrame:
        return df.withColumn("label", col("new_label")).drop("new_label")

    boxes = relabel(
        dataset.boxes.join(label_mapping.drop("code"), ["edition", "label"])
    )
    images_with_boxes = boxes.select("edition", "split", "image_key").distinct()
    images = dataset.images.join(
        images_with_boxes, images_with_boxes.columns, "left_semi"
    )
    return replace(dataset, images=images, boxes=boxes, classes=relabel(label_mapping))
