"""Validation, filtering and summaries for ground-truth box annotations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, lit, sort_array, struct

from boxwright.functions.boxes import BOX
from boxwright.functions.sql import ceil_div, exprs, named
from boxwright.operators.classes import cross_join_classes
from boxwright.operators.resizing import HAS_SIZE
from boxwright.plans.ordered import number_rows
from boxwright.plans.shaping import with_stage_boundary

IS_COMPLETE = f"(label IS NOT NULL AND {BOX.is_finite})"
BOX_STATUS = f"""CASE WHEN NOT {IS_COMPLETE} THEN 'incomplete'
                      WHEN NOT {HAS_SIZE} THEN 'no_size'
                      WHEN x2 <= x1 OR y2 <= y1 THEN 'empty'
                      WHEN x1 < 0 OR y1 < 0 OR x2 > width OR y2 > height THEN 'outside'
                      ELSE 'valid' END"""


@dataclass(frozen=True)
class FlagRules:
    """Rules for which boxes ``filter_by_flags`` drops. ``subpixel`` means less than one pixel wide or high."""

    truncated: bool = True
    difficult: bool = True
    iscrowd: bool = True
    subpixel: bool = True


def _with_status(
    annotations: DataFrame, images: DataFrame, how: str, *image_cols: str
) -> DataFrame:
    image_sizes = images.select("image_id", "width", "height", *image_cols)
    joined = annotations.drop("width", "height").join(image_sizes, "image_id", how)
    return joined.withColumns(exprs(status=BOX_STATUS))


def valid_boxes(
    annotations: DataFrame, images: DataFrame, *image_cols: str
) -> DataFrame:
    """Return the boxes valid for training, with their image's size and ``image_cols``. Boxes may touch the edge."""
    return (
        _with_status(annotations, images, "inner", *image_cols)
        .filter("status = 'valid'")
        .drop("status")
    )


def dropped_boxes(annotations: DataFrame, images: DataFrame) -> DataFrame:
    """Return the boxes excluded from training, with the reason in ``status``."""
    return _with_status(annotations, images, "left").filter("status != 'valid'")


def boxes_with_status(
    annotations: DataFrame, images: DataFrame, *image_cols: str
) -> DataFrame:
    """Return all boxes in the given images, valid or not, with ``status`` and their image's size and ``image_cols``."""
    return _with_status(annotations, images, "inner", *image_cols)


def check_boxes(annotations: DataFrame, images: DataFrame) -> DataFrame:
    """Return every box with its ``status`` and ``n_valid``, the number of valid boxes in its image."""
    counts = (
        valid_boxes(annotations, images)
        .groupBy("image_id")
        .agg(*named(n_valid="count(*)"))
    )
    return (
        _with_status(annotations, images, "left")
        .join(with_stage_boundary(counts), "image_id", "left")
        .fillna(0, ["n_valid"])
    )


def filter_by_flags(
    annotations: DataFrame, rules: FlagRules = FlagRules()
) -> DataFrame:
    """Keep the complete boxes that pass all enabled rules. A null or missing flag is treated as false."""
    flags = [
        flag for flag in ("truncated", "difficult", "iscrowd") if getattr(rules, flag)
    ]
    conditions = [
        IS_COMPLETE,
        *(f"{flag} IS NOT TRUE" for flag in flags if flag in annotations.columns),
    ]
    if rules.subpixel:
        conditions.append(f"{BOX.width} >= 1 AND {BOX.height} >= 1")
    return annotations.filter(" AND ".join(conditions))


def filter_by_images(df: DataFrame, images: DataFrame) -> DataFrame:
    """Keep the rows whose ``image_id`` appears in ``images``."""
    return df.join(images, "image_id", "left_semi")


def split_by_ids(df: DataFrame, ids: DataFrame, split: str = "val") -> DataFrame:
    """Assign ``split`` to the rows that match ``ids`` on all of its columns. Duplicates in ``ids`` are ignored."""
    joined = df.join(
        with_stage_boundary(ids.distinct()).withColumn("_listed_as", lit(split)),
        ids.columns,
        "left",
    )
    return joined.withColumn("split", coalesce("_listed_as", "split")).select(
        *df.columns
    )


def group_annotations(
    annotations: DataFrame, images: DataFrame, record_size: int | None = None
) -> DataFrame:
    """Return one record per image, with its complete boxes in an array sorted by ``ann_id``.

    Each record is a single value and must fit in one task's memory. If ``record_size`` is set, images with more boxes
    than that are split across multiple records, numbered from 0 in ``part``.
    """
    boxes = annotations.filter(IS_COMPLETE)
    keys = ["image_id"]
    if record_size:
        numbered = number_rows(boxes, ["image_id"], ["ann_id"], "part")
        boxes = numbered.withColumns(exprs(part=f"part DIV {record_size}"))
        keys = ["image_id", "part"]
    box_lists = boxes.groupBy(*keys).agg(
        sort_array(collect_list(struct("ann_id", "label", *BOX))).alias("boxes")
    )
    records = images.select("image_id").join(box_lists, "image_id", "left").fillna(0)
    counts = named(
        n_boxes="bigint(size(boxes))",
        n_labels="bigint(size(array_distinct(boxes.label)))",
    )
    return records.withColumns(exprs(boxes="coalesce(boxes, array())")).select(
        *keys, *counts, "boxes"
    )


def dataset_summary(
    annotations: DataFrame, images: DataFrame, class_map: DataFrame, batch_size: int = 8
) -> DataFrame:
    """Count boxes and images per split and class, along with the split size and the class count the network needs."""
    image_splits = images.filter("split IS NOT NULL").select("image_id", "split")
    size_aggs = named(
        split_images="count(*)", split_batches=ceil_div("count(*)", batch_size)
    )
    split_sizes = image_splits.groupBy("split").agg(*size_aggs)
    per_image = (
        annotations.groupBy("image_id", "label").count().join(image_splits, "image_id")
    )
    per_class = per_image.groupBy("split", "label").agg(
        *named(n_boxes="sum(count)", n_images="count(*)")
    )
    return (
        cross_join_classes(split_sizes, class_map)
        .join(per_class, ["split", "label"], "left")
        .fillna(0, ["n_boxes", "n_images"])
        .select(
            "split",
            "label",
            "class_name",
            "n_boxes",
            "n_images",
            "split_images",
            "split_batches",
        )
        .withColumn("n_classes", class_map.agg(F.max("label") + 1).scalar())
    )
