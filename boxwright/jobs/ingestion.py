"""Jobs that load, validate and write annotation datasets from the standard tables or a source ``folder``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxwright.functions.boxes import BOX
from boxwright.operators import dataset_sizes, label_selection
from boxwright.operators.classes import with_class_names
from boxwright.plans.concurrency import run_concurrently
from boxwright.sinks.csv_dataset import read_csv_datasets, write_csv_datasets
from boxwright.sinks.store import get_output_store
from boxwright.sources.csv_format import (
    get_accepted_classes,
    parse_annotation_lines,
    parse_class_file,
)
from boxwright.sources.dataset import Dataset
from boxwright.sources.formats import (
    FORMATS,
    DatasetFiles,
    load_dataset,
    load_picture_dataset,
)
from boxwright.sources.hierarchy import parse_hierarchy
from boxwright.sources.open_images import (
    CHALLENGE_EDITION,
    load_open_images,
    parse_classes,
)
from boxwright.sources.tables import Tables
from boxwright.sources.voc import parse_voc_files

# Default class filters for select_labels and select_label_subtree.
DEFAULT_CLASSES = ("Quenlo", "Olbreths cap", "Nosuchthing", "Tarnwix", "Drusk, small")
DEFAULT_PARENT_CLASS = "Vessomark"


def read_class_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each line of the CSV class file and resolve the class name for each ID."""
    return parse_class_file(Tables(spark, data_dir).class_file()).drop("path", "line")


def validate_csv_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return invalid CSV annotation lines, each with the first validation rule it fails."""
    tables = Tables(spark, data_dir)
    parsed_lines = parse_annotation_lines(
        tables.csv_lines, get_accepted_classes(parse_class_file(tables.class_file()))
    )
    rejects = parsed_lines.filter("reason IS NOT NULL").select(
        "file", "line_no", "line", "reason"
    )
    return (
        get_output_store(spark, output, "csv-rejects")
        .replace({"rejects": rejects})
        .read("rejects")
    )


def ingest_csv_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Ingest the CSV dataset if it is not already stored, and return one row per accepted line."""
    dataset = _load_or_ingest_dataset(
        Tables(spark, data_dir), "csv", output, DatasetFiles(folder, strict=strict)
    )
    lines = dataset.boxes.unionByName(
        dataset.declarations, allowMissingColumns=True
    ).fillna(0, ["box_no"])
    return lines.selectExpr(
        "file",
        "position AS line_no",
        "split",
        "image_key AS path",
        "image_ord",
        "box_no",
        "label",
        *BOX,
    )


def validate_voc_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first validation error in each Pascal VOC annotation file."""
    return parse_voc_files(Tables(spark, data_dir).label_documents("voc")).drop(
        "objects", "size"
    )


def ingest_voc_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Ingest the Pascal VOC splits and return their boxes; an image with no boxes gets one row with ``box_no`` 0."""
    dataset = _load_or_ingest_dataset(
        Tables(spark, data_dir), "voc", output, DatasetFiles(folder, strict=strict)
    )
    image_boxes = dataset.images.join(
        dataset.boxes, ["split", "image_key", "line_no"], "left"
    ).fillna(0, ["position"])
    return image_boxes.selectExpr(
        "split AS set_name",
        "line_no",
        "int(position) AS box_no",
        "image_key",
        "label",
        "truncated",
        "difficult",
        *BOX,
    )


def ingest_coco_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Ingest the COCO splits and return boxes usable for training; an image with none gets one row with ``ann_no`` 0."""
    dataset = _load_or_ingest_dataset(
        Tables(spark, data_dir), "coco", output, DatasetFiles(folder, strict=strict)
    )
    boxes = dataset.boxes.join(dataset.classes, ["split", "label"])
    image_boxes = dataset.images.join(boxes, ["split", "image_id"], "left").fillna(
        0, ["position"]
    )
    image_columns = ("file_name", "width", "height")
    return image_boxes.selectExpr(
        "split AS set_name",
        "image_id",
        "position AS ann_no",
        *image_columns,
        "label",
        "class_name",
        *BOX,
    )


def ingest_kitti_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Ingest the KITTI splits and return their boxes; an image with no boxes gets one row with ``line_no`` 0."""
    dataset = _load_or_ingest_dataset(
        Tables(spark, data_dir), "kitti", output, DatasetFiles(folder, strict=strict)
    )
    boxes = with_class_names(dataset.boxes, dataset.classes)
    image_boxes = dataset.images.join(boxes, ["split", "image_key"], "left").fillna(
        0, ["position"]
    )
    return image_boxes.selectExpr(
        "path AS image_path",
        "position AS line_no",
        "split",
        "label",
        "class_name",
        *BOX,
    )


def read_oid_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign class IDs and normalize class names for each Open Images edition."""
    return parse_classes(Tables(spark, data_dir).open_images_documents())


def read_label_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the class hierarchy of each Open Images edition into a table of nodes."""
    return parse_hierarchy(Tables(spark, data_dir).open_images_documents())


def ingest_oid_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Ingest Open Images v3 and v4 and return their boxes in pixel coordinates."""
    return _ingest_open_images(spark, data_dir, ["v3", "v4"], output, strict)


def ingest_oid_challenge(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Ingest the Open Images challenge, split by its validation image list, and return boxes in pixel coordinates."""
    return _ingest_open_images(spark, data_dir, [CHALLENGE_EDITION], output, strict)


def select_labels(
    spark: SparkSession, data_dir: str, names: Sequence[str] = DEFAULT_CLASSES
) -> DataFrame:
    """Filter Open Images v4 boxes to the named classes and reindex their labels in list order."""
    return _select_box_columns(
        label_selection.select_labels(
            _load_oid_dataset(Tables(spark, data_dir), ["v4"]), names
        )
    )


def select_label_subtree(
    spark: SparkSession, data_dir: str, parent: str = DEFAULT_PARENT_CLASS
) -> DataFrame:
    """Filter Open Images v4 boxes to a class and all its descendants, and reindex their labels in tree order."""
    dataset, hierarchy = _load_with_hierarchy(Tables(spark, data_dir), "v4")
    return _select_box_columns(
        label_selection.select_label_subtree(dataset, hierarchy, parent)
    )


def subtree_box_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boxes in the subtree of each Open Images v4 class."""
    return label_selection.subtree_box_counts(
        *_load_with_hierarchy(Tables(spark, data_dir), "v4")
    )


def compare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the datasets in all five formats into a common schema and report their sizes."""
    loaders = {
        layout: partial(load_dataset, Tables(spark, data_dir), layout)
        for layout in FORMATS
    }
    return dataset_sizes.compare_datasets(
        run_concurrently(spark, loaders)
    ).withColumnRenamed("split", "subset")


def ingest_picture_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: str = "csv",
    files: DatasetFiles = DatasetFiles(),
    pictures: DataFrame | str | None = None,
    sizes_only: bool = False,
) -> DataFrame:
    """Ingest a dataset and its image files if not already stored, and return each image's status and boxes.

    ``pictures`` is a directory or a batch or streaming DataFrame. With ``sizes_only``, only image headers are read.
    """
    store = get_output_store(spark, output, "picture-dataset")
    return load_picture_dataset(
        Tables(spark, data_dir), store, layout, files, pictures, sizes_only
    ).images


def export_csv_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    formats: Sequence[str] = FORMATS,
    files: DatasetFiles = DatasetFiles(),
) -> DataFrame:
    """Export datasets as cleaned CSV annotation and class files, then read back and return the lines."""
    loaders = {
        layout: partial(load_dataset, Tables(spark, data_dir), layout, files)
        for layout in formats
    }
    exported = write_csv_datasets(
        run_concurrently(spark, loaders), get_output_store(spark, output, "csv-export")
    )
    return read_csv_datasets(exported)


def _load_or_ingest_dataset(
    tables: Tables, layout: str, output: str | None, files: DatasetFiles
) -> Dataset:
    store = get_output_store(tables.spark, output, f"{layout}-dataset")
    return Dataset.stored(store, lambda: load_dataset(tables, layout, files))


def _load_oid_dataset(
    tables: Tables, editions: Sequence[str], strict: bool = False
) -> Dataset:
    return load_open_images(
        tables.oid_lines,
        tables.open_images_documents(),
        tables.images,
        editions,
        strict=strict,
    )


def _load_with_hierarchy(tables: Tables, edition: str) -> tuple[Dataset, DataFrame]:
    loaders = {
        "dataset": lambda: _load_oid_dataset(tables, [edition]),
        "hierarchy": lambda: parse_hierarchy(tables.open_images_documents(edition)),
    }
    results = run_concurrently(tables.spark, loaders)
    return results["dataset"], results["hierarchy"]


def _ingest_open_images(
    spark: SparkSession,
    data_dir: str,
    editions: Sequence[str],
    output: str | None,
    strict: bool,
) -> DataFrame:
    store = get_output_store(spark, output, "open-images")
    tables = Tables(spark, data_dir)
    dataset = Dataset.stored(
        store, lambda: _load_oid_dataset(tables, editions, strict), ["edition", "split"]
    )
    return dataset.boxes.selectExpr(
        "file",
        "position AS line_no",
        "edition",
        "split",
        "image_key",
        "width",
        "height",
        "label",
        *BOX,
    )


def _select_box_columns(dataset: Dataset) -> DataFrame:
    return dataset.boxes.selectExpr(
        "file", "position AS line_no", "split", "image_key", "label", "class_name", *BOX
    )
