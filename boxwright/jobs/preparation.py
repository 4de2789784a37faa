"""Jobs that validate ground-truth boxes and convert them into training targets."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxwright.functions.boxes import BOX
from boxwright.operators import (
    anchors,
    annotations,
    assignment,
    augmentation,
    batching,
    box_shapes,
    resizing,
)
from boxwright.operators.anchors import AnchorSettings, Geometry
from boxwright.operators.annotations import FlagRules
from boxwright.operators.augmentation import AugmentationRanges
from boxwright.operators.batching import BatchSettings
from boxwright.operators.training_set import (
    MakeTargets,
    prepare_datasets,
    prepare_epochs,
    prepare_targets,
    with_target_figures,
)
from boxwright.plans.concurrency import run_concurrently
from boxwright.sinks.store import get_output_store
from boxwright.sources.formats import FORMATS, DatasetFiles, load_sized_dataset
from boxwright.sources.tables import Tables

ANCHOR_CANDIDATES = {
    "default": AnchorSettings(),
    "small": AnchorSettings(sizes=(16, 32, 64, 128, 256)),
    "wide": AnchorSettings(ratios=(0.25, 0.5, 1, 2)),
}


def filter_invalid_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ground-truth box's status: valid for training, or the reason it is rejected."""
    tables = Tables(spark, data_dir)
    return annotations.check_boxes(tables.annotations, tables.images).select(
        "ann_id", "image_id", "status", "n_valid"
    )


def filter_by_flags(
    spark: SparkSession, data_dir: str, drop: FlagRules = FlagRules()
) -> DataFrame:
    """Filter out ground-truth boxes that are flagged as truncated, difficult or crowd, or are smaller than a pixel."""
    filtered_df = annotations.filter_by_flags(Tables(spark, data_dir).annotations, drop)
    return filtered_df.select("ann_id", "image_id", "label", *BOX)


def group_annotations(
    spark: SparkSession, data_dir: str, record_size: int | None = None
) -> DataFrame:
    """Group each image's boxes into one ordered record, as expected by a data loader."""
    tables = Tables(spark, data_dir)
    return annotations.group_annotations(tables.annotations, tables.images, record_size)


def dataset_summary(
    spark: SparkSession, data_dir: str, batch_size: int = 8
) -> DataFrame:
    """Count the images, batches and boxes per class in each split."""
    tables = Tables(spark, data_dir)
    return annotations.dataset_summary(
        tables.annotations, tables.images, tables.class_map, batch_size
    )


def rescale_boxes(
    spark: SparkSession, data_dir: str, geometry: Geometry = Geometry()
) -> DataFrame:
    """Rescale the ground-truth boxes to their image's network input size."""
    tables = Tables(spark, data_dir)
    rescaled_df = resizing.rescale_boxes(
        tables.annotations, tables.images, geometry.sides
    )
    return rescaled_df.select("ann_id", "image_id", *resizing.INPUT_SIZE_COLUMNS, *BOX)


def sample_augmentations(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 50,
    plain: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Sample reproducible geometry and colour augmentations per training image and epoch; ``plain`` only flips."""
    ranges = augmentation.PLAIN if plain else augmentation.FULL
    return augmentation.sample_augmentations(
        Tables(spark, data_dir).split("train"), epochs, ranges, seed
    )


def compose_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compose each image's augmentation settings into a single affine matrix."""
    tables = Tables(spark, data_dir)
    return augmentation.compose_transforms(tables.augmentations, tables.images)


def transform_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each image's augmentation to its valid ground-truth boxes."""
    tables = Tables(spark, data_dir)
    transformed_df = augmentation.transform_boxes(
        tables.annotations, tables.images, tables.augmentations
    )
    return transformed_df.select("ann_id", "image_id", "label", *BOX)


def plan_batches(
    spark: SparkSession, data_dir: str, batches: BatchSettings = BatchSettings()
) -> DataFrame:
    """Group each split's images into batches of similar aspect ratio, and compute each batch's padded size."""
    return batching.plan_batches(Tables(spark, data_dir).images, batches).drop("scale")


def shuffle_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 50,
    batches: BatchSettings = BatchSettings(),
) -> DataFrame:
    """Shuffle the order of the training batches reproducibly for each epoch."""
    plan_df = batching.plan_batches(Tables(spark, data_dir).split("train"), batches)
    shuffled_df = batching.shuffle_batches(plan_df, epochs, batches.seed)
    return shuffled_df.select("epoch", "batch_id", "first_image_id", "position")


def batch_padding_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the training input that is padding, by batch size and image order."""
    return batching.padding_waste(Tables(spark, data_dir).split("train"))


def generate_anchors(
    spark: SparkSession, data_dir: str, geometry: Geometry = Geometry()
) -> DataFrame:
    """Generate anchors for each distinct network input shape, and summarise them by level and template."""
    sized_df = resizing.with_input_size(Tables(spark, data_dir).images, geometry.sides)
    shapes_df = sized_df.selectExpr(
        "resized_height AS height", "resized_width AS width"
    )
    return anchors.summarise_anchors(
        anchors.generate_anchors(shapes_df, geometry.anchors)
    )


def assign_anchors(
    spark: SparkSession, data_dir: str, geometry: Geometry = Geometry()
) -> DataFrame:
    """Count each image's positive, ignored, background and out-of-bounds anchors."""
    tables = Tables(spark, data_dir)
    assigned_df = assignment.anchor_states(tables.annotations, tables.images, geometry)
    return assignment.anchor_balance(assigned_df, tables.images, geometry)


def audit_anchor_coverage(
    spark: SparkSession, data_dir: str, geometry: Geometry = Geometry()
) -> DataFrame:
    """Count the positive anchors per ground-truth box, to find boxes that never contribute to training."""
    tables = Tables(spark, data_dir)
    return assignment.anchor_coverage(tables.annotations, tables.images, geometry)


def compare_anchor_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boxes per class that have a positive anchor under the default, small and wide anchor settings."""
    tables = Tables(spark, data_dir)
    return assignment.compare_anchor_settings(
        tables.annotations, tables.images, ANCHOR_CANDIDATES
    )


def fit_anchor_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three anchor ratios to the aspect ratios of the training boxes."""
    tables = Tables(spark, data_dir)
    return box_shapes.fit_anchor_ratios(
        annotations.valid_boxes(tables.annotations, tables.split("train"))
    )


def approx_box_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate per-class quantiles of box size and aspect ratio at network resolution."""
    tables = Tables(spark, data_dir)
    return box_shapes.approx_box_quantiles(
        assignment.training_boxes(tables.annotations, tables.images)
    )


def prepare_training_targets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: BatchSettings = BatchSettings(),
    geometry: Geometry = Geometry(),
) -> DataFrame:
    """Write and return one epoch of batched anchor targets; also write the batch plan and the dropped boxes."""
    tables = Tables(spark, data_dir)
    results = prepare_targets(
        tables.split("train"),
        tables.annotations,
        tables.augmentations,
        batches,
        geometry,
    )
    return (
        get_output_store(spark, output, "training-targets")
        .replace(results)
        .read("targets")
    )


def prepare_training_epochs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: Sequence[int] = range(1, 51),
    ranges: AugmentationRanges = augmentation.FULL,
    batches: BatchSettings = BatchSettings(),
    geometry: Geometry = Geometry(),
) -> DataFrame:
    """Write the targets for a full training run, augmented and shuffled per epoch, and return per-slot statistics.

    Each box's anchors are packed into one row on disk. The version's ``read("targets")`` returns one row per anchor.
    """
    tables = Tables(spark, data_dir)
    results = prepare_epochs(
        tables.split("train"),
        tables.annotations,
        epochs,
        ranges,
        batches,
        geometry,
        packed=True,
    )
    version = (
        get_output_store(spark, output, "training-epochs")
        .draft()
        .write(results, divide_by=["epoch"])
    )
    version.readers["targets"] = {"packed_for": geometry.to_json()}
    version.publish()
    return with_target_figures(
        version.read("batches"), version.read("targets"), ["epoch"]
    ).select(
        *(
            "epoch",
            "batch_id",
            "slot",
            "position",
            "image_id",
            *augmentation.GEOMETRY,
            *augmentation.FLIPS,
        ),
        *("n_boxes", "n_positive", "n_ignored", "offset_sum"),
    )


def prepare_dataset_targets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    formats: Sequence[str] = FORMATS,
    files: DatasetFiles = DatasetFiles(),
    batches: BatchSettings = BatchSettings(),
    geometry: Geometry = Geometry(),
    make_targets: MakeTargets = assignment.batch_targets,
) -> DataFrame:
    """Build and write batched anchor targets from each dataset's annotation files, and return per-slot statistics.

    The default ``make_targets`` packs each box's anchors into one row on disk; a custom one's rows are written as is.
    In both cases, the version's ``read("targets")`` returns one row per anchor.
    """
    packed = make_targets is assignment.batch_targets
    make_targets = partial(make_targets, packed=True) if packed else make_targets
    loaders = {
        layout: partial(load_sized_dataset, Tables(spark, data_dir), layout, files)
        for layout in formats
    }
    results = prepare_datasets(
        run_concurrently(spark, loaders), batches, geometry, make_targets=make_targets
    )
    partition_cols = ["source", "subset"]
    version = (
        get_output_store(spark, output, "dataset-targets")
        .draft()
        .write(results, divide_by=partition_cols)
    )
    if packed:
        version.readers["targets"] = {"packed_for": geometry.to_json()}
    version.publish()
    # Partition paths do not distinguish empty strings from nulls. No subset is null here, so restore the empty strings.
    slots_df, targets_df = (
        version.read(name).fillna("", partition_cols) for name in ("batches", "targets")
    )
    return with_target_figures(slots_df, targets_df, partition_cols).select(
        *(*partition_cols, "batch_id", "slot", "image_key", "pad_height", "pad_width"),
        *("n_boxes", "n_positive", "n_ignored", "label_sum", "offset_sum"),
    )
