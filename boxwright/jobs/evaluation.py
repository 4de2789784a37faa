"""Jobs that evaluate detections and raw predictions against ground-truth boxes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boxwright.functions.boxes import BOX
from boxwright.functions.sql import literal
from boxwright.operators import coco_metrics, diagnostics, losses, overlap, precision
from boxwright.operators.anchors import Geometry
from boxwright.operators.annotations import filter_by_images
from boxwright.operators.batching import BatchSettings, plan_batches
from boxwright.operators.dataset_trial import DatasetTrial
from boxwright.operators.detections import (
    FilterSettings,
    filter_at_thresholds,
    filter_detections,
)
from boxwright.operators.matching import MatchSettings, Trial
from boxwright.plans.workspace import new_temp_path
from boxwright.sinks.coco_results import read_coco_results, write_coco_results
from boxwright.sinks.history import as_metrics, log_new_epochs, read_metrics
from boxwright.sinks.store import Journal, get_output_store
from boxwright.sources.formats import DatasetFiles, load_dataset
from boxwright.sources.tables import Tables

PADDING_LABEL = -1


def overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IoU of each detection with every ground-truth box it overlaps."""
    tables = Tables(spark, data_dir)
    detections = tables.detections.filter(
        f"label != {PADDING_LABEL} AND {BOX.is_finite}"
    ).select("image_id", "det_id", *BOX)
    ground_truth = tables.annotations.filter(BOX.is_finite).select(
        "image_id", "ann_id", *BOX
    )
    return overlap.overlap_join(detections.distinct(), ground_truth).select(
        "det_id", "ann_id", "image_id", "iou"
    )


def match_detections(
    spark: SparkSession, data_dir: str, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return each evaluated detection with its matched ground-truth box and a true/false positive flag."""
    return _load_evaluation_inputs(spark, data_dir, settings).explained_matches()


def pr_curve(
    spark: SparkSession, data_dir: str, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Compute the full precision-recall curve per epoch and class."""
    return precision.pr_curve(_load_evaluation_inputs(spark, data_dir, settings))


def evaluate_detector(
    spark: SparkSession, data_dir: str, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Compute average precision per epoch and class, along with unweighted and weighted mAP."""
    return precision.evaluate(_load_evaluation_inputs(spark, data_dir, settings)).drop(
        "n_tp"
    )


def evaluate_ingested_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: str = "csv",
    split: str = "val",
    files: DatasetFiles = DatasetFiles(),
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Evaluate each epoch against annotation files using their class IDs; COCO datasets use COCO metrics.

    Writes the report, the rejected input records and counts of detections whose class is missing from the dataset.
    """
    tables = Tables(spark, data_dir)
    dataset = load_dataset(tables, layout, files, for_evaluation=True)
    eval_inputs = DatasetTrial.of(
        dataset, split, tables.detections, tables.images, tables.class_map
    )
    score_threshold = settings.score_threshold
    results = {
        "report": (
            eval_inputs.coco_figures(score_threshold)
            if layout == "coco"
            else precision.evaluate(eval_inputs.trial(settings))
        ),
        "rejects": dataset.rejects,
        "unknown_classes": eval_inputs.unknown_classes(score_threshold),
    }
    return (
        get_output_store(spark, output, "dataset-evaluation")
        .replace(results)
        .read("report")
        .drop("n_tp")
    )


def approx_average_precision(
    spark: SparkSession, data_dir: str, bins: int = 4096
) -> DataFrame:
    """Approximate average precision with guaranteed bounds, using score histograms to avoid sorting detections."""
    return precision.approx_average_precision(
        _load_evaluation_inputs(spark, data_dir), bins
    )


def map_by_iou_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mAP at IoU thresholds from 0.5 to 0.95."""
    return precision.map_by_iou_threshold(_load_evaluation_inputs(spark, data_dir))


def best_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximizes F1 for each epoch and class."""
    return precision.best_score_thresholds(_load_evaluation_inputs(spark, data_dir))


def detection_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per class by type: duplicate, misclassification, localization, background and missed."""
    return diagnostics.error_breakdown(_load_evaluation_inputs(spark, data_dir))


def class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of ground-truth versus predicted classes."""
    return diagnostics.class_confusion(
        _load_evaluation_inputs(spark, data_dir, MatchSettings(score_threshold=0.5))
    )


def compare_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class improvements and regressions between consecutive epochs."""
    return diagnostics.compare_epochs(_load_evaluation_inputs(spark, data_dir))


def evaluate_raw_predictions(
    spark: SparkSession,
    data_dir: str,
    filtering: FilterSettings = FilterSettings(),
    geometry: Geometry = Geometry(),
) -> DataFrame:
    """Compute per-class average precision on the validation split directly from raw predictions."""
    tables = Tables(spark, data_dir)
    images = tables.split("val")
    filtered = filter_detections(tables.predictions, images, filtering, geometry)
    eval_inputs = Trial.of_filtered(
        filtered, filter_by_images(tables.annotations, images), tables.class_map
    )
    return precision.evaluate(eval_inputs).drop("run", "n_tp")


def sweep_suppression_threshold(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (30, 40, 50, 60, 70, 100),
) -> DataFrame:
    """Compute mAP on the validation split at each non-maximum suppression (NMS) threshold."""
    tables = Tables(spark, data_dir)
    images = tables.split("val")
    filtered = filter_at_thresholds(tables.predictions, images, percents)
    eval_inputs = Trial.of_filtered(
        filtered, filter_by_images(tables.annotations, images), tables.class_map
    )
    per_class_ap = precision.average_precision(
        eval_inputs.with_runs("nms_pct", percents)
    )
    return precision.mean_average_precision(
        per_class_ap, ["nms_pct"], ["n_detections", "n_tp"]
    )


def coco_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives using COCO matching rules, per epoch, class, IoU threshold and object size."""
    tables = Tables(spark, data_dir)
    return coco_metrics.coco_match_counts(
        tables.detections, tables.annotations, tables.class_map
    )


def evaluate_coco(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12 standard COCO bounding box metrics per epoch."""
    tables = Tables(spark, data_dir)
    return coco_metrics.coco_metrics(
        tables.detections, tables.annotations, tables.class_map
    )


def export_coco_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    arrays_per_epoch: int | None = None,
) -> DataFrame:
    """Write each epoch's detections as COCO result files, then read back and return the records."""
    tables = Tables(spark, data_dir)
    store = get_output_store(spark, output, "coco-results")
    write_coco_results(
        tables.detections,
        tables.images,
        tables.class_map,
        store,
        arrays_per_epoch=arrays_per_epoch,
    )
    bbox_exprs = [f"bbox[{i}] AS {name}" for i, name in enumerate("xywh")]
    return read_coco_results(store).selectExpr(
        "epoch", "image_id", "category_id", "score", *bbox_exprs
    )


def export_coco_arrays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``export_coco_results`` with a single JSON array file per epoch, as the COCO tools expect."""
    return export_coco_results(spark, data_dir, output, arrays_per_epoch=1)


def log_epoch_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log validation metrics for new epochs and return the full history.

    The first epoch is logged in a separate run. A second run resumes from the persisted state alone and logs the rest.
    """
    tables = Tables(spark, data_dir)
    history_dir = output or new_temp_path(spark, "history")
    epochs = _list_epochs(tables)

    def compute_metrics(pending_epochs: list[int]) -> DataFrame:
        eval_inputs = Trial.of_stored(*_validation_tables(tables, pending_epochs))
        return as_metrics(
            precision.evaluate(eval_inputs.with_runs("epoch", pending_epochs))
        )

    log_new_epochs(Journal(spark, history_dir), epochs[:1], compute_metrics)
    log_new_epochs(Journal(spark, history_dir), epochs, compute_metrics)
    return read_metrics(Journal(spark, history_dir))


def log_coco_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log the 12 COCO metrics on the validation split for new epochs and return the full history."""
    tables = Tables(spark, data_dir)
    history = Journal(spark, output or new_temp_path(spark, "coco-history"))

    def compute_metrics(pending_epochs: list[int]) -> DataFrame:
        epochs = spark.sql(f"SELECT explode({literal(pending_epochs)}) AS epoch")
        return coco_metrics.coco_metrics(
            *_validation_tables(tables, pending_epochs), epochs=epochs
        )

    log_new_epochs(history, _list_epochs(tables), compute_metrics)
    return read_metrics(history)


def focal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the focal (classification) loss per image."""
    return _image_losses(Tables(spark, data_dir)).selectExpr(
        "image_id", "n_positive", "n_background", "focal AS loss"
    )


def smooth_l1_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smooth L1 (box regression) loss per image."""
    return _image_losses(Tables(spark, data_dir)).selectExpr(
        "image_id", "n_positive", "smooth_l1 AS loss"
    )


def validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean losses per split to compare validation with training."""
    tables = Tables(spark, data_dir)
    return losses.split_losses(_image_losses(tables), tables.images)


def batch_loss(
    spark: SparkSession, data_dir: str, batches: BatchSettings = BatchSettings()
) -> DataFrame:
    """Sum the focal and smooth L1 losses per planned batch and normalize by positive anchor count, as in training."""
    tables = Tables(spark, data_dir)
    return losses.batch_losses(
        _image_losses(tables), plan_batches(tables.images, batches)
    )


def _list_epochs(tables: Tables) -> list[int]:
    return sorted(
        row.epoch for row in tables.detections.select("epoch").distinct().collect()
    )


def _validation_tables(
    tables: Tables, epochs: list[int]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    images = tables.split("val")
    detections = tables.detections.filter(col("epoch").isin(epochs))
    return (
        filter_by_images(detections, images),
        filter_by_images(tables.annotations, images),
        tables.class_map,
    )


def _load_evaluation_inputs(
    spark: SparkSession, data_dir: str, settings: MatchSettings = MatchSettings()
) -> Trial:
    tables = Tables(spark, data_dir)
    return Trial.of_stored(
        tables.detections, tables.annotations, tables.class_map, settings
    )


def _image_losses(tables: Tables) -> DataFrame:
    return losses.image_losses(
        losses.anchor_losses(tables.predictions, tables.annotations, tables.images)
    )
