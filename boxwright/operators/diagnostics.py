"""Error analysis reports for a detector."""

from pyspark.sql import DataFrame

from boxwright.functions.sql import double, exprs, named
from boxwright.operators.classes import cross_join_classes
from boxwright.operators.matching import Trial
from boxwright.operators.overlap import OTHER_BOX, PAIR_IOU, spatial_join, overlap_join
from boxwright.operators.precision import (
    average_precision,
    build_class_report,
    materialize_outcomes,
)
from boxwright.plans.ordered import over, top_per_group

NOT_FOUND = -1
_OUTCOME_KINDS = ("tp", "duplicate", "wrong_class", "loose", "background")


def error_breakdown(trial: Trial, loose_iou: float = 0.1) -> DataFrame:
    """Count detections by outcome, along with missed ground-truth boxes, for each class.

    Each detection gets the first outcome that applies: true positive, duplicate of a true positive, classification
    error (``wrong_class``), localization error (``loose``) or background.
    """
    threshold = double(trial.iou_threshold)
    outcome_expr = f"""CASE WHEN is_tp THEN 'tp'
                    WHEN max(iou) >= {threshold} THEN 'duplicate'
                    WHEN count(true_label) > 0 THEN 'wrong_class'
                    WHEN max(iou) >= {double(loose_iou)} THEN 'loose'
                    ELSE 'background' END"""
    outcomes = spatial_join(
        trial.matches(report_from=loose_iou).drop("ann_id", *OTHER_BOX),
        trial.truth.withColumnRenamed("label", "true_label"),
        f"coalesce(iou, 0D) < {threshold} AND label != true_label AND {PAIR_IOU} >= {threshold}",
        min_iou=trial.iou_threshold,
        keep_unpaired=True,
        then=lambda pairs: pairs.groupBy(
            *trial.class_keys, "image_id", "det_id", "is_tp"
        ).agg(*named(kind=outcome_expr)),
    )
    counts = outcomes.groupBy(*trial.class_keys).agg(
        *named(**{f"n_{k}": f"count_if(kind = '{k}')" for k in _OUTCOME_KINDS})
    )
    return (
        build_class_report(trial, counts)
        .withColumns(exprs(n_missed="n_truth - n_tp"))
        .drop("class_name", "n_truth")
    )


def class_confusion(trial: Trial) -> DataFrame:
    """Count each class's ground-truth boxes by the label of the top-scoring matching detection, or -1 if none."""
    run_keys = trial.runs.columns
    detections = trial.detections.withColumnRenamed("label", "found_label")
    pairs = overlap_join(detections, trial.truth, trial.iou_threshold)
    best_matches = top_per_group(
        pairs, ["ann_id", "image_id", *run_keys], ["-score", "det_id"]
    )
    matched_counts = best_matches.groupBy(*trial.class_keys, "found_label").agg(
        *named(n_boxes="count(*)")
    )

    run_classes = cross_join_classes(trial.runs, trial.class_map)
    missed_placeholders = run_classes.select(
        *trial.class_keys, *named(found_label=f"{NOT_FOUND}L", n_boxes="0L")
    )
    missed_count_expr = (
        f"n_truth - sum(n_boxes) OVER (PARTITION BY {', '.join(trial.class_keys)})"
    )
    return (
        matched_counts.unionByName(missed_placeholders)
        .join(trial.truth_counts(), "label")
        .withColumns(exprs(n_boxes=f"IF(n_boxes = 0, {missed_count_expr}, n_boxes)"))
        .filter("n_boxes > 0")
        .selectExpr(
            *run_keys,
            "label AS true_label",
            "found_label",
            "n_boxes",
            "n_boxes / n_truth AS share",
        )
    )


def compare_epochs(trial: Trial) -> DataFrame:
    """Compare consecutive epochs per class by average precision and ground-truth boxes gained and lost."""
    outcomes = materialize_outcomes(trial, "ann_id")
    last_matched_epoch = f"lag(epoch) {over(['ann_id', 'image_id'], ['epoch'])}"
    matched_in_both = (
        outcomes.filter("is_tp")
        .withColumns(exprs(previous_epoch=last_matched_epoch))
        .groupBy("epoch", "label", "previous_epoch")
        .agg(*named(n_both="count(*)"))
    )
    lag_exprs = {
        f"previous_{name}": f"lag({name}) {over(['label'], ['epoch'])}"
        for name in ("epoch", "ap", "n_tp")
    }
    change_cols = named(
        n_gained="n_tp - n_both",
        n_lost="previous_n_tp - n_both",
        n_both="n_both",
        n_neither="n_truth - n_tp - previous_n_tp + n_both",
    )
    return (
        average_precision(trial, outcomes)
        .withColumns(exprs(**lag_exprs))
        .filter("previous_epoch IS NOT NULL")
        .join(matched_in_both, ["epoch", "label", "previous_epoch"], "left")
        .fillna(0, ["n_both"])
        .select("epoch", "label", "previous_epoch", "ap", "previous_ap", *change_cols)
    )
