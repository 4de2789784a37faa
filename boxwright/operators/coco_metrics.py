"""Bounding box evaluation using the COCO protocol (Lin et al., 2014).

A detection whose best box is already matched falls back to the next best, so matching is sequential within an image
and class, and it differs for each of 10 IoU thresholds and 4 object sizes. The 40 settings are encoded in one bitmask
and evaluated together in a single pass.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from boxwright.functions.boxes import BOX, intersection_area, iou
from boxwright.functions.sql import double, exprs, literal, named
from boxwright.operators.classes import cross_join_classes, filter_known_labels
from boxwright.operators.detections import (
    IMAGE_EPOCH_KEYS,
    top_k_distinct,
    filter_score_at_least,
)
from boxwright.operators.overlap import OTHER_BOX, find_dense_box_groups, spatial_join
from boxwright.operators.precision import SCORE_DESC_ORDER
from boxwright.operators.suppression import find_oversized_groups
from boxwright.plans.concurrency import run_concurrently
from boxwright.plans.lookups import materialize_lookup
from boxwright.plans.ordered import OrderedGroups, over
from boxwright.plans.tasks import align_batches_to_groups
from boxwright.plans.workspace import materialize

# The protocol's IoU thresholds, inclusive area ranges, and detection limits per image and class.
IOU_PERCENTS = (50, 55, 60, 65, 70, 75, 80, 85, 90, 95)
AREA_RANGES = {
    "all": (0, None),
    "small": (0, 32**2),
    "medium": (32**2, 96**2),
    "large": (96**2, None),
}
MAX_DETECTIONS = (1, 10, 100)

# The twelve reported metrics, each mapped to its base metric and object size.
METRICS = {
    "ap": ("ap", "all"),
    "ap50": ("ap50", "all"),
    "ap75": ("ap75", "all"),
    "ap_small": ("ap", "small"),
    "ap_medium": ("ap", "medium"),
    "ap_large": ("ap", "large"),
    "ar1": ("ar1", "all"),
    "ar10": ("ar10", "all"),
    "ar100": ("ar100", "all"),
    "ar_small": ("ar100", "small"),
    "ar_medium": ("ar100", "medium"),
    "ar_large": ("ar100", "large"),
}

# Start offset of each size's bit range, which has one bit per IoU threshold.
_SIZE_BIT_OFFSETS = {size: n * len(IOU_PERCENTS) for n, size in enumerate(AREA_RANGES)}
_ALL_SIZES_MASK = sum(1 << bit for bit in _SIZE_BIT_OFFSETS.values())
_ALL_THRESHOLDS_MASK = (1 << len(IOU_PERCENTS)) - 1
_SIZE_ROWS = f"inline({literal({'size': size, 'first_bit': bit} for size, bit in _SIZE_BIT_OFFSETS.items())})"
_THRESHOLD_ROWS = f"posexplode({literal(IOU_PERCENTS)}) AS (bit, iou_pct)"
_INTERSECTION_OVER_AREA = f"IF({intersection_area(BOX, OTHER_BOX)} > 0, try_divide({intersection_area(BOX, OTHER_BOX)}, {BOX.area()}), 0D)"
_OVERLAP = (
    f"IF(is_crowd, {_INTERSECTION_OVER_AREA}, {iou(BOX, OTHER_BOX, inclusive=False)})"
)
_GROUP_KEYS = ["image_id", "epoch", "label"]
_RANKED_DETECTION_COLUMNS = [*_GROUP_KEYS, "det_id", "rank", "score"]
_CURVE_KEYS = ["epoch", "label", "size"]
_POINTS_SCHEMA = (
    "size string, iou_pct int, recall_pct array<bigint>, precision array<double>"
)


def coco_match_counts(
    detections: DataFrame,
    annotations: DataFrame,
    class_map: DataFrame,
    score_threshold: float = 0.05,
) -> DataFrame:
    """Return ``n_truth``, ``n_tp`` and ``n_fp`` for every epoch, class, IoU threshold and object size."""
    ground_truth = _prepare_ground_truth(annotations, class_map)
    match_results = _match_detections(
        _rank_detections(detections, class_map, score_threshold), ground_truth
    )
    counts = (
        _explode_by_size(
            match_results.groupBy("epoch", "label", "tp", "fp").agg(
                *named(n="count(*)")
            )
        )
        .selectExpr("*", _THRESHOLD_ROWS)
        .groupBy(*_CURVE_KEYS, "iou_pct")
        .agg(*named(n_tp="sum(n * getbit(tp, bit))", n_fp="sum(n * getbit(fp, bit))"))
    )
    report_rows = cross_join_classes(detections.select("epoch").distinct(), class_map)
    return (
        report_rows.selectExpr("*", _SIZE_ROWS)
        .join(_count_ground_truth(ground_truth), ["label", "size"], "left")
        .selectExpr("*", _THRESHOLD_ROWS)
        .join(counts, [*_CURVE_KEYS, "iou_pct"], "left")
        .select("epoch", "label", "iou_pct", "size", "n_truth", "n_tp", "n_fp")
        .fillna(0)
    )


def coco_metrics(
    detections: DataFrame,
    annotations: DataFrame,
    class_map: DataFrame,
    score_threshold: float = 0.05,
    epochs: DataFrame | None = None,
) -> DataFrame:
    """Return the twelve COCO metrics per epoch as ``metric`` and ``value``, with -1 for sizes without ground truth.

    Results cover the epochs in ``epochs``, which defaults to those present in ``detections``.
    """
    ground_truth = _prepare_ground_truth(annotations, class_map)
    jobs = {
        "truth_counts": lambda: materialize_lookup(_count_ground_truth(ground_truth)),
        "outcomes": lambda: materialize(
            _match_detections(
                _rank_detections(detections, class_map, score_threshold), ground_truth
            )
        ),
    }
    truth_counts, match_results = run_concurrently(
        detections.sparkSession, jobs
    ).values()
    true_positives = _explode_by_size(match_results.where("tp > 0"))
    totals = _precision_totals(match_results, truth_counts).unionByName(
        _recall_totals(true_positives, truth_counts)
    )
    metrics = literal(
        {"metric": name, "figure": base_metric, "size": size}
        for name, (base_metric, size) in METRICS.items()
    )
    return (
        (detections if epochs is None else epochs)
        .select("epoch")
        .distinct()
        .selectExpr("epoch", f"inline({metrics})")
        .join(
            truth_counts.groupBy("size").agg(*named(n_labels="count(*)")),
            "size",
            "left",
        )
        .join(totals, ["epoch", "size", "figure"], "left")
        .select(
            "epoch",
            "metric",
            *named(value="coalesce(coalesce(total, 0D) / n_labels, -1D)"),
        )
    )


def _size_mask_expr(area: str) -> str:
    """Build a SQL bitmask expression that sets the first bit of each size whose range contains ``area``."""
    terms = []
    for size, (low, high) in AREA_RANGES.items():
        in_range = (
            f"{area} >= {low}"
            if high is None
            else f"{area} >= {low} AND {area} <= {high}"
        )
        terms.append(f"IF({in_range}, {1 << _SIZE_BIT_OFFSETS[size]}L, 0L)")
    return "(" + " + ".join(terms) + ")"


def _prepare_ground_truth(annotations: DataFrame, class_map: DataFrame) -> DataFrame:
    """Return ground-truth boxes with a size mask. Boxes are ignored for other sizes, and crowd annotations for all."""
    size_mask = f"IF(iscrowd, 0L, {_size_mask_expr(f'coalesce(area, {BOX.area()})')})"
    flags = named(is_crowd="coalesce(iscrowd, false)", counts_in=size_mask)
    valid_annotations = filter_known_labels(annotations.where(BOX.is_finite), class_map)
    return valid_annotations.select("image_id", "label", "ann_id", *BOX, *flags)


def _count_ground_truth(ground_truth: DataFrame) -> DataFrame:
    boxes_by_size = ground_truth.selectExpr("label", "counts_in", _SIZE_ROWS).where(
        "getbit(counts_in, first_bit) = 1"
    )
    return boxes_by_size.groupBy("label", "size").agg(*named(n_truth="count(*)"))


def _rank_detections(
    detections: DataFrame, class_map: DataFrame, score_threshold: float
) -> DataFrame:
    valid_detections = filter_known_labels(
        filter_score_at_least(detections, score_threshold), class_map
    )
    skewed_groups = find_oversized_groups(detections, IMAGE_EPOCH_KEYS)
    return top_k_distinct(
        valid_detections,
        _GROUP_KEYS,
        max(MAX_DETECTIONS),
        skewed_groups,
        detections.count(),
    )


def _match_detections(ranked: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return each detection with bitmasks of the settings where it is a true (``tp``) or false positive (``fp``)."""
    join_condition = f"{_OVERLAP} >= {double(min(IOU_PERCENTS) / 100)}"
    skewed_groups = find_dense_box_groups(ground_truth)

    def match_pairs(pairs: DataFrame) -> DataFrame:
        scored_pairs = pairs.withColumns(
            exprs(overlap=_OVERLAP, own_sizes=_size_mask_expr(BOX.area()))
        ).drop(*BOX, *OTHER_BOX)
        return _resolve_matches(
            _candidates(scored_pairs) if skewed_groups else scored_pairs
        )

    return spatial_join(
        ranked,
        ground_truth,
        join_condition,
        same_label=True,
        keep_unpaired=True,
        crowds=skewed_groups,
        then=match_pairs,
    )


def _candidates(scored_pairs: DataFrame) -> DataFrame:
    """Prune each detection's candidates to the boxes it could be matched to.

    At most r - 1 boxes are matched before the detection at rank r, so only its top r candidates matter among boxes with
    the same crowd flag and size mask. This bounds the matcher's input for dense images without changing the result.
    """
    candidate_rank = f"row_number() {over(['det_id', *_GROUP_KEYS, 'is_crowd', 'counts_in'], ['overlap DESC', 'ann_id DESC'])}"
    return scored_pairs.withColumns(exprs(choice=candidate_rank)).where(
        f"choice <= {max(MAX_DETECTIONS)} AND choice <= rank"
    )


def _resolve_matches(scored_pairs: DataFrame) -> DataFrame:
    """Sort pairs by match priority within each image, epoch and label, then greedily match them in Arrow batches."""
    threshold_mask = " + ".join(
        f"IF(overlap >= {double(pct / 100)}, {1 << n}, 0)"
        for n, pct in enumerate(IOU_PERCENTS)
    )
    match_cols = named(
        reached=f"IF(ann_id IS NULL, 0, {threshold_mask})",
        box=(
            "to_json(ann_id)"
            if isinstance(
                scored_pairs.schema["ann_id"].dataType, (StructType, ArrayType)
            )
            else "ann_id"
        ),
        counts_in="coalesce(counts_in, 0L)",
        is_crowd="coalesce(is_crowd, false)",
    )
    is_group_start = (
        f"row_number() {over(_GROUP_KEYS, ['rank', 'overlap DESC', 'ann_id DESC'])} = 1"
    )
    sorted_pairs = (
        scored_pairs.withColumns(exprs(starts_group=is_group_start))
        .sortWithinPartitions(*_GROUP_KEYS, "rank", desc("overlap"), desc("ann_id"))
        .select(*_RANKED_DETECTION_COLUMNS, "starts_group", "own_sizes", *match_cols)
    )
    schema = scored_pairs.select(
        *_RANKED_DETECTION_COLUMNS, *named(tp="0L", fp="0L")
    ).schema
    return sorted_pairs.mapInArrow(
        lambda batches: map(
            _greedy_match, align_batches_to_groups(batches, "starts_group")
        ),
        schema,
    )


def _greedy_match(pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Greedily match each group's candidates in priority order, vectorised across groups.

    A candidate is a detection-box pair with a mask of eligible settings. It matches in those where both sides are still
    available. Each pair yields one candidate for the sizes where its box is evaluated and one for the sizes where it is
    ignored. A detection tries its non-ignored candidates first.
    """
    columns = "starts_group", "rank", "own_sizes", "reached", "counts_in", "is_crowd"
    is_group_start, rank, det_size_mask, threshold_mask, box_size_mask, is_crowd = (
        np.asarray(pairs[name]) for name in columns
    )
    n_pairs = len(pairs)
    is_det_start = is_group_start | (np.diff(rank, prepend=0) != 0)
    group_idx = np.cumsum(is_group_start) - 1
    det_idx = np.cumsum(is_det_start) - 1
    box_codes = np.asarray(pairs["box"].dictionary_encode().indices.fill_null(0))
    box_idx = np.unique(group_idx * n_pairs + box_codes, return_inverse=True)[1]

    eligible_mask = np.concatenate(
        [
            threshold_mask * box_size_mask,
            threshold_mask * (_ALL_SIZES_MASK - box_size_mask),
        ]
    )
    candidates = np.flatnonzero(eligible_mask)
    candidates = candidates[np.argsort(det_idx[candidates % n_pairs], kind="stable")]
    pos_in_group = np.arange(len(candidates)) - np.searchsorted(
        group_idx[candidates % n_pairs], group_idx[candidates % n_pairs]
    )
    box_matched, (tp, det_matched) = np.zeros(n_pairs, np.int64), np.zeros(
        (2, det_idx[-1] + 1), np.int64
    )
    for candidate_idx in np.split(
        candidates[np.argsort(pos_in_group, kind="stable")],
        np.cumsum(np.bincount(pos_in_group))[:-1],
    ):
        pair_idx = candidate_idx % n_pairs
        new_matches = eligible_mask[candidate_idx] & ~(
            det_matched[det_idx[pair_idx]]
            | box_matched[box_idx[pair_idx]] * ~is_crowd[pair_idx]
        )
        box_matched[box_idx[pair_idx]] |= new_matches
        det_matched[det_idx[pair_idx]] |= new_matches
        tp[det_idx[pair_idx]] |= new_matches * (candidate_idx < n_pairs)
    fp = det_size_mask[is_det_start] * _ALL_THRESHOLDS_MASK & ~det_matched
    detections = pairs.select(_RANKED_DETECTION_COLUMNS).filter(is_det_start)
    return pa.record_batch(
        [*detections.columns, tp, fp], [*_RANKED_DETECTION_COLUMNS, "tp", "fp"]
    )


def _explode_by_size(match_results: DataFrame) -> DataFrame:
    """Explode each detection to one row per non-ignored size, extracting that size's bits from ``tp`` and ``fp``."""
    size_bits = exprs(
        **{
            name: f"int(shiftright({name}, first_bit) & {_ALL_THRESHOLDS_MASK})"
            for name in ("tp", "fp")
        }
    )
    return (
        match_results.selectExpr("*", _SIZE_ROWS)
        .withColumns(size_bits)
        .where("tp + fp > 0")
        .drop("first_bit")
    )


def _recall_totals(match_results: DataFrame, truth_counts: DataFrame) -> DataFrame:
    """Compute recall at each detection limit, averaged over thresholds and summed over classes."""
    tp_counts = {
        f"ar{limit}": f"sum(IF(rank <= {limit}, bit_count(tp), 0))"
        for limit in MAX_DETECTIONS
    }
    per_class = (
        match_results.where("tp > 0")
        .groupBy(*_CURVE_KEYS)
        .agg(*named(**tp_counts))
        .join(truth_counts, ["label", "size"])
    )
    return _aggregate_totals(
        per_class,
        {name: f"sum({name} / n_truth) / {len(IOU_PERCENTS)}" for name in tp_counts},
    )


def _precision_totals(match_results: DataFrame, truth_counts: DataFrame) -> DataFrame:
    """Compute 101-point average precision, summed over classes. All sizes and thresholds share one sort."""
    running_sums = {}
    for bit in range(len(AREA_RANGES) * len(IOU_PERCENTS)):
        running_sums |= {
            f"tp_{bit}": f"getbit(tp, {bit})",
            f"seen_{bit}": f"getbit(tp | fp, {bit})",
        }
    # Safe to collect: the number of classes is bounded by the network's output size.
    n_truth = {(row.label, row.size): row.n_truth for row in truth_counts.collect()}
    schema = StructType(
        [
            match_results.schema["epoch"],
            match_results.schema["label"],
            *StructType.fromDDL(_POINTS_SCHEMA),
        ]
    )
    compute_points = partial(
        _max_precision_by_recall, n_truth=n_truth, schema=to_arrow_schema(schema)
    )
    points = (
        OrderedGroups.of(
            match_results.drop("rank"), ["epoch", "label"], SCORE_DESC_ORDER
        )
        .map_slices(compute_points, schema, **running_sums)
        .selectExpr(
            *_CURVE_KEYS, "iou_pct", "inline(arrays_zip(recall_pct, precision))"
        )
        .groupBy(*_CURVE_KEYS, "iou_pct", "recall_pct")
        .agg(*named(precision="max(precision)"))
    )
    recall_desc_window = over([*_CURVE_KEYS, "iou_pct"], ["recall_pct DESC"])
    area = f"max(precision) {recall_desc_window} * (recall_pct - lead(recall_pct, 1, -1) {recall_desc_window}) / 101"
    metric_exprs = {
        "ap": f"sum(area) / {len(IOU_PERCENTS)}",
        "ap50": "sum(IF(iou_pct = 50, area, 0D))",
        "ap75": "sum(IF(iou_pct = 75, area, 0D))",
    }
    return _aggregate_totals(points.withColumns(exprs(area=area)), metric_exprs)


def _max_precision_by_recall(
    ranked: pa.Table, before: Counter, n_truth: dict[tuple, int], schema: pa.Schema
) -> pa.Table:
    """Return the maximum precision per size, threshold and recall percentage for a slice of ranked detections."""
    epoch = ranked["epoch"][0].as_py()
    label = ranked["label"][0].as_py()
    curves = []
    tp = np.asarray(ranked["tp"])
    fp = np.asarray(ranked["fp"])
    for size in (size for size in AREA_RANGES if (label, size) in n_truth):
        tp_mask, evaluated_mask = (
            np.int16(bits >> _SIZE_BIT_OFFSETS[size] & _ALL_THRESHOLDS_MASK)
            for bits in (tp, tp | fp)
        )
        for bit, pct in enumerate(IOU_PERCENTS):
            tp_idx = np.flatnonzero(tp_mask[evaluated_mask >> bit & 1 == 1] >> bit & 1)
            n_tp = before[f"tp_{_SIZE_BIT_OFFSETS[size] + bit}"] + np.arange(
                1, len(tp_idx) + 1
            )
            n_evaluated = before[f"seen_{_SIZE_BIT_OFFSETS[size] + bit}"] + tp_idx + 1
            recall_pcts, starts = np.unique(
                100 * n_tp // n_truth[label, size], return_index=True
            )
            curves.append(
                (
                    epoch,
                    label,
                    size,
                    pct,
                    recall_pcts,
                    np.maximum.reduceat(n_tp / n_evaluated, starts),
                )
            )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, curve)) for curve in curves], schema
    )


def _aggregate_totals(df: DataFrame, metric_exprs: dict[str, str]) -> DataFrame:
    wide = df.groupBy("epoch", "size").agg(*named(**metric_exprs))
    return wide.unpivot(["epoch", "size"], list(metric_exprs), "figure", "total")
