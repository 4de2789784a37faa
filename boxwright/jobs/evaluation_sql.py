"""DuckDB reference queries for the evaluation jobs, run on the standard tables. Written for clarity, not for scale."""

from boxwright.jobs.inference_sql import (
    ANCHORED_PREDICTIONS_SQL,
    FINITE_DETECTIONS_SQL,
    TOP_DETECTIONS_SQL,
    filtered_detections_sql,
)
from boxwright.jobs.preparation_sql import (
    BATCH_PLAN_SQL,
    CLASS_NAMES_SQL,
    FINITE_BOX,
    RESIZED_IMAGES_SQL,
    TRAINING_BOXES_SQL,
    iou,
)

KNOWN_LABEL = "label IN (SELECT label FROM class_map)"
GROUND_TRUTH_BOXES_SQL = (
    f"SELECT * FROM annotations WHERE {KNOWN_LABEL} AND {FINITE_BOX}"
)

_EVALUATED_DETECTIONS = f"SELECT * FROM ({TOP_DETECTIONS_SQL}) WHERE {KNOWN_LABEL}"
_EPOCHS = "SELECT DISTINCT epoch FROM detections"
_IN_VALIDATION = "image_id IN (SELECT image_id FROM images WHERE split = 'val')"

OVERLAPS_SQL = f"""
SELECT det_id, ann_id, image_id, {iou("d.", "a.")} AS iou
FROM (SELECT DISTINCT * FROM detections WHERE label != -1 AND {FINITE_BOX}) AS d
JOIN (SELECT * FROM annotations WHERE {FINITE_BOX}) AS a USING (image_id) WHERE iou > 0
"""


def best_overlap_sql(
    detections: str, ground_truth: str = GROUND_TRUTH_BOXES_SQL
) -> str:
    """Build a query that left-joins each detection to the highest-IoU ground-truth box with the same image and label."""
    return f"""
    SELECT det_id, epoch, image_id, label, score, ann_id, IF(ann_id IS NULL, NULL, {iou("d.", "t.")}) AS iou
    FROM ({detections}) AS d LEFT JOIN ({ground_truth}) AS t USING (image_id, label)
    QUALIFY row_number() OVER (PARTITION BY epoch, image_id, det_id ORDER BY iou DESC, ann_id) = 1"""


def _matches_sql(
    detections: str = _EVALUATED_DETECTIONS,
    ground_truth: str = GROUND_TRUTH_BOXES_SQL,
    iou_pct: int = 50,
) -> str:
    return f"""
    SELECT * EXCLUDE (fits),
           fits AND row_number() OVER (PARTITION BY epoch, ann_id, fits ORDER BY score DESC, det_id) = 1 AS is_tp
    FROM (SELECT *, coalesce(iou >= {iou_pct} / 100, false) AS fits FROM ({best_overlap_sql(detections, ground_truth)}))"""


def truth_counts(ground_truth: str = GROUND_TRUTH_BOXES_SQL) -> str:
    """Build a query that counts ground-truth boxes per label."""
    return f"SELECT label, count(*) AS n_truth FROM ({ground_truth}) GROUP BY label"


def _pr_curve_sql(matches: str) -> str:
    return f"""
    SELECT *, max(n_tp / rank) OVER (PARTITION BY epoch, label ORDER BY rank DESC) AS envelope
    FROM (SELECT *, row_number() OVER class AS rank, (count(*) FILTER (is_tp) OVER class) AS n_tp FROM ({matches})
          WINDOW class AS (PARTITION BY epoch, label ORDER BY score DESC, image_id, det_id))"""


def _ap_report_sql(
    matches: str, ground_truth: str = GROUND_TRUTH_BOXES_SQL, epochs: str = _EPOCHS
) -> str:
    return f"""
    SELECT *, avg(ap) FILTER (n_truth > 0) OVER (PARTITION BY epoch) AS mean_ap,
           sum(ap * n_truth) OVER (PARTITION BY epoch) / nullif(sum(n_truth) OVER (PARTITION BY epoch), 0)
               AS weighted_ap
    FROM (SELECT epoch, label, class_name, coalesce(max(n_truth), 0) AS n_truth, count(det_id) AS n_detections,
                 count(*) FILTER (is_tp) AS n_tp, coalesce(sum(envelope) FILTER (is_tp) / max(n_truth), 0) AS ap
          FROM (SELECT * FROM ({epochs}), ({CLASS_NAMES_SQL}))
          LEFT JOIN ({truth_counts(ground_truth)}) USING (label) LEFT JOIN ({_pr_curve_sql(matches)}) USING (epoch, label)
          GROUP BY epoch, label, class_name)"""


MATCHES_SQL = _matches_sql()

PR_CURVE_SQL = f"""
SELECT epoch, label, rank, det_id, score, n_tp, rank - n_tp AS n_fp, n_tp / n_truth AS recall,
       n_tp / rank AS precision, envelope
FROM ({_pr_curve_sql(MATCHES_SQL)}) JOIN ({truth_counts()}) USING (label)
"""

AVERAGE_PRECISION_SQL = f"SELECT * EXCLUDE (n_tp) FROM ({_ap_report_sql(MATCHES_SQL)})"

MAP_BY_IOU_SQL = " UNION ALL ".join(
    f"""
    SELECT epoch, {pct} AS iou_pct, sum(n_tp)::BIGINT AS n_tp, max(mean_ap) AS mean_ap, max(weighted_ap) AS weighted_ap
    FROM ({_ap_report_sql(_matches_sql(iou_pct=pct))}) GROUP BY epoch"""
    for pct in range(50, 100, 5)
)

BEST_THRESHOLDS_SQL = f"""
SELECT *, n_tp / n_kept AS precision, n_tp / n_truth AS recall, 2 * n_tp / (n_kept + n_truth) AS f1
FROM (SELECT DISTINCT epoch, label, score AS threshold, count(*) OVER kept AS n_kept,
             count(*) FILTER (is_tp) OVER kept AS n_tp
      FROM ({MATCHES_SQL}) WINDOW kept AS (PARTITION BY epoch, label ORDER BY score DESC))
JOIN ({truth_counts()}) USING (label)
QUALIFY row_number() OVER (PARTITION BY epoch, label ORDER BY f1 DESC, threshold DESC) = 1
"""

ERROR_BREAKDOWN_SQL = f"""
WITH nearest AS (
        SELECT det_id, max({iou("d.", "t.")}) AS other_iou
        FROM ({_EVALUATED_DETECTIONS}) AS d JOIN ({GROUND_TRUTH_BOXES_SQL}) AS t ON t.image_id = d.image_id AND t.label != d.label
        GROUP BY det_id),
     kinds AS (
        SELECT epoch, label, CASE WHEN is_tp THEN 'tp' WHEN iou >= 0.5 THEN 'duplicate'
                                  WHEN other_iou >= 0.5 THEN 'class'
                                  WHEN iou >= 0.1::DOUBLE THEN 'loose' ELSE 'background' END AS kind
        FROM ({MATCHES_SQL}) LEFT JOIN nearest USING (det_id))
SELECT epoch, label, count(*) FILTER (kind = 'tp') AS n_tp, count(*) FILTER (kind = 'duplicate') AS n_duplicate,
       count(*) FILTER (kind = 'class') AS n_wrong_class, count(*) FILTER (kind = 'loose') AS n_loose,
       count(*) FILTER (kind = 'background') AS n_background, coalesce(max(n_truth), 0) - n_tp AS n_missed
FROM (SELECT * FROM ({_EPOCHS}), ({CLASS_NAMES_SQL}))
LEFT JOIN ({truth_counts()}) USING (label) LEFT JOIN kinds USING (epoch, label) GROUP BY epoch, label
"""

CLASS_CONFUSION_SQL = f"""
WITH taken AS (
    SELECT t.epoch, t.label AS true_label, coalesce(d.label, -1) AS found_label
    FROM (SELECT * FROM ({_EPOCHS}), ({GROUND_TRUTH_BOXES_SQL})) AS t
    LEFT JOIN ({_EVALUATED_DETECTIONS} AND score > 0.5) AS d
           ON d.epoch = t.epoch AND d.image_id = t.image_id AND {iou("d.", "t.")} >= 0.5
    QUALIFY row_number() OVER (PARTITION BY t.epoch, ann_id ORDER BY score DESC, det_id) = 1)
SELECT *, n_boxes / sum(n_boxes) OVER (PARTITION BY epoch, true_label) AS share
FROM (SELECT epoch, true_label, found_label, count(*) AS n_boxes FROM taken GROUP BY ALL)
"""

EPOCH_COMPARISON_SQL = f"""
WITH steps AS (
        SELECT epoch, label, lag(epoch) OVER class AS previous_epoch, ap, lag(ap) OVER class AS previous_ap
        FROM ({AVERAGE_PRECISION_SQL}) WINDOW class AS (PARTITION BY label ORDER BY epoch)),
     boxes AS (
        SELECT t.label, ann_id, coalesce(list(epoch) FILTER (is_tp), []) AS found_in
        FROM ({GROUND_TRUTH_BOXES_SQL}) AS t LEFT JOIN ({MATCHES_SQL}) USING (ann_id) GROUP BY ALL),
     fates AS (
        SELECT steps.*, list_contains(found_in, epoch) AS now, list_contains(found_in, previous_epoch) AS earlier
        FROM steps LEFT JOIN boxes USING (label) WHERE previous_epoch IS NOT NULL)
SELECT epoch, label, previous_epoch, ap, previous_ap,
       count(*) FILTER (now AND NOT earlier) AS n_gained, count(*) FILTER (earlier AND NOT now) AS n_lost,
       count(*) FILTER (now AND earlier) AS n_both, count(*) FILTER (NOT now AND NOT earlier) AS n_neither
FROM fates GROUP BY ALL
"""

_VALIDATION_TRUTH = f"{GROUND_TRUTH_BOXES_SQL} AND {_IN_VALIDATION}"


def _raw_ap_report_sql(nms_pct: int) -> str:
    detections = f"""
    SELECT rank AS det_id, 0 AS epoch, image_id, label, score,
           x1 / scale AS x1, y1 / scale AS y1, x2 / scale AS x2, y2 / scale AS y2
    FROM ({filtered_detections_sql(threshold=nms_pct / 100)}) JOIN ({RESIZED_IMAGES_SQL}) USING (image_id)
    WHERE rank <= 100 AND split = 'val' AND {KNOWN_LABEL}"""
    return _ap_report_sql(
        _matches_sql(detections, _VALIDATION_TRUTH),
        _VALIDATION_TRUTH,
        "SELECT 0 AS epoch",
    )


RAW_AVERAGE_PRECISION_SQL = (
    f"SELECT * EXCLUDE (epoch, n_tp) FROM ({_raw_ap_report_sql(50)})"
)

SUPPRESSION_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {pct} AS nms_pct, sum(n_detections)::BIGINT AS n_detections, sum(n_tp)::BIGINT AS n_tp,
           max(mean_ap) AS mean_ap, max(weighted_ap) AS weighted_ap
    FROM ({_raw_ap_report_sql(pct)})""" for pct in (30, 40, 50, 60, 70, 100))

COCO_RESULTS_SQL = f"""
SELECT epoch, image_id, category_id, score, x1 AS x, y1 AS y, x2 - x1 AS w, y2 - y1 AS h
FROM ({FINITE_DETECTIONS_SQL}) JOIN images USING (image_id)
JOIN (SELECT label, arg_max(category_id, line_no) AS category_id FROM class_map GROUP BY label) USING (label)
WHERE score >= 0.05::DOUBLE
"""

METRIC_HISTORY_SQL = f"""
WITH report AS ({_ap_report_sql(_matches_sql(f"{_EVALUATED_DETECTIONS} AND {_IN_VALIDATION}", _VALIDATION_TRUTH), _VALIDATION_TRUTH)})
SELECT epoch, 'AP/' || class_name AS metric, ap AS value FROM report
UNION ALL SELECT epoch, 'mAP', max(mean_ap) FROM report GROUP BY epoch
UNION ALL SELECT epoch, 'weighted_mAP', max(weighted_ap) FROM report GROUP BY epoch
"""

_IMAGE_LOSSES = f"""
WITH best AS (
        SELECT p.*, b.label, b.x1, b.y1, b.x2, b.y2, IF(ann_id IS NULL, 0, {iou("p.a", "b.")}) AS iou
        FROM ({ANCHORED_PREDICTIONS_SQL}) AS p LEFT JOIN ({TRAINING_BOXES_SQL}) AS b USING (image_id)
        QUALIFY row_number() OVER (PARTITION BY image_id, anchor_idx ORDER BY iou DESC, ann_id) = 1),
     stated AS (
        SELECT image_id, split, label, centre_x < resized_width AND centre_y < resized_height AS inside,
               inside AND iou >= 0.5 AS positive, inside AND iou <= 0.4::DOUBLE AS background,
               list_transform(scores, lambda s: least(greatest(s::DOUBLE, 1e-7), 1 - 1e-7)) AS ps,
               [abs(dx1 - (x1 - ax1) / w / 0.2), abs(dy1 - (y1 - ay1) / h / 0.2),
                abs(dx2 - (x2 - ax2) / w / 0.2), abs(dy2 - (y2 - ay2) / h / 0.2)] AS errors
        FROM best),
     summed AS (
        SELECT *, list_sum(list_transform(ps, lambda p, n: IF(positive AND n - 1 = label,
                           -0.25 * (1 - p) * (1 - p) * ln(p), -0.75 * p * p * ln(1 - p)))) AS focal_sum,
               list_sum(list_transform(errors, lambda e: IF(e < 1 / 9, 4.5 * e * e, e - 1 / 18))) AS error_sum
        FROM stated)
SELECT image_id, split, count(*) FILTER (positive) AS n_positive, count(*) FILTER (background) AS n_background,
       coalesce(sum(focal_sum) FILTER (positive OR background), 0) AS focal_total,
       coalesce(sum(error_sum) FILTER (positive), 0) AS error_total,
       focal_total / greatest(1, n_positive) AS focal, error_total / greatest(1, n_positive) AS smooth_l1
FROM summed GROUP BY image_id, split
"""

FOCAL_LOSS_SQL = (
    f"SELECT image_id, n_positive, n_background, focal AS loss FROM ({_IMAGE_LOSSES})"
)
SMOOTH_L1_LOSS_SQL = (
    f"SELECT image_id, n_positive, smooth_l1 AS loss FROM ({_IMAGE_LOSSES})"
)

BATCH_LOSSES_SQL = f"""
SELECT split, batch_id, count(*) AS n_images, sum(n_positive)::BIGINT AS n_positive,
       sum(focal_total) / greatest(1, sum(n_positive)) AS classification_loss,
       sum(error_total) / greatest(1, sum(n_positive)) AS regression_loss, classification_loss + regression_loss AS loss
FROM ({_IMAGE_LOSSES}) JOIN ({BATCH_PLAN_SQL}) USING (image_id, split) GROUP BY split, batch_id
"""

SPLIT_LOSSES_SQL = f"""
SELECT split, count(*) AS n_images, sum(n_positive)::BIGINT AS n_positive, avg(focal) AS classification_loss,
       avg(smooth_l1) AS regression_loss, avg(focal) + avg(smooth_l1) AS loss
FROM ({_IMAGE_LOSSES}) WHERE split IS NOT NULL GROUP BY split
"""
