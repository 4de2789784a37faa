"""Compare every job that can be expressed in plain SQL against its reference query."""

import pytest

from boxwright.jobs import (
    evaluation,
    evaluation_sql,
    inference,
    inference_sql,
    pictures,
    pictures_sql,
    preparation,
    preparation_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, sql_result

SQL_BY_JOB = {
    preparation.filter_invalid_boxes: preparation_sql.BOX_STATUS_SQL,
    preparation.filter_by_flags: preparation_sql.UNFLAGGED_BOXES_SQL,
    preparation.group_annotations: preparation_sql.GROUPED_ANNOTATIONS_SQL,
    preparation.dataset_summary: preparation_sql.DATASET_SUMMARY_SQL,
    preparation.rescale_boxes: preparation_sql.RESCALED_BOXES_SQL,
    preparation.compose_transforms: preparation_sql.TRANSFORM_MATRICES_SQL,
    preparation.transform_boxes: preparation_sql.TRANSFORMED_BOXES_SQL,
    preparation.plan_batches: preparation_sql.BATCH_PLAN_SQL,
    preparation.batch_padding_waste: preparation_sql.PADDING_WASTE_SQL,
    preparation.generate_anchors: preparation_sql.ANCHOR_SUMMARY_SQL,
    preparation.assign_anchors: preparation_sql.ANCHOR_BALANCE_SQL,
    preparation.audit_anchor_coverage: preparation_sql.ANCHOR_COVERAGE_SQL,
    preparation.compare_anchor_settings: preparation_sql.COVERAGE_BY_SETTING_SQL,
    preparation.prepare_training_targets: preparation_sql.TRAINING_TARGETS_SQL,
    inference.decode_boxes: inference_sql.DECODED_BOXES_SQL,
    inference.best_class: inference_sql.BEST_CLASS_SQL,
    inference.filter_detections: inference_sql.FILTERED_DETECTIONS_SQL,
    inference.filter_detections_best_class: inference_sql.BEST_CLASS_DETECTIONS_SQL,
    inference.non_max_suppression: inference_sql.SUPPRESSED_DETECTIONS_SQL,
    inference.top_k_detections: inference_sql.TOP_DETECTIONS_SQL,
    inference.confident_logos: inference_sql.CONFIDENT_LOGOS_SQL,
    inference.fuse_ocr: inference_sql.FUSED_PAIRS_SQL,
    inference.merge_logo_ocr: inference_sql.NEWEST_MARKS_SQL,
    inference.detect_logos: inference_sql.DETECTED_LOGOS_SQL,
    inference.brand_exposure: inference_sql.BRAND_EXPOSURE_SQL,
    evaluation.overlap_join: evaluation_sql.OVERLAPS_SQL,
    evaluation.match_detections: evaluation_sql.MATCHES_SQL,
    evaluation.pr_curve: evaluation_sql.PR_CURVE_SQL,
    evaluation.evaluate_detector: evaluation_sql.AVERAGE_PRECISION_SQL,
    evaluation.map_by_iou_threshold: evaluation_sql.MAP_BY_IOU_SQL,
    evaluation.best_score_thresholds: evaluation_sql.BEST_THRESHOLDS_SQL,
    evaluation.detection_error_breakdown: evaluation_sql.ERROR_BREAKDOWN_SQL,
    evaluation.class_confusion: evaluation_sql.CLASS_CONFUSION_SQL,
    evaluation.compare_epochs: evaluation_sql.EPOCH_COMPARISON_SQL,
    evaluation.evaluate_raw_predictions: evaluation_sql.RAW_AVERAGE_PRECISION_SQL,
    evaluation.sweep_suppression_threshold: evaluation_sql.SUPPRESSION_SWEEP_SQL,
    evaluation.export_coco_results: evaluation_sql.COCO_RESULTS_SQL,
    evaluation.export_coco_arrays: evaluation_sql.COCO_RESULTS_SQL,
    evaluation.log_epoch_metrics: evaluation_sql.METRIC_HISTORY_SQL,
    evaluation.focal_loss: evaluation_sql.FOCAL_LOSS_SQL,
    evaluation.smooth_l1_loss: evaluation_sql.SMOOTH_L1_LOSS_SQL,
    evaluation.validation_loss: evaluation_sql.SPLIT_LOSSES_SQL,
    evaluation.batch_loss: evaluation_sql.BATCH_LOSSES_SQL,
    streams.stream_logo_counts: streams_sql.HOURLY_LOGO_COUNTS_SQL,
    streams.stream_evaluation: streams_sql.RUNNING_PRECISION_SQL,
    streams.stream_fuse_ocr: streams_sql.TIMELY_PAIRS_SQL,
    streams.stream_upsert_results: inference_sql.NEWEST_MARKS_SQL,
}
SQL_BY_FILE_JOB = {
    pictures.store_pictures: pictures_sql.STORED_PICTURES_SQL,
    pictures.image_metadata: pictures_sql.HEADER_SIZES_SQL,
}


def assert_matches_sql(job, spark, data_dir):
    actual = job(spark, data_dir).toArrow()
    expected = sql_result(data_dir, (SQL_BY_JOB | SQL_BY_FILE_JOB)[job])
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.background
@pytest.mark.parametrize("job", SQL_BY_JOB | SQL_BY_FILE_JOB)
def test_job_matches_sql_on_sample_tables(spark, small, job):
    assert_matches_sql(job, spark, small)


@pytest.mark.background
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_on_edge_cases_with_low_limits(cramped, awkward, job):
    assert_matches_sql(job, cramped, awkward)
