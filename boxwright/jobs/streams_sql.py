"""DuckDB reference queries over the standard tables for the final outputs of the streaming jobs."""

from boxwright.jobs.evaluation_sql import KNOWN_LABEL, best_overlap_sql, truth_counts
from boxwright.jobs.inference_sql import (
    FINITE_DETECTIONS_SQL,
    logo_word_pairs_sql,
    stored_logos_sql,
)

HOURLY_LOGO_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(scored_at) / 3600) * 3600) AS window_start, epoch, label, class_name,
       count(*) AS n_detections, avg(score) AS mean_score
FROM ({stored_logos_sql(FINITE_DETECTIONS_SQL)}) GROUP BY ALL
"""

RUNNING_PRECISION_SQL = f"""
SELECT epoch, label, n_detections, n_found, coalesce(n_truth, 0) AS n_truth,
       n_found / n_detections AS precision, n_found / truth.n_truth AS recall
FROM (SELECT epoch, label, count(*) AS n_detections, count(DISTINCT ann_id) FILTER (iou >= 0.5) AS n_found
      FROM ({best_overlap_sql(f"FROM ({FINITE_DETECTIONS_SQL}) WHERE score > 0.5 AND {KNOWN_LABEL}")}) GROUP BY ALL)
LEFT JOIN ({truth_counts()}) AS truth USING (label)
"""

TIMELY_PAIRS_SQL = f"""
SELECT det_id, word_id, epoch, image_id, iou, class, prob, greatest(scored_at, read_at) AS paired_at
FROM ({logo_word_pairs_sql(stored_logos_sql(FINITE_DETECTIONS_SQL))})
WHERE abs(epoch_us(read_at) - epoch_us(scored_at)) <= 3600e6
"""
