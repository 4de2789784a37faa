"""DuckDB reference queries for the inference jobs, run on the standard tables. Written for clarity, not for scale."""

from boxwright.jobs.preparation_sql import (
    ANCHOR_COLUMNS,
    CLASS_NAMES_SQL,
    FINITE_BOX,
    RESIZED_IMAGES_SQL,
    anchor_grids_sql,
    finite,
    iou,
    with_image_grid_sql,
)

FINITE_DETECTIONS_SQL = (
    f"SELECT DISTINCT * FROM detections WHERE {FINITE_BOX} AND isfinite(score)"
)

_FINITE_SCORES = "len(list_filter(scores, lambda s: isfinite(s))) = len(scores)"

ANCHORED_PREDICTIONS_SQL = f"""
WITH sized AS ({with_image_grid_sql(RESIZED_IMAGES_SQL)})
SELECT *, {ANCHOR_COLUMNS}
FROM (SELECT *, (anchor_idx - level_start) // 9 // n_cols AS r, (anchor_idx - level_start) // 9 % n_cols AS c
      FROM (SELECT DISTINCT * FROM predictions WHERE {finite("dx1", "dy1", "dx2", "dy2")} AND {_FINITE_SCORES})
      JOIN sized USING (image_id) JOIN ({anchor_grids_sql("FROM sized")}) USING (grid_height, grid_width)
      WHERE anchor_idx >= level_start AND anchor_idx < level_start + 9 * n_rows * n_cols AND template = anchor_idx % 9)
"""

DECODED_BOXES_SQL = f"""
SELECT image_id, anchor_idx,
       least(greatest(ax1 + dx1::DOUBLE * 0.2 * w, 0), resized_width) AS x1,
       least(greatest(ay1 + dy1::DOUBLE * 0.2 * h, 0), resized_height) AS y1,
       least(greatest(ax2 + dx2::DOUBLE * 0.2 * w, 0), resized_width) AS x2,
       least(greatest(ay2 + dy2::DOUBLE * 0.2 * h, 0), resized_height) AS y2
FROM ({ANCHORED_PREDICTIONS_SQL})
"""

_CLASS_SCORES = f"""
SELECT image_id, anchor_idx, unnest(range(len(scores))) AS label, unnest(scores)::DOUBLE AS score
FROM (SELECT DISTINCT * FROM predictions WHERE {_FINITE_SCORES})
"""

BEST_CLASS_SQL = f"""
SELECT * FROM ({_CLASS_SCORES})
QUALIFY row_number() OVER (PARTITION BY image_id, anchor_idx ORDER BY score DESC, label) = 1
"""


def nms_sql(
    candidates: str, keys: str, tie_breaker: str, threshold: float = 0.5
) -> str:
    """Build a recursive greedy NMS query that scans each group by descending score, accumulating retained boxes."""
    return f"""
    WITH RECURSIVE
    queue AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY score DESC, {tie_breaker}) AS turn,
               dense_rank() OVER (ORDER BY {keys}) AS line
        FROM ({candidates})),
    walk AS (
        SELECT line, turn, true AS stays, [struct_pack(x1, y1, x2, y2)] AS kept FROM queue WHERE turn = 1
        UNION ALL
        SELECT line, turn, stays, IF(stays, list_append(kept, struct_pack(x1, y1, x2, y2)), kept)
        FROM (SELECT q.*, kept, len(kept) < 300
                     AND len(list_filter(kept, lambda k: {iou("k.", "q.", edge=0)} > {threshold}::DOUBLE)) = 0 AS stays
              FROM walk JOIN queue AS q ON q.line = walk.line AND q.turn = walk.turn + 1))
    SELECT queue.* EXCLUDE (line, turn) FROM queue JOIN walk USING (line, turn) WHERE stays"""


def filtered_detections_sql(
    scores: str = _CLASS_SCORES, per_class: bool = True, threshold: float = 0.5
) -> str:
    """Build a query that decodes raw predictions, applies the score threshold and NMS, and ranks the results."""
    candidates = f"FROM ({scores}) JOIN ({DECODED_BOXES_SQL}) USING (image_id, anchor_idx) WHERE score > 0.05::DOUBLE"
    label_key = ", label" if per_class else ""
    return f"""
    SELECT image_id, row_number() OVER (PARTITION BY image_id ORDER BY score DESC{label_key}, anchor_idx)::INT AS rank,
           anchor_idx, label, score, x1, y1, x2, y2
    FROM ({nms_sql(candidates, f"image_id{label_key}", "anchor_idx", threshold)}) QUALIFY rank <= 300"""


FILTERED_DETECTIONS_SQL = filtered_detections_sql()
BEST_CLASS_DETECTIONS_SQL = filtered_detections_sql(BEST_CLASS_SQL, per_class=False)

_CANDIDATES = f"""
SELECT det_id, epoch, image_id, label, score, x1, y1, x2, y2 FROM ({FINITE_DETECTIONS_SQL}) WHERE score > 0.05::DOUBLE
"""

SUPPRESSED_DETECTIONS_SQL = nms_sql(_CANDIDATES, "epoch, image_id, label", "det_id")

TOP_DETECTIONS_SQL = f"""
SELECT det_id, epoch, image_id,
       row_number() OVER (PARTITION BY epoch, image_id ORDER BY score DESC, det_id)::INT AS rank,
       label, score, x1, y1, x2, y2
FROM ({_CANDIDATES}) QUALIFY rank <= 100
"""

_INTEGER_COORDS = ", ".join(
    f"IF(abs({c} / scale - round({c} / scale)) <= 1e-9, round({c} / scale), trunc({c} / scale))::INT AS {c}"
    for c in ("x1", "y1", "x2", "y2")
)

CONFIDENT_LOGOS_SQL = f"""
SELECT image_id, rank, label, class_name, score AS conf, {_INTEGER_COORDS}
FROM ({FILTERED_DETECTIONS_SQL}) JOIN ({RESIZED_IMAGES_SQL}) USING (image_id) JOIN ({CLASS_NAMES_SQL}) USING (label)
WHERE score > 0.5
"""

WORDS_SQL = f"SELECT DISTINCT * FROM ocr_words WHERE text IS NOT NULL AND isfinite(conf_ocr) AND {FINITE_BOX}"


def stored_logos_sql(detections: str) -> str:
    """Build a query that selects high-confidence stored detections with class names and truncated coordinates."""
    return f"""
    SELECT * REPLACE (trunc(x1) AS x1, trunc(y1) AS y1, trunc(x2) AS x2, trunc(y2) AS y2), score AS conf
    FROM ({detections}) JOIN ({CLASS_NAMES_SQL}) USING (label) WHERE score > 0.5"""


def logo_word_pairs_sql(logos: str) -> str:
    """Build a query that joins logos to OCR words in the same image where IoU exceeds 0.6."""
    return f"""
    SELECT l.*, word_id, read_at, {iou("l.", "w.")} AS iou,
           contains(lower(class_name), lower(text)) AND contains(class_name, 'Mention') AS confirms,
           IF(confirms, class_name, class_name || '/' || text || '_Mention') AS class,
           IF(confirms, 0.2 * conf + 0.8 * conf_ocr / 100, 0.8 * conf + 0.2 * conf_ocr / 100) AS prob
    FROM ({logos}) AS l JOIN ({WORDS_SQL}) AS w USING (image_id) WHERE iou > 0.6::DOUBLE"""


FUSED_PAIRS_SQL = f"""
SELECT det_id, word_id, epoch, image_id, iou, class, prob FROM ({logo_word_pairs_sql(stored_logos_sql(FINITE_DETECTIONS_SQL))})
"""


def merged_marks_sql(logos: str, id_column: str) -> str:
    """Build a query that merges logo-word pairs, logos and OCR words per image."""
    return f"""
    WITH logos AS MATERIALIZED (SELECT *, {id_column}::BIGINT AS entry FROM ({logos})),
         pairs AS ({logo_word_pairs_sql("FROM logos")}),
         listed AS (
            SELECT image_id, 'pair' AS source, entry, word_id, x1, y1, x2, y2, class, prob, conf FROM pairs
            UNION ALL SELECT image_id, 'logo', entry, NULL, x1, y1, x2, y2, class_name, conf, conf FROM logos)
    SELECT * EXCLUDE (conf) FROM listed WHERE image_id IN (SELECT image_id FROM pairs)
    QUALIFY 1 = row_number() OVER (PARTITION BY image_id, x1, y1, x2, y2
                                   ORDER BY source DESC, conf DESC, entry, word_id)
    UNION ALL SELECT * EXCLUDE (conf) FROM listed WHERE image_id NOT IN (SELECT image_id FROM pairs)
    UNION ALL SELECT image_id, 'ocr', word_id, word_id, x1, y1, x2, y2, text, conf_ocr
              FROM ({WORDS_SQL}) WHERE image_id NOT IN (SELECT image_id FROM pairs)"""


DETECTED_LOGOS_SQL = merged_marks_sql(CONFIDENT_LOGOS_SQL, "rank")

NEWEST_MARKS_SQL = merged_marks_sql(
    stored_logos_sql(
        f"""
        FROM ({SUPPRESSED_DETECTIONS_SQL})
        JOIN (SELECT image_id, max(epoch) AS epoch FROM detections GROUP BY image_id) USING (image_id, epoch)"""
    ),
    "det_id",
)

BRAND_EXPOSURE_SQL = f"""
SELECT make_timestamp(epoch_us(added_at))::DATE AS day, regexp_replace(class_name, '_[^_]*$', '') AS brand,
       count(*) AS n_marks, count(*) FILTER (source = 'pair') AS n_with_text, count(DISTINCT m.image_id) AS n_images,
       avg(prob) AS mean_prob, avg((m.x2 - m.x1) * (m.y2 - m.y1) / width / height) AS mean_area_share
FROM ({DETECTED_LOGOS_SQL}) AS m JOIN images USING (image_id)
JOIN ({CONFIDENT_LOGOS_SQL}) AS l ON l.image_id = m.image_id AND l.rank = m.entry
WHERE source != 'ocr' GROUP BY ALL
"""
