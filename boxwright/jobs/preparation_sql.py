"""DuckDB reference queries over the standard tables for the preparation jobs. Written for clarity, not for scale."""


def finite(*columns: str) -> str:
    """Build a SQL predicate that is true if no column is null, NaN or infinite."""
    return (
        "coalesce("
        + " AND ".join(f"isfinite({column})" for column in columns)
        + ", false)"
    )


def iou(a: str, b: str, edge: int = 1) -> str:
    """Build the IoU expression for boxes with column prefixes ``a`` and ``b``, adding ``edge`` to each side length."""
    overlap_width = f"(least({a}x2, {b}x2) - greatest({a}x1, {b}x1) + {edge})"
    overlap_height = f"(least({a}y2, {b}y2) - greatest({a}y1, {b}y1) + {edge})"
    area_sum = " + ".join(
        f"({prefix}x2 - {prefix}x1 + {edge}) * ({prefix}y2 - {prefix}y1 + {edge})"
        for prefix in (a, b)
    )
    return f"CASE WHEN {overlap_width} > 0 AND {overlap_height} > 0 THEN {overlap_width} * {overlap_height} / ({area_sum} - {overlap_width} * {overlap_height}) ELSE 0 END"


FINITE_BOX = finite("x1", "y1", "x2", "y2")

CLASS_NAMES_SQL = "SELECT label, arg_max(class_name, line_no) AS class_name FROM class_map GROUP BY label"

RESIZED_IMAGES_SQL = """
SELECT *, round_even(height * scale, 0)::INT AS resized_height, round_even(width * scale, 0)::INT AS resized_width
FROM (SELECT *, least(800 / least(width, height), 1333 / greatest(width, height))::DOUBLE AS scale
      FROM images WHERE width > 0 AND height > 0)
"""

BOX_STATUS_SQL = f"""
SELECT ann_id, image_id, status, count(*) FILTER (status = 'valid') OVER (PARTITION BY image_id) AS n_valid
FROM (SELECT ann_id, image_id,
             CASE WHEN label IS NULL OR NOT {FINITE_BOX} THEN 'incomplete'
                  WHEN NOT coalesce(width > 0 AND height > 0, false) THEN 'no_size'
                  WHEN x2 <= x1 OR y2 <= y1 THEN 'empty'
                  WHEN x1 < 0 OR y1 < 0 OR x2 > width OR y2 > height THEN 'outside'
                  ELSE 'valid' END AS status
      FROM annotations LEFT JOIN images USING (image_id))
"""

VALID_BOXES_SQL = f"""
SELECT * FROM annotations WHERE ann_id IN (SELECT ann_id FROM ({BOX_STATUS_SQL}) WHERE status = 'valid')
"""

UNFLAGGED_BOXES_SQL = f"""
SELECT ann_id, image_id, label, x1, y1, x2, y2 FROM annotations
WHERE label IS NOT NULL AND {FINITE_BOX} AND x2 - x1 >= 1 AND y2 - y1 >= 1
  AND truncated IS NOT TRUE AND difficult IS NOT TRUE AND iscrowd IS NOT TRUE
"""

GROUPED_ANNOTATIONS_SQL = f"""
SELECT image_id, count(ann_id) AS n_boxes, count(DISTINCT label) AS n_labels,
       coalesce(list(struct_pack(ann_id, label, x1, y1, x2, y2) ORDER BY ann_id) FILTER (ann_id IS NOT NULL), [])
           AS boxes
FROM images LEFT JOIN (SELECT * FROM annotations WHERE label IS NOT NULL AND {FINITE_BOX}) USING (image_id)
GROUP BY image_id
"""

DATASET_SUMMARY_SQL = f"""
WITH splits AS (SELECT split, count(*) AS split_images FROM images WHERE split IS NOT NULL GROUP BY split),
     boxes AS (SELECT split, label, image_id FROM annotations JOIN images USING (image_id))
SELECT split, label, class_name, count(image_id) AS n_boxes, count(DISTINCT image_id) AS n_images, split_images,
       (split_images + 7) // 8 AS split_batches, (SELECT max(label) + 1 FROM class_map) AS n_classes
FROM (SELECT * FROM splits, ({CLASS_NAMES_SQL})) LEFT JOIN boxes USING (split, label)
GROUP BY split, label, class_name, split_images
"""


def _resized_boxes_sql(boxes: str) -> str:
    return f"""
    SELECT ann_id, image_id, label, scale, resized_height, resized_width,
           x1 * scale AS x1, y1 * scale AS y1, x2 * scale AS x2, y2 * scale AS y2
    FROM (SELECT * FROM ({boxes}) WHERE {FINITE_BOX}) JOIN ({RESIZED_IMAGES_SQL}) USING (image_id)"""


RESCALED_BOXES_SQL = (
    f"SELECT * EXCLUDE (label) FROM ({_resized_boxes_sql('FROM annotations')})"
)
TRAINING_BOXES_SQL = _resized_boxes_sql(VALID_BOXES_SQL)

TRANSFORM_MATRICES_SQL = f"""
WITH factors AS (
    SELECT image_id, width, height, shift_x, shift_y, cos(rotation) AS c, sin(rotation) AS s,
           zoom_x * IF(flip_x, -1, 1) AS xx, -sin(shear) * zoom_y * IF(flip_y, -1, 1) AS xy,
           cos(shear) * zoom_y * IF(flip_y, -1, 1) AS yy
    FROM augmentations JOIN images USING (image_id)
    WHERE width > 0 AND height > 0 AND {finite("rotation", "shift_x", "shift_y", "shear", "zoom_x", "zoom_y")})
SELECT image_id,
       c * xx AS m00, c * xy - s * yy AS m01,
       (c * shift_x - s * shift_y) * width + width / 2 - m00 * width / 2 - m01 * height / 2 AS m02,
       s * xx AS m10, s * xy + c * yy AS m11,
       (s * shift_x + c * shift_y) * height + height / 2 - m10 * width / 2 - m11 * height / 2 AS m12
FROM factors
"""

TRANSFORMED_BOXES_SQL = f"""
WITH corners AS (SELECT ann_id, image_id, label, unnest([x1, x1, x2, x2]) AS x, unnest([y1, y2, y1, y2]) AS y
                 FROM ({VALID_BOXES_SQL})),
     moved AS (SELECT ann_id, image_id, label,
                      coalesce(m00 * x + m01 * y + m02, x) AS new_x, coalesce(m10 * x + m11 * y + m12, y) AS new_y
               FROM corners LEFT JOIN ({TRANSFORM_MATRICES_SQL}) USING (image_id))
SELECT ann_id, image_id, label, min(new_x) AS x1, min(new_y) AS y1, max(new_x) AS x2, max(new_y) AS y2
FROM moved GROUP BY ALL
"""


def _batch_plan_sql(batch_size: int, order: str) -> str:
    return f"""
    WITH placed AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY {order}) - 1 AS place
                    FROM ({RESIZED_IMAGES_SQL}) WHERE split IS NOT NULL),
         seats AS (SELECT split, n, unnest(range((n + {batch_size} - 1) // {batch_size} * {batch_size})) AS seat
                   FROM (SELECT split, count(*) AS n FROM placed GROUP BY split))
    SELECT seats.split, seat // {batch_size} AS batch_id, (seat % {batch_size})::INT AS slot, image_id, seat >= n AS is_wrap,
           resized_height AS height, resized_width AS width,
           max(resized_height) OVER batch AS pad_height, max(resized_width) OVER batch AS pad_width
    FROM seats JOIN placed ON placed.split = seats.split AND place = seat % n
    WINDOW batch AS (PARTITION BY seats.split, seat // {batch_size})"""


_BATCH_ORDERINGS = {"ratio": "width / height, image_id", "none": "image_id"}

BATCH_PLAN_SQL = _batch_plan_sql(8, _BATCH_ORDERINGS["ratio"])

PADDING_WASTE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{ordering}' AS ordering, {batch_size} AS batch_size, count(DISTINCT batch_id) AS n_batches,
           sum(height * width)::BIGINT AS image_pixels, sum(pad_height * pad_width)::BIGINT AS padded_pixels,
           (padded_pixels - image_pixels) / padded_pixels AS waste
    FROM ({_batch_plan_sql(batch_size, order)}) WHERE split = 'train' GROUP BY split"""
    for ordering, order in _BATCH_ORDERINGS.items()
    for batch_size in (2, 8, 32)
)


def anchor_grids_sql(
    shapes_sql: str, size_in_strides: int = 4, ratios: tuple[float, ...] = (0.5, 1, 2)
) -> str:
    """Build a query with one row per level, template and (``grid_height``, ``grid_width``) pair in ``shapes_sql``."""
    anchors_per_cell = 3 * len(ratios)
    return f"""
    WITH levels AS (
        SELECT grid_height, grid_width, level::INT AS level, 1 << level AS stride,
               ceil(grid_height / stride)::BIGINT AS n_rows, ceil(grid_width / stride)::BIGINT AS n_cols
        FROM (SELECT DISTINCT grid_height, grid_width FROM ({shapes_sql})), range(3, 8) AS pyramid(level)),
    numbered AS (
        SELECT *, {anchors_per_cell} AS per_cell, ({anchors_per_cell} * (sum(n_rows * n_cols)
                  OVER (PARTITION BY grid_height, grid_width ORDER BY level) - n_rows * n_cols))::BIGINT AS level_start
        FROM levels)
    SELECT numbered.*, template::INT AS template, {list(ratios)}[template // 3 + 1]::DOUBLE AS ratio,
           {size_in_strides} * stride * pow(2, template % 3 / 3)::FLOAT::DOUBLE / sqrt(ratio) AS w, w * ratio AS h
    FROM numbered, range({anchors_per_cell}) AS templates(template)"""


ANCHOR_COLUMNS = """
    (c + 0.5)::DOUBLE * stride AS centre_x, (r + 0.5)::DOUBLE * stride AS centre_y,
    centre_x - w / 2 AS ax1, centre_y - h / 2 AS ay1, centre_x + w / 2 AS ax2, centre_y + h / 2 AS ay2
"""
_ANCHOR_INDEX = "level_start + (r * n_cols + c) * per_cell + template AS anchor_idx"


def with_image_grid_sql(query: str) -> str:
    """Wrap ``query`` to add anchor grid dimensions equal to each image's resized dimensions."""
    return f"SELECT *, resized_height AS grid_height, resized_width AS grid_width FROM ({query})"


ALL_ANCHORS_SQL = f"""
SELECT grid_height, grid_width, level, template, {_ANCHOR_INDEX}, {ANCHOR_COLUMNS}
FROM (SELECT *, unnest(range(n_cols)) AS c
      FROM (SELECT *, unnest(range(n_rows)) AS r FROM ({anchor_grids_sql(with_image_grid_sql(RESIZED_IMAGES_SQL))})))
"""

ANCHOR_SUMMARY_SQL = f"""
SELECT grid_height AS height, grid_width AS width, level, template, count(*) AS n_anchors,
       min(anchor_idx) AS first_idx, max(anchor_idx) AS last_idx,
       min(ax1) AS x1, min(ay1) AS y1, max(ax2) AS x2, max(ay2) AS y2
FROM ({ALL_ANCHORS_SQL}) GROUP BY ALL
"""


def _best_boxes_sql(boxes: str, keys: str, **grid_options: object) -> str:
    """Build a query for each anchor's best-matching box with IoU > 0.4, among overlapping pairs of comparable area."""
    return f"""
    WITH boxes AS ({boxes}),
         in_rows AS (
            SELECT *, unnest(range(greatest(0, floor((y1 - h / 2) / stride) - 2)::BIGINT,
                                   least(n_rows, ceil((y2 + h / 2) / stride) + 2)::BIGINT)) AS r
            FROM boxes JOIN ({anchor_grids_sql("FROM boxes", **grid_options)}) USING (grid_height, grid_width)
            WHERE (x2 - x1 + 1) * (y2 - y1 + 1) / ((w + 1) * (h + 1)) BETWEEN 0.3 AND 3),
         in_cells AS (
            SELECT *, unnest(range(greatest(0, floor((x1 - w / 2) / stride) - 2)::BIGINT,
                                   least(n_cols, ceil((x2 + w / 2) / stride) + 2)::BIGINT)) AS c
            FROM in_rows)
    SELECT * FROM (SELECT *, {iou("a", "")} AS iou FROM (SELECT *, {_ANCHOR_INDEX}, {ANCHOR_COLUMNS} FROM in_cells))
    WHERE iou > 0.4::DOUBLE QUALIFY row_number() OVER (PARTITION BY {keys}, anchor_idx ORDER BY iou DESC, ann_id) = 1"""


_CENTRE_IN_IMAGE = "centre_x < resized_width AND centre_y < resized_height"

ANCHOR_BALANCE_SQL = f"""
WITH totals AS (
        SELECT grid_height, grid_width, count(*) AS n_anchors,
               count(*) FILTER (centre_x >= grid_width OR centre_y >= grid_height) AS n_outside
        FROM ({ALL_ANCHORS_SQL}) GROUP BY ALL),
     matched AS (SELECT image_id, iou FROM ({_best_boxes_sql(with_image_grid_sql(TRAINING_BOXES_SQL), "image_id")}) WHERE {_CENTRE_IN_IMAGE})
SELECT image_id, n_anchors, n_outside, count(*) FILTER (iou >= 0.5) AS n_positive,
       count(*) FILTER (iou < 0.5) AS n_ignored, n_anchors - n_outside - count(iou) AS n_background
FROM (SELECT image_id, coalesce(n_anchors, 0) AS n_anchors, coalesce(n_outside, 0) AS n_outside
      FROM ({with_image_grid_sql(RESIZED_IMAGES_SQL)}) LEFT JOIN totals USING (grid_height, grid_width))
LEFT JOIN matched USING (image_id) GROUP BY image_id, n_anchors, n_outside
"""


def _coverage_sql(**grid_options: object) -> str:
    boxes_sql = with_image_grid_sql(
        _resized_boxes_sql("FROM annotations WHERE label IS NOT NULL")
    )
    return f"""
    SELECT ann_id, image_id, label, count(iou) AS n_positive, count(iou) > 0 AS trains
    FROM ({boxes_sql})
    LEFT JOIN (SELECT ann_id, iou FROM ({_best_boxes_sql(boxes_sql, "image_id", **grid_options)}) WHERE iou >= 0.5) USING (ann_id)
    GROUP BY ALL"""


ANCHOR_COVERAGE_SQL = _coverage_sql()

COVERAGE_BY_SETTING_SQL = " UNION ALL ".join(
    f"""
    SELECT '{setting}' AS setting, label, count(*) AS n_boxes, count(*) FILTER (trains) AS n_training,
           sum(n_positive)::BIGINT AS n_positive
    FROM ({_coverage_sql(**grid_options)}) GROUP BY label"""
    for setting, grid_options in {
        "default": {},
        "small": {"size_in_strides": 2},
        "wide": {"ratios": (0.25, 0.5, 1, 2)},
    }.items()
)

_BATCHED_BOXES = f"""
SELECT batch_id, slot, pad_height AS grid_height, pad_width AS grid_width, resized.*
FROM ({_resized_boxes_sql(TRANSFORMED_BOXES_SQL)}) AS resized JOIN ({BATCH_PLAN_SQL}) USING (image_id) WHERE split = 'train'
"""

TRAINING_TARGETS_SQL = f"""
SELECT batch_id, slot, anchor_idx, image_id, IF(iou >= 0.5, 1, -1) AS state, ann_id, iou,
       IF(state = 1, label, NULL) AS label,
       IF(state = 1, (x1 - ax1) / w / 0.2, NULL) AS dx1, IF(state = 1, (y1 - ay1) / h / 0.2, NULL) AS dy1,
       IF(state = 1, (x2 - ax2) / w / 0.2, NULL) AS dx2, IF(state = 1, (y2 - ay2) / h / 0.2, NULL) AS dy2
FROM ({_best_boxes_sql(_BATCHED_BOXES, "batch_id, slot")}) WHERE {_CENTRE_IN_IMAGE}
"""
