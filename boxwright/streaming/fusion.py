"""Streaming fusion of logo detections and OCR words from separate streams."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from boxwright.functions.boxes import BOX
from boxwright.functions.sql import ceil_div, double, exprs, named
from boxwright.operators.detections import DETECTION_COLUMNS
from boxwright.operators.fusion import (
    FusionSettings,
    logos_from_stored,
    get_latest_marks,
    usable_words,
    with_fused_class,
)
from boxwright.operators.overlap import OTHER_BOX
from boxwright.plans.limits import Limits
from boxwright.plans.lookups import materialize_lookup
from boxwright.plans.workspace import materialize
from boxwright.sinks.store import Journal, Store
from boxwright.streaming.histories import build_key_histories
from boxwright.streaming.outputs import (
    StreamJob,
    appended,
    journalled,
    newest_rows,
    stamped,
)
from boxwright.streaming.repeats import deduplicate_stream

_RESULT_SCHEMA = """image_id bigint, source string, entry bigint, word_id bigint,
              x1 double, y1 double, x2 double, y2 double, class string, prob double"""
_WORD_COLUMNS = ("image_id", "word_id", *BOX, "conf_ocr", "text")
_CELL_KEY_COLUMNS = ["image_id", "size_class", "cell_x", "cell_y"]
# Scale factor between size classes. A finer grid buffers more copies of each logo in the state store.
_SIZE_STEP = 16
# Used when the folder's persisted settings have no size step.
_FALLBACK_SIZE_STEP = 4
# Boxes of this size or larger share one size class and one cell, since their arithmetic may overflow.
_MAX_SIDE_LENGTH = 2.0**400


def pair_logos_and_words(
    detections: DataFrame,
    ocr_words: DataFrame,
    class_map: DataFrame,
    folder: str,
    settings: FusionSettings = FusionSettings(),
    max_gap: str = "1 hour",
    lateness: str | None = None,
    lanes: int = 4,
    piles: DataFrame | None = None,
) -> StreamJob:
    """Append overlapping logo-word pairs with event times at most ``max_gap`` apart to ``pairs``.

    The join is salted to handle skew. Each box is hashed to one of its own side's salt buckets and replicated across
    all of the other side's, so each pair matches on exactly one join key. ``piles``, from ``find_skewed_cells``, gives
    the bucket counts for known skewed cells; elsewhere logos use ``lanes`` buckets and words use one. Buffered rows
    cannot be rekeyed, so the first run persists both arguments in ``folder`` and later runs reuse those values.
    """
    if lanes < 1:
        raise ValueError("lanes must be at least 1")
    logos = deduplicate_stream(
        logos_from_stored(detections, class_map, settings),
        "det_id",
        "scored_at",
        lateness,
    )
    words = deduplicate_stream(usable_words(ocr_words), "word_id", "read_at", lateness)
    time_condition = f"read_at BETWEEN scored_at - INTERVAL {max_gap} AND scored_at + INTERVAL {max_gap}"
    pairs = _salted_join(
        logos, words, settings.iou_threshold, f"{folder}/lanes", lanes, piles
    )
    fused = with_fused_class(
        pairs.filter(f"{time_condition} AND {settings.is_pair}"), settings
    ).selectExpr(
        "det_id",
        "word_id",
        "epoch",
        "image_id",
        "iou",
        "class",
        "prob",
        "greatest(scored_at, read_at) AS paired_at",
    )
    return appended(fused, folder, "pairs")


def find_skewed_cells(
    detections: DataFrame,
    ocr_words: DataFrame,
    class_map: DataFrame,
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Find grid cells with too many rows for one join key in static data, such as a backlog.

    ``logo_lanes`` and ``word_lanes`` hold each side's salt bucket count, chosen so that a salted key has about
    ``Limits.join_partners`` rows per side.
    """
    logos = _explode_to_grid_cells(
        logos_from_stored(detections, class_map, settings), settings.iou_threshold
    )
    words = _explode_to_grid_cells(usable_words(ocr_words), min_iou=1)
    combined = logos.selectExpr(*_CELL_KEY_COLUMNS, "true AS is_logo").union(
        words.selectExpr(*_CELL_KEY_COLUMNS, "false AS is_logo")
    )
    count_exprs = {
        "logo_lanes": "count_if(is_logo)",
        "word_lanes": "count_if(NOT is_logo)",
    }
    bucket_exprs = {
        name: f"greatest(1, {ceil_div(count, Limits.of(combined).join_partners)})"
        for name, count in count_exprs.items()
    }
    return (
        combined.groupBy(*_CELL_KEY_COLUMNS)
        .agg(*named(**bucket_exprs))
        .filter("logo_lanes > 1 OR word_lanes > 1")
    )


def _salted_join(
    logos: DataFrame,
    words: DataFrame,
    min_iou: float,
    folder: str,
    lanes: int,
    piles: DataFrame | None,
) -> DataFrame:
    """Join logos and words on grid cell and salt, using the settings persisted in ``folder`` on the first run."""
    spark = logos.sparkSession
    skew_schema = (
        _explode_to_grid_cells(logos, min_iou)
        .select(*_CELL_KEY_COLUMNS, *named(logo_lanes="1L", word_lanes="1L"))
        .schema
    )
    config_tables = {
        "piles": spark.createDataFrame([], skew_schema) if piles is None else piles,
        "elsewhere": spark.range(1).select(
            *named(lanes=str(lanes), size_step=str(_SIZE_STEP))
        ),
    }
    config_store = Store(spark, folder).build_once(lambda: config_tables)
    piles, defaults = (
        materialize_lookup(config_store.read("piles")),
        config_store.read("elsewhere").first().asDict(),
    )
    lanes = defaults["lanes"]
    size_step = defaults.get("size_step", _FALLBACK_SIZE_STEP)
    logos, words = _explode_to_grid_cells(
        logos, min_iou, size_step
    ), _explode_to_grid_cells(words, 1, size_step).withColumnsRenamed(
        dict(zip(BOX, OTHER_BOX))
    )

    logo_buckets = f"greatest(logo_lanes, {lanes})"
    word_buckets = "coalesce(word_lanes, 1)"
    logo_salts = exprs(
        logo_lane=f"pmod(hash(det_id), {logo_buckets})",
        word_lane=f"explode(sequence(0, {word_buckets} - 1))",
    )
    word_salts = exprs(
        word_lane=f"pmod(hash(word_id), {word_buckets})",
        logo_lane=f"explode(sequence(0, {logo_buckets} - 1))",
    )
    logos, words = (
        df.join(piles, _CELL_KEY_COLUMNS, "left")
        .withColumns(salts)
        .drop("logo_lanes", "word_lanes")
        for df, salts in ((logos, logo_salts), (words, word_salts))
    )
    return logos.join(words, [*_CELL_KEY_COLUMNS, "logo_lane", "word_lane"])


def _explode_to_grid_cells(
    boxes: DataFrame, min_iou: float, size_step: int = _SIZE_STEP
) -> DataFrame:
    """Emit a row for each size class and grid cell where a box with an IoU of at least ``min_iou`` could be centred.

    A stream cannot be profiled in advance, so the grid is fixed: each size class spans a factor of ``size_step`` and
    has cells as large as its largest box. This distributes a dense image over many join keys. With ``min_iou=1``,
    each box maps only to its own size class and cell.
    """
    if min_iou <= 0:
        raise ValueError("pairing streams needs a positive iou_threshold")
    longest_side = f"(greatest({BOX.width}, {BOX.height}) + 1)"
    iou_literal = double(min_iou)
    max_size_class = round(math.log(_MAX_SIDE_LENGTH, size_step))
    first_class, last_class = (
        f"floor(least({max_size_class}, log({size_step}, {longest_side} {op} {iou_literal})))"
        for op in "*/"
    )
    result = boxes.filter(f"least({BOX.width}, {BOX.height}) > -1")
    result = result.withColumns(
        exprs(size_class=f"explode(sequence({first_class}, {last_class}))")
    )
    for name, centre, length in (
        ("cell_x", BOX.centre_x, BOX.width),
        ("cell_y", BOX.centre_y, BOX.height),
    ):
        max_offset = f"({length} + 1) * {double((1 - min_iou) / (2 * min_iou))}"
        first_cell, last_cell = (
            f"floor(({centre} {op} {max_offset}) / pow({size_step}, size_class + 1))"
            for op in "-+"
        )
        cells = f"IF(size_class = {max_size_class}, array(0L), sequence({first_cell}, {last_cell}))"
        result = result.withColumn(name, expr(f"explode({cells})"))
    return result


def keep_results_current(
    detections: DataFrame,
    ocr_words: DataFrame,
    class_map: DataFrame,
    folder: str,
    settings: FusionSettings = FusionSettings(),
    page_rows: int = 1024,
) -> StreamJob:
    """Maintain ``results``: each image's merged marks, from its latest epoch's detections and all its words.

    An image's words and confident detections are held in Spark's state store, in pages of about ``page_rows`` rows.
    Each micro-batch receives the pages of the affected images, recomputes them with the batch operators, and writes
    only their rows. No data is read for other images. ``page_rows`` must not change between runs in the same folder.
    """
    words = usable_words(ocr_words).select(*_WORD_COLUMNS)
    combined = detections.select(*DETECTION_COLUMNS).unionByName(
        words, allowMissingColumns=True
    )
    # Low-confidence detections are only needed to track each image's latest epoch.
    retain_condition = f"word_id IS NOT NULL OR score > {double(settings.confidence)}"
    item_expr = f"IF({retain_condition}, struct({', '.join(combined.drop('image_id').columns)}), NULL)"
    events = combined.select("image_id", *named(item=item_expr, version="epoch"))
    staging_writer, pages = build_key_histories(
        events, "image_id", f"{folder}/arrivals", page_rows
    )

    def recompute_marks(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        batch = materialize(batch)
        affected_images = batch.filter("page = 0").selectExpr(
            "image_id", "version AS epoch"
        )
        state_rows = batch.selectExpr("image_id", "inline(items)")
        history = materialize(
            state_rows.unionByName(affected_images, allowMissingColumns=True)
        )
        marks = get_latest_marks(
            history, history.filter("word_id IS NOT NULL"), class_map, settings
        ).select(*schema.names)
        return {
            "changes": stamped(marks, batch_id),
            "touched": stamped(affected_images.select("image_id"), batch_id),
        }

    journal = Journal(detections.sparkSession, f"{folder}/results")
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    read_results = partial(
        newest_rows, journal, "changes", schema, ["image_id"], "touched"
    )
    return StreamJob(
        [staging_writer],
        {"results": read_results},
        [journalled(pages, journal, recompute_marks).outputMode("update")],
    )
