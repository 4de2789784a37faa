"""Jobs that convert raw predictions or stored detections into labeled logos."""

from pyspark.sql import DataFrame, SparkSession

from boxwright.functions.boxes import BOX
from boxwright.operators import detections, exposure, fusion
from boxwright.operators.anchors import Geometry
from boxwright.operators.classes import filter_known_labels
from boxwright.operators.detections import DETECTION_COLUMNS, FilterSettings
from boxwright.operators.fusion import RESULT_COLUMNS, FusionSettings
from boxwright.sinks.store import get_output_store
from boxwright.sources.tables import Tables


def decode_boxes(
    spark: SparkSession, data_dir: str, geometry: Geometry = Geometry()
) -> DataFrame:
    """Decode each anchor's predicted box and clip it to the resized image."""
    tables = Tables(spark, data_dir)
    return detections.decode_boxes(tables.predictions, tables.images, geometry)


def best_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest class score and its label for each anchor."""
    return detections.select_best_class(Tables(spark, data_dir).predictions)


def filter_detections(
    spark: SparkSession,
    data_dir: str,
    settings: FilterSettings = FilterSettings(),
    geometry: Geometry = Geometry(),
) -> DataFrame:
    """Decode raw predictions, apply the score threshold and per-class NMS, and rank the detections per image."""
    tables = Tables(spark, data_dir)
    filtered = detections.filter_detections(
        tables.predictions, tables.images, settings, geometry
    )
    return filtered.select("image_id", "rank", "anchor_idx", "label", "score", *BOX)


def filter_detections_best_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final detections using each anchor's top-scoring label and class-agnostic NMS."""
    return filter_detections(spark, data_dir, FilterSettings(per_class=False))


def non_max_suppression(
    spark: SparkSession, data_dir: str, iou_threshold: float = 0.5
) -> DataFrame:
    """Deduplicate overlapping stored detections with non-maximum suppression (NMS)."""
    stored_detections = Tables(spark, data_dir).detections.select(*DETECTION_COLUMNS)
    return detections.non_max_suppression(
        stored_detections, iou_threshold=iou_threshold
    )


def top_k_detections(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` highest-scoring stored detections per epoch and image."""
    top_detections = detections.top_k_detections(
        Tables(spark, data_dir).detections, k=k
    )
    return top_detections.select(
        "det_id", "epoch", "image_id", "rank", "label", "score", *BOX
    )


def confident_logos(
    spark: SparkSession, data_dir: str, settings: FusionSettings = FusionSettings()
) -> DataFrame:
    """Return high-confidence logos with class names and integer pixel coordinates in the original image."""
    tables = Tables(spark, data_dir)
    logos = fusion.confident_logos(
        tables.predictions, tables.images, tables.class_map, settings
    )
    return logos.withColumns(BOX.cast("int").columns()).select(
        "image_id", "rank", "label", "class_name", "conf", *BOX
    )


def fuse_ocr(
    spark: SparkSession, data_dir: str, settings: FusionSettings = FusionSettings()
) -> DataFrame:
    """Join stored logos to overlapping OCR words and compute a fused class and confidence for each pair."""
    tables = Tables(spark, data_dir)
    logos = fusion.logos_from_stored(
        tables.detections.select(*DETECTION_COLUMNS), tables.class_map, settings
    )
    pairs = fusion.fuse_ocr(logos, tables.ocr_words, settings)
    return pairs.select(
        "det_id", "word_id", "epoch", "image_id", "iou", "class", "prob"
    )


def merge_logo_ocr(
    spark: SparkSession, data_dir: str, settings: FusionSettings = FusionSettings()
) -> DataFrame:
    """Merge the stored detections from each image's latest epoch with its OCR words into final brand marks."""
    tables = Tables(spark, data_dir)
    marks = fusion.get_latest_marks(
        tables.detections, tables.ocr_words, tables.class_map, settings
    )
    return marks.select(*RESULT_COLUMNS)


def detect_logos(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FusionSettings = FusionSettings(),
    geometry: Geometry = Geometry(),
) -> DataFrame:
    """Run the main inference job: write classified brand marks and skipped predictions, and return the marks."""
    tables = Tables(spark, data_dir)
    filtered, skipped = detections.filter_detections_with_skipped(
        tables.predictions, tables.images, settings.confident_only(), geometry
    )
    results = {
        "logos": _merge_detections_with_ocr(filtered, tables, settings).select(
            *RESULT_COLUMNS
        ),
        "skipped_predictions": skipped,
    }
    return get_output_store(spark, output, "logos").replace(results).read("logos")


def brand_exposure(
    spark: SparkSession, data_dir: str, settings: FusionSettings = FusionSettings()
) -> DataFrame:
    """Aggregate the count and size of brand marks by brand and the date the image was added."""
    tables = Tables(spark, data_dir)
    filtered = detections.filter_detections(
        tables.predictions, tables.images, settings.confident_only()
    )
    return exposure.brand_exposure(
        _merge_detections_with_ocr(filtered, tables, settings), tables.images
    )


def approx_class_reach(
    spark: SparkSession, data_dir: str, confidence: float = 0.5
) -> DataFrame:
    """Estimate daily and cumulative distinct image counts per class from high-confidence detections."""
    tables = Tables(spark, data_dir)
    confident_detections = detections.filter_score_above(tables.detections, confidence)
    return exposure.approx_class_reach(
        filter_known_labels(confident_detections, tables.class_map)
    )


def _merge_detections_with_ocr(
    filtered_detections: DataFrame, tables: Tables, settings: FusionSettings
) -> DataFrame:
    logos = fusion.logos_from_resized(filtered_detections, tables.class_map, settings)
    return fusion.merge_logos_and_words(logos, tables.ocr_words, "rank", settings)
