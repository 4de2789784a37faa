"""Fusion of detected logos with OCR words from the same image.

A logos DataFrame has ``image_id``, ``class_name``, ``conf``, a box in whole pixels of the original image, and a
column that uniquely identifies each logo within its image, such as ``rank`` or ``det_id``.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from boxwright.functions.boxes import BOX
from boxwright.functions.sql import double, exprs, finite, literal, named, truncate
from boxwright.operators.anchors import Geometry
from boxwright.operators.classes import with_class_names
from boxwright.operators.detections import (
    DETECTION_COLUMNS,
    FilterSettings,
    filter_detections,
    non_max_suppression,
    filter_score_above,
)
from boxwright.operators.overlap import PAIR_IOU, find_dense_box_groups, spatial_join
from boxwright.operators.resizing import to_original_size
from boxwright.plans.ordered import top_per_group
from boxwright.plans.shaping import with_stage_boundary
from boxwright.plans.workspace import materialize

RESULT_COLUMNS = ("image_id", "source", "entry", "word_id", *BOX, "class", "prob")


@dataclass(frozen=True)
class FusionSettings:
    """Settings for matching logos to words and for classifying and scoring the resulting pairs.

    Attributes:
        confidence: The score a detection must exceed to count as a logo.
        iou_threshold: The IoU a logo and a word must exceed to be paired.
        mention: The class name substring that denotes a written brand name rather than a graphical logo.
        lead_weight: The weight of the primary confidence: the word's if it confirms a mention, otherwise the logo's.
        text_is_pattern: Whether to match a word's text as a regular expression. An invalid pattern, such as an
            unbalanced bracket, then fails the job.
    """

    confidence: float = 0.5
    iou_threshold: float = 0.6
    mention: str = "Mention"
    lead_weight: float = 0.8
    text_is_pattern: bool = False

    @property
    def is_pair(self) -> str:
        return f"{PAIR_IOU} > {double(self.iou_threshold)}"

    def confident_only(
        self, filter_settings: FilterSettings = FilterSettings()
    ) -> FilterSettings:
        """Return the filter settings with the score threshold raised to at least ``confidence``.

        A lower-scoring candidate cannot suppress or outrank a confident one, so it can be dropped before any shuffle.
        """
        return replace(
            filter_settings,
            score_threshold=max(filter_settings.score_threshold, self.confidence),
        )


def confident_logos(
    predictions: DataFrame,
    images: DataFrame,
    class_map: DataFrame,
    settings: FusionSettings = FusionSettings(),
    filter_settings: FilterSettings = FilterSettings(),
    geometry: Geometry = Geometry(),
) -> DataFrame:
    """Extract logos from raw network output, identified within each image by ``rank``."""
    detections = filter_detections(
        predictions, images, settings.confident_only(filter_settings), geometry
    )
    return logos_from_resized(detections, class_map, settings)


def logos_from_resized(
    detections: DataFrame,
    class_map: DataFrame,
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Extract logos from detections in resized-image coordinates. Requires a ``scale`` column."""
    # Rescaling can leave a coordinate just below an integer due to floating-point error, so snap before truncating.
    snapped = BOX.map(
        lambda coord: f"IF(abs({coord} - rint({coord})) <= 1e-9D, rint({coord}), {coord})"
    )
    return logos_from_stored(
        to_original_size(detections).withColumns(snapped.columns()), class_map, settings
    )


def logos_from_stored(
    detections: DataFrame,
    class_map: DataFrame,
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Extract logos from detections in original-image coordinates. Supports streaming; does not deduplicate."""
    named_logos = with_class_names(
        filter_score_above(detections, settings.confidence), class_map
    )
    return named_logos.withColumns(BOX.map(truncate).columns()).withColumnRenamed(
        "score", "conf"
    )


def usable_words(ocr_words: DataFrame) -> DataFrame:
    """Keep words with non-null text and a finite confidence and box. Supports streaming; does not deduplicate."""
    return ocr_words.filter(f"text IS NOT NULL AND {finite('conf_ocr', *BOX)}")


def _deduplicate_words(ocr_words: DataFrame) -> DataFrame:
    return (
        usable_words(ocr_words)
        .select("image_id", "word_id", *BOX, "conf_ocr", "text")
        .distinct()
    )


def _join_overlapping_words(
    logos: DataFrame, ocr_words: DataFrame, settings: FusionSettings, **options: object
) -> DataFrame:
    words = _deduplicate_words(ocr_words)
    dense_images = find_dense_box_groups(ocr_words)
    return spatial_join(
        logos,
        words,
        settings.is_pair,
        min_iou=settings.iou_threshold,
        crowds=dense_images,
        **options,
    )


def with_fused_class(
    pairs: DataFrame, settings: FusionSettings = FusionSettings()
) -> DataFrame:
    """Add ``iou``, ``class`` and ``prob`` to logo-word pairs.

    A word confirms a mention when its text occurs in the name of a mention class, ignoring case. The pair then
    keeps that class name. For any other pair, ``class`` combines the class name and the word's text.
    """
    mention = literal(settings.mention)
    regex_match = "regexp_like(class_name, concat('(?iu)', text))"
    substring_match = "contains(lower(class_name), lower(text))"
    is_confirmed = f"contains(class_name, {mention}) AND {regex_match if settings.text_is_pattern else substring_match}"
    lead_weight = double(settings.lead_weight)
    other_weight = double(round(1 - settings.lead_weight, 15))
    fused_exprs = {
        "iou": PAIR_IOU,
        "class": f"IF({is_confirmed}, class_name, concat(class_name, '/', text, '_', {mention}))",
        "prob": f"IF({is_confirmed}, {other_weight} * conf + {lead_weight} * conf_ocr / 100, {lead_weight} * conf + {other_weight} * conf_ocr / 100)",
    }
    return pairs.withColumns(exprs(**fused_exprs))


def fuse_ocr(
    logos: DataFrame, ocr_words: DataFrame, settings: FusionSettings = FusionSettings()
) -> DataFrame:
    """Return every logo-word pair above the IoU threshold, with its ``iou``, ``class`` and ``prob``."""
    return with_fused_class(
        _join_overlapping_words(logos.distinct(), ocr_words, settings), settings
    )


def merge_logos_and_words(
    logos: DataFrame,
    ocr_words: DataFrame,
    id_column: str,
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Return each image's final marks, with ``RESULT_COLUMNS`` and the logo's original ``class_name``.

    An image with at least one logo-word pair keeps one mark per distinct logo box, preferring pairs to unmatched
    logos, and drops unmatched words. An image with no pairs keeps all its logos and words; a word's ``prob`` stays
    on the OCR service's 0-100 scale. Logos are ranked by descending confidence, then by ``id_column``.
    """
    logos = logos.select(
        "image_id",
        col(id_column).cast("bigint").alias("entry"),
        "class_name",
        "conf",
        *BOX,
    )
    keep_first_word = partial(
        top_per_group, keys=["image_id", "entry"], order=["word_id IS NULL", "word_id"]
    )
    first_pairs = _join_overlapping_words(
        logos, ocr_words, settings, keep_unpaired=True, then=keep_first_word
    )
    mark_exprs = {
        "source": "IF(word_id IS NULL, 'logo', 'pair')",
        "class": "IF(word_id IS NULL, class_name, class)",
        "prob": "IF(word_id IS NULL, conf, prob)",
    }
    fused = with_fused_class(first_pairs, settings).withColumns(exprs(**mark_exprs))
    marks = materialize(fused.select(*RESULT_COLUMNS, "class_name", "conf"))

    paired_images = with_stage_boundary(
        marks.filter("source = 'pair'")
        .selectExpr("image_id", "true AS has_pair")
        .distinct()
    )
    dedup_keys = ["image_id", *BOX, "IF(has_pair, NULL, entry)"]
    dedup_order = ["word_id IS NULL", "-conf", "entry"]
    deduplicated = top_per_group(
        marks.join(paired_images, "image_id", "left"), dedup_keys, dedup_order
    )
    unmatched_words = _deduplicate_words(
        ocr_words.join(paired_images, "image_id", "left_anti")
    ).selectExpr(
        "image_id",
        "'ocr' AS source",
        "word_id AS entry",
        "word_id",
        *BOX,
        "text AS class",
        "conf_ocr AS prob",
    )
    return deduplicated.select(*RESULT_COLUMNS, "class_name").unionByName(
        unmatched_words, allowMissingColumns=True
    )


def get_latest_marks(
    detections: DataFrame,
    ocr_words: DataFrame,
    class_map: DataFrame,
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Apply NMS to the stored detections from each image's latest epoch and merge them with its OCR words."""
    latest_epochs = with_stage_boundary(
        detections.groupBy("image_id").agg(*named(epoch="max(epoch)"))
    )
    # Filtering before NMS is safe because a low-confidence detection cannot suppress a confident one.
    confident = filter_score_above(detections, settings.confidence).select(
        *DETECTION_COLUMNS
    )
    latest_detections = materialize(
        confident.join(latest_epochs, ["image_id", "epoch"], "left_semi")
    )
    logos = logos_from_stored(
        non_max_suppression(latest_detections, settings.confidence), class_map, settings
    )
    return merge_logos_and_words(logos, ocr_words, "det_id", settings)


def normalize_probabilities(marks: DataFrame) -> DataFrame:
    """Rescale the ``prob`` of unmatched words from 0-100 to the 0-1 range used by all other marks."""
    return marks.withColumns(exprs(prob="IF(source = 'ocr', prob / 100, prob)"))
