"""Matching of detections to ground truth to identify true and false positives.

Each detection is matched to the highest-IoU ground-truth box with the same image and label, with no fallback if that
box is already taken. The usual matching loop therefore reduces to two rankings: the best box per detection, then the
best detection per box.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from boxwright.functions.boxes import BOX
from boxwright.functions.sql import double, exprs, literal, named
from boxwright.operators.classes import filter_known_labels
from boxwright.operators.detections import top_k_detections
from boxwright.operators.overlap import match_best_overlap
from boxwright.operators.resizing import to_original_size
from boxwright.plans.ordered import over


@dataclass(frozen=True)
class MatchSettings:
    """Settings for selecting detections and matching them to ground truth.

    Attributes:
        iou_threshold: Minimum IoU for a true positive.
        score_threshold: The score a detection must exceed to be evaluated.
        max_detections: Maximum number of detections evaluated per image.
    """

    iou_threshold: float = 0.5
    score_threshold: float = 0.05
    max_detections: int = 100

    def __post_init__(self) -> None:
        if not 0 < self.iou_threshold <= 1:
            raise ValueError("iou_threshold must be above 0 and at most 1")


@dataclass(frozen=True)
class Trial:
    """An evaluation of detections against ground-truth boxes.

    Attributes:
        detections: ``image_id``, ``det_id``, ``label``, ``score``, the box and the columns of ``runs``.
        truth: ``image_id``, ``ann_id``, ``label`` and the box.
        class_map: The classes to report on.
        runs: One row per independently evaluated set of detections, such as an epoch.
        iou_threshold: Minimum IoU for a true positive.
    """

    detections: DataFrame
    truth: DataFrame
    class_map: DataFrame
    runs: DataFrame
    iou_threshold: float = 0.5

    @classmethod
    def of_stored(
        cls,
        detections: DataFrame,
        annotations: DataFrame,
        class_map: DataFrame,
        settings: MatchSettings = MatchSettings(),
    ) -> "Trial":
        """Build a trial from stored detections, with one run per epoch."""
        top_detections = top_k_detections(
            detections, settings.score_threshold, settings.max_detections
        ).drop("rank")
        epochs = detections.select("epoch").distinct()
        ground_truth = ground_truth_boxes(annotations, class_map)
        return cls(
            filter_known_labels(top_detections, class_map),
            ground_truth,
            class_map,
            epochs,
            settings.iou_threshold,
        )

    @classmethod
    def of_filtered(
        cls,
        filtered: DataFrame,
        annotations: DataFrame,
        class_map: DataFrame,
        settings: MatchSettings = MatchSettings(),
    ) -> "Trial":
        """Build a single-run trial from the output of ``filter_detections``, with ``run`` set to 0."""
        top_detections = filtered.filter(
            f"rank <= {settings.max_detections} AND score > {double(settings.score_threshold)}"
        )
        detections = (
            to_original_size(top_detections)
            .withColumns(exprs(run="0", det_id="rank"))
            .drop("rank")
        )
        runs = filtered.sparkSession.sql("SELECT 0 AS run")
        ground_truth = ground_truth_boxes(annotations, class_map)
        return cls(
            filter_known_labels(detections, class_map),
            ground_truth,
            class_map,
            runs,
            settings.iou_threshold,
        )

    def with_runs(self, column: str, values: Sequence[int]) -> "Trial":
        """Return a copy with one run per given value of ``column``, including values with no detections."""
        return replace(
            self,
            runs=self.runs.sparkSession.sql(
                f"SELECT explode({literal(values)}) AS {column}"
            ),
        )

    @property
    def class_keys(self) -> list[str]:
        """The key columns that identify one class in one run."""
        return [*self.runs.columns, "label"]

    def truth_counts(self) -> DataFrame:
        """Return the box count ``n_truth`` for each label present in the ground truth."""
        return self.truth.groupBy("label").agg(*named(n_truth="count(*)"))

    def matches(self, report_from: float | None = None) -> DataFrame:
        """Add ``is_tp`` and the best match (``ann_id``, ``iou``, ``other_x1`` to ``other_y2``) to each detection.

        Matches with an IoU below ``report_from``, which defaults to the threshold, are null: they cannot be true
        positives, and excluding them keeps the join selective. ``rival_iou`` is the highest IoU of any higher-scoring
        detection matched to the same box, so ``is_true_positive`` can also evaluate the row at stricter thresholds.
        """
        run_keys = self.runs.columns
        min_iou = (
            self.iou_threshold
            if report_from is None
            else min(report_from, self.iou_threshold)
        )
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        preceding_window = over(
            ["image_id", "ann_id", *run_keys], ["-score", "det_id"], frame
        )

        def flag_true_positives(best_matches: DataFrame) -> DataFrame:
            with_preceding_iou = best_matches.withColumns(
                exprs(rival_iou=f"max(iou) {preceding_window}")
            )
            return with_preceding_iou.withColumns(
                exprs(is_tp=is_true_positive(double(self.iou_threshold)))
            )

        return match_best_overlap(
            self.detections,
            self.truth,
            ["det_id", *run_keys],
            min_iou,
            same_label=True,
            then=flag_true_positives,
        )

    def explained_matches(self) -> DataFrame:
        """Return ``matches`` with no IoU cutoff.

        A detection that overlaps no box of its image and label is matched to the lowest ``ann_id``, if any, at IoU 0.
        """
        first_ids = self.truth.groupBy("image_id", "label").agg(
            *named(first_id="min(ann_id)")
        )
        fallback_cols = exprs(
            ann_id="coalesce(ann_id, first_id)",
            iou="IF(first_id IS NULL, NULL, coalesce(iou, 0D))",
        )
        matched = (
            self.matches(report_from=0)
            .join(first_ids, ["image_id", "label"], "left")
            .withColumns(fallback_cols)
        )
        return matched.select(
            "det_id",
            *self.runs.columns,
            "image_id",
            "label",
            "score",
            "ann_id",
            "iou",
            "is_tp",
        )


def ground_truth_boxes(annotations: DataFrame, class_map: DataFrame) -> DataFrame:
    """Return the annotations used for evaluation: finite boxes of known classes, regardless of flags or bounds."""
    return filter_known_labels(annotations.filter(BOX.is_finite), class_map).select(
        "image_id", "ann_id", "label", *BOX
    )


def is_true_positive(threshold: str) -> str:
    """Build a SQL predicate for ``Trial.matches`` rows that are the first to match their box at this IoU threshold."""
    return (
        f"(coalesce(iou, 0D) >= {threshold} AND coalesce(rival_iou, 0D) < {threshold})"
    )
