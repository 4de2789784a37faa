"""Evaluate stored detections against a loaded dataset that has its own image keys and class labels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from boxwright.functions.boxes import BOX
from boxwright.functions.sql import exprs, named
from boxwright.operators.annotations import filter_by_images
from boxwright.operators.coco_metrics import coco_metrics
from boxwright.operators.detections import filter_score_above, top_k_detections
from boxwright.operators.matching import MatchSettings, Trial
from boxwright.operators.pictures import sizes_by_path
from boxwright.plans.lookups import materialize_lookup
from boxwright.plans.workspace import materialize
from boxwright.sources.dataset import Dataset


@dataclass(frozen=True)
class DatasetTrial:
    """A dataset split aligned with a detector's output. Images are joined by path and classes by name.

    Attributes:
        detections: The detections for the split's images, using the detector's labels.
        truth: The split's ground truth, using the dataset's labels. ``image_id`` is null for images not in the catalogue.
        classes: The dataset's class map.
        translation: A mapping from detector ``label`` to dataset label (``own_label``) for the classes in both.
        epochs: All detector epochs, including those with no detections in this split.
    """

    detections: DataFrame
    truth: DataFrame
    classes: DataFrame
    translation: DataFrame
    epochs: DataFrame

    @classmethod
    def of(
        cls,
        dataset: Dataset,
        split: str,
        detections: DataFrame,
        catalogue: DataFrame,
        class_map: DataFrame,
    ) -> "DatasetTrial":
        """Align a dataset split with the detections.

        Duplicate paths resolve to the lowest image id. A label with several names uses the last one that is also in
        the dataset.
        """

        def filter_split(df: DataFrame) -> DataFrame:
            return df.filter(col("split") == split) if "split" in df.columns else df

        classes = filter_split(dataset.classes)
        classes = (
            classes
            if "line_no" in classes.columns
            else classes.withColumns(exprs(line_no="label"))
        )
        matched_classes = class_map.join(
            classes.groupBy("class_name").agg(*named(own_label="max(label)")),
            "class_name",
        )
        label_mapping = materialize_lookup(
            matched_classes.groupBy("label").agg(
                *named(own_label="max_by(own_label, line_no)")
            )
        )

        split_images = (
            filter_split(dataset.images).select("image_key", "path").distinct()
        )
        image_ids = materialize(
            split_images.join(sizes_by_path(catalogue), "path").select(
                "image_key", "image_id"
            )
        )
        optional_cols = [
            name for name in ("iscrowd", "area") if name in dataset.boxes.columns
        ]
        order_col = "box_no" if "box_no" in dataset.boxes.columns else "position"
        boxes = filter_split(dataset.boxes).selectExpr(
            "image_key", f"{order_col} AS ann_id", "label", *BOX, *optional_cols
        )
        # Deduplicate so that an image listed more than once contributes only one set of boxes.
        boxes = boxes.distinct() if "line_no" in dataset.boxes.columns else boxes
        ground_truth = materialize(
            boxes.join(image_ids, "image_key", "left").withColumns(
                BOX.cast("double").columns()
            )
        )
        return cls(
            filter_by_images(detections, image_ids),
            ground_truth,
            classes,
            label_mapping,
            detections.select("epoch").distinct(),
        )

    def trial(self, settings: MatchSettings = MatchSettings()) -> Trial:
        """Build a ``Trial`` for average precision. Top-k selection per image runs before unknown classes are dropped."""
        top_detections = top_k_detections(
            self.detections, settings.score_threshold, settings.max_detections
        ).drop("rank")
        ground_truth = self.truth.select("image_id", "ann_id", "label", *BOX)
        return Trial(
            self._translated(top_detections),
            ground_truth,
            self.classes,
            self.epochs,
            settings.iou_threshold,
        )

    def coco_figures(self, score_threshold: float = 0.05) -> DataFrame:
        """Compute the twelve COCO metrics per epoch. Requires a COCO dataset loaded for evaluation."""
        return coco_metrics(
            self._translated(self.detections),
            self.truth,
            self.classes,
            score_threshold,
            self.epochs,
        )

    def unknown_classes(self, score_threshold: float = 0.05) -> DataFrame:
        """Count the detections whose class is not in the dataset, per epoch and label."""
        unmatched = filter_score_above(self.detections, score_threshold).join(
            self.translation, "label", "left_anti"
        )
        return unmatched.groupBy("epoch", "label").agg(
            *named(n_detections="count(DISTINCT det_id)")
        )

    def _translated(self, detections: DataFrame) -> DataFrame:
        return (
            detections.join(self.translation, "label")
            .withColumn("label", col("own_label"))
            .drop("own_label")
        )
