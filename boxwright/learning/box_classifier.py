"""Box classification using multinomial logistic regression on colour, texture and shape features."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_set,
    get,
    lit,
    sort_array,
)

from boxwright.imaging.colour import swatch_responses, to_unit_range
from boxwright.imaging.rows import Row
from boxwright.operators.annotations import group_annotations
from boxwright.operators.pictures import map_pictures, join_picture_metadata
from boxwright.sinks.store import Version

_BOXES_PER_TASK_ROW = 1024


def box_features(
    files_df: DataFrame, images_df: DataFrame, boxes_df: DataFrame
) -> DataFrame:
    """Extract ``features`` for each valid box whose image is readable and matches the size in the catalogue."""
    catalogue_df = images_df.selectExpr(
        "image_id", "path", "split", "array(height, width) AS declared_shape"
    )
    grouped_df = (
        group_annotations(boxes_df, images_df, _BOXES_PER_TASK_ROW)
        .filter("n_boxes > 0")
        .join(catalogue_df, "image_id")
    )
    schema = "ann_id bigint, label bigint, features array<double>"
    input_cols = ["boxes", "declared_shape"]
    return map_pictures(
        join_picture_metadata(files_df, grouped_df),
        _extract_box_features,
        schema,
        ["image_id", "split"],
        input_cols,
    )


def _extract_box_features(pixels: np.ndarray | None, row: Row) -> Iterator[Row]:
    if pixels is None or list(pixels.shape[:2]) != row["declared_shape"]:
        return
    for box in row["boxes"]:
        patch = to_unit_range(
            pixels[
                int(box["y1"]) : math.ceil(box["y2"]),
                int(box["x1"]) : math.ceil(box["x2"]),
            ]
        )
        # The median is robust to partial occlusion by another object.
        colour = np.median(patch.reshape(-1, 3), axis=0)
        n_edges_y, n_edges_x = (
            np.count_nonzero(abs(np.diff(patch, axis=axis)) > 0.03) for axis in (0, 1)
        )
        edge_orientation = (n_edges_x - n_edges_y) / patch.size
        log_aspect_ratio = math.log(patch.shape[0] / patch.shape[1])
        features = [
            *colour,
            edge_orientation,
            log_aspect_ratio,
            *swatch_responses(colour[:, None]).ravel(),
        ]
        yield {
            "ann_id": box["ann_id"],
            "label": box["label"],
            "features": np.array(features, float),
        }


@dataclass(frozen=True)
class BoxClassifier:
    """A fitted logistic regression model and the mapping from its class indices to labels."""

    regression: LogisticRegressionModel
    labels: list[int]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "BoxClassifier | None":
        """Fit a classifier on the ``features`` and ``label`` columns; return ``None`` if there are no examples."""
        labels = train_df.agg(sort_array(collect_set("label"))).first()[0]
        if not labels:
            return None
        label_index = array_position(lit(labels), col("label")) - 1
        indexed_df = train_df.select(
            array_to_vector("features").alias("features"), label_index.alias("target")
        )
        estimator = LogisticRegression(
            family="multinomial", labelCol="target", regParam=0.01, maxIter=20, tol=1e-3
        )
        return cls(estimator.fit(indexed_df), labels)

    def save(self, version: Version) -> None:
        self.regression.save(version.path("regression"))
        version.write(
            {"labels": version.spark.range(1).select(lit(self.labels).alias("labels"))}
        )

    @classmethod
    def load(cls, version: Version) -> "BoxClassifier":
        return cls(
            LogisticRegressionModel.load(version.path("regression")),
            version.read("labels").first().labels,
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``predicted_label`` and its ``confidence``."""
        scored_df = self.regression.transform(
            features_df.withColumn("features", array_to_vector("features"))
        )
        return scored_df.select(
            *(name for name in features_df.columns if name != "features"),
            get(lit(self.labels), col("prediction").cast("int"))
            .cast("bigint")
            .alias("predicted_label"),
            array_max(vector_to_array("probability")).alias("confidence"),
        )
