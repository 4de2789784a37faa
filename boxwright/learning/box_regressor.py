"""Per-class bounding box regression to correct a detector's localisation bias."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from boxwright.functions.boxes import BOX, Box
from boxwright.functions.sql import double, named
from boxwright.operators.anchors import OFFSETS
from boxwright.operators.overlap import OTHER_BOX

_SIDE_LENGTHS = (f"({BOX.width} + 1)", f"({BOX.height} + 1)") * 2


def fit(train_df: DataFrame, prior_weight: float = 5) -> DataFrame:
    """Fit the model and return it as a table of mean corner offsets per ``label``, normalised by box side length.

    ``train_df`` holds detections with their ground-truth box in ``other_x1`` to ``other_y2``. The output row with a
    null label is the global mean. Each class is shrunk towards it with a pseudo-count of ``prior_weight``, which is
    equivalent to ridge regression on the class, solved in a single aggregation.
    """
    errors = (
        f"({actual} - {predicted}) / {side}"
        for actual, predicted, side in zip(OTHER_BOX, BOX, _SIDE_LENGTHS)
    )
    sum_exprs = {offset: f"sum({error})" for offset, error in zip(OFFSETS, errors)}
    class_sums_df = train_df.groupBy("label").agg(*named(n="count(*)", **sum_exprs))
    global_offsets_df = class_sums_df.agg(
        *named(**{offset: f"sum({offset}) / sum(n)" for offset in OFFSETS})
    )
    weight = double(prior_weight)
    smoothed_cols = named(
        **{
            offset: f"({offset} + {weight} * overall.{offset}) / (n + {weight})"
            for offset in OFFSETS
        }
    )
    class_offsets_df = class_sums_df.withColumn(
        "overall", global_offsets_df.select(struct(*OFFSETS)).scalar()
    ).select("label", *smoothed_cols)
    return class_offsets_df.unionByName(global_offsets_df, allowMissingColumns=True)


def predict(detections_df: DataFrame, model: DataFrame) -> DataFrame:
    """Apply the per-class offsets to each box, falling back to the global offsets for unseen classes."""
    global_offsets = model.filter("label IS NULL").select(struct(*OFFSETS)).scalar()
    deltas = (
        f"coalesce({offset}, overall.{offset}, 0D) * {side}"
        for offset, side in zip(OFFSETS, _SIDE_LENGTHS)
    )
    corrected_box = Box(*(f"{corner} + {delta}" for corner, delta in zip(BOX, deltas)))
    joined_df = detections_df.join(model, "label", "left").withColumn(
        "overall", global_offsets
    )
    return joined_df.withColumns(corrected_box.columns()).select(*detections_df.columns)
