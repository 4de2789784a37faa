"""Streaming metrics for monitoring a detector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from boxwright.functions.sql import exprs, named
from boxwright.operators.annotations import filter_by_images
from boxwright.operators.classes import with_class_names, filter_known_labels
from boxwright.operators.detections import filter_score_above
from boxwright.operators.matching import ground_truth_boxes
from boxwright.operators.overlap import match_best_overlap, find_skewed_images
from boxwright.plans.lookups import materialize_lookup
from boxwright.plans.workspace import materialize
from boxwright.sinks.store import Journal, Store
from boxwright.streaming.outputs import StreamJob, journalled, relayed, upserted
from boxwright.streaming.repeats import deduplicate_stream

_METRICS_SCHEMA = """epoch int, label bigint, n_detections bigint, n_found bigint, n_truth bigint,
              precision double, recall double"""
_MATCHES_SCHEMA = "epoch int, label bigint, ann_id bigint, n_detections bigint"


def count_logos(
    detections: DataFrame,
    class_map: DataFrame,
    folder: str,
    confidence: float = 0.5,
    window: str = "1 hour",
    lateness: str | None = None,
) -> StreamJob:
    """Maintain ``counts``: the number and mean score of confident detections per time window, epoch and class."""
    confident = with_class_names(filter_score_above(detections, confidence), class_map)
    deduplicated = deduplicate_stream(confident, "det_id", "scored_at", lateness)
    grouped = deduplicated.groupBy(
        F.window("scored_at", window), "epoch", "label", "class_name"
    )
    counts = grouped.agg(*named(n_detections="count(*)", mean_score="avg(score)"))
    flattened = counts.selectExpr("window.start AS window_start", "* EXCEPT (window)")
    return upserted(flattened, folder, "counts", ["window_start", "epoch", "label"])


def track_precision_and_recall(
    detections: DataFrame,
    annotations: DataFrame,
    class_map: DataFrame,
    folder: str,
    confidence: float = 0.5,
    iou_threshold: float = 0.5,
    lateness: str | None = None,
) -> StreamJob:
    """Maintain ``figures``: the precision and recall of confident detections per epoch and class.

    The first run persists the ground-truth boxes and their counts in ``folder``, and all later metrics use that
    snapshot. Each micro-batch is matched against the ground truth for its own images, and a matched box counts once
    per epoch. Spark's state store holds the counts and the matched boxes, so past detections are never reread.
    """
    spark = detections.sparkSession
    truth_boxes = ground_truth_boxes(annotations, class_map)

    def build_truth_tables() -> dict[str, DataFrame]:
        sorted_boxes = truth_boxes.repartitionByRange(
            "image_id", "ann_id"
        ).sortWithinPartitions("image_id")
        return {
            "boxes": sorted_boxes,
            "counts": truth_boxes.groupBy("label").agg(*named(n_truth="count(*)")),
        }

    truth_store = Store(spark, f"{folder}/truth").build_once(build_truth_tables)

    def match_batch(batch: DataFrame) -> DataFrame:
        # The batch is counted and then joined, but a stateful stream's batch must be read only once.
        batch = materialize(batch)
        # When image ids increase over time, this range filter lets the scan skip most files.
        in_range = col("image_id").between(
            *batch.selectExpr("min(image_id)", "max(image_id)").first()
        )
        candidates = filter_by_images(
            truth_store.read("boxes").filter(in_range),
            materialize_lookup(batch.select("image_id").distinct()),
        )
        best_matches = match_best_overlap(
            batch,
            candidates,
            ["det_id"],
            iou_threshold,
            same_label=True,
            busy=find_skewed_images(batch),
        )
        return best_matches.groupBy("epoch", "label", "ann_id").agg(
            *named(n_detections="count(*)")
        )

    def compute_metrics(totals: DataFrame, _: int) -> dict[str, DataFrame]:
        counts = totals.join(truth_store.read("counts"), "label", "left").fillna(0)
        metric_exprs = exprs(
            precision="n_found / n_detections", recall="try_divide(n_found, n_truth)"
        )
        return {"figures": counts.withColumns(metric_exprs)}

    confident = filter_known_labels(
        filter_score_above(detections, confidence), class_map
    )
    deduplicated = deduplicate_stream(confident, "det_id", "scored_at", lateness)
    match_writer, matches = relayed(
        deduplicated,
        f"{folder}/findings",
        match_batch,
        StructType.fromDDL(_MATCHES_SCHEMA),
    )
    distinct_matches = (
        matches.filter("ann_id IS NOT NULL").drop("n_detections").dropDuplicates()
    )
    combined = matches.drop("ann_id").unionByName(
        distinct_matches, allowMissingColumns=True
    )
    totals = combined.groupBy("epoch", "label").agg(
        *named(n_detections="sum(n_detections)", n_found="count(ann_id)")
    )
    journal = Journal(spark, f"{folder}/evaluation")
    metrics_writer = journalled(totals, journal, compute_metrics).outputMode("complete")
    return StreamJob(
        [match_writer],
        {"figures": lambda: journal.read_last("figures", _METRICS_SCHEMA)},
        [metrics_writer],
    )
