"""Resumable pipeline that runs ingestion, preparation and inference from a single entry point."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from boxwright.functions.boxes import BOX
from boxwright.operators.anchors import Geometry
from boxwright.operators.annotations import filter_by_images
from boxwright.operators.assignment import POSITIVE, IouThresholds, assign_anchors
from boxwright.operators.detections import FilterSettings
from boxwright.operators.fusion import (
    RESULT_COLUMNS,
    FusionSettings,
    confident_logos,
    merge_logos_and_words,
)
from boxwright.sinks.store import Store, Version
from boxwright.sources.csv_format import load_csv_dataset

# Result tables of each stage, in execution order. Ingest also stores images, classes and rejects.
RESULT_TABLES = {
    "ingest": ("boxes", "declarations"),
    "prepare": ("positive_anchors",),
    "infer": ("logos",),
}


@dataclass(frozen=True)
class StageInputs:
    """Input tables for the stages. Training runs separately between stages; ``predictions`` is the model's output."""

    csv_lines: DataFrame
    class_file: DataFrame
    images: DataFrame
    predictions: DataFrame
    class_map: DataFrame
    ocr_words: DataFrame


@dataclass(frozen=True)
class StageSettings:
    """Settings for all stages. Completed stages are reused as is, so changing settings requires a new output folder."""

    strict: bool = False
    geometry: Geometry = Geometry()
    overlaps: IouThresholds = IouThresholds()
    filtering: FilterSettings = FilterSettings()
    fusion: FusionSettings = FusionSettings()


def run_stages(
    inputs: StageInputs,
    folder: str,
    settings: StageSettings = StageSettings(),
    on_progress: Callable[[str, str], None] = lambda stage, event: None,
) -> dict[str, Version]:
    """Run every stage that has no published output in ``folder``, and return the output of all stages.

    For each stage, ``on_progress`` is called with either ``"reused"``, or ``"written"`` followed by ``"done"``. A run
    interrupted between those two events leaves the stage incomplete, and the next run rewrites it.
    """

    def run_stage(
        name: str, build_tables: Callable[[], Mapping[str, DataFrame]]
    ) -> Version:
        store = Store(inputs.images.sparkSession, f"{folder}/{name}")
        if published_version := store.current():
            on_progress(name, "reused")
            return published_version
        version = store.draft().write(build_tables(), divide_by=["split"])
        on_progress(name, "written")
        version.publish()
        on_progress(name, "done")
        return version

    ingest_output = run_stage("ingest", lambda: _ingest(inputs, settings))
    prepare_output = run_stage(
        "prepare",
        lambda: {"positive_anchors": _prepare(ingest_output, inputs, settings)},
    )
    infer_output = run_stage(
        "infer", lambda: {"logos": _infer(ingest_output, inputs, settings)}
    )
    return {"ingest": ingest_output, "prepare": prepare_output, "infer": infer_output}


def _ingest(inputs: StageInputs, settings: StageSettings) -> dict[str, DataFrame]:
    return load_csv_dataset(
        inputs.csv_lines, inputs.class_file, strict=settings.strict
    ).tables()


def _prepare(
    ingest_output: Version, inputs: StageInputs, settings: StageSettings
) -> DataFrame:
    train_boxes = (
        ingest_output.read("boxes")
        .filter("split = 'train'")
        .withColumns(BOX.cast("double").columns())
    )
    boxes = train_boxes.selectExpr(
        "image_key AS path", "box_no AS ann_id", "label", *BOX
    )
    annotations = boxes.join(inputs.images.select("path", "image_id"), "path")
    positive_only_thresholds = IouThresholds(
        settings.overlaps.positive, settings.overlaps.positive
    )
    assignments = assign_anchors(
        annotations, inputs.images, settings.geometry, positive_only_thresholds
    )
    return assignments.filter(f"state = {POSITIVE}").withColumnRenamed(
        "ann_id", "box_no"
    )


def _infer(
    ingest_output: Version, inputs: StageInputs, settings: StageSettings
) -> DataFrame:
    val_images = inputs.images.join(
        ingest_output.read("images").filter("split = 'val'"), "path", "left_semi"
    )
    logos = confident_logos(
        inputs.predictions,
        val_images,
        inputs.class_map,
        settings.fusion,
        settings.filtering,
        settings.geometry,
    )
    words = filter_by_images(inputs.ocr_words, val_images)
    return merge_logos_and_words(logos, words, "rank", settings.fusion).select(
        *RESULT_COLUMNS
    )
