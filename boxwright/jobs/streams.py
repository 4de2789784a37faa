"""Streaming jobs that replay the stored tables in several batches, stopping and restarting between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxwright.operators.models import colour_model
from boxwright.plans.workspace import new_temp_path, materialize
from boxwright.sources.csv_format import get_accepted_classes, parse_class_file
from boxwright.sources.tables import Tables
from boxwright.streaming.fusion import (
    find_skewed_cells,
    keep_results_current,
    pair_logos_and_words,
)
from boxwright.streaming.ingestion import ingest_lines, score_files
from boxwright.streaming.monitoring import count_logos, track_precision_and_recall
from boxwright.streaming.replay import replay


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate annotation lines as they arrive, and return the final per-image index."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_temp_path(spark, "csv-stream")
    classes_df = materialize(
        get_accepted_classes(parse_class_file(tables.class_file()))
    )
    job = partial(ingest_lines, classes=classes_df, folder=output_dir)
    return replay({"lines": tables.csv_lines}, job, output_dir).read("index")


def stream_score_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score image files as they arrive, and return the processing log."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_temp_path(spark, "score-stream")
    job = partial(
        score_files, model=colour_model(tables.model_definition()), folder=output_dir
    )
    return (
        replay({"files": tables.image_files}, job, output_dir)
        .read("log")
        .drop("problem")
    )


def stream_logo_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count high-confidence detections per hour, epoch and class, handling duplicate and late rows."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_temp_path(spark, "count-stream")
    job = partial(count_logos, class_map=tables.class_map, folder=output_dir)
    return replay({"detections": tables.detections}, job, output_dir).read("counts")


def stream_evaluation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track precision and recall per epoch and class as detections arrive."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_temp_path(spark, "evaluation-stream")
    job = partial(
        track_precision_and_recall,
        annotations=tables.annotations,
        class_map=tables.class_map,
        folder=output_dir,
    )
    return replay({"detections": tables.detections}, job, output_dir).read("figures")


def stream_fuse_ocr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the logo and OCR word streams, pairing events that occur within an hour of each other."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_temp_path(spark, "pair-stream")
    # The full input is already stored, so the skewed cells are known up front and no other cell needs salting.
    skewed_cells = find_skewed_cells(
        tables.detections, tables.ocr_words, tables.class_map
    )
    job = partial(
        pair_logos_and_words,
        class_map=tables.class_map,
        folder=output_dir,
        lanes=1,
        piles=skewed_cells,
    )
    return replay(
        {"detections": tables.detections, "ocr_words": tables.ocr_words},
        job,
        output_dir,
    ).read("pairs")


def stream_upsert_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each image's merged logos and OCR words as newer detections and late words arrive."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_temp_path(spark, "result-stream")
    job = partial(keep_results_current, class_map=tables.class_map, folder=output_dir)
    return replay(
        {"detections": tables.detections, "ocr_words": tables.ocr_words},
        job,
        output_dir,
    ).read("results")
