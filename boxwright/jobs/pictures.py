"""Image processing jobs.

Jobs that produce pixel data return summary statistics; the underlying operators return the pixel data itself.
The optional ``source`` argument is a directory of image files or the output of ``store_pictures``, and overrides
the ``image_files`` table.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from boxwright.imaging.resample import BORDERS, INTERPOLATIONS
from boxwright.imaging.rows import MAGNITUDES_OUTPUT, MEANS_OUTPUT
from boxwright.operators import overlays, pictures, scoring
from boxwright.operators.anchors import Geometry
from boxwright.operators.annotations import filter_by_images
from boxwright.operators.batching import BatchSettings
from boxwright.operators.fusion import (
    RESULT_COLUMNS,
    logos_from_resized,
    merge_logos_and_words,
)
from boxwright.operators.matching import MatchSettings, Trial
from boxwright.operators.models import colour_model
from boxwright.operators.overlays import ViewSettings
from boxwright.operators.precision import evaluate
from boxwright.operators.resizing import SideLimits
from boxwright.operators.scoring import Model
from boxwright.operators.training_set import InputBatches
from boxwright.plans.workspace import materialize
from boxwright.sinks.buckets import Buckets
from boxwright.sinks.store import get_output_store
from boxwright.sources.files import read_headers
from boxwright.sources.formats import DatasetFiles, load_picture_dataset
from boxwright.sources.tables import Tables


def store_pictures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Write the image files bucketed by path to avoid downstream shuffles, and return each file's checksum."""
    files_df = Tables(spark, data_dir, source).image_files
    version = get_output_store(spark, output, "pictures").draft()
    version.write(
        {"pictures": files_df}, buckets={"pictures": Buckets.like(files_df, "path")}
    ).publish()
    summary_exprs = (
        "bigint(length(content)) AS n_bytes",
        "sha2(content, 256) AS content_sha256",
    )
    return version.read("pictures").selectExpr("path", "modified_at", *summary_exprs)


def read_images(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Decode each image file and hash its pixels, flagging unreadable files."""
    return pictures.read_images(
        Tables(spark, data_dir, source).picture_files(), pictures.DIGEST
    ).drop("problem")


def image_metadata(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    jpeg: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Write and return the dimensions in each PNG (and optionally JPEG) header, validated against the catalogue.

    If ``folder`` is set, the files under it are used instead of ``image_files``, and only their headers are read.
    """
    tables = Tables(spark, data_dir)
    files_df = read_headers(spark, folder) if folder else tables.image_files
    sizes_df = pictures.compare_with_catalogue(
        pictures.read_header_sizes(files_df, jpeg), tables.images
    )
    return (
        get_output_store(spark, output, "picture-sizes")
        .replace({"sizes": sizes_df})
        .read("sizes")
    )


def preprocess_images(
    spark: SparkSession,
    data_dir: str,
    sides: SideLimits = SideLimits(),
    source: str | None = None,
) -> DataFrame:
    """Normalise and resize every image, in both normalisation modes."""
    return pictures.preprocess_images(
        Tables(spark, data_dir, source).picture_files(),
        sides=sides,
        outlet=MAGNITUDES_OUTPUT,
    )


def warp_images(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Apply each image's affine augmentation to its pixels, for every interpolation and border mode."""
    tables = Tables(spark, data_dir, source)
    augmentations_df = pictures.with_paths(tables.augmentations, tables.images)
    return pictures.warp_images(
        tables.image_files,
        augmentations_df,
        INTERPOLATIONS,
        BORDERS,
        outlet=MEANS_OUTPUT,
    )


def adjust_colors(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Apply each image's contrast, brightness, hue and saturation settings to its pixels."""
    tables = Tables(spark, data_dir, source)
    augmentations_df = pictures.with_paths(tables.augmentations, tables.images)
    return pictures.adjust_colors(tables.image_files, augmentations_df, MEANS_OUTPUT)


def prepare_training_inputs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: BatchSettings = BatchSettings(),
    sides: SideLimits = SideLimits(),
) -> DataFrame:
    """Build one epoch of padded input tensors from the training images, and write the list of unreadable files."""
    tables = Tables(spark, data_dir)
    inputs = InputBatches.of(
        tables.split("train"), tables.image_files, tables.augmentations, batches, sides
    )
    get_output_store(spark, output, "training-inputs").replace(
        {"unreadable": inputs.unreadable()}
    )
    return inputs.per_slot()


def score_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model | None = None,
    source: str | None = None,
) -> DataFrame:
    """Score every file with a model (default: the colour model); write its output and record unreadable files."""
    tables = Tables(spark, data_dir, source)
    model = model or colour_model(tables.model_definition())
    results = {"scored": scoring.score_images(tables.picture_files(), model)}
    version = get_output_store(spark, output, "scores").replace(
        results, divide_by=["readable"]
    )
    return scoring.model_outputs(version.read("scored"), "path")


def detect_logos_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Run inference on image files; write and return the merged logos and OCR words, and record unreadable files.

    A logo's ``entry`` is its rank. The default model detects each class at most once, so it uses the label instead.
    """
    tables = Tables(spark, data_dir)
    model, entry_col = (
        (model, "rank") if model else (colour_model(tables.model_definition()), "label")
    )
    catalogue_df = tables.images.select("path", "image_id")
    scored_df = materialize(
        scoring.score_images(tables.picture_files(), model).join(
            catalogue_df, "path", "left"
        )
    )
    logos_df = logos_from_resized(
        scoring.ranked_detections(scored_df.filter("image_id IS NOT NULL"), model),
        tables.class_map,
    )
    merged_df = merge_logos_and_words(
        logos_df,
        filter_by_images(tables.ocr_words, scored_df.filter("readable")),
        entry_col,
    )
    unreadable_df = scored_df.filter("NOT readable").select(
        "image_id", "path", "problem"
    )
    results = {"logos": merged_df.select(*RESULT_COLUMNS), "unreadable": unreadable_df}
    return get_output_store(spark, output, "logos").replace(results).read("logos")


def evaluate_model_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model | None = None,
    settings: MatchSettings = MatchSettings(),
    sides: SideLimits | None = None,
    save_pictures: bool = False,
    source: str | None = None,
) -> DataFrame:
    """Compute per-class average precision for a model (default: the colour model) on the validation image files.

    Writes the report, the list of images with a missing or unreadable file and, optionally, the rendered overlays.
    """
    tables = Tables(spark, data_dir, source)
    model = model or colour_model(tables.model_definition())
    model = (
        replace(model, geometry=replace(model.geometry, sides=sides))
        if sides
        else model
    )
    images_df = tables.split("val").select("image_id", "path")
    scored_df = materialize(
        scoring.score_images(
            pictures.join_picture_metadata(tables.image_files, images_df),
            model,
            ["image_id"],
        )
    )
    trial = scoring.model_trial(
        scored_df, model, tables.annotations, tables.class_map, settings
    )
    report_df = evaluate(trial).withColumn(
        "n_images", scored_df.selectExpr("count_if(readable)").scalar()
    )
    skipped_df = images_df.join(scored_df, "image_id", "left").filter(
        "readable IS NOT TRUE"
    )
    results = {
        "report": report_df,
        "skipped": skipped_df.selectExpr(
            *images_df.columns, "coalesce(problem, 'missing') problem"
        ),
    }
    if save_pictures:
        overlay_trial = replace(
            trial, detections=trial.detections.withColumnRenamed("run", "epoch")
        ).with_runs("epoch", [0])
        rendered_df = overlays.render_overlays(
            tables.image_files, images_df, overlay_trial
        )
        results["pictures"] = rendered_df.filter("readable").drop("readable", "epoch")
    stored_df = (
        get_output_store(spark, output, "model-evaluation")
        .replace(results)
        .read("report")
    )
    return stored_df.selectExpr(
        "label", "class_name", "n_images", "* EXCEPT (run, label, class_name, n_images)"
    )


def render_overlays(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Write and return every image overlaid with its ground-truth boxes and each epoch's detections."""
    tables = Tables(spark, data_dir, source)
    trial = Trial.of_stored(tables.detections, tables.annotations, tables.class_map)
    rendered_df = overlays.render_overlays(
        tables.image_files, tables.images_with_files(), trial
    )
    return _write_renderings(rendered_df, output).select(
        "epoch",
        "image_id",
        "width",
        "height",
        "n_truth",
        "n_detections",
        "captions",
        "png",
    )


def render_anchor_coverage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    geometry: Geometry = Geometry(),
) -> DataFrame:
    """Write and return every image with its boxes drawn in green if they have a positive anchor, otherwise in red."""
    tables = Tables(spark, data_dir)
    images_df = tables.images_with_files()
    rendered_df = overlays.render_anchor_coverage(
        tables.image_files, images_df, tables.annotations, geometry
    )
    return _write_renderings(rendered_df, output).select(
        "image_id", "n_training", "n_idle", "png"
    )


def render_dataset_coverage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dataset: str | None = None,
    layout: str = "csv",
    files: DatasetFiles = DatasetFiles(),
    geometry: Geometry = Geometry(),
) -> DataFrame:
    """Run ``render_anchor_coverage`` on the valid boxes of a dataset stored with its images.

    ``dataset`` is the output of ``ingest_picture_dataset``; the dataset is ingested first if it does not exist yet.
    """
    store = get_output_store(spark, dataset, "picture-dataset")
    images_df, files_df, annotations_df = load_picture_dataset(
        Tables(spark, data_dir), store, layout, files
    ).for_operators()
    rendered_df = overlays.render_anchor_coverage(
        files_df, images_df, materialize(annotations_df), geometry
    )
    split_expr = "left(image_id, length(image_id) - length(path) - 1) AS split"
    return _write_renderings(rendered_df, output).selectExpr(
        split_expr, "path", "n_training", "n_idle", "png"
    )


def render_training_views(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    geometry: Geometry = Geometry(),
    show: ViewSettings = ViewSettings(),
) -> DataFrame:
    """Write and return every augmented, resized image overlaid with its transformed boxes and positive anchors."""
    tables = Tables(spark, data_dir)
    input_dfs = (
        tables.image_files,
        tables.images,
        tables.annotations,
        tables.augmentations,
    )
    stored_df = _write_renderings(
        overlays.render_training_views(*input_dfs, geometry, show), output
    )
    return stored_df.select(
        "image_id", "width", "height", "n_boxes", "n_training", "n_positive", "png"
    )


def _write_renderings(rendered_df: DataFrame, output: str | None) -> DataFrame:
    """Write the rendered images partitioned by ``readable``, and return the readable rows."""
    version = get_output_store(rendered_df.sparkSession, output, "overlays").replace(
        {"overlays": rendered_df}, ["readable"]
    )
    return version.read("overlays").filter("readable")
