"""Load the v3, v4 and challenge2018 editions of the Open Images dataset.

Annotation files are passed as rows of ``file``, ``line_no``, ``edition``, ``kind`` and ``line``. ``kind`` is the split
name, or ``val_ids`` for the challenge's list of held-out images. Metadata files are passed as documents named
``<edition>/classes.csv``, ``<edition>/hierarchy.json`` and, if only some classes are trainable,
``<edition>/trainable.txt``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from boxwright.filesystem import Location
from boxwright.functions.sql import exprs, literal, named
from boxwright.functions.text import parse_csv_fields, extract, is_blank, parse_number
from boxwright.operators.annotations import split_by_ids
from boxwright.operators.pictures import sizes_by_path
from boxwright.operators.resizing import HAS_SIZE
from boxwright.plans.ordered import over
from boxwright.plans.shaping import with_columns_once, with_stage_boundary
from boxwright.plans.workspace import materialize
from boxwright.sources.dataset import (
    BOX_COLUMNS,
    IMAGE_COLUMNS,
    REJECT_COLUMNS,
    Dataset,
)
from boxwright.sources.files import split_into_lines, read_documents, read_lines

CHALLENGE_EDITION = "challenge2018"

# File layout of each edition's official download.
PUBLISHED_FILES = {
    "v3": {
        "classes.csv": "2017_11/class-descriptions.csv",
        "trainable.txt": "2017_11/classes-bbox-trainable.txt",
        "hierarchy.json": "2017_11/bbox_labels_600_hierarchy.json",
        "train": "2017_11/train/annotations-human-bbox.csv",
        "validation": "2017_11/validation/annotations-human-bbox.csv",
    },
    "v4": {
        "classes.csv": "2018_04/class-descriptions-boxable.csv",
        "hierarchy.json": "2018_04/bbox_labels_600_hierarchy.json",
        "train": "2018_04/train/train-annotations-bbox.csv",
        "validation": "2018_04/validation/validation-annotations-bbox.csv",
    },
    CHALLENGE_EDITION: {
        "classes.csv": "challenge2018/challenge-2018-class-descriptions-500.csv",
        "hierarchy.json": "challenge2018/bbox_labels_500_hierarchy.json",
        "train": "challenge2018/challenge-2018-train-annotations-bbox.csv",
        "val_ids": "challenge2018/challenge-2018-image-ids-valset-od.csv",
    },
}

_METADATA_FILES = ("classes.csv", "trainable.txt", "hierarchy.json")
_CSV_FILE_KINDS = ("train", "validation", "val_ids")
# CSV field index of each box coordinate. Coordinates are normalized by the image width or height.
_COORDINATE_FIELD_INDEXES = {"x_min": 4, "x_max": 5, "y_min": 6, "y_max": 7}
_IS_ERROR_EXPR = f"""(reason IN ('too_few_fields', 'malformed_edge', 'x_order', 'y_order')
                 OR (reason = 'no_image_size' AND edition = '{CHALLENGE_EDITION}'))"""


def select_edition_documents(documents: DataFrame, file_name: str) -> DataFrame:
    """Select ``edition`` and ``content`` of every document named ``<edition>/<file_name>``."""
    return documents.filter(col("path").endswith(f"/{file_name}")).select(
        *named(edition=extract("path", "([^/]+)/[^/]+$")), "content"
    )


def parse_classes(documents: DataFrame) -> DataFrame:
    """Parse each edition's classes into ``label`` (in file order), ``code`` and ``class_name`` (quotes removed)."""

    def get_non_blank_lines(file_name: str) -> DataFrame:
        return split_into_lines(select_edition_documents(documents, file_name)).filter(
            f"NOT {is_blank('line')}"
        )

    unquoted_name_expr = f"""translate(get(fields, 1), {literal("\"'`")}, '')"""
    descriptions = with_columns_once(
        get_non_blank_lines("classes.csv"), fields=parse_csv_fields("line")
    ).select(
        "edition", "line_no", *named(code="fields[0]", class_name=unquoted_name_expr)
    )
    deduplicated_names = descriptions.groupBy("edition", "code").agg(
        *named(class_name="max_by(class_name, line_no)")
    )
    trainable = (
        get_non_blank_lines("trainable.txt")
        .withColumnRenamed("line", "code")
        .join(deduplicated_names, ["edition", "code"], "left")
    )
    trainable_by_default = descriptions.join(
        select_edition_documents(documents, "trainable.txt"), "edition", "left_anti"
    )
    label_expr = f"row_number() {over(['edition'], ['line_no'])} - 1L AS label"
    return trainable_by_default.unionByName(trainable).selectExpr(
        "edition", label_expr, "code", "class_name"
    )


def load_open_images(
    lines: DataFrame,
    documents: DataFrame,
    images: DataFrame,
    editions: Sequence[str],
    image_path_template: str = "data/images/%2$s.jpg",
    strict: bool = False,
) -> Dataset:
    """Load the given editions, adding ``edition`` to all tables and the image ``width`` and ``height`` to boxes.

    Coordinates are normalized, so image sizes are joined from the ``images`` catalog. The join key is the path built
    from ``image_path_template`` with the line's kind (``%1$s``) and image key (``%2$s``). Boxes are dropped if their
    class is unknown, their image has no size, or rounding to pixels leaves them empty. In the challenge edition, a
    missing size is an error. Only images with boxes are returned.
    """
    classes = materialize(
        parse_classes(documents).filter(col("edition").isin(*editions))
    )
    data_lines = lines.filter(col("edition").isin(*editions)).filter(
        f"line_no > 1 AND NOT {is_blank('line')}"
    )
    records = with_columns_once(
        data_lines, fields=parse_csv_fields("line")
    ).withColumns(exprs(image_key="fields[0]"))

    coord_exprs = {
        coord: parse_number(f"get(fields, {index})")
        for coord, index in _COORDINATE_FIELD_INDEXES.items()
    }
    path_expr = f"format_string({literal(image_path_template)}, kind, image_key)"
    reason_expr = f"""CASE WHEN n_fields <= {max(_COORDINATE_FIELD_INDEXES.values())} THEN 'too_few_fields'
                      WHEN {" OR ".join(f"{coord} IS NULL" for coord in coord_exprs)} THEN 'malformed_edge'
                      WHEN x_max <= x_min THEN 'x_order'
                      WHEN y_max <= y_min THEN 'y_order'
                      WHEN label IS NULL THEN 'unknown_class'
                      WHEN NOT {HAS_SIZE} THEN 'no_image_size'
                      WHEN rint(x1) = rint(x2) OR rint(y1) = rint(y2) THEN 'lost_in_rounding' END"""
    boxes = (
        records.filter("kind != 'val_ids'")
        .withColumns(
            exprs(
                n_fields="size(fields)",
                code="get(fields, 2)",
                path=path_expr,
                **coord_exprs,
            )
        )
        .join(
            classes.groupBy("edition", "code").agg(*named(label="max(label)")),
            ["edition", "code"],
            "left",
        )
        .join(
            with_stage_boundary(sizes_by_path(images).drop("image_id")), "path", "left"
        )
        .withColumns(
            exprs(
                x1="x_min * width",
                y1="y_min * height",
                x2="x_max * width",
                y2="y_max * height",
            )
        )
        .withColumns(exprs(reason=reason_expr, split="kind", position="line_no"))
    )
    if CHALLENGE_EDITION in editions:
        validation_ids = records.filter(
            f"kind = 'val_ids' AND edition = '{CHALLENGE_EDITION}'"
        ).select("edition", "image_key")
        boxes = split_by_ids(boxes, validation_ids, "validation")
    raw_expr = "IF(reason IS NULL, NULL, line) AS raw"
    checked_boxes = materialize(
        boxes.selectExpr(
            "edition", *BOX_COLUMNS, "path", "width", "height", "reason", raw_expr
        )
    )

    valid_boxes = checked_boxes.filter("reason IS NULL")
    return Dataset(
        images=valid_boxes.select("edition", *IMAGE_COLUMNS).distinct(),
        boxes=valid_boxes.select("edition", *BOX_COLUMNS, "width", "height"),
        classes=classes,
        rejects=checked_boxes.filter(_IS_ERROR_EXPR).select(*REJECT_COLUMNS),
        dropped=checked_boxes.filter(f"NOT {_IS_ERROR_EXPR}").select(*REJECT_COLUMNS),
    ).checked(strict)


def _resolve_file_patterns(
    spark: SparkSession, folder: str, edition: str, default_patterns: Mapping[str, str]
) -> dict[str, str]:
    """Resolve a glob pattern for each file role, preferring the default and falling back to the published path."""
    root = Location(spark, folder)
    resolved_patterns = {}
    for role, pattern in [
        *PUBLISHED_FILES.get(edition, {}).items(),
        *default_patterns.items(),
    ]:
        if role in default_patterns and root.glob(pattern):
            resolved_patterns[role] = pattern
    if not resolved_patterns:
        raise FileNotFoundError(
            f"{folder} holds none of {', '.join(default_patterns.values())}"
        )
    return resolved_patterns


def read_edition_documents(spark: SparkSession, folder: str, edition: str) -> DataFrame:
    """Read an edition's metadata files from their default or published paths in a folder."""
    patterns = _resolve_file_patterns(
        spark, folder, edition, {name: f"{edition}/{name}" for name in _METADATA_FILES}
    )
    document_dfs = [
        read_documents(spark, folder, pattern).withColumn(
            "path", lit(f"{edition}/{name}")
        )
        for name, pattern in patterns.items()
    ]
    return reduce(DataFrame.unionByName, document_dfs)


def read_open_images(
    spark: SparkSession,
    folder: str,
    images: DataFrame,
    edition: str,
    image_path_template: str = "images/%s/%s.jpg",
    strict: bool = False,
) -> Dataset:
    """Run ``load_open_images`` on a folder with the official download or files named ``<edition>/<kind>*.csv``."""
    patterns = _resolve_file_patterns(
        spark,
        folder,
        edition,
        {kind: f"{edition}/{kind}*.csv" for kind in _CSV_FILE_KINDS},
    )
    line_dfs = [
        read_lines(spark, folder, pattern).withColumns(
            {"edition": lit(edition), "kind": lit(kind)}
        )
        for kind, pattern in patterns.items()
    ]
    documents = read_edition_documents(spark, folder, edition)
    return load_open_images(
        reduce(DataFrame.unionByName, line_dfs),
        documents,
        images,
        [edition],
        image_path_template,
        strict,
    )
