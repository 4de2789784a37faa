"""CSV datasets: a class file of ``name,id`` and annotation files of ``image,x1,y1,x2,y2,class``, without headers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from boxwright.functions.boxes import BOX, CORNERS
from boxwright.functions.sql import exprs, literal, named
from boxwright.functions.text import parse_csv_fields, parse_integer
from boxwright.plans.concurrency import run_concurrently
from boxwright.plans.ordered import number_rows
from boxwright.plans.shaping import with_columns_once
from boxwright.plans.workspace import materialize
from boxwright.sources.dataset import BOX_COLUMNS, UNKNOWN_SIZE, Dataset
from boxwright.sources.files import split_into_lines, read_documents, read_lines


def parse_class_file(document: DataFrame) -> DataFrame:
    """Parse a class file into one row per line, with a validation ``status``.

    Valid lines (``'ok'``) also have ``class_name``, ``label`` and ``label_name``, the last name listed for that label.
    """
    fields = with_columns_once(
        split_into_lines(document), fields=parse_csv_fields("line")
    )
    parsed = fields.withColumns(
        exprs(
            name="fields[0]",
            id=f"IF(size(fields) = 2, {parse_integer('get(fields, 1)')}, NULL)",
        )
    )
    status = """CASE WHEN size(fields) != 2 THEN 'field_count'
                     WHEN id IS NULL THEN 'malformed_id'
                     WHEN line_no > min(IF(id IS NULL, NULL, line_no)) OVER (PARTITION BY name) THEN 'duplicate_name'
                     ELSE 'ok' END"""
    class_cols = exprs(
        class_name="IF(status = 'ok', name, NULL)", label="IF(status = 'ok', id, NULL)"
    )
    return (
        parsed.withColumns(exprs(status=status))
        .withColumns(class_cols)
        .withColumns(
            exprs(label_name="max_by(class_name, line_no) OVER (PARTITION BY label)")
        )
        .select(
            "path", "line_no", "line", "status", "class_name", "label", "label_name"
        )
    )


def get_accepted_classes(class_lines: DataFrame) -> DataFrame:
    """Return the class map from the valid lines of a parsed class file."""
    return class_lines.filter("status = 'ok'").select("class_name", "label", "line_no")


def parse_annotation_lines(
    lines: DataFrame, classes: DataFrame, base_dir: str | None = None
) -> DataFrame:
    """Parse annotation lines into ``path``, ``label`` and a box, or the ``reason`` for rejecting them.

    A line with five empty fields after the image declares an image without boxes; its label and reason are null.
    Relative image paths resolve against ``base_dir``, by default the annotation file's directory. Supports streaming.
    """
    corners = ", ".join(
        f"{parse_integer(f'get(fields, {i})')} AS {corner}"
        for i, corner in enumerate(CORNERS, 1)
    )
    parsed = with_columns_once(
        lines, fields=parse_csv_fields("line"), box=f"struct({corners})"
    )
    labelled = parsed.selectExpr("*", "box.*", "get(fields, 5) AS class_name").join(
        classes.select("class_name", "label"), "class_name", "left"
    )
    malformed_cases = " ".join(
        f"WHEN {corner} IS NULL THEN 'malformed_{corner}'" for corner in CORNERS
    )
    reason = f"""CASE WHEN size(fields) < 6 THEN 'too_few_fields'
                      WHEN array_join(slice(fields, 2, 5), '') = '' THEN NULL
                      {malformed_cases}
                      WHEN x2 <= x1 THEN 'x_order'
                      WHEN y2 <= y1 THEN 'y_order'
                      WHEN label IS NULL THEN 'unknown_class' END"""
    path_prefix = (
        "regexp_extract(file, '(?s)^(.*/)', 1)"
        if base_dir is None
        else literal(base_dir.rstrip("/") + "/")
    )
    path = (
        f"IF(startswith(fields[0], '/'), fields[0], concat({path_prefix}, fields[0]))"
    )
    return labelled.select(
        *lines.columns,
        *named(path=path, label="IF(x1 IS NULL, NULL, label)", reason=reason),
        *BOX,
    )


def load_csv_dataset(
    lines: DataFrame,
    class_file: DataFrame,
    base_dir: str | None = None,
    strict: bool = False,
) -> Dataset:
    """Load a dataset from annotation rows (``file``, ``line_no``, ``split``, ``line``) and one class file.

    Adds ``image_ord``, an image's 0-based index in its split, and ``box_no``, a box's 1-based index in its image.
    Both follow file and line order. Boxes and declarations also include their image's ``image_ord``.
    """
    class_lines = materialize(parse_class_file(class_file))
    classes = get_accepted_classes(class_lines)
    validated = parse_annotation_lines(lines, classes, base_dir).withColumns(
        exprs(raw="IF(reason IS NULL, NULL, line)")
    )
    renamed = validated.withColumnsRenamed({"path": "image_key", "line_no": "position"})
    parsed = materialize(renamed.select(*BOX_COLUMNS, "reason", "raw"))
    valid = parsed.filter("reason IS NULL").select(*BOX_COLUMNS)

    image_keys = ["image_key", "split"]
    first_seen = valid.groupBy(*image_keys).agg(
        *named(first="min(struct(file, position))")
    )
    numbering_jobs = {
        "images": lambda: number_rows(
            materialize(first_seen), ["split"], ["first"], "image_ord"
        ),
        "boxes": lambda: number_rows(
            valid.filter("label IS NOT NULL"),
            image_keys,
            ["file", "position"],
            "box_no",
            1,
        ),
    }
    images, boxes = run_concurrently(lines.sparkSession, numbering_jobs).values()
    declarations = valid.filter("label IS NULL").join(images, image_keys)
    invalid_classes = class_lines.filter("status != 'ok'").select(
        "path", "line_no", "status", "line"
    )
    return Dataset(
        images=images.selectExpr(
            "split", "image_key", "image_key AS path", *UNKNOWN_SIZE, "image_ord"
        ),
        boxes=boxes.join(images, image_keys).select(
            *BOX_COLUMNS, "box_no", "image_ord"
        ),
        classes=classes,
        rejects=parsed.filter("reason IS NOT NULL")
        .select("file", "position", "reason", "raw")
        .union(invalid_classes),
        declarations=declarations.select(
            "split", "image_key", "file", "position", "image_ord"
        ),
    ).checked(strict)


def read_csv_dataset(
    spark: SparkSession,
    folder: str,
    class_file: str,
    splits: Mapping[str, str],
    base_dir: str | None = None,
    strict: bool = False,
) -> Dataset:
    """Run ``load_csv_dataset`` on a directory. ``splits`` maps names to globs, e.g. ``{"train": "train-*.csv"}``."""
    dfs = [
        read_lines(spark, folder, glob).withColumns(exprs(split=literal(name)))
        for name, glob in splits.items()
    ]
    lines = reduce(DataFrame.unionByName, dfs)
    return load_csv_dataset(
        lines, read_documents(spark, folder, class_file), base_dir, strict
    )
