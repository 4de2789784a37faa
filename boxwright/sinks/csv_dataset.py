"""Export datasets of any format as validated CSV annotation and class files."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from boxwright.functions.boxes import BOX
from boxwright.functions.sql import double, exprs, literal, named
from boxwright.plans.concurrency import run_concurrently
from boxwright.plans.crowds import Crowds
from boxwright.plans.limits import Limits
from boxwright.plans.lookups import materialize_lookup
from boxwright.plans.ordered import over
from boxwright.plans.workspace import materialize
from boxwright.sinks.store import Store, Version
from boxwright.sources.dataset import REJECT_COLUMNS, Dataset

_CSV_OPTIONS = {
    "format": "csv",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_IMAGE_KEY_COLUMNS = ["source", "subset", "image"]


def _is_single_line_expr(text: str) -> str:
    return rf"{text} NOT RLIKE r'[\r\n]'"


def _round_to_bigint_expr(corner: str) -> str:
    return f"IF({corner} < {double(2**63)}, try_cast(rint({corner}) AS BIGINT), NULL)"


_REJECT_REASON_EXPR = f"""CASE WHEN image IS NULL THEN 'no_image_name'
                   WHEN coalesce(class_name, '') = '' THEN 'no_class_name'
                   WHEN NOT {_is_single_line_expr("concat(image, class_name)")} THEN 'line_break'
                   WHEN {" OR ".join(f"{corner} IS NULL" for corner in BOX)} THEN 'beyond_64_bits'
                   WHEN x2 <= x1 OR y2 <= y1 THEN 'empty' END"""


def write_csv_datasets(datasets: Mapping[str, Dataset], store: Store) -> Version:
    """Write datasets, keyed by format, as ``annotations`` per source and subset and ``classes`` per source.

    Each edition is a separate source. Coordinates are rounded half to even and never clipped. An image without boxes
    gets a line with five empty fields. Each source's class names are numbered from 0, consistently across its subsets.
    The ``rejects`` table reports invalid input, and ``dropped`` reports boxes that produce no valid annotation line.
    """
    normalized = zip(
        *(
            _normalize_dataset(format_name, dataset)
            for format_name, dataset in datasets.items()
        )
    )
    images, boxes, class_names, rejects, load_dropped = (
        reduce(DataFrame.unionByName, tables) for tables in normalized
    )
    jobs = {
        "images": partial(materialize, images.distinct()),
        "boxes": partial(materialize, boxes),
    }
    images, boxes = run_concurrently(store.spark, jobs).values()
    skewed_keys = Crowds.find(
        boxes, ["source", "subset", "image_key"], Limits.of(boxes).window_rows
    )
    validated = materialize(
        skewed_keys.join(boxes, images).withColumns(exprs(reason=_REJECT_REASON_EXPR))
    )

    valid = validated.filter("reason IS NULL").select(
        *_IMAGE_KEY_COLUMNS, *BOX, "class_name"
    )
    unannotated = (
        images.filter(_is_single_line_expr("image"))
        .select(*_IMAGE_KEY_COLUMNS)
        .subtract(valid.select(*_IMAGE_KEY_COLUMNS).distinct())
    )
    lines = valid.unionByName(unannotated, allowMissingColumns=True).hint(
        "rebalance", "source", "subset"
    )
    valid_names = class_names.filter(
        f"class_name != '' AND {_is_single_line_expr('class_name')}"
    )
    label_expr = f"row_number() {over(['source'], ['min(label)', 'class_name'])} - 1L"
    classes = valid_names.groupBy("source", "class_name").agg(*named(label=label_expr))
    invalid = validated.filter("reason IS NOT NULL").withColumns(
        exprs(raw=f"to_json(struct(image, {', '.join(BOX)}))")
    )

    version = store.draft()
    version.write(
        {
            "rejects": rejects,
            "dropped": load_dropped.unionByName(invalid.select(*load_dropped.columns)),
        }
    )
    csv_tables = {
        "annotations": (
            lines.select("image", *BOX, "class_name", "source", "subset"),
            ["source", "subset"],
        ),
        "classes": (
            classes.repartition("source").sortWithinPartitions("source", "label"),
            ["source"],
        ),
    }
    for name, (df, partition_cols) in csv_tables.items():
        df.write.save(version.path(name), partitionBy=partition_cols, **_CSV_OPTIONS)
        version.schemas[name], version.readers[name] = df.schema, _CSV_OPTIONS
    return version.publish()


def read_csv_datasets(version: Version) -> DataFrame:
    """Read one row per annotation line, with ``label`` looked up in its source's class file."""
    lines = version.read("annotations").fillna("", ["subset", "image"])
    labelled = lines.join(
        materialize_lookup(version.read("classes")), ["source", "class_name"], "left"
    )
    return labelled.select(*_IMAGE_KEY_COLUMNS, *BOX, "class_name", "label")


def _normalize_dataset(format_name: str, dataset: Dataset) -> tuple[DataFrame, ...]:
    """Return a dataset's images, integer boxes, class names, rejects and dropped rows, each with a ``source`` column."""
    has_editions = "edition" in dataset.images.columns
    source = named(
        source=(
            f"concat({literal(f'{format_name}_')}, edition)"
            if has_editions
            else literal(format_name)
        )
    )
    image_expr = {"csv": "path", "kitti": "path", "coco": "file_name"}.get(
        format_name, "concat(image_key, '.jpg')"
    )
    class_keys = [
        key for key in ("edition", "split", "label") if key in dataset.classes.columns
    ]
    class_name_expr = (
        "max_by(class_name, line_no)"
        if "line_no" in dataset.classes.columns
        else "max(class_name)"
    )
    class_names = dataset.classes.groupBy(*class_keys).agg(
        *named(class_name=class_name_expr)
    )

    # Do not convert integer coordinates to double, which would lose precision for very large values.
    has_integer_coords = dict(dataset.boxes.dtypes)["x1"] == "bigint"
    box = BOX if has_integer_coords else BOX.map(_round_to_bigint_expr)
    boxes = dataset.boxes.withColumns(box.columns()).join(
        materialize_lookup(class_names), class_keys, "left"
    )
    reports = dataset.rejects, (
        dataset.rejects.limit(0) if dataset.dropped is None else dataset.dropped
    )
    return (
        dataset.images.select(
            *source, "image_key", *named(subset="split", image=image_expr)
        ),
        boxes.select(
            *source,
            "image_key",
            *named(subset="split"),
            "file",
            "position",
            *BOX,
            "class_name",
        ),
        class_names.select(*source, "label", "class_name"),
        *(
            report.select(lit(format_name).alias("source"), *REJECT_COLUMNS)
            for report in reports
        ),
    )
