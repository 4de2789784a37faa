"""Load Pascal VOC datasets: image sets in ``ImageSets/Main/<split>.txt`` and one ``Annotations/<key>.xml`` per image."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from boxwright.functions.sql import exprs, literal, named, whole
from boxwright.functions.text import extract, parse_integer, is_blank, parse_number
from boxwright.plans.shaping import with_columns_once
from boxwright.plans.workspace import materialize
from boxwright.sources.dataset import BOX_COLUMNS, Dataset
from boxwright.sources.files import split_into_lines, read_documents, read_lines
from boxwright.sources.fixed_classes import build_class_map, label_lookup_expr

# The twenty classes of the Pascal VOC challenge, in label order.
VOC_NAMES = """aeroplane bicycle bird boat bottle bus car cat chair cow diningtable dog horse motorbike person
               pottedplant sheep sofa train tvmonitor""".split()
VOC_LABELS = {name: label for label, name in enumerate(VOC_NAMES)}

_XML_PATH_PATTERN = r"(?:^|/)Annotations/(.+)\.xml$"
_IMAGE_SET_PATH_PATTERN = r"(?:^|/)ImageSets/Main/(.+)\.txt$"
_XML_PROLOG_PATTERN = (
    r"(?s)\A(?:\s++|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*+(?:\[.*?\])?\s*>)*+"
)
_COORDINATE_TAGS = ("xmin", "ymin", "xmax", "ymax")

# Child elements are parsed as arrays so that the first occurrence can be used when a tag is repeated.
_BNDBOX_SCHEMA = ", ".join(f"{tag} array<string>" for tag in _COORDINATE_TAGS)
_OBJECT_SCHEMA = f"name array<string>, truncated array<string>, difficult array<string>, bndbox array<struct<{_BNDBOX_SCHEMA}>>"
_SIZE_SCHEMA = "width array<string>, height array<string>"
_XML_OPTIONS = "map('ignoreSurroundingSpaces', 'false', 'excludeAttribute', 'true')"


def parse_voc_files(
    documents: DataFrame, labels: Mapping[str, int] = VOC_LABELS
) -> DataFrame:
    """Parse each annotation file into ``objects``, ``size`` and its first error (``status``, ``box_no``, ``element``)."""
    xml_expr = "ltrim('\\uFEFF', content)"
    # The XML parser stops at the end of the root element, so wrap the document to detect trailing content.
    wrapped_xml_expr = f"concat('<file>', regexp_replace({xml_expr}, {literal(_XML_PROLOG_PATTERN)}, ''), '</file>')"
    parsed = with_columns_once(
        documents.filter("path RLIKE '(^|/)Annotations/'"),
        root=f"from_xml({xml_expr}, 'object array<struct<{_OBJECT_SCHEMA}>>, _corrupt_record string', {_XML_OPTIONS})",
        whole=f"from_xml({wrapped_xml_expr}, 'xs_any array<string>, _VALUE string, _corrupt_record string')",
        objects=f"transform(root.object, (o, n) -> {_parse_object_expr(labels)})",
    )
    is_well_formed = f"""root._corrupt_record IS NULL AND whole._corrupt_record IS NULL
                         AND size(whole.xs_any) <=> 1 AND coalesce({is_blank("whole._VALUE")}, true)"""
    first_error_expr = (
        f"IF({is_well_formed}, get(filter(objects, o -> o.fault IS NOT NULL), 0), NULL)"
    )
    return parsed.withColumns(exprs(at_fault=first_error_expr)).selectExpr(
        "path",
        f"IF({is_well_formed}, coalesce(at_fault.fault.status, 'ok'), 'bad_xml') AS status",
        "at_fault.box_no",
        "at_fault.fault.element",
        "objects",
        # Parsed separately so that a malformed size element does not invalidate the file.
        f"get(from_xml({xml_expr}, 'size array<struct<{_SIZE_SCHEMA}>>', {_XML_OPTIONS}).size, 0) AS size",
    )


def _parse_object_expr(labels: Mapping[str, int]) -> str:
    """Return a SQL expression that parses object ``o`` at index ``n`` into a struct of its values and first error."""
    raw_exprs = {
        name: f"get(o.{name}, 0)"
        for name in ("truncated", "difficult", "name", "bndbox")
    }
    raw_exprs |= {
        tag: f"get({raw_exprs['bndbox']}.{tag}, 0)" for tag in _COORDINATE_TAGS
    }
    value_exprs = {
        flag: parse_integer(raw_exprs[flag]) for flag in ("truncated", "difficult")
    }
    value_exprs |= {
        "name": label_lookup_expr(raw_exprs["name"], labels),
        **{tag: parse_number(raw_exprs[tag]) for tag in _COORDINATE_TAGS},
    }

    checks = []
    for element, raw_expr in raw_exprs.items():
        checks.append(
            f"WHEN {raw_expr} IS NULL THEN {literal({'status': 'missing_element', 'element': element})}"
        )
        if element in value_exprs:
            status = "unknown_class" if element == "name" else "illegal_value"
            checks.append(
                f"WHEN {value_exprs[element]} IS NULL THEN {literal({'status': status, 'element': element})}"
            )
    # VOC pixel coordinates are 1-based.
    return f"""struct(n + 1 AS box_no, CASE {" ".join(checks)} END AS fault, {value_exprs["name"]} AS label,
                      {value_exprs["truncated"]} != 0 AS truncated, {value_exprs["difficult"]} != 0 AS difficult,
                      {value_exprs["xmin"]} - 1 AS x1, {value_exprs["ymin"]} - 1 AS y1,
                      {value_exprs["xmax"]} - 1 AS x2, {value_exprs["ymax"]} - 1 AS y2)"""


def load_voc_dataset(
    documents: DataFrame,
    labels: Mapping[str, int] = VOC_LABELS,
    image_suffix: str = ".jpg",
    strict: bool = False,
) -> Dataset:
    """Load a VOC dataset from rows of ``path`` and ``content``.

    Images and boxes include ``line_no``, the image's line in its image set file, and appear once per such line. Boxes
    keep their ``truncated`` and ``difficult`` flags. Listed images with a missing or invalid annotation file are
    rejected.
    """
    image_sets = documents.filter(
        f"path RLIKE {literal(_IMAGE_SET_PATH_PATTERN)}"
    ).selectExpr("path AS file", "content")
    return _build_dataset_from_image_sets(
        split_into_lines(image_sets), documents, labels, image_suffix
    ).checked(strict)


def _build_dataset_from_image_sets(
    image_set_lines: DataFrame,
    documents: DataFrame,
    labels: Mapping[str, int],
    image_suffix: str,
) -> Dataset:
    entry_cols = named(
        list_file="file",
        split=extract("file", _IMAGE_SET_PATH_PATTERN),
        image_key=extract("line", r"(\S+)"),
    )
    entries = image_set_lines.select(*entry_cols, "line_no", "line")
    annotations = parse_voc_files(documents, labels).withColumns(
        exprs(image_key=extract("path", _XML_PATH_PATTERN))
    )
    size_cols = named(
        **{
            dim: whole(parse_number(f"get(size.{dim}, 0)"))
            for dim in ("width", "height")
        }
    )
    listed_images = materialize(
        entries.filter("image_key IS NOT NULL").join(annotations, "image_key", "left")
    )

    valid_images = listed_images.filter("status = 'ok'")
    folder = "regexp_replace(list_file, 'ImageSets/Main/.*', 'JPEGImages/')"
    image_path_expr = f"concat({folder}, image_key, {literal(image_suffix)})"
    objects = valid_images.selectExpr(
        "split", "image_key", "line_no", "path AS file", "inline(objects)"
    )
    boxes = objects.withColumns(exprs(position="bigint(box_no)"))
    reject_cols = named(
        file="coalesce(path, list_file)",
        position="IF(path IS NULL, line_no, box_no)",
        reason="coalesce(status, 'absent_file')",
        raw="IF(path IS NULL, line, element)",
    )
    return Dataset(
        images=valid_images.select(
            "split", "image_key", *named(path=image_path_expr), *size_cols, "line_no"
        ),
        boxes=boxes.select(*BOX_COLUMNS, "line_no", "truncated", "difficult"),
        classes=build_class_map(documents.sparkSession, labels),
        rejects=listed_images.filter("NOT status <=> 'ok'")
        .select(*reject_cols)
        .distinct(),
    )


def read_voc_dataset(
    spark: SparkSession,
    folder: str,
    labels: Mapping[str, int] = VOC_LABELS,
    image_suffix: str = ".jpg",
    strict: bool = False,
) -> Dataset:
    """Like ``load_voc_dataset``, but read from a folder with ``Annotations`` and ``ImageSets`` (of any size)."""
    image_set_lines = read_lines(spark, folder, "ImageSets/Main/*.txt")
    documents = materialize(read_documents(spark, folder, "Annotations"))
    return _build_dataset_from_image_sets(
        image_set_lines, documents, labels, image_suffix
    ).checked(strict)
