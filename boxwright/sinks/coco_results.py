"""Write and read detections in the COCO results format."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from boxwright.filesystem import Location
from boxwright.functions.boxes import BOX
from boxwright.functions.sql import exprs, named
from boxwright.operators.annotations import filter_by_images
from boxwright.operators.classes import map_labels
from boxwright.operators.detections import DETECTION_COLUMNS, filter_score_at_least
from boxwright.plans.lookups import materialize_lookup
from boxwright.plans.workspace import materialize
from boxwright.sinks.files import join_files
from boxwright.sinks.store import ARRAY_LINES, Store, Version

RESULT_SCHEMA = (
    "image_id bigint, category_id bigint, score double, bbox array<double>, epoch int"
)


def write_coco_results(
    detections: DataFrame,
    images: DataFrame,
    class_map: DataFrame,
    store: Store,
    score_threshold: float = 0.05,
    arrays_per_epoch: int | None = None,
) -> Version | None:
    """Write each epoch's results and the IDs of all processed images as JSON, superseding earlier output.

    Results default to JSON Lines. With ``arrays_per_epoch``, each epoch is written as that many JSON array files, sorted
    by image and descending score; use 1 for the single file that COCO tools expect. Both layouts are written in parallel.
    If there are no results, no data files are written and any earlier output is superseded by an empty version. Point
    external tools at the returned version's ``folder``, since the store's root also contains earlier versions.
    """
    filtered = filter_by_images(
        filter_score_at_least(detections, score_threshold), images
    ).select(*DETECTION_COLUMNS)
    results = map_labels(filtered, class_map, "label", "category_id")
    if results.isEmpty():
        return store.draft().publish() if store.current() else None

    bbox = f"array(x1, y1, {BOX.width}, {BOX.height})"
    deduplicated = results.distinct().withColumns(exprs(bbox=bbox))
    records = deduplicated.select("image_id", "category_id", "score", "bbox", "epoch")
    version = store.draft()
    if arrays_per_epoch:
        _write_json_arrays(deduplicated, arrays_per_epoch, version.path("arrays"))
    else:
        records.write.partitionBy("epoch").json(version.path("results"))
    images.select("image_id").write.json(version.path("processed_images"))
    tables = {
        "arrays" if arrays_per_epoch else "results": records,
        "processed_images": images.select("image_id"),
    }
    for name, df in tables.items():
        options = (
            {"format": ARRAY_LINES, "divided_by": ["epoch"]}
            if name == "arrays"
            else {"format": "json"}
        )
        version.schemas[name], version.readers[name] = df.schema, options
    return version.publish()


def _write_json_arrays(results: DataFrame, num_parts: int, folder: str) -> None:
    """Sort the records globally, write them as ordered chunks, and concatenate each array's chunks into one file.

    Every record except an array's first is prefixed with a comma, so chunks can be written regardless of position.
    Each record is on its own line, so the array can also be read in parallel.
    """
    spark = results.sparkSession
    array_keys = ["epoch", "part"]
    record_expr = "to_json(struct(image_id, category_id, score, bbox))"
    line_expr = (
        f"struct(image_id, -score AS turn, det_id, label, {record_expr} AS text)"
    )
    lines = materialize(
        results.select(
            "epoch",
            *named(part=f"pmod(xxhash64(image_id), {num_parts})", line=line_expr),
        )
    )
    first_lines = materialize_lookup(
        lines.groupBy(*array_keys).agg(*named(line="min(line)"))
    )
    other_lines = lines.join(first_lines, [*array_keys, "line"], "left_anti").orderBy(
        *array_keys, "line"
    )
    other_lines.select(
        *array_keys, *named(value="concat(',', line.text)")
    ).write.partitionBy(*array_keys).text(folder)

    chunks_by_target = {}
    for epoch, part, first_line in first_lines.collect():
        part_dir = f"{folder}/epoch={epoch}/part={part}"
        header = f"{part_dir}/opening"
        footer = f"{part_dir}/closing"
        chunks = Location(spark, part_dir).glob("part-*")
        Location(spark, header).create_text(f"[{first_line.text}\n")
        Location(spark, footer).create_text("]\n")
        sorted_chunks = sorted(
            chunks, key=lambda path: int(path.rpartition("/")[2].split("-")[1])
        )
        chunks_by_target[f"{part_dir}/part-{part:05d}.json"] = [
            header,
            *sorted_chunks,
            footer,
        ]
    cleanups = [
        Location(spark, path).remove_on_exit()
        for paths in chunks_by_target.values()
        for path in paths
    ]
    join_files(spark, chunks_by_target)
    for cleanup in cleanups:
        cleanup()


def read_coco_results(store: Store) -> DataFrame:
    """Read the current version's results, including ``epoch``, from either output layout."""
    version = store.current()
    if not (version and version.schemas):
        return store.spark.createDataFrame([], StructType.fromDDL(RESULT_SCHEMA))
    return version.read("arrays" if "arrays" in version.schemas else "results")
