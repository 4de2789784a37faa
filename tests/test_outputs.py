import json

import pytest

from boxwright.jobs import evaluation
from boxwright.operators.coco_metrics import coco_metrics
from boxwright.sinks.store import Store
from boxwright.sources.files import read_lines
from boxwright.sources.tables import Tables
from tests.support import assert_same_rows, collect_rows, collect_tuples, write_files

pytestmark = pytest.mark.background


def test_readers_see_previous_version_until_draft_is_published(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace({"numbers": spark.range(2)})
    draft = store.draft().write({"numbers": spark.range(5)})
    assert store.current().read("numbers").count() == 2
    draft.publish()
    assert store.current().read("numbers").count() == 5
    assert spark.read.parquet(str(tmp_path / "v00001/numbers")).count() == 2


def test_empty_and_partitioned_tables_preserve_schema(spark, tmp_path):
    df = spark.sql("SELECT '007' AS split, 1 AS n")
    Store(spark, str(tmp_path)).replace(
        {"some": df, "none": df.limit(0)}, divide_by=["split"]
    )
    snapshot = Store(spark, str(tmp_path)).current()
    assert collect_tuples(snapshot.read("some")) == [("007", 1)]
    assert snapshot.read("none").dtypes == df.dtypes


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    files = {"long.csv": ["x" * (n % 9) for n in range(1500)], "short.csv": ["a", "b"]}
    folder = write_files(
        tmp_path, {name: "\r\n".join(lines) for name, lines in files.items()}
    )
    expected = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    assert collect_tuples(read_lines(session, folder)) == expected


@pytest.mark.parametrize("arrays", [1, 3])
def test_exports_coco_results_as_json_arrays(spark, awkward, tmp_path, arrays):
    jsonl_rows = collect_rows(
        evaluation.export_coco_results(spark, awkward, str(tmp_path))
    )
    assert_same_rows(
        evaluation.export_coco_results(spark, awkward, str(tmp_path), arrays),
        jsonl_rows,
    )
    documents = [
        json.loads(file.read_text())
        for file in tmp_path.glob("v00002/arrays/epoch=1/*/part-*")
    ]
    assert 1 <= len(documents) <= arrays
    assert sum(map(len, documents)) == sum(row["epoch"] == 1 for row in jsonl_rows)
    assert list(documents[0][0]) == ["image_id", "category_id", "score", "bbox"]
    assert spark.read.json(str(tmp_path / "v00002/processed_images")).count() == 8
    assert Store(spark, str(tmp_path)).current().read("processed_images").count() == 8


def test_empty_export_writes_nothing_and_supersedes_previous_results(
    spark, awkward, empty, tmp_path
):
    assert evaluation.export_coco_results(spark, empty, str(tmp_path)).isEmpty()
    assert not list(tmp_path.iterdir())
    assert not evaluation.export_coco_results(spark, awkward, str(tmp_path)).isEmpty()
    assert evaluation.export_coco_results(spark, empty, str(tmp_path)).isEmpty()


def test_coco_history_contains_validation_split_metrics(spark, awkward):
    tables = Tables(spark, awkward)
    val_filter = "image_id IN (1, 4)"
    detections_df = tables.detections.filter(f"{val_filter} OR label = -1")
    annotations_df = tables.annotations.filter(val_filter)
    assert_same_rows(
        evaluation.log_coco_metrics(spark, awkward),
        collect_rows(coco_metrics(detections_df, annotations_df, tables.class_map)),
    )
