import json

from boxwright.sinks.coco_results import read_coco_results, write_coco_results
from boxwright.sinks.store import Store
from tests.support import make_df, collect_tuples

DETECTION_SCHEMA = """det_id bigint, image_id bigint, epoch int, label bigint, score double,
                x1 double, y1 double, x2 double, y2 double"""


def test_single_json_array_is_read_in_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    rows = [
        (n, n % 7, 1, 0, 0.1 + n / 1000, float(n), 0.0, n + 5.0, 9.0)
        for n in range(300)
    ]
    images_df = make_df(session, "image_id bigint", [(n,) for n in range(7)])
    classes_df = make_df(
        session,
        "class_name string, label bigint, line_no bigint, category_id bigint",
        [("a", 0, 1, 4)],
    )
    store = Store(session, str(tmp_path))
    write_coco_results(
        make_df(session, DETECTION_SCHEMA, rows),
        images_df,
        classes_df,
        store,
        arrays_per_epoch=1,
    )

    [file] = tmp_path.glob("v00001/arrays/epoch=1/*/[!.]*")
    records = json.loads(file.read_text())
    results_df = read_coco_results(store)
    expected = sorted(
        (record["image_id"], record["category_id"], record["score"], *record["bbox"], 1)
        for record in records
    )
    flattened_df = results_df.selectExpr(
        "image_id", "category_id", "score", *(f"bbox[{n}]" for n in range(4)), "epoch"
    )
    assert collect_tuples(flattened_df) == expected and len(expected) == 300
    assert max(results_df.rdd.glom().map(len).collect()) < 50
