"""End-to-end tests of the jobs that turn files into targets, reports and views, using hand-computed cases."""

import json

import numpy as np
import pytest

from boxwright.imaging import png
from boxwright.jobs import evaluation, ingestion, pictures, preparation
from boxwright.operators.anchors import AnchorSettings, Geometry
from boxwright.operators.assignment import batch_targets
from boxwright.operators.resizing import SideLimits
from boxwright.sinks.store import Store
from boxwright.sources.tables import CLASS_FILE
from tests.support import NOON, collect_tuples, write_files, write_tables

pytestmark = pytest.mark.background

# A 32x16 image is upscaled 2x and has two anchors: (0, 0, 32, 32) and (32, 0, 64, 32).
TWO_ANCHOR_GEOMETRY = Geometry(
    SideLimits(32, 64), AnchorSettings((5,), (32,), (32,), (1,), (1,))
)
LEFT, RIGHT = (0, 0, 16, 16), (16, 0, 32, 16)


def make_voc_xml(width, *boxes):
    coords_xml = (
        "".join(
            f"<{tag}>{v + 1}</{tag}>"
            for tag, v in zip(("xmin", "ymin", "xmax", "ymax"), box)
        )
        for box in boxes
    )
    flags = "<name>bird</name><truncated>0</truncated><difficult>0</difficult>"
    objects = "".join(
        f"<object>{flags}<bndbox>{box}</bndbox></object>" for box in coords_xml
    )
    return f"<annotation><size><width>{width}</width><height>16</height></size>{objects}</annotation>"


def make_coco_json(*annotations):
    images = [
        {"id": n, "file_name": f"{n}.png", "width": 32.0, "height": 16} for n in (9, 10)
    ]
    records = [
        {"image_id": 9, "category_id": 5, **annotation} for annotation in annotations
    ]
    return json.dumps(
        {
            "images": images,
            "categories": [{"id": 5, "name": "bird"}],
            "annotations": records,
        }
    )


def csv_lines(*lines):
    return [("data/val-1.csv", n, "val", line, NOON) for n, line in enumerate(lines, 1)]


def make_solid_png(intensity):
    return png.encode(np.full((16, 32, 3), intensity, np.uint8))


def test_every_image_with_known_size_gets_a_batch_slot(spark, tiny):
    slots_df = preparation.prepare_dataset_targets(spark, tiny).filter(
        "source NOT IN ('csv', 'voc', 'coco')"
    )
    image_counts_df = (
        slots_df.select("source", "subset", "image_key")
        .distinct()
        .groupBy("source", "subset")
        .count()
    )
    summary_df = ingestion.compare_datasets(spark, tiny).filter(
        "source NOT IN ('csv', 'voc', 'coco')"
    )
    assert collect_tuples(image_counts_df) == collect_tuples(
        summary_df, "source", "subset", "n_images"
    )


def test_evaluation_uses_dataset_specific_labels_and_metrics(spark, tmp_path):
    detections = [
        (1, 0, 0.9, RIGHT),
        (1, 0, 0.8, LEFT),
        (1, 1, 0.7, LEFT),
        (2, 0, 0.99, LEFT),
        (3, 0, 0.95, LEFT),
    ]
    detections += [(4, 0, 0.5, LEFT), (5, 0, 0.9, RIGHT), (5, 0, 0.5, LEFT)]
    paths = [
        "data/a",
        "data/a",
        "data/blank",
        "voc/JPEGImages/v.jpg",
        "coco/images/val/9.png",
    ]
    data_dir = write_tables(
        tmp_path / "in",
        meta_files=[(CLASS_FILE, "cat,8\nbird,3\nfowl,3")],
        class_map=[
            ("cat", 0, 1, 1),
            ("bird", 0, 2, 1),
            ("unlisted", 0, 3, 1),
            ("dog", 1, 4, 2),
        ],
        images=[(n, path, "train") for n, path in enumerate(paths, 1)],
        csv_lines=csv_lines(
            "a,0,0,16,16,bird", "uncatalogued,0,0,16,16,fowl", "blank,,,,,", "a,1"
        ),
        detections=[
            (n, image_id, 1, label, score, *box)
            for n, (image_id, label, score, box) in enumerate(detections)
        ]
        + [(99, 9, 2, 0, 0.5, *LEFT)],
        label_files=[
            ("voc/ImageSets/Main/val.txt", "voc", "v\nv"),
            ("voc/Annotations/v.xml", "voc", make_voc_xml(32, LEFT)),
            (
                "coco/annotations/instances_val.json",
                "coco",
                make_coco_json({"bbox": LEFT}, {"bbox": RIGHT, "iscrowd": 1}),
            ),
        ],
    )
    report_df = evaluation.evaluate_ingested_dataset(
        spark, data_dir, str(tmp_path / "out")
    )
    assert collect_tuples(report_df) == [
        (1, 3, "fowl", 2, 3, 1 / 6, 1 / 6, 1 / 6),
        (1, 8, "cat", 0, 0, 0, 1 / 6, 1 / 6),
        (2, 3, "fowl", 2, 0, 0, 0, 0),
        (2, 8, "cat", 0, 0, 0, 0, 0),
    ]
    snapshot = Store(spark, str(tmp_path / "out")).current()
    assert (
        collect_tuples(snapshot.read("unknown_classes")) == [(1, 1, 1)]
        and snapshot.read("rejects").count() == 1
    )
    voc_df = evaluation.evaluate_ingested_dataset(spark, data_dir, layout="voc")
    assert collect_tuples(voc_df.filter("n_detections > 0")) == [
        (1, 2, "bird", 1, 1, 1, 1, 1)
    ]
    coco_df = evaluation.evaluate_ingested_dataset(spark, data_dir, layout="coco")
    assert max(
        collect_tuples(coco_df.filter("metric ILIKE 'ap%'"), "value", "epoch")
    ) == (pytest.approx(1), 1)
