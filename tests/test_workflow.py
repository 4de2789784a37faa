import inspect

import pytest

from boxwright.__main__ import discover_jobs, main
from boxwright.jobs import inference_sql, preparation_sql, workflow
from tests import plain_readers
from tests.support import (
    collect_rows,
    sql_result,
    read_table_rows,
    collect_tuples,
    write_tables,
)


@pytest.mark.background
def test_interrupted_run_resumes_and_matches_uninterrupted_run(spark, tiny, tmp_path):
    classes_csv = next(
        row["content"]
        for row in read_table_rows(tiny, "meta_files")
        if row["path"] == "data/classes.csv"
    )
    records, _ = plain_readers.parse_csv_dataset(
        read_table_rows(tiny, "csv_lines"), classes_csv
    )
    images = read_table_rows(tiny, "images")
    id_by_path = {image["path"]: image["image_id"] for image in images}
    annotations = [
        {**row, "ann_id": n, "image_id": id_by_path[row["path"]]}
        for n, row in enumerate(records)
        if row["path"] in id_by_path
    ]
    train_dir = write_tables(
        tmp_path / "train",
        images=images,
        annotations=[row for row in annotations if row["split"] == "train"],
    )
    n_positive = sum(
        sql_result(train_dir, preparation_sql.ANCHOR_BALANCE_SQL)[
            "n_positive"
        ].to_pylist()
    )
    val_image_ids = {row["image_id"] for row in annotations if row["split"] == "val"}
    n_detected_logos = sum(
        image_id in val_image_ids
        for image_id in sql_result(tiny, inference_sql.DETECTED_LOGOS_SQL)[
            "image_id"
        ].to_pylist()
    )

    assert collect_tuples(
        workflow.run_stages_with_restart(spark, tiny, str(tmp_path / "out"))
    ) == [
        (1, "infer", "waiting", None),
        (1, "ingest", "done", len(records)),
        (1, "prepare", "stopped", None),
        (2, "infer", "done", n_detected_logos),
        (2, "ingest", "reused", len(records)),
        (2, "prepare", "done", n_positive),
        (3, "infer", "reused", n_detected_logos),
        (3, "ingest", "reused", len(records)),
        (3, "prepare", "reused", n_positive),
    ]
    attempts = sorted(
        f"{path.parent.name}/{path.name}" for path in tmp_path.glob("out/*/*")
    )
    assert attempts == [
        "infer/v00001",
        "ingest/v00001",
        "prepare/v00001",
        "prepare/v00002",
    ]


@pytest.mark.parametrize(
    "option", ["colour=red", "batches.colour=red", "batches.size=0"]
)
def test_cli_rejects_invalid_options(option):
    with pytest.raises(SystemExit):
        main(["plan_batches", "anywhere", option])


@pytest.mark.background
@pytest.mark.parametrize(
    "job",
    [
        job
        for job in discover_jobs().values()
        if "output" in inspect.signature(job).parameters
    ],
)
def test_jobs_that_write_output_handle_empty_tables(spark, empty, job):
    assert all(
        row.get("n_rows", row.get("n_images", 1)) in (0, None)
        for row in collect_rows(job(spark, empty))
    )
