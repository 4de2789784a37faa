"""Tests for restarts, replays and late data. Final job outputs are validated against their reference SQL."""

from datetime import timedelta
from functools import partial
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from boxwright.jobs import inference_sql
from boxwright.operators.fusion import fuse_ocr, logos_from_stored
from boxwright.sinks.store import Journal
from boxwright.sources.tables import SCHEMAS, Tables
from boxwright.streaming.fusion import (
    find_skewed_cells,
    keep_results_current,
    pair_logos_and_words,
)
from boxwright.streaming.monitoring import count_logos, track_precision_and_recall
from boxwright.streaming.replay import replay
from tests.support import (
    NOON,
    make_arrow_table,
    assert_same_rows,
    make_df,
    sql_result,
    collect_tuples,
)

HERE, THERE = (0, 0, 9, 9), (50, 50, 59, 59)
LATE_TIMESTAMP = NOON - timedelta(days=20)


class StreamInputDir:
    """A streaming source directory that tests append rows to as Parquet files."""

    def __init__(self, spark, folder, table):
        self.folder, self.table = folder / table, table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", 2)
    return isolated_session


@pytest.fixture
def class_map(session):
    return make_df(session, "class_map", [("Acme", 0, 1, 1)])


def detection(det_id, image_id=1, epoch=1, score=0.9, place=HERE, at=NOON):
    return (det_id, image_id, epoch, 0, score, *place, at)


def test_batch_replayed_after_crash_is_counted_once(session, class_map, tmp_path):
    source = StreamInputDir(session, tmp_path, "detections")
    ground_truth_df = make_df(
        session, "annotations", [(1, 1, 0, *HERE), (2, 1, 0, *THERE)]
    )
    build_job = partial(
        track_precision_and_recall,
        source.stream,
        ground_truth_df,
        class_map,
        str(tmp_path / "out"),
    )
    source.deliver(detection(1), detection(2))
    build_job().catch_up()
    # Without its commit log entry, Spark treats the batch as incomplete and reprocesses it.
    for commit_file in tmp_path.glob("out/*_checkpoint/commits/*"):
        commit_file.unlink()
    source.deliver(detection(1), detection(3))
    build_job().catch_up()
    assert collect_tuples(build_job().read("figures")) == [(1, 0, 3, 1, 2, 1 / 3, 0.5)]


@pytest.mark.parametrize(("lateness", "n_windows"), [(None, 2), ("1 day", 1)])
def test_late_rows_are_counted_unless_watermark_is_set(
    session, class_map, tmp_path, lateness, n_windows
):
    source = StreamInputDir(session, tmp_path, "detections")
    job = count_logos(
        source.stream, class_map, str(tmp_path / "out"), lateness=lateness
    )
    for rows in (
        [detection(1)],
        [detection(1), detection(2), detection(3, at=LATE_TIMESTAMP)],
    ):
        source.deliver(*rows)
        job.catch_up()
    assert (
        collect_tuples(job.read("counts"), "window_start", "n_detections")
        == [(LATE_TIMESTAMP, 1), (NOON, 2)][-n_windows:]
    )


def test_watermarked_join_matches_word_arriving_before_logo(
    session, class_map, tmp_path
):
    logos = StreamInputDir(session, tmp_path, "detections")
    words = StreamInputDir(session, tmp_path, "ocr_words")
    job = pair_logos_and_words(
        logos.stream, words.stream, class_map, str(tmp_path / "out"), lateness="4 days"
    )
    cutoff = NOON + timedelta(hours=1)
    words.deliver(
        (7, 1, *HERE, 80, "x", cutoff),
        (8, 1, *HERE, 80, "x", cutoff + timedelta(microseconds=1)),
    )
    job.catch_up()
    logos.deliver(detection(1), detection(1))
    job.catch_up()
    assert collect_tuples(job.read("pairs"), "det_id", "word_id", "paired_at") == [
        (1, 7, cutoff)
    ]


def test_stale_results_are_removed(session, class_map, tmp_path):
    logos = StreamInputDir(session, tmp_path, "detections")
    words = StreamInputDir(session, tmp_path, "ocr_words")
    job = keep_results_current(
        logos.stream, words.stream, class_map, str(tmp_path / "out")
    )
    words.deliver((7, 1, *HERE, 80, "x", NOON))
    logos.deliver(detection(2, image_id=2), detection(3, image_id=3))
    job.catch_up()
    assert collect_tuples(job.read("results"), "image_id", "source") == [
        (1, "ocr"),
        (2, "logo"),
        (3, "logo"),
    ]
    logos.deliver(detection(1), detection(4, image_id=2, epoch=2, score=0.1))
    job.catch_up()
    assert collect_tuples(job.read("results"), "image_id", "source") == [
        (1, "pair"),
        (3, "logo"),
    ]
    latest_changes_df = (
        Journal(session, str(tmp_path / "out/results"))
        .entry(1)
        .current()
        .read("changes")
    )
    assert latest_changes_df.filter("image_id = 3").isEmpty()


@pytest.mark.background
def test_results_recover_from_crash_of_either_query_without_rereading_input(
    spark, tmp_path
):
    logos = StreamInputDir(spark, tmp_path, "detections")
    words = StreamInputDir(spark, tmp_path, "ocr_words")
    class_map_df = make_df(spark, "class_map", [("Acme", 0, 1, 1)])
    job = keep_results_current(
        logos.stream, words.stream, class_map_df, str(tmp_path / "out"), page_rows=1
    )
    logos.deliver(detection(1), detection(2, score=0.8), detection(3, place=THERE))
    job.catch_up()
    for commit_file in tmp_path.glob("out/*_checkpoint/commits/*"):
        commit_file.unlink()
    job.catch_up()
    # Corrupt the processed files so that any batch that rereads them fails.
    for processed_file in [
        *logos.folder.glob("*.parquet"),
        *tmp_path.glob("out/arrivals/*/*.parquet"),
    ]:
        processed_file.write_bytes(b"spoilt")
    words.deliver((7, 1, *HERE, 80, "x", NOON))
    job.catch_up()
    assert collect_tuples(job.read("results"), "entry", "source") == [
        (1, "pair"),
        (3, "logo"),
    ]


@pytest.mark.background
def test_box_is_matched_once_per_epoch_without_rereading_previous_matches(
    spark, tmp_path
):
    source = StreamInputDir(spark, tmp_path, "detections")
    class_map_df = make_df(spark, "class_map", [("Acme", 0, 1, 1)])
    ground_truth_df = make_df(
        spark, "annotations", [(1, 1, 0, *HERE), (2, 1, 0, *THERE)]
    )
    job = track_precision_and_recall(
        source.stream,
        ground_truth_df,
        class_map_df,
        str(tmp_path / "out"),
        lateness="1 day",
    )
    source.deliver(detection(1))
    job.catch_up()
    # Corrupt the processed files so that any batch that rereads them fails.
    for processed_file in tmp_path.glob("out/findings/*/*.parquet"):
        processed_file.write_bytes(b"spoilt")
    source.deliver(
        detection(2),
        detection(3, epoch=2),
        detection(4, place=THERE, at=LATE_TIMESTAMP),
    )
    job.catch_up()
    assert collect_tuples(job.read("figures")) == [
        (1, 0, 2, 1, 2, 0.5, 0.5),
        (2, 0, 1, 1, 2, 1.0, 0.5),
    ]


@pytest.mark.background
@pytest.mark.parametrize("deliveries", [1, 10])
def test_results_are_independent_of_input_batching(
    spark, awkward, tmp_path, deliveries
):
    tables = Tables(spark, awkward)
    build_job = partial(
        keep_results_current, class_map=tables.class_map, folder=str(tmp_path)
    )
    job = replay(
        {"detections": tables.detections, "ocr_words": tables.ocr_words},
        build_job,
        str(tmp_path),
        deliveries,
    )
    assert_same_rows(
        job.read("results"),
        sql_result(awkward, inference_sql.NEWEST_MARKS_SQL).to_pylist(),
    )


def test_stream_join_handles_boxes_of_any_size(session, class_map, tmp_path):
    logos = StreamInputDir(session, tmp_path, "detections")
    words = StreamInputDir(session, tmp_path, "ocr_words")
    boxes = [(0, 0, width, 9) for width in (9, 1e100, 4.0**200, 1e200, 1e306)] + [
        (-1e308, 0, 1e308, 9)
    ]
    logo_rows = [detection(n, n, place=box) for n, box in enumerate(boxes)]
    word_rows = [(n, n, *box, 80, "x", NOON) for n, box in enumerate(boxes)]
    logos.deliver(*logo_rows)
    words.deliver(*word_rows)
    job = pair_logos_and_words(
        logos.stream, words.stream, class_map, str(tmp_path / "out")
    )
    job.catch_up()
    stored_logos_df = logos_from_stored(
        make_df(session, "detections", logo_rows), class_map
    )
    batch_pairs_df = fuse_ocr(stored_logos_df, make_df(session, "ocr_words", word_rows))
    assert (
        collect_tuples(job.read("pairs"), "det_id")
        == collect_tuples(batch_pairs_df, "det_id")
        == [(n,) for n in range(5)]
    )


@pytest.mark.background
def test_known_skewed_cell_is_salted_on_both_sides_and_keeps_salting_across_restarts(
    spark, tmp_path
):
    session = spark.newSession()
    output_dir = str(tmp_path / "out")
    session.conf.set("spark.boxwright.join_partners", 20)
    class_map_df = make_df(session, "class_map", [("Acme", 0, 1, 1)])
    logo_rows = [*map(detection, range(200)), detection(200, image_id=2)]
    word_rows = [(n, 1 if n < 100 else 2, *HERE, 80, "x", NOON) for n in range(101)]
    skewed_cells_df = find_skewed_cells(
        make_df(session, "detections", logo_rows),
        make_df(session, "ocr_words", word_rows),
        class_map_df,
    )
    assert collect_tuples(
        skewed_cells_df.filter("word_lanes > 1"), "image_id", "logo_lanes", "word_lanes"
    ) == [(1, 10, 5)]

    logos = StreamInputDir(session, tmp_path, "detections")
    words = StreamInputDir(session, tmp_path, "ocr_words")
    for run_index, options in enumerate(
        [{"lanes": 2, "piles": skewed_cells_df}, {"lanes": 7}]
    ):
        logos.deliver(*logo_rows[run_index::2])
        words.deliver(*word_rows[1 - run_index :: 2])
        job = pair_logos_and_words(
            logos.stream, words.stream, class_map_df, output_dir, **options
        )
        job.catch_up()
    assert collect_tuples(job.read("pairs"), "det_id", "word_id") == sorted(
        [*product(range(200), range(100)), (200, 100)]
    )
    for side in ("left", "right"):
        state_df = (
            session.read.format("statestore")
            .option("joinSide", side)
            .load(f"{output_dir}/pairs_checkpoint")
        )
        assert max(collect_tuples(state_df.groupBy("key").count(), "count")) < (40,)


def test_replay_runs_in_reused_session_and_preserves_config(spark, awkward, tmp_path):
    reused_session = SparkSession.builder.config(
        map={"spark.driver.memory": "1g", "spark.boxwright.note": "a"}
    ).getOrCreate()
    tables = Tables(reused_session, awkward)
    conf_values = []

    def build_job(detections):
        conf_values.append(detections.sparkSession.conf.get("spark.boxwright.note"))
        return count_logos(detections, tables.class_map, str(tmp_path))

    assert (
        replay(
            {"detections": tables.detections}, build_job, str(tmp_path), deliveries=1
        )
        .read("counts")
        .count()
        > 0
    )
    assert set(conf_values) == {"a"}
