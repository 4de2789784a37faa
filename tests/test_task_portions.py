"""Test that rows per task stay bounded as the table grows when ranking and matching detections."""

from pyspark.sql.functions import spark_partition_id

from boxwright.operators.diagnostics import error_breakdown
from boxwright.operators.matching import Trial
from tests.support import NOON, make_df, new_session_with_limits, collect_tuples


def test_matching_scales_partition_count_instead_of_partition_size(spark):
    session = new_session_with_limits(spark, task_rows=200)
    box = (0, 0, 9, 9)
    detections_df = make_df(
        session, "detections", [(n, n // 2, 1, 0, 0.9, *box, NOON) for n in range(4000)]
    )
    ground_truth_df = make_df(
        session, "annotations", [(n, n, 0, *box) for n in range(1500)]
    )
    trial = Trial.of_stored(
        detections_df,
        ground_truth_df,
        make_df(session, "class_map", [("Acme", 0, 1, 1)]),
    )
    partition_sizes_df = (
        trial.matches().withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert max(collect_tuples(partition_sizes_df, "count")) < (300,)
    assert collect_tuples(error_breakdown(trial)) == [(1, 0, 1500, 1500, 0, 0, 1000, 0)]
