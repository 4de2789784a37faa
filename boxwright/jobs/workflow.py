"""Multi-stage pipeline from annotation files to logo detections."""

from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from boxwright import stages
from boxwright.functions.sql import named
from boxwright.plans.workspace import new_temp_path
from boxwright.sinks.store import Store
from boxwright.sources.tables import Tables
from boxwright.stages import RESULT_TABLES, StageInputs, StageSettings


class _StopRequested(Exception):
    """Raised to abort a run after a stage's last write but before the stage is marked complete."""


def run_stages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: StageSettings = StageSettings(),
    stop_in: str | None = None,
) -> DataFrame:
    """Run or resume ingestion, preparation and inference, and report each stage's ``status`` and stored ``n_rows``.

    ``stop_in`` names a stage to abort just before it completes, to simulate a failure.
    """
    tables = Tables(spark, data_dir)
    output_dir = output or new_temp_path(spark, "stages")
    inputs = StageInputs(
        tables.csv_lines,
        tables.class_file(),
        tables.images,
        tables.predictions,
        tables.class_map,
        tables.ocr_words,
    )
    status = dict.fromkeys(RESULT_TABLES, "waiting")

    def on_stage_event(stage: str, event: str) -> None:
        status[stage] = "stopped" if event == "written" else event
        if (stage, event) == (stop_in, "written"):
            raise _StopRequested

    def count_stored_rows(stage: str) -> int | None:
        version = Store(spark, f"{output_dir}/{stage}").current()
        return (
            sum(version.read(name).count() for name in RESULT_TABLES[stage])
            if version
            else None
        )

    with suppress(_StopRequested):
        stages.run_stages(inputs, output_dir, settings, on_stage_event)
    report = pa.Table.from_pylist(
        [
            {"stage": s, "status": status[s], "n_rows": count_stored_rows(s)}
            for s in status
        ]
    )
    return spark.createDataFrame(report, "stage string, status string, n_rows bigint")


def run_stages_with_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate failure recovery with three runs: one aborted during preparation, one that resumes, and a no-op."""
    output_dir = output or new_temp_path(spark, "stages")
    aborted_df, resumed_df, noop_df = (
        run_stages(spark, data_dir, output_dir, stop_in=stop_in).select(
            *named(run=str(run)), "*"
        )
        for run, stop_in in enumerate(["prepare", None, None], 1)
    )
    return aborted_df.union(resumed_df).union(noop_df)
