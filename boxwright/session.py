"""A Spark session with the settings that the jobs are tuned for. Any other session gives the same results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session, and isolated class loaders slow down every compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark regenerates the plan description after every stage, even if it is never viewed.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("boxwright").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
