"""Box shape statistics for choosing anchor settings."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from boxwright.functions.boxes import BOX
from boxwright.functions.sql import double, exprs, finite, literal, named, truncate
from boxwright.plans.workspace import materialize

_RATIO = f"try_divide({BOX.height}, {BOX.width})"

# The logarithm of a double lies within 750 of 0, so the first histogram has at most 96,000 bins. Each refinement has
# _RESOLUTION_FACTOR bins for each of the few that span a cluster boundary. Powers of two keep the bins exactly nested.
_INITIAL_RESOLUTION = 64
_RESOLUTION_FACTOR = 256


def approx_box_quantiles(
    boxes: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate per-label quantiles of box ``side`` (square root of the area) and ``ratio`` (height over width).

    The rank error is at most 1 / ``accuracy`` of the label's box count. Only the quantile sketches are shuffled.
    """
    measures = {"side": f"sqrt({BOX.area()})", "ratio": _RATIO}
    fractions = literal(pct / 100 for pct in percentiles)
    sketches = named(
        **{
            name: f"percentile_approx({value}, {fractions}, {accuracy})"
            for name, value in measures.items()
        }
    )
    return (
        boxes.groupBy("label")
        .agg(*named(n_boxes="count(*)"), *sketches)
        .unpivot(["label", "n_boxes"], list(measures), "measure", "quantiles")
        .selectExpr("*", f"posexplode({literal(percentiles)}) AS (n, pct)")
        .selectExpr("label", "measure", "pct", "n_boxes", "quantiles[n] AS value")
    )


def fit_anchor_ratios(
    boxes: DataFrame,
    initial_ratios: Sequence[float] = (0.5, 1, 2),
    tolerance: float = 0.001,
    max_iterations: int = 50,
) -> DataFrame:
    """Fit anchor ratios to non-empty boxes by exact k-means on the logarithm of height over width.

    K-means runs on a histogram to avoid scanning the boxes on every iteration. The result is exact as long as no bin
    spans a cluster boundary, so such bins are refined until none remain. This takes only a few scans in total.
    """
    log_ratios = materialize(
        boxes.select(*named(value=f"ln({_RATIO})")).where(finite("value"))
    )
    bins = _histogram(log_ratios, double(_INITIAL_RESOLUTION))
    while True:
        fitted, spans_boundary = _k_means(
            bins, np.log(initial_ratios), tolerance, max_iterations
        )
        if not spans_boundary.any():
            return boxes.sparkSession.createDataFrame(
                fitted, "ratio_no int, ratio double, n_boxes bigint, rounds int"
            )
        # Finer bins shift the centroids slightly, so the neighbouring bins are likely to need refining too.
        refine_mask = (
            spans_boundary | np.roll(spans_boundary, 1) | np.roll(spans_boundary, -1)
        )
        cases = (
            f"WHEN {_bin_expr(double(resolution))} IN ({', '.join(map(double, bin_ids))}) THEN {double(resolution * _RESOLUTION_FACTOR)}"
            for resolution, bin_ids in bins[refine_mask].groupby("zoom").bin
        )
        bins = pd.concat(
            [bins[~refine_mask], _histogram(log_ratios, f"CASE {' '.join(cases)} END")]
        ).sort_values("low")


def _bin_expr(resolution: str) -> str:
    return truncate(f"value * {resolution}")


def _histogram(values: DataFrame, resolution: str) -> pd.DataFrame:
    """Build a histogram with bin width 1 / ``resolution``, skipping rows where that SQL expression is null."""
    binned = (
        values.withColumns(exprs(zoom=resolution))
        .where("zoom IS NOT NULL")
        .groupBy("zoom", *named(bin=_bin_expr("zoom")))
    )
    summary = binned.agg(
        *named(low="min(value)", high="max(value)", n="count(*)", total="sum(value)")
    )
    return summary.toArrow().to_pandas().sort_values("low")


def _k_means(
    bins: pd.DataFrame, centroids: np.ndarray, tolerance: float, max_iterations: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the fitted ratios and a mask of the bins that spanned a cluster boundary in any iteration.

    Empty clusters keep their previous centroid.
    """
    spans_boundary = np.zeros(len(bins), bool)
    points = np.stack(
        [bins.low, bins.high, (bins.total / bins.n).clip(bins.low, bins.high)]
    )
    for iteration in range(1, max_iterations + 1):
        low_cluster, high_cluster, mean_cluster = abs(
            points[:, :, None] - centroids
        ).argmin(axis=2)
        spans_boundary |= low_cluster != high_cluster
        counts, totals = (
            np.bincount(mean_cluster, weights, len(centroids))
            for weights in (bins.n, bins.total)
        )
        centroids, prev_centroids = (
            np.divide(totals, counts, out=centroids.copy(), where=counts > 0),
            centroids,
        )
        if abs(centroids - prev_centroids).max() < tolerance:
            break
    columns = [
        range(len(centroids)),
        np.exp(centroids),
        counts,
        [iteration] * len(centroids),
    ]
    return (
        pa.table(dict(zip(("ratio_no", "ratio", "n_boxes", "rounds"), columns))),
        spans_boundary,
    )
