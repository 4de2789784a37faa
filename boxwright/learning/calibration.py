"""Calibrate scores into true-positive probabilities using per-epoch isotonic regression."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxwright.functions.sql import clamp, exprs, named

BINS = 100
_BIN_POSITION = f"({clamp('score', '0D', '1D')} * {BINS})"
_BIN = f"least(int({_BIN_POSITION}), {BINS - 1})"


def fit(examples: DataFrame) -> DataFrame:
    """Fit a calibration table with the probabilities at the ``low`` and ``high`` edges of each ``epoch`` and score ``bin``.

    The examples are aggregated into a histogram first, so the regression runs on at most ``BINS`` rows per epoch.
    """
    counts = named(n="count(*)", hits="count_if(is_tp)")
    histogram = examples.groupBy("epoch", *named(bin=_BIN)).agg(*counts)
    return histogram.groupBy("epoch").applyInArrow(
        _fit_isotonic, "epoch int, bin bigint, low double, high double"
    )


def _fit_isotonic(histogram: pa.Table) -> pa.Table:
    """Pool adjacent violators until the hit rate is non-decreasing, then interpolate linearly between pool centres."""
    pools = []
    for row in histogram.sort_by("bin").to_pylist():
        pool = np.array([row["n"], row["hits"], row["n"] * (row["bin"] + 0.5)])
        while pools and pools[-1][1] / pools[-1][0] > pool[1] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    counts, hits, position_sums = np.transpose(pools)
    edge_probs = np.interp(np.arange(BINS + 1), position_sums / counts, hits / counts)
    epoch = pa.repeat(histogram["epoch"][0], BINS)
    return pa.table(
        {
            "epoch": epoch,
            "bin": range(BINS),
            "low": edge_probs[:-1],
            "high": edge_probs[1:],
        }
    )


def predict(detections: DataFrame, model: DataFrame) -> DataFrame:
    """Add a calibrated ``probability`` column, falling back to the raw score for epochs missing from the model."""
    interpolated = f"least(high, low + (high - low) * ({_BIN_POSITION} - bin))"
    binned = detections.withColumns(exprs(bin=_BIN)).join(
        model, ["epoch", "bin"], "left"
    )
    return binned.select(
        *detections.columns, *named(probability=f"coalesce({interpolated}, score)")
    )
