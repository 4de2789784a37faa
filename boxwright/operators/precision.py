"""Precision-recall curves and average precision (AP)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from boxwright.functions.sql import clamp, double, exprs, literal, named
from boxwright.operators.classes import cross_join_classes
from boxwright.operators.matching import Trial, is_true_positive
from boxwright.plans.lookups import materialize_lookup
from boxwright.plans.ordered import OrderedGroups, over, top_per_group
from boxwright.plans.workspace import materialize

SCORE_DESC_ORDER = ("-score", "image_id", "det_id")

# AP is undefined for classes without ground-truth boxes, so both means exclude them.
_MEAN_AP = "try_divide(sum(ap) {over}, count_if(n_truth > 0) {over})"
_WEIGHTED_AP = "try_divide(sum(ap * n_truth) {over}, sum(n_truth) {over})"


def materialize_outcomes(trial: Trial, *extra_cols: str) -> DataFrame:
    """Run matching once and materialize the columns needed for precision-recall curves."""
    return materialize(
        trial.matches().select(
            *trial.class_keys, "score", "image_id", "det_id", "is_tp", *extra_cols
        )
    )


def build_class_report(trial: Trial, metrics_df: DataFrame) -> DataFrame:
    """Report metrics for every run and class, adding ``class_name`` and ``n_truth`` and filling nulls with 0."""
    run_classes_df = cross_join_classes(trial.runs, trial.class_map).join(
        trial.truth_counts(), "label", "left"
    )
    metric_cols = [name for name in metrics_df.columns if name not in trial.class_keys]
    report_df = run_classes_df.join(metrics_df, trial.class_keys, "left").fillna(
        0, ["n_truth", *metric_cols]
    )
    return report_df.select(*trial.class_keys, "class_name", "n_truth", *metric_cols)


def _rank_outcomes(
    trial: Trial, outcomes: DataFrame, **tp_count_exprs: str
) -> OrderedGroups:
    return OrderedGroups.of(outcomes, trial.class_keys, SCORE_DESC_ORDER).running_sums(
        rank="1", **tp_count_exprs
    )


def pr_curve(trial: Trial) -> DataFrame:
    """Return one precision-recall point per detection, for classes with ground-truth boxes.

    ``envelope`` is the interpolated precision: the maximum at this or any later rank.
    """
    curves = _rank_outcomes(
        trial, materialize_outcomes(trial), n_tp="int(is_tp)"
    ).max_ahead(envelope="n_tp / rank")
    points_df = curves.result().join(materialize_lookup(trial.truth_counts()), "label")
    metrics = named(
        n_fp="rank - n_tp", recall="n_tp / n_truth", precision="n_tp / rank"
    )
    return points_df.select(
        *trial.class_keys, "rank", "det_id", "score", "n_tp", *metrics, "envelope"
    )


def average_precision(trial: Trial, outcomes: DataFrame | None = None) -> DataFrame:
    """Compute ``n_truth``, ``n_detections``, ``n_tp`` and ``ap`` per run and class.

    AP is the area under the precision envelope. Recall rises by 1 / n_truth at each true positive, so the area is
    the sum of the envelope at the true positives, divided by n_truth.
    Pass ``outcomes`` to reuse the result of ``materialize_outcomes``.
    """
    outcomes = materialize_outcomes(trial) if outcomes is None else outcomes
    # A false positive never raises precision, so the envelope can be computed from the true positives alone.
    true_positives = _rank_outcomes(trial, outcomes, n_tp="int(is_tp)").narrowed(
        lambda df: df.filter("is_tp")
    )
    counts_df = outcomes.groupBy(*trial.class_keys).agg(*named(n_detections="count(*)"))
    report_df = build_class_report(
        trial, counts_df.join(_envelope_areas(true_positives), trial.class_keys, "left")
    )
    return report_df.withColumns(exprs(ap="area / greatest(n_truth, 1)")).drop("area")


def _envelope_areas(true_positives: OrderedGroups) -> DataFrame:
    envelopes_df = true_positives.max_ahead(envelope="n_tp / rank").result()
    return envelopes_df.groupBy(*true_positives.keys).agg(
        *named(n_tp="count(*)", area="sum(envelope)")
    )


def evaluate(trial: Trial) -> DataFrame:
    """Compute ``average_precision`` and add the run's ``mean_ap`` and ``weighted_ap`` to every row."""
    run_window = f"OVER (PARTITION BY {', '.join(trial.runs.columns)})"
    means = exprs(
        mean_ap=_MEAN_AP.format(over=run_window),
        weighted_ap=_WEIGHTED_AP.format(over=run_window),
    )
    return average_precision(trial).withColumns(means)


def mean_average_precision(
    per_class_df: DataFrame, keys: Sequence[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Group by ``keys`` and compute the sums of ``count_cols``, mean AP, and AP weighted by ground-truth count."""
    totals = named(**{name: f"sum({name})" for name in count_cols})
    means = named(
        mean_ap=_MEAN_AP.format(over=""), weighted_ap=_WEIGHTED_AP.format(over="")
    )
    return per_class_df.groupBy(*keys).agg(*totals, *means)


def map_by_iou_threshold(
    trial: Trial, iou_percents: Sequence[int] = range(50, 100, 5)
) -> DataFrame:
    """Compute mean and weighted AP at each IoU threshold ``iou_pct``. Matching and ranking run only once."""
    matches_df = trial.matches(report_from=min(iou_percents) / 100)
    tp_flags = {
        f"hit_{pct}": is_true_positive(double(pct / 100)) for pct in iou_percents
    }
    outcomes = materialize(
        matches_df.select(
            *trial.class_keys, "score", "image_id", "det_id", *named(**tp_flags)
        )
    )
    tp_counts = {f"tp_{pct}": f"int(hit_{pct})" for pct in iou_percents}

    def unpivot_thresholds(df: DataFrame) -> DataFrame:
        stack_args = ", ".join(f"{pct}, hit_{pct}, tp_{pct}" for pct in iou_percents)
        stack_expr = (
            f"stack({len(iou_percents)}, {stack_args}) AS (iou_pct, is_tp, n_tp)"
        )
        return (
            df.filter(" OR ".join(tp_flags))
            .selectExpr("*", stack_expr)
            .filter("is_tp")
            .drop(*tp_flags, *tp_counts)
        )

    areas_df = _envelope_areas(
        _rank_outcomes(trial, outcomes, **tp_counts).narrowed(
            unpivot_thresholds, "iou_pct"
        )
    )

    grid_df = cross_join_classes(
        trial.runs.selectExpr("*", f"explode({literal(iou_percents)}) AS iou_pct"),
        trial.class_map,
    )
    per_class_df = (
        grid_df.join(trial.truth_counts(), "label", "left")
        .join(areas_df, [*trial.class_keys, "iou_pct"], "left")
        .withColumns(exprs(n_tp="coalesce(n_tp, 0)", ap="coalesce(area / n_truth, 0D)"))
    )
    return mean_average_precision(
        per_class_df, [*trial.runs.columns, "iou_pct"], ["n_tp"]
    )


def best_score_thresholds(trial: Trial) -> DataFrame:
    """Find the score threshold with the highest F1 per run and class, breaking ties by the highest threshold."""
    keys = trial.class_keys
    counts_df = (
        trial.matches()
        .groupBy(*keys, "score")
        .agg(*named(n="count(*)", hits="count_if(is_tp)"))
    )
    totals_df = (
        OrderedGroups.of(materialize(counts_df), keys, ["-score"])
        .running_sums(n_kept="n", n_tp="hits")
        .result()
    )
    metrics = named(
        precision="n_tp / n_kept",
        recall="n_tp / n_truth",
        f1="2 * n_tp / (n_kept + n_truth)",
    )
    metrics_df = totals_df.join(
        materialize_lookup(trial.truth_counts()), "label"
    ).select(*keys, *named(threshold="score"), "n_kept", "n_tp", "n_truth", *metrics)
    return top_per_group(metrics_df, keys, ["-f1", "-threshold"])


def approx_average_precision(trial: Trial, bins: int = 4096) -> DataFrame:
    """Compute bounds on average precision from a score histogram, without sorting the detections.

    Only the order within a bin is unknown. Ranking its true positives first gives the upper bound, and ranking them
    last gives the lower bound. ``ap_estimate`` is the midpoint, so its error is at most half the gap.
    """
    keys = trial.class_keys
    binned_df = trial.matches().withColumns(
        exprs(bin=f"int({clamp('score', '0D', '1D')} * {bins})")
    )
    histogram_df = binned_df.groupBy(*keys, "bin").agg(
        *named(n="count(*)", hits="count_if(is_tp)")
    )
    desc_window = over(keys, ["bin DESC"], "ROWS UNBOUNDED PRECEDING")
    asc_window = over(keys, ["bin"], "ROWS UNBOUNDED PRECEDING")
    envelopes_df = (
        histogram_df.withColumns(
            exprs(rank=f"sum(n) {desc_window}", n_tp=f"sum(hits) {desc_window}")
        )
        .filter("hits > 0")
        .withColumns(
            exprs(
                low=f"max(n_tp / rank) {asc_window}",
                high=f"max(n_tp / (rank - n + hits)) {asc_window}",
            )
        )
    )
    areas_df = envelopes_df.groupBy(*keys).agg(
        *named(n_tp="sum(hits)", low="sum(hits * low)", high="sum(hits * high)")
    )
    area_exprs = {"ap_estimate": "(low + high) / 2", "ap_low": "low", "ap_high": "high"}
    metrics = named(
        **{name: f"{area} / greatest(n_truth, 1)" for name, area in area_exprs.items()}
    )
    return build_class_report(trial, areas_df).select(
        *keys, "n_truth", "n_tp", *metrics
    )
