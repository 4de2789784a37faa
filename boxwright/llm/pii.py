"""PII detection and redaction. Runs as per-row SQL expressions, with no Python UDFs and no shuffle.

Strict patterns with checksums produce the base spans. Loose patterns generate many more candidates; boosted trees
score those on format and context, and a calibrated threshold per kind determines which are also redacted.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from boxwright.functions.sql import double, literal, named, uniform
from boxwright.llm.boosting import Tree, fit_calibration, fit_trees, sigmoid
from boxwright.llm.documents import pack_columns, unpack_columns
from boxwright.llm.formulas import let, prefix_scan
from boxwright.llm.pii_candidates import (
    STRICT_PATTERNS,
    FEATURE_VECTOR,
    FEATURES,
    KINDS,
    LOOSE_PATTERNS,
    candidate_spans_expr,
)
from boxwright.llm.plans import bounded_sample
from boxwright.plans.shaping import with_columns_once

_SPAN_STRUCT = "named_struct('kind', span.kind, 'start', span.start, 'end', span.end)"


@dataclass(frozen=True)
class PiiSettings:
    """Training settings for the span model.

    Attributes:
        sample_spans: Maximum number of candidate spans in the hash-based sample used to fit the model.
        held_out: Fraction of texts held out from tree training to calibrate probabilities and thresholds.
        min_overlap: Minimum intersection over union with a ground-truth span of the same kind for a positive label.
        recall_weight: Importance of recall relative to precision; the beta of the F-beta score.
    """

    sample_spans: int = 50_000
    held_out: float = 0.3
    min_overlap: float = 0.8
    recall_weight: float = 2.0
    n_trees: int = 40
    depth: int = 4
    learning_rate: float = 0.4


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with calibration parameters and a redaction probability threshold for each PII kind."""

    trees: list[Tree]
    slope: float
    shift: float
    thresholds: Mapping[str, float]

    def selects(self) -> str:
        """Return a SQL predicate that is true when a candidate ``span`` is classified as PII."""
        margin = let(
            "x", FEATURE_VECTOR, " + ".join(tree.sql("x") for tree in self.trees)
        )
        cases = " ".join(
            f"WHEN '{kind}' THEN {double(threshold)}"
            for kind, threshold in self.thresholds.items()
        )
        return f"1 / (1 + exp(-({double(self.slope)} * {margin} + {double(self.shift)}))) > CASE span.kind {cases} END"


def fit_span_model(
    labelled_docs: DataFrame, settings: PiiSettings = PiiSettings()
) -> SpanModel:
    """Fit on ``text`` and all its ground-truth ``spans``. A model trained without candidates selects none."""
    intersection = "least(span.end, truth.end) - greatest(span.start, truth.start)"
    union = "greatest(span.end, truth.end) - least(span.start, truth.start)"
    label_expr = f"exists(spans, truth -> truth.kind = span.kind AND {intersection} >= {settings.min_overlap} * ({union}))"
    examples = f"transform({candidate_spans_expr(LOOSE_PATTERNS)}, span -> struct(span.start, {FEATURE_VECTOR} AS x, {label_expr} AS is_right))"
    texts = labelled_docs.selectExpr(
        "coalesce(text, '') AS text", "spans", "xxhash64(text) AS text_hash"
    )
    candidates = texts.selectExpr("text_hash", f"inline({examples})")
    sample = bounded_sample(
        candidates, settings.sample_spans, "text_hash", "start", "x"
    )
    sample = sample.selectExpr(
        "*", f"{uniform(1, 'text_hash')} < {settings.held_out} AS held_out"
    )
    rows = sorted(
        sample.groupBy("held_out", "x")
        .agg(*named(n_right="count_if(is_right)", n="count(*)"))
        .collect()
    )

    features = np.array([row.x for row in rows], np.int64).reshape(-1, len(FEATURES))
    positives, totals = (
        np.array([row[name] for row in rows], float) for name in ("n_right", "n")
    )
    holdout_mask = np.array([row.held_out for row in rows], bool)
    hyperparams = settings.n_trees, settings.depth, settings.learning_rate
    trees = fit_trees(
        features[~holdout_mask],
        positives[~holdout_mask],
        totals[~holdout_mask],
        *hyperparams,
    )

    features, positives, totals = (
        features[holdout_mask],
        positives[holdout_mask],
        totals[holdout_mask],
    )
    margins = sum(tree.predict(features) for tree in trees)
    slope, intercept = fit_calibration(margins, positives, totals)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {}
    for kind in KINDS:
        kind_mask = features[:, list(FEATURES).index(f"is_{kind}")] == 1
        thresholds[kind] = _best_threshold(
            probs[kind_mask],
            positives[kind_mask],
            totals[kind_mask],
            settings.recall_weight,
        )
    return SpanModel(trees, slope, intercept, thresholds)


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``base_spans``, ``spans`` and ``redacted`` to every row. Spans are sorted in ``KINDS`` order, then by start.

    ``spans`` holds all base spans, plus the selected candidates not contained in another span. In ``redacted``, each
    covered range is replaced with a placeholder such as ``[EMAIL]``. Null text is treated as an empty string.
    """
    detected = with_columns_once(
        pack_columns(docs, *named(text="coalesce(text, '')")),
        base_spans=f"transform({candidate_spans_expr(STRICT_PATTERNS)}, span -> {_SPAN_STRUCT})",
        selected=f"transform(filter({candidate_spans_expr(LOOSE_PATTERNS)}, span -> {model.selects()}), span -> {_SPAN_STRUCT})",
        by_start=f"sort_array(concat({_sortable_spans_expr('base_spans', False)}, {_sortable_spans_expr('selected', True)}))",
        # Running maximum of the end offsets before each span; the last element is the overall maximum.
        reach=f"concat(array(0), {prefix_scan('by_start.end', 'greatest({}, {})')})",
    )
    retained_spans = (
        "filter(by_start, (span, n) -> NOT span.optional OR span.end > reach[n])"
    )
    sort_key = f"struct(array_position({literal(KINDS)}, span.kind) AS rank, span.start, span.end, span.kind)"
    spans = f"transform(sort_array(transform({retained_spans}, span -> {sort_key})), span -> {_SPAN_STRUCT})"
    return unpack_columns(
        detected, base_spans="base_spans", spans=spans, redacted=_redacted_text_expr()
    )


def _sortable_spans_expr(spans: str, optional: bool) -> str:
    """Build SQL for span structs that sort by start, then longest first, then base spans before selected ones."""
    fields = f"span.start, -span.end AS shortness, {optional} AS optional, span.kind, span.end"
    return f"transform({spans}, span -> struct({fields}))"


def _redacted_text_expr() -> str:
    """Build SQL for the redacted text. UTF-32 keeps each slice O(slice length), even in long texts with many spans."""

    def slice_expr(start: str, end: str) -> str:
        return (
            f"decode(substring(wide, 4 * {start} + 1, 4 * ({end} - {start})), 'UTF-32')"
        )

    segment = f"IF(span.start < reach[n], '', concat({slice_expr('reach[n]', 'span.start')}, '[', upper(span.kind), ']'))"
    tail = slice_expr("element_at(reach, -1)", "length(text)")
    redacted = (
        f"concat(array_join(transform(by_start, (span, n) -> {segment}), ''), {tail})"
    )
    return f"IF(size(by_start) = 0, text, {let('wide', "encode(make_valid_utf8(text), 'UTF-32')", redacted)})"


def _best_threshold(
    probs: np.ndarray, positives: np.ndarray, totals: np.ndarray, beta: float
) -> float:
    """Return the threshold with the highest F-beta score, breaking ties by closeness to 0.5."""

    def fbeta_score(threshold: float) -> float:
        predicted = probs > threshold
        return (
            (1 + beta**2)
            * positives[predicted].sum()
            / max(1, beta**2 * positives.sum() + totals[predicted].sum())
        )

    return max(
        (n / 20 for n in range(1, 20)),
        key=lambda threshold: (fbeta_score(threshold), -abs(threshold - 0.5)),
    )
