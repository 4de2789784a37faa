"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

Each text gets a single score, the dot product of its hashed features and a weight vector shared by all grades. Ordered
thresholds separate the grades, so the probability of a grade above ``k`` is ``sigmoid(score - thresholds[k])``.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from boxwright.functions.sql import double, exprs, finite
from boxwright.llm.arrays import (
    ALPHANUMERIC_WORD_TABLE,
    change_mask,
    mix64,
    hash_word_prefixes,
    hash_words,
)
from boxwright.llm.documents import WORD, pack_columns, unpack_columns
from boxwright.llm.plans import bounded_sample
from boxwright.llm.tasks import broadcast, map_texts, make_text_udf

# Maps a word to its shape: preserves length, case and punctuation, but not the specific letters or digits.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (
        string.ascii_uppercase + string.digits + "\t\n\v\f\r" + string.ascii_lowercase
    ).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b" " * 5 + b"a" * 154,
)
# Words with a common prefix share stem features, which lets the model generalise to rare word forms.
_STEM_BYTES = (4, 6, 8)
_REPETITION, _SHORTNESS, _FIRST_HASHED = range(3)


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality model.

    Attributes:
        sample_documents: Maximum number of rated documents in the hash-based training sample.
        sample_values: The sample is also truncated once it reaches this many feature values.
        feature_bits: Words, stems and word shapes are hashed to ``2 ** feature_bits`` features.
        min_documents: Minimum document frequency in the sample. Rarer features get zero weight.
        penalty: L2 regularisation strength.
        steps: Number of full-batch Adam steps.
    """

    sample_documents: int = 10_000
    sample_values: int = 5_000_000
    feature_bits: int = 20
    min_documents: int = 3
    penalty: float = 1e-5
    steps: int = 300


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: sorted observed ``grades``, feature weights, and ascending thresholds between adjacent grades."""

    grades: list[float]
    weights: np.ndarray
    thresholds: list[float]

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        row_indices, features, values = extract_text_features(
            texts, len(self.weights).bit_length() - 1
        )
        return np.bincount(row_indices, self.weights[features] * values, len(texts))


def extract_text_features(
    texts: Sequence[bytes], bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format (text indices, feature indices, values), sorted by text.

    The value of a word, stem or word shape is the square root of its relative frequency in the text. Two additional
    features measure the fraction of repeated bigrams and how short the text is.
    """
    words, n_words = hash_words(texts, ALPHANUMERIC_WORD_TABLE)
    shapes, n_shapes = hash_words(texts, _WORD_SHAPE_TABLE)
    stems, stem_rows = hash_word_prefixes(texts, ALPHANUMERIC_WORD_TABLE, _STEM_BYTES)
    text_indices = np.arange(len(texts))
    rows = np.concatenate(
        [np.repeat(text_indices, n_words), np.repeat(text_indices, n_shapes), stem_rows]
    )
    hashed = np.maximum(
        _FIRST_HASHED,
        (np.concatenate([words, ~shapes, stems]) >> (64 - bits)).view(np.int64),
    )
    fixed_keys = [text_indices << bits | _REPETITION, text_indices << bits | _SHORTNESS]
    keys, counts = np.unique(
        np.concatenate([rows << bits | hashed, *fixed_keys]), return_counts=True
    )
    row_indices = keys >> bits
    features = keys & (2**bits - 1)
    values = np.sqrt(counts / np.maximum(1, n_shapes)[row_indices])

    same_text = ~change_mask(rows[: len(words)])
    bigrams = np.sort(
        (
            rows[: len(words)] << 40
            | (mix64(np.roll(words, 1) * 3 + words) >> 24).view(np.int64)
        )[same_text]
    )
    n_repeated = np.bincount(bigrams[~change_mask(bigrams)] >> 40, minlength=len(texts))
    values[features == _REPETITION] = n_repeated / np.maximum(1, n_words)
    values[features == _SHORTNESS] = 1 / (1 + (n_words / 30) ** 2)
    return row_indices, features, values


def fit_quality_model(
    rated_docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> OrdinalModel:
    """Fit an ordinal model on ``text`` and a numeric ``grade``, where higher is better.

    Rows without a grade or text are ignored, and duplicates count once. With fewer than two grades, all texts score 0.
    """

    def featurize(texts: list[bytes]) -> tuple[np.ndarray, dict]:
        row_indices, features, values = extract_text_features(
            texts, settings.feature_bits
        )
        splits = np.flatnonzero(change_mask(row_indices))[1:]
        columns = {
            "features": np.split(features.astype(np.int32), splits),
            "values": np.split(np.float32(values), splits),
        }
        return np.arange(len(texts)), columns

    graded = rated_docs.selectExpr(
        "text", "double(grade) AS grade", "xxhash64(text) AS place"
    )
    graded = graded.filter(f"text IS NOT NULL AND {finite('grade')}")
    sample = bounded_sample(
        graded, settings.sample_documents, "text", "grade"
    ).distinct()
    parallelism = rated_docs.sparkSession.sparkContext.defaultParallelism
    featurized = map_texts(
        sample.repartition(parallelism),
        featurize,
        "features array<int>, values array<float>",
    )
    offset_expr = "sum(size(features)) OVER (ORDER BY place, grade ROWS UNBOUNDED PRECEDING) - size(features)"
    table = (
        featurized.withColumns(exprs(so_far=offset_expr))
        .filter(f"so_far < {settings.sample_values}")
        .toArrow()
    )

    grades, ranks = np.unique(table["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(2**settings.feature_bits, np.float32)
    if len(grades) < 2:
        return OrdinalModel(grades.tolist(), weights, [])
    row_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["features"]).to_numpy()
    )
    features, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    scales = _feature_scales(
        row_indices, features, values, ranks, settings.min_documents
    )
    selected = np.flatnonzero(scales)
    mask = scales[features] > 0
    matrix = (
        row_indices[mask],
        np.searchsorted(selected, features[mask]),
        (values * scales[features])[mask],
    )
    fitted_weights, thresholds = _fit_cumulative_link(
        *matrix, ranks, len(selected), settings
    )
    weights[selected] = fitted_weights * scales[selected]
    return OrdinalModel(grades.tolist(), weights, thresholds.tolist())


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``kept`` to every row.

    A row is kept if it contains a word and its tail probability is at least ``min_probability``. Null text is scored
    as empty. A model fitted without any grades predicts null and keeps every row that contains a word.
    """
    model_bc = broadcast(docs, model)
    scored = pack_columns(
        docs,
        make_text_udf(lambda texts: model_bc.value.scores(texts), "double")(
            "text"
        ).alias("score"),
    )
    # P(grade >= k) for each grade k.
    tails = [
        "1D",
        *(
            f"1 / (1 + exp({double(threshold)} - score))"
            for threshold in model.thresholds
        ),
    ]
    terms = (
        f"{double(step)} * {tail}"
        for step, tail in zip(np.diff(model.grades, prepend=0), tails)
    )
    passing_tails = (
        tail for grade, tail in zip(model.grades, tails) if grade >= min_grade
    )
    expected, tail = (
        (" + ".join(terms), next(passing_tails, "0D"))
        if model.grades
        else ("double(NULL)", "double(NULL)")
    )
    keep_condition = f"coalesce(row_text RLIKE {WORD}, false) AND coalesce({tail} >= {double(min_probability)}, true)"
    return unpack_columns(
        scored, expected_grade=expected, tail_probability=tail, kept=keep_condition
    )


def _feature_scales(
    row_indices: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    ranks: np.ndarray,
    min_documents: int,
) -> np.ndarray:
    """Return a scale per feature that increases with its correlation with the grade, or 0 if that is insignificant.

    Under a uniform penalty, this lets a few predictive words outweigh the many rare ones that would only overfit.
    """
    n = len(ranks)
    mean = np.bincount(features, values) / n
    mean_square = np.bincount(features, values**2) / n
    std = np.sqrt(np.maximum(1e-12, mean_square - mean**2))
    correlation = np.zeros(len(mean))
    for rank in range(ranks.max() + 1):
        has_rank = ranks == rank
        covariance = (
            np.bincount(features, values * (has_rank - has_rank.mean())[row_indices])
            / n
        )
        correlation = np.maximum(correlation, np.abs(covariance) / std / has_rank.std())
    noise_floor = min(0.3, 4 / np.sqrt(n))
    return np.where(
        np.bincount(features) >= min_documents,
        np.maximum(0, correlation - noise_floor) / std,
        0,
    )


def _fit_cumulative_link(
    row_indices: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    ranks: np.ndarray,
    n_features: int,
    settings: QualitySettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the penalised likelihood with Adam. Threshold gaps are fitted in log space to keep them positive."""
    n, n_thresholds = len(ranks), ranks.max()
    means = np.bincount(features, values, n_features) / n
    parameters, first_moment, second_moment = np.zeros((3, n_features + n_thresholds))
    weights = parameters[:n_features]
    threshold_params = parameters[n_features:]

    def compute_thresholds() -> np.ndarray:
        return np.cumsum([threshold_params[0], *np.exp(threshold_params[1:])])

    for step in range(1, settings.steps + 1):
        scores = (
            np.bincount(row_indices, weights[features] * values, n) - weights @ means
        )
        edges = np.array([-np.inf, *compute_thresholds(), np.inf])
        cdf_low, cdf_high = (
            0.5 + 0.5 * np.tanh((edges[ranks + side] - scores) / 2) for side in (0, 1)
        )
        likelihood = np.maximum(1e-12, cdf_high - cdf_low)
        grad_low = cdf_low * (1 - cdf_low) / likelihood / n
        grad_high = -cdf_high * (1 - cdf_high) / likelihood / n
        grad_scores = -(grad_low + grad_high)
        grad_weights = (
            np.bincount(features, grad_scores[row_indices] * values, n_features)
            - grad_scores.sum() * means
        )
        grad_edges = np.bincount(ranks, grad_low, n_thresholds + 2) + np.bincount(
            ranks + 1, grad_high, n_thresholds + 2
        )
        grad_threshold_params = np.cumsum(grad_edges[-2:0:-1])[::-1] * [
            1,
            *np.exp(threshold_params[1:]),
        ]
        gradient = np.concatenate(
            [grad_weights + settings.penalty * weights, grad_threshold_params]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = 0.2 * (1 - step / (settings.steps + 1))
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
    return weights, compute_thresholds() + weights @ means
