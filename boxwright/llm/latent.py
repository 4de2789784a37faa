"""Latent semantic analysis of short passages, using a randomised SVD of the full corpus.

The matrix A contains hashed TF-IDF weights, one row per passage, and is never materialised. The first pass computes
each term's passage frequency. In the second, each task multiplies its partition's contribution to A'A by a random test
matrix. The products sum to a small sketch that yields the leading singular vectors (the single-pass Nystrom method of
Halko, Martinsson and Tropp, 2011).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from boxwright.llm.arrays import (
    ALPHANUMERIC_WORD_TABLE,
    folded,
    group_offsets,
    hash_words,
)
from boxwright.llm.tasks import broadcast, sum_over_texts

_WORD_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LatentSettings:
    """Settings for the latent space. The amount of data broadcast or collected is independent of the corpus size.

    Attributes:
        passage_words: Number of words per passage. Must be even.
        term_bits: Words are hashed to ``2 ** term_bits`` terms, each with its own inverse passage frequency.
        column_bits: Terms are mapped to ``2 ** column_bits`` columns of A by signed feature hashing. At most 16.
        rank: Number of singular vectors to keep.
        oversampling: Number of extra test vectors, which improve the accuracy of the leading singular vectors.
        power_iterations: Number of extra passes over the corpus, which also improve accuracy.
    """

    passage_words: int = 24
    term_bits: int = 20
    column_bits: int = 11
    rank: int = 128
    oversampling: int = 16
    power_iterations: int = 0
    seed: int = 0

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to term ids. Term 0 is reserved for padding and has zero weight."""
        return np.maximum(1, (hashes >> (64 - self.term_bits)).view(np.int64))


@dataclass(frozen=True)
class LatentSpace:
    """A fitted latent space: a signed inverse passage frequency per term and a latent vector per column."""

    settings: LatentSettings
    weights: np.ndarray
    basis: np.ndarray

    def project(self, passages: np.ndarray) -> np.ndarray:
        """Project each row of term ids into the latent space."""
        return _sparse_dense_matmul(
            self.basis, passages & (len(self.basis) - 1), self.weights[passages]
        )


def pack_padded_rows(
    values: np.ndarray, counts: np.ndarray, width: int, least: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each group of values into ``least`` or more zero-padded rows. Return the rows and per-group row counts."""
    n_rows = np.maximum(least, -(-counts // width))
    padded = np.zeros(n_rows.sum() * width, values.dtype)
    padded[
        np.arange(len(values))
        + np.repeat(group_offsets(n_rows) * width - group_offsets(counts), counts)
    ] = values
    return padded.reshape(-1, width), n_rows


def fit_latent_space(
    docs: DataFrame, settings: LatentSettings = LatentSettings()
) -> LatentSpace:
    """Fit the latent space on all passages in ``text``. If the corpus has no words, every passage maps to zero."""
    weights = _compute_term_weights(docs, settings)
    shape = 2**settings.column_bits, settings.rank + settings.oversampling
    sketch = np.random.default_rng(settings.seed).standard_normal(shape)
    for _ in range(settings.power_iterations + 1):
        test_matrix = np.linalg.qr(sketch).Q
        sketch = _gram_product(
            docs, LatentSpace(settings, weights, test_matrix.astype(np.float32))
        ).astype(np.float64)

    eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ sketch)
    is_significant = eigenvalues > 1e-5 * eigenvalues.max()
    vectors = np.linalg.svd(
        sketch
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])),
        full_matrices=False,
    ).U
    # Normalise rows so that only a word's TF-IDF weight sets its magnitude, however well the leading vectors capture it.
    return LatentSpace(
        settings,
        weights,
        normalize_rows(vectors[:, : settings.rank]).astype(np.float32, order="C"),
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(1e-6, np.sqrt(np.einsum("ij,ij->i", vectors, vectors)))[:, None]
    )


def _split_passages(texts: Sequence[bytes], settings: LatentSettings) -> np.ndarray:
    hashes, counts = hash_words(folded(texts), ALPHANUMERIC_WORD_TABLE)
    return pack_padded_rows(settings.terms(hashes), counts, settings.passage_words)[0]


def _compute_term_weights(docs: DataFrame, settings: LatentSettings) -> np.ndarray:
    def accumulate_counts(counts: np.ndarray, texts: list[bytes]) -> None:
        passages = np.sort(_split_passages(texts, settings), axis=1)
        np.add.at(counts, passages[np.diff(passages, axis=1, prepend=0) > 0], 1)
        counts[0] += len(passages)

    counts = sum_over_texts(docs, accumulate_counts, (2**settings.term_bits,), np.int64)
    weights = np.log((2 + counts[0]) / (1 + counts))
    weights[0] = 0
    # Without damping, the columns of the most frequent words would dominate the leading singular vectors.
    column_energies = 1 + (counts * weights**2).reshape(
        -1, 2**settings.column_bits
    ).sum(axis=0)
    damping = np.resize(
        np.sqrt(np.minimum(1, column_energies.mean() / column_energies)), len(weights)
    )
    signs = np.random.default_rng(settings.seed).choice((-1, 1), len(weights))
    return (weights * damping * signs).astype(np.float32)


def _gram_product(docs: DataFrame, test_space: LatentSpace) -> np.ndarray:
    """Multiply the Gram matrix A'A by the basis of ``test_space``."""
    broadcast_space = broadcast(docs, test_space)

    def accumulate_product(product: np.ndarray, texts: list[bytes]) -> None:
        space = broadcast_space.value
        passages = _split_passages(texts, space.settings)
        terms, width = passages.ravel(), passages.shape[1]
        columns = (terms & (len(product) - 1)).astype(np.uint16)
        column_order = np.argsort(columns, kind="stable")
        counts = np.bincount(columns, minlength=len(product))
        passage_indices, n_rows = pack_padded_rows(column_order // width, counts, width)
        weights, _ = pack_padded_rows(space.weights[terms[column_order]], counts, width)
        partial_sums = _sparse_dense_matmul(
            space.project(passages), passage_indices, weights
        )
        row_offsets = group_offsets(n_rows)
        for row in range(n_rows.max()):
            active_columns = np.flatnonzero(n_rows > row)
            product[active_columns] += partial_sums[row_offsets[active_columns] + row]

    return sum_over_texts(docs, accumulate_product, test_space.basis.shape, np.float32)


def _sparse_dense_matmul(
    dense: np.ndarray, column_indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix, given as per-row column indices and weights, by a dense matrix."""
    result = np.empty((len(column_indices), 1, dense.shape[1]), np.float32)
    batch_size = max(1, _WORD_BATCH_SIZE // column_indices.shape[1])
    for start in range(0, len(column_indices), batch_size):
        batch = slice(start, start + batch_size)
        np.matmul(
            weights[batch, None, :],
            dense.take(column_indices[batch], axis=0),
            out=result[batch],
        )
    return result[:, 0]
