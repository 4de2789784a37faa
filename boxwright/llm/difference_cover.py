"""Vectorised suffix array construction using DC3, the difference cover modulo 3 (Karkkainen and Sanders, 2003)."""

import numpy as np

from boxwright.llm.arrays import LOW_BYTE_MASKS, change_mask, uint64_windows


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of positive ``symbols``, sorted by at least the first ``depth`` symbols of each suffix.

    Triples at positions 1 and 2 modulo 3 are sorted and ranked. If ranks tie, the suffixes of the rank string are
    sorted recursively. The non-sample suffixes are then merged in, with each comparison using at most two symbols and
    the rank of a sample suffix. A suffix sorts before any longer suffix that it is a prefix of.
    """
    n = len(symbols)
    text = np.zeros(n + 5, np.int64)
    text[:n] = symbols
    # Each half of the sample ends in a padded triple, so comparisons never cross into the other half.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)])
    triples = _composite_sort_key(*(text[offset:].take(sample) for offset in range(3)))
    order = np.argsort(triples)
    is_new = change_mask(triples[order])
    if depth > 3 and not is_new.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_new)
        order = sort_suffixes(triple_ranks, -(-depth // 3))
    sample = sample[order]
    sample = sample[sample < n]
    ranks = np.zeros(n + 2, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    non_sample = 3 * np.argsort(_composite_sort_key(text[0:n:3], ranks[1 : n + 1 : 3]))
    n_samples_before = np.zeros(len(non_sample), np.int64)
    is_mod1 = sample - sample // 3 * 3 == 1
    for step, sample_group in ((1, sample[is_mod1]), (2, sample[~is_mod1])):
        starts = np.concatenate([sample_group, non_sample])
        keys = _composite_sort_key(
            *(text[offset:].take(starts) for offset in range(step)),
            ranks[step:].take(starts)
        )
        n_samples_before += np.searchsorted(
            keys[: len(sample_group)], keys[len(sample_group) :]
        )
    # The counts may not be monotonic among suffixes that share their first ``depth`` symbols.
    positions = np.maximum.accumulate(n_samples_before) + np.arange(len(non_sample))
    suffixes = np.empty(n, np.int64)
    is_sample = np.ones(n, bool)
    suffixes[positions], is_sample[positions] = non_sample, False
    suffixes[is_sample] = sample
    return suffixes


def prefix_equals_previous(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the suffixes whose first ``length`` bytes equal those of the previous suffix in ``starts``."""
    windows = uint64_windows(data)
    candidates = np.arange(1, len(starts))
    # Adjacent sorted suffixes tend to share a prefix, so comparing from the end finds mismatches sooner.
    for offset in reversed(range(0, length, 8)):
        diff_bits = (
            windows[starts[candidates] + offset]
            ^ windows[starts[candidates - 1] + offset]
        )
        candidates = candidates[
            diff_bits & LOW_BYTE_MASKS[min(8, length - offset)] == 0
        ]
    is_equal = np.zeros(len(starts), bool)
    is_equal[candidates] = True
    return is_equal


def _composite_sort_key(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Pack non-negative columns into one integer key per row, preserving lexicographic order."""
    key = first
    for column in others:
        bits = int(column.max(initial=0)).bit_length()
        if int(key.max(initial=0)).bit_length() + bits > 63:
            key = np.unique(key, return_inverse=True)[1]
        key = key << bits | column
    return key
