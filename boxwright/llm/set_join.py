"""Candidate filters for an exact Jaccard self-join on lines (PPJoin; Xiao, Wang, Lin and Yu, 2008).

Each line is a set of words, sorted by ascending corpus frequency. Two similar lines must share a word within short
prefixes (prefix filter), have similar sizes (length filter), and have enough words after the shared one (positional
filter). A bitmap of each set gives a lower bound on their symmetric difference. No filter produces false negatives.

A word that appears in many prefixes is not selective. However, the second word shared by two similar lines is at most
one position past those prefixes, so a frequent word is indexed in pairs with each later word (Wang, Li and Feng, 2012).
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxwright.functions.sql import ceil_div
from boxwright.llm.arrays import (
    WHITESPACE_WORD_TABLE,
    change_mask,
    expand_groups,
    hash_words,
)
from boxwright.llm.tasks import sum_over_texts

LINE_KEY = ["doc", "variant", "line_no"]
SKETCH_SCHEMA = "size int, low_bitmap bigint, high_bitmap bigint, prefix array<bigint>"
CANDIDATE_SCHEMA = """doc bigint, variant int, line_no int,
    earlier_doc bigint, earlier_variant int, earlier_line_no int, cut_short boolean"""

_COUNTER_BITS = 22
_STEPS_PER_DOUBLING = 6
# A token packs an 8-bit frequency above 36 bits of the word hash, leaving 20 bits for the line index within a chunk.
_HASH_BITS = 36
TOKEN_BITS = 8 + _HASH_BITS
_PAIR_BATCH_SIZE = 2**18
# The number of word pairs is quadratic in the prefix length, so longer prefixes are indexed by single words.
_LONGEST_PAIRED_PREFIX = 16


def compute_word_rarity(docs: DataFrame) -> np.ndarray:
    """Return the corpus-wide word count for each hash bucket, quantised to one byte on a log scale."""

    def update_counts(counts: np.ndarray, texts: list[bytes]) -> None:
        np.add.at(
            counts, _counter_indices(hash_words(texts, WHITESPACE_WORD_TABLE)[0]), 1
        )

    return _quantize_counts(
        sum_over_texts(docs, update_counts, (2**_COUNTER_BITS,), np.int64)
    )


def min_token_for_count(count: int) -> int:
    """Return an inclusive lower bound on the token of any word that occurs more than ``count`` times."""
    return int(_quantize_counts(np.array(count))) << _HASH_BITS


def sketch_lines(
    lines: Sequence[bytes], rarity: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, dict]:
    """Return the indices of non-blank lines and their ``SKETCH_SCHEMA`` columns. Prefixes include one extra word."""
    hashes, counts = hash_words(lines, WHITESPACE_WORD_TABLE)
    tokens = rarity[_counter_indices(hashes)].astype(
        np.uint64
    ) << _HASH_BITS | hashes & (2**_HASH_BITS - 1)
    sorted_keys = np.sort(
        np.repeat(np.arange(len(lines), dtype=np.uint64) << TOKEN_BITS, counts) | tokens
    )
    sorted_keys = sorted_keys[change_mask(sorted_keys)]
    starts = np.flatnonzero(change_mask(sorted_keys >> TOKEN_BITS))
    tokens = (sorted_keys & (2**TOKEN_BITS - 1)).view(np.int64)
    sizes = np.diff(starts, append=len(sorted_keys))

    bits = 1 << (tokens & 63)
    is_high = tokens >> 6 & 1
    high_bitmaps = np.bitwise_xor.reduceat(bits * is_high, starts)
    lengths = np.minimum(sizes, sizes + 2 - _ceil_multiply(sizes, threshold))
    line_indices, offsets = expand_groups(lengths)
    prefixes = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)), tokens[starts[line_indices] + offsets]
    )
    return np.flatnonzero(counts), {
        "size": sizes,
        "low_bitmap": np.bitwise_xor.reduceat(bits, starts) ^ high_bitmaps,
        "high_bitmap": high_bitmaps,
        "prefix": prefixes,
    }


def build_prefix_postings(
    sketches: DataFrame, threshold: Fraction, frequent: DataFrame | None = None
) -> DataFrame:
    """Explode each sketch into one posting per ``token``, the join key. Any two similar lines share a token.

    A token is a prefix word or, for words listed in ``frequent``, that word paired with a later one. Lines with no
    earlier match have at most ``size - position`` words in common.
    """
    min_overlap = ceil_div(
        f"bigint(size) * {threshold.numerator}", threshold.denominator
    )
    prefix = f"slice(prefix, 1, int(size + 1 - ({min_overlap})))"
    words = sketches.selectExpr("*", f"posexplode({prefix}) AS (position, token)")
    if frequent is None:
        return words.drop("prefix")

    # Lines up to this size are indexed by word pairs. Those that could match a longer line, or match on just one word,
    # also need the single-word token.
    max_paired_size = (
        math.ceil(_LONGEST_PAIRED_PREFIX / (1 - threshold)) - 1
        if threshold < 1
        else 2**31
    )
    needs_single = f"is_frequent IS NULL OR {min_overlap} = 1 OR size >= {math.ceil((max_paired_size + 1) * threshold)}"
    n_pairs = (
        f"IF(is_frequent AND size <= {max_paired_size}, size(prefix) - position - 1, 0)"
    )
    flagged = words.join(
        frequent.selectExpr("token", "true AS is_frequent"), "token", "left"
    )
    return flagged.selectExpr(
        "*", f"explode(sequence(IF({needs_single}, 0, 1), {n_pairs})) AS ahead"
    ).selectExpr(
        *sketches.drop("prefix").columns,
        "position + greatest(0, ahead - 1) AS position",
        f"IF(ahead = 0, token, token ^ (xxhash64(token, prefix[position + ahead]) & {2**_HASH_BITS - 1})) AS token",
    )


def generate_candidate_pairs(
    postings: pa.RecordBatch,
    groups: np.ndarray,
    threshold: Fraction,
    max_candidates: int | None,
) -> Iterator[dict]:
    """Pair each probe (a posting with ``seeks`` set) with the earlier lines in its group that pass all filters.

    A posting is a line's sketch at one ``position`` of its prefix, and a group contains postings for one token. A probe
    stops after finding ``max_candidates`` lines, and its pairs are flagged ``cut_short``.
    """
    docs, variants, line_nos, sizes = (
        postings[name].to_numpy().astype(np.int64) for name in (*LINE_KEY, "size")
    )
    positions, low, high = (
        postings[name].to_numpy() for name in ("position", "low_bitmap", "high_bitmap")
    )
    line_order = variants << 32 | line_nos
    suffix_sizes = sizes - positions
    overlap_num = threshold.numerator
    overlap_den = threshold.numerator + threshold.denominator

    # The length filter and the probe-side positional filter restrict candidates to a contiguous range of sizes.
    keys = groups << 32 | sizes
    by_size = np.argsort(keys)
    probes = by_size[postings["seeks"].to_numpy(zero_copy_only=False)[by_size]]
    min_size = _ceil_multiply(sizes, threshold)
    max_size = np.minimum(2**32 - 1, suffix_sizes * overlap_den // overlap_num - sizes)
    cursors = np.searchsorted(keys[by_size], (groups << 32 | min_size)[probes])
    ends = np.searchsorted(keys[by_size], (groups << 32 | max_size)[probes], "right")
    quotas = np.full(len(probes), max_candidates or len(postings))

    while (active := (cursors < ends) & (quotas > 0)).any():
        probes = probes[active]
        cursors = cursors[active]
        ends = ends[active]
        quotas = quotas[active]
        steps = np.minimum(ends - cursors, max(1, _PAIR_BATCH_SIZE // len(probes)))
        probe_indices, offsets = expand_groups(steps)
        a, b = probes[probe_indices], by_size[cursors[probe_indices] + offsets]
        hamming = np.bitwise_count((low[a] ^ low[b]).view(np.uint64)).astype(np.int64)
        hamming += np.bitwise_count((high[a] ^ high[b]).view(np.uint64))
        candidates = np.flatnonzero(
            hamming * overlap_den
            <= (sizes[a] + sizes[b]) * (overlap_den - 2 * overlap_num)
        )
        a, b, probe_indices = a[candidates], b[candidates], probe_indices[candidates]
        is_earlier = (docs[b] < docs[a]) | (docs[b] == docs[a]) & (
            line_order[b] < line_order[a]
        )
        passed = np.flatnonzero(
            is_earlier
            & (suffix_sizes[b] * overlap_den >= (sizes[a] + sizes[b]) * overlap_num)
        )

        n_found = np.bincount(probe_indices[passed], minlength=len(probes))
        selected = passed[expand_groups(n_found)[1] < quotas[probe_indices[passed]]]
        cursors = cursors + steps
        quotas = quotas - n_found
        if len(selected):
            key_columns = dict(zip(LINE_KEY, (docs, variants, line_nos)))
            yield {
                **{name: column[a[selected]] for name, column in key_columns.items()},
                **{
                    f"earlier_{name}": column[b[selected]]
                    for name, column in key_columns.items()
                },
                "cut_short": quotas[probe_indices[selected]] <= 0,
            }


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _COUNTER_BITS)).view(np.int64)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(255, _STEPS_PER_DOUBLING * np.log2(1 + counts)).astype(np.uint8)


def _ceil_multiply(sizes: np.ndarray, factor: Fraction) -> np.ndarray:
    return -(-sizes * factor.numerator // factor.denominator)
