"""Compute anchors: shuffle keys for fixed-length text windows, shared by identical windows and most adjacent ones.

A window's anchor is the hash of its minimizer, the substring of a given length with the lowest hash. Shuffling runs of
windows by anchor co-locates all identical windows while moving only a few bytes per window instead of its full text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from boxwright.llm.arrays import (
    LOW_BYTE_MASKS,
    change_mask,
    uint64_windows,
    group_offsets,
)

# Positions within a tile have to fit in 16 bits.
MAX_WINDOW_BYTES = _TILE_WINDOWS = 2**15
# The anchor never changes in periodic text. Splitting it into runs of about this length yields few distinct chunks.
_PERIODIC_RUN = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Every window belongs to exactly one run.

    Attributes:
        texts: Index of the text that contains each run.
        starts: Byte offset of the run's first window.
        lengths: Number of windows in the run.
        anchors: Anchor shared by the run's windows.
        periodic: Whether the minimizer recurs within the run, in which case the run may contain duplicate windows.
    """

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def find_anchor_runs(
    texts: Sequence[bytes], window_bytes: int, anchor_bytes: int
) -> AnchorRuns:
    data = b"".join(texts).ljust(window_bytes)
    tile_runs = (
        _find_tile_runs(
            data[offset : offset + _TILE_WINDOWS + window_bytes - 1],
            offset,
            window_bytes,
            anchor_bytes,
        )
        for offset in range(0, len(data) - window_bytes + 1, _TILE_WINDOWS)
    )
    run_starts, anchors, periodic = map(np.concatenate, zip(*tile_runs))

    sizes = np.array([len(text) for text in texts])
    text_starts = group_offsets(sizes)
    text_ends = text_starts + np.maximum(0, sizes - window_bytes + 1)
    boundaries = np.sort(np.concatenate([run_starts, text_starts, text_ends]))
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    text_ids = np.searchsorted(text_starts, starts, "right") - 1
    is_valid = (lengths > 0) & (starts < text_ends[text_ids])
    starts = starts[is_valid]
    text_ids = text_ids[is_valid]
    run_ids = np.searchsorted(run_starts, starts, "right") - 1
    return AnchorRuns(
        text_ids,
        starts - text_starts[text_ids],
        lengths[is_valid],
        anchors[run_ids],
        periodic[run_ids],
    )


def _find_tile_runs(
    tile: bytes, offset: int, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    span = min(8, anchor_bytes)
    hashes = (
        uint64_windows(tile)[: len(tile) - span + 1] & LOW_BYTE_MASKS[span]
    ) * _HASH_MULTIPLIER
    while step := min(span, anchor_bytes - span):
        hashes = (
            (hashes[:-step] >> 29 ^ hashes[:-step]) + hashes[step:]
        ) * _HASH_MULTIPLIER
        span = span + step

    minimizers = (hashes >> 32).astype(np.uint32) & 0xFFFF0000 | np.arange(
        len(hashes), dtype=np.uint32
    )
    span = 1
    while step := min(span, window_bytes - anchor_bytes + 1 - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    starts = np.flatnonzero(change_mask(minimizers))
    anchors = hashes[minimizers[starts] & 0xFFFF].view(np.int64)
    run_starts = np.maximum.accumulate(starts * change_mask(anchors))
    boundaries = np.flatnonzero(
        change_mask(anchors, (starts - run_starts) // _PERIODIC_RUN)
    )
    return (
        offset + starts[boundaries],
        anchors[boundaries],
        np.diff(boundaries, append=len(starts)) > 1,
    )
