"""A hierarchical index for Hamming radius search over 64-bit codes.

Codes that are close in Gray order share many bits. The index is a tree over that order, in which each node stores
the masked bit pattern common to all its descendants and not already covered by an ancestor. A search accumulates the
distance as it descends and prunes a subtree once it exceeds the radius. At a leaf, this is the exact Hamming distance.
"""

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
_VISIT_BATCH_SIZE = 2**14


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """An index over unsigned codes grouped into cells. Codes are only compared within the same cell."""

    def __init__(self, codes: np.ndarray, cells: np.ndarray) -> None:
        order = np.lexsort((gray_rank(codes), cells))
        self.codes = codes[order]
        self._cell_starts = np.searchsorted(cells[order], cells[order])
        self._patterns, union_bits, common_masks = (
            [self.codes],
            self.codes,
            [np.full_like(self.codes, 2**64 - 1)],
        )
        while len(union_bits) > 1:
            group_starts = np.arange(0, len(union_bits), _FAN_OUT)
            self._patterns.append(
                np.bitwise_and.reduceat(self._patterns[-1], group_starts)
            )
            union_bits = np.bitwise_or.reduceat(union_bits, group_starts)
            common_masks.append(~(union_bits ^ self._patterns[-1]))
        parent_masks = [
            np.repeat(parent, _FAN_OUT)[: len(child)]
            for child, parent in zip(common_masks, common_masks[1:])
        ]
        self._masks = [
            child & ~parent for child, parent in zip(common_masks, parent_masks)
        ] + common_masks[-1:]

    def near_pairs(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair within ``radius`` once, in bounded batches of (higher, lower) indices into ``codes``."""
        indices = np.arange(len(self.codes))
        stack = [
            (
                len(self._masks) - 1,
                indices,
                np.zeros_like(indices),
                np.zeros(len(indices), np.uint8),
            )
        ]
        while stack:
            level, queries, nodes, distances = stack.pop()
            diff_bits = (
                self.codes[queries] ^ self._patterns[level][nodes]
            ) & self._masks[level][nodes]
            distances = distances + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(distances <= radius)
            if level == 0:
                candidates = candidates[nodes[candidates] < queries[candidates]]
                yield queries[candidates], nodes[candidates]
                continue
            span = _FAN_OUT ** (level - 1)
            for start in range(0, len(candidates), _VISIT_BATCH_SIZE):
                visits = np.repeat(
                    candidates[start : start + _VISIT_BATCH_SIZE], _FAN_OUT
                )
                batch_queries, children = (
                    queries[visits],
                    nodes[visits] * _FAN_OUT + np.arange(len(visits)) % _FAN_OUT,
                )
                earlier_in_cell = (children * span < batch_queries) & (
                    (children + 1) * span > self._cell_starts[batch_queries]
                )
                stack.append(
                    (
                        level - 1,
                        *(
                            arr[earlier_in_cell]
                            for arr in (batch_queries, children, distances[visits])
                        ),
                    )
                )

    def spanning_links(self, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return (code, root) edges with the same connected components as ``near_pairs``, at most one per code."""
        roots = np.arange(len(self.codes))
        for src, dst in self.near_pairs(radius):
            while (needs_union := roots[src] != roots[dst]).any():
                src = roots[src[needs_union]]
                dst = roots[dst[needs_union]]
                np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return self.codes[non_roots], self.codes[roots[non_roots]]
