"""Multiway number partitioning using the largest differencing method (Karmarkar and Karp, 1982)."""

import heapq
from collections.abc import Sequence


def largest_differencing(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Return a shard index for each size, balancing shards that start with the given ``loads``.

    The loads form one partial partition, and each size starts as its own. The two partitions with the largest spread
    are repeatedly merged, pairing the largest subset of one with the smallest of the other, until one remains. Ties
    are broken by position.
    """
    n_shards = len(loads)

    def make_heap_entry(tiebreaker: int, subsets: list[tuple[int, int]]) -> tuple:
        min_sum = subsets[0][0] if len(subsets) == n_shards else 0
        return min_sum - subsets[-1][0], tiebreaker, subsets

    # A partition lists its non-empty subsets by ascending sum. Each subset is identified by its lowest member id.
    # Shards are also members, and are numbered before the sizes.
    partitions = [
        make_heap_entry(member, [(size, member)])
        for member, size in enumerate(sizes, n_shards)
    ]
    partitions.append(make_heap_entry(0, sorted(zip(loads, range(n_shards)))))
    heapq.heapify(partitions)
    parents = list(range(n_shards + len(sizes)))
    while len(partitions) > 1:
        (_, tiebreaker, first), (_, _, second) = (
            heapq.heappop(partitions),
            partitions[0],
        )
        n_paired = max(0, len(first) + len(second) - n_shards)
        subsets = first[n_paired:] + second[n_paired:]
        for (total, member), (other_total, other) in zip(
            first[:n_paired], reversed(second[:n_paired])
        ):
            parents[max(member, other)] = min(member, other)
            subsets.append((total + other_total, min(member, other)))
        heapq.heapreplace(partitions, make_heap_entry(tiebreaker, sorted(subsets)))

    for member, parent in enumerate(parents):
        parents[member] = parents[parent]
    return parents[n_shards:]
