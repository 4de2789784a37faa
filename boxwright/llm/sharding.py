"""Partition a corpus into shards of nearly equal byte size, keeping each group of documents in one shard.

Karmarkar-Karp differencing is sequential, so it runs on bundles (bounded batches of groups) in three rounds:

1. The large groups, which always fit in a single bundle.
2. The small groups, in as many parallel bundles as needed. Each bundle contains groups of similar size and starts from
   a proportional share of the first round's shard loads, so together the bundles offset that round's imbalance.
3. One reserved bundle of small groups of mixed sizes. It starts from the actual loads and evens out the remaining skew.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from boxwright.functions.sql import exprs, literal, named
from boxwright.llm.differencing import largest_differencing
from boxwright.llm.documents import ID_ORDER, pack_columns, unpack_columns
from boxwright.llm.plans import stored
from boxwright.plans.limits import Limits
from boxwright.plans.lookups import materialize_lookup
from boxwright.plans.ordered import OrderedGroups
from boxwright.plans.shaping import repartition_for_compute, task_count
from boxwright.plans.workspace import release

_SIZE_CLASS = "length(bin(bytes))"
_N_SIZE_CLASSES = 64
# Row numbering is split across tasks for groups that exceed one task's share of all rows and have at least this many.
_SPLIT_THRESHOLD = 500


@dataclass(frozen=True)
class ShardSettings:
    """Settings for shard assignment.

    Attributes:
        n_shards: Number of shards.
        size: SQL expression for a row's size in bytes. Null and negative values count as 0.
        group: SQL expression for the grouping key. Rows with equal keys, including null, go to the same shard.
        bundle_groups: Approximate number of groups per differencing task.
    """

    n_shards: int = 40
    size: str = "coalesce(octet_length(text), 0) + 16L"
    group: str = "coalesce(text, '')"
    bundle_groups: int = 50_000

    def __post_init__(self) -> None:
        if min(self.n_shards, self.bundle_groups) < 1:
            raise ValueError("n_shards and bundle_groups must be at least 1")


def assign_shards(
    docs: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` (a contiguous, zero-based index within the shard).

    A group occupies consecutive slots, ordered by ``doc_id`` with nulls last. Duplicate rows each get a slot. A group
    larger than the average shard gets its own shard, and the other groups are balanced across the rest. With fewer
    groups than shards, some shards stay empty. Groups are identified by a 64-bit hash, so a collision only co-locates
    two groups. The result does not depend on the input partitioning.

    By default, null text is treated as empty and every text counts at its full length. Empty input returns no rows.
    Other columns pass through regardless of name; the three output columns overwrite columns with the same names.
    """
    columns = named(
        size=f"greatest(bigint({settings.size}), 0)",
        key=f"xxhash64({settings.group})",
        doc=ID_ORDER,
    )
    # The serial number is a tiebreaker, so even a large group of identical rows can be numbered across several tasks.
    rows = stored(
        pack_columns(docs, *columns, monotonically_increasing_id().alias("serial"))
    )
    groups = stored(
        rows.groupBy("key").agg(*named(bytes="sum(size)", n_rows="count(*)"))
    )
    assignments = _with_slot_offsets(_assign_in_rounds(groups, settings))
    release(groups)

    limits = Limits.of(rows)
    rows_per_task = max(_SPLIT_THRESHOLD, rows.count() // task_count(rows))
    limits = replace(limits, window_rows=min(limits.window_rows, rows_per_task))
    ordered = OrderedGroups.of(rows, ["key"], ["doc", "serial"], limits)
    assigned = ordered.crowds.join(
        ordered.running_sums(member_no="1").result(), assignments, by="member_no"
    )
    return unpack_columns(
        assigned, size="size", shard="shard", slot="first_slot + member_no - 1"
    )


def write_shards(
    assigned: DataFrame, folder: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new Parquet table, partitioned by ``shard`` and ``shard_part``.

    Rows are sorted by ``slot`` within each partition.
    """
    parts = assigned.withColumns(
        exprs(shard_part=f"slot DIV {rows_per_file}")
    ).repartition("shard", "shard_part")
    parts.sortWithinPartitions("shard", "shard_part", "slot").write.partitionBy(
        "shard", "shard_part"
    ).parquet(folder)


def _assign_in_rounds(groups: DataFrame, settings: ShardSettings) -> DataFrame:
    """Add each group's ``bundle``, ``shard`` and ``ahead`` (its row offset within that bundle and shard)."""
    classes = (
        groups.groupBy(expr(_SIZE_CLASS)).agg(count("*"), F.sum("bytes")).collect()
    )
    counts = Counter({size_class: n for size_class, n, _ in classes})
    total = sum(n_bytes for *_, n_bytes in classes)
    n_bundles = math.ceil(max(1, counts.total()) / settings.bundle_groups)
    bundles_per_class = literal(
        max(1, math.ceil(counts[n] / settings.bundle_groups))
        for n in range(_N_SIZE_CLASSES)
    )
    size_bucket = f"{_SIZE_CLASS} + {_N_SIZE_CLASSES} * pmod(xxhash64(key), {bundles_per_class}[{_SIZE_CLASS}])"
    is_large = f"bytes > {total // settings.bundle_groups}"
    is_reserved = f"pmod(key, {n_bundles}) = 0"
    rounds, loads = [], [0] * settings.n_shards

    def run_round(
        condition: str, bundle: str, get_loads: Callable[[int], Sequence[int]]
    ) -> None:
        rounds.append(
            stored(
                _assign_by_differencing(
                    groups.filter(condition).withColumns(exprs(bundle=bundle)),
                    get_loads,
                )
            )
        )
        for shard, n_bytes in rounds[-1].groupBy("shard").sum("bytes").collect():
            loads[shard] += n_bytes

    run_round(is_large, "-1L", lambda _: loads)
    if n_bundles > 1:
        remaining = max(1, total - sum(loads))
        run_round(
            f"NOT ({is_large} OR {is_reserved})",
            size_bucket,
            lambda size: [n * size // remaining for n in loads],
        )
    run_round(f"NOT {is_large} AND {is_reserved}", "0L", lambda _: loads)
    return reduce(DataFrame.unionByName, rounds)


def _assign_by_differencing(
    groups: DataFrame, get_loads: Callable[[int], Sequence[int]]
) -> DataFrame:
    """Run Karmarkar-Karp on each bundle. ``get_loads`` maps a bundle's size in bytes to its initial shard loads."""

    def assign_bundle(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by("key")
        sizes = bundle["bytes"].to_pylist()
        row_counts = Counter()
        offsets = []
        shards = largest_differencing(sizes, get_loads(sum(sizes)))
        for shard, n_rows in zip(shards, bundle["n_rows"].to_pylist()):
            offsets.append(row_counts[shard])
            row_counts[shard] += n_rows
        return bundle.append_column(
            "shard", pa.array(shards, pa.int32())
        ).append_column("ahead", pa.array(offsets))

    schema = "key bigint, bytes bigint, n_rows bigint, bundle bigint, shard int, ahead bigint"
    return (
        repartition_for_compute(groups, "bundle")
        .groupBy("bundle")
        .applyInArrow(assign_bundle, schema)
    )


def _with_slot_offsets(groups: DataFrame) -> DataFrame:
    """Compute each group's ``first_slot`` from cumulative bundle row counts, which avoids sorting an entire shard."""
    bundle_counts = stored(
        groups.groupBy("shard", "bundle").agg(*named(n="sum(n_rows)"))
    )
    end_offsets = (
        OrderedGroups.of(bundle_counts, ["shard"], ["bundle"])
        .running_sums(reach="n")
        .result()
    )
    joined = groups.join(materialize_lookup(end_offsets), ["shard", "bundle"])
    return joined.selectExpr("key", "shard", "reach - n + ahead AS first_slot")
