"""Greedy non-maximum suppression (NMS).

NMS is sequential: only a kept box can suppress a candidate. Normal-sized groups are processed in one pass. Oversized
groups are processed in blocks: run NMS on the top-scoring candidates, drop everything the kept boxes suppress with a
distributed anti join, and repeat on the remainder. Every block keeps at least one more box, so the number of passes
is bounded by the per-group limit and is small in practice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, inline, struct

from boxwright.functions.boxes import Box, iou
from boxwright.functions.sql import double, named
from boxwright.plans.crowds import Crowds
from boxwright.plans.limits import Limits
from boxwright.plans.ordered import top_per_group
from boxwright.plans.shaping import with_columns_once, repartition_for_compute
from boxwright.plans.workspace import materialize, release

# The largest top-k limit that Spark pushes below the shuffle by default.
_MAX_BLOCK_SIZE = 1000


def find_oversized_groups(df: DataFrame, keys: Sequence[str] = ("image_id",)) -> Crowds:
    """Find the groups with too many rows for single-pass NMS."""
    return Crowds.find(df, keys, Limits.of(df).fold_rows)


def suppress(
    candidates_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    iou_threshold: float | str = 0.5,
    limit: int = 300,
    oversized_groups: Crowds | None = None,
) -> DataFrame:
    """Within each group, keep a candidate unless its IoU with an already kept box exceeds the threshold.

    Args:
        candidates_df: Rows with a finite ``score`` and box. All columns are preserved.
        keys: The grouping columns.
        id_col: Tiebreaker for equal scores, lowest first. Also used to deduplicate rows within a group.
        iou_threshold: A number, or a SQL expression over ``keys`` to evaluate several thresholds in one job.
        limit: The maximum number of candidates to keep per group.
        oversized_groups: Precomputed oversized groups, if available from a cheaper source than ``candidates_df``.
    """
    threshold = (
        iou_threshold if isinstance(iou_threshold, str) else double(iou_threshold)
    )
    rule = _SuppressionRule(list(keys), id_col, threshold, limit)
    payload_cols = [name for name in candidates_df.columns if name not in keys]
    entries_df = candidates_df.select(*keys, struct(*payload_cols).alias("entry"))
    if oversized_groups is None:
        oversized_groups = find_oversized_groups(candidates_df, keys)
    kept_df = rule.fold(oversized_groups.outside(entries_df))
    if oversized_groups:
        kept_df = kept_df.unionByName(
            rule.fold_in_blocks(oversized_groups.inside(entries_df))
        )
    return kept_df.select(*keys, inline("kept")).select(*candidates_df.columns)


@dataclass(frozen=True)
class _SuppressionRule:
    """Applies NMS to rows made up of the ``keys`` columns and an ``entry`` struct."""

    keys: list[str]
    row_id: str
    threshold: str
    limit: int

    def fold(self, entries_df: DataFrame) -> DataFrame:
        """Run single-pass NMS, returning one row per group with the selected entries in the ``kept`` array."""
        key_a, key_b = (
            f"struct(-{entry}.score AS turn, {entry}.{self.row_id} AS id)"
            for entry in "ab"
        )
        sorted_entries = f"array_sort(entries, (a, b) -> IF({key_a} < {key_b}, -1, int({key_a} > {key_b})))"
        should_drop = (
            f"size(kept) >= {self.limit} OR exists(kept, winner -> {self._covers})"
        )
        merge_expr = f"IF({should_drop}, kept, array_append(kept, entry))"
        nms_expr = f"aggregate({sorted_entries}, slice(entries, 1, 0), (kept, entry) -> {merge_expr})"
        grouped_df = entries_df.groupBy(*self.keys).agg(
            *named(entries="collect_list(entry)")
        )
        return with_columns_once(
            grouped_df, kept=f"IF(size(entries) = 1, entries, {nms_expr})"
        ).drop("entries")

    def fold_in_blocks(self, entries_df: DataFrame) -> DataFrame:
        """Compute the same result as ``fold``, collecting only one block of candidates per group at a time."""
        block_size = min(_MAX_BLOCK_SIZE, Limits.of(entries_df).fold_rows)
        pending_df = materialize(repartition_for_compute(entries_df))
        kept_entries_df = kept_df = pending_df.limit(0)
        while True:
            previous_dfs = pending_df, kept_df
            block_df = top_per_group(
                pending_df,
                self.keys,
                ["-entry.score", f"entry.{self.row_id}"],
                block_size,
            )
            kept_df = materialize(
                self.fold(
                    repartition_for_compute(
                        kept_entries_df.unionByName(block_df), *self.keys
                    )
                )
            )
            kept_entries_df = kept_df.select(*self.keys, explode("kept").alias("entry"))
            eligible_df = pending_df.join(
                kept_df.filter(f"size(kept) < {self.limit}"), self.keys, "left_semi"
            )
            pending_df = materialize(self._not_covered(eligible_df, kept_entries_df))
            release(*previous_dfs)
            if pending_df.isEmpty():
                release(pending_df)
                return kept_df

    def _not_covered(
        self, entries_df: DataFrame, kept_entries_df: DataFrame
    ) -> DataFrame:
        renamed_df = kept_entries_df.toDF(
            *(f"_winner_{key}" for key in self.keys), "winner"
        )
        key_conditions = [f"{key} = _winner_{key}" for key in self.keys]
        return entries_df.join(
            renamed_df, expr(" AND ".join([*key_conditions, self._covers])), "left_anti"
        )

    @property
    def _covers(self) -> str:
        """SQL predicate that is true if ``entry`` duplicates ``winner`` or their IoU exceeds the threshold."""
        iou_expr = iou(Box.named("winner."), Box.named("entry."), inclusive=False)
        # Most boxes are disjoint, so short-circuit with four cheap comparisons before computing the IoU.
        intersects = "winner.x1 < entry.x2 AND entry.x1 < winner.x2 AND winner.y1 < entry.y2 AND entry.y1 < winner.y2"
        is_duplicate = f"winner.{self.row_id} = entry.{self.row_id}"
        return f"({is_duplicate} OR ({intersects} AND {iou_expr} > {self.threshold}))"
