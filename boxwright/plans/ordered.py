"""Ranks, running sums and top-k over groups of any size.

A window sorts each group in one task, and here a group is a whole dataset split or class. Oversized groups are
therefore range-partitioned into slices at sampled sort keys. Each slice is scanned independently and then combined
with an offset, the aggregate of the preceding slices, which gives exactly the same result as a regular window.

One pass creates a bounded number of slices. If those are still too large, further passes split them again and the
offsets are aggregated level by level, so the work per task does not grow with group size.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, struct, when
from pyspark.sql.types import StructType

from boxwright.functions.sql import exprs, named
from boxwright.plans.crowds import Crowds
from boxwright.plans.limits import Limits
from boxwright.plans.lookups import materialize_small_side, materialize_lookup
from boxwright.plans.shaping import with_columns_once, task_count
from boxwright.plans.workspace import materialize

_SAMPLES_PER_SLICE = 32
# SQL to merge each aggregate with its value over the preceding rows, which is null if there are none.
_MERGE_TEMPLATES = {"sum": "coalesce({0} + {1}, {0}, {1})", "max": "greatest({0}, {1})"}


def over(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} {frame})"


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    k: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows per group by the ascending ``order`` expressions, numbered from 1 in ``rank`` if set.

    Spark's window group limit trims each group to ``k`` rows before the shuffle, so skew is harmless. If ``k`` exceeds
    that optimization's threshold, a salted first pass has the same effect.
    """
    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = f"pmod(xxhash64({', '.join(order)}), {task_count(rows)})"
        rows = rows.withColumns(
            exprs(_place=f"row_number() {over([*keys, salt], order)}")
        ).filter(f"_place <= {k}")
    top_df = rows.withColumns(exprs(_place=f"row_number() {over(keys, order)}")).filter(
        f"_place <= {k}"
    )
    return (
        top_df.drop(rank).withColumnRenamed("_place", rank)
        if rank
        else top_df.drop("_place")
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    start: int = 0,
) -> DataFrame:
    """Number the rows of each group from ``start``. Reads ``rows`` more than once, so materialize expensive input."""
    numbered_df = (
        OrderedGroups.of(rows, keys, order).running_sums(**{name: "1"}).result()
    )
    return numbered_df.withColumn(name, F.expr(f"{name} + {start - 1}"))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by the non-null ``keys`` and totally ordered by the ascending SQL expressions in ``order``.

    If there are oversized groups (``crowds``), rows have a ``_slice`` id. ``level_bits`` holds the number of bits of
    that id used by each level of partitioning.
    """

    rows: DataFrame
    keys: list[str]
    order: list[str]
    crowds: Crowds
    level_bits: Sequence[int] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        limits: Limits | None = None,
    ) -> "OrderedGroups":
        """Range-partition groups that exceed ``limits`` (by default the session's). Reads ``rows`` more than once."""
        limits = limits or Limits.of(rows)
        oversized = Crowds.find(rows, keys, limits.window_rows)
        rows, level_bits = (
            _assign_range_slices(rows, [*keys, *order], oversized, limits)
            if oversized
            else (rows, ())
        )
        return cls(rows, list(keys), list(order), oversized, level_bits)

    def running_sums(self, **col_exprs: str) -> "OrderedGroups":
        """Add the cumulative sum of each expression within its group, including the current row."""
        sums_df = self._scan_slices("sum", "ASC", col_exprs)
        if self.crowds:
            offsets_df = self._carried(self.rows, "sum", "ASC", col_exprs)
            sums_df = self._corrected(sums_df, offsets_df, col_exprs, "sum")
        return replace(self, rows=sums_df)

    def max_ahead(self, **col_exprs: str) -> "OrderedGroups":
        """Add the maximum of each expression over the current row and all following rows in its group."""
        max_df = self._scan_slices("max", "DESC", col_exprs)
        if self.crowds:
            # The inputs usually come from running sums, which would otherwise be shuffled and sorted a second time.
            max_df = materialize(max_df)
            offsets_df = self._carried(
                max_df, "max", "DESC", {name: name for name in col_exprs}
            )
            max_df = self._corrected(max_df, offsets_df, col_exprs, "max")
        return replace(self, rows=max_df)

    def map_slices(
        self,
        func: Callable[[pa.Table, Counter], pa.Table],
        schema: StructType,
        **col_exprs: str,
    ) -> DataFrame:
        """Apply ``func`` to each slice or unsplit group. Intended for running sums that are reduced immediately.

        ``func`` receives the sorted rows, with the ``order`` expressions as extra columns, and the sum of each of
        ``col_exprs`` over the preceding slices.
        """
        order = {f"_order_{i}": expr for i, expr in enumerate(self.order)}

        def run(table: pa.Table, offsets: dict[str, int | None]) -> pa.Table:
            sorted_table = table.sort_by(
                [(name, "ascending") for name in order], null_placement="at_start"
            )
            return func(
                sorted_table,
                Counter({name: total or 0 for name, total in offsets.items()}),
            )

        slices = self.rows.withColumns(exprs(**order)).groupBy(*self._slice_keys)
        if not self.crowds:
            return slices.applyInArrow(lambda rows: run(rows, {}), schema)
        cogrouped = slices.cogroup(
            self._carried(self.rows, "sum", "ASC", col_exprs).groupBy(*self._slice_keys)
        )
        return cogrouped.applyInArrow(
            lambda rows, offsets: run(
                rows, offsets["_carried"][0].as_py() if len(offsets) else {}
            ),
            schema,
        )

    def narrowed(
        self, transform: Callable[[DataFrame], DataFrame], *extra_keys: str
    ) -> "OrderedGroups":
        """Apply a row-wise transformation, optionally adding grouping keys. Requires no additional shuffle."""
        return replace(self, rows=transform(self.rows), keys=[*self.keys, *extra_keys])

    def result(self) -> DataFrame:
        return self.rows.drop("_slice")

    @property
    def _slice_keys(self) -> list[str]:
        return ["_slice", *self.keys] if self.crowds else self.keys

    def _scan_slices(
        self, agg_func: str, direction: str, col_exprs: dict[str, str]
    ) -> DataFrame:
        window = over(
            self._slice_keys,
            [f"{expr} {direction}" for expr in self.order],
            "ROWS UNBOUNDED PRECEDING",
        )
        return self.rows.withColumns(
            exprs(
                **{
                    name: f"{agg_func}({expr}) {window}"
                    for name, expr in col_exprs.items()
                }
            )
        )

    def _carried(
        self, rows: DataFrame, agg_func: str, direction: str, col_exprs: dict[str, str]
    ) -> DataFrame:
        """For each slice of an oversized group, aggregate the preceding slices into the ``_carried`` struct."""
        agg_cols = named(
            **{name: f"{agg_func}({expr})" for name, expr in col_exprs.items()}
        )
        totals_df = self.crowds.inside(rows).groupBy(*self._slice_keys).agg(*agg_cols)
        totals_df = materialize(totals_df) if len(self.level_bits) > 1 else totals_df
        return materialize_lookup(
            self._scan_totals(
                totals_df, agg_func, direction, list(col_exprs), self.level_bits
            )
        )

    def _scan_totals(
        self,
        totals_df: DataFrame,
        agg_func: str,
        direction: str,
        names: list[str],
        level_bits: Sequence[int],
    ) -> DataFrame:
        """Compute each slice's offset from the totals of its preceding siblings and its parent's offset."""
        *parent_bits, current_bits = level_bits
        slices_df = totals_df.withColumns(
            exprs(_parent=f"shiftright(_slice, {current_bits})")
        )
        parent_keys = [*self.keys, "_parent"]
        preceding_window = over(
            parent_keys,
            [f"_slice {direction}"],
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        )
        offsets = {name: f"{agg_func}({name}) {preceding_window}" for name in names}
        if parent_bits:
            parents_df = slices_df.groupBy(*parent_keys).agg(
                *named(**{name: f"{agg_func}({name})" for name in names})
            )
            parents_df = parents_df.withColumnRenamed("_parent", "_slice")
            parent_offsets_df = self._scan_totals(
                parents_df, agg_func, direction, names, parent_bits
            )
            slices_df = slices_df.join(
                parent_offsets_df.withColumnRenamed("_slice", "_parent"), parent_keys
            )
            offsets = {
                name: _MERGE_TEMPLATES[agg_func].format(expr, f"_carried.{name}")
                for name, expr in offsets.items()
            }
        return slices_df.select(
            *self._slice_keys, struct(*named(**offsets)).alias("_carried")
        )

    def _corrected(
        self,
        rows: DataFrame,
        offsets_df: DataFrame,
        names: Iterable[str],
        agg_func: str,
    ) -> DataFrame:
        merged_cols = exprs(
            **{
                name: _MERGE_TEMPLATES[agg_func].format(name, f"_carried.{name}")
                for name in names
            }
        )
        return (
            rows.join(offsets_df, self._slice_keys, "left")
            .withColumns(merged_cols)
            .drop("_carried")
        )


def _assign_range_slices(
    rows: DataFrame, sort_exprs: list[str], oversized: Crowds, limits: Limits
) -> tuple[DataFrame, list[int]]:
    """Add a ``_slice`` id that increases with the sort key, with at most about half of ``window_rows`` rows per slice.

    Also return the number of id bits used by each level, most significant first.
    """
    n_rows = oversized.groups.agg(F.sum("crowd_size")).first()[0]
    required_depth = math.ceil(math.log2(2 * n_rows / limits.window_rows))
    depths = [
        *range(limits.slice_depth, required_depth, limits.slice_depth),
        required_depth,
    ]

    def sample(df: DataFrame, depth: int) -> DataFrame:
        return df.sample(
            min(1.0, _SAMPLES_PER_SLICE * 2**depth / n_rows), seed=depth - depths[0]
        )

    sort_key = (
        "struct("
        + ", ".join(f"{expr} AS term_{i}" for i, expr in enumerate(sort_exprs))
        + ")"
    )
    sample_df = oversized.inside(sample(rows, depths[0])).select(*named(_key=sort_key))
    sliced_df = _split_at_quantiles(
        with_columns_once(rows, _key=sort_key), sample_df, depths[0]
    )
    level_bits = depths[:1]
    if len(depths) == 1:
        return sliced_df.drop("_key"), level_bits

    sliced_df = oversized.inside(sliced_df)
    for parent_depth, depth in pairwise(depths):
        # The extra bit allows more splits of a slice that came out too large, so sampling errors do not accumulate.
        level_bits.append(depth - parent_depth + 1)
        min_stride = min(_SAMPLES_PER_SLICE, math.ceil(n_rows / 2**depth))
        sliced_df = _refine_slices(
            sliced_df, sample(sliced_df, depth), level_bits[-1], min_stride
        )
    unsliced_df = oversized.outside(rows).withColumns(exprs(_slice="0L"))
    return materialize(sliced_df.drop("_key")).unionByName(unsliced_df), level_bits


def _split_at_quantiles(rows: DataFrame, sample_df: DataFrame, depth: int) -> DataFrame:
    """Split rows into 2 ** depth slices at quantiles of the sampled ``_key``, which become literals in the plan.

    Rows are assigned by binary search. Each step is a separate column, which keeps the search in generated code.
    """
    sorted_keys_df = sample_df.agg(*named(keys="sort_array(collect_list(_key))"))
    midpoint_exprs = (
        f"transform(sequence(1L, {2 * n}, 2), odd -> get(keys, int(odd * size(keys) DIV {2 * n})))"
        for n in (2**step for step in range(depth))
    )
    sliced_df = rows.withColumn("_slice", lit(0))
    for bounds_json in sorted_keys_df.selectExpr(
        *(f"to_json({expr})" for expr in midpoint_exprs)
    ).first():
        bound = get(
            from_json(lit(bounds_json), sorted_keys_df.schema["keys"].dataType),
            "_slice",
        )
        sliced_df = sliced_df.withColumn(
            "_slice", 2 * col("_slice") + when(bound <= col("_key"), 1).otherwise(0)
        )
    return with_columns_once(sliced_df, _slice="_slice")


def _refine_slices(
    rows: DataFrame, sample_df: DataFrame, bits: int, min_stride: int
) -> DataFrame:
    """Split each slice at its own sampled keys, at least ``min_stride`` apart. The bounds are joined to the rows."""
    stride = f"greatest({min_stride}, shiftright(size(keys), {bits}) + 1)"
    sorted_keys_df = sample_df.groupBy("_slice").agg(
        *named(keys="sort_array(collect_list(_key))")
    )
    bounds_df = sorted_keys_df.select(
        "_slice", *named(_cuts=f"filter(keys, (key, n) -> n > 0 AND n % {stride} = 0)")
    )
    sliced_df = rows.join(
        materialize_small_side(bounds_df), "_slice", "left"
    ).withColumn("_passed", lit(0))
    for step in (2**bit for bit in reversed(range(bits))):
        increment = f"IF(get(_cuts, _passed + {step - 1}) <= _key, {step}, 0)"
        sliced_df = sliced_df.withColumns(exprs(_passed=f"_passed + {increment}"))
    return with_columns_once(
        sliced_df, _slice=f"shiftleft(bigint(_slice), {bits}) + _passed"
    ).drop("_cuts", "_passed")
