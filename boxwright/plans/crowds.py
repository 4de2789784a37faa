"""Skew detection and salted joins for groups that are too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from boxwright.functions.sql import ceil_div, exprs, named
from boxwright.plans.lookups import materialize_lookup_and_check_rows
from boxwright.plans.shaping import task_count


@dataclass(frozen=True)
class Crowds:
    """The oversized groups of a DataFrame. Falsy if there are none, so that callers can skip skew handling.

    Attributes:
        keys: The grouping columns.
        groups: One row per oversized group, with its keys and its row count in ``crowd_size``.
        limit: The row count above which a group is oversized.
    """

    keys: list[str]
    groups: DataFrame | None
    limit: int = 1

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], limit: int) -> "Crowds":
        """Find the groups with more than ``limit`` rows. Reads only the key columns."""
        counts_df = df.groupBy(*keys).agg(*named(crowd_size="count(*)"))
        groups_df, has_rows = materialize_lookup_and_check_rows(
            counts_df.filter(f"crowd_size > {limit}")
        )
        return cls(list(keys), groups_df if has_rows else None, limit)

    def __bool__(self) -> bool:
        return self.groups is not None

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to an oversized group."""
        return df.join(self.groups, self.keys, "left_semi") if self else df.limit(0)

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to an oversized group."""
        return df.join(self.groups, self.keys, "left_anti") if self else df

    def salted(
        self, left_df: DataFrame, right_df: DataFrame, by: str = "*"
    ) -> tuple[DataFrame, DataFrame]:
        """Add a ``_salt`` join key that splits oversized groups on the left and replicates their matches on the right.

        Left rows are salted by a hash of the columns in ``by``.
        """
        n_salts = f"least({ceil_div('coalesce(crowd_size, 1)', self.limit)}, {16 * task_count(left_df)})"
        left_salt = f"IF(crowd_size IS NULL, 0, pmod(xxhash64({by}), {n_salts}))"
        return tuple(
            df.join(self.groups, self.keys, "left")
            .withColumns(exprs(_salt=salt))
            .drop("crowd_size")
            for df, salt in (
                (left_df, left_salt),
                (right_df, f"explode(sequence(0, {n_salts} - 1))"),
            )
        )

    def join(
        self, left_df: DataFrame, right_df: DataFrame, how: str = "inner", by: str = "*"
    ) -> DataFrame:
        """Inner or left join on the keys, salting the oversized groups of ``left_df`` to spread them across tasks."""
        if not self:
            return left_df.join(right_df, self.keys, how)
        left_df, right_df = self.salted(left_df, right_df, by)
        return left_df.join(right_df, [*self.keys, "_salt"], how).drop("_salt")
