"""Query plan helpers shared by the text operators. They use DataFrame operations only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, coalesce, desc, expr

from boxwright.functions.sql import double, uniform
from boxwright.plans.limits import Limits
from boxwright.plans.workspace import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_HOT_KEYS = 10_000


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and immediately clean up its shuffle files, which can be as large as the corpus."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP, previous_value)


def skew_aware_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str, salt: str
) -> DataFrame:
    """Left join a materialized lookup table on its unique ``key`` (null-safe), adding the match as struct ``found``.

    The top 10,000 keys by ``count_col`` are broadcast, and their rows are distributed by the ``salt`` expression, so no
    unsalted key holds more than 1/10,000 of the rows. A smaller lookup table is broadcast in full, avoiding the shuffle.
    """

    def left_join(
        left: DataFrame, right: DataFrame, condition: str = "true"
    ) -> DataFrame:
        return left.join(right, expr(f"{key} <=> _key AND {condition}"), "left").drop(
            "_key"
        )

    broadcast_limit = min(_MAX_HOT_KEYS, Limits.of(df).broadcast_rows)
    entries = lookup_df.selectExpr(f"{key} AS _key", "struct(*) AS found")
    if lookup_df.count() <= broadcast_limit:
        return left_join(df, broadcast(entries))
    hot_entries = (
        entries.orderBy(desc(f"found.{count_col}"), "_key")
        .limit(broadcast_limit)
        .withColumnRenamed("found", "_hot")
    )
    # Salt non-hot keys with one bit of their hash, because a constant salt would be optimised out of the shuffle key.
    salt_col = expr(f"IF(_hot IS NULL, hash({key}) & 1, hash({salt}))")
    salted = left_join(df, broadcast(hot_entries)).withColumn("_lane", salt_col)
    joined = left_join(
        salted, entries.withColumn("_home", expr("hash(_key) & 1")), "_lane = _home"
    )
    return joined.withColumn("found", coalesce("_hot", "found")).drop(
        "_hot", "_lane", "_home"
    )


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample distinct keys uniformly, returning one row for each of the ``max_rows`` keys with the lowest hashes."""
    hashed = df.withColumn("_draw", expr(uniform(0, *keys)))
    # Without this prefilter, every task would send its local top rows to the single task that applies the limit.
    prefilter_fraction = (1.15 * max_rows + 100) / max(
        1, hashed.agg(approx_count_distinct("_draw", 0.03)).first()[0]
    )
    candidates = hashed.filter(f"_draw < {double(prefilter_fraction)}").dropDuplicates(
        ["_draw"]
    )
    return candidates.orderBy("_draw").limit(max_rows).drop("_draw")
