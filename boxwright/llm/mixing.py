"""Source mixing to target weights by upsampling and downsampling documents. Uses DataFrame operations only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast

from boxwright.functions.sql import (
    double,
    exprs,
    literal,
    named,
    uniform,
    inclusive_range,
)
from boxwright.llm.documents import WORD, pack_columns, unpack_columns
from boxwright.llm.plans import skew_aware_lookup, stored
from boxwright.plans.workspace import release

_WORD_COUNT = f"bigint(coalesce(regexp_count(text, {WORD}), 0))"


@dataclass(frozen=True)
class MixSettings:
    """Settings for the target data mix. Sizes are measured in words.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources get 0; or a sequence of weights assigned
            round-robin to the sources in code point order, null last.
        budget: Target size of the mix, as a multiple of the corpus size.
        max_repeats: Maximum sampling rate per source. A capped source's shortfall is redistributed by weight.
        seed: Seed for sampling the documents that get an extra copy under a fractional rate.
        trials: Number of seeds derived from ``seed`` to try per source; the one closest to the target size is used.
            With a single trial, a source with few documents or skewed document sizes can be off by 10% or more.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_repeats: float = 2.0
    seed: int = 0
    trials: int = 32

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )
        if self.trials < 1:
            raise ValueError("trials must be at least 1")


def compute_source_rates(
    docs: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute per-source ``n_documents``, ``source_size``, ``weight``, ``target`` size, ``rate`` and ``trial``."""
    doc_sizes = stored(docs.select(*_sampling_columns(settings)))
    source_sizes = stored(
        doc_sizes.groupBy("source").agg(
            *named(n_documents="count(*)", source_size="sum(size)")
        )
    )
    sources = _with_source_weights(source_sizes, settings.weights)
    max_repeats = double(settings.max_repeats)
    words_per_weight = double(_solve_words_per_weight(sources, settings))
    rates = sources.withColumns(
        exprs(
            target=f"least({max_repeats} * source_size, {words_per_weight} * weight)",
            rate=f"IF(source_size = 0, 0D, least({max_repeats}, {words_per_weight} * weight / source_size))",
        )
    )
    rates_with_trial = stored(_with_best_trial(rates, doc_sizes, settings.trials))
    release(doc_sizes, source_sizes, sources)
    return rates_with_trial


def plan_mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size``, ``target`` and ``rate``, and its number of ``copies``.

    A row gets ``floor(rate)`` copies, plus one if a hash of its id, text and source seed is below the fractional part
    of the rate, so results are deterministic and duplicate rows get the same count. A null source is treated like any
    other, null text has size 0, and a source without words has rate 0.
    """
    source_columns = {
        name: f"found.{name}" for name in ("source_size", "target", "rate")
    }
    return unpack_columns(
        _build_mix_plan(docs, settings), size="size", **source_columns, copies="copies"
    )


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Replicate each row according to ``plan_mix``, adding a 1-based ``copy_no``."""
    replicated = _build_mix_plan(docs, settings).selectExpr(
        "*", f"explode({inclusive_range(1, 'copies')}) AS copy_no"
    )
    return unpack_columns(replicated, copy_no="copy_no")


def _build_mix_plan(docs: DataFrame, settings: MixSettings) -> DataFrame:
    docs_with_rates = _with_rates(
        pack_columns(docs, *_sampling_columns(settings)),
        compute_source_rates(docs, settings),
    )
    return docs_with_rates.withColumns(exprs(copies=_copy_count_expr("found.trial")))


def _sampling_columns(settings: MixSettings) -> list[Column]:
    return named(
        source="source",
        size=_WORD_COUNT,
        draw=f"xxhash64({int(settings.seed)}L, doc_id, text)",
    )


def _with_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    return skew_aware_lookup(df, rates, "source", "n_documents", salt="draw")


def _copy_count_expr(trial: str) -> str:
    return f"(int(floor(found.rate)) + int({uniform(0, 'draw', trial)} < mod(found.rate, 1)))"


def _with_best_trial(
    rates: DataFrame, doc_sizes: DataFrame, n_trials: int
) -> DataFrame:
    """Add the ``trial`` closest to each target, using one aggregation. Integer sums make it order-independent."""
    error_exprs = ", ".join(
        f"abs(sum(size * {_copy_count_expr(str(trial))}) - found.target)"
        for trial in range(n_trials)
    )
    trial_errors = (
        _with_rates(doc_sizes, rates)
        .groupBy("found")
        .agg(*named(misses=f"array({error_exprs})"))
    )
    return trial_errors.selectExpr(
        "found.*", "int(array_position(misses, array_min(misses))) - 1 AS trial"
    )


def _with_source_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = (
            f"{literal(name)}, {double(weight)}"
            for name, weight in weights.items()
            if name is not None
        )
        lookup_expr = f"coalesce(try_element_at(CAST(map({', '.join(entries)}) AS map<string, double>), source), 0D)"
        return source_sizes.withColumns(
            exprs(
                weight=f"IF(source IS NULL, {double(weights.get(None, 0))}, {lookup_expr})"
            )
        )

    # Source cardinality can be high (one per web host), so number rows within sorted partitions and then add offsets.
    sorted_sources = source_sizes.orderBy(asc_nulls_last("source"))
    indexed = stored(
        sorted_sources.select(
            "*",
            *named(part="spark_partition_id()", place="monotonically_increasing_id()"),
        )
    )
    partition_stats = indexed.groupBy("part").agg(
        *named(n_sources="count(*)", first_place="min(place)")
    )
    offsets = partition_stats.selectExpr(
        "part", "sum(n_sources) OVER (ORDER BY part) - n_sources - first_place AS shift"
    )
    weight_expr = f"{literal(map(float, weights))}[int(pmod(place + shift, {len(weights)}))] AS weight"
    return stored(
        indexed.join(broadcast(offsets), "part").selectExpr(
            *source_sizes.columns, weight_expr
        )
    )


def _solve_words_per_weight(sources: DataFrame, settings: MixSettings) -> float:
    """Solve for words per unit of weight by water-filling, iterating until no additional source reaches its cap."""
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = f"{double(settings.max_repeats)} * source_size <= {double(words_per_weight)} * weight"
        totals = sources.selectExpr(
            "sum(source_size) AS size",
            f"sum(IF({is_capped}, source_size, 0)) AS full_size",
            f"sum(IF({is_capped}, 0, weight)) AS open_weight",
            f"count_if({is_capped}) AS n_full",
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            return words_per_weight
        remaining_budget = (
            settings.budget * totals.size - settings.max_repeats * totals.full_size
        )
        words_per_weight = max(words_per_weight, remaining_budget / totals.open_weight)
        n_capped = totals.n_full
