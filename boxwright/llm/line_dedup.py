"""Near-duplicate line removal using an exact set-similarity join.

Text is split on line feeds, and lines are compared as word sets after ASCII case folding. Exact duplicates are dropped
before the join. The join runs in two passes to avoid generating all pairs in a large cluster of similar lines: each
line is first checked against a few candidates, then only the unresolved lines are checked against all of theirs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from boxwright.functions.sql import ceil_div, named
from boxwright.llm.documents import (
    KEY,
    WORD,
    pack_with_key,
    select_keyed_texts,
    unpack_columns,
)
from boxwright.llm.plans import stored
from boxwright.llm.set_join import (
    CANDIDATE_SCHEMA,
    LINE_KEY,
    SKETCH_SCHEMA,
    TOKEN_BITS,
    generate_candidate_pairs,
    min_token_for_count,
    build_prefix_postings,
    sketch_lines,
    compute_word_rarity,
)
from boxwright.llm.tasks import broadcast, map_groups, map_texts
from boxwright.plans.crowds import Crowds
from boxwright.plans.lookups import (
    materialize_lookup,
    materialize_lookup_and_check_rows,
)
from boxwright.plans.shaping import with_columns_once
from boxwright.plans.workspace import release

_EARLIER_LINE_KEY = [f"earlier_{name}" for name in LINE_KEY]
_LINE_HASH = f"xxhash64({', '.join(LINE_KEY)})"


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings for line deduplication. Only ``threshold`` affects the result.

    Attributes:
        threshold: Minimum Jaccard similarity for two lines to match.
        first_candidates: Candidates checked per prefix word of each line in the first pass.
        lane_lines: Target salt bucket (lane) size. A word or word pair in the prefix of more lines is salted.
        pair_lines: If a word is in the prefix of more lines than this, candidates must also share a second word.
    """

    threshold: float = 0.8
    first_candidates: int = 3
    lane_lines: int = 100_000
    pair_lines: int = 4096

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def remove_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove near-duplicate lines from each row's ``text``, and add ``n_lines`` and ``n_removed_lines``.

    A line is removed if it matches a preceding line in the same or an earlier document, even one that is also removed.
    Lines without words are kept and not counted. Null text stays null, and duplicate rows are treated as one document.
    """
    self_join = _LineSelfJoin(docs, settings)
    unique_lines = self_join.sketches.join(
        self_join.matched_lines(), LINE_KEY, "left_anti"
    )
    retained_by_doc = stored(
        unique_lines.groupBy(*KEY).agg(*named(survivors="collect_list(line_no)"))
    )
    release(self_join.sketches)

    annotated_docs = with_columns_once(
        pack_with_key(docs).join(retained_by_doc, KEY, "left"),
        lines="split(row_text, '\\n')",
        blank=f"array_compact(transform(lines, (line, line_no) -> IF(line RLIKE {WORD}, NULL, line_no)))",
        kept="sort_array(concat(blank, coalesce(survivors, array())))",
    )
    return unpack_columns(
        annotated_docs,
        text="array_join(transform(kept, line_no -> lines[line_no]), '\\n')",
        n_lines="bigint(coalesce(array_size(lines) - array_size(blank), 0))",
        n_removed_lines="bigint(coalesce(array_size(lines) - array_size(kept), 0))",
    )


class _LineSelfJoin:
    """Set-similarity self-join over the first occurrence of each distinct line."""

    def __init__(self, docs: DataFrame, settings: LineDedupSettings) -> None:
        self.texts = select_keyed_texts(docs).drop("doc_id")
        self.settings = settings
        self.sketches = stored(self._distinct_sketches())
        word_postings = build_prefix_postings(self.sketches, settings.ratio)
        self.frequent = _find_hot_tokens(
            word_postings, min(settings.pair_lines, settings.lane_lines)
        )
        self.crowds = self.frequent and _find_hot_tokens(
            self._postings(self.sketches), settings.lane_lines
        )

    def matched_lines(self) -> DataFrame:
        """Return the keys of lines that match an earlier line."""
        postings = self._with_lanes(self._postings(self.sketches))
        salted_postings = postings.selectExpr(
            "*", f"pmod({_LINE_HASH}, lanes) AS lane", "true AS seeks"
        )
        candidates = self._candidates(salted_postings, self.settings.first_candidates)
        matched = self._verified(candidates)

        incomplete = (
            candidates.filter("cut_short")
            .select(*LINE_KEY)
            .unionByName(postings.filter("lanes > 1").select(*LINE_KEY))
        )
        unresolved, has_unresolved = materialize_lookup_and_check_rows(
            incomplete.distinct().join(matched, LINE_KEY, "left_anti")
        )
        if not has_unresolved:
            return matched
        probes = stored(
            self._postings(self.sketches.join(unresolved, LINE_KEY, "left_semi"))
        )
        return matched.unionByName(
            self._verified(self._candidates(self._grid(probes, postings), None))
        )

    def _distinct_sketches(self) -> DataFrame:
        rarity = broadcast(self.texts, compute_word_rarity(self.texts))
        threshold = self.settings.ratio
        lines = _explode_lines(self.texts).selectExpr(
            "*", "xxhash64(text) AS digest", "xxhash64(1, text) AS second_digest"
        )
        sketches = map_texts(
            lines,
            lambda texts: sketch_lines(texts, rarity.value, threshold),
            SKETCH_SCHEMA,
        )
        first_row_expr = (
            f"min(({', '.join(sketches.drop('digest', 'second_digest').columns)}))"
        )
        return (
            sketches.groupBy("digest", "second_digest")
            .agg(*named(first=first_row_expr))
            .select("first.*")
        )

    def _postings(self, sketches: DataFrame) -> DataFrame:
        return build_prefix_postings(
            sketches, self.settings.ratio, self.frequent.groups
        )

    def _with_lanes(self, postings: DataFrame) -> DataFrame:
        """Add ``lanes``, the number of salt buckets for each posting's token."""
        if not self.crowds:
            return postings.selectExpr("*", "1L AS lanes")
        n_buckets = expr(ceil_div("coalesce(crowd_size, 1)", self.settings.lane_lines))
        return (
            postings.join(self.crowds.groups, "token", "left")
            .withColumn("lanes", n_buckets)
            .drop("crowd_size")
        )

    def _grid(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Replicate both sides into bounded salt buckets so each probe shares one with every posting for its token."""
        tokens = probes.groupBy("token").agg(
            *named(seeker_lanes=ceil_div("count(*)", self.settings.lane_lines))
        )
        tokens = materialize_lookup(tokens)
        probe_buckets = f"sequence(pmod({_LINE_HASH}, seeker_lanes), lanes * seeker_lanes - 1, seeker_lanes)"
        first_bucket = f"pmod({_LINE_HASH}, lanes) * seeker_lanes"
        index_buckets = f"sequence({first_bucket}, {first_bucket} + seeker_lanes - 1)"
        probe_side = (
            self._with_lanes(probes)
            .join(tokens, "token")
            .selectExpr("*", f"explode({probe_buckets}) AS lane")
        )
        index_side = postings.join(tokens, "token").selectExpr(
            "*", f"explode({index_buckets}) AS lane"
        )
        combined = probe_side.withColumn("seeks", lit(True)).unionByName(
            index_side.withColumn("seeks", lit(False))
        )
        return combined.drop("seeker_lanes")

    def _candidates(self, postings: DataFrame, max_candidates: int | None) -> DataFrame:
        threshold = self.settings.ratio

        def generate_pairs(batch: pa.RecordBatch, groups: np.ndarray) -> Iterator[dict]:
            return generate_candidate_pairs(batch, groups, threshold, max_candidates)

        # Pack the salt into the bits above the token so the shuffle key is a single compact column.
        keyed_postings = postings.withColumn(
            "token", expr(f"token | shiftleft(lane, {TOKEN_BITS})")
        ).drop("lane", "lanes")
        pairs = map_groups(
            keyed_postings,
            ["token"],
            generate_pairs,
            CANDIDATE_SCHEMA,
            portion_bytes=2**20,
        )
        return stored(
            pairs.groupBy(*LINE_KEY, *_EARLIER_LINE_KEY).agg(
                *named(cut_short="bool_or(cut_short)")
            )
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the distinct keys of the later lines in candidate pairs that meet the Jaccard threshold."""
        line_keys = candidates.select(*LINE_KEY).union(
            candidates.select(*_EARLIER_LINE_KEY)
        )
        candidate_docs = self.texts.join(
            materialize_lookup(line_keys.select(*KEY).distinct()), KEY, "left_semi"
        )
        lines = stored(
            _explode_lines(candidate_docs)
            .dropDuplicates(LINE_KEY)
            .join(line_keys.distinct(), LINE_KEY, "left_semi")
        )
        hot_keys = Crowds.find(candidates, _EARLIER_LINE_KEY, self.settings.lane_lines)
        pairs = hot_keys.join(
            candidates.join(lines, LINE_KEY),
            lines.toDF(*_EARLIER_LINE_KEY, "earlier_text"),
        )
        threshold = self.settings.ratio

        def is_similar(later: pa.Array, earlier: pa.Array) -> pa.Array:
            word_sets = (
                (set(line.lower().split()) for line in side.to_pylist())
                for side in (later, earlier)
            )
            return pa.array(
                [
                    len(a & b) * threshold.denominator
                    >= len(a | b) * threshold.numerator
                    for a, b in zip(*word_sets)
                ]
            )

        is_match = arrow_udf(is_similar, "boolean")(
            expr("binary(text)"), expr("binary(earlier_text)")
        )
        matched = stored(pairs.filter(is_match).select(*LINE_KEY).distinct())
        release(lines)
        return matched


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.selectExpr(*KEY, "posexplode(split(text, '\\n')) AS (line_no, text)")


def _find_hot_tokens(postings: DataFrame, n_lines: int) -> Crowds:
    return Crowds.find(
        postings.filter(f"token >= {min_token_for_count(n_lines)}"), ["token"], n_lines
    )
