"""Exact substring deduplication using a sharded suffix array.

Only suffixes that start with the same byte window need to be compared, so Spark partitions them by that window's
anchor. Each shard is sorted with the difference-cover algorithm, and adjacent prefixes are compared to find the first
occurrence of each window. Hashes are only used to route the text; matches are always decided by comparing bytes.

Three optimizations keep the shards small without losing matches: suffixes with a unique anchor are skipped, identical
pieces of text are deduplicated, and hot anchors are replaced with longer ones.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from boxwright.functions.sql import exprs, named
from boxwright.llm.anchors import MAX_WINDOW_BYTES, find_anchor_runs
from boxwright.llm.arrays import (
    change_mask,
    expand_groups,
    group_offsets,
    find_true_runs,
)
from boxwright.llm.difference_cover import prefix_equals_previous, sort_suffixes
from boxwright.llm.documents import (
    KEY,
    KEY_SCHEMA,
    pack_with_key,
    select_keyed_texts,
    unpack_columns,
)
from boxwright.llm.plans import skew_aware_lookup, stored
from boxwright.llm.tasks import map_groups, map_texts
from boxwright.plans.lookups import materialize_lookup_and_check_rows
from boxwright.plans.workspace import release


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Settings for substring deduplication. Only ``window_bytes`` affects the result.

    Attributes:
        window_bytes: Minimum length of a duplicate substring to remove.
        shard_bytes: Approximate amount of text to sort at a time.
        anchor_load: Maximum total bytes of distinct pieces per anchor before it is replaced with longer anchors.
    """

    window_bytes: int = 100
    shard_bytes: int = 2**17
    anchor_load: int = 2**20

    def __post_init__(self) -> None:
        if not 1 <= self.window_bytes <= MAX_WINDOW_BYTES:
            raise ValueError(f"window_bytes must be from 1 to {MAX_WINDOW_BYTES}")

    @property
    def anchor_bytes(self) -> int:
        """Anchor length: long enough to rarely recur in unique text, but short enough to produce long runs."""
        return max(1, self.window_bytes * 2 // 5)


def remove_repeated_strings(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Add ``n_bytes``, ``removed_spans`` (byte ranges, end exclusive) and ``kept_bytes`` to every row.

    A byte is removed if any window covering it also occurs in an earlier document or earlier in the same document.
    Windows may overlap, never cross documents, and are matched against the original input. Null text is treated as
    empty, and duplicate rows count as one document. Removing a span may split a multi-byte character; use
    ``make_valid_utf8`` to convert ``kept_bytes`` back to text.
    """
    candidates = _find_candidate_runs(docs, settings)
    pieces = _pieces(docs, candidates, settings)

    def process_shard(shard: pa.RecordBatch, _: np.ndarray) -> Iterator[dict]:
        yield _find_first_occurrences(shard, settings.window_bytes)

    schema = f"{KEY_SCHEMA}, start int, length int"
    first_runs = map_groups(
        _split_hot_anchors(pieces, settings),
        ["anchor"],
        process_shard,
        schema,
        settings.shard_bytes,
    )
    first_runs_by_doc = first_runs.groupBy(*KEY).agg(
        *named(firsts="collect_list((start, length))")
    )
    doc_runs = candidates.join(first_runs_by_doc, KEY, "left").withColumn(
        "firsts", expr("coalesce(firsts, array())")
    )
    spans = _make_span_udf(settings.window_bytes)(
        "suspects.start", "suspects.length", "firsts.start", "firsts.length"
    )
    removals = stored(
        doc_runs.select(*KEY, spans.alias("edges")).filter("size(edges) > 0")
    )
    release(candidates, pieces)

    df = pack_with_key(docs).join(removals, KEY, "left")
    df = df.withColumns(
        exprs(bytes="binary(coalesce(row_text, ''))", edges="coalesce(edges, array())")
    )
    df = df.selectExpr("*", "concat(array(0), edges, array(length(bytes))) AS kept")
    kept_slice_expr = "substring(bytes, kept[2 * n] + 1, kept[2 * n + 1] - kept[2 * n])"
    removed_span_expr = "named_struct('start', edges[2 * n], 'end', edges[2 * n + 1])"
    return unpack_columns(
        df,
        n_bytes="bigint(length(bytes))",
        removed_spans=f"transform(array_repeat(0, int(size(edges) / 2)), (_, n) -> {removed_span_expr})",
        kept_bytes=f"binary(array_join(transform(sequence(0, int(size(edges) / 2)), n -> string({kept_slice_expr})), ''))",
    )


def _extract_window_runs(
    df: DataFrame, window_bytes: int, anchor_bytes: int, with_pieces: bool = False
) -> DataFrame:
    """Explode ``text`` into window runs, with ``offset``, ``length``, ``anchor`` and either ``periodic`` or ``piece``."""

    def extract_runs(texts: list[bytes]) -> tuple[np.ndarray, dict]:
        runs = find_anchor_runs(texts, window_bytes, anchor_bytes)
        columns = {
            "offset": runs.starts,
            "length": runs.lengths,
            "anchor": runs.anchors,
            "periodic": runs.periodic,
        }
        if with_pieces:
            bounds = zip(
                runs.texts.tolist(),
                runs.starts.tolist(),
                (runs.starts + runs.lengths).tolist(),
            )
            columns["piece"] = [
                texts[text_idx][start : end + window_bytes - 1]
                for text_idx, start, end in bounds
            ]
        return runs.texts, columns

    last_field = "piece binary" if with_pieces else "periodic boolean"
    return map_texts(
        df, extract_runs, f"offset int, length int, anchor bigint, {last_field}"
    )


def _find_candidate_runs(
    docs: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Collect each document's window runs whose anchor occurs more than once. Only these can contain duplicates."""
    runs = stored(
        _extract_window_runs(
            select_keyed_texts(docs).drop("doc_id"),
            settings.window_bytes,
            settings.anchor_bytes,
        )
    )
    repeated_anchors = stored(
        runs.groupBy("anchor")
        .agg(*named(uses="sum(1 + int(periodic))"))
        .filter("uses > 1")
    )
    matched_runs = skew_aware_lookup(
        runs.drop("periodic"), repeated_anchors, "anchor", "uses", salt="doc"
    ).filter("found IS NOT NULL")
    candidates = stored(
        matched_runs.groupBy(*KEY).agg(
            *named(suspects="collect_set((offset AS start, length, anchor))")
        )
    )
    release(runs, repeated_anchors)
    return candidates


def _pieces(
    docs: DataFrame, candidates: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return the distinct byte strings covered by candidate runs, each with its anchor and earliest position."""
    texts = select_keyed_texts(docs).selectExpr(*KEY, "binary(text) AS bytes")
    piece_expr = (
        f"substring(bytes, run.start + 1, run.length + {settings.window_bytes - 1})"
    )
    explode_expr = f"inline(transform(suspects, run -> struct(run.start, run.anchor, {piece_expr} AS piece)))"
    # Materialize here so the shuffle files for the texts are cleaned up before the pieces are shuffled.
    all_pieces = stored(texts.join(candidates, KEY).selectExpr(*KEY, explode_expr))
    pieces = _deduplicate_pieces(all_pieces)
    release(all_pieces)
    return pieces


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    first_occurrences = pieces.groupBy("anchor", "piece").agg(
        *named(place="min((doc, variant, start))")
    )
    return stored(first_occurrences.select("anchor", "piece", "place.*"))


def _split_hot_anchors(
    pieces: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Split the pieces of hot anchors using progressively longer anchors. A full-window anchor has few pieces."""
    finished_dfs = []
    anchor_bytes = settings.anchor_bytes
    while anchor_bytes < settings.window_bytes:
        anchor_loads = pieces.groupBy("anchor").agg(*named(load="sum(length(piece))"))
        hot_anchors, has_hot_anchors = materialize_lookup_and_check_rows(
            anchor_loads.filter(f"load > {settings.anchor_load}")
        )
        if not has_hot_anchors:
            break
        finished_dfs.append(pieces.join(hot_anchors, "anchor", "left_anti"))
        anchor_bytes = (
            settings.window_bytes - (settings.window_bytes - anchor_bytes) // 4
        )
        hot_pieces = pieces.join(hot_anchors, "anchor", "left_semi").selectExpr(
            *KEY, "start", "piece AS text"
        )
        runs = _extract_window_runs(
            hot_pieces, settings.window_bytes, anchor_bytes, with_pieces=True
        )
        pieces = _deduplicate_pieces(runs.withColumn("start", expr("start + offset")))
    return reduce(DataFrame.unionByName, finished_dfs, pieces)


def _find_first_occurrences(shard: pa.RecordBatch, window_bytes: int) -> dict:
    """Find the first occurrence of each distinct window in a shard, and merge consecutive ones into runs."""
    piece_sizes = pc.binary_length(shard["piece"]).to_numpy().astype(np.int64)
    data = b"".join(shard["piece"].to_numpy(zero_copy_only=False))
    piece_idx, offsets = expand_groups(piece_sizes - window_bytes + 1)
    offset_to_window = np.full(len(data), -1)
    offset_to_window[group_offsets(piece_sizes)[piece_idx] + offsets] = np.arange(
        len(piece_idx)
    )

    suffixes = sort_suffixes(np.frombuffer(data, np.uint8) + np.int16(1), window_bytes)
    suffixes = suffixes[offset_to_window[suffixes] >= 0]
    is_group_start = ~prefix_equals_previous(data, suffixes, window_bytes)

    docs, variants, starts = (shard[name].to_numpy() for name in (*KEY, "start"))
    doc_order = np.lexsort((variants, docs))
    doc_ranks = np.empty(len(docs), np.int64)
    doc_ranks[doc_order] = np.cumsum(change_mask(docs[doc_order], variants[doc_order]))
    windows = offset_to_window[suffixes]
    positions = (doc_ranks << 32 | starts)[piece_idx] + offsets
    min_positions = np.minimum.reduceat(
        positions[windows], np.flatnonzero(is_group_start)
    )
    first_windows = np.sort(
        windows[positions[windows] == min_positions[np.cumsum(is_group_start) - 1]]
    )

    run_starts = np.flatnonzero(
        change_mask(positions[first_windows] - np.arange(len(first_windows)))
    )
    run_start_windows = first_windows[run_starts]
    return {
        "doc": docs[piece_idx[run_start_windows]],
        "variant": variants[piece_idx[run_start_windows]],
        "start": starts[piece_idx[run_start_windows]] + offsets[run_start_windows],
        "length": np.diff(run_starts, append=len(first_windows)),
    }


def _make_span_udf(window_bytes: int) -> Callable[..., Column]:
    """Build a UDF that maps candidate and first-occurrence runs to alternating starts and ends of spans to remove."""

    def coverage_mask(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
        return (
            np.cumsum(
                np.bincount(starts, minlength=size)
                - np.bincount(starts + lengths, minlength=size)
            )
            > 0
        )

    def compute_span_bounds(
        starts: np.ndarray, lengths: np.ndarray, *first_runs: np.ndarray
    ) -> np.ndarray:
        size = (starts + lengths).max() + 1
        span_starts, span_ends = find_true_runs(
            coverage_mask(starts, lengths, size) & ~coverage_mask(*first_runs, size)
        )
        span_ends = span_ends + window_bytes - 1
        has_gap = span_starts[1:] > span_ends[:-1]
        return np.sort(
            np.concatenate(
                [
                    span_starts[:1],
                    span_starts[1:][has_gap],
                    span_ends[:-1][has_gap],
                    span_ends[-1:],
                ]
            )
        ).astype(np.int32)

    def process_batch(
        starts: pa.Array,
        lengths: pa.Array,
        first_starts: pa.Array,
        first_lengths: pa.Array,
    ) -> pa.Array:
        arrays = (
            column.to_numpy(zero_copy_only=False)
            for column in (starts, lengths, first_starts, first_lengths)
        )
        return pa.array(list(map(compute_span_bounds, *arrays)), pa.list_(pa.int32()))

    return arrow_udf(process_batch, "array<int>").asNondeterministic()
