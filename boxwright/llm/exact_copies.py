"""Flag exact duplicates by comparing full texts rather than hashes.

Texts are range-partitioned on the shortest prefixes that separate adjacent texts: a letter or two for varied prose,
or a full header when many texts share one. Each range is inserted into a radix trie whose terminal nodes keep the
smallest id. The same tries deduplicate map-side first, so a text is shuffled once per trie instead of once per row.
"""

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxwright.functions.sql import double, named, uniform
from boxwright.llm.documents import ID_ORDER, pack_columns, unpack_columns
from boxwright.llm.radix_trie import NODE_BYTES, RadixTrie, common_prefix_length
from boxwright.llm.tasks import broadcast, map_rows
from boxwright.plans.shaping import task_count

_SAMPLES_PER_RANGE = 32
_TEXT_BYTES = "binary(coalesce(text, ''))"


@dataclass(frozen=True)
class TrieSettings:
    """Partitioning settings. These do not affect the results.

    Attributes:
        trie_bytes: Target size of one trie, in bytes.
        max_ranges: Maximum number of prefix ranges. Boundaries are chosen from about 32 samples per range.
        max_prefix: Maximum boundary prefix length, in bytes. With ``max_ranges``, this limits how much data is
            collected and broadcast.
    """

    trie_bytes: int = 2**25
    max_ranges: int = 2048
    max_prefix: int = 512


@dataclass(frozen=True)
class PrefixRanges:
    """Range partitioner with sorted boundaries in ``fences``.

    Range n maps to the tries from ``first_tries[n]`` up to, but excluding, ``first_tries[n + 1]``. A range that cannot
    be split further by prefix spans several tries, and its texts are hash-partitioned across them by checksum.
    """

    fences: list[bytes]
    first_tries: list[int]

    @classmethod
    def of(
        cls, docs: DataFrame, settings: TrieSettings = TrieSettings()
    ) -> "PrefixRanges":
        """Build balanced ranges over ``text`` from a size-weighted sample, counting duplicates once."""
        text_sizes = docs.select(*named(text=_TEXT_BYTES)).selectExpr(
            "text", f"length(text) + {2 * NODE_BYTES}L AS size"
        )
        n_bytes = text_sizes.agg(F.sum("size")).first()[0] or 1
        n_tries = max(task_count(docs), math.ceil(n_bytes / settings.trie_bytes))
        n_ranges = min(n_tries, settings.max_ranges)
        interval = double(n_bytes / (_SAMPLES_PER_RANGE * n_ranges))
        sampled_prefixes = text_sizes.filter(
            f"{uniform(0, 'text')} * {interval} < size"
        ).selectExpr(
            f"substring(text, 1, {settings.max_prefix}) AS head",
            f"greatest(size, {interval}) AS size",
            "xxhash64(text)",
        )
        sample = sampled_prefixes.distinct().groupBy("head").sum("size").collect()
        return cls.from_sample(
            sorted((bytes(prefix), weight) for prefix, weight in sample),
            n_ranges,
            n_tries,
        )

    @classmethod
    def from_sample(
        cls, sample: Sequence[tuple[bytes, float]], n_ranges: int, n_tries: int
    ) -> "PrefixRanges":
        """Build ranges from sorted, distinct (prefix, weight) pairs, splitting at the shortest separating prefixes."""
        boundaries = []
        first_tries = [0]
        cumulative_weights = list(accumulate(weight for _, weight in sample))
        for ((lower, _), (upper, _)), weight in zip(
            pairwise(sample), cumulative_weights
        ):
            trie_idx = round(n_tries * weight / cumulative_weights[-1])
            if first_tries[-1] + n_tries / n_ranges <= trie_idx < n_tries:
                boundaries.append(upper[: common_prefix_length(lower, upper) + 1])
                first_tries.append(trie_idx)
        return cls(boundaries, [*first_tries, n_tries])

    @property
    def n_tries(self) -> int:
        return self.first_tries[-1]

    def trie_of(self, text: bytes) -> int:
        range_idx = bisect_right(self.fences, text)
        start, end = self.first_tries[range_idx : range_idx + 2]
        return start if end - start == 1 else start + zlib.crc32(text) % (end - start)


def flag_exact_duplicates(
    docs: DataFrame,
    settings: TrieSettings = TrieSettings(),
    ranges: PrefixRanges | None = None,
) -> DataFrame:
    """Drop ``text`` and add ``is_copy``, which is true if a row with a smaller ``doc_id`` has identical text.

    Fully identical rows may be collapsed into one, with their count in ``n_rows``. Rows tied for a text's smallest id
    are not flagged. Null ids sort last, and null text is treated as empty. Texts are compared in full regardless of
    length, and empty input returns no rows. Other columns pass through regardless of name but must have atomic types.
    The two output columns overwrite existing columns with the same names.

    Pass ``ranges`` if they can be computed from a DataFrame with the same texts that is cheaper to scan than ``docs``.
    """
    rows = pack_columns(docs, *named(text=_TEXT_BYTES, doc=ID_ORDER, n_rows="1L")).drop(
        "row_text"
    )
    passthrough_schema = rows.drop("text", "doc", "n_rows").schema
    ranges = ranges or PrefixRanges.of(docs, settings)
    ranges_bc = broadcast(docs, ranges)

    # Sort deterministically so that a retried task flags the same rows and routes them to the same partitions.
    sorted_rows = (
        rows.selectExpr("*", "xxhash64(*) AS tie")
        .sortWithinPartitions("doc", "tie")
        .drop("tie")
    )
    locally_deduplicated = map_rows(
        sorted_rows,
        lambda partition: _deduplicate_partition(
            partition, ranges_bc.value, settings.trie_bytes
        ),
        StructType(
            [
                *passthrough_schema,
                *StructType.fromDDL("text binary, doc bigint, n_rows bigint, trie int"),
            ]
        ),
    )
    flagged = map_rows(
        locally_deduplicated.repartitionById(ranges.n_tries, "trie").drop("trie"),
        _flag_range_duplicates,
        StructType(
            [*passthrough_schema, *StructType.fromDDL("is_copy boolean, n_rows bigint")]
        ),
    )
    return unpack_columns(flagged, is_copy="is_copy", n_rows="n_rows")


def _deduplicate_partition(
    rows: Iterable[tuple], ranges: PrefixRanges, trie_bytes: int
) -> Iterator[tuple]:
    """Route each text's smallest-id rows to its range, and send duplicates without text to an arbitrary partition."""
    trie = RadixTrie()
    for row_idx, (*row, text, doc_id, n_rows) in enumerate(rows):
        for duplicate, n_duplicates in trie.insert(
            text, doc_id, tuple(row), n_rows
        ).items():
            yield *duplicate, None, None, n_duplicates, hash(
                (doc_id, row_idx)
            ) % ranges.n_tries
        if trie.n_bytes >= trie_bytes:
            yield from _route_to_ranges(trie, ranges)
            trie = RadixTrie()
    yield from _route_to_ranges(trie, ranges)


def _route_to_ranges(trie: RadixTrie, ranges: PrefixRanges) -> Iterator[tuple]:
    for text, doc_id, canonical_rows in trie.terminals():
        yield from (
            (*row, text, doc_id, n_rows, ranges.trie_of(text))
            for row, n_rows in canonical_rows.items()
        )


def _flag_range_duplicates(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Flag duplicates in one range. They are emitted as soon as they are found, so only distinct texts use memory."""
    trie = RadixTrie()
    for *row, text, doc_id, n_rows in rows:
        duplicates = (
            {tuple(row): n_rows}
            if text is None
            else trie.insert(text, doc_id, tuple(row), n_rows)
        )
        yield from (
            (*duplicate, True, n_duplicates)
            for duplicate, n_duplicates in duplicates.items()
        )
    for _, _, canonical_rows in trie.terminals():
        yield from ((*row, False, n_rows) for row, n_rows in canonical_rows.items())
