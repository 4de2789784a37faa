"""Near-duplicate detection with SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints are deduplicated first, so exact copies share one entry. Two fingerprints within Hamming distance ``r``
match on at least one of any ``r + 1`` blocks of bits, so each needs only a few buckets (``cell``) to be co-located with
all its neighbours. Spark shuffles by bucket, an index in each task finds the edges, and the edges are merged into
connected components. The search has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from boxwright.functions.sql import literal, named
from boxwright.llm.components import connected_components
from boxwright.llm.documents import (
    KEY,
    pack_with_key,
    select_keyed_texts,
    unpack_columns,
)
from boxwright.llm.gray_index import GrayIndex
from boxwright.llm.plans import skew_aware_lookup, stored
from boxwright.llm.tasks import map_groups, make_text_udf
from boxwright.plans.lookups import materialize_lookup_and_check_rows

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        max_distance: Maximum Hamming distance at which two fingerprints are connected.
        cell_codes: Buckets with more fingerprints than this are split. Bounds task size without affecting the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    cell_codes: int = 20_000


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of the ASCII-lowercased text: the bits set in over half of the XXH64 shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def simhash_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, ``group_size`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` flags that first document.
    Null or blank text has fingerprint zero and is matched like any other. Null ids sort last, so ``component_id`` is
    null only if every id in the group is null. Duplicate rows each count towards ``group_size``.
    """
    return _assign_components(docs, settings).drop(*KEY)


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group: its first document, with all input columns."""
    canonical_keys = (
        _assign_components(docs, settings).filter("kept").select(*KEY).distinct()
    )
    return unpack_columns(
        pack_with_key(docs).dropDuplicates(KEY).join(canonical_keys, KEY, "left_semi")
    )


def build_fingerprint_edges(
    codes: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Build spanning edges (``a``, ``b``) from a DataFrame of distinct ``code`` values.

    Two codes are connected if and only if there is a path between them with every hop within ``max_distance``.
    """

    def find_edges(batch: pa.RecordBatch, buckets: np.ndarray) -> Iterator[dict]:
        index = GrayIndex(batch["code"].to_numpy().view(np.uint64), buckets)
        a, b = index.spanning_links(settings.max_distance)
        yield {"a": a.view(np.int64), "b": b.view(np.int64)}

    return map_groups(
        _assign_buckets(codes, settings),
        ["cell"],
        find_edges,
        "a bigint, b bigint",
        portion_bytes=2**19,
    )


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    simhash_udf = make_text_udf(
        lambda texts: [
            compute_fingerprint(text, settings.shingle_words) for text in texts
        ],
        "bigint",
    )
    fingerprints = stored(
        select_keyed_texts(docs).select(
            *KEY, "doc_id", simhash_udf("text").alias("code")
        )
    )
    codes = stored(
        fingerprints.groupBy("code").agg(
            *named(first="min((doc, variant, doc_id))", n_rows="count(*)")
        )
    )

    roots = connected_components(
        build_fingerprint_edges(codes.select("code"), settings)
    )
    linked = stored(codes.join(roots.withColumnRenamed("node", "code"), "code"))
    aggregates = named(first="min(first)", group_size="sum(n_rows)", n_codes="count(*)")
    grouped = skew_aware_lookup(
        linked,
        stored(linked.groupBy("root").agg(*aggregates)),
        "root",
        "n_codes",
        salt="code",
    )
    singletons = codes.join(linked, "code", "left_anti").selectExpr(
        "*", "n_rows AS group_size"
    )
    by_code = stored(
        singletons.unionByName(
            grouped.select("code", "n_rows", "found.first", "found.group_size")
        )
    )

    return skew_aware_lookup(
        fingerprints, by_code, "code", "n_rows", salt="doc"
    ).select(
        *KEY,
        "doc_id",
        *named(
            fingerprint="lower(lpad(hex(code), 16, '0'))",
            component_id="found.first.doc_id",
            group_size="found.group_size",
            kept="doc = found.first.doc AND variant = found.first.variant",
        ),
    )


def _assign_buckets(codes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return one row per ``code`` and bucket (``cell``). Any two codes within ``max_distance`` share a bucket.

    Oversized buckets are split recursively, using only the bits that vary within the bucket.
    """
    n_blocks = settings.max_distance + 1
    limit = max(settings.cell_codes, 2**settings.max_distance)
    initial_masks = codes.sparkSession.sql(
        f"SELECT {_block_masks_expr('-1L', n_blocks)}"
    ).first()[0]
    pending = codes.selectExpr(
        "code", "0L AS cell", f"{literal(initial_masks)} AS blocks"
    )
    finished = []
    while True:
        bucketed = pending.selectExpr("code", "cell", "explode(blocks) AS block")
        bucketed = bucketed.selectExpr(
            "code", "xxhash64(cell, block, code & block) AS cell"
        )
        sizes = bucketed.groupBy("cell").agg(
            *named(size="count(*)", varying="bit_or(code) ^ bit_and(code)")
        )
        oversized = sizes.filter(f"size > {limit}").selectExpr(
            "cell", f"{_block_masks_expr('varying', n_blocks)} AS blocks"
        )
        oversized, any_oversized = materialize_lookup_and_check_rows(oversized)
        if not any_oversized:
            return reduce(DataFrame.unionByName, finished, bucketed)
        finished.append(
            bucketed.join(oversized, "cell", "left_anti").select("code", "cell")
        )
        pending = stored(bucketed.join(oversized, "cell"))


def _block_masks_expr(mask: str, n_blocks: int) -> str:
    """Build a SQL expression that distributes the set bits of ``mask`` round-robin across ``n_blocks`` masks."""
    return (
        f"aggregate(sequence(0, 63), array_repeat(0L, {n_blocks}), (blocks, bit) -> IF(bit_get({mask}, bit) = 0, "
        f"blocks, concat(slice(blocks, 2, {n_blocks}), array(blocks[0] | shiftleft(1L, bit)))))"
    )
