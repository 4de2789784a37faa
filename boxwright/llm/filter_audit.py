"""Measure overlap between document filters and attribute removals to each filter under every possible ordering.

Each filter is evaluated once per document and sets one bit in the document's bitmask. Masks are counted per corpus
group (``part``), and metrics for all orderings are derived from those counts, at most 2 ** filters per group.
"""

import json
import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import DataFrame

from boxwright.functions.sql import exprs, literal, named
from boxwright.llm.documents import WORD
from boxwright.llm.exact_copies import PrefixRanges, TrieSettings, flag_exact_duplicates
from boxwright.plans.shaping import with_columns_once

# Filter condition that removes a document if one with a smaller id has the same text, even if that one is removed too.
IS_DUPLICATE = "is_copy"

# Failure condition by filter name: too short, repetitive, excessive upper case, contains symbols, duplicate.
STANDARD_FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 5L * length(text)",
    "D": " OR ".join(f"contains(text, '{symbol}')" for symbol in "#$%&*|"),
    "E": IS_DUPLICATE,
}

# Seven filters already produce 35,280 output rows per group.
_MAX_FILTERS = 7


def compute_filter_masks(
    docs: DataFrame,
    filters: Mapping[str, str] = STANDARD_FILTERS,
    part: str = "source",
    settings: TrieSettings = TrieSettings(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``part`` and ``mask``, where bit n is set if it fails the nth filter.

    A filter is either ``IS_DUPLICATE`` or a SQL predicate over the document's columns and the ``words`` array, which
    shadows any column of that name. A null predicate result passes. ``part`` is a SQL expression to group by. Null
    text or part values are treated as empty strings. Repeated rows are all counted, but may be collapsed into one
    with their count in ``n_rows``; see ``flag_exact_duplicates``.
    """
    bits = [
        (1 << position, condition)
        for position, condition in enumerate(filters.values())
    ]
    mask_expr = " + ".join(
        [
            "0",
            *(
                f"IF({condition}, {bit}, 0)"
                for bit, condition in bits
                if condition != IS_DUPLICATE
            ),
        ]
    )
    duplicate_bits = sum(bit for bit, condition in bits if condition == IS_DUPLICATE)
    texts = docs.withColumns(exprs(text="coalesce(text, '')"))
    masks = with_columns_once(
        texts, words=f"regexp_extract_all(text, {WORD}, 0)"
    ).select(
        "doc_id", "text", *named(part=f"coalesce(string({part}), '')", mask=mask_expr)
    )
    if not duplicate_bits:
        return masks.selectExpr("doc_id", "part", "mask", "1L AS n_rows")
    flagged = flag_exact_duplicates(masks, settings, PrefixRanges.of(docs, settings))
    return flagged.selectExpr(
        "doc_id", "part", f"mask + IF(is_copy, {duplicate_bits}, 0) AS mask", "n_rows"
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = STANDARD_FILTERS,
    part: str = "source",
    settings: TrieSettings = TrieSettings(),
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with its ``filter`` and document counts.

    - ``kept``: remaining after this step. ``removed``: removed by this step.
    - ``redundant``: fail this filter but were removed earlier. ``unique_fails``: fail only this filter.
    - ``good_lost``, ``toxic_lost``: removed by this step, with ``quality`` or ``toxic`` = 1 in any ``labels`` row.
    - ``shapley``: this filter's removals summed over all orderings. Divide by their number to get the Shapley value.

    Filter names must be single characters. Filters apply to whole documents, as in ``compute_filter_masks``.
    Documents with a null id are unlabelled. Empty input returns no rows, and other columns are ignored unless an
    expression references them.
    """
    if not 0 < len(filters) <= _MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"give from 1 to {_MAX_FILTERS} filters, each named by one character"
        )
    doc_labels = labels.groupBy("doc_id").agg(
        *named(is_good="any(quality = 1)", is_toxic="any(toxic = 1)")
    )
    # Pre-aggregate so that an id shared by many rows does not become a hot key in the join.
    masks = (
        compute_filter_masks(docs, filters, part, settings)
        .groupBy("doc_id", "part", "mask")
        .agg(*named(n="sum(n_rows)"))
    )
    counts = named(
        n="sum(n)", n_good="sum(IF(is_good, n, 0))", n_toxic="sum(IF(is_toxic, n, 0))"
    )
    return _audit_permutations(
        masks.join(doc_labels, "doc_id", "left").groupBy("part", "mask").agg(*counts),
        list(filters),
    )


def _audit_permutations(mask_counts: DataFrame, filter_names: list[str]) -> DataFrame:
    bits = {name: 1 << position for position, name in enumerate(filter_names)}
    steps = [
        {
            "filter_order": order,
            "step": n + 1,
            "filter": name,
            "bit": bits[name],
            "past": sum(map(bits.get, order[:n])),
        }
        for order in map("".join, permutations(filter_names))
        for n, name in enumerate(order)
    ]
    steps_schema = (
        "array<struct<filter_order string, step int, filter string, bit int, past int>>"
    )
    fails_filter = "mask & bit != 0"
    is_removed = "mask & (past + bit) = bit"

    def sum_if(condition: str, count_expr: str = "n") -> str:
        return f"sum(IF({condition}, {count_expr}, 0))"

    metrics = named(
        kept=sum_if("mask & (past + bit) = 0"),
        removed=sum_if(is_removed),
        redundant=sum_if(f"{fails_filter} AND mask & past != 0"),
        unique_fails=sum_if("mask = bit"),
        good_lost=sum_if(is_removed, "n_good"),
        toxic_lost=sum_if(is_removed, "n_toxic"),
        # Among the filters that a document fails, each comes first in the same number of orderings.
        shapley=sum_if(
            fails_filter,
            f"n * ({math.factorial(len(filter_names))} DIV bit_count(mask))",
        ),
    )
    exploded = mask_counts.selectExpr(
        "*", f"inline(from_json({literal(json.dumps(steps))}, '{steps_schema}'))"
    )
    return exploded.groupBy("part", "filter_order", "step", "filter").agg(*metrics)
