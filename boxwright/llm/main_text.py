"""Main text extraction from web pages using maximum subsequence segmentation (Pasternack and Roth, 2009).

A page is modelled as a sequence of words and tags. Words get positive weights and tags negative ones, estimated from
labelled pages, and a linear scan finds the contiguous region with the highest sum. Weights are also learned for parts
of class names and ids: words nested under a name that rarely contains content get a near-zero weight.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from boxwright.functions.sql import named
from boxwright.llm.documents import pack_columns, unpack_columns
from boxwright.llm.html_blocks import (
    BOILERPLATE_NAMES,
    Block,
    extract_blocks,
    count_words_by_name,
)
from boxwright.llm.plans import bounded_sample
from boxwright.llm.tasks import make_text_udf

# A token feature: (page zone, block role) for a word, or (page zone, block boundary type) for a tag.
# Parts of class names and ids use ("name", part) instead.
Feature = tuple[str, str]

# Prior probability that a word or tag of each kind is inside the article.
_WORD_PRIORS = {
    "furniture": 0.01,
    "menu": 0.02,
    "heading": 0.9,
    "prose": 0.95,
    "item": 0.7,
    "loose": 0.6,
}
_TAG_PRIORS = {
    "siblings": 0.998,
    "titled": 0.99,
    "alike": 0.75,
    "nested": 0.8,
    "apart": 0.02,
}
_ZONES = ("inside", "outside", "unmarked")
_PRIOR_TOKENS = 100
# A name marks boilerplate if less than this fraction of its words is content. Only the most frequent names are learned.
_BOILERPLATE_SHARE = 0.2
_MAX_LEARNED_NAMES = 20_000


def fit_token_weights(
    pages: DataFrame, sample_pages: int = 5000, tag_cost: float = 8.0
) -> dict[Feature, float]:
    """Learn a weight for each token feature from a hash-based sample of at most ``sample_pages`` pages.

    Labels come from ``main_text`` (one block per line) where available, and otherwise from semantic markup such as
    ``<article>``. Each page is also counted with that markup masked, so the weights generalize to pages without it.
    A word's weight is the fraction of its kind inside articles. A tag's penalty is ``tag_cost`` times the fraction
    outside. A class name or id is weighted by the fraction of words under it that are content.
    Unseen features fall back to their priors, so empty input still gives usable weights.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counts = Counter()
        content_counts = Counter()
        for page in (page for batch in batches for page in batch.to_pylist()):
            for feature, n_tokens, n_content in _label_features(
                page["html"].decode(errors="replace"), page["main_text"]
            ):
                token_counts[feature] += n_tokens
                content_counts[feature] += n_content
        if token_counts:
            yield pa.record_batch(
                [
                    *zip(*token_counts),
                    list(token_counts.values()),
                    list(content_counts.values()),
                ],
                names=list("abcd"),
            )

    label_expr = "main_text" if "main_text" in pages.columns else "NULL"
    valid_pages = pages.filter("html IS NOT NULL").selectExpr(
        "binary(html) AS html", f"string({label_expr}) AS main_text"
    )
    n_partitions = pages.sparkSession.sparkContext.defaultParallelism
    sample = bounded_sample(valid_pages, sample_pages, "html").repartition(n_partitions)
    partial_counts = sample.mapInArrow(
        count_features, "zone string, kind string, seen bigint, inside bigint"
    )
    totals = partial_counts.groupBy("zone", "kind").agg(
        *named(seen="sum(seen)", inside="sum(inside)")
    )
    top_features = totals.orderBy(col("zone") == "name", desc("seen"), "kind").limit(
        _MAX_LEARNED_NAMES
    )
    counts = {
        (row.zone, row.kind): (row.seen, row.inside) for row in top_features.collect()
    }

    def compute_weight(zone: str, kind: str) -> float:
        n_tokens, n_content = counts.get((zone, kind), (0, 0))
        content_prob = (n_content + _PRIOR_TOKENS * _prior(zone, kind)) / (
            n_tokens + _PRIOR_TOKENS
        )
        return (
            content_prob
            if zone == "name" or kind in _WORD_PRIORS
            else -tag_cost * (1 - content_prob)
        )

    default_features = [
        *product(_ZONES, _WORD_PRIORS | _TAG_PRIORS),
        *product(["name"], BOILERPLATE_NAMES),
    ]
    return {
        feature: compute_weight(*feature) for feature in [*default_features, *counts]
    }


def extract_main_text(pages: DataFrame, weights: Mapping[Feature, float]) -> DataFrame:
    """Extract the article from each row's full ``html``, adding ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with line feeds.
    Ads and menus embedded in the article are dropped. Null input or a page without an article gives "".
    """

    def extract_batch(batch: list[bytes]) -> list[str]:
        return [
            extract_page_text(page.decode(errors="replace"), weights) for page in batch
        ]

    extracted = pack_columns(
        pages, make_text_udf(extract_batch, "string")("html").alias("text")
    )
    return unpack_columns(extracted, text="text", n_chars="bigint(length(text))")


def extract_page_text(page: str, weights: Mapping[Feature, float]) -> str:
    blocks = extract_blocks(
        page, lambda part: weights.get(("name", part), 1) < _BOILERPLATE_SHARE
    )
    start, end = find_max_subarray(
        [n_tokens * weights[feature] for feature, n_tokens in _token_runs(blocks)]
    )
    return "\n".join(
        block.text for block in blocks[start // 2 : end // 2] if block.readable
    )


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the start and exclusive end of the first subarray with the largest positive sum (Kadane's algorithm)."""
    best_sum = 0.0
    best_range = (0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > best_sum:
            best_sum, best_range = running_sum, (start, end)
    return best_range


def _token_runs(blocks: Sequence[Block]) -> Iterator[tuple[Feature, int]]:
    """Yield two (feature, count) pairs per block: one for its preceding tags, then one for its words."""
    prev_marked = False
    for block in blocks:
        zone = (
            "unmarked"
            if block.marked is None
            else "inside" if block.marked else "outside"
        )
        yield (
            "outside" if block.marked and not prev_marked else zone,
            block.seam,
        ), block.n_tags
        yield (zone, block.role), block.n_words
        prev_marked = block.marked


def _label_features(
    page: str, article: str | None
) -> Iterator[tuple[Feature, int, int]]:
    """Yield (feature, token count, content token count) tuples for a page."""
    blocks = extract_blocks(page)
    article_lines = set((article or "").split("\n"))
    content_mask = [
        (
            block.readable and block.marked
            if article is None
            else block.text in article_lines
        )
        for block in blocks
    ]
    content_indices = [i for i, is_content in enumerate(content_mask) if is_content]
    if content_indices:
        labels = [
            label
            for i, is_content in enumerate(content_mask)
            for label in (
                content_indices[0] < i <= content_indices[-1],
                bool(is_content),
            )
        ]
        unmarked_blocks = [block._replace(marked=None) for block in blocks]
        for variant in (
            [blocks] if blocks == unmarked_blocks else [blocks, unmarked_blocks]
        ):
            yield from (
                (feature, n, n * label)
                for (feature, n), label in zip(_token_runs(variant), labels)
            )
        yield from (
            (("name", part), *counts)
            for part, *counts in count_words_by_name(blocks, content_mask)
        )


def _prior(zone: str, kind: str) -> float:
    if zone == "name":
        return 0.01 if kind in BOILERPLATE_NAMES else 0.9
    if zone == "unmarked" or kind in ("furniture", "menu"):
        return (_WORD_PRIORS | _TAG_PRIORS)[kind]
    return 0.999 if zone == "inside" else 0.01
