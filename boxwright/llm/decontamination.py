"""Detect benchmark contamination: documents that contain verbatim or paraphrased benchmark items.

Item and document passages are projected into a latent semantic space. High cosine similarity generates candidate
positions, which are verified using the word-level longest common subsequence (LCS) and the item's answer. An inverted
index limits cosine comparisons to document passages that contain one of the rarest words of an item passage.
Surrounding text can dilute the similarity of a short copy, so an n-gram hash index also adds every verbatim candidate.
"""

import logging
import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row

from boxwright.functions.sql import named
from boxwright.llm.arrays import (
    ALPHANUMERIC_WORD_TABLE,
    change_mask,
    expand_groups,
    folded,
    group_offsets,
    hash_words,
)
from boxwright.llm.documents import (
    KEY,
    pack_with_key,
    select_keyed_texts,
    unpack_columns,
)
from boxwright.llm.latent import (
    LatentSettings,
    LatentSpace,
    fit_latent_space,
    pack_padded_rows,
    normalize_rows,
)
from boxwright.llm.plans import stored
from boxwright.llm.tasks import broadcast, map_texts

_MATCH_SCHEMA = "item_id bigint, kind string, common_share double"
_COSINE_BATCH_SIZE = 2**12
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Thai, Lao, Tibetan, Burmese, Khmer, kana and Han are written without spaces between words.
_UNSPACED_SCRIPT_CHAR = re.compile(
    r"([\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff"
    r"\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])"
)


@dataclass(frozen=True)
class LeakSettings:
    """Settings for contamination detection. Matching ignores case and punctuation and supports any script.

    Attributes:
        min_cosine: Minimum latent cosine similarity for a passage pair to become a candidate.
        index_words: Number of rarest words per benchmark passage to add to the inverted index.
        min_words: Items with fewer words must match in full, with their answer nearby if they have one.
        run_words: N-gram size for a ``verbatim`` match. Shorter items must match in full.
        edited_share: Minimum fraction of the item covered by the LCS for an ``edited`` match. The LCS must also have
            at least ``run_words`` words.
        paraphrase_share: Minimum fraction of the item covered by the LCS for a ``paraphrase`` match. The LCS must also
            have at least ``min_words`` words, and the answer must appear nearby.
        answer_share: Rarity-weighted fraction of answer words above which the answer counts as present.
        block_bytes: Approximate size of each broadcast block of benchmark text. Each block requires a corpus scan.
        min_letters: Items with fewer letters and digits are skipped with a warning. Set this if a benchmark has items
            short enough to match by chance. Each character of an unspaced script counts as three.
        run_characters: Replaces ``run_words`` in the additional character-level search for ``verbatim`` matches that
            runs for items in unspaced scripts.
    """

    min_cosine: float = 0.4
    index_words: int = 8
    min_words: int = 5
    run_words: int = 13
    edited_share: float = 0.7
    paraphrase_share: float = 0.5
    answer_share: float = 0.5
    block_bytes: int = 2**22
    latent: LatentSettings = LatentSettings()
    min_letters: int = 0
    run_characters: int = 26


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add ``contaminated``, ``item_ids`` and ``matches`` (the ``kind`` and ``common_share`` of each matched item).

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the last quarter of the text.
    Null texts, empty texts and an empty benchmark produce no matches. Every row of ``docs`` is searched in full and
    returned. Items with no words are skipped and their ids logged. Other columns pass through regardless of name,
    except that the three output columns overwrite existing columns with the same names.
    """
    answer_expr = "answer" if "answer" in benchmark.columns else "NULL"
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "text", f"string({answer_expr}) AS answer"
    ).distinct()
    n_bytes = (
        items.selectExpr("sum(64 + octet_length(concat_ws('', text, answer)))").first()[
            0
        ]
        or 1
    )
    n_blocks = math.ceil(n_bytes / settings.block_bytes)
    space = fit_latent_space(docs, settings.latent)

    def match_block(block_id: int) -> DataFrame:
        block_rows = items.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}"
        ).collect()
        matcher = _BenchmarkMatcher(block_rows, space, settings)
        if matcher.skipped:
            logging.getLogger(__name__).warning(
                "benchmark items too short to search for: %s", matcher.skipped
            )
        matcher_bc = broadcast(docs, matcher)
        return stored(
            map_texts(
                select_keyed_texts(docs).drop("doc_id"),
                lambda texts: matcher_bc.value.search(texts),
                _MATCH_SCHEMA,
            )
        )

    matches = reduce(DataFrame.unionByName, map(match_block, range(n_blocks)))
    doc_matches = matches.groupBy(*KEY).agg(
        *named(matches="sort_array(collect_set((item_id, kind, common_share)))")
    )
    return unpack_columns(
        pack_with_key(docs).join(doc_matches, KEY, "left"),
        contaminated="matches IS NOT NULL",
        item_ids="coalesce(array_distinct(matches.item_id), array())",
        matches="coalesce(matches, array())",
    )


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel algorithm with one integer per DP row."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    dp_row = full_mask = (1 << len(left)) - 1
    for word in right:
        if matched := dp_row & position_masks.get(word, 0):
            dp_row = ((dp_row + matched) | (dp_row - matched)) & full_mask
    return len(left) - dp_row.bit_count()


@dataclass(frozen=True)
class _BenchmarkItem:
    """A benchmark item with its row index in the block, word hashes and answer word weights."""

    row: int
    item_id: int | None
    words: list[int]
    answer: dict[int, float]
    needs_answer: bool

    def judge(
        self, window: list[int], settings: LeakSettings
    ) -> tuple[float, str] | None:
        """Return (LCS coverage, match kind) if the window matches this item, otherwise None."""
        lcs_len = lcs_length(self.words, window)
        coverage = lcs_len / len(self.words)
        n = min(settings.run_words, len(self.words))
        if lcs_len >= n and not set(_iter_ngrams(self.words, n)).isdisjoint(
            _iter_ngrams(window, n)
        ):
            return (
                (coverage, "verbatim")
                if not self.needs_answer or self._is_answered(window, settings)
                else None
            )
        if lcs_len >= settings.run_words and coverage >= settings.edited_share:
            return coverage, "edited"
        if (
            lcs_len >= settings.min_words
            and coverage >= settings.paraphrase_share
            and self._is_answered(window, settings)
        ):
            return coverage, "paraphrase"
        return None

    def _is_answered(self, window: list[int], settings: LeakSettings) -> bool:
        matched_weight = sum(self.answer[word] for word in self.answer.keys() & window)
        return matched_weight > settings.answer_share * sum(self.answer.values())


class _NgramIndex:
    """Hash index of the items' word n-grams of size ``run_words``. Shorter items are indexed as a single n-gram."""

    def __init__(self, items: Sequence[_BenchmarkItem], run_words: int) -> None:
        self.lengths = {min(run_words, len(item.words)) for item in items}
        entries = [np.zeros((3, 0), np.uint64)]
        for item_idx, item in enumerate(items):
            [(_, hashes)] = _hash_ngrams(
                np.array(item.words, np.uint64), {min(run_words, len(item.words))}
            )
            hashes, offsets = np.unique(hashes, return_index=True)
            entries.append(
                np.stack(
                    [hashes, np.full_like(hashes, item_idx), offsets.astype(np.uint64)]
                )
            )
        entries = np.hstack(entries)
        self.hashes, self.numbers, self.offsets = entries.take(
            np.argsort(entries[0]), axis=1
        )
        # Prefilter with a sparse table of hash prefixes so that almost all document n-grams skip the binary search.
        self.shift = 64 - max(18, len(self.hashes).bit_length() + 4)
        self.taken = np.zeros(2 ** (64 - self.shift), bool)
        self.taken[self.hashes >> self.shift] = True

    def candidates(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, implied word offset of the item in the text) for each shared n-gram."""
        text_ends = np.cumsum(counts)
        for length, ngram_hashes in _hash_ngrams(hashes, self.lengths):
            positions = np.flatnonzero(
                self.taken[(ngram_hashes >> self.shift).view(np.int64)]
            )
            text_indices = np.searchsorted(text_ends, positions, "right")
            lo, hi = (
                np.searchsorted(self.hashes, ngram_hashes[positions], side)
                for side in ("left", "right")
            )
            hits, hit_offsets = expand_groups(
                (hi - lo) * (positions + length <= text_ends[text_indices])
            )
            text_indices = text_indices[hits]
            entries = lo[hits] + hit_offsets
            starts = (
                positions[hits]
                - group_offsets(counts)[text_indices]
                - self.offsets[entries].view(np.int64)
            )
            yield from zip(
                text_indices.tolist(), self.numbers[entries].tolist(), starts.tolist()
            )


class _BenchmarkMatcher:
    """Indexes one block of benchmark items and matches it against batches of documents."""

    def __init__(
        self, rows: Sequence[Row], space: LatentSpace, settings: LeakSettings
    ) -> None:
        self.space, self.settings = space, settings
        # Item and document passages both overlap by half, so any span of ``stride + 1`` words fits in one of each.
        self.width = space.settings.passage_words
        self.stride = space.settings.passage_words // 2
        self.items = []
        self.dense_items = []
        self.skipped = []
        for row_idx, row in enumerate(rows):
            text, answer = row.text or "", row.answer or ""
            if _weighted_letter_count(text) < max(1, settings.min_letters):
                self.skipped.append(row.item_id)
                continue
            self.items.append(self._item(row_idx, row.item_id, text, answer))
            if _UNSPACED_SCRIPT_CHAR.search(text):
                self.dense_items.append(
                    self._item(
                        row_idx, row.item_id, text, answer, _normalise_and_segment
                    )
                )
        self.places = [
            (item_idx, min(start, max(0, len(item.words) - self.width)))
            for item_idx, item in enumerate(self.items)
            if len(item.words) >= settings.min_words
            for start in range(0, max(1, len(item.words) - self.stride), self.stride)
        ]
        self.passages = np.zeros((len(self.places), self.width), np.int64)
        for passage, (row_idx, start) in zip(self.passages, self.places):
            words = self.items[row_idx].words[start : start + self.width]
            passage[: len(words)] = space.settings.terms(np.array(words, np.uint64))
        self.directions = normalize_rows(space.project(self.passages))
        rarity_order = np.argsort(
            -np.abs(space.weights[self.passages]), axis=1, kind="stable"
        )
        rarest_terms = np.take_along_axis(
            self.passages, rarity_order[:, : settings.index_words], axis=1
        )
        passage_indices = np.nonzero(rarest_terms)[0]
        terms = rarest_terms[rarest_terms > 0]
        self.postings = passage_indices[np.argsort(terms, kind="stable")]
        self.first_postings = group_offsets(
            np.bincount(terms, minlength=len(space.weights) + 1)
        ).astype(np.int32)
        self.runs = _NgramIndex(self.items, settings.run_words)
        self.dense_runs = _NgramIndex(self.dense_items, settings.run_characters)

    def search(self, texts: list[bytes]) -> tuple[list[int], dict]:
        """Return the best match for each (text, item) pair, as text indices and result columns."""
        hashes, counts = hash_words(folded(texts), ALPHANUMERIC_WORD_TABLE)
        candidates = {
            *self._candidates(hashes, counts),
            *self.runs.candidates(hashes, counts),
        }
        matches = _select_best_matches(
            self.items, candidates, hashes, counts, self.settings
        )
        if self.dense_items:
            hashes, counts = hash_words(
                _normalise_and_segment(texts), ALPHANUMERIC_WORD_TABLE
            )
            candidates = set(self.dense_runs.candidates(hashes, counts))
            char_settings = replace(
                self.settings, run_words=self.settings.run_characters
            )
            matches += _select_best_matches(
                self.dense_items, candidates, hashes, counts, char_settings
            )
        matches.sort(key=lambda entry: entry[0])
        best = {
            (text_idx, item.row): (item.item_id, *match)
            for match, text_idx, item in matches
        }
        return [text_idx for text_idx, _ in best], {
            "item_id": [item_id for item_id, _, _ in best.values()],
            "common_share": [coverage for _, coverage, _ in best.values()],
            "kind": [kind for _, _, kind in best.values()],
        }

    def _candidates(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, approximate word offset of the item in the text) for similar passages."""
        halves, n_halves = pack_padded_rows(
            self.space.settings.terms(hashes), counts, self.stride, least=2
        )
        text_indices, positions = expand_groups(n_halves - 1)
        first_halves = group_offsets(n_halves)[text_indices] + positions
        terms = np.hstack([halves[first_halves], halves[first_halves + 1]])
        posting_starts = self.first_postings[terms]
        n_postings = self.first_postings[terms + 1] - posting_starts
        hit_passages = np.flatnonzero(n_postings.any(axis=1))
        batch_ids = (
            group_offsets(n_postings[hit_passages].sum(axis=1)) // _COSINE_BATCH_SIZE
        )
        for batch in np.split(hit_passages, np.flatnonzero(change_mask(batch_ids)))[1:]:
            word_indices, entries = expand_groups(n_postings[batch].ravel())
            pairs = (
                word_indices // self.width * len(self.places)
                + self.postings[posting_starts[batch].ravel()[word_indices] + entries]
            )
            batch_rows, queries = np.divmod(np.unique(pairs), len(self.places))
            vectors = normalize_rows(self.space.project(terms[batch]))
            is_similar = (
                np.einsum("ij,ij->i", vectors[batch_rows], self.directions[queries])
                >= self.settings.min_cosine
            )
            neighbours = batch[batch_rows[is_similar]]
            queries = queries[is_similar]
            # Most false positives in the latent space share few words, so a cheap word overlap check removes them.
            query_terms = self.passages[queries]
            overlap = (
                (query_terms[:, :, None] == terms[neighbours, None, :]).any(axis=2)
                & (query_terms > 0)
            ).sum(axis=1)
            is_candidate = overlap >= self.settings.min_words - 1
            for passage_idx, query_idx in zip(
                neighbours[is_candidate].tolist(), queries[is_candidate].tolist()
            ):
                item_idx, offset = self.places[query_idx]
                yield int(text_indices[passage_idx]), item_idx, int(
                    positions[passage_idx]
                ) * self.stride - offset

    def _item(
        self,
        row_idx: int,
        item_id: int | None,
        text: str,
        answer_text: str,
        normalise: Callable = folded,
    ) -> _BenchmarkItem:
        words, answer = (
            hash_words(normalise([value.encode()]), ALPHANUMERIC_WORD_TABLE)[0]
            for value in (text, answer_text)
        )
        needs_answer = len(answer) > 0 and len(words) < self.settings.min_words
        if not len(answer):
            answer = words[-max(1, len(words) // 4) :]
        weights = np.abs(self.space.weights[self.space.settings.terms(answer)])
        return _BenchmarkItem(
            row_idx,
            item_id,
            words.tolist(),
            dict(zip(answer.tolist(), weights.tolist())),
            needs_answer,
        )


def _select_best_matches(
    items: list[_BenchmarkItem],
    candidates: set[tuple],
    hashes: np.ndarray,
    counts: np.ndarray,
    settings: LeakSettings,
) -> list[tuple[tuple[float, str], int, _BenchmarkItem]]:
    """Verify candidates and return the best match per (text, item) pair as ((coverage, kind), text index, item)."""
    words = np.split(hashes, group_offsets(counts)[1:])
    best: dict[tuple[int, int], tuple[float, str]] = {}
    for text_idx, item_idx, start in sorted(candidates):
        current_best = best.get((text_idx, item_idx), (0.0, ""))
        if current_best < (1.0, "verbatim"):
            item = items[item_idx]
            margin = settings.latent.passage_words + len(item.words) // 4
            window = words[text_idx][
                max(0, start - margin) : start
                + len(item.words)
                + len(item.answer)
                + margin
            ]
            if match := item.judge(window.tolist(), settings):
                best[text_idx, item_idx] = max(current_best, match)
    return [
        (match, text_idx, items[item_idx])
        for (text_idx, item_idx), match in best.items()
    ]


def _normalise_and_segment(texts: Sequence[bytes]) -> list[bytes]:
    """Normalise texts with ``folded`` and split unspaced scripts into single-character words."""
    return [
        (
            text
            if text.isascii()
            else " ".join(_UNSPACED_SCRIPT_CHAR.split(text.decode())).encode()
        )
        for text in folded(texts)
    ]


def _weighted_letter_count(text: str) -> int:
    return 3 * len(_UNSPACED_SCRIPT_CHAR.findall(text)) + sum(
        map(str.isalnum, _UNSPACED_SCRIPT_CHAR.sub("", text))
    )


def _iter_ngrams(words: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(length)))


def _hash_ngrams(
    words: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (length, n-gram hashes) for each requested length, given an array of word hashes."""
    ngram_hashes = np.zeros(len(words) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        ngram_hashes = ngram_hashes[:-1] * _NGRAM_HASH_MULTIPLIER + words[length - 1 :]
        if length in lengths:
            yield length, ngram_hashes
