"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its frequent byte n-grams. Every slot stores one bit per language, so a single probe
tests an n-gram against all languages. The prediction is the language that matches the most n-grams in the text.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from boxwright.functions.sql import literal, named, uniform
from boxwright.llm.arrays import LOW_BYTE_MASKS, uint64_windows, mix64, group_offsets
from boxwright.llm.documents import pack_columns, unpack_columns
from boxwright.llm.plans import stored
from boxwright.llm.tasks import broadcast, map_texts, make_text_udf

UNDETERMINED = "und"

# Limit on the combined size of the filters, since they are broadcast.
_MAX_FILTER_BYTES = 2**30
_SLOTS_PER_NGRAM = 10
_MIN_SLOT_BITS = 19
_TILE_BYTES = 2**12
_LETTER_TABLE = bytes(
    byte if chr(byte) in string.ascii_letters or byte > 127 else 32
    for byte in range(256)
)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for building the Bloom filters.

    Attributes:
        orders: N-gram lengths in UTF-8 bytes, at most 8.
        sample_documents: Approximate number of distinct training texts per language, sampled by hash.
        coverage: Fraction of a language's n-gram occurrences that its filter covers, most frequent first. The
            remainder comes mostly from quotations and mislabelled documents.
        profile_size: Optional approximate limit on the number of n-grams per filter.
        slot_bits: Each filter has ``2 ** slot_bits`` slots. By default, sized for the language with the most n-grams.
        probes: Number of slots per n-gram. Together they use ``probes * slot_bits`` bits of a 64-bit hash.
    """

    orders: tuple[int, ...] = (3, 5)
    sample_documents: int = 2000
    coverage: float = 0.98
    profile_size: int | None = None
    slot_bits: int | None = None
    probes: int = 2

    def ngrams(self, text: str) -> Iterator[np.ndarray]:
        """Yield n-gram hashes in chunks, after lowercasing the text and stripping ASCII digits and punctuation."""
        data = b" ".join(
            [b"", *text.lower().encode().translate(_LETTER_TABLE).split(), b""]
        )
        windows = uint64_windows(data)
        for start in range(0, len(data), _TILE_BYTES):
            chunk, remaining = (
                windows[start : start + _TILE_BYTES].copy(),
                len(data) - start,
            )
            yield mix64(
                np.concatenate(
                    [
                        chunk[: max(0, remaining - n + 1)] & LOW_BYTE_MASKS[n]
                        for n in self.orders
                    ]
                )
            )

    def slots(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return the slot indices of the n-grams, with one array per probe."""
        return [
            (ngrams.view(np.int64) >> n * self.slot_bits) & (2**self.slot_bits - 1)
            for n in range(self.probes)
        ]


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted Bloom filters, one per language.

    Attributes:
        languages: Languages in descending order of document count, which is also the tie-break order.
        planes: Bit ``n % 8`` of ``planes[n // 8]`` stores the filter for language ``n``.
        false_positives: False positive rate of each language's filter.
    """

    settings: LanguageSettings
    languages: list[str]
    planes: np.ndarray
    false_positives: np.ndarray

    def known_shares(self, text: str) -> np.ndarray:
        """Return the fraction of the text's n-grams that match each language, corrected for false positives."""
        mask_counts = np.zeros((len(self.planes), 256))
        n_ngrams = 0
        for ngrams in self.settings.ngrams(text):
            slots, n_ngrams = self.settings.slots(ngrams), n_ngrams + len(ngrams)
            for plane, counts in zip(self.planes, mask_counts):
                counts += np.bincount(
                    np.bitwise_and.reduce([plane.take(probe) for probe in slots]),
                    minlength=256,
                )
        hit_rates = (mask_counts @ _BITS_OF_BYTE).ravel()[: len(self.languages)] / max(
            1, n_ngrams
        )
        return np.clip(
            (hit_rates - self.false_positives)
            / np.maximum(1e-9, 1 - self.false_positives),
            0,
            1,
        )

    def identify(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        scores = self.known_shares(text)
        return self.languages[scores.argmax()], float(scores.max())


def fit_language_filters(
    labelled_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageFilters:
    """Fit the filters on deduplicated rows with non-null ``text`` and ``lang``. Without any, the model is empty."""
    labelled_df = labelled_df.filter("lang IS NOT NULL AND text IS NOT NULL")
    stats_df = labelled_df.groupBy("lang").agg(
        *named(n_rows="count(*)", n_texts="count(DISTINCT xxhash64(text))")
    )
    max_languages = 8 * _MAX_FILTER_BYTES >> (settings.slot_bits or _MIN_SLOT_BITS)
    language_stats = (
        stats_df.orderBy(desc("n_rows"), "lang").limit(max_languages + 1).collect()
    )
    languages = [row.lang for row in language_stats]
    frequent_ngrams = []
    if 0 < len(languages) <= max_languages:
        sample_fractions = [
            settings.sample_documents / row.n_texts for row in language_stats
        ]
        profiles = _build_ngram_profiles(
            labelled_df, languages, sample_fractions, settings
        ).toArrow()
        frequent_ngrams = [
            profiles.filter(pc.field("language") == n)["ngram"].to_numpy()
            for n in range(len(languages))
        ]
    required_bits = (
        _SLOTS_PER_NGRAM * max(map(len, frequent_ngrams), default=0)
    ).bit_length()
    settings = replace(
        settings, slot_bits=settings.slot_bits or max(_MIN_SLOT_BITS, required_bits)
    )
    if len(languages) << settings.slot_bits > 8 * _MAX_FILTER_BYTES:
        raise ValueError(
            f"the filters for {len(languages)} or more values of lang are too large to broadcast"
        )
    planes = np.zeros((-(-len(languages) // 8), 2**settings.slot_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_index, ngrams in enumerate(frequent_ngrams):
        slots = np.unique(settings.slots(ngrams))
        planes[lang_index // 8, slots] |= 1 << lang_index % 8
        fill_ratios[lang_index] = len(slots) / planes.shape[1]
    return LanguageFilters(settings, languages, planes, fill_ratios**settings.probes)


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the fraction of matching n-grams) and ``accepted``, based only on ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    These texts and those scoring below ``min_score`` are not accepted. No rows are dropped.
    """
    broadcast_filters = broadcast(docs, filters)

    def identify_batch(texts: list[bytes]) -> list[tuple[str, float]]:
        return [
            broadcast_filters.value.identify(text.decode(errors="replace"))
            for text in texts
        ]

    predictions_df = pack_columns(
        docs,
        make_text_udf(identify_batch, "struct<lang string, score double>")(
            "text"
        ).alias("guess"),
    )
    accepted_expr = f"guess.score > 0 AND guess.score >= {literal(float(min_score))}"
    return unpack_columns(
        predictions_df,
        lang_pred="guess.lang",
        score="guess.score",
        accepted=accepted_expr,
    )


def _build_ngram_profiles(
    labelled_df: DataFrame,
    languages: list[str],
    sample_fractions: list[float],
    settings: LanguageSettings,
) -> DataFrame:
    """Return the frequent n-grams for each language index."""

    def count_ngrams(texts: list[bytes]) -> tuple[np.ndarray, dict]:
        hashes_per_text = (
            np.concatenate(list(settings.ngrams(text.decode(errors="replace"))))
            for text in texts
        )
        ngrams, counts = zip(
            *(
                np.unique(hashes.view(np.int64), return_counts=True)
                for hashes in hashes_per_text
            )
        )
        text_indices = np.repeat(
            np.arange(len(texts)), [len(hashes) for hashes in ngrams]
        )
        return text_indices, {
            "ngram": np.concatenate(ngrams),
            "n": np.concatenate(counts),
        }

    indexed_df = labelled_df.selectExpr(
        f"int(array_position({literal(languages)}, lang)) - 1 AS language", "text"
    )
    sample_df = indexed_df.filter(
        f"{uniform(0, 'text')} < {literal(sample_fractions)}[language]"
    ).distinct()
    text_ngrams_df = map_texts(sample_df, count_ngrams, "ngram bigint, n bigint")
    counts_df = stored(
        text_ngrams_df.groupBy("language", "ngram").agg(*named(n="sum(n)"))
    )

    # Derive the thresholds from a small histogram of counts, so no task has to sort all n-grams of a language.
    histogram = (
        counts_df.groupBy("language", "n")
        .count()
        .toArrow()
        .sort_by([("n", "descending")])
    )
    lang_histograms = (
        histogram.filter(pc.field("language") == lang_index)
        for lang_index in range(len(languages))
    )
    thresholds = [
        _min_ngram_count(hist["n"].to_numpy(), hist["count"].to_numpy(), settings)
        for hist in lang_histograms
    ]
    return counts_df.filter(
        f"n + {uniform(0, 'ngram')} >= {literal(thresholds)}[language]"
    )


def _min_ngram_count(
    counts: np.ndarray, n_ngrams: np.ndarray, settings: LanguageSettings
) -> float:
    """Return the minimum count for an n-gram to be included in a profile.

    The fractional part is the proportion of n-grams at that count to drop in order to fit ``profile_size``.
    """
    occurrences = counts * n_ngrams
    remaining_capacity = (settings.profile_size or np.inf) - group_offsets(n_ngrams)
    is_included = (
        group_offsets(occurrences) < settings.coverage * occurrences.sum()
    ) & (remaining_capacity > 0)
    return float(
        (counts + np.maximum(0, 1 - remaining_capacity / n_ngrams))[is_included].min(
            initial=occurrences.sum() + 1
        )
    )
