"""Build a training mix from raw documents in five stages, each reading the previous stage's materialized output.

Each stage takes the session, the documents and the corpus folder. All but the last return their input columns.
Every stage processes texts of any length in full, returns empty output for empty input, and passes through extra
columns regardless of name. Duplicate rows count as one document and are kept or dropped together. Null ids sort last.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from boxwright.llm.decontamination import find_benchmark_matches
from boxwright.llm.documents import Corpus, pack_columns, unpack_columns
from boxwright.llm.language import fit_language_filters, identify_languages
from boxwright.llm.line_dedup import remove_repeated_lines
from boxwright.llm.mixing import mix_sources
from boxwright.llm.plans import stored
from boxwright.llm.simhash import drop_near_duplicates
from boxwright.plans.workspace import release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the ``lang`` column.

    A document's own ``lang`` may be null. If the whole column is null, only the first two checks apply.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        logging.getLogger(__name__).warning(
            "no document names its language, so all that have a letter are kept"
        )
        return docs.filter(r"text RLIKE r'\p{L}'")
    classified = identify_languages(_protect_extra_columns(docs), filters)
    return _restore_columns(docs, classified.filter("accepted"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose all their lines are dropped. Null and empty texts have no lines to remove and are kept.
    """
    cleaned = remove_repeated_lines(_protect_extra_columns(docs)).filter(
        "n_removed_lines = 0 OR n_removed_lines < n_lines"
    )
    return _restore_columns(docs, cleaned, n_chars="bigint(length(text))")


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near-duplicates.

    Null, empty and blank texts all have a fingerprint of zero, so they form one group.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    flagged = find_benchmark_matches(
        _protect_extra_columns(docs), Corpus(spark, sf_dir).benchmark
    )
    return _restore_columns(docs, flagged.filter("NOT contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to the standard source weights; ``copy_no`` distinguishes the copies.

    Any existing ``copy_no`` column is overwritten. Null counts as a separate source, and a null text has no words.
    """
    return mix_sources(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_first_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each result is written as Parquet to the shared folder."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs, previous = stored(stage(spark, docs, sf_dir)), docs
        release(previous)
    return docs


def _protect_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename columns other than ``doc_id`` and ``text`` so that an operator's output cannot overwrite them."""
    return pack_columns(docs, "doc_id", "text")


def _restore_columns(docs: DataFrame, result: DataFrame, **overrides: str) -> DataFrame:
    """Restore the columns of ``docs`` after running an operator on the output of ``_protect_extra_columns``."""
    return unpack_columns(
        result,
        text="text",
        **{name: value for name, value in overrides.items() if name in docs.columns}
    )
