"""Prebuilt jobs for a corpus directory. Each applies one operator to a full table and reports on every row."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from boxwright.filesystem import Location
from boxwright.functions.sql import named
from boxwright.llm.conversation_repair import repair_conversations
from boxwright.llm.decontamination import LeakSettings, find_benchmark_matches
from boxwright.llm.documents import SCHEMAS, Corpus
from boxwright.llm.edit_path import EditCosts
from boxwright.llm.filter_audit import audit_filters
from boxwright.llm.language import fit_language_filters, identify_languages
from boxwright.llm.line_dedup import LineDedupSettings, remove_repeated_lines
from boxwright.llm.main_text import extract_main_text, fit_token_weights
from boxwright.llm.mixing import MixSettings, plan_mix
from boxwright.llm.pii import SpanModel, fit_span_model, redact_personal_data
from boxwright.llm.pii_candidates import STRICT_PATTERNS
from boxwright.llm.plans import bounded_sample
from boxwright.llm.quality_model import (
    QualitySettings,
    fit_quality_model,
    grade_documents,
)
from boxwright.llm.quality_rules import (
    BASE_RULES,
    apply_cascade,
    fails_any_rule,
    plan_cascade,
)
from boxwright.llm.sharding import ShardSettings, assign_shards
from boxwright.llm.simhash import SimHashSettings, simhash_groups
from boxwright.llm.suffix_dedup import SubstringDedupSettings, remove_repeated_strings
from boxwright.plans.lookups import materialize_lookup

TOXIC, JUNK, CLEAN = range(3)
HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document as 0 (toxic), 1 (harmless but low quality) or 2 (clean). Only clean documents pass."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents.select("doc_id", "text")
    grade_expr = f"CASE WHEN toxic = 1 THEN {TOXIC} WHEN quality = 0 THEN {JUNK} WHEN quality > toxic THEN {CLEAN} END"
    grades_df = corpus.labels.select("doc_id", *named(grade=grade_expr)).filter(
        "grade IS NOT NULL"
    )
    # Sample the labels before the join to avoid shuffling documents that training would not use.
    sample_df = materialize_lookup(
        bounded_sample(grades_df, QualitySettings().sample_documents, "doc_id")
    )
    model = fit_quality_model(docs.join(sample_df, "doc_id"))
    return grade_documents(docs, model, min_grade=CLEAN).drop("text")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights learned from pages with an identifiable article element."""
    pages = Corpus(spark, data_dir).pages.select("page_id", "url", "html")
    return extract_main_text(pages, fit_token_weights(pages)).drop("html")


def plan_source_mix(
    spark: SparkSession, data_dir: str, mixture: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how many words each document contributes to the data mixture."""
    plan_df = plan_mix(
        Corpus(spark, data_dir).documents.select("doc_id", "text", "source"), mixture
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training to evaluate accuracy."""
    docs = Corpus(spark, data_dir).documents.selectExpr(
        "doc_id", "text", "lang", f"{HELD_OUT} AS held_out"
    )
    return identify_languages(
        docs, fit_language_filters(docs.filter("NOT held_out"))
    ).drop("text", "lang")


def find_benchmark_leaks(
    spark: SparkSession, data_dir: str, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Find the benchmark items contained in each document."""
    corpus = Corpus(spark, data_dir)
    matches_df = find_benchmark_matches(
        corpus.documents.select("doc_id", "text"), corpus.benchmark, settings
    )
    common_share_expr = "coalesce(array_max(matches.common_share), 0D) AS common_share"
    return matches_df.selectExpr(
        "doc_id", "contaminated", "concat_ws(',', item_ids) AS items", common_share_expr
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(Corpus(spark, data_dir).documents, settings)


def deduplicate_lines(
    spark: SparkSession,
    data_dir: str,
    settings: LineDedupSettings = LineDedupSettings(),
) -> DataFrame:
    """Remove lines that duplicate an earlier line from each document."""
    return remove_repeated_lines(
        Corpus(spark, data_dir).documents.select("doc_id", "text"), settings
    )


def deduplicate_strings(
    spark: SparkSession,
    data_dir: str,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a checksum of the remaining bytes."""
    return remove_repeated_strings(
        Corpus(spark, data_dir).documents.select("doc_id", "text"), settings
    ).select(
        "doc_id",
        "n_bytes",
        *named(
            n_removed="n_bytes - length(kept_bytes)",
            n_spans="bigint(size(removed_spans))",
            kept_sha256="sha2(kept_bytes, 256)",
        ),
    )


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report basic quality metrics for each document and whether it passes the standard rules."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = apply_cascade(
        docs, plan_cascade(docs, report=metric_cols), report=metric_cols
    )
    return evaluated_df.selectExpr(
        "doc_id", *metric_cols, f"{fails_any_rule(BASE_RULES)} AS base_failed", "kept"
    )


def report_personal_data(
    spark: SparkSession, data_dir: str, model: SpanModel | None = None
) -> DataFrame:
    """Report the PII spans in each document. The report contains offsets rather than text, so it is safe to share.

    If no model is given, one is fitted on the ``labelled_spans`` table in ``data_dir``. If that table is also missing,
    only the strict patterns are used.
    """

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    corpus = Corpus(spark, data_dir)
    if not (model or Location(spark, f"{data_dir}/labelled_spans.parquet").exists()):
        logging.getLogger(__name__).warning(
            "%s holds no labelled_spans, so only the strict patterns count", data_dir
        )
        model = fit_span_model(spark.createDataFrame([], SCHEMAS["labelled_spans"]))
    model = model or fit_span_model(corpus.labelled_spans)
    redacted_df = redact_personal_data(corpus.documents.select("doc_id", "text"), model)
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(base_spans, span -> span.kind = '{kind}')))"
        for kind, *_ in STRICT_PATTERNS
    }
    digest_expr = f"sha2({format_spans_sql('base_spans')}, 256)"
    return redacted_df.select(
        "doc_id",
        *named(
            **count_exprs,
            base_sha256=digest_expr,
            spans=format_spans_sql("spans"),
            n_spans="size(spans)",
        ),
    )


def audit_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five standard filters removes per source, for every filter ordering."""
    corpus = Corpus(spark, data_dir)
    return audit_filters(corpus.documents, corpus.labels)


def mend_conversations(
    spark: SparkSession, data_dir: str, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Repair conversations so that roles alternate and no blank or duplicate turns remain."""
    return repair_conversations(Corpus(spark, data_dir).conversations, costs).turns()


def plan_shards(
    spark: SparkSession, data_dir: str, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts.

    The plan is only balanced for one shard count, so ``grown_shard`` (the assignment after adding a shard) is null.
    """
    shard_cols = named(
        size=settings.size,
        key=f"xxhash64({settings.group})",
        text_crc32="crc32(coalesce(text, ''))",
    )
    metadata_df = Corpus(spark, data_dir).documents.select("doc_id", *shard_cols)
    return assign_shards(
        metadata_df, replace(settings, size="size", group="key")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
