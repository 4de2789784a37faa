"""Rule-based quality filtering as a short-circuit cascade. Uses DataFrame and SQL functions only.

Rules are profiled on a sample, then evaluated in descending order of rejections per second. Evaluation stops at the
first rule that rejects a document. The order affects the cost of a run, but never which documents are kept.
"""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from boxwright.functions.sql import literal, named
from boxwright.llm.documents import WORD, pack_columns, unpack_columns
from boxwright.llm.formulas import let
from boxwright.llm.plans import bounded_sample, stored
from boxwright.plans.shaping import with_columns_once
from boxwright.plans.workspace import release


def _match_count_expr(pattern: str) -> str:
    return f"regexp_count(text, {literal(pattern)})"


def _duplicate_items_expr(items: str, key_template: str) -> str:
    """Build a SQL expression for the items that have a duplicate key. Sorting must make equal keys adjacent."""
    key, prev_key, next_key = (
        key_template.format(ref)
        for ref in ("item", "get(sorted, at - 1)", "get(sorted, at + 1)")
    )
    return let(
        "sorted",
        f"sort_array({items})",
        f"filter(sorted, (item, at) -> {key} = {prev_key} OR {key} = {next_key})",
    )


def _repeated_trigram_words_expr() -> str:
    """Build a SQL expression that counts the words covered by repeated trigrams.

    Sorting hashes first, with the position in the low bits, leaves few candidates that need a string comparison.
    """
    hashed = "shiftleft(xxhash64(words[start], words[start + 1], words[start + 2]), 31) | start"
    candidates = _duplicate_items_expr(
        f"transform(sequence(0, size(words) - 3), start -> {hashed})",
        "shiftright({}, 31)",
    )
    starts = f"transform({candidates}, suspect -> int(suspect & {2**31 - 1}))"
    trigram = "named_struct('triple', concat_ws(' ', words[start], words[start + 1], words[start + 2]), 'start', start)"
    duplicates = _duplicate_items_expr(
        f"transform({starts}, start -> {trigram})", "{}.triple"
    )
    word_positions = f"flatten(transform({duplicates}, found -> sequence(found.start, found.start + 2)))"
    return f"IF(size(words) < 3, 0, size(array_distinct({word_positions})))"


_LINES = f"filter(split(text, '\\n'), line -> line RLIKE {WORD})"

# SQL expressions over ``text`` and ``words``. Only lines that contain a word are counted.
MEASURES = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": _match_count_expr(r"[#*$%&|<>]"),
    "n_lines": f"size({_LINES})",
    "n_dup_lines": let("lines", _LINES, "size(lines) - size(array_distinct(lines))"),
    "dup_line_chars": let(
        "lines",
        _LINES,
        "length(concat_ws('', lines)) - length(concat_ws('', array_distinct(lines)))",
    ),
    "n_repeat_words": _repeated_trigram_words_expr(),
    "n_capitals": _match_count_expr(r"\p{Lu}"),
    "n_non_letters": _match_count_expr(r"[^a-zA-Z\x20\x09-\x0D\p{L}\p{M}]"),
    "n_bullet_lines": _match_count_expr(r"(?m)^[\x20\t]*+[-*•‣◦]\x20"),
    "n_ellipsis_lines": _match_count_expr(r"(?m)(\.\.\.|…)[\x20\t]*+$"),
}

# Rejection conditions. A name in braces is a placeholder for that measure.
BASE_RULES = {
    "too_short": "{n_words} < 50",
    "repeated_phrases": "100 * {n_repeat_words} > 50 * {n_words}",
}
RULES = BASE_RULES | {
    "symbols": "{n_symbols} > 0.1 * {n_words}",
    "odd_word_length": "{word_chars} NOT BETWEEN 2 * {n_words} AND 12 * {n_words}",
    "shouting": "{n_capitals} > 0.5 * {word_chars}",
    "few_letters": "{n_non_letters} > 0.4 * {word_chars}",
    "repeated_lines": "{dup_line_chars} > 0.3 * length(text)",
    "bullet_list": "{n_bullet_lines} > greatest(3, 0.9 * {n_lines})",
    "teasers": "{n_ellipsis_lines} > greatest(3, 0.3 * {n_lines})",
    "filler_text": "text RLIKE '[Ll]orem [Ii]psum'",
}

_TIMER_RESOLUTION = 0.005


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its rejection rate on the sampled rows that reach it, and its cost in seconds on the full sample."""

    name: str
    condition: str
    selectivity: float
    cost: float


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    sample_documents: int = 2000,
    report: Sequence[str] = (),
) -> list[CascadeStep]:
    """Profile the rules on a hash-based sample of at most ``sample_documents`` and return them in evaluation order.

    ``apply_cascade`` computes the measures in ``report`` for every row anyway, so they are excluded from rule costs.
    """
    tokenized = _with_words(
        bounded_sample(docs.select("text"), sample_documents, "text")
    )
    sample = stored(tokenized.select("text", "words", *named(**_measure_exprs(report))))

    def time_condition(condition: str) -> float:
        start_time = time.perf_counter()
        sample.selectExpr(
            f"count_if({_expand_condition(condition, report)})",
            "count(text)",
            "sum(size(words))",
        ).collect()
        return time.perf_counter() - start_time

    predicates = ", ".join(
        f"coalesce({_expand_condition(condition, report)}, false)"
        for condition in rules.values()
    )
    patterns = (
        sample.selectExpr(f"array({predicates}) AS verdicts")
        .groupBy("verdicts")
        .count()
        .collect()
    )
    # Measure twice because the first run includes compiling the scan.
    overhead = min(time_condition("false") for _ in range(2))
    costs = {
        name: max(_TIMER_RESOLUTION, time_condition(condition) - overhead)
        for name, condition in rules.items()
    }
    release(sample)
    outcomes = [
        ({name for name, fails in zip(rules, row.verdicts) if fails}, row["count"])
        for row in patterns
    ]
    return order_rules(rules, costs, outcomes)


def order_rules(
    rules: Mapping[str, str],
    costs: Mapping[str, float],
    outcomes: Sequence[tuple[set[str], int]],
) -> list[CascadeStep]:
    """Greedily order the rules by how many of the remaining documents they reject per unit of cost.

    ``outcomes`` counts the sampled documents by their set of failed rules. Rules that reject nothing come last,
    cheapest first.
    """
    cascade, pending = [], list(rules)
    while pending:
        n_remaining = max(1, sum(count for _, count in outcomes))
        rates = {
            name: sum(count for failed, count in outcomes if name in failed)
            / n_remaining
            for name in pending
        }
        best = max(pending, key=lambda name: (rates[name] / costs[name], -costs[name]))
        cascade.append(CascadeStep(best, rules[best], rates[best], costs[best]))
        pending.remove(best)
        outcomes = [(failed, count) for failed, count in outcomes if best not in failed]
    return cascade


def apply_cascade(
    docs: DataFrame, cascade: Sequence[CascadeStep], report: Sequence[str] = ()
) -> DataFrame:
    """Add the measures named in ``report``, ``rejected_by`` (the first failed rule, or null) and ``kept`` to every row.

    Other measures are computed only for documents that reach a rule that needs them. Null text is treated as empty,
    and a condition that evaluates to null does not reject the row.
    """
    measured = with_columns_once(_with_words(docs), **_measure_exprs(report))
    branches = " ".join(
        f"WHEN {_expand_condition(step.condition, report)} THEN {literal(step.name)}"
        for step in cascade
    )
    flagged = with_columns_once(
        measured, rejected_by=f"CASE {branches} END" if cascade else "string(NULL)"
    )
    return unpack_columns(
        flagged,
        **{name: name for name in report},
        rejected_by="rejected_by",
        kept="rejected_by IS NULL",
    )


def fails_any_rule(rules: Mapping[str, str]) -> str:
    """Build a SQL predicate that is true if any rule rejects the row, using measures reported by ``apply_cascade``."""
    return " OR ".join(
        f"({_expand_condition(condition, list(MEASURES))})"
        for condition in rules.values()
    )


def _with_words(docs: DataFrame) -> DataFrame:
    texts = pack_columns(docs, *named(text="coalesce(text, '')"))
    return with_columns_once(texts, words=f"regexp_extract_all(text, {WORD}, 0)")


def _measure_exprs(measures: Sequence[str]) -> dict[str, str]:
    return {name: f"bigint({MEASURES[name]})" for name in measures}


def _expand_condition(condition: str, precomputed: Sequence[str] = ()) -> str:
    for name, expr in MEASURES.items():
        condition = condition.replace(
            f"{{{name}}}", name if name in precomputed else f"bigint({expr})"
        )
    return condition
