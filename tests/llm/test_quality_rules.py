import random
import re
from collections import Counter

import pytest

from boxwright.llm import jobs
from boxwright.llm.quality_rules import (
    MEASURES,
    RULES,
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted_by_id,
    documents,
    collect_and_check_extra_columns,
    generate_text,
    has_no_shuffle_or_python,
    make_dirty_df,
    write_corpus,
)
from tests.support import read_table_rows, collect_tuples


def reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeated,
        "base_failed": len(words) < 50 or 2 * n_repeated > len(words),
    }


def steps(rules):
    return [CascadeStep(name, condition, 0, 1) for name, condition in rules.items()]


def test_orders_rules_by_conditional_rejection_rate_per_cost():
    costs = {"dear": 10, "twin": 1.1, "cheap": 1, "idle": 0.1}
    outcomes = [({"dear", "cheap", "twin"}, 20), ({"dear"}, 40), (set(), 40)]
    cascade = order_rules(dict.fromkeys(costs, ""), costs, outcomes)
    assert [step.name for step in cascade] == ["cheap", "dear", "idle", "twin"]
    assert [step.selectivity for step in cascade] == [0.2, 0.5, 0, 0]


@pytest.mark.background
def test_cascade_runs_selective_rule_first_and_short_circuits(spark):
    docs_df = documents(spark, ["a", "b", "c", "d e f"])
    first_step, _ = plan_cascade(
        docs_df, {"never": "{n_repeat_words} > 9", "short": "{n_words} < 2"}
    )
    assert (first_step.name, first_step.selectivity) == ("short", 0.75)
    cascade = [first_step, *steps({"fails_on_short": "1 / ({n_words} - 1) > 1"})]
    assert collect_tuples(apply_cascade(docs_df, cascade), "rejected_by") == [
        ("short",)
    ] * 3 + [(None,)]


def test_reported_metric_is_not_computed_during_rule_timing(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    spark.udf.register(
        "counted_length", lambda text: call_count.add(1) or len(text), "int"
    )
    monkeypatch.setattr(
        "boxwright.llm.quality_rules.MEASURES",
        MEASURES | {"n_chars": "counted_length(text)"},
    )
    docs_df = documents(spark, ["a", "b", "c", "d e f"])
    [step] = plan_cascade(docs_df, {"short": "{n_chars} < 2"}, report=["n_chars"])
    assert (step.selectivity, call_count.value) == (0.75, 4)


@pytest.mark.background
def test_each_rule_rejects_text_that_violates_it(spark):
    valid_text = generate_text(0, 120)
    lines = [generate_text(seed, 12) for seed in range(8)]
    # Synthetic texts with one defect each, keyed by the rule that should reject them (None for the valid text).
    text_by_rule = {
        None: valid_text,
        "too_short": generate_text(0, 49),
        "repeated_phrases": f"{valid_text} {valid_text}",
        "symbols": valid_text.replace(" ", "# "),
        "odd_word_length": valid_text.replace(" ", "abcdefghijkl "),
        "shouting": valid_text.upper(),
        "few_letters": valid_text.replace(" ", "12345 "),
        "repeated_lines": "\nextraordinarilylongandtiresome menuentrythatcomesagainandagain\n".join(
            lines
        ),
        "bullet_list": "".join(f"- {line}\n" for line in lines),
        "teasers": "...\n".join(lines),
        "filler_text": f"{valid_text} Lorem ipsum",
    }
    assert text_by_rule.keys() == {None, *RULES}
    rows = collect_sorted_by_id(
        apply_cascade(documents(spark, text_by_rule.values()), steps(RULES))
    )
    assert [row["rejected_by"] for row in rows] == list(text_by_rule)


@pytest.mark.background
def test_handles_dirty_and_empty_input(spark):
    cascade = plan_cascade(
        documents(spark, []), {"short": RULES["too_short"], "unknown": "boolean(NULL)"}
    )
    assert [
        row["kept"]
        for row in collect_and_check_extra_columns(
            apply_cascade(make_dirty_df(spark), cascade)
        )
    ] == [True] * 5 + [False]
    assert apply_cascade(documents(spark, []), cascade).count() == 0


@pytest.mark.background
def test_job_matches_reference_metrics_and_quality_labels(spark, tiny, tmp_path):
    rng = random.Random(0)
    texts = [
        row["text"] for row in read_table_rows(tiny, "documents")
    ] + EDGE_CASE_TEXTS
    texts += ["".join(rng.choices("ab \n\r<", k=n)) for n in range(0, 300, 5)]
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    result_df = jobs.check_quality_rules(spark, corpus_dir)
    assert has_no_shuffle_or_python(result_df)
    rows = collect_sorted_by_id(result_df)
    for row, text in zip(rows, texts, strict=True):
        assert reference_metrics(text or "").items() <= row.items() and not (
            row["kept"] and row["base_failed"]
        )
    for label in read_table_rows(tiny, "labels"):
        row = rows[label["doc_id"]]
        assert row["kept"] == (label["quality"] == 1 and not row["base_failed"])
