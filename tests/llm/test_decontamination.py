import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxwright.llm import jobs
from boxwright.llm.arrays import ALPHANUMERIC_WORD_TABLE, hash_words
from boxwright.llm.decontamination import (
    LeakSettings,
    find_benchmark_matches,
    lcs_length,
)
from boxwright.llm.documents import SCHEMAS
from boxwright.llm.latent import LatentSettings, fit_latent_space, normalize_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    collect_and_check_extra_columns,
    generate_text,
    make_dirty_df,
)
from tests.support import make_df, read_table_rows


@given(*[st.lists(st.integers(0, 4), max_size=70)] * 2)
@settings(deadline=None, database=None)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for i, right_token in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_token == right_token
                else max(prev_row[i + 1], row[i])
            )
    assert lcs_length(left, right) == row[-1]


@pytest.mark.background
def test_randomized_svd_matches_exact_svd(spark):
    texts = [
        generate_text(seed, 24, ["ta ko", "ri mu", "lo pa"][seed % 3])
        for seed in range(300)
    ]
    latent_settings = LatentSettings(column_bits=8, rank=3, power_iterations=2)
    space = fit_latent_space(documents(spark, texts), latent_settings)
    passages = latent_settings.terms(
        hash_words([text.encode() for text in texts], ALPHANUMERIC_WORD_TABLE)[0]
    ).reshape(-1, 24)
    matrix = np.array(
        [np.bincount(terms % 256, space.weights[terms], 256) for terms in passages]
    )
    exact = normalize_rows(matrix @ normalize_rows(np.linalg.svd(matrix).Vh[:3].T))
    fitted = normalize_rows(space.project(passages))
    assert np.abs(fitted @ fitted.T - exact @ exact.T).max() < 0.02


@pytest.mark.background
def test_classifies_matches_and_requires_answer_for_paraphrases(spark):
    question = [f"q{n}" for n in range(40)]
    answer = "zanzibar archipelago"

    def perturb_question(retained_per_ten):
        return " ".join(
            word if i % 10 < retained_per_ten else "la"
            for i, word in enumerate(question)
        )

    leaks = [", ".join(question).upper(), " ".join(question[3:20]), perturb_question(8)]
    leaks += [f"{perturb_question(6)} {answer}", perturb_question(6)]
    texts = [
        f"{generate_text(seed, 200)} {leak} {generate_text(-seed, 50)}"
        for seed, leak in enumerate(leaks, 1)
    ]
    texts += [generate_text(9, 30_000) + " " + leaks[0], *EDGE_CASE_TEXTS]
    items = [
        (7, " ".join(question), answer),
        (8, None, None),
        (None, "x", ""),
        (9, generate_text(99, 40), None),
    ]
    benchmark_df = make_df(
        spark, "item_id bigint, text string, answer string", items * 2
    )
    rows = collect_sorted_by_id(
        find_benchmark_matches(
            documents(spark, texts), benchmark_df, LeakSettings(block_bytes=400)
        )
    )
    kinds = [[match["kind"] for match in row["matches"]] for row in rows]
    assert kinds[:6] == [
        ["verbatim"],
        ["verbatim"],
        ["edited"],
        ["paraphrase"],
        [],
        ["verbatim"],
    ]
    assert rows[0]["item_ids"] == [7]
    assert [row["item_ids"] for row in rows[6:]] == [
        [None] * (text == "x") for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.background
def test_recall_of_edited_items_on_sample_corpus(spark, small):
    items = read_table_rows(small, "benchmark")
    base_texts = [row["text"] for row in read_table_rows(small, "documents")][:400]
    leaks = [
        replace_random_words(items[n % len(items)]["text"], 0.15, n)
        for n in range(len(base_texts))
    ]
    texts = [
        f"{base_text[:500]} {leak} {base_text[500:]}"
        for base_text, leak in zip(base_texts, leaks)
    ]
    rows = collect_sorted_by_id(
        find_benchmark_matches(
            documents(spark, texts), make_df(spark, SCHEMAS["benchmark"], items)
        )
    )
    assert sum(
        items[n % len(items)]["item_id"] in row["item_ids"]
        for n, row in enumerate(rows)
    ) >= 0.95 * len(rows)


@pytest.mark.background
def test_detects_all_short_verbatim_leaks(spark):
    items = [
        generate_text(1000 + n, [5, 8, 12, 13, 40, 59][n % 6]).split()
        for n in range(60)
    ]
    texts, expected = [], []
    for n in range(600):
        words = items[n % len(items)]
        start = n // 7 % max(1, len(words) - 12)
        texts.append(
            f"{generate_text(n, n % 37)} {' '.join(words[start : start + 13])} {generate_text(n + 2000, n % 31)}"
        )
        expected.append((n % len(items), "verbatim"))
    texts += [" ".join(items[5][:12]), " ".join(items[5][12:24])]
    benchmark_df = make_df(
        spark, SCHEMAS["benchmark"], list(enumerate(map(" ".join, items)))
    )
    rows = collect_sorted_by_id(
        find_benchmark_matches(documents(spark, texts), benchmark_df)
    )
    actual = [
        [(match["item_id"], match["kind"]) for match in row["matches"]] for row in rows
    ]
    assert [n for n, leak in enumerate(expected) if leak not in actual[n]] == []
    assert actual[-2:] == [[], []]


def test_items_with_few_words_match_by_character_or_are_logged_as_too_short(
    spark, caplog
):
    # The questions are synthetic.
    chinese = "小明有三个苹果，又从市场买了五个梨和两个西瓜，请问他现在一共有多少个水果可以分给同学？"
    japanese = "日本で一番高い山は何ですか"
    spaced_chinese = "甲队 乙队 丙队 丁队 哪一队最先到达"
    long_words = "Donaudampfschifffahrtsgesellschaft Kapitänsmütze"
    items = [chinese, japanese, spaced_chinese, long_words, "你好", "what is it"]
    texts = [
        f"练习题{chinese}答案是十",
        f"摘录{chinese[4:34].replace('，', ', ')}完",
        f"問題{japanese}富士山です",
    ]
    texts += [
        f"请问{spaced_chinese}呢",
        spaced_chinese,
        f"Die {long_words}!",
        "你好 what is it",
        chinese[:12],
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], list(enumerate(items, 100)))
    rows = collect_sorted_by_id(
        find_benchmark_matches(
            documents(spark, texts), benchmark_df, LeakSettings(min_letters=30)
        )
    )
    actual = [
        [(match["item_id"], match["kind"]) for match in row["matches"]] for row in rows
    ]
    assert actual[:6] == [
        [(item_id, "verbatim")] for item_id in (100, 100, 101, 102, 102, 103)
    ]
    assert not any(actual[6:])
    assert (
        rows[0]["matches"][0]["common_share"]
        == 1
        > rows[1]["matches"][0]["common_share"]
    )
    assert {104, 105} in [
        set(record.args[0])
        for record in caplog.records
        if "too short" in record.getMessage()
    ]


@pytest.mark.background
def test_detects_short_items_and_unicode_variants(spark):
    items = [
        (1, "Who wrote Moby Dick?", None),
        (2, "Capital of Peru?", "Lima"),
        (3, "你好", None),
    ]
    items += [
        (4, "Which planet has the most moons", None),
        (5, "Où est l'École de la rue", None),
    ]
    expected_ids_by_text = {
        "Quiz: who wrote Moby Dick? Nobody knew.": [1],
        "Who wrote that? Moby Dick did not.": [],
        "The capital of Peru is Lima.": [2],
        "We flew to the capital of Peru.": [],
        "他说你好吗": [3],
        "“Which planet has the most moons”": [4],
        "Which\xa0planet\xa0has\u2009the most\u3000ｍｏｏｎｓ…": [4],
        "«OÙ EST L’E\u0301COLE DE LA RUE»": [5],
    }
    benchmark_df = make_df(spark, "item_id bigint, text string, answer string", items)
    rows = collect_sorted_by_id(
        find_benchmark_matches(documents(spark, expected_ids_by_text), benchmark_df)
    )
    assert [row["item_ids"] for row in rows] == list(expected_ids_by_text.values())


@pytest.mark.background
def test_paraphrase_recall_against_exact_lcs_of_injected_leaks(spark, small):
    items = [
        row | {"answer": "zanzibar"} for row in read_table_rows(small, "benchmark")
    ]
    base_texts = [row["text"] for row in read_table_rows(small, "documents")]
    fractions = [0.15, 0.3, 0.4, 0.5, 0.5]
    cases = [
        (items[n % len(items)], fractions[n // len(items) % len(fractions)])
        for n in range(len(base_texts))
    ]
    leaks = [
        replace_random_words(item["text"], fraction, n)
        for n, (item, fraction) in enumerate(cases)
    ]
    texts = [
        f"{base_text[:500]} {leak} zanzibar {base_text[500:]}"
        for base_text, leak in zip(base_texts, leaks)
    ]
    benchmark_df = make_df(spark, "item_id bigint, text string, answer string", items)
    hits_by_fraction = {}
    for (item, fraction), leak, row in zip(
        cases,
        leaks,
        collect_sorted_by_id(
            find_benchmark_matches(documents(spark, texts), benchmark_df)
        ),
    ):
        item_words, leak_words = (
            re.findall(r"\w+", text.casefold()) for text in (item["text"], leak)
        )
        if lcs_length(item_words, leak_words) >= LeakSettings.paraphrase_share * len(
            item_words
        ):
            hits_by_fraction.setdefault(fraction, []).append(
                item["item_id"] in row["item_ids"]
            )
    print(
        "recall by share of replaced words:",
        {
            fraction: (sum(hits), len(hits))
            for fraction, hits in hits_by_fraction.items()
        },
    )
    assert all(sum(hits) >= 0.9 * len(hits) > 50 for hits in hits_by_fraction.values())


@pytest.mark.background
def test_handles_dirty_and_empty_input(spark):
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], [(None, generate_text(0, 30))])
    rows = collect_and_check_extra_columns(
        find_benchmark_matches(make_dirty_df(spark), benchmark_df)
    )
    assert [row["contaminated"] for row in rows] == [
        True,
        True,
        False,
        False,
        True,
        False,
    ]
    assert find_benchmark_matches(documents(spark, []), benchmark_df).count() == 0
    assert (
        find_benchmark_matches(make_dirty_df(spark), benchmark_df.limit(0))
        .filter("NOT contaminated")
        .count()
        == 6
    )


@pytest.mark.background
def test_job_matches_naive_substring_search(spark, small):
    def read_normalized_texts(table):
        return [
            f" {' '.join(re.findall(r'\w+', row['text'].lower()))} "
            for row in read_table_rows(small, table)
        ]

    items = read_normalized_texts("benchmark")
    expected = [
        any(item in text for item in items)
        for text in read_normalized_texts("documents")
    ]
    assert (
        any(expected)
        and [
            row["contaminated"]
            for row in collect_sorted_by_id(jobs.find_benchmark_leaks(spark, small))
        ]
        == expected
    )
