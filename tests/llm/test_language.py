import zlib

import pytest

from boxwright.llm import jobs
from boxwright.llm.language import (
    LanguageSettings,
    fit_language_filters,
    identify_languages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    collect_and_check_extra_columns,
    generate_text,
    make_dirty_df,
)
from tests.support import make_df, read_table_rows, collect_tuples

# Ten synthetic languages, more than fit in a single Bloom filter plane.
SYLLABLES = {
    letter: " ".join(letter + vowel for vowel in "aeiou") for letter in "pdfgkmжλ語ש"
}


def labelled_df(spark):
    rows = [
        (generate_text(seed, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(3)
    ]
    return make_df(
        spark,
        "text string, lang string",
        [*rows, (None, "p"), ("pa pe", None), ("!!", "none")],
    )


@pytest.mark.background
def test_identifies_languages_across_scripts_and_edge_cases(spark):
    texts = [
        generate_text(9, 12, syllables).upper() for syllables in SYLLABLES.values()
    ]
    texts += [
        generate_text(1, 300, SYLLABLES["p"])
        + " "
        + generate_text(2, 20_000, SYLLABLES["k"]),
        "ภาษาไทย",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        identify_languages(
            documents(spark, texts), fit_language_filters(labelled_df(spark))
        )
    )
    assert [row["lang_pred"] for row in rows[:11]] == [*SYLLABLES, "k"]
    assert [row["accepted"] for row in rows] == [True] * 11 + [False] * (
        1 + len(EDGE_CASE_TEXTS)
    )
    assert [row["lang_pred"] == "und" for row in rows] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert all(0 <= row["score"] <= 1 for row in rows)


@pytest.mark.background
def test_corrects_for_false_positives_in_saturated_filter(spark):
    rows = [(generate_text(1, 5000), "rich"), (generate_text(1, 50, "ba be"), "poor")]
    filters = fit_language_filters(
        make_df(spark, "text string, lang string", rows), LanguageSettings(slot_bits=12)
    )
    unknown_lang_text = generate_text(2, 3000, "c g h j q w x y z ß")
    assert (
        filters.false_positives.max() > 0.4
        and filters.known_shares(unknown_lang_text).max() < 0.15
    )


@pytest.mark.background
def test_filter_ngram_count_approximates_profile_size_despite_ties(spark):
    train_df = make_df(
        spark,
        "text string, lang string",
        [(generate_text(1, 2000, " ".join("abcdefghijklmnopqrstuvwxyz")), "xx")],
    )
    filters = fit_language_filters(
        train_df, LanguageSettings(profile_size=2000, probes=1)
    )
    assert int(filters.planes.sum()) == pytest.approx(2000, rel=0.05)


@pytest.mark.background
def test_duplicates_do_not_shrink_training_sample(spark):
    distinct_df = make_df(
        spark,
        "text string, lang string",
        [(generate_text(seed, 30), "xx") for seed in range(100)],
    )
    duplicates_df = spark.range(1_000_000).selectExpr(
        "'ba be bi' AS text", "'xx' AS lang"
    )
    baseline, skewed = (
        fit_language_filters(distinct_df.union(extra_df))
        for extra_df in (duplicates_df.limit(1), duplicates_df)
    )
    assert (skewed.planes == baseline.planes).all()
    assert skewed.identify(generate_text(100, 30))[1] > 0.8


@pytest.mark.background
def test_filters_match_exact_ngram_sets_for_600_languages(spark):
    def extract_ngrams(text):
        data = f" {text} ".encode()
        return [
            data[i : i + n]
            for n in LanguageSettings.orders
            for i in range(len(data) - n + 1)
        ]

    syllables = [
        " ".join(chr(0x4E00 + 2 * lang_idx + n) for n in range(4))
        for lang_idx in range(600)
    ]
    texts = {
        f"{lang_idx:03d}": generate_text(lang_idx, 150, lang_syllables)
        for lang_idx, lang_syllables in enumerate(syllables)
    }
    train_df = make_df(spark, "lang string, text string", texts.items())
    filters = fit_language_filters(train_df, LanguageSettings(coverage=1))
    ngram_sets = [set(extract_ngrams(texts[lang])) for lang in filters.languages]
    for lang_idx in (0, 511, 599):
        text = generate_text(-1, 80, syllables[lang_idx])
        expected = [
            sum(ngram in ngram_set for ngram in extract_ngrams(text))
            / len(extract_ngrams(text))
            for ngram_set in ngram_sets
        ]
        assert filters.known_shares(text) == pytest.approx(expected, abs=0.02)
        assert filters.identify(text)[0] == f"{lang_idx:03d}"


@pytest.mark.background
def test_handles_dirty_and_empty_input(spark):
    filters = fit_language_filters(make_dirty_df(spark))
    assert [
        row["lang_pred"]
        for row in collect_and_check_extra_columns(
            identify_languages(make_dirty_df(spark), filters)
        )
    ] == ["xx"] * 5 + ["und"]
    assert identify_languages(documents(spark, []), filters).count() == 0
    empty_filters = fit_language_filters(make_dirty_df(spark).limit(0))
    assert set(
        collect_tuples(
            identify_languages(make_dirty_df(spark), empty_filters),
            "lang_pred",
            "score",
        )
    ) == {("und", 0)}


@pytest.mark.background
def test_held_out_accuracy(spark, small):
    rows = collect_sorted_by_id(jobs.predict_languages(spark, small))
    ground_truth = read_table_rows(small, "documents")
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1 for row in ground_truth
    ]
    is_correct = [
        row["lang_pred"] == expected["lang"]
        for row, expected in zip(rows, ground_truth)
        if row["held_out"]
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
