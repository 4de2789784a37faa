import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from boxwright.llm import jobs
from boxwright.llm.line_dedup import LineDedupSettings, remove_repeated_lines
from boxwright.llm.set_join import build_prefix_postings, sketch_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    collect_and_check_extra_columns,
    generate_text,
    make_dirty_df,
)
from tests.support import read_table_rows, collect_tuples


def reference_dedup(texts, threshold=Fraction(4, 5)):
    """Deduplicate lines by Jaccard similarity, yielding each resulting text and its number of removed lines."""
    seen, (numerator, denominator) = set(), threshold.as_integer_ratio()
    for text in texts:
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            words = frozenset(line.encode().lower().split())
            candidates = (
                other
                for other in seen
                if denominator * len(other) >= numerator * len(words) > 0
            )
            if not any(
                (denominator + numerator) * len(words & other)
                >= numerator * (len(words) + len(other))
                for other in candidates
            ):
                retained_lines.append(line)
            seen.add(words)
        yield text and "\n".join(retained_lines), len(lines) - len(retained_lines)


def collect_dedup_results(df):
    return [(row["text"], row["n_removed_lines"]) for row in collect_sorted_by_id(df)]


@pytest.mark.background
def test_handles_threshold_boundary_chained_duplicates_and_edge_cases(spark):
    texts = [
        "a b c d\n\nA B C D D",
        "a b c d e\nkeep\na b c",
        "a b c d e f\n \nKEEP\r",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_dedup_results(remove_repeated_lines(documents(spark, texts)))
    assert actual[:3] == [("a b c d\n", 1), ("keep\na b c", 1), (" ", 2)]
    assert actual == list(reference_dedup(texts))


@pytest.mark.background
@pytest.mark.parametrize("threshold, lane_lines", [(0.8, 20), (0.6, 10_000)])
def test_token_splitting_and_candidate_truncation_preserve_all_matches(
    cramped, threshold, lane_lines
):
    rng = random.Random(0)
    lines = [
        " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 12)))
        for _ in range(500)
    ]
    lines += [
        replace_random_words(
            generate_text(seed % 3, 400), 0.1 + 0.3 * rng.random(), seed
        )
        for seed in range(60)
    ]
    lines += [
        replace_random_words(generate_text(9, 30), 0.1, seed) for seed in range(240)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    settings = LineDedupSettings(threshold, first_candidates=1, lane_lines=lane_lines)
    assert collect_dedup_results(
        remove_repeated_lines(documents(cramped, texts), settings)
    ) == [*reference_dedup(texts, settings.ratio)]


def build_word_and_pair_postings(spark, lines, threshold):
    line_numbers, columns = sketch_lines(
        [line.encode() for line in lines], np.zeros(2**22, np.uint8), threshold
    )
    sketches_df = spark.createDataFrame(pa.table({"line_no": line_numbers, **columns}))
    word_postings_df = build_prefix_postings(sketches_df, threshold)
    return word_postings_df, build_prefix_postings(
        sketches_df, threshold, word_postings_df.select("token").distinct()
    )


@pytest.mark.background
@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(1)]
)
def test_similar_lines_of_any_size_share_a_join_key_when_all_words_are_frequent(
    spark, threshold
):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(130)]
    word_sets = [
        set(rng.sample(vocabulary[: size + n_extra], size))
        for size in range(1, 110)
        for n_extra in (0, 0, 2, 9)
    ]
    _, pair_postings_df = build_word_and_pair_postings(
        spark, map(" ".join, word_sets), threshold
    )
    overlap_bounds = [{} for _ in word_sets]
    for line_no, token, size, position in collect_tuples(
        pair_postings_df, "line_no", "token", "size", "position"
    ):
        overlap_bounds[line_no][token] = size - position
    for (a, bounds_a), (b, bounds_b) in combinations(zip(word_sets, overlap_bounds), 2):
        if len(a & b) >= threshold * len(a | b):
            assert any(
                min(bounds_a[token], bounds_b[token]) >= len(a & b)
                for token in bounds_a.keys() & bounds_b.keys()
            )


@pytest.mark.background
def test_dissimilar_lines_sharing_one_word_are_not_compared(spark):
    def count_comparisons(n_lines):
        lines = [f"shared a{n} b{n} c{n} d{n}" for n in range(n_lines)]
        postings_dfs = build_word_and_pair_postings(spark, lines, Fraction(4, 5))
        return [
            df.groupBy("token").count().selectExpr("sum(count * count)").first()[0]
            for df in postings_dfs
        ]

    (by_words, by_pairs), (doubled_by_words, doubled_by_pairs) = count_comparisons(
        4000
    ), count_comparisons(8000)
    assert doubled_by_words > 3 * by_words and doubled_by_pairs == 2 * by_pairs


@pytest.mark.background
def test_handles_dirty_and_empty_input(spark):
    rows = collect_and_check_extra_columns(remove_repeated_lines(make_dirty_df(spark)))
    assert [(row["n_lines"], row["n_removed_lines"]) for row in rows] == [
        (1, 0)
    ] * 4 + [(1, 1), (0, 0)]
    assert remove_repeated_lines(documents(spark, [])).count() == 0


@pytest.mark.background
def test_job_matches_reference_on_sample_corpus(spark, tiny):
    texts = [row["text"] for row in read_table_rows(tiny, "documents")]
    assert collect_dedup_results(jobs.deduplicate_lines(spark, tiny)) == list(
        reference_dedup(texts)
    )
