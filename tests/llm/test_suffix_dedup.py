import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxwright.llm import jobs
from boxwright.llm.anchors import find_anchor_runs
from boxwright.llm.difference_cover import sort_suffixes
from boxwright.llm.suffix_dedup import SubstringDedupSettings, remove_repeated_strings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    collect_and_check_extra_columns,
    generate_text,
    make_dirty_df,
)
from tests.support import read_table_rows


def reference_span_removal(texts, window_bytes):
    """Yield the removed spans and remaining bytes for each text."""
    seen = set()
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - window_bytes + 1):
            if data[start : start + window_bytes] not in seen:
                seen.add(data[start : start + window_bytes])
            elif spans and spans[-1]["end"] >= start:
                spans[-1]["end"] = start + window_bytes
            else:
                spans.append({"start": start, "end": start + window_bytes})
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(data),
        ]
        yield spans, b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )


def assert_matches_reference(spark, texts, dedup_settings):
    rows = collect_sorted_by_id(
        remove_repeated_strings(documents(spark, texts), dedup_settings)
    )
    assert [(row["removed_spans"], row["kept_bytes"]) for row in rows] == [
        *reference_span_removal(texts, dedup_settings.window_bytes)
    ]


@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 2**30]), min_size=1, max_size=150),
    st.integers(1, 160),
)
@settings(deadline=None, database=None, max_examples=400)
def test_suffixes_are_sorted_by_prefix_up_to_depth(symbols, depth):
    suffix_array = sort_suffixes(np.array(symbols), depth).tolist()
    prefixes = [symbols[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(symbols))) and prefixes == sorted(
        prefixes
    )


@given(
    st.lists(st.text("ab", max_size=80).map(str.encode), min_size=1, max_size=5),
    st.integers(1, 12),
)
@settings(deadline=None, database=None)
def test_each_window_has_one_anchor_shared_by_its_duplicates(texts, anchor_bytes):
    anchor_by_window, positions = {}, []
    for text_idx, start, length, anchor, is_periodic in zip(
        *find_anchor_runs(texts, 12, anchor_bytes)
    ):
        windows = [
            texts[text_idx][offset : offset + 12]
            for offset in range(start, start + length)
        ]
        positions += [(text_idx, offset) for offset in range(start, start + length)]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert is_periodic or len(set(windows)) == length
    assert positions == [
        (text_idx, offset)
        for text_idx, text in enumerate(texts)
        for offset in range(len(text) - 11)
    ]


@pytest.mark.background
def test_matches_reference_on_duplicates_substrings_and_edge_cases(spark):
    base = generate_text(1, 300)
    other = "é" * 30 + generate_text(2, 100)
    texts = [
        base,
        base,
        base[:99],
        base[5:105],
        replace_random_words(base, 0.05, 3),
        other + other,
        base[:60],
        base[60:120],
    ]
    assert_matches_reference(
        spark,
        texts + EDGE_CASE_TEXTS + [generate_text(4, 12_000) + base],
        SubstringDedupSettings(),
    )


@pytest.mark.background
def test_matches_reference_with_skewed_anchors(cramped):
    rng = random.Random(0)
    passage = generate_text(0, 8)
    texts = [
        generate_text(seed, 3) + passage + generate_text(-seed, 3)
        for seed in range(1, 120)
    ]
    texts += ["".join(rng.choices("aab", k=rng.randrange(300))) for _ in range(60)]
    assert_matches_reference(
        cramped,
        texts,
        SubstringDedupSettings(window_bytes=16, shard_bytes=2000, anchor_load=150),
    )


@pytest.mark.background
def test_handles_dirty_and_empty_input(spark):
    rows = collect_and_check_extra_columns(
        remove_repeated_strings(make_dirty_df(spark))
    )
    assert [len(row["removed_spans"]) for row in rows] == [0, 0, 0, 0, 1, 0]
    assert remove_repeated_strings(documents(spark, [])).count() == 0


@pytest.mark.background
def test_job_matches_reference_on_sample_corpus(spark, tiny):
    texts = [row["text"] for row in read_table_rows(tiny, "documents")]
    for text, row, (spans, kept_bytes) in zip(
        texts,
        collect_sorted_by_id(jobs.deduplicate_strings(spark, tiny)),
        reference_span_removal(texts, 100),
    ):
        size = len(text.encode())
        assert list(row.values())[1:] == [
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]
