import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxwright.llm import tasks
from boxwright.llm.arrays import WHITESPACE_WORD_TABLE, hash_word_prefixes, hash_words
from boxwright.llm.components import connected_components, compress_paths
from boxwright.llm.formulas import prefix_scan
from boxwright.llm.plans import bounded_sample, skew_aware_lookup, stored
from boxwright.llm.tasks import map_groups, sum_over_texts
from tests.support import make_df, new_session_with_limits, collect_tuples


@given(st.lists(st.text("abA \n\x00é", max_size=40).map(str.encode), max_size=6))
@settings(deadline=None, database=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(texts, WHITESPACE_WORD_TABLE)
    words = [word for text in texts for word in text.lower().split()]
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(st.lists(st.text("abA \né", max_size=40).map(str.encode), max_size=6))
@settings(deadline=None, database=None)
def test_prefix_hashes_are_equal_iff_prefixes_are_equal(texts):
    hashes, text_indices = hash_word_prefixes(texts, WHITESPACE_WORD_TABLE, (2, 5))
    words = [
        (text_idx, word)
        for text_idx, text in enumerate(texts)
        for word in text.lower().split()
    ]
    expected = [
        (text_idx, word[:length])
        for text_idx, word in words
        for length in (2, 5)
        if len(word) >= length
    ]
    prefixes = [prefix for _, prefix in expected]
    assert text_indices.tolist() == [text_idx for text_idx, _ in expected]
    assert len(set(prefixes)) == len(set(hashes)) == len(set(zip(prefixes, hashes)))


def test_prefix_scan_computes_cumulative_sums(spark):
    arrays = [list(range(3, 3 + n)) for n in (0, 1, 2, 8, 9, 64)]
    sums_df = make_df(spark, "numbers array<int>", zip(arrays)).selectExpr(
        prefix_scan("numbers", "{} + {}")
    )
    assert [row[0] for row in sums_df.collect()] == [
        list(itertools.accumulate(values)) for values in arrays
    ]


@pytest.mark.background
def test_skew_aware_lookup_salts_hot_key_and_matches_null_key(spark):
    session = new_session_with_limits(spark, broadcast_rows=2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(4000).selectExpr(
        "id", "CASE WHEN id < 3000 THEN 0 WHEN id < 3999 THEN id DIV 2 END AS key"
    )
    lookup_df = stored(skewed_df.groupBy("key").count().filter("NOT key <=> 1600"))
    joined_df = skew_aware_lookup(
        skewed_df, lookup_df, "key", "count", salt="id"
    ).selectExpr("id", "found.count", "spark_partition_id()")
    _, counts, partition_ids = zip(*collect_tuples(joined_df))
    assert [counts[i] for i in (0, 2999, 3000, 3200, 3999)] == [3000, 3000, 2, None, 1]
    assert len(counts) == 4000 and np.bincount(partition_ids).max() < 1200


@pytest.mark.background
def test_large_component_with_high_degree_node_avoids_partition_skew(spark):
    session = new_session_with_limits(spark, window_rows=100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    edges_df = stored(
        session.range(4000).selectExpr(
            "IF(id < 3000, 9999, id + 1000) AS node", "id AS root"
        )
    )
    partition_ids = [
        row[-1]
        for row in collect_tuples(
            compress_paths(edges_df).selectExpr("*", "spark_partition_id()")
        )
    ]
    assert len(partition_ids) == 4000 and np.bincount(partition_ids).max() < 2000

    roots = collect_tuples(connected_components(edges_df.toDF("a", "b")))
    pairs = [(node, 3000 + node % 1000) for node in range(3000, 5000)]
    assert roots == [(node, 0) for node in range(3000)] + pairs + [(9999, 0)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_tuples(bounded_sample(spark.range(5000, numPartitions=n), 50, "id"))
        for n in (1, 7)
    )
    assert len(single_partition) == 50 and single_partition == multi_partition


def test_sample_is_unaffected_by_duplicates(spark):
    baseline_df, skewed_df = (
        spark.range(400).union(spark.range(n).selectExpr("7L")) for n in (1, 1_000_000)
    )
    for max_rows in (50, 1000):
        assert collect_tuples(
            bounded_sample(skewed_df, max_rows, "id")
        ) == collect_tuples(bounded_sample(baseline_df, max_rows, "id"))


def test_tree_aggregation_levels_depend_on_input_partition_count(spark, monkeypatch):
    def add_text_count(acc, texts):
        acc += len(texts)

    session = spark.newSession()
    partition_counts = []
    original_repartition = type(spark.range(0)).repartitionById

    def spy_repartition(df, n_partitions, key):
        partition_counts.extend([n_partitions] * (df.sparkSession is session))
        return original_repartition(df, n_partitions, key)

    monkeypatch.setattr(tasks, "_SUMS_PER_TASK", 4)
    monkeypatch.setattr(type(spark.range(0)), "repartitionById", spy_repartition)
    texts_df = session.range(0, 100, numPartitions=20).selectExpr("'a' AS text")
    assert sum_over_texts(texts_df, add_text_count, (1,), np.int64).tolist() == [
        100
    ] and partition_counts == [5, 2, 1]


def test_map_groups_never_splits_a_group_across_batches(spark):
    def compute_group_sizes(batch, group_ids):
        yield {"size": np.bincount(group_ids)}

    df = spark.range(50_000).selectExpr("IF(id < 25000, -1, id % 100) AS key")
    assert collect_tuples(
        map_groups(df, ["key"], compute_group_sizes, "size int", portion_bytes=5000)
    ) == [(250,)] * 100 + [(25_000,)]
