import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from boxwright.llm.differencing import largest_differencing
from boxwright.llm.jobs import plan_shards
from boxwright.llm.sharding import ShardSettings, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_and_check_extra_columns,
    generate_text,
    make_dirty_df,
    write_corpus,
)
from tests.support import (
    make_df,
    largest_shuffle_share,
    collect_rows,
    new_session_with_limits,
    read_table_rows,
    collect_tuples,
)


def compute_shard_loads(sizes, shards, n_shards):
    return sorted(
        sum(size for size, assigned in zip(sizes, shards) if assigned == shard)
        for shard in range(n_shards)
    )


def reference_loads(sizes, n_shards):
    partitions = [[0] * (n_shards - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda sums: sums[-1] - sums[0]
        )
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    return partitions[0]


def greedy_loads(sizes, n_shards):
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads = sorted([loads[0] + size, *loads[1:]])
    return loads


def validate_and_get_loads(rows, group_key):
    """Assert that slots have no gaps and groups are contiguous, then return sorted byte totals of non-empty shards."""
    shard_slots = defaultdict(list)
    group_positions = defaultdict(list)
    loads = Counter()
    for row in rows:
        shard_slots[row["shard"]].append(row["slot"])
        group_positions[group_key(row)].append((row["shard"], row["slot"]))
        loads[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in shard_slots.values()
    )
    assert all(
        max(positions) == (min(positions)[0], min(positions)[1] + len(positions) - 1)
        for positions in group_positions.values()
    )
    return sorted(loads.values())


def test_largest_differencing_beats_greedy_on_classic_example():
    sizes = [8, 7, 6, 5, 4]
    assert (
        compute_shard_loads(sizes, largest_differencing(sizes, [0, 0]), 2),
        greedy_loads(sizes, 2),
    ) == ([14, 16], [13, 17])


@pytest.mark.parametrize("n_shards", [1, 2, 3, 7, 40])
def test_largest_differencing_matches_reference_loads(n_shards):
    for n in (1, 5, 41, 300):
        sizes = random.Random(n).sample(range(10**12), n)
        assert compute_shard_loads(
            sizes, largest_differencing(sizes, [0] * n_shards), n_shards
        ) == reference_loads(sizes, n_shards)


@given(
    st.lists(st.integers(0, 50)), st.lists(st.integers(0, 200), min_size=1, max_size=6)
)
def test_largest_differencing_balances_initial_loads(sizes, initial_loads):
    final_loads = list(initial_loads)
    for size, shard in zip(
        sizes, largest_differencing(sizes, initial_loads), strict=True
    ):
        final_loads[shard] += size
    assert max(final_loads) == max(initial_loads) or max(final_loads) - min(
        final_loads
    ) <= max(sizes)


def test_plan_shards_balances_sample_corpus(spark, small):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(small, "documents")
    }
    plan_df = plan_shards(spark, small)
    assert collect_tuples(plan_df.drop("shard", "slot")) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    loads = validate_and_get_loads(
        collect_rows(plan_df), lambda row: texts[row["doc_id"]]
    )
    assert len(loads) == 40 and loads[-1] < 1.002 * loads[0]


@pytest.mark.parametrize(
    "heavy",
    [[], [900_000, 700_000, 500_000], [30_000] * 90],
    ids=["even", "giants", "large"],
)
def test_bundling_balances_better_than_greedy_regardless_of_partitioning(spark, heavy):
    rng = random.Random(0)
    sizes = heavy + [rng.randint(1000, 5000) for _ in range(3000)]
    settings = ShardSettings(
        n_shards=7, size="n_bytes", group="doc_id", bundle_groups=300
    )
    docs_df = make_df(spark, "doc_id bigint, n_bytes bigint", enumerate(sizes))
    assigned_df = assign_shards(docs_df, settings)
    loads = validate_and_get_loads(collect_rows(assigned_df), lambda row: row["doc_id"])
    greedy = greedy_loads(sizes, 7)
    assert loads[-1] - loads[0] < min(100, greedy[-1] - greedy[0])
    assert collect_tuples(
        assign_shards(docs_df.repartition(9), settings)
    ) == collect_tuples(assigned_df)


def test_oversized_group_gets_dedicated_shard_without_shuffle_skew(spark):
    session = new_session_with_limits(spark, window_rows=300)
    for name, value in {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 16,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    docs_df = session.range(9000).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS doc_id", "string(doc_id) AS text"
    )
    assigned_df = assign_shards(docs_df, ShardSettings(n_shards=10, bundle_groups=1000))
    assert largest_shuffle_share(assigned_df) < 0.25
    *other_loads, max_load = validate_and_get_loads(
        collect_rows(assigned_df), lambda row: row["text"]
    )
    assert max_load == 4500 * 16 and other_loads[-1] - other_loads[0] <= 20


def test_handles_edge_case_texts_and_fewer_groups_than_shards(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 2
    rows = collect_rows(
        plan_shards(spark, write_corpus(tmp_path, documents=list(enumerate(texts))))
    )
    assert (
        len(validate_and_get_loads(rows, lambda row: texts[row["doc_id"]] or ""))
        == len(EDGE_CASE_TEXTS) - 1
    )
    assert {
        (row["size"], row["text_crc32"]) for row in rows if not texts[row["doc_id"]]
    } == {(16, 0)}


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs_df = make_dirty_df(spark).withColumns(
        dict.fromkeys(["key", "serial", "shard", "first_slot"], lit("mine"))
    )
    rows = collect_and_check_extra_columns(
        assign_shards(docs_df, ShardSettings(n_shards=2))
    )
    assert (
        len(rows) == 6
        and len(validate_and_get_loads(rows, lambda row: row["text"])) == 2
    )
    assert rows[4]["slot"] == max(rows[0]["slot"], rows[1]["slot"]) + 1
    assert all(
        row["key"] == row["serial"] == row["first_slot"] == "mine" for row in rows
    )


def test_empty_corpus_produces_empty_plan(spark, tmp_path):
    assert plan_shards(spark, write_corpus(tmp_path)).isEmpty()


def test_write_shards_orders_rows_by_slot(spark, tmp_path):
    assigned_df = assign_shards(
        documents(spark, (generate_text(n, 9) for n in range(50))),
        ShardSettings(n_shards=2),
    )
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=10)
    files = sorted(tmp_path.glob("shards/shard=1/*/*.parquet"))
    written_rows = [
        (row["slot"], row["text"])
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) == 3 and written_rows == collect_tuples(
        assigned_df.filter("shard = 1"), "slot", "text"
    )
