import pytest

import corpus_pipeline
from boxwright.llm.documents import SCHEMAS
from boxwright.llm.plans import stored
from tests.llm.support import (
    collect_and_check_extra_columns,
    generate_text,
    make_dirty_df,
    write_corpus,
)
from tests.support import make_df, collect_rows, collect_tuples


@pytest.mark.background
def test_pipeline_applies_every_stage(spark, tmp_path):
    long_text = generate_text(1, 400)
    boilerplate = generate_text(2, 10)
    leak = generate_text(3, 40)
    texts = {n: f"{boilerplate}\n{generate_text(100 + n, 100)}" for n in range(12)}
    words = long_text.split()
    texts |= {
        20: "12345 !!!",
        21: None,
        22: texts[3],
        23: long_text,
        24: "\n".join(" ".join(words[i : i + 20]) for i in range(0, 400, 20)),
        25: f"{generate_text(4, 70)} {leak} {generate_text(5, 70)}",
    }
    docs = [(n, text, "xx", "only", len(text or "")) for n, text in texts.items()] + [
        (26, "ภาษาไทย", None, "only", 7)
    ]
    rows = collect_rows(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents=docs, benchmark=[(1, leak)])
        )
    )
    assert {row["doc_id"] for row in rows} == {*range(12), 23}
    assert {row["doc_id"] for row in rows if boilerplate in row["text"]} == {0}
    assert {row["copy_no"] for row in rows} == {1, 2}
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


@pytest.mark.background
def test_stages_preserve_schema_and_extra_columns_on_dirty_input(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    docs_df = make_dirty_df(spark).selectExpr(
        "*", "7 AS score", "8 AS n_lines", "9 AS contaminated"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, corpus_dir)
        assert result_df.dtypes == docs_df.dtypes
        assert {
            (row["score"], row["n_lines"], row["contaminated"])
            for row in collect_and_check_extra_columns(result_df)
        } == {(7, 8, 9)}


@pytest.mark.background
def test_corpus_without_language_labels_retains_long_text_and_overwrites_copy_no(
    spark, tmp_path
):
    rows = [(1, generate_text(1, 150_000)), (2, "123"), (3, None)]
    docs_df = make_df(spark, SCHEMAS["documents"], rows).selectExpr(
        "*", "'mine' AS copy_no"
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, write_corpus(tmp_path)))
    assert set(collect_tuples(docs_df, "doc_id", "text")) == {rows[0]} and (
        1,
    ) in collect_tuples(docs_df, "copy_no")


@pytest.mark.background
def test_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result_df.count() == 0 and result_df.columns == [
        *make_df(spark, SCHEMAS["documents"], []).columns,
        "copy_no",
    ]
