"""Synthetic documents and helpers for testing the text operators."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from boxwright.llm.documents import SCHEMAS
from tests.support import make_arrow_table, make_df, collect_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\f\v",
    "\n\n",
    "x",
    "12 34 !!",
    "É é 😀 a b c\x1cd\x00",
]
EDGE_CASE_TEXTS += ["ab" * 40_000, "na " * 30_000]

# Names that the operators use for their intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "variant",
    "found",
    "words",
    "lines",
    "bytes",
    "guess",
    "draw",
    "row_text",
    "a.b",
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ko ri mu sen lo pa vi ne dor ul fe"
) -> str:
    """Generate synthetic words from random syllables. Short words repeat frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, fraction: float, seed: int) -> str:
    """Replace approximately ``fraction`` of the words in ``text`` with synthetic words."""
    rng = random.Random(seed)
    return WORD_PATTERN.sub(
        lambda match: (
            generate_text(rng.getrandbits(32), 1)
            if rng.random() < fraction
            else match[0]
        ),
        text,
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of texts with zero-based document IDs, stored out of order."""
    return make_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))[::-1]
    ).repartition(3)


def make_dirty_rows() -> list[tuple]:
    """Return document rows with nulls in every column, a duplicate row, and an ID shared by two texts."""
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    return [
        (1, first, "xx", "a", 0),
        (1, first, "xx", "a", 0),
        (2, second, None, None, None),
        (2, third, "xx", "b", 0),
        (None, first, "xx", None, 0),
        (None, None, None, None, None),
    ]


def make_dirty_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from ``make_dirty_rows`` with ``CONFLICTING_COLUMNS`` added."""
    return make_df(spark, SCHEMAS["documents"], make_dirty_rows()).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


def collect_and_check_extra_columns(df: DataFrame) -> list[dict]:
    """Assert that the extra columns from ``make_dirty_df`` are preserved; return rows sorted by ID, null texts last."""
    rows = collect_rows(df)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return sorted(
        rows,
        key=lambda row: (row["doc_id"] is None, row["doc_id"], row["text"] is None),
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return sorted(collect_rows(df), key=lambda row: row["doc_id"])


def has_no_shuffle_or_python(df: DataFrame) -> bool:
    """Return whether the physical plan has no Python execution and no hash or range shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search(r"Python|Pandas|Arrow|RDD|Exchange (hash|range)", plan)


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
