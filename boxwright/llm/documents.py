"""Corpus tables and the word and document definitions shared by all operators.

A document is identified by its ``doc_id`` and ``text``. Documents are ordered by id, with nulls last and ties broken
by a hash of the text. Rows with the same id and text count as one document and all receive the same result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from boxwright.functions.sql import literal, named

WORD = literal(r"[^\x20\x09-\x0D]+")

# Key columns that identify and order documents in intermediate DataFrames.
KEY = ["doc", "variant"]
KEY_SCHEMA = "doc bigint, variant int"
ID_ORDER = f"coalesce(bigint(doc_id), {2**63 - 1}L)"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "labelled_spans": "text string, spans array<struct<kind string, start int, end int>>",
}


def _table_property(name: str) -> property:
    return property(
        lambda corpus: corpus.spark.read.parquet(f"{corpus.folder}/{name}.parquet")
    )


@dataclass(frozen=True)
class Corpus:
    """Parquet tables in one directory, with at least the columns in ``SCHEMAS``. Only accessed tables need to exist."""

    spark: SparkSession
    folder: str

    documents = _table_property("documents")
    labels = _table_property("labels")
    benchmark = _table_property("benchmark")
    pages = _table_property("pages")
    conversations = _table_property("conversations")
    labelled_spans = _table_property("labelled_spans")


def _key_columns() -> list[Column]:
    return named(doc=ID_ORDER, variant="hash(text)")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key columns, ``doc_id`` and ``text``."""
    return docs.select(*_key_columns(), "doc_id", "text")


def _column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def pack_columns(rows: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Prefix input columns with ``row_`` to avoid collisions with internal columns, and append ``extra_columns``."""
    return rows.select(
        *(_column(name).alias(f"row_{name}") for name in rows.columns), *extra_columns
    )


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Apply ``pack_columns`` and append the document key columns."""
    return pack_columns(docs, *_key_columns())


def unpack_columns(rows: DataFrame, **results: str) -> DataFrame:
    """Restore the packed columns and append the SQL expressions in ``results``, replacing columns of the same name."""
    names = [
        name.removeprefix("row_") for name in rows.columns if name.startswith("row_")
    ]
    columns = {name.lower(): _column(f"row_{name}").alias(name) for name in names}
    return rows.select(*(columns | dict(zip(results, named(**results)))).values())
