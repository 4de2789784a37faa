"""Full per-key history of a stream, held in Spark's state store in pages of bounded size.

A single state value per key would put a hot key in one task. Instead, a first aggregation counts each key's rows, and
that count determines the pages for new rows. A second aggregation stores each page under its own state key.
Most keys fit in one page, while a hot key gets as many as it needs, distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from boxwright.functions.sql import named
from boxwright.plans.crowds import Crowds
from boxwright.plans.limits import Limits
from boxwright.plans.workspace import materialize
from boxwright.streaming.outputs import relayed


def build_key_histories(
    events: DataFrame, key: str, folder: str, page_rows: int = 1024
) -> tuple[DataStreamWriter, DataFrame]:
    """Return a staging writer to run first, and an aggregation of each key's history into pages.

    In update mode, the aggregation emits all pages of every key affected by a micro-batch.

    Args:
        events: A stream with the ``key`` column, an ``item`` to store and a ``version``, whose maximum is tracked per
            key. A key counts as affected even if both are null. Rows with a null key are ignored.
        key: The name of the key column.
        folder: The staging folder between the two queries. Runs in the same folder must use the same ``page_rows``.
        page_rows: The approximate number of items per page.

    Each output row has the key, the ``page`` number, the key's maximum ``version`` and the page's ``items``,
    including duplicates.
    """
    if page_rows < 1:
        raise ValueError("page_rows must be at least 1")
    events = events.filter(col(key).isNotNull())
    totals = events.groupBy(key).agg(
        *named(n_items="count(item)", version="max(version)")
    )
    items_and_totals = (
        events.filter("item IS NOT NULL")
        .select(key, "item")
        .unionByName(totals, allowMissingColumns=True)
    )
    schema = StructType(
        [*events.select(key, "item", "version").schema, StructField("page", LongType())]
    )
    writer, paged_items = relayed(
        items_and_totals,
        folder,
        lambda batch: _assign_pages(materialize(batch), key, page_rows),
        schema,
    )
    pages = paged_items.groupBy(key, "page").agg(
        *named(version="max(version)", items="collect_list(item)")
    )
    return writer.outputMode("update"), pages


def _assign_pages(batch: DataFrame, key: str, page_rows: int) -> DataFrame:
    """Assign new items a ``page``, and add a placeholder row per page of each affected key so that it is re-emitted."""
    items = batch.filter("n_items IS NULL").select(key, "item")
    totals = batch.filter("n_items IS NOT NULL").drop("item")
    item_counts = (
        items.groupBy(key)
        .agg(*named(n_new="count(*)"))
        .join(totals.drop("version"), key)
    )
    # Hashing the row's position in the materialized batch also distributes duplicates, and avoids a sort.
    items = items.withColumn(
        "draw", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    skewed_keys = Crowds.find(items, [key], Limits.of(batch).window_rows)
    page_expr = f"(n_items - 1 - pmod(draw, n_new)) DIV {page_rows}"
    paged_items = skewed_keys.join(items, item_counts, by="draw").select(
        key, "item", *named(page=page_expr)
    )
    all_pages_expr = f"explode(sequence(0L, greatest(0L, n_items - 1) DIV {page_rows}))"
    return paged_items.unionByName(
        totals.select(key, "version", *named(page=all_pages_expr)),
        allowMissingColumns=True,
    )
