"""Stream deduplication."""

from pyspark.sql import DataFrame


def deduplicate_stream(
    stream: DataFrame, id_col: str, timestamp_col: str, lateness: str | None = None
) -> DataFrame:
    """Deduplicate rows by ``id_col`` and ``timestamp_col`` across micro-batches.

    By default, arbitrarily late rows are accepted, so state is retained indefinitely. A ``lateness`` such as
    ``"4 days"`` sets a watermark: later rows are dropped, and this and all downstream operators evict older state.
    """
    df = stream.withWatermark(timestamp_col, lateness) if lateness else stream
    return df.dropDuplicates([id_col, timestamp_col])
