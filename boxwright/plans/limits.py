"""Per-task size limits. They determine which query plan is used and never affect results."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limits:
    """Each field can be set in the session as ``spark.boxwright.<field>``.

    Attributes:
        join_partners: Boxes of one image that a row is compared with before the image is cut into tiles.
        fold_rows: Rows of one image that are suppressed in a single pass, or joined under a single key.
        window_rows: Rows of one group that are sorted in one task before the group is cut into slices.
        broadcast_rows: Hot keys that are broadcast; a longer list is joined by shuffle.
        slice_depth: One pass cuts a group or slice into about 2 ** slice_depth slices; more take further passes.
        listed_files: Entries that one task lists from one start before it leaves the remaining folders to others.
        document_bytes: Bytes of a JSON document that one task reads; a longer one is read in blocks of this size.
        task_rows: About how many detections one task ranks and matches.
    """

    join_partners: int = 1024
    fold_rows: int = 2048
    window_rows: int = 200_000
    broadcast_rows: int = 100_000
    slice_depth: int = 14
    listed_files: int = 10_000
    document_bytes: int = 2**23
    task_rows: int = 400_000

    @classmethod
    def of(cls, df: DataFrame) -> "Limits":
        """Read the limits from the configuration of the DataFrame's Spark session."""
        conf = df.sparkSession.conf
        return cls(
            *(
                int(conf.get(f"spark.boxwright.{field.name}", str(field.default)))
                for field in fields(cls)
            )
        )
