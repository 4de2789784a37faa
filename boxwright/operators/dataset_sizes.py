"""Compare the sizes of loaded datasets."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit

from boxwright.functions.sql import named
from boxwright.sources.dataset import BOX_COLUMNS, IMAGE_COLUMNS, Dataset


def union_datasets(
    datasets: Mapping[str, Dataset],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Union the images, boxes and labels of all datasets into three tables, tagging each row with its ``source``.

    Each edition is treated as a separate source. A label's ``split`` is null if it applies to all splits. ``line_no``
    distinguishes repeated entries for the same image, where the format provides it.
    """

    def union_tables(table_name: str, columns: tuple[str, ...]) -> DataFrame:
        dfs = []
        for name, dataset in datasets.items():
            df = getattr(dataset, table_name)
            source = (
                concat(lit(f"{name}_"), "edition")
                if "edition" in df.columns
                else lit(name)
            )
            aligned_cols = [
                column if column in df.columns else lit(None).alias(column)
                for column in columns
            ]
            dfs.append(df.select(source.alias("source"), *aligned_cols))
        return reduce(DataFrame.unionByName, dfs)

    images = union_tables("images", (*IMAGE_COLUMNS, "line_no"))
    boxes = union_tables("boxes", (*BOX_COLUMNS, "line_no"))
    return images, boxes, union_tables("classes", ("split", "label"))


def compare_datasets(datasets: Mapping[str, Dataset]) -> DataFrame:
    """Count the images, boxes, labels in use and required network output classes per source and split."""
    images, boxes, labels = union_datasets(datasets)
    keys = ["source", "split"]
    box_counts = boxes.groupBy(*keys).agg(
        *named(n_boxes="count(*)", n_labels="count(DISTINCT label)")
    )
    class_counts = labels.groupBy(*named(of_source="source", of_split="split")).agg(
        *named(n_classes="max(label) + 1")
    )
    return (
        images.groupBy(*keys)
        .agg(*named(n_images="count(DISTINCT image_key)"))
        .join(box_counts, keys, "left")
        .join(
            class_counts,
            expr("source = of_source AND coalesce(split = of_split, true)"),
            "left",
        )
        .drop("of_source", "of_split")
        .fillna(0)
    )
