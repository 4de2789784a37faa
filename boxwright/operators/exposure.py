"""Daily brand exposure and reach metrics."""

from pyspark.sql import DataFrame

from boxwright.functions.boxes import BOX
from boxwright.functions.sql import named, utc_date
from boxwright.plans.ordered import over


def brand_exposure(marks: DataFrame, images: DataFrame) -> DataFrame:
    """Aggregate ``merge_logos_and_words`` output into counts, mean confidence and mean area share per day and brand.

    The brand is a logo's class name up to its last underscore, and the day is the UTC date the image was added.
    """
    image_metadata = images.select(
        "image_id", "width", "height", *named(day=utc_date("added_at"))
    )
    metrics = named(
        n_marks="count(*)",
        n_with_text="count_if(source = 'pair')",
        n_images="count(DISTINCT image_id)",
        mean_prob="avg(prob)",
        mean_area_share=f"avg(try_divide({BOX.area()}, double(width) * height))",
    )
    logos = marks.filter("source != 'ocr'").join(image_metadata, "image_id")
    return logos.groupBy(
        "day", *named(brand="regexp_replace(class_name, '_[^_]*$', '')")
    ).agg(*metrics)


def approx_class_reach(detections: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate daily and cumulative distinct image counts per label, by UTC day.

    Only one HyperLogLog sketch per label and day is shuffled; the cumulative count comes from their running union.
    The default sketch size has a standard error of 0.8%.
    """
    daily = detections.groupBy("label", *named(day=utc_date("scored_at")))
    sketches = daily.agg(*named(sketch=f"hll_sketch_agg(image_id, {sketch_bits})"))
    running_union = (
        f"hll_union_agg(sketch) {over(['label'], ['day'], 'ROWS UNBOUNDED PRECEDING')}"
    )
    estimates = named(
        images_on_day="hll_sketch_estimate(sketch)",
        images_so_far=f"hll_sketch_estimate({running_union})",
    )
    return sketches.select("label", "day", *estimates)
