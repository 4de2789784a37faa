import pytest

from boxwright.operators.fusion import (
    FusionSettings,
    fuse_ocr,
    merge_logos_and_words,
    normalize_probabilities,
)
from tests.support import make_df, collect_tuples

LOGO_SCHEMA = "image_id int, rank int, class_name string, conf double, x1 double, y1 double, x2 double, y2 double"
HERE = (0, 0, 9, 9)
THERE = (50, 50, 59, 59)
ELSEWHERE = (90, 0, 99, 9)


def test_fuse_ocr_combines_classes_and_confidences(spark):
    logos_df = make_df(
        spark,
        LOGO_SCHEMA,
        [(1, 1, "Acme_Mention", 0.9, *HERE), (1, 2, "Acme_Logo", 0.9, *HERE)],
    )
    words_df = make_df(
        spark,
        "ocr_words",
        [
            (1, 1, *HERE, 80, "aCME"),
            (2, 1, *HERE, 80, ".*"),
            (3, 1, 0, 0, 9, 5, 80, "at 0.6"),
        ],
    )
    assert collect_tuples(fuse_ocr(logos_df, words_df), "class", "prob") == [
        ("Acme_Logo/.*_Mention", pytest.approx(0.88)),
        ("Acme_Logo/aCME_Mention", pytest.approx(0.88)),
        ("Acme_Mention", pytest.approx(0.82)),
        ("Acme_Mention/.*_Mention", pytest.approx(0.88)),
    ]
    regex_fused_df = fuse_ocr(logos_df, words_df, FusionSettings(text_is_pattern=True))
    assert collect_tuples(
        regex_fused_df.filter("class = 'Acme_Mention'"), "word_id"
    ) == [(1,), (2,)]


def test_merge_handles_paired_unpaired_and_single_source_images(spark):
    paired = 1
    unpaired = 2
    logos_only = 3
    words_only = 4
    logo_boxes = {
        paired: [THERE, HERE, HERE, THERE],
        unpaired: [HERE, HERE],
        logos_only: [HERE],
    }
    logos = [
        (image, n, "Acme", 1 - n / 10, *box)
        for image in logo_boxes
        for n, box in enumerate(logo_boxes[image], 1)
    ]
    word_boxes = [
        (paired, ELSEWHERE),
        (paired, HERE),
        (paired, HERE),
        (unpaired, THERE),
        (words_only, HERE),
    ]
    words = [
        (n, image, *box, 50, "sale") for n, (image, box) in enumerate(word_boxes, 10)
    ]
    merged_df = merge_logos_and_words(
        make_df(spark, LOGO_SCHEMA, logos),
        make_df(spark, "ocr_words", words * 2),
        "rank",
    )
    assert collect_tuples(merged_df, "image_id", "source", "entry", "word_id") == [
        (paired, "logo", 1, None),
        (paired, "pair", 2, 11),
        (unpaired, "logo", 1, None),
        (unpaired, "logo", 2, None),
        (unpaired, "ocr", 13, 13),
        (logos_only, "logo", 1, None),
        (words_only, "ocr", 14, 14),
    ]
    words_only_df = merged_df.filter(f"image_id = {words_only}")
    assert (
        words_only_df.first().prob,
        normalize_probabilities(words_only_df).first().prob,
    ) == (50, 0.5)
