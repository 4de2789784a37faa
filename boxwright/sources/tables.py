"""The standard tables of a detection project, each stored as ``<folder>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boxwright.filesystem import Location
from boxwright.plans.shaping import ensure_parallelism
from boxwright.sinks.store import Store
from boxwright.sources.files import read_files

CLASS_FILE = "data/classes.csv"
MODEL_FILE = "model/colour_model.json"

_BOX_SCHEMA = "x1 double, y1 double, x2 double, y2 double"

SCHEMAS = {
    "class_map": "class_name string, label bigint, line_no bigint, category_id bigint",
    "images": "image_id bigint, path string, split string, width int, height int, added_at timestamp",
    "image_files": "path string, modified_at timestamp, content binary",
    "annotations": f"""ann_id bigint, image_id bigint, label bigint, {_BOX_SCHEMA},
        truncated boolean, difficult boolean, iscrowd boolean, area double""",
    "augmentations": """image_id bigint, rotation double, shift_x double, shift_y double, shear double,
        zoom_x double, zoom_y double, flip_x boolean, flip_y boolean,
        contrast double, brightness double, hue double, saturation double""",
    "predictions": """image_id bigint, anchor_idx bigint, dx1 float, dy1 float, dx2 float, dy2 float,
        scores array<float>""",
    "detections": f"det_id bigint, image_id bigint, epoch int, label bigint, score double, {_BOX_SCHEMA}, scored_at timestamp",
    "ocr_words": f"word_id bigint, image_id bigint, {_BOX_SCHEMA}, conf_ocr double, text string, read_at timestamp",
    "csv_lines": "file string, line_no bigint, split string, line string, written_at timestamp",
    "oid_lines": "file string, line_no bigint, edition string, kind string, line string",
    "label_files": "path string, layout string, content string",
    "meta_files": "path string, content string",
    "exported_models": """model string, channels string, mode string, min_side int, max_side int, grid string,
        sizes array<int>, strides array<int>, ratios array<double>, steps array<double>, content binary""",
}


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name))


@dataclass(frozen=True)
class Tables:
    """Reader for the standard tables in a folder. Only the tables that are accessed need to exist.

    ``pictures`` overrides the ``image_files`` table with the path to a ``store_pictures`` output or a folder of files.
    """

    spark: SparkSession
    folder: str
    pictures: str | None = None

    class_map = _table_property("class_map")
    images = _table_property("images")
    annotations = _table_property("annotations")
    augmentations = _table_property("augmentations")
    predictions = _table_property("predictions")
    detections = _table_property("detections")
    ocr_words = _table_property("ocr_words")
    csv_lines = _table_property("csv_lines")
    oid_lines = _table_property("oid_lines")
    label_files = _table_property("label_files")
    meta_files = _table_property("meta_files")
    exported_models = _table_property("exported_models")

    @property
    def image_files(self) -> DataFrame:
        if self.pictures is None:
            return self.read("image_files")
        # Check for v00001 first, since resolving the latest version would list a plain image folder on the driver.
        store = Store(self.spark, self.pictures)
        version = (
            Location(self.spark, f"{store.folder}/v00001").exists() and store.current()
        )
        return (
            version.read("pictures")
            if version
            else read_files(self.spark, self.pictures)
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def class_file(self) -> DataFrame:
        """Return the document that defines the classes for ``csv_lines``."""
        return self.meta_files.filter(f"path = '{CLASS_FILE}'")

    def label_documents(self, layout: str) -> DataFrame:
        """Return ``path`` and ``content`` of the annotation files in the given format."""
        return self.label_files.filter(col("layout") == layout).select(
            "path", "content"
        )

    def open_images_documents(self, edition: str | None = None) -> DataFrame:
        """Return the class lists and hierarchies for one Open Images edition, or for all editions by default."""
        return self.meta_files.filter(
            col("path").startswith(f"oid/{edition}/" if edition else "oid/")
        )

    def model_definition(self) -> str:
        """Return the project's colour model definition as a JSON string."""
        document = self.meta_files.filter(f"path = '{MODEL_FILE}'").first()
        if document is None:
            raise FileNotFoundError(f"meta_files holds no {MODEL_FILE}")
        return document.content

    def split(self, name: str) -> DataFrame:
        """Return the images in the given split."""
        return self.images.filter(col("split") == name)

    def picture_files(self) -> DataFrame:
        """Return ``image_files`` partitioned for image processing, which costs far more than file sizes suggest."""
        return ensure_parallelism(self.image_files)

    def images_with_files(self) -> DataFrame:
        """Return the images that have a file. Skips the check if ``pictures`` is set, to avoid opening every file."""
        return (
            self.images
            if self.pictures
            else self.images.join(self.image_files, "path", "left_semi")
        )
