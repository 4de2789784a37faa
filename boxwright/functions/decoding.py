"""Decode a binary column using the decoder from Spark's image data source.

The data source only reads files, all of which the driver has to list, but its decoder accepts raw bytes. Calling the
decoder directly on a column avoids file listing, copying and shuffling, and works after joins and in streaming queries.
Spark has no public API for this, so the use of internal Catalyst expression classes is confined to this module.
"""

from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce, lit, struct, transform, when

_DECODER = "org.apache.spark.ml.image.ImageSchema$"
# BufferedImage types whose sample layout already matches the image data source: 8-bit BGR and 8-bit greyscale.
_SUPPORTED_IMAGE_TYPES = (5, 10)


def decode_image(spark: SparkSession, content: Column) -> Column:
    """Decode bytes into a struct of the image data source's ``height``, ``width`` and ``data``, or null on failure.

    The data source copies the decoded image pixel by pixel. JPEG samples almost always have the right layout already,
    in which case a fast path uses the raster buffer directly.
    """
    java = _JavaInvoker(spark)
    fast_path = when(
        content.startswith(lit(b"\xff\xd8")), _decode_raw_buffer(java, content)
    )
    fallback = _evaluate_once(
        _as_spark_decodes(java, content),
        lambda image: _image_struct(image.height, image.width, image.data),
    )
    return coalesce(fast_path, fallback)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, propagating null. Wrapping ``value`` in an array ensures it is evaluated only once."""
    return transform(
        array(value), lambda element: when(element.isNotNull(), func(element))
    )[0]


def _image_struct(height: Column, width: Column, data: Column) -> Column:
    return struct(height.alias("height"), width.alias("width"), data.alias("data"))


class _JavaInvoker:
    """Builds column expressions that invoke Java code.

    A null target or argument produces null. Types are specified as Java class names or Spark data types.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.jvm = spark._jvm
        self.sql = self.jvm.org.apache.spark.sql
        self.class_named, self._sequence = (
            self.jvm.Class.forName,
            self.jvm.PythonUtils.toSeq,
        )
        self._expressions, self._columns = (
            self.sql.catalyst.expressions,
            self.sql.classic.ExpressionUtils,
        )
        self._invoke, self._none = (
            self._expressions.objects.Invoke,
            self.jvm.scala.Option.empty(),
        )
        self._untyped = self._sequence([])

    def constant(self, value: JavaObject, class_name: str) -> Column:
        return self._column(
            self._expressions.Literal.fromObject(value, self._type(class_name))
        )

    def new(self, class_name: str, *args: Column) -> Column:
        expr_args = (
            self.class_named(class_name),
            self._all(args),
            self._untyped,
            True,
            self._type(class_name),
        )
        return self._column(
            self._expressions.objects.NewInstance(*expr_args, self._none)
        )

    def call(
        self, target: Column, method: str, return_type: str | JavaObject, *args: Column
    ) -> Column:
        propagate_null = return_nullable = is_deterministic = True
        expr_args = (
            self._columns.expression(target._jc),
            method,
            self._type(return_type),
            self._all(args),
            self._untyped,
        )
        return self._column(
            self._invoke(*expr_args, propagate_null, return_nullable, is_deterministic)
        )

    def try_static(
        self, class_name: str, method: str, return_type: str, *args: Column
    ) -> Column:
        """Invoke a static method, returning null if it throws."""
        propagate_null = return_nullable = is_deterministic = True
        expr_args = (
            self.class_named(class_name),
            self._type(return_type),
            method,
            self._all(args),
            self._untyped,
        )
        invocation = self._expressions.objects.StaticInvoke(
            *expr_args, propagate_null, return_nullable, is_deterministic, self._none
        )
        return self._column(self._expressions.TryEval(invocation))

    def _type(self, data_type: str | JavaObject) -> JavaObject:
        return (
            self.sql.types.ObjectType(self.class_named(data_type))
            if isinstance(data_type, str)
            else data_type
        )

    def _all(self, columns: tuple[Column, ...]) -> JavaObject:
        return self._sequence(
            [self._columns.expression(column._jc) for column in columns]
        )

    def _column(self, expression: JavaObject) -> Column:
        return Column(self._columns.column(expression))


def _decode_raw_buffer(java: _JavaInvoker, content: Column) -> Column:
    """Decode with ImageIO and return a struct with the raw raster buffer, or null for unsupported image types."""
    types = java.sql.types.DataTypes
    int_type = types.IntegerType
    binary_type = types.BinaryType
    byte_stream = java.new("java.io.ByteArrayInputStream", content)
    stream = java.new("javax.imageio.stream.MemoryCacheImageInputStream", byte_stream)

    def to_struct(image: Column) -> Column:
        raster = java.call(image, "getRaster", "java.awt.image.Raster")
        data = java.call(
            java.call(raster, "getDataBuffer", "java.awt.image.DataBufferByte"),
            "getData",
            binary_type,
        )
        height, width, layout = (
            java.call(image, method, int_type)
            for method in ("getHeight", "getWidth", "getType")
        )
        return when(
            layout.isin(*_SUPPORTED_IMAGE_TYPES), _image_struct(height, width, data)
        )

    return _evaluate_once(
        java.try_static(
            "javax.imageio.ImageIO", "read", "java.awt.image.BufferedImage", stream
        ),
        to_struct,
    )


def _as_spark_decodes(java: _JavaInvoker, content: Column) -> Column:
    schema = java.jvm.org.apache.spark.ml.image.ImageSchema.imageSchema()
    decoder_class = java.constant(java.class_named(_DECODER), "java.lang.Class")
    string_type = "java.lang.String"
    field = java.call(
        decoder_class,
        "getField",
        "java.lang.reflect.Field",
        java.constant("MODULE$", string_type),
    )
    decoder = java.call(field, "get", _DECODER, java.constant("", string_type))
    image = java.call(
        decoder, "decode", "scala.Option", java.constant("", string_type), content
    )
    converter = java.sql.catalyst.CatalystTypeConverters.createToCatalystConverter(
        schema
    )
    return java.call(
        java.constant(converter, "scala.Function1"), "apply", schema, image
    )["image"]
