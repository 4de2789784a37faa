"""SQL expressions for parsing image headers. Sizes are structs of ``width`` and ``height``, or null."""

# Every PNG file starts with the signature, followed by the length and type of the IHDR chunk.
_PNG_HEADER_PREFIX = "X'89504E470D0A1A0A0000000D49484452'"
_PNG_HEADER_END = 33
# JPEG markers C0 to CF are start-of-frame (SOF) markers, except for these three.
_NON_FRAME_MARKERS = "(X'FFC4', X'FFC8', X'FFCC')"
# Reject headers that declare more pixels than this: Spark's decoder fails the whole task at a billion samples.
_MAX_PIXELS = 200_000_000


def _read_big_endian_int(content: str, start: str | int, length: int) -> str:
    return (
        f"try_cast(conv(hex(substring({content}, {start}, {length})), 16, 10) AS INT)"
    )


_FRAME_DIMENSIONS = _read_big_endian_int("file", "at + 7", 2), _read_big_endian_int(
    "file", "at + 5", 2
)


def _size_if(condition: str, width: str, height: str) -> str:
    return f"IF({condition} AND {width} > 0 AND {height} > 0, struct({width} AS width, {height} AS height), NULL)"


def png_size(content: str) -> str:
    """Read the image size from a complete PNG header, even if the pixel data is truncated."""
    has_header = f"startswith({content}, {_PNG_HEADER_PREFIX}) AND length({content}) >= {_PNG_HEADER_END}"
    return _size_if(
        has_header,
        _read_big_endian_int(content, 17, 4),
        _read_big_endian_int(content, 21, 4),
    )


def jpeg_size(content: str) -> str:
    """Read the image size from a JPEG frame header."""
    return _eval_at_jpeg_frame(
        content, _size_if("length(file) >= at + 8", *_FRAME_DIMENSIONS)
    )


def is_decodable(content: str) -> str:
    """Check whether a file can be passed to Spark's decoder: a BMP, GIF or complete JPEG within the pixel limit.

    A JPEG is complete if an end-of-image (EOI) marker follows the frame header. A thumbnail's EOI precedes that header.
    """

    def within_limit(width: str, height: str) -> str:
        return f"abs(bigint({width}) * {height}) <= {_MAX_PIXELS}"

    def read_le_int(start: int, length: int) -> str:
        return " | ".join(
            f"shiftleft({_read_big_endian_int(content, start + n, 1)}, {8 * n})"
            for n in range(length)
        ).join("()")

    is_valid_jpeg = _eval_at_jpeg_frame(
        content,
        f"{within_limit(*_FRAME_DIMENSIONS)} AND contains(substring(file, at), X'FFD9')",
    )
    return f"""CASE WHEN startswith({content}, X'424D') THEN {within_limit(read_le_int(19, 4), read_le_int(23, 4))}
                    WHEN startswith({content}, X'47494638') THEN {within_limit(read_le_int(7, 2), read_le_int(9, 2))}
                    ELSE {is_valid_jpeg} END"""


def _eval_at_jpeg_frame(content: str, expression: str) -> str:
    """Scan JPEG segments for the frame header and evaluate ``expression`` there, or return null if none is found.

    The expression can reference ``file`` (the bytes) and ``at`` (the position of the frame header).
    """
    marker = "substring(file, at, 2)"
    is_frame = f"({marker} BETWEEN X'FFC0' AND X'FFCF' AND {marker} NOT IN {_NON_FRAME_MARKERS})"
    next_position = f"""CASE WHEN {is_frame} THEN at WHEN {marker} = X'FFFF' THEN at + 1
                   WHEN {marker} > X'FF' THEN at + 2 + {_read_big_endian_int("file", "at + 2", 2)} END"""
    # aggregate() cannot exit early. Nesting two covers the whole file with few no-op iterations once the scan is done.
    steps = "sequence(0, int(sqrt(length(file))))"
    inner_scan = f"IF(at IS NULL OR {is_frame}, at, aggregate({steps}, at, (at, n) -> {next_position}))"
    outer_scan = f"aggregate({steps}, 3, (at, n) -> {inner_scan}, at -> IF({is_frame}, {expression}, NULL))"
    # Each column reference copies the bytes out of the row. Bind them to a lambda variable, which is read in place.
    return f"IF(startswith({content}, X'FFD8'), transform(array({content}), file -> {outer_scan})[0], NULL)"
