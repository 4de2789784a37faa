"""Probe image dimensions without reading the entire file."""

from collections.abc import Callable

# Large enough for a PNG header, or for all segments before the frame header in a JPEG without metadata.
READ_WINDOW_BYTES = 1024

_JPEG_START = b"\xff\xd8"
_FRAME_MARKERS = set(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_FRAME_HEADER_BYTES = 9


def read_compact_header(read_range: Callable[[int, int], bytes]) -> bytes:
    """Return a compact copy of an image's header, fetching bytes with ``read_range(start, length)``.

    In a JPEG, thumbnails and colour profiles of any length may precede the frame header. These segments are skipped
    using their length fields, and only the start-of-image marker and frame header are kept.
    """
    start = 0
    window = read_range(0, READ_WINDOW_BYTES)
    if not window.startswith(_JPEG_START):
        return window
    offset = len(_JPEG_START)
    while True:
        if offset + _FRAME_HEADER_BYTES > start + len(window):
            start = offset
            window = read_range(offset, READ_WINDOW_BYTES)
        segment = window[offset - start : offset - start + _FRAME_HEADER_BYTES]
        if len(segment) < _FRAME_HEADER_BYTES or segment[0] != 0xFF:
            return _JPEG_START
        if segment[1] in _FRAME_MARKERS:
            return _JPEG_START + segment
        offset += 1 if segment[1] == 0xFF else 2 + int.from_bytes(segment[2:4])
