"""Minimal ONNX models, encoded directly as protobuf fields so that no exporter is needed."""

import numpy as np

_FLOAT = 1


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_float_tensor_info(name: bytes) -> bytes:
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, _FLOAT))
    )


def make_constant_model(outputs: list) -> bytes:
    """Build a serialized ONNX model that returns ``outputs`` for any input image."""
    graph = _encode_field(2, b"constant") + _encode_field(
        11, _encode_float_tensor_info(b"picture")
    )
    for n, tensor in enumerate(np.array(output, np.float32) for output in outputs):
        name = b"output%d" % n
        shape = b"".join(_encode_field(1, dim) for dim in tensor.shape)
        graph += _encode_field(
            5,
            shape
            + _encode_field(2, _FLOAT)
            + _encode_field(8, name)
            + _encode_field(9, tensor.tobytes()),
        )
        graph += _encode_field(12, _encode_float_tensor_info(name))
    return (
        _encode_field(1, 8)
        + _encode_field(8, _encode_field(2, 13))
        + _encode_field(7, graph)
    )
