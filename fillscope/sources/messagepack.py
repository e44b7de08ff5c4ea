"""Decode the declared fields of a MessagePack value and skip the rest."""

from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa

READ_BYTES = 1024 * 1024

# Order matters: _LIST (1) and _MAP (2) double as the number of values per entry.
_NIL, _LIST, _MAP, _INTEGER, _TEXT, _OTHER = range(6)

# Type bytes that fully determine the kind, the value or length, and the encoded size.
_FIXED_PAYLOAD_SIZES = {
    0xC2: 0,
    0xC3: 0,
    0xCA: 4,
    0xCB: 8,
    0xD4: 2,
    0xD5: 3,
    0xD6: 5,
    0xD7: 9,
    0xD8: 17,
}
_SINGLE_BYTE_HEADERS = {
    **{value % 256: (_INTEGER, value, 1) for value in range(-32, 128)},
    **{0x80 + length: (_MAP, length, 1) for length in range(16)},
    **{0x90 + length: (_LIST, length, 1) for length in range(16)},
    **{0xA0 + length: (_TEXT, length, 1 + length) for length in range(32)},
    0xC0: (_NIL, 0, 1),
    **{
        byte: (_OTHER, 0, 1 + payload) for byte, payload in _FIXED_PAYLOAD_SIZES.items()
    },
}
# Type bytes followed by a fixed-width number: the value for integers, otherwise a length.
_MULTI_BYTE_HEADERS = {
    **{0xC4 + i: (_OTHER, 1 << i) for i in range(3)},
    **{0xC7 + i: (_OTHER, 1 << i) for i in range(3)},
    **{0xCC + i: (_INTEGER, 1 << i % 4) for i in range(8)},
    **{0xD9 + i: (_TEXT, 1 << i) for i in range(3)},
    **{0xDC + i: (_LIST, 2 << i) for i in range(2)},
    **{0xDE + i: (_MAP, 2 << i) for i in range(2)},
}
_EXTENSIONS = range(0xC7, 0xCA)
_SIGNED_INTEGERS = range(0xD0, 0xD4)
_INVALID_SHAPE_MESSAGE = "not exactly one MessagePack list of maps"

Shape = dict | list | type


def read_records(stream: BinaryIO, record_type: pa.StructType) -> Iterator[dict]:
    """Stream records from exactly one list of maps, raising ``ValueError`` on reaching bad input.

    ``record_type`` may nest structs, lists, strings and 64-bit integers. A value of the wrong type
    becomes null, except in string fields, where its raw bytes are preserved as hex.
    """
    data = stream.read(READ_BYTES)
    shape = _shape_from_type(record_type)
    kind, remaining, position = _read_header(data, 0) if data else (_NIL, 0, 0)
    if kind != _LIST:
        raise ValueError(_INVALID_SHAPE_MESSAGE)
    while remaining:
        try:
            fields, end = _read(data, position, shape)
        except IndexError:
            end = len(data) + 1
        if end > len(data):
            if not (chunk := stream.read(max(READ_BYTES, len(data) - position))):
                raise ValueError("MessagePack data is cut off")
            data, position = data[position:] + chunk, 0
        elif fields is None:
            raise ValueError(_INVALID_SHAPE_MESSAGE)
        else:
            yield fields
            remaining, position = remaining - 1, end
    if position != len(data) or stream.read(1):
        raise ValueError(_INVALID_SHAPE_MESSAGE)


def _shape_from_type(data_type: pa.DataType) -> Shape:
    if pa.types.is_struct(data_type):
        return {
            field.name.encode(): (field.name, _shape_from_type(field.type))
            for field in data_type
        }
    if pa.types.is_list(data_type):
        return [_shape_from_type(data_type.value_type)]
    return int if pa.types.is_integer(data_type) else str


def _read(data: bytes, start: int, shape: Shape) -> tuple[object, int]:
    """Decode the value at ``start`` and return it with its end offset."""
    kind, number, position = _read_header(data, start)
    if kind == _MAP and type(shape) is dict:
        fields = {}
        for _ in range(number):
            kind, length, end = _read_header(data, position)
            if kind == _TEXT and (field := shape.get(data[end - length : end])):
                fields[field[0]], position = _read(data, end, field[1])
            else:
                position = _skip(data, position, 2)
        return fields, position
    if kind == _LIST and type(shape) is list:
        items = []
        for _ in range(number):
            item, position = _read(data, position, shape[0])
            items.append(item)
        return items, position
    if kind == _TEXT and shape is str and position <= len(data):
        return data[position - number : position].decode(), position
    if kind == _INTEGER and shape is int and number < 2**63:
        return number, position
    end = _skip(data, start, 1)
    return (
        f"msgpack:{data[start:end].hex()}" if shape is str and kind != _NIL else None
    ), end


def _skip(data: bytes, position: int, pending: int) -> int:
    """Skip ``pending`` values and return the end offset. Handles any depth without recursion."""
    while pending:
        if header := _SINGLE_BYTE_HEADERS.get(data[position]):
            kind, number, size = header
            position += size
        else:
            kind, number, position = _read_header(data, position)
        pending += kind * number - 1 if kind <= _MAP else -1
    return position


def _read_header(data: bytes, position: int) -> tuple[int, int, int]:
    """Return the kind, value or length, and end offset of a scalar or a list or map header."""
    byte = data[position]
    if header := _SINGLE_BYTE_HEADERS.get(byte):
        return header[0], header[1], position + header[2]
    if byte not in _MULTI_BYTE_HEADERS:
        raise ValueError(f"unknown MessagePack type {byte:#x}")
    kind, width = _MULTI_BYTE_HEADERS[byte]
    end = position + 1 + width
    number = int.from_bytes(data[position + 1 : end], signed=byte in _SIGNED_INTEGERS)
    return kind, number, end + number + (byte in _EXTENSIONS) if kind >= _TEXT else end
