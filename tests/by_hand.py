"""Slow, simple Python reference implementations of logic that SQL cannot express."""

import json
import re
import struct
from collections.abc import Iterable
from decimal import Decimal
from io import BytesIO

import pyarrow as pa
import pyarrow.parquet as pq

from fillscope.schemas import LIQUIDATION_KEYS, SOURCE_NAMES


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def replay_positions(fills: Iterable[dict]) -> tuple[list[tuple], list[tuple]]:
    """Replay fills in order and return the closed trades and the open positions."""
    events = sorted(
        (
            *(
                row["time"],
                row["tid"] is None,
                row["tid"] or 0,
                row["dir"].startswith("Close"),
            ),
            *(Decimal(row["sz"]), Decimal(row["closed_pnl"] or 0)),
            (row["user_address"], row["coin"]),
        )
        for row in fills
        if (row["dir"] or "").startswith(("Open", "Close"))
    )
    trades, positions = [], {}
    for time, _, _, is_close, size, pnl, key in events:
        open_size, opened_at = positions.pop(key, (0, None))
        if not is_close:
            positions[key] = (open_size + size, opened_at if open_size else time)
        elif opened_at is not None:
            trades.append((*key, time, time - opened_at, pnl))
            if open_size > size:
                positions[key] = (open_size - size, opened_at)
    return trades, [(*key, *position) for key, position in positions.items()]


def decompress(content: bytes) -> bytes:
    if not content:
        raise ValueError("no frame")
    return pa.CompressedInputStream(pa.BufferReader(content), "lz4").read()


def block_rows(text: str | None) -> list[dict] | None:
    """Parse a block into fills with the exchange's field names. Return None if it is malformed."""
    try:
        block = json.loads(text or "")
    except ValueError:
        return None
    events = block.get("events", []) if isinstance(block, dict) else None
    if not isinstance(events, list):
        return None
    if any(
        not isinstance(pair, list) or list(map(type, pair)) != [str, dict]
        for pair in events
    ):
        return None
    return [
        {**fill, "user": user, "block_time": block.get("block_time")}
        for user, fill in events
    ]


def parse_archive_rows(content: bytes) -> list[dict] | None:
    """Parse an archive into fills with the exchange's field names. Return None if unreadable."""
    try:
        lines = decompress(content).decode().split("\n")
    except (ValueError, OSError):
        return None
    blocks = [block_rows(line) for line in lines if line.strip()]
    return None if None in blocks else [row for rows in blocks for row in rows]


def conformed(row: dict) -> dict:
    """Map a row from the exchange's source schema to the fact table schema."""
    fill = {name: row.get(field) for name, field in SOURCE_NAMES.items()}
    if fill["liquidation"] is not None:
        details = {key: fill["liquidation"].get(key) for key in LIQUIDATION_KEYS}
        fill["liquidation"] = json.dumps(details, separators=(",", ":"))
    return fill


def is_amount(text: str | None) -> bool:
    return re.fullmatch(r"-?[0-9]{1,12}(\.[0-9]{1,8})?", text or "") is not None


def is_valid(fill: dict) -> bool:
    optional = (
        fill[name] for name in ("start_position", "closed_pnl", "fee", "builder_fee")
    )
    return (
        None not in (fill["time"], fill["user_address"], fill["coin"])
        and len(fill["side"] or "") == 1
        and is_amount(fill["px"])
        and is_amount(fill["sz"])
        and all(text is None or is_amount(text) for text in optional)
    )


def accepted_files(landing_rows: Iterable[dict]) -> dict[str, list[dict]]:
    """Return the conformed fills of each fully valid file, deduplicated and keyed by padded ID."""
    files = {}
    for row in landing_rows:
        files.setdefault(row["file_id"], []).append(conformed(row))
    deduplicated = {
        padded(file_id): files[file_id] for file_id in sorted(files, key=len)
    }
    return {
        file_id: fills
        for file_id, fills in deduplicated.items()
        if all(map(is_valid, fills))
    }


def padded(file_id: str) -> str:
    return re.sub(r"/(\d+)", lambda match: f"/{match[1]:0>2}", file_id)


def unpack_messagepack(data: bytes) -> object:
    """Decode one complete MessagePack value. Raises ``struct.error`` if it is truncated."""
    stream = BytesIO(data)
    number_formats = dict(zip(range(0xCA, 0xD4), "fdBHIQbhiq"))
    length_prefixed = {
        **{0xC4 + i: (bytes, fmt) for i, fmt in enumerate("BHI")},
        **{0xD9 + i: (str, fmt) for i, fmt in enumerate("BHI")},
        **{0xDC + i: (list, fmt) for i, fmt in enumerate("HI")},
        **{0xDE + i: (dict, fmt) for i, fmt in enumerate("HI")},
    }

    def read_scalar(fmt: str) -> object:
        return struct.unpack(f">{fmt}", stream.read(struct.calcsize(f">{fmt}")))[0]

    def read_collection(kind: type, size: int) -> object:
        if kind is list:
            return [read_value() for _ in range(size)]
        if kind is dict:
            return {read_value(): read_value() for _ in range(size)}
        return (
            read_scalar(f"{size}s").decode() if kind is str else read_scalar(f"{size}s")
        )

    def read_value() -> object:
        byte = read_scalar("B")
        if byte in number_formats:
            return read_scalar(number_formats[byte])
        if byte in length_prefixed:
            return read_collection(
                length_prefixed[byte][0], read_scalar(length_prefixed[byte][1])
            )
        for kind, first, last in (
            (dict, 0x80, 0x8F),
            (list, 0x90, 0x9F),
            (str, 0xA0, 0xBF),
        ):
            if first <= byte <= last:
                return read_collection(kind, byte - first)
        return {0xC0: None, 0xC2: False, 0xC3: True}.get(
            byte, byte if byte < 0x80 else byte - 256
        )

    return read_value()
