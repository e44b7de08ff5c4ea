"""Builders for small test inputs. All wallets, coins, hashes and files are synthetic."""

import json
import random
import struct
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fillscope.functions.frames import arrow_schema
from fillscope.functions.times import DAY_MS, HOUR_MS
from fillscope.schemas import FILL_COLUMNS, SOURCE_NAMES, TABLE_SCHEMAS

# 2025-08-01 00:00 UTC.
START = 1_754_006_400_000


def at(day: int = 0, hour: int = 0, ms: int = 0) -> int:
    """Return the epoch milliseconds at the given offset from :data:`START`."""
    return START + day * DAY_MS + hour * HOUR_MS + ms


def fill(user: str = "ann", **changes) -> dict:
    """Build a valid fact table row with a notional of 100, then apply ``changes``."""
    required = {
        "time": START,
        "user_address": user,
        "coin": "AAA",
        "px": "100",
        "sz": "1",
    }
    return {**dict.fromkeys(FILL_COLUMNS), **required, "side": "B", **changes}


def notional(value: int | str) -> dict:
    """Build a struct value for a notional column."""
    return {"trillions": 0, "rest": Decimal(value)}


def smart_trader_fills(user: str) -> list[dict]:
    """Build two historical fills, in a dedicated coin, that classify the trader as smart."""
    return [
        fill(user, coin="OLD", time=at(-90), closed_pnl="90000000"),
        fill(user, coin="OLD", time=at(-89), closed_pnl="80000000"),
    ]


def landing_row(file_id: str, user: str = "ann", **changes) -> dict:
    """Build a :func:`fill` as a landing file row, with the exchange's field names."""
    row = fill(user, **changes)
    return {
        "file_id": file_id,
        **{SOURCE_NAMES[name]: value for name, value in row.items()},
    }


def event(user: str = "ann", **changes) -> list:
    """Build a :func:`fill` as a ``[user, fields]`` block event."""
    fields = landing_row("", user, **changes)
    non_null = {key: value for key, value in fields.items() if value is not None}
    return [
        user,
        {
            key: value
            for key, value in non_null.items()
            if key not in ("file_id", "user")
        },
    ]


def block(*events: list, **header) -> str:
    """Serialize a block as JSON, for use as an archive file line or a live feed payload."""
    return json.dumps(
        {"block_time": "T", "block_number": 1, "events": list(events), **header}
    )


def lz4_frame(data: bytes) -> bytes:
    return pa.compress(data, "lz4", asbytes=True)


def archive_file(name: str, *lines: str) -> dict:
    return {
        "object_key": f"fills/hourly/{name}",
        "content": lz4_frame("\n".join(lines).encode()),
    }


def packed(value: object) -> bytes:
    """Serialize to MessagePack using the widest encodings. Bytes are treated as already encoded."""
    match value:
        case bytes():
            return value
        case None | bool():
            return {None: b"\xc0", False: b"\xc2", True: b"\xc3"}[value]
        case int():
            return struct.pack(">Bq", 0xD3, value)
        case float():
            return struct.pack(">Bd", 0xCB, value)
        case str():
            return struct.pack(">BI", 0xDB, len(value.encode())) + value.encode()
        case list():
            return struct.pack(">BI", 0xDD, len(value)) + b"".join(map(packed, value))
    entries = b"".join(packed(key) + packed(item) for key, item in value.items())
    return struct.pack(">BI", 0xDF, len(value)) + entries


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), arrow_schema(TABLE_SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Missing keys become nulls."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_files(root: Path, contents: dict[str, bytes]) -> str:
    """Write files with the given relative paths and contents under ``root``."""
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def parquet_file(*rows: dict, **options) -> bytes:
    """Serialize landing rows to Parquet with an inferred schema. Unset columns are null-typed."""
    buffer = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_pylist(list(rows)).drop_columns("file_id"), buffer, **options
    )
    return buffer.getvalue().to_pybytes()


def write_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a data folder with the given tables. All other tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def edge_case_fills(count: int = 3_000, seed: int = 7) -> list[dict]:
    """Generate random fills that cover edge cases.

    Includes nulls, ties, zero sizes, duplicates, skew to one wallet and all four trader classes.
    """
    rng = random.Random(seed)
    directions = ["Open Long", "Open Short", "Close Long", "Close Short"] * 3
    directions += ["Long > Short", "open long", "Open Long ", "Closed", "Buy", "", None]
    liquidations = [
        '{"liquidatedUser":"x","markPx":"1.50","method":"market"}',
        "",
        '{"meth',
    ]
    liquidations += [
        '"{""method"":""backstop""}"',
        '{"method":"market"} x',
        '{"Method":"m"}',
    ]

    def value_or_null(value: object, probability: float = 0.9) -> object:
        return value if rng.random() < probability else None

    def generate_fill() -> dict:
        wallet_id = 0 if rng.random() < 0.33 else rng.randrange(1, 45)
        scale = (0.01, 1, 40, 3_000)[wallet_id % 4]
        return fill(
            f"wallet-{wallet_id}",
            time=at(
                rng.randrange(25 if wallet_id < 35 else 4),
                rng.randrange(3),
                rng.randrange(2),
            ),
            coin=rng.choice(["AAA", "AAA", "aaa", "AAA ", "@7", "É/USD"]),
            px=rng.choice(["250", "250.00", "251.12345678"]),
            sz=rng.choice(
                [
                    "0",
                    "1",
                    "2.5",
                    "0.00000001",
                    str(3_000 * (wallet_id % 6) ** 3 // 100),
                ]
            ),
            side=rng.choice("AB"),
            dir=rng.choice(directions),
            start_position=value_or_null(rng.choice(["0", "-0.0", "-12.5", "7"])),
            closed_pnl=value_or_null(
                f"{rng.choice([0, -3, 1, 4 + wallet_id % 9]) * scale * 1.37:.4f}"
            ),
            fee=value_or_null(rng.choice(["0.37", "-0.02", "4"])),
            crossed=value_or_null(rng.random() < (0.05 if wallet_id % 4 == 0 else 0.6)),
            hash=value_or_null(rng.choice(["0x00000000aa", "0xabc"])),
            oid=value_or_null(rng.randrange(2)),
            tid=value_or_null(rng.randrange(count // 2) * (rng.random() < 0.8)),
            twap_id=value_or_null(1, 0.1),
            builder=rng.choice([None, None, "direct", "", "front"]),
            builder_fee=value_or_null("0.11", 0.2),
            liquidation=value_or_null(
                rng.choice(liquidations), 0.4 if wallet_id % 11 == 5 else 0.02
            ),
        )

    rows = [generate_fill() for _ in range(count)]
    rows += rng.choices(rows, k=count // 10) + [fill("idle", sz="0")]
    rng.shuffle(rows)
    return rows
