"""Helpers for building small input tables. All rows are synthetic test data."""

import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from tickloom.sources.schemas import TABLES


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def local_datetime(text: str) -> datetime:
    """Parse an ISO 8601 string as a naive local datetime."""
    return datetime.fromisoformat(text)


def bitcoin_row(
    at: str, usd: float | None, exchange: str | None = "A", **overrides
) -> dict:
    """Build a raw bitcoin row with UTC load time `at`."""
    return {"usd": usd, "create_at_bi": utc(at), "exchange": exchange} | overrides


def quote(at: str, price: float | None, symbol: str | None = "A", **overrides) -> dict:
    """Build a raw USD gold row, using `at` (UTC) as the quote time and default load time."""
    timestamps = {"timestamp": int(utc(at).timestamp()), "create_at_bi": utc(at)}
    return (
        timestamps
        | {"price": price, "symbol": symbol, "metal": "XAU", "currency": "USD"}
        | overrides
    )


def response_row(
    response_id: int,
    feed: str,
    body,
    status: int | None = 200,
    at: str = "2024-03-05 01:05",
    **overrides,
) -> dict:
    """Build a raw API response row, serializing a dict body as JSON."""
    body_text = json.dumps(body) if isinstance(body, dict) else body
    timestamps = {
        "fetched_at": utc(at),
        "logical_time": utc(at).replace(minute=0, second=0, microsecond=0),
    }
    return (
        {"response_id": response_id, "feed": feed, "status": status, "body": body_text}
        | timestamps
        | overrides
    )


def append_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in `base_dir` and return that path for use as `data_dir`."""
    for table_name, rows in tables.items():
        table_dir = base_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        staging_path = part_path.with_name(f"_{part_path.name}")
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])),
            staging_path,
        )
        staging_path.rename(part_path)
    return str(base_dir)
