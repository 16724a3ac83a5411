"""Builders for small test inputs. All IDs, positions and messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripwright.schema import MESSAGE_KEYS, PING_FIELDS, TABLES

START = datetime(2024, 1, 1, 8, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "array<struct<lat:double,lon:double>>": pa.list_(
        pa.struct({"lat": pa.float64(), "lon": pa.float64()})
    ),
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def make_ping(
    event_id: str, bus_id: str, seconds: float = 0, /, **fields: object
) -> dict:
    """Build a valid ping at (0, 0) with no sensor readings, then apply `fields` as overrides."""
    required_fields = {
        "event_id": event_id,
        "dongle_id": f"dongle-{bus_id}",
        "driver_id": f"driver-{bus_id}",
        "bus_id": bus_id,
        "event_time": at(seconds).isoformat().replace("+00:00", "Z"),
        "lat": 0.0,
        "lon": 0.0,
        "event_type": "location",
    }
    return dict.fromkeys(PING_FIELDS) | required_fields | fields


def body(fields: dict) -> str:
    """Serialise a ping as the JSON message body that a dongle sends."""
    payload = json.dumps({MESSAGE_KEYS[name]: value for name, value in fields.items()})
    for constant in ("NaN", "Infinity", "-Infinity"):
        payload = payload.replace(f": {constant}", f': "{constant}"')
    return payload


def messages(
    *arrivals: tuple[float, dict | str | None], first_id: int = 1
) -> list[dict]:
    """Build queue messages from (arrival time in seconds, ping or raw body) pairs."""
    return [
        {
            "message_id": message_id,
            "queue_partition": message_id % 2,
            "queue_offset": message_id // 2,
            "queued_at": at(seconds),
            "body": body(payload) if isinstance(payload, dict) else payload,
        }
        for message_id, (seconds, payload) in enumerate(arrivals, first_id)
    ]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in TABLES[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of `table_name`. Missing fields default to null."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to `data_dir` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_stream_file(source_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Add one Parquet file with the schema of `table_name` to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )
