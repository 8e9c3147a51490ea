"""Helpers for building small Parquet input tables."""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from afterclick.sources.schemas import REGIONS

_TEXT = pa.string()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_CONVERSION_TYPE = pa.struct(
    {
        "floodlightConfigurationId": _TEXT,
        "floodlightActivityId": _TEXT,
        "quantity": pa.int32(),
    }
)
_REGIONAL_SCHEMA = {
    "user_id": _TEXT,
    "floodlightActivity": _TEXT,
    "conversionTimestamp": _INSTANT,
    "conversionVisitExternalClickId": _TEXT,
    "floodlightEventRequestString": _TEXT,
    "conversionDate": pa.date32(),
    "conversionId": _LONG,
    "campaignId": _LONG,
    "deviceSegment": _TEXT,
    "loadedAt": _INSTANT,
    "undeclaredColumn": _TEXT,
}
_OTHER_TABLE_SCHEMAS = {
    "exported_conversions": {
        "gclid": _TEXT,
        "timestampMicros": _LONG,
        "partition_day": _TEXT,
    },
    "reported_users": {"user_id": _TEXT, "partition_day": _TEXT},
    "outbound_lines": {
        "line_id": _LONG,
        "file_name": _TEXT,
        "line": _TEXT,
        "landed_at": _INSTANT,
    },
    "upload_profiles": {
        "api": _TEXT,
        "env": _TEXT,
        "cmAccountId": _TEXT,
        "cmConfig": pa.struct({"idType": _TEXT, "conversion": _CONVERSION_TYPE}),
    },
    "run_triggers": {
        "message_id": _LONG,
        "published_at": _INSTANT,
        "timezone": _TEXT,
        "partitionDay": _TEXT,
    },
    "events": {"user_id": _LONG, "ts": pa.timestamp("us"), "event_type": _TEXT},
}


class Event(NamedTuple):
    """A row in a regional conversions table. Timestamps are epoch microseconds."""

    user: str | None
    activity: str | None
    at: int | None
    click: str | None = None
    request: str | None = None
    dated: date | None = date(2024, 1, 1)
    event_id: int | None = None
    campaign: int | None = None
    device: str | None = None
    loaded: int | None = None
    region: str = "na"


def us(timestamp: str) -> int:
    """Convert a UTC timestamp such as ``2024-04-10 06:00`` to epoch microseconds."""
    return (datetime.fromisoformat(timestamp) - datetime(1970, 1, 1)) // timedelta(
        microseconds=1
    )


def write_tables(
    data_dir: Path | str,
    regional_events: Iterable[Event] = (),
    **other_tables: Iterable[tuple],
) -> str:
    """Append one file to every input table in ``data_dir``. Repeated calls simulate incremental loads."""
    regional_events = list(regional_events)
    for region in REGIONS:
        rows = (event for event in regional_events if event.region == region)
        _add_file(
            Path(data_dir) / f"conversions_{region}.parquet", _REGIONAL_SCHEMA, rows
        )
    for table_name, schema in _OTHER_TABLE_SCHEMAS.items():
        _add_file(
            Path(data_dir) / f"{table_name}.parquet",
            schema,
            other_tables.pop(table_name, ()),
        )
    assert not other_tables
    return str(data_dir)


def _add_file(
    table_dir: Path, schema: dict[str, pa.DataType], rows: Iterable[tuple]
) -> None:
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"load-{file_index:03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        ),
        file_path,
    )
    # The file stream source orders files by modification time, so offset it to avoid ties between rapid writes.
    os.utime(file_path, (0, file_path.stat().st_mtime + file_index))
