"""Builders of landed-payload rows for tests. All bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc
LANDING = "payload_id BIGINT, zone STRING, fetched_at TIMESTAMP, landed_at TIMESTAMP, body STRING"


def body(unix_seconds, series: dict | list | None = None, raw: str | None = None) -> str:
    """A feed document; ``series`` maps names to data arrays (or is a list of pairs)."""
    if raw is not None:
        return raw
    items = series.items() if isinstance(series, dict) else (series or [])
    doc = {
        "unix_seconds": list(unix_seconds),
        "production_types": [{"name": n, "data": d} for n, d in items],
        "deprecated": False,
    }
    return json.dumps(doc)


def row(pid: int, zone: str, fetched: dt.datetime, text: str, landed: dt.datetime | None = None):
    return (pid, zone, fetched, landed or fetched + dt.timedelta(seconds=10), text)


def ts(day: int, hour: int = 0, month: int = 1) -> int:
    return int(dt.datetime(2024, month, day, hour, tzinfo=UTC).timestamp())


def at(day: int, hour: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, tzinfo=UTC)
