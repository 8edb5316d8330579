"""Small input tables written by tests (all rows are made up for the tests)."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

READINGS = pa.schema([
    ("reading_id", pa.int64()), ("series_key", pa.string()), ("ts", pa.int64()), ("value", pa.float64()),
    ("label", pa.float64()), ("arrived_at", pa.timestamp("us", tz="UTC")),
])
SENSORS = pa.schema([
    ("series_key", pa.string()), ("site_id", pa.int64()), ("quantity", pa.string()), ("unit", pa.string()),
    ("interval_ms", pa.int64()), ("role", pa.string()), ("installed_at", pa.timestamp("us", tz="UTC")),
])
START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def write_readings(folder: str, series: dict[str, list[float]], labels: dict[str, list[float]] | None = None,
                   step_ms: int = 60_000) -> None:
    """One reading per value, one minute apart, in reverse order to test ordering."""
    rows, rid = [], 0
    for key, values in series.items():
        for i, v in enumerate(values):
            rid += 1
            label = (labels or {}).get(key, [None] * len(values))[i]
            rows.append((rid, key, i * step_ms, float(v), label, START + timedelta(minutes=i + 1)))
    rows.reverse()
    cols = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, READINGS)], schema=READINGS)
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, "readings.parquet"))


def write_sensors(folder: str, sites: dict[str, tuple[int, str]]) -> None:
    rows = [(k, s, k.split(".")[-1], None, 60_000, role, START) for k, (s, role) in sites.items()]
    cols = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, SENSORS)], schema=SENSORS)
    pq.write_table(table, os.path.join(folder, "sensors.parquet"))
