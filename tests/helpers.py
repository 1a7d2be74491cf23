"""Small hand-built inputs for tests."""

from __future__ import annotations

import datetime as dt

from triphase.schemas import BRONZE_READING

RAW_EXTRA = "delivered_at timestamp, object_key string, line_no int"


def raw_rows(spark, rows: list[dict]):
    """Raw reading rows: unspecified fields are NULL; delivery columns default from the time."""
    names = BRONZE_READING.fieldNames()
    out = []
    for i, r in enumerate(rows):
        d = r.get("delivered_at", dt.datetime(2024, 1, 15, 12, 0, 0))
        key = r.get("object_key", f"year={d:%Y}/month={d:%m}/day={d:%d}/hour={d:%H}/f.gz")
        out.append(tuple(r.get(n) for n in names) + (d, key, r.get("line_no", i + 1)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in BRONZE_READING.fields)
    return spark.createDataFrame(out, f"{schema}, {RAW_EXTRA}")


def iso(ts: dt.datetime, offset: str = "+00:00") -> str:
    return ts.strftime("%Y-%m-%dT%H:%M:%S.%f") + offset


def constant_device(device_id, start, samples, step_s, power, voltage_a):
    return [{"device_id": device_id, "measured_at": iso(start + dt.timedelta(seconds=k * step_s)),
             "threephase_active_power": power, "voltage_a": voltage_a, "power_factor_a": 0.9}
            for k in range(samples)]

