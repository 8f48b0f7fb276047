"""Builders for test input rows. All vehicles and readings are synthetic."""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from celldrift.sources.schemas import TABLE_SCHEMAS

NOON = datetime(2025, 7, 1, 12, tzinfo=UTC)
LAST_DAY = date(2025, 6, 29)

PACK_MODELS = [
    {"declare_type": "N1", "chemistry": "NCM", "capacity_ah": 100.0, "monitored": True},
    {"declare_type": "N2", "chemistry": "NCM", "capacity_ah": 0.0, "monitored": True},
    {"declare_type": "L1", "chemistry": "LFP", "capacity_ah": None, "monitored": False},
    {"declare_type": "L2", "chemistry": "LFP", "capacity_ah": 80.0, "monitored": True},
]

OCV_CURVES = [
    {"declare_type": "N1", "volts": [3.4, 3.6, 3.8, 4.0], "socs": [0, 30, 70, 100]},
    {"declare_type": "L1", "volts": [3.0005, 3.2, 3.3, 3.5], "socs": [2, 20, 90, 100]},
    {"declare_type": "L2", "volts": [3.25, 3.4], "socs": [0, 100]},
]


def write_tables(data_dir: Path, part: str = "0", **tables: Sequence[dict]) -> str:
    """Write one Parquet part file per table under ``data_dir``. Omitted columns are null."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        path = Path(data_dir, f"{name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), path / f"part-{part}.parquet"
        )
    return str(data_dir)


def make_rowkey(vin: str, sent_at: datetime) -> str:
    return vin.upper()[::-1] + np.base_repr(int(sent_at.timestamp()), 36)


def make_frame(vin: str, second: int, start: datetime = NOON, **overrides) -> dict:
    """Build a valid frame for a parked NCM vehicle, with a distinct reading for each ``second``."""
    sent_at = start + timedelta(seconds=second)
    row = {
        "rowkey": make_rowkey(vin, sent_at),
        "vin": vin,
        "sending_time": f"{sent_at:%Y-%m-%d %H:%M:%S}",
        "bir": float(second),
        "total_current": 0.0,
        "total_voltage": 350.0,
        "mileage": 1000.0,
        "charging_status": 3,
        "motor_voltage": "0.0",
        "vol_units": [3500] + [3700] * 95,
        "temp_units": [60, 61, 60, 60, 60, 60, 60, 64],
        "max_vofcells": 3.7,
        "min_vofcells": 3.0,
        "soc": 50,
        "car_type": "A",
        "pkg_type": "P_100Ah_1P96S",
        "declare_type": "N1",
        "pt": f"{sent_at:%Y%m%d}",
    } | overrides
    return {
        "cells": len(row["vol_units"] or []),
        "probes": len(row["temp_units"] or []),
    } | row


def _scale_value(value: float | None, factor: int, offset: int = 0) -> int | None:
    return None if value is None else round(value * factor) + offset


def _encode_protocol_values(row: dict) -> dict:
    return {
        "bir": _scale_value(row["bir"], 1),
        "total_current": _scale_value(row["total_current"], 10, 10000),
        "total_voltage": _scale_value(row["total_voltage"], 10),
        "mileage": _scale_value(row["mileage"], 10),
        "charging_status": row["charging_status"],
    }


def as_raw(row: dict) -> dict:
    """Convert a frame to the raw landing format, in protocol units."""
    string_fields = {
        name: "FFFF" if n is None else str(n)
        for name, n in _encode_protocol_values(row).items()
    }
    voltage_extremes = {
        name: _scale_value(row[name], 1000) for name in ("max_vofcells", "min_vofcells")
    }
    return row | string_fields | voltage_extremes


def as_record(row: dict, **fields) -> dict:
    """Convert a frame to a row-store record with a row key and JSON payload."""
    payload = _encode_protocol_values(row) | {
        "Vin": row["vin"],
        "sendingTime": row["sending_time"],
        "SOC": row["soc"],
        "pbpv_data": [{"units": row["vol_units"], "cells": row["cells"]}],
        "pbpt_data": [{"units": row["temp_units"], "totalPBProbes": row["probes"]}],
        "driveMotorData": {"dataList": [{"drivingMotorVoltage": 3500}]},
    }
    return {"rowkey": row["rowkey"], "json_text": json.dumps(payload | fields)}


def make_driving_records(
    vin: str,
    milliohms: Sequence[float],
    intervals_s: Sequence[int],
    start: datetime = NOON,
) -> list[dict]:
    """Build records with the given intervals and cell resistances, alternating between 0 and 40 A."""
    records = []
    for index, second in enumerate(itertools.accumulate(intervals_s, initial=0)):
        current = 40.0 * (index % 2)
        voltages = [3800 - round(current * resistance) for resistance in milliohms]
        voltages[0] += start.day
        records.append(
            as_record(
                make_frame(
                    vin, second, start, total_current=current, vol_units=voltages
                )
            )
        )
    return records


def make_history_row(vin: str, age_days: int, **columns) -> dict:
    """Build a SOC or temperature history row dated ``age_days`` days before ``LAST_DAY``."""
    day = LAST_DAY - timedelta(days=age_days)
    return {
        "vin": vin,
        "stat_date": day.isoformat(),
        "num": 1,
        "pt": f"{day:%Y%m%d}",
    } | columns


def make_cell_history(
    vin: str,
    values: Sequence[float],
    ages: Sequence[int] | None = None,
    mileages: Sequence[float | None] | None = None,
) -> list[dict]:
    """Build daily SOC history rows with ``values`` as the first cell's deviations.

    By default, the rows cover consecutive days ending on ``LAST_DAY`` and are 600 km apart.
    """
    ages = ages or range(len(values) - 1, -1, -1)
    mileages = mileages or [10000.0 + 600 * index for index in range(len(values))]
    return [
        make_history_row(
            vin, age, end_mileage=mileage, delta_soc=[value, 0.0], car_type="A"
        )
        for value, age, mileage in zip(values, ages, mileages, strict=True)
    ]
