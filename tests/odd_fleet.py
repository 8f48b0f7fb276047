"""A small, seeded fleet dataset of edge cases. All data, including malformed JSON, is synthetic.

Values are drawn from small sets near the jobs' thresholds, so ties, duplicates and exact boundary
values are common.
"""

from __future__ import annotations

from datetime import timedelta
from random import Random

from tests import rows
from tests.rows import NOON

VINS = [f"TESTVEHICLE{number:06d}" for number in range(60)]
CAR_TYPES = ["A", "A", "", None, "车型 B/1"]
PACK_TYPES = [
    "P_100Ah_1P96S",
    "X_20Ah_9Ah_2P97s",
    "P_100Ah_2PS",
    "P_50Ah_P9x",
    "96",
    "TBD",
    None,
]

FRAME_FAULTS = [
    {"sending_time": None},
    {"sending_time": "2025-02-30 10:00:00"},
    {"sending_time": "2025-07-01 24:00:00"},
    {"sending_time": "2025-07-01 10:00:00\n"},
    {"sending_time": "2025-7-1 10:00:00"},
    {"sending_time": "2035-01-01 00:00:00"},
    {"sending_time": "2025-07-01 23:57:00"},
    {"pt": "20250708"},
    {"pt": "20250709"},
    {"total_voltage": 0.0},
    {"total_voltage": None},
    {"total_current": None},
    {"total_current": 2.1},
    {"charging_status": 255},
    {"mileage": None},
    {"mileage": 0.0},
    {"bir": None, "motor_voltage": None},
    {"vol_units": None},
    {"vol_units": [], "cells": 0},
    {"vol_units": [3300] * 96, "cells": 96},
    {"vol_units": [3300] * 95 + [None], "cells": 96},
    {"vol_units": [2500] * 49 + [4400] * 48, "cells": 97},
    {"vol_units": [2499] * 48 + [65535] * 48, "cells": 96},
    {"vol_units": [3290, 3310] * 70, "cells": 140},
    {"cells": None},
    {"temp_units": None},
    {"temp_units": [], "probes": 0},
    {"temp_units": [70] + [60] * 7},
    {"temp_units": [0] + [60, 61] * 3 + [None]},
    {"temp_units": [1, 125, 60] * 11, "probes": 33},
    {"min_vofcells": 0.5},
    {"max_vofcells": None},
    {"soc": None},
    {"declare_type": None},
    {"declare_type": "N2"},
    {"car_type": "Other"},
]


def _with_duplicates(rng: Random, table: list[dict]) -> list[dict]:
    table = table + rng.choices(table, k=len(table) // 15) + [rng.choice(table)] * 20
    rng.shuffle(table)
    return table


def _make_frames(rng: Random) -> list[dict]:
    """Generate rest and driving periods for each vehicle, including some that span midnight."""
    frames = []
    packs = [
        ("N1", 3700),
        ("N1", 3395),
        ("N1", 2400),
        ("N2", 4510),
        ("L1", 3250),
        ("L2", 3260),
    ]
    for vin, (model, base_mv) in zip(
        VINS, [*packs, ("L1", 1990), ("Unlisted", 3600), ("N1", 3990)]
    ):
        car_type = rng.choice(CAR_TYPES)
        for start in (NOON - timedelta(days=2), NOON + timedelta(hours=11, minutes=55)):
            second = 0
            for index in range(70):
                second += rng.choices([10, 1, 11, 45], [30, 3, 1, 1])[0]
                currents = (
                    [0.0, -0.0, 2.0, -2.0]
                    if index % 20 < 15
                    else [-30.0, 10.0, 20.0, 50.0]
                )
                row = rows.make_frame(
                    vin,
                    second,
                    start,
                    bir=1.0,
                    total_current=rng.choice(currents),
                    mileage=1000.0 + index // 20,
                    vol_units=[
                        base_mv + rng.randint(0, 3) - 5 * (index % 2) for _ in range(95)
                    ]
                    + [base_mv - rng.choice([7, 90])],
                    temp_units=[rng.randint(58, 63) for _ in range(8)],
                    soc=rng.choice([10, 20, 50, 60, 255]),
                    car_type=car_type,
                    declare_type=model,
                )
                if index and rng.random() < 0.08:
                    row |= {
                        name: frames[-1][name]
                        for name in ("vol_units", "cells", "mileage")
                    }
                    row["total_current"] = frames[-1]["total_current"] or -0.0
                if rng.random() < 0.12:
                    row |= rng.choice(FRAME_FAULTS)
                frames.append(row)
    bimodal_voltages = [[2500] * 96, [4500] * 96] * 10
    frames += [
        rows.make_frame(VINS[9], 10 * i, vol_units=mv)
        for i, mv in enumerate(bimodal_voltages)
    ]
    for start, mv in [(0, 3900), (900, 3700), (1800, 3699), (2700, 3950)]:
        frames += [
            rows.make_frame(
                VINS[11], start + second, vol_units=[mv] * 94 + [2 * mv - 3950, 3300]
            )
            for second in range(0, 50, 10)
        ]
    frames += [
        rows.make_frame(VINS[10], 10 * i) | fault
        for i, fault in enumerate(FRAME_FAULTS)
    ]
    return frames


def _make_records(rng: Random) -> list[dict]:
    """Generate urban driving records with enough current steps for vehicle-days to qualify."""
    multi_pack_fields = {
        "pbpv_data": [
            {"units": [3600, None], "cells": 2},
            {"units": [1], "cells": "1"},
            None,
        ],
        "pbpt_data": [
            {"units": [60, 61, 62]},
            {"units": "cut", "totalPBProbes": 1},
            None,
            {},
        ],
        "totalPBProbes": 3,
    }
    edge_case_fields = [
        {"SOC": "n/a"},
        {"Vin": 7},
        {"Vin": ""},
        {"mileage": 1.5},
        {"pbpt_data": []},
    ]
    records = []
    for vin, day in [(VINS[0], 0), (VINS[0], 1), (VINS[1], 0), (VINS[5], 0)]:
        second, start = 0, NOON + timedelta(days=day)
        milliohms = [0.5, 0.55, 0.45, 0.9, 0.5]
        for index in range(420):
            second += rng.choice([10, 11])
            current = 40.0 * (index % 2) + rng.choice([0.0, 10.0, 20.1, 30.0])
            cell_count = rng.choices([5, 4, 119], [60, 1, 1])[0]
            voltage_drops = (
                round(current * milliohms[cell % 5]) for cell in range(cell_count)
            )
            voltages = [3800 - drop + rng.randint(-6, 6) for drop in voltage_drops]
            row = rows.make_frame(
                vin, second, start, bir=1.0, total_current=current, vol_units=voltages
            )
            if rng.random() < 0.05:
                row |= rng.choice(FRAME_FAULTS)
            fields = (
                rng.choice([multi_pack_fields, *edge_case_fields])
                if rng.random() < 0.04
                else {}
            )
            record = rows.as_record(row, **fields)
            if rng.random() < 0.03:
                text = record["json_text"]
                malformed_payloads = [
                    None,
                    "",
                    "PING",
                    "[]",
                    text[:-1],
                    text[:90],
                    text + "}",
                    f"[{text}]",
                ]
                record["json_text"] = rng.choice(malformed_payloads)
            records.append(record)
    return records


def _random_walk(rng: Random, steps: int) -> list[float]:
    """Generate deviations with plateaus, trends, jumps and drops, in steps that are exact as floats."""
    value = rng.choice([0.5, 1.0, 2.75, 3.0, 5.0, 9.0])
    slope = 0.0
    values = []
    for _ in range(steps):
        if rng.random() < 0.15:
            slope = rng.choice([0.0, 0.0, 0.25, 0.5, 2.0])
        value = max(
            0.0, value + slope + rng.choices([0.0, 3.0, -4.0, 11.0], [40, 2, 1, 1])[0]
        )
        values.append(value)
    return values


def _make_histories(rng: Random) -> tuple[list[dict], list[dict]]:
    candidate_ages = [*range(0, 12), *range(13, 44, 3), 44, 45, *range(59, 130, 5)]
    soc_rows, temp_rows = [], []
    for vin in VINS:
        ages = sorted(
            rng.sample(candidate_ages, rng.choice([1, 3, 6, 12, 25, 35])), reverse=True
        )
        if rng.random() < 0.15:
            ages = sorted(rng.sample(range(12), 6), reverse=True)
        drift_series = [
            _random_walk(rng, len(ages)) for _ in range(rng.choice([0, 1, 2, 4, 6]))
        ]
        mileage = rng.choice([0.0, 40.0, 2900.0, 9990.0])
        car_type = rng.choice(["A", None])
        for index, age in enumerate(ages):
            mileage += rng.choice([0.0, 0.04, 25.0, 49.9, 50.0, 450.05])
            values = [
                0.5,
                *(series[index] for series in drift_series),
                *[0.5] * rng.choice([1, 14]),
            ]
            values = [None if rng.random() < 0.04 else value for value in values]
            values = rng.choices([values, None, [], [None]], [40, 1, 1, 1])[0]
            reported_mileage = rng.choices([mileage, None, 0.0], [20, 1, 1])[0]
            row = rows.make_history_row(
                vin, age, start_mileage=reported_mileage, end_mileage=reported_mileage
            )
            row_car_type = rng.choice(CAR_TYPES) if age == 0 else car_type
            soc_rows.append(row | {"delta_soc": values, "car_type": row_car_type})
            probes = {
                f"avg{i + 1}": v and v * (-1) ** i for i, v in enumerate(values or [])
            }
            temp_rows.append(row | probes)
    return soc_rows, [
        row for row in temp_rows if row["vin"] != VINS[3] and row["pt"] < "20250629"
    ]


def _make_vehicle_tables(rng: Random) -> dict[str, list[dict]]:
    vehicle_info = [
        {
            "vin": vin,
            "car_type": rng.choice(CAR_TYPES),
            "declare_type": "N1" if index < 2 else rng.choice([" N1", "L1", None]),
            "pkg_type": PACK_TYPES[index % len(PACK_TYPES)],
            "pack_code": rng.choice(["K1", "K1", "K2", None]),
            "pt": pt,
        }
        for index, vin in enumerate(VINS)
        for pt in ("20250301", "20250401", "20250517", "20250620")
        if index < 2 or rng.random() < 0.85
    ]
    locations = [
        {
            "vin": vin,
            "province": rng.choice(["北", "É", None]),
            "city": rng.choice(["市", None]),
        }
        | {"pt": pt}
        for vin in VINS
        for pt in ("20250622", "20250629", "20250706")
        if rng.random() < 0.8
    ]
    inspections = [
        {
            "inspection_id": inspection_id,
            "vin": rng.choice([*VINS, "UNKNOWN"]),
            "inspected_on": rng.choice(["2025-06-29", "2025-06-30", "2025-07-20"]),
            "fault_found": rng.choice([0, 0, 1, None]),
        }
        for inspection_id in range(80)
    ]
    return {
        "vehicle_info": _with_duplicates(rng, vehicle_info),
        "vehicle_locations": _with_duplicates(rng, locations),
        "inspections": inspections,
    }


def _make_scan_requests() -> list[dict]:
    time_ranges = [
        ("2025-07-01 12:00:10", "2025-07-01 12:05:00"),
        ("2025-07-01 13:00:00", "2025-07-02 12:02:00"),
        ("2025-07-02 00:00:00", "2025-07-01 00:00:00"),
        ("1970-01-01 00:00:05", "2025-07-01 12:01:00"),
        ("1970-01-01 00:00:28", "1970-01-01 00:00:29"),
        ("1969-12-31 00:00:00", "2025-07-01 12:01:00"),
        ("2025-07-01 00:00:00", "2040-01-01 00:00:00"),
        ("2025-07-01 00:00:00", None),
    ]
    vins = [
        VINS[0],
        VINS[1].lower(),
        f" {VINS[0]}",
        f"{VINS[0]} ",
        VINS[0][1:],
        "",
        None,
    ]
    requests = [(vin, start, stop) for vin in vins for start, stop in time_ranges]
    # This VIN is missing its first letter, so the timestamp digits take that position in the row key.
    requests.append((VINS[1][1:], "2025-07-01 00:00:00", "2028-01-01 00:00:00"))
    columns = ("request_id", "vin", "start_time", "stop_time")
    return [
        dict(zip(columns, (request_id, *request)))
        for request_id, request in enumerate(requests)
    ]


def _make_model_ranges() -> list[dict]:
    ranges = [
        ("N1", "resistance", 0.4, 0.5, False, True),
        ("N1", "resistance", 0.52, 0.7, True, False),
        ("L1", "soc", 10, 20, False, True),
        ("L1", "soc", 15, 60, True, False),
        ("L1", "voltage", 3243, 3250, True, False),
        ("L1", "voltage", 3250, 3300, True, True),
    ]
    columns = ("declare_type", "kind", "lo", "hi", "lo_incl", "hi_incl")
    return [dict(zip(columns, values)) for values in ranges]


def build_tables(seed: int) -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(seed)
    frames = _with_duplicates(rng, _make_frames(rng))
    soc_rows, temp_rows = _make_histories(rng)
    return _make_vehicle_tables(rng) | {
        "frames": frames,
        "raw_frames": [rows.as_raw(row) for row in frames],
        "frame_records": _make_records(rng),
        "soc_history": _with_duplicates(rng, soc_rows),
        "temp_history": _with_duplicates(rng, temp_rows),
        "scan_requests": _make_scan_requests(),
        "pack_models": rows.PACK_MODELS,
        "ocv_curves": rows.OCV_CURVES,
        "model_ranges": _make_model_ranges(),
    }
