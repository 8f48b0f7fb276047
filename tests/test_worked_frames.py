"""Test the frame and record jobs on small inputs with hand-computed expected results."""

from datetime import date, timedelta

import numpy as np
import pytest

from celldrift.plans import (
    alarms,
    coverage,
    daily,
    fleet,
    ingest,
    quality,
    resistance,
    rests,
    voltages,
)
from tests import rows
from tests.compare import list_data_files, collect_sorted, same_value
from tests.rows import NOON, as_record, make_driving_records, make_frame, write_tables

DAY = NOON.date()


@pytest.fixture
def tables(tmp_path):
    columns = ("declare_type", "kind", "lo", "hi", "lo_incl", "hi_incl")
    ranges = [
        ("N1", "resistance", 0.3, 0.9, False, False),
        ("L2", "soc", 10, 20, False, True),
        ("L2", "soc", 15, 30, True, False),
        ("L2", "voltage", 3250, 3310, True, False),
    ]
    model_tables = {
        "pack_models": rows.PACK_MODELS,
        "ocv_curves": rows.OCV_CURVES,
        "model_ranges": [dict(zip(columns, values)) for values in ranges],
    }
    return lambda **extra_tables: write_tables(tmp_path, **model_tables, **extra_tables)


def make_frame_variants(*overrides: dict, vin: str = "A") -> list[dict]:
    """Build one frame per set of overrides, ten seconds apart, plus a duplicate of the first."""
    frames = [
        make_frame(vin, 10 * step, **override)
        for step, override in enumerate(overrides)
    ]
    return frames + frames[:1]


def collect_ordered_by_rowkey(df, *columns: str) -> list[tuple]:
    return [row[1:] for row in collect_sorted(df, "rowkey", *columns)]


def test_quarantine_reason_is_first_failed_rule(spark, tables, tmp_path):
    cases = [
        (None, {"vol_units": [2500, 4400], "temp_units": [1, 125, 1]}),
        (None, {"vol_units": [1500, 3700], "declare_type": "L1"}),
        ("time", {"sending_time": "2025-06-31 12:00:00", "total_voltage": 0.0}),
        ("pack_voltage", {"total_voltage": None, "cells": 1}),
        ("cell_count", {"cells": 95, "probes": 1}),
        ("probe_count", {"probes": None, "vol_units": [1, 2]}),
        ("cell_range", {"vol_units": [2499, 3000], "declare_type": "unknown"}),
        ("cell_range", {"vol_units": [3000, 3701], "declare_type": "L1"}),
        ("cells_equal", {"vol_units": [3000, 3000], "temp_units": [0]}),
        ("probe_range", {"temp_units": [60, 60, 126]}),
        ("probes_equal", {"temp_units": [61, 60, 60]}),
    ]
    data_dir = tables(frames=make_frame_variants(*(override for _, override in cases)))
    validated_df = quality.valid_frames(spark, data_dir, f"{tmp_path}/out")
    assert collect_ordered_by_rowkey(validated_df, "reason") == [
        (reason,) for reason, _ in cases
    ]
    row_counts = [
        spark.read.parquet(str(table)).count() for table in (tmp_path / "out").iterdir()
    ]
    assert sorted(row_counts) == [2, 9]


def test_daily_frame_counts_account_for_every_row(spark, tables):
    times = [
        "2025-07-01 23:59:59",
        "2025-06-30 23:59:59",
        "2025-07-02 00:00:00",
        "noon",
        None,
    ]
    frames = make_frame_variants(*({"sending_time": time} for time in times))
    frames.append(make_frame("B", 0, car_type=None, sending_time=None))
    assert collect_sorted(quality.frames_by_day(spark, tables(frames=frames))) == [
        ("20250701", "A", 6, 1, 1, 1, 1, 2, 1),
        ("20250701", None, 1, 0, 0, 0, 0, 1, 0),
    ]


def test_curve_lookup_converts_voltages_to_soc(spark, tables):
    cells = {"vol_units": [3300, 3600, None, 3650, 4100]}
    data_dir = tables(
        frames=make_frame_variants(
            cells, cells | {"declare_type": "N2"}, {"vol_units": [None]}
        )
    )
    assert same_value(
        collect_ordered_by_rowkey(
            voltages.curve_lookup(spark, data_dir),
            "has_curve",
            "cell_soc",
            "median_soc",
        ),
        [(True, [0, 30, None, 40, 100], 35), (False, [999, 999, None, 999, 999], 999)],
    )


def test_range_filters_respect_bounds_and_keep_models_without_ranges(spark, tables):
    readings = [
        (10, [3250]),
        (20, [3310]),
        (29, [3249, None, 3300]),
        (30, []),
        (None, None),
    ]
    overrides = [
        {"declare_type": "L2", "soc": soc, "vol_units": mv} for soc, mv in readings
    ]
    data_dir = tables(frames=make_frame_variants(*overrides, {"soc": None}))
    filtered_df = voltages.soc_range_filter(spark, data_dir)
    assert collect_ordered_by_rowkey(filtered_df, "soc", "window_lo") == [
        (20, 10),
        (29, 15),
        (None, None),
    ]
    band_checks = collect_ordered_by_rowkey(
        voltages.vol_range_filter(spark, data_dir), "has_bands", "cells_outside"
    )
    assert band_checks == [(True, 0), (True, 1), (True, 2), (True, 0), (False, 0)]


def test_current_bands_average_only_plausible_arrays(spark, tables):
    frames = make_frame_variants(
        {"total_current": -0.1, "vol_units": [3000, 4401], "temp_units": [60, 63]},
        {"total_current": 9.9, "vol_units": [3000, 3010], "temp_units": [0]},
        {"total_current": 0.0},
        {"total_current": 70.0},
        {"total_current": None},
    )
    assert collect_sorted(
        voltages.current_band_profile(spark, tables(frames=frames))
    ) == [
        ("A", -1, 1, None, 21),
        ("A", 0, 2, 105, 20),
        ("A", 5, 1, 200, 20),
    ]


def test_voltage_flags_preserve_order_and_use_chemistry_specific_limits(spark, tables):
    low_first = {"vol_units": [2500] + [3700] * 95}
    low_last = {"vol_units": [3700] * 95 + [2500]}
    lfp = low_last | {"declare_type": "L1"}
    data_dir = tables(frames=make_frame_variants(low_first, low_first, low_last, lfp))
    shares = collect_sorted(
        alarms.pack_voltage_flags(spark, data_dir), "vol_flag", "frame_share"
    )
    assert shares == [("0,1", 0.25), ("1,0", 0.5), ("2,0", 0.25)]


def test_lfp_alarm_requires_ten_fresh_frames_and_half_of_daily_frames(spark, tables):
    under, normal = (
        {"declare_type": "L1", "vol_units": [mv] * 96} for mv in (2000, 2001)
    )
    frames = make_frame_variants(*[under] * 10, *[normal] * 10) + make_frame_variants(
        *[under] * 10, *[normal] * 11, vin="B"
    )
    # The first frame declares a different model, but still makes the next one a stale duplicate.
    frames += make_frame_variants(
        under | {"declare_type": "N1", "bir": 10.0}, *[under] * 10, vin="C"
    )
    alarms_df = alarms.pack_voltage_alarm_lfp(spark, tables(frames=frames))
    assert collect_sorted(alarms_df) == [("A", DAY, "under", 10, 0.5, 1000.0)]


def test_lfp_features_use_in_range_frames_from_full_rest_sessions(spark, tables):
    steep_region = {"declare_type": "L2", "soc": 20, "vol_units": [3265] + [3280] * 95}
    frames = make_frame_variants(
        steep_region,
        {},
        steep_region | {"soc": 30},
        steep_region | {"vol_units": [3310, 3280] * 48},
        steep_region,
    )
    [features] = daily.lfp_soc_feature_daily(spark, tables(frames=frames)).collect()
    assert features.num == 2 and same_value(features.delta_soc, [10] + [0] * 95)


def test_deviation_signs_distinguish_low_and_high_cells(spark, tables):
    high_cell = [3800] + [3700] * 95
    empty_pack = [3500] + [3300] * 95
    frames = make_frame_variants(
        {}, {}, {}, {"vol_units": high_cell}, {"vol_units": empty_pack}
    )
    cells = collect_sorted(daily.soc_deviation_signs(spark, tables(frames=frames)))
    assert same_value(
        cells[:2], [("A", 1, 3, 1, 1, (3 * -35 + 20) / 5), ("A", 2, 0, 5, 0, 0)]
    )


def test_ocv_curve_fit_pools_adjacent_non_monotonic_points(spark, tables):
    readings = [(3600, 30), (3650, 60), (3700, 42), (3700, 48), (3750, 255)]
    frames = make_frame_variants(
        *({"vol_units": [3500] + [mv] * 95, "soc": soc} for mv, soc in readings)
    )
    assert collect_sorted(rests.ocv_curve_fit(spark, tables(frames=frames))) == [
        ("N1", 3600, 1, 30, 30),
        ("N1", 3650, 1, 60, 50),
        ("N1", 3700, 2, 45, 50),
    ]


def test_known_capacities_are_estimated_to_within_two_percent(spark, tables):
    rng = np.random.default_rng(0)
    capacity = np.append([0.8, 0.9, 1.1], np.ones(93))
    # The fourth cell is imbalanced but has full capacity; the last is stuck below the OCV curve.
    imbalance = np.append([0, 0, 0, -3], np.zeros(92))
    # The LFP curve plateaus between 20% and 90% SOC, so readings in that range must be ignored.
    rest_socs = {
        "N1": [80, 55, 25, 70],
        "L1": [16, 7, 50, 60, 15, 7, 16],
        "L2": [80, 40],
    }
    frames = []
    for curve in rows.OCV_CURVES:
        model = curve["declare_type"]
        for rest_index, soc in enumerate(rest_socs[model]):
            cell_socs = (
                rest_socs[model][0] + imbalance + (soc - rest_socs[model][0]) / capacity
            )
            mv = 1000 * np.interp(
                cell_socs, curve["socs"], curve["volts"]
            ) + rng.normal(0, 0.3, 96)
            pack = {
                "declare_type": model,
                "vol_units": [*mv.round().astype(int)[:-1], 2900],
            }
            frames += [
                make_frame(model, 900 * rest_index + second, **pack)
                for second in range(0, 50, 10)
            ]
    cells = collect_sorted(rests.cell_capacity(spark, tables(frames=frames)))
    lfp_pack, sparse_pack, ncm_pack = (
        cells[start : start + 96] for start in (0, 96, 192)
    )
    for pack in (lfp_pack, ncm_pack):
        assert [cell[4] for cell in pack[:-1]] == pytest.approx(capacity[:-1], abs=0.02)
        assert pack[0][2] == 3 and pack[-1][2:] == (0, 0, None, "too_little_evidence")
    assert {cell[4:] for cell in sparse_pack} == {(None, "too_little_evidence")}


def test_cell_count_parsed_from_pack_type_is_checked_against_frames(spark, tables):
    pack_types = {"A": "M_160Ah_1P96S", "B": "M_2Ps", "C": "M_50ah_P9x"}
    vehicle_info = [
        make_frame(vin, 0, pkg_type=pack_type) for vin, pack_type in pack_types.items()
    ]
    frames = make_frame_variants(
        {"cells": 95}, {}, {"cells": None}
    ) + make_frame_variants({}, vin="C")
    counts_df = fleet.pack_cell_count(
        spark, tables(frames=frames, vehicle_info=vehicle_info * 2)
    )
    expected = [(96, 160, 2, 1), (0, None, 0, 0), (None, None, 1, None)]
    assert [row[2:] for row in collect_sorted(counts_df)] == expected


def test_unscreened_vehicles_report_stage_that_dropped_their_frames(spark, tables):
    frames = [
        *make_frame_variants(*[{}] * 5, vin="fine"),
        *make_frame_variants(
            {"declare_type": "N2"}, {"declare_type": "L1"}, vin="model_not_covered"
        ),
        *make_frame_variants({"sending_time": None}, vin="never_on_time"),
        *make_frame_variants({"total_current": 2.1}, vin="never_resting"),
        make_frame("no_usable_rest", 0, NOON - timedelta(42)),
        *(make_frame("silent", 10 * step, NOON - timedelta(43)) for step in range(5)),
    ]
    vehicle_info = [make_frame(row["vin"], 0) for row in frames]
    unscreened_df = coverage.unscreened_vehicles(
        spark, tables(frames=frames, vehicle_info=vehicle_info)
    )
    assert [(row[0], *row[3:]) for row in collect_sorted(unscreened_df)] == [
        ("model_not_covered", 2, 2, 0, 0, "model_not_covered", "20250701"),
        ("never_on_time", 1, 0, 0, 0, "never_on_time", "20250701"),
        ("never_resting", 1, 1, 1, 0, "never_resting", "20250701"),
        ("no_usable_rest", 1, 1, 1, 1, "no_usable_rest", "20250520"),
        ("silent", 0, 0, 0, 0, "silent", "20250519"),
    ]


def test_rowkey_scan_is_start_inclusive_and_returns_rows_per_request(spark, tables):
    vin = "TESTVEHICLE000001"
    records = [
        as_record(make_frame(record_vin, second))
        for record_vin in (vin, "B" * 17)
        for second in range(3)
    ]
    scan_ranges = [
        (vin.lower(), "2025-07-01 12:00:00", "2025-07-01 12:00:02"),
        (vin, "2025-07-01 12:00:01", "2030-01-01 00:00:00"),
        (f"{vin} ", "2025-07-01 12:00:00", "2025-07-02 00:00:00"),
        (vin, "2025-07-01 12:00:01", "2025-07-01 12:00:01"),
        (vin, "2025-07-01 12:00:00", None),
    ]
    columns = ("request_id", "vin", "start_time", "stop_time")
    requests = [
        dict(zip(columns, (request_id, *scan_range)))
        for request_id, scan_range in enumerate(scan_ranges)
    ]
    result_df = ingest.rowkey_scan(
        spark, tables(frame_records=records, scan_requests=requests)
    )
    assert collect_sorted(result_df) == [
        (request_id, records[second]["rowkey"], vin, records[second]["json_text"])
        for request_id, second in [(0, 0), (0, 1), (1, 1), (1, 2)]
    ]


def test_subsystems_are_paired_by_position(spark, tables):
    record = as_record(
        make_frame("A", 0),
        pbpv_data=[
            {"units": [1, None], "cells": 2},
            {"units": [3], "cells": 2},
            {"cells": 9},
        ],
        pbpt_data=[{"units": [4]}, {"units": [5, 6], "totalPBProbes": 2}],
        totalPBProbes=1,
    )
    packs = collect_sorted(ingest.unnest_packs(spark, tables(frame_records=[record])))
    assert [row[1:] for row in packs] == [
        (1, "A", 2, [1, None], 1, [4], True),
        (2, "A", 2, [3], 2, [5, 6], False),
    ]


def test_current_step_requires_tenth_of_capacity_and_skips_stale_frames(spark, tables):
    currents = [{"total_current": amperes} for amperes in (0.0, 9.9, 9.9, 19.9)]
    frames = make_frame_variants(
        *currents[:2], currents[2] | {"bir": 10.0}, currents[3]
    )[:-1]
    data_dir = tables(frame_records=map(as_record, frames), vehicle_info=frames[:1])
    steps_df = resistance.current_step_frames(spark, data_dir)
    assert collect_ordered_by_rowkey(steps_df, "epoch_s", "next_rowkey", "step_a") == [
        (NOON.timestamp() + 10, frames[3]["rowkey"], 10.0)
    ]


def test_resistance_day_requires_100_samples_and_weak_cell_is_confirmed(spark, tables):
    records = [
        *make_driving_records("A", [0.5, 0.75, 0.5], [11] * 100 + [10]),
        *make_driving_records("B", [0.5, 0.6, 0.8], [10] * 100),
        *make_driving_records("C", [0.5, 0.6, -0.8], [11] * 99 + [10] * 100),
    ]
    data_dir = tables(
        frame_records=records,
        vehicle_info=[make_frame(vin, 0) for vin in "ABC"],
        soc_history=[rows.make_history_row("A", 0, delta_soc=[9.0, 5.5, 9.0])],
    )
    assert [
        row[2:]
        for row in collect_sorted(resistance.resistance_day_coverage(spark, data_dir))
    ] == [
        (101, 100, 1, True, False),
        (100, 0, 100, False, True),
        (199, 99, 100, False, True),
    ]
    assert same_value(
        collect_sorted(resistance.resistance_feature_same_sign(spark, data_dir)),
        [
            ("B", DAY, 1, 100, 0.5, -0.1),
            ("B", DAY, 2, 100, 0.6, 0),
            ("B", DAY, 3, 100, 0.8, 0.2),
        ],
    )
    evidence = collect_sorted(resistance.weak_cell_evidence(spark, data_dir))
    assert evidence == [("A", 1, 2, 0.25, 1, 9.0, 5.5, True)]


def test_future_timestamps_do_not_drop_suspects_and_old_records_are_decoded_once(
    spark, tables, tmp_path
):
    def make_daily_records(vin, milliohms, start):
        return make_driving_records(vin, milliohms, [11] * 101, start)

    output_dir = f"{tmp_path}/out"
    weak_pack = [0.5, 0.75, 0.5]
    healthy_pack = [0.5, 0.55, 0.45]
    recent_records = make_daily_records("B", healthy_pack, NOON) + make_daily_records(
        "C", healthy_pack, NOON.replace(year=2035)
    )
    old_records = make_daily_records("A", weak_pack, NOON - timedelta(30))
    data_dir = tables(
        frame_records=old_records + recent_records,
        vehicle_info=[make_frame(vin, 0) for vin in "ABC"],
    )
    suspects_df = resistance.resistance_car_filter(spark, data_dir, output_dir)
    assert collect_sorted(suspects_df, "vin", "max_cell", "max_diff", "pt") == [
        ("A", 2, 0.25, "20250702")
    ]
    misdated_df = spark.read.parquet(f"{output_dir}/misdated_resistance_days")
    assert collect_sorted(misdated_df, "vin", "stat_date") == [("C", date(2035, 7, 1))]

    old_partition_files = list_data_files(
        f"{output_dir}/resistance_history/pt=20250601"
    )
    tables(
        frame_records=recent_records
        + make_daily_records("B", weak_pack, NOON + timedelta(1))
    )
    suspects_df = resistance.resistance_car_filter(spark, data_dir, output_dir)
    assert collect_sorted(suspects_df, "vin", "pt") == [
        (vin, "20250703") for vin in "ABB"
    ]
    assert (
        list_data_files(f"{output_dir}/resistance_history/pt=20250601")
        == old_partition_files
    )
