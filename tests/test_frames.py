"""Tests for the frame-level jobs on hand-computed examples."""

from datetime import date

from celldrift.plans import alarms, daily, quality, resistance, rests
from celldrift.rules import CapacityRules, StepRules
from tests import rows
from tests.compare import collect_sorted, same_value
from tests.rows import make_frame


def write_frame_tables(tmp_path, frames):
    return rows.write_tables(
        tmp_path,
        frames=frames,
        raw_frames=map(rows.as_raw, frames),
        pack_models=rows.PACK_MODELS,
        ocv_curves=rows.OCV_CURVES,
    )


def test_segments_split_only_on_gaps_over_ten_seconds(spark, tmp_path):
    input_dir = write_frame_tables(
        tmp_path, [make_frame("A", second) for second in (0, 10, 10, 21, 32, 42)]
    )
    segments_df = quality.gap_segments(spark, input_dir)
    assert collect_sorted(
        segments_df, "segment_no", "frame_count", "duration_s", "gap_before_s"
    ) == [
        (0, 2, 10, None),
        (1, 1, 0, 11),
        (2, 2, 10, 11),
    ]


def test_segment_with_stuck_clock_is_not_split_across_weeks_of_rowkeys(spark, tmp_path):
    sending_times = (
        ["12:00:05"] * 30 + ["12:00:00"] * 30 + ["12:00:11"] * 39 + ["12:00:21"]
    )
    frames = [
        make_frame("A", 20_000 * index, sending_time=f"2025-07-01 {time_of_day}")
        for index, time_of_day in enumerate(sending_times)
    ]
    rowkeys = [row["rowkey"] for row in frames]
    segments_df = quality.gap_segments(spark, write_frame_tables(tmp_path, frames))
    assert collect_sorted(segments_df, *segments_df.columns[2:]) == [
        (0, rowkeys[0], rowkeys[59], 60, 5, None),
        (1, rowkeys[60], rowkeys[99], 40, 10, 11),
    ]


def test_static_segment_must_exceed_thirty_seconds(spark, tmp_path):
    frames = [make_frame("A", s) for s in (0, 10, 20, 30)] + [
        make_frame("B", s) for s in (0, 10, 20, 30, 31)
    ]
    assert collect_sorted(
        rests.static_segments(spark, write_frame_tables(tmp_path, frames)), "vin"
    ) == [("B",)]


def test_implausible_reading_is_dropped_with_its_duplicates(spark, tmp_path):
    frames = [
        make_frame("A", 0, bir=None, temp_units=[60] * 8),
        make_frame("A", 10, bir=None, total_current=-0.0),
        make_frame("A", 20),
    ]
    valid_df = rests.pseudo_static_frames(spark, write_frame_tables(tmp_path, frames))
    assert collect_sorted(valid_df, "rowkey") == [(frames[2]["rowkey"],)]


def test_deduplication_distinguishes_values_and_null_positions(spark, tmp_path):
    voltage_arrays = [
        None,
        [],
        [None],
        [None, None],
        [1, None],
        [None, 1],
        [1],
        [1, 2],
        [2, 1],
        [0],
        [0, 0],
    ]
    readings = [{"bir": 1.0, "vol_units": mv} for mv in voltage_arrays]
    readings += [
        {"bir": 5.0, "total_current": None},
        {"bir": None, "total_current": 5.0},
    ]
    readings += [{"bir": 1.0, "motor_voltage": text} for text in (None, "", "0", "0.0")]
    frames = [
        make_frame("A", second, **reading)
        for second, reading in enumerate(readings * 2)
    ]
    deduplicated_df = quality.dedup_sleeping_frames(
        spark, write_frame_tables(tmp_path, frames)
    )
    expected = [(row["rowkey"], 1) for row in frames[: len(readings)]]
    assert collect_sorted(deduplicated_df, "rowkey", "dropped") == expected


def test_daily_features_average_each_array_position_ignoring_missing_values(
    spark, tmp_path
):
    frames = [make_frame("A", second) for second in (10, 20, 30)]
    frames += [
        make_frame("A", 0, mileage=None),
        make_frame("A", 40, vol_units=[3700] * 96 + [3800]),
    ]
    input_dir = write_frame_tables(tmp_path, frames)
    assert same_value(
        collect_sorted(daily.soc_feature_daily(spark, input_dir)),
        [("A", date(2025, 7, 1), 0, 1000, 5, [35 * 4 / 5] + [0] * 95 + [20], "A")],
    )
    temp_features_df = daily.temp_feature_daily(spark, input_dir, probe_columns=9)
    assert collect_sorted(
        temp_features_df, "start_mileage", "num", "avg2", "avg8", "avg9"
    ) == [(None, 5, 1.0, 4.0, None)]


def test_under_and_overvoltage_alarms_both_trigger_at_exactly_half_of_frames(
    spark, tmp_path
):
    voltage_arrays = [[2500] * 96, [4500] * 96] * 10
    frames = [
        make_frame(vin, second, vol_units=mv)
        for vin in "AB"
        for second, mv in enumerate(voltage_arrays)
    ]
    alarms_df = alarms.pack_voltage_alarm(
        spark, write_frame_tables(tmp_path, [*frames, make_frame("B", 99)])
    )
    assert collect_sorted(alarms_df, "vin", "fault_details") == [
        ("A", "整包欠压"),
        ("A", "整包过压"),
    ]


def test_current_is_forward_filled_until_next_frame(spark, tmp_path):
    frames = [
        make_frame("A", start + s) for start in (0, 3700) for s in range(0, 50, 10)
    ]
    frames += [make_frame("A", 100, total_current=20.0, vol_units=None, pt="20250705")]
    input_dir = write_frame_tables(tmp_path, frames)
    assert collect_sorted(
        rests.amp_hours_between_rests(spark, input_dir).drop("vin", "stat_date")
    ) == [(1, 20.0, 3660, 3600, 0.2)]
    first_cell_df = rests.soc_shift(spark, input_dir).filter("cell = 1")
    assert same_value(
        collect_sorted(first_cell_df, "start_soc", "carried_soc"), [(15, -5)]
    )


def test_cell_with_double_soc_change_has_half_the_capacity(spark, tmp_path):
    voltages = {0: [3800] * 95 + [3900], 900: [3600] + [3700] * 94 + [3775]}
    frames = [
        make_frame("A", t + s, vol_units=voltages[t])
        for t in voltages
        for s in range(0, 50, 10)
    ]
    single_trip_rules = CapacityRules(min_trips=1, max_gap=0.6)
    capacity_df = rests.cell_capacity(
        spark, write_frame_tables(tmp_path, frames), single_trip_rules
    )
    capacity = dict(collect_sorted(capacity_df, "cell", "relative_capacity"))
    assert same_value([capacity[1] * 2, capacity[96]], [capacity[2], capacity[2]])


def test_resistance_is_voltage_change_over_current_step(spark, tmp_path):
    voltage_arrays = [
        [3700, 3711],
        [3690, 3691],
        [3695, 3681],
        [3695, 3690],
        [3600, 3610],
    ]
    currents = [0.0, 10.0, 0.0, 10.0, 19.9]
    frames = [
        make_frame("A", 10 * index, total_current=current, vol_units=mv)
        for index, (current, mv) in enumerate(zip(currents, voltage_arrays))
    ]
    input_dir = rows.write_tables(
        tmp_path,
        frame_records=map(rows.as_record, frames),
        vehicle_info=[frames[0]],
        model_ranges=[],
    )

    def compute_resistances(**overrides):
        steps_df = resistance.internal_resistance(
            spark, input_dir, StepRules(min_count=0, **overrides)
        )
        return [
            row[1:]
            for row in collect_sorted(
                steps_df, "rowkey", "resistance", "median_res", "in_range"
            )
        ]

    assert compute_resistances() == [
        ([1.0, 2.0], 1.5, False),
        ([0.5, 1.0], 0.75, False),
    ]
    assert compute_resistances(same_sign=True) == [([1.0, 2.0], 1.5, False)]
