"""Tests for cell and probe drift diagnosis on hand-computed series. Each VIN labels a test case."""

from datetime import timedelta

from celldrift.functions import messages
from celldrift.plans import drift, weekly
from celldrift.rules import DriftRules
from tests.compare import collect_sorted, same_value
from tests.rows import LAST_DAY, make_cell_history, make_history_row, write_tables


def write_soc_history(tmp_path, *histories):
    return write_tables(
        tmp_path, soc_history=[row for history in histories for row in history]
    )


def day(offset):
    return LAST_DAY + timedelta(days=offset)


def test_flags_vehicles_with_three_warning_days_or_one_peak_day(spark, tmp_path):
    input_dir = write_soc_history(
        tmp_path,
        make_cell_history("two days", [5.0, 9.9]) * 2,
        make_cell_history("three days", [5.0, 5.0, 5.0]),
        make_cell_history("in window", [10.0], ages=[42]),
        make_cell_history("too old", [10.0], ages=[43]),
    )
    suspects_df = weekly.soc_car_filter(spark, input_dir).select("vin").distinct()
    assert collect_sorted(suspects_df) == [("in window",), ("three days",)]
    assert collect_sorted(drift.bad_cells(spark, input_dir), "vin") == [("in window",)]


def test_assigns_soc_severity_levels(spark, tmp_path):
    input_dir = write_soc_history(
        tmp_path,
        make_cell_history("critical", [20.0, 30.0, 31.0]),
        make_cell_history("heading", [20.0, 21.0, 22.0, 23.0, 24.0, 25.0]),
        make_cell_history("high", [12.0]),
        make_cell_history("quiet", [12.0], ages=[8]),
        make_cell_history("raised", [6.0, 6.0, 6.0]),
        make_cell_history("recovered", [35.0, 33.0, 31.0]),
    )
    assert collect_sorted(drift.soc_levels(spark, input_dir).drop("cell")) == [
        ("critical", 3, day(-1), 31.0),
        ("heading", 2, day(7), 25.0),
        ("high", 1, None, 12.0),
        ("quiet", -1, None, 0.0),
        ("raised", 0, None, 6.0),
        ("recovered", 4, None, 35.0),
    ]


def test_detects_soc_inflection_points(spark, tmp_path):
    input_dir = write_soc_history(
        tmp_path,
        make_cell_history("always", [5.0, 6.0, 7.0]),
        make_cell_history("break", [1.0, 6.0, 6.0, 6.0], ages=[18, 2, 1, 0]),
        make_cell_history("knee", [1.0] * 50 + [3.0 + step for step in range(10)]),
        make_cell_history("short", [1.0, 6.0, 11.0]),
        make_cell_history("slow", [4.5 + step / 64 for step in range(60)]),
    )
    assert collect_sorted(drift.soc_inflection(spark, input_dir).drop("cell")) == [
        ("always", messages.DEGRADED_FROM_START, day(-2), 10000.0),
        ("break", messages.DEGRADED_DURING_GAP, day(-18), 10000.0),
        ("knee", messages.INFLECTION_FOUND_BY_SLOPE, day(-9), 40000.0),
        ("short", messages.SINGLE_WINDOW, day(-2), 10000.0),
        ("slow", messages.NO_INFLECTION, day(-59), 10000.0),
    ]


def test_computes_rise_within_mileage_window(spark, tmp_path):
    input_dir = write_soc_history(
        tmp_path,
        make_cell_history("exactly 50", [1.0, 3.9, 6.8], mileages=[0.1, 49.0, 50.1]),
        make_cell_history("from origin", [6.0], mileages=[40.0]),
        make_cell_history(
            "just under 50", [1.0, 3.9, 6.8], mileages=[0.1, 49.0, 50.04]
        ),
        make_cell_history("no mileage", [1.0, 6.0], mileages=[None, None]),
        make_cell_history("standing and falling", [9.0, 1.0], mileages=[900.0, 900.0]),
    )
    rises_df = drift.mileage_window_rise(
        spark, input_dir, rules=DriftRules(warn_days=1)
    )
    assert same_value(
        collect_sorted(rises_df, "vin", "rise_50", "judge_3"),
        [
            ("exactly 50", 2.9, 0),
            ("from origin", 6.0, 1),
            ("just under 50", 5.8, 1),
            ("no mileage", 0.0, 0),
            ("standing and falling", 0.0, 0),
        ],
    )


def test_low_mileage_degradation_is_classified_by_rate(spark, tmp_path):
    input_dir = write_soc_history(
        tmp_path,
        make_cell_history("fast", [10.0, 12.0], mileages=[1000.0, 1600.0]),
        make_cell_history("no rise", [12.0, 10.0], mileages=[1000.0, 1000.0]),
        make_cell_history("old", [10.0, 16.0], mileages=[3000.0, 3600.0]),
        make_cell_history("slow", [10.0, 16.0], mileages=[1000.0, 9000.0]),
        make_cell_history("standing", [10.0, 10.5], mileages=[1000.0, 1000.0]),
    )
    assert collect_sorted(
        drift.soc_judges(spark, input_dir), "vin", "judge_2", "judge_5", "high_risk"
    ) == [
        ("fast", 0, 1, True),
        ("no rise", 0, 0, False),
        ("old", 0, 0, False),
        ("slow", 1, 0, True),
        ("standing", 0, 1, True),
    ]


def test_recovered_cell_without_recent_values_has_null_fault_details(spark, tmp_path):
    history = make_cell_history(
        "A", [1.0, 12.0, 1.0], ages=[22, 21, 20], mileages=[900.0] * 3
    )
    input_dir = write_tables(
        tmp_path, soc_history=history, vehicle_info=[], vehicle_locations=[]
    )
    details_df = weekly.soc_warning_details(spark, input_dir, run_day=day(1))
    assert collect_sorted(details_df, "level", "warn_level", "fault_details") == [
        (4, messages.HIGH, None)
    ]


def test_computes_temperature_trends(spark, tmp_path):
    readings_by_vin = {
        "halves go to even": [(2.5, 0.0), (11.0, 0.0), (2.4, 0.0)],
        "improving": [(3.5, 0.0), (11.0, 0.0), (3.4, 0.0)],
        "unreliable probe": [(-12.0, 1.0), (None, 12.0), (-12.0, 1.0)],
    }
    history = [
        make_history_row(vin, 2 - index, avg1=probe1, avg2=probe2)
        for vin, readings in readings_by_vin.items()
        for index, (probe1, probe2) in enumerate(readings)
    ]
    trends_df = weekly.temp_trend(spark, write_tables(tmp_path, temp_history=history))
    assert collect_sorted(trends_df, "vin", "date30", "end_temp", "probe") == [
        ("halves go to even", None, 2.4, 1),
        ("improving", None, 0.0, 0),
        ("unreliable probe", None, 12.0, 2),
    ]
