"""Test the jobs that read daily features on small inputs with hand-computed expected results."""

from datetime import timedelta

from celldrift.plans import chains, drift, fleet, history, reports, review, weekly
from tests import rows
from tests.compare import collect_sorted, same_value
from tests.rows import (
    LAST_DAY,
    NOON,
    make_cell_history,
    make_frame,
    make_history_row,
    write_tables,
)


def days_ago(days: int):
    return LAST_DAY - timedelta(days)


def make_vehicle_info(*vins: str, **columns) -> list[dict]:
    return [make_frame(vin, 0, **columns) for vin in vins]


def make_probe_history(vin: str, values: list[float], ages: list[int]) -> list[dict]:
    return [
        make_history_row(vin, age, avg1=0.0, avg2=value)
        for value, age in zip(values, ages)
    ]


GRADED_CELLS = [
    *make_cell_history("high", [20.005], mileages=[10000.25]),
    *make_cell_history("low", [5.0, 5.0, 9.995], [42, 1, 0]),
    *make_cell_history("medium", [1.0, 10.0], [43, 7]),
    *make_cell_history("quiet", [12.0], [8]),
    *make_cell_history("recovered", [12.0, 8.0]),
    *make_cell_history("two days", [9.0, 9.0]),
]


def test_soc_warnings_match_service_desk_format(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, soc_history=GRADED_CELLS * 2, vehicle_info=make_vehicle_info("high")
    )
    high, low, medium = collect_sorted(weekly.soc_warnings(spark, data_dir))
    assert high == (
        *(
            "high",
            "高",
            "None",
            "None",
            LAST_DAY,
            LAST_DAY,
            "U1",
            "请立即维修",
            10000.3,
        ),
        *("单体ΔSOC趋劣, 最近7天Max(ΔSOC)=20.01%", "18", "A", "P_100Ah_1P96S", "N1"),
    )
    texts = ("U1", "请联系供应商确认")
    details = ("单体ΔSOC离群, 最近7天Max(ΔSOC)=10.0%", "18", None, None, None)
    assert low == (
        "low",
        "低",
        "None",
        "None",
        days_ago(42),
        LAST_DAY,
        *texts,
        11200,
        *details,
    )
    assert medium == (
        "medium",
        "中",
        "None",
        "None",
        days_ago(7),
        days_ago(7),
        *texts,
        10600,
        *details,
    )


def test_regional_warning_rates_and_inspection_hit_rate(spark, tmp_path):
    findings = [("high", 30, 0), ("high", 30, 1), ("low", 30, 0), ("medium", 29, 1)]
    findings += [("quiet", 30, 1), ("unknown", 30, 0), ("recovered", 30, None)]
    data_dir = write_tables(
        tmp_path,
        soc_history=GRADED_CELLS,
        vehicle_info=make_vehicle_info("high", "quiet")
        + make_vehicle_info("low", "two days", car_type=None),
        vehicle_locations=make_vehicle_info(
            "high", "quiet", "low", province="P", pt="20250629"
        ),
        inspections=[
            {"vin": vin, "inspected_on": f"2025-06-{day}", "fault_found": fault_found}
            for vin, day, fault_found in findings
        ],
    )
    assert collect_sorted(reports.regional_warning_rates(spark, data_dir)) == [
        ("fleet", None, None, 4, 2, 1, 0.5),
        ("province", "P", None, 3, 2, 1, 2 / 3),
        ("province", None, None, 1, 0, 0, 0),
        ("province_type", "P", "A", 2, 1, 1, 0.5),
        ("province_type", "P", None, 1, 1, 0, 1),
        ("province_type", None, None, 1, 0, 0, 0),
    ]
    assert collect_sorted(reports.warning_hit_rate(spark, data_dir)) == [
        ("high", 1, 1, 1, 0.5),
        ("low", 1, 0, 0, 0),
        ("none", 2, 1, 0.5, 0.5),
    ]


def test_temperature_screen_and_warnings_at_threshold_boundaries(spark, tmp_path):
    history_rows = [
        *make_probe_history("cold", [-28.995], [0]),
        # The smoothed values are 12, 14 and 16, so the trend reaches 30 a week later.
        *make_probe_history("rising", [10.0, 14.0, 18.0], [2, 1, 0]),
        *make_probe_history("steady", [12.5], [0]),
        *make_probe_history("ten", [10.0], [0]),
        *make_probe_history("thrice", [1.0, 5.0, -5.0, 5.0], [99, 42, 1, 0]),
        *make_probe_history("twice", [9.0, 9.0, 9.0], [43, 1, 0]),
        *make_probe_history("unlisted", [40.0], [0]),
    ]
    vehicle_info = make_vehicle_info(
        "cold", "rising", "steady", "ten", "thrice", "twice"
    )
    data_dir = write_tables(
        tmp_path, temp_history=history_rows * 2, vehicle_info=vehicle_info
    )
    suspects = collect_sorted(
        weekly.temp_car_filter(spark, data_dir).groupBy("pt", "vin").count()
    )
    expected_counts = {
        "cold": 1,
        "rising": 3,
        "steady": 1,
        "ten": 1,
        "thrice": 4,
        "unlisted": 1,
    }
    assert suspects == [("20250629", *pair) for pair in expected_counts.items()]
    warnings_df = weekly.temp_warnings(spark, data_dir)
    assert collect_sorted(
        warnings_df, "vin", "warn_level", "suggestion", "fault_details"
    ) == [
        ("cold", "3", "更换模组，请立刻维修", "当前温度偏差=29.0℃, 近期已达到30℃"),
        (
            "rising",
            "2",
            "更换模组，请在预测日期前维修",
            "当前温度偏差=18.0℃, 预计于2025-07-06达到30℃",
        ),
        ("steady", "1", "更换模组，请及时维修", "当前温度偏差=12.5℃, 有恶化迹象"),
    ]
    assert (
        collect_sorted(warnings_df, "abnormal_units", "warn_kind", "mileage")
        == [("U2", "48", "None")] * 3
    )


def test_probe_in_overflow_column_is_retained_and_triggers_warning(spark, tmp_path):
    raw_frames = [
        rows.as_raw(
            make_frame("A", 0, NOON - timedelta(2), temp_units=[60] * 32 + [99])
        )
    ]
    existing_rows = make_probe_history("B", [1.0, 2.0], [1, 0])
    data_dir = write_tables(
        tmp_path,
        raw_frames=raw_frames,
        temp_history=existing_rows,
        vehicle_info=make_vehicle_info("A"),
    )
    merged_rows = collect_sorted(
        history.temp_history_merge(spark, data_dir), "vin", "pt", "avg2", "more_probes"
    )
    assert merged_rows == [("A", "20250629", 0.0, [39.0]), ("B", "20250628", 1.0, None)]
    warnings_df = chains.weekly_temp_run(spark, data_dir)
    assert collect_sorted(warnings_df, "abnormal_units", "warn_level", "pt") == [
        ("U33", "3", "20250629")
    ]


def test_merge_overwrites_whole_partitions_and_preserves_them_on_reseed(
    spark, tmp_path
):
    def run_merge(**tables):
        data_dir = write_tables(tmp_path, **tables)
        merged_df = history.soc_history_merge(spark, data_dir, f"{tmp_path}/out")
        return collect_sorted(
            merged_df.selectExpr("vin", "pt", "car_type", "round(delta_soc[0], 6)")
        )

    existing_rows = make_cell_history("old", [1.0, 2.0]) * 2 + [
        make_history_row("untyped", 0)
    ]
    frames = [make_frame("new", 10 * step, NOON - timedelta(2)) for step in range(5)]
    model_tables = {"pack_models": rows.PACK_MODELS, "ocv_curves": rows.OCV_CURVES}
    expected = [
        ("new", "20250629", "A", 35),
        ("old", "20250628", "A", 1),
        ("untyped", "20250629", None, None),
    ]
    assert (
        run_merge(soc_history=existing_rows, frames=frames, **model_tables) == expected
    )
    late_rows = make_cell_history("late", [3.0], [5])
    assert run_merge(soc_history=existing_rows + late_rows, frames=[]) == [
        ("late", "20250624", "A", 3),
        *expected,
    ]


def test_weekly_screen_backtest_and_cross_signal_suspects(spark, tmp_path):
    cell_history = make_cell_history(
        "A", [10.0, 5.0, 5.0, 5.0], [63, 8, 7, 6]
    ) + make_cell_history("B", [4.0])
    probe_history = make_probe_history("A", [5.0, 4.9], [7, 6]) + make_probe_history(
        "B", [-10.0], [0]
    )
    data_dir = write_tables(
        tmp_path, soc_history=cell_history * 2, temp_history=probe_history
    )
    backtest_rows = collect_sorted(reports.car_filter_backtest(spark, data_dir))
    first_streak = [
        (days_ago(62 - 7 * week), "A", 1, 10, week + 1, week == 0) for week in range(7)
    ]
    assert backtest_rows == [*first_streak, (days_ago(-1), "A", 3, 5, 1, False)]
    assert collect_sorted(reports.cross_signal_suspects(spark, data_dir)) == [
        ("A", "soc", 3, 5, 1, 5, 1),
        ("B", "temp", 0, 4, 1, 10, 0),
    ]


def test_smoothing_trend_and_export_handle_missing_values(spark, tmp_path):
    values_by_age = {6: [None, 2.0], 4: [None, 4.0], 3: [], 2: [7.0, 9.0]}
    history_rows = [
        make_history_row("A", age, delta_soc=cells, car_type="")
        for age, cells in values_by_age.items()
    ]
    data_dir = write_tables(tmp_path, soc_history=history_rows * 2)
    series = collect_sorted(history.smoothed_cell_series(spark, data_dir))
    assert [(row[1], *row[4:]) for row in series] == [
        (1, 7, 7, None, None),
        (2, 2, 3, None, None),
        (2, 4, 5, 2, None),
        (2, 9, 6.5, 5, 7),
    ]
    assert same_value(
        collect_sorted(history.linear_trend(spark, data_dir)),
        [
            ("A", 1, 1, 0, 7, None),
            ("A", 2, 3, 0.875, 14.5 / 3 - 1.75, days_ago(6 - 31)),
        ],
    )
    columns = ("stat_date", "car_type", "cell_values")
    exported_rows = collect_sorted(history.cell_csv_export(spark, data_dir), *columns)
    assert exported_rows == [
        (days_ago(age), "", cells or [None, None])
        for age, cells in values_by_age.items()
    ]


def test_max_deviation_probe_and_streak_length(spark, tmp_path):
    values_by_age = {20: (1.0, -3.0), 10: (None, None), 2: (0.0, 2.0), 1: (-2.0, 2.0)}
    history_rows = [
        make_history_row("A", age, avg1=avg1, avg2=avg2)
        for age, (avg1, avg2) in values_by_age.items()
    ]
    max_deviation_df = history.max_deviation_probe(
        spark, write_tables(tmp_path, temp_history=history_rows * 2)
    )
    assert [row[2:] for row in collect_sorted(max_deviation_df)] == [
        (2, -3, 1),
        (2, 2, 2),
        (1, -2, 1),
    ]


def test_time_break_points_and_slope_windows_for_single_cell(spark, tmp_path):
    # After collapsing the 16-day gap, the points fall on days 0, 15, 30, 31 and 46.
    history_rows = make_cell_history(
        "A", [1.0, 1.0, 1.0, 7.0, 10.0], [61, 46, 31, 15, 0]
    )
    data_dir = write_tables(tmp_path, soc_history=history_rows)
    assert collect_sorted(drift.time_break_points(spark, data_dir)) == [
        ("A", 1, days_ago(15), days_ago(31), 16, 11200, 1, 8.5, 0, True)
    ]
    columns = ("track", "window_no", "point_count", "slope", "quotient", "early")
    assert same_value(
        collect_sorted(drift.slope_windows(spark, data_dir), *columns),
        [
            (1, 0, 2, 0, None, False),
            (1, 1, 3, 195 / 482, float("inf"), False),
            (2, 0, 3, 102 / 482, None, True),
            (2, 1, 1, None, None, False),
        ],
    )


def test_pack_inconsistency_and_worst_cells_per_model(spark, tmp_path):
    history_rows = [
        make_history_row("A", 43, delta_soc=[99.0]),
        make_history_row("A", 42, delta_soc=[10.0, 6.0, 6.0, 5.0]),
        make_history_row(
            "A", 0, delta_soc=[10.0, 0.0, None, 0.0, 5.5, 5.5], end_mileage=7.0
        ),
        make_history_row("B", 0, delta_soc=[6.0, 6.0, 6.0, 10.0]),
    ]
    data_dir = write_tables(
        tmp_path, soc_history=history_rows * 2, vehicle_info=make_vehicle_info("A", "B")
    )
    assert collect_sorted(drift.pack_inconsistency(spark, data_dir)) == [
        (
            "A",
            5,
            [1, 2, 3, 5, 6],
            days_ago(42),
            LAST_DAY,
            7.0,
            "A",
            "P_100Ah_1P96S",
            "N1",
        )
    ]
    assert [
        row[1:]
        for row in collect_sorted(
            reports.worst_cells_per_model(spark, data_dir, places=3)
        )
    ] == [
        (1, "A", 1, 10, days_ago(42), 10),
        (2, "B", 4, 10, LAST_DAY, 10),
        (3, "A", 2, 6, days_ago(42), 3),
    ]


def test_quantiles_by_mileage_band(spark, tmp_path):
    history_rows = make_cell_history(
        "A", [9.0, 1.0, 3.0, 2.0], mileages=[0.0, 0.1, 9999.9, 10000.0]
    )
    history_rows += make_cell_history("B", [5.0], mileages=[500.0])
    bands_df = reports.deviation_by_mileage(
        spark, write_tables(tmp_path, soc_history=history_rows * 2)
    )
    expected = [("A", 0, 3, 2, 3, 4.8, 4.96, 1 / 3), ("A", 10000, 1, 1, 2, 2, 2, 0)]
    assert same_value(collect_sorted(bands_df), expected)


def test_latest_snapshot_uses_older_partitions_only_for_locations(spark, tmp_path):
    vehicle_info = (
        make_vehicle_info("A", "gone", pack_code="old", pt="20250601")
        + make_vehicle_info("A", "B") * 2
    )
    locations = make_vehicle_info("A", province="P", city="C", pt="20250615")
    locations += make_vehicle_info(
        "A", province="Q", pt="20250622"
    ) + make_vehicle_info("A", city="D", pt="20250629")
    data_dir = write_tables(
        tmp_path, vehicle_info=vehicle_info, vehicle_locations=locations
    )
    columns = ("vin", "pack_code", "province", "city", "located_on")
    assert collect_sorted(fleet.latest_snapshot(spark, data_dir), *columns) == [
        ("A", None, "Q", None, days_ago(7)),
        ("B", None, None, None, None),
    ]


def test_screen_thresholds_are_evaluated_against_later_inspections(spark, tmp_path):
    history_rows = make_cell_history("A", [5.0, 5.9, 7.0]) * 2 + make_cell_history(
        "B", [10.0]
    )
    history_rows += make_cell_history("C", [99.0, 1.0], ages=[43, 42])
    findings = [
        ("A", "06-30", 0),
        ("A", "07-09", 1),
        ("B", "06-29", 1),
        ("B", "06-30", 0),
    ]
    inspections = [
        {
            "inspection_id": i,
            "vin": vin,
            "inspected_on": f"2025-{day}",
            "fault_found": fault_found,
        }
        for i, (vin, day, fault_found) in enumerate([*findings, ("D", "07-01", 1)])
    ]
    data_dir = write_tables(tmp_path, soc_history=history_rows, inspections=inspections)
    outcomes = {
        row[:3]: row[3:]
        for row in collect_sorted(review.screen_limit_tuning(spark, data_dir))
    }
    assert len(outcomes) == 43 * 465
    assert outcomes[3, 5, 10] == (2, 1, 1, 1, False)
    assert outcomes[3, 5, 11] == (1, 1, 0, 1, True)
    assert outcomes[4, 5, 11] == (0, 0, 0, 2, True)
    assert outcomes[1, 1, 30] == (3, 1, 1, 1, False)
    write_tables(tmp_path, soc_history=[])
    assert review.screen_limit_tuning(spark, data_dir).count() == 0
