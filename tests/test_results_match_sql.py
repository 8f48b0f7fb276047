"""Check every job that can be expressed in SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from celldrift.plans import (
    alarms,
    alarms_sql,
    chains,
    chains_sql,
    coverage,
    coverage_sql,
    daily,
    daily_sql,
    drift,
    drift_sql,
    fleet,
    fleet_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    loading,
    loading_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    replay,
    replay_sql,
    reports,
    reports_sql,
    resistance,
    resistance_sql,
    rests,
    rests_sql,
    review,
    review_sql,
    upkeep,
    upkeep_sql,
    voltages,
    voltages_sql,
    weekly,
    weekly_sql,
)
from celldrift.streaming import feeds, sessions, signals, tables_sql, vehicles
from tests.compare import assert_same_table, run_sql

REFERENCE_SQL = {
    alarms.pack_voltage_alarm: alarms_sql.PACK_VOLTAGE_ALARM,
    alarms.pack_voltage_alarm_lfp: alarms_sql.PACK_VOLTAGE_ALARM_LFP,
    alarms.pack_voltage_flags: alarms_sql.PACK_VOLTAGE_FLAGS,
    daily.soc_feature_daily: daily_sql.SOC_FEATURE_DAILY,
    daily.lfp_soc_feature_daily: daily_sql.LFP_SOC_FEATURE_DAILY,
    daily.soc_deviation_signs: daily_sql.SOC_DEVIATION_SIGNS,
    daily.temp_feature_daily: daily_sql.TEMP_FEATURE_DAILY,
    drift.bad_cells: drift_sql.BAD_CELLS,
    drift.pack_inconsistency: drift_sql.PACK_INCONSISTENCY,
    drift.soc_levels: drift_sql.SOC_LEVELS,
    drift.time_break_points: drift_sql.TIME_BREAK_POINTS,
    drift.slope_windows: drift_sql.SLOPE_WINDOWS,
    drift.soc_inflection: drift_sql.SOC_INFLECTION,
    drift.mileage_window_rise: drift_sql.MILEAGE_WINDOW_RISE,
    drift.soc_judges: drift_sql.SOC_JUDGES,
    fleet.latest_snapshot: fleet_sql.LATEST_SNAPSHOT,
    fleet.pack_cell_count: fleet_sql.PACK_CELL_COUNT,
    fleet.pack_swap_history: fleet_sql.PACK_SWAP_HISTORY,
    history.soc_history_merge: history_sql.SOC_HISTORY_MERGE,
    history.temp_history_merge: history_sql.TEMP_HISTORY_MERGE,
    history.retain_last_partitions: history_sql.RETAIN_LAST_PARTITIONS,
    history.cell_csv_export: history_sql.CELL_CSV_EXPORT,
    history.outlier_cells: history_sql.OUTLIER_CELLS,
    history.smoothed_cell_series: history_sql.SMOOTHED_CELL_SERIES,
    history.linear_trend: history_sql.LINEAR_TREND,
    history.max_deviation_probe: history_sql.MAX_DEVIATION_PROBE,
    ingest.rowkey_scan: ingest_sql.ROWKEY_SCAN,
    ingest.json_frames: ingest_sql.JSON_FRAMES,
    ingest.unnest_packs: ingest_sql.UNNEST_PACKS,
    ingest.curate_frames: ingest_sql.CURATE_FRAMES,
    ingest.late_frame_backfill: ingest_sql.LATE_FRAME_BACKFILL,
    quality.frames_by_day: quality_sql.FRAMES_BY_DAY,
    quality.valid_frames: quality_sql.VALID_FRAMES,
    quality.dedup_sleeping_frames: quality_sql.DEDUP_SLEEPING_FRAMES,
    quality.gap_segments: quality_sql.GAP_SEGMENTS,
    reports.deviation_by_mileage: reports_sql.DEVIATION_BY_MILEAGE,
    reports.worst_cells_per_model: reports_sql.WORST_CELLS_PER_MODEL,
    reports.car_filter_backtest: reports_sql.CAR_FILTER_BACKTEST,
    reports.cross_signal_suspects: reports_sql.CROSS_SIGNAL_SUSPECTS,
    reports.regional_warning_rates: reports_sql.REGIONAL_WARNING_RATES,
    reports.warning_hit_rate: reports_sql.WARNING_HIT_RATE,
    resistance.current_step_frames: resistance_sql.CURRENT_STEP_FRAMES,
    resistance.resistance_day_coverage: resistance_sql.RESISTANCE_DAY_COVERAGE,
    resistance.internal_resistance: resistance_sql.INTERNAL_RESISTANCE,
    resistance.resistance_feature_daily: resistance_sql.RESISTANCE_FEATURE_DAILY,
    resistance.resistance_feature_update: resistance_sql.RESISTANCE_FEATURE_DAILY,
    resistance.resistance_feature_same_sign: resistance_sql.RESISTANCE_FEATURE_SAME_SIGN,
    resistance.resistance_car_filter: resistance_sql.RESISTANCE_CAR_FILTER,
    resistance.weak_cell_evidence: resistance_sql.WEAK_CELL_EVIDENCE,
    rests.pseudo_static_frames: rests_sql.PSEUDO_STATIC_FRAMES,
    rests.static_segments: rests_sql.STATIC_SEGMENTS,
    rests.amp_hours_between_rests: rests_sql.AMP_HOURS_BETWEEN_RESTS,
    rests.soc_shift: rests_sql.SOC_SHIFT,
    rests.cell_capacity: rests_sql.CELL_CAPACITY,
    rests.ocv_curve_fit: rests_sql.OCV_CURVE_FIT,
    voltages.curve_lookup: voltages_sql.CURVE_LOOKUP,
    voltages.soc_range_filter: voltages_sql.SOC_RANGE_FILTER,
    voltages.vol_range_filter: voltages_sql.VOL_RANGE_FILTER,
    voltages.current_band_profile: voltages_sql.CURRENT_BAND_PROFILE,
    weekly.soc_car_filter: weekly_sql.SOC_CAR_FILTER,
    weekly.soc_warning_details: weekly_sql.SOC_WARNING_DETAILS,
    weekly.soc_warnings: weekly_sql.SOC_WARNINGS,
    weekly.temp_car_filter: weekly_sql.TEMP_CAR_FILTER,
    weekly.temp_trend: weekly_sql.TEMP_TREND,
    weekly.temp_warnings: weekly_sql.TEMP_WARNINGS,
    weekly.warning_feed: weekly_sql.WARNING_FEED,
    chains.weekly_soc_run: chains_sql.WEEKLY_SOC_RUN,
    chains.weekly_temp_run: chains_sql.WEEKLY_TEMP_RUN,
    publishing.soc_diagnosis_publish: publishing_sql.SOC_DIAGNOSIS_PUBLISH,
    publishing.catalog_publish: publishing_sql.CATALOG_PUBLISH,
    replay.warning_changes: replay_sql.WARNING_CHANGES,
    coverage.unscreened_vehicles: coverage_sql.UNSCREENED_VEHICLES,
    loading.incremental_record_load: loading_sql.CLEAN_FRAMES,
    loading.row_store_build: loading_sql.ROW_STORE_INVENTORY,
    loading.row_store_read: loading_sql.FAULTY_VEHICLES_RECORDS,
    upkeep.daily_load_run: upkeep_sql.LIVE_TABLES,
    upkeep.weekly_load_run: upkeep_sql.RETAINED_DAY_NOTICES,
    upkeep.cell_trend_update: history_sql.LINEAR_TREND,
    review.suspect_case_files: review_sql.SUSPECT_TIMELINES,
    review.screen_limit_tuning: review_sql.SCREEN_RULE_OUTCOMES,
    feeds.stream_record_ingest: tables_sql.RECORD_OUTCOMES,
    sessions.stream_rest_sessions: tables_sql.REST_SESSIONS,
    signals.stream_pack_voltage_alarm: tables_sql.LIVE_PACK_ALARMS,
    signals.stream_temp_feature_daily: tables_sql.LIVE_TEMP_FEATURES,
    signals.stream_current_steps: tables_sql.LIVE_CURRENT_STEPS,
    vehicles.stream_latest_vehicle_state: tables_sql.VEHICLE_STATE,
    vehicles.stream_suspect_watchlist: tables_sql.WATCHLIST,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Run the selected comparisons concurrently, since one job leaves cores idle on data this small."""
    input_dirs = {"sample": sample_dir, "odd": odd_dir}

    def compare(job, fleet):
        input_dir = input_dirs[fleet]
        return assert_same_table(
            job(spark, input_dir), run_sql(input_dir, REFERENCE_SQL[job])
        )

    selected_tests = [
        item for item in request.session.items if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("fleet", ["sample", "odd"])
def test_result_matches_reference_sql(request, comparisons, fleet, job):
    row_count = comparisons[request.node.name].result()
    assert row_count > 0, f"{job.__name__} finds nothing in the {fleet} fleet"
